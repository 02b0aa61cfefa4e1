"""Catalog rules: scanning, type resolution, column lists, defects and catalog copies."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import types as T
from ledgerloom.operators import catalog as CAT
from ledgerloom.plans import jobs
from ledgerloom.sources.catalog import CATALOG_FIELDS, catalog_from_files, catalog_scan
from tests import plain_csv as REF

TYPE_CASES = [
    ("NUMERIC(38,2)", "decimal(38,2)"), ("numeric(10 , 4)", "decimal(10,4)"), (" numeric(38, 4) ", "decimal(38,4)"),
    ("numeric", "decimal(38,6)"), ("numeric(10)", "decimal(38,6)"), ("numeric (10,2)", "decimal(38,6)"),
    ("VARCHAR(5)", "string"), ("nvarchar", "string"), ("text", "string"), ("DATE", "date"),
    ("datetime", "date"), ("timestamp", "timestamp_ntz"), ("timestamptz", "timestamp_ntz"),
    ("integer", "string"), ("decimal(10,2)", "string"), ("boolean", "string"), ("char(4)", "string"),
    ("", "string"), (None, "string"), ("numeric(50,2)", "decimal(50,2)"),
]


def test_type_rules(spark):
    df = spark.createDataFrame([(t,) for t, _ in TYPE_CASES], "data_type string")
    got = [r[0] for r in df.select(T.resolve_type(F.col("data_type"))).collect()]
    assert got == [want for _, want in TYPE_CASES]


VALUE_CASES = [
    ("1.005", "decimal(38,2)", "1.01"), ("-1.005", "decimal(38,2)", "-1.01"), ("1e3", "decimal(38,2)", "1000.00"),
    (".5", "decimal(38,2)", "0.50"), ("+2", "decimal(38,2)", "2.00"), ("1,000", "decimal(38,2)", None),
    ("$5", "decimal(38,2)", None), ("inf", "decimal(38,2)", None), ("nan", "decimal(38,2)", None),
    (" 5", "decimal(38,2)", None), ("9" * 37, "decimal(38,2)", None), ("9" * 36, "decimal(38,2)", "9" * 36 + ".00"),
    ("99.995", "decimal(4,2)", None), ("2024-01-15", "date", "2024-01-15"), ("1/15/2024", "date", "2024-01-15"),
    ("01/15/2024", "date", "2024-01-15"), ("2024-02-30", "date", None), ("2024", "date", None),
    ("2024-01-15 junk", "date", None), ("31/12/2024", "date", None), ("2024-1-15", "date", None),
    ("2024-01-15 10:11:12", "timestamp_ntz", "2024-01-15 10:11:12"),
    ("2024-01-15 10:11:12.25", "timestamp_ntz", "2024-01-15 10:11:12.25"),
    ("1/15/2024 10:11:12", "timestamp_ntz", "2024-01-15 10:11:12"), ("2024-01-15", "timestamp_ntz", "2024-01-15 00:00:00"),
    ("2024-01-15T10:11:12", "timestamp_ntz", None), ("2024-01-15 25:00:00", "timestamp_ntz", None),
]


@pytest.mark.parametrize("text,type_name,want", VALUE_CASES)
def test_value_parsing(spark, text, type_name, want):
    df = spark.createDataFrame([(text,)], "v string")
    got = df.select(T.parse_value(F.col("v"), type_name).cast("string")).collect()[0][0]
    assert got == want
    ok, _ = REF.typed(text, type_name)
    assert ok == (want is not None)


def _catalog(spark, rows):
    return spark.createDataFrame(
        [(i + 2, "dbo", t, None, c, ty) for i, (t, c, ty) in enumerate(rows)],
        "line_no int, table_schema string, table_name string, ordinal_position string, column_name string, data_type string",
    )


def test_catalog_check_finds_defects(spark):
    cat = _catalog(spark, [
        ("A", "X", "numeric(39,2)"), ("A", "Y", "numeric(4,5)"), ("A", None, "text"), (None, "Z", "text"),
        ("A", "X", "text"), ("A", "x", "text"), ("B", "X", "numeric(38,2)"), (" A", "W", "numeric(38, 2)"),
    ])
    got = {(r.line_no, r.problem) for r in CAT.catalog_check(catalog_scan(cat)).collect()}
    assert got == {
        (2, "precision_over_38"), (3, "scale_over_precision"), (4, "missing_name"), (5, "missing_name"),
        (6, "duplicate_column"), (7, "case_collision"),
    }
    with pytest.raises(CAT.CatalogError):
        CAT.table_defs(catalog_scan(cat))


def test_valid_catalog_has_no_defects(spark, sf01):
    assert jobs.catalog_check_job(spark, sf01).count() == 0


def test_scattered_tables_are_gathered(spark):
    cat = _catalog(spark, [("A", "X", "text"), ("B", "Y", "date"), ("A", "Z", "numeric")])
    got = {r.table_name: (r.columns, r.types, r.n_columns) for r in CAT.table_columns(catalog_scan(cat)).collect()}
    assert got == {"A": (["X", "Z"], ["string", "decimal(38,6)"], 2), "B": (["Y"], ["date"], 1)}


def _as_csv(rows):
    def q(v):
        if v is None:
            return ""
        return f'"{v}"' if ("," in v or '"' in v) else v

    lines = [", ".join(f.upper() for f in CATALOG_FIELDS)]
    lines += [", ".join(q(getattr(r, f)) for f in CATALOG_FIELDS) for r in rows]
    return "\n".join(lines) + "\n"


def test_catalog_copy_round_trip(spark, sf01):
    scanned = catalog_scan(jobs.catalog_of(spark, sf01)).orderBy("line_no").collect()
    text = _as_csv(scanned)
    landing = spark.createDataFrame(
        [(7, "d", "INFORMATION_SCHEMA.csv", None, text)],
        "file_id bigint, drop_name string, file_name string, arrived_at timestamp_ntz, content string",
    )
    back = catalog_from_files(landing).orderBy("line_no").collect()
    assert [r.line_no for r in back] == list(range(2, len(scanned) + 2))

    def rstrip(v):
        return None if v is None else (v.rstrip() or None)

    assert [tuple(rstrip(getattr(r, f)) for f in CATALOG_FIELDS) for r in back] == [
        tuple(rstrip(getattr(r, f)) for f in CATALOG_FIELDS) for r in scanned
    ]


def test_catalog_copies_match_plain_reader(spark):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    landing = jobs.landing_of(spark, folder)
    want = set()
    for r in landing.where(F.col("file_name") == "INFORMATION_SCHEMA.csv").collect():
        line = 1
        header = None
        for rec in REF.split_records(r.content, skip_initial_space=True):
            if rec is not None and header is None:
                header = rec
            elif rec is not None:
                values = {h: (rec[i] if i < len(rec) else None) for i, h in reversed(list(enumerate(header)))}
                want.add((r.file_id, line, *[values.get(f.upper()) or None for f in CATALOG_FIELDS]))
            line += 1 + (0 if rec is None else sum(x.count("\n") for x in rec))
    got = {tuple(r) for r in catalog_from_files(landing).collect()}
    assert want and got == want


def test_values_that_end_in_a_line_break_fail(spark):
    from ledgerloom.functions import types as T

    row = spark.createDataFrame([("5\n", "2024-01-02\n", "2024-01-02 03:04:05\n")], "n string, d string, t string")
    kinds = ("decimal(38,2)", "date", "timestamp_ntz")
    assert row.select(*[T.parse_value(F.col(c), k) for c, k in zip("ndt", kinds)]).first() == (None, None, None)


def test_inspection_works_beside_a_defective_declaration(spark, tmp_path):
    from ledgerloom.plans import jobs

    # A made-up catalog with an impossible decimal, and one made-up file.
    spark.createDataFrame(
        [(2, "s", "RATES", "1", "CODE", "varchar"), (3, "s", "RATES", "2", "RATE", "numeric(50,2)")],
        "line_no int, table_schema string, table_name string, ordinal_position string, column_name string, data_type string",
    ).write.parquet(f"{tmp_path}/catalog_columns.parquet")
    spark.createDataFrame(
        [(1, "d", "RATES.csv", None, "CODE,RATE\na,NA\n")],
        "file_id bigint, drop_name string, file_name string, arrived_at timestamp_ntz, content string",
    ).write.parquet(f"{tmp_path}/landing_files.parquet")
    assert [r.fields for r in jobs.csv_scan_job(spark, str(tmp_path)).collect()] == [["a", "NA"]]
    assert [r.fields for r in jobs.normalize_nulls_job(spark, str(tmp_path)).collect()] == [["a", None]]
    assert jobs.row_shape_check_job(spark, str(tmp_path)).count() == 1
