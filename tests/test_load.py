"""Loads: audit statuses, table contents, refresh, append and verification rules."""

from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.catalog import CatalogError, table_defs
from ledgerloom.plans import jobs
from ledgerloom.plans import load as LOAD
from ledgerloom.sources.catalog import catalog_scan
from tests import plain_csv as REF

CATALOG_SCHEMA = (
    "line_no int, table_schema string, table_name string, ordinal_position string, column_name string, data_type string"
)
LANDING_SCHEMA = "file_id bigint, drop_name string, file_name string, arrived_at timestamp_ntz, content string"


def _catalog(spark, rows):
    return spark.createDataFrame(
        [(i + 2, "dbo", t, None, c, ty) for i, (t, c, ty) in enumerate(rows)], CATALOG_SCHEMA
    )


def _landing(spark, files):
    import datetime as dt

    base = dt.datetime(2025, 1, 1, 8, 0, 0)
    return spark.createDataFrame(
        [(i, drop, name, base + dt.timedelta(minutes=i), text) for i, (drop, name, text) in enumerate(files)],
        LANDING_SCHEMA,
    )


SMALL_CATALOG = [
    ("T", "ID", "numeric(38,2)"),
    ("T", "NAME", "varchar(10)"),
    ("T", "DAY", "date"),
    ("EMPTY", "VAL", "numeric"),
    ("NOTES", "TS", "timestamp"),
    ("NOTES", "P", "integer"),
]

# Landing files made up for the test, one per edge case.
SMALL_FILES = [
    ("d1", "T.csv", "ID,NAME,DAY\n1.005,a,2024-01-15\n-1.005,b,01/15/2024\n1e3,NA,\n"),
    ("d1", "T.CSV", "NAME,DAY,ID,EXTRA\nx,2024-02-29,4,9\n\ny,,5,9\n"),
    ("d1", "notes.txt", "not a table"),
    ("d1", "U.csv", "A\n1\n"),
    ("d1", "NOTES.csv", 'TS,P\n2024-01-15 10:11:12,3\n"2024-01-15",007\n'),
    ("d2", "T.csv", "ID,NAME\n1,a\n"),
    ("d2", "T.csv", "id,NAME,DAY\n1,a,2024-01-01\n"),
    ("d2", "T.csv", "ID,NAME,DAY\n1,000.00,a,2024-01-01\n"),
    ("d2", "T.csv", "ID,NAME,DAY\n\"1,000\",a,2024-01-01\n"),
    ("d2", "T.csv", "ID,NAME,DAY\n$5,a,2024-01-01\n"),
    ("d2", "T.csv", "ID,NAME,DAY\ninf,a,2024-01-01\n"),
    ("d2", "T.csv", "ID,NAME,DAY\n1,a,2024-02-30\n"),
    ("d2", "T.csv", "ID,NAME,DAY\n1,a,2024\n"),
    ("d2", "T.csv", "ID,NAME,DAY\n" + "9" * 37 + ",a,2024-01-01\n"),
    ("d2", "T.csv", "ID,NAME,DAY\n"),
    ("d2", "T.csv", ""),
    ("d2", "T.csv", 'ID,NAME,DAY,NAME\n7,"q,""r""\ns",2024-03-01,z\n8\n'),
    ("d2", "INFORMATION_SCHEMA.csv", "TABLE_NAME, COLUMN_NAME, DATA_TYPE\n"),
]


@pytest.fixture(scope="module")
def small(spark):
    catalog = _catalog(spark, SMALL_CATALOG)
    landing = _landing(spark, SMALL_FILES)
    return catalog, landing


def _tables(defs):
    return {d.name: (list(d.columns), list(d.types)) for d in defs}


def _audit_tuples(df):
    return Counter(
        (r.file_id, r.drop_name, r.file_name, r.table_name, r.status, tuple(r.missing_columns),
         tuple(r.extra_columns), r.rows_read, r.rows_written)
        for r in df.collect()
    )


def test_small_backfill_matches_plain_reader(spark, small):
    catalog, landing = small
    loader = LOAD.Loader.create(spark, catalog, "t_small")
    audit = LOAD.load_all_drops(loader, landing)
    files = [(r.file_id, r.drop_name, r.file_name, r.content) for r in landing.collect()]
    want_audit, want_tables = REF.load_files(files, _tables(loader.defs))
    assert _audit_tuples(audit) == Counter(want_audit)
    for d in loader.defs:
        assert Counter(tuple(r) for r in loader.table(d.name).collect()) == Counter(want_tables[d.name])


def test_small_backfill_expected_values(spark, small):
    catalog, landing = small
    loader = LOAD.Loader.create(spark, catalog, "t_small_values")
    audit = {r.file_id: r.status for r in LOAD.load_all_drops(loader, landing).collect()}
    assert audit[0] == "loaded" and audit[1] == "loaded" and audit[4] == "loaded"
    assert audit[3] == "unknown_table"
    assert audit[5] == "missing_columns" and audit[6] == "missing_columns"
    assert audit[7] == "unreadable"  # an over-long row
    assert all(audit[i] == "invalid_values" for i in (8, 9, 10, 11, 12, 13))
    assert audit[14] == "loaded" and audit[15] == "unreadable"
    assert 2 not in audit and 17 not in audit
    rows = sorted(loader.table("T").collect(), key=lambda r: (r.ID is None, r.ID))
    values = [(r.ID, r.NAME, r.DAY) for r in rows]
    import datetime as dt

    assert (Decimal("1.01"), "a", dt.date(2024, 1, 15)) in values
    assert (Decimal("-1.01"), "b", dt.date(2024, 1, 15)) in values
    assert (Decimal("1000.00"), None, None) in values
    assert (Decimal("7.00"), 'q,"r"\ns', dt.date(2024, 3, 1)) in values
    assert (Decimal("8.00"), None, None) in values
    notes = {tuple(r) for r in loader.table("NOTES").collect()}
    assert (dt.datetime(2024, 1, 15, 10, 11, 12), "3") in notes
    assert (dt.datetime(2024, 1, 15), "007") in notes
    assert loader.table("EMPTY").count() == 0
    assert [f.dataType.simpleString() for f in loader.table("T").schema] == ["decimal(38,2)", "string", "date"]


def test_full_refresh_is_idempotent_and_lists_idle_tables(spark, small):
    catalog, landing = small
    loader = LOAD.Loader.create(spark, catalog, "t_refresh")
    first = _audit_tuples(LOAD.full_refresh(loader, landing, "d1"))
    t1 = Counter(tuple(r) for r in loader.table("T").collect())
    second = _audit_tuples(LOAD.full_refresh(loader, landing, "d1"))
    t2 = Counter(tuple(r) for r in loader.table("T").collect())
    assert first == second and t1 == t2
    idle = [a for a in first if a[4] == "no_file"]
    assert idle == [(None, "d1", None, "EMPTY", "no_file", (), (), 0, 0)]


def test_load_directory_accumulates(spark, small):
    catalog, landing = small
    loader = LOAD.Loader.create(spark, catalog, "t_dir")
    loader.recreate_tables()
    LOAD.load_directory(loader, landing, "d1")
    once = loader.table("T").count()
    LOAD.load_directory(loader, landing, "d1")
    assert loader.table("T").count() == 2 * once == 10


def test_append_twice_and_verify(spark, small):
    catalog, landing = small
    loader = LOAD.Loader.create(spark, catalog, "t_append")
    rows = {r.table_name: (r.rows_once, r.rows_twice) for r in LOAD.append_twice(loader, landing, "d1").collect()}
    assert rows == {"T": (5, 10), "EMPTY": (0, 0), "NOTES": (2, 4)}
    loader2 = LOAD.Loader.create(spark, catalog, "t_verify")
    checks = [tuple(r) for r in LOAD.verify_row_counts(loader2, landing, "d1").orderBy("file_id").collect()]
    assert checks == [(0, "T", 3, 0, 3, True), (1, "T", 2, 3, 5, True), (4, "NOTES", 2, 0, 2, True)]


def test_a_table_that_lacks_rows_fails_the_load(spark, small):
    catalog, landing = small
    loader = LOAD.Loader.create(spark, catalog, "t_short")
    loader.recreate_tables()
    staged = loader.stage(landing.where("drop_name = 'd1'"))
    with pytest.raises(LOAD.RowCountError, match="table T grew by 5 rows instead of 7"):
        more = F.when(F.col("table_name") == "T", 1).otherwise(0)
        loader.write(staged.withColumn("rows_read", F.col("rows_read") + more))


def test_recreate_leaves_other_tables_alone(spark, small):
    catalog, _ = small
    loader = LOAD.Loader.create(spark, catalog, "t_recreate")
    spark.sql(f"CREATE TABLE `{loader.database}`.`OTHER` (x INT) USING parquet")
    spark.sql(f"INSERT INTO `{loader.database}`.`OTHER` VALUES (1)")
    loader.recreate_tables()
    loader.recreate_tables()
    described = [tuple(r) for r in loader.describe().collect()]
    assert ("T", 0, "ID", "decimal(38,2)", 0) in described
    assert ("NOTES", 0, "TS", "timestamp_ntz", 0) in described
    assert spark.table(f"`{loader.database}`.`OTHER`").count() == 1


def test_quarantine_rerun_adds_nothing(spark, small, tmp_path):
    catalog, landing = small
    loader = LOAD.Loader.create(spark, catalog, "t_quarantine")
    folder = f"{loader.work_dir}/quarantine"
    first = Counter(tuple(r) for r in LOAD.quarantine_rejected_files(loader.stage(landing), folder).collect())
    second = Counter(tuple(r) for r in LOAD.quarantine_rejected_files(loader.stage(landing), folder).collect())
    assert first == second
    contents = {r.file_id: r.content for r in landing.collect()}
    assert all(contents[k[0]] == k[4] for k in first)
    assert {k[0] for k in first} == {3, 5, 6, 7, 8, 9, 10, 11, 12, 13, 15}


def test_backfill_matches_plain_reader_on_landing_table(spark, sf01):
    landing = jobs.landing_of(spark, sf01)
    loader = LOAD.Loader.create(spark, jobs.catalog_of(spark, sf01), "t_backfill")
    audit = LOAD.load_all_drops(loader, landing)
    files = [(r.file_id, r.drop_name, r.file_name, r.content) for r in landing.collect()]
    want_audit, want_tables = REF.load_files(files, _tables(loader.defs))
    assert _audit_tuples(audit) == Counter(want_audit)
    for d in loader.defs:
        got = Counter(tuple(r) for r in loader.table(d.name).collect())
        assert got == Counter(want_tables[d.name]), d.name


def test_drift_reload_follows_new_catalog(spark, sf01):
    landing = jobs.landing_of(spark, sf01)
    catalog = jobs.catalog_of(spark, sf01)
    drop = jobs.first_drop(landing)
    out = {r.table_name: (r.columns, r.row_count) for r in jobs.drift_reload_job(spark, sf01).collect()}
    assert out["ACCOUNTS"][0] == ["CREATION_DATE", "ACCOUNT_GUID", "MEMBER_GUID"]
    assert out["MEMBERS"][0] == ["MEMBER_GUID", "FIRST_NAME", "LAST_NAME"]
    assert out["TRANSACTIONS"][0] == ["ACCOUNT_GUID", "TRANSACTION_AMOUNT", "POST_DATE", "MEMO"]
    assert out["TRANSACTIONS"][1] == 0
    # ACCOUNTS keeps the rows it had under the original catalog.
    loader = LOAD.Loader.create(spark, catalog, "t_drift_base")
    audit = LOAD.full_refresh(loader, landing, drop)
    assert out["ACCOUNTS"][1] == loader.table("ACCOUNTS").count()
    assert audit.where(F.col("status") == "loaded").count() > 0


def test_defective_catalog_stops_load(spark, odd):
    with pytest.raises(CatalogError):
        table_defs(catalog_scan(jobs.catalog_of(spark, odd)))


def test_fill_missing_loads_absent_columns_as_null(spark, small):
    catalog, landing = small
    loader = LOAD.Loader.create(spark, catalog, "t_fill", fill_missing=True)
    audit = {r.file_id: (r.status, r.missing_columns) for r in LOAD.load_all_drops(loader, landing).collect()}
    assert audit[5] == ("loaded", ["DAY"])
    assert audit[6] == ("loaded", ["ID"])
    rows = {tuple(r) for r in loader.table("T").collect()}
    assert (Decimal("1.00"), "a", None) in rows


def test_load_without_catalog_creates_text_tables(spark, tmp_path):
    from ledgerloom.plans import warehouse as W

    files = [
        ("d", "A.csv", "ID,NAME\n007,x\nNA,y\n"),
        ("d", "A.csv", "NAME,ID,NEW\nz,8,1\n"),
        ("d", "B.csv", "V\n1\n2\n"),
        ("d", "C.csv", ""),
        ("d", "B.csv", "V\n1,2\n"),
    ]
    landing = _landing(spark, files)
    database = "t_no_catalog"
    W.create_database(spark, database, str(tmp_path / "db"))
    audit = {r.file_id: (r.status, r.rows_written) for r in LOAD.load_without_catalog(spark, landing, database, str(tmp_path)).collect()}
    assert audit == {0: ("loaded", 2), 1: ("loaded", 1), 2: ("loaded", 2), 3: ("unreadable", 0), 4: ("unreadable", 0)}
    a = spark.table(f"{database}.A")
    assert a.columns == ["ID", "NAME", "NEW"]
    assert {tuple(r) for r in a.collect()} == {("007", "x", None), (None, "y", None), ("8", "z", "1")}
    # A second load appends to the existing tables by header name.
    LOAD.load_without_catalog(spark, _landing(spark, [("e", "B.csv", "V,W\n3,4\n")]), database, str(tmp_path))
    assert sorted(r.V for r in spark.table(f"{database}.B").collect()) == ["1", "2", "3"]


def test_extra_date_formats_are_opt_in(spark, small):
    catalog, _ = small
    landing = _landing(spark, [("d", "T.csv", "ID,NAME,DAY\n1,a,15.01.2024\n")])
    strict = LOAD.Loader.create(spark, catalog, "t_dates_strict")
    assert [r.status for r in LOAD.load_all_drops(strict, landing).collect()] == ["invalid_values"]
    loose = LOAD.Loader.create(spark, catalog, "t_dates_loose", date_formats=("dd.MM.yyyy",))
    assert [r.status for r in LOAD.load_all_drops(loose, landing).collect()] == ["loaded"]
    import datetime as dt

    assert loose.table("T").collect()[0].DAY == dt.date(2024, 1, 15)


def test_staged_files_are_read_back_a_few_at_a_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(LOAD, "STAGED_BYTES", 1 << 20)
    # Made-up files of about 1 MB each, whose rows do not repeat.
    lines = F.concat_ws("\n", F.transform(F.sequence(F.lit(1), F.lit(15_000)), lambda k: F.concat(k, F.lit(","), F.md5(F.concat_ws("-", k, "id").cast("binary")), F.lit(",1,2"))))
    landing = spark.range(32).coalesce(1).select(
        F.col("id").alias("file_id"), F.lit("d").alias("drop_name"), F.lit("P.csv").alias("file_name"),
        F.lit(None).cast("timestamp_ntz").alias("arrived_at"), F.concat(F.lit("A,B,C,D\n"), lines).alias("content"),
    )
    loader = LOAD.Loader.create(spark, _catalog(spark, [("P", c, "varchar") for c in "ABCD"]), "pieces")
    staged = loader.stage(landing, f"{tmp_path}/staged")
    assert staged.where("status = 'loaded'").agg(F.count("*"), F.sum("rows_read")).first() == (32, 32 * 15_000)
    files = [pq.ParquetFile(path).metadata for path in (tmp_path / "staged").rglob("*.parquet")]
    assert max(f.row_group(k).num_rows for f in files for k in range(f.num_row_groups)) <= 2
