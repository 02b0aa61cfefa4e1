"""The JVM-side CSV splitter against a plain reader, on hand-made texts and on
every received file of the test tables."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import csv_text
from ledgerloom.operators import files as FILES
from ledgerloom.plans import jobs
from tests import plain_csv as REF

TEXTS = [
    "",
    "\n",
    "A,B\n",
    "A,B",
    "A,B\n1,2\n",
    "A,B\r\n1,2\r\n3,4",
    "A,B\n\n1,2\n\n\n3,4\n\n",
    'A,B\n"x, y","say ""hi"""\n',
    'A,B\n"line one\nline two",2\n',
    'A,B\n"a\r\nb",2\r\n',
    "A,B\n1\n1,2,3\n",
    'A,B\n"",""\n,\n',
    "A,B\n a , b \n",
    'A,B\n"ab"cd,2\n',
    'A,B\n"unterminated,2\n3,4\n',
    "A,B\nx\ry,2\n",
    'A\n"' + "q," * 5000 + '"\n',
    "A\n" + "z" * 100000 + "\n",
]


@pytest.mark.parametrize("text", TEXTS)
def test_split_matches_plain_reader(spark, text):
    df = spark.createDataFrame([(text,)], "content string")
    lines = df.select(csv_text.split_lines(F.col("content")).alias("l")).collect()[0].l
    got = [None if line == "" else None for line in []]
    got = []
    for line in lines:
        if line == "":
            got.append(None)
        else:
            fields = spark.createDataFrame([(line,)], "r string").select(csv_text.split_fields(F.col("r"))).collect()[0][0]
            got.append(fields)
    assert got == REF.split_records(text)


def test_catalog_dialect_skips_spaces(spark):
    text = 'TABLE_NAME, COLUMN_NAME, DATA_TYPE\nCHECKING, STARTING_BALANCE, "NUMERIC(38,2)"\n'
    df = spark.createDataFrame([(text,)], "content string")
    lines = df.select(csv_text.split_lines(F.col("content"), skip_initial_space=True).alias("l")).collect()[0].l
    fields = [
        spark.createDataFrame([(x,)], "r string").select(csv_text.split_fields(F.col("r"), True)).collect()[0][0]
        for x in lines
    ]
    assert fields == REF.split_records(text, skip_initial_space=True)
    assert fields[1] == ["CHECKING", "STARTING_BALANCE", "NUMERIC(38,2)"]


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_scan_and_shapes_match_plain_reader(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    landing = jobs.landing_of(spark, folder)
    kept = {
        r.file_id: r.content
        for r in landing.select("file_id", "file_name", "content").collect()
        if r.file_name.lower().endswith(".csv") and r.file_name != "INFORMATION_SCHEMA.csv"
    }
    want_scan, want_shape = set(), set()
    for fid, text in kept.items():
        header, records, blank = REF.parse_file(text)
        for i, rec in enumerate(records, 1):
            want_scan.add((fid, i, tuple(rec), len(rec)))
        if header is not None:
            n = len(header)
            want_shape.add((
                fid, n, len(records), sum(len(r) < n for r in records), sum(len(r) > n for r in records), blank,
            ))
    got_scan = {(r.file_id, r.row_no, tuple(r.fields), r.n_fields) for r in jobs.csv_scan_job(spark, folder).collect()}
    got_shape = {tuple(r) for r in jobs.row_shape_check_job(spark, folder).collect()}
    assert got_scan == want_scan
    assert got_shape == want_shape


def test_null_tokens_are_exact(spark):
    rows = [(1, 1, ["", "NA", " NA", "Null", "null", "None", "n/a", "x"])]
    df = spark.createDataFrame(rows, "file_id bigint, row_no int, fields array<string>")
    out = FILES.normalize_nulls(df).collect()[0]
    assert out.fields == [None, None, " NA", "Null", None, None, None, "x"]
    assert out.null_fields == 5


@pytest.mark.parametrize("skip", [False, True])
def test_random_texts_match_plain_reader(spark, skip):
    import random

    rng = random.Random(7)
    alphabet = ['a', 'b', ',', '"', '""', '\n', '\r\n', '\r', ' ', '\t', 'NA']
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60))) for _ in range(2000)]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, content string")
    lines = df.select("i", csv_text.split_lines(F.col("content"), skip).alias("lines"))
    parsed = lines.select(
        "i",
        F.transform("lines", lambda r: F.when(r == "", F.lit(None)).otherwise(csv_text.split_fields(r, skip))).alias("recs"),
    )
    got = {r.i: [None if x is None else list(x) for x in r.recs] for r in parsed.collect()}
    want = {i: REF.split_records(t, skip_initial_space=skip) for i, t in enumerate(texts)}
    bad = [(t, got[i], want[i]) for i, t in enumerate(texts) if got[i] != want[i]]
    assert not bad, repr(bad[:3])


@pytest.mark.parametrize(
    ("text", "records"),
    [
        ('h\n"ab"cd,x\n', [["h"], ["abcd", "x"]]),
        ('h\n"a\nb"c\n', [["h"], ["a\nbc"]]),
        ('h\n"say ""hi""" there\n', [["h"], ['say "hi" there']]),
        ('h\n"cut, off\nhere', [["h"], ["cut, off\nhere"]]),
    ],
)
def test_text_around_closing_quotes(spark, text, records):
    lines = csv_text.split_lines(F.col("t"))
    parsed = spark.createDataFrame([(text,)], "t string").select(
        F.transform(lines, lambda r: csv_text.split_fields(r)).alias("r"),
        csv_text.has_open_quote(F.element_at(lines, -1)).alias("cut"),
    ).first()
    assert parsed["r"] == records
    assert parsed["cut"] == text.endswith("here")
