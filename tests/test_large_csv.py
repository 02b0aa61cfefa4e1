"""CSV files read in pieces: the same records wherever the file is divided, accepted whole or not at all."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import csv_text
from ledgerloom.plans.large_files import load_large_file
from ledgerloom.plans.load import Loader
from ledgerloom.sources.large_csv import read_large_csv

CATALOG = "line_no int, table_schema string, table_name string, ordinal_position string, column_name string, data_type string"
PIECES = ['"', '""', ",", "\n", "\r\n", "é", "x", "yz", '"a\nb"', ',"q",', "\r"]


@pytest.fixture
def small_blocks(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def write(path, text):
    path.write_bytes(text.encode())
    return str(path)


@pytest.mark.parametrize("seed", range(3))
def test_records_do_not_depend_on_where_the_file_is_divided(spark, tmp_path, small_blocks, seed):
    rnd = random.Random(seed)
    # Made-up text with stray quotes, and a last quoted field that is closed.
    text = "A,B\n" + "".join(rnd.choice(PIECES) for _ in range(300))
    rows = spark.createDataFrame([(text,), (text + '"\nend',)], "t string").select(
        "t", csv_text.split_lines(F.col("t")).alias("lines"))
    text, lines = next((r.t, r.lines) for r in rows.collect() if not r.t.endswith("\r") and not cut_off(spark, r.lines[-1]))
    path = write(tmp_path / "T.csv", text)
    for size in (40, 10**6):
        small_blocks(size)
        got = read_large_csv(spark, path, f"{tmp_path}/work-{size}").orderBy("block", "line").collect()
        assert [r.record for r in got] == [line for line in lines if line]
        assert not any(r.cut_off for r in got)


def cut_off(spark, record):
    return spark.createDataFrame([(record,)], "r string").select(csv_text.has_open_quote(F.col("r"))).first()[0]


def test_only_the_first_line_of_a_cut_off_record_is_kept(spark, tmp_path, small_blocks):
    small_blocks(16)
    path = write(tmp_path / "T.csv", 'A,B\n1,2\n3,"open\n' + "more text\n" * 20)
    got = read_large_csv(spark, path, f"{tmp_path}/work").orderBy("block", "line").collect()
    assert [(r.record, r.cut_off) for r in got] == [("A,B", False), ("1,2", False), ('3,"open', True)]


GOOD = 'B,A,C\r\n1.5,"x\r\ny",\r\n\r\n,NA\r\n'


@pytest.mark.parametrize("name, text, status, rows", [
    ("T.csv", GOOD, "loaded", 2),
    ("T.csv", GOOD + "1,2,3,4\n", "unreadable", 0),
    ("T.csv", GOOD + "many,x,\n", "invalid_values", 3),
    ("T.csv", GOOD + '2,"x', "unreadable", 0),
    ("T.csv", "A\n1\n", "missing_columns", 1),
    ("T.csv", "A,B\n", "loaded", 0),
    ("T.csv", "", "unreadable", 0),
    ("U.csv", GOOD, "unknown_table", 2),
])
def test_a_large_file_is_loaded_whole_or_not_at_all(spark, tmp_path, small_blocks, name, text, status, rows):
    small_blocks(16)
    catalog = spark.createDataFrame([(2, None, "T", "1", "A", "varchar"), (3, None, "T", "2", "B", "numeric(10,2)")], CATALOG)
    loader = Loader.create(spark, catalog, "large")
    loader.recreate_tables()
    audit = load_large_file(loader, write(tmp_path / name, text)).first()
    assert (audit.status, audit.rows_read, audit.rows_written) == (status, rows, rows if status == "loaded" else 0)
    loaded = {(r.A, None if r.B is None else float(r.B)) for r in loader.table("T").collect()}
    assert loaded == ({("x\r\ny", 1.5), (None, None)} if status == "loaded" and rows else set())
