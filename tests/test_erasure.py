"""Erasing members from ledger tables and received files."""

from pyspark.sql import functions as F

from ledgerloom.operators import ledger as L
from ledgerloom.plans import erasure, jobs
from ledgerloom.sources.tables import Ledger, read_ledger
from tests import plain_csv
from tests.test_ledger_rules import make_ledger
from tests.test_load import _landing

# Files made up for the test; "ann" and "bo" are erased.
FILES = [
    ("d", "T.csv", 'ID,WHO\r\n1,ANN\r\n\r\n2,"bo"\r\n3,annie\r\n4,"ann,bo"'),
    ("d", "NOTES.csv", 'ann,TEXT\n"x\ny",ann\nann\nlast,"ann\n'),
    ("d", "T.csv", "ID,WHO\n1,cy\n"),
    ("d", "notes.txt", "ann\nann\n"),
    ("d", "T.csv", ""),
    ("d", "INFORMATION_SCHEMA.csv", "A\nann\n"),
]


def test_erases_whole_records_only(spark, tmp_path):
    ledger = make_ledger(
        spark, members=[("Ann", "A", "A"), ("Ann", "A", "A"), ("cy", "C", "C"), (None, "N", "N")],
        accounts=[("joint", "ann"), ("joint", "cy"), ("own", "BO"), ("lost", None)], checking=[("own", 5)], loans=[], transactions=[])
    guids = spark.createDataFrame([("ann",), ("Bo",), (None,), ("ann",)], "member_guid string")
    report = erasure.erase_members(ledger, _landing(spark, FILES), guids, f"{tmp_path}/a")
    assert {tuple(r) for r in report.collect()} == {
        ("members", None, 2, 2), ("accounts", None, 2, 2), ("landing_files", 0, 2, 2), ("landing_files", 1, 2, 1)}
    changed = {r.file_id: r.content for r in spark.read.parquet(f"{tmp_path}/a/landing_files").collect()}
    assert changed == {0: 'ID,WHO\r\n\r\n3,annie\r\n4,"ann,bo"', 1: 'ann,TEXT\nlast,"ann\n'}
    nobody = erasure.erase_members(ledger, _landing(spark, FILES), guids.limit(0), f"{tmp_path}/b")
    assert {tuple(r) for r in nobody.collect()} == {("members", None, 0, 4), ("accounts", None, 0, 4)}


def test_received_files_match_a_plain_reader(spark, sf001, tmp_path):
    ledger, landing = read_ledger(spark, sf001), jobs.landing_of(spark, sf001)
    guids = ledger.members.where(F.col("dob") < F.lit(jobs.ERASE_BORN_BEFORE)).select("member_guid")
    report = erasure.erase_members(ledger, landing, guids, f"{tmp_path}/a").collect()
    listed = {r.member_guid.lower() for r in guids.collect() if r.member_guid}
    want = {}
    for r in landing.collect():
        if r.file_name.lower().endswith(".csv") and r.file_name != "INFORMATION_SCHEMA.csv":
            data = [x for x in plain_csv.split_records(r.content) if x is not None][1:]
            hits = sum(any(f.lower() in listed for f in x) for x in data)
            if hits:
                want[r.file_id] = (hits, len(data) - hits)
    assert want and {r.file_id: (r.rows_removed, r.rows_left) for r in report if r.source == "landing_files"} == want

    # Erasing again from what was written removes nothing, and the totals are the same.
    changed = spark.read.parquet(f"{tmp_path}/a/landing_files").select(*landing.columns)
    now = landing.join(changed, "file_id", "left_anti").select(*landing.columns).unionByName(changed)
    left = Ledger(**{**vars(ledger), **{t: spark.read.parquet(f"{tmp_path}/a/{t}") for t in ("members", "accounts")}})
    again = erasure.erase_members(left, now, guids, f"{tmp_path}/b").collect()
    assert {(r.source, r.rows_removed) for r in again} == {("members", 0), ("accounts", 0)}
    assert L.total_assets(left).collect() == L.total_assets(ledger).collect()
