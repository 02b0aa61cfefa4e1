"""Salvaging single records, drafting catalogs and aging debts, on small made-up files and ledgers."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerloom.operators import catalog_draft, history
from ledgerloom.plans import jobs, salvage
from ledgerloom.plans import load as LOAD
from ledgerloom.plans import warehouse as W
from ledgerloom.sources import landing as LANDING
from ledgerloom.sources.csv_folders import read_catalog_file
from tests.compare import rows_of_spark
from tests.test_ledger_rules import make_ledger
from tests.test_load import SMALL_CATALOG, _catalog, _landing

FILES = [
    ("d", "T.csv", "ID,NAME,DAY\n1,a,2024-01-01\n$5,b,nope\n2,c,2024-01-02,extra\n3,NA,\n"),
    ("d", "T.csv", "ID,NAME,DAY\n4,good,2024-01-01\n"),
    ("d", "T.csv", "NAME,DAY,ID\nz,2024-02-30,7\nz,2024-02-28,7\nz,2024-02-28,7\n"),
    ("d", "T.csv", "ID,NAME\n1,a,b\n"),  # lacks a column
    ("d", "T.csv", 'ID,NAME,DAY\nx,"cut off\n'),
    ("d", "U.csv", "A\n1,2\n"),
]
BAD = [
    (0, 2, "T", ("$5", "b", "nope"), False, ("ID", "DAY")),
    (0, 3, "T", ("2", "c", "2024-01-02", "extra"), True, ()),
    (2, 1, "T", ("z", "2024-02-30", "7"), False, ("DAY",)),
]


@pytest.fixture
def loader(spark):
    loader = LOAD.Loader.create(spark, _catalog(spark, SMALL_CATALOG), "test_salvage")
    loader.recreate_tables()
    return loader


def test_good_records_load_once(spark, loader, tmp_path):
    landing = _landing(spark, FILES)
    for _ in range(2):
        bad = salvage.salvage_rejected_files(loader, landing, f"{tmp_path}/salvage")
        assert dict(rows_of_spark(bad)) == {row: 1 for row in BAD}
        assert sorted((int(r.ID), r.NAME) for r in loader.table("T").collect()) == [(1, "a"), (3, None), (7, "z"), (7, "z")]
    later = _landing(spark, [*FILES, ("e", "T.csv", "ID,NAME,DAY\n8,x,2024-01-01\ny,x,2024-01-01\n")])
    assert salvage.salvage_rejected_files(loader, later, f"{tmp_path}/salvage").count() == 4
    assert loader.table("T").count() == 5


@pytest.mark.parametrize("append_done", [True, False])
def test_a_stopped_run_is_completed(spark, loader, tmp_path, monkeypatch, append_done):
    append = W.append_rows

    def stop(*args):
        if append_done:
            append(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as broken, pytest.raises(KeyboardInterrupt):
        broken.setattr(W, "append_rows", stop)
        salvage.salvage_rejected_files(loader, _landing(spark, FILES), f"{tmp_path}/salvage")
    bad = salvage.salvage_rejected_files(loader, _landing(spark, FILES), f"{tmp_path}/salvage")
    assert bad.count() == 3 and loader.table("T").count() == 4


def test_records_add_up(spark, sf001):
    bad = jobs.salvage_rejected_files_job(spark, sf001).select("file_id", "row_no").collect()
    inspected = jobs.enforce_types_job(spark, sf001).where("bad > 0").select("file_id").distinct()
    assert {r.file_id for r in inspected.collect()} <= {r.file_id for r in bad} and len(bad) == len(set(bad))


DRAFT_FILES = [
    ("d", "A.csv", "ID,DAY,AT,AMOUNT,CODE,,ID,NONE\n" + "\n".join(
        f"{i},2024-01-{1 + i % 28:02d},2024-01-02 10:00:0{i % 10},{i}.5,00{i},x,dup,NA" for i in range(39)) + "\n,oops,2024-01-02,1.25e-1,7,,,\n"),
    ("d", "A.csv", "DAY,ID\n1/2/2024,5\n"),
    ("d", "A.csv", "DAY,ID\n1/2/2024,5,6\n"),
    ("d", "B.csv", "X,Y\n1,2\n"),
    ("d", "B.csv", "Y,X\nb,1\n"),
    ("d", "C.csv", ""),
]


def test_draft_catalog(spark, tmp_path):
    tables = spark.createDataFrame([], "table_name string, columns array<string>, types array<string>")
    landing = _landing(spark, DRAFT_FILES)
    draft = catalog_draft.draft_catalog(LANDING.parse_files(LANDING.discover_files(landing, tables)), f"{tmp_path}/work")
    assert dict(rows_of_spark(draft)) == {row: 1 for row in [
        ("A", "ID", 1, "NUMERIC(38,0)", 0), ("A", "DAY", 2, "DATE", 1), ("A", "AT", 3, "TIMESTAMP", 0),
        ("A", "AMOUNT", 4, "NUMERIC(38,3)", 0), ("A", "CODE", 5, "VARCHAR", 0), ("A", "NONE", 6, "VARCHAR", 0),
        ("B", "X", 1, "NUMERIC(38,0)", 0), ("B", "Y", 2, "VARCHAR", 0),
    ]}
    # The written draft serves as the catalog of a load.
    catalog_draft.write_catalog_file(draft, f"{tmp_path}/catalog.csv")
    loader = LOAD.Loader.create(spark, read_catalog_file(spark, f"{tmp_path}/catalog.csv"), "test_draft")
    audit = {r.file_id: r.status for r in LOAD.load_all_drops(loader, landing).collect()}
    assert audit == {0: "invalid_values", 1: "missing_columns", 2: "unreadable", 3: "loaded", 4: "loaded", 5: "unreadable"}


def test_delinquency_aging(spark):
    day = dt.date
    ledger = make_ledger(
        spark, members=[], accounts=[],
        checking=[("never", -5), ("zero", 10), ("idle", -1), ("late", 1), ("fine", 3), ("twice", 10), ("twice", 10), (None, -9), ("gone", None)],
        loans=[("paid", 10), ("open", 10), ("untouched", 7), ("fees", 5), ("over", 1)],
        transactions=[
            ("never", 4, day(2024, 1, 5)), ("never", -4, day(2024, 1, 6)),
            ("zero", -20, day(2024, 1, 1)), ("zero", 10, day(2024, 2, 1)), ("zero", -1, day(2024, 3, 1)), ("zero", -1, day(2024, 4, 1)),
            ("late", -3, day(2024, 5, 2)), ("late", -3, day(2024, 5, 1)), ("late", -3, None), ("late", 99, day(2025, 1, 1)),
            ("fine", -3, day(2024, 5, 1)), ("twice", -6, day(2024, 6, 1)),
            ("paid", 10, day(2024, 1, 1)), ("open", 4, day(2024, 1, 1)), ("open", -1, day(2024, 2, 1)), ("open", None, day(2024, 3, 1)),
            ("fees", -2, day(2024, 1, 1)), ("over", 2, day(2024, 1, 1)),
        ],
    )
    rows = history.delinquency_aging(ledger, day(2024, 12, 31)).collect()
    assert {(r.account_guid, r.amount_due, r.since) for r in rows} == {
        ("never", Decimal(5), None), ("zero", Decimal(2), day(2024, 3, 1)), ("idle", Decimal(1), None),
        ("late", Decimal(5), day(2024, 5, 1)), ("twice", Decimal(2), day(2024, 6, 1)),
        ("open", Decimal(7), day(2024, 1, 1)), ("untouched", Decimal(7), None), ("fees", Decimal(7), None),
    }
    assert {r.account_guid: r.days for r in rows}["zero"] == 305
