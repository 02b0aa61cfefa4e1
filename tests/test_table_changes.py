"""Taking drops back and following a changed catalog, on small made-up files and on the landing area."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.catalog import table_defs
from ledgerloom.plans import jobs, table_changes
from ledgerloom.plans import load as LOAD
from ledgerloom.plans import warehouse as W
from ledgerloom.sources.catalog import catalog_scan
from tests.compare import rows_of_spark
from tests.test_load import _catalog, _landing

CATALOG = [("T", "ID", "numeric(38,2)"), ("T", "NAME", "varchar"), ("U", "CODE", "varchar"), ("V", "DAY", "date")]
FILES = [
    ("a", "T.csv", "ID,NAME\n1,x\n1,x\n2,NA\n3,only a\n"),
    ("b", "T.csv", "ID,NAME\n1,x\n2,NA\n4,only b\n"),
    ("b", "U.csv", "CODE\n007\n12.345\n"),
    ("a", "T.csv", "ID,NAME\n2,NA\nbad,z\n"),  # rejected: adds nothing
    ("a", "T.csv", "ID,NAME\n2,NA\n"),  # late file of the same drop
]


@pytest.fixture
def loaded(spark):
    loader = LOAD.Loader.create(spark, _catalog(spark, CATALOG), "test_changes")
    loader.recreate_tables()
    staged = loader.stage(_landing(spark, FILES))
    loader.write(staged)
    return loader, staged


def _rows(loader, name):
    return Counter(tuple(r) for r in loader.table(name).collect())


def test_a_drop_is_withdrawn_once(spark, loaded):
    loader, staged = loaded
    everything = _rows(loader, "T")
    report = table_changes.withdraw_drop(loader, staged, "a", "first")
    assert {tuple(r) for r in report.collect()} == {("T", 8, 5, 3), ("U", 2, 0, 2), ("V", 0, 0, 0)}
    others = Counter({(Decimal(1), "x"): 1, (Decimal(2), None): 1, (Decimal(4), "only b"): 1})
    assert _rows(loader, "T") == others
    again = table_changes.withdraw_drop(loader, staged, "a", "first")
    assert {r.rows_removed for r in again.collect()} == {0} and _rows(loader, "T") == others

    reloaded = loader.stage(_landing(spark, FILES).where("drop_name = 'a'"))
    loader.write(reloaded)
    assert _rows(loader, "T") == everything
    table_changes.withdraw_drop(loader, reloaded, "a", "second")
    table_changes.withdraw_drop(loader, staged, "b", "first")
    assert not _rows(loader, "T") and not _rows(loader, "U")


def test_a_stopped_withdrawal_is_completed(loaded, monkeypatch):
    loader, staged = loaded
    switch = W.switch_location

    def stop_at_second_table(spark, database, table, folder):
        if table == "U":
            raise KeyboardInterrupt
        switch(spark, database, table, folder)

    with monkeypatch.context() as broken, pytest.raises(KeyboardInterrupt):
        broken.setattr(W, "switch_location", stop_at_second_table)
        table_changes.withdraw_drop(loader, staged, "b", "first")
    assert loader.row_counts() == {"T": 5, "U": 2, "V": 0}
    table_changes.withdraw_drop(loader, staged, "b", "first")
    assert loader.row_counts() == {"T": 5, "U": 0, "V": 0}


def test_withdrawal_equals_a_load_without_the_drop(spark, sf001):
    landing, loader = jobs.landing_of(spark, sf001), LOAD.Loader.create(spark, jobs.catalog_of(spark, sf001), "test_withdraw")
    loader.recreate_tables()
    staged = loader.stage(landing)
    loader.write(staged)
    largest = staged.groupBy("drop_name").agg(F.sum("rows_written").alias("n")).agg(F.max_by("drop_name", "n")).first()[0]
    report = table_changes.withdraw_drop(loader, staged, largest, "backfill").collect()
    assert sum(r.rows_removed for r in report) > 0
    without = LOAD.Loader.create(spark, jobs.catalog_of(spark, sf001), "test_without")
    LOAD.load_all_drops(without, landing.where(F.col("drop_name") != largest))
    for d in loader.defs:
        assert _rows(loader, d.name) == _rows(without, d.name)


NEW_CATALOG = [
    ("T", "NAME", "varchar"), ("T", "ADDED", "date"), ("T", "ID", "numeric(5,0)"),
    ("U", "CODE", "numeric(4,1)"), ("V", "DAY", "timestamp"), ("W", "NEW", "varchar"),
]


def test_tables_follow_a_changed_catalog(spark, loaded):
    loader, _ = loaded
    defs = table_defs(catalog_scan(_catalog(spark, NEW_CATALOG)))
    want = {
        ("T", True, 0, ("NAME", "ADDED", "ID"), ("string", "date", "decimal(5,0)"), 8): 1,
        ("U", True, 0, ("CODE",), ("decimal(4,1)",), 2): 1,
        ("V", True, 0, ("DAY",), ("timestamp_ntz",), 0): 1, ("W", True, 0, ("NEW",), ("string",), 0): 1,
    }
    for _ in range(2):
        assert dict(rows_of_spark(table_changes.migrate_tables(loader, defs))) == want
    assert _rows(loader, "U") == {(Decimal("7.0"),): 1, (Decimal("12.3"),): 1}
    assert _rows(loader, "T")[("only b", None, Decimal(4))] == 1


def test_a_table_with_failing_values_stays(spark, loaded):
    loader, _ = loaded
    defs = table_defs(catalog_scan(_catalog(spark, [("T", "NAME", "numeric"), ("U", "CODE", "numeric(2,1)")])))
    rows = {r.table_name: r for r in table_changes.migrate_tables(loader, defs).collect()}
    assert (rows["T"].migrated, rows["T"].failed_values, rows["T"]["columns"]) == (False, 5, ["ID", "NAME"])
    assert (rows["U"].migrated, rows["U"].failed_values, rows["U"].types) == (False, 1, ["string"])


def test_a_stopped_migration_is_completed(spark, loaded):
    loader, _ = loaded
    defs = table_defs(catalog_scan(_catalog(spark, NEW_CATALOG)))
    table_changes.migrate_tables(loader, defs)
    # As left between the two renames.
    spark.sql(f"ALTER TABLE {W.qualified(loader.database, 'T')} RENAME TO {W.qualified(loader.database, 'T_NEXT')}")
    table_changes.migrate_tables(loader, defs)
    assert loader.table("T").count() == 8
