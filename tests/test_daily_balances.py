"""Stored balances: alerts on crossing zero, and totals that equal a full recount however the days are split."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import ledger as L
from ledgerloom.plans import jobs
from ledgerloom.plans.daily_balances import DailyBalances, opening_rows, received_rows
from tests.compare import rows_of_spark

D = [None, *(dt.date(2025, 3, k) for k in range(1, 6))]
PRODUCTS = [
    ("checking", "pay", 10, 0), ("loan", "car", 100, 0), ("checking", "late", -5, 2), ("checking", "pay", 10, 4),
    ("checking", None, -1, 1), ("checking", "pay", None, 1),
]
TRANSACTIONS = [
    ("pay", -4, 0), ("pay", -6, 1), ("pay", -1, 2), ("pay", 1, 3), ("car", 101, 1), ("car", -50, 1), ("car", 50, 5),
    ("late", 3, 1), ("pay", -3, 4), ("pay", 90, 5), ("pay", -90, 5), ("pay", None, 2), (None, -99, 2), ("unknown", -9, 3),
]
ALERTS = {
    (D[2], "checking", "pay", 10, True, 0, -1), (D[3], "checking", "pay", 10, False, -1, 0),
    # A second row of the group doubles its transactions: 10 - 2 * 13.
    (D[4], "checking", "pay", 10, True, 0, -16),
    (D[2], "checking", "late", -5, True, None, -2), (D[5], "loan", "car", 100, True, 49, -1),
}


def new_rows(spark, days):
    def money(v):
        return None if v is None else Decimal(v)

    products = [(p, a, money(v), D[k]) for p, a, v, k in PRODUCTS if k in days]
    transactions = [(a, money(v), D[k]) for a, v, k in TRANSACTIONS if k in days]
    return (
        spark.createDataFrame(products, f"product string, account_guid string, starting_value {L.MONEY}, day date"),
        spark.createDataFrame(transactions, f"account_guid string, transaction_amount {L.MONEY}, day date"),
    )


@pytest.mark.parametrize("runs", [[range(6)], [[0], [1, 2], [], [3, 4, 5]]])
def test_alerts_do_not_depend_on_how_days_are_split_into_runs(spark, tmp_path, runs):
    alerts = []
    for days in runs:
        alerts += DailyBalances(spark, f"{tmp_path}/store").add(*new_rows(spark, days)).collect()
    assert len(alerts) == len(ALERTS) and {tuple(r) for r in alerts} == ALERTS


def test_stored_totals_equal_a_recount(spark, sf001):
    ledger = jobs.ledger_of(spark, sf001)
    loader, _ = jobs.backfill(spark, sf001, "recount")
    staged = loader.stage(jobs.landing_of(spark, sf001))
    store = DailyBalances(spark, f"{loader.work_dir}/balances")
    store.add(*opening_rows(ledger))
    store.add(*received_rows(loader, staged))
    rows, amounts = store.totals()
    got = rows.where("product = 'checking'").join(amounts, "account_guid", "left").select(
        "account_guid", "starting_value", "n_rows",
        L.money(F.col("starting_value") + F.col("n_rows") * F.coalesce("amount", L.zero())).alias("balance"))
    whole = ledger.extended(jobs.ledger_from_catalog_tables(spark, loader.database))
    wanted = L.checking_balances(whole).where("account_guid is not null and starting_balance is not null")
    assert rows_of_spark(got) == rows_of_spark(wanted)
