"""Stored account balances, kept current with each day's rows, and the accounts that crossed zero.

A store is a folder.  It holds what balances are made of: how often each checking or loan row occurs, and the
sum of each account's transactions.  A run reads those totals and its own new rows, never older
transactions, and writes the totals after its last day.  It also keeps the value after each day of
every account that changed.  A run counts once it is listed in ``<store>/finished``, so one that fails midway
changes nothing; totals of earlier runs are left for the store's owner to remove.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.context import materialize
from ledgerloom.operators import ledger as L
from ledgerloom.plans.load import Loader
from ledgerloom.sources.tables import Ledger, lower_columns

GROUP = ("product", "account_guid", "starting_value")
ROWS = f"product string, account_guid string, starting_value {L.MONEY}, n_rows bigint"
AMOUNTS = f"account_guid string, amount {L.MONEY}"
FINISHED = "run string, place bigint"
ALERT_COLUMNS = ("day", "product", "account_guid", "starting_value", "below_zero", "value_before", "value_after")


class DailyBalances:
    """The balance store at ``path``, which may be new."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        # An append of no rows makes the list, so that the first run can read it.
        self._finish([])

    def _finish(self, runs: list[tuple[str, int]]) -> None:
        self.spark.createDataFrame(runs, FINISHED).coalesce(1).write.mode("append").parquet(f"{self.path}/finished")

    def _last_run(self) -> tuple[str | None, int]:
        runs = self.spark.read.schema(FINISHED).parquet(f"{self.path}/finished")
        last = runs.agg(F.max(F.struct("place", "run")).alias("last")).first()["last"]
        return (last["run"], last["place"]) if last else (None, 0)

    def _stored(self, run: str | None, name: str, schema: str) -> DataFrame:
        if run is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{run}/{name}")

    def totals(self) -> tuple[DataFrame, DataFrame]:
        """Row counts of the product groups and transaction sums of the accounts, after the last run."""
        run, _ = self._last_run()
        return self._stored(run, "rows", ROWS), self._stored(run, "amounts", AMOUNTS)

    def add(self, products: DataFrame, transactions: DataFrame) -> DataFrame:
        """Add new rows and return the groups that ended a day on the other side of zero than they began it.

        ``products`` has ``GROUP`` and ``day``, ``transactions`` ``account_guid``, ``transaction_amount`` and ``day``.  Rows
        without a day are opening rows: they count before the first day and raise no alert.  Days may come in any
        number, but not earlier than those of earlier runs.  Rows without an account, a starting value or an amount
        are ignored; repeated rows count.
        """
        run, (last, place) = uuid.uuid4().hex, self._last_run()
        root = f"{self.path}/{run}"
        new_rows = materialize(
            products.where("account_guid is not null and starting_value is not null")
            .groupBy(*GROUP, "day").agg(F.count(F.lit(1)).alias("n_rows")), f"{root}/new-rows")
        new_amounts = materialize(
            transactions.where("account_guid is not null and transaction_amount is not null")
            .groupBy("account_guid", "day").agg(L.money(F.sum("transaction_amount")).alias("amount")), f"{root}/new-amounts")
        no_day = F.lit(None).cast("date").alias("day")
        rows = self._stored(last, "rows", ROWS).select("*", no_day).unionByName(new_rows)
        amounts = self._stored(last, "amounts", AMOUNTS).select("*", no_day).unionByName(new_amounts)
        rows.groupBy(*GROUP).agg(F.sum("n_rows").alias("n_rows")).write.parquet(f"{root}/rows")
        amounts.groupBy("account_guid").agg(L.money(F.sum("amount")).alias("amount")).write.parquet(f"{root}/amounts")

        changed = new_rows.where("day is not null").select("account_guid").unionByName(
            new_amounts.where("day is not null").select("account_guid")).distinct()
        touched = rows.join(changed, "account_guid", "left_semi")
        moved = touched.select(*GROUP).distinct().join(amounts, "account_guid")
        values = materialize(_daily_values(touched, moved), f"{root}/days")
        self._finish([(run, place + 1)])
        was_below = F.coalesce(F.col("value_before") < 0, F.lit(False))
        return values.withColumn("below_zero", F.col("value_after") < 0).where(F.col("below_zero") != was_below).select(*ALERT_COLUMNS)


def _daily_values(rows: DataFrame, amounts: DataFrame) -> DataFrame:
    """Each group's value before and after every day that changed it; a window holds one group's days."""
    changes = rows.select(*GROUP, "day", "n_rows", L.zero().alias("amount")).unionByName(
        amounts.select(*GROUP, "day", F.lit(0).cast("bigint").alias("n_rows"), "amount"))
    days = changes.groupBy(*GROUP, "day").agg(F.sum("n_rows").alias("n_rows"), F.sum("amount").alias("amount"))
    so_far = Window.partitionBy(*GROUP).orderBy(F.col("day").asc_nulls_first())
    n_rows, moved = F.sum("n_rows").over(so_far), F.sum("amount").over(so_far)
    sign = F.when(F.col("product") == "checking", 1).otherwise(-1)
    # Before its first row a group has no value, though its account may have transactions.
    valued = days.withColumn("value_after", F.when(n_rows > 0, L.money(F.col("starting_value") + sign * n_rows * moved)))
    return valued.withColumn("value_before", F.lag("value_after").over(so_far)).where(
        "day is not null and value_after is not null").select(*GROUP, "day", "value_before", "value_after")


def opening_rows(ledger: Ledger) -> tuple[DataFrame, DataFrame]:
    """The ledger's products and transactions as rows without a day."""
    no_day = F.lit(None).cast("date").alias("day")
    return L.products(ledger).select(*GROUP, no_day), ledger.transactions.select("account_guid", "transaction_amount", no_day)


def received_rows(loader: Loader, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Products and transactions of the loaded files in ``staged``, with the day on which each file arrived."""
    day = F.to_date("arrived_at").alias("day")
    table = {d.name: lower_columns(loader.typed_rows(staged, d, day)) for d in loader.defs if d.name in ("CHECKING", "LOANS", "TRANSACTIONS")}
    products = [
        table[name].select(F.lit(product).alias("product"), "account_guid", L.money(F.col(start)).alias("starting_value"), "day")
        for name, product, start in (("CHECKING", "checking", "starting_balance"), ("LOANS", "loan", "starting_debt"))
    ]
    return products[0].unionByName(products[1]), table["TRANSACTIONS"].select("account_guid", "transaction_amount", "day")
