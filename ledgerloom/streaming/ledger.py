"""Ledger totals kept current while transactions arrive as a stream.

The transactions stream is aggregated with Spark's stateful streaming aggregation; state
lives in the query's checkpoint, so a restart continues where the last committed batch
ended.  No watermark is used: the ledger's posting span is bounded, so per-day state is
bounded, and a late row is always counted on its own day however late it arrives.

Per-account state grows with the number of accounts, never with the number of
transactions.  Answers that also need the static product and ownership tables are read as
small joins over the current per-account state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators import ledger as L
from ledgerloom.sources.tables import Ledger
from ledgerloom.streaming import sinks

ACCOUNT_STATE_SCHEMA = "account_guid string, activity decimal(38,2), tx_rows bigint, last_post_date date"
DAILY_STATE_SCHEMA = "post_date date, tx_rows bigint, null_amounts bigint, net decimal(38,2)"
TOTAL_STATE_SCHEMA = "weighted decimal(38,2)"


def account_activity_stream(transactions: DataFrame) -> DataFrame:
    """Running per-account totals of a transactions stream."""
    return (
        transactions.where(F.col("account_guid").isNotNull())
        .groupBy("account_guid")
        .agg(
            L.money(F.coalesce(F.sum("transaction_amount"), L.zero())).alias("activity"),
            F.count(F.lit(1)).cast("bigint").alias("tx_rows"),
            F.max("post_date").alias("last_post_date"),
        )
    )


def daily_activity_stream(transactions: DataFrame) -> DataFrame:
    """Running per-posting-day counts and net amount of a transactions stream."""
    return (
        transactions.where(F.col("post_date").isNotNull())
        .groupBy("post_date")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("tx_rows"),
            F.count_if(F.col("transaction_amount").isNull()).cast("bigint").alias("null_amounts"),
            L.money(F.coalesce(F.sum("transaction_amount"), L.zero())).alias("net"),
        )
    )


def product_weights(ledger: Ledger) -> DataFrame:
    """Per account: how many keyed product rows with a start its activity counts for."""
    rows = ledger.checking.select("account_guid", F.col("starting_balance").alias("s")).unionByName(
        ledger.loans.select("account_guid", F.col("starting_debt").alias("s"))
    )
    return (
        rows.where(F.col("account_guid").isNotNull() & F.col("s").isNotNull())
        .groupBy("account_guid")
        .agg(F.count(F.lit(1)).alias("w"))
    )


def weighted_activity_stream(transactions: DataFrame, ledger: Ledger) -> DataFrame:
    """One running number: the sum over transactions of amount times product weight.

    A stream-static join attaches each account's weight; the global aggregate keeps one row
    of state.
    """
    return (
        transactions.where(F.col("account_guid").isNotNull() & F.col("transaction_amount").isNotNull())
        .join(product_weights(ledger), "account_guid")
        .agg(L.money(F.coalesce(F.sum(F.col("w") * F.col("transaction_amount")), L.zero())).alias("weighted"))
    )


def starting_total(ledger: Ledger) -> DataFrame:
    """One row: checking group starts minus loan group starts (NULL starts count nothing)."""
    chk = ledger.checking.groupBy("account_guid", "starting_balance").agg(F.lit(1).alias("_")).select(
        F.col("starting_balance").alias("v")
    )
    lon = ledger.loans.groupBy("account_guid", "starting_debt").agg(F.lit(1).alias("_")).select(
        (-F.col("starting_debt")).alias("v")
    )
    return chk.unionByName(lon).agg(L.money(F.coalesce(F.sum("v"), L.zero())).alias("start_total"))


@dataclass
class LedgerStreams:
    """Paths of one set of live ledger totals: sink folders and checkpoints."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def start_account_activity(self, transactions: DataFrame, available_now: bool = True) -> StreamingQuery:
        spark = transactions.sparkSession
        sinks.init_sink(spark, self.path("account_activity"), ACCOUNT_STATE_SCHEMA)
        return sinks.start_batch_sink(
            account_activity_stream(transactions), self.path("account_activity"),
            self.checkpoint("account_activity"), "update", available_now,
        )

    def start_daily_activity(self, transactions: DataFrame, available_now: bool = True) -> StreamingQuery:
        spark = transactions.sparkSession
        sinks.init_sink(spark, self.path("daily_activity"), DAILY_STATE_SCHEMA)
        return sinks.start_batch_sink(
            daily_activity_stream(transactions), self.path("daily_activity"),
            self.checkpoint("daily_activity"), "update", available_now,
        )

    def start_total_assets(self, transactions: DataFrame, ledger: Ledger, available_now: bool = True) -> StreamingQuery:
        spark = transactions.sparkSession
        sinks.init_sink(spark, self.path("weighted_activity"), TOTAL_STATE_SCHEMA)
        return sinks.start_batch_sink(
            weighted_activity_stream(transactions, ledger), self.path("weighted_activity"),
            self.checkpoint("weighted_activity"), "complete", available_now,
        )

    # -- current answers ---------------------------------------------------------------------

    def account_activity(self, spark: SparkSession) -> DataFrame:
        return sinks.latest_rows(spark, self.path("account_activity"), ACCOUNT_STATE_SCHEMA, ["account_guid"])

    def daily_activity(self, spark: SparkSession) -> DataFrame:
        return sinks.latest_rows(spark, self.path("daily_activity"), DAILY_STATE_SCHEMA, ["post_date"])

    def overdrawn_checking_accounts(self, spark: SparkSession, ledger: Ledger) -> DataFrame:
        """Overdrawn owned checking groups from the static tables and the live totals."""
        live = self.account_activity(spark).select(
            "account_guid", F.col("activity").alias("transaction_amount"),
            F.lit(None).cast("date").alias("post_date"),
        )
        return L.overdrawn_checking_accounts(
            Ledger(ledger.members, ledger.accounts, ledger.checking, ledger.loans, live)
        )

    def total_assets(self, spark: SparkSession, ledger: Ledger) -> DataFrame:
        """Static group starts plus the live weighted activity; always one row."""
        weighted = sinks.read_batches(spark, self.path("weighted_activity"), TOTAL_STATE_SCHEMA)
        latest = weighted.agg(F.max_by("weighted", "_batch").alias("weighted"))
        return starting_total(ledger).unionByName(latest.withColumnRenamed("weighted", "start_total")).agg(
            L.money(F.coalesce(F.sum("start_total"), L.zero())).alias("total_assets")
        )
