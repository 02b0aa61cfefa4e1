"""Ranking and approximate summaries of transaction activity.

Approximate answers use Spark's built-in mergeable sketches (Greenwald-Khanna quantiles,
HyperLogLog++ distinct counts), which aggregate partially on every partition and merge
after a small shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators import ledger as L
from ledgerloom.sources.tables import Ledger

# Percentiles reported by balance_quantiles.
BALANCE_PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def top_accounts_by_activity(ledger: Ledger, k: int = 100) -> DataFrame:
    """The ``k`` accounts with most transaction rows, ranked without ties.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one merge of at
    most ``k`` rows per partition; the rank window then runs over those ``k`` rows only.
    """
    per_account = (
        ledger.transactions.where(F.col("account_guid").isNotNull())
        .groupBy("account_guid")
        .agg(
            F.count(F.lit(1)).alias("tx_rows"),
            L.money(F.coalesce(F.sum(F.abs("transaction_amount")), L.zero())).alias("volume"),
        )
    )
    order = [F.col("tx_rows").desc(), F.col("volume").desc(), F.col("account_guid").asc()]
    top = per_account.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "account_guid",
        F.col("tx_rows").cast("bigint"),
        "volume",
    )


def balance_quantiles(
    ledger: Ledger, percentiles: tuple[float, ...] = BALANCE_PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles of checking balances; each answer is one of the balances.

    With ``accuracy`` A the rank error is at most N / A, well inside 1% of N.
    """
    values = L.checking_balances(ledger).where(F.col("balance").isNotNull())
    ps = F.array(*[F.lit(p) for p in percentiles])
    qs = values.agg(F.percentile_approx("balance", ps, accuracy).alias("q"))
    return qs.select(F.inline(F.arrays_zip(ps.alias("p"), F.col("q").alias("balance")))).select(
        F.col("p").cast("double").alias("p"), L.money(F.col("balance")).alias("balance")
    )


def approx_active_accounts_per_month(ledger: Ledger, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active accounts per posting month (HyperLogLog++)."""
    return (
        ledger.transactions.where(F.col("account_guid").isNotNull() & F.col("post_date").isNotNull())
        .groupBy(F.trunc("post_date", "month").alias("month"))
        .agg(F.approx_count_distinct("account_guid", rsd).cast("bigint").alias("active_accounts"))
    )


def heavy_hitter_accounts(ledger: Ledger, share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``share`` of the keyed transaction rows.

    Counts are exact: a partial-aggregated count per account, compared with the total row
    count through an uncorrelated scalar subquery.  Exact counts satisfy any error bound.
    """
    keyed = ledger.transactions.where(F.col("account_guid").isNotNull())
    total = keyed.select(F.count(F.lit(1))).scalar()
    counts = keyed.groupBy("account_guid").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") >= total * F.lit(share)).select(
        "account_guid", F.col("est_rows").cast("bigint")
    )


TOP_ACCOUNTS_BY_ACTIVITY_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY tx_rows DESC, volume DESC, account_guid ASC) AS INTEGER) AS rank,
       account_guid, tx_rows, volume
FROM (
  SELECT account_guid, CAST(COUNT(*) AS BIGINT) AS tx_rows,
         CAST(COALESCE(SUM(ABS(transaction_amount)), 0) AS DECIMAL(38,2)) AS volume
  FROM transactions WHERE account_guid IS NOT NULL GROUP BY account_guid)
ORDER BY rank
LIMIT 100
"""
