"""Per-member and per-account views of the ledger, and data-quality counts.

All of these aggregate the large transactions table per account before any join, so the
hot account of a ledger collapses to one row per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import ledger as L
from ledgerloom.sources.tables import LEDGER_COLUMNS, LEDGER_TABLES, Ledger


def _distinct_products(ledger: Ledger) -> DataFrame:
    """Distinct ``(product, account_guid)`` with a non-NULL key."""
    return (
        ledger.checking.select(F.lit("checking").alias("product"), "account_guid")
        .unionByName(ledger.loans.select(F.lit("loan").alias("product"), "account_guid"))
        .where(F.col("account_guid").isNotNull())
        .distinct()
    )


def account_kinds(ledger: Ledger) -> DataFrame:
    """``(account_guid, kind)``: 'checking' if listed in checking, else 'loan' if in loans."""
    return _distinct_products(ledger).groupBy("account_guid").agg(
        F.when(F.max(F.col("product") == "checking"), F.lit("checking"))
        .otherwise(F.lit("loan"))
        .alias("kind")
    )


def member_positions(ledger: Ledger) -> DataFrame:
    """Per member: owned checking count and balance total, loan count and debt total, net."""
    members = ledger.members.select("member_guid").where(F.col("member_guid").isNotNull()).distinct()
    owned = (
        ledger.accounts.select("member_guid", "account_guid")
        .where(F.col("member_guid").isNotNull() & F.col("account_guid").isNotNull())
        .distinct()
    )
    chk = (
        L.checking_balances(ledger).where(F.col("account_guid").isNotNull())
        .groupBy("account_guid").agg(F.sum("balance").alias("chk_total"), F.lit(True).alias("is_chk"))
    )
    lon = (
        L.loan_balances(ledger).where(F.col("account_guid").isNotNull())
        .groupBy("account_guid").agg(F.sum("remaining_debt").alias("loan_total"), F.lit(True).alias("is_loan"))
    )
    per_member = (
        owned.join(chk, "account_guid", "left")
        .join(lon, "account_guid", "left")
        .groupBy("member_guid")
        .agg(
            F.count("is_chk").alias("n_checking"),
            F.coalesce(F.sum("chk_total"), L.zero()).alias("checking_total"),
            F.count("is_loan").alias("n_loans"),
            F.coalesce(F.sum("loan_total"), L.zero()).alias("debt_total"),
        )
    )
    return members.join(per_member, "member_guid", "left").select(
        "member_guid",
        F.coalesce(F.col("n_checking"), F.lit(0)).cast("bigint").alias("n_checking"),
        L.money(F.coalesce(F.col("checking_total"), L.zero())).alias("checking_total"),
        F.coalesce(F.col("n_loans"), F.lit(0)).cast("bigint").alias("n_loans"),
        L.money(F.coalesce(F.col("debt_total"), L.zero())).alias("debt_total"),
        L.money(
            F.coalesce(F.col("checking_total"), L.zero()) - F.coalesce(F.col("debt_total"), L.zero())
        ).alias("net"),
    )


def joint_accounts(ledger: Ledger) -> DataFrame:
    """Accounts with two or more distinct owners and their sorted owner GUIDs."""
    pairs = (
        ledger.accounts.select("account_guid", "member_guid")
        .where(F.col("account_guid").isNotNull() & F.col("member_guid").isNotNull())
        .distinct()
    )
    return (
        pairs.groupBy("account_guid")
        .agg(F.count(F.lit(1)).alias("owners"), F.array_sort(F.collect_list("member_guid")).alias("member_guids"))
        .where(F.col("owners") >= 2)
        .select("account_guid", F.col("owners").cast("bigint"), "member_guids")
    )


def unowned_accounts(ledger: Ledger) -> DataFrame:
    """Checking and loan accounts that no ownership row ties to an existing member."""
    rows = ledger.accounts.select("account_guid", "member_guid").where(F.col("account_guid").isNotNull())
    with_row = rows.select("account_guid").distinct()
    owned = (
        rows.join(ledger.members.select("member_guid"), "member_guid", "left_semi")
        .select("account_guid")
        .distinct()
    )
    unowned = _distinct_products(ledger).join(owned, "account_guid", "left_anti")
    return unowned.join(
        with_row.withColumn("has_row", F.lit(True)), "account_guid", "left"
    ).select(
        "product",
        "account_guid",
        F.when(F.col("has_row"), F.lit("no_member")).otherwise(F.lit("no_account_row")).alias("reason"),
    )


def transaction_reconciliation(ledger: Ledger) -> DataFrame:
    """Transactions split by what their key resolves to, with counts and sums."""
    per_key = ledger.transactions.groupBy("account_guid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("transaction_amount").isNull()).alias("null_amounts"),
        F.count_if(F.col("post_date").isNull()).alias("null_dates"),
        F.sum("transaction_amount").alias("amount_sum"),
    )
    listed = (
        ledger.checking.select("account_guid", F.lit(1).alias("rank"))
        .unionByName(ledger.loans.select("account_guid", F.lit(2).alias("rank")))
        .unionByName(ledger.accounts.select("account_guid", F.lit(3).alias("rank")))
        .where(F.col("account_guid").isNotNull())
        .groupBy("account_guid")
        .agg(F.min("rank").alias("rank"))
    )
    category = (
        F.when(F.col("account_guid").isNull(), "null_account")
        .when(F.col("rank") == 1, "checking")
        .when(F.col("rank") == 2, "loan")
        .when(F.col("rank") == 3, "other")
        .otherwise("unknown")
    )
    return (
        per_key.join(listed, "account_guid", "left")
        .groupBy(category.alias("category"))
        .agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("null_amounts").cast("bigint").alias("null_amounts"),
            F.sum("null_dates").cast("bigint").alias("null_dates"),
            L.money(F.coalesce(F.sum("amount_sum"), L.zero())).alias("amount_sum"),
        )
    )


def duplicate_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Total, distinct and repeated row counts of one table (NULL equals NULL)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.count_if(F.col("n") >= 2).cast("bigint").alias("repeated_groups"),
    ).withColumn("extra_copies", F.col("total_rows") - F.col("distinct_rows"))


def duplicate_ledger_rows(ledger: Ledger) -> DataFrame:
    """Exact repeated rows per ledger table."""
    out = None
    for name in LEDGER_TABLES:
        df = getattr(ledger, name)
        if df is None:
            continue
        part = duplicate_counts(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def loan_payoff_status(ledger: Ledger) -> DataFrame:
    """Every keyed loan group with paid, remaining and open / repaid / overpaid."""
    g = L.loan_balances(ledger).where(
        F.col("account_guid").isNotNull() & F.col("starting_debt").isNotNull()
    )
    remaining = F.col("remaining_debt")
    return g.select(
        "account_guid",
        "starting_debt",
        L.money(F.col("starting_debt") - remaining).alias("paid"),
        remaining.alias("remaining"),
        F.when(remaining > 0, "open").when(remaining == 0, "repaid").otherwise("overpaid").alias("status"),
    )


def dormant_accounts(ledger: Ledger) -> DataFrame:
    """Checking and loan accounts with no transaction row at all."""
    active = ledger.transactions.select("account_guid").where(F.col("account_guid").isNotNull()).distinct()
    return _distinct_products(ledger).join(active, "account_guid", "left_anti").select("product", "account_guid")


def member_overdraft_exposure(ledger: Ledger) -> DataFrame:
    """Per member with overdrawn accounts: how many and the total overdraft."""
    return (
        L.overdrawn_checking_accounts(ledger)
        .groupBy("member_guid")
        .agg(
            F.count_distinct("account_guid").cast("bigint").alias("overdrawn_accounts"),
            L.money(F.sum("balance")).alias("overdraft_total"),
        )
    )


def accounts_opened_by_month(ledger: Ledger) -> DataFrame:
    """Accounts opened per month and kind (checking, loan, other)."""
    opened = (
        ledger.accounts.where(F.col("account_guid").isNotNull())
        .groupBy("account_guid")
        .agg(F.min("creation_date").alias("opened"))
        .where(F.col("opened").isNotNull())
    )
    return (
        opened.join(account_kinds(ledger), "account_guid", "left")
        .groupBy(
            F.trunc("opened", "month").alias("month"),
            F.coalesce(F.col("kind"), F.lit("other")).alias("kind"),
        )
        .agg(F.count(F.lit(1)).cast("bigint").alias("accounts"))
    )


JOINT_ACCOUNTS_SQL = """
SELECT account_guid, CAST(COUNT(DISTINCT member_guid) AS BIGINT) AS owners,
       list_sort(list(DISTINCT member_guid)) AS member_guids
FROM accounts
WHERE account_guid IS NOT NULL AND member_guid IS NOT NULL
GROUP BY account_guid
HAVING COUNT(DISTINCT member_guid) >= 2
"""

UNOWNED_ACCOUNTS_SQL = """
WITH p AS (
  SELECT DISTINCT 'checking' AS product, account_guid FROM checking WHERE account_guid IS NOT NULL
  UNION
  SELECT DISTINCT 'loan', account_guid FROM loans WHERE account_guid IS NOT NULL)
SELECT p.product, p.account_guid,
       CASE WHEN EXISTS (SELECT 1 FROM accounts a WHERE a.account_guid = p.account_guid)
            THEN 'no_member' ELSE 'no_account_row' END AS reason
FROM p
WHERE NOT EXISTS (
  SELECT 1 FROM accounts a JOIN members m ON m.member_guid = a.member_guid
  WHERE a.account_guid = p.account_guid)
"""

TRANSACTION_RECONCILIATION_SQL = """
SELECT CASE
         WHEN t.account_guid IS NULL THEN 'null_account'
         WHEN t.account_guid IN (SELECT account_guid FROM checking WHERE account_guid IS NOT NULL) THEN 'checking'
         WHEN t.account_guid IN (SELECT account_guid FROM loans WHERE account_guid IS NOT NULL) THEN 'loan'
         WHEN t.account_guid IN (SELECT account_guid FROM accounts WHERE account_guid IS NOT NULL) THEN 'other'
         ELSE 'unknown' END AS category,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT(t.transaction_amount) AS BIGINT) AS null_amounts,
       CAST(COUNT(*) - COUNT(t.post_date) AS BIGINT) AS null_dates,
       CAST(COALESCE(SUM(t.transaction_amount), 0) AS DECIMAL(38,2)) AS amount_sum
FROM transactions t
GROUP BY 1
"""

DUPLICATE_LEDGER_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS total_rows,
       CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeated_groups,
       CAST(COALESCE(SUM(n), 0) - COUNT(*) AS BIGINT) AS extra_copies
FROM (SELECT COUNT(*) AS n FROM {name} GROUP BY {", ".join(LEDGER_COLUMNS[name])})"""
    for name in LEDGER_TABLES
)

DORMANT_ACCOUNTS_SQL = """
SELECT DISTINCT product, account_guid FROM (
  SELECT 'checking' AS product, account_guid FROM checking
  UNION ALL SELECT 'loan', account_guid FROM loans) p
WHERE account_guid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM transactions t WHERE t.account_guid = p.account_guid)
"""

ACCOUNTS_OPENED_BY_MONTH_SQL = """
WITH o AS (
  SELECT account_guid, MIN(creation_date) AS opened FROM accounts
  WHERE account_guid IS NOT NULL GROUP BY account_guid)
SELECT CAST(date_trunc('month', opened) AS DATE) AS month,
       CASE WHEN account_guid IN (SELECT account_guid FROM checking WHERE account_guid IS NOT NULL) THEN 'checking'
            WHEN account_guid IN (SELECT account_guid FROM loans WHERE account_guid IS NOT NULL) THEN 'loan'
            ELSE 'other' END AS kind,
       CAST(COUNT(*) AS BIGINT) AS accounts
FROM o WHERE opened IS NOT NULL
GROUP BY 1, 2
"""
