"""Ledger balances and the three ledger answers.

Rules the ledger follows:

* Transactions are signed: a positive amount raises a checking balance and pays down a loan.
* A product row's group is ``(account_guid, starting value)``.  Repeated product rows multiply
  the group's activity, never its starting value, because the ownership join comes before
  the grouping.  Nothing is deduplicated.
* NULL amounts are ignored; a NULL starting value gives a NULL balance, which drops out of
  every answer.  NULL keys never match.
* Thresholds are strict: a zero balance is not overdrawn and an exactly repaid loan is not
  overpaid.
* Total assets is checking balances minus remaining loan debt, ownership ignored.

Plan shape: transactions are summed per account first (partial aggregation absorbs hot
accounts before the shuffle), and the per-account totals are joined to the much smaller
product tables.  The final grouping keeps the join-first semantics: a group's activity is
the sum of the joined per-account totals over its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.tables import Ledger

MONEY = "decimal(38,2)"


def zero() -> Column:
    """Decimal zero in the money type."""
    return F.lit(0).cast(MONEY)


OWNER_COLUMNS = ("member_guid", "first_name", "last_name", "account_guid")


def money(c: Column) -> Column:
    return c.cast(MONEY)


def account_totals(transactions: DataFrame) -> DataFrame:
    """Per account key: ``tx_total`` (sum of non-NULL amounts, NULL if none) and ``tx_count``.

    Rows with a NULL key are dropped first; they can never join.
    """
    return (
        transactions.where(F.col("account_guid").isNotNull())
        .groupBy("account_guid")
        .agg(
            F.sum("transaction_amount").alias("tx_total"),
            F.count("transaction_amount").alias("tx_count"),
        )
    )


def products(ledger: Ledger) -> DataFrame:
    """Checking and loan rows as ``(product, account_guid, starting_value)``, repeats kept."""
    checking = ledger.checking.select(
        F.lit("checking").alias("product"),
        "account_guid",
        money(F.col("starting_balance")).alias("starting_value"),
    )
    loans = ledger.loans.select(
        F.lit("loan").alias("product"),
        "account_guid",
        money(F.col("starting_debt")).alias("starting_value"),
    )
    return checking.unionByName(loans)


def account_owners(ledger: Ledger) -> DataFrame:
    """Every (product row, ownership row, member row) combination with equal keys."""
    owners = ledger.accounts.select("account_guid", "member_guid")
    members = ledger.members.select("member_guid", "first_name", "last_name")
    return (
        products(ledger)
        .join(owners, "account_guid")
        .join(members, "member_guid")
        .select(
            "product", "account_guid", "member_guid", "first_name", "last_name", "starting_value"
        )
    )


def account_activity(ledger: Ledger) -> DataFrame:
    """Per distinct checking or loan account: transaction sum and count, zero when idle."""
    accounts = (
        ledger.checking.select("account_guid")
        .unionByName(ledger.loans.select("account_guid"))
        .where(F.col("account_guid").isNotNull())
        .distinct()
    )
    return accounts.join(account_totals(ledger.transactions), "account_guid", "left").select(
        "account_guid",
        money(F.coalesce(F.col("tx_total"), zero())).alias("activity"),
        F.coalesce(F.col("tx_count"), F.lit(0)).cast("bigint").alias("tx_count"),
    )


def _product_groups(product: DataFrame, start_col: str, transactions: DataFrame) -> DataFrame:
    """``(account_guid, start, n_rows, activity)`` per product group; activity is per account."""
    groups = product.groupBy("account_guid", start_col).agg(F.count(F.lit(1)).alias("n_rows"))
    return groups.join(account_totals(transactions), "account_guid", "left").select(
        "account_guid",
        start_col,
        "n_rows",
        F.coalesce(F.col("tx_total"), zero()).alias("activity"),
    )


def checking_balances(ledger: Ledger) -> DataFrame:
    """Balance per checking group: ``starting_balance + n_rows * activity``."""
    g = _product_groups(
        ledger.checking.select("account_guid", money(F.col("starting_balance")).alias("starting_balance")),
        "starting_balance",
        ledger.transactions,
    )
    return g.select(
        "account_guid",
        "starting_balance",
        "n_rows",
        money(F.col("starting_balance") + F.col("n_rows") * F.col("activity")).alias("balance"),
    )


def loan_balances(ledger: Ledger) -> DataFrame:
    """Remaining debt per loan group: ``starting_debt - n_rows * activity``."""
    g = _product_groups(
        ledger.loans.select("account_guid", money(F.col("starting_debt")).alias("starting_debt")),
        "starting_debt",
        ledger.transactions,
    )
    return g.select(
        "account_guid",
        "starting_debt",
        "n_rows",
        money(F.col("starting_debt") - F.col("n_rows") * F.col("activity")).alias("remaining_debt"),
    )


def _owned_group_activity(ledger: Ledger, product: DataFrame, start_col: str) -> DataFrame:
    """Owner groups ``(member, names, account, start)`` with their join-first activity.

    Every combination of a product row, an ownership row and a member row contributes its
    account's transaction total.  Each side is first collapsed to distinct rows with their
    repeat counts, so a group of identical copies (however many) travels through the joins
    as one row; a group's activity is then ``n_product * n_owner * n_member * total``.
    Each (product group, ownership pair, member row) is unique after the collapse, so no
    final grouping is needed.
    """
    totals = account_totals(ledger.transactions).select("account_guid", "tx_total")
    groups = (
        product.where(F.col("account_guid").isNotNull())
        .groupBy("account_guid", start_col)
        .agg(F.count(F.lit(1)).alias("n_product"))
    )
    owners = (
        ledger.accounts.where(F.col("account_guid").isNotNull() & F.col("member_guid").isNotNull())
        .groupBy("account_guid", "member_guid")
        .agg(F.count(F.lit(1)).alias("n_owner"))
    )
    members = (
        ledger.members.where(F.col("member_guid").isNotNull())
        .groupBy("member_guid", "first_name", "last_name")
        .agg(F.count(F.lit(1)).alias("n_member"))
    )
    combos = (
        groups.join(totals, "account_guid", "left")
        .join(owners, "account_guid")
        .join(members, "member_guid")
    )
    weight = F.col("n_product") * F.col("n_owner") * F.col("n_member")
    return combos.select(
        *OWNER_COLUMNS, start_col, (weight * F.coalesce("tx_total", F.lit(0))).alias("activity")
    )


def overdrawn_checking_accounts(ledger: Ledger) -> DataFrame:
    """Owned checking groups whose balance is strictly below zero, one row per owner."""
    g = _owned_group_activity(ledger, ledger.checking.select("account_guid", "starting_balance"), "starting_balance")
    # Fractions of a cent count in the comparison; only the result is rounded.
    exact = F.col("starting_balance") + F.col("activity")
    return g.where(exact < 0).select(*OWNER_COLUMNS, money(exact).alias("balance"))


def overpaid_loans(ledger: Ledger) -> DataFrame:
    """Owned loan groups whose payments strictly exceed the starting debt."""
    g = _owned_group_activity(ledger, ledger.loans.select("account_guid", "starting_debt"), "starting_debt")
    return g.where(F.col("activity") > F.col("starting_debt")).select(
        *OWNER_COLUMNS, money(F.col("activity") - F.col("starting_debt")).alias("overpaid_amount")
    )


def total_assets(ledger: Ledger) -> DataFrame:
    """One row: sum of checking balances minus sum of remaining loan debts (0.00 if none).

    A global aggregate always yields exactly one row, also on empty tables.
    """
    deposits = checking_balances(ledger).select(F.col("balance").alias("v"))
    debts = loan_balances(ledger).select((-F.col("remaining_debt")).alias("v"))
    return deposits.unionByName(debts).agg(
        money(F.coalesce(F.sum("v"), zero())).alias("total_assets")
    )


# What the first two steps compute, as SQL over the ledger tables.

ACCOUNT_OWNERS_SQL = """
WITH p AS (
  SELECT 'checking' AS product, account_guid, CAST(starting_balance AS DECIMAL(38,2)) AS starting_value FROM checking
  UNION ALL
  SELECT 'loan', account_guid, CAST(starting_debt AS DECIMAL(38,2)) FROM loans)
SELECT p.product, p.account_guid, m.member_guid, m.first_name, m.last_name, p.starting_value
FROM p JOIN accounts a ON a.account_guid = p.account_guid
JOIN members m ON m.member_guid = a.member_guid
"""

ACCOUNT_ACTIVITY_SQL = """
WITH acc AS (
  SELECT account_guid FROM checking WHERE account_guid IS NOT NULL
  UNION
  SELECT account_guid FROM loans WHERE account_guid IS NOT NULL)
SELECT acc.account_guid,
       CAST(COALESCE(SUM(t.transaction_amount), 0) AS DECIMAL(38,2)) AS activity,
       CAST(COUNT(t.transaction_amount) AS BIGINT) AS tx_count
FROM acc LEFT JOIN transactions t ON t.account_guid = acc.account_guid
GROUP BY acc.account_guid
"""
