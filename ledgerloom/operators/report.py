"""The printed ledger report as ``(section, is_header, line)`` rows.

Sections, in print order: overdrawn checking accounts, overpaid loans, total assets.  Each
has a header line; an empty list section prints ``None found.``.  Row amounts print with two
decimals and no separators; the total prints with thousands separators.  A NULL name or
value prints as ``None`` and names print untrimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.context import materialize, new_work_dir
from ledgerloom.operators import ledger as L
from ledgerloom.sources.tables import Ledger

# Section keys and their header lines, as printed.
SECTIONS = (
    ("overdrawn", "Overdrawn Checking Accounts:"),
    ("overpaid", "Overpaid Loans:"),
    ("total", "Total Assets:"),
)
EMPTY_SECTION_LINE = "None found."


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("None"))


def plain_amount(c: Column) -> Column:
    """Two decimals, leading ``-`` when negative, no separators; ``None`` for NULL."""
    return _text(c.cast(L.MONEY))


def grouped_amount(c: Column) -> Column:
    """Two decimals with comma thousands separators."""
    return F.coalesce(F.format_number(c.cast(L.MONEY), 2), F.lit("None"))


def _row_lines(df: DataFrame, section: str, label: str, amount_col: str) -> DataFrame:
    line = F.concat(
        F.lit("Member: "), _text(F.col("first_name")), F.lit(" "), _text(F.col("last_name")),
        F.lit(" | Account: "), _text(F.col("account_guid")),
        F.lit(f" | {label}: "), plain_amount(F.col(amount_col)),
    )
    return df.select(F.lit(section).alias("section"), F.lit(False).alias("is_header"), line.alias("line"))


def with_account_totals(ledger: Ledger, work_dir: str) -> Ledger:
    """The ledger with transactions replaced by one written row per account (its total).

    Every ledger answer only needs per-account totals, so the report reads the large
    transactions table once, writes the totals (one row per account) and lets all three
    answers read those.
    """
    totals = materialize(
        L.account_totals(ledger.transactions).select(
            "account_guid",
            F.col("tx_total").alias("transaction_amount"),
            F.lit(None).cast("date").alias("post_date"),
        ),
        work_dir,
    )
    return Ledger(ledger.members, ledger.accounts, ledger.checking, ledger.loans, totals, ledger.custom_fields)


def ledger_report(ledger: Ledger, work_dir: str | None = None) -> DataFrame:
    """All report lines.  The three answers share one read of the transactions."""
    spark = ledger.transactions.sparkSession
    work_dir = work_dir or new_work_dir(spark, "report")
    ledger = with_account_totals(ledger, f"{work_dir}/totals")
    overdrawn = _row_lines(L.overdrawn_checking_accounts(ledger), "overdrawn", "Balance", "balance")
    overpaid = _row_lines(L.overpaid_loans(ledger), "overpaid", "Overpaid Amount", "overpaid_amount")
    total = L.total_assets(ledger).select(
        F.lit("total").alias("section"),
        F.lit(False).alias("is_header"),
        grouped_amount(F.col("total_assets")).alias("line"),
    )
    # Read twice below: for its lines, and for which sections have any.
    body = materialize(overdrawn.unionByName(overpaid), f"{work_dir}/lines")
    headers = spark.createDataFrame(
        [(key, True, text) for key, text in SECTIONS], "section string, is_header boolean, line string"
    )
    list_sections = headers.where(F.col("section") != "total").select("section")
    # Distinct sections of the body aggregate to at most three rows before any exchange.
    present = body.select("section").distinct()
    empty = list_sections.join(present, "section", "left_anti").select(
        "section", F.lit(False).alias("is_header"), F.lit(EMPTY_SECTION_LINE).alias("line")
    )
    return headers.unionByName(body).unionByName(empty).unionByName(total)
