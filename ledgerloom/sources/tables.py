"""The ledger: five related tables plus the free-form custom fields table.

A :class:`Ledger` bundles the DataFrames the ledger operators read.  It can come from a
folder of Parquet tables (lower-case names) or from the catalog tables a load wrote
(upper-case names such as ``MEMBERS``); column names are normalised to lower case either
way, so operators are written once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LEDGER_TABLES = ("members", "accounts", "checking", "loans", "transactions", "custom_fields")

# Columns each ledger table must provide, in their stored order.
LEDGER_COLUMNS = {
    "members": ("member_guid", "first_name", "last_name", "dob"),
    "accounts": ("account_guid", "member_guid", "creation_date"),
    "checking": ("account_guid", "starting_balance"),
    "loans": ("account_guid", "starting_debt"),
    "transactions": ("account_guid", "transaction_amount", "post_date"),
    "custom_fields": ("custom_guid", "custom_date", "custom_text", "custom_numeric"),
}


def lower_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its lower-case spelling."""
    return df.toDF(*[c.lower() for c in df.columns])


@dataclass(frozen=True)
class Ledger:
    members: DataFrame
    accounts: DataFrame
    checking: DataFrame
    loans: DataFrame
    transactions: DataFrame
    custom_fields: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        df = getattr(self, name)
        if df is None:
            raise ValueError(f"ledger has no {name} table")
        return df

    def extended(self, other: "Ledger") -> "Ledger":
        """Rows of this ledger followed by the rows of ``other``, matched by column name."""
        parts = {}
        for name in LEDGER_TABLES:
            mine, theirs = getattr(self, name), getattr(other, name)
            if mine is None or theirs is None:
                parts[name] = mine if theirs is None else theirs
                continue
            cols = LEDGER_COLUMNS[name]
            parts[name] = mine.select(*cols).unionByName(theirs.select(*cols))
        return Ledger(**parts)


def read_ledger(spark: SparkSession, folder: str) -> Ledger:
    """Ledger tables stored as ``<folder>/<name>.parquet``."""
    parts = {
        name: lower_columns(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))
        for name in LEDGER_TABLES
    }
    return Ledger(**parts)


def ledger_from_catalog_tables(spark: SparkSession, database: str) -> Ledger:
    """Ledger over the upper-case catalog tables a load wrote into ``database``.

    All tables but ``CUSTOM_FIELDS`` are needed; an absent one is an error that names it.
    """
    names = {t.name.lower(): t.name for t in spark.catalog.listTables(database)}
    missing = [name.upper() for name in LEDGER_TABLES if name not in names and name != "custom_fields"]
    if missing:
        raise ValueError(f"database {database} has no table {', '.join(missing)}; load the ledger files first")
    parts = {}
    for name in LEDGER_TABLES:
        stored = names.get(name)
        parts[name] = (
            lower_columns(spark.table(f"`{database}`.`{stored}`")) if stored is not None else None
        )
    return Ledger(**parts)
