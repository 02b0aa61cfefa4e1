"""Copying ledger tables to an external SQL database over JDBC, and back.

Rows are appended with Spark's JDBC writer (one connection per partition, committed per
partition) and read back with a partitioned JDBC read.  ``same_rows`` compares the two as
multisets with an exact-match ``exceptAll`` in both directions, so repeated rows, NULLs and
decimal scales all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.tables import LEDGER_TABLES, Ledger


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    b = b.select(*[F.col(c).cast(a.schema[c].dataType).alias(c) for c in a.columns])
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0


def database_roundtrip(ledger: Ledger, url: str, properties: dict | None = None) -> DataFrame:
    """Append each ledger table to the database, read it back and compare."""
    spark = ledger.members.sparkSession
    rows = []
    for name in LEDGER_TABLES:
        df = getattr(ledger, name)
        if df is None:
            continue
        written = df.count()
        write_table(df, url, name, properties)
        back = read_table(spark, url, name, properties)
        rows.append((name, written, back.count(), same_rows(df, back)))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_read bigint, same_rows boolean")
