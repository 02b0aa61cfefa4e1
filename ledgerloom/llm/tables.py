"""Readers of the corpus tables, and helpers shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
#: A word: a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A corpus table, in a session set up for texts (:func:`use_small_batches`)."""
    use_small_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def use_small_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Send texts to Python ``rows`` at a time, in this session.

    Spark's default of 10,000 rows suits numbers; as many texts take hundreds of megabytes of
    every executor, in the JVM and in each Python worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def slices(batches: Iterator[pd.DataFrame], rows: int = 100) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, few at a time, to bound what a task holds of results."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows]


def arrow_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same for Arrow batches, whose whole numbers stay exact beside NULLs, unlike in pandas."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def remainder_of(column: str, divisor: int) -> Column:
    """CRC-32 of a column's value written as text, modulo ``divisor``; NULL for NULL."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor
