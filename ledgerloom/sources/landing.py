"""The landing area: one row per received file, its whole text in ``content``.

A load picks up files whose name ends in ``.csv`` in any letter case, except the catalog
copy ``INFORMATION_SCHEMA.csv``.  The file stem (the name without its last four
characters, case kept) names the target table.

Every file is parsed on its own row with JVM regular expressions and higher-order array
functions, so parsing, header checks, conforming and type checks need no shuffle: the work
is spread over the files' partitions and a file never has to meet another file's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import csv_text
from ledgerloom.sources.catalog import CATALOG_FILE_NAME

LANDING_COLUMNS = ("file_id", "drop_name", "file_name", "arrived_at", "content")


def is_kept(file_name) -> object:
    return F.lower(file_name).endswith(".csv") & (file_name != F.lit(CATALOG_FILE_NAME))


def discover_files(landing: DataFrame, tables: DataFrame) -> DataFrame:
    """Kept files with their target table, whether the catalog names it, and byte size.

    ``tables`` is the catalog table list ``(table_name, columns, types)``; its columns
    travel with each file for the later checks.  Every task gets the whole list, so files stay
    where they lie: matched by a shuffle, all files of a table would go to one task.
    """
    kept = landing.where(is_kept(F.col("file_name"))).withColumn(
        "table_name", F.expr("substring(file_name, 1, length(file_name) - 4)")
    )
    return kept.join(F.broadcast(tables.select("table_name", "columns", "types")), "table_name", "left").select(
        "file_id", "drop_name", "file_name", "arrived_at", "content", "table_name",
        F.col("columns").isNotNull().alias("in_catalog"),
        F.octet_length("content").cast("bigint").alias("bytes"),
        "columns", "types",
    )


def parse_files(discovered: DataFrame) -> DataFrame:
    """Adds ``header`` (NULL without a header record), ``records`` (data records as arrays
    of unquoted field texts, file order), ``blank_lines`` and ``cut_off``, whether the text
    ends inside a quoted field."""
    lines = csv_text.split_lines(F.col("content"))
    with_lines = discovered.withColumn("_lines", lines)
    recs = F.filter("_lines", lambda x: x != "")
    parsed = F.transform(recs, lambda r: csv_text.split_fields(r))
    return (
        with_lines.withColumn("_parsed", parsed)
        .withColumn("blank_lines", F.size(F.filter("_lines", lambda x: x == "")).cast("bigint"))
        .withColumn("cut_off", F.coalesce(csv_text.has_open_quote(F.get("_lines", F.size("_lines") - 1)), F.lit(False)))
        .withColumn("header", F.get(F.col("_parsed"), 0))
        .withColumn(
            "records",
            F.when(F.size("_parsed") > 1, F.slice("_parsed", 2, F.size("_parsed") - 1)).otherwise(
                F.array().cast("array<array<string>>")
            ),
        )
        .drop("_lines", "_parsed")
    )
