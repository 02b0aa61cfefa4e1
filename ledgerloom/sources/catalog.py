"""Reading the column catalog: one row per declared column, in catalog (line) order.

The catalog arrives either as a table of fields already split by a CSV reader, or as CSV
text (a copy of the catalog file dropped into the landing area).  Either way a field loses
its leading spaces and tabs, and a field left empty is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import csv_text

CATALOG_FIELDS = ("table_schema", "table_name", "ordinal_position", "column_name", "data_type")

# Catalog file name, excluded from data loads.
CATALOG_FILE_NAME = "INFORMATION_SCHEMA.csv"


def strip_leading(text: Column) -> Column:
    """Leading spaces and tabs removed, trailing white space kept, '' becomes NULL."""
    return F.nullif(F.regexp_replace(text, r"^[ \t]+", ""), F.lit(""))


def catalog_scan(catalog: DataFrame) -> DataFrame:
    """The catalog table with every string field cleaned of leading white space."""
    return catalog.select(
        F.col("line_no").cast("int").alias("line_no"),
        *[strip_leading(F.col(c).cast("string")).alias(c) for c in CATALOG_FIELDS],
    )


def catalog_from_files(landing: DataFrame, file_name: str = CATALOG_FILE_NAME) -> DataFrame:
    """Catalog rows parsed from catalog copies in the landing area.

    Each file is parsed on its own row: spaces after commas are skipped, quoted types with
    commas stay one field, and header names pick the five catalog fields (absent ones are
    NULL).  ``line_no`` is the physical line where the record starts (header is line 1).
    """
    files = landing.where(F.col("file_name") == F.lit(file_name)).select(
        "file_id", csv_text.split_lines(F.col("content"), skip_initial_space=True).alias("lines")
    )
    # Physical start line of every piece: 1 + its index + newlines inside earlier pieces.
    starts = F.transform(
        "lines",
        lambda r, i: F.lit(1) + i + F.aggregate(
            F.slice(F.col("lines"), 1, i), F.lit(0), lambda acc, x: acc + csv_text.newline_count(x)
        ),
    )
    records = files.select(
        "file_id",
        F.filter(F.arrays_zip(F.col("lines").alias("text"), starts.alias("line_no")), lambda x: x["text"] != "").alias("recs"),
    )
    # The generator input is wrapped in coalesce so that Catalyst infers no predicate on the
    # parsed records (which would copy the parse into a pushed-down filter).
    with_header = records.select(
        "file_id",
        csv_text.split_fields(F.get(F.col("recs"), 0)["text"], skip_initial_space=True).alias("header"),
        F.posexplode(F.coalesce(F.col("recs"), F.array())).alias("pos", "rec"),
    ).where(F.col("pos") > 0)
    fields = csv_text.split_fields(F.col("rec")["text"], skip_initial_space=True)
    return with_header.select(
        F.col("file_id").cast("bigint"),
        F.col("rec")["line_no"].cast("int").alias("line_no"),
        *[
            F.nullif(
                F.get(fields, F.array_position(F.col("header"), F.lit(name.upper())).cast("int") - 1),
                F.lit(""),
            ).alias(name)
            for name in CATALOG_FIELDS
        ],
    )
