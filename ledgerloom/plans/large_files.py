"""Load one CSV file that is too large for one machine into its catalog table.

The rules are those of every load (:mod:`ledgerloom.operators.files`).  They are applied to each record as if it
were a file of its own under the same header; the file is accepted if all of its records are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.context import materialize
from ledgerloom.functions import csv_text
from ledgerloom.operators import files as FILES
from ledgerloom.plans import warehouse as W
from ledgerloom.plans.load import TARGET, Loader, RowCountError
from ledgerloom.sources.large_csv import PLACE, read_large_csv

# Worst first: a file has the first of these that one of its records has.
STATUSES = ("unreadable", "unknown_table", "missing_columns", "invalid_values", "loaded")


def _checked_records(loader: Loader, records: DataFrame, table_name: str) -> DataFrame:
    """Each record as a one-record file; the header itself as a file without records."""
    d = next((d for d in loader.defs if d.name == table_name), None)
    first = records.agg(F.min_by(F.struct(*PLACE, "record"), F.struct(*PLACE)).alias("first")).select(
        "first.*", csv_text.split_fields(F.col("first.record")).alias("fields")).first()
    is_header = (F.col("block") == F.lit(first["block"])) & (F.col("line") == F.lit(first["line"]))

    def strings(values: list[str] | tuple[str, ...]):
        return F.array(*[F.lit(v) for v in values]).cast("array<string>")

    no_records = F.array().cast("array<array<string>>")
    as_files = records.select(
        F.col("record").alias("content"), "cut_off", F.lit(table_name).alias("table_name"), F.lit(d is not None).alias("in_catalog"),
        (strings(d.columns) if d else F.lit(None).cast("array<string>")).alias("columns"),
        (strings(d.types) if d else F.lit(None).cast("array<string>")).alias("types"),
        strings(first["fields"] or []).alias("header"),
        F.when(is_header, no_records).otherwise(F.array(csv_text.split_fields(F.col("record")))).alias("records"),
    )
    type_names = sorted(set(d.types)) if d else []
    return FILES.inspect_files(as_files, type_names, loader.fill_missing, loader.date_formats).select(
        "status", "missing_columns", "extra_columns", "data_rows", "values", F.col("table_name").alias(TARGET))


def load_large_file(loader: Loader, path: str) -> DataFrame:
    """Append the file at ``path`` to the existing table named by its stem, whole or not at all.

    Returns its audit row, as :func:`ledgerloom.plans.load.load_file` does; ``file_id`` is a hash of the path and ``drop_name``
    the folder.  The records are staged once, so the rows written are those that were checked.
    """
    spark, work_dir = loader.spark, f"{loader.work_dir}/large-{uuid.uuid4().hex[:8]}"
    folder, _, file_name = path.rpartition("/")
    table_name = file_name[:-4]
    records = read_large_csv(spark, path, work_dir)
    status, missing, extra, rows = "unreadable", [], [], 0
    if not records.isEmpty():
        staged = materialize(_checked_records(loader, records, table_name), f"{work_dir}/checked")
        rank = F.array_position(F.array(*[F.lit(s) for s in STATUSES]), F.col("status"))
        seen = staged.agg(
            F.min(rank).alias("rank"), F.sum("data_rows").alias("rows"),
            F.first("missing_columns").alias("missing"), F.first("extra_columns").alias("extra"),
        ).first()
        status, missing, extra = STATUSES[seen["rank"] - 1], seen["missing"] or [], seen["extra"] or []
        rows = 0 if status == "unreadable" else seen["rows"]
    if status == "loaded" and rows:
        d = next(d for d in loader.defs if d.name == table_name)
        written = W.append_rows(loader.typed_rows(staged, d), loader.database, d)
        if written != rows:
            raise RowCountError(f"table {table_name} grew by {written} rows instead of {rows}")
    audit = spark.createDataFrame(
        [(path, folder, file_name, table_name, status, missing, extra, rows, rows if status == "loaded" else 0)],
        "path string, drop_name string, file_name string, table_name string, status string, missing_columns array<string>, "
        "extra_columns array<string>, rows_read bigint, rows_written bigint",
    )
    return audit.withColumn("file_id", F.xxhash64("path")).select(*FILES.AUDIT_COLUMNS)
