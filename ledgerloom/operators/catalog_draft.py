"""Draft a column catalog from received CSV files, for tables that no catalog declares yet.

Each file is looked at on its own: per column, how many values there are and how many are dates,
timestamps or numbers.  These counts add up over files, so however much was received, only one row per
file and column is grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.context import materialize
from ledgerloom.functions import nulls, types as T

#: Share of a column's values, in percent, that must have a type's format.
FITTING = 95
#: A number such as 007 is text: its zeros would be lost.
NEEDLESS_ZERO = r"^[+-]?0\d"


def _is_number(text: Column) -> Column:
    return text.rlike(T.DECIMAL_TEXT) & ~text.rlike(NEEDLESS_ZERO)


def _decimals(text: Column) -> Column:
    """Digits after the point once a number's exponent is written out."""
    exponent = F.coalesce(F.regexp_extract(text, r"[eE]([+-]?\d+)\z", 1).try_cast("int"), F.lit(0))
    return F.greatest(F.length(F.regexp_extract(text, r"\.(\d*)", 1)) - exponent, F.lit(0))


def column_counts(parsed: DataFrame) -> DataFrame:
    """One row per readable file and named column, with the values' count by format.

    ``parsed`` comes from :func:`ledgerloom.sources.landing.parse_files`.  A file without a header, or with a record
    longer than it, has no rows here; one whose header has no names has one with a NULL ``column_name``.
    """
    readable = F.col("header").isNotNull() & ~F.exists("records", lambda r: F.size(r) > F.size("header"))
    names = F.filter(F.array_distinct("header"), lambda name: name != "")
    columns = F.transform(names, lambda name, place: F.struct(
        (place + 1).alias("ordinal_position"), name.alias("column_name"),
        F.filter(
            F.transform("records", lambda r: nulls.null_if_token(F.get(r, F.array_position("header", name).cast("int") - 1))),
            lambda value: value.isNotNull(),
        ).alias("values"),
    ))
    file = F.when(readable, F.array(F.struct("table_name", "header", "arrived_at", "file_id", columns.alias("columns"))))
    values = F.col("values")
    return (
        parsed.select(F.inline(F.coalesce(file, F.array()))).select("*", F.inline_outer("columns")).select(
            "table_name", "header", "arrived_at", "file_id", "ordinal_position", "column_name",
            F.coalesce(F.size(values), F.lit(0)).alias("filled"),
            F.size(F.filter(values, lambda v: T.parse_date(v).isNotNull())).alias("dates"),
            F.size(F.filter(values, lambda v: T.parse_timestamp(v).isNotNull())).alias("timestamps"),
            F.size(F.filter(values, _is_number)).alias("numbers"),
            F.array_max(F.transform(F.filter(values, _is_number), _decimals)).alias("decimals"),
        )
    )


def draft_catalog(parsed: DataFrame, work_dir: str) -> DataFrame:
    """Columns of every received table with the type that fits at least ``FITTING`` percent of the values.

    Returns ``table_name``, ``column_name``, ``ordinal_position``, ``data_type`` and ``misfits``, the values without the
    type's format.  A table has the columns of its most common header; of equally common ones, the one
    received first.  Values of all its files count, whatever their headers' order.
    """
    counts = materialize(column_counts(parsed), f"{work_dir}/column-counts")
    headers = counts.where("ordinal_position is null or ordinal_position = 1").groupBy("table_name", "header").agg(
        (-F.count(F.lit(1))).alias("minus_files"), F.min(F.struct("arrived_at", "file_id")).alias("first"))
    chosen = headers.groupBy("table_name").agg(F.min(F.struct("minus_files", "first", "header")).alias("best"))
    columns = chosen.select(
        "table_name", F.posexplode(F.filter(F.array_distinct("best.header"), lambda name: name != "")).alias("place", "column_name"))
    totals = counts.groupBy("table_name", "column_name").agg(
        *(F.sum(c).alias(c) for c in ("filled", "dates", "timestamps", "numbers")), F.max("decimals").alias("decimals"))

    def fits(count: str) -> Column:
        return (F.col("filled") > 0) & (100 * F.col(count) >= FITTING * F.col("filled"))

    number = F.format_string("NUMERIC(38,%d)", F.least(F.coalesce("decimals", F.lit(0)), F.lit(T.MAX_PRECISION)))
    kinds = (("dates", F.lit("DATE")), ("timestamps", F.lit("TIMESTAMP")), ("numbers", number))
    data_type, misfits = F.lit("VARCHAR"), F.lit(0)
    for count, name in reversed(kinds):
        data_type = F.when(fits(count), name).otherwise(data_type)
        misfits = F.when(fits(count), F.col("filled") - F.col(count)).otherwise(misfits)
    return columns.join(totals, ["table_name", "column_name"]).select(
        "table_name", "column_name", (F.col("place") + 1).cast("int").alias("ordinal_position"),
        data_type.alias("data_type"), misfits.cast("bigint").alias("misfits"),
    )


def write_catalog_file(draft: DataFrame, path: str) -> None:
    """Write a draft as one CSV file in the folder ``path``, in the form that a load reads as its catalog."""
    (
        draft.select(
            F.lit(None).cast("string").alias("TABLE_SCHEMA"), F.col("table_name").alias("TABLE_NAME"),
            F.col("ordinal_position").alias("ORDINAL_POSITION"), F.col("column_name").alias("COLUMN_NAME"),
            F.col("data_type").alias("DATA_TYPE"),
        )
        # One row per column of a table: metadata, whatever the size of the tables.
        .coalesce(1).sortWithinPartitions("TABLE_NAME", "ORDINAL_POSITION")
        .write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).csv(path)
    )
