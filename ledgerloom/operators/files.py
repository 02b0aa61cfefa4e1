"""Checks on parsed landing files, one file per row.

Starting from :func:`ledgerloom.sources.landing.parse_files`, :func:`inspect_files` adds
everything a load decides on: record shapes, the header verdict against the catalog, the
records bound to catalog columns, per-column type failures and the load status.  The
query-shaped views below (scan, normalize, validate, conform, enforce) are projections or
explodes of that one frame, so Catalyst prunes what a view does not need.

Load status, first match wins:

* ``unreadable``      -- empty, no header record, a record longer than the header, or an end
                         inside a quoted field
* ``unknown_table``   -- the file stem names no catalog table
* ``missing_columns`` -- a catalog column is absent from the header (case-sensitive)
* ``invalid_values``  -- a non-NULL value fails its column's declared type
* ``loaded``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import nulls, types as T

AUDIT_COLUMNS = (
    "file_id", "drop_name", "file_name", "table_name", "status",
    "missing_columns", "extra_columns", "rows_read", "rows_written",
)


def empty_strings() -> Column:
    return F.array().cast("array<string>")


def inspect_files(
    parsed: DataFrame, type_names: list[str], fill_missing: bool = False, date_formats: tuple[str, ...] = ()
) -> DataFrame:
    """Per-file shape, header verdict, conformed values, type checks and status.

    ``type_names`` lists the resolved types the catalog uses, so that type checks compile
    to static casts.  With ``fill_missing`` a file lacking catalog columns is still loaded,
    its missing columns NULL; by default such a file is rejected as ``missing_columns``.
    ``date_formats`` accepts more date spellings (see :func:`ledgerloom.functions.types.parse_date`).
    """
    header = F.col("header")
    has_header = header.isNotNull()
    n_header = F.size(header)
    known = F.col("in_catalog")
    df = (
        parsed.withColumn("header_fields", F.when(has_header, n_header).cast("int"))
        .withColumn("data_rows", F.size("records").cast("bigint"))
        .withColumn("short_rows", F.size(F.filter("records", lambda r: F.size(r) < n_header)).cast("bigint"))
        .withColumn("long_rows", F.size(F.filter("records", lambda r: F.size(r) > n_header)).cast("bigint"))
        .withColumn(
            "missing_columns",
            F.when(known & has_header, F.array_except("columns", header)),
        )
        .withColumn(
            "extra_columns",
            F.when(known & has_header, F.array_except(F.array_distinct(header), F.col("columns"))),
        )
        .withColumn("valid", known & has_header & (F.size("missing_columns") == 0))
        .withColumn(
            "positions",
            F.when(known & has_header, F.transform("columns", lambda c: F.array_position(header, c).cast("int"))),
        )
    )
    loadable = F.col("valid") | (F.lit(fill_missing) & known & has_header)
    conformable = loadable & (F.col("long_rows") == 0)
    values = F.transform(
        "records",
        lambda r: F.transform("positions", lambda p: nulls.null_if_token(F.get(r, p - 1))),
    )
    df = df.withColumn("values", F.when(conformable, values))
    checks = F.transform(
        F.sequence(F.lit(0), F.size("columns") - 1),
        lambda j: F.struct(
            F.get(F.col("columns"), j).alias("column_name"),
            F.size(F.filter("values", lambda v: F.get(v, j).isNotNull())).cast("bigint").alias("checked"),
            F.size(
                F.filter("values", lambda v: T.value_fails(F.get(v, j), F.get(F.col("types"), j), type_names, date_formats))
            ).cast("bigint").alias("bad"),
        ),
    )
    df = df.withColumn("type_checks", F.when(conformable & (F.size("columns") > 0), checks))
    unreadable = (F.col("content") == "") | ~has_header | (F.col("long_rows") > 0) | F.col("cut_off")
    status = (
        F.when(unreadable, "unreadable")
        .when(~known, "unknown_table")
        .when(~loadable, "missing_columns")
        .when(F.exists("type_checks", lambda c: c["bad"] > 0), "invalid_values")
        .otherwise("loaded")
    )
    rows_read = F.when(unreadable, F.lit(0)).otherwise(F.col("data_rows")).cast("bigint")
    return (
        df.withColumn("status", status)
        .withColumn("rows_read", rows_read)
        .withColumn("rows_written", F.when(F.col("status") == "loaded", F.col("rows_read")).otherwise(0).cast("bigint"))
    )


def audit_rows(inspected: DataFrame) -> DataFrame:
    """The audit row of each file: status, header differences and record counts."""
    return inspected.select(
        F.col("file_id").cast("bigint"),
        "drop_name",
        "file_name",
        "table_name",
        "status",
        F.coalesce("missing_columns", empty_strings()).alias("missing_columns"),
        F.coalesce("extra_columns", empty_strings()).alias("extra_columns"),
        "rows_read",
        "rows_written",
    )


def rows_where(df: DataFrame, condition: Column, *columns: Column) -> DataFrame:
    """``columns`` of the rows where ``condition`` holds, selected by a generator.

    A ``where`` on a column derived from the per-file parse would be pushed below the
    projections that compute it, and Catalyst would copy the whole parse into the pushed
    predicate.  Emitting a one-element array only for matching rows keeps the parse in a
    single projection.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns))).otherwise(F.array())))


def csv_scan(parsed: DataFrame) -> DataFrame:
    """One row per data record: raw unquoted field texts and their count."""
    records = F.coalesce(F.col("records"), F.array().cast("array<array<string>>"))
    return parsed.select(F.col("file_id").cast("bigint"), F.posexplode(records).alias("pos", "fields")).select(
        "file_id", (F.col("pos") + 1).cast("int").alias("row_no"), "fields",
        F.size("fields").cast("int").alias("n_fields"),
    )


def normalize_nulls(scanned: DataFrame) -> DataFrame:
    """Scanned records with not-available tokens turned into NULL."""
    fields = F.transform("fields", lambda f: nulls.null_if_token(f))
    return scanned.select("file_id", "row_no", fields.alias("fields")).withColumn(
        "null_fields", F.size(F.filter("fields", lambda f: f.isNull())).cast("int")
    )


def row_shape_check(inspected: DataFrame) -> DataFrame:
    return rows_where(
        inspected, F.col("header").isNotNull(),
        F.col("file_id").cast("bigint").alias("file_id"), "header_fields", "data_rows", "short_rows",
        "long_rows", "blank_lines",
    )


def validate_columns(inspected: DataFrame) -> DataFrame:
    return rows_where(
        inspected, F.col("header").isNotNull(),
        F.col("file_id").cast("bigint").alias("file_id"),
        "table_name",
        F.col("in_catalog").alias("known_table"),
        F.coalesce(F.col("valid"), F.lit(False)).alias("valid"),
        "missing_columns",
        "extra_columns",
    )


def conform_columns(inspected: DataFrame) -> DataFrame:
    values = F.coalesce(F.col("values"), F.array().cast("array<array<string>>"))
    return inspected.select(
        F.col("file_id").cast("bigint"), "table_name", F.posexplode(values).alias("pos", "values")
    ).select("file_id", (F.col("pos") + 1).cast("int").alias("row_no"), "table_name", "values")


def enforce_types(inspected: DataFrame) -> DataFrame:
    checks = F.coalesce(
        F.col("type_checks"), F.array().cast("array<struct<column_name:string,checked:bigint,bad:bigint>>")
    )
    return inspected.select(F.col("file_id").cast("bigint"), "table_name", F.inline(checks))


def _known_with_header(inspected: DataFrame, *columns) -> DataFrame:
    return rows_where(inspected, F.col("in_catalog") & F.col("header").isNotNull(), *columns)


def header_layouts(inspected: DataFrame) -> DataFrame:
    """Distinct headers received per catalog table, with file counts and arrival range."""
    return (
        _known_with_header(inspected, "table_name", "header", "arrived_at", "columns")
        .groupBy("table_name", "header")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("files"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
            F.first("columns").alias("columns"),
        )
        .select(
            "table_name", "header", "files", "first_seen", "last_seen",
            (F.col("header") == F.col("columns")).alias("matches_catalog"),
        )
    )


def schema_drift_report(inspected: DataFrame) -> DataFrame:
    """Per table and arrival month: files matching, reordering, adding or lacking columns."""
    present = F.filter("positions", lambda p: p > 0)
    flags = _known_with_header(
        inspected,
        F.col("table_name"),
        F.trunc(F.to_date("arrived_at"), "month").alias("month"),
        (F.col("header") == F.col("columns")).alias("exact"),
        (present != F.array_sort(present)).alias("reordered"),
        (F.size("extra_columns") > 0).alias("has_extra"),
        (F.size("missing_columns") > 0).alias("has_missing"),
    )
    return flags.groupBy("table_name", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.count_if("exact").cast("bigint").alias("exact_files"),
        F.count_if("reordered").cast("bigint").alias("reordered_files"),
        F.count_if("has_extra").cast("bigint").alias("extra_files"),
        F.count_if("has_missing").cast("bigint").alias("missing_files"),
    )


def null_token_profile(inspected: DataFrame) -> DataFrame:
    """Occurrences of each not-available token per catalog column, before normalization."""
    idx = F.sequence(F.lit(0), F.size("columns") - 1)
    hits = F.flatten(
        F.transform(
            "records",
            lambda r: F.filter(
                F.transform(
                    idx,
                    lambda j: F.struct(
                        F.get(F.col("columns"), j).alias("column_name"),
                        F.get(r, F.get(F.col("positions"), j) - 1).alias("token"),
                    ),
                ),
                lambda h: nulls.is_na_token(h["token"]),
            ),
        )
    )
    return (
        inspected.select("table_name", F.explode(F.when(F.col("valid"), hits).otherwise(F.array())).alias("h"))
        .groupBy("table_name", F.col("h.column_name").alias("column_name"), F.col("h.token").alias("token"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
    )


def rejected_values_by_column(inspected: DataFrame) -> DataFrame:
    """Per catalog table and column: received files with values failing the declared type,
    and how many such values, so the worst feeds can be traced to a column."""
    return (
        enforce_types(inspected)
        .groupBy("table_name", "column_name")
        .agg(
            F.count_if(F.col("bad") > 0).cast("bigint").alias("files_with_bad_values"),
            F.sum("bad").cast("bigint").alias("bad_values"),
            F.sum("checked").cast("bigint").alias("checked_values"),
        )
    )
