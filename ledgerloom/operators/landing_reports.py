"""Reports on the landing area itself: re-sent files, late arrivals, load outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_file_detection(landing: DataFrame) -> DataFrame:
    """Files whose non-empty content repeats an earlier file byte for byte.

    Two contents are taken as equal when their SHA-256 digests and lengths are, so file texts
    are read where they lie and never shuffled.  The original is the earliest arrival (least
    file_id on ties).
    """
    files = landing.where(F.length("content") > 0).select(
        "file_id", "drop_name", "file_name", "arrived_at",
        F.sha2("content", 256).alias("digest"), F.length("content").alias("length"),
    )
    groups = files.groupBy("digest", "length").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("arrived_at", "file_id"))["file_id"].alias("original_file_id"),
    ).where(F.col("copies") >= 2)
    copies = files.join(groups, ["digest", "length"]).where(F.col("file_id") != F.col("original_file_id"))
    return copies.select(
        F.col("file_id").cast("bigint"), "drop_name", "file_name",
        F.col("original_file_id").cast("bigint"), F.col("copies").cast("bigint"),
    )


def late_file_report(landing: DataFrame, hours: int = 24) -> DataFrame:
    """Files that arrived more than ``hours`` after the first file of their drop."""
    starts = landing.groupBy("drop_name").agg(F.min("arrived_at").alias("drop_start"))
    return (
        landing.select("file_id", "drop_name", "file_name", "arrived_at")
        .join(starts, "drop_name")
        .where(F.col("arrived_at") > F.col("drop_start") + F.make_dt_interval(hours=F.lit(hours)))
        .select(
            F.col("file_id").cast("bigint"), "drop_name", "file_name", "drop_start", "arrived_at",
            F.timestamp_diff("HOUR", F.col("drop_start"), F.col("arrived_at")).cast("bigint").alias("hours_late"),
        )
    )


def load_audit_summary(audit: DataFrame) -> DataFrame:
    """Files and record counts per drop and load status."""
    return audit.groupBy("drop_name", "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("rows_read").cast("bigint").alias("rows_read"),
        F.sum("rows_written").cast("bigint").alias("rows_written"),
    )


DUPLICATE_FILE_DETECTION_SQL = """
WITH f AS (SELECT * FROM landing_files WHERE length(content) > 0),
g AS (
  SELECT content, COUNT(*) AS copies, arg_min(file_id, (arrived_at, file_id)) AS original_file_id
  FROM f GROUP BY content HAVING COUNT(*) >= 2)
SELECT f.file_id, f.drop_name, f.file_name, g.original_file_id, CAST(g.copies AS BIGINT) AS copies
FROM f JOIN g ON f.content = g.content
WHERE f.file_id <> g.original_file_id
"""

LATE_FILE_REPORT_SQL = """
WITH s AS (SELECT drop_name, MIN(arrived_at) AS drop_start FROM landing_files GROUP BY drop_name)
SELECT l.file_id, l.drop_name, l.file_name, s.drop_start, l.arrived_at,
       CAST((epoch_us(l.arrived_at) - epoch_us(s.drop_start)) // 3600000000 AS BIGINT) AS hours_late
FROM landing_files l JOIN s ON s.drop_name = l.drop_name
WHERE l.arrived_at > s.drop_start + INTERVAL 24 HOUR
"""

DISCOVER_FILES_SQL = r"""
WITH cat AS (
  SELECT DISTINCT NULLIF(regexp_replace(table_name, '^[ \t]+', ''), '') AS table_name FROM catalog_columns)
SELECT l.file_id, l.drop_name, l.file_name,
       substring(l.file_name, 1, length(l.file_name) - 4) AS table_name,
       substring(l.file_name, 1, length(l.file_name) - 4) IN (SELECT table_name FROM cat WHERE table_name IS NOT NULL) AS in_catalog,
       CAST(octet_length(encode(l.content)) AS BIGINT) AS bytes
FROM landing_files l
WHERE lower(l.file_name) LIKE '%.csv' AND l.file_name <> 'INFORMATION_SCHEMA.csv'
"""
