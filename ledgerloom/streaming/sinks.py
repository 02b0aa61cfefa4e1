"""An idempotent micro-batch sink: one Parquet partition per batch id.

Each micro-batch is written to ``<path>/_batch=<id>`` with dynamic partition overwrite.  A
batch that is replayed after a failure (same id, same rows) replaces its own partition, so
rows are never doubled; together with the query's checkpoint this gives exactly-once
output across stops and restarts.  For aggregations in ``update`` mode each batch holds the
new values of the keys it touched; :func:`latest_rows` reads the newest value per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "_batch"


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    (
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def start_batch_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "update",
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` writing every micro-batch to its own partition of ``path``."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, path))
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def init_sink(spark: SparkSession, path: str, schema: str) -> None:
    """Create the sink folder (without rows) so that it can be read before any batch."""
    empty = spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} bigint")
    empty.write.mode("append").partitionBy(BATCH_COLUMN).parquet(path)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every written batch, with its ``_batch`` id (empty before the first batch)."""
    return spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(path)


def latest_rows(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """The newest written row of every key (the current state of an update-mode stream).

    A ``max_by`` aggregation aggregates partially before its shuffle, so a key updated in
    many batches sends one row per partition, not one per batch.
    """
    rows = read_batches(spark, path, schema)
    values = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return newest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])
