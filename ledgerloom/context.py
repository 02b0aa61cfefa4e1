"""Session-level helpers: where to write work files, and safe lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows, such as received files, in each partition of a large table that :func:`spread` deals out.
SPREAD_ROWS = 500


def work_root(spark: SparkSession) -> str:
    """Shared folder for the job's own files: the one named in ``spark.checkpoint.dir``.

    Every executor must be able to read what another one wrote there, so a cluster session
    without that setting is an error.  With a local master there is only one machine, and a
    fresh temporary folder is set for the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.conf.get("spark.master", "")
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="ledgerloom-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path under :func:`work_root`, unique to this run."""
    return f"{work_root(spark)}/ledgerloom/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None, row_group_bytes: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back.

    This cuts the lineage of iterative or multi-consumer plans: a lost executor recomputes
    from the written files, not from the start of the job.  ``partition_by`` lays the files
    out by those columns, so readers that filter on them read only their own partitions.

    Spark reads thousands of rows of a row group at once.  ``row_group_bytes`` keeps row groups
    to about that size, for rows so large that this would take too much memory.
    """
    writer = df.write.mode("overwrite")
    if row_group_bytes:
        # By default a row group's size is first looked at after 100 rows.
        writer = writer.option("parquet.block.size", row_group_bytes).option("parquet.page.size.row.check.min", 1)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as the cluster runs tasks at once, none much above its share.

    Parsing received files is CPU-heavy per row; a landing table stored as a few large row
    groups would otherwise be parsed by a few tasks, since only one task reads a row group and the
    other partitions of its file are empty.  Inputs dealt out well already are left as they are.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) leave the layout to Spark.
        return df
    if not df.inputFiles():
        return df.repartition(target) if current < target else df
    rows = [r["count"] for r in df.groupBy(F.spark_partition_id().alias("part")).count().collect()]
    if current >= target and max(rows, default=0) * target <= 2 * sum(rows):
        return df
    return df.repartition(max(target, sum(rows) // SPREAD_ROWS))
