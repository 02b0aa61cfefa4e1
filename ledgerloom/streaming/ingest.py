"""Continuous ingest: landing files arrive as a stream and each is loaded exactly once.

Every micro-batch of landing rows goes through the same inspection as a batch load (parse,
validate, conform, type-check) and is written in three idempotent steps, each a partition
``_batch=<id>`` overwritten on replay:

1. the staged inspection of the batch,
2. the typed rows of its loaded files, one Parquet dataset per catalog table,
3. the batch's audit rows.

The query checkpoint records which input files every batch covered.  A batch interrupted
before its commit is replayed with the same id and the same files, and overwrites its own
partitions, so a stop at any point neither loses nor repeats a file.  Files already audited
by an earlier batch are skipped as well.  Tables are created empty on the first start only.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators import files as FILES
from ledgerloom.operators.catalog import TableDef
from ledgerloom.plans.load import MAX_CONCURRENT_WRITES, Loader
from ledgerloom.streaming import sinks

AUDIT_SCHEMA = (
    "file_id bigint, drop_name string, file_name string, table_name string, status string, "
    "missing_columns array<string>, extra_columns array<string>, rows_read bigint, rows_written bigint"
)
LANDING_SCHEMA = "file_id bigint, drop_name string, file_name string, arrived_at timestamp_ntz, content string"


@dataclass
class StreamIngest:
    """Streaming loader of landing files into catalog tables stored under ``root``."""

    spark: SparkSession
    defs: list[TableDef]
    root: str

    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    @property
    def audit_path(self) -> str:
        return f"{self.root}/audit"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def _schema(self, d: TableDef) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in zip(d.columns, d.types))

    def _started(self) -> bool:
        try:
            self.spark.read.parquet(f"{self.root}/_started").limit(1).collect()
            return True
        except AnalysisException:
            return False

    def prepare(self) -> None:
        """Create every catalog table and the audit empty, on the first start only."""
        if self._started():
            return
        for d in self.defs:
            sinks.init_sink(self.spark, self.table_path(d.name), self._schema(d))
        sinks.init_sink(self.spark, self.audit_path, AUDIT_SCHEMA)
        self.spark.createDataFrame([(True,)], "started boolean").write.mode("overwrite").parquet(
            f"{self.root}/_started"
        )

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        loader = Loader(self.spark, self.defs, database="", work_dir=self.root)
        done = sinks.read_batches(self.spark, self.audit_path, AUDIT_SCHEMA).where(
            F.col(sinks.BATCH_COLUMN) != batch_id
        ).select("file_id")
        fresh = batch.join(done, "file_id", "left_anti")
        staged = loader.stage(fresh, f"{self.root}/_staging/{sinks.BATCH_COLUMN}={batch_id}")
        # Table partitions are independent, so they are written as concurrent Spark jobs;
        # the audit partition is written last, once every table partition exists.
        with ThreadPoolExecutor(max_workers=max(1, min(MAX_CONCURRENT_WRITES, len(self.defs)))) as pool:
            list(pool.map(
                lambda d: sinks.write_batch(loader.typed_rows(staged, d), batch_id, self.table_path(d.name)),
                self.defs,
            ))
        sinks.write_batch(staged.select(*FILES.AUDIT_COLUMNS), batch_id, self.audit_path)

    def start(self, landing_stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        self.prepare()
        writer = (
            landing_stream.writeStream.option("checkpointLocation", self.checkpoint)
            .foreachBatch(self.process_batch)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def audit(self) -> DataFrame:
        return sinks.read_batches(self.spark, self.audit_path, AUDIT_SCHEMA).drop(sinks.BATCH_COLUMN)

    def table(self, name: str) -> DataFrame:
        d = next(d for d in self.defs if d.name == name)
        return sinks.read_batches(self.spark, self.table_path(name), self._schema(d)).drop(sinks.BATCH_COLUMN)


def landing_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Landing rows arriving as Parquet files in ``folder``, oldest file first."""
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
