"""Document lengths in flat token files that have no index.

A flat token file is nothing but token ids, one document after another, each ended by a
separator id.  Files are read in blocks by byte range, so many tasks share a large one, and
every block is searched for separators independently and at vector speed.  A document may span
blocks, so a prefix scan over the blocks' summaries (how many tokens and separators, and where
the last separator is) then tells where each block's first document began and which number it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.context import materialize, new_work_dir

#: Bytes of token files that one task reads, about.
TASK_BYTES = 128 << 20


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there; without a scheme it is a local one."""
    if path.startswith("/") or path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def read_token_files(spark: SparkSession, path: str, token_bytes: int = 2, block_tokens: int = 1 << 20) -> DataFrame:
    """Blocks of the flat files under ``path``: ``file``, ``block`` from 0 and ``tokens``.

    Files may have any size: a task reads its own blocks only.  An empty file is one empty block.
    """
    size = token_bytes * block_tokens
    # Without its content column, this source only lists the files.
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length")
    total = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    last = F.floor((F.greatest(F.col("length"), F.lit(1)) - 1) / size).cast("int")
    blocks = files.select("file", F.explode(F.sequence(F.lit(0), last)).alias("block")).repartition(tasks, "file", "block")

    def read_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, block in zip(batch["file"], batch["block"]):
                system, place = file_system(file)
                with system.open_input_file(place) as source:
                    source.seek(int(block) * size)
                    yield pd.DataFrame({"file": [file], "block": [block], "tokens": [source.read(size)]})

    return blocks.mapInPandas(read_blocks, "file string, block int, tokens binary")


def document_spans(blocks: DataFrame, separator: int, token_type: str = "<u2") -> DataFrame:
    """Where each document of the files lies: ``file``, ``document`` from 0, ``first_token``,
    ``n_tokens`` without the separator, and ``ended``.

    ``blocks`` has ``file``, ``block``, which orders a file's blocks, and ``tokens``, whole ids
    of ``token_type`` as bytes.  NULL or empty blocks hold nothing.  Tokens after a file's last
    separator are a document with ``ended`` false; two separators in a row enclose an empty one.
    """

    def find_separators(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [np.frombuffer(b or b"", dtype=token_type) for b in batch["tokens"]]
            yield pd.DataFrame({
                "file": batch["file"], "block": batch["block"], "length": [len(i) for i in ids],
                "found": [np.flatnonzero(i == separator) for i in ids],
            })

    kinds = dict(blocks.dtypes)
    schema = f"file {kinds['file']}, block {kinds['block']}, length long, found array<long>"
    searched = materialize(
        blocks.select("file", "block", "tokens").mapInPandas(find_separators, schema), new_work_dir(blocks.sparkSession, "separators"))
    # The windows see one short row per block; the separators themselves stay where they were found.
    in_file = Window.partitionBy("file")
    earlier = in_file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summaries = searched.select("file", "block", "length", F.size("found").alias("n"), F.array_max("found").alias("last"))
    begins = summaries.withColumn("begin", F.coalesce(F.sum("length").over(earlier), F.lit(0))).select(
        "file", "block", "begin",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents"),
        # Where the document that is open at the start of the block began.
        F.coalesce(F.max(F.col("begin") + F.col("last")).over(earlier) + 1, F.lit(0)).alias("open"),
        (F.col("block") == F.max("block").over(in_file)).alias("is_last"),
    )
    placed = searched.join(begins, ["file", "block"]).withColumn("found", F.transform("found", lambda p: p + F.col("begin")))
    end = F.col("begin") + F.col("length")
    open_end = F.coalesce(F.array_max("found") + 1, F.col("open"))
    ends = F.when(F.col("is_last") & (open_end < end), F.concat("found", F.array(end))).otherwise(F.col("found"))
    starts = F.concat(F.array("open"), F.transform("found", lambda p: p + 1))
    return (
        placed.select("file", "documents", "found", ends.alias("ends"), starts.alias("starts"))
        .select("file", "documents", "found", "starts", F.posexplode("ends").alias("k", "end"))
        .select(
            "file",
            (F.col("documents") + F.col("k")).alias("document"),
            F.get("starts", F.col("k")).alias("first_token"),
            (F.col("end") - F.get("starts", F.col("k"))).alias("n_tokens"),
            (F.col("k") < F.size("found")).alias("ended"),
        )
    )
