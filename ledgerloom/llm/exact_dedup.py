"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A batch of documents is first reduced to
one row per text, so a text with very many copies is a single row in every later step; the
batch's texts then meet the index in a sort-merge anti-join that reads the index where it
lies, and the texts that the index lacks are appended to it.

Two texts are equal when they are identical after each run of white space became one space.
A NULL text counts as empty.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.context import materialize, new_work_dir
from ledgerloom.llm.tables import SPACES, read_table


def text_digest(text: str = "text") -> Column:
    """SHA-256, as 32 bytes, of a text column's normalised value."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACES, " "), 256))


class DigestIndex:
    """Digests of every text seen so far, with the id of the document that stayed for each.

    ``location`` is a folder that all executors share.  Opening an existing location, also in
    a later session, continues that index; ``buckets`` must then be the number it was made with.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = 64, id_type: str = "bigint"):
        self.spark, self.buckets = spark, buckets
        self.name = f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, docs: DataFrame, work_dir: str | None = None) -> DataFrame:
        """Deduplicate ``docs`` (``doc_id``, ``text``) against the index and within itself.

        Returns one row per row of ``docs``: ``doc_id``; ``keep_id``, the document that stays
        for this text; ``group_size``, the batch's rows with this text; ``kept``; and
        ``text_sha256``.  Of a new text's rows the one with the smallest ``doc_id`` stays, a
        NULL id last, and only one row where rows repeat an id.  A text that the index already
        holds keeps its earlier document.  An empty batch returns no rows.
        """
        work_dir = work_dir or new_work_dir(self.spark, "exact-dedup")
        rows = materialize(
            docs.select("doc_id", text_digest().alias("digest"), F.monotonically_increasing_id().alias("row")),
            f"{work_dir}/digests",
        )
        texts = materialize(
            rows.groupBy("digest").agg(
                F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first"),
                F.count(F.lit(1)).alias("group_size"),
            ),
            f"{work_dir}/texts",
        )
        fresh = materialize(
            texts.join(self.table().hint("merge"), "digest", "left_anti").select(
                "digest", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"), "group_size"
            ),
            f"{work_dir}/fresh",
        )
        known = (
            texts.join(fresh, "digest", "left_anti")
            .join(self.table(), "digest")
            .select("digest", "keep_id", F.lit(None).cast("bigint").alias("keep_row"), "group_size")
        )
        # Written before the append, so that no later read mistakes this batch for an earlier one.
        decided = materialize(fresh.unionByName(known), f"{work_dir}/decided")
        # Partitioned by the bucket's own number, so each bucket gets one file however many partitions there are.
        bucket = F.pmod(F.hash("digest"), F.lit(self.buckets))
        fresh.select("digest", "keep_id").repartition(self.buckets, bucket).write.insertInto(self.name)
        return rows.join(decided, "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )


def distinct_documents(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; see :meth:`DigestIndex.add`."""
    def key(digest: Column) -> Column:
        return F.concat(digest, F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))

    stays = index.add(docs).where("kept").select(key(F.unhex("text_sha256")).alias("key"))
    # The whole row is one column, so no name of the caller's can clash.  Repeats go first: the join then
    # finds the texts dealt out by key already, and they are shuffled once.
    keyed = docs.select(key(text_digest()).alias("key"), F.struct(*docs.columns).alias("row"))
    return keyed.dropDuplicates(["key"]).join(stays, "key", "left_semi").select("row.*")


def add_in_batches(docs: DataFrame, index: DigestIndex, batches: int = 2) -> DataFrame:
    """Deduplicate ``docs`` in batches of rising ``doc_id``, each against the texts of those before.

    Returns the rows of :meth:`DigestIndex.add`, with ``group_size`` counted over all batches.  Rows
    without an id are in the last batch.  ``doc_id`` must be a number.
    """
    bounds = docs.approxQuantile("doc_id", [k / batches for k in range(1, batches)], 0.01) if batches > 1 else []
    # A NULL id is above every bound.
    batch = sum((F.coalesce(F.col("doc_id") > F.lit(int(b)), F.lit(True)).cast("int") for b in bounds), F.lit(0))
    found = [index.add(docs.where(batch == k)) for k in range(len(bounds) + 1)]
    rows = reduce(DataFrame.unionByName, found).drop("group_size")
    sizes = rows.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("group_size"))
    return rows.join(sizes, "text_sha256").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the whole ``documents`` table into a new digest index, in two batches."""
    index = DigestIndex(spark, f"{new_work_dir(spark, 'exact-dedup')}/index")
    return add_in_batches(read_table(spark, folder, "documents"), index)
