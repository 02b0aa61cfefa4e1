"""Exact top-k search by inner product, pruned with segment statistics.

A vector is cut into segments; of each, the mean and the deviation from it are kept.  For a
segment of n components with means a, b and deviations r, s, the distance of two vectors is at
least sqrt(n (a - b)^2 + (r - s)^2), which bounds their inner product by n a b + r s.  Bounds
from a few long segments discard most candidates, bounds from more and shorter ones most of
the rest, and the exact product is computed for the survivors only.

Queries and candidates meet in blocks of bounded size, each pair of blocks in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tables import read_table

RESULT = "query_id bigint, vec_id bigint, score bigint"
#: Numbers of segments, coarse to fine.
LEVELS = (4, 16)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Statistics whose inner product is an upper bound of that of the vectors themselves."""
    parts = np.array_split(vectors, min(segments, max(vectors.shape[1], 1)), axis=1)
    means = [p.mean(axis=1) for p in parts]
    scaled = [m * np.sqrt(p.shape[1]) for m, p in zip(means, parts)]
    deviations = [np.sqrt(((p - m[:, None]) ** 2).sum(axis=1)) for m, p in zip(means, parts)]
    return np.stack(scaled + deviations, axis=1)


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` best vectors among these, its own id left out, ties to smaller ids."""
    found = []
    levels = [(segment_statistics(queries, n), segment_statistics(vectors, n)) for n in LEVELS]
    (coarse_queries, coarse_vectors), finer = levels[0], levels[1:]
    for start in range(0, len(queries), 256):
        bounds = coarse_queries[start : start + 256] @ coarse_vectors.T
        for row, bound in enumerate(bounds, start):
            query = queries[row]
            bound[ids == query_ids[row]] = -np.inf
            # The candidates with the best bounds give a score that the k-th best must reach.
            probe = np.argpartition(-bound, k)[: k + 1] if len(bound) > k + 1 else np.arange(len(bound))
            probe = probe[ids[probe] != query_ids[row]]
            least = np.partition(vectors[probe] @ query, -k)[-k] if len(probe) >= k else -np.inf
            slack = 1e-9 * (abs(least) + 1) if np.isfinite(least) else 0
            left = np.flatnonzero((bound >= least - slack) & (ids != query_ids[row]))
            for fine_queries, fine_vectors in finer:
                left = left[fine_vectors[left] @ fine_queries[row] >= least - slack]
            scores = vectors[left] @ query
            best = np.lexsort((ids[left], -scores))[:k]
            found.append(pd.DataFrame({"query_id": query_ids[row], "vec_id": ids[left][best], "score": scores[best]}))
    columns = ["query_id", "vec_id", "score"]
    return pd.concat(found)[columns].astype("int64") if found else pd.DataFrame(columns=columns)


def top_k(
    queries: DataFrame, vectors: DataFrame, k: int = 20, query_block: int = 16_384, vector_block: int = 8_192
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, its own id left out.

    Both tables have ``vec_id`` bigint and ``vector`` array<double> of whole numbers, all of one
    length; products must stay below 2^53, within which they are exact.  Rows without an id or
    a vector take no part; of rows that repeat an id, the least vector counts.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; fewer than ``k`` rows if there are
    fewer candidates.
    """

    def distinct(rows: DataFrame) -> DataFrame:
        return (
            rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
            .groupBy("vec_id").agg(F.min("vector").alias("vector"))
        )

    queries, vectors = distinct(queries), distinct(vectors)
    query_blocks = -(-queries.count() // query_block) or 1
    vector_blocks = -(-vectors.count() // vector_block) or 1

    def blocked(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return rows.select(
            "vec_id", "vector",
            F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other),
        )

    def search_blocks(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return search(
            np.stack(left["vector"]), left["vec_id"].to_numpy(), np.stack(right["vector"]), right["vec_id"].to_numpy(), k
        )

    keys = ["query_block", "vector_block"]
    found = (
        blocked(queries, keys[0], query_blocks, keys[1], vector_blocks).groupBy(*keys)
        .cogroup(blocked(vectors, keys[1], vector_blocks, keys[0], query_blocks).groupBy(*keys))
        .applyInPandas(search_blocks, RESULT)
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def whole_numbers(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Embeddings as whole numbers: floor(scale * component); NULL where one is not finite."""
    value = F.col("embedding").cast("array<double>")
    usable = F.forall(value, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return embeddings.select(
        "vec_id",
        F.when(usable, F.transform(value, lambda x: F.floor(x * scale).cast("double"))).alias("vector"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all of ``embeddings``."""
    vectors = whole_numbers(read_table(spark, folder, "embeddings"))
    return top_k(vectors.where(F.col("vec_id") % 20 == 0), vectors)
