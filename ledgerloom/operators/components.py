"""Connected components of an undirected graph given as a table of edges.

The alternating large-star / small-star rounds of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014): every round links nodes to smaller ones until each
component is a star around its least node, in O(log^2 n) rounds.  No step lists the pairs of
a group.  Every round's tables are written, which keeps the lineage short and lets Spark
split a join on a node that very many edges share.  These tables grow with the graph, so joins deal
both sides out instead of sending one to every task by way of the driver.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.context import materialize


def _large_star(edges: DataFrame, path: str) -> DataFrame:
    """Link each node's larger neighbours to the least node of its closed neighbourhood."""
    # Edges are kept as (a, b) with a > b, so each is handled once, from its smaller node b.
    closed = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("b").alias("v"))
    )
    least = materialize(closed.groupBy("u").agg(F.min("v").alias("m")), path).hint("merge")
    return edges.join(least, edges["b"] == least["u"]).select("a", F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame, path: str) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = materialize(edges.groupBy("a").agg(F.min("b").alias("m")), path).hint("merge")
    others = (
        edges.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    )
    return others.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and hash sum of an edge set; equal sets have equal fingerprints."""
    hashed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(hashed)).first())


def connected_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """``(node, component)`` for every node that has an edge to another node.

    ``edges`` has columns ``a`` and ``b`` of one orderable type, in any order, repeats and
    self-links allowed; rows with a NULL end link nothing.  ``component`` is the least node of
    the node's component.  An edge table without links gives an empty result.
    """
    links = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    current = materialize(links, f"{work_dir}/edges-0")
    before = _fingerprint(current)
    for i in count(1):
        large = materialize(_large_star(current, f"{work_dir}/large-min-{i}"), f"{work_dir}/large-{i}")
        current = materialize(_small_star(large, f"{work_dir}/small-min-{i}"), f"{work_dir}/edges-{i}")
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
