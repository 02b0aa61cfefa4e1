"""Fixity audit of replicated web archives (WARC files) with Merkle trees.

Every record is hashed; the hashes in each range of offsets are hashed in order, then those of
each run of ranges, up to one root per file.  Two replicas of a file are equal if their roots
are.  Where roots differ, only the branches below differing nodes are compared, level by
level, down to the records that were changed, lost or added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.context import materialize, new_work_dir


def _hash_of(children: Column) -> Column:
    """Hash of child nodes in order, each with its number."""
    named = F.transform(children, lambda c: F.concat_ws(":", c["node"].cast("string"), c["hash"]))
    return F.sha2(F.array_join(named, ","), 256)


def merkle_levels(records: DataFrame, work_dir: str, range_bytes: int = 1 << 20, fanout: int = 16) -> list[DataFrame]:
    """The levels of every replica's trees, records first and roots last.

    ``records`` has ``replica``, ``file``, ``offset`` and ``record``.  Each level has
    ``replica``, ``file``, ``node`` and ``hash``.  A record's node is its offset; above, nodes
    are numbered by position, ``range_bytes`` of the file and then ``fanout`` nodes to a
    parent, so that all replicas number them alike.
    """
    def parents(level: DataFrame, width: int) -> DataFrame:
        children = F.array_sort(F.collect_list(F.struct("node", "hash")))
        return (
            level.groupBy("replica", "file", F.floor(F.col("node") / width).alias("parent")).agg(children.alias("children"))
            .select("replica", "file", F.col("parent").alias("node"), _hash_of("children").alias("hash"))
        )

    content = F.coalesce(F.col("record").cast("binary"), F.lit("").cast("binary"))
    hashed = records.select("replica", "file", F.col("offset").alias("node"), F.sha2(content, 256).alias("hash"))
    levels, width = [materialize(hashed, f"{work_dir}/level-0")], range_bytes
    while len(levels) == 1 or levels[-1].where(F.col("node") > 0).limit(1).count():
        levels.append(materialize(parents(levels[-1], width), f"{work_dir}/level-{len(levels)}"))
        width = fanout
    return levels


def audit_replicas(
    original: DataFrame, replica: DataFrame, work_dir: str | None = None, range_bytes: int = 1 << 20, fanout: int = 16
) -> DataFrame:
    """Records on which a replica differs from the original.

    Both tables have ``file``, ``offset`` and ``record`` (text or bytes).  Returns ``file``,
    ``offset``, the ``expected`` and ``found`` SHA-256 and ``problem``: ``changed``,
    ``missing`` or ``added``; no rows if all roots are equal.  A NULL record is an empty one.
    Rows without a file or an offset cannot be located and take no part.  Records that claim
    the same offset are compared as a group, in the order of their hashes.
    """
    work_dir = work_dir or new_work_dir(original.sparkSession, "warc-fixity")
    columns = ["file", "offset", "record"]
    both = original.select(F.lit(0).alias("replica"), *columns).unionByName(replica.select(F.lit(1).alias("replica"), *columns))
    levels = merkle_levels(both.where(F.col("file").isNotNull() & F.col("offset").isNotNull()), work_dir, range_bytes, fanout)

    def differing(level: DataFrame) -> DataFrame:
        def side(number: int) -> Column:
            hashes = F.array_sort(F.collect_list(F.when(F.col("replica") == number, F.col("hash"))))
            return F.nullif(F.array_join(hashes, ","), F.lit(""))

        sides = level.groupBy("file", "node").agg(side(0).alias("expected"), side(1).alias("found"))
        return sides.where(~F.col("expected").eqNullSafe(F.col("found")))

    suspects = differing(levels[-1])
    for depth in range(len(levels) - 2, -1, -1):
        width = range_bytes if depth == 0 else fanout
        above = suspects.select("file", F.col("node").alias("parent"))
        below = levels[depth].withColumn("parent", F.floor(F.col("node") / width)).join(above, ["file", "parent"], "left_semi")
        suspects = materialize(differing(below), f"{work_dir}/differing-{depth}")
    problem = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "added").otherwise("changed")
    return suspects.select("file", F.col("node").alias("offset"), "expected", "found", problem.alias("problem"))
