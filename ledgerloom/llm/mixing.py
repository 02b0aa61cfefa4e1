"""Mix sources to target weights, in blocks of words.

Each source's documents, laid end to end, are packed into blocks of a fixed number of words.
The mix is a sequence of shards; for each, a multinomial draw says how many blocks come from
each source.  A source's blocks are taken in the order of a pseudorandom permutation of their
numbers, so no shuffle of the text is needed to randomise it: slots of the mix and blocks of
the source meet in a join on the block number.  A source that is taken more than once through
starts over with another permutation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.context import materialize, new_work_dir
from ledgerloom.llm.tables import WORD, read_table

#: Weights of the sources in the order of their names, repeated as needed.
WEIGHTS = (3, 1, 2)


def share_out(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Targets in proportion to ``weights`` that add up to ``total``.

    No target exceeds ``most`` times its source's size; the excess goes to the other sources by
    weight, until none is above.  If all are at their limit, the rest of ``total`` is not given out.
    """
    limit = most * sizes
    capped = np.zeros(len(sizes), dtype=bool)
    while not capped.all():
        level = (total - limit[capped].sum()) / weights[~capped].sum()
        above = ~capped & (level * weights > limit)
        if not above.any():
            return np.where(capped, limit, level * weights)
        capped |= above
    return limit


@dataclass(frozen=True)
class Source:
    name: str | None
    size: int
    target: float


def plan_sources(sized: DataFrame, factor: float = 1.5, most: float = 2.0) -> list[Source]:
    """Size and target of every source, in the order of their names, NULL last.

    ``sized`` has ``source`` and ``size``.  One row per source comes to the driver.
    """
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows = sorted(rows, key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = np.array([r["size"] for r in rows], dtype=float)
    weights = np.resize(np.array(WEIGHTS, dtype=float), len(rows))
    targets = share_out(sizes, weights, factor * sizes.sum(), most)
    return [Source(r["source"], int(r["size"]), float(t)) for r, t in zip(rows, targets)]


def draw_shards(slots: np.ndarray, shard_slots: int, seed: int) -> np.ndarray:
    """Blocks per shard and source: multinomial draws that use up every source's ``slots``.

    Each draw is weighted by what the sources have left, and takes no more than that.
    """
    random, left, shards = np.random.default_rng(seed), slots.copy(), []
    while left.sum() > shard_slots:
        drawn = np.zeros_like(left)
        while (short := shard_slots - drawn.sum()) > 0:
            open_slots = left - drawn
            drawn += np.minimum(random.multinomial(short, open_slots / open_slots.sum()), open_slots)
        shards.append(drawn)
        left = left - drawn
    return np.array([*shards, left])


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Position of ``index`` in a pseudorandom permutation of 0 .. ``size`` - 1, for each key.

    Four Feistel rounds permute the numbers of an even count of bits; a result that is not
    below ``size`` is permuted again until it is.
    """
    half = np.maximum(np.ceil(np.log2(np.maximum(size, 2)) / 2), 1).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, limit, key = index.astype(np.uint64), size.astype(np.uint64), key.astype(np.uint64)
    todo = np.ones(len(value), dtype=bool)
    while todo.any():
        left, right = value >> half, value & mask
        for turn in range(4):
            mixed = (right + key + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(33) & mask)
        value = np.where(todo, left << half | right, value)
        todo = value >= limit
    return value.astype(np.int64)


def _placed(sized: DataFrame) -> DataFrame:
    """``sized`` with ``begin``: the words of the source before this row.

    Rows are first summed in groups by hash, so that no task has to order a whole source.  The
    square root of their number balances the groups' size against how many there are.
    """
    groups = math.isqrt(sized.count()) + 1
    grouped = sized.withColumn("part", F.pmod(F.xxhash64("doc_id", "digest"), F.lit(groups)))
    earlier = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        grouped.groupBy("number", "part").agg(F.sum("size").alias("words"))
        .select("number", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    )
    inside = Window.partitionBy("number", "part").orderBy("doc_id", "digest", "row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        grouped.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(starts, ["number", "part"])
        .withColumn("begin", F.col("start") + F.col("inside"))
        .drop("part", "start", "inside")
    )


def _slots(spark: SparkSession, sources: list[Source], block: int, shard_slots: int, seed: int) -> DataFrame:
    """The mix: ``shard``, ``position`` in it, ``number`` of the source, ``pass_no``, ``block`` and
    ``take``, its words.

    Positions lie between 0 and 1; each source's blocks are spread evenly over the shard.

    Every pass over a source takes its last, shorter block first and then the full blocks as
    permuted; the last slot is cut so that a source gives exactly its target.
    """
    full, rest = np.divmod(np.array([s.size for s in sources]), block)
    per_pass = full + (rest > 0)
    passes, partial = np.divmod(np.array([round(s.target) for s in sources]), np.maximum([s.size for s in sources], 1))
    beyond = np.maximum(partial - rest, 0)
    slots = passes * per_pass + ((partial > 0) & (rest > 0)) + -(-beyond // block)
    cut = np.where(beyond > 0, (beyond - 1) % block + 1, partial)  # words of the last slot of a partial pass
    drawn = draw_shards(slots, shard_slots, seed)
    first = np.cumsum(drawn, axis=0) - drawn
    rows = [
        (int(shard), int(s), int(first[shard, s]), int(drawn[shard, s]), int(slots[s]), int(full[s]), int(rest[s]),
         int(cut[s]) if partial[s] else block)
        for shard, s in zip(*np.nonzero(drawn))
    ]
    names = "shard int, number int, first long, drawn long, slots long, full long, rest long, cut long"

    @F.pandas_udf("long")
    def place(index: pd.Series, size: pd.Series, number: pd.Series, pass_no: pd.Series) -> pd.Series:
        key = number.to_numpy() * 1_000_003 + pass_no.to_numpy() * 7919 + seed
        return pd.Series(permuted(index.to_numpy(), size.to_numpy(), key))

    has_rest = (F.col("rest") > 0).cast("long")
    in_pass = F.col("slot") % (F.col("full") + has_rest)
    return (
        spark.createDataFrame(rows, names)
        .select("*", F.explode(F.sequence("first", F.col("first") + F.col("drawn") - 1)).alias("slot"))
        .withColumn("pass_no", F.floor(F.col("slot") / (F.col("full") + has_rest)).cast("int"))
        .withColumn("is_rest", (has_rest == 1) & (in_pass == 0))
        .withColumn("permuted", place(
            F.greatest(in_pass - has_rest, F.lit(0)), F.greatest("full", F.lit(1)), "number", "pass_no"))
        .select(
            "shard", ((F.col("slot") - F.col("first") + 0.5) / F.col("drawn")).alias("position"), "number", "pass_no",
            F.when(F.col("is_rest"), F.col("full")).otherwise(F.col("permuted")).alias("block"),
            F.when(F.col("slot") == F.col("slots") - 1, F.least("cut", F.when(F.col("is_rest"), F.col("rest")).otherwise(block)))
            .otherwise(F.when(F.col("is_rest"), F.col("rest")).otherwise(block)).alias("take"),
        )
    )


@dataclass(frozen=True)
class Mix:
    """``documents``: every row's size and its source's size and target.  ``pieces``: the words
    that the mix takes, as runs of words of a document (``start``, ``words``) with the shard, the
    position in it and the pass over the source that take them."""

    documents: DataFrame
    pieces: DataFrame


def mix(docs: DataFrame, block: int = 256, shard_slots: int = 65_536, seed: int = 17, work_dir: str | None = None) -> Mix:
    """Mix ``docs`` (``doc_id``, ``text``, ``source``) to 150% of their words.

    The sources' weights are ``WEIGHTS`` in the order of their names, NULL last; none gives
    more than twice its words.  A NULL text has no words and no pieces.  The same rows
    give the same mix, however they are stored.
    """
    spark = docs.sparkSession
    work_dir = work_dir or new_work_dir(spark, "mixing")
    sized = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "source", F.xxhash64("doc_id", "text").alias("digest"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        f"{work_dir}/sizes",
    )
    sources = plan_sources(sized)
    if not sources:
        sources = [Source(None, 0, 0.0)]
    listed = spark.createDataFrame(
        [(i, s.name, s.size, s.target) for i, s in enumerate(sources)], "number int, name string, source_size long, target double"
    )
    # One row per source, which came from the driver's own list.
    numbered = sized.join(F.broadcast(listed), sized["source"].eqNullSafe(listed["name"])).drop("name")
    runs = _placed(numbered.where(F.col("size") > 0)).select(
        "row", "doc_id", "digest", "number", "begin", "size",
        F.explode(F.sequence(F.floor(F.col("begin") / block), F.floor((F.col("begin") + F.col("size") - 1) / block))).alias("block"),
    )
    # A document's words in a block: from ``low`` to before ``high``, counted within the block.
    low = F.greatest(F.col("begin") - F.col("block") * block, F.lit(0))
    high = F.least(F.col("begin") + F.col("size") - F.col("block") * block, F.lit(block), F.col("take"))
    pieces = (
        runs.join(_slots(spark, sources, block, shard_slots, seed), ["number", "block"])
        .select("row", "doc_id", "digest", "shard", "position", "pass_no",
                (F.col("block") * block + low - F.col("begin")).alias("start"), (high - low).alias("words"))
        .where(F.col("words") > 0)
    )
    return Mix(numbered, pieces)


def mixed_runs(docs: DataFrame, work_dir: str | None = None) -> DataFrame:
    """The mix as texts with the columns of ``docs``, ``mix_shard`` and ``mix_position``.

    Each row is an unbroken run of a document's words that one shard takes in one pass over the
    source; where words between were not taken, or went to another shard, a new row begins.
    Ordered by the two new columns, the rows are the mix.  ``n_chars``, if there is such a column,
    is counted anew.  Columns of ``docs`` named like the two new ones are replaced.
    """
    together = Window.partitionBy("row", "pass_no", "shard").orderBy("start")
    follows = F.coalesce(F.lag(F.col("start") + F.col("words")).over(together) == F.col("start"), F.lit(False))
    taken = (
        mix(docs, work_dir=work_dir).pieces.withColumn("begins", (~follows).cast("int"))
        .withColumn("run", F.sum("begins").over(together))
        .groupBy("row", "doc_id", "digest", "pass_no", "shard", "run")
        .agg(F.min_by("position", "start").alias("position"), F.min("start").alias("start"), F.sum("words").alias("words"))
        .groupBy("row", "digest").agg(F.collect_list(F.struct("shard", "position", "start", "words")).alias("runs"))
    )
    # The whole row is one column, so no name of the caller's can clash.  Repeats go first: the join then finds the
    # texts dealt out by digest already, and they are shuffled once.
    texts = docs.select(F.xxhash64("doc_id", "text").alias("digest"), F.struct(*docs.columns).alias("doc")).dropDuplicates(["digest"])
    words = F.regexp_extract_all("doc.text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))

    def run_text(run: Column) -> Column:
        part = F.array_join(F.slice("words", (run["start"] + 1).cast("int"), run["words"].cast("int")), "")
        text = F.when(F.size("words") == run["words"], F.col("doc.text")).otherwise(F.ltrim(part))
        return F.struct(run["shard"].alias("shard"), run["position"].alias("position"), text.alias("text"))

    mixed = (
        texts.join(taken, "digest").withColumn("words", words).select("doc", F.explode(F.transform("runs", run_text)).alias("run"))
    )
    anew = {"text": F.col("run.text"), "n_chars": F.length("run.text")}
    columns = [
        anew[name].cast(docs.schema[name].dataType).alias(name) if name in anew else F.col("doc")[name].alias(name)
        for name in docs.columns if name not in ("mix_shard", "mix_position")
    ]
    return mixed.select(*columns, F.col("run.shard").alias("mix_shard"), F.col("run.position").alias("mix_position"))


def mixed_texts(docs: DataFrame, work_dir: str | None = None) -> DataFrame:
    """The rows of :func:`mixed_runs` in the order of the mix, with the columns of ``docs`` only."""
    return mixed_runs(docs, work_dir).orderBy("mix_shard", "mix_position", "doc_id").select(*docs.columns)


def mix_report(docs: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes."""
    mixed = mix(docs, work_dir=work_dir)
    taken = mixed.pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return mixed.documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of each row of the ``documents`` table."""
    return mix_report(read_table(spark, folder, "documents"))
