"""Near duplicates: an exact self-join of documents on the Jaccard similarity of word n-grams.

A document is the set of its n-grams.  Each set is ordered rare n-grams first, by counts over the whole
corpus in tables of fixed size.  In a large corpus many n-grams share a cell, and only frequent ones stand out;
n-grams of about equal count are ordered by how rare their words are, of which there are far fewer.  Two sets as similar as asked for must share an n-gram among the first few of
either (the prefix), so only documents that meet in a join on prefix n-grams are candidates.
Set sizes, the positions of the shared n-gram, and a bound on how many n-grams the rest of the
sets must differ in (the suffix filter) discard most of them; what is left is verified on the
whole sets, once for each pair.

Documents with equal sets are one node from the start.  A large group of near copies would
still give a number of pairs quadratic in its size, so the join runs twice.  First, the documents
that share an n-gram are compared with a few hubs among them only, and links found there form
components.  Then documents of different components are joined in full, which finds every link
that could still merge two components.  Texts with a common passage share many n-grams of their
prefixes, one after the other; such a pair is made where a run of them begins, not at each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from ledgerloom.context import materialize, new_work_dir
from ledgerloom.llm.tables import read_table, slices
from ledgerloom.operators.components import connected_components

#: Cells of either frequency table, which is shared by hashing; only the order depends on it.
CELLS = 1 << 21
#: Cells of the table that marks which documents' sets are compared.
ID_CELLS = 1 << 22
#: Bits in one of Spark's bitmaps.
BITMAP_BITS = 1 << 15
#: Parts into which the suffix filter splits a set, by hash.
PARTS = 256
#: N-grams before one in its set by which a pair that has met already is told.
EARLIER = 4


class Ranks(NamedTuple):
    """How frequent the n-grams and the words of each hash cell are, as logarithms in one byte."""

    grams: np.ndarray
    words: np.ndarray


def word_hashes(texts: list[str | None]) -> tuple[list[list[bytes]], np.ndarray]:
    """The words of each text, and 64-bit hashes of all words, text by text."""
    words = [t.encode("utf-8", "replace").lower().split() if t else [] for t in texts]
    return words, np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, sum(map(len, words)))


def gram_hashes(texts: list[str | None], n: int, ranks: Ranks | None = None) -> tuple[np.ndarray, ...]:
    """64-bit hashes of all n-grams of the texts, text by text, and the text of each.

    With ``ranks``, a third array orders the n-grams, rare ones first.

    Words are split at ASCII white space, with A-Z in lower case.  A text of fewer than ``n``
    words has its whole sequence of words as its only n-gram; one without words has none.
    """
    words, hashed = word_hashes(texts)
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    factor = np.uint64(0x9E3779B97F4A7C15)
    ends = np.cumsum(sizes)
    grams = hashed.copy()
    for k in range(1, n):
        grams = (grams ^ (grams >> np.uint64(32))) * factor
        grams[: max(len(grams) - k, 0)] += hashed[k:]
    grams = (grams ^ (grams >> np.uint64(29))) * factor
    # Starts too close to the end of their text are no n-grams.
    owner = np.repeat(np.arange(len(texts)), sizes)
    whole = np.arange(len(grams)) + n <= ends[owner]
    found = [grams[whole], owner[whole]]
    if ranks is not None:
        rank = ranks.words[(hashed % np.uint64(CELLS)).astype(np.int64)].astype(np.int32)
        total = rank.copy()
        for k in range(1, n):
            total[: max(len(total) - k, 0)] += rank[k:]
        # Counts within a factor of two are taken as equal.
        own = ranks.grams[(found[0] % np.uint64(CELLS)).astype(np.int64)].astype(np.int32) >> 3
        found.append((own << 16) + total[whole])
    short = np.flatnonzero((sizes > 0) & (sizes < n))
    if len(short):
        alone = [xxh3_64_intdigest(b" ".join(words[i]), seed=len(words[i])) for i in short]
        more = [np.array(alone, np.uint64), short, np.zeros(len(short), np.int32)]
        found = [np.append(a, b) for a, b in zip(found, more)]
        order = np.argsort(found[1], kind="stable")
        found = [a[order] for a in found]
    return tuple(found)


def cell_ranks(docs: DataFrame, n: int) -> np.ndarray:
    """Logarithms of how often the n-grams of each hash cell occur in all texts; words, if ``n`` is 1."""
    blocks = 64

    def count_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(CELLS, dtype=np.int64)
        for batch in slices(batches, 5_000):
            for part in slices(iter([batch])):
                hashed = (gram_hashes(list(part["text"]), n) if n > 1 else word_hashes(list(part["text"])))[1 if n == 1 else 0]
                cells, times = np.unique(hashed % np.uint64(CELLS), return_counts=True)
                counts[cells.astype(np.int64)] += times
        if counts.any():
            parts = np.minimum(counts, 2**32 - 1).astype("<u4").reshape(blocks, -1)
            yield pd.DataFrame({"block": range(blocks), "counts": [p.tobytes() for p in parts]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(CELLS // blocks, dtype=np.int64)
        for counts in rows["counts"]:
            total += np.frombuffer(counts, dtype="<u4")
        total = np.minimum(total, 2**32 - 1).astype("<u4")
        return pd.DataFrame({"block": rows["block"].iloc[:1], "counts": [total.tobytes()]})

    partial = docs.select("text").mapInPandas(count_cells, "block int, counts binary")
    # Tables of at most a few hundred tasks are added at a time, then those sums.
    some = partial.groupBy("block", F.floor(F.spark_partition_id() / 256).alias("group")).applyInPandas(
        lambda rows: add(rows), "block int, counts binary"
    )
    summed = some.groupBy("block").applyInPandas(add, "block int, counts binary")
    ranks = np.zeros((blocks, CELLS // blocks), dtype=np.uint8)
    for row in summed.collect():
        ranks[row["block"]] = np.log2(np.frombuffer(row["counts"], dtype="<u4") + 1.0) * 7.9
    return ranks.ravel()


def odd_parts(grams: np.ndarray) -> bytes:
    """Bits for the parts of a set that have an odd size; a power of two of them, from 8 on, above the set's size."""
    parts = 1 << max(3, len(grams).bit_length())
    return np.packbits(np.bincount((grams & np.uint64(parts - 1)).astype(np.int64), minlength=parts) & 1).tobytes()


@F.pandas_udf(T.LongType())
def least_difference(left: pd.Series, right: pd.Series) -> pd.Series:
    """How many n-grams two sets do not share, at least: a part odd in one set only holds such a one."""

    def differing(a: bytes, b: bytes) -> int:
        longer, shorter = (np.frombuffer(bits, dtype=np.uint8) for bits in sorted((a, b), key=len, reverse=True))
        while len(longer) > len(shorter):
            # Two parts taken together are odd if just one of them is.
            half = len(longer) // 2
            longer = longer[:half] ^ longer[half:]
        return int(np.unpackbits(longer ^ shorter).sum())

    return pd.Series([differing(a, b) for a, b in zip(left, right)], dtype="int64")


def _signatures(docs: DataFrame, n: int, percent: int, ranks: Ranks) -> DataFrame:
    """Per document: the size and digest of its set, its prefix, and which of
    its parts have an odd size, as 64-bit words.  ``fine`` says so for as many parts as the set has n-grams."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            grams, owner, rank = gram_hashes(list(batch["text"]), n, ranks)
            order = np.lexsort((grams, rank, owner))
            grams, owner = grams[order], owner[order]
            new = np.append(True, (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1]))[: len(grams)]
            grams, owner = grams[new], owner[new]
            ends = np.cumsum(np.bincount(owner, minlength=len(batch)))
            rows = []
            for doc_id, begin, end in zip(batch["doc_id"], np.append(0, ends), ends):
                own, size = grams[begin:end], int(end - begin)
                digest = hashlib.blake2b(own.tobytes(), digest_size=16).digest() if size else None
                # Half a hash finds candidates as well: a chance meeting fails the verification.
                prefix = (own[: size - -(-percent * size // 100) + 1] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                odd = np.packbits(np.bincount((own >> np.uint64(56)).astype(np.int64), minlength=PARTS) & 1).view(np.int64)
                rows.append((doc_id, size, digest, prefix, odd, odd_parts(own)))
            yield pd.DataFrame(rows, columns=["doc_id", "size", "digest", "prefix", "odd", "fine"])

    id_type = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {id_type}, size long, digest binary, prefix array<int>, odd array<long>, fine binary"
    return docs.select("doc_id", "text").mapInPandas(sign, schema)


def _id_cells(ids: Column) -> Column:
    return F.pmod(F.xxhash64(ids), F.lit(ID_CELLS)).cast("int")


def _marked_ids(entries: DataFrame) -> np.ndarray:
    """Bits for the hash cells of all nodes in ``entries``, lowest first: a table of fixed size, put together by the tasks."""
    # Spark numbers the bits of its bitmaps from 1.
    place = _id_cells(F.col("node")).cast("long") + 1
    bitmaps = (
        entries.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    )
    marked = np.zeros((ID_CELLS // BITMAP_BITS, BITMAP_BITS // 8), dtype=np.uint8)
    for row in bitmaps.collect():
        marked[row["bucket"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return marked.ravel()


def _sets(docs: DataFrame, n: int, marked: np.ndarray) -> DataFrame:
    """Sorted n-gram sets, each n-gram cut to 40 bits, of documents whose id may be marked.

    Ids that share a cell with a marked one are included; joins on the id drop them later.
    """

    def collect_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cell = batch["cell"].to_numpy()
            for part in slices(iter([batch[(marked[cell >> 3] >> (cell & 7)) & 1 == 1]])):
                grams, owner = gram_hashes(list(part["text"]), n)
                own = np.split(grams >> np.uint64(24), np.searchsorted(owner, np.arange(1, len(part))))
                packed = [np.unique(g).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes() for g in own]
                yield pd.DataFrame({"node": part["doc_id"], "grams": packed})

    rows = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text", _id_cells(F.col("doc_id")).alias("cell"))
    return rows.mapInPandas(collect_sets, f"node {dict(docs.dtypes)['doc_id']}, grams binary")


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 5, 8), dtype=np.uint8)
    wide[:, :5] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, 5)
    return wide.view("<u8").ravel()


@F.pandas_udf(T.LongType())
def shared_grams(left: pd.Series, right: pd.Series) -> pd.Series:
    """Sizes of the intersections of packed sets."""
    return pd.Series(
        [len(np.intersect1d(_unpack(a), _unpack(b), assume_unique=True)) for a, b in zip(left, right)], dtype="int64"
    )


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written and read back, for joins in which both sides grow with the corpus.

    Spark would judge such a table by its packed size on disk and send it to every task by way of
    the driver, where it takes many times that room.
    """
    return materialize(df, path).hint("merge")


class NgramJoin:
    """Links between documents whose n-gram sets have a Jaccard similarity of ``percent`` or more."""

    def __init__(self, docs: DataFrame, n: int, percent: int, work_dir: str, hubs: int = 2):
        self.docs, self.n, self.percent, self.hubs, self.work_dir = docs, n, percent, hubs, work_dir
        self.signatures = _written(_signatures(docs, n, percent, Ranks(cell_ranks(docs, n), cell_ranks(docs, 1))), f"{work_dir}/signatures")
        present = self.signatures.where(F.col("size") > 0)
        #: One row per distinct set, named by the smallest id that has it.
        self.nodes = _written(
            present.groupBy("digest").agg(
                F.min("doc_id").alias("node"), F.first("size").alias("size"),
                F.first("prefix").alias("prefix"), F.first("odd").alias("odd"), F.first("fine").alias("fine"),
            ).where(F.col("node").isNotNull()),
            f"{work_dir}/nodes",
        )
        entries = self.nodes.select("node", F.posexplode("prefix").alias("place", "gram"))
        shared = entries.groupBy("gram").count().where(F.col("count") > 1).select("gram")
        found = _written(entries.join(shared, "gram"), f"{work_dir}/shared")
        # A text's own rare n-grams come first in its prefix.  The text that others were copied
        # from has the fewest of them, and so most of its prefix is shared.
        about = found.groupBy("node").count().join(self.nodes, "node").select(
            "node", "size", "odd", (F.col("count") / F.size("prefix")).alias("central")
        )
        #: Prefix n-grams that more than one set has, with where they stand in each.
        self.entries = _written(found.join(about, "node"), f"{work_dir}/entries")

    def needed(self, a: str, b: str) -> Column:
        """Least intersection of two sets of these sizes that are similar enough."""
        return F.ceil((F.col(a) + F.col(b)) * self.percent / (100 + self.percent) - 1e-9)

    def alike(self) -> Column:
        """Whether the sets of two entries may be similar enough, whichever n-gram they meet at."""
        smaller, larger, needed = F.least("size", "size_b"), F.greatest("size", "size_b"), self.needed("size", "size_b")
        # A part that is odd in one set and even in the other holds an n-gram that is not shared.
        apart = sum(F.bit_count(F.get("odd", F.lit(i)).bitwiseXOR(F.get("odd_b", F.lit(i)))) for i in range(PARTS // 64))
        return (smaller * 100 >= larger * self.percent) & (apart <= F.col("size") + F.col("size_b") - 2 * needed)

    def placed_alike(self) -> Column:
        """Whether the places of the common n-gram leave room for as many shared ones as are needed."""
        # At most so many n-grams are shared before the common one, itself included, and after it.
        most = F.least("place", "place_b") + F.least(F.col("size") - F.col("place"), F.col("size_b") - F.col("place_b"))
        return most >= self.needed("size", "size_b")

    def partners(self, entries: DataFrame, *more: str) -> DataFrame:
        """Entries as the second side of a join on ``gram``."""
        names = {"node": "b", "size": "size_b", "place": "place_b", "odd": "odd_b"} | {m: f"{m}_b" for m in more}
        return entries.select("gram", *(F.col(old).alias(new) for old, new in names.items()))

    def pairs(self, joined: DataFrame) -> DataFrame:
        return joined.where(self.alike()).select(
            F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b"), self.needed("size", "size_b").alias("needed")
        )

    def verified(self, pairs: DataFrame, label: str) -> DataFrame:
        """The pairs of nodes ``a``, ``b`` that share ``needed`` n-grams, each pair looked at once.

        Most pairs of long texts that are not similar go by their parts, which take a fortieth of the sets' room.
        """
        sides = [self.nodes.select(F.col("node").alias(s), F.col("size").alias(f"size_{s}"), F.col("fine").alias(f"fine_{s}")) for s in "ab"]
        close = (
            pairs.distinct().join(sides[0], "a").join(sides[1], "b")
            .where(least_difference("fine_a", "fine_b") <= F.col("size_a") + F.col("size_b") - 2 * F.col("needed"))
            .select("a", "b", "needed")
        )
        close = _written(close, f"{self.work_dir}/candidates-{label}")
        compared = close.select(F.explode(F.array("a", "b")).alias("node"))
        sets = _written(_sets(self.docs, self.n, _marked_ids(compared)), f"{self.work_dir}/sets-{label}")
        grams_a = sets.select(F.col("node").alias("a"), F.col("grams").alias("grams_a"))
        grams_b = sets.select(F.col("node").alias("b"), F.col("grams").alias("grams_b"))
        compared = close.join(grams_a, "a").join(grams_b, "b")
        return _written(
            compared.where(shared_grams("grams_a", "grams_b") >= F.col("needed")).select("a", "b"),
            f"{self.work_dir}/links-{label}",
        )

    def hub_pairs(self) -> DataFrame:
        """Every entry with the hub of its n-gram: the most central document, or for half of the
        n-grams the next best by chance."""
        chance = F.pmod(F.xxhash64("node", F.pmod("gram", F.lit(self.hubs))), F.lit(1 << 40))
        order = chance - F.floor(F.col("central") * 100).cast("long") * (1 << 40)
        first = _written(self.entries.groupBy("gram").agg(F.min(order).alias("first")), f"{self.work_dir}/first")
        hubs = _written(
            self.partners(self.entries.join(first, "gram").where(order == F.col("first"))), f"{self.work_dir}/hubs"
        )
        return self.pairs(self.entries.join(hubs, "gram").where((F.col("node") != F.col("b")) & self.placed_alike()))

    def crossing_pairs(self, components: DataFrame) -> DataFrame:
        """Entries that share an n-gram but not a component.

        Of each n-gram's documents, those outside its largest component meet all others, so
        the documents of one large component never meet one another.  A pair that shares one of
        the few n-grams before has met there, so only the first of a run of shared ones counts.
        """
        before = Window.partitionBy("node").orderBy("place").rowsBetween(-EARLIER, -1)
        labelled = _written(
            self.entries.select("gram", "node", "place", "size", "odd", F.collect_list("gram").over(before).alias("earlier"))
            .join(components, "node", "left").withColumn("component", F.coalesce("component", "node")),
            f"{self.work_dir}/labelled",
        )
        main = (
            labelled.groupBy("gram", "component").count().groupBy("gram")
            .agg(F.max_by("component", "count").alias("main"), F.count(F.lit(1)).alias("components"))
            .where(F.col("components") > 1).select("gram", "main")
        )
        mixed = _written(labelled.join(main, "gram"), f"{self.work_dir}/mixed")
        outside = mixed.where(F.col("component") != F.col("main"))
        met = outside.join(self.partners(mixed, "component", "earlier"), "gram")
        # Two documents outside the largest component would meet from either side.
        once = (F.col("component_b") == F.col("main")) | (F.col("node") < F.col("b"))
        return self.pairs(
            met.where((F.col("component") != F.col("component_b")) & once & ~F.arrays_overlap("earlier", "earlier_b"))
        )

    def components(self) -> DataFrame:
        """``doc_id``, ``n_shingles`` and ``component_id`` for every document."""
        links = self.verified(self.hub_pairs(), "hubs")
        near = connected_components(links, f"{self.work_dir}/hub-components")
        rest = self.verified(self.crossing_pairs(near), "crossing")
        final = connected_components(links.unionByName(rest), f"{self.work_dir}/components")
        named = _written(
            self.nodes.select("digest", "node").join(final, "node", "left")
            .select("digest", F.coalesce("component", "node").alias("component_id")),
            f"{self.work_dir}/named",
        )
        return self.signatures.join(named, "digest", "left").select(
            "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
        )


def near_duplicate_components(docs: DataFrame, n: int = 5, percent: int = 80, work_dir: str | None = None) -> DataFrame:
    """Group documents by chains of near duplicates.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``n_shingles``, the size of its
    set of word n-grams, and ``component_id``, the smallest id reachable over documents whose
    sets have a Jaccard similarity of at least ``percent`` / 100.  A NULL text and one without
    words have an empty set and are linked to nothing.  Ids should be unique; a row without an
    id joins the group of an equal set only.
    """
    return NgramJoin(docs, n, percent, work_dir or new_work_dir(docs.sparkSession, "ngram-join")).components()


def without_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, work_dir: str | None = None) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each near-duplicate group is kept.

    That is the one with the smallest id; those without an id come last.  A document is an id with a
    text, so different texts that share an id, or have none, are told apart.  Rows that repeat both
    are one document, and one of them stays.
    """
    # The whole row is one column, so no name of the caller's can clash with those used here.
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct(*docs.columns).alias("row"))
    groups = near_duplicate_components(keyed.select(F.col("key").alias("doc_id"), "row.text"), n, percent, work_dir)
    members = groups.select(F.col("doc_id").alias("key"), "component_id").distinct().hint("merge")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key"))
    stays = (
        keyed.select("key", "row.doc_id").distinct().join(members, "key")
        .groupBy("component_id").agg(first.alias("first")).select("first.key").hint("merge")
    )
    # Repeats go first: the join then finds the texts dealt out by key already.
    return keyed.dropDuplicates(["key"]).join(stays, "key", "left_semi").select("row.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: word triples, similarity 0.9 or more."""
    return near_duplicate_components(read_table(spark, folder, "documents"), n=3, percent=90)
