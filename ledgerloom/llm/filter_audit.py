"""Audit of how text filters interact: what each removes, in every order in which they can run.

Four filters look at a text alone; the fifth removes a text that a document with a smaller id has as
well.  To find those, texts are held in radix tries: trees whose edges are labelled with pieces of text,
so that texts with a common beginning share its storage.  A full text ends at a terminal that keeps the
smallest id seen there.

The texts are read once.  Each task first puts its own texts in a trie; whatever is not the smallest
there is a duplicate for certain, so a text with very many copies leaves a task once.  The rest are
dealt out by ranges of text, cut where the texts lie dense, and every range gets tries of its own.

Each document is then a mask of the filters that it fails.  Masks are counted, and all orders are worked
out from the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.context import materialize, new_work_dir
from ledgerloom.llm.tables import arrow_slices, read_table

#: A: under 200 words.  B: under half of the words distinct.  C: over 3% capitals.  D: a symbol of ``SYMBOLS``.
#: E: the text of a smaller id.
FILTERS = "ABCDE"
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
DUPLICATE = 1 << FILTERS.index("E")
#: Characters of text that one trie holds before it is emptied, which bounds a task's memory.
TRIE_CHARS = 32_000_000


def failed_filters(text: str) -> int:
    """Bits of the filters A to D that a text fails."""
    data = text.encode("utf-8", "replace")
    words = data.split()  # bytes split at ASCII white space only
    failed = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * (len(data) - len(data.translate(None, CAPITALS))) > 3 * len(text),
        len(data.translate(None, SYMBOLS)) < len(data),
    )
    return sum(1 << i for i, fails in enumerate(failed) if fails)


def common_length(a: str, b: str) -> int:
    """How many characters two strings share at their start."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    # a[:low] is shared, a[:high] is not.
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class TextTrie:
    """A compressed trie of texts with the smallest id of each.

    A node is ``[smallest id or None, {first character: (label, node)}]``.
    """

    def __init__(self) -> None:
        self.root: list = [None, {}]
        self.chars = 0

    def insert(self, text: str, doc_id: int) -> list:
        """Add a document; returns the terminal of its text."""
        node, at = self.root, 0
        while at < len(text):
            edge = node[1].get(text[at])
            if edge is None:
                terminal = [None, {}]
                node[1][text[at]] = (text[at:], terminal)
                self.chars += len(text) - at
                node, at = terminal, len(text)
                continue
            label, below = edge
            if text.startswith(label, at):
                node, at = below, at + len(label)
                continue
            shared = common_length(label, text[at : at + len(label)])
            middle = [None, {label[shared]: (label[shared:], below)}]
            node[1][text[at]] = (label[:shared], middle)
            node, at = middle, at + shared
        if node[0] is None or doc_id < node[0]:
            node[0] = doc_id
        return node


#: Stands for a missing id, which comes after all others.
NO_ID = 1 << 63
MARKED = "doc_id bigint, part string, failed int, text string"


def mark_duplicates(batches: Iterator[pa.RecordBatch], keep_together: bool, trie_chars: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``MARKED`` with the duplicates found among them: those lose their text and fail filter E.

    A full trie is emptied between two rows, so some duplicates may be left.  With ``keep_together``, rows of
    equal texts follow one another, marked by an equal ``range_key``, and a trie is emptied
    between such groups only, so none are left.
    """
    trie, held, chars, key = TextTrie(), [], 0, None

    def finish() -> Iterator[pa.RecordBatch]:
        rows = [(i, part, failed | DUPLICATE, None) if terminal is None or terminal[0] < i else (i, part, failed, text)
                for i, part, failed, text, terminal in held]
        for start in range(0, len(rows), 2_000):
            ids, parts, masks, texts = zip(*rows[start : start + 2_000])
            yield pa.RecordBatch.from_arrays(
                [pa.array([None if i == NO_ID else i for i in ids], pa.int64()), pa.array(parts, pa.string()),
                 pa.array(masks, pa.int32()), pa.array(texts, pa.string())],
                names=["doc_id", "part", "failed", "text"],
            )

    for batch in arrow_slices(batches):
        columns = batch.to_pydict()
        keys = columns.get("range_key", [None] * batch.num_rows)
        for doc_id, part, failed, text, own in zip(columns["doc_id"], columns["part"], columns["failed"], columns["text"], keys):
            if (trie.chars + chars > trie_chars or len(held) > 200_000) and not (keep_together and own == key):
                yield from finish()
                trie, held, chars = TextTrie(), [], 0
            key, doc_id = own, NO_ID if doc_id is None else doc_id
            terminal = trie.insert(text, doc_id)
            if terminal[0] < doc_id:
                held.append((doc_id, part, failed, None, None))
            else:
                held.append((doc_id, part, failed, text, terminal))
                chars += len(text)
    yield from finish()


def failed_by_document(docs: DataFrame, work_dir: str, trie_chars: int = TRIE_CHARS) -> DataFrame:
    """``doc_id``, ``part`` and ``failed``, the mask of all five filters, for every row of ``docs``."""

    def read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def failing() -> Iterator[pa.RecordBatch]:
            for batch in arrow_slices(batches):
                failed = pa.array([failed_filters(t) for t in batch["text"].to_pylist()], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["part"], failed, batch["text"]], names=["doc_id", "part", "failed", "text"])

        return mark_duplicates(failing(), keep_together=False, trie_chars=trie_chars)

    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    first = materialize(rows.mapInArrow(read_texts, MARKED), f"{work_dir}/read")
    # Spark cuts the ranges where a sample of these keys lies dense.  Sampled keys go to the driver, so they are short:
    # texts that share a longer beginning are cut apart by their digests.
    keys = [F.left("text", F.lit(24)), F.xxhash64("text")]
    ranged = (
        first.where("text is not null").repartitionByRange(*keys).sortWithinPartitions(*keys)
        .select("doc_id", "part", "failed", "text", keys[1].alias("range_key"))
        .mapInArrow(lambda batches: mark_duplicates(batches, keep_together=True, trie_chars=trie_chars), MARKED)
    )
    return first.where("text is null").unionByName(ranged).drop("text")


def audit_filters(docs: DataFrame, labels: DataFrame, work_dir: str | None = None, trie_chars: int = TRIE_CHARS) -> DataFrame:
    """What each filter removes at each step of every order, per language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``.  Returns
    one row per ``part`` (a language, empty for NULL), ``filter_order`` and ``step`` from 1: documents ``kept`` after
    the step; ``removed`` in it; ``redundant``, which fail its filter but went earlier; ``unique_fails``, which
    fail no other; ``good_lost`` and ``toxic_lost`` among the removed; and ``shapley``, what the
    filter removes summed over all orders.

    A NULL text is an empty one.  A NULL id comes after all others.  Where ``labels`` repeats an id, the
    largest label counts.  Without documents there are no rows.
    """
    failed = failed_by_document(docs, work_dir or new_work_dir(docs.sparkSession, "filter-audit"), trie_chars)
    known = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    masks = failed.join(known, "doc_id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"),
    )
    # At most 32 masks a part meet the orders, which are a fixed list.
    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    steps = (
        masks.select("*", F.explode(orders).alias("filter_order"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    )
    place = {f: F.instr("filter_order", f) for f in FILTERS}
    bits = [(place[f], F.lit(1 << i)) for i, f in enumerate(FILTERS)]
    own = reduce(lambda a, b: a + b, (F.when(at == F.col("step"), bit).otherwise(0) for at, bit in bits))
    before = reduce(lambda a, b: a + b, (F.when(at < F.col("step"), bit).otherwise(0) for at, bit in bits))
    steps = steps.withColumn("own", own).withColumn("before", before)
    fails, gone = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(condition, count: str = "n"):
        return F.sum(F.when(condition, F.col(count)).otherwise(0)).cast("long")

    # Of all orders, a document that fails k filters is removed by each of them in one of k.
    all_orders = len(list(permutations(FILTERS)))
    share = F.when(fails, F.col("n") * (F.lit(all_orders) / F.bit_count("failed")).cast("long")).otherwise(0)
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
        F.sum(share).cast("long").alias("shapley"),
    )


def documents_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Filter interactions over the whole ``documents`` table."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
