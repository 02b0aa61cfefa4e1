"""Quality scores from supervised subword embeddings.

Every word and every run of three or four characters in it has a learned vector; features share
vectors by hashing.  A text is the average of the vectors of all its words and character runs, and a
softmax layer turns that average into the probability of each class.  Vectors and output layer are
trained together by stochastic gradient descent, one document at a time.

Both layers are linear, so after training each feature's vector is reduced to one number per class,
and scoring a text is looking those up and averaging them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tables import arrow_slices, read_table, remainder_of

#: Bits of a feature's slot in the table of vectors.
SLOT_BITS = 17
#: Bytes handled at once; memory does not depend on the length of a text.
SEGMENT = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: A factor for each place in a word, so that the same letters in another order hash differently.
_PLACES = np.random.default_rng(5).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def _slots(values: np.ndarray, kind: int) -> np.ndarray:
    mixed = (values + np.uint64(kind)) * _MIX
    return ((mixed ^ (mixed >> np.uint64(31))) * _MIX >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def features(text: bytes) -> np.ndarray:
    """Slots of all words of a text and of their runs of three and four bytes, repeats included.

    A run may begin or end with the space beside the word.  A word that repeats the one before it has
    one more slot, the same for all words, so that stuttering texts are known whatever the word.
    """
    data = np.frombuffer(b" " + text + b"  ", dtype=np.uint8)
    space = _SPACE[data]
    code = np.where(space, 32, data).astype(np.uint64)
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return np.zeros(0, np.int32)
    place = np.arange(len(data)) - np.repeat(np.append(0, start), np.diff(np.append(np.append(0, start), len(data))))
    words = np.add.reduceat(np.where(space, np.uint64(0), (code + np.uint64(1)) * _PLACES[place & 63]), start)
    three = code[:-2] | code[1:-1] << np.uint64(8) | code[2:] << np.uint64(16)
    four = three[:-1] | code[3:] << np.uint64(24)
    inner = ~space[1:-1]
    repeats = np.zeros(np.count_nonzero(words[1:] == words[:-1]), np.uint64)
    return np.concatenate(
        [_slots(words, 1), _slots(three[inner], 2), _slots(four[inner[:-1] & inner[1:]], 3), _slots(repeats, 4)]
    )


def segments(text: str | None) -> Iterator[bytes]:
    """A text as bytes, in pieces of about ``SEGMENT`` that end at a space if there is one."""
    data, start = (text or "").encode("utf-8", "replace"), 0
    while start < len(data):
        end = len(data)
        if end - start > SEGMENT:
            end = max(data.rfind(b" ", start, start + SEGMENT), data.rfind(b"\n", start, start + SEGMENT)) + 1
            end = end if end > start else start + SEGMENT
        yield data[start:end]
        start = end


@dataclass(frozen=True)
class Example:
    """A document to learn from: its distinct slots, how often each occurs, and its class."""

    slots: np.ndarray
    counts: np.ndarray
    label: int


@dataclass(frozen=True)
class QualityModel:
    """Per slot, how much it speaks for class 1 against class 0; and the share of class 1 in the labels,
    which is the score of a text without words."""

    table: np.ndarray
    bias: float
    prior: float

    def score(self, text: str | None) -> float:
        total, count = 0.0, 0
        for part in segments(text):
            slots = features(part)
            total, count = total + float(self.table[slots].sum(dtype=np.float64)), count + len(slots)
        return float(1 / (1 + np.exp(-np.clip(self.bias + total / count, -30, 30)))) if count else self.prior


def fit(examples: list[Example], shares: dict[int, float], width: int = 8, epochs: int = 5, rate: float = 0.5) -> QualityModel:
    """Train on ``examples``, weighted so that each class has the share that ``shares`` gives it."""
    random = np.random.default_rng(11)
    vectors = random.uniform(-1 / width, 1 / width, (1 << SLOT_BITS, width)).astype(np.float32)
    output, bias = random.normal(0, 0.5, (width, 2)).astype(np.float32), np.zeros(2, np.float32)
    seen = np.bincount([e.label for e in examples], minlength=2) / max(len(examples), 1)
    weight = {k: shares.get(k, 0.0) / seen[k] for k in (0, 1) if seen[k]}
    for epoch in range(epochs):
        for i in random.permutation(len(examples)):
            example = examples[i]
            step = rate * (1 - epoch / epochs)
            share = example.counts / max(example.counts.sum(), 1)
            hidden = share @ vectors[example.slots]
            scores = hidden @ output + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[example.label] -= 1
            error *= weight[example.label] * step
            back = output @ error
            output -= np.outer(hidden, error)
            bias -= error
            if len(share):
                # Scaled so that a long text moves its average as far as a short one does.
                vectors[example.slots] -= np.outer(share / (share @ share), back).astype(np.float32)
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]), shares.get(1, 0.0) if shares else 0.5)


def examples_of(docs: DataFrame, labels: DataFrame, rows_per_class: int) -> tuple[list[Example], dict[int, float]]:
    """At most ``rows_per_class`` labelled documents of each class, and the classes' shares of all labels.

    They are those whose ids hash lowest.  Texts are reduced to counts of slots where they lie.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("int").alias("quality"))
    sizes = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    drawn = reduce(DataFrame.unionByName, [
        known.where(F.col("quality") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for k in (0, 1)
    ]).groupBy("doc_id").agg(F.min("quality").alias("quality"))

    def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_slices(batches, 100):
            found = []
            for text in batch["text"].to_pylist():
                counts = sum((np.bincount(features(p), minlength=1 << SLOT_BITS) for p in segments(text)), np.zeros(1 << SLOT_BITS, int))
                slots = np.flatnonzero(counts)
                found.append((slots.astype("<i4").tobytes(), counts[slots].astype("<i4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["quality"], *(pa.array(c, pa.binary()) for c in zip(*found))],
                names=["doc_id", "quality", "slots", "counts"],
            )

    # Bounded by rows_per_class, so it can be sent to every task and no text is shuffled.
    chosen = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"])
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, quality int, slots binary, counts binary"
    rows = chosen.select("doc_id", "quality", "text").mapInArrow(count_slots, schema).orderBy("doc_id").collect()
    examples = [Example(np.frombuffer(r["slots"], "<i4"), np.frombuffer(r["counts"], "<i4"), r["quality"]) for r in rows]
    return examples, {k: n / max(sum(sizes.values()), 1) for k, n in sizes.items()}


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``, the probability of good quality.

    A NULL text and one without words get the share of good documents among the labels.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_slices(batches):
            scores = pa.array([model.score(t) for t in batch["text"].to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score_batches, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def score_documents(docs: DataFrame, labels: DataFrame, rows_per_class: int = 2_000) -> DataFrame:
    """Score every document by a model that never sees the held-out third of the ids.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``, one row per row of ``docs``.  Without any
    usable label no text is told from another.
    """
    held_out = F.coalesce(remainder_of("doc_id", 3) == 1, F.lit(False))
    seen = labels.select("doc_id", "quality").where(~held_out)
    model = fit(*examples_of(docs, seen, rows_per_class))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text of the ``documents`` table."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
