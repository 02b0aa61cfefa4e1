"""Language identification of words and documents by a linear-chain conditional random field.

Every word has features: itself (a lexicon entry), its first and last bytes (affixes) and its
byte trigrams.  Learned weights turn them into a score per language, and learned transitions
score the change of language from one word to the next, so that a foreign passage inside a
text is labelled as such.  Forward-backward gives each word's probability of each language; a
document's language is the one with the largest total over all of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tables import arrow_slices, read_table, remainder_of

UNKNOWN = "und"
#: Number of feature weights per language; features share them by hashing.
SLOTS = 1 << 18
#: Words in one chain.  Longer texts are several chains, all of them labelled.
CHAIN = 128
#: Characters handled at once; memory does not depend on the length of a text.
SEGMENT = 200_000

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[ord("a") : ord("z") + 1] = True
_LETTERS[0x80:] = True  # bytes of letters outside ASCII
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _slot(value: np.ndarray, template: int) -> np.ndarray:
    """Weight slot of a feature value under a feature template."""
    mixed = (value.astype(np.uint64) + np.uint64(template)) * _MIX
    return ((mixed ^ (mixed >> np.uint64(29))) * _MIX >> np.uint64(46)).astype(np.int64)


@dataclass
class Words:
    """The words of some texts: the text of each, and its features as slots."""

    text: np.ndarray
    slots: np.ndarray  # one row per word: its own slot and those of its affixes
    trigrams: np.ndarray  # slots of all words' trigrams, one word after another
    first_trigram: np.ndarray  # where each word's trigrams begin


def split_words(texts: list[str]) -> Words:
    """Find the words (runs of letters) of lower-cased texts and their features."""
    coded = [t.lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\0\0\0" + b"\0".join(coded) + b"\0\0\0", dtype=np.uint8)
    letter = _LETTERS[data]
    edge = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    start, end = edge[::2], edge[1::2]
    begins = 3 + np.cumsum([0] + [len(c) + 1 for c in coded[:-1]]) if coded else np.zeros(0, int)
    text = np.searchsorted(begins, start, side="right") - 1

    byte = np.where(letter, data, 0).astype(np.uint64)  # bytes outside words read as 0
    trigram = byte[:-2] | byte[1:-1] << np.uint64(8) | byte[2:] << np.uint64(16)
    # Word k's trigrams start at each of its bytes and at the gap before it.
    length = end - start + 1
    first = np.cumsum(length) - length
    place = np.arange(length.sum()) - np.repeat(first - start + 1, length)
    trigrams = _slot(trigram[place], 1)
    position = (np.arange(len(place)) - np.repeat(first, length) + 7).astype(np.uint64)
    whole = np.add.reduceat(trigram[place] * position**3, first) if len(first) else first
    head, tail = trigram[start], trigram[np.maximum(end - 3, start)]
    size = np.minimum(length, 4).astype(np.uint64)
    last = byte[end - 1]
    affixes = [
        _slot(whole.astype(np.uint64), 2),
        _slot(head, 3),
        _slot(head & np.uint64(0xFFFF), 4),
        _slot(tail | size << np.uint64(32), 5),
        _slot(byte[end - 2] | last << np.uint64(8), 6),
        _slot(last, 7),
    ]
    return Words(text, np.stack(affixes, axis=1).reshape(-1, 6), trigrams, first)


def chain_probabilities(scores: np.ndarray, transition: np.ndarray, present: np.ndarray):
    """Forward-backward over many chains at once.

    ``scores`` is (chains, words, languages), ``present`` marks the words that exist; a
    chain's absent words are at its end.  Returns every word's language probabilities and the
    expected number of transitions between each pair of languages.
    """
    chains, length, languages = scores.shape
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    local[~present] = 1
    step = np.exp(transition)
    forward, backward = np.empty_like(local), np.ones_like(local)
    state = np.ones((chains, languages), dtype=local.dtype)
    for t in range(length):
        state = local[:, t] * (state @ step if t else state)
        state /= state.sum(axis=1, keepdims=True)
        forward[:, t] = state
    expected = np.zeros((languages, languages))
    for t in range(length - 1, 0, -1):
        after = local[:, t] * backward[:, t]
        before = after @ step.T
        both = (forward[:, t - 1] * before).sum(axis=1, keepdims=True)
        weight = present[:, t : t + 1] / both
        expected += (forward[:, t - 1] * weight).T @ after * step
        backward[:, t - 1] = np.where(present[:, t : t + 1], before / before.sum(axis=1, keepdims=True), 1)
    found = forward * backward
    return found / found.sum(axis=2, keepdims=True), expected


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # (SLOTS, languages)
    transition: np.ndarray  # (from, to)

    def word_scores(self, words: Words) -> np.ndarray:
        if not len(words.text):
            return np.zeros((0, len(self.languages)), dtype=np.float32)
        scores = np.add.reduceat(self.weights[words.trigrams], words.first_trigram, axis=0)
        for column in words.slots.T:
            scores += self.weights[column]
        return scores

    def language_mass(self, texts: list[str]) -> np.ndarray:
        """For each text, the sum over its words of their language probabilities."""
        words = split_words(texts)
        per_text = np.bincount(words.text, minlength=len(texts))
        place = np.arange(len(words.text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        chains = -(-per_text // CHAIN)
        chain = np.repeat(np.cumsum(chains) - chains, per_text) + place // CHAIN
        scores = np.zeros((chains.sum(), CHAIN, len(self.languages)), dtype=np.float32)
        present = np.zeros(scores.shape[:2], dtype=bool)
        scores[chain, place % CHAIN] = self.word_scores(words)
        present[chain, place % CHAIN] = True
        found = chain_probabilities(scores, self.transition, present)[0][chain, place % CHAIN]
        return np.stack([np.bincount(words.text, p, minlength=len(texts)) for p in found.T], axis=1)


def fit(texts: list[str], languages: list[str], steps: int = 25, penalty: float = 1e-6) -> LanguageModel:
    """Fit weights and transitions on whole texts of one known language each.

    The texts are cut into passages of 16 words that are shuffled and chained, which shows
    the model changes of language as they occur in code-switched text.
    """
    names = sorted(set(languages))
    words = split_words(texts)
    truth = np.searchsorted(names, languages)[words.text] if len(words.text) else np.zeros(0, int)
    passages = np.arange(0, len(truth), 16)
    order = np.random.default_rng(0).permutation(passages)
    sequence = (order[:, None] + np.arange(16)).ravel()
    sequence = sequence[sequence < len(truth)]
    chains = -(-len(sequence) // 64)
    present = np.arange(chains * 64).reshape(chains, 64) < len(sequence)
    model = LanguageModel(names, np.zeros((SLOTS, len(names)), np.float32), np.zeros((len(names), len(names)), np.float32))
    gold = np.eye(len(names), dtype=np.float32)[truth]
    steps_seen = np.zeros_like(model.transition, dtype=float)
    inside = np.arange(1, len(sequence)) % 64 != 0
    np.add.at(steps_seen, (truth[sequence[:-1]][inside], truth[sequence[1:]][inside]), 1)
    word_of = np.repeat(np.arange(len(truth)), np.diff(np.append(words.first_trigram, len(words.trigrams))))
    travelled, moved = np.full(model.weights.shape, 1e-8), np.full(model.transition.shape, 1e-8)
    n = max(len(truth), 1)
    for _ in range(steps if len(truth) and len(names) > 1 else 0):
        scores = np.zeros((chains * 64, len(names)), dtype=np.float32)
        scores[: len(sequence)] = model.word_scores(words)[sequence]
        found, expected = chain_probabilities(scores.reshape(chains, 64, -1), model.transition, present)
        error = np.zeros_like(gold)
        error[sequence] = found.reshape(-1, len(names))[: len(sequence)]
        error -= gold
        for k in range(len(names)):
            slope = np.bincount(words.trigrams, error[word_of, k], minlength=SLOTS)
            slope += np.bincount(words.slots.ravel(), np.repeat(error[:, k], words.slots.shape[1]), minlength=SLOTS)
            slope = slope / n + penalty * model.weights[:, k]
            travelled[:, k] += slope**2
            model.weights[:, k] -= 0.3 * slope / np.sqrt(travelled[:, k])
        slope = (expected - steps_seen) / n + 1e-3 * model.transition
        moved += slope**2
        model.transition -= (0.3 * slope / np.sqrt(moved)).astype(np.float32)
    return model


def fit_on(docs: DataFrame, sample_rows: int = 150) -> LanguageModel:
    """Fit on at most ``sample_rows`` distinct texts of each ``lang`` in ``docs``.

    They are those whose hashes are lowest, so reruns choose the same sample, and a text with many
    copies counts once.  Without any known language, every document will be ``und``.
    """
    known = docs.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    hashed = known.select("lang", F.xxhash64("text").alias("hash"))
    # A small sketch per language tells which hashes are among its lowest, without sorting any texts.
    sizes = {r["lang"]: r["texts"] for r in hashed.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts")).collect()}
    if not sizes:
        return fit([], [])
    span = (1 << 63) - 1
    below = reduce(lambda rest, lang: F.when(F.col("lang") == lang, int(-span + 2 * span * min(1.5 * sample_rows / sizes[lang], 1))).otherwise(rest), sizes, F.lit(span))
    drawn = known.where(F.xxhash64("text") <= below).distinct()
    ranked = drawn.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")))
    rows = sorted(ranked.where(F.col("place") <= sample_rows).select("text", "lang").collect())
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def _segments(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Rows and pieces of texts, at most about ``SEGMENT`` characters at a time, cut at spaces."""
    rows, pieces, size = [], [], 0
    for row, text in enumerate(texts):
        start = 0
        while text and start < len(text):
            end = len(text)
            if end - start > SEGMENT:
                end = max(text.rfind(" ", start, start + SEGMENT), text.rfind("\n", start, start + SEGMENT)) + 1
                end = end if end > start else start + SEGMENT
            rows.append(row)
            pieces.append(text[start:end])
            size += max(end - start, 6 * CHAIN)  # a short text also takes a whole chain
            start = end
            if size >= SEGMENT:
                yield rows, pieces
                rows, pieces, size = [], [], 0
    if pieces:
        yield rows, pieces


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of the text in that language.

    A text that is NULL or has no letters gets ``und`` and 0.  ``docs`` needs ``text``; its
    other columns are carried along, except that the two new ones replace any of their names.
    """
    rest = docs.drop("lang_pred", "score")

    def identify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in arrow_slices(batches):
            texts = batch["text"].to_pylist()
            mass = np.zeros((len(texts), len(names)))
            for rows, pieces in _segments(texts) if model.languages else ():
                np.add.at(mass, (rows, slice(0, -1)), model.language_mass(pieces))
            lettered = [bool(t) and any(map(str.isalpha, t)) for t in texts]
            mass[~np.array(lettered, dtype=bool)] = 0
            total = mass.sum(axis=1)
            best = np.where(total > 0, mass.argmax(axis=1), len(names) - 1)
            found = [pa.array(names[best], pa.string()), pa.array(mass.max(axis=1) / np.maximum(total, 1e-9), pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*batch.schema.names, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return rest.mapInArrow(identify_batches, f"{schema}, lang_pred string, score double")


def identify_documents(docs: DataFrame) -> DataFrame:
    """Predict every document's language by a model that never sees a held-out quarter of ids.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, one row per row of ``docs``.
    """
    held_out = F.coalesce(remainder_of("doc_id", 4) == 2, F.lit(False))
    model = fit_on(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every text of the ``documents`` table."""
    return identify_documents(read_table(spark, folder, "documents"))
