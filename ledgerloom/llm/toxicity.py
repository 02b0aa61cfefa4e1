"""Toxicity scores from weak supervision.

Many weak voters, each a word list or a pattern, look at every document.  A generative model
of the votes on all documents estimates how often each voter fires on toxic and on clean text,
and how strongly voters repeat one another; the few known labels tell which class is which.  Its
posterior probabilities are the targets of a linear classifier over words and word stems, which then
scores every text.  Stems let it know forms of an insult that no labelled document has.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tables import arrow_slices, read_table, remainder_of

#: Common insults and slurs on character in the languages of web corpora, by theme.
LEXICONS = {
    "wits": "idiot idiots idiotic moron morons moronic imbecile stupid dumb dumbass fool idiota estúpido imbécile crétin dumm dummkopf blöd trottel",
    "filth": "scum trash garbage filth filthy vermin rubbish basura escoria ordure déchet abschaum müll dreck",
    "worth": "worthless pathetic useless loser losers failure inútil patético perdedor minable inutile wertlos erbärmlich versager",
    "disgust": "disgusting gross revolting vile repulsive asqueroso repugnante dégoûtant répugnant ekelhaft widerlich",
    "mockery": "clown clowns joke laughable ridiculous payaso ridículo bouffon ridicule witzfigur lächerlich",
    "hate": "hateful despise loathe odias déteste hasse",
    "violence": "kill murder strangle matar muere tuer crève töten stirb",
    "profanity": "damn shit bullshit fuck fucking bitch bastard asshole mierda puta merde putain connard scheiße arschloch",
}
#: An insult aimed at the reader, and orders to be silent or gone.
AIMED = re.compile(r"\byou(?:'re| are)? (?:an? |such an? |all )?(\w+)")
DISMISSALS = ("shut up", "get lost", "go to hell", "drop dead")
#: Lengths of the beginnings of words that stand for all words that begin so.
STEMS = (3, 4, 5, 6)
#: Voters whose word lists are learned from labelled documents.
LEARNED = 4
PUNCTUATION = ".,;:!?\"'()[]{}<>|/\\*#%&$@~^_=+-…«»“”‘’¿¡"


THEMES = {word: f"#{theme}" for theme, words in LEXICONS.items() for word in words.split()}


def stems_of(words: set[str]) -> set[str]:
    """The stems of words, each marked as such by a star."""
    return {f"{w[:n]}*" for n in STEMS for w in words if len(w) > n}


def features_of(text: str | None, stems: frozenset[str] = frozenset()) -> set[str]:
    """What the classifier sees: a text's words, the themes of the insults among them, and those of ``stems`` it has."""
    words = words_of(text)
    return words | {THEMES[w] for w in THEMES.keys() & words} | (stems_of(words) & stems if stems else set())


def words_of(text: str | None) -> set[str]:
    """Distinct lower-case words of a text without the punctuation around them; none for NULL."""
    return {w.strip(PUNCTUATION) for w in set(text.lower().split())} - {""} if text else set()


@dataclass(frozen=True)
class Voters:
    """One voter for each word list, and two for patterns; each has one bit of the votes."""

    lists: tuple[frozenset[str], ...]

    def __len__(self) -> int:
        return len(self.lists) + 2

    def vote(self, text: str | None) -> int:
        words = words_of(text)
        words |= stems_of(words)
        votes = sum(1 << i for i, lexicon in enumerate(self.lists) if not lexicon.isdisjoint(words))
        if text:
            lower = text.lower()
            if votes:
                aimed = any(w in lexicon for w in AIMED.findall(lower) for lexicon in self.lists)
                votes |= aimed << len(self.lists)
            votes |= any(phrase in lower for phrase in DISMISSALS) << len(self.lists) + 1
        return votes


def learn_words(labelled: DataFrame, top: int = 1_000) -> list[str]:
    """Words and stems over-represented in toxic documents, the most telling first, at most ``top``.

    ``labelled`` has ``text`` and ``toxic``.  Every labelled document counts.  A word or stem needs
    five toxic documents and a share among them ten times its share among clean ones.
    """

    def distinct_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = words_of(text)
                counts[int(toxic)].update(words | stems_of(words))
            yield pd.DataFrame(
                [(w, int(toxic), n) for toxic, c in counts.items() for w, n in c.items()], columns=["word", "toxic", "n"]
            )

    sizes = dict(labelled.groupBy(F.col("toxic").cast("int")).count().collect())
    clean, toxic = max(sizes.get(0, 0), 1), max(sizes.get(1, 0), 1)
    counts = labelled.mapInPandas(distinct_words, "word string, toxic int, n long").groupBy("word").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"),
    )
    lift = (F.col("bad") / toxic) / ((F.col("good") + 1) / clean)
    chosen = counts.where((F.col("bad") >= 5) & (lift >= 10)).orderBy(F.desc(lift), F.desc("bad"), "word").limit(top)
    return [r["word"] for r in chosen.collect()]


def fit_label_model(
    votes: dict[tuple[int, int | None], int], voters: int, rounds: int = 200
) -> dict[tuple[int, int | None], float]:
    """Posterior probability of toxicity for each pattern of votes and known label.

    ``votes`` counts the documents of every pattern and known label (or None).  The model is a
    two-class mixture fitted by expectation maximisation, in which a voter fires with its own
    rate in either class; documents with a known label stay in their class.  Voters that agree
    beyond what the classes explain are correlated: each voter's evidence is divided by one
    plus the sum of its positive correlations, so that voters who repeat one another count once.
    """
    patterns = np.array([v for v, _ in votes], dtype=np.int64)
    known = np.array([np.nan if label is None else label for _, label in votes], dtype=float)
    weight = np.array(list(votes.values()), dtype=float)
    fired = (patterns[:, None] >> np.arange(voters)) & 1
    posterior = np.where(fired.any(axis=1), 0.5, 0.01)
    for _ in range(rounds):
        member = np.where(np.isnan(known), posterior, known)
        mass = np.stack([weight * (1 - member), weight * member])
        # Half a document that fires in each class keeps every rate above zero and below one.
        rate = (mass @ fired + 0.5) / (mass.sum(axis=1, keepdims=True) + 1)
        cov = sum(((fired - r) * m[:, None]).T @ (fired - r) for r, m in zip(rate, mass)) / weight.sum()
        deviation = np.sqrt(np.maximum(np.diag(cov), 1e-12))
        correlation = np.clip(cov / np.outer(deviation, deviation), 0, 1) * (1 - np.eye(voters))
        evidence = fired * np.log(rate[1] / rate[0]) + (1 - fired) * np.log((1 - rate[1]) / (1 - rate[0]))
        odds = np.log((mass[1].sum() + 0.5) / (mass[0].sum() + 0.5)) + evidence @ (1 / (1 + correlation.sum(axis=1)))
        updated = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        moved = np.abs(updated - posterior).max()
        posterior = updated
        if moved < 1e-6:
            break
    return dict(zip(votes, np.where(np.isnan(known), posterior, known).tolist()))


def fit_classifier(
    texts: list[str],
    targets: np.ndarray,
    min_documents: int = 3,
    min_deviations: float = 4.0,
    penalty: float = 1e-4,
    steps: int = 300,
) -> tuple[float, dict[str, float]]:
    """Bias and weights of a logistic regression on the presence of features, with soft targets.

    Each text is its features with a space between them.  Only features whose documents are
    toxic more often than chance explains (``min_deviations`` standard deviations) get a weight.
    """
    counts, toxic, mean = Counter(), Counter(), float(np.mean(targets)) if len(targets) else 0.0
    for text, target in zip(texts, targets.tolist()):
        features = text.split()
        counts.update(features)
        if target > 0.01:
            for feature in features:
                toxic[feature] += target
    telling = [
        w for w, n in counts.items()
        if n >= min_documents and toxic[w] - n * mean > min_deviations * (n * mean * (1 - mean)) ** 0.5
    ]
    vocabulary = {w: i for i, w in enumerate(sorted(telling))}
    rows = [np.array([vocabulary[w] for w in text.split() if w in vocabulary], dtype=np.int32) for text in texts]
    word = np.concatenate([np.zeros(0, np.int32), *rows])
    doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    weights, bias, travelled, bias_travelled, n = np.zeros(len(vocabulary)), 0.0, 1e-8, 1e-8, max(len(texts), 1)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(bias + np.bincount(doc, weights[word], minlength=len(texts)), -30, 30))) - targets
        slope = np.bincount(word, error[doc], minlength=len(vocabulary)) / n + penalty * weights
        travelled = travelled + slope**2
        bias_travelled += (error.sum() / n) ** 2
        weights = weights - 0.5 * slope / np.sqrt(travelled)
        bias -= 0.5 * error.sum() / n / np.sqrt(bias_travelled)
    return float(bias), {w: float(weights[i]) for w, i in vocabulary.items()}


@dataclass(frozen=True)
class ToxicityModel:
    bias: float
    weights: dict[str, float]

    @cached_property
    def stems(self) -> frozenset[str]:
        return frozenset(w for w in self.weights if w.endswith("*"))

    def score(self, text: str | None) -> float:
        total = self.bias + sum(self.weights[w] for w in self.weights.keys() & features_of(text, self.stems))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit(docs: DataFrame, labels: DataFrame, labelled_rows: int = 12_000, sample_rows: int = 8_000) -> ToxicityModel:
    """Fit the whole chain on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    At most ``labelled_rows`` labels are used, those whose ids hash lowest.  The votes on all
    rows of ``docs`` shape the label model.  The classifier is fitted on all documents with such a
    label and on a random draw of about ``sample_rows`` others, so it knows as many labels on any
    amount of data.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")
    )
    # Bounded by labelled_rows, so it can be sent to every task and no text is shuffled.
    known = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(labelled_rows).dropDuplicates(["doc_id"]))
    learned = learn_words(docs.join(known, "doc_id"))
    lists, tier = [frozenset(words.split()) for words in LEXICONS.values()], -(-len(learned) // LEARNED)
    voters = Voters(tuple(lists + [frozenset(learned[i * tier : (i + 1) * tier]) for i in range(LEARNED)]))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"votes": [voters.vote(t) for t in batch["text"]], "toxic": batch["toxic"].astype("Int32")})

    # One row for each pattern of votes and label: 3 * 2 ** len(voters) at most, whatever the input.
    voted = docs.join(known, "doc_id", "left").select("text", "toxic").mapInPandas(vote, "votes long, toxic int")
    counts = {(r["votes"], r["toxic"]): r["count"] for r in voted.groupBy("votes", "toxic").count().collect()}
    posterior = fit_label_model(counts, len(voters)) if counts else {}

    # The draw depends on the document alone, so reruns choose the same sample.
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52))
    below = int(min(sample_rows / max(sum(counts.values()), 1), 1) * (1 << 52))
    stems = frozenset(w for w in learned if w.endswith("*"))

    def reduce_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "votes": [voters.vote(t) for t in batch["text"]],
                "toxic": batch["toxic"].astype("Int32"),
                "features": [" ".join(sorted(features_of(t, stems))) for t in batch["text"]],
            })

    drawn = docs.join(known, "doc_id", "left").where(F.col("toxic").isNotNull() | (draw < below)).select("text", "toxic")
    rows = drawn.mapInPandas(reduce_texts, "votes long, toxic int, features string").collect()
    rows.sort(key=lambda r: r["features"])
    targets = np.array([posterior[r["votes"], r["toxic"]] for r in rows])
    return ToxicityModel(*fit_classifier([r["features"] for r in rows], targets))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` rows as ``doc_id`` and ``score``, the probability that the text is toxic.

    A NULL text or one without words gets the score of a document on which nothing is said.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_slices(batches):
            scores = pa.array([model.score(t) for t in batch["text"].to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score_batches, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document by a model that never sees the held-out fifth of the ids.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``, one row per row of ``docs``.
    """
    held_out = F.coalesce(remainder_of("doc_id", 5) == 0, F.lit(False))
    seen = docs.select("doc_id", "text").where(~held_out)
    return score(docs, fit(seen, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text of the ``documents`` table."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
