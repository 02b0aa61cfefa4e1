"""Group spelling variants: words that differ by one character, found through pivotal bigrams.

All bigrams are put in one order, rare ones first, and a word's first three form its prefix.
From the prefix of each word, dynamic programming picks the two rarest bigrams that do not
overlap, its pivots.  One edit leaves a pivot whole: the left one if it comes after that, the
right one if it comes before.  So of two words one edit apart, one has such a pivot in the other's
prefix, in a place where everything up to the pivot, or from it on, is equal.

Pivots and prefixes are joined on that equal part.  It can be short, so the join key also holds
what follows it: either the next few characters are equal too, or the edit is among them, and all
the rest is equal.  What is left is verified by edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.context import materialize, new_work_dir

#: Letters of words: ASCII and Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]"
#: Characters after the pivot that are compared apart from the rest.
NEXT = 3
#: Bigrams in a prefix: one edit spoils at most two, so the third can be relied on.
PREFIX = 3


def word_runs(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """``doc_id`` and ``word`` for every run of at least ``min_length`` letters in ``text``.

    Only A-Z are put in lower case.  A NULL text has no words.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_length},}}+"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(runs).alias("run")).select(
        "doc_id", F.when(F.col("run").rlike("[A-Z]"), F.translate("run", upper, upper.lower())).otherwise(F.col("run")).alias("word")
    )


def choose_pivots(word: str, order: dict[str, tuple[int, str]]) -> tuple[list[int], list[int]]:
    """Where the two pivots of ``word`` stand, and where the bigrams of its prefix do.

    ``order`` ranks every bigram by its count.  Repeats of the last bigram belong to the prefix as well,
    so that it does not depend on which of them an edit has moved.
    """
    ranks = [order[word[i : i + 2]] for i in range(len(word) - 1)]
    last = sorted(ranks)[PREFIX - 1]
    prefix = [i for i, rank in enumerate(ranks) if rank <= last]
    # best: the rarest bigram that ends before the current one begins.
    best, waiting, chosen = None, [], None
    for i in prefix:
        while waiting and waiting[0] <= i - 2:
            k = waiting.pop(0)
            best = k if best is None or ranks[k] < ranks[best] else best
        if best is not None:
            cost = ranks[best][0] + ranks[i][0]
            chosen = min(chosen or (cost, best, i), (cost, best, i))
        waiting.append(i)
    return [chosen[1], chosen[2]], prefix


def _sides(word: Column, place: Column, from_left: Column) -> tuple[Column, Column]:
    """The word as read from one end, and how many characters it has there through the bigram."""
    return F.when(from_left, word).otherwise(F.reverse(word)), F.when(from_left, place + 2).otherwise(F.length(word) - place)


def _keys(from_left: Column, text: Column, end: Column, shifts: tuple[int, ...]) -> Column:
    """Hashes of what must be equal: through the next characters, or all but those.

    The other word may have a character more or less among them (``shifts``).
    """
    beyond = [
        F.xxhash64(from_left, F.left(text, end), F.lit("|"), F.substring(text, end + NEXT + 1 - shift, F.length(text)))
        for shift in shifts
    ]
    return F.array(F.xxhash64(from_left, F.left(text, end + NEXT)), *beyond)


def near_words(words: DataFrame, work_dir: str) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all ordered pairs of words one edit apart.

    ``words`` has distinct ``word`` of four characters or more, and ``n``.
    """
    grams = words.select(F.explode(F.transform(
        F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring(F.col("word"), i, F.lit(2)))).alias("gram"))
    # One row per bigram of the alphabet: some thousands, whatever the number of words.
    order = {r["gram"]: (r["count"], r["gram"]) for r in grams.groupBy("gram").count().collect()}

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pivots, prefixes = zip(*(choose_pivots(w, order) for w in batch["word"])) if len(batch) else ((), ())
            yield batch.assign(pivots=pivots, prefix=prefixes)

    chosen = materialize(
        words.select("word", "n").mapInPandas(choose, "word string, n long, pivots array<int>, prefix array<int>"),
        f"{work_dir}/pivots",
    )
    from_left = F.col("from_left")
    text, end = _sides(F.col("word"), F.col("place"), from_left)
    pivots = (
        chosen.select("word", "n", F.posexplode("pivots").alias("k", "place")).withColumn("from_left", F.col("k") == 0)
        .select("word", "n", F.explode(F.array_distinct(_keys(from_left, text, end, (-1, 0, 1)))).alias("key"))
    )
    prefixes = (
        chosen.select("word", "n", F.explode("prefix").alias("place"))
        .select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("from_left"))
        .select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(_keys(from_left, text, end, (0,))).alias("key"))
    )
    close = (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    found = pivots.join(prefixes, "key").where(close)
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    # Dealt by word alone, which also serves the grouping by word that follows.
    return found.select(F.inline(both)).repartition("word").distinct()


def spelling_groups(runs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10, work_dir: str | None = None) -> DataFrame:
    """Lead rare spellings to the common word one edit away.

    ``runs`` has a row with ``word`` for every occurrence.  Returns, for each distinct word of at least ``min_length``
    characters that occurs ``min_count`` times: ``n``, its count; ``n_near``, the words one edit away;
    ``form``, the most frequent of those if it occurs ``ratio`` times as often (ties: the first in code-point
    order), else NULL; ``form_n``, its count; and ``root``, where following the forms ends.  NULL and shorter
    words are left out; without any word the result is empty.  ``min_length`` must be at least 4.
    """
    work_dir = work_dir or new_work_dir(runs.sparkSession, "spelling")
    words = materialize(
        runs.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count),
        f"{work_dir}/words",
    )
    best = near_words(words, work_dir).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    )
    is_form = -F.col("best.minus_n") >= ratio * F.col("n")
    formed = materialize(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.minus_n")).alias("form_n"),
        ),
        f"{work_dir}/forms",
    )
    roots, left, turn = formed.where("form is not null").select("word", F.col("form").alias("root")), 1, 0
    # Each turn doubles how far the forms are followed; counts grow along them, so few turns do.
    while left:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(
            roots.select("word", "root").join(onward, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            f"{work_dir}/roots-{turn}",
        )
        left, turn = roots.where("moved").count(), turn + 1
    return formed.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
