"""Removal of passages that repeat anywhere in the corpus.

A passage is a run of two or more lines, or a single line of more than 50 words.  Every two
neighbouring lines are hashed together, wherever they stand, so a run is found whole however many
lines precede it and whatever surrounds it.  Pairs and long lines whose hash occurs more than once are
compared byte by byte with the first occurrence, and removed where they are equal.

Lines without words do not separate neighbours; they go with the line before them, and those at
the top of a text with its first line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.context import materialize, new_work_dir
from ledgerloom.llm.tables import WORD, read_table

KEY = ["doc_id", "digest"]
#: A line of more words is a passage by itself.
SHORT_LINE = 50
#: A line with the blank lines after it, and those before it at the top of a text.
PART = r"(?:\A[\x20\x09-\x0D]*\n)?[^\n]+(?:\n[\x20\x09-\x0D]*(?=\n|\z))?"
BLANK_LINES = r"\A[\x20\x09-\x0D]*\n|\n[\x20\x09-\x0D]*\z"


def text_parts() -> Column:
    return F.regexp_extract_all("text", F.lit(PART), F.lit(0))


def with_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` of the text, ``text``, and ``lines``, those with words.

    A line comes from a part of the text, the line with its blank lines.  All parts joined by line
    feeds give the text.
    """
    return (
        docs.select("doc_id", F.xxhash64("text").alias("digest"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("lines", F.transform(text_parts(), lambda part: F.regexp_replace(part, BLANK_LINES, "")))
    )


def _passages(lined: DataFrame) -> DataFrame:
    """What is looked for elsewhere: ``place`` of its first line, ``length`` in lines, and its hash.

    That is every pair of neighbours, every long line, and the line of a text that has only one.
    """
    count = F.size("lines")

    def pair(line: Column, i: Column) -> Column:
        both = F.when(i + 1 < count, F.xxhash64(F.get("hashes", i), F.get("hashes", i + 1)))
        return F.struct(i.alias("place"), F.lit(2).alias("length"), both.alias("passage"))

    def alone(line: Column, i: Column) -> Column:
        # A word and a space take two characters at least, so most short lines need no count.
        is_long = (F.length(line) > 2 * SHORT_LINE) & (F.regexp_count(line, F.lit(WORD)) > SHORT_LINE)
        whole = (count == 1) & line.rlike(WORD)
        hashed = F.when(is_long, F.xxhash64(F.lit("line"), line)).when(whole, F.xxhash64(F.lit("text"), line))
        return F.struct(i.alias("place"), F.lit(1).alias("length"), hashed.alias("passage"))

    return (
        lined.select(*KEY, "lines", F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"))
        .select(*KEY, F.explode(F.concat(F.transform("lines", pair), F.transform("lines", alone))).alias("at"))
        .select(*KEY, "at.*").where(F.col("passage").isNotNull())
    )


def _joined(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on the key, where a NULL id equals a NULL id."""
    right = right.withColumnsRenamed({"doc_id": "_id", "digest": "_digest"})
    same = left["doc_id"].eqNullSafe(right["_id"]) & (left["digest"] == right["_digest"])
    return left.join(right, same, how).drop("_id", "_digest")


def _place_in_corpus(*names: str) -> Column:
    """Orders occurrences by document id, a NULL id last, then by place in the document."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), *names)


def remove_repeated_passages(docs: DataFrame, work_dir: str | None = None) -> DataFrame:
    """``doc_id``, ``text`` without repeated passages, ``lines`` and ``removed_lines``.

    One row per row of ``docs`` (``doc_id``, ``text``); a text that repeats an earlier one in
    full becomes empty, unless it has no words.  The first occurrence of a passage, in the document
    with the smallest id, stays whole, also where it overlaps a repeat of another one.  A NULL text counts as empty.  Rows that repeat both id and text are
    one document: they keep or lose the same passages.
    """
    work_dir = work_dir or new_work_dir(docs.sparkSession, "line-dedup")
    lined = with_lines(docs)
    passages = materialize(_passages(lined), f"{work_dir}/passages")
    order = _place_in_corpus("doc_id", "digest", "place")
    repeated = materialize(
        passages.groupBy("passage").agg(F.min(order).alias("first"), F.max(order).alias("last"))
        .where(F.col("first") != F.col("last")).drop("last"),
        f"{work_dir}/repeated",
    )
    # Of three equal lines in a row, the second pair shares a line with the first and is no repeat.
    overlaps = (F.col("length") == 2) & (
        _place_in_corpus("doc_id", "digest", (F.col("place") - 1).alias("place")) == F.col("first")
    )
    occurrences = passages.join(repeated, "passage").where(~overlaps).withColumn("is_first", order == F.col("first"))
    wanted = occurrences.groupBy(*KEY).agg(F.collect_set(F.struct("place", "length", "passage", "is_first")).alias("wanted"))
    texts = materialize(
        _joined(lined.select(*KEY, "lines"), wanted, "inner").select("*", F.explode("wanted").alias("at"))
        .select(*KEY, "at.*", F.array_join(F.slice("lines", F.col("at.place") + 1, F.col("at.length")), "\n").alias("words")),
        f"{work_dir}/texts",
    )
    firsts = texts.where("is_first").select("passage", F.col("words").alias("first_words")).dropDuplicates(["passage"])
    firsts = materialize(firsts, f"{work_dir}/firsts")
    equal = texts.where("not is_first").join(firsts, "passage").where(F.col("words") == F.col("first_words"))
    # A first occurrence may overlap a repeat of another passage.  Its lines stay, or the passage could vanish everywhere.
    lines_at = F.sequence("place", F.col("place") + F.col("length") - 1)
    marked = equal.drop("first_words").unionByName(texts.where("is_first"))
    removed = marked.groupBy(*KEY).agg(
        F.array_except(
            F.flatten(F.collect_set(F.when(~F.col("is_first"), lines_at))), F.flatten(F.collect_set(F.when(F.col("is_first"), lines_at)))
        ).alias("removed")
    ).where(F.size("removed") > 0)
    stays = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), "removed")
    lines = F.regexp_count("text", F.lit("\n")) + 1
    kept_lines = F.when(F.size("kept") == 0, 0).otherwise(F.regexp_count("kept_text", F.lit("\n")) + 1)
    return (
        _joined(lined.select(*KEY, "text"), removed, "left")
        .withColumn("parts", F.when(F.col("removed").isNotNull(), text_parts()))
        .withColumn("kept", F.when(F.col("removed").isNotNull(), F.transform(stays, lambda i: F.get("parts", i))))
        .withColumn("kept_text", F.array_join("kept", "\n"))
        .select(
            "doc_id",
            F.coalesce("kept_text", "text").alias("text"),
            lines.alias("lines"),
            F.when(F.col("removed").isNull(), 0).otherwise(lines - kept_lines).alias("removed_lines"),
        )
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every text of ``documents`` without the passages that an earlier document has."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))
