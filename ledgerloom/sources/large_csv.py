"""The records of one CSV file of any size, read in pieces by many tasks.

Spark divides the file into blocks at line feeds.  A line feed inside a quoted text does not end a record,
and whether a line starts inside one depends on everything before it.  So each line is first read both
ways: as if it began a record, and as if it continued a quoted text.  Each way it ends inside a quoted
text or not.  What a whole block does to that state follows from its lines; a window over one row
per block then gives the state in which each block starts, and with it that of every line.

The dialect is that of :mod:`ledgerloom.functions.csv_text`, with one exception: a carriage return at the very end of
the file counts as part of the line end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.context import materialize
from ledgerloom.functions import csv_text

PLACE = ("block", "line")


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its place, and whether a quoted text is open after it.

    ``open_if_new`` holds if the line begins a record, ``open_if_quoted`` if it begins inside a quoted text.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"), "value",
        csv_text.has_open_quote(F.col("value")).alias("open_if_new"),
        csv_text.has_open_quote(F.concat(F.lit('"'), F.col("value"))).alias("open_if_quoted"),
    )


def _with_states(lines: DataFrame, so_far: Window) -> DataFrame:
    """Adds the state after each line: ``fixed`` if it is known whatever came before (else NULL), and
    ``flips``, how many lines turned it around since the start."""
    flips = F.when(F.col("open_if_new") & ~F.col("open_if_quoted"), 1).otherwise(0)
    known = F.when(F.col("open_if_new") == F.col("open_if_quoted"), F.struct(F.col("open_if_new").alias("open"), "flips"))
    return lines.withColumn("flips", F.sum(flips).over(so_far)).withColumn("fixed", F.last(known, ignorenulls=True).over(so_far))


def _is_open(before: Column) -> Column:
    """The state after a line, given the state ``before`` its block or file."""
    start, turns = F.coalesce("fixed.open", before), F.col("flips") - F.coalesce("fixed.flips", F.lit(0))
    return start != (turns % 2 == 1)


def read_large_csv(spark: SparkSession, path: str, work_dir: str) -> DataFrame:
    """The records of the CSV file at ``path``: ``block`` and ``line`` (their order), ``record`` and ``cut_off``.

    ``record`` is the text as received, without its line end; blank lines are left out.  ``cut_off`` marks a last record
    that ends inside a quoted text.  Only its first line is given, since a stray quote can make it as long as the file.
    """
    in_block = Window.partitionBy("block").orderBy("line")
    lines = materialize(_with_states(_numbered_lines(spark, path), in_block), f"{work_dir}/lines")
    # One row per block, so this window stays small: a terabyte has about 8,000 blocks.
    in_file = Window.orderBy("block")
    after = lines.groupBy("block").agg(
        F.max_by(_is_open(F.lit(False)), "line").alias("open_if_new"), F.max_by(_is_open(F.lit(True)), "line").alias("open_if_quoted"))
    starts = _with_states(after, in_file).select(
        "block", F.lag(_is_open(F.lit(False)), 1, False).over(in_file).alias("starts_open"))
    stated = lines.join(starts, "block").select(
        *PLACE, "value", "starts_open", _is_open(F.col("starts_open")).alias("open"),
    ).withColumn("continues", F.lag("open").over(in_block))
    stated = stated.withColumn("continues", F.coalesce("continues", "starts_open"))
    begun = F.last(F.when(~F.col("continues"), F.struct(*PLACE)), ignorenulls=True).over(in_block)
    pieces = materialize(stated.withColumn("begun", begun).select(*PLACE, "value", "open", "continues", "begun"), f"{work_dir}/pieces")
    # A record that runs on from an earlier block began with the last line there that began one.
    last_begun = pieces.groupBy("block").agg(F.max("begun").alias("last"))
    carried = last_begun.select("block", F.last("last", ignorenulls=True).over(
        in_file.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    end = pieces.agg(F.max_by("open", F.struct(*PLACE)).alias("open"), F.max("begun").alias("begun")).first()
    parts = pieces.where("open or continues").join(carried, "block").withColumn("begun", F.coalesce("begun", "carried"))
    if end["open"]:
        last = F.struct(*[F.lit(end["begun"][c]).cast("bigint").alias(c) for c in PLACE])
        parts = parts.where((F.col("begun") != last) | (F.struct(*PLACE) == last))
    split = (
        parts.groupBy("begun")
        .agg(F.array_sort(F.collect_list(F.struct(*PLACE, "value", "open"))).alias("parts"))
        .select("begun.*", F.array_join("parts.value", "\n").alias("record"), F.element_at("parts", -1)["open"].alias("cut_off"))
    )
    whole = pieces.where("not open and not continues").select(*PLACE, F.col("value").alias("record"), F.lit(False).alias("cut_off"))
    return whole.unionByName(split).withColumn(
        "record", F.when(F.col("cut_off"), F.col("record")).otherwise(F.regexp_replace("record", r"\r\z", ""))
    ).where("record != ''")
