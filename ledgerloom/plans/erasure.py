"""Erase members' personal records from the ledger and from the received files.

Accounts keep their balances and transactions, so the institution's totals do not change.  Received files lose
the records that name an erased member and keep every other byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.context import materialize, spread
from ledgerloom.functions import csv_text
from ledgerloom.sources import landing as LANDING
from ledgerloom.sources.tables import Ledger


def _key(guid: str | Column) -> Column:
    """GUIDs are compared without regard to letter case."""
    return F.lower(guid).alias("guid")


def _data_lines(lines: Column) -> Column:
    """Number and text of every data record: lines that are not blank, after the first, the header."""
    numbered = F.transform(lines, lambda line, i: F.struct(i.alias("place"), line.alias("line")))
    filled = F.filter(numbered, lambda x: x["line"] != "")
    return F.slice(filled, F.lit(2), F.greatest(F.size(filled), F.lit(1)))


def records_naming(files: DataFrame, guids: DataFrame) -> DataFrame:
    """``file_id`` and ``places``, the numbers of the lines in which any field is one of ``guids`` (column ``guid``).

    Of the fields, only those as long as some GUID of the list meet it.
    """
    lengths = guids.agg(F.min(F.length("guid")).alias("least"), F.max(F.length("guid")).alias("most")).first()
    if lengths["least"] is None:
        return files.select("file_id", F.array().cast("array<int>").alias("places")).limit(0)
    lines = files.select("file_id", F.inline(_data_lines(csv_text.split_lines(F.col("content")))))
    fields = F.filter(csv_text.split_fields(F.col("line")), lambda f: F.length(f).between(lengths["least"], lengths["most"]))
    named = lines.select("file_id", "place", F.explode(fields).alias("field")).select("file_id", "place", _key("field"))
    return named.join(guids, "guid", "left_semi").groupBy("file_id").agg(F.collect_set("place").alias("places"))


def without_lines(content: Column, places: Column) -> Column:
    """The text without the lines of these numbers and their line ends."""
    lines = csv_text.split_lines(content, with_ends=True)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
    return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "")


def erase_members(ledger: Ledger, landing: DataFrame, guids: DataFrame, folder: str) -> DataFrame:
    """Erase the members whose ``member_guid`` is in ``guids``; returns what was removed and what is left.

    Writes below ``folder``: ``members`` and ``accounts`` without their rows, and ``landing_files`` with the changed files
    alone, which take the place of those with the same ``file_id``.  All files that a load picks up are searched, also
    those it rejects.  The result has one row for each of the two tables and for every changed file.
    """
    listed = materialize(guids.where("member_guid is not null").select(_key("member_guid")).distinct(), f"{folder}/erased")
    report = None
    for name in ("members", "accounts"):
        table = ledger.table(name)
        left = materialize(table.join(listed, _key(table["member_guid"]) == listed["guid"], "left_anti"), f"{folder}/{name}")
        counts = table.agg(F.count(F.lit(1)).alias("before")).join(left.agg(F.count(F.lit(1)).alias("rows_left")))
        row = counts.select(
            F.lit(name).alias("source"), F.lit(None).cast("bigint").alias("file_id"),
            (F.col("before") - F.col("rows_left")).alias("rows_removed"), "rows_left")
        report = row if report is None else report.unionByName(row)
    kept = spread(landing.where(LANDING.is_kept(F.col("file_name"))))
    found = materialize(records_naming(kept, listed), f"{folder}/found")
    changed = materialize(
        kept.join(found, "file_id").select(
            *[F.col(c) for c in LANDING.LANDING_COLUMNS if c != "content"],
            without_lines(F.col("content"), F.col("places")).alias("content"),
            F.size("places").cast("bigint").alias("rows_removed"),
        ), f"{folder}/landing_files")
    return report.unionByName(changed.select(
        F.lit("landing_files").alias("source"), F.col("file_id").cast("bigint").alias("file_id"), "rows_removed",
        F.size(_data_lines(csv_text.split_lines(F.col("content")))).cast("bigint").alias("rows_left"),
    ))
