"""Load the good records of files that a load rejected for single bad records.

A load accepts a file whole or not at all.  Salvaging looks at the records of the files it rejected
for values that fail their type, or for records longer than the header: good records are appended to
their tables, bad ones are kept in a quarantine table with what is wrong in them.

A salvage folder remembers what was done.  The records of new files are written there first, with how
many rows each table has and will get; only then are they appended.  A run that was stopped midway is
completed by the next one, which sees from a table's row count whether its append took place.  So
nothing is appended or quarantined twice, as long as no other job writes to the tables meanwhile.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import nulls, types as T
from ledgerloom.operators.catalog import TableDef
from ledgerloom.operators.files import empty_strings
from ledgerloom.plans import warehouse as W
from ledgerloom.plans.load import TARGET, Loader, RowCountError

BAD_COLUMNS = ("file_id", "row_no", "table_name", "fields", "too_long", "bad_columns")
FILES = "run string, file_id bigint"
PLANNED = "run string, table_name string, rows_before bigint, rows bigint"
FINISHED = "run string"
RECORDS = (
    "file_id bigint, row_no int, table_name string, fields array<string>, values array<string>, too_long boolean, "
    "bad_columns array<string>, is_bad boolean"
)


def rejected_records(inspected: DataFrame, type_names: list[str], date_formats: tuple[str, ...] = ()) -> DataFrame:
    """Every record of files whose header is valid but which have a bad record, as ``RECORDS``.

    ``inspected`` comes from :func:`ledgerloom.operators.files.inspect_files`.  A file that ends inside a
    quoted field is left out: where its records end is unknown.
    """
    salvageable = F.col("valid") & ~F.col("cut_off") & ((F.col("status") == "invalid_values") | (F.col("long_rows") > 0))
    records = F.when(salvageable, F.col("records")).otherwise(F.array())
    rows = inspected.select(
        F.col("file_id").cast("bigint").alias("file_id"), "table_name", "columns", "types", "positions",
        F.size("header").alias("width"), F.posexplode(records).alias("place", "fields"),
    ).select(
        "*", (F.size("fields") > F.col("width")).alias("too_long"),
        F.transform("positions", lambda p: nulls.null_if_token(F.get("fields", p - 1))).alias("values"),
    )
    failing = F.filter(
        F.transform("columns", lambda c, i: F.when(
            T.value_fails(F.get("values", i), F.get("types", i), type_names, date_formats), c)),
        lambda c: c.isNotNull(),
    )
    return rows.select("*", F.when(F.col("too_long"), empty_strings()).otherwise(failing).alias("bad_columns")).select(
        "file_id", (F.col("place") + 1).cast("int").alias("row_no"), "table_name", "fields", "values", "too_long",
        "bad_columns", (F.col("too_long") | (F.size("bad_columns") > 0)).alias("is_bad"),
    )


class SalvageFolder:
    """The files salvaged so far, their records, and the runs that did it, below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        for name, schema in (("files", FILES), ("planned", PLANNED), ("finished", FINISHED)):
            # An append of no rows makes the table, so that the first run can read it.
            self.append(name, spark.createDataFrame([], schema))

    def append(self, name: str, rows: DataFrame) -> None:
        rows.coalesce(1).write.mode("append").parquet(f"{self.path}/{name}")

    def read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def records(self, run: str) -> DataFrame:
        return self.read(f"records/run={run}", RECORDS)

    def bad_records(self) -> DataFrame:
        """The quarantine table: bad records of all finished runs."""
        bad = self.read("records", f"{RECORDS}, run string").where("is_bad")
        return bad.join(self.read("finished", FINISHED), "run", "left_semi").select(*BAD_COLUMNS)

    def unfinished(self) -> list[str]:
        planned = self.read("planned", PLANNED).select("run").distinct()
        return [r["run"] for r in planned.join(self.read("finished", FINISHED), "run", "left_anti").orderBy("run").collect()]


def salvage_rejected_files(loader: Loader, landing: DataFrame, folder: str) -> DataFrame:
    """Append the good records of rejected files in ``landing`` to the loader's tables.

    Returns the bad records of all files salvaged into ``folder`` so far: ``file_id``, ``row_no``, ``table_name``,
    the record's ``fields`` as received, ``too_long`` and ``bad_columns``.  Files already
    salvaged are not looked at again; start a new folder when the tables are recreated.
    """
    done = SalvageFolder(loader.spark, folder)
    for run in done.unfinished():
        _finish(loader, done, run)
    run = uuid.uuid4().hex
    known = done.read("files", FILES).join(done.read("planned", PLANNED).select("run").distinct(), "run", "left_semi")
    new = landing.join(known.select("file_id"), "file_id", "left_anti")
    type_names = sorted({t for d in loader.defs for t in d.types})
    rejected_records(loader.inspect(new), type_names, loader.date_formats).write.parquet(f"{done.path}/records/run={run}")
    records = done.records(run)
    done.append("files", records.select(F.lit(run).alias("run"), "file_id").distinct())
    good = {r["table_name"]: r["count"] for r in records.where("not is_bad").groupBy("table_name").count().collect()}
    # The plan is what makes a run count: files and records of a run without one are ignored.
    planned = [(run, d.name, W.row_count(loader.spark, loader.database, d.name), good.get(d.name, 0)) for d in loader.defs]
    done.append("planned", loader.spark.createDataFrame(planned, PLANNED))
    _finish(loader, done, run)
    return done.bad_records()


def _finish(loader: Loader, done: SalvageFolder, run: str) -> None:
    """Append what the run's plan asks for and the tables lack."""
    defs: dict[str, TableDef] = {d.name: d for d in loader.defs}
    good = done.records(run).where("not is_bad").select(F.col("table_name").alias(TARGET), F.array("values").alias("values"))
    for plan in done.read("planned", PLANNED).where((F.col("run") == run) & (F.col("rows") > 0)).orderBy("table_name").collect():
        name, before, after = plan["table_name"], plan["rows_before"], plan["rows_before"] + plan["rows"]
        if W.row_count(loader.spark, loader.database, name) == before:
            W.append_rows(loader.typed_rows(good, defs[name]), loader.database, defs[name])
        found = W.row_count(loader.spark, loader.database, name)
        if found != after:
            raise RowCountError(f"table {name} has {found} rows instead of {after}; was it written to by another job?")
    done.append("finished", loader.spark.createDataFrame([(run,)], FINISHED))
