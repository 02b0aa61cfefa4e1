"""Loading landing files into the catalog tables.

A load runs in three distributed steps:

1. **Inspect and stage.**  Every kept file is parsed, checked against the catalog and bound
   to its table's columns on its own row (no shuffle).  The result -- audit fields plus the
   conformed records of loadable files -- is written once as a staging table.  Later steps
   read the staging table, so a lost executor never re-parses the landing area and every
   table sees one consistent decision per file.
2. **Write.**  For each catalog table, the staged records of its ``loaded`` files are
   exploded, typed with static casts and appended in one distributed write.  A file is the
   unit of acceptance: its rows are all written or none are.
3. **Verify.**  Each write must write exactly the records that its table's files hold.  Rows
   are counted while they are written, so a load costs the same however large the table is.

The catalog is metadata: it is checked, size-bounded and collected to the driver to build
one schema per table.  Table rows never pass through the driver.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.context import materialize, new_work_dir, spread
from ledgerloom.functions import nulls, types as T
from ledgerloom.operators import files as FILES
from ledgerloom.operators.catalog import TableDef, table_defs, tables_frame
from ledgerloom.plans import warehouse as W
from ledgerloom.sources import landing as LANDING
from ledgerloom.sources.catalog import catalog_scan


# Staging column naming the table a loaded file goes to (NULL for rejected files); the
# staging table is partitioned by it, so each table's write reads only its own records.
TARGET = "target_table"

# Catalog tables written at the same time by one load.
MAX_CONCURRENT_WRITES = 8

# Size of the staging table's row groups.  A row holds a whole file's records.
STAGED_BYTES = 16 << 20


def staged_columns() -> list:
    """What the staging table keeps per file: the audit fields, the arrival time, the conformed
    records of a loaded file and the unchanged text of a rejected one."""
    return [
        *FILES.AUDIT_COLUMNS[:5],
        F.coalesce("missing_columns", FILES.empty_strings()).alias("missing_columns"),
        F.coalesce("extra_columns", FILES.empty_strings()).alias("extra_columns"),
        "rows_read",
        "rows_written",
        "arrived_at",
        F.when(F.col("status") == "loaded", F.col("values")).alias("values"),
        F.when(F.col("status") != "loaded", F.col("content")).alias("content"),
        F.when(F.col("status") == "loaded", F.col("table_name")).alias(TARGET),
    ]


class RowCountError(RuntimeError):
    """A table did not grow by the rows that were read for it."""


@dataclass
class Loader:
    """Loads landing files into the catalog tables of one database."""

    spark: SparkSession
    defs: list[TableDef]
    database: str
    work_dir: str
    fill_missing: bool = False
    date_formats: tuple[str, ...] = ()

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        catalog: DataFrame,
        label: str = "load",
        database: str | None = None,
        fill_missing: bool = False,
        date_formats: tuple[str, ...] = (),
        tables_dir: str | None = None,
    ) -> "Loader":
        """A loader for ``catalog`` with a fresh database and work folder of its own.

        ``fill_missing`` loads files that lack catalog columns, with those columns NULL,
        instead of rejecting them; ``date_formats`` accepts more date spellings.  The tables
        lie in a folder of the database's name below ``tables_dir``, by default in the work folder.
        """
        work_dir = new_work_dir(spark, label)
        defs = table_defs(catalog_scan(catalog))
        db = database or f"ledgerloom_{label}_{uuid.uuid4().hex[:10]}"
        W.create_database(spark, db, f"{tables_dir or f'{work_dir}/tables'}/{db}")
        return cls(spark, defs, db, work_dir, fill_missing, tuple(date_formats))

    def with_catalog(self, defs: list[TableDef]) -> "Loader":
        return Loader(self.spark, defs, self.database, self.work_dir, self.fill_missing, self.date_formats)

    # -- steps -------------------------------------------------------------------------------

    def recreate_tables(self) -> None:
        W.recreate_tables(self.spark, self.defs, self.database)

    def inspect(self, landing: DataFrame) -> DataFrame:
        """Per-file inspection of the landing rows (lazy, not staged)."""
        tables = tables_frame(self.spark, self.defs)
        type_names = sorted({t for d in self.defs for t in d.types})
        parsed = LANDING.parse_files(LANDING.discover_files(spread(landing), tables))
        return FILES.inspect_files(parsed, type_names, self.fill_missing, self.date_formats)

    def stage(self, landing: DataFrame, path: str | None = None) -> DataFrame:
        """Inspect and write the staging table; returns the staged rows."""
        staged = self.inspect(landing).select(*staged_columns())
        return materialize(staged, path or f"{self.work_dir}/staging-{uuid.uuid4().hex[:8]}", [TARGET], STAGED_BYTES)

    def typed_rows(self, staged: DataFrame, d: TableDef, *of_file: Column) -> DataFrame:
        """The typed records of ``d``'s loaded files in catalog column order, after the columns ``of_file``."""
        records = staged.where(F.col(TARGET) == d.name).select(
            *of_file, F.explode("values").alias("v")
        )
        return records.select(
            *records.columns[:-1],
            *[
                T.parse_value(F.get(F.col("v"), i), t, self.date_formats).alias(c)
                for i, (c, t) in enumerate(zip(d.columns, d.types))
            ]
        )

    def write(self, staged: DataFrame) -> None:
        """Append every loaded file's rows to its table, and check how many were written."""
        expected = {
            r.table_name: int(r.n)
            for r in staged.where(F.col("status") == "loaded")
            .groupBy("table_name")
            .agg(F.sum("rows_read").alias("n"))
            .collect()
        }

        def write_one(d: TableDef) -> None:
            n = expected.get(d.name, 0)
            written = W.append_rows(self.typed_rows(staged, d), self.database, d) if n else 0
            if written != n:
                raise RowCountError(f"table {d.name} grew by {written} rows instead of {n}")

        # Tables are independent, so their writes run as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=max(1, min(MAX_CONCURRENT_WRITES, len(self.defs)))) as pool:
            list(pool.map(write_one, self.defs))

    def row_counts(self) -> dict[str, int]:
        return {d.name: W.row_count(self.spark, self.database, d.name) for d in self.defs}

    def load(self, landing: DataFrame) -> DataFrame:
        """Stage, write and return the audit rows of the kept files in ``landing``."""
        staged = self.stage(landing)
        self.write(staged)
        return staged.select(*FILES.AUDIT_COLUMNS)

    def no_file_rows(self, audit: DataFrame, drop_name: str) -> DataFrame:
        """One ``no_file`` row per catalog table that no kept file of the drop names."""
        tables = tables_frame(self.spark, self.defs).select("table_name")
        missing = tables.join(audit.select("table_name"), "table_name", "left_anti")
        return missing.select(
            F.lit(None).cast("bigint").alias("file_id"),
            F.lit(drop_name).alias("drop_name"),
            F.lit(None).cast("string").alias("file_name"),
            "table_name",
            F.lit("no_file").alias("status"),
            FILES.empty_strings().alias("missing_columns"),
            FILES.empty_strings().alias("extra_columns"),
            F.lit(0).cast("bigint").alias("rows_read"),
            F.lit(0).cast("bigint").alias("rows_written"),
        )

    def table(self, name: str) -> DataFrame:
        return self.spark.table(W.qualified(self.database, name))

    def describe(self) -> DataFrame:
        return W.describe_tables(self.spark, self.defs, self.database)


# -- jobs over a landing DataFrame ---------------------------------------------------------------


def full_refresh(loader: Loader, landing: DataFrame, drop_name: str) -> DataFrame:
    """Recreate every catalog table, then load one drop; audit per file and per idle table."""
    loader.recreate_tables()
    return load_directory(loader, landing, drop_name)


def load_directory(loader: Loader, landing: DataFrame, drop_name: str) -> DataFrame:
    """Append one drop's loaded files to the existing tables; rows accumulate across runs."""
    audit = loader.load(landing.where(F.col("drop_name") == F.lit(drop_name)))
    return audit.unionByName(loader.no_file_rows(audit, drop_name))


def load_all_drops(loader: Loader, landing: DataFrame) -> DataFrame:
    """Backfill: recreate the tables once, load every kept file of every drop."""
    loader.recreate_tables()
    return loader.load(landing)


def load_file(loader: Loader, landing: DataFrame, file_id: int) -> DataFrame:
    """Load one landing file into its (existing) table; returns its audit row."""
    return loader.load(landing.where(F.col("file_id") == F.lit(file_id)))


def append_twice(loader: Loader, landing: DataFrame, drop_name: str) -> DataFrame:
    """Append one drop's loaded files twice; row counts per table after each pass."""
    loader.recreate_tables()
    staged = loader.stage(landing.where(F.col("drop_name") == F.lit(drop_name)))
    loader.write(staged)
    once = loader.row_counts()
    loader.write(staged)
    twice = loader.row_counts()
    return loader.spark.createDataFrame(
        [(d.name, once[d.name], twice[d.name]) for d in loader.defs],
        "table_name string, rows_once bigint, rows_twice bigint",
    )


def verify_row_counts(loader: Loader, landing: DataFrame, drop_name: str) -> DataFrame:
    """Append one drop's loaded files one at a time (file_id order), counting the target
    table just before and just after each append."""
    loader.recreate_tables()
    staged = loader.stage(landing.where(F.col("drop_name") == F.lit(drop_name)))
    by_name = {d.name: d for d in loader.defs}
    loaded = (
        staged.where(F.col("status") == "loaded").select("file_id", "table_name", "rows_read").orderBy("file_id").collect()
    )
    rows = []
    for f in loaded:
        d = by_name[f.table_name]
        before = W.row_count(loader.spark, loader.database, d.name)
        W.append_rows(loader.typed_rows(staged.where(F.col("file_id") == f.file_id), d), loader.database, d)
        after = W.row_count(loader.spark, loader.database, d.name)
        rows.append((f.file_id, d.name, f.rows_read, before, after, after - before == f.rows_read))
    return loader.spark.createDataFrame(
        rows,
        "file_id bigint, table_name string, rows_read bigint, rows_before bigint, rows_after bigint, verified boolean",
    )


def quarantine_rejected_files(staged: DataFrame, folder: str) -> DataFrame:
    """Keep every rejected kept file, unchanged, under ``folder/drop_name=../file_name=..``.

    ``staged`` comes from :meth:`Loader.stage`, which holds the texts of rejected files.

    Each (drop, file) partition is overwritten on a re-run, so quarantining twice adds no
    duplicates.
    """
    rows = staged.where(F.col("status") != "loaded").select("file_id", "drop_name", "file_name", "status", "content")
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("drop_name", "file_name")
        .parquet(folder)
    )
    schema = "file_id bigint, status string, content string, drop_name string, file_name string"
    return staged.sparkSession.read.schema(schema).parquet(folder).select(
        "file_id", "drop_name", "file_name", "status", "content"
    )


# -- schema drift ------------------------------------------------------------------------------------


def drifted_catalog(scanned: DataFrame) -> DataFrame:
    """The catalog with three changes: MEMBERS loses DOB; TRANSACTIONS gains MEMO
    (VARCHAR) after POST_DATE; ACCOUNTS puts CREATION_DATE before ACCOUNT_GUID.

    Rows are re-ordered with a fractional sort key and renumbered by line order.
    """
    table, column = F.col("table_name"), F.col("column_name")
    kept = scanned.where(~((table == "MEMBERS") & (column == "DOB")))
    account_line = scanned.where((table == "ACCOUNTS") & (column == "ACCOUNT_GUID")).select(F.min("line_no")).scalar()
    keyed = kept.withColumn(
        "sort_key",
        F.when((table == "ACCOUNTS") & (column == "CREATION_DATE"), account_line - 0.5).otherwise(
            F.col("line_no").cast("double")
        ),
    )
    memo = scanned.where((table == "TRANSACTIONS") & (column == "POST_DATE")).select(
        F.lit(None).cast("int").alias("line_no"),
        "table_schema",
        "table_name",
        F.lit(None).cast("string").alias("ordinal_position"),
        F.lit("MEMO").alias("column_name"),
        F.lit("VARCHAR").alias("data_type"),
        (F.col("line_no") + 0.5).alias("sort_key"),
    )
    both = keyed.unionByName(memo)
    # The catalog is bounded metadata, so one ordered window over it is cheap.
    w = Window.orderBy("sort_key")
    return both.select(
        F.row_number().over(w).cast("int").alias("line_no"),
        "table_schema", "table_name", "ordinal_position", "column_name", "data_type",
    )


def drift_reload(loader: Loader, catalog: DataFrame, landing: DataFrame, drop_name: str) -> DataFrame:
    """Load a drop, switch to the drifted catalog, recreate and reload; describe C2 tables."""
    full_refresh(loader, landing, drop_name)
    changed = loader.with_catalog(table_defs(drifted_catalog(catalog_scan(catalog))))
    full_refresh(changed, landing, drop_name)
    rows = [
        (d.name, list(d.columns), W.row_count(loader.spark, loader.database, d.name)) for d in changed.defs
    ]
    return loader.spark.createDataFrame(rows, "table_name string, columns array<string>, row_count bigint")


# -- loads without a catalog --------------------------------------------------------------------------


def load_without_catalog(spark: SparkSession, landing: DataFrame, database: str, work_dir: str) -> DataFrame:
    """Load every kept file into the table named by its stem, with no catalog.

    Nothing is validated against declared columns: a table that does not exist yet is
    created with the header names its files carry (first-seen order over files by id) as
    text columns, since guessing types from values would change texts such as ``007``.  A
    table that exists keeps its columns; files bind to them by header name, absent columns
    are NULL and unknown ones are dropped.  Files without a header or with over-long
    records are ``unreadable``; every other kept file is ``loaded``.  Returns the audit.
    """
    tables = spark.createDataFrame([], "table_name string, columns array<string>, types array<string>")
    parsed = LANDING.parse_files(LANDING.discover_files(spread(landing), tables))
    inspected = FILES.inspect_files(parsed, [])
    unreadable = (F.col("content") == "") | F.col("header").isNull() | (F.col("long_rows") > 0)
    files = materialize(
        inspected.select(
            "file_id", "drop_name", "file_name", "table_name", "header", "records",
            F.when(unreadable, "unreadable").otherwise("loaded").alias("status"),
            F.when(unreadable, F.lit(0)).otherwise(F.col("data_rows")).cast("bigint").alias("rows_read"),
        ),
        f"{work_dir}/staging-{uuid.uuid4().hex[:8]}",
        row_group_bytes=STAGED_BYTES,
    )
    loaded = files.where(F.col("status") == "loaded")
    # Header names per table in first-seen order: bounded metadata (tables x columns).
    names = (
        loaded.select("table_name", "file_id", F.posexplode("header").alias("pos", "column_name"))
        .groupBy("table_name", "column_name")
        .agg(F.min(F.struct("file_id", "pos")).alias("first"))
        .collect()
    )
    existing = {t.name.lower() for t in spark.catalog.listTables(database)}
    columns: dict[str, list[tuple]] = {}
    for r in names:
        columns.setdefault(r.table_name, []).append((r.first.file_id, r.first.pos, r.column_name))
    for table, cols in sorted(columns.items()):
        if table.lower() in existing:
            declared = [f.name for f in spark.table(W.qualified(database, table)).schema.fields]
        else:
            declared = [c for _, _, c in sorted(cols)]
            d = TableDef(table, tuple(declared), tuple("string" for _ in declared))
            spark.sql(f"CREATE TABLE {W.qualified(database, table)} ({d.ddl()}) USING parquet")
        d = TableDef(table, tuple(declared), tuple("string" for _ in declared))
        rows = loaded.where(F.col("table_name") == table).select(
            "header", F.explode("records").alias("r")
        )
        values = [
            nulls.null_if_token(F.get(F.col("r"), F.array_position(F.col("header"), F.lit(c)).cast("int") - 1)).alias(c)
            for c in declared
        ]
        W.append_rows(rows.select(*values), database, d)
    return files.select(
        F.col("file_id").cast("bigint"), "drop_name", "file_name", "table_name", "status",
        FILES.empty_strings().alias("missing_columns"), FILES.empty_strings().alias("extra_columns"),
        "rows_read", F.when(F.col("status") == "loaded", F.col("rows_read")).otherwise(0).cast("bigint").alias("rows_written"),
    )
