"""Change loaded tables in place: take a wrong drop back, or follow a changed catalog.

Neither reads the landing area again.  The new contents of a table are written to a folder of their own, and
only then does the table switch to it, so a job that is stopped midway leaves every table as it was or
as it should become, and running it again completes it.  Earlier contents stay where they are, for the tables'
owner to remove.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import types as T
from ledgerloom.operators.catalog import TableDef
from ledgerloom.plans import warehouse as W
from ledgerloom.plans.load import Loader, RowCountError

#: Folder of contents that a withdrawal wrote; the list of withdrawals lies beside it.
KEPT_ROWS = "rows-after-withdrawal"
WITHDRAWN = "load_id string, drop_name string"
WITHDRAWALS = "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint"
MIGRATIONS = (
    "table_name string, migrated boolean, failed_values bigint, columns array<string>, types array<string>, row_count bigint"
)


def without_rows(table: DataFrame, removed: DataFrame) -> DataFrame:
    """``table`` less one copy of a row for every row of ``removed``, which has the same columns.

    Only rows that equal a removed one are counted; the others pass through, without a shuffle if ``removed`` is
    small enough for Spark to broadcast.
    """
    left, right = table.alias("kept"), removed.distinct().alias("removed")
    same = [F.col(f"kept.`{c}`").eqNullSafe(F.col(f"removed.`{c}`")) for c in table.columns]
    return left.join(right, same, "left_anti").unionAll(left.join(right, same, "left_semi").exceptAll(removed))


def _withdrawn(spark: SparkSession, location: str) -> list[tuple[str, str]]:
    """The withdrawals that the table contents at ``location`` have behind them."""
    folder, _, last = location.rpartition("/")
    if last != KEPT_ROWS:
        return []
    return [tuple(r) for r in spark.read.schema(WITHDRAWN).parquet(f"{folder}/withdrawn").collect()]


def withdraw_drop(loader: Loader, staged: DataFrame, drop_name: str, load_id: str) -> DataFrame:
    """Remove the rows that a drop's files added to the loader's tables, and no others.

    ``staged`` comes from :meth:`Loader.stage` of the load that added them, and ``load_id`` names that load.  Of equal
    rows, as many copies go as the drop added.  Returns for every table its rows before, removed and after.

    Which drops were withdrawn is written beside a table's contents, so both change in one step: withdrawing a drop again
    removes nothing, and a drop that was loaded anew, under another ``load_id``, can be withdrawn anew.
    Withdraw before migrating: a migrated table's rows no longer equal those that were loaded.
    """
    spark, report = loader.spark, []
    ours = staged.where(F.col("drop_name") == F.lit(drop_name))
    for d in loader.defs:
        before = W.row_count(spark, loader.database, d.name)
        removed = loader.typed_rows(ours, d)
        known = _withdrawn(spark, W.location(spark, loader.database, d.name))
        n = 0 if (load_id, drop_name) in known else removed.count()
        if n:
            folder = f"{loader.work_dir}/withdrawals/{uuid.uuid4().hex}"
            without_rows(loader.table(d.name), removed).write.parquet(f"{folder}/{KEPT_ROWS}")
            after = spark.read.parquet(f"{folder}/{KEPT_ROWS}").count()
            if after != before - n:
                raise RowCountError(f"table {d.name} lacks {after + n - before} of the {n} rows to be withdrawn")
            spark.createDataFrame([*known, (load_id, drop_name)], WITHDRAWN).coalesce(1).write.parquet(f"{folder}/withdrawn")
            W.switch_location(spark, loader.database, d.name, f"{folder}/{KEPT_ROWS}")
        report.append((d.name, before, n, before - n))
    return spark.createDataFrame(report, WITHDRAWALS)


def _stored_def(spark: SparkSession, database: str, name: str) -> TableDef:
    fields = spark.table(W.qualified(database, name)).schema.fields
    return TableDef(name, tuple(f.name for f in fields), tuple(f.dataType.simpleString() for f in fields))


def _converted(old: TableDef, column: str, type_name: str) -> Column:
    """The column under its new type: NULL where the table lacks it or where a value fails the type."""
    if column not in old.columns:
        return F.lit(None).cast(type_name)
    value = F.col(f"`{column}`")
    same = old.types[old.columns.index(column)] == type_name
    return value if same else T.parse_value(value.cast("string"), type_name)


def _switch_to_next(spark: SparkSession, database: str, name: str) -> None:
    """Put the table ``<name>_NEXT`` in the place of the table ``name``, which stays under another name."""
    if spark.catalog.tableExists(W.qualified(database, name)):
        kept = W.qualified(database, f"{name}_BEFORE_{uuid.uuid4().hex[:8]}")
        spark.sql(f"ALTER TABLE {W.qualified(database, name)} RENAME TO {kept}")
    spark.sql(f"ALTER TABLE {W.qualified(database, f'{name}_NEXT')} RENAME TO {W.qualified(database, name)}")


def migrate_tables(loader: Loader, defs: list[TableDef]) -> DataFrame:
    """Bring the loader's tables to the catalog ``defs`` and keep their rows.

    Columns match by exact name: new ones are NULL, missing ones go.  A value whose column changes its type is
    written as text and read by the rules for received files.  A table with values that fail stays as it is.
    A migrated table's earlier contents stay in the database as ``<table>_BEFORE_<run>``.  Returns per table
    whether it follows ``defs`` now, its failed values, and its columns, types and row count.
    """
    spark, database, report = loader.spark, loader.database, []
    for d in defs:
        name, following = W.qualified(database, d.name), W.qualified(database, f"{d.name}_NEXT")
        if not spark.catalog.tableExists(name):
            # Either the catalog has a new table, or a run was stopped between the two renames.
            if not spark.catalog.tableExists(following):
                spark.sql(f"CREATE TABLE {following} ({d.ddl()}) USING parquet")
            _switch_to_next(spark, database, d.name)
        old, failed = _stored_def(spark, database, d.name), 0
        if (old.columns, old.types) != (d.columns, d.types):
            rows = spark.table(name)
            new = {c: _converted(old, c, t) for c, t in zip(d.columns, d.types)}
            checks = [F.count_if(F.col(f"`{c}`").isNotNull() & new[c].isNull()) for c in d.columns if c in old.columns]
            n_rows, *failures = rows.agg(F.count(F.lit(1)), *checks).first()
            failed = sum(failures)
            if not failed:
                folder = f"{loader.work_dir}/migrations/{uuid.uuid4().hex}"
                rows.select(*[v.alias(c) for c, v in new.items()]).write.parquet(folder)
                if spark.read.schema(d.ddl()).parquet(folder).count() != n_rows:
                    raise RowCountError(f"table {d.name} changed while it was migrated")
                # One left by a stopped run is dropped; its files stay, since its folder was named explicitly.
                spark.sql(f"DROP TABLE IF EXISTS {following}")
                spark.sql(f"CREATE TABLE {following} ({d.ddl()}) USING parquet LOCATION '{folder}'")
                _switch_to_next(spark, database, d.name)
        now = _stored_def(spark, database, d.name)
        report.append((d.name, not failed, failed, list(now.columns), list(now.types), W.row_count(spark, database, d.name)))
    return spark.createDataFrame(report, MIGRATIONS)
