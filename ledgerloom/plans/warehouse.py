"""Catalog tables in their own Spark database.

Loads write only into a database the job names, so recreating the catalog tables can never
drop a user's table elsewhere.  Tables are Parquet datasource tables with exactly the
declared columns, in catalog order, all nullable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.catalog import TableDef


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> str:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    return database


def recreate_tables(spark: SparkSession, defs: list[TableDef], database: str) -> None:
    """Drop each catalog table if present and create it empty with the declared schema.

    Tables of ``database`` that the catalog does not name are left untouched.
    """
    for d in defs:
        name = qualified(database, d.name)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({d.ddl()}) USING parquet")


def describe_tables(spark: SparkSession, defs: list[TableDef], database: str) -> DataFrame:
    """``(table_name, position, column_name, column_type, row_count)`` read from the tables."""
    rows = []
    for d in defs:
        df = spark.table(qualified(database, d.name))
        n = df.count()
        for i, field in enumerate(df.schema.fields):
            rows.append((d.name, i, field.name, field.dataType.simpleString(), n))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, column_type string, row_count bigint"
    )


def append_rows(df: DataFrame, database: str, d: TableDef) -> int:
    """Append typed rows to a catalog table, binding columns by catalog position.

    Returns how many rows were written, counted during the write.
    """
    written = Observation()
    rows = df.select(*[F.col(f"`{c}`") for c in d.columns]).observe(written, F.count(F.lit(1)).alias("rows"))
    rows.write.insertInto(qualified(database, d.name))
    return written.get.get("rows", 0)


def row_count(spark: SparkSession, database: str, table: str) -> int:
    return spark.table(qualified(database, table)).count()


def location(spark: SparkSession, database: str, table: str) -> str:
    """The folder that holds a table's rows."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(database, table)}")
    return described.where("col_name = 'Location'").first()["data_type"]


def switch_location(spark: SparkSession, database: str, table: str, folder: str) -> None:
    """Let a table hold the rows in ``folder``; its earlier folder stays as it is."""
    spark.sql(f"ALTER TABLE {qualified(database, table)} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(qualified(database, table))
