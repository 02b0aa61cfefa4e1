"""Ledger tables that last between runs: load CSV folders into them, report from them later.

A store is a folder.  Every load writes a new set of tables below it and, once all files are
written, lists them in ``<store>/loads``.  Readers take the latest listed load, so a load that
fails midway changes nothing, and loading the same files again doubles nothing.  Tables of
earlier loads are left for the store's owner to remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.context import new_work_dir
from ledgerloom.operators.report import ledger_report
from ledgerloom.plans.load import Loader, load_all_drops
from ledgerloom.sources.csv_folders import read_catalog_file, read_csv_folders
from ledgerloom.sources.tables import LEDGER_TABLES, Ledger, lower_columns

LOADS = "load_id string, loaded_at timestamp, table_name string, columns string, location string"


def load_csv_folders(spark: SparkSession, catalog_path: str, folders: list[str], store: str) -> DataFrame:
    """Load every CSV file directly in ``folders`` into new tables of the catalog in ``store``.

    Returns one audit row per file, as :func:`ledgerloom.plans.load.load_file` does.
    """
    store = store.rstrip("/")
    loader = Loader.create(spark, read_catalog_file(spark, catalog_path), "stored", tables_dir=store)
    audit = load_all_drops(loader, read_csv_folders(spark, folders))
    listed = [(loader.database, d.name, d.ddl(), f"{store}/{loader.database}/{d.name.lower()}") for d in loader.defs]
    (
        spark.createDataFrame(listed, "load_id string, table_name string, columns string, location string")
        .select("load_id", F.current_timestamp().alias("loaded_at"), "table_name", "columns", "location")
        .coalesce(1).write.mode("append").parquet(f"{store}/loads")
    )
    return audit


def stored_ledger(spark: SparkSession, store: str) -> Ledger:
    """The ledger tables of the latest load; an error names any that the ledger needs and lacks."""
    loads = spark.read.schema(LOADS).parquet(f"{store.rstrip('/')}/loads")
    latest = loads.groupBy("load_id").agg(F.max("loaded_at").alias("at")).orderBy(F.desc("at"), "load_id").limit(1)
    tables = {r["table_name"].lower(): r for r in loads.join(latest.select("load_id"), "load_id", "left_semi").collect()}
    missing = [name.upper() for name in LEDGER_TABLES if name not in tables and name != "custom_fields"]
    if missing:
        raise ValueError(f"{store} has no table {', '.join(missing)}; load the ledger files first")
    return Ledger(**{
        name: lower_columns(spark.read.schema(tables[name]["columns"]).parquet(tables[name]["location"]))
        for name in LEDGER_TABLES if name in tables
    })


def report_stored_ledger(spark: SparkSession, store: str) -> DataFrame:
    """The ledger report over the tables that an earlier load left in ``store``."""
    return ledger_report(stored_ledger(spark, store), new_work_dir(spark, "report"))
