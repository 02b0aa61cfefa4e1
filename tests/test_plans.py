"""Plan shape checks: no Python in the hot path, pruned scans, one parse per file."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.context import spread
from ledgerloom.operators import catalog_draft
from ledgerloom.operators import files as FILES
from ledgerloom.plans import jobs
from ledgerloom.sources import landing as LANDING
from ledgerloom.sources.catalog import catalog_scan
from ledgerloom.functions import csv_text


def _plan(df, stage="optimized"):
    execution = df._jdf.queryExecution()
    plan = execution.executedPlan() if stage == "executed" else execution.optimizedPlan()
    return plan.toString()


@pytest.mark.parametrize(
    "name",
    ["overdrawn_checking_accounts", "ledger_report", "member_positions", "daily_running_balance", "csv_scan",
     "enforce_types", "transaction_reconciliation", "assets_by_month"],
)
def test_no_python_evaluation(spark, sf01, name):
    df = getattr(jobs, name + "_job")(spark, sf01)
    executed = _plan(df, "executed")
    assert "EvalPython" not in executed and "PythonUDF" not in executed


def test_transactions_scan_reads_only_needed_columns(spark, sf01):
    df = jobs.overdrawn_checking_accounts_job(spark, sf01)
    executed = _plan(df, "executed")
    assert "transaction_amount" in executed and "post_date" not in executed


@pytest.mark.parametrize("name", ["csv_scan", "enforce_types", "validate_columns", "row_shape_check", "null_token_profile"])
def test_file_parse_appears_once(spark, sf01, name):
    df = getattr(jobs, name + "_job")(spark, sf01)
    pattern = csv_text._record_pattern(False)
    assert _plan(df).count(pattern) == 1


def test_spread_keeps_wide_inputs(spark, sf01):
    wide = spark.range(0, 1000, 1, spark.sparkContext.defaultParallelism * 2)
    assert spread(wide).rdd.getNumPartitions() == wide.rdd.getNumPartitions()
    narrow = spark.range(0, 1000, 1, 1)
    assert spread(narrow).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_catalog_scan_is_projection_only(spark, sf01):
    executed = _plan(catalog_scan(jobs.catalog_of(spark, sf01)), "executed")
    assert "Exchange" not in executed


def test_table_writes_prune_the_staging_table(spark, sf01):
    from ledgerloom.plans import load as LOAD

    loader = LOAD.Loader.create(spark, jobs.catalog_of(spark, sf01), "t_prune")
    staged = loader.stage(jobs.landing_of(spark, sf01))
    executed = _plan(loader.typed_rows(staged, loader.defs[0]), "executed")
    assert "PartitionFilters: [isnotnull(target_table" in executed


def test_spread_deals_out_one_large_row_group(spark, tmp_path):
    spark.range(0, 20_000, 1, 1).selectExpr("id", "sha2(string(id), 256) as content").write.parquet(f"{tmp_path}/one")
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]
    try:
        for name in names:
            spark.conf.set(name, "10000")
        stored = spark.read.parquet(f"{tmp_path}/one")
        # The file is cut into many partitions, but one task reads all rows.
        assert stored.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
        assert stored.select(F.spark_partition_id()).distinct().count() == 1
        dealt = spread(stored).groupBy(F.spark_partition_id().alias("part")).count().collect()
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
    assert len(dealt) >= spark.sparkContext.defaultParallelism and sum(r["count"] for r in dealt) == 20_000


def _files_of_one_table(spark):
    """Files in eight partitions, nearly all for the table T; their texts are made up for the test."""
    return spark.range(0, 64, 1, 8).selectExpr(
        "id as file_id", "'d' as drop_name", "if(id % 16 = 0, 'U.csv', 'T.csv') as file_name", "timestamp'2025-01-01' as arrived_at",
        "concat('A,B\\n', id, ',NA\\n') as content")


def test_drafting_spreads_the_files_of_a_table(spark):
    tables = spark.createDataFrame([], "table_name string, columns array<string>, types array<string>")
    counts = catalog_draft.column_counts(LANDING.parse_files(LANDING.discover_files(_files_of_one_table(spark), tables)))
    rows = counts.select("file_id", "column_name", F.spark_partition_id().alias("part")).collect()
    assert len(rows) == 128 and len({r["part"] for r in rows}) == 8
    assert "Exchange hashpartitioning" not in _plan(counts, "executed")


def _inspected_files_of_one_table(spark):
    tables = spark.createDataFrame(
        [("T", ["A", "B"], ["decimal(4,0)", "date"])], "table_name string, columns array<string>, types array<string>")
    found = LANDING.discover_files(_files_of_one_table(spark), tables)
    return FILES.inspect_files(LANDING.parse_files(found), ["date", "decimal(4,0)"])


def test_token_profile_shuffles_counts_only(spark):
    profile = FILES.null_token_profile(_inspected_files_of_one_table(spark))
    assert _plan(profile, "executed").count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in profile.collect()] == [("T", "B", "NA", 60)]


def test_rejected_values_shuffle_counts_only(spark):
    rejected = FILES.rejected_values_by_column(_inspected_files_of_one_table(spark))
    assert _plan(rejected, "executed").count("Exchange hashpartitioning") == 1
    assert {tuple(r) for r in rejected.collect()} == {("T", "A", 0, 0, 60), ("T", "B", 0, 0, 0)}


def test_idle_months_are_filled_in_last(spark, sf001):
    plan = _plan(jobs.member_statement_job(spark, sf001))
    assert plan.count("Generate explode") == 1
    assert plan.index("Generate explode") < min(plan.index(step) for step in ("Window", "Aggregate", "Join"))
