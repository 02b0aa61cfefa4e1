"""Runnable jobs over a folder of Parquet tables, one function per query.

Each job takes ``(spark, folder)``: the folder holds the ledger tables
(``members.parquet``, ``accounts.parquet``, ...), the column catalog
(``catalog_columns.parquet``) and the landing area (``landing_files.parquet``).  Jobs that
load data write into a fresh database under the session's shared work folder and return
DataFrames over what they wrote.

Parameterised queries use these defaults: a drop is the first drop of the landing area by
name, a single file is the first kept file by id, ``balance_as_of`` uses
:data:`BALANCE_AS_OF_DATE`, ``delinquency_aging`` :data:`AGING_DATE`,
``erase_members`` erases those born before :data:`ERASE_BORN_BEFORE`, ``overdraft_forecast`` looks :data:`FORECAST_DAYS` days ahead of :data:`FORECAST_DATE`, the top-k report keeps :data:`TOP_K` accounts and a file is late
after :data:`LATE_HOURS` hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.context import materialize, new_work_dir, spread
from ledgerloom.functions.types import is_valid_resolved_type
from ledgerloom.operators import catalog as CAT
from ledgerloom.operators import files as FILES
from ledgerloom.operators import catalog_draft, forecast, history, households, ledger, landing_reports, positions, report, sketches
from ledgerloom.plans import load as LOAD
from ledgerloom.plans import erasure, salvage, table_changes
from ledgerloom.plans.daily_balances import DailyBalances, opening_rows, received_rows
from ledgerloom.sources import catalog as CATALOG_SOURCE
from ledgerloom.sources import landing as LANDING
from ledgerloom.sources.tables import Ledger, ledger_from_catalog_tables, read_ledger

BALANCE_AS_OF_DATE = dt.date(2025, 6, 30)
AGING_DATE = dt.date(2026, 12, 31)
ERASE_BORN_BEFORE = dt.date(1940, 1, 1)
FORECAST_DATE = dt.date(2026, 9, 30)
FORECAST_DAYS = 92
TOP_K = 100
LATE_HOURS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def catalog_of(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog table of a folder."""
    return _table(spark, folder, "catalog_columns")


def landing_of(spark: SparkSession, folder: str) -> DataFrame:
    """The landing table of a folder."""
    return _table(spark, folder, "landing_files").select(*LANDING.LANDING_COLUMNS)


def first_drop(landing: DataFrame) -> str:
    """The first drop of the landing area by name."""
    return landing.agg(F.min("drop_name")).first()[0]


def first_kept_file(landing: DataFrame) -> int:
    """The least file_id among files a load picks up."""
    return landing.where(LANDING.is_kept(F.col("file_name"))).agg(F.min("file_id")).first()[0]


# -- catalog -------------------------------------------------------------------------------------


def catalog_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows with leading white space removed from every field."""
    return CATALOG_SOURCE.catalog_scan(catalog_of(spark, folder))


def catalog_resolve_types_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each declared column with its stored type."""
    return CAT.resolve_catalog_types(catalog_of(spark, folder))


def catalog_table_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalog table with its columns and types in catalog order."""
    return CAT.table_columns(catalog_scan_job(spark, folder))


def catalog_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows with defects that stop a load."""
    return CAT.catalog_check(catalog_scan_job(spark, folder))


def catalog_from_file_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows parsed from catalog copies in the landing area."""
    return CATALOG_SOURCE.catalog_from_files(landing_of(spark, folder))


def recreate_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recreate the catalog tables twice over (the second run must change nothing)."""
    loader = LOAD.Loader.create(spark, catalog_of(spark, folder), "recreate")
    loader.recreate_tables()
    loader.recreate_tables()
    return loader.describe()


# -- landing files ---------------------------------------------------------------------------------


def _inspected(spark: SparkSession, folder: str) -> DataFrame:
    defs = CAT.table_defs(CATALOG_SOURCE.catalog_scan(catalog_of(spark, folder)), check=False)
    tables = CAT.tables_frame(spark, defs)
    # A defective declaration, such as numeric(50,2), has no values of its type to check.
    type_names = sorted({t for d in defs for t in d.types if is_valid_resolved_type(t)})
    parsed = LANDING.parse_files(LANDING.discover_files(spread(landing_of(spark, folder)), tables))
    return FILES.inspect_files(parsed, type_names)


def discover_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Received files a load picks up, routed to their tables."""
    defs = CAT.table_defs(CATALOG_SOURCE.catalog_scan(catalog_of(spark, folder)), check=False)
    found = LANDING.discover_files(landing_of(spark, folder), CAT.tables_frame(spark, defs))
    return found.select("file_id", "drop_name", "file_name", "table_name", "in_catalog", "bytes")


def csv_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Data records of every kept file as raw field texts."""
    return FILES.csv_scan(_inspected(spark, folder))


def normalize_nulls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scanned records with not-available tokens as NULL."""
    return FILES.normalize_nulls(csv_scan_job(spark, folder))


def validate_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Header verdict of every kept file against its table."""
    return FILES.validate_columns(_inspected(spark, folder))


def conform_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records of valid files bound to catalog columns by name."""
    return FILES.conform_columns(_inspected(spark, folder))


def enforce_types_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and catalog column, checked and failing values."""
    return FILES.enforce_types(_inspected(spark, folder))


def row_shape_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per kept file, short, long and blank records."""
    return FILES.row_shape_check(_inspected(spark, folder))


def header_layouts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct header layouts received per catalog table."""
    return FILES.header_layouts(_inspected(spark, folder))


def schema_drift_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly header drift counts per catalog table."""
    return FILES.schema_drift_report(_inspected(spark, folder))


def null_token_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Not-available token counts per catalog column."""
    return FILES.null_token_profile(_inspected(spark, folder))


def rejected_values_by_column_job(spark: SparkSession, folder: str) -> DataFrame:
    """Files and values failing the declared type per column."""
    return FILES.rejected_values_by_column(_inspected(spark, folder))


def duplicate_file_detection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose content repeats an earlier file."""
    return landing_reports.duplicate_file_detection(landing_of(spark, folder))


def late_file_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Files arriving long after the rest of their drop."""
    return landing_reports.late_file_report(landing_of(spark, folder), LATE_HOURS)


# -- loads -------------------------------------------------------------------------------------------


def _loader(spark: SparkSession, folder: str, label: str) -> LOAD.Loader:
    return LOAD.Loader.create(spark, catalog_of(spark, folder), label)


def load_file_job(spark: SparkSession, folder: str) -> DataFrame:
    """Audit row of loading the first kept file into fresh tables."""
    landing = landing_of(spark, folder)
    loader = _loader(spark, folder, "load_file")
    loader.recreate_tables()
    return LOAD.load_file(loader, landing, first_kept_file(landing))


def full_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of recreating the tables and loading the first drop."""
    landing = landing_of(spark, folder)
    return LOAD.full_refresh(_loader(spark, folder, "full_refresh"), landing, first_drop(landing))


def load_directory_job(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of appending the first drop to existing tables."""
    landing = landing_of(spark, folder)
    loader = _loader(spark, folder, "load_directory")
    loader.recreate_tables()
    return LOAD.load_directory(loader, landing, first_drop(landing))


def append_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Table sizes after appending the first drop once and twice."""
    landing = landing_of(spark, folder)
    return LOAD.append_twice(_loader(spark, folder, "append"), landing, first_drop(landing))


def verify_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file row counts around each append of the first drop."""
    landing = landing_of(spark, folder)
    return LOAD.verify_row_counts(_loader(spark, folder, "verify"), landing, first_drop(landing))


def drift_reload_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tables after reloading the first drop under a drifted catalog."""
    landing = landing_of(spark, folder)
    return LOAD.drift_reload(_loader(spark, folder, "drift"), catalog_of(spark, folder), landing, first_drop(landing))


def backfill(spark: SparkSession, folder: str, label: str = "backfill") -> tuple[LOAD.Loader, DataFrame]:
    """Recreate the catalog tables and load every drop; returns the loader and audit."""
    loader = _loader(spark, folder, label)
    audit = LOAD.load_all_drops(loader, landing_of(spark, folder))
    return loader, audit


def load_all_drops_job(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of a backfill of every drop into fresh tables."""
    return backfill(spark, folder)[1]


def load_audit_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Files and records per drop and load status of a backfill."""
    return landing_reports.load_audit_summary(backfill(spark, folder)[1])


def quarantine_rejected_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected files of a backfill, kept unchanged with their reason."""
    loader = _loader(spark, folder, "quarantine")
    return LOAD.quarantine_rejected_files(loader.stage(landing_of(spark, folder)), f"{loader.work_dir}/quarantine")


def _loaded_table(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        loader, _ = backfill(spark, folder, f"loaded_{name.lower()}")
        return loader.table(name)

    job.__name__ = f"loaded_{name.lower()}_job"
    job.__doc__ = f"Contents of the {name} table after a backfill of every drop."
    return job


loaded_transactions_job = _loaded_table("TRANSACTIONS")
loaded_accounts_job = _loaded_table("ACCOUNTS")
loaded_members_job = _loaded_table("MEMBERS")
loaded_custom_fields_job = _loaded_table("CUSTOM_FIELDS")
loaded_member_notes_job = _loaded_table("MEMBER_NOTES")
loaded_checking_job = _loaded_table("CHECKING")
loaded_loans_job = _loaded_table("LOANS")


def refresh_and_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger report over tables loaded by a backfill."""
    loader, _ = backfill(spark, folder, "refresh_report")
    return report.ledger_report(ledger_from_catalog_tables(spark, loader.database))


def ledger_report_after_drops_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger report over the ledger extended by a backfill."""
    loader, _ = backfill(spark, folder, "report_after_drops")
    extended = read_ledger(spark, folder).extended(ledger_from_catalog_tables(spark, loader.database))
    return report.ledger_report(extended)


def salvage_rejected_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every drop, then load the good records of the rejected files; returns the bad records."""
    loader = LOAD.Loader.create(spark, catalog_of(spark, folder), "salvage")
    loader.recreate_tables()
    staged = loader.stage(landing_of(spark, folder))
    loader.write(staged)
    # The staging table keeps the text of rejected files only.
    rejected = staged.where(F.col("status").isin("invalid_values", "unreadable")).select(*LANDING.LANDING_COLUMNS)
    return salvage.salvage_rejected_files(loader, rejected, f"{loader.work_dir}/salvage")


def withdraw_drop_job(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every drop, then take back the one that the first file belongs to; table sizes before and after."""
    landing, loader = landing_of(spark, folder), _loader(spark, folder, "withdraw")
    loader.recreate_tables()
    staged = loader.stage(landing)
    loader.write(staged)
    drop_name = landing.agg(F.min_by("drop_name", "file_id")).first()[0]
    return table_changes.withdraw_drop(loader, staged, drop_name, load_id="backfill")


def migrate_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every drop, then bring the stored tables to a changed catalog without loading them again."""
    loader, _ = backfill(spark, folder, "migrate")
    name = F.concat_ws(".", "table_name", "column_name")
    changed = LOAD.drifted_catalog(catalog_scan_job(spark, folder)).withColumn(
        "data_type",
        F.when(name == "MEMBER_NOTES.PRIORITY", "NUMERIC(5,0)").when(name == "CUSTOM_FIELDS.CUSTOM_NUMERIC", "NUMERIC(38,2)")
        .otherwise(F.col("data_type")),
    )
    return table_changes.migrate_tables(loader, CAT.table_defs(changed))


def erase_members_job(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the oldest members from the ledger and the received files; rows removed and left."""
    ledger = read_ledger(spark, folder)
    listed = ledger.members.where(F.col("dob") < F.lit(ERASE_BORN_BEFORE)).select("member_guid")
    return erasure.erase_members(ledger, landing_of(spark, folder), listed, new_work_dir(spark, "erasure"))


def daily_balance_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the ledger's balances, then add each day's received files: the accounts that crossed zero."""
    loader = _loader(spark, folder, "alerts")
    store = f"{loader.work_dir}/balances"
    DailyBalances(spark, store).add(*opening_rows(read_ledger(spark, folder)))
    staged = loader.stage(landing_of(spark, folder))
    return DailyBalances(spark, store).add(*received_rows(loader, staged))


def draft_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """A column catalog drafted from all received files, also written as a catalog file."""
    work_dir = new_work_dir(spark, "catalog-draft")
    # Without a catalog every file's table is unknown, and all are looked at.
    tables = spark.createDataFrame([], "table_name string, columns array<string>, types array<string>")
    parsed = LANDING.parse_files(LANDING.discover_files(spread(landing_of(spark, folder)), tables))
    draft = materialize(catalog_draft.draft_catalog(parsed, work_dir), f"{work_dir}/draft")
    catalog_draft.write_catalog_file(draft, f"{work_dir}/catalog.csv")
    return draft


# -- ledger -------------------------------------------------------------------------------------------


def _ledger_job(fn, name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(read_ledger(spark, folder))

    job.__name__ = f"{name}_job"
    job.__doc__ = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else None
    return job


account_owners_job = _ledger_job(ledger.account_owners, "account_owners")
account_activity_job = _ledger_job(ledger.account_activity, "account_activity")
checking_balances_job = _ledger_job(ledger.checking_balances, "checking_balances")
loan_balances_job = _ledger_job(ledger.loan_balances, "loan_balances")
overdrawn_checking_accounts_job = _ledger_job(ledger.overdrawn_checking_accounts, "overdrawn_checking_accounts")
overpaid_loans_job = _ledger_job(ledger.overpaid_loans, "overpaid_loans")
total_assets_job = _ledger_job(ledger.total_assets, "total_assets")
ledger_report_job = _ledger_job(report.ledger_report, "ledger_report")
member_positions_job = _ledger_job(positions.member_positions, "member_positions")
joint_accounts_job = _ledger_job(positions.joint_accounts, "joint_accounts")
unowned_accounts_job = _ledger_job(positions.unowned_accounts, "unowned_accounts")
transaction_reconciliation_job = _ledger_job(positions.transaction_reconciliation, "transaction_reconciliation")
duplicate_ledger_rows_job = _ledger_job(positions.duplicate_ledger_rows, "duplicate_ledger_rows")
loan_payoff_status_job = _ledger_job(positions.loan_payoff_status, "loan_payoff_status")
dormant_accounts_job = _ledger_job(positions.dormant_accounts, "dormant_accounts")
member_overdraft_exposure_job = _ledger_job(positions.member_overdraft_exposure, "member_overdraft_exposure")
accounts_opened_by_month_job = _ledger_job(positions.accounts_opened_by_month, "accounts_opened_by_month")
monthly_account_activity_job = _ledger_job(history.monthly_account_activity, "monthly_account_activity")
daily_running_balance_job = _ledger_job(history.daily_running_balance, "daily_running_balance")
member_statement_job = _ledger_job(history.member_statement, "member_statement")
monthly_statements_job = _ledger_job(history.monthly_statements, "monthly_statements")
first_overdraft_date_job = _ledger_job(history.first_overdraft_date, "first_overdraft_date")
assets_by_month_job = _ledger_job(history.assets_by_month, "assets_by_month")
balance_quantiles_job = _ledger_job(sketches.balance_quantiles, "balance_quantiles")
approx_active_accounts_per_month_job = _ledger_job(
    sketches.approx_active_accounts_per_month, "approx_active_accounts_per_month"
)
heavy_hitter_accounts_job = _ledger_job(sketches.heavy_hitter_accounts, "heavy_hitter_accounts")


def balance_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    """Balances of every keyed product group as of the default date."""
    return history.balance_as_of(read_ledger(spark, folder), BALANCE_AS_OF_DATE)


def delinquency_aging_job(spark: SparkSession, folder: str) -> DataFrame:
    """Overdrawn checking accounts and unpaid loans with how long they have been so."""
    return history.delinquency_aging(read_ledger(spark, folder), AGING_DATE)


def overdraft_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each checking account in credit is to become overdrawn within three months."""
    work_dir = new_work_dir(spark, "forecast")
    return forecast.overdraft_forecast(read_ledger(spark, folder), FORECAST_DATE, FORECAST_DAYS, work_dir)


def top_accounts_by_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    """The most active accounts, ranked."""
    return sketches.top_accounts_by_activity(read_ledger(spark, folder), TOP_K)


def household_components_job(spark: SparkSession, folder: str) -> DataFrame:
    """Households of members linked through shared accounts."""
    return households.household_components(read_ledger(spark, folder), new_work_dir(spark, "households"))


def ledger_of(spark: SparkSession, folder: str) -> Ledger:
    """The ledger tables of a folder."""
    return read_ledger(spark, folder)
