"""Every query with a SQL statement of its result, compared row for row with DuckDB."""

import pytest

from ledgerloom.operators import catalog, history, landing_reports, ledger, positions, sketches
from ledgerloom.plans import jobs
from tests.compare import assert_same_rows

CASES = {
    "catalog_scan": (jobs.catalog_scan_job, catalog.CATALOG_SCAN_SQL),
    "catalog_resolve_types": (jobs.catalog_resolve_types_job, catalog.RESOLVE_TYPES_SQL),
    "catalog_table_columns": (jobs.catalog_table_columns_job, catalog.CATALOG_TABLE_COLUMNS_SQL),
    "discover_files": (jobs.discover_files_job, landing_reports.DISCOVER_FILES_SQL),
    "duplicate_file_detection": (jobs.duplicate_file_detection_job, landing_reports.DUPLICATE_FILE_DETECTION_SQL),
    "late_file_report": (jobs.late_file_report_job, landing_reports.LATE_FILE_REPORT_SQL),
    "account_owners": (jobs.account_owners_job, ledger.ACCOUNT_OWNERS_SQL),
    "account_activity": (jobs.account_activity_job, ledger.ACCOUNT_ACTIVITY_SQL),
    "joint_accounts": (jobs.joint_accounts_job, positions.JOINT_ACCOUNTS_SQL),
    "unowned_accounts": (jobs.unowned_accounts_job, positions.UNOWNED_ACCOUNTS_SQL),
    "transaction_reconciliation": (jobs.transaction_reconciliation_job, positions.TRANSACTION_RECONCILIATION_SQL),
    "duplicate_ledger_rows": (jobs.duplicate_ledger_rows_job, positions.DUPLICATE_LEDGER_ROWS_SQL),
    "dormant_accounts": (jobs.dormant_accounts_job, positions.DORMANT_ACCOUNTS_SQL),
    "accounts_opened_by_month": (jobs.accounts_opened_by_month_job, positions.ACCOUNTS_OPENED_BY_MONTH_SQL),
    "balance_as_of": (jobs.balance_as_of_job, history.balance_as_of_sql(jobs.BALANCE_AS_OF_DATE)),
    "monthly_account_activity": (jobs.monthly_account_activity_job, history.MONTHLY_ACCOUNT_ACTIVITY_SQL),
    "daily_running_balance": (jobs.daily_running_balance_job, history.DAILY_RUNNING_BALANCE_SQL),
    "first_overdraft_date": (jobs.first_overdraft_date_job, history.FIRST_OVERDRAFT_DATE_SQL),
    "assets_by_month": (jobs.assets_by_month_job, history.ASSETS_BY_MONTH_SQL),
    "top_accounts_by_activity": (jobs.top_accounts_by_activity_job, sketches.TOP_ACCOUNTS_BY_ACTIVITY_SQL),
    "delinquency_aging": (jobs.delinquency_aging_job, history.delinquency_aging_sql(jobs.AGING_DATE)),
    "member_statement": (jobs.member_statement_job, history.MEMBER_STATEMENT_SQL),
    "monthly_statements": (jobs.monthly_statements_job, history.MONTHLY_STATEMENTS_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), sql, folder)
