"""Landing-area reports on hand-made files."""

import datetime as dt

from ledgerloom.operators import catalog as CAT, files as FILES, landing_reports as R
from ledgerloom.sources import landing as LANDING
from ledgerloom.sources.catalog import catalog_scan
from tests.test_load import _catalog

SCHEMA = "file_id bigint, drop_name string, file_name string, arrived_at timestamp_ntz, content string"
T0 = dt.datetime(2025, 3, 1, 9, 0, 0)


def _files(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_late_files_and_hour_boundary(spark):
    # Arrival times made up for the test.
    landing = _files(spark, [
        (1, "d1", "A.csv", T0, "x"),
        (2, "d1", "notes.txt", T0 + dt.timedelta(hours=24), "x"),
        (3, "d1", "B.csv", T0 + dt.timedelta(hours=24, seconds=1), "x"),
        (4, "d1", "C.csv", T0 + dt.timedelta(days=3, minutes=59), "x"),
        (5, "d2", "A.csv", T0 + dt.timedelta(days=9), "x"),
    ])
    got = {r.file_id: r.hours_late for r in R.late_file_report(landing, 24).collect()}
    assert got == {3: 24, 4: 72}


def test_duplicate_files_pick_earliest_then_least_id(spark):
    landing = _files(spark, [
        (10, "d1", "A.csv", T0, "same"),
        (4, "d2", "B.csv", T0, "same"),
        (7, "d3", "A.csv", T0 - dt.timedelta(hours=1), "other"),
        (8, "d3", "A.csv", T0, "other"),
        (9, "d4", "A.csv", T0, ""),
        (11, "d4", "B.csv", T0, ""),
        (12, "d5", "A.csv", T0, "Same"),
    ])
    got = {tuple(r) for r in R.duplicate_file_detection(landing).collect()}
    assert got == {(10, "d1", "A.csv", 4, 2), (8, "d3", "A.csv", 7, 2)}


def _inspect(spark, catalog_rows, files):
    defs = CAT.table_defs(catalog_scan(_catalog(spark, catalog_rows)))
    tables = CAT.tables_frame(spark, defs)
    parsed = LANDING.parse_files(LANDING.discover_files(_files(spark, files), tables))
    return FILES.inspect_files(parsed, sorted({t for d in defs for t in d.types}))


def test_drift_layouts_and_token_profile(spark):
    catalog = [("T", "A", "text"), ("T", "B", "text"), ("T", "C", "text")]
    march, april = T0, T0 + dt.timedelta(days=31)
    files = [
        (1, "d", "T.csv", march, "A,B,C\n1,2,3\n"),
        (2, "d", "T.csv", march, "C,A,B,X\nNA,,null,NA\n"),
        (3, "d", "T.csv", april, "A,B\n1,2\n"),
        (4, "d", "T.csv", april, 'A,B,C,A\n"",N/A\nNull,x,y,None\n'),
        (5, "d", "T.csv", april, ""),
    ]
    ins = _inspect(spark, catalog, files)
    drift = {(r.month, ): tuple(r)[2:] for r in FILES.schema_drift_report(ins).collect()}
    assert drift == {(dt.date(2025, 3, 1),): (2, 1, 1, 1, 0), (dt.date(2025, 4, 1),): (2, 0, 0, 0, 1)}
    layouts = {tuple(r.header): (r.files, r.matches_catalog) for r in FILES.header_layouts(ins).collect()}
    assert layouts == {
        ("A", "B", "C"): (1, True), ("C", "A", "B", "X"): (1, False), ("A", "B"): (1, False),
        ("A", "B", "C", "A"): (1, False),
    }
    tokens = {(r.column_name, r.token): r.occurrences for r in FILES.null_token_profile(ins).collect()}
    # File 2: C='NA', A='', B='null' (X is extra); file 4 binds A to its first occurrence:
    # '' and 'Null' (not a token), B='N/A' and 'x'; the short record pads C, which is not counted.
    assert tokens == {("C", "NA"): 1, ("A", ""): 2, ("B", "null"): 1, ("B", "N/A"): 1}
