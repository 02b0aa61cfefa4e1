"""Command-line entry point, for ``spark-submit`` or ``python -m ledgerloom``.

    python -m ledgerloom list
    python -m ledgerloom run <job> <folder> [--out PATH] [--show N]
    python -m ledgerloom load --catalog FILE --tables FOLDER <folder> [<folder> ...]
    python -m ledgerloom report --tables FOLDER

``run`` executes one job of :mod:`ledgerloom.plans.jobs` over a folder of Parquet tables and
either writes the result as Parquet to ``--out`` or prints its first ``--show`` rows.
``load`` reads folders of CSV files into the catalog's tables, which it keeps as Parquet below
``--tables``, and prints an audit row per file.  ``report`` prints the ledger report from
tables that an earlier ``load`` kept.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerloom.operators.report import SECTIONS
from ledgerloom.plans import jobs, stores

SUFFIX = "_job"


def job_names() -> list[str]:
    return sorted(name[: -len(SUFFIX)] for name in dir(jobs) if name.endswith(SUFFIX))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerloom")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job", choices=job_names())
    run.add_argument("folder")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    load = sub.add_parser("load", help="load folders of CSV files into stored tables")
    load.add_argument("folders", nargs="+")
    load.add_argument("--catalog", required=True, help="CSV file that declares the columns")
    load.add_argument("--tables", required=True, help="folder that keeps the tables")
    stored = sub.add_parser("report", help="print the ledger report from stored tables")
    stored.add_argument("--tables", required=True)
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = SparkSession.builder.appName(f"ledgerloom-{args.command}").getOrCreate()
    if args.command == "load":
        audit = stores.load_csv_folders(spark, args.catalog, args.folders, args.tables)
        for row in audit.drop("file_id").orderBy("drop_name", "file_name").toLocalIterator():
            print(f"{row.drop_name}/{row.file_name}: {row.status}, {row.rows_written} of {row.rows_read} rows written")
        return 0
    if args.command == "report":
        lines = stores.report_stored_ledger(spark, args.tables)
        for section, _ in SECTIONS:
            for row in lines.where(lines.section == section).orderBy(lines.is_header.desc(), "line").toLocalIterator():
                print(row.line)
        return 0
    result = getattr(jobs, args.job + SUFFIX)(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
