"""Real CSV files on disk: loaded into a store, then reported from in a later run."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.__main__ import main
from ledgerloom.plans import stores
from ledgerloom.sources.csv_folders import read_catalog_file, read_csv_folders

# A made-up catalog and made-up drops.
CATALOG = """TABLE_SCHEMA, TABLE_NAME, ORDINAL_POSITION, COLUMN_NAME, DATA_TYPE
s, MEMBERS, 1, MEMBER_GUID, varchar(36)
s, MEMBERS, 2, FIRST_NAME, varchar
s, MEMBERS, 3, LAST_NAME, varchar
s, MEMBERS, 4, DOB, date
s, ACCOUNTS, 1, ACCOUNT_GUID, varchar
s, ACCOUNTS, 2, MEMBER_GUID, varchar
s, ACCOUNTS, 3, CREATION_DATE, date
s, CHECKING, 1, ACCOUNT_GUID, varchar
s, CHECKING, 2, STARTING_BALANCE, "numeric(38,2)"
s, LOANS, 1, ACCOUNT_GUID, varchar
s, LOANS, 2, STARTING_DEBT, "numeric(38,2)"
s, TRANSACTIONS, 1, ACCOUNT_GUID, varchar
s, TRANSACTIONS, 2, TRANSACTION_AMOUNT, "numeric(38,2)"
s, TRANSACTIONS, 3, POST_DATE, date
"""
FILES = {
    "one/MEMBERS.csv": 'LAST_NAME,MEMBER_GUID,FIRST_NAME,DOB,NOTE\n"Okafor, Jr.",p7,Ife,1990-02-03,x\n',
    "one/ACCOUNTS.csv": "ACCOUNT_GUID,MEMBER_GUID,CREATION_DATE\nk1,p7,2024-05-06\n",
    "one/CHECKING.csv": "ACCOUNT_GUID,STARTING_BALANCE\nk1,3.50\n",
    "one/TRANSACTIONS.csv": "ACCOUNT_GUID,TRANSACTION_AMOUNT,POST_DATE\nk1,-10.25,2024-06-01\n",
    "two/TRANSACTIONS.csv": "ACCOUNT_GUID,TRANSACTION_AMOUNT,POST_DATE\nk1,oops,2024-06-01\nk1,5,2024-06-02\n",
    "two/LOANS.csv": "",
    "two/CHECKING.csv": 'ACCOUNT_GUID,STARTING_BALANCE\n"k2,7.00\n',
    "two/notes.txt": "no table",
}


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "catalog.csv").write_text(CATALOG)
    for name, text in FILES.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    return tmp_path


def test_files_and_catalog_are_read_whole(spark, landing):
    rows = {r.file_name: r.content for r in read_csv_folders(spark, [f"{landing}/two"]).collect()}
    assert rows == {n[4:]: t for n, t in FILES.items() if n.startswith("two/")}
    catalog = read_catalog_file(spark, f"{landing}/catalog.csv").orderBy("line_no").collect()
    assert len(catalog) == 14 and catalog[8]["data_type"] == "numeric(38,2)"


def test_hidden_and_empty_files_are_read(spark, tmp_path):
    files = {"_a.csv": "A\n1\n", ".b.CSV": "B\n", "_none.csv": "", "c.csv": "", "_log.txt": "no table"}
    for folder in ("x", "y y"):
        (tmp_path / folder / "below").mkdir(parents=True)
        (tmp_path / folder / "below" / "d.csv").write_text("D")
        for name, text in files.items():
            (tmp_path / folder / name).write_text(text)
    rows = read_csv_folders(spark, [f"{tmp_path}/x", f"{tmp_path}/y y/", f"{tmp_path}/x"]).collect()
    want = {(f"{tmp_path}/{folder}", n, t) for folder in ("x", "y y") for n, t in files.items() if n != "_log.txt"}
    assert len(rows) == len(want) and {(r.drop_name, r.file_name, r.content) for r in rows} == want


def test_load_then_report(spark, landing):
    store = f"{landing}/store"
    folders = [f"{landing}/one", f"{landing}/two"]
    for _ in range(2):  # loading again must double nothing
        audit = {(r.drop_name[-3:], r.file_name): (r.status, r.rows_written)
                 for r in stores.load_csv_folders(spark, f"{landing}/catalog.csv", folders, store).collect()}
    assert audit == {
        ("one", "MEMBERS.csv"): ("loaded", 1), ("one", "ACCOUNTS.csv"): ("loaded", 1),
        ("one", "CHECKING.csv"): ("loaded", 1), ("one", "TRANSACTIONS.csv"): ("loaded", 1),
        ("two", "TRANSACTIONS.csv"): ("invalid_values", 0), ("two", "LOANS.csv"): ("unreadable", 0),
        ("two", "CHECKING.csv"): ("unreadable", 0),
    }
    ledger = stores.stored_ledger(spark, store)
    assert ledger.checking.collect()[0].starting_balance == Decimal("3.50") and ledger.loans.count() == 0
    lines = [r.line for r in stores.report_stored_ledger(spark, store).collect()]
    assert "Member: Ife Okafor, Jr. | Account: k1 | Balance: -6.75" in lines and "-6.75" in lines


def test_missing_table_is_named(spark, landing):
    short = "\n".join(line for line in CATALOG.splitlines() if "LOANS" not in line)
    (landing / "short.csv").write_text(short)
    stores.load_csv_folders(spark, f"{landing}/short.csv", [f"{landing}/one"], f"{landing}/partial")
    with pytest.raises(ValueError, match="no table LOANS; load"):
        stores.stored_ledger(spark, f"{landing}/partial")


def test_commands(spark, landing, capsys):
    args = ["--catalog", f"{landing}/catalog.csv", "--tables", f"{landing}/kept"]
    assert main(["load", *args, f"{landing}/one"]) == 0
    assert "MEMBERS.csv: loaded, 1 of 1 rows written" in capsys.readouterr().out
    assert main(["report", "--tables", f"{landing}/kept"]) == 0
    assert "Overpaid Loans:\nNone found.\nTotal Assets:\n-6.75" in capsys.readouterr().out


def test_subfolders_named_like_partitions_are_no_part_of_a_folder(spark, tmp_path):
    for k, folder in enumerate(("x", "y z+%41")):
        (tmp_path / folder / f"part{k}=1").mkdir(parents=True)
        (tmp_path / folder / f"part{k}=1" / "below.csv").write_text("A\n1\n")
        (tmp_path / folder / "é +%41.csv").write_text("A\n2\n")
        (tmp_path / folder / "none +%41.csv").write_text("")
    rows = read_csv_folders(spark, [f"{tmp_path}/x", f"{tmp_path}/y z+%41"]).collect()
    want = [(f"{tmp_path}/{folder}", n, t) for folder in ("x", "y z+%41") for n, t in (("none +%41.csv", ""), ("é +%41.csv", "A\n2\n"))]
    assert sorted((r.drop_name, r.file_name, r.content) for r in rows) == want


def test_files_of_many_folders_are_dealt_out(spark, tmp_path):
    for k in range(40):
        (tmp_path / str(k)).mkdir()
        (tmp_path / str(k) / "a.csv").write_text("A\n1\n")
    files = read_csv_folders(spark, [f"{tmp_path}/{k}" for k in range(40)])
    parts = files.where("content <> ''").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 40 and max(r["count"] for r in parts) <= 20
