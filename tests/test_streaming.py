"""Streaming jobs: results after a stop and restart equal the batch answers."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.operators import ledger as L
from ledgerloom.operators.catalog import table_defs
from ledgerloom.plans import load as LOAD
from ledgerloom.sources.catalog import catalog_scan
from ledgerloom.streaming.ingest import StreamIngest, landing_stream
from ledgerloom.streaming.ledger import LedgerStreams
from tests.compare import rows_of_spark
from tests.test_ledger_rules import make_ledger
from tests.test_load import SMALL_CATALOG, SMALL_FILES, _catalog, _landing

TX_SCHEMA = "account_guid string, transaction_amount decimal(38,2), post_date date"


def _tx_chunks(spark, folder, chunks):
    for rows in chunks:
        data = [(a, None if v is None else Decimal(str(v)), d) for a, v, d in rows]
        spark.createDataFrame(data, TX_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder):
    return spark.readStream.schema(TX_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_account_and_daily_totals_survive_restart(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "live")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    first = [[("a", 10, d2), ("b", None, d2)], [("a", 10, d2), (None, 5, d1)]]
    # The second part holds a repeat and a row posted before rows already seen.
    second = [[("a", -3, d1), ("a", -3, d1)], [("c", 1, None)]]
    streams = LedgerStreams(root)
    _tx_chunks(spark, src, first)
    streams.start_account_activity(_stream(spark, src)).awaitTermination()
    streams.start_daily_activity(_stream(spark, src)).awaitTermination()
    _tx_chunks(spark, src, second)
    streams.start_account_activity(_stream(spark, src)).awaitTermination()
    streams.start_daily_activity(_stream(spark, src)).awaitTermination()
    acct = {r.account_guid: (r.activity, r.tx_rows, r.last_post_date) for r in streams.account_activity(spark).collect()}
    assert acct == {
        "a": (Decimal("14.00"), 4, d2),
        "b": (Decimal("0.00"), 1, d2),
        "c": (Decimal("1.00"), 1, None),
    }
    daily = {r.post_date: (r.tx_rows, r.null_amounts, r.net) for r in streams.daily_activity(spark).collect()}
    assert daily == {d1: (3, 0, Decimal("-1.00")), d2: (3, 1, Decimal("20.00"))}


def test_total_assets_and_overdrawn_follow_the_stream(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "live")
    d = dt.date(2024, 1, 1)
    # A made-up ledger: repeated checking rows, a NULL key, a NULL start and an unknown account.
    rows = [("c1", -20, d), ("c2", 5, d), ("c2", 5, d), ("l1", 60, d), ("zz", 7, d)]
    static = make_ledger(
        spark,
        members=[("m1", "Ann", "Lee")],
        accounts=[("c1", "m1"), ("c2", "m1"), ("l1", "m1")],
        checking=[("c1", 10), ("c2", -10), ("c2", -10), (None, 4), ("c3", None)],
        loans=[("l1", 50)],
        transactions=[],
    )
    full = make_ledger(
        spark,
        members=[("m1", "Ann", "Lee")],
        accounts=[("c1", "m1"), ("c2", "m1"), ("l1", "m1")],
        checking=[("c1", 10), ("c2", -10), ("c2", -10), (None, 4), ("c3", None)],
        loans=[("l1", 50)],
        transactions=rows,
    )
    streams = LedgerStreams(root)
    _tx_chunks(spark, src, [rows[:2]])
    streams.start_total_assets(_stream(spark, src), static).awaitTermination()
    streams.start_account_activity(_stream(spark, src)).awaitTermination()
    _tx_chunks(spark, src, [rows[2:]])
    streams.start_total_assets(_stream(spark, src), static).awaitTermination()
    streams.start_account_activity(_stream(spark, src)).awaitTermination()
    assert streams.total_assets(spark, static).collect() == L.total_assets(full).collect()
    got = Counter(tuple(r) for r in streams.overdrawn_checking_accounts(spark, static).collect())
    want = Counter(tuple(r) for r in L.overdrawn_checking_accounts(full).collect())
    assert got == want and len(want) == 1


def test_stream_ingest_equals_batch_load_after_restart(spark, tmp_path):
    catalog = _catalog(spark, SMALL_CATALOG)
    landing = _landing(spark, SMALL_FILES)
    src = str(tmp_path / "landing")
    ordered = landing.orderBy("arrived_at").collect()
    half = len(ordered) // 2

    def drop_files(rows):
        for r in rows:
            spark.createDataFrame([tuple(r)], landing.schema).coalesce(1).write.mode("append").parquet(src)

    defs = table_defs(catalog_scan(catalog))
    ingest = StreamIngest(spark, defs, str(tmp_path / "ingest"))
    drop_files(ordered[:half])
    ingest.start(landing_stream(spark, src, files_per_batch=3)).awaitTermination()
    drop_files(ordered[half:])
    ingest.start(landing_stream(spark, src, files_per_batch=3)).awaitTermination()
    # A third start with nothing new changes nothing.
    ingest.start(landing_stream(spark, src, files_per_batch=3)).awaitTermination()

    loader = LOAD.Loader.create(spark, catalog, "t_stream_ref")
    batch_audit = LOAD.load_all_drops(loader, landing)
    assert rows_of_spark(ingest.audit()) == rows_of_spark(batch_audit)
    for d in defs:
        got = Counter(tuple(r) for r in ingest.table(d.name).collect())
        assert got == Counter(tuple(r) for r in loader.table(d.name).collect()), d.name
    assert ingest.audit().groupBy("file_id").count().where(F.col("count") > 1).count() == 0


def test_replayed_batch_overwrites_itself(spark, tmp_path):
    catalog = _catalog(spark, SMALL_CATALOG)
    landing = _landing(spark, SMALL_FILES[:2])
    ingest = StreamIngest(spark, table_defs(catalog_scan(catalog)), str(tmp_path / "ingest"))
    ingest.prepare()
    ingest.process_batch(landing, 0)
    once = ingest.table("T").count()
    ingest.process_batch(landing, 0)
    assert ingest.table("T").count() == once == 5
    assert ingest.audit().count() == 2
