"""Invariants: header order and extra columns never change a load; answers do not depend
on how the inputs are partitioned."""

import random
from collections import Counter

from ledgerloom.operators import ledger as L, positions
from ledgerloom.plans import load as LOAD
from ledgerloom.sources.tables import Ledger, read_ledger
from tests.test_load import _catalog, _landing

CATALOG = [("T", "A", "numeric(38,2)"), ("T", "B", "varchar"), ("T", "C", "date")]


def _csv(header, rows):
    return "\n".join([",".join(header)] + [",".join(r) for r in rows]) + "\n"


def test_column_order_and_extra_columns_never_change_a_load(spark):
    rng = random.Random(3)
    # Values made up for the test, with quoting, NULL tokens and both date spellings.
    base = [("1.5", '"x,y"', "2024-01-02"), ("NA", "b", "1/3/2024"), ("-2", "", ""), ("3e1", "null", "2024-12-31")]
    files = []
    for i in range(6):
        order = ["A", "B", "C"]
        rng.shuffle(order)
        header = list(order)
        if i % 2:
            header.insert(rng.randrange(len(header) + 1), f"EXTRA{i}")
        rows = []
        for a, b, c in base:
            value = {"A": a, "B": b, "C": c}
            rows.append([value.get(h, "junk") for h in header])
        files.append(("d", "T.csv", _csv(header, rows)))
    loader = LOAD.Loader.create(spark, _catalog(spark, CATALOG), "t_order")
    audit = LOAD.load_all_drops(loader, _landing(spark, files))
    assert {r.status for r in audit.collect()} == {"loaded"}
    got = Counter(tuple(r) for r in loader.table("T").collect())
    assert len(got) == len(base) and set(got.values()) == {len(files)}


def test_answers_do_not_depend_on_partitioning(spark, sf01):
    led = read_ledger(spark, sf01)
    spread_out = Ledger(
        led.members.repartition(7), led.accounts.repartition(5, "member_guid"), led.checking.repartition(3),
        led.loans.repartition(11), led.transactions.repartition(13, "post_date"), led.custom_fields,
    )
    for op in (L.overdrawn_checking_accounts, L.overpaid_loans, L.total_assets, positions.member_positions):
        assert Counter(tuple(r) for r in op(led).collect()) == Counter(tuple(r) for r in op(spread_out).collect())
