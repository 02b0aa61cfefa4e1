"""Ledger rules on small hand-made ledgers with exact expected answers."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest

from ledgerloom.operators import history, ledger as L, positions, report, sketches
from ledgerloom.plans import jobs
from ledgerloom.sources.tables import Ledger
from tests.compare import rows_of_spark

MONEY = "decimal(38,2)"


def make_ledger(spark, members, accounts, checking, loans, transactions):
    def money(rows):
        return [(a, None if v is None else Decimal(str(v))) for a, v in rows]

    tx = [(a, None if v is None else Decimal(str(v)), d) for a, v, d in transactions]
    return Ledger(
        members=spark.createDataFrame([(m, f, l, None) for m, f, l in members],
                                      "member_guid string, first_name string, last_name string, dob date"),
        accounts=spark.createDataFrame([(a, m, None) for a, m in accounts],
                                       "account_guid string, member_guid string, creation_date date"),
        checking=spark.createDataFrame(money(checking), f"account_guid string, starting_balance {MONEY}"),
        loans=spark.createDataFrame(money(loans), f"account_guid string, starting_debt {MONEY}"),
        transactions=spark.createDataFrame(tx, f"account_guid string, transaction_amount {MONEY}, post_date date"),
    )


@pytest.fixture(scope="module")
def golden(spark):
    # A made-up household: Noor is overdrawn by a fee, Tove paid a loan twice over, and their
    # joint account is in credit.
    return make_ledger(
        spark,
        members=[("noor", "Noor", "Haddad"), ("tove", "Tove", "Lund")],
        accounts=[("fees", "noor"), ("boat", "tove"), ("home", "noor"), ("home", "tove")],
        checking=[("fees", "12.40"), ("home", "880.15")],
        loans=[("boat", "310.00")],
        transactions=[("fees", "-20.00", None), ("fees", "-1.65", None), ("boat", "310.00", None),
                      ("boat", "310.00", None), ("home", "19.85", None)],
    )


D1, D2, D3 = dt.date(2024, 1, 10), dt.date(2024, 2, 5), dt.date(2024, 3, 1)


@pytest.fixture(scope="module")
def edge(spark):
    # A made-up ledger covering idle, zero, joint, repeated, unowned and NULL cases.
    return make_ledger(
        spark,
        members=[("m1", "Ann", "Lee"), ("m2", "Bo", None)],
        accounts=[("c1", "m1"), ("c2", "m1"), ("c3", "m1"), ("c3", "m2"), ("c4", "m1"), ("c6", "m2"),
                  ("l1", "m1"), ("l2", "m1"), ("l3", "m2")],
        checking=[("c1", -10), ("c2", 10), ("c3", 5), ("c4", -100), ("c4", -100), ("c5", -7), ("c6", None),
                  (None, 3)],
        loans=[("l1", 50), ("l2", 50), ("l3", 40)],
        transactions=[("c2", -10, D1), ("c3", -20, D2), ("c3", None, D2), ("c4", 10, D3), ("c6", -5, D1),
                      ("l1", 50, D1), ("l2", 50.01, D2), ("zz", 999, D1), (None, 1, D1)],
    )


def _d(x):
    return Decimal(str(x)).normalize()


def test_golden_answers(golden):
    # 12.40 - 20.00 - 1.65 = -9.25; 620.00 paid on 310.00; -9.25 + 900.00 - (310.00 - 620.00).
    assert rows_of_spark(L.overdrawn_checking_accounts(golden)) == {("noor", "Noor", "Haddad", "fees", _d("-9.25")): 1}
    assert rows_of_spark(L.overpaid_loans(golden)) == {("tove", "Tove", "Lund", "boat", _d(310)): 1}
    assert L.total_assets(golden).collect()[0][0] == Decimal("1200.75")
    exposed = {tuple(r)[0] for r in positions.member_overdraft_exposure(golden).collect()}
    assert exposed == {"noor"}


def test_edge_answers(edge):
    assert rows_of_spark(L.overdrawn_checking_accounts(edge)) == {
        ("m1", "Ann", "Lee", "c1", _d(-10)): 1,
        ("m1", "Ann", "Lee", "c3", _d(-15)): 1,
        ("m2", "Bo", None, "c3", _d(-15)): 1,
        ("m1", "Ann", "Lee", "c4", _d(-80)): 1,
    }
    assert rows_of_spark(L.overpaid_loans(edge)) == {("m1", "Ann", "Lee", "l2", _d("0.01")): 1}
    assert L.total_assets(edge).collect()[0][0] == Decimal("-148.99")


def test_edge_balances(edge):
    chk = {(r.account_guid, r.starting_balance): (r.n_rows, r.balance) for r in L.checking_balances(edge).collect()}
    assert chk[("c4", Decimal("-100.00"))] == (2, Decimal("-80.00"))
    assert chk[(None, Decimal("3.00"))] == (1, Decimal("3.00"))
    assert chk[("c6", None)] == (1, None)
    assert chk[("c5", Decimal("-7.00"))] == (1, Decimal("-7.00"))
    act = {r.account_guid: (r.activity, r.tx_count) for r in L.account_activity(edge).collect()}
    assert act["c1"] == (Decimal("0.00"), 0)
    assert act["c3"] == (Decimal("-20.00"), 1)
    assert "zz" not in act and None not in act


def test_report_lines(spark, golden, edge):
    lines = rows_of_spark(report.ledger_report(golden))
    assert lines == {
        ("overdrawn", True, "Overdrawn Checking Accounts:"): 1,
        ("overpaid", True, "Overpaid Loans:"): 1,
        ("total", True, "Total Assets:"): 1,
        ("overdrawn", False, "Member: Noor Haddad | Account: fees | Balance: -9.25"): 1,
        ("overpaid", False, "Member: Tove Lund | Account: boat | Overpaid Amount: 310.00"): 1,
        ("total", False, "1,200.75"): 1,
    }
    edge_lines = rows_of_spark(report.ledger_report(edge))
    assert edge_lines[("overdrawn", False, "Member: Bo None | Account: c3 | Balance: -15.00")] == 1
    empty = make_ledger(spark, [], [], [], [], [])
    assert rows_of_spark(report.ledger_report(empty)) == {
        ("overdrawn", True, "Overdrawn Checking Accounts:"): 1,
        ("overpaid", True, "Overpaid Loans:"): 1,
        ("total", True, "Total Assets:"): 1,
        ("overdrawn", False, "None found."): 1,
        ("overpaid", False, "None found."): 1,
        ("total", False, "0.00"): 1,
    }


def test_thousands_separators(spark):
    big = make_ledger(spark, [], [], [("a", "-212535946.86")], [], [])
    lines = rows_of_spark(report.ledger_report(big))
    assert lines[("total", False, "-212,535,946.86")] == 1


def test_positions_and_status(edge):
    pos = {r.member_guid: tuple(r)[1:] for r in positions.member_positions(edge).collect()}
    # m1 owns c1, c2, c3, c4 (checking) and l1, l2 (loans).
    assert pos["m1"] == (4, Decimal("-105.00"), 2, Decimal("-0.01"), Decimal("-104.99"))
    status = {r.account_guid: r.status for r in positions.loan_payoff_status(edge).collect()}
    assert status == {"l1": "repaid", "l2": "overpaid", "l3": "open"}
    unowned = {tuple(r) for r in positions.unowned_accounts(edge).collect()}
    assert unowned == {("checking", "c5", "no_account_row")}
    dormant = {tuple(r) for r in positions.dormant_accounts(edge).collect()}
    assert dormant == {("checking", "c1"), ("checking", "c5"), ("loan", "l3")}
    joint = [tuple(r) for r in positions.joint_accounts(edge).collect()]
    assert joint == [("c3", 2, ["m1", "m2"])]
    recon = {r.category: (r.rows, r.amount_sum) for r in positions.transaction_reconciliation(edge).collect()}
    assert recon == {
        "checking": (5, Decimal("-25.00")), "loan": (2, Decimal("100.01")),
        "unknown": (1, Decimal("999.00")), "null_account": (1, Decimal("1.00")),
    }
    dups = {r.table_name: (r.total_rows, r.distinct_rows, r.repeated_groups, r.extra_copies)
            for r in positions.duplicate_ledger_rows(edge).collect()}
    assert dups["checking"] == (8, 7, 1, 1)
    assert dups["members"] == (2, 2, 0, 0)


def test_running_balances(edge):
    daily = {(r.account_guid, r.post_date): (r.day_amount, r.balance) for r in history.daily_running_balance(edge).collect()}
    assert daily[("c4", D3)] == (Decimal("10.00"), Decimal("-80.00"))
    assert daily[("c3", D2)] == (Decimal("-20.00"), Decimal("-15.00"))
    first = {r.account_guid: (r.negative_at_start, r.first_date) for r in history.first_overdraft_date(edge).collect()}
    assert first == {"c1": (True, None), "c3": (False, D2), "c4": (True, D3), "c5": (True, None)}
    as_of = {(r.product, r.account_guid): r.value for r in history.balance_as_of(edge, D1).collect()}
    assert as_of[("checking", "c3")] == Decimal("5.00")
    assert as_of[("loan", "l2")] == Decimal("50.00")
    assert as_of[("loan", "l1")] == Decimal("0.00")


def test_month_end_assets_reach_total(spark, edge):
    months = {r.month: r.total_assets for r in history.assets_by_month(edge).collect()}
    assert len(months) == 48
    # NULL-key and NULL-start groups are left out; 2026-12 equals the keyed total.
    keyed = make_ledger(
        spark,
        members=[], accounts=[],
        checking=[("c1", -10), ("c2", 10), ("c3", 5), ("c4", -100), ("c4", -100), ("c5", -7)],
        loans=[("l1", 50), ("l2", 50), ("l3", 40)],
        transactions=[("c2", -10, D1), ("c3", -20, D2), ("c4", 10, D3), ("l1", 50, D1), ("l2", 50.01, D2)],
    )
    assert months[dt.date(2026, 12, 1)] == L.total_assets(keyed).collect()[0][0]
    assert months[dt.date(2024, 1, 1)] == Decimal("-202.00")


def test_sketch_bounds(spark, sf01):
    from ledgerloom.sources.tables import read_ledger

    led = read_ledger(spark, sf01)
    balances = sorted(r.balance for r in L.checking_balances(led).collect() if r.balance is not None)
    n = len(balances)
    import math

    for r in sketches.balance_quantiles(led).collect():
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, b in enumerate(balances) if b == r.balance]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
    exact = {}
    for r in led.transactions.collect():
        if r.account_guid is not None and r.post_date is not None:
            exact.setdefault(r.post_date.replace(day=1), set()).add(r.account_guid)
    approx = {r.month: r.active_accounts for r in sketches.approx_active_accounts_per_month(led).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - len(exact[m])) <= 0.05 * len(exact[m]) for m in exact)
    counts = {}
    for r in led.transactions.collect():
        if r.account_guid is not None:
            counts[r.account_guid] = counts.get(r.account_guid, 0) + 1
    total = sum(counts.values())
    hh = {r.account_guid: r.est_rows for r in sketches.heavy_hitter_accounts(led).collect()}
    assert all(a in hh for a, c in counts.items() if c >= 0.01 * total)
    assert all(counts[a] >= 0.009 * total and abs(hh[a] - counts[a]) <= 0.001 * total for a in hh)


def test_fractions_of_a_cent_decide_before_rounding(spark):
    amounts = "account_guid string, {} decimal(38,6)"
    ledger = make_ledger(spark, [("ida", "Ida", "Berg")], [("tiny", "ida"), ("paid", "ida")], [], [], [])
    ledger = replace(
        ledger,
        checking=spark.createDataFrame([("tiny", Decimal("1.000000"))], amounts.format("starting_balance")),
        loans=spark.createDataFrame([("paid", Decimal("2.000000"))], amounts.format("starting_debt")),
        transactions=spark.createDataFrame(
            [("tiny", Decimal("-1.004")), ("paid", Decimal("2.004"))], amounts.format("transaction_amount")
        ),
    )
    assert [(r.account_guid, r.balance) for r in L.overdrawn_checking_accounts(ledger).collect()] == [("tiny", 0)]
    assert [(r.account_guid, r.overpaid_amount) for r in L.overpaid_loans(ledger).collect()] == [("paid", 0)]


def test_member_statement_carries_balances_through_idle_months(spark):
    ledger = make_ledger(
        spark,
        members=[("ana", "Ana", "Ek"), ("ana", "Ana", "Ek"), ("bo", "Bo", "Li"), ("cy", "Cy", "Ray")],
        accounts=[("pay", "ana"), ("pay", "ana"), ("pay", "bo"), ("save", "ana"), ("pay", "gone")],
        checking=[("pay", "10.00"), ("pay", "10.00"), ("save", "5.00"), (None, "7.00"), ("save", None)],
        loans=[],
        transactions=[("pay", "1.00", dt.date(2023, 12, 31)), ("pay", "2.00", D1), ("pay", "-3.00", D1), ("save", "4.00", D3),
                      ("save", "50.00", dt.date(2024, 4, 1)), ("save", "9.00", None), ("pay", None, D1)],
    )
    rows = history.member_statement(ledger, dt.date(2024, 1, 1), dt.date(2024, 3, 1)).orderBy("member_guid", "month").collect()
    got = [(r.member_guid, r.month.month, *(float(v) for v in r[2:])) for r in rows]
    assert got == [
        ("ana", 1, 17.0, 4.0, -6.0, 15.0), ("ana", 2, 15.0, 0.0, 0.0, 15.0), ("ana", 3, 15.0, 4.0, 0.0, 19.0),
        ("bo", 1, 12.0, 4.0, -6.0, 10.0), ("bo", 2, 10.0, 0.0, 0.0, 10.0), ("bo", 3, 10.0, 0.0, 0.0, 10.0),
    ]


def test_last_member_statement_equals_the_position(spark, sf001):
    ledger = jobs.ledger_of(spark, sf001)
    ledger = replace(ledger, transactions=ledger.transactions.where("post_date <= '2026-12-31'"))
    last = history.member_statement(ledger).where("month = '2026-12-01'").select("member_guid", "closing_balance")
    assert last.count() > 0
    assert not last.exceptAll(positions.member_positions(ledger).select("member_guid", "checking_total")).count()
