"""Time-aware ledger views: balances as of a date, monthly activity, running balances.

Transactions are first reduced to one row per (account, day) or (account, month).  The
ledger's time span is bounded, so a running-balance window over one account's days is
bounded too, however many transactions a hot account carries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators import ledger as L
from ledgerloom.sources.tables import Ledger

# The ledger's posting span, first and last month.
SPAN_FIRST_MONTH = dt.date(2023, 1, 1)
SPAN_LAST_MONTH = dt.date(2026, 12, 1)


def _keyed_groups(product: DataFrame, start_col: str, *more: str) -> DataFrame:
    """Product groups with non-NULL key and start, and their row counts."""
    return (
        product.where(F.col("account_guid").isNotNull() & F.col(start_col).isNotNull())
        .groupBy("account_guid", start_col, *more)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def _dated(transactions: DataFrame) -> DataFrame:
    return transactions.where(
        F.col("account_guid").isNotNull()
        & F.col("transaction_amount").isNotNull()
        & F.col("post_date").isNotNull()
    )


def balance_as_of(ledger: Ledger, as_of: dt.date) -> DataFrame:
    """Checking balance and remaining loan debt of every keyed group as of ``as_of``."""
    paid = (
        _dated(ledger.transactions)
        .where(F.col("post_date") <= F.lit(as_of))
        .groupBy("account_guid")
        .agg(F.sum("transaction_amount").alias("tx_total"))
    )
    chk = _keyed_groups(
        ledger.checking.select("account_guid", L.money(F.col("starting_balance")).alias("start")), "start"
    ).withColumn("product", F.lit("checking"))
    lon = _keyed_groups(
        ledger.loans.select("account_guid", L.money(F.col("starting_debt")).alias("start")), "start"
    ).withColumn("product", F.lit("loan"))
    moved = F.col("n_rows") * F.coalesce(F.col("tx_total"), L.zero())
    return (
        chk.unionByName(lon)
        .join(paid, "account_guid", "left")
        .select(
            "product",
            "account_guid",
            F.col("start").alias("starting_value"),
            L.money(
                F.when(F.col("product") == "checking", F.col("start") + moved).otherwise(F.col("start") - moved)
            ).alias("value"),
        )
    )


def delinquency_aging(ledger: Ledger, as_of: dt.date) -> DataFrame:
    """Overdrawn checking groups and unpaid loans as of ``as_of``, with how long they have been so.

    ``since`` is, for checking, the first day of the unbroken run of days with a balance below zero that
    lasts to ``as_of`` (NULL if the balance was never zero or more), and for a loan the day of its last
    payment (NULL without one).  Transactions are read once and reduced to one row per account and
    day; the running balance is a window over the days of one account.
    """
    amount = F.col("transaction_amount")
    daily = (
        _dated(ledger.transactions)
        .where(F.col("post_date") <= F.lit(as_of))
        .groupBy("account_guid", "post_date")
        .agg(F.sum(amount).alias("day_amount"), F.max(amount > 0).alias("paid"))
    )
    groups = _keyed_groups(
        ledger.checking.select(F.lit("checking").alias("product"), "account_guid", L.money(F.col("starting_balance")).alias("start"))
        .unionByName(ledger.loans.select(F.lit("loan").alias("product"), "account_guid", L.money(F.col("starting_debt")).alias("start"))),
        "start", "product",
    )
    keys = ["product", "account_guid", "start"]
    days = Window.partitionBy(*keys).orderBy("post_date")
    moved = F.col("n_rows") * F.coalesce(F.sum("day_amount").over(days), L.zero())
    lines = groups.join(daily, "account_guid", "left").select(
        *keys, "post_date", "paid", F.lead("post_date").over(days).alias("next_date"),
        F.when(F.col("product") == "checking", F.col("start") + moved).otherwise(F.col("start") - moved).alias("value"),
    )
    recovered = F.when(F.col("value") >= 0, F.col("post_date"))
    aged = lines.groupBy(*keys).agg(
        F.coalesce(F.max_by("value", "post_date"), F.first("value")).alias("value"),
        F.max(recovered).alias("last_good"), F.max_by("next_date", recovered).alias("after_good"),
        F.min("post_date").alias("first_day"), F.max(F.when(F.col("paid"), F.col("post_date"))).alias("last_paid"),
    )
    overdrawn_since = F.when(F.col("last_good").isNotNull(), F.col("after_good")).when(F.col("start") >= 0, F.col("first_day"))
    is_checking = F.col("product") == "checking"
    return (
        aged.where(F.when(is_checking, F.col("value") < 0).otherwise(F.col("value") > 0))
        .withColumn("since", F.when(is_checking, overdrawn_since).otherwise(F.col("last_paid")))
        .select(
            "product", "account_guid", F.col("start").alias("starting_value"), L.money(F.abs("value")).alias("amount_due"),
            "since", F.date_diff(F.lit(as_of), "since").alias("days"),
        )
    )


def monthly_account_activity(ledger: Ledger) -> DataFrame:
    """Per account and month: deposits, withdrawals, net and row count."""
    amt = F.col("transaction_amount")
    return (
        _dated(ledger.transactions)
        .groupBy("account_guid", F.trunc("post_date", "month").alias("month"))
        .agg(
            L.money(F.coalesce(F.sum(F.when(amt > 0, amt)), L.zero())).alias("deposits"),
            L.money(F.coalesce(F.sum(F.when(amt < 0, amt)), L.zero())).alias("withdrawals"),
            L.money(F.sum(amt)).alias("net"),
            F.count(F.lit(1)).cast("bigint").alias("n_tx"),
        )
    )


def daily_running_balance(ledger: Ledger) -> DataFrame:
    """Running balance of each keyed checking group at the end of each active day."""
    groups = _keyed_groups(
        ledger.checking.select("account_guid", L.money(F.col("starting_balance")).alias("starting_balance")),
        "starting_balance",
    )
    daily = (
        _dated(ledger.transactions)
        .groupBy("account_guid", "post_date")
        .agg(F.sum("transaction_amount").alias("day_amount"))
    )
    w = (
        Window.partitionBy("account_guid", "starting_balance")
        .orderBy("post_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        daily.join(groups, "account_guid")
        .withColumn("to_date", F.sum("day_amount").over(w))
        .select(
            "account_guid",
            "starting_balance",
            "post_date",
            L.money(F.col("day_amount")).alias("day_amount"),
            L.money(F.col("starting_balance") + F.col("n_rows") * F.col("to_date")).alias("balance"),
        )
    )


def monthly_statements(ledger: Ledger) -> DataFrame:
    """Monthly statement lines of every keyed checking group, for each month with activity.

    opening_balance = start + n_rows * (amounts posted before the month); deposits and
    withdrawals are the month's positive and negative amounts times n_rows (repeated
    checking rows multiply activity, as everywhere in the ledger); closing_balance =
    opening + deposits + withdrawals.  Transactions are reduced to one row per account and
    month before the join, and the running sum runs over one account's months only.
    """
    groups = _keyed_groups(
        ledger.checking.select("account_guid", L.money(F.col("starting_balance")).alias("starting_balance")),
        "starting_balance",
    )
    amt = F.col("transaction_amount")
    monthly = (
        _dated(ledger.transactions)
        .groupBy("account_guid", F.trunc("post_date", "month").alias("month"))
        .agg(
            F.coalesce(F.sum(F.when(amt > 0, amt)), L.zero()).alias("dep"),
            F.coalesce(F.sum(F.when(amt < 0, amt)), L.zero()).alias("wd"),
        )
    )
    before = (
        Window.partitionBy("account_guid", "starting_balance")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n = F.col("n_rows")
    return (
        monthly.join(groups, "account_guid")
        .withColumn("prior", F.coalesce(F.sum(F.col("dep") + F.col("wd")).over(before), L.zero()))
        .select(
            "account_guid",
            "starting_balance",
            "month",
            L.money(F.col("starting_balance") + n * F.col("prior")).alias("opening_balance"),
            L.money(n * F.col("dep")).alias("deposits"),
            L.money(n * F.col("wd")).alias("withdrawals"),
            L.money(F.col("starting_balance") + n * (F.col("prior") + F.col("dep") + F.col("wd"))).alias(
                "closing_balance"
            ),
        )
    )


def member_statement(
    ledger: Ledger, first_month: dt.date = SPAN_FIRST_MONTH, last_month: dt.date = SPAN_LAST_MONTH
) -> DataFrame:
    """Monthly statement of every member over all checking groups they own, idle months included.

    One row per owner and month from ``first_month`` to ``last_month``.  Amounts posted earlier are part of
    the first opening balance, later ones are left out, and each closing balance is the next month's
    opening balance.  Joint accounts count in full for each owner; repeated checking rows multiply
    activity, and repeated members or ownership rows change nothing.  Transactions are reduced to one row
    per account and month before they meet the owners, so a window holds one member's months only.
    Idle months are filled in last, from the active month before, so they are never grouped or sorted.
    """
    first, last = F.lit(first_month), F.lit(last_month)
    amount = F.col("transaction_amount")
    accounts = (
        _keyed_groups(ledger.checking.select("account_guid", L.money(F.col("starting_balance")).alias("start")), "start")
        .groupBy("account_guid")
        .agg(F.sum("start").alias("start"), F.sum("n_rows").alias("n_rows"))
    )
    owners = (
        ledger.accounts.select("account_guid", "member_guid").distinct()
        .join(ledger.members.select("member_guid"), "member_guid", "left_semi")
    )
    month = F.trunc("post_date", "month")
    monthly = (
        _dated(ledger.transactions)
        .where(month <= last)
        .groupBy("account_guid", F.greatest(month, first).alias("month"))
        .agg(
            F.sum(F.when(month < first, amount)).alias("earlier"),
            F.sum(F.when((month >= first) & (amount > 0), amount)).alias("deposits"),
            F.sum(F.when((month >= first) & (amount < 0), amount)).alias("withdrawals"),
        )
    )
    owned = accounts.join(owners, "account_guid")
    starts = owned.groupBy("member_guid").agg(F.sum("start").alias("start")).select(
        "member_guid", first.alias("month"), F.col("start").alias("carried"), L.zero().alias("deposits"), L.zero().alias("withdrawals"),
    )
    moved = owned.join(monthly, "account_guid").select(
        "member_guid", "month", *[
            L.money(F.col("n_rows") * F.col(c)).alias(name)
            for c, name in (("earlier", "carried"), ("deposits", "deposits"), ("withdrawals", "withdrawals"))
        ]
    )
    lines = starts.unionByName(moved).groupBy("member_guid", "month").agg(
        *[F.coalesce(F.sum(c), L.zero()).alias(c) for c in ("carried", "deposits", "withdrawals")]
    )
    by_member = Window.partitionBy("member_guid").orderBy("month")
    to_date = F.sum(F.col("carried") + F.col("deposits") + F.col("withdrawals")).over(by_member)
    until = F.coalesce(F.date_sub(F.lead("month").over(by_member), 1), last)
    months = lines.select("*", to_date.alias("closing"), until.alias("until")).select(
        "member_guid", "closing", F.col("month").alias("active"), "deposits", "withdrawals",
        F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month"),
    )
    deposits, withdrawals = [F.when(F.col("month") == F.col("active"), F.col(c)).otherwise(L.zero()) for c in ("deposits", "withdrawals")]
    return months.select(
        "member_guid", "month",
        L.money(F.col("closing") - deposits - withdrawals).alias("opening_balance"),
        L.money(deposits).alias("deposits"),
        L.money(withdrawals).alias("withdrawals"),
        L.money(F.col("closing")).alias("closing_balance"),
    )


def first_overdraft_date(ledger: Ledger) -> DataFrame:
    """Checking groups that started negative or whose running balance ever went negative."""
    groups = _keyed_groups(
        ledger.checking.select("account_guid", L.money(F.col("starting_balance")).alias("starting_balance")),
        "starting_balance",
    ).select("account_guid", "starting_balance")
    first = (
        daily_running_balance(ledger)
        .groupBy("account_guid", "starting_balance")
        .agg(F.min(F.when(F.col("balance") < 0, F.col("post_date"))).alias("first_date"))
    )
    return (
        groups.join(first, ["account_guid", "starting_balance"], "left")
        .select(
            "account_guid",
            "starting_balance",
            (F.col("starting_balance") < 0).alias("negative_at_start"),
            "first_date",
        )
        .where(F.col("negative_at_start") | F.col("first_date").isNotNull())
    )


def assets_by_month(
    ledger: Ledger, first_month: dt.date = SPAN_FIRST_MONTH, last_month: dt.date = SPAN_LAST_MONTH
) -> DataFrame:
    """Total assets as of the last day of every month from ``first_month`` to ``last_month``.

    total(D) = sum(checking group starts) - sum(loan group starts) + sum over accounts of
    w(a) * (amounts of a posted on or before D), where w(a) counts the keyed checking and
    loan rows of a.  Starts are booked in the first month, each account's monthly amounts in
    their month (earlier months folded into the first), and a cumulative sum over the
    bounded month spine gives every month-end value.
    """
    spark = ledger.transactions.sparkSession
    chk = _keyed_groups(ledger.checking.select("account_guid", L.money(F.col("starting_balance")).alias("s")), "s")
    lon = _keyed_groups(ledger.loans.select("account_guid", L.money(F.col("starting_debt")).alias("s")), "s")
    starts = chk.select(F.col("s").alias("v")).unionByName(lon.select((-F.col("s")).alias("v")))
    weights = (
        chk.select("account_guid", "n_rows").unionByName(lon.select("account_guid", "n_rows"))
        .groupBy("account_guid")
        .agg(F.sum("n_rows").alias("w"))
    )
    first, last = F.lit(first_month), F.lit(last_month)
    monthly = (
        _dated(ledger.transactions)
        .withColumn("month", F.greatest(F.trunc("post_date", "month"), first))
        .where(F.col("month") <= last)
        .groupBy("account_guid", "month")
        .agg(F.sum("transaction_amount").alias("amount"))
        .join(weights, "account_guid")
        .select("month", (F.col("w") * F.col("amount")).alias("v"))
    )
    contributions = (
        starts.select(first.alias("month"), "v")
        .unionByName(monthly)
        .groupBy("month")
        .agg(F.sum("v").alias("v"))
    )
    spine = spark.range(1).select(
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    # The spine holds one row per month of a fixed span, so a single ordered window is bounded.
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spine.join(contributions, "month", "left").select(
        "month", L.money(F.coalesce(F.sum("v").over(w), L.zero())).alias("total_assets")
    )


def balance_as_of_sql(as_of: dt.date) -> str:
    d = as_of.isoformat()
    return f"""
WITH paid AS (
  SELECT account_guid, SUM(transaction_amount) AS s FROM transactions
  WHERE account_guid IS NOT NULL AND transaction_amount IS NOT NULL
    AND post_date IS NOT NULL AND post_date <= DATE '{d}'
  GROUP BY account_guid),
g AS (
  SELECT 'checking' AS product, account_guid, starting_balance AS start, COUNT(*) AS n
  FROM checking WHERE account_guid IS NOT NULL AND starting_balance IS NOT NULL GROUP BY 2, 3
  UNION ALL
  SELECT 'loan', account_guid, starting_debt, COUNT(*)
  FROM loans WHERE account_guid IS NOT NULL AND starting_debt IS NOT NULL GROUP BY 2, 3)
SELECT g.product, g.account_guid, CAST(g.start AS DECIMAL(38,2)) AS starting_value,
       CAST(CASE WHEN g.product = 'checking' THEN g.start + g.n * COALESCE(paid.s, 0)
                 ELSE g.start - g.n * COALESCE(paid.s, 0) END AS DECIMAL(38,2)) AS value
FROM g LEFT JOIN paid ON paid.account_guid = g.account_guid
"""


MONTHLY_ACCOUNT_ACTIVITY_SQL = """
SELECT account_guid, CAST(date_trunc('month', post_date) AS DATE) AS month,
       CAST(COALESCE(SUM(transaction_amount) FILTER (WHERE transaction_amount > 0), 0) AS DECIMAL(38,2)) AS deposits,
       CAST(COALESCE(SUM(transaction_amount) FILTER (WHERE transaction_amount < 0), 0) AS DECIMAL(38,2)) AS withdrawals,
       CAST(SUM(transaction_amount) AS DECIMAL(38,2)) AS net,
       CAST(COUNT(*) AS BIGINT) AS n_tx
FROM transactions
WHERE account_guid IS NOT NULL AND post_date IS NOT NULL AND transaction_amount IS NOT NULL
GROUP BY 1, 2
"""

DAILY_RUNNING_BALANCE_SQL = """
WITH g AS (
  SELECT account_guid, starting_balance, COUNT(*) AS n FROM checking
  WHERE account_guid IS NOT NULL AND starting_balance IS NOT NULL GROUP BY 1, 2),
d AS (
  SELECT account_guid, post_date, SUM(transaction_amount) AS day_amount FROM transactions
  WHERE account_guid IS NOT NULL AND post_date IS NOT NULL AND transaction_amount IS NOT NULL
  GROUP BY 1, 2)
SELECT g.account_guid, CAST(g.starting_balance AS DECIMAL(38,2)) AS starting_balance, d.post_date,
       CAST(d.day_amount AS DECIMAL(38,2)) AS day_amount,
       CAST(g.starting_balance + g.n * (SELECT SUM(d2.day_amount) FROM d d2
                                        WHERE d2.account_guid = d.account_guid AND d2.post_date <= d.post_date)
            AS DECIMAL(38,2)) AS balance
FROM g JOIN d ON d.account_guid = g.account_guid
"""

FIRST_OVERDRAFT_DATE_SQL = (
    """
WITH r AS ("""
    + DAILY_RUNNING_BALANCE_SQL
    + """),
g AS (
  SELECT DISTINCT account_guid, starting_balance FROM checking
  WHERE account_guid IS NOT NULL AND starting_balance IS NOT NULL),
f AS (
  SELECT account_guid, starting_balance, MIN(post_date) AS first_date FROM r
  WHERE balance < 0 GROUP BY 1, 2)
SELECT g.account_guid, CAST(g.starting_balance AS DECIMAL(38,2)) AS starting_balance,
       g.starting_balance < 0 AS negative_at_start, f.first_date
FROM g LEFT JOIN f ON f.account_guid = g.account_guid AND f.starting_balance = g.starting_balance
WHERE g.starting_balance < 0 OR f.first_date IS NOT NULL
"""
)

ASSETS_BY_MONTH_SQL = (
    """
WITH months AS (
  SELECT CAST(m AS DATE) AS month, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end
  FROM range(DATE '2023-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(m)),
g AS (
  SELECT 'checking' AS product, account_guid, starting_balance AS start, COUNT(*) AS n
  FROM checking WHERE account_guid IS NOT NULL AND starting_balance IS NOT NULL GROUP BY 2, 3
  UNION ALL
  SELECT 'loan', account_guid, starting_debt, COUNT(*)
  FROM loans WHERE account_guid IS NOT NULL AND starting_debt IS NOT NULL GROUP BY 2, 3),
t AS (
  SELECT account_guid, post_date, transaction_amount FROM transactions
  WHERE account_guid IS NOT NULL AND post_date IS NOT NULL AND transaction_amount IS NOT NULL),
v AS (
  SELECT months.month, g.product, g.start, g.n,
         (SELECT COALESCE(SUM(t.transaction_amount), 0) FROM t
          WHERE t.account_guid = g.account_guid AND t.post_date <= months.month_end) AS paid
  FROM months, g)
SELECT month,
       CAST(COALESCE(SUM(CASE WHEN product = 'checking' THEN start + n * paid ELSE -(start - n * paid) END), 0)
            AS DECIMAL(38,2)) AS total_assets
FROM v GROUP BY month
"""
)

MONTHLY_STATEMENTS_SQL = """
WITH g AS (
  SELECT account_guid, starting_balance, COUNT(*) AS n FROM checking
  WHERE account_guid IS NOT NULL AND starting_balance IS NOT NULL GROUP BY 1, 2),
t AS (
  SELECT account_guid, CAST(date_trunc('month', post_date) AS DATE) AS month, transaction_amount AS a
  FROM transactions
  WHERE account_guid IS NOT NULL AND post_date IS NOT NULL AND transaction_amount IS NOT NULL),
m AS (
  SELECT account_guid, month,
         COALESCE(SUM(a) FILTER (WHERE a > 0), 0) AS dep, COALESCE(SUM(a) FILTER (WHERE a < 0), 0) AS wd
  FROM t GROUP BY 1, 2)
SELECT g.account_guid, CAST(g.starting_balance AS DECIMAL(38,2)) AS starting_balance, m.month,
       CAST(g.starting_balance + g.n * COALESCE((SELECT SUM(t.a) FROM t
            WHERE t.account_guid = m.account_guid AND t.month < m.month), 0) AS DECIMAL(38,2)) AS opening_balance,
       CAST(g.n * m.dep AS DECIMAL(38,2)) AS deposits,
       CAST(g.n * m.wd AS DECIMAL(38,2)) AS withdrawals,
       CAST(g.starting_balance + g.n * (SELECT SUM(t.a) FROM t
            WHERE t.account_guid = m.account_guid AND t.month <= m.month) AS DECIMAL(38,2)) AS closing_balance
FROM g JOIN m ON m.account_guid = g.account_guid
"""


MEMBER_STATEMENT_SQL = """
WITH g AS (
  SELECT account_guid, starting_balance AS start, COUNT(*) AS n FROM checking
  WHERE account_guid IS NOT NULL AND starting_balance IS NOT NULL GROUP BY 1, 2),
o AS (
  SELECT DISTINCT member_guid, account_guid FROM accounts
  WHERE member_guid IN (SELECT member_guid FROM members WHERE member_guid IS NOT NULL)),
held AS (SELECT o.member_guid, SUM(g.start) AS start FROM g JOIN o USING (account_guid) GROUP BY 1),
t AS (
  SELECT o.member_guid, date_trunc('month', x.post_date) AS month, g.n * x.transaction_amount AS a
  FROM transactions x JOIN g USING (account_guid) JOIN o USING (account_guid)
  WHERE x.post_date IS NOT NULL AND x.transaction_amount IS NOT NULL),
m AS (
  SELECT member_guid, month, COALESCE(SUM(a) FILTER (WHERE a > 0), 0) AS dep, COALESCE(SUM(a) FILTER (WHERE a < 0), 0) AS wd
  FROM t GROUP BY 1, 2),
spine AS (SELECT CAST(r AS DATE) AS month FROM range(DATE '2023-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) s(r)),
lines AS (
  SELECT held.member_guid, spine.month, held.start, COALESCE(m.dep, 0) AS dep, COALESCE(m.wd, 0) AS wd,
         COALESCE((SELECT SUM(e.dep + e.wd) FROM m e WHERE e.member_guid = held.member_guid AND e.month < spine.month), 0) AS prior
  FROM held CROSS JOIN spine LEFT JOIN m ON m.member_guid = held.member_guid AND m.month = spine.month)
SELECT member_guid, month, CAST(start + prior AS DECIMAL(38,2)) AS opening_balance, CAST(dep AS DECIMAL(38,2)) AS deposits,
       CAST(wd AS DECIMAL(38,2)) AS withdrawals, CAST(start + prior + dep + wd AS DECIMAL(38,2)) AS closing_balance
FROM lines
"""


def delinquency_aging_sql(as_of: dt.date) -> str:
    """Each group's history is joined in full, day by day, and searched for the last day at zero or above."""
    return f"""
WITH tx AS (
  SELECT account_guid, post_date, transaction_amount AS amount FROM transactions
  WHERE transaction_amount IS NOT NULL AND post_date <= DATE '{as_of}'),
groups AS (
  SELECT 'checking' AS product, account_guid, starting_balance AS start, count(*) AS n, 1 AS sign FROM checking
  WHERE account_guid IS NOT NULL AND starting_balance IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'loan', account_guid, starting_debt, count(*), -1 FROM loans
  WHERE account_guid IS NOT NULL AND starting_debt IS NOT NULL GROUP BY ALL),
days AS (
  SELECT g.*, t.post_date,
         start + sign * n * sum(sum(t.amount)) OVER (PARTITION BY product, g.account_guid, start ORDER BY t.post_date) AS value
  FROM groups g JOIN tx t ON t.account_guid = g.account_guid
  GROUP BY product, g.account_guid, start, n, sign, t.post_date),
due AS (
  SELECT g.product, g.account_guid, g.start,
         g.start + g.sign * g.n * coalesce((SELECT sum(amount) FROM tx t WHERE t.account_guid = g.account_guid), 0) AS value
  FROM groups g),
good AS (SELECT product, account_guid, start, max(post_date) AS day FROM days WHERE value >= 0 GROUP BY ALL),
run AS (
  SELECT d.product, d.account_guid, d.start, min(d.post_date) AS since
  FROM days d LEFT JOIN good g USING (product, account_guid, start)
  WHERE (g.day IS NULL AND d.start >= 0) OR d.post_date > g.day GROUP BY ALL),
aged AS (
  SELECT due.*, CASE WHEN product = 'checking' THEN run.since
                     ELSE (SELECT max(post_date) FROM tx t WHERE t.account_guid = due.account_guid AND amount > 0) END AS since
  FROM due LEFT JOIN run USING (product, account_guid, start))
SELECT product, account_guid, start AS starting_value, CAST(abs(value) AS DECIMAL(38,2)) AS amount_due, since,
       CAST(date_diff('day', since, DATE '{as_of}') AS INTEGER) AS days
FROM aged WHERE (product = 'checking' AND value < 0) OR (product = 'loan' AND value > 0)
"""
