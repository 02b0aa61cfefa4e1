"""How likely checking accounts are to become overdrawn soon.

The ledger's own past teaches the model: each account's state at several earlier dates, and whether its balance
fell below zero within the time after.  A logistic regression on the balance, the number of active days and the usual
size of a day's change then gives the risk from today's state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.context import materialize
from ledgerloom.operators import ledger as L
from ledgerloom.operators.history import SPAN_FIRST_MONTH
from ledgerloom.sources.tables import Ledger

#: Earlier dates to learn from, each one horizon before the next.
PAST_DATES = 4


def _states(ledger: Ledger, dates: list[dt.date], horizon: int) -> DataFrame:
    """Each checking group at each date: ``value``, ``active_days``, ``squares`` and ``lowest`` in the time after.

    Transactions are reduced to one row per account and day first; the window holds the days of one account.
    """
    daily = (
        ledger.transactions.where("account_guid is not null and transaction_amount is not null")
        .where(F.col("post_date") <= F.lit(max(dates)))
        .groupBy("account_guid", "post_date").agg(F.sum("transaction_amount").alias("amount"))
        .withColumn("so_far", F.sum("amount").over(Window.partitionBy("account_guid").orderBy("post_date")))
    )

    def state(date: dt.date) -> Column:
        day, past = F.col("post_date"), F.col("post_date") <= F.lit(date)
        after = (day > F.lit(date)) & (day <= F.lit(date + dt.timedelta(days=horizon)))
        return F.struct(
            F.lit(date).alias("date"),
            F.sum(F.when(past, F.col("amount"))).alias("moved"),
            F.count_if(past).alias("active_days"),
            F.sum(F.when(past, F.pow(F.col("amount").cast("double"), 2.0))).alias("squares"),
            F.min(F.when(after, F.col("so_far"))).alias("lowest"),
        )

    accounts = daily.groupBy("account_guid").agg(F.array(*[state(d) for d in dates]).alias("states"))
    groups = (
        ledger.checking.where("account_guid is not null and starting_balance is not null")
        .groupBy("account_guid", L.money(F.col("starting_balance")).alias("starting_balance")).agg(F.count(F.lit(1)).alias("n_rows"))
    )
    # Accounts without transactions have a state too: their starting balance.
    idle = F.array(*[F.struct(F.lit(d).alias("date")) for d in dates])
    rows = groups.join(accounts, "account_guid", "left").select(
        "account_guid", "starting_balance", "n_rows", "states", F.posexplode(idle).alias("place", "idle")
    ).withColumn("state", F.get("states", F.col("place")))
    start, n = F.col("starting_balance"), F.col("n_rows")
    return rows.select(
        "account_guid", "starting_balance", "n_rows", "idle.date",
        L.money(start + n * F.coalesce("state.moved", L.zero())).alias("value"),
        F.coalesce("state.active_days", F.lit(0)).alias("active_days"), F.coalesce("state.squares", F.lit(0.0)).alias("squares"),
        L.money(start + n * F.col("state.lowest")).alias("lowest"),
    )


def _features() -> Column:
    """The logarithms of balance, active days a year and usual change of a day, with their products."""
    years = F.greatest(F.date_diff("date", F.lit(SPAN_FIRST_MONTH)), F.lit(1)) / 365.0
    balance = F.log1p(F.col("value").cast("double"))
    activity = F.log1p(F.col("active_days") / years)
    change = F.log1p(F.col("n_rows") * F.sqrt(F.col("squares") / F.greatest("active_days", F.lit(1))))
    single = [balance, activity, change]
    products = [a * b for i, a in enumerate(single) for b in single[i:]]
    return array_to_vector(F.array(*single, *products))


def overdraft_forecast(ledger: Ledger, as_of: dt.date, horizon: int, work_dir: str) -> DataFrame:
    """The risk of every checking group that is not overdrawn on ``as_of`` to be so on a day of the ``horizon`` days after.

    Returns ``account_guid``, ``starting_balance``, ``balance`` and ``risk`` from 0 to 1.  Only transactions posted
    up to ``as_of`` are used; rows without an account, a starting balance, an amount or a date are ignored.  If no group
    had a balance of zero or more at the earlier dates, nothing can be learned and every risk is 0.5.
    """
    dates = [as_of - dt.timedelta(days=horizon * i) for i in range(PAST_DATES + 1)]
    states = materialize(_states(ledger, dates, horizon).where("value >= 0"), f"{work_dir}/states")
    states = states.withColumn("features", _features())
    past = states.where(F.col("date") < F.lit(as_of)).withColumn("label", F.coalesce(F.col("lowest") < 0, F.lit(False)).cast("double"))
    today = states.where(F.col("date") == F.lit(as_of))
    risk = F.lit(0.5)
    if not past.isEmpty():
        # A fitted model holds its training summary, and with it the session, which cannot always be sent to
        # tasks: not once rows were observed in it.  A model read back holds its coefficients only.
        LogisticRegression(regParam=1e-5, maxIter=200).fit(past).write().overwrite().save(f"{work_dir}/model")
        today = LogisticRegressionModel.load(f"{work_dir}/model").transform(today)
        risk = F.get(vector_to_array("probability"), F.lit(1))
    return today.select("account_guid", "starting_balance", F.col("value").alias("balance"), risk.alias("risk"))
