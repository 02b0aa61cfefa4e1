"""Overdraft risks, judged by what happened after the forecast."""

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ledgerloom.operators import forecast, history
from ledgerloom.plans import jobs
from ledgerloom.sources.tables import read_ledger
from tests.conftest import data_root
from tests.test_ledger_rules import make_ledger

DAY = dt.date(2024, 12, 31)


def test_risks_meet_what_happened(spark):
    folder = os.path.join(data_root(), "sf0.1")
    ledger, day = read_ledger(spark, folder), jobs.FORECAST_DATE
    later = history.daily_running_balance(ledger).where(
        (F.col("post_date") > F.lit(day)) & (F.col("post_date") <= F.lit(day + dt.timedelta(days=jobs.FORECAST_DAYS))))
    keys = ["account_guid", "starting_balance"]
    fell = later.where("balance < 0").select(*keys, F.lit(1).alias("fell")).distinct()
    rows = jobs.overdraft_forecast_job(spark, folder).join(fell, keys, "left").select("risk", "fell").toPandas()
    happened = rows["fell"].notna().to_numpy()
    n = happened.sum()
    ranks = rows["risk"].rank().to_numpy()
    assert n >= 100 and rows["risk"].between(0, 1).all()
    assert (ranks[happened].sum() - n * (n + 1) / 2) / (n * (len(rows) - n)) >= 0.9
    assert 0.7 * n <= rows["risk"].sum() <= 1.3 * n


def test_later_rows_change_nothing(spark, sf001, tmp_path):
    ledger = read_ledger(spark, sf001)
    cut = type(ledger)(**{**vars(ledger), "transactions": ledger.transactions.where(F.col("post_date") <= F.lit(DAY))})
    found = [
        forecast.overdraft_forecast(part, DAY, 92, f"{tmp_path}/{i}").toPandas().sort_values(["account_guid", "starting_balance"])
        for i, part in enumerate((ledger, cut))
    ]
    assert list(found[0]["balance"]) == list(found[1]["balance"])
    np.testing.assert_allclose(found[0]["risk"], found[1]["risk"], atol=1e-6)
    value = history.balance_as_of(ledger, DAY).where("product = 'checking' and value >= 0")
    want = value.select("account_guid", F.col("starting_value").alias("starting_balance"), F.col("value").alias("balance"))
    pd.testing.assert_frame_equal(
        found[0].drop(columns="risk").reset_index(drop=True),
        want.toPandas().sort_values(["account_guid", "starting_balance"]).reset_index(drop=True))


@pytest.mark.parametrize("checking, risk", [([("idle", 5), (None, 1), ("unknown", None)], 0), ([("saved", -5)], 0.5), ([], None)])
def test_little_to_learn_from(spark, tmp_path, checking, risk):
    ledger = make_ledger(spark, [], [], checking, [], [("saved", 9, DAY), ("saved", None, DAY), (None, 1, DAY), ("saved", -99, None)])
    rows = forecast.overdraft_forecast(ledger, DAY, 92, f"{tmp_path}/work").collect()
    assert [r.risk for r in rows] == ([] if risk is None else [pytest.approx(risk, abs=1e-6)])
    assert all(r.balance == Decimal({"idle": 5, "saved": 4}[r.account_guid]) for r in rows)


def test_forecast_in_a_session_that_observed_rows(spark, tmp_path):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    ledger = make_ledger(spark, [], [], [("idle", 5)], [], [])
    assert [r.balance for r in forecast.overdraft_forecast(ledger, DAY, 92, f"{tmp_path}/work").collect()] == [Decimal(5)]
