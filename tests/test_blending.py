"""Blending, metrics, reports, saved weight documents and model routing."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from wearcast.operators import reports as REP
from wearcast.plans.fleet_reports import request_failure_dates


def test_band_and_failure_date(spark):
    df = spark.createDataFrame([(10.0,), (-30.0,)], "RUL_pred double")
    band = REP.prediction_band()
    got = [(r[0], round(r[1], 6)) for r in df.select(band["RUL_lower"], band["RUL_upper"]).collect()]
    assert got == [(0.0, 33.52), (0.0, -6.48)]
    scored = spark.createDataFrame([("FD001", 5, 3, 10.9)], "fleet string, unit bigint, cycle bigint, RUL_pred double")
    reqs = spark.createDataFrame([(1, 5, dt.date(2024, 1, 1), 2.0, dt.datetime(2023, 12, 30)),
                                  (2, 9, None, None, dt.datetime(2024, 3, 1, 5))],
                                 "request_id bigint, unit bigint, as_of date, days_per_cycle double, "
                                 "requested_at timestamp_ntz")
    out = {r["request_id"]: r for r in request_failure_dates(scored, reqs).collect()}
    assert out[1]["Days_to_Failure"] == 10.9 and out[1]["Failure_Date"] == dt.date(2024, 1, 22)
    assert out[2]["RUL_pred"] is None and out[2]["Failure_Date"] is None


def test_top_k_per_fleet(spark):
    snap = spark.createDataFrame([("F", u, 1, float(100 - u % 7)) for u in range(1, 400)],
                                 "fleet string, unit bigint, cycle bigint, RUL_pred double")
    top = REP.risk_ranking(snap, 5).orderBy("rank").collect()
    assert [r["unit"] for r in top] == [6, 13, 20, 27, 34]
