"""Fleet reports over predicted remaining life of the current readings.

Input: current readings with ``RUL_pred``. The snapshot of an engine is its
reading with the largest cycle (a keyed aggregate). Reports: prediction
bands per reading, failure dates per scoring request, per-fleet KPIs and the
engines closest to failure per fleet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.config import FEED_KEYS
from wearcast.operators import reports as REP


def with_band(scored: DataFrame) -> DataFrame:
    band = REP.prediction_band("RUL_pred")
    return scored.select(*FEED_KEYS, "cycle", "RUL_pred", band["RUL_lower"].alias("RUL_lower"),
                         band["RUL_upper"].alias("RUL_upper"))


def engine_snapshot(scored: DataFrame) -> DataFrame:
    """Per (fleet, unit): cycle and RUL_pred of its latest reading."""
    return REP.latest_per_key(scored, FEED_KEYS, "cycle", ["RUL_pred"])


def unit_snapshot(scored: DataFrame) -> DataFrame:
    """Per unit number (fleet ignored): cycle and RUL_pred of its latest reading."""
    return REP.latest_per_key(scored, ["unit"], "cycle", ["RUL_pred"])


def request_failure_dates(scored: DataFrame, requests: DataFrame) -> DataFrame:
    """Per scoring request: the engine's latest prediction and its failure date.

    The anchor is the request's ``as_of`` date, else the date it was made;
    ``days_per_cycle`` defaults to 1. Units without readings get NULLs.
    """
    snap = unit_snapshot(scored)
    joined = requests.join(snap, "unit", "left")
    days = REP.days_to_failure("RUL_pred")
    anchor = F.coalesce(F.col("as_of"), F.to_date("requested_at"))
    return joined.select("request_id", "unit", "cycle", "RUL_pred", days.alias("Days_to_Failure"),
                         REP.failure_date(days, anchor, F.col("days_per_cycle")).alias("Failure_Date"))


def fleet_kpis(scored: DataFrame) -> DataFrame:
    return REP.fleet_kpis(engine_snapshot(scored))


def risk_ranking(scored: DataFrame, k: int = 5, anchor: dt.date = dt.date(2027, 1, 1)) -> DataFrame:
    return REP.risk_ranking(engine_snapshot(scored), k, anchor=anchor)
