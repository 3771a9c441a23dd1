"""Fleet reports: latest snapshot, prediction bands, failure dates, KPIs, rankings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.config import ALERT_CYCLES, BAND_SIGMA, BAND_Z, FEED_KEYS


def latest_per_key(df: DataFrame, keys: list[str], order: str, payload: list[str]) -> DataFrame:
    """Row with the largest ``order`` per key, as a keyed aggregate (map-side combined)."""
    top = F.max_by(F.struct(*[F.col(c) for c in payload]), F.col(order)).alias("_m")
    out = df.groupBy(*keys).agg(F.max(order).alias(order), top)
    return out.select(*keys, order, *[F.col(f"_m.{c}").alias(c) for c in payload])


def prediction_band(pred: str = "RUL_pred", sigma: float = BAND_SIGMA, z: float = BAND_Z) -> dict[str, Column]:
    """RUL_lower = max(pred - z*sigma, 0), RUL_upper = pred + z*sigma (not clipped)."""
    half = z * sigma
    p = F.col(pred)
    lower = F.when(p.isNull(), F.lit(None).cast("double")).when(p - half < 0, F.lit(0.0)).otherwise(p - half)
    return {"RUL_lower": lower, "RUL_upper": p + F.lit(half)}


def days_to_failure(pred: str = "RUL_pred") -> Column:
    """Predicted remaining life, floored at 0, still in cycles."""
    p = F.col(pred)
    return F.when(p.isNull(), F.lit(None).cast("double")).when(p < 0, F.lit(0.0)).otherwise(p)


def failure_date(days: Column, anchor: Column, days_per_cycle: Column | None = None) -> Column:
    """anchor + floor(days * days_per_cycle) whole days."""
    k = F.lit(1.0) if days_per_cycle is None else F.coalesce(days_per_cycle, F.lit(1.0))
    return F.date_add(anchor, F.floor(days * k).cast("int"))


def alert_flag(c: Column, threshold: float = ALERT_CYCLES) -> Column:
    """1 when the remaining life is at most ``threshold``, else 0 (NULL gives 0)."""
    return F.when(c <= threshold, F.lit(1)).otherwise(F.lit(0))


def fleet_kpis(snapshot: DataFrame, pred: str = "RUL_pred", threshold: float = ALERT_CYCLES) -> DataFrame:
    """Per fleet over one snapshot per engine: count, mean and least prediction, alerts."""
    out = snapshot.groupBy("fleet").agg(
        F.count(F.lit(1)).alias("units"),
        F.avg(pred).alias("mean_pred"),
        F.min(pred).alias("min_pred"),
        F.count_if(F.col(pred) <= threshold).alias("n_alert"))
    return out.withColumn("share_alert", F.col("n_alert") / F.col("units"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank: str = "rank", salt_buckets: int = 64, salt_on: str = "unit") -> DataFrame:
    """The first ``k`` rows per group in ``order``, ranked 1..k.

    Two rounds: first the top k within (group, hash bucket of ``salt_on``), so a
    huge group is cut into many small window partitions, then the final
    ranking over at most k * salt_buckets candidates per group.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_on)), F.lit(salt_buckets)))
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    ranked = candidates.withColumn(rank, F.row_number().over(final).cast("int")).where(F.col(rank) <= k)
    return ranked.drop("_salt", "_r")


def risk_ranking(snapshot: DataFrame, k: int = 5, pred: str = "RUL_pred",
                 anchor: dt.date = dt.date(2027, 1, 1)) -> DataFrame:
    """Per fleet the ``k`` engines with least predicted life (ties by unit), with band and date."""
    top = top_k_per_group(snapshot, ["fleet"], [F.col(pred).asc_nulls_last(), F.col("unit")], k)
    band = prediction_band(pred)
    date = failure_date(days_to_failure(pred), F.lit(anchor))
    return top.select("fleet", "rank", "unit", "cycle", pred, band["RUL_lower"].alias("RUL_lower"),
                      band["RUL_upper"].alias("RUL_upper"), date.alias("Failure_Date"))


def request_counts(requests: DataFrame) -> DataFrame:
    """Number of scoring requests per unit (retries count)."""
    return requests.groupBy("unit").agg(F.count(F.lit(1)).alias("n_requests"))


def unit_drilldown(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Readings of every requested unit with its request count (each reading once)."""
    return readings.join(request_counts(requests), "unit").select(
        *FEED_KEYS, *[c for c in readings.columns if c not in (*FEED_KEYS,)], "n_requests")
