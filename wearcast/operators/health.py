"""Health indices: unscaled key-sensor mean, principal-component score, min-max index.

Fitted state (per-group means and loadings, global extremes) is a small
aggregate: one row per fitted group. Covariances come from one keyed
aggregate with map-side partial sums; the 8x8 eigen problem of each group is
solved in a grouped pandas function over that aggregate, so nothing of the
readings reaches the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearcast.config import KEY_SENSORS, SENSORS
from wearcast.functions import null_safe_join, safe_div

# Added to a sensor's range so a constant sensor scales to 0 instead of 0/0.
MINMAX_EPS = 1e-6


def health_mean(sensors: list[str] = KEY_SENSORS) -> Column:
    """Row mean of the non-NULL key sensors; NULL when all are NULL."""
    total = sum((F.coalesce(F.col(s), F.lit(0.0)) for s in sensors), F.lit(0.0))
    count = sum((F.col(s).isNotNull().cast("int") for s in sensors), F.lit(0))
    return safe_div(total, count.cast("double"))


def complete(sensors: list[str] = KEY_SENSORS) -> Column:
    out = F.lit(True)
    for s in sensors:
        out = out & F.col(s).isNotNull()
    return out


def _pca_schema(group: list[str], source: DataFrame, sensors: list[str]) -> T.StructType:
    fields = [source.schema[g] for g in group]
    fields += [T.StructField(f"_mu_{s}", T.DoubleType()) for s in sensors]
    fields += [T.StructField(f"_v_{s}", T.DoubleType()) for s in sensors]
    fields.append(T.StructField("_eig", T.DoubleType()))
    return T.StructType(fields)


def fit_pca(df: DataFrame, group: list[str], sensors: list[str] = KEY_SENSORS) -> DataFrame:
    """Per group: means, unit top eigenvector of the population covariance, eigenvalue.

    Rows with a NULL key sensor are left out. The eigenvector's sign is fixed
    so that its largest-magnitude loading is positive.
    """
    rows = df.where(complete(sensors))
    aggs = [F.avg(s).alias(f"_mu_{s}") for s in sensors]
    pairs = [(a, b) for i, a in enumerate(sensors) for b in sensors[i:]]
    aggs += [F.covar_pop(a, b).alias(f"_c_{a}_{b}") for a, b in pairs]
    moments = rows.groupBy(*group).agg(*aggs)
    k = len(sensors)
    index = {s: i for i, s in enumerate(sensors)}

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = pdf[[*group, *[f"_mu_{s}" for s in sensors]]].copy()
        vecs, eigs = [], []
        for _, row in pdf.iterrows():
            cov = np.zeros((k, k))
            for a, b in pairs:
                cov[index[a], index[b]] = cov[index[b], index[a]] = row[f"_c_{a}_{b}"]
            vals, vectors = np.linalg.eigh(cov)
            v = vectors[:, -1]
            if v[np.argmax(np.abs(v))] < 0:
                v = -v
            vecs.append(v)
            eigs.append(vals[-1])
        for j, s in enumerate(sensors):
            out[f"_v_{s}"] = [v[j] for v in vecs]
        out["_eig"] = eigs
        return out

    return moments.groupBy(*group).applyInPandas(solve, _pca_schema(group, df, sensors))


def apply_pca(df: DataFrame, fit: DataFrame, group: list[str], name: str = "HI",
              sensors: list[str] = KEY_SENSORS) -> DataFrame:
    """Score every row on its group's component; NULL when a key sensor is NULL."""
    joined = null_safe_join(df, fit, group, "left")
    score = sum(((F.col(s) - F.col(f"_mu_{s}")) * F.col(f"_v_{s}") for s in sensors), F.lit(0.0))
    helper = [f"_mu_{s}" for s in sensors] + [f"_v_{s}" for s in sensors] + ["_eig"]
    return joined.withColumn(name, F.when(complete(sensors), score)).drop(*helper)


def minmax_bounds(df: DataFrame, sensors: list[str] = SENSORS) -> dict[str, tuple[float | None, float | None]]:
    """Global smallest and largest non-NULL value per sensor (one small aggregate row)."""
    row = df.agg(*[F.min(s).alias(f"lo_{s}") for s in sensors],
                 *[F.max(s).alias(f"hi_{s}") for s in sensors]).first()
    return {s: (row[f"lo_{s}"], row[f"hi_{s}"]) for s in sensors}


def health_minmax(bounds: dict[str, tuple[float | None, float | None]]) -> Column:
    """Row mean over sensors of 1 - (x - min) / (max - min + eps); NULL terms skipped."""
    terms = []
    for s, (lo, hi) in bounds.items():
        if lo is None or hi is None:
            continue
        terms.append(F.lit(1.0) - (F.col(s) - F.lit(float(lo))) / F.lit(float(hi) - float(lo) + MINMAX_EPS))
    if not terms:
        return F.lit(None).cast("double")
    total = sum((F.coalesce(t, F.lit(0.0)) for t in terms), F.lit(0.0))
    count = sum((t.isNotNull().cast("int") for t in terms), F.lit(0))
    return safe_div(total, count.cast("double"))
