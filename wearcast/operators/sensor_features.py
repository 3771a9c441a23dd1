"""Per-sensor trailing features, named ``<sensor>_<feature>``.

Feature names, as the model inputs spell them:

=================  ==========================================================
``rm_5/10``        rolling mean of the last 5 / 10 rows
``rs_5/10``        rolling sample deviation, 0 below two values
``r_range_5/10``   rolling largest minus smallest
``d1``             change since the previous row
``ewm_03``         exponential mean over the whole history, decay 0.7
``med_20/40``      rolling median
``skew_20/40``     rolling population skewness
``slope_20/40``    rolling least-squares slope against row position
``fft20``          spectral energy of the de-meaned last 20 rows
``trend50``        change of the 50-row trailing mean (at least 5 values)
``cum_drift``      change since the first reading over cycle + 1 (training)
``drift_raw``      change since the first reading (serving ``cum_drift``)
=================  ==========================================================
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearcast.config import SENSOR_EWM_DECAY
from wearcast.functions import null_safe_join, safe_div
from wearcast.operators.frames import trailing_features
from wearcast.operators.trajectory import CHUNK, HOT, LEAD, Trajectories, first_col

WINDOWED = ("rm", "rs", "r_range", "med", "skew", "slope")
OTHER = {"d1": ("change", 1), "ewm_03": ("ewm", 1), "fft20": ("fft", 20), "trend50": ("trend", 50),
         "cum_drift": ("since_first", 1), "drift_raw": ("since_first", 1)}


def _parse(kind: str) -> tuple[str, int]:
    """The statistic of a feature and the number of rows it looks at."""
    base, _, rows = kind.rpartition("_")
    if base in WINDOWED and rows.isdigit():
        return base, int(rows)
    if kind not in OTHER:
        raise ValueError(f"unknown feature {kind}")
    return OTHER[kind]


def _computed(t: Trajectories, sensors: list[str], kinds: list[str], df: DataFrame, leading: dict[str, int] | None = None) -> DataFrame:
    """The features as each chunk shows them, in one pass over its sorted rows."""
    names = [f"{s}_{k}" for k in kinds for s in sensors[:(leading or {}).get(k)]]
    schema = T.StructType([*df.schema.fields, *[T.StructField(name, T.DoubleType()) for name in names]])
    run = partial(trailing_features, keys=t.part, columns=sensors, kinds={k: _parse(k) for k in kinds}, decay=SENSOR_EWM_DECAY, leading=leading)
    return df.sortWithinPartitions(*t.part, *t.order).mapInArrow(run, schema)


def _means_before(t: Trajectories, sensors: list[str], df: DataFrame) -> DataFrame:
    """For each chunk of a long trajectory the exponential means at the end of the chunks before."""
    own = _computed(t, sensors, ["ewm_03"], df.where(HOT).select(*t.part, *t.order, LEAD, *sensors)).where(~F.col(LEAD))
    names = [f"{s}_ewm_03" for s in sensors]
    ends = own.groupBy(*t.part).agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*t.order))).alias(c) for c in names])
    before = Window.partitionBy(*t.keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    return ends.select(*t.part, *[F.last(c, ignorenulls=True).over(before).alias(f"_before_{c}") for c in names])


def add_sensor_features(t: Trajectories, sensors: list[str], kinds: list[str],
                        df: DataFrame | None = None, leading: dict[str, int] | None = None) -> DataFrame:
    """``t.data`` (or ``df`` built on it) with ``<s>_<kind>`` columns added.

    Rolling statistics that ``leading`` names are added for so many of the sensors only, from the first on.
    Window columns that ``df`` needs are best added before: the rows then
    still have the partitions of the trajectories.
    """
    df = t.data if df is None else df
    out = _computed(t, sensors, kinds, df, leading)
    changed = {}
    for kind in kinds:
        for s in sensors if kind in ("cum_drift", "drift_raw") else ():
            drift = F.col(f"{s}_{kind}")
            if t.has_hot:  # a later chunk does not hold the first reading
                drift = F.when(F.col(HOT), F.col(s) - F.col(first_col(s))).otherwise(drift)
            changed[f"{s}_{kind}"] = safe_div(drift, (F.col(t.order[0]) + 1).cast("double")) if kind == "cum_drift" else drift
    if t.has_hot and "ewm_03" in kinds:  # a chunk may start with more missing values than its context has rows
        out = null_safe_join(out, F.broadcast(_means_before(t, sensors, df)), t.part, "left")
        changed |= {f"{s}_ewm_03": F.coalesce(f"{s}_ewm_03", f"_before_{s}_ewm_03") for s in sensors}
    return out.withColumns(changed) if changed else out
