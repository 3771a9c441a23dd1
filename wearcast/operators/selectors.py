"""Model input selections over the feature tables, and alignment to a model's order.

Three named selections exist. ``standard`` (156 inputs) feeds the fleet and
global models; ``compact`` (127) and ``wide`` (200) feed the tuners. Input
names are the expanded per-sensor names (``s3_rm_5`` is element 3 of the
``rm_5`` array).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.config import SENSORS, SETTINGS

HEAD = ["split", "folder", "dataset", "line_no", "RUL"]

STANDARD_ARRAYS = ["sensors", "rm_5", "rm_10", "rs_5", "rs_10", "ewm_03", "cum_drift"]
STANDARD_SCALARS = ["cycle_norm", "cycle_norm2", "cycle_norm3", "HI", "HI_smooth", "HI_slope",
                    "health_index", "health_smooth", "op_mode_id"]
COMPACT_ARRAYS = ["sensors", "rm_5", "rs_5", "rm_10", "rs_10", "ewm_03"]
WIDE_ARRAYS = ["sensors", "rm_5", "rs_5", "r_range_5", "rm_10", "rs_10", "r_range_10", "d1", "ewm_03"]
# The wide selection's cap of 200 inputs cuts the long-window stage after
# these many sensors per feature.
WIDE_TAIL = {"med_20": 3, "skew_20": 2, "slope_20": 2}


def _names(array: str, sensors: list[str] = SENSORS) -> list[str]:
    return list(sensors) if array == "sensors" else [f"{s}_{array}" for s in sensors]


STANDARD_INPUTS = [n for a in STANDARD_ARRAYS for n in _names(a)] + STANDARD_SCALARS
COMPACT_INPUTS = (
    list(SENSORS)
    + [n for s in SENSORS for n in (f"{s}_rm_5", f"{s}_rs_5")]
    + [n for s in SENSORS for n in (f"{s}_rm_10", f"{s}_rs_10")]
    + _names("ewm_03") + ["cycle_norm"])
WIDE_INPUTS = (
    list(SETTINGS) + list(SENSORS)
    + [n for s in SENSORS for n in (f"{s}_rm_5", f"{s}_rs_5", f"{s}_r_range_5")]
    + [n for s in SENSORS for n in (f"{s}_rm_10", f"{s}_rs_10", f"{s}_r_range_10")]
    + _names("d1") + _names("ewm_03") + ["cycle_norm"]
    + [f"{s}_{k}" for s in SENSORS[:3] for k in ("med_20", "skew_20", "slope_20")
       if SENSORS.index(s) < WIDE_TAIL[k]])


def columns_of(inputs: list[str]) -> list[str]:
    """Columns of the feature table that hold the given inputs."""
    per_sensor = {n: "_".join(n.split("_")[1:]) or "sensors" for s in SENSORS for n in inputs if n.split("_")[0] == s}
    return list(dict.fromkeys(per_sensor.get(n, n) for n in inputs))


def features_standard(features: DataFrame) -> DataFrame:
    return features.select(*HEAD, *STANDARD_ARRAYS, *STANDARD_SCALARS)


def features_compact(features: DataFrame) -> DataFrame:
    return features.select(*HEAD, *COMPACT_ARRAYS, "cycle_norm")


def features_wide(features: DataFrame) -> DataFrame:
    tail = [F.slice(k, 1, n).alias(k) for k, n in WIDE_TAIL.items()]
    return features.select(*HEAD, *SETTINGS, *WIDE_ARRAYS, "cycle_norm", *tail)


def expand_inputs(features: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus one column per expanded input name the table holds."""
    cols: list[Column] = [F.col(c) for c in keep]
    present = set(features.columns)
    for c in features.columns:
        if c in keep:
            continue
        dtype = features.schema[c].dataType.simpleString()
        if dtype.startswith("array<double"):
            cols += [F.col(c)[i].alias(n) for i, n in enumerate(_names(c))]
        elif dtype in ("double", "int", "bigint") and c not in present.intersection(keep):
            cols.append(F.col(c))
    return features.select(*cols)


def input_value(c: Column) -> Column:
    """A model input as a double: NULL and NaN read as 0."""
    d = c.cast("double")
    return F.coalesce(F.nanvl(d, F.lit(0.0)), F.lit(0.0))


def align_inputs(wide: DataFrame, names: list[str]) -> Column:
    """Array of ``names`` in order; a name the table lacks gives 0.0.

    Names are matched exactly (case included), not by Spark's
    case-insensitive resolution.
    """
    present = set(wide.columns)
    return F.array(*[input_value(F.col(f"`{n}`")) if n in present else F.lit(0.0) for n in names])
