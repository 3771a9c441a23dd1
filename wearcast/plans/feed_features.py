"""Trailing features over the current readings of the live feed.

A trajectory is one (fleet, unit), NULL fleet being a value of its own,
ordered by cycle. Frames count rows, so a missing cycle does not widen them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wearcast.config import FEED_KEYS, SENSORS
from wearcast.operators.sensor_features import add_sensor_features
from wearcast.operators.trajectory import Trajectories, split_trajectories

DRIFT_KINDS = ("cum_drift", "drift_raw")


def feed_trajectories(current: DataFrame, first_of=(), **split_options) -> Trajectories:
    """Current readings tagged with trajectory chunks."""
    return split_trajectories(current, FEED_KEYS, ["cycle"], first_of=first_of, **split_options)


def feed_sensor_features(current: DataFrame, kinds: list[str], sensors: list[str] = SENSORS,
                         out_names: dict[str, str] | None = None, **split_options) -> DataFrame:
    """fleet, unit, cycle and ``<s>_<kind>`` for every kind (kind-major order).

    ``out_names`` renames a kind in the output (``drift_raw`` is served as
    ``cum_drift``).
    """
    out_names = out_names or {}
    first_of = sensors if any(k in DRIFT_KINDS for k in kinds) else ()
    t = feed_trajectories(current, first_of, **split_options)
    df = add_sensor_features(t, sensors, kinds)
    cols = [*FEED_KEYS, "cycle"]
    for k in kinds:
        cols += [df[f"{s}_{k}"].alias(f"{s}_{out_names.get(k, k)}") for s in sensors]
    return t.finish(df, cols)
