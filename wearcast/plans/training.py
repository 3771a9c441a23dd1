"""Training feature table: five feature stages over labelled trajectories.

A trajectory is one (split, folder, dataset, unit) ordered by cycle, then
line number; repeated lines are separate rows in every frame. The stages:

1. base: rolling mean/deviation/range (5, 10 rows), difference, exponential
   mean per sensor, and the cycle share ``cycle / (cycle + RUL)``;
2. extra: cycle share squared and cubed, rolling median/skewness/slope
   (20, 40 rows) and spectral energy (20 rows) per sensor;
3. degradation: 50-row mean trend and drift per cycle per sensor, the
   unscaled key-sensor mean and its 30-row smoothing;
4. principal-component health index per (split, dataset) and its 30-row
   smoothing;
5. advanced: the health index again with its 40-row slope, and the
   operating-mode key and code (coded per split).

All fitted state (component loadings, mode dictionary) is a small table
joined onto the rows before the trajectory split, so every window of every
stage runs in one partitioned, sorted pass.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.config import HISTORY_ROW_KEY, KEY_SENSORS, SENSORS, SETTINGS
from wearcast.operators import health as H
from wearcast.operators import rolling as R
from wearcast.operators.labels import cycle_share
from wearcast.operators.modes import encode_op_mode, op_mode_codes, op_mode_key
from wearcast.operators.sensor_features import add_sensor_features
from wearcast.operators.trajectory import split_trajectories
from wearcast.functions import null_safe_join
from wearcast.session import cut_lineage

TRAJECTORY = ["split", "folder", "dataset", "unit"]
ORDER = ["cycle", "line_no"]
ROW_HEAD = [*HISTORY_ROW_KEY[:3], "line_no", "unit", "cycle"]

BASE_KINDS = ["rm_5", "rs_5", "r_range_5", "rm_10", "rs_10", "r_range_10", "d1", "ewm_03"]
EXTRA_KINDS = ["med_20", "skew_20", "slope_20", "med_40", "skew_40", "slope_40", "fft20"]
DEGRADATION_KINDS = ["trend50", "cum_drift"]

FEATURE_COLUMNS = [
    "split", "folder", "dataset", "line_no", "unit", "cycle", *SETTINGS, "sensors", "failure_cycle", "RUL",
    *BASE_KINDS, "cycle_norm", "cycle_norm2", "cycle_norm3", *EXTRA_KINDS, *DEGRADATION_KINDS,
    "health_index", "health_smooth", "HI", "HI_smooth", "HI_slope", "op_mode", "op_mode_id",
]


def _arrays(kinds: list[str], leading: dict[str, int] | None = None) -> list:
    return [F.array(*[F.col(f"{s}_{k}") for s in SENSORS[:(leading or {}).get(k)]]).alias(k) for k in kinds]


def _shares() -> list:
    share = cycle_share()
    return [share.alias("cycle_norm"), (share ** 2).alias("cycle_norm2"), (share ** 3).alias("cycle_norm3")]


class FittedInputs(NamedTuple):
    """What model inputs learn from training rows: components per ``group`` and the codes of operating modes."""

    group: str
    components: DataFrame
    modes: DataFrame


def fit_inputs(train: DataFrame, group: str) -> FittedInputs:
    """Learn components for each value of ``group`` and mode codes from run-to-failure rows.

    Both are small tables in the shared folder, so they can be stored with a
    model and applied to any other rows.
    """
    return FittedInputs(group, cut_lineage(H.fit_pca(train, [group], KEY_SENSORS), "components"),
                        cut_lineage(op_mode_codes(train.withColumn("op_mode", op_mode_key())), "op_modes"))


def with_fitted(df: DataFrame, fitted: FittedInputs) -> DataFrame:
    """Add HI, op_mode and op_mode_id by what was learned; a mode never seen in training gets -1."""
    scored = H.apply_pca(df, fitted.components, [fitted.group], "HI", KEY_SENSORS)
    coded = null_safe_join(scored.withColumn("op_mode", op_mode_key()), fitted.modes, ["op_mode"], "left")
    return coded.withColumn("op_mode_id", F.coalesce("op_mode_id", F.lit(-1)))


def with_pca_health(labelled: DataFrame, group: list[str] | None = None) -> DataFrame:
    """HI per row, fitted separately per ``group`` (default (split, dataset))."""
    group = group or ["split", "dataset"]
    fit = cut_lineage(H.fit_pca(labelled, group, KEY_SENSORS), "components")
    return H.apply_pca(labelled, fit, group, "HI", KEY_SENSORS)


def with_op_modes(labelled: DataFrame, group: list[str] | None = None) -> DataFrame:
    keyed = labelled.withColumn("op_mode", op_mode_key())
    return encode_op_mode(keyed, "op_mode", ["split"] if group is None else group)


def feature_table(labelled: DataFrame, kinds: list[str], health: bool = False, pca: bool = False,
                  slope: bool = False, modes: bool = False, keys: list[str] | None = None,
                  order: list[str] | None = None, pca_group: list[str] | None = None,
                  mode_group: list[str] | None = None, fitted: FittedInputs | None = None,
                  leading: dict[str, int] | None = None, **split_options) -> DataFrame:
    """Rows with the requested per-sensor and health columns (wide form).

    Defaults are the labelled run-history trajectories; ``keys``, ``order``
    and the fitting groups let the same training definitions run over other
    readings, such as the live feed. With ``fitted``, nothing is learned from
    the given rows.
    """
    df = labelled if fitted is None else with_fitted(labelled, fitted)
    if pca and fitted is None:
        df = with_pca_health(df, pca_group)
    if modes and fitted is None:
        df = with_op_modes(df, mode_group)
    if health:
        df = df.withColumn("health_index", H.health_mean(KEY_SENSORS))
    first_of = SENSORS if "cum_drift" in kinds else ()
    t = split_trajectories(df, keys or TRAJECTORY, order or ORDER, first_of=first_of, **split_options)
    stages: list[R.Stage] = []
    if health:
        stages.append({"health_smooth": R.trailing_mean_min(t, "health_index", 30, 3)})
    if pca:
        if slope:
            stages.append(R.positions(t))
        stages.append({"HI_smooth": R.trailing_mean_min(t, "HI", 30, 5)})
        if slope:
            stages.append({"HI_slope": R.complete_slope(t, "HI_smooth", 40, 10)})
    out = R.apply_stages(t.data, stages)
    if kinds:
        out = add_sensor_features(t, SENSORS, kinds, out, leading)
    keep = [c for c in out.columns if not c.startswith("_")]
    return t.finish(out, keep)


def base_features(labelled: DataFrame, **split_options) -> DataFrame:
    wide = feature_table(labelled, BASE_KINDS, **split_options)
    return wide.select(*ROW_HEAD, *SETTINGS, F.array(*SENSORS).alias("sensors"), "failure_cycle", "RUL",
                       *_arrays(BASE_KINDS), _shares()[0])


def extra_features(labelled: DataFrame, **split_options) -> DataFrame:
    wide = feature_table(labelled, EXTRA_KINDS, **split_options)
    return wide.select(*ROW_HEAD, *_shares()[1:], *_arrays(EXTRA_KINDS))


def degradation_features(labelled: DataFrame, **split_options) -> DataFrame:
    wide = feature_table(labelled, DEGRADATION_KINDS, health=True, **split_options)
    return wide.select(*ROW_HEAD, *[f"{s}_trend50" for s in SENSORS], *[f"{s}_cum_drift" for s in SENSORS],
                       "health_index", "health_smooth")


def pca_health_index(labelled: DataFrame, **split_options) -> DataFrame:
    wide = feature_table(labelled, [], pca=True, **split_options)
    return wide.select(*ROW_HEAD, "HI", "HI_smooth")


def advanced_health_features(labelled: DataFrame, **split_options) -> DataFrame:
    wide = feature_table(labelled, [], pca=True, slope=True, modes=True, **split_options)
    return wide.select(*ROW_HEAD, "HI", "HI_smooth", "HI_slope", "op_mode", "op_mode_id")


def training_features(labelled: DataFrame, columns: list[str] | None = None, leading: dict[str, int] | None = None, **split_options) -> DataFrame:
    """The full feature table, columns in the order model selectors rely on.

    With ``columns``, only those of its columns are computed and returned. The
    arrays of rolling statistics that ``leading`` names hold so many sensors only.
    """
    wanted = FEATURE_COLUMNS if columns is None else [c for c in FEATURE_COLUMNS if c in columns]
    kinds = [k for k in (*BASE_KINDS, *EXTRA_KINDS, *DEGRADATION_KINDS) if k in wanted]
    wide = feature_table(labelled, kinds, health=not {"health_index", "health_smooth"}.isdisjoint(wanted),
                         pca=not {"HI", "HI_smooth", "HI_slope"}.isdisjoint(wanted), slope="HI_slope" in wanted,
                         modes=not {"op_mode", "op_mode_id"}.isdisjoint(wanted), leading=leading, **split_options)
    made = {"sensors": F.array(*SENSORS).alias("sensors"), **dict(zip(kinds, _arrays(kinds, leading), strict=True)),
            **dict(zip(("cycle_norm", "cycle_norm2", "cycle_norm3"), _shares(), strict=True))}
    return wide.select(*[made.get(c, c) for c in wanted])
