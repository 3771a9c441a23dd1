"""Trailing-window features over trajectories.

All frames are trailing, count rows (not cycle numbers) and include the
current row. Each function returns a Column to be evaluated on
``Trajectories.data``; ``apply_stages`` evaluates groups of them, one
``select`` per stage, so Spark plans one Window operator per distinct window
spec and never re-sorts the chunk between stages with the same spec.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.operators.trajectory import POS, Trajectories

# Rows per block of the exponential means; a reading this many rows back has
# weight below 1e-16 of the newest for decays up to 0.86.
EWM_BLOCK = 256
BLK = "_blk"
BLK_POS = "_bi"

Stage = dict[str, Column]


def apply_stages(df: DataFrame, stages: list[Stage]) -> DataFrame:
    """Add each stage's named columns in one projection, in order."""
    for stage in stages:
        if stage:
            df = df.select("*", *[c.alias(n) for n, c in stage.items()])
    return df


def positions(t: Trajectories) -> Stage:
    """1-based row position inside the chunk, and its exponential-mean block."""
    return {POS: F.row_number().over(t.ordered)}


def blocks() -> Stage:
    return {BLK: F.floor((F.col(POS) - 1) / F.lit(EWM_BLOCK)),
            BLK_POS: F.pmod(F.col(POS) - 1, F.lit(EWM_BLOCK))}


def _x(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def rolling_mean(t: Trajectories, x, w: int) -> Column:
    """Mean of the non-NULL values in the last ``w`` rows; NULL if none."""
    return F.avg(_x(x)).over(t.last_rows(w))


def rolling_std(t: Trajectories, x, w: int) -> Column:
    """Sample deviation of the non-NULL values in the last ``w`` rows; 0 below two."""
    return F.coalesce(F.stddev_samp(_x(x)).over(t.last_rows(w)), F.lit(0.0))


def rolling_range(t: Trajectories, x, w: int) -> Column:
    """Largest minus smallest non-NULL value in the last ``w`` rows; 0 if none."""
    f = t.last_rows(w)
    return F.coalesce(F.max(_x(x)).over(f) - F.min(_x(x)).over(f), F.lit(0.0))


def first_difference(t: Trajectories, x) -> Column:
    """Change since the previous row; 0 on the first row or next to a NULL."""
    return F.coalesce(_x(x) - F.lag(_x(x), 1).over(t.ordered), F.lit(0.0))


def rolling_median(t: Trajectories, x, w: int) -> Column:
    """Median of the non-NULL values in the last ``w`` rows (middle pair averaged)."""
    return F.percentile(_x(x), F.lit(0.5)).over(t.last_rows(w))


Counts = tuple[Column, Column]


def _counts(t: Trajectories, x, w: int, counts: Counts | None = None) -> Counts:
    """Rows in the frame and non-NULL values of ``x`` in it (``counts`` if given)."""
    if counts is not None:
        return counts
    f = t.last_rows(w)
    return F.count(F.lit(1)).over(f), F.count(_x(x)).over(f)


def shared_counts(x: str, w: int) -> Counts:
    """The columns ``frame_counts`` adds for ``x`` and frame ``w``."""
    return F.col(f"_n_{w}"), F.col(f"_c_{x}_{w}")


def frame_counts(t: Trajectories, columns: list[str], windows: list[int]) -> Stage:
    """Row counts and per-column value counts of each trailing frame, computed once
    so the NULL guards of several features share them."""
    stage: Stage = {}
    for w in windows:
        f = t.last_rows(w)
        stage[f"_n_{w}"] = F.count(F.lit(1)).over(f)
        for c in columns:
            stage[f"_c_{c}_{w}"] = F.count(F.col(c)).over(f)
    return stage


def rolling_skew(t: Trajectories, x, w: int, counts: Counts | None = None) -> Column:
    """Population skewness m3 / m2^1.5 of the last ``w`` rows.

    NULL when the frame holds a NULL or is constant; 0 for a one-row frame.
    """
    n_rows, n_vals = _counts(t, x, w, counts)
    return (F.when(n_vals != n_rows, F.lit(None).cast("double"))
             .when(n_rows == 1, F.lit(0.0))
             .otherwise(F.skewness(_x(x)).over(t.last_rows(w))))


def rolling_slope(t: Trajectories, x, w: int, counts: Counts | None = None) -> Column:
    """Least-squares slope against row position; 0 below two rows or with a NULL."""
    n_rows, n_vals = _counts(t, x, w, counts)
    slope = F.regr_slope(_x(x), F.col(POS).cast("double")).over(t.last_rows(w))
    return F.when((n_rows >= 2) & (n_vals == n_rows), F.coalesce(slope, F.lit(0.0))).otherwise(F.lit(0.0))


def spectral_energy(t: Trajectories, x, w: int = 20, counts: Counts | None = None) -> Column:
    """One-sided spectral energy of the de-meaned last ``w`` rows.

    By Parseval's theorem the sum of |X_k|^2 for k = 0..floor(n/2) of the
    de-meaned frame equals (n^2 * var_pop + A^2) / 2, where A is the
    alternating sum of the frame (the Nyquist term) for even n and 0 for odd
    n. 0 below three rows or with a NULL in the frame.
    """
    f = t.last_rows(w)
    n_rows, n_vals = _counts(t, x, w, counts)
    sign = F.when(F.pmod(F.col(POS), F.lit(2)) == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    alt = F.sum(sign * _x(x)).over(f)
    nd = n_rows.cast("double")
    nyquist = F.when(F.pmod(n_rows, F.lit(2)) == 0, alt * alt).otherwise(F.lit(0.0))
    energy = (nd * nd * F.var_pop(_x(x)).over(f) + nyquist) / F.lit(2.0)
    return F.when((n_rows >= 3) & (n_vals == n_rows), energy).otherwise(F.lit(0.0))


def trailing_mean_min(t: Trajectories, x, w: int, min_count: int) -> Column:
    """Mean of the last ``w`` rows' non-NULL values when at least ``min_count``."""
    f = t.last_rows(w)
    return F.when(F.count(_x(x)).over(f) >= min_count, F.avg(_x(x)).over(f))


def lag_change(t: Trajectories, x) -> Column:
    """Change of a computed column since the previous row; NULL on the first row."""
    return _x(x) - F.lag(_x(x), 1).over(t.ordered)


def drift_raw(t: Trajectories, x: str) -> Column:
    """Change since the trajectory's first reading."""
    return F.col(x) - t.first_value(x)


def drift_per_cycle(t: Trajectories, x: str, cycle: str = "cycle") -> Column:
    """Change since the first reading divided by cycle + 1."""
    return (F.col(x) - t.first_value(x)) / (F.col(cycle) + F.lit(1)).cast("double")


def ewm_local(t: Trajectories, x, decay: float) -> Stage:
    """Block-local weighted sums of an exponential mean (numerator, weight).

    Inside a block of EWM_BLOCK rows the weights decay**(-i) stay in double
    range, so a running sum over the block gives the exact local sums.
    """
    blk = Window.partitionBy(*t.part, BLK).orderBy(*t.order).rowsBetween(Window.unboundedPreceding, 0)
    d = F.lit(float(decay))
    up = F.pow(d, -F.col(BLK_POS).cast("double"))
    down = F.pow(d, F.col(BLK_POS).cast("double"))
    num = F.coalesce(F.sum(_x(x) * up).over(blk), F.lit(0.0)) * down
    den = F.coalesce(F.sum(F.when(_x(x).isNotNull(), up)).over(blk), F.lit(0.0)) * down
    return {"num": num, "den": den}


def ewm_combine(t: Trajectories, x: str, num: str, den: str, decay: float) -> Column:
    """Exponential mean: local sums plus the decayed sums of the previous block.

    Older blocks weigh below decay**EWM_BLOCK and are left out. NULL on rows
    without a value, for which ``hold_last`` gives the mean so far.
    """
    before = t.ordered.rowsBetween(Window.unboundedPreceding, -1)
    at_end = F.col(BLK_POS) == F.lit(EWM_BLOCK - 1)
    carry_num = F.coalesce(F.last(F.when(at_end, F.col(num)), ignorenulls=True).over(before), F.lit(0.0))
    carry_den = F.coalesce(F.last(F.when(at_end, F.col(den)), ignorenulls=True).over(before), F.lit(0.0))
    k = F.pow(F.lit(float(decay)), (F.col(BLK_POS) + 1).cast("double"))
    total_num = F.col(num) + k * carry_num
    total_den = F.col(den) + k * carry_den
    return F.when(F.col(x).isNotNull() & (total_den > 0), total_num / total_den)


def complete_slope(t: Trajectories, x, w: int, min_rows: int, counts: Counts | None = None) -> Column:
    """Least-squares slope over the last ``w`` rows against row position.

    NULL when the frame has fewer than ``min_rows`` rows or holds a NULL.
    """
    n_rows, n_vals = _counts(t, x, w, counts)
    slope = F.regr_slope(_x(x), F.col(POS).cast("double")).over(t.last_rows(w))
    return F.when((n_rows >= min_rows) & (n_vals == n_rows), slope)
