"""Scalar column expressions: missing values, exact rounding, safe division."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every aggregate then skips it."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, NULL when ``den`` is 0 or NULL (no ANSI error)."""
    return F.try_divide(num, den)


# Dekker's splitting constant for doubles: 2**27 + 1.
_SPLIT = 134217729.0


def round_half_even(c: Column, digits: int = 2) -> Column:
    """Round the exact binary value of ``c`` to ``digits`` decimals, ties to even.

    ``rint(c * 10**digits)`` goes wrong only when the product rounds onto an
    exact half: then the error-free product (Dekker) tells on which side the
    exact value lies. ``round``/``bround`` would round the shortest decimal
    text instead, so 1.015 would give 1.02 rather than 1.01.
    """
    scale = float(10 ** digits)
    p = c * F.lit(scale)
    t = c * F.lit(_SPLIT)
    hi = t - (t - c)
    lo = c - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    on_half = (p - F.floor(p)) == F.lit(0.5)
    down = F.floor(p).cast("double")
    up = F.ceil(p).cast("double")
    # A negative value rounded up to zero keeps its sign, as -0.0.
    up = F.when((up == 0) & (p < 0), -F.lit(0.0)).otherwise(up)
    r = (F.when(on_half & (err < 0), down)
         .when(on_half & (err > 0), up)
         .otherwise(F.rint(p)))
    return r / F.lit(scale)


def shortest_text(c: Column) -> Column:
    """Shortest round-trip decimal text of a double, e.g. 12.0, 0.31, -0.0, never with an exponent from 1e7 up to 1e17."""
    whole = F.concat(c.cast("decimal(38,0)").cast("string"), F.lit(".0"))
    large = (F.abs(c) >= 1e7) & (F.abs(c) < 1e17)
    digits = F.regexp_replace(F.format_string("%.2f", c), r"0\z", "")
    return F.when(large & (c == F.rint(c)), whole).when(large, digits).otherwise(c.cast("string"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps one copy of each key."""
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(right[k])
        cond = e if cond is None else cond & e
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return left.join(right, cond, how)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = e if cond is None else cond & e
    out = left.join(renamed, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for k in keys:
            out = out.withColumn(k, F.coalesce(left[k], renamed[f"__r_{k}"]))
    return out.drop(*[f"__r_{k}" for k in keys])
