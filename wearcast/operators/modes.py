"""Operating modes: a text key from the rounded settings and its integer code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.config import SETTINGS
from wearcast.functions import null_safe_join, round_half_even, shortest_text
from wearcast.session import cut_lineage


def op_mode_key(settings: list[str] = SETTINGS, digits: int = 2) -> Column:
    """Settings rounded half-even to ``digits`` decimals, as text, joined by '_'.

    NULL and NaN are written ``nan``; -0.0 stays a key of its own.
    """
    parts = []
    for s in settings:
        c = F.col(s)
        text = shortest_text(round_half_even(c, digits))
        parts.append(F.when(c.isNull() | F.isnan(c), F.lit("nan")).otherwise(text))
    return F.concat_ws("_", *parts)


def op_mode_codes(df: DataFrame, key: str = "op_mode", group: list[str] | None = None) -> DataFrame:
    """Dictionary of distinct keys to their 0-based rank in code-point order.

    The distinct keys are sorted in ranges, one for each task. A key's rank is
    its place in its range plus the sizes of the ranges before, less the keys
    of the groups before its own.
    """
    group = group or []
    # Spark compares strings byte-wise in UTF-8, which is code-point order.
    ordered = df.select(*group, key).distinct().repartitionByRange(*group, key)
    ordered = cut_lineage(ordered.withColumn("_range", F.spark_partition_id()), "modes")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    sizes = ordered.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*group, key)) - 1
    ranked = ordered.withColumn("_place", place).join(sizes, "_range").withColumn("_place", F.col("_place") + F.col("_before"))
    if not group:
        return ranked.select(key, F.col("_place").cast("int").alias(f"{key}_id"))
    first = ranked.groupBy(*group).agg(F.min("_place").alias("_first"))
    return null_safe_join(ranked, first, group).select(*group, key, (F.col("_place") - F.col("_first")).cast("int").alias(f"{key}_id"))


def encode_op_mode(df: DataFrame, key: str = "op_mode", group: list[str] | None = None) -> DataFrame:
    """Attach ``<key>_id`` by joining the dictionary on the key (and group)."""
    codes = op_mode_codes(df, key, group)
    return null_safe_join(df, codes, [*(group or []), key], "left")
