"""Training labels, weights and engine-grouped validation splits per model scope.

A model scope is one fleet (dataset) or ``global`` over all fleets. Scope
tables are built by projecting the rows once per scope (a union of two
projections), never by collecting a scope.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.config import LABEL_CAP, SPLIT_SEED

GLOBAL = "global"


def clip_label(rul: str = "RUL", cap: int = LABEL_CAP) -> Column:
    """The label capped at ``cap`` cycles (NULL stays NULL)."""
    return F.when(F.col(rul) > cap, F.lit(cap).cast("bigint")).otherwise(F.col(rul))


def with_scopes(df: DataFrame, fleet: str = "dataset") -> DataFrame:
    """Each row once under its own fleet's scope and once under ``global``."""
    own = df.withColumn("scope", F.col(fleet))
    every = df.withColumn("scope", F.lit(GLOBAL))
    return own.unionByName(every)


def sample_weights(scoped: DataFrame, label: str = "RUL_clip", alpha: float = 1.0,
                   eps: float = 1e-9, guard_nonpositive: bool = False) -> DataFrame:
    """weight = 1 + alpha * (1 - label / (max label in scope + eps)).

    The per-scope maximum is one row for each fleet and one for all, so it is
    broadcast and the rows stay where they are.
    With ``guard_nonpositive`` a scope whose maximum is <= 0 weighs 1.
    """
    top = scoped.groupBy("scope").agg(F.max(label).alias("_top"))
    w = F.lit(1.0) + F.lit(alpha) * (F.lit(1.0) - F.col(label) / (F.col("_top") + F.lit(eps)))
    if guard_nonpositive:
        w = F.when(F.col("_top") <= 0, F.lit(1.0)).otherwise(w)
    return scoped.join(F.broadcast(top), "scope").withColumn("weight", w).drop("_top")


def group_hash(group: str, seed: int = SPLIT_SEED) -> Column:
    """A fixed pseudo-random 64-bit value of the seed and the group value."""
    return F.xxhash64(F.lit(seed), F.col(group))


def exact_group_split(scoped: DataFrame, group: str = "unit", fraction: float = 0.2,
                      seed: int = SPLIT_SEED) -> DataFrame:
    """Per scope, hold out exactly ceil(fraction * n) of its n distinct groups.

    Groups are ranked by a seeded hash (ties by value), so the choice ignores
    row order and partitioning. Counts per range of hashes show in which range
    the last group held out lies, so ranks are only needed within a range.
    """
    groups = scoped.select("scope", group).distinct().withColumn("_h", group_hash(group, seed))
    groups = groups.withColumn("_range", F.shiftright("_h", 48))
    per_scope = Window.partitionBy("scope")  # one row for each range, 65,536 at most
    before = per_scope.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = groups.groupBy("scope", "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "scope", F.col("_range").alias("_last"), "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.ceil(F.sum("_n").over(per_scope) * F.lit(fraction) - F.lit(1e-9)).alias("_take"))
    cut = ranges.where("_before < _take AND _take <= _before + _n").select("scope", "_last", (F.col("_take") - F.col("_before")).alias("_left"))
    rank = F.row_number().over(Window.partitionBy("scope", "_range").orderBy("_h", group))
    held = F.expr("coalesce(_range < _last OR (_range = _last AND _r <= _left), false)")
    return groups.withColumn("_r", rank).join(cut, "scope", "left").where("scope IS NOT NULL").select("scope", group, held.alias("holdout"))


def hashed_group_split(scoped: DataFrame, group: str = "unit", fraction: float = 0.2,
                       seed: int = SPLIT_SEED) -> DataFrame:
    """Hold out a group when its seeded hash falls in the lowest ``fraction``.

    No ranking: a pure function of the seed and the group value, the same in
    every scope, for groups too many to rank.
    """
    buckets = 1 << 20
    cut = int(math.floor(fraction * buckets))
    held = F.pmod(group_hash(group, seed), F.lit(buckets)) < F.lit(cut)
    return scoped.select("scope", group).distinct().select("scope", group, held.alias("holdout"))
