"""Trajectory partitioning for trailing-window features.

A trajectory is one engine's readings in cycle order. Trailing features
(rolling statistics, exponential means, differences) need each trajectory's
rows together and sorted, so the natural plan is one window partition per
trajectory. That breaks when one engine holds a large share of all rows: its
partition becomes one task.

``split_trajectories`` therefore counts rows per trajectory first (a cheap
keyed aggregate on the key columns only). Trajectories up to ``chunk_rows``
rows stay whole. Longer ("hot") ones are cut into chunks of ``chunk_rows``
consecutive rows, and the last ``lead_rows`` rows of each chunk are repeated
at the head of the next one as read-only context, so every trailing frame of
up to ``lead_rows`` rows is still complete. Row positions inside a hot
trajectory come from per-bucket counts (buckets of ``bucket_width`` cycles)
and a running sum over the bucket table, so no step ever sorts a whole hot
trajectory in one task. Values that need the whole trajectory (its first
reading, its last cycle) come from keyed aggregates for hot trajectories.

Every feature is then computed with windows partitioned by the trajectory
keys plus ``_chunk``; context rows are dropped at the end.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.functions import null_safe_join

CHUNK = "_chunk"
LEAD = "_lead"
HOT = "_hot"
LAST = "_tlast"
POS = "_i"

# Trajectories longer than this are cut into chunks of this many rows.
DEFAULT_CHUNK_ROWS = 250_000
# Context rows at the head of each later chunk: covers the longest trailing
# frame used (two 256-row blocks of the exponential means).
DEFAULT_LEAD_ROWS = 512
# Cycle buckets used to number the rows of a hot trajectory.
DEFAULT_BUCKET_WIDTH = 8192
# Rows in a partition of the trajectory windows, so that its sort does not spill.
PARTITION_ROWS = 500_000
# A hot-trajectory key list up to this many rows is broadcast to split rows.
MAX_BROADCAST_KEYS = 200_000


def first_col(c: str) -> str:
    return f"_first_{c}"


def window_partitions(spark, n_rows: int = 0) -> int:
    """Partitions for the trajectory windows: at least two per core, and few enough rows in each to be sorted in memory.

    Window stages are CPU-bound per row, not per byte, so the exchange that
    feeds them is sized by the cluster's cores rather than left to adaptive
    coalescing by size (which would pack small but heavy inputs into a few
    tasks).
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, 2 * spark.sparkContext.defaultParallelism, -(-n_rows // PARTITION_ROWS))


@dataclass
class Trajectories:
    """Rows tagged with their chunk, plus the window specs over chunks."""

    data: DataFrame
    keys: list[str]
    order: list[str]
    first_of: list[str] = field(default_factory=list)
    has_hot: bool = False

    @property
    def part(self) -> list[str]:
        return [*self.keys, CHUNK]

    # Window specs are immutable; building each once saves a JVM round trip per feature.
    @cached_property
    def ordered(self) -> Window:
        return Window.partitionBy(*self.part).orderBy(*self.order)

    def last_rows(self, w: int) -> Window:
        frames = self.__dict__.setdefault("_frames", {})
        if w not in frames:
            frames[w] = self.ordered.rowsBetween(1 - w, 0)
        return frames[w]

    @cached_property
    def running(self) -> Window:
        return self.ordered.rowsBetween(Window.unboundedPreceding, 0)

    @cached_property
    def whole(self) -> Window:
        return Window.partitionBy(*self.part)

    def first_value(self, c: str) -> Column:
        """Value of ``c`` on the trajectory's first row (NULL stays NULL)."""
        local = F.first(F.col(c), ignorenulls=False).over(self.running)
        if not self.has_hot:
            return local
        return F.when(F.col(HOT), F.col(first_col(c))).otherwise(local)

    def last_order_value(self) -> Column:
        """Largest value of the first order column (the cycle) in the trajectory."""
        local = F.max(F.col(self.order[0])).over(self.whole)
        if not self.has_hot:
            return local
        return F.when(F.col(HOT), F.col(LAST)).otherwise(local)

    def finish(self, df: DataFrame, columns: list[str]) -> DataFrame:
        """Drop context rows and helper columns."""
        if self.has_hot:
            df = df.where(~F.col(LEAD))
        return df.select(*columns)


def hold_last(t: Trajectories, df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add, for each (column, name), the column's last non-NULL value so far in the trajectory.

    In a chunked trajectory the value comes from the chunks before, of which
    one row each is kept, if the chunk has none yet.
    """
    held = df.withColumns({name: F.last(c, ignorenulls=True).over(t.running) for c, name in columns.items()})
    if not t.has_hot:
        return held
    ends = df.where(F.col(HOT) & ~F.col(LEAD)).groupBy(*t.part).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*t.order))).alias(c) for c in columns])
    before = Window.partitionBy(*t.keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(*t.part, *[F.last(c, ignorenulls=True).over(before).alias(f"_before{c}") for c in columns])
    joined = null_safe_join(held, ends, t.part, "left")
    return joined.withColumns({name: F.coalesce(name, f"_before{c}") for c, name in columns.items()})


def latest_rows(df: DataFrame, keys: list[str], by: list[str]) -> DataFrame:
    """Of rows that agree in ``keys`` the one with the largest values of ``by``; drops those columns."""
    last = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in by])
    return df.withColumn("_nth", F.row_number().over(last)).where("_nth = 1").drop("_nth", *by)


def split_trajectories(df: DataFrame, keys: list[str], order: list[str], *, latest: list[str] | tuple = (),
                       first_of: list[str] | tuple = (),
                       chunk_rows: int = DEFAULT_CHUNK_ROWS,
                       lead_rows: int = DEFAULT_LEAD_ROWS,
                       bucket_width: int = DEFAULT_BUCKET_WIDTH) -> Trajectories:
    """Tag rows with trajectory chunks; see the module docstring.

    With ``latest``, only the row with the largest values of these columns counts
    among rows of one trajectory that agree in ``order``. They are told apart
    where the trajectories' rows meet anyway, so this needs no exchange of its own.
    """
    if lead_rows > chunk_rows:
        raise ValueError("lead_rows must not exceed chunk_rows")
    first_of = list(first_of)
    sizes = df.groupBy(*keys).count()
    hot = sizes.where(F.col("count") > chunk_rows).select(*keys)
    n_rows, n_hot = sizes.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > chunk_rows)).first()
    n_parts = window_partitions(df.sparkSession, n_rows)
    if n_hot == 0:
        # The constant chunk is folded out of the window keys, so partition by the keys alone.
        data = df.repartition(n_parts, *keys)
        if latest:
            data = latest_rows(data, [*keys, *order], latest)
        data = data.withColumn(CHUNK, F.lit(0)).withColumn(LEAD, F.lit(False)).withColumn(HOT, F.lit(False))
        return Trajectories(data, keys, order, first_of, has_hot=False)

    hot_keys = F.broadcast(hot) if n_hot <= MAX_BROADCAST_KEYS else hot
    normal = null_safe_join(df, hot_keys, keys, "left_anti")
    normal = normal.withColumn(CHUNK, F.lit(0)).withColumn(LEAD, F.lit(False)).withColumn(HOT, F.lit(False))
    for c in first_of:
        normal = normal.withColumn(first_col(c), F.lit(None).cast(df.schema[c].dataType))
    normal = normal.withColumn(LAST, F.lit(None).cast(df.schema[order[0]].dataType))

    rows = null_safe_join(df, hot_keys, keys, "left_semi")
    if latest:
        rows = latest_rows(rows, [*keys, *order], latest)
    rows = rows.withColumn("_bkt", F.floor(F.col(order[0]) / F.lit(bucket_width)))
    counts = rows.groupBy(*keys, "_bkt").count()
    before = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bkt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    agg = [F.max(F.col(order[0])).alias(LAST)]
    if first_of:
        agg.append(F.min_by(F.struct(*first_of), F.struct(*order)).alias("_first"))
    whole = rows.groupBy(*keys).agg(*agg)
    whole = whole.select(*keys, LAST, *[F.col(f"_first.{c}").alias(first_col(c)) for c in first_of])
    whole = F.broadcast(whole) if n_hot <= MAX_BROADCAST_KEYS else whole

    positioned = null_safe_join(rows, offsets, [*keys, "_bkt"])
    in_bucket = Window.partitionBy(*keys, "_bkt").orderBy(*order)
    positioned = positioned.withColumn("_pos", F.col("_start") + F.row_number().over(in_bucket))
    positioned = null_safe_join(positioned, whole, keys)
    own = F.floor((F.col("_pos") - 1) / F.lit(chunk_rows))
    is_context = F.pmod(F.col("_pos") - 1, F.lit(chunk_rows)) >= F.lit(chunk_rows - lead_rows)
    targets = F.when(is_context, F.array(own, own + 1)).otherwise(F.array(own))
    chunked = (positioned.withColumn("_own", own)
               .withColumn(CHUNK, F.explode(targets))
               .withColumn(LEAD, F.col(CHUNK) != F.col("_own"))
               .withColumn(HOT, F.lit(True))
               .drop("_bkt", "_start", "_pos", "_own"))
    chunked = chunked.withColumn(CHUNK, F.col(CHUNK).cast("int"))
    data = normal.unionByName(chunked, allowMissingColumns=bool(latest)).repartition(n_parts, *keys, CHUNK)
    if latest:
        data = latest_rows(data, [*keys, CHUNK, *order], latest)
    return Trajectories(data, keys, order, first_of, has_hot=True)
