"""Number the rows of a table in a sorted order without bringing them to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.session import cut_lineage


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``position`` (from 0) of each row in its group by ``order``, and ``total``, the group's rows.

    Rows are range partitioned, so that a group of any size is spread over many
    tasks. Only one row for each group and partition is added up. Rows that
    agree in all columns of ``order`` take any order among themselves.
    """
    names = rows.columns
    laid = cut_lineage(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                       .withColumn("__row", F.monotonically_increasing_id()), "in_order")
    laid = laid.withColumn("__part", F.shiftright("__row", 33))
    parts = laid.groupBy(group, "__part").agg(F.min("__row").alias("__first"), F.count("*").alias("__held"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(F.col(group).alias("__group"), F.col("__part").alias("__own"), "__first",
                          F.coalesce(F.sum("__held").over(before), F.lit(0)).alias("__before"),
                          F.sum("__held").over(whole).alias("total"))
    return laid.join(starts, F.expr(f"`{group}` = __group AND __part = __own")).select(
        *names, F.expr("__row - __first + __before").alias("position"), "total")
