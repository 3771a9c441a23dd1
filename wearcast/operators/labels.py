"""Remaining-life labels for run-to-failure and cut-short trajectories.

Labels need each trajectory's last cycle. That is a keyed aggregate (partial
aggregation before the shuffle) joined back on the trajectory key; adaptive
execution broadcasts the per-trajectory table when it is small and splits a
skewed join partition when one trajectory is huge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.config import READINGS

TRAJ = ["split", "folder", "dataset", "unit"]
FILE = ["folder", "dataset"]
LABELLED_COLUMNS = ["split", "folder", "dataset", "line_no", "unit", "cycle", *READINGS, "failure_cycle", "RUL"]


def trajectory_extent(rows: DataFrame, keys: list[str] = TRAJ) -> DataFrame:
    """Per trajectory: last and first cycle and row count (copies included)."""
    return rows.groupBy(*keys).agg(F.max("cycle").alias("last_cycle"),
                                   F.min("cycle").alias("first_cycle"),
                                   F.count(F.lit(1)).alias("n_rows"))


def label_run_to_failure(train_rows: DataFrame) -> DataFrame:
    """RUL = last cycle of the trajectory minus cycle; the last row gets 0."""
    last = train_rows.groupBy(*TRAJ).agg(F.max("cycle").alias("_last"))
    return (train_rows.join(last, TRAJ)
            .withColumn("failure_cycle", F.lit(None).cast("bigint"))
            .withColumn("RUL", F.col("_last") - F.col("cycle"))
            .drop("_last"))


def unit_ranks(test_rows: DataFrame) -> DataFrame:
    """Distinct test units per file ranked by unit number, with their last cycle.

    The window runs over one file's distinct units, never over readings.
    """
    units = test_rows.groupBy(*FILE, "unit").agg(F.max("cycle").alias("_last"))
    w = Window.partitionBy(*FILE).orderBy("unit")
    return units.withColumn("ordinal", F.row_number().over(w).cast("bigint"))


def censored_failures(test_rows: DataFrame, truth: DataFrame) -> DataFrame:
    """Per matched test unit: failure cycle = last cycle + remaining life from truth."""
    ranked = unit_ranks(test_rows)
    matched = ranked.join(truth, [*FILE, "ordinal"])
    return matched.select(*FILE, "unit", (F.col("_last") + F.col("rul_at_end")).alias("failure_cycle"))


def label_censored(test_rows: DataFrame, truth: DataFrame) -> DataFrame:
    """failure_cycle and RUL for test rows whose unit has a truth value."""
    failures = censored_failures(test_rows, truth)
    return (test_rows.join(failures, [*FILE, "unit"])
            .withColumn("RUL", F.col("failure_cycle") - F.col("cycle")))


def units_without_truth(test_rows: DataFrame, truth: DataFrame) -> DataFrame:
    """Test units that no truth line matches (left out of the labelled table)."""
    ranked = unit_ranks(test_rows)
    return (ranked.join(truth, [*FILE, "ordinal"], "left_anti")
            .select(*FILE, "unit", "ordinal"))


def audit_truth_counts(test_rows: DataFrame, truth: DataFrame, files: DataFrame) -> DataFrame:
    """Per (folder, dataset) with a test or truth file: unit and truth counts, status.

    ``files`` lists (folder, dataset, kind) with kind 'test' or 'RUL' for every
    file present, so a file whose lines were all rejected still counts.
    """
    present = files.select(*FILE).distinct()
    n_units = test_rows.groupBy(*FILE).agg(F.countDistinct("unit").alias("n_units"))
    n_truth = truth.groupBy(*FILE).agg(F.count(F.lit(1)).alias("n_truth"))
    out = (present.join(n_units, FILE, "left").join(n_truth, FILE, "left")
           .select(*FILE, F.coalesce("n_units", F.lit(0)).cast("bigint").alias("n_units"),
                   F.coalesce("n_truth", F.lit(0)).cast("bigint").alias("n_truth")))
    status = (F.when(F.col("n_truth") == F.col("n_units"), "ok")
               .when(F.col("n_truth") > F.col("n_units"), "surplus")
               .otherwise("short"))
    return out.withColumn("status", status)


def cycle_share(rul: str = "RUL", cycle: str = "cycle"):
    """cycle / (cycle + RUL): the share of the failure cycle reached; NULL if that is 0."""
    return F.try_divide(F.col(cycle).cast("double"), (F.col(cycle) + F.col(rul)).cast("double"))
