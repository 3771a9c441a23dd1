"""Jobs: each reads the tables under ``data_dir`` and returns one result DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet table
per name (``source_lines``, ``telemetry_feed``, ``score_requests``,
``model_deployments``, ``blend_weight_files``). Jobs that must persist
tables write under the session's shared checkpoint folder, always to a new
location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearcast.config import FEED_KEYS, KEY_SENSORS, READINGS, SENSORS, SETTINGS
from wearcast.operators import labels as L
from wearcast.operators import reports as REP
from wearcast.operators import splits as SP
from wearcast.operators.health import health_mean
from wearcast.operators.modes import encode_op_mode, op_mode_key
from wearcast.plans import feed_health as FH
from wearcast.plans import preparation as PREP
from wearcast.plans.feed_features import feed_sensor_features, feed_trajectories
from wearcast.operators import selectors as SEL
from wearcast.plans import training as TR
from wearcast.plans.serve import serve_and_write
from wearcast.plans.serving import conform_readings, cycle_share_observed, serving_features, serving_inputs
from wearcast.sources import blend_files as BF
from wearcast.sources import deployments as DEP
from wearcast.session import cut_lineage, new_work_path, read_table
from wearcast.sources.feed import RECEIVED, current_readings, feed_messages
from wearcast.sources.run_history import parse_run_lines, parse_truth_lines
from wearcast.sources.stage_tables import LABELLED_SCHEMA, read_stage_table, write_stage_table

ROW = [*FEED_KEYS, "cycle"]


# ---------------------------------------------------------------- inputs

def source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw run-history lines, spread over at least one partition per core.

    Parsing is CPU-heavy per line; a table stored as few large row groups
    would otherwise be parsed by as many tasks only.
    """
    lines = read_table(spark, data_dir, "source_lines")
    cores = spark.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        lines = lines.repartition(cores)
    return lines


def current(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current readings of the live feed (one per fleet, unit, cycle).

    ``columns`` names the readings a job needs; Spark does not prune fields
    inside the latest-message struct, so jobs pass them explicitly.
    """
    keep = None if columns is None else ["fleet", "unit", "cycle", *columns]
    return current_readings(read_table(spark, data_dir, "telemetry_feed"), keep)


def serving_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings for serving, where the feed may lack sensor or setting columns."""
    feed = read_table(spark, data_dir, "telemetry_feed")
    return current_readings(conform_readings(feed, ("reading_id", "recorded_at", "received_at")))


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return PREP.labelled_rows(source_lines(spark, data_dir))


def labelled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows materialised once, for jobs that pass over them several times."""
    return cut_lineage(labelled(spark, data_dir))


def labelled_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(spark, data_dir).where(F.col("split") == "train")


def persisted(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new stage table and return it read back in its own column order.

    The read-back also cuts lineage: returning the table never recomputes the
    pipeline that produced it.
    """
    path = write_stage_table(df, new_work_path(spark, name), partition_by)
    return read_stage_table(spark, path, df.schema)


# ---------------------------------------------------------------- run history

def read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings parsed from the train and test run-history lines."""
    return parse_run_lines(source_lines(spark, data_dir)).rows


def read_telemetry_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_run_lines(source_lines(spark, data_dir)).rejects


def read_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining life at the end of each cut-short unit, by position in its file."""
    return parse_truth_lines(source_lines(spark, data_dir)).rows


def prepare_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled train and test tables; side outputs are written with the tables."""
    prepared = PREP.prepare_fleets(source_lines(spark, data_dir))
    rows, _ = PREP.write_prepared(prepared, new_work_path(spark, "prepared"))
    return rows


def label_run_to_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_telemetry(spark, data_dir).where(F.col("split") == "train")
    return L.label_run_to_failure(train).select("folder", "dataset", "line_no", "unit", "cycle", "RUL")


def label_censored(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = source_lines(spark, data_dir)
    test = parse_run_lines(lines).rows.where(F.col("split") == "test")
    return L.label_censored(test, parse_truth_lines(lines).rows).select(
        "folder", "dataset", "line_no", "unit", "cycle", "failure_cycle", "RUL")


def audit_truth_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = source_lines(spark, data_dir)
    test = parse_run_lines(lines).rows.where(F.col("split") == "test")
    files = PREP.file_inventory(lines).where(F.col("kind").isin("test", "RUL"))
    return L.audit_truth_counts(test, parse_truth_lines(lines).rows, files)


def last_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.trajectory_extent(read_telemetry(spark, data_dir))


def stage_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write labelled rows partitioned by split and dataset, read them back typed."""
    path = new_work_path(spark, "stage_roundtrip")
    write_stage_table(labelled(spark, data_dir), path, ["split", "dataset"])
    return read_stage_table(spark, path, LABELLED_SCHEMA)


def fleet_rows(train: DataFrame, fleet: str) -> DataFrame:
    """Rows of one fleet named as a user typed it (outer blanks and case ignored)."""
    key = fleet.strip(" \t").upper()
    rows = train.where(F.col("dataset") == F.lit(key))
    if rows.isEmpty():
        raise ValueError(f"no rows for fleet {fleet!r}")
    return rows


def fleet_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_rows(labelled_train(spark, data_dir), " fd003 ")


def distinct_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleets of the training rows in processing (code-point) order."""
    fleets = labelled_train(spark, data_dir).select("dataset").distinct()
    return fleets.select("dataset", F.row_number().over(Window.orderBy("dataset")).cast("int").alias("position"))


def cycle_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    share = L.cycle_share()
    return labelled(spark, data_dir).select(
        "split", "folder", "dataset", "line_no", "unit", "cycle", share.alias("cycle_norm"),
        (share ** 2).alias("cycle_norm2"), (share ** 3).alias("cycle_norm3"))


def clip_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_train(spark, data_dir).select(
        "folder", "dataset", "line_no", "RUL", SP.clip_label().alias("RUL_clip"))


def sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    train = labelled_train(spark, data_dir).withColumn("RUL_clip", SP.clip_label())
    scoped = SP.sample_weights(SP.with_scopes(train))
    return scoped.select("scope", "folder", "dataset", "line_no", "weight")


def group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.exact_group_split(SP.with_scopes(labelled_train(spark, data_dir)))


def approx_group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.hashed_group_split(SP.with_scopes(labelled_train(spark, data_dir)))


# ---------------------------------------------------------------- feed windows

def sensor_statistics(spark: SparkSession, data_dir: str, kinds: list[str], out_names: dict[str, str] | None = None) -> DataFrame:
    """Trailing features of every sensor over the current readings of the feed."""
    messages = feed_messages(read_table(spark, data_dir, "telemetry_feed"), SENSORS)
    return feed_sensor_features(messages, kinds, SENSORS, out_names, latest=RECEIVED)


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 5- and 10-row mean of every sensor."""
    return sensor_statistics(spark, data_dir, ["rm_5", "rm_10"])


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 5- and 10-row sample deviation of every sensor."""
    return sensor_statistics(spark, data_dir, ["rs_5", "rs_10"])


def rolling_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 5- and 10-row range of every sensor."""
    return sensor_statistics(spark, data_dir, ["r_range_5", "r_range_10"])


def first_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of every sensor since the previous reading."""
    return sensor_statistics(spark, data_dir, ["d1"])


def ewm_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponential mean of every sensor over the whole history, decay 0.7."""
    return feed_sensor_features(current(spark, data_dir, SENSORS), ["ewm_03"], SENSORS)


def drift_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of every sensor since the engine's first reading (serving)."""
    return sensor_statistics(spark, data_dir, ["drift_raw"], {"drift_raw": "cum_drift"})


def rolling_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 20- and 40-row median of every sensor."""
    return sensor_statistics(spark, data_dir, ["med_20", "med_40"])


def rolling_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 20- and 40-row population skewness of every sensor."""
    return sensor_statistics(spark, data_dir, ["skew_20", "skew_40"])


def rolling_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 20- and 40-row slope of every sensor against row position."""
    return sensor_statistics(spark, data_dir, ["slope_20", "slope_40"])


def spectral_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spectral energy of every sensor's de-meaned last 20 readings."""
    return sensor_statistics(spark, data_dir, ["fft20"])


def mean_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of every sensor's 50-row trailing mean."""
    return sensor_statistics(spark, data_dir, ["trend50"])


def drift_per_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change since the first reading over cycle + 1 (training)."""
    return sensor_statistics(spark, data_dir, ["cum_drift"])


def cycle_norm_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = feed_trajectories(current(spark, data_dir, []))
    df = t.data.withColumn("cycle_norm", cycle_share_observed(t))
    return t.finish(df, [*ROW, "cycle_norm", (F.col("cycle_norm") ** 2).alias("cycle_norm2"),
                         (F.col("cycle_norm") ** 3).alias("cycle_norm3")])


def health_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(spark, data_dir, KEY_SENSORS).select(*ROW, health_mean(KEY_SENSORS).alias("health_index"))


def health_mean_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    return FH.health_mean_smooth(current(spark, data_dir, KEY_SENSORS))


def health_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    return FH.pca_health(current(spark, data_dir, KEY_SENSORS))


def health_rolling_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    return FH.pca_health(current(spark, data_dir, KEY_SENSORS), smooth=True)


def health_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return FH.pca_health(current(spark, data_dir, KEY_SENSORS), smooth=True, slope=True)


def health_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    return FH.minmax_health(current(spark, data_dir, SENSORS))


def health_ewm(spark: SparkSession, data_dir: str) -> DataFrame:
    return FH.minmax_health_ewm(current(spark, data_dir, SENSORS))


def health_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return FH.minmax_health_delta(current(spark, data_dir, SENSORS))


def op_mode_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(spark, data_dir, SETTINGS).select(*ROW, op_mode_key().alias("op_mode"))


def op_mode_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = current(spark, data_dir, SETTINGS).select(*ROW, op_mode_key().alias("op_mode"))
    return encode_op_mode(keyed).select(*ROW, "op_mode", "op_mode_id")


def serving_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving feature table; also written to the shared folder."""
    return persisted(spark, serving_features(serving_readings(spark, data_dir)), "serving_features")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    payload = ["recorded_at", *READINGS]
    cur = current_readings(read_table(spark, data_dir, "telemetry_feed"), ["fleet", "unit", "cycle", *payload])
    return REP.latest_per_key(cur, FEED_KEYS, "cycle", payload)


def unit_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current(spark, data_dir, ["recorded_at", *READINGS])
    cur = cur.withColumn("health_index", health_mean(KEY_SENSORS))
    return REP.unit_drilldown(cur, read_table(spark, data_dir, "score_requests"))



# ---------------------------------------------------------------- training feature stages

def base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """First feature stage over labelled train and test rows."""
    return persisted(spark, TR.base_features(labelled_table(spark, data_dir)), "base_features", ["split"])


def extra_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second feature stage: cycle powers and long-window statistics."""
    return persisted(spark, TR.extra_features(labelled_table(spark, data_dir)), "extra_features", ["split"])


def degradation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Third feature stage: mean trend, drift per cycle, unscaled health."""
    return persisted(spark, TR.degradation_features(labelled_table(spark, data_dir)), "degradation_features", ["split"])


def pca_health_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourth feature stage: principal-component health index and smoothing."""
    return persisted(spark, TR.pca_health_index(labelled_table(spark, data_dir)), "pca_health_index", ["split"])


def advanced_health_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifth feature stage: health index, smoothing, slope, operating modes."""
    return persisted(spark, TR.advanced_health_features(labelled_table(spark, data_dir)), "advanced_health_features", ["split"])


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full feature table of labelled train and test rows."""
    return persisted(spark, TR.training_features(labelled_table(spark, data_dir)), "training_features", ["split"])


def _feature_plan(spark: SparkSession, data_dir: str, inputs: list[str], leading: dict[str, int] | None = None) -> DataFrame:
    """Those columns of the training feature table that a selection of ``inputs`` uses."""
    return TR.training_features(labelled_table(spark, data_dir), [*SEL.HEAD, *SEL.columns_of(inputs)], leading)


def features_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    return SEL.features_standard(_feature_plan(spark, data_dir, SEL.STANDARD_INPUTS))


def features_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    return SEL.features_compact(_feature_plan(spark, data_dir, SEL.COMPACT_INPUTS))


def features_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return SEL.features_wide(_feature_plan(spark, data_dir, SEL.WIDE_INPUTS, SEL.WIDE_TAIL))


def global_deployment(deployments: DataFrame) -> dict:
    """The registry row with the smallest deploy_id whose scope is global."""
    row = (deployments.where(F.col("scope") == "global")
           .orderBy("deploy_id").select("deploy_id", "features").first())
    if row is None:
        raise ValueError("no global deployment registered")
    return {"deploy_id": row["deploy_id"], "features": list(row["features"])}


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving features arranged as the first global model's input vector."""
    dep = global_deployment(read_table(spark, data_dir, "model_deployments"))
    wide = serving_inputs(serving_features(serving_readings(spark, data_dir)))
    return wide.select(*ROW, F.lit(dep["deploy_id"]).cast("bigint").alias("deploy_id"),
                       SEL.align_inputs(wide, dep["features"]).alias("x"))


# ---------------------------------------------------------------- registry and weights

REGISTRY_MOMENT = dt.datetime(2026, 7, 1)


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deployment serving each scope at 2026-07-01 00:00."""
    return DEP.model_registry(read_table(spark, data_dir, "model_deployments"), REGISTRY_MOMENT)


def route_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return DEP.route_requests(read_table(spark, data_dir, "score_requests"),
                              read_table(spark, data_dir, "model_deployments"))


def blend_weights_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every valid saved blend-weight document."""
    return BF.parse_blend_documents(read_table(spark, data_dir, "blend_weight_files")).rows


def saved_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weights of the latest valid saved document."""
    return BF.latest_weights(BF.parse_blend_documents(read_table(spark, data_dir, "blend_weight_files")))


def serve_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to all scoring requests by the deployed models; written as a table."""
    return serve_and_write(read_table(spark, data_dir, "score_requests"), serving_readings(spark, data_dir),
                           read_table(spark, data_dir, "model_deployments"), read_table(spark, data_dir, "model_trees"),
                           new_work_path(spark, "answers"))
