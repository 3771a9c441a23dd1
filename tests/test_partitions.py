"""Partitions of the trajectory windows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wearcast.operators.trajectory import PARTITION_ROWS, window_partitions
from wearcast.plans.feed_features import feed_sensor_features
from wearcast.sources.feed import RECEIVED, current_readings, feed_messages
from wearcast.session import read_table


def test_more_rows_get_more_partitions(spark):
    assert window_partitions(spark, 1000 * PARTITION_ROWS) == 1000


@pytest.mark.parametrize("chunk_rows", [250_000, 520])
def test_corrected_readings_need_no_exchange_of_their_own(spark, sf0001, chunk_rows):
    """Made up for the test: one long engine, and every third message corrected later."""
    feed = read_table(spark, sf0001, "telemetry_feed").where("unit % 7 = 0 OR unit < 100")
    long = spark.range(1300).crossJoin(feed.limit(1)).withColumns(
        {"unit": F.lit(-1).cast("long"), "cycle": F.col("id"), "reading_id": F.col("id") + 10**9, "s1": F.rand(3)}).select(feed.columns)
    feed = feed.unionByName(long)
    feed = feed.unionByName(feed.where("reading_id % 3 = 0").withColumns({"reading_id": F.col("reading_id") + 10**12, "s1": F.col("s1") + 1})).localCheckpoint()
    kinds = ["rm_5", "slope_20", "drift_raw"]
    made = feed_sensor_features(feed_messages(feed, ["s1"]), kinds, ["s1"], latest=RECEIVED, chunk_rows=chunk_rows)
    plain = feed_sensor_features(current_readings(feed, ["s1"]), kinds, ["s1"], chunk_rows=chunk_rows)
    got, want = (df.orderBy("fleet", "unit", "cycle").toPandas() for df in (made, plain))
    assert len(got) == len(want) > 1300 and got.equals(want)
    if chunk_rows == 250_000:
        assert made._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
