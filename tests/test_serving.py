"""Serving: stored trees, and answers that do not depend on who else asks."""

from __future__ import annotations

import tempfile

import numpy as np

from wearcast import jobs as J
from wearcast.session import read_table


def test_a_sensor_missing_from_the_feed_counts_as_zero(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    read_table(spark, sf0001, "telemetry_feed").where("unit % 5 = 0").drop("s21", "setting3").write.parquet(f"{folder}/telemetry_feed.parquet")
    rows = J.serving_features_job(spark, folder)
    assert rows.count() > 0
    assert rows.where("sensors[20] <> 0 OR rm_5[20] <> 0 OR setting3 IS NOT NULL").count() == 0
    assert rows.where("sensors[1] > 0").count() > 0
