"""Exponential means over long runs of missing values, and other exact edge cases."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from wearcast.functions import shortest_text
from wearcast.operators.sensor_features import add_sensor_features
from wearcast.operators.trajectory import split_trajectories
from wearcast.sources.run_history import parse_run_lines


def test_mean_holds_over_a_thousand_missing_values_whole_and_chunked(spark):
    values = [float(i % 7) for i in range(300)] + [None] * 1500 + [5.0, None]
    want, num, den = [], 0.0, 0.0
    for v in values:
        num, den = 0.7 * num + (v or 0.0), 0.7 * den + (v is not None)
        want.append(num / den if den > 1e-300 else want[-1])
    rows = spark.createDataFrame([(1, i, v) for i, v in enumerate(values)], "unit long, cycle long, s1 double")
    for options in ({}, {"chunk_rows": 600, "bucket_width": 128}):
        t = split_trajectories(rows, ["unit"], ["cycle"], **options)
        got = t.finish(add_sensor_features(t, ["s1"], ["ewm_03"]), ["cycle", "s1_ewm_03"]).orderBy("cycle").collect()
        assert all(math.isclose(r.s1_ewm_03, w, rel_tol=1e-9) for r, w in zip(got, want, strict=True))


def test_large_values_have_no_exponent(spark):
    row = spark.createDataFrame([(12345678.0, 0.31, -0.0, 12345678.25)], "a double, b double, c double, d double")
    got = row.select(*[shortest_text(F.col(c)).alias(c) for c in "abcd"]).first()
    assert tuple(got) == ("12345678.0", "0.31", "-0.0", "12345678.25")


def test_only_one_trailing_carriage_return_is_dropped(spark):
    line = "1 1 " + " ".join(["0.5"] * 24)
    lines = spark.createDataFrame([("d/train_FD001.txt", 1, line + "\r"), ("d/train_FD001.txt", 2, line + "\r\r")], "file_name string, line_no long, line string")
    parsed = parse_run_lines(lines)
    assert [r.line_no for r in parsed.rows.collect()] == [1] and [r.line_no for r in parsed.rejects.collect()] == [2]
