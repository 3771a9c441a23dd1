"""Trailing-window features: golden vectors, NULL handling, and chunked hot trajectories."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tests.conftest import assert_same_rows
from wearcast.plans.feed_features import feed_sensor_features

KINDS = ["rm_5", "rs_5", "r_range_5", "d1", "ewm_03", "med_20", "skew_20", "slope_20", "fft20",
         "trend50", "cum_drift"]
GOLDEN = {
    "rm_5": [10, 11, 11, 12, 13.6, 15.2],
    "rs_5": [0, 1.414214, 1, 2.160247, 4.037326, 3.834058],
    "r_range_5": [0, 2, 2, 5, 10, 9],
    "d1": [0, 2, -1, 4, 5, -2],
    "ewm_03": [10, 11.176471, 11.095890, 12.637189, 15.292272, 16.212902],
    "med_20": [10, 11, 11, 11.5, 12, 13.5],
    "skew_20": [0, 0, 0, 0.687243, 0.834851, 0.335428],
    "slope_20": [0, 2, 0.5, 1.4, 2.3, 1.942857],
    "fft20": [0, 0, 3, 46, 163, 252],
    "trend50": [None, None, None, None, None, 0.733333],
    "cum_drift": [0, 0.666667, 0.25, 1, 1.666667, 1.142857],
}


def _one_unit(spark, values, cycles=None):
    cycles = cycles or list(range(1, len(values) + 1))
    rows = [("FD001", 1, c, None if v is None else float(v)) for c, v in zip(cycles, values)]
    return spark.createDataFrame(rows, "fleet string, unit bigint, cycle bigint, s1 double")


def test_golden_vector(spark):
    out = feed_sensor_features(_one_unit(spark, [10, 12, 11, 15, 20, 18]), KINDS, ["s1"]).orderBy("cycle")
    rows = out.collect()
    for kind, want in GOLDEN.items():
        got = [r[f"s1_{kind}"] for r in rows]
        for g, w in zip(got, want):
            if w is None:
                assert g is None, (kind, got)
            else:
                assert math.isclose(g, w, abs_tol=1e-6), (kind, got, want)


def test_nulls_and_gaps(spark):
    out = feed_sensor_features(_one_unit(spark, [10, None, 20]), ["ewm_03", "slope_20", "fft20", "d1"], ["s1"])
    rows = out.orderBy("cycle").collect()
    assert [round(r["s1_ewm_03"], 6) for r in rows] == [10.0, 10.0, 16.711409]
    assert [r["s1_slope_20"] for r in rows] == [0.0, 0.0, 0.0]
    assert [r["s1_fft20"] for r in rows] == [0.0, 0.0, 0.0]
    assert [r["s1_d1"] for r in rows] == [0.0, 0.0, 0.0]
    # Position, not cycle number, is the regressor.
    gaps = feed_sensor_features(_one_unit(spark, [1, 2, 3], [1, 2, 10]), ["slope_20"], ["s1"])
    assert gaps.orderBy("cycle").collect()[-1]["s1_slope_20"] == pytest.approx(1.0)


def test_constant_frame_skew_is_null(spark):
    rows = feed_sensor_features(_one_unit(spark, [5, 5, 5]), ["skew_20"], ["s1"]).orderBy("cycle").collect()
    assert [r["s1_skew_20"] for r in rows] == [0.0, None, None]


def _long_feed(spark, n_hot=3000, n_small=40):
    rng = np.random.default_rng(7)
    rows = []
    for unit, n, fleet in [(77, n_hot, "FD002"), (5, n_small, None), (6, n_small, "FD001")]:
        x = 500 + np.cumsum(rng.normal(0, 1, n))
        for i in range(n):
            v = None if rng.random() < 0.03 else float(x[i])
            rows.append((fleet, unit, i * 2 + 1, v, float(x[i] / 3)))
    return spark.createDataFrame(rows, "fleet string, unit bigint, cycle bigint, s1 double, s2 double")


def test_chunked_hot_trajectory_equals_whole(spark):
    feed = _long_feed(spark)
    kinds = KINDS + ["rm_10", "med_40", "skew_40", "slope_40", "drift_raw"]
    whole = feed_sensor_features(feed, kinds, ["s1", "s2"]).toPandas()
    chunked = feed_sensor_features(feed, kinds, ["s1", "s2"], chunk_rows=700, lead_rows=512).toPandas()
    assert_same_rows(chunked, whole, ["fleet", "unit", "cycle"], rel=1e-9, abs_=1e-7)


def _brute(values, w, fn):
    out = []
    for i in range(len(values)):
        frame = values[max(0, i - w + 1): i + 1]
        out.append(fn(frame))
    return out


def test_against_brute_force(spark):
    feed = _long_feed(spark, n_hot=300)
    got = feed_sensor_features(feed, ["rm_5", "rs_10", "skew_20", "slope_40", "fft20", "ewm_03"], ["s1"]).toPandas()
    pdf = feed.toPandas()
    for (fleet, unit), g in pdf.groupby(["fleet", "unit"], dropna=False):
        g = g.sort_values("cycle")
        x = g["s1"].tolist()
        mine = got[(got.unit == unit)].sort_values("cycle")

        def mean(f):
            v = [a for a in f if a is not None and not math.isnan(a)]
            return float(np.mean(v)) if v else None

        def std(f):
            v = [a for a in f if a is not None and not math.isnan(a)]
            return float(np.std(v, ddof=1)) if len(v) > 1 else 0.0

        def skew(f):
            if any(a is None or math.isnan(a) for a in f):
                return None
            if len(f) == 1:
                return 0.0
            a = np.array(f)
            m2 = np.mean((a - a.mean()) ** 2)
            return None if m2 == 0 else float(np.mean((a - a.mean()) ** 3) / m2 ** 1.5)

        def slope(f):
            if len(f) < 2 or any(a is None or math.isnan(a) for a in f):
                return 0.0
            return float(np.polyfit(np.arange(len(f)), np.array(f), 1)[0])

        def fft(f):
            if len(f) < 3 or any(a is None or math.isnan(a) for a in f):
                return 0.0
            a = np.array(f) - np.mean(f)
            return float(np.sum(np.abs(np.fft.rfft(a)) ** 2))

        ewm = pd.Series(x, dtype=float).ewm(alpha=0.3, adjust=True, ignore_na=False).mean().tolist()
        expect = {"s1_rm_5": _brute(x, 5, mean), "s1_rs_10": _brute(x, 10, std),
                  "s1_skew_20": _brute(x, 20, skew), "s1_slope_40": _brute(x, 40, slope),
                  "s1_fft20": _brute(x, 20, fft), "s1_ewm_03": ewm}
        for col, want in expect.items():
            for a, b in zip(mine[col].tolist(), want):
                if b is None or (isinstance(b, float) and math.isnan(b)):
                    assert a is None or math.isnan(a), (col, a, b)
                else:
                    assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6), (col, a, b)


def test_chunked_history_with_repeated_lines(spark):
    from wearcast.plans import training as TR

    rng = np.random.default_rng(11)
    rows, line = [], 0
    for unit, n in ((1, 2600), (2, 60)):
        x = 600 + np.cumsum(rng.normal(0, 0.5, n))
        for i in range(n):
            copies = 2 if rng.random() < 0.05 else 1
            for _ in range(copies):
                line += 1
                rows.append(("train", "d0", "FD001", line, unit, i + 1, float(x[i]), float(x[i] * 0.5), n - i - 1))
    df = spark.createDataFrame(rows, "split string, folder string, dataset string, line_no bigint, unit bigint, "
                                     "cycle bigint, s1 double, s2 double, RUL bigint")
    kinds = ["rm_5", "ewm_03", "skew_40", "slope_20", "fft20", "trend50", "cum_drift"]

    def run(**options):
        from wearcast.operators.sensor_features import add_sensor_features
        from wearcast.operators.trajectory import split_trajectories

        t = split_trajectories(df, TR.TRAJECTORY, TR.ORDER, first_of=["s1", "s2"], **options)
        out = add_sensor_features(t, ["s1", "s2"], kinds)
        return t.finish(out, ["split", "folder", "dataset", "line_no"]
                        + [f"{s}_{k}" for k in kinds for s in ("s1", "s2")]).toPandas()

    assert_same_rows(run(chunk_rows=600, lead_rows=512, bucket_width=97), run(),
                     ["split", "folder", "dataset", "line_no"], rel=1e-9, abs_=1e-7)
