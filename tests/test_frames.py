"""Trailing statistics in arrays: batches that cut trajectories, and plans without sliding windows."""

from __future__ import annotations

import re

import numpy as np

from wearcast import jobs as J
from wearcast.operators.frames import TrailingFeatures, Windows
from wearcast.plans.feed_features import feed_sensor_features

KINDS = {"rm_5": ("rm", 5), "rs_10": ("rs", 10), "r_range_5": ("r_range", 5), "med_40": ("med", 40), "skew_20": ("skew", 20), "slope_40": ("slope", 40),
         "fft20": ("fft", 20), "d1": ("change", 1), "trend50": ("trend", 50), "drift": ("since_first", 1), "ewm": ("ewm", 1)}


def _run(x, position, size):
    features = TrailingFeatures(KINDS, len(x), 0.7)
    with np.errstate(all="ignore"):
        made = [features.add(x[:, a: a + size], position[a: a + size]) for a in range(0, x.shape[1], size)]
    return {k: np.concatenate([np.where(False if missing is None else missing, np.nan, value) for value, missing in (m[k] for m in made)], axis=1) for k in KINDS}


def test_batches_may_cut_trajectories_anywhere():
    rng = np.random.default_rng(3)
    x = 500 + np.round(rng.normal(0, 1, (2, 700)), 1)
    x[0, rng.random(700) < 0.05] = np.nan
    x[1, 200:300] = 7.3
    position = np.concatenate([np.arange(1, n + 1) for n in (1, 3, 260, 60, 376)])
    whole = _run(x, position, 700)
    assert np.isnan(whole["skew_20"][1, 220:264]).all() and not np.isnan(whole["rm_5"][1]).any()
    for size in (1, 17, 64, 333):
        for kind, got in _run(x, position, size).items():
            np.testing.assert_allclose(got, whole[kind], rtol=1e-9, atol=1e-9, err_msg=f"{kind} {size}")


def test_windows_are_put_together_from_shared_parts():
    rng = np.random.default_rng(5)
    x = 500 + np.round(rng.normal(0, 1, (3, 90)), 2)
    x[1, rng.random(90) < 0.2] = np.nan
    x[2] = 21.61
    windows = Windows(x)
    for w in (20, 40):
        for i in range(3):
            frames = [x[i, end - w: end][::-1] for end in range(w, 91)]
            apart = [frame - np.nanmean(frame) for frame in frames]
            plain = {"square": [np.nansum(d ** 2) for d in apart], "cube": [np.nansum(d ** 3) for d in apart]}
            if i != 1:
                plain |= {"tilt": [np.arange(w) @ d for d in apart], "swing": [(-1.0) ** np.arange(w) @ frame for frame in frames]}
            for name, want in plain.items():
                np.testing.assert_allclose(windows.get(name, w)[i], want, rtol=1e-9, atol=1e-8, err_msg=f"{name} {w} {i}")
    assert not windows.get("square", 40)[2].any() and (windows.get("mean", 50)[2] == 21.61).all()
    assert {w for name, w in windows._made if name == "cube"} == {2, 4, 8, 16, 20, 32, 40}


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_statistics_need_no_sliding_window(spark):
    rows = spark.createDataFrame([("FD001", 1, 1, 2.0)], "fleet string, unit long, cycle long, s1 double")
    assert "Window" not in _plan(feed_sensor_features(rows, ["med_20", "skew_40", "ewm_03"], ["s1"]))


def test_a_statistic_of_the_first_columns_only_equals_theirs():
    rng = np.random.default_rng(8)
    x, position = np.round(rng.normal(0, 1, (4, 120)), 1), np.concatenate([np.arange(1, 51), np.arange(1, 71)])
    x[0, rng.random(120) < 0.1] = np.nan
    kinds = {k: KINDS[k] for k in ("med_40", "skew_20", "ewm")}
    with np.errstate(all="ignore"):
        every = TrailingFeatures(kinds, 4, 0.7).add(x, position)
        some = TrailingFeatures(kinds, 4, 0.7, {"med_40": 3, "skew_20": 1}).add(x, position)
    for kind, n in (("med_40", 3), ("skew_20", 1), ("ewm", 4)):
        for got, want in zip(some[kind], every[kind], strict=True):
            assert (got is None) == (want is None)
            np.testing.assert_array_equal(got, want[:n])


def test_wide_inputs_need_no_statistics_that_they_leave_out(spark, sf0001):
    made = _plan(J.features_wide(spark, sf0001))
    assert "s3_med_20" in made and "s2_skew_20" in made
    assert not {"s4_med_20", "s3_skew_20", "s3_slope_20"} & set(re.findall(r"s\d+_[a-z]+_\d+", made))
