"""Run-history parsing, labels, operating modes and grouped splits on small built rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from wearcast.operators import splits as SP
from wearcast.operators.modes import encode_op_mode, op_mode_codes, op_mode_key
from wearcast.plans.preparation import prepare_fleets
from wearcast.sources.run_history import parse_run_lines, parse_truth_lines


def _line(unit, cycle, sep=" ", tail=""):
    vals = [str(unit), str(cycle), "-0.0007", "0.0003", "100.0"] + [f"{500 + i}.25" for i in range(21)]
    return sep.join(vals) + tail


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_parse_dirty_lines(spark):
    # Made-up run-history lines with the defects the files are known to carry.
    rows = [
        ("d/train_FD001.txt", 1, _line(1, 1)),
        ("d/train_FD001.txt", 2, _line(1, 2, sep="\t", tail="  \r")),
        ("d/train_FD001.txt", 3, "   \t "),
        ("d/train_FD001.txt", 4, ""),
        ("d/train_FD001.txt", 5, _line(1, 3).replace("500.25", "NaN").replace("501.25", "4.41230e+01")),
        ("d/train_FD001.txt", 6, _line(1, 4)[:40]),
        ("d/train_FD001.txt", 7, "x" * 3000),
        ("d/train_FD001.txt", 8, _line(1, 4).replace(" 4 ", " 4.5 ", 1)),
        ("d/test_FD001.txt", 1, "  " + _line(3, 1, sep="   ")),
        ("d/notes.txt", 1, "ignored"),
    ]
    parsed = parse_run_lines(_lines(spark, rows))
    got = parsed.rows.orderBy("split", "line_no").collect()
    assert [(r["split"], r["line_no"]) for r in got] == [("test", 1), ("train", 1), ("train", 2), ("train", 5)]
    r5 = [r for r in got if r["line_no"] == 5 and r["split"] == "train"][0]
    assert r5["s1"] is None and r5["s2"] == pytest.approx(44.123)
    assert math.copysign(1.0, got[0]["setting1"]) == -1.0
    assert {r["line_no"] for r in parsed.rejects.collect()} == {6, 7, 8}


def test_truth_and_censored_labels(spark):
    rows = [("f/test_FD002.txt", i + 1, _line(u, c)) for i, (u, c) in
            enumerate([(3, 1), (3, 2), (3, 3), (3, 4), (7, 1), (7, 2)])]
    rows += [("f/RUL_FD002.txt", 1, " 10 \r"), ("f/RUL_FD002.txt", 2, ""), ("f/RUL_FD002.txt", 3, "20"),
             ("f/RUL_FD002.txt", 4, "abc")]
    lines = _lines(spark, rows)
    truth = parse_truth_lines(lines)
    assert [(r["ordinal"], r["rul_at_end"]) for r in truth.rows.orderBy("ordinal").collect()] == [(1, 10), (2, 20)]
    assert truth.rejects.count() == 1
    prepared = prepare_fleets(lines)
    fails = {(r["unit"], r["failure_cycle"]) for r in prepared.rows.collect()}
    assert fails == {(3, 14), (7, 22)}
    assert prepared.audit.collect()[0]["status"] == "ok"


def test_short_truth_leaves_unit_out(spark):
    rows = [("f/test_FD003.txt", 1, _line(4, 1)), ("f/test_FD003.txt", 2, _line(9, 1)),
            ("f/RUL_FD003.txt", 1, "5")]
    prepared = prepare_fleets(_lines(spark, rows))
    assert {r["unit"] for r in prepared.rows.collect()} == {4}
    assert [r["unit"] for r in prepared.unmatched.collect()] == [9]
    assert prepared.audit.collect()[0]["status"] == "short"


def test_run_to_failure_labels_keep_copies(spark):
    rows = [("g/train_FD001.txt", 1, _line(1, 1)), ("g/train_FD001.txt", 2, _line(1, 2)),
            ("g/train_FD001.txt", 3, _line(1, 2)), ("g/train_FD001.txt", 4, _line(1, 3))]
    got = prepare_fleets(_lines(spark, rows)).rows.orderBy("line_no").collect()
    assert [r["RUL"] for r in got] == [2, 1, 1, 0]


def test_op_mode_rounding_and_codes(spark):
    df = spark.createDataFrame(
        [(-0.0007, 0.0007, 100.0), (1.015, 0.005, 2.675), (None, float("nan"), 10.0), (10.004, 0.31, 60.0),
         (2.0, 0.0, 100.0)], "setting1 double, setting2 double, setting3 double")
    keyed = df.withColumn("op_mode", op_mode_key())
    keys = [r["op_mode"] for r in keyed.collect()]
    assert keys == ["-0.0_0.0_100.0", "1.01_0.01_2.67", "nan_nan_10.0", "10.0_0.31_60.0", "2.0_0.0_100.0"]
    codes = {r["op_mode"]: r["op_mode_id"] for r in encode_op_mode(keyed).collect()}
    assert codes["10.0_0.31_60.0"] < codes["2.0_0.0_100.0"]
    assert sorted(codes.values()) == list(range(5))


def test_clip_and_weights(spark):
    df = spark.createDataFrame([("FD001", 1, 0), ("FD001", 2, 100), ("FD001", 3, 250)],
                               "dataset string, unit bigint, RUL bigint")
    clipped = df.withColumn("RUL_clip", SP.clip_label())
    assert [r["RUL_clip"] for r in clipped.orderBy("unit").collect()] == [0, 100, 200]
    w = SP.sample_weights(SP.with_scopes(clipped)).where("scope = 'FD001'").orderBy("unit").collect()
    assert [round(r["weight"], 6) for r in w] == [2.0, 1.5, 1.0]


def test_group_splits(spark):
    df = spark.createDataFrame([("FD001" if u % 3 else "FD002", u) for u in range(1, 101)],
                               "dataset string, unit bigint")
    scoped = SP.with_scopes(df)
    exact = SP.exact_group_split(scoped)
    counts = {r["scope"]: (r["n"], r["h"]) for r in
              exact.groupBy("scope").agg(F.count("*").alias("n"), F.sum(F.col("holdout").cast("int")).alias("h"))
              .collect()}
    for n, h in counts.values():
        assert h == math.ceil(0.2 * n)
    again = SP.exact_group_split(scoped.repartition(7))
    assert sorted(exact.collect()) == sorted(again.collect())
    approx = SP.hashed_group_split(scoped)
    for r in approx.groupBy("scope").agg(F.count("*").alias("n"),
                                         F.sum(F.col("holdout").cast("int")).alias("h")).collect():
        assert abs(r["h"] - 0.2 * r["n"]) <= 3 * math.sqrt(0.16 * r["n"]) + 1
    per_unit = approx.groupBy("unit").agg(F.countDistinct("holdout").alias("k")).collect()
    assert all(r["k"] == 1 for r in per_unit)


def test_stage_table_roundtrip_csv_and_missing(spark, sf0001):
    import tempfile

    from wearcast import jobs as J
    from wearcast.sources.stage_tables import LABELLED_SCHEMA, read_stage_table, write_stage_table

    rows = J.labelled(spark, sf0001)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for fmt in ("csv", "parquet"):
        path = write_stage_table(rows, f"{root}/{fmt}", ["split", "dataset"], fmt=fmt)
        back = read_stage_table(spark, path, LABELLED_SCHEMA, fmt=fmt)
        assert back.columns == rows.columns
        assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
        with pytest.raises(Exception):
            write_stage_table(rows, path, fmt=fmt)
    with pytest.raises(Exception):
        read_stage_table(spark, f"{root}/missing", LABELLED_SCHEMA).count()


def test_group_split_holds_out_the_lowest_hashes(spark):
    rows = [(scope, unit) for scope, n in (("A", 1), ("B", 7), ("C", 3000)) for unit in range(n)]
    scoped = spark.createDataFrame(rows, "scope string, unit int")
    ranked = scoped.withColumn("h", SP.group_hash("unit")).collect()
    held = {(r.scope, r.unit) for r in SP.exact_group_split(scoped).where("holdout").collect()}
    for scope in "ABC":
        own = sorted((r.h, r.unit) for r in ranked if r.scope == scope)
        assert {u for s, u in held if s == scope} == {u for _, u in own[:-(-len(own) // 5)]}


def test_mode_codes_rank_keys_over_several_ranges(spark):
    keys = [(g, f"{i * 37 % 1000}_{i}") for g in ("train", "test", None) for i in range(500)]
    df = spark.createDataFrame(keys * 2, "split string, op_mode string").repartition(5)
    for group in ([], ["split"]):
        got = {(r["split"] if group else None, r.op_mode): r.op_mode_id for r in op_mode_codes(df, group=group).collect()}
        for name in ("train", "test", None) if group else (None,):
            own = sorted({k for g, k in keys if not group or g == name})
            assert [got[name, k] for k in own] == list(range(len(own)))


def test_a_line_is_split_and_read_once(spark):
    # Made-up lines: a valid one with a missing value, a blank one and one of carriage returns only.
    lines = spark.createDataFrame([("a/train_FD001.txt", 1, " 1 1" + " 2.5" * 23 + " NaN \r"), ("a/train_FD001.txt", 2, " \t\r"), ("a/train_FD001.txt", 3, "\r\r")],
                                  "file_name string, line_no long, line string")
    parsed = parse_run_lines(lines)
    row = parsed.rows.first()
    assert (row["unit"], row["setting1"], row["s20"], row["s21"]) == (1, 2.5, 2.5, None)
    assert [r["line_no"] for r in parsed.rejects.collect()] == [3]
    assert parsed.rows._jdf.queryExecution().optimizedPlan().toString().lower().count("as double") == 1
