"""Streaming jobs equal their batch definitions and survive a restart without repeating work."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F
from wearcast import jobs as J
from wearcast.streaming.drops import DropTable
from wearcast.session import read_table


def test_drops_replace_and_skip(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = read_table(spark, sf0001, "source_lines")
    table = DropTable(spark, root)
    assert table.load(lines) != []
    n = table.read().count()
    assert table.load(lines) == []
    assert table.load(lines, reload=True) != []
    assert table.read().count() == n == J.labelled(spark, sf0001).count()


def test_files_outside_any_folder_are_loaded(spark):
    run = " ".join(["7", "{}"] + ["0.5"] * 24)  # made-up readings
    lines = spark.createDataFrame(
        [(f, i, run.format(i)) for f in ("train_FD001.txt", "late/train_FD001.txt") for i in (1, 2)],
        "file_name string, line_no long, line string")
    table = DropTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert table.read().count() == 0
    assert table.load(lines, ["late"]) == ["late"]
    assert table.load(lines) == [""]
    assert sorted((r.folder, r.cycle, r.RUL) for r in table.read().collect()) == [("", 1, 1), ("", 2, 0), ("late", 1, 1), ("late", 2, 0)]


def _split_feed(spark, sf0001, parts=6):
    # The feed's own rows, written as several files in arrival order so the stream sees several batches.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/feed"
    raw = read_table(spark, sf0001, "telemetry_feed")
    (raw.withColumn("_part", (F.ntile(parts).over(Window.orderBy("received_at", "reading_id"))))
        .repartition("_part").write.partitionBy("_part").parquet(folder))
    files = sorted(glob.glob(f"{folder}/_part=*/*.parquet"))
    flat = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(flat, f"part-{i:03d}.parquet"))
    return flat
