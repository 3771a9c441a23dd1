"""The quality classifier: labeller accuracies, agreement with known labels, odd texts."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from wearcast.llm import quality as Q
from wearcast.session import read_table


def test_estimates_labeller_accuracies_without_labels():
    rng = np.random.default_rng(4)
    truth = rng.random(40000) < 0.8
    right = np.array([0.95, 0.9, 0.85, 0.8, 0.7])
    cast = np.where(rng.random((len(truth), 5)) < right, truth[:, None], ~truth[:, None]) * 2 - 1
    cast[rng.random(cast.shape) < 0.2] = 0
    patterns, place, counts = np.unique(cast, axis=0, return_inverse=True, return_counts=True)
    likely, given = Q.labeller_accuracies(patterns, counts)
    assert np.abs(given[:, 1, 1] - right).max() < 0.03
    assert ((likely[place.ravel()] > 0.5) == truth).mean() > 0.95


def test_agrees_with_known_quality_labels(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    got = Q.document_quality(spark, data_dir).join(read_table(spark, data_dir, "labels").drop("toxic").withColumnRenamed("quality", "label"), "doc_id")
    kept = {r.label: r.kept for r in got.groupBy("label").agg(F.avg(F.col("good").cast("double")).alias("kept")).collect()}
    assert kept[1] > 0.995 and kept[0] < 0.05


def test_odd_texts(spark):
    texts = [None, "", " \n", "a", "É", "fine words make a fine text. " * 9000, "## $$ ** || << >> %%%%"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, *texts])], "doc_id long, text string, quality string")
    got = {r.doc_id: r for r in Q.score(docs, Q.train(docs)).collect()}
    assert len(got) == 14 and all(0 <= r.quality <= 1 for r in got.values())
    assert not any(got[i].good for i in (0, 1, 2))
    empty = docs.limit(0)
    assert Q.score(empty, Q.train(empty)).count() == 0
