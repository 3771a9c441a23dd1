"""Toxicity: restored spellings, held-out accuracy, odd texts. The insults are made up for the test or from the test tables."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wearcast.llm import toxicity as T
from wearcast.session import read_table


def test_restores_disguised_words():
    words = "the idiot is stupid and a total moron said the loser who likes little things".split()
    counts = np.zeros(T.ORDER * T.GRAMS)
    for _, slots, weights in T.model_counts(pa.RecordBatch.from_pydict({"text": pa.array(words), "n": pa.array([5] * len(words))})):
        np.add.at(counts, slots, weights)
    restorer = T.Restorer(counts)
    for written, meant in {"1d10t": "idiot", "$tup1d": "stupid", "m0r0n": "moron", "stuuuupid": "stupid", "i d i o t": "idiot",
                           "l.o.s.e.r": "loser", "l0$3r!": "loser"}.items():
        assert meant in restorer.restored(T.disguised_words(pa.array([f"the {written} is"]))[0]).split(), written
    assert T.disguised_words(pa.array(["the little things, said", None])) == [[], []]
    spelled = "you are a s t u p i d m o r o n w h o l i k e s l i t t l e t h i n g s a n d i s a t o t a l l o s e r said the idiot"
    assert len(spelled) > 80
    found = restorer.restored(T.disguised_words(pa.array([spelled]))[0]).split()
    assert found == "a stupid moron who likes little things and is a total loser".split()


def test_held_out_accuracy(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    got = T.document_toxicity(spark, data_dir)
    assert got.count() == read_table(spark, data_dir, "documents").count()
    rows = got.where("held_out").join(read_table(spark, data_dir, "labels"), "doc_id")
    right = {r.toxic: r.right for r in rows.groupBy("toxic").agg(F.avg((F.col("toxic") == F.col("predicted")).cast("double")).alias("right")).collect()}
    assert right[0] > 0.99 and right[1] > 0.9


def test_odd_texts(spark):
    texts = [None, "", "fine", "you 1d10t", "é" * 9, "a" * 100000, "!!!! $$$$", "你好"]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    labelled = spark.createDataFrame([(i, "you idiot" if i % 2 else "fine thing", i % 2) for i in range(200)] + [(None, None, None)],
                                     "doc_id long, text string, toxic int")
    got = {r.doc_id: r for r in T.score(docs, T.train(labelled, labelled)).collect()}
    assert len(got) == 8 and all(0 <= r.score <= 1 for r in got.values())
    assert got[3].predicted == 1 and got[2].predicted == 0 and got[0].predicted == 0
    assert T.score(docs.limit(0), T.train(docs.limit(0), labelled.limit(0))).count() == 0
    assert T.score(docs, T.train(docs, labelled.limit(0))).where("predicted = 1").count() == 0
