"""Stages of the corpus pipeline on small made-up texts."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from wearcast.session import read_table


def test_near_copies_from_a_similarity_of_four_fifths_are_dropped(spark):
    words = [f"w{i}" for i in range(104)]  # 100 shingles of five words
    close, far = words.copy(), words.copy()
    close[50] = "x"  # 95 shingles in common of 105
    close[90] = "y"  # 90 of 110: a similarity of 0.82
    for i in (10, 50, 90):
        far[i] = f"z{i}"  # 85 of 115: 0.74 (and less with the other copy)
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(close)), (3, " ".join(far))], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [1, 3]


def test_stages_judge_each_row_by_itself_and_keep_all_columns(spark, sf001):
    """Made up for the test: rows without a doc_id, with one of another row, without a text, and columns named as the scores."""
    known = read_table(spark, sf001, "documents").limit(400)
    good = "This is a plain and useful text about the history of rivers. It has several sentences, and each of them says something new about water and land."
    odd = [(None, good), (None, None), (1, good), (1, "x"), (None, "")]
    docs = known.withColumns({"good": F.lit(1), "score": F.lit("s"), "row": F.lit("r")}).unionByName(
        spark.createDataFrame(odd, "doc_id long, text string"), allowMissingColumns=True)
    kept = corpus_pipeline.keep_good(spark, docs, sf001)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert kept.where("text IS NULL OR text = ''").count() == 0
    assert kept.where("doc_id IS NULL").count() in (0, 1)
    clean = corpus_pipeline.drop_toxic(spark, docs, sf001)
    assert clean.columns == docs.columns and clean.where("doc_id IS NULL").count() == 3
    assert corpus_pipeline.drop_near_copies(spark, docs, sf001).where("doc_id IS NULL").count() == 3
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf001).count() == 0
