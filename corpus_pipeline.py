"""Prepare a training corpus: drop poor and toxic texts, keep one of each group of near copies, pack the rest.

Every stage takes (spark, docs, data_dir) and returns a table, which is
written as Parquet and read again as the next stage's documents. All stages
but the last return the columns of the documents. The first two judge each row
by itself, whatever its doc_id; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm import jaccard_join, packing, quality, toxicity
from wearcast.llm.tokens import tokenizer_file
from wearcast.session import cut_lineage, read_table


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each document's text beside all of its columns in one, ``row``, so that a scorer can hand whole rows on."""
    return docs.select(F.struct("*").alias("row"), "text")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on these documents, takes for good."""
    return quality.score(whole_rows(docs), quality.train(docs), keep=("row",)).where("good").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents not predicted to be toxic; learned from the labelled ones among them."""
    rows, _ = toxicity.training_rows(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score(whole_rows(docs), toxicity.train(docs, rows), keep=("row",)).where("predicted = 0").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies, and all without one or without a doc_id."""
    classes = jaccard_join.similar_documents(docs, words=5, percent=80)
    copies = cut_lineage(classes.where(F.col("component_id") < F.col("doc_id")).select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens (ids) with their places in training sequences."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``: one row for each packed piece."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
