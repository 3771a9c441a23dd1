"""Token totals by source, language and tokenizer version, kept up to date from changes.

Every batch of changes becomes signed rows: what a changed document counted
for so far is taken off, and what it counts for now is added. Totals are sums
of these rows, so no batch reads the corpus again. A batch is committed once
under its number; applying it again changes nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearcast.llm.batches import map_texts
from wearcast.llm.tokens import byte_encoder, tokenizer_file
from wearcast.session import new_work_path, read_table
from wearcast.streaming.tables import BatchTable

KEYS = ["source", "lang", "version"]
TOTALS = T.StructType([*(T.StructField(k, T.StringType()) for k in KEYS), T.StructField("documents", T.LongType()), T.StructField("tokens", T.LongType())])
ENTRIES = T.StructType([T.StructField("batch", T.LongType()), T.StructField("doc_id", T.LongType()), *TOTALS.fields])


class TokenTotals:
    """A log of signed entries per document and the totals per batch, in the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, tokenizer: str, version: str):
        self.tokenizer, self.version = tokenizer, version
        self.log = BatchTable(spark, f"{root}/entries", ENTRIES, append=True)
        self.sums = BatchTable(spark, f"{root}/totals", TOTALS, append=True)

    def _counted(self, changes: DataFrame) -> DataFrame:
        content = changes.sparkSession.sparkContext.broadcast(self.tokenizer)

        def count(texts: pa.Array) -> dict:
            encode = byte_encoder(content.value).encode
            return {"tokens": np.array([len(encode(t or "")) // 4 for t in texts.to_pylist()], np.int64)}

        return map_texts(changes, count, "tokens long", keep=("doc_id", "source", "lang", "change_no", "deleted"))

    def apply(self, batch: int, changes: DataFrame) -> None:
        """Commit a batch of changes (doc_id, source, lang, text, change_no, deleted).

        A row that is not deleted inserts its document or replaces what was
        known of it. Of several changes to a document the one with the highest
        change_no holds, and of those the one with most tokens. A NULL text
        has no tokens, NULL for deleted means false, and rows without a doc_id
        are left out. Documents are matched by doc_id over all versions.
        """
        if not self.log.committed(batch):
            last = (self._counted(changes).where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.struct(
                F.coalesce("change_no", F.lit(0)).alias("change_no"), F.coalesce("deleted", F.lit(False)).alias("deleted"), "tokens", "source", "lang")).alias("x"))
                .select("doc_id", "x.*"))
            known = (self.log.read().join(last.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id", *KEYS)
                     .agg((-F.sum("documents")).alias("documents"), (-F.sum("tokens")).alias("tokens")).where("documents <> 0 OR tokens <> 0"))
            added = last.where("NOT deleted").select("doc_id", "source", "lang", F.lit(self.version).alias("version"), F.lit(1).cast("long").alias("documents"), "tokens")
            self.log.commit(batch, known.unionByName(added).withColumn("batch", F.lit(batch).cast("long")))
        if not self.sums.committed(batch):
            self.sums.commit(batch, self.log.read().where(F.col("batch") == batch).groupBy(*KEYS)
                             .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")))

    def totals(self) -> DataFrame:
        """Documents and tokens by source, lang and version; keys without documents are left out."""
        return (self.sums.read().groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents <> 0"))


def document_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of ``documents``, entered as one batch of inserts."""
    kept = TokenTotals(spark, new_work_path(spark, "token_totals"), tokenizer_file("byte_bpe_50k.json"), "byte_bpe_50k")
    kept.apply(0, read_table(spark, data_dir, "documents").withColumns({"change_no": F.lit(0), "deleted": F.lit(False)}))
    return kept.totals()
