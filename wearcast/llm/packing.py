"""Pack tokenised documents into as few fixed-length training sequences as possible."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearcast.llm.batches import pieces
from wearcast.llm.packing_plan import plan
from wearcast.llm.tokens import byte_encoder, tokenizer_file
from wearcast.session import cut_lineage, read_table

CAPACITY = 1024
#: Rows that one task ranks at a time, about.
RANKED_ROWS = 200_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = 2) -> DataFrame:
    """Encode each text, add the id ``end``, and cut only what exceeds ``capacity``.

    Columns: doc_id, piece, start, length and ids (unsigned 32-bit, little
    endian). All pieces of a long document but the first have full length. A
    NULL text counts as empty and gives the end id alone. ``tokenizer`` is the
    content of a tokenizer file.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches):
        encode = byte_encoder(content.value).encode
        last = np.array([end], "<u4").tobytes()
        for batch in batches:
            for some in pieces(batch, "__text"):
                rows = []
                for doc, text in zip(some.column("doc_id").to_pylist(), some.column("__text").to_pylist(), strict=True):
                    ids = encode(text or "") + last
                    size = len(ids) // 4
                    edges = [0, *range(size % capacity or capacity, size + 1, capacity)]
                    rows += [(doc, i, a, b - a, ids[4 * a: 4 * b]) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("__text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def pack(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to rows with a ``length`` of 1 to ``capacity``.

    Only the histogram of lengths, at most ``capacity`` numbers, reaches the
    driver, and a plan of similar size goes back. Rows of one length are
    ranked in hash buckets, so that a frequent length is no single task. Rows
    that agree in every column are interchangeable. An empty table stays empty.
    """
    items = cut_lineage(items, "items")
    names = items.columns
    counts = np.zeros(capacity + 1, np.int64)
    for row in items.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    placed = plan(counts)
    buckets = int(counts.sum()) // RANKED_ROWS + 1

    items = items.withColumn("__bucket", F.pmod(F.xxhash64(*names), F.lit(buckets)))
    order = Window.partitionBy("length", "__bucket").orderBy(*names)
    before = Window.partitionBy("length").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (items.groupBy("length", "__bucket").count()
               .select("length", "__bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before")))
    ranked = (items.withColumn("__rank", F.row_number().over(order) - 1).join(offsets, ["length", "__bucket"])
              .select(*names, (F.col("__rank") + F.col("__before")).alias("__rank")))

    placed = placed[np.lexsort((placed[:, 1], placed[:, 0]))]
    shared = items.sparkSession.sparkContext.broadcast(placed)

    @F.pandas_udf("sequence_id long, offset long")
    def locate(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rows = shared.value
        wanted = (length.to_numpy() << 48) + rank.to_numpy()
        row = rows[np.searchsorted((rows[:, 0] << 48) + rows[:, 1], wanted, side="right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + rank.to_numpy() - row[:, 1], "offset": row[:, 4]})

    # Only lengths and ranks go to Python workers, not the items' other columns.
    return ranked.withColumn("__at", locate("length", "__rank")).select(*names, "__at.sequence_id", "__at.offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece of ``documents`` in sequences of 1024 tokens, with a checksum of its ids."""
    cut = token_pieces(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pack(cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
