"""Token ids in binary files that a training job can map into memory.

A file holds the ids of many documents one after another, and two Elias-Fano
sequences: the documents' boundaries in the ids, and their doc_ids. All
documents of all files are in the order of doc_id.

Layout, all numbers little-endian: the header (``HEAD``), the ids in 2 or 4
bytes each, the boundaries (one more than documents), the doc_ids. Whatever
follows is to be ignored.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearcast.llm import elias_fano
from wearcast.llm.batches import pieces
from wearcast.llm.bpe_automaton import WordCodec
from wearcast.llm.tokens import UNSURE, tokenizer_file
from wearcast.session import new_work_path, read_table

#: Mark, bytes for each id, documents without a doc_id (they come first), part of the dataset, ids before this file in
#: its part, ids, bytes of the boundaries and of the doc_ids.
HEAD = struct.Struct("<4sHxxqqqqqq")
MARK = b"TOKF"
#: Ids after which a file ends, unless a single document has more.
FILE_TOKENS = 1 << 22
#: Different words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1 << 19


class WordIds(dict):
    """Encodes texts as a word-level tokenizer does; the tokenizer's model encodes each different word once."""

    def __init__(self, content: str):
        super().__init__()
        self.codec = WordCodec(content, None)
        self.tokenizer = self.codec.tokenizer
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, self.letters = self.tokenizer.model, self.codec.letter
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"

    def __missing__(self, word: str) -> bytes:
        tokens = self.model.tokenize("".join(map(self.letters.__getitem__, word.encode())))
        ids = self[word] = np.array([t.id for t in tokens], self.kind).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        if any(t in text for t in self.codec.special) or not text.isascii() and UNSURE.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, self.codec.split(text)))


@lru_cache(maxsize=2)
def word_ids(content: str) -> WordIds:
    return WordIds(content)


def file_content(part: int, before: int, docs: list, ids: list[bytes], width: int) -> bytes:
    """One file: documents in the order of doc_id (NULL first) with their ids."""
    ends = np.cumsum([0, *map(len, ids)]) // width
    known = np.array([d for d in docs if d is not None], np.int64)
    bounds, names = elias_fano.encode(ends), elias_fano.encode(known)
    head = HEAD.pack(MARK, width, len(docs) - len(known), part, before, int(ends[-1]), len(bounds), len(names))
    return b"".join([head, *ids, bounds, names])


class TokenFile:
    """The content of one file: ``len(file)``, ``file.doc_ids(places)``, ``file.bounds[places]`` and ``file.ids``."""

    def __init__(self, data: bytes):
        mark, width, self.unnamed, self.part, self.before, count, bounds, names = HEAD.unpack_from(data)
        if mark != MARK:
            raise ValueError("not a token file")
        self.ids = np.frombuffer(data, f"<u{width}", count, HEAD.size)
        at = HEAD.size + width * count
        self.bounds = elias_fano.Sequence(memoryview(data)[at: at + bounds])
        self.names = elias_fano.Sequence(memoryview(data)[at + bounds: at + bounds + names])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def document(self, place: int) -> np.ndarray:
        """The ids of one document, found without reading the others."""
        start, end = self.bounds[[place, place + 1]]
        return self.ids[start:end]

    def doc_ids(self) -> pa.Array:
        """The doc_id of every document."""
        return pa.concat_arrays([pa.nulls(self.unnamed, pa.int64()), pa.array(self.names[np.arange(len(self.names))], pa.int64())])


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end: int | None = None) -> None:
    """Encode all texts and write them to ``path``, a new folder in any storage that Spark writes to.

    ``tokenizer`` is the content of a tokenizer file. A NULL text counts as
    empty. Each document is followed by the id ``end``, if given. Rows with one
    doc_id stay apart. ``files`` holds the token files; ``parts`` has the number
    of ids before each part, one row for each task that wrote.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(tokenizer)

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(content.value)
        width = int(words.kind[-1])
        last = b"" if end is None else np.array([end], words.kind).tobytes()
        names, ids, held, before, part = [], [], 0, 0, 0

        def close():
            made = file_content(part, before, names, ids, width)
            return pa.RecordBatch.from_arrays([pa.array([made], pa.binary())], names=["content"])

        for batch in batches:
            for piece in pieces(batch):
                for doc, part, text in zip(*(piece.column(c).to_pylist() for c in ("doc_id", "part", "text")), strict=True):
                    own = words.encode(text or "") + last
                    if held and held + len(own) > FILE_TOKENS * width:
                        yield close()
                        before += held // width
                        names, ids, held = [], [], 0
                    names.append(doc)
                    ids.append(own)
                    held += len(own)
        if names:
            yield close()

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.crc32("text").alias("sum"))
    laid = texts.repartitionByRange("doc_id", "sum").sortWithinPartitions("doc_id", "sum", "text")
    made = laid.select("doc_id", F.spark_partition_id().alias("part"), "text").mapInArrow(files, "content binary")
    # The text writer puts a row's bytes in a file as they are, with a line end behind them.
    made.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).option("compression", "none").text(f"{path}/files")

    heads = stored_files(spark, path).select(F.substring("content", 1, HEAD.size).alias("content")).mapInArrow(_sizes, "part long, ids long")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    heads.groupBy("part").agg(F.sum("ids").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start")).write.parquet(f"{path}/parts")


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{path}/files").where("length > 0").select("content")


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        heads = [HEAD.unpack(x) for x in batch.column("content").to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array([h[i] for h in heads], pa.int64()) for i in (3, 5)], names=["part", "ids"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            file = TokenFile(content.as_py())
            names = file.doc_ids()
            for first in range(0, len(file), elias_fano.AT_ONCE):
                bounds = file.bounds[np.arange(first, min(first + elias_fano.AT_ONCE, len(file)) + 1)]
                ids = file.ids[bounds[0]: bounds[-1]].astype("<u4")
                cut = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1,
                                                       [None, pa.py_buffer((bounds - bounds[0]) * 4), pa.py_buffer(ids.tobytes())])
                size = len(cut)
                yield pa.RecordBatch.from_arrays([
                    names.slice(first, size), pa.array(np.full(size, file.part)), pa.array(bounds[:-1] + file.before),
                    pa.array(np.diff(bounds)), cut.cast(pa.binary())], names=["doc_id", "part", "place", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a dataset written by ``write_tokens``.

    Columns: doc_id, start (ids of all documents before it), n_tokens and ids
    (unsigned 32-bit, little-endian).
    """
    found = stored_files(spark, path).mapInArrow(_documents, "doc_id long, part long, place long, n_tokens long, ids binary")
    parts = spark.read.schema("part long, start long").parquet(f"{path}/parts")
    return found.join(F.broadcast(parts), "part").select("doc_id", (F.col("place") + F.col("start")).alias("start"), "n_tokens", "ids")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all ``documents`` to token files; place and checksum of each document as read from them."""
    path = new_work_path(spark, "token_files")
    write_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), path, end=1)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
