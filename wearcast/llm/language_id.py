"""Identify a text's language by its words, and by ever shorter character n-grams where a word is unknown.

A word is known only if training has seen that very word: words go by their
full 64-bit hash, n-grams by their bytes. Their counts are Spark tables that
grow with the corpus. Each different word is looked up once; the most frequent
ones are then broadcast to the texts, the others are joined, with the same
result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm import hashing as H
from wearcast.llm.batches import map_texts, pieces
from wearcast.llm.slots import counted_tokens
from wearcast.session import cut_lineage, read_table

#: Lengths of n-grams in bytes, longest first, in the steps in which words are looked up.
GRAMS = ((6, 5), (4, 3), (2, 1))
#: Frequent words whose scores are broadcast, at most, and the count up to which words are told apart by frequency.
FREQUENT, COUNTED_TO = 500_000, 10_000
#: Bytes of letters: a-z, and all beyond ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(97, 123), *range(128, 256)]] = True
#: White space beyond ASCII, such as the no-break space, as the number that its UTF-8 bytes make, and the first bytes of all these.
WIDE_SPACES = np.array([int.from_bytes(chr(c).encode(), "big") for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])
SPACE_LEADS = np.zeros(256, bool)
SPACE_LEADS[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def letter_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes of lower-case texts belong to words."""
    inside = LETTERS[data]
    lead = np.flatnonzero(SPACE_LEADS[data])
    if len(lead):
        size = np.where(data[lead] == 0xC2, 2, 3)
        code = np.zeros(len(lead), np.int64)
        for i in range(3):
            code = np.where(i < size, code << 8 | data[np.minimum(lead + i, len(data) - 1)], code)
        space = np.isin(code, WIDE_SPACES)
        for i in range(3):
            inside[lead[space & (i < size)] + i] = False
    return inside


def distinct_words(texts: pa.Array, weights: np.ndarray | None = None) -> tuple:
    """The different words of some texts, in lower case.

    Returns their hashes, their bytes, the bytes' offsets, their counts (each
    word as often as the weight of its text says), and
    for each word of the texts its place among them with offsets per text.
    """
    data, offsets = H.text_bytes(pc.utf8_lower(texts))
    inside = letter_bytes(data)
    hashes, words = H.word_hashes(data, offsets, inside)
    starts, _ = H.runs(inside, offsets)
    hashes, first, place = np.unique(hashes, return_index=True, return_inverse=True)
    counts = np.bincount(place, None if weights is None else np.repeat(weights, np.diff(words)), len(hashes))
    edges = np.append(np.flatnonzero(~inside), [*offsets[1:], len(data)])
    edges.sort()
    begin = starts[first]
    size = edges[np.searchsorted(edges, begin, side="right")] - begin if len(begin) else begin
    at = np.append(0, np.cumsum(size))
    letters = data[np.repeat(begin - at[:-1], size) + np.arange(at[-1])] if len(begin) else data[:0]
    return hashes, letters, at, counts, place, words


def gram_keys(letters: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram within a word that has a blank on both sides, as one number, and the word it is from."""
    size = np.diff(at) + 2
    padded = np.full(size.sum(), 32, np.uint8)
    owner = np.repeat(np.arange(len(size)), size)
    padded[np.arange(len(letters)) + 2 * np.repeat(np.arange(len(size)), np.diff(at)) + 1] = letters
    full = max(len(padded) - n + 1, 0)
    value = np.full(full, n, np.int64)
    for i in range(n):
        value = value << 8 | padded[i: i + full]
    whole = owner[:full] == owner[n - 1:] if n > 1 else padded != 32
    return value[whole], owner[:full][whole]


def vocabulary(texts: DataFrame) -> DataFrame:
    """The different words of a table (text, lang number): key, letters, lang and how often (n) they occur."""

    def run(batches):
        for batch in counted_tokens(batches, "lang"):
            for piece in pieces(batch):
                hashes, letters, at, counts, _, _ = distinct_words(piece.column("text"), piece.column("n").to_numpy())
                words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(hashes), [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(letters.tobytes())])
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), words.cast(pa.binary()), pa.array(np.full(len(hashes), piece.column("lang")[0].as_py(), np.int32)),
                                                  pa.array(counts.astype(np.int64))], names=["key", "letters", "lang", "n"])

    found = texts.select("text", "lang").mapInArrow(run, "key long, letters binary, lang int, n long")
    return cut_lineage(found.groupBy("key", "lang").agg(F.first("letters").alias("letters"), F.sum("n").alias("n")), "vocabulary")


def grams_of(words: DataFrame, lengths: tuple[int, ...], by: str) -> DataFrame:
    """N-grams of the words (letters, ``by``, n): length, gram, ``by`` and n, added up where a batch has them more than once."""

    def run(batches):
        for batch in batches:
            for piece in pieces(batch, "letters"):
                letters, at = H.text_bytes(piece.column("letters"))
                own, times = piece.column(by).to_numpy(), piece.column("n").to_numpy()
                for length in lengths:
                    keys, owner = gram_keys(letters, at, length)
                    order = np.lexsort((keys, own[owner]))
                    keys, owner = keys[order], owner[order]
                    first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (own[owner][1:] != own[owner][:-1])))[: len(keys)]
                    n = np.add.reduceat(times[owner], first) if len(keys) else times[:0]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(first), length, np.int32)), pa.array(keys[first]), pa.array(own[owner[first]]), pa.array(n)],
                                                     names=["length", "gram", by, "n"])

    return words.select("letters", by, "n").mapInArrow(run, f"length int, gram long, {by} {words.schema[by].dataType.simpleString()}, n long")


@dataclass
class LanguageModel:
    """Languages, the most frequent first, and a table of what was seen.

    ``table`` has length (0 for words), key, and for language i the log
    frequency s<i>.
    """

    languages: list[str]
    table: DataFrame | None

    @property
    def scores(self) -> list[str]:
        return [f"s{i}" for i in range(len(self.languages))]


def train(labelled: DataFrame) -> LanguageModel:
    """Count words and n-grams of all rows (text, lang); rows without text or lang are left out."""
    labelled = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).dropna()
    languages = [lang for _, lang in sorted((-r["count"], r["lang"]) for r in labelled.groupBy("lang").count().collect())]
    if not languages:
        return LanguageModel([], None)
    number = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1
    words = vocabulary(labelled.withColumn("lang", number.cast("int")))
    grams = grams_of(words, tuple(n for step in GRAMS for n in step), "lang")
    seen = words.select(F.lit(0).alias("length"), "key", "lang", "n").union(grams.select("length", "gram", "lang", "n"))
    each = range(len(languages))
    counts = cut_lineage(seen.groupBy("length", "key").agg(*[F.sum(F.when(F.col("lang") == i, F.col("n")).otherwise(0)).alias(f"c{i}") for i in each]), "counts")
    totals = counts.groupBy("length").agg(F.count("*").alias("different"), *[F.sum(f"c{i}").alias(f"t{i}") for i in each])
    return LanguageModel(languages, counts.join(F.broadcast(totals), "length").select(
        "length", "key", *[F.expr(f"ln((c{i} + 0.1D) / (t{i} + 0.1D * different))").cast("float").alias(f"s{i}") for i in each]))


def word_scores(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each different word (key, letters, n): key, n and the model's score columns.

    A known word has its own log frequencies. Another has the mean of those of
    its longest n-grams that were seen, or 0 in every language without any.
    """
    names = model.scores
    own = model.table.where("length = 0").drop("length")
    looked_up = cut_lineage(words.select("key", "letters", "n").join(own, "key", "left"), "words")
    done = [looked_up.where("s0 IS NOT NULL").select("key", "n", *names)]
    left = looked_up.where("s0 IS NULL").select("key", "letters", "n")
    for step in GRAMS:
        seen = model.table.where(F.col("length").isin(*step)).withColumnRenamed("key", "gram").drop("length")
        grams = grams_of(left.withColumn("n", F.lit(1).cast("long")), step, "key")
        means = (grams.join(seen, "gram").groupBy("key", "length").agg(*[(F.sum(F.col(s) * F.col("n")) / F.sum("n")).cast("float").alias(s) for s in names])
                 .groupBy("key").agg(F.max_by(F.struct(*names), "length").alias("found")))
        looked_up = cut_lineage(left.join(means, "key", "left"), "words")
        done.append(looked_up.where("found IS NOT NULL").select("key", "n", "found.*"))
        left = looked_up.where("found IS NULL").drop("found")
    done.append(left.select("key", "n", *[F.lit(0.0).cast("float").alias(s) for s in names]))
    scored = done[0]
    for more in done[1:]:
        scored = scored.union(more)
    return cut_lineage(scored, "word_scores")


def frequent_words(scored: DataFrame, most: int) -> DataFrame:
    """The most frequent words, ``most`` at most; all words of one frequency or none."""
    held = scored.groupBy(F.least("n", F.lit(COUNTED_TO)).alias("n")).count().orderBy(F.desc("n")).collect()
    least, total = COUNTED_TO + 1, 0
    for row in held:
        total += row["count"]
        if total > most:
            break
        least = row["n"]
    return scored.where(F.least("n", F.lit(COUNTED_TO)) >= least)


def identify(docs: DataFrame, model: LanguageModel, frequent: int = FREQUENT) -> DataFrame:
    """Columns doc_id, lang_pred and score (the probability of that language).

    A NULL text, or one without a letter, is ``und`` with score 0; so is every
    text if the model has seen no language. Of equally likely languages, the
    one most frequent in training wins. Repeated rows are judged one by one.
    ``frequent`` limits what is broadcast, not the result.
    """
    if not model.languages:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    names = model.scores
    texts = docs.select(F.col("text").cast("string").alias("text"), F.lit(0).alias("lang"))
    scored = word_scores(vocabulary(texts), model)
    table = frequent_words(scored, frequent).toArrow()
    keys = table["key"].to_numpy()
    order = np.argsort(keys)
    shared = docs.sparkSession.sparkContext.broadcast((keys[order], np.stack([table[s].to_numpy()[order] for s in names], axis=1)))
    row = [0]  # of one task, which gets its own copy

    def add_up(texts: pa.Array) -> dict:
        keys, values = shared.value
        hashes, _, _, _, place, words = distinct_words(texts)
        hashes = hashes.view(np.int64)
        at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
        found = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
        value = np.zeros((len(hashes), len(names)))
        value[found] = values[at[found]]
        total = np.concatenate([np.zeros((1, len(names))), np.cumsum(value[place], axis=0)])
        total = np.diff(total[words], axis=0)
        rare = ~found[place]
        ends = np.append(0, np.cumsum(rare))[words].astype(np.int32)
        start = (TaskContext.get().partitionId() << 40) + row[0]
        row[0] += len(texts)
        worded = [bool(t) and any(map(str.isalpha, t)) for t in texts.to_pylist()]
        return {"row": np.arange(start, start + len(texts)), "worded": worded, "rare": pa.ListArray.from_arrays(ends, hashes[place[rare]])} | dict(
            zip(names, total.T.copy(), strict=True))

    columns = ", ".join(f"{s} double" for s in names)
    partly = cut_lineage(map_texts(docs, add_up, f"row long, worded boolean, rare array<long>, {columns}"), "partly")
    rest = (partly.select("row", F.explode("rare").alias("key")).join(scored.drop("n"), "key")
            .groupBy("row").agg(*[F.sum(s).alias(f"more_{s}") for s in names]))
    total = partly.join(rest, "row", "left").select("doc_id", "worded", F.array(*[F.col(s) + F.coalesce(f"more_{s}", F.lit(0.0)) for s in names]).alias("total"))
    best = total.withColumn("best", F.array_max("total"))
    language = F.element_at(F.array(*map(F.lit, model.languages)), F.array_position("total", F.col("best")).cast("int"))
    return best.select("doc_id", F.when(F.col("worded"), language).otherwise("und").alias("lang_pred"),
                       F.when(F.col("worded"), F.expr("1 / aggregate(total, 0D, (sum, x) -> sum + exp(x - best))")).otherwise(0.0).alias("score"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every text of ``documents``, learned from two thirds of them; held_out marks the others."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
