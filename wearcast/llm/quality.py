"""A text quality classifier trained without labels.

Simple labellers vote on each text. Expectation-maximisation over the counts
of all vote patterns estimates how accurate each labeller is, and so how
likely each pattern means a good text. These probabilities train a linear
scorer on hashed character trigrams, which then judges every text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm import hashing as H
from wearcast.llm.batches import map_texts
from wearcast.llm.linear import fit, predict
from wearcast.session import read_table

#: Texts the linear scorer is trained on: those with the smallest hashes of their doc_id.
TRAINING_TEXTS = 5000
#: Slots for character trigrams, and levels of each text statistic.
TRIGRAMS, LEVELS = 2048, 10
#: How much likelier a bad vote is for a bad text than for a good one, at least.
TRUST = 20.0
#: For each labeller: the statistic it looks at, good up to the first limit, bad from the second on.
LABELLERS = {
    "signs": (0.05, 0.3),       # signs like # * $ % & | < > for each word
    "capitals": (0.3, 0.6),     # share of capitals among the letters A-Z and a-z
    "shouts": (0.05, 0.3),      # exclamation marks for each word
    "repeats": (0.75, 0.9),     # share of words that occurred before in the text
    "loose": (0.1, 0.3),        # share of words without a letter or digit
    "marked": (0.05, 0.2),      # share of words with two signs or more
    "stutters": (0.1, 0.3),     # share of words that equal the word before
    "copied_lines": (0.2, 0.5),  # share of lines with a word that repeat an earlier line
    "long_words": (12.0, 25.0),  # mean bytes of a word
}


def mark(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


SIGNS, SHOUT = mark(b"#*$%&|<>"), mark(b"!")
UPPER, LOWER = mark(bytes(range(65, 91))), mark(bytes(range(97, 123)))
NAMED = UPPER | LOWER | mark(bytes([*range(48, 58), *range(128, 256)]))


def repeated(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text the number of items that occurred before in it."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((hashes, owner))
    again = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    return np.bincount(owner[order][1:][again], minlength=len(offsets) - 1)


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row for each text: what the labellers look at, in their order; and as last column its words."""

    def total(marks: np.ndarray, edges: np.ndarray = offsets) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marks))[edges])

    hashes, words = H.word_hashes(data, offsets)
    n = np.diff(words)
    starts, _ = H.runs(~H.SPACES[data], offsets)
    named, marked = ((np.add.reduceat(x[data].astype(np.int64), starts) if len(starts) else np.zeros(0, int)) for x in (NAMED, SIGNS))
    same = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
    same[words[:-1][n > 0]] = False
    _, parts = H.runs(data != 10, offsets)
    line_hashes, _ = H.word_hashes(data, offsets, data != 10)
    letters = total(UPPER[data]) + total(LOWER[data])
    each = np.maximum(n, 1)
    return np.stack([total(SIGNS[data]) / each, total(UPPER[data]) / np.maximum(letters, 1), total(SHOUT[data]) / each,
                     repeated(hashes, words) / each, total(named == 0, words) / each,
                     total(marked > 1, words) / each, total(same, words) / each, repeated(line_hashes, parts) / np.maximum(np.diff(parts), 1), total(~H.SPACES[data]) / each, n], axis=1)


def votes(numbers: np.ndarray) -> np.ndarray:
    """1 for good, -1 for bad, 0 for neither; a text without a word gets no vote."""
    good, bad = np.array(list(LABELLERS.values())).T
    values = numbers[:, :-1]
    return np.where(numbers[:, -1:] == 0, 0, (values <= good).astype(int) - (values >= bad))


def labeller_accuracies(patterns: np.ndarray, counts: np.ndarray, trust: float = 1.0, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each vote pattern means a good text, and P(vote | class) for each labeller.

    The second result has the shape (labellers, votes bad good, classes bad
    good). A labeller that does not vote says nothing. The first guess is that
    good texts get no bad vote from most labellers. A bad vote is taken to be
    at least ``trust`` times as likely for a bad text as for a good one.
    """
    likely = np.where((patterns < 0).sum(axis=1) > (patterns > 0).sum(axis=1) / 4, 0.1, np.where((patterns < 0).any(axis=1), 0.3, 0.9))
    seen = np.stack([patterns < 0, patterns > 0], axis=2).astype(float)
    for _ in range(rounds):
        share = np.stack([1 - likely, likely], axis=1) * counts[:, None]
        given = np.einsum("pkv,pc->kvc", seen, share) + 0.5
        given /= given.sum(axis=1, keepdims=True)
        given[:, 0, 1] = np.minimum(given[:, 0, 1], given[:, 0, 0] / trust)
        given[:, 1, 1] = 1 - given[:, 0, 1]
        prior = share.sum(axis=0) + 1
        score = np.log(prior / prior.sum()) + np.einsum("pkv,kvc->pc", seen, np.log(given))
        likely = 1 / (1 + np.exp(np.clip(score[:, 0] - score[:, 1], -50, 50)))
    return likely, given


def features(data: np.ndarray, offsets: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Rows of hashed trigram frequencies (their square roots) and of the level of each statistic."""
    full = max(len(data) - 2, 0)
    value = data[:full].astype(np.uint32) * np.uint32(0x9E3779B1)
    value ^= data[1: full + 1].astype(np.uint32) * np.uint32(0x85EBCA77)
    value ^= data[2: full + 2].astype(np.uint32) * np.uint32(0xC2B2AE3D)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = owner[:full] == owner[2:]
    slot = owner[:full][whole] * TRIGRAMS + (value[whole] >> np.uint32(21))
    table = np.bincount(slot, minlength=(len(offsets) - 1) * TRIGRAMS).reshape(-1, TRIGRAMS)
    table = np.sqrt(table / np.maximum(table.sum(axis=1, keepdims=True), 1))
    good, bad = np.array(list(LABELLERS.values())).T
    level = np.clip((numbers[:, :-1] - good) / (bad - good) * (LEVELS - 2) + 1, 0, LEVELS - 1).astype(int)
    return np.concatenate([table, np.eye(LEVELS)[level].reshape(len(table), -1)], axis=1).astype(np.float16)


def _measured(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = H.text_bytes(texts)
    return data, offsets, statistics(data, offsets)


def _pattern(texts: pa.Array) -> dict:
    cast = votes(_measured(texts)[2]) + 1
    return {"pattern": (cast * 3 ** np.arange(cast.shape[1])).sum(axis=1)}


def train(docs: DataFrame, training_texts: int = TRAINING_TEXTS) -> np.ndarray:
    """Weights of the linear scorer.

    The vote patterns of all texts are counted (3 to the number of labellers
    at most); the scorer is fitted on at most ``training_texts`` texts.
    """
    patterns = map_texts(docs, _pattern, "pattern long", keep=()).groupBy("pattern").count().toArrow()
    code = patterns["pattern"].to_numpy()
    cast = code[:, None] // 3 ** np.arange(len(LABELLERS)) % 3 - 1
    likely = dict(zip(code.tolist(), labeller_accuracies(cast, patterns["count"].to_numpy(), TRUST)[0].tolist(), strict=True))

    def example(texts: pa.Array) -> dict:
        data, offsets, numbers = _measured(texts)
        return _pattern(texts) | {"x": [row.tobytes() for row in features(data, offsets, numbers)]}

    narrow = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64("doc_id").alias("order"))
    limit = narrow.select("order").orderBy("order").limit(training_texts).agg(F.max("order")).first()[0]
    sample = map_texts(narrow.where(F.col("order") <= limit), example, "pattern long, x binary", keep=("order",))
    rows = sample.orderBy("order").limit(training_texts).toArrow()
    width = TRIGRAMS + LEVELS * len(LABELLERS)
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float16).reshape(-1, width)
    good = np.array([likely[p] for p in rows["pattern"].to_pylist()])
    return fit(x, np.stack([1 - good, good], axis=1))


def score(docs: DataFrame, weights: np.ndarray, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, quality (probability of a good text) and good (quality of 0.5 or more).

    Texts that are NULL or have no word have quality 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def judge(texts: pa.Array) -> dict:
        data, offsets, numbers = _measured(texts)
        value = predict(features(data, offsets, numbers), shared.value)[:, 1].astype(float)
        value[numbers[:, -1] == 0] = 0
        return {"quality": value, "good": value >= 0.5}

    return map_texts(docs, judge, "quality double, good boolean", keep)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every text of ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    return score(docs, train(docs))
