"""Score texts for toxicity after undoing disguised spelling.

Insults hide behind digits and signs for letters, blanks between letters and
repeated letters. Such spellings are read as a noisy channel: a lattice of the
letters that each character may stand for, of which the Viterbi algorithm
picks the reading most likely under a character model of the whole corpus.
Terms (words and word beginnings) of the restored texts are weighed by how
surely labelled toxic texts contain them more often than others do.
"""

from __future__ import annotations

from functools import lru_cache
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm import hashing as H
from wearcast.llm.batches import map_texts
from wearcast.llm.language_id import LETTERS, distinct_words
from wearcast.llm.linear import fit, predict
from wearcast.llm.slots import slot_counts
from wearcast.session import read_table

#: Letters that digits and signs stand for.
DISGUISES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
#: Signs put between letters or over them: each may also stand for nothing.
FILLERS = ".-_*~'^"
#: Log probability of leaving a character out, and of a letter meant once but written again.
LEFT_OUT, AGAIN = -1.0, -0.5
#: Length of the character n-grams of the language model, and the least number of slots for each length.
ORDER, GRAMS = 5, 1 << 18
#: Lengths in bytes of the word beginnings that are terms besides whole words, and slots for terms.
BEGINNINGS, TERMS = (4, 5, 6, 7, 8), 1 << 21
#: Labelled documents to learn from at most; those with the smallest hashes of their doc_id.
LABELLED_TEXTS = 50_000

SIGN, FILLER = (np.isin(np.arange(256), list(x.encode())) for x in ("".join(DISGUISES), FILLERS))
ASCII = LETTERS & (np.arange(256) < 128)


def gram_slots(docs: DataFrame) -> int:
    """Slots for each length of n-gram: about four for each different one, whose number grows with the root of the corpus's size."""
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    return max(GRAMS, 1 << int(20 * size ** 0.5).bit_length())


def gram_slot(text: str, size: int = GRAMS) -> int:
    """The slot of one character n-gram of the language model."""
    value = 0
    for char in text:
        value = (value * 257 + (ord(char) & 255) + 1) & H.WORD
    return H.mix_one(value) % size + (len(text) - 1) * size


def disguised_words(texts: pa.Array) -> list[list[str]]:
    """For each text its words, in lower case, that may be disguised.

    Those with a disguising sign before a letter, a filler between letters or
    a letter three times in a row; and letters with blanks between them, three
    or more, together and with their blanks.
    """
    data, offsets = H.text_bytes(pc.utf8_lower(texts))
    found: list[list[str]] = [[] for _ in range(len(texts))]
    starts, words = H.runs(~H.SPACES[data], offsets)
    if len(data) < 3 or not len(starts):
        return found
    letter, sign, filler = LETTERS[data], SIGN[data], FILLER[data]
    odd = np.zeros(len(data), bool)
    odd[:-1] = sign[:-1] & letter[1:]
    odd[:-2] |= (letter[:-2] & filler[1:-1] & letter[2:]) | (sign[:-2] & filler[1:-1] & letter[2:])
    odd[:-2] |= ASCII[data[:-2]] & (data[:-2] == data[1:-1]) & (data[1:-1] == data[2:])
    ends = starts + np.add.reduceat((~H.SPACES[data]).astype(np.int64), starts)
    owner = np.searchsorted(words, np.arange(len(starts)), side="right") - 1
    for i in np.unique(np.searchsorted(starts, np.flatnonzero(odd), side="right") - 1).tolist():
        found[owner[i]].append(data[starts[i]: ends[i]].tobytes().decode())
    single = (ends - starts == 1) & (letter | sign)[starts]
    runs, _ = H.runs(single, words)
    for i in runs.tolist():
        stop = i
        while stop < words[owner[i] + 1] and single[stop]:
            stop += 1
        if stop - i > 2:
            found[owner[i]].append(" ".join(data[starts[i:stop]].tobytes().decode()))
    return found


def model_counts(piece: pa.RecordBatch, size: int = GRAMS):
    """Counts of the character n-grams of all lengths up to ORDER in a piece's words, with a blank on both sides."""
    _, letters, at, counts, _, _ = distinct_words(piece.column("text"), piece.column("n").to_numpy())
    words = pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(at.astype(np.int64)), pa.py_buffer(letters.tobytes()))
    joined = " " + " ".join(words.to_pylist())
    codes = np.frombuffer((joined + " ").encode("utf-32-le"), np.uint8)[::4]
    owner = np.minimum(np.cumsum(codes == 32) - 1, len(counts) - 1)
    value = np.zeros(len(codes), np.uint64)
    for n in range(1, ORDER + 1):
        full = len(codes) - n + 1
        if len(counts) == 0 or full <= 0:
            return
        value = value[:full] * np.uint64(257) + codes[n - 1:] + np.uint64(1)
        inside = np.cumsum(np.append(0, codes == 32))
        whole = inside[np.arange(full) + n - 1] - inside[np.arange(full) + 1] <= 0 if n > 1 else np.ones(full, bool)
        slots = (H.mix(value[whole]) % np.uint64(size)).astype(np.int64) + (n - 1) * size
        yield 0, slots, counts[owner[:full][whole]]


class Restorer:
    """Reads disguised words as the most likely ones under the character model."""

    def __init__(self, counts: np.ndarray):
        self.counts, self.size = counts.astype(np.float32), len(counts) // ORDER
        self.total = float(counts[: self.size].sum()) + 1.0
        self.known = lru_cache(maxsize=1 << 16)(self._known)
        self.word = lru_cache(maxsize=1 << 16)(self._word)

    def _known(self, before: str, letter: str) -> float:
        """Log probability of a letter after the letters before it, from the longest history seen."""
        penalty = 0.0
        for start in range(len(before) + 1):
            history = before[start:]
            seen = float(self.counts[gram_slot(history + letter, self.size)])
            if seen:
                return penalty + log(seen / max(seen, float(self.counts[gram_slot(history, self.size)]) if history else self.total))
            penalty -= 1.5
        return penalty - 12.0

    def _word(self, written: str) -> str:
        """The most likely reading; a blank in ``written`` may be the end of a word or nothing."""
        best: dict[str, tuple[float, tuple | None, str]] = {" ": (0.0, None, "")}  # history: value, text as a chain, last letter
        for char in written:
            options = DISGUISES.get(char, char if char.isalpha() else "")
            after: dict[str, tuple[float, tuple | None, str]] = {}

            def reach(history, value, text, last, after=after):
                if history not in after or value > after[history][0]:
                    after[history] = (value, text, last)

            for history, (value, text, last) in best.items():
                for letter in options:
                    reach((history + letter)[1 - ORDER:], value + self.known(history, letter), (text, letter), letter)
                    if letter == last:
                        reach(history, value + AGAIN, text, last)
                if char == " ":
                    reach(history, value, text, last)
                    reach(" ", value + self.known(history, " "), (text, " "), "")
                elif not char.isalpha():
                    reach(history, value + LEFT_OUT * (1 if char in FILLERS else 4), text, last)
            best = after
        _, text = max(((value + self.known(history, " "), text) for history, (value, text, _) in best.items()), key=lambda x: x[0], default=(0, None))
        letters = []
        while text:
            text, letter = text
            letters.append(letter)
        return "".join(reversed(letters))

    def restored(self, written: list[str]) -> str:
        """Disguised words as they are meant, joined by blanks."""
        return " ".join(self.word(w.strip(".,;:?\"'()*#%&<>")) for w in written)


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Slots of the terms in the texts' words, the text each one is from, and how many are whole words (these come first)."""
    data, offsets = H.text_bytes(pc.utf8_lower(texts))
    inside = LETTERS[data]
    hashes, words = H.word_hashes(data, offsets, inside)
    starts, _ = H.runs(inside, offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(words))
    slots, owners = [hashes], [owner]
    value = np.zeros(len(starts), np.uint64)
    long = np.ones(len(starts), bool)
    for i in range(max(BEGINNINGS)):
        at = starts + i
        long &= at < len(data)
        at = np.minimum(at, max(len(data) - 1, 0))
        long &= inside[at] if len(data) else long
        long &= owner == np.searchsorted(offsets, at, side="right") - 1
        value = value * np.uint64(257) + (data[at] if len(data) else 0)
        if i + 1 in BEGINNINGS:
            slots.append(H.mix(value[long] + np.uint64(i + 1 << 58)))
            owners.append(owner[long])
    return (np.concatenate(slots) % np.uint64(TERMS)).astype(np.int64), np.concatenate(owners), len(hashes)


def with_restored(texts: pa.Array, restorer: Restorer) -> pa.Array:
    """The texts followed by their restored words."""
    meant = pa.array([" " + restorer.restored(w) for w in disguised_words(texts)], pa.large_string())
    return pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""), meant, pa.scalar("", pa.large_string()))


EVIDENCE = ("words", "beginnings", "number", "share")


class ToxicityModel:
    """The character model, the weight of each term slot, and the calibration of the evidence."""

    def __init__(self, grams: np.ndarray, weights: np.ndarray, scale: np.ndarray):
        self.grams, self.weights, self.scale = grams, weights, scale
        self.restorer: Restorer | None = None

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """The largest weight of a text's words and of its word beginnings, how many beginnings have one, and all weight by words."""
        self.restorer = self.restorer or Restorer(self.grams)
        slots, owner, words = terms(with_restored(texts, self.restorer))
        weight = self.weights[slots]
        found = np.zeros((len(texts), len(EVIDENCE)), np.float32)
        np.maximum.at(found[:, 0], owner[:words], weight[:words])
        np.maximum.at(found[:, 1], owner[words:], weight[words:])
        found[:, 2] = np.log1p(np.bincount(owner[words:], weight[words:] > 0, len(texts)))
        found[:, 3] = np.log1p(100 * np.bincount(owner, weight, len(texts)) / np.maximum(np.bincount(owner[:words], minlength=len(texts)), 20))
        return found / 4


def term_weights(counts: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each term, how much more often toxic texts have it, less 2.5 standard errors; 0 if unsure.

    ``counts`` has the texts with each term, not toxic and toxic; ``texts``
    the number of texts of both kinds.
    """
    clean, toxic = counts + 0.5
    more = np.log(toxic / (texts[1] + 1)) - np.log(clean / (texts[0] + 1))
    return np.maximum(more - 2.5 * np.sqrt(1 / toxic + 1 / clean), 0).astype(np.float32)


def train(docs: DataFrame, labelled: DataFrame) -> ToxicityModel:
    """Learn the character model from all ``docs`` (text) and the terms from ``labelled`` (doc_id, text, toxic 0 or 1).

    Other labels and NULL are left out. Repeated rows count as often as they
    stand there. Without texts of both kinds, every text gets the same score:
    the share of toxic ones, and below a half if there are none at all.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.lit(0).alias("all"), F.col("text").cast("string").alias("text"))
    size = gram_slots(texts)
    grams = slot_counts(texts, lambda piece: model_counts(piece, size), 1, ORDER * size, tokens_of="all")[0].astype(np.float32)
    labelled = labelled.where("toxic IN (0, 1)").select("doc_id", F.col("text").cast("string").alias("text"), F.col("toxic").cast("long").alias("toxic"))
    shared = context.broadcast(ToxicityModel(grams, np.zeros(0), np.zeros(0)))

    def count(piece: pa.RecordBatch):
        model = shared.value
        model.restorer = model.restorer or Restorer(model.grams)
        slots, owner, _ = terms(with_restored(piece.column("text"), model.restorer))
        owner, slots = np.divmod(np.unique(owner * TERMS + slots), TERMS)
        toxic = piece.column("toxic").to_numpy()
        for kind in (0, 1):
            own = slots[toxic[owner] == kind]
            yield kind, np.append(own, TERMS), np.append(np.ones(len(own)), (toxic == kind).sum())

    counts = slot_counts(labelled, count, 2, TERMS + 1)
    model = ToxicityModel(grams, term_weights(counts[:, :-1], counts[:, -1]), np.zeros(0))
    weighed = map_texts(labelled, _weigh(context.broadcast(model)), ", ".join(f"{name} float" for name in EVIDENCE), keep=("toxic",)).toArrow()
    toxic = weighed["toxic"].to_numpy()
    if len(set(toxic.tolist())) == 2:
        model.scale = fit(np.stack([weighed[c].to_numpy() for c in EVIDENCE], axis=1), np.eye(2)[toxic], steps=1500)
    else:
        model.scale = np.zeros((len(EVIDENCE) + 1, 2), np.float32)
        model.scale[-1] = np.log([(toxic == 0).sum() + 1.5, (toxic == 1).sum() + 0.5])
    model.restorer = None
    return model


def _weigh(shared):
    def run(texts: pa.Array) -> dict:
        found = shared.value.evidence(texts)
        return dict(zip(EVIDENCE, found.T.copy(), strict=True))

    return run


def score(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, score (0 to 1) and predicted (1 from a score of 0.5); NULL and empty texts have no evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> dict:
        value = predict(shared.value.evidence(texts), shared.value.scale)[:, 1].astype(float)
        return {"score": value, "predicted": (value >= 0.5).astype(np.int32)}

    return map_texts(docs, run, "score double, predicted int", keep)


def training_rows(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, Column]:
    """Labelled documents to learn from, and the condition that marks a fifth of all, which are held out.

    At most ``LABELLED_TEXTS`` labels are used; they are broadcast, so that the
    texts stay where they are.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    chosen = labels.where("toxic IN (0, 1)").where(~held_out).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_TEXTS)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), held_out


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every text of ``documents``; held_out marks those not learned from."""
    docs = read_table(spark, data_dir, "documents")
    rows, held_out = training_rows(docs, read_table(spark, data_dir, "labels"))
    return score(docs, train(docs, rows)).select("doc_id", held_out.alias("held_out"), "score", "predicted")
