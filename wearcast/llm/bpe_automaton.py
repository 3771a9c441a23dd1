"""Byte-pair encoding by a deterministic automaton compiled from the merge list.

The automaton reads tokens. It starts as one that accepts every sequence of
single characters, and each merge (u, v) -> w changes it by one gadget: w may
follow whatever u may follow, whatever may follow v may follow w, and v no
longer follows u. After the last merge it accepts exactly the sequences that
the merges produce. Every prefix of a word has one accepted reading, so a word
is encoded by following transitions through it once.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from hashlib import sha256
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from wearcast.llm.batches import map_texts
from wearcast.llm.tokens import CACHED_WORDS, UNSURE, L, N, S, byte_letters, tokenizer_file
from wearcast.session import read_table

#: How word-level BPE texts are split: contractions, runs of letters, single digits, runs of signs.
WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{L}]+|[{N}]|[^{S}{L}{N}]+")


def follow_table(characters: list[str], merges: list[tuple[str, str]], end: str) -> tuple[dict[str, int], np.ndarray]:
    """Apply the merge gadgets in order.

    Returns the number of each token that can occur, and for each token (a
    row) the bits of the tokens it may follow. Tokens with the word-end mark
    ``end`` are last in their word, so no token follows them.
    """
    last = re.compile(re.escape(end) + "$" if end else "(?!)").search
    tokens = {c: i for i, c in enumerate(sorted(characters, key=lambda c: bool(last(c))))}
    inner = {t: i for t, i in tokens.items() if not last(t)}
    width = len(inner) + sum(not last(v) for _, v in merges)
    follows = np.zeros((len(characters) + len(merges), -(-width // 8)), np.uint8, order="F")
    follows[: len(characters)] = np.packbits(np.arange(follows.shape[1] * 8) < len(inner), bitorder="little")

    def bit(token: str) -> tuple[int, int]:
        return inner[token] >> 3, inner[token] & 7

    for u, v in merges:
        if u not in inner or v not in tokens:
            continue
        (at, shift), column = bit(u), tokens[v]
        if not follows[column, at] >> shift & 1:
            continue  # an earlier merge always comes between
        w = u + v
        new = tokens.setdefault(w, len(tokens))
        follows[new] |= follows[tokens[u]]
        if v in inner:
            inner.setdefault(w, len(inner))
            (old, low), (to, high) = bit(v), bit(w)
            follows[: len(tokens), to] |= (follows[: len(tokens), old] >> low & 1) << high
        follows[column, at] &= ~np.uint8(1 << shift)
        if u == v:
            follows[new, at] &= ~np.uint8(1 << shift)
    return tokens, follows[: len(tokens)]


def distinct_rows(table: np.ndarray) -> tuple[list[bytes], list[int]]:
    """The different rows of a table and, for each row, the place of its like among them."""
    places: dict[bytes, int] = {}
    number = [places.setdefault(row.tobytes(), len(places)) for i in range(0, len(table), 1024) for row in np.ascontiguousarray(table[i: i + 1024])]
    return list(places), number


class Automaton:
    """The minimised transition table of a merge list, and the words it has encoded so far."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], end: str = ""):
        made = {u + v for u, v in merges}
        single = [t for t in vocabulary if t not in made and len(t.removesuffix(end) if end else t) == 1]
        tokens, follows = follow_table(single, merges, end)
        rows, arc = distinct_rows(follows)
        labels = np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)
        del follows, rows
        by_state = [np.packbits(np.unpackbits(labels[:, i: i + 128], axis=1, bitorder="little").T, axis=1, bitorder="little")
                    for i in range(0, labels.shape[1], 128)]
        self.table, state = distinct_rows(np.concatenate(by_state))
        self.end = end
        self.longest = max(map(len, tokens))
        inner = [t for t in tokens if not end or not t.endswith(end)]
        leads_to = dict(zip(inner, state, strict=False))
        #: Of each label: its id, its arc class and the state that the arc leads to.
        self.arcs = {t: (vocabulary[t], a, leads_to.get(t, -1)) for t, a in zip(tokens, arc, strict=True)}
        self.label = {i: t for t, i in vocabulary.items()}

    def encode(self, word: str) -> list[int]:
        """The ids of one word, given as a string of vocabulary characters."""
        symbols = [*word[:-1], word[-1:] + self.end] if word else []
        arcs, table, longest = self.arcs.get, self.table, self.longest
        text, size = "".join(symbols), len(symbols)
        came: list[tuple[int, int, int] | None] = [(0, -1, -1)]
        for stop in range(1, size + 1):
            upto = stop if stop < size else len(text)
            found = None
            for start in range(stop - longest if stop > longest else 0, stop):
                arc = arcs(text[start:upto])
                if arc and (before := came[start]) and (
                        not start or table[before[2]][arc[1] >> 3] >> (arc[1] & 7) & 1):
                    found = (start, arc[0], arc[2])
                    break
            came.append(found)
        ids = []
        while size:
            size, token, _ = came[size]
            ids.append(token)
        return ids[::-1]

    def decode(self, ids: list[int]) -> list[str]:
        """The labels of the arcs that the ids stand for."""
        return [self.label[i] for i in ids]


class WordCodec:
    """Splits texts into words and encodes each different word once.

    ``ids`` and ``labels`` hold, for each word, its ids and its arcs' labels,
    joined by blanks.
    """

    def __init__(self, content: str, automaton: Automaton):
        self.tokenizer, self.automaton = Tokenizer.from_str(content), automaton
        self.letter = {b: c for c, b in byte_letters().items()}
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.clear()

    def clear(self) -> None:
        self.ids = {t: str(i) for t, i in self.special.items()}
        self.labels = {t: t for t in self.special}

    def split(self, text: str) -> list[str]:
        if not text.isascii():
            if UNSURE.search(text):
                text = self.tokenizer.normalizer.normalize_str(text)
                return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
            text = normalize("NFC", text).replace("Σ", "σ")
        return WORDS.findall(text.lower())

    def words(self, text: str) -> list[str]:
        """The words of a text, all of them encoded; special tokens stay whole."""
        if len(self.ids) > CACHED_WORDS:
            self.clear()
        if any(t in text for t in self.special):
            words = [w for part in self.marks.split(text) for w in ([part] if part in self.special else self.split(part))]
        else:
            words = self.split(text)
        for word in set(words).difference(self.ids):
            ids = self.automaton.encode("".join(map(self.letter.__getitem__, word.encode())))
            self.ids[word] = " ".join(map(str, ids))
            self.labels[word] = " ".join(self.automaton.decode(ids))
        return words


@lru_cache(maxsize=2)
def compiled(content: str) -> Automaton:
    """The automaton of a word-level BPE tokenizer file's content."""
    model = json.loads(content)["model"]
    return Automaton(model["vocab"], [tuple(m) for m in model["merges"]], model["end_of_word_suffix"] or "")


_codecs: dict[str, WordCodec] = {}


def encoded_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode each text with a word-level BPE tokenizer, given as its file's content.

    Columns: doc_id, n_tokens, ids (decimal, joined by blanks) and decoded
    (the labels, joined by blanks). A NULL text counts as empty and gives no
    tokens. The automaton is compiled once; its size depends on the vocabulary
    alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, compiled(tokenizer)))

    def encode(texts: pa.Array) -> dict:
        content, automaton = shared.value
        if content not in _codecs:
            _codecs[content] = WordCodec(content, automaton)
        codec = _codecs[content]
        ids, decoded = [], []
        for text in texts.to_pylist():
            words = codec.words(text or "")
            ids.append(" ".join(map(codec.ids.__getitem__, words)))
            decoded.append(" ".join(map(codec.labels.__getitem__, words)))
        return {"n_tokens": np.array([x.count(" ") + 1 if x else 0 for x in ids], np.int64), "ids": ids, "decoded": decoded}

    return map_texts(docs, encode, "n_tokens long, ids string, decoded string")


def encoded_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every text of ``documents``, with digests of its ids and of the decoded text."""
    coded = encoded_texts(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.selectExpr("doc_id", "n_tokens", "sha2(ids, 256) AS ids_sha256", "sha2(decoded, 256) AS decoded_sha256")
