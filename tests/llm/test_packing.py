"""Packing: exact token ids, gapless sequences, and few of them."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from wearcast.llm import packing as P
from wearcast.llm import packing_plan as PP
from wearcast.llm.tokens import ByteEncoder, tokenizer_file

#: Made up for the test: ordinary and odd texts.
TEXTS = [None, "", " ", "a", "Hello, world!  It's   1234 o'clock.\n\n\tYes\r\n", "<|endoftext|> x<|endoftext|>", "naïve Straße ΑΣ 你好，世界",
         "՘࢏ x Ᲊ", "😀👍🏽 ok", "\x1c\x85   x", "word " * 3000, "x" * 3000, "á̀b", "'S 'LL don't"]


def test_encoder_equals_the_tokenizer():
    content = tokenizer_file("byte_bpe_50k.json")
    plain, ours = Tokenizer.from_str(content), ByteEncoder(content)
    for text in filter(None, TEXTS):
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text[:40]


@pytest.mark.parametrize("kind", ["uniform", "large", "small", "few", "one"])
def test_plan_places_everything_once_and_close_to_the_bound(kind):
    rng = np.random.default_rng(7)
    lengths = {"uniform": lambda: rng.integers(1, 1025, 20000), "large": lambda: rng.integers(300, 700, 9000),
               "small": lambda: rng.integers(1, 90, 9000), "few": lambda: rng.choice([341, 342, 512, 1024, 200], 999), "one": lambda: np.array([7])}[kind]()
    counts = np.bincount(lengths, minlength=1025)
    rows = PP.plan(counts)
    filled: dict = {}
    for length, first, count, sequence, offset in rows.tolist():
        for i in range(count):
            filled.setdefault(sequence + i, []).append((offset, length, first + i))
    assert np.array_equal(np.bincount([x[1] for s in filled.values() for x in s], minlength=1025), counts)
    assert len({(x[1], x[2]) for s in filled.values() for x in s}) == len(lengths)
    for items in filled.values():
        at = 0
        for offset, length, _ in sorted(items):
            assert offset == at
            at += length
        assert at <= 1024
    bound = -(-lengths.sum() // 1024)
    if kind != "large":
        assert len(filled) <= bound * 1.01 + 2 if kind != "few" else len(filled) <= bound * 1.2
    else:
        assert len(filled) <= 9000 / 2 * 1.05


def test_documents_round_trip_through_sequences(spark):
    rng = random.Random(2)
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(100 + i, " ".join(rng.choices(["aa", "bb", "zebra"], k=rng.randrange(900)))) for i in range(60)]
    rows += [(5, "twice"), (5, "twice")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, length int")
    content = tokenizer_file("byte_bpe_50k.json")
    cut = P.token_pieces(docs.repartition(4), content)
    got = P.pack(cut).collect()
    plain = Tokenizer.from_str(content)
    want = sorted((i, plain.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in rows)
    whole: dict = {}
    for r in sorted(got, key=lambda r: (r.doc_id, r.piece)):
        assert r.length <= 1024 and (r.piece == 0 or r.length == 1024)
        whole.setdefault(r.doc_id, []).append(r)
    assert sum(r.length for r in got) == sum(len(x) for _, x in want)
    for i, ids in want:
        if i != 5:
            assert np.frombuffer(b"".join(r.ids for r in whole[i]), "<u4").tolist() == ids
    ends: dict = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024
    assert zlib.crc32(b"") == 0
    assert P.pack(cut.limit(0)).count() == 0
