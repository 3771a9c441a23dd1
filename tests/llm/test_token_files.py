"""Token files: exact ids, places and random access after a round trip."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wearcast.llm import elias_fano
from wearcast.llm import token_files as T
from wearcast.llm.tokens import tokenizer_file
from wearcast.session import new_work_path

#: Made up for the test: ordinary, odd, empty and long texts.
TEXTS = [None, "", " ", "Hello, WORLD!  It's   1234 o'clock.\r\n", "<|endoftext|> x<|endoftext|>", "naïve Straße ΑΣ 你好，世界", "İstanbul",
         "😀👍🏽 ok", "\x1c\x85   x", "word " * 3000, "x" * 3000, "á̀b", "'S 'LL don't", "Hello, WORLD!  It's   1234 o'clock.\r\n"]


@given(st.lists(st.integers(-(1 << 63), (1 << 63) - 1) | st.integers(0, 99), max_size=60))
def test_coded_sequences_equal_the_numbers(numbers):
    numbers = np.sort(np.array(numbers, np.int64))
    sequence = elias_fano.Sequence(elias_fano.encode(numbers))
    assert len(sequence) == len(numbers)
    assert sequence[np.arange(len(numbers))].tolist() == numbers.tolist()


def test_coded_boundaries_are_small_and_reached_singly():
    bounds = np.cumsum(np.random.default_rng(3).integers(0, 900, 50_000))
    coded = elias_fano.encode(bounds)
    assert len(coded) * 8 < 12 * len(bounds)
    sequence = elias_fano.Sequence(coded)
    assert [sequence[i] for i in (0, 777, 49_999)] == bounds[[0, 777, 49_999]].tolist()


@pytest.mark.parametrize("size", [1 << 22, 50])
def test_round_trip(spark, monkeypatch, size):
    monkeypatch.setattr(T, "FILE_TOKENS", size)
    content = tokenizer_file("word_bpe_49k.json")
    encode = Tokenizer.from_str(content).encode
    rows = [(i // 2 - 3 if i else None, text, "other") for i, text in enumerate(TEXTS)]
    path = new_work_path(spark, "test_files")
    T.write_tokens(spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3), content, path, end=1)
    found = sorted(T.read_tokens(spark, path).collect(), key=lambda r: r["start"])
    want = [(doc, [*encode(text or "", add_special_tokens=False).ids, 1]) for doc, text, _ in rows]
    got = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert [d for d, _ in got] == sorted((d for d, _ in want), key=lambda d: (d is not None, d or 0))
    assert [r["start"] for r in found] == [0, *np.cumsum([r["n_tokens"] for r in found])[:-1].tolist()]
    files = [T.TokenFile(r["content"]) for r in T.stored_files(spark, path).collect()]
    assert (len(files) > 3) == (size == 50)
    assert sorted(f.document(len(f) - 1)[-1] for f in files) == [1] * len(files)


def test_empty_table(spark):
    path = new_work_path(spark, "test_files")
    T.write_tokens(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file("word_bpe_49k.json"), path)
    assert T.read_tokens(spark, path).count() == 0
