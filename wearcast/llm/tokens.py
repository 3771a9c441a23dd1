"""Token ids of whole texts, encoded word by word with a cache."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from pathlib import Path
from unicodedata import category

import numpy as np
import tiktoken
from tokenizers import Tokenizer


def characters(kind: str, end: int = 0x530) -> str:
    """The characters below ``end`` of one general category (L or N), as ranges for a pattern."""
    own = [i for i in range(end) if category(chr(i))[0] == kind]
    starts = [i for i in own if i - 1 not in own]
    ends = [i for i in own if i + 1 not in own]
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(starts, ends, strict=True))


L, N, S = characters("L"), characters("N"), "\t-\r \x85\xa0"
#: How byte-level tokenizers split a text before they merge: contractions, words, numbers, signs and white space.
SPLIT_RULE = "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
SPLIT = re.compile(SPLIT_RULE.format(L=L, N=N, S=S))
#: Anything but Latin, Greek, Cyrillic and common punctuation: such texts are left to the tokenizer itself.
UNSURE = re.compile("[^\x00-\u052f\u2010-\u2027]")
#: Distinct words kept by an encoder before it starts afresh: where a new word is slow to encode, and where it is quick.
CACHED_WORDS, CACHED_QUICK = 1_000_000, 1 << 17


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, by default from the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabularies of byte-level tokenizers."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def as_bytes(token: str) -> bytes:
    return bytes(map(byte_letters().__getitem__, token))


class ByteEncoder(dict):
    """Encodes texts as the given byte-level BPE tokenizer does; maps each split word to its ids.

    Ids are unsigned 32-bit integers in little-endian order.
    """

    def __init__(self, content: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = json.loads(content)["model"]["vocab"]
        self.words = tiktoken.Encoding("words", pat_str=r"[\s\S]+", special_tokens={},
                                       mergeable_ranks={as_bytes(token): i for token, i in vocabulary.items()})
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = np.array(self.words.encode_ordinary(word), "<u4").tobytes()
        return ids

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if any(t in text for t in self.special) or not text.isascii() and UNSURE.search(text):
            return self.whole(text)
        if len(self) > CACHED_QUICK:
            self.clear()
        return b"".join(map(self.__getitem__, SPLIT.findall(text)))


@lru_cache(maxsize=4)
def byte_encoder(content: str) -> ByteEncoder:
    """One encoder for each tokenizer and Python worker."""
    return ByteEncoder(content)
