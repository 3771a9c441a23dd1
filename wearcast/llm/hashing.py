"""Vectorised 64-bit hashes of the words and word n-grams in a batch of texts.

Texts are hashed straight from their UTF-8 bytes, without a Python object per
word. The hashes are the same in every process and on every machine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

U = np.uint64
#: The white space that ends a word: space and the control characters 9 to 13.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
_random = np.random.default_rng(20250101)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=U) * U(2) + U(1)
_PLACE = _random.integers(1, 1 << 63, 4096, dtype=U) * U(2) + U(1)
_ORDER = _random.integers(1, 1 << 63, 64, dtype=U) * U(2) + U(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


WORD = (1 << 64) - 1


def mix_one(x: int) -> int:
    """``mix`` for one integer."""
    x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9 & WORD
    x = (x ^ (x >> 27)) * 0x94D049BB133111EB & WORD
    return x ^ (x >> 31)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array and the offsets of each text; NULL is empty."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0]: offsets[-1]] if held else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if texts.null_count:
        missing = texts.is_null().to_numpy(zero_copy_only=False)
        if np.diff(offsets)[missing].any():
            return text_bytes(texts.fill_null(b""))
    return data, offsets


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z as a-z and everything else unchanged."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the runs of true values that stay within one text, and run counts as offsets per text."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.empty(len(inside), bool)
    before[:1] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    return starts, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word and the words' offsets per text.

    ``inside`` marks the bytes that belong to words; by default all but white space.
    """
    inside = ~SPACES[data] if inside is None else inside
    starts, words = runs(inside, offsets)
    if not len(starts):
        return np.zeros(0, U), words
    first = starts[0]
    place = np.arange(first, len(data), dtype=np.int64) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    value = _BYTE[data[first:]] * _PLACE[place & 4095]
    if len(place) > 4096 and place.max() > 4095:
        value = np.where(place > 4095, mix(value + (place >> 12).astype(U)), value)
    value[~inside[first:]] = 0
    return mix(np.add.reduceat(value, starts - first)), words


def ngram_hashes(words: np.ndarray, offsets: np.ndarray, n: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, and their offsets per text.

    With ``short``, a text of fewer words (but at least one) gives its whole sequence as one run.
    """
    count = np.diff(offsets)
    made = np.maximum(count - n + 1, 0)
    full = max(len(words) - n + 1, 0)
    value = np.zeros(full, U)
    for i in range(n):
        value += words[i: i + full] * _ORDER[i]
    keep = np.zeros(len(words) + 1, np.int64)
    some = made > 0
    np.add.at(keep, offsets[:-1][some], 1)
    np.add.at(keep, (offsets[:-1] + made)[some], -1)
    value = mix(value[np.cumsum(keep[:-1])[:full] > 0])
    ends = np.append(0, np.cumsum(made))
    brief = np.flatnonzero((count > 0) & (count < n)) if short else np.zeros(0, int)
    if len(brief):
        own = [mix((words[offsets[i]: offsets[i + 1]] * _ORDER[: count[i]]).sum(keepdims=True) + U(count[i])) for i in brief]
        value = np.insert(value, ends[brief], np.concatenate(own))
        made[brief] = 1
        ends = np.append(0, np.cumsum(made))
    return value, ends
