"""Non-decreasing sequences in about two bits a number plus the logarithm of their mean gap (Elias-Fano coding)."""

from __future__ import annotations

import struct

import numpy as np

HEAD = struct.Struct("<qqqB7x")
#: Bits of the upper part after which the ones so far are noted, and numbers looked up at once.
SPAN, AT_ONCE = 512, 4096


def encode(values: np.ndarray) -> bytes:
    """Code a non-decreasing array of 64-bit integers.

    The lower bits of each number are stored as they are; the upper parts as
    one bit string, with a one for each number and a zero for each step.
    """
    count = len(values)
    first = int(values[0]) if count else 0
    rest = values.astype(np.uint64) - np.uint64(first & (1 << 64) - 1)
    width = max((int(rest[-1]) // count).bit_length() - 1, 0) if count else 0
    upper = (rest >> np.uint64(width)).astype(np.int64) + np.arange(count)
    bits = np.zeros(-(-(int(upper[-1]) + 1 if count else 0) // SPAN) * SPAN, np.uint8)
    bits[upper] = 1
    before = np.append(0, np.cumsum(bits.reshape(-1, SPAN).sum(axis=1, dtype=np.int64)))[:-1].astype("<u4")
    lower = np.zeros((count, width), np.uint8)
    for i in range(width):
        lower[:, i] = rest >> np.uint64(i) & np.uint64(1)
    return b"".join([HEAD.pack(count, first, len(before), width), before.tobytes(), np.packbits(bits, bitorder="little").tobytes(),
                     np.packbits(lower, bitorder="little").tobytes()])


class Sequence:
    """A coded sequence, read in place: ``sequence[i]`` for a number or an array of places."""

    def __init__(self, data: memoryview | bytes):
        self.count, first, spans, self.width = HEAD.unpack_from(data)
        self.first = np.uint64(first & (1 << 64) - 1)
        at = HEAD.size
        self.before = np.frombuffer(data, "<u4", spans, at)
        self.upper = np.frombuffer(data, np.uint8, spans * SPAN // 8, at + 4 * spans).reshape(spans, SPAN // 8)
        self.lower = np.frombuffer(data, np.uint8, -(-self.count * self.width // 8), at + 4 * spans + self.upper.size)

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, places):
        places = np.asarray(places, np.int64)
        flat = places.reshape(-1)
        found = [self._select(flat[i: i + AT_ONCE]) for i in range(0, len(flat), AT_ONCE)]
        return np.concatenate([np.zeros(0, np.int64), *found]).reshape(places.shape)[()]

    def _select(self, places: np.ndarray) -> np.ndarray:
        """The numbers at ``places``: find the span that has each one's bit, then the bit in it."""
        span = np.searchsorted(self.before, places, side="right") - 1
        ones = np.cumsum(np.unpackbits(self.upper[span], axis=1, bitorder="little"), axis=1, dtype=np.int16)
        bit = (ones > (places - self.before[span])[:, None]).argmax(axis=1)
        value = (span * SPAN + bit - places).astype(np.uint64) << np.uint64(self.width)
        at = places * self.width
        for i in range(self.width):
            value |= (self.lower[at + i >> 3] >> (at + i & 7).astype(np.uint8) & 1).astype(np.uint64) << np.uint64(i)
        return (value + self.first).view(np.int64)
