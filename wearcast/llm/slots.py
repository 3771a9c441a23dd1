"""Corpus-wide counts in hashed slots: a table of fixed size, however large the corpus is."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm.batches import pieces

#: Groups whose counts a task holds at once before it hands them on.
HELD_GROUPS = 8


#: Different tokens of a group that a task counts before it hands them on.
HELD_TOKENS = 150_000


def counted_tokens(batches: Iterable[pa.RecordBatch], group: str) -> Iterator[pa.RecordBatch]:
    """The different tokens (between ASCII white space) of all texts of a group, with their counts n."""
    held: dict = {}

    def hand_on(key):
        tokens = held.pop(key)
        yield pa.RecordBatch.from_arrays([pa.array([key] * len(tokens)), pa.array(tokens.keys(), pa.large_binary()).cast(pa.large_string()),
                                          pa.array(tokens.values())], names=[group, "text", "n"])

    for batch in batches:
        for key, text in zip(batch.column(group).to_pylist(), batch.column("text").to_pylist(), strict=True):
            tokens = held.setdefault(key, Counter())
            tokens.update((text or "").encode().split())
            if len(tokens) > HELD_TOKENS:
                yield from hand_on(key)
    for key in list(held):
        yield from hand_on(key)


def slot_counts(table: DataFrame, count: Callable[[pa.RecordBatch], Iterable[tuple]], groups: int, size: int,
                tokens_of: str | None = None) -> np.ndarray:
    """Sum counts over all rows into an array of ``groups`` x ``size``.

    ``count`` gets a bounded piece of ``table`` (which has a ``text`` column)
    and gives triples (group, slots, weights). Each task adds up its own rows
    first; Spark adds up the tasks' sums.
    """

    def run(batches):
        held: dict[int, np.ndarray] = {}

        def hand_on():
            for group, sums in held.items():
                slots = np.flatnonzero(sums)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(slots), group)), pa.array(slots), pa.array(sums[slots])],
                                                 names=["g", "slot", "n"])
            held.clear()

        for batch in counted_tokens(batches, tokens_of) if tokens_of else batches:
            for piece in pieces(batch, limit=1 << 20):
                for group, slots, weights in count(piece):
                    if group not in held and len(held) >= HELD_GROUPS:
                        yield from hand_on()
                    if group not in held:
                        held[group] = np.zeros(size)
                    np.add.at(held[group], slots, weights)
        yield from hand_on()

    found = table.mapInArrow(run, "g long, slot long, n double").groupBy("g", "slot").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros((groups, size))
    total[found["g"].to_numpy(), found["slot"].to_numpy()] = found["n"].to_numpy()
    return total
