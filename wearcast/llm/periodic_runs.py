"""Find stretches of a text that repeat a passage several times in a row, and keep the passage once.

A run is a stretch of words with smallest period q (words q apart are equal)
that cannot be extended. Periods are searched by octave: for periods from s to
2 * s, a text is cut into overlapping tiles with boundaries s words apart. The
Z-values of a boundary (how far the text goes on there as it does q words
later, forwards and backwards) give the part of a run around it. Tiles are
solved on their own; Spark then brings the parts of one document and period
together and joins those that touch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.llm import hashing as H
from wearcast.llm.batches import pieces
from wearcast.session import cut_lineage

#: A run has at least so many words, and its period at least so often.
LEAST_WORDS, LEAST_TIMES = 24, 3
#: Distance of boundaries for the shortest periods. A stretch of LEAST_WORDS with a shorter period goes on over a whole one.
FIRST_STEP = 8
#: Words of a tile, in boundary distances at least, and in words at least.
TILE_STEPS, TILE_WORDS = 16, 1 << 17

KINDS = {"parts": "array<struct<period: long, start: long, stop: long>>", "runs": "array<struct<start: long, length: long, period: long>>"}


@lru_cache(maxsize=100_000)
def prime_factors(number: int) -> tuple[int, ...]:
    found, prime = [], 2
    while prime * prime <= number:
        if number % prime == 0:
            found.append(prime)
            while number % prime == 0:
                number //= prime
        prime += 1
    return (*found, number) if number > 1 else tuple(found)


def repeats_shorter(hashes: np.ndarray, unit: int, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether the ``period`` words from ``at`` are several times a shorter passage.

    ``hashes`` are those of the ``unit`` words from each place, half the smallest period or one.
    """
    result = np.zeros(len(at), bool)
    pairs = [(i, q // prime) for i, q in enumerate(period.tolist()) for prime in prime_factors(q)]
    if pairs:
        owner, shift = np.array(pairs).T
        start, last = at[owner], period[owner] - shift - unit
        same = np.ones(len(owner), bool)
        for offset in range(0, int(last.max()) + unit, unit):
            place = start + np.minimum(offset, last)
            same &= hashes[place] == hashes[place + shift]
        result[owner[same]] = True
    return result


def z_value(words: np.ndarray, here: int, there: int, most: int, back: bool = False) -> int:
    """How many words, up to ``most``, are the same from two places on, or before them."""
    if back:
        most = min(most, here)
        same = words[here - most: here][::-1] == words[there - most: there][::-1]
    else:
        most = max(min(most, len(words) - there), 0)
        same = words[here: here + most] == words[there: there + most]
    return most if same.all() else int(same.argmin())


def solve_tile(words: np.ndarray, first: int, last: int) -> Iterator[tuple[int, int, int]]:
    """Parts of runs in one tile, for boundary distances from ``first`` to ``last``.

    Gives (period, start, stop): each word from start to stop equals the one
    ``period`` words later. A part that ends inside the tile ends there in the
    text; if it is too short for a run, it is left out.
    """
    size, block = 1, words
    while size < last and len(block) > size:
        half, block, size = block, H.mix(block[:-size] * H.U(0x9E3779B97F4A7C15) + block[size:]), 2 * size
        if size < first:
            continue
        least = 1 if size == FIRST_STEP else size
        rows = np.lib.stride_tricks.sliding_window_view(np.append(block, np.zeros(2 * size, H.U)), 2 * size)[::size]
        boundary, period = np.nonzero(rows[:, least:] == rows[:, :1])
        at, period = boundary * size, period + least
        inside = at + period < len(block)
        order = np.lexsort((at[inside], period[inside]))
        at, period = at[inside][order], period[inside][order]
        if not len(at):
            continue
        new = np.append(True, (np.diff(period) != 0) | (np.diff(at) != size))
        starts, stops, period = at[new], at[np.append(new[1:], True)] + size, period[new]
        whole = ~repeats_shorter(*((words, 1) if size == FIRST_STEP else (half, size // 2)), starts, period)
        for start, stop, q in zip(starts[whole].tolist(), stops[whole].tolist(), period[whole].tolist(), strict=True):
            start -= z_value(words, start, start + q, size, back=True)
            stop += z_value(words, stop, stop + q, size)
            if start == 0 or stop + q == len(words) or stop - start + q >= max(LEAST_WORDS, LEAST_TIMES * q):
                yield q, start, stop


def tiles(size: int, longest: int) -> Iterator[tuple[int, int, int, int]]:
    """Tiles of ``size`` words for all periods that texts of up to ``longest`` words can have.

    Gives the first and last distance of boundaries, and the tile's start and
    stop. Neighbours overlap so far that each run is seen in one of them, or
    its parts touch.
    """
    shared = max(TILE_WORDS // TILE_STEPS, FIRST_STEP)
    first, last = FIRST_STEP, FIRST_STEP
    while first * LEAST_TIMES <= max(longest, LEAST_WORDS):
        while last * 2 <= shared and last * 2 * LEAST_TIMES <= longest:
            last *= 2
        core = max(TILE_STEPS * last, TILE_WORDS)
        for start in range(0, size, core):
            yield first, last, max(start - 2 * last, 0), min(start + core + 4 * last, size)
        first = last = 2 * last


def run_parts(texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
    """The number of words of each text, and the parts of runs in it."""
    hashes, words = H.word_hashes(*H.text_bytes(texts))
    counts = np.diff(words)
    ends = H.mix(np.arange(1, len(texts) + 1, dtype=H.U))  # a word of its own after each text
    hashes = np.insert(hashes, words[1:], ends)
    starts = words[:-1] + np.arange(len(texts))
    found: list[set] = [set() for _ in range(len(texts))]
    for first, last, start, stop in tiles(len(hashes), int(counts.max(initial=0))):
        for q, a, b in solve_tile(hashes[start:stop], first, last):
            text = int(np.searchsorted(starts, start + a, side="right")) - 1
            if start + b + q <= starts[text] + counts[text]:
                found[text].add((q, start + a - int(starts[text]), start + b - int(starts[text])))
    return counts, [[{"period": q, "start": a, "stop": b} for q, a, b in sorted(own)] for own in found]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("period", "start", "stop")]))
    for batch in batches:
        for piece in pieces(batch):
            counts, parts = run_parts(piece.column("text"))
            plain = [b" ".join((t or "").encode().split()).decode() for t in piece.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(counts), pa.array(parts, kind), pa.array(plain, pa.string())],
                                             names=["doc_id", "n_words", "parts", "text"])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out the words of each run after its first period."""
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
            words = np.array(text.split(" "), object)
            keep = np.ones(len(words), bool)
            for run in runs:
                keep[run["start"] + run["period"]: run["start"] + run["length"]] = False
            texts.append(" ".join(words[keep]))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "n_words", "runs")), pa.array(texts, pa.string())],
                                         names=["doc_id", "n_words", "runs", "text"])


def stitched(parts: DataFrame) -> DataFrame:
    """Runs (row, start, length, period) from parts (row, period, start, stop): those that touch or overlap are one."""
    own = Window.partitionBy("row", "period").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.max("stop").over(own.rowsBetween(Window.unboundedPreceding, -1))
    return (parts.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)))
            .withColumn("number", F.count_if("new").over(own))
            .groupBy("row", "period", "number").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
            .select("row", "start", (F.col("stop") - F.col("start") + F.col("period")).alias("length"), "period")
            .where(f"length >= greatest({LEAST_WORDS}, {LEAST_TIMES} * period)"))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find all runs of 24 or more words that have their period three times or more.

    Columns: doc_id, n_words, runs (start, length and period in words, by start
    and period) and text: the words joined by single blanks, without those of
    any run after its first period. Words are what white space separates; a
    NULL text has none. Each row counts by itself, also with a repeated or NULL
    doc_id; an empty table gives an empty result. Other columns are not read.

    Only texts in which a part of a run was found are written and shuffled.
    """
    found = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        _search, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, parts {KINDS['parts']}, text string")
    some = cut_lineage(found.where("size(parts) > 0").withColumn("row", F.monotonically_increasing_id()), "run_parts")
    runs = (stitched(some.select("row", F.inline("parts"))).groupBy("row")
            .agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs")))
    none = F.array().cast(KINDS["runs"])
    collapsed = some.drop("parts").join(runs, "row", "left").select("doc_id", "n_words", F.coalesce("runs", none).alias("runs"), "text").mapInArrow(
        _collapse, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, runs {KINDS['runs']}, text string")
    return found.where("size(parts) = 0").select("doc_id", "n_words", none.alias("runs"), "text").union(collapsed)
