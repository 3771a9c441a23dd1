"""Runs of repeated passages against a search of every period."""

from __future__ import annotations

import random

import pyarrow as pa

from wearcast.llm import periodic_runs as P


def plain(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run (start, length, period), found by trying each period on the whole text."""
    found: dict = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start + q >= max(24, 3 * q):
                    found.setdefault((start, i - start + q), q)
                start = i + 1
    return sorted((a, n, q) for (a, n), q in found.items())


def periodic(rng: random.Random, size: int) -> list[str]:
    """Made up for the test: words with passages repeated in a row, also inside each other."""
    words: list[str] = []
    while len(words) < size:
        part = [rng.choice("abcdefgh") for _ in range(rng.choice([1, 2, 3, 5, 7, 8, 9, 15, 16, 17, 40, 130]))]
        part = part * rng.choice([1, 1, 2, 3, 4, 9, 30])
        words += part * rng.choice([1, 1, 1, 3]) + part[: rng.randrange(len(part))]
    return words[:size]


def runs_of(texts: list) -> list[list[tuple[int, int, int]]]:
    return [sorted((p["start"], p["stop"] - p["start"] + p["period"], p["period"]) for p in own) for own in P.run_parts(pa.array(texts, pa.string()))[1]]


def test_equals_trying_every_period():
    rng = random.Random(5)
    texts = [periodic(rng, rng.choice([0, 1, 23, 24, 25, 60, 200, 900, 3000])) for _ in range(120)]
    texts += [["a"] * 24, ["a"] * 23, ["a"] * 5000, ["a", "b"] * 700, texts[5], texts[5]]
    assert runs_of([" ".join(t) for t in texts]) == [plain(t) for t in texts]


def test_table(spark):
    rng = random.Random(8)
    texts = [None, "", " \n", "one", *[" ".join(periodic(rng, 2500)) for _ in range(8)], "x\ty " * 40, "x\ty " * 40]
    rows = [(i // 2 if i else None, t, "other", "other") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, row string")
    want = []
    for doc, text, *_ in rows:
        words = (text or "").split()
        runs = plain(words)
        gone = {i for a, n, q in runs for i in range(a + q, a + n)}
        want.append((doc, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["text"]) for r in P.collapse_runs(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert P.collapse_runs(docs.limit(0)).count() == 0


def test_parts_of_neighbouring_tiles_are_joined(spark, monkeypatch):
    monkeypatch.setattr(P, "TILE_WORDS", 64)
    rng = random.Random(9)
    texts = [["a", "b", "c"] * 2000 + [str(i) for i in range(300)] * 5, *[periodic(rng, 1500) for _ in range(30)]]
    _, parts = P.run_parts(pa.array([" ".join(t) for t in texts]))
    assert len(parts[0]) > 2
    rows = [(i, p["period"], p["start"], p["stop"]) for i, own in enumerate(parts) for p in own]
    runs = P.stitched(spark.createDataFrame(rows, "row long, period long, start long, stop long")).collect()
    assert sorted(tuple(r) for r in runs) == [(i, *run) for i, t in enumerate(texts) for run in plain(t)]
