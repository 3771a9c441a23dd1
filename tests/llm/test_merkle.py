"""Digest trees against a plain recomputation of every level."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from wearcast.llm.merkle import leaf_digest, manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, root string"


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def levels(nodes: list[str]) -> list[list[str]]:
    made = [nodes]
    while len(made[-1]) > 1:
        made.append([h("".join(made[-1][i: i + 8])) for i in range(0, len(made[-1]), 8)])
    return made


def others(made: list[list[str]], place: int) -> str:
    text = ""
    for nodes in made[:-1]:
        start = place - place % 8
        text += "".join(nodes[start:place] + nodes[place + 1: start + 8])
        place //= 8
    return text


def plain(rows) -> set:
    """Every document's doc_id, leaf, subroot, root and proof."""
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(row), row[0]))
    keys = sorted(groups, key=lambda k: (k is not None, (k or "").encode()))
    trees = [levels([x[2] for x in sorted(groups[k], key=lambda x: x[:3])]) for k in keys]
    top = levels([t[-1][0] for t in trees])
    return {(x[3], x[2], t[-1][0], top[-1][0], h(others(t, i) + others(top, n)))
            for n, (k, t) in enumerate(zip(keys, trees, strict=True)) for i, x in enumerate(sorted(groups[k], key=lambda x: x[:3]))}


# Made up for the test: NULLs in every column, repeated rows and keys, empty texts, one language with a single row.
ODD = [(5, "a", None, 3, "One"), (5, "a", None, 3, "One"), (5, "b", None, None, None), (None, None, "", 0, ""), (7, "x", "ä", 1, "É"),
       *[(i, "s", "en", i, f"Text {i}") for i in range(-9, 66)]]


@pytest.mark.parametrize("rows", [ODD, ODD[4:5], [(i, "s", f"l{i % 3 // 2}", 1, f"T{i}") for i in range(60_000)]])
def test_equals_a_plain_recomputation(spark, rows):
    docs = spark.createDataFrame([(*r, "other", "other") for r in rows], SCHEMA)
    received = F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    got = manifest(docs, leaf_digest(text=received)).collect()
    assert len(got) == len(rows)
    assert {tuple(r)[:5] for r in got} == plain(rows)
    changed = {leaf(r) for r in rows if r[0] is not None and r[0] % 2 == 0 and r[4] and r[4] != r[4].lower()}
    assert all((r["folded_root"] == r["root"]) == (r["leaf"] not in changed) for r in got)


def test_empty_table(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).count() == 0
