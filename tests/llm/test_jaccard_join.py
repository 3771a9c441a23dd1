"""Near-duplicate classes against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from wearcast.llm import jaccard_join as J


def brute(rows, words, percent):
    sets = {}
    for i, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        seq = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets[i] = {tuple(seq[k:k + words]) for k in range(len(seq) - words + 1)} or ({tuple(seq)} if seq else set())
    root = {i: i for i in sets}
    links = dict.fromkeys(sets, 0)

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: (len(s), top(i), links[i]) for i, s in sets.items()}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: exact copies, copies with a few changed words, chains of changes, and odd ones."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    made = []
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([2, 5, 12, 40, 150, 300]))
        for _ in range(rng.choice([1, 3, 8])):
            made.append(" ".join(base))
            base = [rng.choice(words) if rng.random() < 0.012 else w for w in base]
    made += [None, "", "  \n ", "one", "ONE", "one two", "two one", "É a b c", "é a b c", "x " * 5000]
    rng.shuffle(made)
    return list(enumerate(made, 100))


@pytest.mark.parametrize(("words", "percent", "tile"), [(3, 90, 512), (5, 80, 4)])
def test_same_classes_as_comparing_all_pairs(spark, rows, words, percent, tile):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, root string, tile int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links)
           for r in J.similar_documents(docs.repartition(3), words, percent, tile).collect()}
    assert got == brute(rows, words, percent)


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert J.similar_documents(spark.createDataFrame([], schema)).count() == 0
    got = J.similar_documents(spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (1, 1), (1, 1)]


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_always_share_a_signature(percent):
    rng = np.random.default_rng(5)
    for size in (3, 11, 19, 60, 700):
        for _ in range(60):
            one = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64) * np.uint64(2))
            gone = rng.integers(0, max(1, size * (100 - percent) // 190) + 1)
            other = np.unique(np.append(one[gone:], rng.integers(0, 1 << 63, size * (100 - percent) // 200).astype(np.uint64)))
            common = len(np.intersect1d(one, other))
            if 100 * common >= percent * (len(one) + len(other) - common):
                token = np.concatenate([one, other])
                _, place, held = np.unique(token, return_inverse=True, return_counts=True)
                held = held[place] * (1 + token % np.uint64(7)).astype(int)  # as if further sets had some of them
                owner = np.repeat([0, 1], [len(one), len(other)])
                some = held > 1
                sizes = np.array([len(one), len(other)])
                owner, token = J.first_shared(sizes, owner[some], token[some], held[some], percent)
                assert np.intersect1d(token[owner == 0], token[owner == 1]).size


def test_texts_with_a_common_passage_only_are_no_candidates(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    docs = spark.createDataFrame([(i, passage + "".join(f" w{i}x{k}" for k in range(30))) for i in range(50)], "doc_id long, text string")
    assert J.signed_sets(docs, 5, 80, 3).count() == 0
    assert J.signed_sets(docs.union(docs.selectExpr("doc_id + 100", "concat(text, ' end')")), 5, 80, 3).count() == 100


@pytest.mark.parametrize("kind", ["long", "string"])
def test_possible_members_keeps_every_wanted_row(spark, kind):
    table = spark.range(20_000).selectExpr(f"cast(id AS {kind}) AS node", "id AS own_value")
    wanted = table.where("own_value % 97 = 0").select("node")
    kept = J.possible_members(table, wanted, "node")
    assert kept.columns == table.columns
    assert kept.join(wanted, "node", "left_semi").count() == wanted.count()
    assert kept.count() < 2 * wanted.count()
    assert J.possible_members(table, wanted.limit(0), "node").count() == 0


@pytest.mark.parametrize("size", [1, 7, 1 << 12])
def test_remembered_signatures_lose_no_connection(size):
    rng = np.random.default_rng(9)
    shared = J.SharedSignatures(size)
    given, links = {}, []
    for owner in range(1, 80):
        signs = np.unique(rng.integers(0, 150, 6).astype(np.uint64))
        new, earlier = shared.split(signs, owner)
        for s in new.tolist():
            given.setdefault(s, []).append(owner)
        assert all(any(e in given[s] for e in earlier.tolist()) for s in set(signs.tolist()) - set(new.tolist()))
        links += earlier.tolist()
    assert size == 1 or links
