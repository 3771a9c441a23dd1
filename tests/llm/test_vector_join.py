"""Vector links against the full table of cosines."""

from __future__ import annotations

import numpy as np

from wearcast.llm import vector_join as V
from wearcast.llm.components import local_roots


def test_equal_to_all_cosines(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 16))
    x = np.repeat(centres, 8, axis=0) + rng.normal(size=(320, 16)) * rng.choice([0, 0.2, 0.35, 0.5], size=(320, 1))
    rows = [(i, v.astype(np.float32).tolist(), 1) for i, v in enumerate(x)]
    nan = float("nan")
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [1.0] * 15 + [nan], [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    rows += [(400 + i, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, node int")
    unit = np.array([r[1] for r in rows[:320]], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    root = local_roots(*np.nonzero(linked), 320)
    for tile in (50, 4096):
        got = {r.vec_id: r for r in V.similar_vectors(table, 0.9, tile).collect()}
        assert len(got) == 328
        assert [(got[i].n_links, got[i].component_id) for i in range(320)] == list(zip(linked.sum(axis=1).tolist(), root.tolist()))
        assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(400, 406))
        assert [(got[i].n_links, got[i].component_id, got[i].kept) for i in (406, 407)] == [(1, 406, True), (1, 406, False)]
    assert V.similar_vectors(table.limit(0)).count() == 0


def test_bound_never_misses_a_pair_at_the_threshold():
    rng = np.random.default_rng(9)
    a = rng.normal(size=(500, 64))
    b = a + rng.normal(size=a.shape) * 0.48
    cosine = (a * b).sum(axis=1) / np.linalg.norm(a, axis=1) / np.linalg.norm(b, axis=1)
    i, j = V.linked_pairs(a, b, 0.9)
    assert set(np.flatnonzero(cosine >= 0.9)) <= set(i[i == j]) and (cosine >= 0.9).any() and (cosine < 0.9).any()
