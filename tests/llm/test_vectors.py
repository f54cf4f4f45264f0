"""Near-duplicate vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from brightwell.llm import caps
from tests.llm.test_duplicates import reachable


def brute(vectors):
    """(links, smallest reachable id) by id, from all pairs in double precision."""
    fit = {i: np.array(v, np.float64) for i, v in vectors.items() if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in fit.items()}

    def linked(a, b):
        return a in unit and b in unit and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.9

    root = reachable(list(vectors), linked)
    return {i: (sum(linked(i, j) for j in vectors if j != i), root[i]) for i in vectors}


@pytest.mark.parametrize("kind", ["float", "double"])
@pytest.mark.parametrize("block", [1024, 16])
def test_vectors(spark, kind, block, monkeypatch):
    """Clusters, copies, pairs near the threshold and odd rows; also with every crowded filter split."""
    monkeypatch.setattr(caps, "_BLOCK", block)
    random = np.random.default_rng(4)
    rows = {0: None, 1: [], 2: [0.0] * 64, 3: [1.0, None] * 32, 4: [float("nan")] + [1.0] * 63, 5: [float("inf")] * 64, 6: [1.0, 2.0], 7: [2.0, 4.0]}
    for size, noise in ((90, 0.02), (30, 0.04), (8, 0.05), *[(2, 0.05)] * 40, *[(1, 0)] * 60):
        centre = random.standard_normal(64) / 8
        for _ in range(size):
            rows[len(rows)] = (centre + noise * random.standard_normal(64)).astype(np.float32).tolist()
    for i in range(20, 40):
        rows[len(rows)] = rows[i]
    table = spark.createDataFrame([(i, v, i, "x") for i, v in rows.items()], f"vec_id long, embedding array<{kind}>, id int, v string")
    got = {r.vec_id: r for r in caps.near_duplicate_vectors(table.repartition(5)).collect()}
    expected = brute(rows)
    assert len(got) == len(rows)
    pairs, found = (sum(n for n in values) for values in ((e[0] for e in expected.values()), (r.n_links for r in got.values())))
    assert 0.995 * pairs <= found <= pairs and all(got[i].n_links <= expected[i][0] for i in rows)
    assert np.mean([got[i].component_id == expected[i][1] for i in rows]) > 0.98
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert caps.near_duplicate_vectors(table.limit(0)).collect() == []


def test_recall_at_the_threshold():
    random = np.random.default_rng(2)
    x = caps._unit(random.standard_normal((2000, 64)))
    z = random.standard_normal((2000, 64))
    z = caps._unit(z - (z * x).sum(axis=1, keepdims=True) * x)
    y = 0.9 * x + np.sqrt(1 - 0.81) * z
    height = caps.cap_height(caps.CODES * caps.CODEWORDS**2, 0.9, 20.0)
    a, b = (set(zip(*map(np.ndarray.tolist, caps.exceeded_filters(v, height)))) for v in (x, y))
    assert len({row for row, _ in a & b}) > 0.99 * 2000
