"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendmart.llm import hard_negatives

COLUMNS = "vec_id long, embedding array<float>, label int, cell string"


def compared(rows, k=5):
    """The expected rows, from all scores of each anchor."""
    chosen = {}
    for vec_id, vector, label, _ in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(256 * float(np.float32(x))) for x in vector]
            chosen[vec_id] = min(chosen.get(vec_id, (label, whole)), (label, whole))
    out = []
    for anchor, (label, vector) in chosen.items():
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in chosen.items() if i != anchor)
        for high, positive, _ in [s for s in scores if s[2] == label][:k]:
            near = [(i, -s) for s, i, other in scores if other != label and 80 * -high <= 100 * -s <= 100 * -high][:k]
            out += [(anchor, positive, rank, i, -high, s) for rank, (i, s) in enumerate(near, 1)]
    return sorted(out)


def mined(spark, rows):
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % 10 == 0)
    return sorted(map(tuple, found.collect()))


@pytest.mark.parametrize("tree, leaf", [(4096, 64), (40, 4)])
def test_mining_equals_comparing_all(spark, monkeypatch, tree, leaf):
    monkeypatch.setattr(hard_negatives, "TREE", tree)  # small trees make several cells and levels
    monkeypatch.setattr(hard_negatives, "LEAF", leaf)
    pick = np.random.default_rng(3)
    middles = pick.normal(size=(6, 8))
    rows = [(i, (middles[i % 6] + pick.normal(size=8) * 0.2).tolist(), i % 4, "own") for i in range(240)]
    rows += [(i, [0.5] * 8, i % 2, None) for i in range(240, 280)]  # equal vectors: ties go by id
    rows += [
        (300, None, 1, None), (310, [0.5] * 8, None, None), (320, [0.5] * 7 + [math.nan], 1, None), (330, [math.inf] * 8, 1, None),
        (340, [0.5, None], 1, None), (350, [0.0] * 8, 1, None), (360, [], 1, None), (370, [0.5, 0.4], 1, None),
        (None, [0.5] * 8, 1, None), (10, [0.1] * 8, 3, None), (10, [0.1] * 8, 3, None),
    ]
    expected = compared(rows)
    assert len(expected) > 100
    assert mined(spark, rows) == expected


def test_few_or_no_rows(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(0, [1.0], 1, None)]) == []
    assert mined(spark, [(0, [1.0], 1, None), (1, [1.0], 1, None), (2, [0.9], 2, None)]) == [(0, 1, 1, 2, 65536, 256 * 230)]


def test_search_skips_nodes_outside_its_windows():
    pick = np.random.default_rng(1)
    vectors = np.vstack([pick.normal(size=(500, 4)) * 5 + centre for centre in np.eye(4) * 1000]).astype(np.int64)
    sphere = hard_negatives.Sphere(4, float(np.linalg.norm(vectors, axis=1).max()))
    tree = hard_negatives.CoverTree(sphere, np.arange(2000), np.zeros(2000, np.int64), vectors)
    seen = []

    class Watched(np.ndarray):
        def __matmul__(self, other):
            seen.append(len(self))
            return np.asarray(self) @ other

    tree.exact = tree.exact.view(Watched)
    ((scores, ids),) = tree.best(-1, 0, vectors[0], [hard_negatives.LEAST], [hard_negatives.MOST], True, 5)
    every = vectors @ vectors[0]
    assert ids.tolist() == np.lexsort((np.arange(2000), -every))[:5].tolist() and scores.tolist() == every[ids].tolist()
    assert sum(seen) <= 600  # one of four groups
