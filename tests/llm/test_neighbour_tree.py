"""The neighbour search over a table that is much larger than the sample its tree is fitted to."""

from __future__ import annotations

import numpy as np
import pytest

from meterlake.llm import neighbours


@pytest.fixture
def trees(monkeypatch):
    """The trees with which searches were calibrated, and the leaves to be visited."""
    seen, calibrated = [], neighbours.calibrated

    def watched(tree, *rest):
        seen.append((tree, calibrated(tree, *rest)))
        return seen[-1][1]

    monkeypatch.setattr(neighbours, "calibrated", watched)
    monkeypatch.setattr(neighbours, "SAMPLE", 400)
    return seen


def test_large_leaves_are_split_and_less_is_read(spark, trees):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 12))
    vectors = centres[rng.integers(0, 60, 8000)] + rng.normal(size=(8000, 12)) / 3
    vectors[5000:6000] = vectors[5000]  # copies cannot be split
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>").repartition(5)
    near = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    shares = []
    for large in (10**9, 500):
        got = neighbours.nearest(frame, frame.where("id % 50 = 0"), large=large).collect()
        found = {(r.query_id, r.vec_id): r.score for r in got}
        assert len(found) == len(got) == 5 * 160
        hits = 0
        for q in range(0, 8000, 50):
            score = near @ near[q]
            score[q] = -1
            fifth = np.sort(score)[-5]
            hits += sum(s >= fifth - 1e-9 for (a, _), s in found.items() if a == q)
        assert hits >= 0.9 * 5 * 160
        tree, visits = trees[-1]
        shares.append(visits / sum(not c for c in tree.children))
    (flat, _), (deep, _) = trees
    assert len(deep.children) > 3 * len(flat.children) and len(deep.children) == len(deep.sizes) == len(deep.centres)
    assert shares[1] < shares[0]
