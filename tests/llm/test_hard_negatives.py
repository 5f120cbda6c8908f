"""Hard negatives against scoring every pair of rows."""

from __future__ import annotations

import math
import random

import pytest

from procurelake.llm import hard_negatives as module


def by_scoring_all(rows, every, positives, negatives):
    """What the docstring says, by one sorted list for each anchor."""
    usable = {}
    for key, vector, label in rows:
        if None in (key, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(4 * x) for x in vector])
        usable[key] = min(usable.get(key, row), row)
    found = set()
    for anchor, (label, vector) in usable.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), key) for key, (_, other) in usable.items())
        near = [(-s, key) for s, key in scores if key != anchor and usable[key][0] == label][:positives]
        for positive_score, positive in near:
            hard = [(-s, key) for s, key in scores if usable[key][0] != label and 50 * positive_score <= -100 * s <= 95 * positive_score]
            for rank, (score, key) in enumerate(hard[:negatives], 1):
                found.add((anchor, positive, rank, key, positive_score, score))
    return found


@pytest.mark.parametrize("block", [16, 8192])
def test_negatives_equal_those_of_scoring_all_rows(spark, monkeypatch, block):
    for name in ("ANCHORS", "ROWS", "LEAST_ROWS"):
        monkeypatch.setattr(module, name, block)  # small blocks split groups and rows
    monkeypatch.setattr(module, "CLUSTERS", 5)
    rng = random.Random(block)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 0.5) for x in rng.choice(centres)], rng.randrange(3)) for i in range(300)]
    rows += [(300 + i, list(rows[0][1]), i % 3) for i in range(60)]  # copies, and so ties
    rows += [(400, None, 1), (402, [1.0, None], 1), (404, [float("nan")] * 6, 1), (406, [1.0] * 6, None), (None, [1.0], 1)]
    rows += [(408, [], 1), (410, [0.0] * 6, 1), (412, [3.0], 1), (414, [float("inf")], 2), rows[4], (6, [1.0] * 6, 0)]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], "vec_id long, embedding array<double>, label int, id int, rank string")
    found = module.hard_negatives(table, every=2, scale=4).collect()
    assert len(found) == len(set(found)) > 500
    assert {tuple(row) for row in found} == by_scoring_all(rows, 2, 5, 3)


def test_empty_table_and_vectors_of_zeros(spark):
    table = spark.createDataFrame([(i, [0.0, 0.0], i % 2) for i in range(0, 8)], "vec_id long, embedding array<float>, label int")
    assert module.hard_negatives(table.limit(0)).count() == 0
    assert {(r.anchor_id, r.negative_score) for r in module.hard_negatives(table, every=4).collect()} == {(0, 0), (4, 0)}


def test_walks_skip_rows_that_cannot_count():
    import numpy as np

    near = np.array([[100.0, 1.0], [100.0, 2.0]])
    rows = np.concatenate([[[50.0, 0.0]] * 64, [[-50.0, 0.0]] * 1000])
    looked_at = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            looked_at.append(other.shape[-1])
            return np.asarray(self) @ np.asarray(other)

    ids, labels = np.arange(len(rows)), np.zeros(len(rows))
    module.walk(
        near.view(Counted), np.array([-1, -2]), np.zeros(2), np.full((2, 1), -np.inf), np.full((2, 1), np.inf), rows, ids, labels, 3, True
    )
    assert looked_at[-1] == 64
