"""Hard negatives against a version that compares every anchor with every row in plain integers."""

from __future__ import annotations

import math
import random

import pytest

from bidlake.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<float>"


def plain(rows, anchors, positives=5, k=3):
    usable = {}
    for vec_id, label, vector in rows:
        if None in (vec_id, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable[vec_id] = min(usable.get(vec_id, (label, vector)), (label, vector))
    scaled = {i: (label, [math.floor(256 * x) for x in vector]) for i, (label, vector) in usable.items()}
    out = []
    for anchor in sorted(set(anchors) & set(scaled)):
        label, vector = scaled[anchor]
        ranked = sorted(
            ((-sum(x * y for x, y in zip(vector, other)), i, l) for i, (l, other) in scaled.items() if i != anchor)
        )
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            near = [(i, -s) for s, i, l in ranked if l != label and 50 * -score <= 100 * -s <= 95 * -score]
            out += [(anchor, positive, n, i, -score, s) for n, (i, s) in enumerate(near[:k], 1)]
    return sorted(out)


def found(spark, rows, anchors, schema=SCHEMA):
    vectors = spark.createDataFrame(rows, schema)
    from pyspark.sql import functions as F

    result = H.hard_negatives(vectors, vectors.where(F.col("vec_id").isin(list(anchors))))
    return sorted(tuple(r) for r in result.collect())


@pytest.fixture()
def small_blocks(monkeypatch):
    """Blocks so small that anchors, rows and scores are all dealt into several."""
    monkeypatch.setattr(H, "ANCHOR_ROWS", 4)
    monkeypatch.setattr(H, "LEAST_PARTS", 3)
    monkeypatch.setattr(H, "SCORES", 50)


def test_random_vectors(spark, small_blocks):
    rnd = random.Random(5)
    rows = [(i, rnd.randrange(3), [rnd.choice([-0.5, 0.0, 0.25, 0.5, 1.0]) for _ in range(4)]) for i in range(150)]
    anchors = range(0, 150, 15)
    want = plain(rows, anchors)
    assert len(want) > 50 and found(spark, rows, anchors) == want


def test_odd_rows(spark):
    rows = [
        (0, 1, [1.0, 0.5]), (1, 1, [1.0, 0.25]), (2, 2, [0.75, 0.5]), (3, 2, [0.75, 0.5]), (4, 2, None), (5, None, [1.0, 1.0]),
        (6, 2, [float("nan"), 1.0]), (7, 2, [None, 1.0]), (8, 2, [0.75]), (9, 3, []), (None, 2, [0.75, 0.5]),
        (2, 2, [0.75, 0.5]), (3, 4, [0.1, 0.1]), (10, 1, [-1.0, -1.0]), (11, 2, [float("inf"), 1.0]), (12, 5, [0.0, 0.0]),
    ]
    assert found(spark, rows, [0, 4, 9, 10, 12]) == plain(rows, [0, 4, 9, 10, 12])
    assert found(spark, rows[:1], [0]) == [] and found(spark, [], [0]) == []


def test_one_vector_on_most_rows(spark, small_blocks):
    rows = [(i, i % 2, [0.5, 0.5] if i % 3 else [0.6, 0.6]) for i in range(120)]
    assert found(spark, rows, [0, 7]) == plain(rows, [0, 7])
