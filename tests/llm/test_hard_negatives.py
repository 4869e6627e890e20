"""Exact scores and hard negatives against plain Python versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationflow.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, score long"


@pytest.mark.parametrize("reach, width", [(3, 5), (300, 200), (10**6, 64), (5 * 10**7, 70)])
def test_scores_are_exact(reach, width):
    rng = random.Random(reach)
    a, b = ([[rng.randint(-reach, reach) for _ in range(width)] for _ in range(n)] for n in (7, 9))
    a[0], b[0] = [reach] * width, [-reach] * width
    found = hn.exact_scores(np.array(a, float), np.array(b, float))
    assert found.tolist() == [[sum(x * y for x, y in zip(u, v)) for v in b] for u in a]


def slow_negatives(rows, step):
    kept = {}
    for key, vector, label, *_ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            numbers = [math.floor(256 * x) for x in vector]
            kept[key] = min(kept.get(key, (label, vector, numbers)), (label, vector, numbers))
    lines = []
    for anchor, (label, _, mine) in kept.items():
        if anchor % step == 0:
            scored = sorted((-sum(x * y for x, y in zip(mine, v)), k, other) for k, (other, _, v) in kept.items() if k != anchor)
            for p, positive, _ in [s for s in scored if s[2] == label][:5]:
                fitting = [(k, n) for n, k, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p]
                lines += [(anchor, positive, rank + 1, k, -p, -n) for rank, (k, n) in enumerate(fitting[:10])]
    return sorted(lines)


def test_negatives_match_a_slow_version(spark, monkeypatch):
    monkeypatch.setattr(hn, "ANCHOR_ROWS", 7)  # several blocks on both sides
    monkeypatch.setattr(hn, "BLOCK_ROWS", 40)
    rng = random.Random(3)
    # Few distinct values make many ties.
    rows = [(i, [rng.choice([0.0, 0.25, 0.5, -0.25]) for _ in range(6)], rng.randrange(3), 1, 2) for i in range(160)]
    rows += [(200, None, 1, 1, 2), (201, [1.0, None, 0.0], 1, 1, 2), (202, [float("nan")] * 6, 1, 1, 2), (203, [float("inf")] * 6, 1, 1, 2),
             (204, [0.5] * 6, None, 1, 2), (210, [0.0] * 6, 1, 1, 2), (220, [], 1, 1, 2), (230, [0.5], 2, 1, 2), rows[0], rows[10]]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = hn.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == slow_negatives(rows, 10)
    assert hn.hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert hn.hard_negatives(vectors, F.lit(False)).count() == 0
