"""Hard negatives against all inner products computed one by one."""

from __future__ import annotations

from math import floor, isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from freightlens.llm import negatives


@pytest.mark.parametrize("size", [1, 200, 10**5, 2**27])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(size)
    for a, b in [(rng.integers(-size, size + 1, (5, 16)), rng.integers(-size, size + 1, (7, 16))), (np.zeros((1, 3), int), np.full((1, 3), -size))]:
        want = [[sum(int(p) * int(q) for p, q in zip(x, y)) for y in b] for x in a]
        assert negatives.products(a, b).tolist() == want


def reference(rows, every, k=5):
    fine = {}
    for i, v, label, _ in sorted((r for r in rows if None not in r[:3] and r[1] and all(x is not None and isfinite(x) for x in r[1])), key=lambda r: (r[0], r[2], r[1])):
        fine.setdefault(i, ([floor(256 * x) for x in v], label))
    found = []
    for a in (i for i in fine if i % every == 0):
        v, label = fine[a]
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (w, other) in fine.items() if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scores if s[2] == label][:k]:
            fits = [s for s in scores if s[2] != label and -80 * p <= -100 * s[0] <= -100 * p][:k]
            found += [(a, positive, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(fits)]
    return sorted(found)


@pytest.mark.parametrize("block", [1 << 16, 7])
def test_negatives_match_brute_force(spark, block):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    close = lambda: (centres[rng.integers(6)] + rng.normal(size=8) * 0.2).tolist()
    rows = [(i, close(), int(rng.integers(3)), "x") for i in range(300)]
    rows += [(i, rows[1][1], i % 2, "same vector") for i in range(300, 360)]
    rows += [(360, None, 1, ""), (370, [None] * 8, 1, ""), (380, [float("nan")] * 8, 1, ""), (390, [float("inf")] * 8, 1, ""), (400, close(), None, ""), (None, close(), 1, ""),
             (410, [], 1, ""), (420, [1.0, 2.0], 1, ""), (421, [2.0, 2.0], 1, ""), (422, [2.0, 1.9], 2, ""), (20, rows[20][1], rows[20][2], "again"), (430, [0.0] * 8, 2, "")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, v string").repartition(4)
    got = negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0, anchor_rows=block, part_rows=10 * block)
    assert sorted(map(tuple, got.collect())) == reference(rows, 10)


def test_no_vectors_and_no_anchors(spark):
    frame = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 2)], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(frame.limit(0), F.lit(True)).count() == 0
    assert negatives.hard_negatives(frame, F.col("vec_id") > 5).count() == 0
    assert negatives.hard_negatives(frame, F.lit(True)).count() == 0
