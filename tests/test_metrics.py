"""Classification metrics against brute-force definitions on hand-made scores."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from freightlens.functions.ranking import global_row_number


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return total / (len(pos) * len(neg))


def brute_ap(rows):
    n_pos = sum(y for _, y in rows)
    ap = 0.0
    for s in sorted({s for s, _ in rows}, reverse=True):
        tp = sum(1 for t, y in rows if t >= s and y == 1)
        fp = sum(1 for t, y in rows if t >= s and y == 0)
        gain = sum(1 for t, y in rows if t == s and y == 1) / n_pos
        ap += gain * tp / (tp + fp)
    return ap


def make_rows(seed, n=400):
    rnd = random.Random(seed)
    # Scores drawn from a coarse grid so that many rows tie.
    return [(rnd.choice([0.0, 0.1, 0.25, 0.5, 0.5, 0.75, 0.9, 1.0]) if i % 3 else rnd.random(),
             int(rnd.random() < 0.4)) for i in range(n)]


def test_global_row_number_equals_sorted_order(spark):
    rnd = random.Random(3)
    # A third of the rows share one score: they must still be numbered by id.
    rows = [(f"s{i:04d}", 0.5 if i % 3 == 0 else rnd.choice([0.1, 0.2]) if i % 3 == 1 else rnd.random())
            for i in range(600)]
    df = spark.createDataFrame(rows, "shipment_id string, p double").repartition(7)
    got = {r.shipment_id: r.rank for r in
           global_row_number(df, "p", [F.col("shipment_id").asc()], "rank").collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [got[sid] for sid, _ in expected] == list(range(1, len(rows) + 1))
