"""Alert thresholds, running totals, deciles and drift against plain Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from freightlens.functions.ranking import running_totals
from freightlens.operators import monitoring


def test_running_totals_over_many_ranges(spark):
    rng = random.Random(1)
    rows = [(g, v, rng.randrange(5)) for g, n in (("big", 3000), ("small", 7), (None, 40)) for v in rng.sample(range(10_000), n)]
    frame = spark.createDataFrame(rows, "g string, v int, n int").repartition(6)
    got = {(r.g, r.v): r.n_upto for r in running_totals(frame, ["g"], [F.desc("v")], ["n"]).collect()}
    want, total = {}, defaultdict(int)
    for g, v, n in sorted(rows, key=lambda r: -r[1]):
        total[g] += n
        want[g, v] = total[g]
    assert got == want


def test_thresholds_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["validation", "test"]), rng.choice(["Standard", "Critical", None]), rng.randrange(2), rng.randrange(30) / 30) for _ in range(600)]
    rows += [("validation", "calm", 0, 0.9), ("test", "calm", 1, 0.6), ("test", "new", 1, 0.2)] + [("validation", "five", int(i > 0), i / 10) for i in range(6)]
    frame = spark.createDataFrame(rows, "split string, priority_level string, late_delivery_flag int, late_probability double")
    ratio = lambda a, b: a / b if b else 0.0
    want = {}
    for level in {r[1] for r in rows}:
        val, test = ([(late, p) for s, l, late, p in rows if l == level and s == split] for split in ("validation", "test"))
        late = sum(x for x, _ in val)
        t = max((s for _, s in val if late and sum(x for x, p in val if p >= s) / late >= 0.8), default=0.5)
        caught = [sum(x for x, p in part if p >= t) for part in (val, test)]
        alerts = [sum(p >= t for _, p in part) for part in (val, test)]
        want[level] = (t, len(val), ratio(caught[0], late), ratio(caught[0], alerts[0]), len(test), alerts[1], ratio(caught[1], sum(x for x, _ in test)), ratio(caught[1], alerts[1]))
    assert {r.priority_level: tuple(r)[1:] for r in monitoring.alert_thresholds(frame).collect()} == want
    assert want["five"][0] == 0.2


def smallest_with(values, j):
    values = sorted(values)
    return next(v for v in values if sum(x <= v for x in values) * 10 >= j * len(values))
