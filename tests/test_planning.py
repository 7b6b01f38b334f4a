"""Laws of the transfer and lane plans on random rows, and exact small cases."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from freightlens.operators import planning

COUNT = "snapshot_date date, product_id string, warehouse_id string, inventory_level int, reorder_point int"


def one_by_one(counts):
    """Transfers found by matching single units."""
    found = defaultdict(int)
    for product in {p for p, _ in counts}:
        sides = {}
        for side, units in (("from", lambda level, point: level - 2 * point), ("to", lambda level, point: point - level)):
            amounts = sorted((-units(*v), w) for (p, w), v in counts.items() if p == product and units(*v) > 0)
            sides[side] = [w for n, w in amounts for _ in range(-n)]
        for pair in zip(sides["from"], sides["to"]):
            found[product, *pair] += 1
    return dict(found)


def test_transfers_match_single_units(spark):
    rng = random.Random(2)
    day = dt.date(2025, 1, 6)
    counts = {(f"P{p}", f"W{w:02}"): (rng.randrange(-5, 60), rng.randrange(0, 25)) for p in range(40) for w in range(rng.randrange(1, 9))}
    counts |= {("same", f"W{w}"): (30, 10) if w % 2 else (0, 10) for w in range(6)}
    rows = [(day, *key, *v) for key, v in counts.items()]
    rows += [(day - dt.timedelta(7), *key, 1000, 0) for key in counts] + [(day + dt.timedelta(7), *key, None, 5) for key in counts]
    rows += [(day, *key, v[0] + 1, 900) for key, v in counts.items()] + rows[:50] + [(day, "none", "W1", None, 3)]
    plan = planning.stock_transfers(spark.createDataFrame(rows, COUNT)).collect()
    assert {(r.product_id, r.from_warehouse_id, r.to_warehouse_id): r.transfer_units for r in plan} == one_by_one(counts)
    assert len(plan) == len(one_by_one(counts)) > 20
    for r in plan:
        level, point = counts[r.product_id, r.from_warehouse_id]
        assert r.from_excess_units == level - 2 * point
        level, point = counts[r.product_id, r.to_warehouse_id]
        assert r.to_need_units == point - level


def test_lane_plan_fills_cheap_routes_first(spark):
    routes = [("A", "N", "S", 10), ("B", "N", "S", 5), ("C", "N", "S", 100), ("D", "N", "S", 4), ("E", "W", "S", 1), ("F", "W", "W", 1)]
    monday = dt.date(2025, 3, 3)
    rows = [("A", monday, 12, 24.0), ("B", monday + dt.timedelta(6), 8, 8.0), ("C", monday, 3, None), ("E", monday, 5, 5.0), ("E", monday, 2, None),
            ("A", monday + dt.timedelta(7), 1, 2.0), ("D", None, 1, 1.0), ("D", monday, None, 1.0), ("X", monday, 9, 9.0), (None, monday, 9, 9.0)]
    plan = planning.lane_plan(spark.createDataFrame(rows, "route_id string, order_date date, quantity int, shipping_cost double"),
                              spark.createDataFrame(routes, "route_id string, origin_region string, destination_region string, route_capacity_per_week int"))
    got = {((r.week_start - monday).days, r.route_id): (r.current_units, r.planned_units, r.unit_cost, r.cost_change, r.lane_unplaced_units) for r in plan.collect()}
    assert got == {(0, "A"): (12, 10, 2.0, -4.0, 8), (0, "B"): (8, 5, 1.0, -3.0, 8), (0, "C"): (3, 0, None, None, 8), (0, "D"): (0, 0, None, None, 8), (0, "E"): (7, 1, 1.0, -6.0, 6),
                   (7, "A"): (1, 0, 2.0, -2.0, 0), (7, "B"): (0, 1, 1.0, 1.0, 0), (7, "C"): (0, 0, None, None, 0), (7, "D"): (0, 0, None, None, 0)}


def test_empty_inputs(spark):
    assert planning.stock_transfers(spark.createDataFrame([], COUNT)).count() == 0
