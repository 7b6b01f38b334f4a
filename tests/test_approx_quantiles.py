"""Sketch-based quantile jobs against brute force: every reported quantile is an
observed value whose rank lies within the stated error of the exact rank, and
the exact parts (counts, minimum, maximum, rows above the cutoff) are exact."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from freightlens.plans import jobs

TABLE_SETS = ["sf0.01", "odd"]


def _rank_distance(sorted_values: np.ndarray, value: float, target: float) -> float:
    """Distance from the ranks held by value to the integer ranks next to target
    (inf if value is not observed).

    An observed value sits at whole ranks, so a fractional target such as 1.5
    (the median of four values) is met exactly by rank 1 or 2.
    """
    lo = int(np.searchsorted(sorted_values, value, side="left"))
    hi = int(np.searchsorted(sorted_values, value, side="right")) - 1
    if lo > hi:
        return float("inf")
    return max(lo - math.ceil(target), math.floor(target) - hi, 0)


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_approx_delay_quantiles_within_rank_error(spark, data_root, tables):
    base = os.path.join(data_root, tables)
    keys = ["transport_mode", "priority_level"]
    # NULL group keys get a stand-in so pandas can look the group up.
    got = jobs.approx_delay_quantiles(spark, base).toPandas().fillna({k: "<null>" for k in keys})
    rows = jobs.shipment_features(spark, base).select(*keys, "delay_days").toPandas() \
        .fillna({k: "<null>" for k in keys})
    groups = rows.groupby(keys)["delay_days"]
    assert len(got) == groups.ngroups
    for _, g in got.iterrows():
        key = (g["transport_mode"], g["priority_level"])
        values = np.sort(groups.get_group(key).dropna().to_numpy(dtype=float))
        n = len(values)
        assert g["delay_count"] == n
        if n == 0:
            assert pd.isna(g["min_delay"]) and pd.isna(g["median_delay"])
            continue
        assert g["min_delay"] == values[0] and g["max_delay"] == values[-1]
        for column, q in [("q1_delay", 0.25), ("median_delay", 0.5), ("q3_delay", 0.75)]:
            assert _rank_distance(values, g[column], q * (n - 1)) <= 0.01 * n, (key, column)


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_approx_cost_outliers_cutoff_and_rows(spark, data_root, tables):
    base = os.path.join(data_root, tables)
    got = jobs.approx_shipping_cost_outliers(spark, base).toPandas()
    raw = pd.read_parquet(os.path.join(base, "shipments.parquet"),
                          columns=["shipment_id", "loaded_at", "shipping_cost"])
    costs = np.sort(raw["shipping_cost"].dropna().to_numpy(dtype=float))
    n = len(costs)
    assert len(got) > 0 and got["cutoff"].nunique() == 1
    cutoff = float(got["cutoff"].iloc[0])
    assert _rank_distance(costs, cutoff, 0.995 * (n - 1)) <= 0.001 * n
    above = raw[raw["shipping_cost"] > cutoff]

    def key(frame: pd.DataFrame) -> list[tuple]:
        return sorted((str(r.shipment_id), str(pd.Timestamp(r.loaded_at)), float(r.shipping_cost))
                      for r in frame.itertuples())

    assert key(got) == key(above)
