"""Exact quantiles equal NumPy's linear-interpolated ones, whatever the bins."""

from __future__ import annotations

import numpy as np
import pytest

from freightlens.functions import quantiles


@pytest.mark.parametrize("p", [0.0, 0.1, 0.5, 0.995, 1.0])
def test_ties_and_outliers(spark, monkeypatch, p):
    rng = np.random.default_rng(11)
    values = np.concatenate([rng.gamma(2.0, 300.0, 20_000).round(2),   # money with cents: many ties
                             np.full(3_000, 415.5),                      # one heavy value
                             rng.uniform(8_000, 9_000, 40)])             # far outliers
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)] * 5, "shipping_cost double")
    for bins in (3, 16, 4096):
        monkeypatch.setattr(quantiles, "HISTOGRAM_BINS", bins)
        assert quantiles.exact_quantile(df, "shipping_cost", p) == pytest.approx(float(np.quantile(values, p)), rel=1e-12, abs=1e-9)


def test_random_columns_of_cents(spark, monkeypatch):
    rng = np.random.default_rng(5)
    for _ in range(25):
        values = rng.gamma(2.0, 160.0, int(rng.integers(1, 4000))).round(2)
        df = spark.createDataFrame([(float(v),) for v in values], "v double")
        monkeypatch.setattr(quantiles, "HISTOGRAM_BINS", int(rng.choice([2, 7, 50, 999])))
        p = float(rng.choice([0.3, 0.5, 0.995, rng.random()]))
        assert quantiles.exact_quantile(df, "v", p) == pytest.approx(float(np.quantile(values, p)), rel=1e-12)


def test_neighbouring_ranks_in_distant_bins(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "HISTOGRAM_BINS", 50)
    df = spark.createDataFrame([(1.0,), (2.0,), (1e6,), (1e6 + 1,)], "v double")
    assert quantiles.exact_quantile(df, "v", 0.5) == (2.0 + 1e6) / 2


def test_small_and_empty_columns(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (None,)], "v double")
    assert quantiles.exact_quantile(df, "v", 0.5) == 2.0
    assert quantiles.exact_quantile(df.where("v = 4"), "v", 0.3) == 4.0
    assert quantiles.exact_quantile(df.where("v > 10"), "v", 0.5) is None


def test_nan_and_infinite_values(spark):
    inf, nan = float("inf"), float("nan")
    frame = lambda *values: spark.createDataFrame([(v,) for v in values], "v double")
    values = [3.0, 1.0, 2.0, 10.0]
    for extra in ([nan, nan, None], []):
        assert quantiles.exact_quantile(frame(*values, *extra), "v", 0.5) == 2.5
    for p, want in ((0.0, 1.0), (0.25, 2.0), (0.5, 3.0), (0.625, 6.5), (0.75, 10.0), (0.8, inf), (1.0, inf)):
        assert quantiles.exact_quantile(frame(*values, inf, nan), "v", p) == want
    assert quantiles.exact_quantile(frame(-inf, -inf, 1.0), "v", 0.25) == -inf
    assert quantiles.exact_quantile(frame(-inf, 1.0, 2.0), "v", 1.0) == 2.0
    assert quantiles.exact_quantile(frame(nan), "v", 0.5) is None
    assert quantiles.exact_quantile(frame(-1.7e308, 0.0, 1.7e308), "v", 0.5) == 0.0
    assert quantiles.exact_quantile(frame(5e-324, 0.0, 1e-323), "v", 0.5) == 5e-324
