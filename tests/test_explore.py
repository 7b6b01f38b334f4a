"""Dashboard helpers on made-up summary rows: value-list filters and equal-width bins."""

from __future__ import annotations

from freightlens.operators import explore
from freightlens.operators.explore import dashboard_filtered_view, equal_width_histogram


def test_filters_match_text_and_skip_empty_lists(spark):
    rows = spark.createDataFrame(
        [("2025-01", "Air", 3), ("2025-02", "Rail", 5), (None, "Air", 7), ("2025-01", None, 9)],
        "order_month string, transport_mode string, shipment_count int")
    got = dashboard_filtered_view(rows, {"order_month": ["2025-01"], "transport_mode": [],
                                         "carrier": ["Fast"]})
    assert sorted(r.shipment_count for r in got.collect()) == [3, 9]
    got = dashboard_filtered_view(rows, {"shipment_count": ["5", "7"]})
    assert sorted(r.shipment_count for r in got.collect()) == [5, 7]
    assert dashboard_filtered_view(rows, None).count() == 4


def test_histogram_edges_and_single_value(spark):
    rows = spark.createDataFrame([("A", 0.0), ("A", 1.0), ("B", 2.0), ("B", None)], "g string, v double")
    got = {(r.g, r.bin_index): r for r in equal_width_histogram(rows, "v", "g", 4, "n").collect()}
    assert set(got) == {("A", 0), ("A", 2), ("B", 3)}
    assert got[("B", 3)].bin_end == 2.0 and got[("A", 0)].bin_start == 0.0
    same = spark.createDataFrame([("A", 1.5), ("B", 1.5)], "g string, v double")
    out = equal_width_histogram(same, "v", "g", 40, "n").collect()
    assert {(r.g, r.bin_index, r.n) for r in out} == {("A", 0, 1), ("B", 0, 1)}


def test_correlation_without_variance_is_null(spark):
    rows = [tuple([0] + [float(i + k) for k in range(len(explore.CORRELATION_VARIABLES) - 1)]) for i in range(5)]
    frame = spark.createDataFrame(rows, explore.CORRELATION_VARIABLES)
    assert [r.correlation for r in explore.late_delivery_correlations(frame).collect()] == [None] * len(rows[0])
