"""Cleaning and feature steps on a handful of made-up shipment records with NULLs,
malformed dates, repeated ids and out-of-range values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from freightlens.operators import cleaning
from freightlens.operators.cleaning import clean_shipments, quarantine_rejected_shipments
from freightlens.operators.features import shipment_features
from freightlens.sources.schemas import SHIPMENTS

T0 = dt.datetime(2024, 3, 1, 8, 0, 0)
T1 = dt.datetime(2024, 3, 2, 8, 0, 0)


def record(sid, **over):
    """A made-up, otherwise valid raw shipment record."""
    base = dict(shipment_id=sid, order_id="O1", product_id="P1", supplier_id="S1", warehouse_id="W1",
                customer_id="C1", route_id="R1", carrier="Fast", transport_mode="Truck",
                order_date="2024-03-01", ship_date="2024-03-02", expected_delivery_date="2024-03-05",
                actual_delivery_date="2024-03-06", distance_km=100.0, shipping_cost=50.0, fuel_cost=5.0,
                quantity=10, unit_price=2.0, inventory_level=100, reorder_point=20,
                supplier_lead_time_days=7, warehouse_processing_hours=10.0, weather_severity=0.5,
                route_congestion_score=0.5, shipment_status="In Transit", priority_level="Standard",
                defect_flag=0, stockout_flag=0, late_delivery_flag=0, loaded_at=T0)
    base.update(over)
    return tuple(base[f.name] for f in SHIPMENTS.fields)


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = [
        record("A", shipping_cost=40.0), record("A", shipping_cost=99.0, loaded_at=T1),  # re-sent later
        record("B", carrier=None, transport_mode="AIR "),
        record("C", transport_mode=None, order_date="2024-02-30"),  # impossible day: NULL, kept
        record("D", quantity=0),                                    # rejected
        record("E", ship_date="2024-02-20"),                        # ship before order: rejected
        record("F", actual_delivery_date=None, weather_severity=1.4, route_congestion_score=None),
        record("G", stockout_flag=1, inventory_level=3, actual_delivery_date="2024-03-04"),
        record(None),                                               # NULL id: rejected
        record("H", shipping_cost=None, expected_delivery_date="31/01/2025"),
    ]
    raw = spark.createDataFrame(rows, SHIPMENTS)
    return raw, {r.shipment_id: r for r in shipment_features(clean_shipments(raw)).collect()}


def test_first_loaded_record_wins_and_rejects_drop(cleaned):
    _, out = cleaned
    assert set(out) == {"A", "B", "C", "F", "G", "H"}
    assert out["A"].loaded_at == T0


def test_repairs_and_parsing(cleaned):
    _, out = cleaned
    assert out["B"].carrier == "Unknown" and out["B"].transport_mode == "Truck"
    assert out["C"].transport_mode == "Truck" and out["C"].order_date is None
    assert out["H"].expected_delivery_date is None and out["H"].shipping_cost is None


def test_clipping_flags_status_and_delay(cleaned):
    _, out = cleaned
    assert out["F"].weather_severity == 1.0 and out["F"].route_congestion_score is None
    assert out["F"].late_delivery_flag == 0 and out["F"].delay_days is None
    assert out["A"].late_delivery_flag == 1 and out["A"].shipment_status == "Delivered Late"
    assert out["A"].delay_days == 1
    assert out["G"].shipment_status == "Backordered" and out["G"].delay_days == 0
    assert out["H"].late_delivery_flag == 0


def test_cost_cap_at_quantile(cleaned):
    _, out = cleaned
    costs = sorted([40.0, 50.0, 50.0, 50.0, 50.0])
    pos = 0.995 * (len(costs) - 1)
    cutoff = costs[int(pos)] + (pos - int(pos)) * (costs[int(pos) + 1] - costs[int(pos)])
    assert all(r.shipping_cost is None or r.shipping_cost <= round(cutoff, 2) for r in out.values())
    assert sum(r.shipping_cost_outlier_flag for r in out.values()) == 0


def test_quarantine_lists_every_broken_rule(spark, cleaned):
    raw, _ = cleaned
    got = {r.shipment_id: r.reasons for r in quarantine_rejected_shipments(raw).collect()}
    assert got == {"D": ["non_positive_quantity"], "E": ["ship_before_order"], None: ["null_shipment_id"]}


def test_only_records_of_repeated_ids_move(spark, monkeypatch):
    columns = ["shipment_id", "loaded_at", *[c for c in cleaning.DECISIVE_COLUMNS if c != "shipment_id"]]
    rows = [(f"s{i}", i) for i in range(40)] + [("s1", 0), ("s2", 50), (None, 3), (None, 2)]
    raw = spark.createDataFrame(rows, "shipment_id string, loaded_at int").repartition(5) \
        .select("shipment_id", "loaded_at", *[F.lit(None).cast("string").alias(c) for c in columns[2:]], F.spark_partition_id().alias("place")) \
        .localCheckpoint()
    kept = cleaning.keep_one_per_id(raw)
    first = {(f"s{i}", i) for i in range(40) if i != 1} | {("s1", 0), (None, 2)}
    found = [tuple(r) for r in kept.select("shipment_id", "loaded_at").collect()]
    assert len(found) == len(first) and set(found) == first
    moved = kept.where(F.col("place") != F.spark_partition_id()).select("shipment_id").collect()
    assert {r.shipment_id for r in moved} <= {"s1", "s2", None}
    monkeypatch.setattr(cleaning, "MOST_BROADCAST_IDS", 0)
    assert {tuple(r) for r in cleaning.keep_one_per_id(raw).select("shipment_id", "loaded_at").collect()} == first


def test_persisted_records_have_no_partition_per_shuffle_partition(spark):
    raw = spark.createDataFrame([record(f"s{i % 90}", loaded_at=T0 if i < 90 else T1) for i in range(100)], SHIPMENTS).repartition(3).localCheckpoint()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "150")
    kept = cleaning.keep_one_per_id(raw).persist()
    try:
        assert kept.count() == 90 and kept.where(F.col("loaded_at") != T0).count() == 0
        assert kept.rdd.getNumPartitions() <= 3 + spark.sparkContext.defaultParallelism
    finally:
        kept.unpersist()
        spark.conf.set("spark.sql.shuffle.partitions", before)
