"""Row accounting across jobs: summaries add up to the headline totals, and every raw
record is either kept, quarantined or collapsed into its id's first record."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from freightlens.plans import jobs


def test_summary_counts_add_up(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    total = jobs.executive_kpi_summary(spark, base).first().total_shipments
    for name in ("shipment_performance_summary", "supplier_scorecard", "carrier_performance_scorecard",
                 "route_performance_summary", "monthly_logistics_cost_summary"):
        got = getattr(jobs, name)(spark, base).agg(F.sum("shipment_count")).first()[0]
        assert got == total, name


def test_raw_records_are_kept_quarantined_or_collapsed(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(f"{base}/shipments.parquet")
    ids = raw.select(F.countDistinct(F.col("shipment_id")).alias("n"),
                     F.max(F.col("shipment_id").isNull().cast("int")).alias("has_null")).first()
    first_records = ids.n + (ids.has_null or 0)
    kept = jobs.clean_shipments(spark, base).count()
    quarantined = jobs.quarantine_rejected_shipments(spark, base).count()
    assert kept + quarantined == first_records
    summary = jobs.data_quality_summary(spark, base).first()
    assert summary.final_valid_record_count == first_records
