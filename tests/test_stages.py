"""Stored stages: reruns give the same tables, exports carry a header, and an
incremental merge in parts (with a replayed part) equals one merge of the feed."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from freightlens.config import Params
from freightlens.plans import jobs, stages
from freightlens.sources import read_feeds


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_transform_rerun_and_exports(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    store = stages.Store(tempfile.mkdtemp(prefix="store-"))
    raw = _counts(stages.ingest_raw_tables(spark, base, store))
    assert raw == {n: df.count() for n, df in read_feeds(spark, base).items()}
    first = _counts(stages.run_transform_stage(spark, base, store))
    second = _counts(stages.run_transform_stage(spark, base, store))
    assert first == second
    assert set(first) == set(stages.LAYER_NAMES) | {f"stage:{s}" for s in (
        "data_quality_report", "data_quality_summary", "clean_shipments", "shipment_features",
        "refresh_analytics_layer")}
    header = spark.read.text(store.export("executive_kpi_summary")).first()[0]
    assert header.startswith("report_start_date,")
    optimized = stages.run_optimize_stage(spark, base, store).first()
    assert optimized.inventory_recommendations > 0 and optimized.allocation_options > 0


def test_transform_without_feeds_leaves_the_stored_tables_alone(spark, data_root, tmp_path):
    store = stages.Store(str(tmp_path / "store"))
    stages.run_transform_stage(spark, os.path.join(data_root, "sf0.001"), store)
    base = {n: sorted(map(str, spark.read.parquet(store.table(n)).collect())) for n in stages.FEED_NAMES}
    runs = [_counts(stages.run_transform_stage(spark, str(tmp_path / "no_feeds"), store)) for _ in range(2)]
    assert runs[0] == runs[1]
    assert base == {n: sorted(map(str, spark.read.parquet(store.table(n)).collect())) for n in stages.FEED_NAMES}


def test_signature_sees_files_in_subfolders_and_parameters(spark, tmp_path):
    part = tmp_path / "shipments.parquet" / "day=1"
    part.mkdir(parents=True)
    (part / "a.parquet").write_bytes(b"one")
    first = stages.input_signature(spark, str(tmp_path))
    assert first == stages.input_signature(spark, str(tmp_path))
    assert first != stages.input_signature(spark, str(tmp_path), Params(horizon_weeks=3))
    (part / "a.parquet").write_bytes(b"three")
    assert first != stages.input_signature(spark, str(tmp_path))


def test_derived_table_is_built_once_per_state_of_its_feeds(spark, tmp_path):
    feed = tmp_path / "shipments.parquet" / "day=1"
    feed.mkdir(parents=True)
    (feed / "a.parquet").write_bytes(b"one")
    built = []

    def build():
        built.append(len(built))
        return spark.range(len(built))

    def rows(**options):
        return stages.stored_once(spark, str(tmp_path), "numbers", build, feeds=["shipments"], **options).count()

    assert [rows(), rows()] == [1, 1]
    (tmp_path / "routes.parquet").write_bytes(b"another feed")
    assert rows() == 1
    (feed / "a.parquet").write_bytes(b"three")
    assert rows() == 2
    assert rows(params=Params(outlier_quantile=0.9)) == 3 and len(built) == 3


def test_derived_table_of_a_failed_attempt_is_not_read(spark, tmp_path):
    def fail():
        return spark.range(5).select(F.raise_error(F.lit("stop")).cast("long").alias("id"))

    with pytest.raises(Exception, match="stop"):
        stages.stored_once(spark, str(tmp_path), "numbers", fail)
    assert stages.stored_once(spark, str(tmp_path), "numbers", lambda: spark.range(4)).count() == 4


def test_summaries_scan_stored_features_without_cleaning_again(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    report = jobs.carrier_performance_scorecard(spark, base)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "shipment_id" not in plan
    assert report.inputFiles() and all("/shipment_features/" in f for f in report.inputFiles())


def test_counts_of_the_stored_layer_build_it_first(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    counts = _counts(jobs.table_row_counts(spark, base))
    assert set(counts) == set(stages.LAYER_NAMES)
    assert counts["shipments"] == counts["shipment_features"] == jobs.clean_shipments(spark, base).count()


def test_incremental_merge_in_parts_equals_one_merge(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    raw = read_feeds(spark, base, ["shipments"])["shipments"]
    cut = raw.agg(F.percentile_approx(F.unix_micros(F.col("loaded_at").cast("timestamp")), 0.5)).first()[0]
    micros = F.unix_micros(F.col("loaded_at").cast("timestamp"))
    run = tempfile.mkdtemp(prefix="merge-")
    stages.merge_and_store_clean(spark, raw, f"{run}/whole", f"{run}/whole_clean")
    stages.merge_and_store_clean(spark, raw.where(micros < cut), f"{run}/parts", f"{run}/parts_clean")
    stages.merge_and_store_clean(spark, raw.where(micros >= cut), f"{run}/parts", f"{run}/parts_clean")
    stages.merge_and_store_clean(spark, raw.where(micros >= cut), f"{run}/parts", f"{run}/parts_clean")
    whole = spark.read.parquet(f"{run}/whole_clean")
    parts = spark.read.parquet(f"{run}/parts_clean")
    assert whole.count() == parts.count()
    assert whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0
