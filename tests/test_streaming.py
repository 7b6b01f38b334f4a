"""Streams after restarts: a failure between a batch's writes and its commit, late and repeated arrivals."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from freightlens.sources import read_feeds
from freightlens.streaming import shipments as streams


def forget_last_commit(checkpoint, batch):
    """As after a failure between a batch's writes and its commit: the batch runs again."""
    for name in (str(batch), f".{batch}.crc"):
        commit = checkpoint / "commits" / name
        if commit.exists():
            commit.unlink()


@pytest.mark.parametrize("newest_first", [False, True])
def test_monitor_counts_all_but_the_earliest_record_as_repeated(spark, data_root, tmp_path, newest_first):
    raw = read_feeds(spark, os.path.join(data_root, "odd"), ["shipments"])["shipments"].cache()
    part = F.ntile(3).over(Window.orderBy("loaded_at"))
    parts = raw.withColumn("part", part).cache()
    for n in sorted((1, 2, 3), reverse=newest_first):
        parts.where(F.col("part") == n).drop("part").coalesce(1).write.parquet(str(tmp_path / "landing" / str(n)))
        run = lambda: streams.start_quality_monitor(spark, str(tmp_path / "landing" / "*"), str(tmp_path / "hourly"), str(tmp_path / "checkpoint")).awaitTermination()
        run()
        if n == 2:
            forget_last_commit(tmp_path / "checkpoint", 1)
            run()
    order = Window.partitionBy("shipment_id").orderBy("loaded_at")
    want = raw.withColumn("n", F.row_number().over(order)).groupBy(F.date_trunc("hour", "loaded_at").cast("timestamp_ntz").alias("hour")) \
        .agg(F.count("*").alias("records"), F.count_if((F.col("n") > 1) & F.col("shipment_id").isNotNull()).alias("repeated"))
    got = streams.read_running_table(spark, str(tmp_path / "hourly")).select("hour", "records", "repeated_ids")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_daily_kpis_count_a_replayed_batch_once(spark, data_root, tmp_path):
    raw = read_feeds(spark, os.path.join(data_root, "sf0.001"), ["shipments"])["shipments"]
    for part in range(2):
        raw.where(F.pmod(F.xxhash64("shipment_id"), F.lit(2)) == part).coalesce(1).write.parquet(str(tmp_path / "landing" / f"part={part}"))

    def ingest() -> tuple[int, int]:
        streams.start_ingest(spark, str(tmp_path / "landing" / "*"), str(tmp_path / "clean"), str(tmp_path / "rejected"),
                             str(tmp_path / "checkpoint"), files_per_trigger=1, kpis=str(tmp_path / "kpis")).awaitTermination()
        total = streams.read_daily_kpis(spark, str(tmp_path / "kpis")).agg(F.sum("shipment_count")).first()[0]
        return total, streams.read_appended(spark, str(tmp_path / "clean")).count()

    before = ingest()
    forget_last_commit(tmp_path / "checkpoint", 1)
    assert ingest() == before and before[0] == before[1] > 0


def test_upsert_keeps_the_newest_record_after_late_and_replayed_arrivals(spark, data_root, tmp_path):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "shipments.parquet"))
    middle = raw.agg(F.percentile_approx(F.unix_micros(F.col("loaded_at").cast("timestamp")), 0.5)).first()[0]
    newer = F.unix_micros(F.col("loaded_at").cast("timestamp")) >= middle

    def arrive(rows, name):
        rows.coalesce(1).write.parquet(str(tmp_path / "landing" / name))
        streams.start_upsert(spark, str(tmp_path / "landing" / "*"), str(tmp_path / "current"), str(tmp_path / "checkpoint")).awaitTermination()

    for name, rows in [("1", raw.where(newer)), ("2", raw.where(~newer)), ("3", raw.where(newer))]:
        arrive(rows, name)
    got = streams.read_upserted(spark, str(tmp_path / "current"))
    newest = raw.where("shipment_id IS NOT NULL").groupBy("shipment_id").agg(F.max("loaded_at").alias("loaded_at"))
    assert got.count() == newest.count()
    assert newest.exceptAll(got.select("shipment_id", "loaded_at")).count() == 0
