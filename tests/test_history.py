"""The stored revision history comes out the same for any order and repetition of loads."""

from __future__ import annotations

import random
import tempfile

from pyspark.sql import functions as F

from freightlens.operators import history
from freightlens.sources import read_feeds
from freightlens.sources.schemas import SHIPMENTS


def test_loads_in_any_order_give_the_same_history(spark, data_root):
    feed = read_feeds(spark, f"{data_root}/odd", ["shipments"])["shipments"].cache()
    want = sorted(map(str, history.revisions(feed.where("shipment_id is not null")).collect()))
    part = F.pmod(F.xxhash64("order_id", "loaded_at", "quantity"), F.lit(3))
    for seed in range(2):
        path = tempfile.mkdtemp(prefix="history-") + "/h"
        for n in random.Random(seed).sample([0, 1, 2, 1, 0], 5):
            history.extend_history(spark, feed.where(part == n), path)
        stored = spark.read.parquet(path)
        assert sorted(map(str, history.revisions(stored).collect())) == want
        assert stored.count() == len(want)
    files = len(stored.inputFiles())
    history.extend_history(spark, feed, path)
    history.extend_history(spark, feed.limit(0), path)
    assert spark.read.parquet(path).count() == len(want) and len(spark.read.parquet(path).inputFiles()) <= files + 1


def test_one_version_is_valid_at_any_moment(spark, data_root):
    feed = read_feeds(spark, f"{data_root}/odd", ["shipments"])["shipments"]
    rows = history.revisions(feed.where("shipment_id is not null")).cache()
    moments = feed.select(F.explode(F.array([F.lit(m).cast("timestamp_ntz") for m in ("2024-06-01 00:00:00", "2025-02-03 04:05:06", "2030-01-01 00:00:00")])).alias("m")).distinct()
    valid = rows.join(moments, (F.col("loaded_at") <= F.col("m")) & (F.col("valid_to").isNull() | (F.col("m") < F.col("valid_to"))))
    counts = valid.groupBy("m", "shipment_id").agg(F.count_distinct("version_number").alias("n"))
    assert counts.where("n <> 1").count() == 0
    known = rows.join(moments, F.col("loaded_at") <= F.col("m")).select("m", "shipment_id").distinct().count()
    assert counts.count() == known


def test_revisions_move_the_records_once(spark):
    records = spark.createDataFrame([], SHIPMENTS)
    plan = history.revisions(records)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
