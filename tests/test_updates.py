"""Batches of shipment records bring the stored layer to what one clean of everything gives."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from freightlens.operators import cleaning, features
from freightlens.plans import stages, updates
from freightlens.sources import read_feeds
from freightlens.sources.changelog import ChangeLog


def new_folder():
    return tempfile.mkdtemp(prefix="updates-")


def parts(path):
    return {str(p) for p in Path(path).rglob("part-*.parquet")}


def test_change_log_reads_current_rows_and_compacts(spark):
    frame = lambda *rows: spark.createDataFrame(list(rows), "id string, n int")
    log = ChangeLog(spark, new_folder(), "id")
    assert log.latest() == -1
    log.apply(frame(("a", 1), ("b", 1), ("c", 1)))
    log.apply(frame(("b", 2), ("d", 2)), spark.createDataFrame([("b", 0)], "id string, version int"))
    log.apply(frame(("b", 3)), spark.createDataFrame([("b", 1), ("c", 0)], "id string, version int"))
    current = lambda upto=None: sorted((r.id, r.n) for r in log.read(upto).collect())
    assert current() == [("a", 1), ("b", 3), ("d", 2)]
    assert current(1) == [("a", 1), ("b", 2), ("c", 1), ("d", 2)]
    before = parts(f"{log.path}/rows")
    for _ in range(3):
        log.compact()
        assert current() == [("a", 1), ("b", 3), ("d", 2)]
    assert not before & parts(f"{log.path}/rows")
    log.apply(frame(("e", 4)))
    # A version without its marker, as a stopped job leaves it, doesn't count and is replaced.
    slot = log._versions()[-1][0]
    frame(("a", 9)).write.parquet(f"{log.path}/rows/{slot}/version={log.latest() + 1}")
    assert current() == [("a", 1), ("b", 3), ("d", 2), ("e", 4)]
    log.apply(frame(("f", 5)))
    assert current() == [("a", 1), ("b", 3), ("d", 2), ("e", 4), ("f", 5)]


@pytest.fixture(scope="module")
def feeds(spark, data_root):
    """Shipments without ids whose first load holds differing records: either may be kept there."""
    found = read_feeds(spark, f"{data_root}/odd")
    shipments = found["shipments"].distinct()
    tied = shipments.groupBy("shipment_id", "loaded_at").count().where("count > 1").select("shipment_id")
    found["shipments"] = shipments.join(tied, "shipment_id", "left_anti").select(*found["shipments"].columns).cache()
    return found


def rows(frame):
    return sorted(str(r) for r in frame.collect())


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_batches_equal_one_clean(spark, feeds, order):
    raw = feeds["shipments"]
    log = updates.shipment_log(spark, new_folder())
    share = F.ntile(3).over(Window.orderBy("loaded_at", "shipment_id")) - 1
    marked = raw.withColumn("part", share).cache()
    for n in order:
        updates.update_shipments(log, marked.where(F.col("part") == n).drop("part"))
    want = features.shipment_features(cleaning.clean_shipments(raw))
    assert rows(updates.stored_features(log)) == rows(want.select(*updates.stored_features(log).columns))
    version, files = log.latest(), parts(log.path)
    assert updates.update_shipments(log, marked.where("part = 1").drop("part")) == (0, 0)
    assert log.latest() == version and parts(log.path) == files


def test_small_batch_leaves_other_rows_alone(spark, feeds):
    raw = feeds["shipments"]
    log = updates.shipment_log(spark, new_folder())
    late = raw.where("shipment_id is not null").orderBy(F.desc("loaded_at"), "shipment_id").select("shipment_id").distinct().limit(3).cache()
    updates.update_shipments(log, raw.join(late, "shipment_id", "left_anti"))
    before, old = parts(f"{log.path}/rows"), {r.shipment_id: str(r) for r in updates.stored_features(log).collect()}
    added, changed = updates.update_shipments(log, raw.join(late, "shipment_id", "left_semi"))
    now = {r.shipment_id: str(r) for r in updates.stored_features(log).collect()}
    assert before < parts(f"{log.path}/rows")
    assert added == len(now.keys() - old.keys()) and changed == sum(now[i] != old[i] for i in old) and old.keys() <= now.keys()
    written = log.read().where(F.col("version") == log.latest()).count()
    assert written <= added + changed + 3


def test_layer_report_and_replay(spark, feeds):
    run = new_folder()
    log, store, raw = updates.shipment_log(spark, f"{run}/log"), stages.Store(run), feeds["shipments"]
    updates.update_analytics_layer(log, raw.where("loaded_at < timestamp_ntz'2025-09-01'"), feeds, store)
    old = {name: spark.read.parquet(store.table(name)).toPandas() for name in stages.SUMMARY_NAMES}
    report = {r.table_name: tuple(r)[1:] for r in updates.update_analytics_layer(log, raw, feeds, store).collect()}
    assert set(report) == {"clean_shipments", "shipment_features", *stages.SUMMARY_NAMES}
    feats = features.shipment_features(cleaning.clean_shipments(raw)).cache()
    for name, build in stages.summary_builders().items():
        want, got = build(feats, feeds.__getitem__), spark.read.parquet(store.table(name))
        assert updates.compare_tables(want, got, updates.SUMMARY_KEYS[name])[1:] == (0, 0, 0)
        assert report[name][0] == got.count() == report[name][1] + len(old[name])
    assert report["executive_kpi_summary"] == (1, 0, 1)
    again = updates.update_analytics_layer(log, raw, feeds, store).collect()
    assert all(r.added_rows == r.changed_rows == 0 and r.row_count == report[r.table_name][0] for r in again)
