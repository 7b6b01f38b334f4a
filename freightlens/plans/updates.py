"""Cleaned shipments, their features and the ten summaries kept up to date from newly arrived records.

Each shipment counts by the record that was loaded first. What cleaning makes of it never changes, but for the cost cap: the
cutoff is a quantile of all costs and moves with every batch. So the stored rows keep their cost before the cap. A batch adds
its new shipments and replaces only those rows whose capped cost or outlier flag comes out different; no other row is read
beyond a few columns, or written. Rejected records stay as marks, since a later record of theirs must not count either.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.config import DEFAULT, Params
from freightlens.functions.joins import dimension_join
from freightlens.functions.quantiles import exact_quantile
from freightlens.operators import cleaning, features
from freightlens.plans import stages
from freightlens.sources.changelog import ChangeLog

SUMMARY_KEYS: dict[str, list[str]] = {
    "shipment_performance_summary": ["order_month", "product_category", "carrier", "transport_mode", "priority_level", "customer_region"],
    "supplier_scorecard": ["supplier_id"],
    "carrier_performance_scorecard": ["carrier", "transport_mode"],
    "route_performance_summary": ["route_id"],
    "warehouse_utilization_summary": ["warehouse_id"],
    "product_demand_summary": ["product_id", "order_month"],
    "inventory_risk_summary": ["product_id", "warehouse_id"],
    "monthly_logistics_cost_summary": ["order_month"],
    "late_delivery_root_cause_summary": ["priority_level", "transport_mode", "carrier", "likely_driver"],
    "executive_kpi_summary": [],
}


def shipment_log(spark: SparkSession, path: str) -> ChangeLog:
    return ChangeLog(spark, path, "shipment_id")


def stored_features(log: ChangeLog, upto: int | None = None) -> DataFrame:
    return log.read(upto).where("accepted").select(*cleaning.CLEAN_COLUMNS, *features.FEATURE_COLUMNS)


def _finished(rows: DataFrame, cutoff: float | None) -> DataFrame:
    """Capped costs, flags, status and features of accepted rows that carry `full_cost`, the cost before the cap."""
    capped = cleaning.cap_shipping_cost(rows.withColumn("shipping_cost", F.col("full_cost")), cutoff)
    return features.shipment_features(cleaning.recompute_status(capped).select(*cleaning.CLEAN_COLUMNS, "full_cost", F.lit(True).alias("accepted")))


def update_shipments(log: ChangeLog, records: DataFrame, params: Params = DEFAULT) -> tuple[int, int]:
    """Bring the stored shipments up to date; returns how many shipments were added and how many changed.

    The result equals cleaning all records received so far at once. Records that are known already change nothing, and then
    nothing is written. Of differing records loaded first at the same time, a stored one stays.
    """
    arrived = cleaning.keep_one_per_id(records.select(*cleaning.RAW_COLUMNS).where("shipment_id is not null"))
    stored = log.read() if log.latest() >= 0 else None
    if stored is not None:
        batch = arrived.select("shipment_id").persist(StorageLevel.MEMORY_AND_DISK)
        batch.count()
        ids = stored.select("shipment_id", "version", F.col("loaded_at").alias("known_at"), F.col("accepted").alias("was_accepted"))
        known = dimension_join(ids, batch, "shipment_id", "left_semi")
        arrived = arrived.join(known, "shipment_id", "left").where("known_at is null or loaded_at < known_at")
    else:
        arrived = arrived.withColumns({"version": F.lit(None).cast("int"), "was_accepted": F.lit(None).cast("boolean")})
    parsed = cleaning.repair_and_parse(arrived).withColumn("accepted", ~cleaning.rejected()).persist(StorageLevel.MEMORY_AND_DISK)
    new = cleaning.reject_and_clip(parsed).withColumn("full_cost", F.col("shipping_cost"))
    costs = new.select("full_cost")
    if stored is not None:
        rest = dimension_join(stored.where("accepted"), parsed.where("version is not null").select("shipment_id"), "shipment_id", "left_anti")
        costs = costs.unionByName(rest.select("full_cost"))
    cutoff = exact_quantile(costs, "full_cost", params.outlier_quantile)
    rows = _finished(new, cutoff).unionByName(parsed.where("not accepted").select("shipment_id", "loaded_at", "accepted"), allowMissingColumns=True)
    added, renewed, marked = parsed.selectExpr("count_if(accepted and not coalesce(was_accepted, false))", "count_if(accepted and was_accepted)", "count_if(not accepted)").first()
    moved_rows, replaced = 0, parsed.where("version is not null").select("shipment_id", "version")
    if stored is not None:
        again = cleaning.cap_shipping_cost(rest.select("shipment_id", "version", F.col("shipping_cost").alias("old_cost"), F.col("shipping_cost_outlier_flag").alias("old_flag"),
                                                       F.col("full_cost").alias("shipping_cost")), cutoff)
        moved = again.where("not (shipping_cost <=> old_cost and shipping_cost_outlier_flag = old_flag)").select("shipment_id", "version").persist(StorageLevel.MEMORY_AND_DISK)
        moved_rows = moved.count()
        rows = rows.unionByName(_finished(dimension_join(stored, moved, ["shipment_id", "version"], "left_semi"), cutoff))
        replaced = replaced.unionByName(moved)
    if added or renewed or marked or moved_rows:
        log.apply(rows, replaced)
    for frame in [parsed] + ([batch, moved] if stored is not None else []):
        frame.unpersist()
    return added, renewed + moved_rows


def compare_tables(old: DataFrame, new: DataFrame, key: list[str]) -> tuple[int, int, int, int]:
    """Rows of `new`, then rows that are only in `new`, differ or are only in `old`, told apart by `key` (none: a single row).

    NULL equals NULL, and floats are equal within 1e-9 of their size.
    """
    def differs(c: str, kind: str) -> Column:
        a, b = F.col(f"old.{c}"), F.col(f"new.{c}")
        close = F.coalesce(F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)), F.lit(False)) if kind == "double" else F.lit(False)
        return ~(a.eqNullSafe(b) | close)

    key = [*key, "_row"]
    old, new = (t.withColumn("_row", F.lit(1)) for t in (old, new))
    both = new.alias("new").join(old.alias("old"), [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in key], "full")
    in_old, in_new = F.col("old._row").isNotNull(), F.col("new._row").isNotNull()
    changed = F.exists(F.array(F.lit(False), *[differs(c, kind) for c, kind in new.dtypes if c not in key]), lambda d: d)
    return tuple(both.agg(F.count_if(in_new), F.count_if(~in_old), F.count_if(in_old & in_new & changed), F.count_if(~in_new)).first())


def update_analytics_layer(log: ChangeLog, records: DataFrame, tables: dict[str, DataFrame], store: stages.Store, params: Params = DEFAULT) -> DataFrame:
    """Update the stored shipments from `records`, then each summary that comes out different; report what changed.

    `tables` holds the reference feeds of the summaries. Rows: table_name, row_count, added_rows, changed_rows. After a stop,
    the next run completes what is missing; a batch applied again changes nothing.
    """
    spark = log.spark
    added, changed = update_shipments(log, records, params)
    log.compact_if_long()
    feats = stored_features(log)
    total = feats.count()
    report = [(name, total, added, changed) for name in ("clean_shipments", "shipment_features")]
    for name, build in stages.summary_builders().items():
        stages.write(build(feats, tables.__getitem__), f"{store.root}/updated/{name}")
        new = spark.read.parquet(f"{store.root}/updated/{name}")
        if stages.exists(spark, store.table(name)):
            counts = compare_tables(spark.read.parquet(store.table(name)), new, SUMMARY_KEYS[name])
        else:
            counts = (n := new.count(), n, 0, 0)
        if any(counts[1:]):
            stages.write(new, store.table(name))
        report.append((name, *counts[:3]))
    return spark.createDataFrame(report, "table_name string, row_count bigint, added_rows bigint, changed_rows bigint")
