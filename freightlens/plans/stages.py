"""Batch entry points that store their outputs: ingest, transform, train, optimize, full run.

Every stage writes Parquet tables under a store folder (`Store`), replacing
the previous run's version of each table, so a rerun after a failure ends
with the same tables and counts as one uninterrupted run. Stages hand data
to each other through stored tables only: the feature table is written
once and every summary reads it back (column pruning keeps each scan to the
columns that summary needs), which also cuts the lineage between stages.

Row counts come back as one lazy DataFrame (a union of per-table counts,
answered from Parquet footers); nothing but counts reaches the Spark driver.
"""

from __future__ import annotations

import hashlib
import json
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens import __version__
from freightlens.config import DEFAULT, Params
from freightlens.functions.exprs import combine_rows
from freightlens.functions.quantiles import exact_quantile
from freightlens.operators import (
    allocation,
    cleaning,
    explore,
    features,
    forecast,
    inventory,
    marts,
    metrics,
    quality,
    risk,
)
from freightlens.session import ensure_work_dir
from freightlens.sources import FEED_NAMES, MissingFeedsError, read_feeds
from freightlens.sources.changelog import ChangeLog
from freightlens.sources.feeds import feed_path, write_csv

SUMMARY_NAMES = [
    "shipment_performance_summary", "supplier_scorecard", "carrier_performance_scorecard",
    "route_performance_summary", "warehouse_utilization_summary", "product_demand_summary",
    "inventory_risk_summary", "monthly_logistics_cost_summary", "late_delivery_root_cause_summary",
    "executive_kpi_summary",
]
LAYER_NAMES = [*FEED_NAMES, "shipment_features", *SUMMARY_NAMES]


@dataclass(frozen=True)
class Store:
    """Folder layout of stored outputs."""
    root: str

    def raw(self, name: str) -> str:
        return f"{self.root}/raw/{name}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def export(self, name: str) -> str:
        return f"{self.root}/export/{name}"

    def model(self, name: str) -> str:
        return f"{self.root}/models/{name}"


def default_store(spark: SparkSession, base: str) -> Store:
    """One store per input folder inside the session's shared folder, so reruns on
    the same input replace the same tables."""
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return Store(f"{ensure_work_dir(spark)}/analytics/{tag}")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a completed table (its _SUCCESS marker) is stored at `path`."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return bool(marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker))


def write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(table_name, row_count) of stored tables, one lazy union of counts."""
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, p in paths.items()]
    return reduce(DataFrame.unionByName, parts)


def stage_rows(spark: SparkSession, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(f"stage:{n}", None) for n in names], "table_name string, row_count bigint")


# ---- ingest -----------------------------------------------------------------------------


def ingest_raw_tables(spark: SparkSession, base: str, store: Store) -> DataFrame:
    """Store the ten raw feeds as typed tables; fail naming every missing feed first."""
    feeds = read_feeds(spark, base)
    for name, df in feeds.items():
        write(df, store.raw(name))
    return row_counts(spark, {n: store.raw(n) for n in FEED_NAMES})


def ingest_csv_feeds(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load the ten feeds from CSV files under `source` into typed Parquet feeds under `target`, and profile every column.

    All stages and jobs run on `target` as on any feed folder. Fails before it writes if feeds are missing, and names all
    of them. Another run replaces the tables.
    """
    for name, frame in read_feeds(spark, source, fmt="csv").items():
        write(frame, feed_path(target, name))
    return quality.profile_columns(read_feeds(spark, target))


# ---- transform --------------------------------------------------------------------------


def summary_builders() -> dict[str, Callable[[DataFrame, Callable[[str], DataFrame]], DataFrame]]:
    return {
        "shipment_performance_summary": lambda f, t: marts.shipment_performance_summary(f, t("products"),
                                                                                       t("customers")),
        "supplier_scorecard": lambda f, t: marts.supplier_scorecard(f, t("suppliers")),
        "carrier_performance_scorecard": lambda f, t: marts.carrier_performance_scorecard(f),
        "route_performance_summary": lambda f, t: marts.route_performance_summary(f, t("routes")),
        "warehouse_utilization_summary": lambda f, t: marts.warehouse_utilization_summary(f, t("warehouses")),
        "product_demand_summary": lambda f, t: marts.product_demand_summary(f, t("products")),
        "inventory_risk_summary": lambda f, t: marts.inventory_risk_summary(f),
        "monthly_logistics_cost_summary": lambda f, t: marts.monthly_logistics_cost_summary(f),
        "late_delivery_root_cause_summary": lambda f, t: marts.late_delivery_root_cause_summary(f),
        "executive_kpi_summary": lambda f, t: marts.executive_kpi_summary(f),
    }


def store_clean_tables(spark: SparkSession, feeds: dict[str, DataFrame], store: Store,
                       params: Params = DEFAULT) -> None:
    """Cleaned shipments and the nine other feeds (passed through) as stored base tables."""
    write(cleaning.clean_shipments(feeds["shipments"], params), store.table("shipments"))
    for name in FEED_NAMES:
        if name != "shipments":
            write(feeds[name], store.table(name))


def stored_tables(spark: SparkSession, store: Store) -> Callable[[str], DataFrame]:
    return lambda name: spark.read.parquet(store.table(name))


def refresh_analytics_layer(spark: SparkSession, store: Store) -> DataFrame:
    """Features from the stored cleaned shipments, then the ten summaries from the stored
    features; each summary stored and exported as delimited files with a header."""
    table = stored_tables(spark, store)
    write(features.shipment_features(table("shipments")), store.table("shipment_features"))
    feats = table("shipment_features")
    for name, build in summary_builders().items():
        write(build(feats, table), store.table(name))
        write_csv(table(name), store.export(name))
    return row_counts(spark, {n: store.table(n) for n in LAYER_NAMES})


def table_row_counts(spark: SparkSession, store: Store) -> DataFrame:
    return row_counts(spark, {n: store.table(n) for n in LAYER_NAMES})


def input_signature(spark: SparkSession, base: str, params: Params = DEFAULT, feeds: list[str] = FEED_NAMES) -> str:
    """Identifies one input: path, size and modification time of every feed file, subfolders included, the parameters
    and the library's version."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in feeds:
        path = jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True) if fs.exists(path) else None
        while files and files.hasNext():
            status = files.next()
            parts.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return hashlib.sha1("|".join([__version__, base, repr(params), *sorted(parts)]).encode()).hexdigest()


def completed_version(spark: SparkSession, folder: str) -> str | None:
    """A completely written table among the subfolders of `folder`."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(status.getPath().getName() for status in fs.listStatus(path)) if fs.exists(path) else []
    return next((f"{folder}/{name}" for name in names if exists(spark, f"{folder}/{name}")), None)


def stored_once(spark: SparkSession, base: str, name: str, build: Callable[[], DataFrame], params: Params = DEFAULT,
                feeds: list[str] = FEED_NAMES) -> DataFrame:
    """The table `name` derived from this input: built and stored on first use, then read until one of `feeds` or the
    parameters change.

    Each attempt writes a new folder, so one that fails or runs at the same time harms no reader.
    """
    versions = f"{default_store(spark, base).root}/derived/{name}/{input_signature(spark, base, params, feeds)}"
    found = completed_version(spark, versions)
    if not found:
        found = f"{versions}/{uuid4()}"
        build().write.parquet(found)
    return spark.read.parquet(found)


def run_transform_stage(spark: SparkSession, base: str, store: Store, params: Params = DEFAULT, fmt: str = "parquet") -> DataFrame:
    """Validate, clean, store, build features and summaries, export; report counts and the stages that ran.

    `fmt` is the format of the raw feeds; CSV feeds are first loaded into typed ones beside the stored tables. Without any
    raw feed, the stored cleaned tables stay as they are and only what follows from them is built anew.
    """
    try:
        if fmt == "csv":
            typed = f"{store.root}/typed"
            for name, frame in read_feeds(spark, base, fmt=fmt).items():
                write(frame, feed_path(typed, name))
            base = typed
        feeds = read_feeds(spark, base)
    except MissingFeedsError as exc:
        if len(exc.missing) < len(FEED_NAMES) or not all(exists(spark, store.table(n)) for n in FEED_NAMES):
            raise
        return refresh_analytics_layer(spark, store).unionByName(stage_rows(spark, ["shipment_features", "refresh_analytics_layer"]))
    stages = []
    signature = input_signature(spark, base, params)
    marker = f"{store.root}/quality/input_signature"
    done = exists(spark, marker) and spark.read.text(marker).first()[0] == signature
    if not done:
        report = quality.data_quality_report(feeds, quality.raw_cost_cutoff(feeds["shipments"], params))
        write(report, f"{store.root}/quality/data_quality_report")
        stored_report = spark.read.parquet(f"{store.root}/quality/data_quality_report")
        write(quality.data_quality_summary(feeds, stored_report), f"{store.root}/quality/data_quality_summary")
        spark.createDataFrame([(signature,)], "value string").coalesce(1).write.mode("overwrite").text(marker)
    stages += ["data_quality_report", "data_quality_summary"]
    store_clean_tables(spark, feeds, store, params)
    stages += ["clean_shipments", "shipment_features", "refresh_analytics_layer"]
    counts = refresh_analytics_layer(spark, store)
    return counts.unionByName(stage_rows(spark, stages))


def ensure_clean_tables(spark: SparkSession, base: str, store: Store, params: Params = DEFAULT) -> None:
    """Stored cleaned tables, built from the raw feeds when not yet stored."""
    if not all(exists(spark, store.table(n)) for n in FEED_NAMES):
        store_clean_tables(spark, read_feeds(spark, base), store, params)


# ---- optimize ---------------------------------------------------------------------------


def run_optimize_stage(spark: SparkSession, base: str, store: Store, params: Params = DEFAULT) -> DataFrame:
    """Inventory recommendations and the carrier reallocation from the stored cleaned
    shipments, written with a summary; one row of headline figures."""
    ensure_clean_tables(spark, base, store, params)
    clean = stored_tables(spark, store)("shipments")
    policy = inventory.inventory_policy(inventory.product_warehouse_weekly_demand(clean),
                                        inventory.product_warehouse_lead_stats(clean), params)
    write(policy, store.table("inventory_recommendations"))
    write(allocation.carrier_allocation(allocation.carrier_allocation_options(clean), params),
          store.table("shipment_allocation"))
    stored_alloc = spark.read.parquet(store.table("shipment_allocation"))
    write(allocation.allocation_summary(stored_alloc), store.table("allocation_summary"))
    summary = spark.read.parquet(store.table("allocation_summary")).select(
        "current_allocation_cost", "expected_on_time_rate_current", "optimized_allocation_cost")
    return combine_rows(
        spark.read.parquet(store.table("inventory_recommendations")).agg(
            F.count(F.lit(1)).alias("inventory_recommendations")),
        stored_alloc.agg(F.count(F.lit(1)).alias("allocation_options")), summary)


# ---- train ------------------------------------------------------------------------------


EXPLORATION = {
    "monthly_shipment_trend": explore.monthly_shipment_trend,
    "top_late_suppliers": explore.top_late_suppliers,
    "route_delay_overview": explore.route_delay_overview,
    "delay_distribution_by_mode_priority": explore.delay_distribution_by_mode_priority,
    "late_delivery_correlations": explore.late_delivery_correlations,
}


def run_train_stage(spark: SparkSession, base: str, store: Store, params: Params = DEFAULT) -> DataFrame:
    """Exploration tables, the late-delivery model (saved, test rows scored, metrics) and
    the weekly demand forecast (saved, evaluated, next weeks forecast)."""
    ensure_clean_tables(spark, base, store, params)
    table = stored_tables(spark, store)
    if not exists(spark, store.table("shipment_features")):
        write(features.shipment_features(table("shipments")), store.table("shipment_features"))
    feats = table("shipment_features")
    written = []
    for name, build in EXPLORATION.items():
        write(build(feats), store.table(name))
        written.append(name)
    frame = features.build_model_frame(feats, table("products"), table("suppliers"), table("routes"))
    fitted = risk.fit_risk_model(frame, params)
    fitted.save(store.model("late_delivery"))
    write(risk.score_test_rows(fitted, frame, params), store.table("late_delivery_scored_shipments"))
    scored = table("late_delivery_scored_shipments")
    write(metrics.classification_metrics(scored, risk.LABEL, "late_probability"), store.table("late_model_metrics"))
    write(fitted.selection, store.table("late_model_selection"))
    written += ["late_delivery_scored_shipments", "late_model_metrics", "late_model_selection"]
    write(forecast.weekly_category_demand(table("shipments"), table("products")), store.table("weekly_category_demand"))
    weekly = table("weekly_category_demand")
    model, test_rows, first_week = forecast.fit_demand_model(weekly, params)
    model.write().overwrite().save(store.model("weekly_demand"))
    write(forecast.demand_forecast_test_rows(weekly, model, test_rows, params), store.table("forecast_test_rows"))
    tested = table("forecast_test_rows")
    write(forecast.demand_forecast_evaluation(tested), store.table("forecast_metrics"))
    write(forecast.weekly_demand_forecast(weekly, model, first_week, tested, params), store.table("demand_forecast"))
    written += ["weekly_category_demand", "forecast_test_rows", "forecast_metrics", "demand_forecast"]
    # Metrics also as JSON lines, for tools that read them without Spark.
    for name in ("late_model_metrics", "late_model_selection", "forecast_metrics"):
        table(name).coalesce(1).write.mode("overwrite").json(f"{store.root}/metrics/{name}")
    return row_counts(spark, {n: store.table(n) for n in written})


# ---- report and full run ----------------------------------------------------------------


def write_report(spark: SparkSession, store: Store) -> DataFrame:
    """Executive report top lists from the stored summaries."""
    table = stored_tables(spark, store)
    write(explore.executive_report_highlights(table("supplier_scorecard"), table("carrier_performance_scorecard"),
                                              table("route_performance_summary"), table("inventory_risk_summary")),
          store.table("executive_report_highlights"))
    return row_counts(spark, {"executive_report_highlights": store.table("executive_report_highlights")})


def run_full_batch(spark: SparkSession, base: str, store: Store, params: Params = DEFAULT) -> DataFrame:
    """Ingest, transform, train, optimize and report in order; writes a run summary
    (stage, seconds, rows) as JSON and returns it with every stored table's count."""
    timings: list[tuple[str, float]] = []

    def timed(name: str, step: Callable[[], DataFrame]) -> DataFrame:
        start = time.perf_counter()
        out = step()
        # Counts are small; materialise them so the stage's time is its own.
        out = spark.createDataFrame(out.collect(), out.schema)
        timings.append((name, round(time.perf_counter() - start, 3)))
        return out

    ingested = timed("ingest", lambda: ingest_raw_tables(spark, base, store))
    transformed = timed("transform", lambda: run_transform_stage(spark, base, store, params))
    trained = timed("train", lambda: run_train_stage(spark, base, store, params))
    timed("optimize", lambda: run_optimize_stage(spark, base, store, params))
    reported = timed("report", lambda: write_report(spark, store))
    optimized = row_counts(spark, {n: store.table(n) for n in
                                   ("inventory_recommendations", "shipment_allocation", "allocation_summary")})
    tables = reduce(DataFrame.unionByName, [
        ingested.select(F.concat(F.lit("raw:"), "table_name").alias("table_name"), "row_count"),
        transformed.where(~F.col("table_name").startswith("stage:")), trained, optimized, reported])
    summary = {"input": base, "stages": dict(timings)}
    spark.createDataFrame([(json.dumps(summary),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{store.root}/run_summary")
    stages = spark.createDataFrame([(f"stage:{n}", None, s) for n, s in timings],
                                   "table_name string, row_count bigint, seconds double")
    return tables.withColumn("seconds", F.lit(None).cast("double")).unionByName(stages)


# ---- incremental merge of the shipment feed ---------------------------------------------


def merge_shipment_records(spark: SparkSession, records: DataFrame, state_path: str) -> None:
    """Merge raw shipment records into the stored newest-record-per-id table (NULL ids are left out).

    Merging the same records again changes nothing, and rows that stay the newest aren't written again.
    """
    keyed = records.select(*cleaning.RAW_COLUMNS).where(F.col("shipment_id").isNotNull()).withColumn("record_key", cleaning.record_order_key())
    log = ChangeLog(spark, state_path, "shipment_id")
    log.merge_newest(keyed, ("loaded_at", "record_key"))
    log.compact_if_long()


def clean_newest_records(spark: SparkSession, state_path: str, params: Params = DEFAULT) -> DataFrame:
    """Cleaning steps 2-9 over the newest record of every id, with the cost cutoff
    taken over all merged survivors."""
    newest = ChangeLog(spark, state_path, "shipment_id").read().select(*cleaning.RAW_COLUMNS)
    survivors = cleaning.reject_and_clip(cleaning.repair_and_parse(newest))
    return cleaning.finish_clean(survivors, exact_quantile(survivors, "shipping_cost", params.outlier_quantile))


def merge_and_store_clean(spark: SparkSession, records: DataFrame, state_path: str, clean_path: str, params: Params = DEFAULT) -> None:
    """One incremental load: merge the records, then replace the stored cleaned table."""
    merge_shipment_records(spark, records, state_path)
    write(clean_newest_records(spark, state_path, params), clean_path)


# ---- reference SQL (DuckDB, raw feeds as views) of the stored row counts -------------------


def _count_sql(name: str, source: str) -> str:
    return f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({source})"


def _layer_count_sql() -> str:
    sources = {n: f"SELECT * FROM {n}" for n in FEED_NAMES}
    sources["shipments"] = cleaning.CLEAN_SHIPMENTS_SQL
    sources["shipment_features"] = features.SHIPMENT_FEATURES_SQL
    for name in SUMMARY_NAMES:
        sources[name] = getattr(marts, f"{name.upper()}_SQL")
    return "\nUNION ALL\n".join(_count_sql(n, sources[n]) for n in LAYER_NAMES)


INGEST_RAW_TABLES_SQL = "\nUNION ALL\n".join(_count_sql(n, f"SELECT * FROM {n}") for n in FEED_NAMES)
TABLE_ROW_COUNTS_SQL = _layer_count_sql()
REFRESH_ANALYTICS_LAYER_SQL = TABLE_ROW_COUNTS_SQL
RUN_TRANSFORM_STAGE_SQL = TABLE_ROW_COUNTS_SQL + "\nUNION ALL\n" + "\nUNION ALL\n".join(
    f"SELECT 'stage:{s}' AS table_name, CAST(NULL AS BIGINT) AS row_count"
    for s in ("data_quality_report", "data_quality_summary", "clean_shipments", "shipment_features",
              "refresh_analytics_layer"))
