"""One job per published table, each a function of (spark, feeds_dir).

A job reads the raw feeds it needs with their declared schemas and composes
the operators; it returns a lazy DataFrame (jobs whose parameters depend on
the data, like the 0.995 cost cutoff, run that small aggregate first).

Shipments are cleaned once per input: the first job that needs them stores the
feature table in the session's shared folder, and all jobs read their columns
from it until the shipment feed changes. The quality report and the quarantine
table are stored likewise.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.config import DEFAULT
from freightlens.operators import (
    allocation,
    cleaning,
    explore,
    features,
    forecast,
    history,
    inventory,
    marts,
    metrics,
    monitoring,
    operations,
    planning,
    quality,
    risk,
)
from freightlens.plans import stages
from freightlens.sources import read_feeds


def _feeds(spark: SparkSession, base: str, *names: str) -> dict[str, DataFrame]:
    return read_feeds(spark, base, names)


def clean_shipments(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated, repaired, screened and capped shipments."""
    return shipment_features(spark, base).select(*cleaning.CLEAN_COLUMNS)


def shipment_features(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned shipments with calendar, transit, delay, unit-cost and cost-impact features."""
    return stages.stored_once(spark, base, "shipment_features", lambda: features.shipment_features(
        cleaning.clean_shipments(_feeds(spark, base, "shipments")["shipments"], DEFAULT)), feeds=["shipments"])


def quarantine_rejected_shipments(spark: SparkSession, base: str) -> DataFrame:
    """Raw records that cleaning drops, each with every rule it breaks."""
    return stages.stored_once(spark, base, "rejected_shipments", lambda: cleaning.quarantine_rejected_shipments(
        _feeds(spark, base, "shipments")["shipments"]), feeds=["shipments"])


def shipment_performance_summary(spark: SparkSession, base: str) -> DataFrame:
    feeds = _feeds(spark, base, "products", "customers")
    return marts.shipment_performance_summary(shipment_features(spark, base), feeds["products"],
                                              feeds["customers"])


def supplier_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return marts.supplier_scorecard(shipment_features(spark, base), _feeds(spark, base, "suppliers")["suppliers"])


def carrier_performance_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return marts.carrier_performance_scorecard(shipment_features(spark, base))


def route_performance_summary(spark: SparkSession, base: str) -> DataFrame:
    return marts.route_performance_summary(shipment_features(spark, base), _feeds(spark, base, "routes")["routes"])


def warehouse_utilization_summary(spark: SparkSession, base: str) -> DataFrame:
    return marts.warehouse_utilization_summary(shipment_features(spark, base),
                                               _feeds(spark, base, "warehouses")["warehouses"])


def product_demand_summary(spark: SparkSession, base: str) -> DataFrame:
    return marts.product_demand_summary(shipment_features(spark, base), _feeds(spark, base, "products")["products"])


def inventory_risk_summary(spark: SparkSession, base: str) -> DataFrame:
    return marts.inventory_risk_summary(shipment_features(spark, base))


def monthly_logistics_cost_summary(spark: SparkSession, base: str) -> DataFrame:
    return marts.monthly_logistics_cost_summary(shipment_features(spark, base))


def late_delivery_root_cause_summary(spark: SparkSession, base: str) -> DataFrame:
    return marts.late_delivery_root_cause_summary(shipment_features(spark, base))


def executive_kpi_summary(spark: SparkSession, base: str) -> DataFrame:
    return marts.executive_kpi_summary(shipment_features(spark, base))


# ---- data quality -------------------------------------------------------------------------


def duplicate_key_counts(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_key_counts(read_feeds(spark, base, list(quality.PRIMARY_KEYS)))


def required_field_nulls(spark: SparkSession, base: str) -> DataFrame:
    return quality.required_field_nulls(_feeds(spark, base, "shipments", "customer_orders"))


def foreign_key_mismatches(spark: SparkSession, base: str) -> DataFrame:
    return quality.foreign_key_mismatches(_feeds(spark, base, "shipments", "customer_orders", "purchase_orders",
                                                 "inventory_snapshots", "products", "suppliers", "warehouses",
                                                 "customers", "routes"))


def value_rule_violations(spark: SparkSession, base: str) -> DataFrame:
    return quality.value_rule_violations(_feeds(spark, base, "shipments")["shipments"])


def missing_values_by_column(spark: SparkSession, base: str) -> DataFrame:
    return quality.missing_values_by_column(read_feeds(spark, base))


def shipping_cost_outliers(spark: SparkSession, base: str) -> DataFrame:
    shipments = _feeds(spark, base, "shipments")["shipments"]
    return quality.shipping_cost_outliers(shipments, quality.raw_cost_cutoff(shipments, DEFAULT))


def approx_shipping_cost_outliers(spark: SparkSession, base: str) -> DataFrame:
    return quality.approx_shipping_cost_outliers(_feeds(spark, base, "shipments")["shipments"], DEFAULT)


def data_quality_report(spark: SparkSession, base: str) -> DataFrame:
    def build() -> DataFrame:
        feeds = read_feeds(spark, base)
        return quality.data_quality_report(feeds, quality.raw_cost_cutoff(feeds["shipments"], DEFAULT))

    return stages.stored_once(spark, base, "data_quality_report", build)


def data_quality_summary(spark: SparkSession, base: str) -> DataFrame:
    return quality.data_quality_summary(read_feeds(spark, base), data_quality_report(spark, base))


def top_quality_issues(spark: SparkSession, base: str) -> DataFrame:
    return quality.top_quality_issues(data_quality_report(spark, base))


# ---- exploration, dashboard and reports ------------------------------------------------


def monthly_shipment_trend(spark: SparkSession, base: str) -> DataFrame:
    return explore.monthly_shipment_trend(shipment_features(spark, base))


def top_late_suppliers(spark: SparkSession, base: str) -> DataFrame:
    return explore.top_late_suppliers(shipment_features(spark, base))


def route_delay_overview(spark: SparkSession, base: str) -> DataFrame:
    return explore.route_delay_overview(shipment_features(spark, base))


def delay_distribution_by_mode_priority(spark: SparkSession, base: str) -> DataFrame:
    return explore.delay_distribution_by_mode_priority(shipment_features(spark, base))


def approx_delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return explore.approx_delay_quantiles(shipment_features(spark, base))


def late_delivery_correlations(spark: SparkSession, base: str) -> DataFrame:
    return explore.late_delivery_correlations(shipment_features(spark, base))


def dashboard_filtered_view(spark: SparkSession, base: str, filters: dict[str, list[str]] | None = None) -> DataFrame:
    """The performance summary restricted by value lists per column, or without any to the dashboard's default period
    (the six latest order months).

    The months stay in the plan as a left-semi join instead of a list fetched by
    the Spark driver first; `latest_months` holds at most six rows, so broadcasting
    them is bounded whatever the size of the feeds.
    """
    summary = shipment_performance_summary(spark, base)
    if filters is not None:
        return explore.dashboard_filtered_view(summary, filters)
    months = explore.latest_months(shipment_features(spark, base)).select("order_month")
    return summary.join(F.broadcast(months), "order_month", "left_semi").select(*summary.columns)


def dashboard_month_trend(spark: SparkSession, base: str) -> DataFrame:
    return explore.dashboard_month_trend(shipment_performance_summary(spark, base))


def delay_cost_by_priority(spark: SparkSession, base: str) -> DataFrame:
    return explore.delay_cost_by_priority(shipment_performance_summary(spark, base))


def latest_months(spark: SparkSession, base: str) -> DataFrame:
    return explore.latest_months(shipment_features(spark, base))


def average_delay_histogram(spark: SparkSession, base: str) -> DataFrame:
    return explore.average_delay_histogram(shipment_performance_summary(spark, base))


def top_inventory_risks(spark: SparkSession, base: str) -> DataFrame:
    return explore.top_inventory_risks(inventory_risk_summary(spark, base))


def warehouse_processing_ranking(spark: SparkSession, base: str) -> DataFrame:
    return explore.warehouse_processing_ranking(warehouse_utilization_summary(spark, base))


def top_risk_suppliers(spark: SparkSession, base: str) -> DataFrame:
    return explore.top_risk_suppliers(supplier_scorecard(spark, base))


def executive_report_highlights(spark: SparkSession, base: str) -> DataFrame:
    feeds = _feeds(spark, base, "suppliers", "routes")
    f = shipment_features(spark, base)
    return explore.executive_report_highlights(
        marts.supplier_scorecard(f, feeds["suppliers"]), marts.carrier_performance_scorecard(f),
        marts.route_performance_summary(f, feeds["routes"]), marts.inventory_risk_summary(f))


def purchase_order_lead_time_accuracy(spark: SparkSession, base: str) -> DataFrame:
    return operations.purchase_order_lead_time_accuracy(_feeds(spark, base, "purchase_orders")["purchase_orders"])


def weekly_inventory_position(spark: SparkSession, base: str) -> DataFrame:
    return operations.weekly_inventory_position(
        _feeds(spark, base, "inventory_snapshots")["inventory_snapshots"])


def peak_season_performance(spark: SparkSession, base: str) -> DataFrame:
    return operations.peak_season_performance(shipment_features(spark, base),
                                              _feeds(spark, base, "calendar_days")["calendar_days"])


def customer_segment_performance(spark: SparkSession, base: str) -> DataFrame:
    return operations.customer_segment_performance(shipment_features(spark, base),
                                                   _feeds(spark, base, "customers")["customers"])


def order_fulfillment_status(spark: SparkSession, base: str) -> DataFrame:
    return operations.order_fulfillment_status(_feeds(spark, base, "customer_orders")["customer_orders"],
                                               clean_shipments(spark, base))


def carrier_mode_weekly_reliability(spark: SparkSession, base: str) -> DataFrame:
    return operations.carrier_mode_weekly_reliability(clean_shipments(spark, base))


def supplier_lead_time_drift(spark: SparkSession, base: str) -> DataFrame:
    return operations.supplier_lead_time_drift(_feeds(spark, base, "purchase_orders")["purchase_orders"],
                                               clean_shipments(spark, base))


def build_model_frame(spark: SparkSession, base: str) -> DataFrame:
    feeds = _feeds(spark, base, "products", "suppliers", "routes")
    return features.build_model_frame(shipment_features(spark, base), feeds["products"], feeds["suppliers"],
                                      feeds["routes"])


# ---- demand forecasting -----------------------------------------------------------------


def weekly_category_demand(spark: SparkSession, base: str) -> DataFrame:
    return forecast.weekly_category_demand(clean_shipments(spark, base), _feeds(spark, base, "products")["products"])


def naive_demand_baselines(spark: SparkSession, base: str) -> DataFrame:
    return forecast.naive_demand_baselines(weekly_category_demand(spark, base), DEFAULT)


def forecast_baseline_evaluation(spark: SparkSession, base: str) -> DataFrame:
    return forecast.forecast_baseline_evaluation(naive_demand_baselines(spark, base))


def category_demand_sparsity(spark: SparkSession, base: str) -> DataFrame:
    return forecast.category_demand_sparsity(weekly_category_demand(spark, base), DEFAULT)


def demand_model_outputs(spark: SparkSession, base: str, refit: bool = False) -> stages.Store:
    """The input's store holding the fitted weekly demand model and its held-out rows
    with all three forecasts; reused while the input is unchanged unless `refit`."""
    store = stages.default_store(spark, base)
    signature = stages.input_signature(spark, base)
    marker = f"{store.root}/demand_model_input"
    if not refit and stages.exists(spark, marker) and spark.read.text(marker).first()[0] == signature:
        return store
    weekly = weekly_category_demand(spark, base).cache()
    try:
        model, test_rows, _ = forecast.fit_demand_model(weekly, DEFAULT)
        model.write().overwrite().save(store.model("weekly_demand"))
        stages.write(forecast.demand_forecast_test_rows(weekly, model, test_rows, DEFAULT),
                     store.table("forecast_test_rows"))
    finally:
        weekly.unpersist()
    spark.createDataFrame([(signature,)], "value string").coalesce(1).write.mode("overwrite").text(marker)
    return store


def demand_forecast_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """Fit the weekly demand model and compare it with the two baselines on held-out weeks."""
    store = demand_model_outputs(spark, base, refit=True)
    return forecast.demand_forecast_evaluation(spark.read.parquet(store.table("forecast_test_rows")))


def weekly_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Next weeks' forecast from the stored demand model of this input."""
    store = demand_model_outputs(spark, base)
    weekly = weekly_category_demand(spark, base)
    model = PipelineModel.load(store.model("weekly_demand"))
    first_week = weekly.agg(F.min("week_start").alias("first_week"))
    return forecast.weekly_demand_forecast(weekly, model, first_week,
                                           spark.read.parquet(store.table("forecast_test_rows")), DEFAULT)


def forecast_for_category(spark: SparkSession, base: str, category: str | None = None) -> DataFrame:
    """One category's rows of the weekly forecast; the first category by name if none is given."""
    rows = weekly_demand_forecast(spark, base)
    return forecast.forecast_for_category(rows, category)


# ---- inventory policy --------------------------------------------------------------------


def product_warehouse_weekly_demand(spark: SparkSession, base: str) -> DataFrame:
    return inventory.product_warehouse_weekly_demand(clean_shipments(spark, base))


def product_warehouse_lead_stats(spark: SparkSession, base: str) -> DataFrame:
    return inventory.product_warehouse_lead_stats(clean_shipments(spark, base))


def inventory_policy(spark: SparkSession, base: str) -> DataFrame:
    clean = clean_shipments(spark, base)
    return inventory.inventory_policy(inventory.product_warehouse_weekly_demand(clean),
                                      inventory.product_warehouse_lead_stats(clean), DEFAULT)


# ---- carrier reallocation ----------------------------------------------------------------


def carrier_allocation_options(spark: SparkSession, base: str) -> DataFrame:
    return allocation.carrier_allocation_options(clean_shipments(spark, base))


def carrier_allocation(spark: SparkSession, base: str) -> DataFrame:
    return allocation.carrier_allocation(carrier_allocation_options(spark, base), DEFAULT)


def allocation_summary(spark: SparkSession, base: str) -> DataFrame:
    return allocation.allocation_summary(carrier_allocation(spark, base))


def top_allocation_savings(spark: SparkSession, base: str) -> DataFrame:
    return allocation.top_allocation_savings(carrier_allocation(spark, base))


# ---- late-delivery risk model ------------------------------------------------------------


def model_time_split(spark: SparkSession, base: str) -> DataFrame:
    return risk.model_time_split(build_model_frame(spark, base), DEFAULT)


def late_model_location(spark: SparkSession, base: str) -> str:
    """Where the selected late-delivery model of this input is stored (the input's
    store in the session's shared folder)."""
    return stages.default_store(spark, base).model("late_delivery")


def fit_late_delivery_model(spark: SparkSession, base: str) -> tuple[risk.FittedRiskModel, DataFrame]:
    """Fit both candidates, keep the better one, save it; return it with the model frame."""
    frame = build_model_frame(spark, base)
    fitted = risk.fit_risk_model(frame, DEFAULT)
    fitted.save(late_model_location(spark, base))
    return fitted, frame


def late_model_outputs(spark: SparkSession, base: str, refit: bool = False) -> stages.Store:
    """The input's store holding the fitted late-delivery model, its scored test rows
    and both candidates' validation scores.

    The fit is reused while the input is unchanged (same feed files, sizes and
    modification times); `refit` fits again regardless.
    """
    store = stages.default_store(spark, base)
    signature = stages.input_signature(spark, base)
    marker = f"{store.root}/late_model_input"
    if not refit and stages.exists(spark, marker) and spark.read.text(marker).first()[0] == signature:
        return store
    fitted, frame = fit_late_delivery_model(spark, base)
    stages.write(risk.score_test_rows(fitted, frame, DEFAULT), store.table("late_delivery_scored_shipments"))
    stages.write(fitted.selection, store.table("late_model_selection"))
    spark.createDataFrame([(signature,)], "value string").coalesce(1).write.mode("overwrite").text(marker)
    return store


def _scored_test_rows(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(late_model_outputs(spark, base).table("late_delivery_scored_shipments"))


def train_late_delivery_model(spark: SparkSession, base: str) -> DataFrame:
    """Fit both candidates, keep and save the better one; its scored test shipments."""
    store = late_model_outputs(spark, base, refit=True)
    return spark.read.parquet(store.table("late_delivery_scored_shipments"))


def late_model_selection(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(late_model_outputs(spark, base).table("late_model_selection"))


def late_model_metrics(spark: SparkSession, base: str) -> DataFrame:
    return metrics.classification_metrics(_scored_test_rows(spark, base), risk.LABEL, "late_probability")


def score_open_shipments(spark: SparkSession, base: str) -> DataFrame:
    """Shipments in transit scored by the saved model (trained first if none is stored); the scores are stored too."""
    path = late_model_location(spark, base)
    if not stages.exists(spark, f"{path}/metadata"):
        fit_late_delivery_model(spark, base)
    fitted = risk.FittedRiskModel.load(spark, path)
    scores = stages.default_store(spark, base).table("open_shipment_scores")
    stages.write(risk.score_open_shipments(fitted, build_model_frame(spark, base)), scores)
    return spark.read.parquet(scores)


def late_risk_by_priority(spark: SparkSession, base: str) -> DataFrame:
    return risk.late_risk_by_priority(_scored_test_rows(spark, base))


def late_probability_histogram(spark: SparkSession, base: str) -> DataFrame:
    return explore.equal_width_histogram(_scored_test_rows(spark, base), "late_probability",
                                         "priority_level", 40, "shipment_count")


def approx_roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return metrics.approx_ranking_metrics(_scored_test_rows(spark, base), risk.LABEL, "late_probability")


# ---- stored stages -----------------------------------------------------------------------


def ingest_raw_tables(spark: SparkSession, base: str) -> DataFrame:
    return stages.ingest_raw_tables(spark, base, stages.default_store(spark, base))


def refresh_analytics_layer(spark: SparkSession, base: str) -> DataFrame:
    """Store the cleaned base tables, then rebuild, store and export the layer."""
    store = stages.default_store(spark, base)
    stages.store_clean_tables(spark, read_feeds(spark, base), store, DEFAULT)
    return stages.refresh_analytics_layer(spark, store)


def table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counts of the stored analytics layer of this input (built first if not stored)."""
    store = stages.default_store(spark, base)
    if not all(stages.exists(spark, store.table(n)) for n in stages.LAYER_NAMES):
        refresh_analytics_layer(spark, base)
    return stages.table_row_counts(spark, store)


def run_transform_stage(spark: SparkSession, base: str) -> DataFrame:
    return stages.run_transform_stage(spark, base, stages.default_store(spark, base), DEFAULT)


def run_train_stage(spark: SparkSession, base: str) -> DataFrame:
    return stages.run_train_stage(spark, base, stages.default_store(spark, base), DEFAULT)


def run_optimize_stage(spark: SparkSession, base: str) -> DataFrame:
    return stages.run_optimize_stage(spark, base, stages.default_store(spark, base), DEFAULT)


def run_full_batch(spark: SparkSession, base: str) -> DataFrame:
    return stages.run_full_batch(spark, base, stages.default_store(spark, base), DEFAULT)


# ---- plans and history ---------------------------------------------------------------------


def _published(spark: SparkSession, base: str, name: str, result: DataFrame) -> DataFrame:
    """Store a result under its name, replacing the last run's, and read it back."""
    path = stages.default_store(spark, base).table(name)
    stages.write(result, path)
    return spark.read.parquet(path)


def plan_stock_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Transfers of each product from warehouses with excess stock to those below their reorder point, stored as a plan."""
    return _published(spark, base, "stock_transfers", planning.stock_transfers(_feeds(spark, base, "inventory_snapshots")["inventory_snapshots"]))


def plan_lane_capacity(spark: SparkSession, base: str) -> DataFrame:
    """Each week's units per lane on its cheapest routes within their capacity, stored as a plan."""
    return _published(spark, base, "lane_plan", planning.lane_plan(clean_shipments(spark, base), _feeds(spark, base, "routes")["routes"]))


def shipment_revision_history(spark: SparkSession, base: str) -> DataFrame:
    """Add the feed's new records to the stored history and show every version with its period of validity."""
    path = stages.default_store(spark, base).table("shipment_history")
    history.extend_history(spark, _feeds(spark, base, "shipments")["shipments"], path)
    return history.revisions(spark.read.parquet(path))


def project_weekly_stock(spark: SparkSession, base: str) -> DataFrame:
    """Stock per product and warehouse for the next twelve weeks, stored as a table."""
    feeds = _feeds(spark, base, "inventory_snapshots", "purchase_orders")
    return _published(spark, base, "stock_projection", planning.weekly_stock(feeds["inventory_snapshots"], feeds["purchase_orders"], clean_shipments(spark, base)))


def forecast_stock_demand(spark: SparkSession, base: str) -> DataFrame:
    """Demand per product and warehouse for the next twelve weeks, stored as a table."""
    return _published(spark, base, "stock_demand_forecast", forecast.stock_demand_forecast(clean_shipments(spark, base)))


def late_alert_thresholds(spark: SparkSession, base: str) -> DataFrame:
    """Alert thresholds per priority level for the selected late-delivery model; the scored rows are stored too."""
    late_model_outputs(spark, base)
    fitted = risk.FittedRiskModel.load(spark, late_model_location(spark, base))
    scored = _published(spark, base, "late_alert_scores", risk.score_for_alerts(fitted, build_model_frame(spark, base)))
    return _published(spark, base, "late_alert_thresholds", monitoring.alert_thresholds(scored))


def late_model_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each input of the late-delivery model has moved from the training rows, per month."""
    return _published(spark, base, "late_model_drift", monitoring.feature_drift(risk.split_frame(build_model_frame(spark, base))))
