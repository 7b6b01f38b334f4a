"""Exploration, dashboard and report views.

Exploratory aggregates over the feature table, top-k lists over the summary
tables, and the dashboard's filters and roll-ups. Top-k lists use
``orderBy().limit()`` (a per-partition top-k merged once), and number the
kept rows afterwards, so no window spans an unbounded input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.exprs import scalar_row

# Operational variables compared with the late flag.
CORRELATION_VARIABLES = ["late_delivery_flag", "weather_severity", "route_congestion_score",
                         "warehouse_processing_hours", "supplier_lead_time_days", "distance_km",
                         "shipping_cost", "quantity"]

DASHBOARD_FILTER_COLUMNS = ["order_month", "product_category", "carrier", "transport_mode",
                            "priority_level", "customer_region"]


def top_k(df: DataFrame, order: list[Column], k: int, position: str = "rank_position") -> DataFrame:
    """First k rows in the given total order, numbered 1..k."""
    kept = df.orderBy(*order).limit(k)
    return kept.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def monthly_shipment_trend(features: DataFrame) -> DataFrame:
    """Shipments, late rate, cost and delay per (non-NULL) order month."""
    return (features.where(F.col("order_month").isNotNull()).groupBy("order_month").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.avg("late_delivery_flag").alias("late_delivery_rate"),
        F.sum("shipping_cost").alias("total_shipping_cost"),
        F.avg("delay_days").alias("average_delay_days")))


def top_late_suppliers(features: DataFrame, k: int = 15) -> DataFrame:
    """The suppliers with the highest late-delivery rate."""
    agg = features.where(F.col("supplier_id").isNotNull()).groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.avg("late_delivery_flag").alias("late_delivery_rate"),
        F.avg("defect_flag").alias("defect_rate"),
        F.avg("supplier_lead_time_days").alias("average_lead_time_days"))
    order = [F.col("late_delivery_rate").desc_nulls_last(), F.col("shipment_count").desc(),
             F.col("supplier_id").asc()]
    return top_k(agg, order, k).select("rank_position", "supplier_id", "shipment_count", "late_delivery_rate",
                                       "defect_rate", "average_lead_time_days")


def route_delay_overview(features: DataFrame) -> DataFrame:
    """Shipments, delay, cost and congestion per (non-NULL) route."""
    return features.where(F.col("route_id").isNotNull()).groupBy("route_id").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.avg("delay_days").alias("average_delay_days"),
        F.sum("shipping_cost").alias("total_shipping_cost"),
        F.avg("route_congestion_score").alias("average_congestion"))


def delay_distribution_by_mode_priority(features: DataFrame) -> DataFrame:
    """Five-number summary of delay days per transport mode and priority level.

    The exact percentile keeps a value-to-count map per group; delay days are
    whole days in a narrow range, so the map stays small however many rows.
    """
    q = F.percentile("delay_days", [0.0, 0.25, 0.5, 0.75, 1.0])
    return (features.groupBy("transport_mode", "priority_level")
            .agg(F.count("delay_days").alias("delay_count"), q.alias("q"))
            .select("transport_mode", "priority_level", "delay_count",
                    *[F.col("q")[i].alias(n) for i, n in enumerate(
                        ["min_delay", "q1_delay", "median_delay", "q3_delay", "max_delay"])]))


def approx_delay_quantiles(features: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Delay quartiles from a mergeable sketch (rank error 1/accuracy of the group
    size); minimum, maximum and counts are exact."""
    q = F.percentile_approx("delay_days", [0.25, 0.5, 0.75], accuracy)
    return (features.groupBy("transport_mode", "priority_level")
            .agg(F.count("delay_days").alias("delay_count"), F.min("delay_days").alias("mn"),
                 F.max("delay_days").alias("mx"), q.alias("q"))
            .select("transport_mode", "priority_level", "delay_count",
                    F.col("mn").cast("double").alias("min_delay"),
                    F.col("q")[0].cast("double").alias("q1_delay"),
                    F.col("q")[1].cast("double").alias("median_delay"),
                    F.col("q")[2].cast("double").alias("q3_delay"),
                    F.col("mx").cast("double").alias("max_delay")))


def late_delivery_correlations(features: DataFrame) -> DataFrame:
    """Pearson correlation of the late flag with each operational variable; NULL where either does not vary."""
    def correlation(c: str) -> Column:
        late, other = F.col("late_delivery_flag").cast("double"), F.col(c).cast("double")
        both = late.isNotNull() & other.isNotNull()
        spread = F.stddev_pop(F.when(both, late)) * F.stddev_pop(F.when(both, other))
        return F.try_divide(F.covar_pop(late, other), spread)

    agg = features.agg(*[correlation(c).alias(c) for c in CORRELATION_VARIABLES])
    args = ", ".join(f"'{c}', `{c}`" for c in CORRELATION_VARIABLES)
    return (agg.selectExpr(f"stack({len(CORRELATION_VARIABLES)}, {args}) AS (variable, correlation)")
            .orderBy(F.col("correlation").desc_nulls_last()))


def dashboard_filtered_view(summary: DataFrame, filters: dict[str, list[str]] | None) -> DataFrame:
    """Keep summary rows whose values (as text) are in every given non-empty list."""
    out = summary
    for column, values in (filters or {}).items():
        if values and column in summary.columns:
            out = out.where(F.coalesce(F.col(column).cast("string").isin(list(values)), F.lit(False)))
    return out


def dashboard_month_trend(summary: DataFrame) -> DataFrame:
    """Per month: group rates and delays averaged with equal weight, costs and counts summed."""
    return summary.groupBy("order_month").agg(
        F.sum("shipment_count").cast("bigint").alias("shipment_count"),
        F.avg("on_time_delivery_rate").alias("on_time_delivery_rate"),
        F.avg("average_delay_days").alias("average_delay_days"),
        F.sum("total_shipping_cost").alias("total_shipping_cost"),
        F.sum("estimated_delay_cost").alias("estimated_delay_cost"))


def delay_cost_by_priority(summary: DataFrame) -> DataFrame:
    """Estimated delay cost and shipments per priority level."""
    return summary.groupBy("priority_level").agg(
        F.sum("shipment_count").cast("bigint").alias("shipment_count"),
        F.sum("estimated_delay_cost").alias("estimated_delay_cost"))


def latest_months(features: DataFrame, k: int = 6) -> DataFrame:
    """The k most recent order months present, 1 for the latest."""
    months = features.select("order_month").where(F.col("order_month").isNotNull()).distinct()
    return top_k(months, [F.col("order_month").desc()], k, "month_rank").select("order_month", "month_rank")


def equal_width_histogram(df: DataFrame, value: str, group: str, bins: int, count_name: str) -> DataFrame:
    """Rows per (group, bin) over equal-width bins spanning the global [min, max] of value;
    the maximum falls in the last bin, and all rows fall in bin 0 when min = max."""
    rows = df.where(F.col(value).isNotNull())
    rng = rows.agg(F.min(value).alias("mn"), F.max(value).alias("mx")) \
        .select("mn", ((F.col("mx") - F.col("mn")) / F.lit(float(bins))).alias("width"))
    bounds = scalar_row(rng)
    binned = rows.withColumns({"mn": bounds["mn"], "width": bounds["width"]}).withColumn(
        "bin_index",
        F.when(F.col("width") > 0,
               F.least(F.floor((F.col(value) - F.col("mn")) / F.col("width")), F.lit(bins - 1)))
        .otherwise(F.lit(0)).cast("int"))
    return binned.groupBy(group, "bin_index").agg(
        F.first("mn").alias("mn"), F.first("width").alias("width"), F.count(F.lit(1)).alias(count_name)
    ).select(group, "bin_index",
             (F.col("mn") + F.col("bin_index") * F.col("width")).alias("bin_start"),
             (F.col("mn") + (F.col("bin_index") + 1) * F.col("width")).alias("bin_end"),
             count_name)


def average_delay_histogram(summary: DataFrame, bins: int = 20) -> DataFrame:
    """Summary rows per priority level over 20 equal-width bins of group average delay."""
    return equal_width_histogram(summary, "average_delay_days", "priority_level", bins, "group_count")


def top_inventory_risks(inventory_risk: DataFrame, k: int = 50) -> DataFrame:
    """Product-warehouse pairs with the highest stockout rate."""
    order = [F.col("stockout_rate").desc_nulls_last(), F.col("product_id").asc(), F.col("warehouse_id").asc()]
    return top_k(inventory_risk, order, k).select("rank_position", "product_id", "warehouse_id", "stockout_rate",
                                                  "lost_sales_estimate", "inventory_risk_level")


def warehouse_processing_ranking(warehouse_summary: DataFrame) -> DataFrame:
    """All warehouses by average processing time, slowest first."""
    order = [F.col("warehouse_processing_time").desc_nulls_last(), F.col("warehouse_id").asc_nulls_last()]
    return warehouse_summary.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank_position"),
        "warehouse_id", "warehouse_processing_time", "capacity_utilization_ratio")


def top_risk_suppliers(scorecard: DataFrame, k: int = 15) -> DataFrame:
    """Suppliers with the highest weighted risk score."""
    order = [F.col("supplier_risk_score").desc_nulls_last(), F.col("supplier_id").asc()]
    return top_k(scorecard, order, k).select("rank_position", "supplier_id", "supplier_risk_score",
                                             "supplier_defect_rate")


def executive_report_highlights(supplier_scores: DataFrame, carrier_scores: DataFrame,
                                route_summary: DataFrame, inventory_risk: DataFrame) -> DataFrame:
    """Top lists of the executive report, one section each."""
    def section(df: DataFrame, name: str, item: Column, score: str, ascending: bool, k: int) -> DataFrame:
        scored = df.select(item.alias("item"), F.col(score).cast("double").alias("score"))
        key = F.col("score").asc_nulls_last() if ascending else F.col("score").desc_nulls_last()
        return top_k(scored, [key, F.col("item").asc()], k, "position").select(
            F.lit(name).alias("section"), "position", "item", "score")
    parts = [
        section(supplier_scores, "supplier", F.col("supplier_id"), "supplier_risk_score", False, 5),
        section(carrier_scores, "carrier", F.concat("carrier", F.lit(" / "), "transport_mode"),
                "carrier_reliability_score", True, 5),
        section(route_summary, "route", F.col("route_id"), "total_shipping_cost", False, 5),
        section(inventory_risk, "inventory", F.concat("product_id", F.lit(" @ "), "warehouse_id"),
                "stockout_rate", False, 8),
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB): SELECTs over `shipment_features` or over the summary tables,
# wrapped with the cleaning and feature expressions by `features_sql`.
def _over(table: str, select: str) -> str:
    """A SELECT reading one summary table, given as a named subquery."""
    from freightlens.operators import marts
    inner = getattr(marts, table.upper() + "_SELECT")
    return f"WITH {table} AS ({inner}) {select}"


def _sql():
    from freightlens.operators.features import features_sql
    q = {}
    q["monthly_shipment_trend"] = features_sql("""
SELECT order_month, count(*) AS shipment_count, avg(late_delivery_flag) AS late_delivery_rate,
  sum(shipping_cost) AS total_shipping_cost, avg(delay_days) AS average_delay_days
FROM shipment_features WHERE order_month IS NOT NULL GROUP BY order_month""")
    q["top_late_suppliers"] = features_sql("""
SELECT CAST(row_number() OVER (ORDER BY late_delivery_rate DESC NULLS LAST, shipment_count DESC, supplier_id)
    AS INTEGER) AS rank_position, * FROM (
  SELECT supplier_id, count(*) AS shipment_count, avg(late_delivery_flag) AS late_delivery_rate,
    avg(defect_flag) AS defect_rate, avg(supplier_lead_time_days) AS average_lead_time_days
  FROM shipment_features WHERE supplier_id IS NOT NULL GROUP BY supplier_id)
ORDER BY rank_position LIMIT 15""")
    q["route_delay_overview"] = features_sql("""
SELECT route_id, count(*) AS shipment_count, avg(delay_days) AS average_delay_days,
  sum(shipping_cost) AS total_shipping_cost, avg(route_congestion_score) AS average_congestion
FROM shipment_features WHERE route_id IS NOT NULL GROUP BY route_id""")
    q["delay_distribution_by_mode_priority"] = features_sql("""
SELECT transport_mode, priority_level, count(delay_days) AS delay_count,
  CAST(quantile_cont(delay_days, 0.0) AS DOUBLE) AS min_delay,
  CAST(quantile_cont(delay_days, 0.25) AS DOUBLE) AS q1_delay,
  CAST(quantile_cont(delay_days, 0.5) AS DOUBLE) AS median_delay,
  CAST(quantile_cont(delay_days, 0.75) AS DOUBLE) AS q3_delay,
  CAST(quantile_cont(delay_days, 1.0) AS DOUBLE) AS max_delay
FROM shipment_features GROUP BY ALL""")
    corr_rows = " UNION ALL ".join(
        f"SELECT '{c}' AS variable, corr(CAST(late_delivery_flag AS DOUBLE), CAST({c} AS DOUBLE)) AS correlation "
        f"FROM shipment_features" for c in CORRELATION_VARIABLES)
    q["late_delivery_correlations"] = features_sql(
        f"SELECT * FROM ({corr_rows}) ORDER BY correlation DESC NULLS LAST")
    q["dashboard_month_trend"] = features_sql(_over("shipment_performance_summary", """
SELECT order_month, CAST(sum(shipment_count) AS BIGINT) AS shipment_count,
  avg(on_time_delivery_rate) AS on_time_delivery_rate, avg(average_delay_days) AS average_delay_days,
  sum(total_shipping_cost) AS total_shipping_cost, sum(estimated_delay_cost) AS estimated_delay_cost
FROM shipment_performance_summary GROUP BY order_month"""))
    q["delay_cost_by_priority"] = features_sql(_over("shipment_performance_summary", """
SELECT priority_level, CAST(sum(shipment_count) AS BIGINT) AS shipment_count,
  sum(estimated_delay_cost) AS estimated_delay_cost
FROM shipment_performance_summary GROUP BY priority_level"""))
    q["latest_months"] = features_sql("""
SELECT order_month, CAST(row_number() OVER (ORDER BY order_month DESC) AS INTEGER) AS month_rank
FROM (SELECT DISTINCT order_month FROM shipment_features WHERE order_month IS NOT NULL)
ORDER BY month_rank LIMIT 6""")
    q["dashboard_filtered_view"] = features_sql(_over("shipment_performance_summary", """
SELECT * FROM shipment_performance_summary
WHERE order_month IN (SELECT DISTINCT order_month FROM shipment_features WHERE order_month IS NOT NULL
                      ORDER BY order_month DESC LIMIT 6)"""))
    q["average_delay_histogram"] = features_sql(_over("shipment_performance_summary", """
, r AS (SELECT min(average_delay_days) AS mn, (max(average_delay_days) - min(average_delay_days)) / 20.0 AS width
        FROM shipment_performance_summary WHERE average_delay_days IS NOT NULL),
b AS (SELECT priority_level, mn, width,
        CAST(CASE WHEN width > 0 THEN least(floor((average_delay_days - mn) / width), 19) ELSE 0 END AS INTEGER)
          AS bin_index
      FROM shipment_performance_summary, r WHERE average_delay_days IS NOT NULL)
SELECT priority_level, bin_index, mn + bin_index * width AS bin_start, mn + (bin_index + 1) * width AS bin_end,
  count(*) AS group_count
FROM b GROUP BY priority_level, bin_index, mn, width"""))
    q["top_inventory_risks"] = features_sql(_over("inventory_risk_summary", """
SELECT CAST(row_number() OVER (ORDER BY stockout_rate DESC NULLS LAST, product_id, warehouse_id) AS INTEGER)
    AS rank_position, product_id, warehouse_id, stockout_rate, lost_sales_estimate, inventory_risk_level
FROM inventory_risk_summary ORDER BY rank_position LIMIT 50"""))
    q["warehouse_processing_ranking"] = features_sql(_over("warehouse_utilization_summary", """
SELECT CAST(row_number() OVER (ORDER BY warehouse_processing_time DESC NULLS LAST, warehouse_id NULLS LAST)
    AS INTEGER) AS rank_position, warehouse_id, warehouse_processing_time, capacity_utilization_ratio
FROM warehouse_utilization_summary ORDER BY rank_position"""))
    q["top_risk_suppliers"] = features_sql(_over("supplier_scorecard", """
SELECT CAST(row_number() OVER (ORDER BY supplier_risk_score DESC NULLS LAST, supplier_id) AS INTEGER)
    AS rank_position, supplier_id, supplier_risk_score, supplier_defect_rate
FROM supplier_scorecard ORDER BY rank_position LIMIT 15"""))
    from freightlens.operators import marts
    sections = [("supplier", "supplier_scorecard", "supplier_id", "supplier_risk_score", "DESC", 5),
                ("carrier", "carrier_performance_scorecard", "carrier || ' / ' || transport_mode",
                 "carrier_reliability_score", "ASC", 5),
                ("route", "route_performance_summary", "route_id", "total_shipping_cost", "DESC", 5),
                ("inventory", "inventory_risk_summary", "product_id || ' @ ' || warehouse_id", "stockout_rate",
                 "DESC", 8)]
    ctes = ", ".join(f"{t} AS ({getattr(marts, t.upper() + '_SELECT')})" for _, t, *_ in sections)
    parts = " UNION ALL ".join(
        f"(SELECT '{name}' AS section, CAST(row_number() OVER (ORDER BY score {d} NULLS LAST, item) AS INTEGER)"
        f" AS position, item, score FROM (SELECT {item} AS item, CAST({score} AS DOUBLE) AS score FROM {t})"
        f" ORDER BY position LIMIT {k})"
        for name, t, item, score, d, k in sections)
    q["executive_report_highlights"] = features_sql(f"WITH {ctes} {parts}")
    return q


_REFERENCE = _sql()
MONTHLY_SHIPMENT_TREND_SQL = _REFERENCE["monthly_shipment_trend"]
TOP_LATE_SUPPLIERS_SQL = _REFERENCE["top_late_suppliers"]
ROUTE_DELAY_OVERVIEW_SQL = _REFERENCE["route_delay_overview"]
DELAY_DISTRIBUTION_BY_MODE_PRIORITY_SQL = _REFERENCE["delay_distribution_by_mode_priority"]
LATE_DELIVERY_CORRELATIONS_SQL = _REFERENCE["late_delivery_correlations"]
DASHBOARD_MONTH_TREND_SQL = _REFERENCE["dashboard_month_trend"]
DELAY_COST_BY_PRIORITY_SQL = _REFERENCE["delay_cost_by_priority"]
LATEST_MONTHS_SQL = _REFERENCE["latest_months"]
DASHBOARD_FILTERED_VIEW_SQL = _REFERENCE["dashboard_filtered_view"]
AVERAGE_DELAY_HISTOGRAM_SQL = _REFERENCE["average_delay_histogram"]
TOP_INVENTORY_RISKS_SQL = _REFERENCE["top_inventory_risks"]
WAREHOUSE_PROCESSING_RANKING_SQL = _REFERENCE["warehouse_processing_ranking"]
TOP_RISK_SUPPLIERS_SQL = _REFERENCE["top_risk_suppliers"]
EXECUTIVE_REPORT_HIGHLIGHTS_SQL = _REFERENCE["executive_report_highlights"]
