"""The ten summary tables of the analytics layer, built from the feature table.

Each is one grouped aggregation (partial aggregation before the shuffle, so a
hot customer or product is combined map-side) followed by projections; ranks
and month-over-month windows run on the aggregated rows only. Reference
attributes come in through size-checked joins. Averages and sums skip NULLs
and NULL group keys form their own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.exprs import fraction, safe_div
from freightlens.functions.joins import dimension_join
from freightlens.operators.features import features_sql



def on_time_rate() -> F.Column:
    return F.avg(F.lit(1) - F.col("late_delivery_flag"))


def perfect_order() -> F.Column:
    """A shipment with no defect, no late delivery and no stockout."""
    return (F.col("defect_flag") == 0) & (F.col("late_delivery_flag") == 0) & (F.col("stockout_flag") == 0)


def _rank(*order) -> F.Column:
    return F.rank().over(Window.orderBy(*order))


def shipment_performance_summary(features: DataFrame, products: DataFrame,
                                 customers: DataFrame) -> DataFrame:
    """Performance per month, product category, carrier, mode, priority and customer region."""
    joined = dimension_join(features, products.select("product_id", "product_category"), "product_id")
    joined = dimension_join(joined, customers.select("customer_id", "customer_region"), "customer_id")
    keys = ["order_month", "product_category", "carrier", "transport_mode", "priority_level",
            "customer_region"]
    return joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("shipment_count"),
        on_time_rate().alias("on_time_delivery_rate"),
        F.avg("delay_days").alias("average_delay_days"),
        F.sum("shipping_cost").alias("total_shipping_cost"),
        F.avg("shipping_cost").alias("average_shipping_cost"),
        F.avg("cost_per_km").alias("cost_per_km"),
        F.avg("cost_per_unit").alias("cost_per_unit"),
        F.avg("order_cycle_time_days").alias("order_cycle_time_days"),
        F.sum("delay_cost_estimate").alias("estimated_delay_cost"),
        F.sum("stockout_cost_estimate").alias("lost_sales_estimate"),
    )


def supplier_scorecard(features: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Punctuality, defects, lead time, delay cost and stockouts per supplier, with a
    defect/delay rank and a weighted risk score."""
    joined = dimension_join(features, suppliers.select("supplier_id", "supplier_name", "supplier_region"),
                            "supplier_id")
    agg = joined.groupBy("supplier_id", "supplier_name", "supplier_region").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        on_time_rate().alias("on_time_delivery_rate"),
        F.avg("delay_days").alias("average_delay_days"),
        F.avg("defect_flag").alias("supplier_defect_rate"),
        F.avg("supplier_lead_time_days").alias("supplier_average_lead_time"),
        F.sum("delay_cost_estimate").alias("estimated_delay_cost"),
        F.sum("stockout_flag").cast("bigint").alias("stockout_shipments"),
    )
    risk = (F.lit(0.45) * (F.lit(1.0) - F.col("on_time_delivery_rate"))
            + F.lit(0.35) * F.col("supplier_defect_rate")
            + F.lit(0.20) * safe_div("stockout_shipments", "shipment_count"))
    return agg.select(
        "*",
        _rank(F.col("supplier_defect_rate").desc_nulls_last(),
              F.col("average_delay_days").desc_nulls_last()).alias("defect_delay_rank"),
        risk.alias("supplier_risk_score"),
    )


def carrier_performance_scorecard(features: DataFrame) -> DataFrame:
    """Punctuality, delay, cost and perfect orders per carrier and mode, with a
    reliability score and a cost rank."""
    agg = features.groupBy("carrier", "transport_mode").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        on_time_rate().alias("on_time_delivery_rate"),
        F.avg("delay_days").alias("average_delay_days"),
        F.avg("shipping_cost").alias("average_shipping_cost"),
        F.avg("cost_per_km").alias("cost_per_km"),
        fraction(perfect_order()).alias("perfect_order_rate"),
    )
    reliability = (F.lit(0.5) * F.col("on_time_delivery_rate")
                   + F.lit(0.3) * F.col("perfect_order_rate")
                   + F.lit(0.2) * (F.lit(1.0) - F.least(F.lit(1.0), F.col("average_delay_days") / F.lit(7.0))))
    return agg.select("*", reliability.alias("carrier_reliability_score"),
                      _rank(F.col("average_shipping_cost").asc_nulls_last()).alias("cost_rank"))


def route_performance_summary(features: DataFrame, routes: DataFrame) -> DataFrame:
    """Volume, distance, congestion, punctuality and cost per route, with a risk score."""
    joined = dimension_join(features, routes.select("route_id", "origin_region", "destination_region"),
                            "route_id")
    agg = joined.groupBy("route_id", "origin_region", "destination_region").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.avg("distance_km").alias("average_distance_km"),
        F.avg("route_congestion_score").alias("average_congestion"),
        on_time_rate().alias("on_time_delivery_rate"),
        F.avg("delay_days").alias("average_delay_days"),
        F.sum("shipping_cost").alias("total_shipping_cost"),
        F.avg("cost_per_km").alias("cost_per_km"),
        F.sum("delay_cost_estimate").alias("estimated_delay_cost"),
    )
    risk = (F.lit(0.40) * F.col("average_congestion")
            + F.lit(0.35) * (F.lit(1.0) - F.col("on_time_delivery_rate"))
            + F.lit(0.25) * F.least(F.lit(1.0), F.col("average_delay_days") / F.lit(7.0)))
    return agg.select("*", risk.alias("route_risk_score"),
                      _rank(F.col("total_shipping_cost").desc_nulls_last()).alias("cost_rank"))


def warehouse_utilization_summary(features: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Shipped units against capacity, processing time, congestion, stockouts and
    inventory per warehouse, ranked by processing time."""
    joined = dimension_join(features, warehouses.select("warehouse_id", "warehouse_region", "capacity_units"),
                            "warehouse_id")
    agg = joined.groupBy("warehouse_id", "warehouse_region", "capacity_units").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.sum("quantity").cast("bigint").alias("shipped_units"),
        F.avg("warehouse_processing_hours").alias("warehouse_processing_time"),
        F.avg("route_congestion_score").alias("average_congestion"),
        F.avg("stockout_flag").alias("stockout_rate"),
        F.avg("inventory_level").alias("average_inventory_level"),
    )
    return agg.select("*", safe_div("shipped_units", "capacity_units").alias("capacity_utilization_ratio"),
                      _rank(F.col("warehouse_processing_time").desc_nulls_last()).alias("processing_time_rank"))


def product_demand_summary(features: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly demand per product with month-over-month change and a 3-row rolling mean."""
    joined = dimension_join(features, products.select("product_id", "product_category"), "product_id")
    agg = joined.groupBy("product_id", "product_category", "order_month").agg(
        F.sum("quantity").cast("bigint").alias("demand_units"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("demand_value"),
        F.avg("stockout_flag").alias("stockout_rate"),
        F.avg("defect_flag").alias("defect_rate"),
    )
    w = Window.partitionBy("product_id").orderBy(F.col("order_month").asc_nulls_last())
    return agg.select(
        "*",
        (F.col("demand_units") - F.lag("demand_units", 1).over(w)).alias("demand_unit_change"),
        F.avg("demand_units").over(w.rowsBetween(-2, 0)).alias("rolling_3m_demand"),
    )


def inventory_risk_summary(features: DataFrame) -> DataFrame:
    """Stock, stockout rate, lost sales, cover and turnover proxies, excess value and a
    risk level per product and warehouse."""
    agg = features.groupBy("product_id", "warehouse_id").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.avg("inventory_level").alias("average_inventory"),
        F.avg("reorder_point").alias("average_reorder_point"),
        F.avg("stockout_flag").alias("stockout_rate"),
        F.sum("stockout_cost_estimate").alias("lost_sales_estimate"),
        F.avg("quantity").alias("average_order_quantity"),
        F.avg("unit_price").alias("average_unit_price"),
    )
    excess = F.greatest(F.lit(0.0), F.col("average_inventory") - F.lit(2.0) * F.col("average_reorder_point")) \
        * F.col("average_unit_price")
    excess = F.when(F.col("average_inventory").isNotNull() & F.col("average_reorder_point").isNotNull(), excess)
    level = (F.when(F.col("stockout_rate") >= 0.25, F.lit("High"))
             .when(F.col("stockout_rate") >= 0.12, F.lit("Medium")).otherwise(F.lit("Low")))
    return agg.select(
        "*",
        safe_div("average_inventory", "average_order_quantity").alias("days_of_inventory_proxy"),
        safe_div(F.col("average_order_quantity") * F.lit(52.0), "average_inventory").alias("inventory_turnover_proxy"),
        excess.alias("excess_inventory_value"),
        level.alias("inventory_risk_level"),
    ).select("product_id", "warehouse_id", "shipment_count", "average_inventory", "average_reorder_point",
             "stockout_rate", "lost_sales_estimate", "average_order_quantity", "average_unit_price",
             "days_of_inventory_proxy", "inventory_turnover_proxy", "excess_inventory_value",
             "inventory_risk_level")


def monthly_logistics_cost_summary(features: DataFrame) -> DataFrame:
    """Monthly shipments, shipping and fuel cost, unit costs, delay cost and lost sales."""
    return features.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.sum("shipping_cost").alias("total_shipping_cost"),
        F.sum("fuel_cost").alias("total_fuel_cost"),
        F.avg("shipping_cost").alias("average_shipping_cost_per_order"),
        F.avg("cost_per_km").alias("average_cost_per_km"),
        F.sum("delay_cost_estimate").alias("estimated_delay_cost"),
        F.sum("stockout_cost_estimate").alias("lost_sales_estimate"),
    ).orderBy(F.col("order_month").asc_nulls_last())


def likely_driver() -> F.Column:
    """First operational cause that holds for a shipment; NULL values fail each test."""
    return (F.when(F.col("weather_severity") >= 0.70, F.lit("Severe weather"))
            .when(F.col("route_congestion_score") >= 0.75, F.lit("Route congestion"))
            .when(F.col("warehouse_processing_hours") >= 36, F.lit("Warehouse processing"))
            .when(F.col("supplier_lead_time_days") >= 20, F.lit("Supplier lead time"))
            .otherwise(F.lit("Mixed operational factors")))


def late_delivery_root_cause_summary(features: DataFrame, min_shipments: int = 20) -> DataFrame:
    """Late rate and delay cost by priority, mode, carrier and likely driver, for
    groups of at least twenty shipments."""
    return (features.withColumn("likely_driver", likely_driver())
            .groupBy("priority_level", "transport_mode", "carrier", "likely_driver").agg(
                F.count(F.lit(1)).alias("shipment_count"),
                F.avg("late_delivery_flag").alias("late_delivery_rate"),
                F.avg("delay_days").alias("average_delay_days"),
                F.avg("weather_severity").alias("average_weather_severity"),
                F.avg("route_congestion_score").alias("average_route_congestion"),
                F.avg("warehouse_processing_hours").alias("average_processing_hours"),
                F.sum("delay_cost_estimate").alias("estimated_delay_cost"))
            .where(F.col("shipment_count") >= min_shipments))


def executive_kpi_summary(features: DataFrame) -> DataFrame:
    """One row of headline KPIs over all cleaned shipments (one row also when empty)."""
    both = F.when(F.col("delay_cost_estimate").isNotNull() & F.col("stockout_cost_estimate").isNotNull(),
                  F.col("delay_cost_estimate") + F.col("stockout_cost_estimate"))
    return features.agg(
        F.min("order_date").alias("report_start_date"),
        F.max("order_date").alias("report_end_date"),
        F.count(F.lit(1)).alias("total_shipments"),
        on_time_rate().alias("on_time_delivery_rate"),
        F.avg("delay_days").alias("average_delay_days"),
        F.sum("shipping_cost").alias("total_logistics_cost"),
        F.avg("shipping_cost").alias("average_shipping_cost_per_order"),
        F.avg("cost_per_km").alias("cost_per_kilometer"),
        F.avg(F.when(perfect_order(), 1.0).otherwise(0.0)).alias("perfect_order_rate"),
        F.avg("stockout_flag").alias("stockout_rate"),
        F.avg("defect_flag").alias("defect_rate"),
        F.sum("delay_cost_estimate").alias("estimated_delay_cost"),
        F.sum("stockout_cost_estimate").alias("lost_sales_estimate"),
        F.sum(both).alias("estimated_financial_impact"),
    )


# Reference SQL (DuckDB) of each summary table: a SELECT over `shipment_features`; the
# *_SQL forms below prepend the cleaning and feature expressions over the raw feeds.
EXECUTIVE_KPI_SUMMARY_SELECT = """
SELECT min(order_date) AS report_start_date, max(order_date) AS report_end_date,
  count(*) AS total_shipments, avg(1 - late_delivery_flag) AS on_time_delivery_rate,
  avg(delay_days) AS average_delay_days, sum(shipping_cost) AS total_logistics_cost,
  avg(shipping_cost) AS average_shipping_cost_per_order, avg(cost_per_km) AS cost_per_kilometer,
  avg(CASE WHEN defect_flag = 0 AND late_delivery_flag = 0 AND stockout_flag = 0 THEN 1.0 ELSE 0.0 END)
    AS perfect_order_rate,
  avg(stockout_flag) AS stockout_rate, avg(defect_flag) AS defect_rate,
  sum(delay_cost_estimate) AS estimated_delay_cost, sum(stockout_cost_estimate) AS lost_sales_estimate,
  sum(delay_cost_estimate + stockout_cost_estimate) AS estimated_financial_impact
FROM shipment_features
"""

SHIPMENT_PERFORMANCE_SUMMARY_SELECT = """
SELECT order_month, p.product_category, carrier, transport_mode, priority_level, c.customer_region,
  count(*) AS shipment_count, avg(1 - late_delivery_flag) AS on_time_delivery_rate,
  avg(delay_days) AS average_delay_days, sum(shipping_cost) AS total_shipping_cost,
  avg(shipping_cost) AS average_shipping_cost, avg(cost_per_km) AS cost_per_km,
  avg(cost_per_unit) AS cost_per_unit, avg(order_cycle_time_days) AS order_cycle_time_days,
  sum(delay_cost_estimate) AS estimated_delay_cost, sum(stockout_cost_estimate) AS lost_sales_estimate
FROM shipment_features f LEFT JOIN products p USING (product_id) LEFT JOIN customers c USING (customer_id)
GROUP BY ALL
"""

SUPPLIER_SCORECARD_SELECT = """
WITH base AS (
  SELECT supplier_id, s.supplier_name, s.supplier_region, count(*) AS shipment_count,
    avg(1 - late_delivery_flag) AS on_time_delivery_rate, avg(delay_days) AS average_delay_days,
    avg(defect_flag) AS supplier_defect_rate, avg(supplier_lead_time_days) AS supplier_average_lead_time,
    sum(delay_cost_estimate) AS estimated_delay_cost, CAST(sum(stockout_flag) AS BIGINT) AS stockout_shipments
  FROM shipment_features f LEFT JOIN suppliers s USING (supplier_id)
  GROUP BY ALL)
SELECT *, CAST(rank() OVER (ORDER BY supplier_defect_rate DESC NULLS LAST, average_delay_days DESC NULLS LAST)
    AS INTEGER) AS defect_delay_rank,
  0.45::DOUBLE * (1.0 - on_time_delivery_rate) + 0.35::DOUBLE * supplier_defect_rate
    + 0.20::DOUBLE * (stockout_shipments / shipment_count::DOUBLE) AS supplier_risk_score
FROM base
"""

CARRIER_PERFORMANCE_SCORECARD_SELECT = """
WITH base AS (
  SELECT carrier, transport_mode, count(*) AS shipment_count,
    avg(1 - late_delivery_flag) AS on_time_delivery_rate, avg(delay_days) AS average_delay_days,
    avg(shipping_cost) AS average_shipping_cost, avg(cost_per_km) AS cost_per_km,
    avg(CASE WHEN defect_flag = 0 AND late_delivery_flag = 0 AND stockout_flag = 0 THEN 1.0 ELSE 0.0 END)
      AS perfect_order_rate
  FROM shipment_features GROUP BY ALL)
SELECT *, 0.5::DOUBLE * on_time_delivery_rate + 0.3::DOUBLE * perfect_order_rate
    + 0.2::DOUBLE * (1.0 - least(1.0, average_delay_days / 7.0)) AS carrier_reliability_score,
  CAST(rank() OVER (ORDER BY average_shipping_cost ASC NULLS LAST) AS INTEGER) AS cost_rank
FROM base
"""

ROUTE_PERFORMANCE_SUMMARY_SELECT = """
WITH base AS (
  SELECT route_id, r.origin_region, r.destination_region, count(*) AS shipment_count,
    avg(f.distance_km) AS average_distance_km, avg(route_congestion_score) AS average_congestion,
    avg(1 - late_delivery_flag) AS on_time_delivery_rate, avg(delay_days) AS average_delay_days,
    sum(shipping_cost) AS total_shipping_cost, avg(cost_per_km) AS cost_per_km,
    sum(delay_cost_estimate) AS estimated_delay_cost
  FROM shipment_features f LEFT JOIN routes r USING (route_id) GROUP BY ALL)
SELECT *, 0.40::DOUBLE * average_congestion + 0.35::DOUBLE * (1.0 - on_time_delivery_rate)
    + 0.25::DOUBLE * least(1.0, average_delay_days / 7.0) AS route_risk_score,
  CAST(rank() OVER (ORDER BY total_shipping_cost DESC NULLS LAST) AS INTEGER) AS cost_rank
FROM base
"""

WAREHOUSE_UTILIZATION_SUMMARY_SELECT = """
WITH base AS (
  SELECT warehouse_id, w.warehouse_region, w.capacity_units, count(*) AS shipment_count,
    CAST(sum(quantity) AS BIGINT) AS shipped_units, avg(warehouse_processing_hours) AS warehouse_processing_time,
    avg(route_congestion_score) AS average_congestion, avg(stockout_flag) AS stockout_rate,
    avg(inventory_level) AS average_inventory_level
  FROM shipment_features f LEFT JOIN warehouses w USING (warehouse_id) GROUP BY ALL)
SELECT *, shipped_units / nullif(capacity_units, 0)::DOUBLE AS capacity_utilization_ratio,
  CAST(rank() OVER (ORDER BY warehouse_processing_time DESC NULLS LAST) AS INTEGER) AS processing_time_rank
FROM base
"""

PRODUCT_DEMAND_SUMMARY_SELECT = """
WITH base AS (
  SELECT product_id, p.product_category, order_month, CAST(sum(quantity) AS BIGINT) AS demand_units,
    sum(quantity * f.unit_price) AS demand_value, avg(stockout_flag) AS stockout_rate,
    avg(defect_flag) AS defect_rate
  FROM shipment_features f LEFT JOIN products p USING (product_id) GROUP BY ALL)
SELECT *, demand_units - lag(demand_units) OVER w AS demand_unit_change,
  avg(demand_units) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3m_demand
FROM base
WINDOW w AS (PARTITION BY product_id ORDER BY order_month ASC NULLS LAST)
"""

INVENTORY_RISK_SUMMARY_SELECT = """
WITH base AS (
  SELECT product_id, warehouse_id, count(*) AS shipment_count, avg(inventory_level) AS average_inventory,
    avg(reorder_point) AS average_reorder_point, avg(stockout_flag) AS stockout_rate,
    sum(stockout_cost_estimate) AS lost_sales_estimate, avg(quantity) AS average_order_quantity,
    avg(unit_price) AS average_unit_price
  FROM shipment_features GROUP BY ALL)
SELECT *, average_inventory / nullif(average_order_quantity, 0) AS days_of_inventory_proxy,
  average_order_quantity * 52.0 / nullif(average_inventory, 0) AS inventory_turnover_proxy,
  CASE WHEN average_inventory IS NULL OR average_reorder_point IS NULL THEN NULL
       ELSE greatest(0.0, average_inventory - 2.0 * average_reorder_point) * average_unit_price END
    AS excess_inventory_value,
  CASE WHEN stockout_rate >= 0.25 THEN 'High' WHEN stockout_rate >= 0.12 THEN 'Medium' ELSE 'Low' END
    AS inventory_risk_level
FROM base
"""

MONTHLY_LOGISTICS_COST_SUMMARY_SELECT = """
SELECT order_month, count(*) AS shipment_count, sum(shipping_cost) AS total_shipping_cost,
  sum(fuel_cost) AS total_fuel_cost, avg(shipping_cost) AS average_shipping_cost_per_order,
  avg(cost_per_km) AS average_cost_per_km, sum(delay_cost_estimate) AS estimated_delay_cost,
  sum(stockout_cost_estimate) AS lost_sales_estimate
FROM shipment_features GROUP BY order_month ORDER BY order_month NULLS LAST
"""

LATE_DELIVERY_ROOT_CAUSE_SUMMARY_SELECT = """
SELECT priority_level, transport_mode, carrier,
  CASE WHEN weather_severity >= 0.70 THEN 'Severe weather'
       WHEN route_congestion_score >= 0.75 THEN 'Route congestion'
       WHEN warehouse_processing_hours >= 36 THEN 'Warehouse processing'
       WHEN supplier_lead_time_days >= 20 THEN 'Supplier lead time'
       ELSE 'Mixed operational factors' END AS likely_driver,
  count(*) AS shipment_count, avg(late_delivery_flag) AS late_delivery_rate,
  avg(delay_days) AS average_delay_days, avg(weather_severity) AS average_weather_severity,
  avg(route_congestion_score) AS average_route_congestion,
  avg(warehouse_processing_hours) AS average_processing_hours,
  sum(delay_cost_estimate) AS estimated_delay_cost
FROM shipment_features GROUP BY ALL HAVING count(*) >= 20
"""


EXECUTIVE_KPI_SUMMARY_SQL = features_sql(EXECUTIVE_KPI_SUMMARY_SELECT)
SHIPMENT_PERFORMANCE_SUMMARY_SQL = features_sql(SHIPMENT_PERFORMANCE_SUMMARY_SELECT)
SUPPLIER_SCORECARD_SQL = features_sql(SUPPLIER_SCORECARD_SELECT)
CARRIER_PERFORMANCE_SCORECARD_SQL = features_sql(CARRIER_PERFORMANCE_SCORECARD_SELECT)
ROUTE_PERFORMANCE_SUMMARY_SQL = features_sql(ROUTE_PERFORMANCE_SUMMARY_SELECT)
WAREHOUSE_UTILIZATION_SUMMARY_SQL = features_sql(WAREHOUSE_UTILIZATION_SUMMARY_SELECT)
PRODUCT_DEMAND_SUMMARY_SQL = features_sql(PRODUCT_DEMAND_SUMMARY_SELECT)
INVENTORY_RISK_SUMMARY_SQL = features_sql(INVENTORY_RISK_SUMMARY_SELECT)
MONTHLY_LOGISTICS_COST_SUMMARY_SQL = features_sql(MONTHLY_LOGISTICS_COST_SUMMARY_SELECT)
LATE_DELIVERY_ROOT_CAUSE_SUMMARY_SQL = features_sql(LATE_DELIVERY_ROOT_CAUSE_SUMMARY_SELECT)
