"""Shipment features and the modelling frame.

`shipment_features` adds calendar, transit, delay, unit-cost and cost-impact
columns to the cleaned shipments: narrow projections only, one stage, no
shuffle. `build_model_frame` attaches product, supplier and route attributes
through size-checked reference joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.exprs import (
    PRIORITY_DELAY_MULTIPLIER,
    at_least,
    round_half_even,
    week_start,
)
from freightlens.functions.joins import dimension_join
from freightlens.operators.cleaning import CLEAN_SHIPMENTS_CTE

# Share of order value lost when a shipment goes out of stock.
STOCKOUT_LOSS_RATE = 0.22
# Delay cost per day: a fixed handling charge plus a share of the order value.
DELAY_BASE_COST = 12.0
DELAY_VALUE_RATE = 0.015

FEATURE_COLUMNS = [
    "order_month", "order_week", "order_day_of_week", "expected_transit_days",
    "actual_transit_days", "delay_days", "order_cycle_time_days", "cost_per_km",
    "cost_per_unit", "inventory_gap", "delay_cost_estimate", "stockout_cost_estimate",
]


def _priority_multiplier():
    expr = None
    for level, m in PRIORITY_DELAY_MULTIPLIER.items():
        cond = F.col("priority_level") == F.lit(level)
        expr = F.when(cond, F.lit(m)) if expr is None else expr.when(cond, F.lit(m))
    return expr


def shipment_features(clean: DataFrame) -> DataFrame:
    """One row per cleaned shipment with the derived feature columns appended."""
    monday = week_start("order_date")
    delay_raw = F.datediff("actual_delivery_date", "expected_delivery_date")
    delay = F.when(delay_raw.isNotNull(), F.greatest(delay_raw, F.lit(0)))
    order_value = F.col("quantity") * F.col("unit_price")
    delay_cost = F.col("delay_days") * (F.lit(DELAY_BASE_COST) + F.lit(DELAY_VALUE_RATE) * order_value) \
        * (F.lit(1.0) + _priority_multiplier())
    stockout_cost = F.col("stockout_flag") * order_value * F.lit(STOCKOUT_LOSS_RATE)
    return clean.select(
        "*",
        F.date_format("order_date", "yyyy-MM").alias("order_month"),
        F.concat(F.date_format(monday, "yyyy-MM-dd"), F.lit("/"),
                 F.date_format(F.date_add(monday, 6), "yyyy-MM-dd")).alias("order_week"),
        F.weekday("order_date").alias("order_day_of_week"),
        F.datediff("expected_delivery_date", "ship_date").alias("expected_transit_days"),
        F.datediff("actual_delivery_date", "ship_date").alias("actual_transit_days"),
        delay.alias("delay_days"),
        F.datediff("actual_delivery_date", "order_date").alias("order_cycle_time_days"),
        (F.col("shipping_cost") / at_least("distance_km", 1.0)).alias("cost_per_km"),
        (F.col("shipping_cost") / at_least(F.col("quantity").cast("double"), 1.0)).alias("cost_per_unit"),
        (F.col("inventory_level") - F.col("reorder_point")).alias("inventory_gap"),
    ).withColumn("delay_cost_estimate", round_half_even(delay_cost)) \
     .withColumn("stockout_cost_estimate", round_half_even(stockout_cost))


def build_model_frame(features: DataFrame, products: DataFrame, suppliers: DataFrame,
                      routes: DataFrame) -> DataFrame:
    """Features plus product category and intermittency, supplier reliability and
    route capacity; unmatched ids give NULL, the row count is unchanged."""
    out = dimension_join(features, products.select("product_id", "product_category",
                                                   "intermittent_demand_flag"), "product_id")
    out = dimension_join(out, suppliers.select("supplier_id", "reliability_score"), "supplier_id")
    out = dimension_join(out, routes.select("route_id", "route_capacity_per_week"), "route_id")
    return out.select(*features.columns, "product_category", "intermittent_demand_flag",
                      "reliability_score", "route_capacity_per_week")


# Reference SQL (DuckDB) of the feature step, as a common table expression over
# `clean_shipments`; prepend the cleaning expressions to use it.
SHIPMENT_FEATURES_CTE = """
shipment_features AS (
  SELECT *,
    strftime(order_date, '%Y-%m') AS order_month,
    strftime(CAST(date_trunc('week', order_date) AS DATE), '%Y-%m-%d') || '/'
      || strftime(CAST(date_trunc('week', order_date) AS DATE) + 6, '%Y-%m-%d') AS order_week,
    CAST(isodow(order_date) - 1 AS INTEGER) AS order_day_of_week,
    CAST(expected_delivery_date - ship_date AS INTEGER) AS expected_transit_days,
    CAST(actual_delivery_date - ship_date AS INTEGER) AS actual_transit_days,
    CAST(CASE WHEN actual_delivery_date IS NULL OR expected_delivery_date IS NULL THEN NULL
         ELSE greatest(actual_delivery_date - expected_delivery_date, 0) END AS INTEGER) AS delay_days,
    CAST(actual_delivery_date - order_date AS INTEGER) AS order_cycle_time_days,
    shipping_cost / CASE WHEN distance_km IS NULL THEN NULL ELSE greatest(distance_km, 1.0) END AS cost_per_km,
    shipping_cost / CASE WHEN quantity IS NULL THEN NULL ELSE greatest(CAST(quantity AS DOUBLE), 1.0) END
      AS cost_per_unit,
    inventory_level - reorder_point AS inventory_gap,
    round_even(
      CAST(CASE WHEN actual_delivery_date IS NULL OR expected_delivery_date IS NULL THEN NULL
           ELSE greatest(actual_delivery_date - expected_delivery_date, 0) END AS INTEGER)
      * (12.0::DOUBLE + 0.015::DOUBLE * (quantity * unit_price))
      * (1.0::DOUBLE + CASE priority_level WHEN 'Standard' THEN 0.0::DOUBLE WHEN 'Expedited' THEN 0.4::DOUBLE
                            WHEN 'Critical' THEN 0.9::DOUBLE END) * 100.0, 0) / 100.0 AS delay_cost_estimate,
    round_even(stockout_flag * (quantity * unit_price) * 0.22::DOUBLE * 100.0, 0) / 100.0
      AS stockout_cost_estimate
  FROM clean_shipments)
"""


def features_sql(select: str) -> str:
    """Reference SQL over the raw feeds: cleaning and feature expressions, then the
    given SELECT (which reads `shipment_features` or `clean_shipments`)."""
    return "WITH " + CLEAN_SHIPMENTS_CTE + "," + SHIPMENT_FEATURES_CTE + "SELECT * FROM (" + select + ")"


SHIPMENT_FEATURES_SQL = features_sql("SELECT * FROM shipment_features")
BUILD_MODEL_FRAME_SQL = features_sql("""
SELECT f.*, p.product_category, p.intermittent_demand_flag, s.reliability_score, r.route_capacity_per_week
FROM shipment_features f LEFT JOIN products p USING (product_id) LEFT JOIN suppliers s USING (supplier_id)
  LEFT JOIN routes r USING (route_id)
""")
