"""Operational reports over the order, purchase-order, inventory and calendar feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.exprs import count_if, parse_date, week_start
from freightlens.functions.joins import dimension_join


def purchase_order_lead_time_accuracy(purchase_orders: DataFrame) -> DataFrame:
    """Replenishment punctuality per supplier and order month."""
    po = (purchase_orders.distinct()
          .withColumn("order_date", parse_date("order_date"))
          .withColumn("received_date", parse_date("received_date"))
          .where(F.col("order_date").isNotNull()))
    lead = F.datediff("received_date", "order_date")
    received = F.col("received_date").isNotNull()
    return po.groupBy("supplier_id", F.date_format("order_date", "yyyy-MM").alias("order_month")).agg(
        F.count(F.lit(1)).alias("po_count"),
        F.count("received_date").alias("received_count"),
        F.avg(lead).alias("avg_actual_lead_days"),
        F.avg("expected_lead_time_days").alias("avg_expected_lead_days"),
        F.avg(F.when(received, F.when(lead > F.col("expected_lead_time_days"), 1.0).otherwise(0.0)))
        .alias("late_receipt_rate"))


def weekly_inventory_position(snapshots: DataFrame) -> DataFrame:
    """Units on hand and products below reorder point per warehouse and counting week.

    One shuffle: rows are placed by (week, warehouse) first, which already groups
    them as the duplicate removal, the distinct product count and the aggregation
    need (a group holds at most one row per product and count).
    """
    placed = snapshots.repartition("snapshot_date", "warehouse_id")
    return placed.distinct().groupBy("snapshot_date", "warehouse_id").agg(
        F.count_distinct("product_id").alias("counted_products"),
        F.sum("inventory_level").cast("bigint").alias("total_units"),
        count_if(F.col("inventory_level") < F.col("reorder_point")).alias("below_reorder_count"),
        count_if(F.col("inventory_level") < 0).alias("negative_count"))


def peak_season_performance(features: DataFrame, calendar: DataFrame) -> DataFrame:
    """Punctuality, delay and cost in peak-season months against the rest, per mode."""
    cal = calendar.select(F.col("date").alias("order_date"), "is_peak_season")
    return dimension_join(features, cal, "order_date", "inner").groupBy("is_peak_season", "transport_mode").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.avg(F.lit(1) - F.col("late_delivery_flag")).alias("on_time_delivery_rate"),
        F.avg("delay_days").alias("average_delay_days"),
        F.avg("shipping_cost").alias("average_shipping_cost"))


def customer_segment_performance(features: DataFrame, customers: DataFrame) -> DataFrame:
    """Service level and cost per customer segment and region (as stored)."""
    joined = dimension_join(features, customers.select("customer_id", "customer_segment", "customer_region"),
                            "customer_id")
    return joined.groupBy("customer_segment", "customer_region").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.avg(F.lit(1) - F.col("late_delivery_flag")).alias("on_time_delivery_rate"),
        F.sum("shipping_cost").alias("total_shipping_cost"),
        F.sum("delay_cost_estimate").alias("estimated_delay_cost"))


def order_fulfillment_status(orders: DataFrame, clean: DataFrame) -> DataFrame:
    """Each customer order as unshipped, partly or completely shipped.

    Both sides are aggregated per order_id before the join, so the join moves one
    row per order, not one per shipment.
    """
    ordered = orders.groupBy("order_id").agg(F.max("quantity").alias("ordered_quantity"))
    shipped = clean.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("shipment_count"), F.sum("quantity").cast("bigint").alias("shipped_quantity"))
    out = ordered.join(shipped, "order_id", "left").select(
        "order_id", "ordered_quantity",
        F.coalesce("shipment_count", F.lit(0)).cast("bigint").alias("shipment_count"),
        F.coalesce("shipped_quantity", F.lit(0)).cast("bigint").alias("shipped_quantity"))
    status = (F.when(F.col("shipment_count") == 0, F.lit("Unshipped"))
              .when(F.col("shipped_quantity") < F.col("ordered_quantity"), F.lit("Partial"))
              .otherwise(F.lit("Complete")))
    return out.withColumn("fulfillment_status", status)


def carrier_mode_weekly_reliability(clean: DataFrame, trailing_weeks: int = 4) -> DataFrame:
    """Weekly on-time rate per carrier and transport mode, with the shipment-weighted
    on-time rate of the trailing observed weeks (weeks without shipments are not
    filled). Only delivered shipments count: one still under way is neither late nor on time. The window runs over one carrier-mode's weekly rows."""
    weekly = (clean.where(F.col("carrier").isNotNull() & F.col("transport_mode").isNotNull()
                          & F.col("order_date").isNotNull() & F.col("actual_delivery_date").isNotNull())
              .groupBy("carrier", "transport_mode", week_start("order_date").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("shipment_count"),
                   count_if(F.col("late_delivery_flag") == 0).alias("on_time_count")))
    trail = Window.partitionBy("carrier", "transport_mode").orderBy("week_start") \
        .rowsBetween(-(trailing_weeks - 1), 0)
    return weekly.select(
        "carrier", "transport_mode", "week_start", "shipment_count",
        (F.col("on_time_count") / F.col("shipment_count")).alias("on_time_rate"),
        (F.sum("on_time_count").over(trail) / F.sum("shipment_count").over(trail)).alias("trailing_on_time_rate"))


def supplier_lead_time_drift(purchase_orders: DataFrame, clean: DataFrame) -> DataFrame:
    """Per supplier and order month of received purchase orders: actual against
    promised lead time, and the lead time carried on that month's shipments.

    Both sides are aggregated to (supplier, month) before they meet, so the join
    moves one row per supplier-month."""
    po = (purchase_orders.distinct()
          .withColumn("order_date", parse_date("order_date"))
          .withColumn("received_date", parse_date("received_date"))
          .where(F.col("order_date").isNotNull() & F.col("received_date").isNotNull()))
    received = po.groupBy("supplier_id", F.date_format("order_date", "yyyy-MM").alias("order_month")).agg(
        F.count(F.lit(1)).alias("received_count"),
        F.avg(F.datediff("received_date", "order_date")).alias("avg_actual_lead_days"),
        F.avg("expected_lead_time_days").alias("avg_promised_lead_days"))
    shipped = (clean.where(F.col("order_date").isNotNull())
               .groupBy("supplier_id", F.date_format("order_date", "yyyy-MM").alias("order_month"))
               .agg(F.avg("supplier_lead_time_days").alias("avg_shipment_lead_days")))
    return received.join(shipped, ["supplier_id", "order_month"], "left").select(
        "supplier_id", "order_month", "received_count", "avg_actual_lead_days", "avg_promised_lead_days",
        (F.col("avg_actual_lead_days") - F.col("avg_promised_lead_days")).alias("lead_drift_days"),
        "avg_shipment_lead_days")


def _sql_date(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)")


# Reference SQL (DuckDB, raw feeds as views under their names).
PURCHASE_ORDER_LEAD_TIME_ACCURACY_SQL = f"""
WITH po AS (
  SELECT DISTINCT * FROM purchase_orders),
p AS (
  SELECT supplier_id, {_sql_date('order_date')} AS od, {_sql_date('received_date')} AS rd, expected_lead_time_days
  FROM po)
SELECT supplier_id, strftime(od, '%Y-%m') AS order_month, count(*) AS po_count, count(rd) AS received_count,
  avg(rd - od) AS avg_actual_lead_days, avg(expected_lead_time_days) AS avg_expected_lead_days,
  avg(CASE WHEN rd IS NULL THEN NULL WHEN rd - od > expected_lead_time_days THEN 1.0 ELSE 0.0 END)
    AS late_receipt_rate
FROM p WHERE od IS NOT NULL GROUP BY ALL
"""

WEEKLY_INVENTORY_POSITION_SQL = """
SELECT snapshot_date, warehouse_id, count(DISTINCT product_id) AS counted_products,
  CAST(sum(inventory_level) AS BIGINT) AS total_units,
  count(*) FILTER (WHERE inventory_level < reorder_point) AS below_reorder_count,
  count(*) FILTER (WHERE inventory_level < 0) AS negative_count
FROM (SELECT DISTINCT * FROM inventory_snapshots) GROUP BY ALL
"""


def _sql():
    from freightlens.operators.features import features_sql
    return {
        "peak_season_performance": features_sql("""
SELECT c.is_peak_season, transport_mode, count(*) AS shipment_count,
  avg(1 - late_delivery_flag) AS on_time_delivery_rate, avg(delay_days) AS average_delay_days,
  avg(shipping_cost) AS average_shipping_cost
FROM shipment_features f JOIN calendar_days c ON f.order_date = c.date GROUP BY ALL"""),
        "customer_segment_performance": features_sql("""
SELECT c.customer_segment, c.customer_region, count(*) AS shipment_count,
  avg(1 - late_delivery_flag) AS on_time_delivery_rate, sum(shipping_cost) AS total_shipping_cost,
  sum(delay_cost_estimate) AS estimated_delay_cost
FROM shipment_features f LEFT JOIN customers c USING (customer_id) GROUP BY ALL"""),
        "order_fulfillment_status": features_sql("""
WITH o AS (SELECT order_id, max(quantity) AS ordered_quantity FROM customer_orders GROUP BY order_id),
s AS (SELECT order_id, count(*) AS n, sum(quantity) AS q FROM clean_shipments
      WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.order_id, o.ordered_quantity, coalesce(s.n, 0) AS shipment_count,
  CAST(coalesce(s.q, 0) AS BIGINT) AS shipped_quantity,
  CASE WHEN coalesce(s.n, 0) = 0 THEN 'Unshipped' WHEN coalesce(s.q, 0) < o.ordered_quantity THEN 'Partial'
       ELSE 'Complete' END AS fulfillment_status
FROM o LEFT JOIN s USING (order_id)"""),
        "carrier_mode_weekly_reliability": features_sql("""
WITH w AS (
  SELECT carrier, transport_mode, CAST(date_trunc('week', order_date) AS DATE) AS week_start,
    count(*) AS shipment_count, count(*) FILTER (WHERE late_delivery_flag = 0) AS on_time_count
  FROM clean_shipments
  WHERE carrier IS NOT NULL AND transport_mode IS NOT NULL AND order_date IS NOT NULL AND actual_delivery_date IS NOT NULL GROUP BY ALL)
SELECT carrier, transport_mode, week_start, shipment_count, on_time_count / shipment_count AS on_time_rate,
  sum(on_time_count) OVER t / sum(shipment_count) OVER t AS trailing_on_time_rate
FROM w WINDOW t AS (PARTITION BY carrier, transport_mode ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)"""),
        "supplier_lead_time_drift": features_sql(f"""
WITH p AS (
  SELECT supplier_id, {_sql_date('order_date')} AS od, {_sql_date('received_date')} AS rd, expected_lead_time_days
  FROM (SELECT DISTINCT * FROM purchase_orders)),
r AS (
  SELECT supplier_id, strftime(od, '%Y-%m') AS order_month, count(*) AS received_count,
    avg(rd - od) AS avg_actual_lead_days, avg(expected_lead_time_days) AS avg_promised_lead_days
  FROM p WHERE od IS NOT NULL AND rd IS NOT NULL GROUP BY ALL),
s AS (
  SELECT supplier_id, strftime(order_date, '%Y-%m') AS order_month, avg(supplier_lead_time_days) AS avg_shipment_lead_days
  FROM clean_shipments WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT r.supplier_id, r.order_month, received_count, avg_actual_lead_days, avg_promised_lead_days,
  avg_actual_lead_days - avg_promised_lead_days AS lead_drift_days, s.avg_shipment_lead_days
FROM r LEFT JOIN s ON r.supplier_id = s.supplier_id AND r.order_month = s.order_month"""),
    }


_REFERENCE = _sql()
PEAK_SEASON_PERFORMANCE_SQL = _REFERENCE["peak_season_performance"]
CUSTOMER_SEGMENT_PERFORMANCE_SQL = _REFERENCE["customer_segment_performance"]
ORDER_FULFILLMENT_STATUS_SQL = _REFERENCE["order_fulfillment_status"]
CARRIER_MODE_WEEKLY_RELIABILITY_SQL = _REFERENCE["carrier_mode_weekly_reliability"]
SUPPLIER_LEAD_TIME_DRIFT_SQL = _REFERENCE["supplier_lead_time_drift"]
