"""Plans that share out units: stock transfers between warehouses and weekly lane volumes over routes.

Both place amounts end to end on a line, so that running totals say which unit meets which, without a row per unit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.exprs import parse_date, safe_div, week_start
from freightlens.functions.joins import dimension_join
from freightlens.operators.cleaning import CLEAN_SHIPMENTS_CTE

LANE = ["origin_region", "destination_region"]


def latest_counts(snapshots: DataFrame) -> DataFrame:
    """(product_id, warehouse_id, inventory_level, reorder_point) of each pair's latest count with a level; of several on
    that day the lowest level counts, then the highest reorder point."""
    newest = F.max(F.struct("snapshot_date", (-F.col("inventory_level")).alias("below"), "reorder_point"))
    return snapshots.where(F.col("inventory_level").isNotNull()).groupBy("product_id", "warehouse_id").agg(newest.alias("n")) \
        .select("product_id", "warehouse_id", (-F.col("n.below")).alias("inventory_level"), F.col("n.reorder_point").alias("reorder_point"))


def stock_transfers(snapshots: DataFrame) -> DataFrame:
    """Units of each product to move from warehouses with more than twice their reorder point to those below it.

    A product's excess units are lined up, the largest excess first, and so are its needed ones; the n-th excess unit goes to
    the n-th needed one. Each warehouse's units end at a running total. Between two neighbouring ends, all units have one
    sender and one receiver: the warehouses whose ends come next.
    """
    level, point = (F.col(c).cast("long") for c in ("inventory_level", "reorder_point"))
    sides = F.array(*[F.struct(F.lit(side).alias("side"), units.alias("units")) for side, units in
                      (("from", level - 2 * point), ("to", point - level))])
    lined_up = Window.partitionBy("product_id", "side").orderBy(F.desc("units"), "warehouse_id")
    ends = latest_counts(snapshots).select("product_id", "warehouse_id", F.inline(sides)).where("units > 0") \
        .withColumn("end", F.sum("units").over(lined_up))
    by_end = Window.partitionBy("product_id").orderBy("end", "side")
    coming = by_end.rowsBetween(0, Window.unboundedFollowing)

    def next_on(side: str) -> Column:
        return F.first(F.when(F.col("side") == side, F.struct("warehouse_id", "units")), ignorenulls=True).over(coming)

    moved = ends.select("product_id", (F.col("end") - F.coalesce(F.lag("end").over(by_end), F.lit(0))).alias("transfer_units"),
                        next_on("from").alias("sender"), next_on("to").alias("receiver"))
    return moved.where("transfer_units > 0 and sender is not null and receiver is not null").select(
        "product_id", F.col("sender.warehouse_id").alias("from_warehouse_id"), F.col("receiver.warehouse_id").alias("to_warehouse_id"),
        "transfer_units", F.col("sender.units").alias("from_excess_units"), F.col("receiver.units").alias("to_need_units"))


def weekly_stock(snapshots: DataFrame, purchase_orders: DataFrame, clean: DataFrame, weeks: int = 12) -> DataFrame:
    """Expected stock per product and warehouse for the coming weeks, counted from the day of the latest count.

    It starts from each pair's latest count, adds open purchase orders in the week they are due, overdue ones in the first,
    and takes off the average weekly demand of the last 52 weeks.
    """
    pair = ["product_id", "warehouse_id"]
    start = snapshots.agg(F.max("snapshot_date")).first()[0]
    today = F.lit(start).cast("date")
    ordered, received = parse_date("order_date"), parse_date("received_date")
    due = F.date_add(ordered, F.col("expected_lead_time_days"))
    week = F.greatest(F.floor(F.datediff(due, today) / 7) + 1, F.lit(1)).cast("int")
    incoming = purchase_orders.distinct().where((ordered <= today) & (received.isNull() | (received > today))) \
        .groupBy(*pair, week.alias("week")).agg(F.sum("ordered_quantity").alias("incoming_units"))
    recent = clean.where((F.col("order_date") >= F.date_sub(today, 364)) & (F.col("order_date") < today))
    demand = recent.groupBy(*pair).agg((F.sum("quantity") / 52).alias("expected_demand"))
    rows = latest_counts(snapshots).join(demand, pair, "left").withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(weeks)))) \
        .join(incoming, [*pair, "week"], "left").fillna(0, ["incoming_units", "expected_demand"])
    so_far = F.sum("incoming_units").over(Window.partitionBy(*pair).orderBy("week"))
    projected = (F.col("inventory_level") + so_far - F.col("week") * F.col("expected_demand")).cast("double")
    return rows.select(*pair, F.date_add(today, (F.col("week") - 1) * 7).alias("week_start"), "incoming_units", "expected_demand",
                       projected.alias("projected_units"), F.col("reorder_point").alias("point")) \
        .withColumn("below_reorder_point", F.col("projected_units") < F.col("point")).drop("point")


def lane_plan(clean: DataFrame, routes: DataFrame) -> DataFrame:
    """Each week's units per lane (origin and destination region) shared out anew over the lane's routes.

    Routes fill up to their weekly capacity in order of cost per unit, taken over all their shipments; a route without a known
    cost gets nothing. What exceeds the lane's capacity stays unplaced. Shipments are added up per route and week first, so
    everything else works on a row per route and week.
    """
    known = routes.select("route_id", *LANE, "route_capacity_per_week")
    weekly = clean.where("order_date is not null and quantity is not null").groupBy("route_id", week_start("order_date").alias("week_start")).agg(
        F.sum("quantity").alias("units"), F.sum(F.col("shipping_cost").cast("decimal(18,4)")).alias("cost"), F.sum(F.when(F.col("shipping_cost").isNotNull(), F.col("quantity"))).alias("priced"))
    weekly = dimension_join(weekly, known.select("route_id", *LANE), "route_id", "inner")
    prices = weekly.groupBy("route_id").agg(safe_div(F.sum("cost"), F.sum("priced")).alias("unit_cost"))
    lanes = weekly.groupBy(*LANE, "week_start").agg(F.sum("units").alias("lane_units"))
    options = dimension_join(lanes, known.join(prices, "route_id", "left"), LANE, "inner") \
        .join(weekly.select("route_id", "week_start", "units"), ["route_id", "week_start"], "left")
    capacity = F.when(F.col("unit_cost").isNotNull(), F.greatest("route_capacity_per_week", F.lit(0))).otherwise(0).cast("long")
    lane = Window.partitionBy(*LANE, "week_start")
    cheaper = lane.orderBy(F.asc_nulls_last("unit_cost"), "route_id").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("lane_units") - F.coalesce(F.sum("capacity").over(cheaper), F.lit(0))
    planned = options.withColumn("capacity", capacity).withColumn("planned_units", F.greatest(F.least("capacity", left), F.lit(0)))
    current = F.coalesce("units", F.lit(0))
    return planned.select("week_start", "route_id", *LANE, current.alias("current_units"), "planned_units", "unit_cost",
                          ((F.col("planned_units") - current) * F.col("unit_cost")).alias("cost_change"),
                          (F.col("lane_units") - F.sum("planned_units").over(lane)).alias("lane_unplaced_units"))


# Reference SQL (DuckDB, raw feeds as views). Transfers are worked out unit range by unit range for all pairs of warehouses.
PLAN_STOCK_TRANSFERS_SQL = """
WITH latest AS (
  SELECT product_id, warehouse_id, inventory_level, reorder_point FROM inventory_snapshots WHERE inventory_level IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY snapshot_date DESC, inventory_level, reorder_point DESC) = 1),
senders AS (
  SELECT product_id, warehouse_id, inventory_level - 2 * reorder_point AS units,
    sum(units) OVER (PARTITION BY product_id ORDER BY units DESC, warehouse_id) AS e FROM latest WHERE units > 0),
receivers AS (
  SELECT product_id, warehouse_id, reorder_point - inventory_level AS units,
    sum(units) OVER (PARTITION BY product_id ORDER BY units DESC, warehouse_id) AS e FROM latest WHERE units > 0)
SELECT s.product_id, s.warehouse_id AS from_warehouse_id, r.warehouse_id AS to_warehouse_id,
  CAST(least(s.e, r.e) - greatest(s.e - s.units, r.e - r.units) AS BIGINT) AS transfer_units,
  CAST(s.units AS BIGINT) AS from_excess_units, CAST(r.units AS BIGINT) AS to_need_units
FROM senders s JOIN receivers r USING (product_id) WHERE least(s.e, r.e) > greatest(s.e - s.units, r.e - r.units)"""

PLAN_LANE_CAPACITY_SQL = "WITH " + CLEAN_SHIPMENTS_CTE + """,
used AS (
  SELECT route_id, origin_region, destination_region, CAST(date_trunc('week', order_date) AS DATE) AS week_start, quantity, shipping_cost
  FROM clean_shipments JOIN routes USING (route_id) WHERE order_date IS NOT NULL AND quantity IS NOT NULL),
prices AS (SELECT route_id, CAST(sum(CAST(shipping_cost AS DECIMAL(18, 4))) AS DOUBLE) / sum(quantity) AS unit_cost FROM used WHERE shipping_cost IS NOT NULL GROUP BY 1),
lanes AS (SELECT origin_region, destination_region, week_start, sum(quantity) AS lane_units FROM used GROUP BY ALL),
options AS (
  SELECT l.*, r.route_id, p.unit_cost, if(p.unit_cost IS NULL, 0, r.route_capacity_per_week) AS capacity,
    coalesce((SELECT sum(quantity) FROM used u WHERE u.route_id = r.route_id AND u.week_start = l.week_start), 0) AS current_units
  FROM lanes l JOIN routes r USING (origin_region, destination_region) LEFT JOIN prices p USING (route_id)),
planned AS (
  SELECT *, greatest(least(capacity, lane_units - coalesce(sum(capacity) OVER (
      PARTITION BY origin_region, destination_region, week_start ORDER BY unit_cost NULLS LAST, route_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)), 0) AS planned_units
  FROM options)
SELECT week_start, route_id, origin_region, destination_region, CAST(current_units AS BIGINT) AS current_units, CAST(planned_units AS BIGINT) AS planned_units,
  unit_cost, (planned_units - current_units) * unit_cost AS cost_change,
  CAST(lane_units - sum(planned_units) OVER (PARTITION BY origin_region, destination_region, week_start) AS BIGINT) AS lane_unplaced_units
FROM planned"""

PROJECT_WEEKLY_STOCK_SQL = "WITH " + CLEAN_SHIPMENTS_CTE + """,
today AS (SELECT max(snapshot_date) AS s FROM inventory_snapshots),
latest AS (
  SELECT product_id, warehouse_id, inventory_level, reorder_point FROM inventory_snapshots WHERE inventory_level IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY snapshot_date DESC, inventory_level, reorder_point DESC) = 1),
orders AS (
  SELECT product_id, warehouse_id, ordered_quantity, CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS ordered,
    CAST(try_strptime(received_date, '%Y-%m-%d') AS DATE) AS received, expected_lead_time_days
  FROM (SELECT DISTINCT * FROM purchase_orders)),
due AS (
  SELECT product_id, warehouse_id, ordered_quantity, ordered + expected_lead_time_days AS due
  FROM orders, today WHERE ordered <= s AND NOT coalesce(received <= s, false)),
demand AS (SELECT product_id, warehouse_id, sum(quantity) / 52.0 AS units FROM clean_shipments, today WHERE order_date >= s - 364 AND order_date < s GROUP BY 1, 2),
weeks AS (
  SELECT l.*, k, s + CAST(7 * (k - 1) AS INTEGER) AS week_start,
    coalesce((SELECT sum(ordered_quantity) FROM due d WHERE d.product_id = l.product_id AND d.warehouse_id = l.warehouse_id
      AND d.due < s + CAST(7 * k AS INTEGER) AND (k = 1 OR d.due >= s + CAST(7 * (k - 1) AS INTEGER))), 0) AS incoming_units
  FROM latest l, today, range(1, 13) r(k)),
projected AS (
  SELECT w.*, coalesce(d.units, 0) AS expected_demand,
    inventory_level + sum(incoming_units) OVER (PARTITION BY w.product_id, w.warehouse_id ORDER BY k) - k * coalesce(d.units, 0) AS projected_units
  FROM weeks w LEFT JOIN demand d USING (product_id, warehouse_id))
SELECT product_id, warehouse_id, week_start, CAST(incoming_units AS BIGINT) AS incoming_units, expected_demand, projected_units,
  projected_units < reorder_point AS below_reorder_point FROM projected"""
