"""Cleaning of the raw shipment feed.

Order of the steps: keep the first-loaded record of each shipment_id, repair
carrier and transport mode, parse dates, reject impossible records, clip the
two scores, cap shipping cost at its 0.995 quantile, recompute the late flag
and the status. The other nine feeds pass through unchanged.

The deduplication first counts the records per id, which moves only the ids.
Just the records of repeated ids are then sorted to find the first one; all
others stay where they were read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.config import DEFAULT, Params
from freightlens.functions.exprs import (
    TRANSPORT_MODES,
    at_most,
    clip,
    flag,
    parse_date,
    round_half_even,
)
from freightlens.functions.quantiles import exact_quantile
from freightlens.session import ensure_work_dir

# Up to this many repeated ids are sent to every executor (about 100 MB there).
MOST_BROADCAST_IDS = 2_000_000

DATE_COLUMNS = ["order_date", "ship_date", "expected_delivery_date", "actual_delivery_date"]

# Column order of the cleaned shipment table.
CLEAN_COLUMNS = [
    "shipment_id", "order_id", "product_id", "supplier_id", "warehouse_id", "customer_id",
    "route_id", "carrier", "transport_mode", "order_date", "ship_date",
    "expected_delivery_date", "actual_delivery_date", "distance_km", "shipping_cost",
    "fuel_cost", "unit_price", "warehouse_processing_hours", "weather_severity",
    "route_congestion_score", "quantity", "inventory_level", "reorder_point",
    "supplier_lead_time_days", "shipment_status", "priority_level", "defect_flag",
    "stockout_flag", "late_delivery_flag", "loaded_at", "shipping_cost_outlier_flag",
]
RAW_COLUMNS = CLEAN_COLUMNS[:-1]

def rejection_rules() -> dict[str, Column]:
    """Rejection rules of the cleaning step, by name. A comparison with NULL breaks no rule."""
    return {
        "null_shipment_id": F.col("shipment_id").isNull(),
        "null_order_id": F.col("order_id").isNull(),
        "non_positive_quantity": F.col("quantity") <= 0,
        "negative_shipping_cost": F.col("shipping_cost") < 0,
        "negative_fuel_cost": F.col("fuel_cost") < 0,
        "ship_before_order": F.col("ship_date") < F.col("order_date"),
        "delivered_before_ship": F.col("actual_delivery_date") < F.col("ship_date"),
    }


# Columns that decide whether a record survives cleaning and what it costs. Records tied
# on loaded_at are ordered by a hash of these: identical copies tie, and the quantile
# pass over survivors reads only these columns rather than whole records.
DECISIVE_COLUMNS = ["shipment_id", "order_id", "quantity", "shipping_cost", "fuel_cost", "order_date",
                    "ship_date", "actual_delivery_date"]


def record_order_key() -> Column:
    """Hash that orders records tied on loaded_at; identical copies tie."""
    return F.xxhash64(*[F.col(c) for c in DECISIVE_COLUMNS])


def keep_one_per_id(raw: DataFrame, latest: bool = False) -> DataFrame:
    """One record per shipment_id (NULL ids form one group): the earliest loaded,
    or the latest with ``latest=True``. Identical copies collapse.

    Finding the repeated ids runs a Spark job; they are stored in the shared folder.
    If they are too many to broadcast, all records are sorted by id.
    """
    order = [F.col("loaded_at").desc(), record_order_key().desc()] if latest \
        else [F.col("loaded_at").asc(), record_order_key().asc()]
    w = Window.partitionBy("shipment_id").orderBy(*order)

    def best(records: DataFrame) -> DataFrame:
        return records.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")

    ensure_work_dir(raw.sparkSession)
    repeated = raw.groupBy(F.col("shipment_id").alias("_repeated")).agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_n") > 1).select("_repeated").checkpoint()
    if repeated.count() > MOST_BROADCAST_IDS:
        return best(raw)
    same = F.col("shipment_id").eqNullSafe(F.col("_repeated"))
    # The few records that are sorted end in one partition per core: persisted rows keep their partitions,
    # and each nearly empty one would cost a task and a small file whenever they are used.
    first = best(raw.join(F.broadcast(repeated), same, "left_semi")) \
        .coalesce(raw.sparkSession.sparkContext.defaultParallelism)
    return raw.join(F.broadcast(repeated), same, "left_anti").unionByName(first)


def repair_and_parse(df: DataFrame) -> DataFrame:
    """Steps 2-4: carrier default, approved transport mode, strict date parsing."""
    out = df.withColumn("carrier", F.coalesce(F.col("carrier"), F.lit("Unknown"))) \
        .withColumn("transport_mode",
                    F.when(F.col("transport_mode").isin(TRANSPORT_MODES), F.col("transport_mode"))
                    .otherwise(F.lit("Truck")))
    for c in DATE_COLUMNS:
        out = out.withColumn(c, parse_date(c))
    return out


def parse_dates(df: DataFrame) -> DataFrame:
    for c in DATE_COLUMNS:
        df = df.withColumn(c, parse_date(c))
    return df


def rejected() -> Column:
    """True when any rejection rule holds; NULL comparisons count as not broken."""
    cond = None
    for rule in rejection_rules().values():
        cond = rule if cond is None else (cond | rule)
    return F.coalesce(cond, F.lit(False))


def reject_and_clip(df: DataFrame) -> DataFrame:
    """Steps 5-6: drop impossible records, clip the two scores to [0, 1]."""
    return (df.where(~rejected())
            .withColumn("weather_severity", clip("weather_severity", 0.0, 1.0))
            .withColumn("route_congestion_score", clip("route_congestion_score", 0.0, 1.0)))


def recompute_status(df: DataFrame) -> DataFrame:
    """Steps 8-9: late flag from the dates, status from the flags."""
    late = flag(F.col("actual_delivery_date") > F.col("expected_delivery_date"))
    status = (F.when((F.col("stockout_flag") == 1)
                     & F.coalesce(F.col("inventory_level") < F.col("quantity"), F.lit(False)),
                     F.lit("Backordered"))
              .when(F.col("late_delivery_flag") == 1, F.lit("Delivered Late"))
              .otherwise(F.lit("Delivered On Time")))
    return df.withColumn("late_delivery_flag", late).withColumn("shipment_status", status)


def cap_shipping_cost(df: DataFrame, cutoff: float | None) -> DataFrame:
    """Step 7: flag costs above the cutoff, then cap at it and round to cents."""
    if cutoff is None:
        return df.withColumn("shipping_cost_outlier_flag", F.lit(0)) \
            .withColumn("shipping_cost", round_half_even("shipping_cost"))
    cut = F.lit(float(cutoff))
    return (df.withColumn("shipping_cost_outlier_flag", flag(F.col("shipping_cost") > cut))
            .withColumn("shipping_cost", round_half_even(at_most("shipping_cost", cut))))


def screened_shipments(raw: DataFrame) -> DataFrame:
    """Raw shipments after deduplication, repairs, parsing, rejection and clipping."""
    return reject_and_clip(repair_and_parse(keep_one_per_id(raw.select(*RAW_COLUMNS))))


def clean_shipments(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The cleaned shipment table used by every downstream job.

    The 0.995 cost quantile is taken over the records that survive rejection;
    computing it runs a Spark job, the rest of the plan stays lazy.
    """
    survivors = screened_shipments(raw)
    cutoff = exact_quantile(survivors, "shipping_cost", params.outlier_quantile)
    return finish_clean(survivors, cutoff)


def finish_clean(survivors: DataFrame, cutoff: float | None) -> DataFrame:
    return recompute_status(cap_shipping_cost(survivors, cutoff)).select(*CLEAN_COLUMNS)


def quarantine_rejected_shipments(raw: DataFrame) -> DataFrame:
    """Records kept by deduplication that the rejection step drops, with every rule
    each one breaks (sorted rule names)."""
    kept = parse_dates(keep_one_per_id(raw.select(*RAW_COLUMNS)))
    reasons = F.array_sort(F.array_compact(F.array(*[
        F.when(rule, F.lit(name)) for name, rule in rejection_rules().items()])))
    return (kept.select("shipment_id", "loaded_at", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def _sql_date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END AS {c}")


def _sql_clip(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN NULL ELSE least(greatest({c}, 0.0), 1.0) END AS {c}"


# Reference SQL (DuckDB, raw feeds as views under their names) of the cleaning steps,
# as common table expressions ending in `clean_shipments`.
CLEAN_SHIPMENTS_CTE = f"""
first_loaded AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY loaded_at) AS rn FROM shipments)
  WHERE rn = 1),
parsed AS (
  SELECT shipment_id, order_id, product_id, supplier_id, warehouse_id, customer_id, route_id,
    coalesce(carrier, 'Unknown') AS carrier,
    CASE WHEN transport_mode IN ('Truck', 'Rail', 'Air', 'Ocean') THEN transport_mode ELSE 'Truck' END
      AS transport_mode,
    {_sql_date('order_date')}, {_sql_date('ship_date')},
    {_sql_date('expected_delivery_date')}, {_sql_date('actual_delivery_date')},
    distance_km, shipping_cost, fuel_cost, unit_price, warehouse_processing_hours,
    weather_severity, route_congestion_score, quantity, inventory_level, reorder_point,
    supplier_lead_time_days, shipment_status, priority_level, defect_flag, stockout_flag,
    late_delivery_flag, loaded_at
  FROM first_loaded),
survivors AS (
  SELECT * REPLACE ({_sql_clip('weather_severity')}, {_sql_clip('route_congestion_score')})
  FROM parsed
  WHERE NOT coalesce(shipment_id IS NULL OR order_id IS NULL OR quantity <= 0 OR shipping_cost < 0
                     OR fuel_cost < 0 OR ship_date < order_date OR actual_delivery_date < ship_date, false)),
cost_cutoff AS (SELECT quantile_cont(shipping_cost, 0.995) AS cutoff FROM survivors),
capped AS (
  SELECT s.* REPLACE (
      CASE WHEN s.shipping_cost IS NULL THEN NULL
           ELSE round_even(least(s.shipping_cost, c.cutoff) * 100.0, 0) / 100.0 END AS shipping_cost,
      CAST(coalesce(s.actual_delivery_date > s.expected_delivery_date, false) AS INTEGER) AS late_delivery_flag),
    CAST(coalesce(s.shipping_cost > c.cutoff, false) AS INTEGER) AS shipping_cost_outlier_flag
  FROM survivors s CROSS JOIN cost_cutoff c),
clean_shipments AS (
  SELECT shipment_id, order_id, product_id, supplier_id, warehouse_id, customer_id, route_id, carrier,
    transport_mode, order_date, ship_date, expected_delivery_date, actual_delivery_date, distance_km,
    shipping_cost, fuel_cost, unit_price, warehouse_processing_hours, weather_severity,
    route_congestion_score, quantity, inventory_level, reorder_point, supplier_lead_time_days,
    CASE WHEN stockout_flag = 1 AND coalesce(inventory_level < quantity, false) THEN 'Backordered'
         WHEN late_delivery_flag = 1 THEN 'Delivered Late' ELSE 'Delivered On Time' END AS shipment_status,
    priority_level, defect_flag, stockout_flag, late_delivery_flag, loaded_at, shipping_cost_outlier_flag
  FROM capped)
"""

CLEAN_SHIPMENTS_SQL = "WITH " + CLEAN_SHIPMENTS_CTE + "SELECT * FROM clean_shipments"

QUARANTINE_REJECTED_SHIPMENTS_SQL = f"""
WITH first_loaded AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY loaded_at) AS rn FROM shipments)
  WHERE rn = 1),
parsed AS (
  SELECT shipment_id, loaded_at, order_id, quantity, shipping_cost, fuel_cost,
    {_sql_date('order_date')}, {_sql_date('ship_date')}, {_sql_date('actual_delivery_date')}
  FROM first_loaded),
reasons AS (
  SELECT shipment_id, loaded_at, list_sort(list_filter([
      CASE WHEN shipment_id IS NULL THEN 'null_shipment_id' END,
      CASE WHEN order_id IS NULL THEN 'null_order_id' END,
      CASE WHEN quantity <= 0 THEN 'non_positive_quantity' END,
      CASE WHEN shipping_cost < 0 THEN 'negative_shipping_cost' END,
      CASE WHEN fuel_cost < 0 THEN 'negative_fuel_cost' END,
      CASE WHEN ship_date < order_date THEN 'ship_before_order' END,
      CASE WHEN actual_delivery_date < ship_date THEN 'delivered_before_ship' END], lambda x: x IS NOT NULL))
    AS reasons
  FROM parsed)
SELECT * FROM reasons WHERE len(reasons) > 0
"""
