"""Declared schemas of the ten raw feeds.

Feeds are read with these schemas, never by inference. Dates of the three
transactional feeds arrive as ``YYYY-MM-DD`` text and stay text until the
quality rules or the cleaning step parse them.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, I, DT, TS = StringType(), DoubleType(), IntegerType(), DateType(), TimestampNTZType()

SHIPMENTS = _schema(
    ("shipment_id", S), ("order_id", S), ("product_id", S), ("supplier_id", S),
    ("warehouse_id", S), ("customer_id", S), ("route_id", S), ("carrier", S),
    ("transport_mode", S), ("order_date", S), ("ship_date", S),
    ("expected_delivery_date", S), ("actual_delivery_date", S), ("distance_km", D),
    ("shipping_cost", D), ("fuel_cost", D), ("quantity", I), ("unit_price", D),
    ("inventory_level", I), ("reorder_point", I), ("supplier_lead_time_days", I),
    ("warehouse_processing_hours", D), ("weather_severity", D),
    ("route_congestion_score", D), ("shipment_status", S), ("priority_level", S),
    ("defect_flag", I), ("stockout_flag", I), ("late_delivery_flag", I), ("loaded_at", TS),
)
CUSTOMER_ORDERS = _schema(
    ("order_id", S), ("customer_id", S), ("product_id", S), ("order_date", S),
    ("quantity", I), ("unit_price", D), ("order_value", D), ("priority_level", S),
)
PURCHASE_ORDERS = _schema(
    ("purchase_order_id", S), ("supplier_id", S), ("product_id", S), ("warehouse_id", S),
    ("order_date", S), ("received_date", S), ("ordered_quantity", I),
    ("expected_lead_time_days", I),
)
INVENTORY_SNAPSHOTS = _schema(
    ("snapshot_date", DT), ("product_id", S), ("warehouse_id", S),
    ("inventory_level", I), ("reorder_point", I),
)
PRODUCTS = _schema(
    ("product_id", S), ("product_category", S), ("unit_price", D), ("unit_cost", D),
    ("shelf_life_days", I), ("intermittent_demand_flag", I),
)
CUSTOMERS = _schema(("customer_id", S), ("customer_region", S), ("customer_segment", S))
SUPPLIERS = _schema(
    ("supplier_id", S), ("supplier_name", S), ("supplier_region", S),
    ("base_lead_time_days", I), ("defect_rate", D), ("reliability_score", D),
)
WAREHOUSES = _schema(
    ("warehouse_id", S), ("warehouse_region", S), ("capacity_units", I),
    ("labor_shift_count", I),
)
ROUTES = _schema(
    ("route_id", S), ("origin_region", S), ("destination_region", S), ("default_mode", S),
    ("distance_km", I), ("route_capacity_per_week", I), ("base_congestion_score", D),
)
CALENDAR_DAYS = _schema(
    ("date", DT), ("year", I), ("month", I), ("week", I), ("quarter", I),
    ("is_peak_season", I),
)

FEED_SCHEMAS: dict[str, StructType] = {
    "shipments": SHIPMENTS,
    "customer_orders": CUSTOMER_ORDERS,
    "purchase_orders": PURCHASE_ORDERS,
    "inventory_snapshots": INVENTORY_SNAPSHOTS,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "suppliers": SUPPLIERS,
    "warehouses": WAREHOUSES,
    "routes": ROUTES,
    "calendar_days": CALENDAR_DAYS,
}

# Primary keys of the keyed feeds, as the quality rules check them.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "shipments": ("shipment_id",),
    "customer_orders": ("order_id",),
    "purchase_orders": ("purchase_order_id",),
    "inventory_snapshots": ("snapshot_date", "product_id", "warehouse_id"),
    "products": ("product_id",),
    "customers": ("customer_id",),
    "suppliers": ("supplier_id",),
    "warehouses": ("warehouse_id",),
    "routes": ("route_id",),
}
