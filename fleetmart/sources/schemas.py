"""Declared schemas of the raw fleet and retail sources (no inference at read time)."""

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, L, D = StringType(), LongType(), DateType()

RAW_AIRCRAFT = _schema(
    ("aircraft_id", S), ("model", S), ("operator", S), ("install_date", D),
    ("total_flight_hours", L), ("maintenance_protocol", S), ("base_location", S),
)
RAW_COMPONENTS = _schema(
    ("component_id", S), ("aircraft_id", S), ("component_type", S), ("install_date", D),
    ("expected_life_hours", L), ("maintenance_protocol", S),
)
RAW_TELEMETRY = _schema(
    ("reading_id", S), ("component_id", S), ("aircraft_id", S), ("timestamp", S),
    ("component_type", S), ("status", S), ("flight_hours_at_reading", L), ("properties", S),
)
RAW_MAINTENANCE = _schema(
    ("event_id", S), ("component_id", S), ("performed_at", TimestampNTZType()), ("event_type", S), ("unplanned", BooleanType()),
)
RAW_CUSTOMERS = _schema(("id", S), ("name", S))
RAW_STORES = _schema(("id", S), ("name", S), ("opened_at", TimestampNTZType()), ("tax_rate", DoubleType()))
RAW_PRODUCTS = _schema(("sku", S), ("name", S), ("type", S), ("price", L), ("description", S))
RAW_SUPPLIES = _schema(("id", S), ("name", S), ("cost", L), ("perishable", BooleanType()), ("sku", S))
RAW_ORDERS = _schema(
    ("id", S), ("store_id", S), ("customer", S), ("subtotal", L), ("tax_paid", L),
    ("order_total", L), ("ordered_at", TimestampNTZType()),
)
RAW_ITEMS = _schema(("id", S), ("order_id", S), ("sku", S))

SCHEMAS = {
    "raw_aircraft": RAW_AIRCRAFT,
    "raw_components": RAW_COMPONENTS,
    "raw_telemetry": RAW_TELEMETRY,
    "raw_maintenance": RAW_MAINTENANCE,
    "raw_customers": RAW_CUSTOMERS,
    "raw_stores": RAW_STORES,
    "raw_products": RAW_PRODUCTS,
    "raw_supplies": RAW_SUPPLIES,
    "raw_orders": RAW_ORDERS,
    "raw_items": RAW_ITEMS,
}

FLEET_TABLES = ("raw_aircraft", "raw_components", "raw_telemetry")
RETAIL_TABLES = ("raw_customers", "raw_stores", "raw_products", "raw_supplies", "raw_orders", "raw_items")
