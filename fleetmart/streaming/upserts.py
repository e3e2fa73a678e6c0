"""Key-based merges that keep the trend and retail marts equal to a full rebuild as batches arrive.

State lives in published tables, kept in buckets by key (``fleetmart.sources.sinks``):
a merge writes new versions of the buckets that hold changed keys and swaps them in
together, so its cost follows the batch, and a merge that fails midway leaves the
previous state. Recomputed are the buckets that hold components with new readings
for the trends, and the customers with new orders or lines for the retail marts.
Merging a batch that was already merged finds no new keys and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmart.jobs.common import spread
from fleetmart.plans import retail as rt
from fleetmart.plans import telemetry as tel
from fleetmart.plans import trends as tr
from fleetmart.sources import Publication
from fleetmart.sources.sinks import bucket_count, bucket_of, read_buckets

TRENDS = "sensor_trends"
ITEMS, ORDERS_MART, CUSTOMERS_MART = "upsert_stg_order_items", "orders", "customers"
#: Buckets of a new state; an existing one keeps its number.
BUCKETS = 64


def _buckets(df: DataFrame, key: str, count: int) -> set[int]:
    """The buckets that hold the keys of ``df``, at most ``count``."""
    return {r[0] for r in df.select(bucket_of(key, count)).distinct().collect()}


def merge_trends_batch(spark: SparkSession, state: str, raw_batch: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Merge one batch of raw readings into the trends table by reading_id; returns the new table."""
    count, key = bucket_count(spark, state, TRENDS) or buckets, "component_id"
    incoming = tel.accepted_readings(spread(raw_batch)).drop("flight_hours_at_reading").checkpoint(eager=True)
    schema = tr.sensor_trends(incoming.limit(0)).schema
    # Copies of a reading name the same component, so they are in the same bucket.
    known = read_buckets(spark, state, TRENDS, schema, _buckets(incoming, key, count))
    changed = _buckets(incoming.select(key, "reading_id").join(known.select("reading_id"), "reading_id", "left_anti"), key, count)
    if changed:
        # The trends hold all columns that they are made from, and drop repeats.
        stored = read_buckets(spark, state, TRENDS, schema, changed).select(*incoming.columns)
        merged = stored.unionByName(incoming.where(bucket_of(key, count).isin(changed)))
        update = Publication(spark, state)
        update.write_buckets(TRENDS, tr.sensor_trends(merged), key, count, changed)
        update.commit()
    return read_buckets(spark, state, TRENDS, schema)


def _null_safe(df: DataFrame, keys: DataFrame, col: str, how: str) -> DataFrame:
    k = keys.select(keys[col].alias("_key"))
    return df.join(k, df[col].eqNullSafe(k["_key"]), how)


def merge_retail_batch(
    spark: SparkSession, state: str, orders_batch: DataFrame, items_batch: DataFrame,
    raw_customers: DataFrame, raw_products: DataFrame, raw_supplies: DataFrame, buckets: int = BUCKETS,
) -> DataFrame:
    """Merge a batch of raw orders and lines; renumber the touched customers' orders; returns customers.

    Both marts are kept by customer, lines by order. The orders mart holds all columns of
    the staged orders, so these are not stored beside it.
    """
    count = bucket_count(spark, state, CUSTOMERS_MART) or buckets
    orders_in, items_in = (df.checkpoint(eager=True) for df in (rt.stage_orders(orders_batch), rt.stage_order_items(items_batch)))
    products, supplies, customers = rt.stage_products(raw_products), rt.stage_supplies(raw_supplies), rt.stage_customers(raw_customers)

    def table(name: str, schema, only=None) -> DataFrame:
        return read_buckets(spark, state, name, schema, only)

    known_orders = table(ORDERS_MART, orders_in.schema, _buckets(orders_in, "customer_id", count))
    known_items = table(ITEMS, items_in.schema, _buckets(items_in, "order_id", count))
    new_orders = orders_in.join(known_orders.select("order_id"), "order_id", "left_anti").select(*orders_in.columns).checkpoint(eager=True)
    new_items = items_in.join(known_items.select("order_item_id"), "order_item_id", "left_anti").select(*items_in.columns).checkpoint(eager=True)
    if bucket_count(spark, state, CUSTOMERS_MART) and new_orders.isEmpty() and new_items.isEmpty():
        return read_buckets(spark, state, CUSTOMERS_MART, rt.customers_mart(customers, orders_in).schema)

    # New lines may belong to old orders, whose customers only the stored orders know.
    of_items = table(ORDERS_MART, orders_in.schema).select("order_id", "customer_id").join(new_items.select("order_id").distinct(), "order_id", "left_semi")
    touched = of_items.unionByName(new_orders.select("order_id", "customer_id")).select("customer_id").distinct().checkpoint(eager=True)
    changed = _buckets(touched, "customer_id", count)
    scope = _null_safe(table(ORDERS_MART, orders_in.schema, changed).unionByName(new_orders), touched, "customer_id", "left_semi")
    scope_items = table(ITEMS, items_in.schema).unionByName(new_items).join(scope.select("order_id"), "order_id", "left_semi")
    redone_orders = rt.orders_mart(scope, rt.order_items_mart(scope_items, scope, products, supplies)).checkpoint(eager=True)
    mart_schema = rt.customers_mart(customers.limit(0), redone_orders).schema

    update = Publication(spark, state)
    if in_items := _buckets(new_items, "order_id", count):
        update.write_buckets(ITEMS, table(ITEMS, items_in.schema, in_items).unionByName(new_items), "order_id", count, in_items)
    if changed:
        kept = _null_safe(table(ORDERS_MART, redone_orders.schema, changed), touched, "customer_id", "left_anti")
        update.write_buckets(ORDERS_MART, kept.unionByName(redone_orders), "customer_id", count, changed)
    if bucket_count(spark, state, CUSTOMERS_MART) is None:  # customers without orders have a row too
        update.write_buckets(CUSTOMERS_MART, rt.customers_mart(customers, redone_orders), "customer_id", count, range(count))
    elif changed:
        redone = rt.customers_mart(customers.join(touched, "customer_id", "left_semi"), redone_orders)
        kept = table(CUSTOMERS_MART, mart_schema, changed).join(touched, "customer_id", "left_anti")
        update.write_buckets(CUSTOMERS_MART, kept.unionByName(redone), "customer_id", count, changed)
    update.commit()
    return table(CUSTOMERS_MART, mart_schema)
