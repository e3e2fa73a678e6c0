"""Retail jobs over the raw customer, store, product, supply, order and line tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmart.jobs.common import publish_result, raw
from fleetmart.plans import retail as rt
from fleetmart.plans import sales


def stage_customers(spark: SparkSession, root: str) -> DataFrame:
    return rt.stage_customers(raw(spark, root, "raw_customers"))


def stage_locations(spark: SparkSession, root: str) -> DataFrame:
    return rt.stage_locations(raw(spark, root, "raw_stores"))


def stage_orders(spark: SparkSession, root: str) -> DataFrame:
    return rt.stage_orders(raw(spark, root, "raw_orders"))


def stage_order_items(spark: SparkSession, root: str) -> DataFrame:
    return rt.stage_order_items(raw(spark, root, "raw_items"))


def stage_products(spark: SparkSession, root: str) -> DataFrame:
    return rt.stage_products(raw(spark, root, "raw_products"))


def stage_supplies(spark: SparkSession, root: str) -> DataFrame:
    return rt.stage_supplies(raw(spark, root, "raw_supplies"))


def order_items_of(spark: SparkSession, root: str) -> DataFrame:
    return rt.order_items_mart(stage_order_items(spark, root), stage_orders(spark, root),
                               stage_products(spark, root), stage_supplies(spark, root))


def orders_of(spark: SparkSession, root: str) -> DataFrame:
    return rt.orders_mart(stage_orders(spark, root), order_items_of(spark, root))


def customers_of(spark: SparkSession, root: str) -> DataFrame:
    return rt.customers_mart(stage_customers(spark, root), orders_of(spark, root))


def store_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.store_monthly_sales(stage_locations(spark, root), orders_of(spark, root).checkpoint(eager=True))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_cohort_retention(stage_customers(spark, root), stage_orders(spark, root))


def supply_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return sales.supply_demand_forecast(stage_locations(spark, root), stage_supplies(spark, root),
                                        stage_orders(spark, root), stage_order_items(spark, root))


def order_items_mart(spark: SparkSession, root: str) -> DataFrame:
    """The order-line mart, published as the ``order_items`` table."""
    return publish_result(spark, "order_items", order_items_of(spark, root))


def orders_mart(spark: SparkSession, root: str) -> DataFrame:
    """The order mart, published as the ``orders`` table."""
    return publish_result(spark, "orders", orders_of(spark, root))


def customers_mart(spark: SparkSession, root: str) -> DataFrame:
    """The customer mart, published as the ``customers`` table."""
    return publish_result(spark, "customers", customers_of(spark, root))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, over views named after the raw tables).

STAGE_CUSTOMERS_SQL = "SELECT id AS customer_id, name AS customer_name FROM raw_customers"

STAGE_LOCATIONS_SQL = """
SELECT id AS location_id, name AS location_name, tax_rate, CAST(opened_at AS DATE) AS opened_date FROM raw_stores
"""

STAGE_ORDERS_SQL = """
SELECT id AS order_id, store_id AS location_id, customer AS customer_id, subtotal AS subtotal_cents,
  tax_paid AS tax_paid_cents, order_total AS order_total_cents,
  CAST(subtotal AS DECIMAL(18, 0)) / 100 AS subtotal, CAST(tax_paid AS DECIMAL(18, 0)) / 100 AS tax_paid,
  CAST(order_total AS DECIMAL(18, 0)) / 100 AS order_total, CAST(ordered_at AS DATE) AS order_date
FROM (SELECT DISTINCT * FROM raw_orders)
"""

STAGE_ORDER_ITEMS_SQL = """
SELECT DISTINCT id AS order_item_id, order_id, sku AS product_id FROM raw_items
"""

STAGE_PRODUCTS_SQL = """
SELECT sku AS product_id, name AS product_name, type AS product_type, description AS product_description,
  CAST(price AS DECIMAL(18, 0)) / 100 AS product_price,
  coalesce(type = 'jaffle', false) AS is_food_item, coalesce(type = 'beverage', false) AS is_drink_item
FROM raw_products
"""

STAGE_SUPPLIES_SQL = """
SELECT md5(coalesce(CAST(id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(CAST(sku AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS supply_uuid,
  id AS supply_id, sku AS product_id, name AS supply_name, CAST(cost AS DECIMAL(18, 0)) / 100 AS supply_cost,
  perishable AS is_perishable_supply
FROM raw_supplies
"""

ORDER_ITEMS_MART_SQL = f"""
WITH i AS ({STAGE_ORDER_ITEMS_SQL}), o AS ({STAGE_ORDERS_SQL}), p AS ({STAGE_PRODUCTS_SQL}),
s AS (SELECT product_id, sum(supply_cost) AS supply_cost FROM ({STAGE_SUPPLIES_SQL}) GROUP BY 1)
SELECT i.order_item_id, i.order_id, i.product_id, o.order_date, p.product_name, p.product_price,
  p.is_food_item, p.is_drink_item, s.supply_cost
FROM i LEFT JOIN o ON i.order_id = o.order_id LEFT JOIN p ON i.product_id = p.product_id
LEFT JOIN s ON i.product_id = s.product_id
"""

ORDERS_MART_SQL = f"""
WITH o AS ({STAGE_ORDERS_SQL}), li AS (
  SELECT order_id, sum(supply_cost) AS order_cost, sum(product_price) AS order_items_subtotal,
    count(*) FILTER (WHERE is_food_item) AS count_food_items,
    count(*) FILTER (WHERE is_drink_item) AS count_drink_items, count(*) AS count_order_items
  FROM ({ORDER_ITEMS_MART_SQL}) GROUP BY 1)
SELECT o.*, li.order_cost, li.order_items_subtotal, li.count_food_items, li.count_drink_items,
  li.count_order_items, li.count_food_items > 0 AS is_food_order, li.count_drink_items > 0 AS is_drink_order,
  CAST(row_number() OVER (PARTITION BY o.customer_id ORDER BY o.order_date ASC NULLS LAST, o.order_id) AS INTEGER)
    AS customer_order_number
FROM o LEFT JOIN li ON o.order_id = li.order_id
"""

CUSTOMERS_MART_SQL = f"""
WITH c AS ({STAGE_CUSTOMERS_SQL}), agg AS (
  SELECT customer_id, count(DISTINCT order_id) AS count_lifetime_orders, min(order_date) AS first_order_date,
    max(order_date) AS last_order_date, sum(subtotal) AS lifetime_spend_pretax,
    sum(tax_paid) AS lifetime_tax_paid, sum(order_total) AS lifetime_spend
  FROM ({ORDERS_MART_SQL}) GROUP BY 1)
SELECT c.customer_id, c.customer_name, agg.count_lifetime_orders, agg.first_order_date, agg.last_order_date,
  agg.lifetime_spend_pretax, agg.lifetime_tax_paid, agg.lifetime_spend,
  CASE WHEN agg.count_lifetime_orders > 1 THEN 'returning' ELSE 'new' END AS customer_type
FROM c LEFT JOIN agg ON c.customer_id = agg.customer_id
"""
