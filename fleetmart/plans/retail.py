"""Restaurant retail models: staging of six sources, then line, order and customer marts.

Money arrives as integer cents and becomes exact two-place decimals. Line
facts are aggregated per order before they meet the orders, and orders per
customer before they meet the customers, so no join fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions import cents_to_dollars, flag_equals, surrogate_key
from fleetmart.operators.windows import sequence_number

STAGED_ORDER_COLUMNS = ("order_id", "location_id", "customer_id", "subtotal_cents", "tax_paid_cents",
                        "order_total_cents", "subtotal", "tax_paid", "order_total", "order_date")


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))


def stage_locations(raw_stores: DataFrame) -> DataFrame:
    """Store locations; the opening time is truncated (never rounded) to its date."""
    return raw_stores.select(
        F.col("id").alias("location_id"), F.col("name").alias("location_name"), "tax_rate",
        F.to_date("opened_at").alias("opened_date"))


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders with keys renamed, amounts in cents and dollars, and the order date; repeats collapsed."""
    once = raw_orders.dropDuplicates(["id"])
    return once.select(
        F.col("id").alias("order_id"), F.col("store_id").alias("location_id"), F.col("customer").alias("customer_id"),
        F.col("subtotal").alias("subtotal_cents"), F.col("tax_paid").alias("tax_paid_cents"),
        F.col("order_total").alias("order_total_cents"),
        cents_to_dollars(F.col("subtotal")).alias("subtotal"), cents_to_dollars(F.col("tax_paid")).alias("tax_paid"),
        cents_to_dollars(F.col("order_total")).alias("order_total"), F.to_date("ordered_at").alias("order_date"))


def stage_order_items(raw_items: DataFrame) -> DataFrame:
    """Order lines renamed; repeats collapsed, unknown orders and products kept."""
    return raw_items.dropDuplicates(["id"]).select(
        F.col("id").alias("order_item_id"), "order_id", F.col("sku").alias("product_id"))


def stage_products(raw_products: DataFrame) -> DataFrame:
    """Products with a dollar price and food / drink flags that are never NULL (case-sensitive)."""
    return raw_products.select(
        F.col("sku").alias("product_id"), F.col("name").alias("product_name"), F.col("type").alias("product_type"),
        F.col("description").alias("product_description"), cents_to_dollars(F.col("price")).alias("product_price"),
        flag_equals(F.col("type"), "jaffle").alias("is_food_item"),
        flag_equals(F.col("type"), "beverage").alias("is_drink_item"))


def stage_supplies(raw_supplies: DataFrame) -> DataFrame:
    """Supplies keyed by a hash of (id, sku), with a dollar cost and the perishable flag."""
    return raw_supplies.select(
        surrogate_key(F.col("id"), F.col("sku")).alias("supply_uuid"), F.col("id").alias("supply_id"),
        F.col("sku").alias("product_id"), F.col("name").alias("supply_name"),
        cents_to_dollars(F.col("cost")).alias("supply_cost"), F.col("perishable").alias("is_perishable_supply"))


def order_items_mart(items: DataFrame, orders: DataFrame, products: DataFrame, supplies: DataFrame) -> DataFrame:
    """Each line with its order date, product attributes and the product's summed supply cost.

    Supply costs are summed per product before the join, so a line is counted
    once however many supplies its product uses.
    """
    supply_cost = supplies.groupBy("product_id").agg(F.sum("supply_cost").alias("supply_cost"))
    order_dates = orders.select("order_id", "order_date")
    product_cols = products.select("product_id", "product_name", "product_price", "is_food_item", "is_drink_item")
    return (items.join(order_dates, "order_id", "left")
            .join(product_cols, "product_id", "left")
            .join(supply_cost, "product_id", "left")
            .select("order_item_id", "order_id", "product_id", "order_date", "product_name", "product_price",
                    "is_food_item", "is_drink_item", "supply_cost"))


def _order_number_chunk():
    # Orders are numbered by date (NULL dates last), so a day is a valid chunk.
    days = F.datediff(F.col("order_date"), F.lit("1970-01-01").cast("date"))
    return F.coalesce(days, F.lit(2 ** 31 - 1))


def orders_mart(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Each staged order with its line totals, counts, food / drink flags and customer order number."""
    per_order = order_items.groupBy("order_id").agg(
        F.sum("supply_cost").alias("order_cost"), F.sum("product_price").alias("order_items_subtotal"),
        F.count(F.when(F.col("is_food_item"), 1)).alias("count_food_items"),
        F.count(F.when(F.col("is_drink_item"), 1)).alias("count_drink_items"),
        F.count(F.lit(1)).alias("count_order_items"))
    joined = orders.join(per_order, "order_id", "left").select(
        *STAGED_ORDER_COLUMNS, "order_cost", "order_items_subtotal", "count_food_items", "count_drink_items",
        "count_order_items", (F.col("count_food_items") > 0).alias("is_food_order"),
        (F.col("count_drink_items") > 0).alias("is_drink_order"))
    order = [F.col("order_date").asc_nulls_last(), F.col("order_id").asc()]
    return sequence_number(joined, "customer_id", order, _order_number_chunk(), "customer_order_number")


def customers_mart(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each staged customer with lifetime order count, dates and spend; 'returning' above one order."""
    per_customer = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("count_lifetime_orders"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
        F.sum("subtotal").alias("lifetime_spend_pretax"), F.sum("tax_paid").alias("lifetime_tax_paid"),
        F.sum("order_total").alias("lifetime_spend"))
    joined = customers.join(per_customer, "customer_id", "left")
    return joined.select(
        "customer_id", "customer_name", "count_lifetime_orders", "first_order_date", "last_order_date",
        "lifetime_spend_pretax", "lifetime_tax_paid", "lifetime_spend",
        F.when(F.col("count_lifetime_orders") > 1, "returning").otherwise("new").alias("customer_type"))
