"""Sales over time: monthly sales of each store, how cohorts of new customers come back, and the supplies that stores will need."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.functions import diff_months, safe_ratio
from fleetmart.operators.aggregates import attach_one_row


def _month(day: str) -> Column:
    return F.trunc(day, "month")


def store_monthly_sales(locations: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, customers, revenue, supply cost, profit and growth per store and month, months without orders included.

    ``orders`` are rows of the order mart; those without a known store or a date are left out.
    """
    dated = orders.where(F.col("order_date").isNotNull()).join(locations.select("location_id"), "location_id", "left_semi").withColumn(
        "month", _month("order_date"))
    sums = dated.groupBy("location_id", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers"),
        F.sum("subtotal").alias("revenue"), F.sum("order_cost").alias("supply_cost"))
    span = dated.agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    grid = attach_one_row(locations.select("location_id", "location_name"), span).select(
        "location_id", "location_name", F.explode(F.sequence("_first", "_last", F.expr("interval 1 month"))).alias("month"))
    amounts = {"orders": "bigint", "customers": "bigint", "revenue": "decimal(26,2)", "supply_cost": "decimal(38,2)"}
    full = grid.join(sums, ["location_id", "month"], "left").select(
        "location_id", "location_name", "month", *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in amounts.items()])
    before = F.lag("revenue").over(Window.partitionBy("location_id").orderBy("month"))
    return full.select("*", (F.col("revenue") - F.col("supply_cost")).cast("decimal(38,2)").alias("gross_profit"),
                       safe_ratio(F.col("revenue") - before, before).alias("growth"))


def customer_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month of first order and month since: how many of the cohort order again, and what they spend.

    Orders of unknown customers and orders without a date are left out.
    """
    active = (orders.where(F.col("order_date").isNotNull()).join(customers.select("customer_id"), "customer_id", "left_semi")
              .groupBy("customer_id", _month("order_date").alias("month")).agg(F.sum("subtotal").alias("revenue")))
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sums = active.join(first, "customer_id").groupBy(
        "cohort_month", diff_months(F.col("cohort_month"), F.col("month")).cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = attach_one_row(sizes, active.agg(F.max("month").alias("_last"))).select(
        "cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), diff_months(F.col("cohort_month"), F.col("_last")).cast("int"))).alias("months_since"))
    return grid.join(sums, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
        (F.coalesce("active_customers", F.lit(0)) / F.col("cohort_size")).alias("retention"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(26,2)").alias("revenue"))


def supply_demand_forecast(locations: DataFrame, supplies: DataFrame, orders: DataFrame, items: DataFrame,
                           cutoff: dt.date = dt.date(2024, 12, 1), horizon: int = 28, recent: int = 182) -> DataFrame:
    """Per store and supply: the units used in ``horizon`` days from ``cutoff`` on, and the forecast of them from earlier sales.

    A line uses one unit of each supply of its product. The forecast is what the store used in the
    ``recent`` days before the cutoff, times the season: how all sales of the horizon a year ago compared
    with those of the recent days before it. 52 weeks make that year, so weekdays match. Sales that
    don't reach back that far, or were none then, count as even over the year.
    """
    start, year = F.lit(cutoff), 364
    from_cutoff = F.datediff("order_date", start)
    periods = {"used": (0, horizon), "recent": (-recent, 0), "season": (-year, horizon - year), "before": (-year - recent, -year)}
    if horizon > year:
        raise ValueError("the horizon may be 364 days at most")
    dated = orders.select("order_id", "location_id", from_cutoff.alias("_day")).where(F.col("_day") < horizon)
    reached = dated.agg((F.min("_day") <= -year - recent).alias("_reached"))
    known = dated.where(F.col("_day") >= -year - recent).join(locations.select("location_id").distinct(), "location_id", "left_semi")
    inside = lambda first, end: F.count(F.when((F.col("_day") >= first) & (F.col("_day") < end), 1))
    # One row per store and product; everything after this line is small.
    sold = items.select("order_id", "product_id").join(known, "order_id").groupBy("location_id", "product_id").agg(
        *[inside(*days).alias(name) for name, days in periods.items()]).checkpoint(eager=True)
    even = F.lit(horizon / recent)
    season = attach_one_row(sold.agg(F.sum("season").alias("season"), F.sum("before").alias("before")), reached).select(
        F.when(F.col("_reached") & (F.col("season") > 0) & (F.col("before") > 0), F.col("season") / F.col("before")).otherwise(even).alias("_season"))
    recipes = supplies.select("supply_id", "product_id").distinct()
    units = sold.join(recipes, "product_id").groupBy("location_id", "supply_id").agg(F.sum("used").alias("used"), F.sum("recent").alias("recent"))
    catalogue = recipes.agg(F.collect_set("supply_id").alias("_supplies"))
    grid = attach_one_row(locations.select("location_id").distinct(), catalogue).select("location_id", F.explode("_supplies").alias("supply_id"))
    return attach_one_row(grid.join(units, ["location_id", "supply_id"], "left"), season).select(
        "location_id", "supply_id", F.coalesce("used", F.lit(0)).cast("bigint").alias("used_quantity"),
        (F.coalesce("recent", F.lit(0)) * F.col("_season")).alias("forecast_quantity"))
