"""Data-quality and profiling jobs over the raw tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmart.jobs import fleet, retail
from fleetmart.jobs.common import accepted, publish_result, raw
from fleetmart.plans.telemetry import collapse_repeats
from fleetmart.plans.trends import sensor_trends
from fleetmart.plans import checks
from fleetmart.sources.schemas import FLEET_TABLES, RETAIL_TABLES

MODEL_JOBS = {
    "stg_telemetry": fleet.stage_telemetry, "stg_aircraft": fleet.stage_aircraft,
    "stg_components": fleet.stage_components, "int_sensor_trends": fleet.trends_of,
    "stg_customers": retail.stage_customers, "stg_locations": retail.stage_locations,
    "stg_order_items": retail.stage_order_items, "stg_orders": retail.stage_orders,
    "stg_products": retail.stage_products, "stg_supplies": retail.stage_supplies,
    "customers": retail.customers_of, "order_items": retail.order_items_of, "orders": retail.orders_of,
}


def models(spark: SparkSession, root: str, names=None) -> checks.Models:
    """Lazily built models; the two telemetry models share one parse of the raw readings.

    The accepted readings are checkpointed to the shared folder the first time
    a telemetry model is needed, so the several checks on them do not re-parse
    the JSON envelopes; the line, order and customer marts likewise.
    """
    wanted = names or MODEL_JOBS.keys()
    shared: dict[str, DataFrame] = {}

    def readings() -> DataFrame:
        if "accepted" not in shared:
            shared["accepted"] = accepted(spark, root).checkpoint(eager=True)
        return shared["accepted"]

    builders = {n: (lambda job=MODEL_JOBS[n]: job(spark, root)) for n in wanted}
    # Marts read by several checks are built once and checkpointed for all of them.
    for mart in ("order_items", "orders", "customers"):
        if mart in builders:
            builders[mart] = (lambda job=MODEL_JOBS[mart]: job(spark, root).checkpoint(eager=True))
    if "stg_telemetry" in builders:
        builders["stg_telemetry"] = lambda: collapse_repeats(readings())
    if "int_sensor_trends" in builders:
        builders["int_sensor_trends"] = lambda: sensor_trends(readings())
    return checks.Models(builders)


def unique_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return checks.unique_key_violations(models(spark, root))


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    return checks.not_null_violations(models(spark, root))


def accepted_values_violations(spark: SparkSession, root: str) -> DataFrame:
    return checks.accepted_values_violations(models(spark, root))


def relationship_violations(spark: SparkSession, root: str) -> DataFrame:
    return checks.relationship_violations(models(spark, root))


def money_invariant_violations(spark: SparkSession, root: str) -> DataFrame:
    return checks.money_invariant_violations(models(spark, root))


def check_suite(spark: SparkSession, root: str) -> DataFrame:
    """One failure count per declared check, published as the ``check_report`` table.

    Every check runs whatever the others find; a failing check is a row, not an error.
    """
    return publish_result(spark, "check_report", checks.check_suite(spark, models(spark, root)))


def missing_cells_profile(spark: SparkSession, root: str) -> DataFrame:
    return checks.missing_cells_profile({name: raw(spark, root, name) for name in FLEET_TABLES + RETAIL_TABLES})


def category_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return checks.category_frequencies({n: raw(spark, root, n) for n in ("raw_aircraft", "raw_components", "raw_telemetry")})


def source_profile(spark: SparkSession, root: str) -> DataFrame:
    return checks.source_profile(spark, raw(spark, root, "raw_aircraft"), raw(spark, root, "raw_components"),
                                 raw(spark, root, "raw_telemetry"))
