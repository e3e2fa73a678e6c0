"""Whole-pipeline jobs: ingest with quarantine, model builds with checks, exports and dimension marts.

Tables are published under the session workspace (``fleetmart.session.workspace``);
every rebuild writes new versions first and swaps them in afterwards, so a
failed run leaves the previous tables readable and unchanged.
"""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.jobs import fleet as fleet_jobs
from fleetmart.plans import checks, reliability as rel, retail as rt, telemetry as tel, trends as tr
from fleetmart.session import workspace
from fleetmart.sources import Publication, publish_tables, publish_view, read_published, read_raw, write_csv

QUARANTINE = "telemetry_quarantine"
#: Dimension marts and the staging models that they hold unchanged.
DIMENSIONS = {"locations": "stg_locations", "products": "stg_products", "supplies": "stg_supplies"}


def _tables(spark: SparkSession) -> str:
    return workspace(spark, "tables")


def _counts(parts: list[tuple[str, DataFrame]], label: str) -> DataFrame:
    out = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def ingest_telemetry(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Read raw readings with the declared schema, quarantine bad rows, publish the staged table.

    Rows are validated once; the staged readings (one per exact repeat group,
    partitioned by reading date) and the quarantined rows with their reason
    are both written before either table is swapped in. Returns the published
    staged readings.
    """
    raw = read_raw(spark, root, "raw_telemetry", fmt)
    validated = tel.validate_readings(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        staged = tel.collapse_repeats(tel.typed_readings(validated)).withColumn(
            "reading_date", F.to_date("reading_timestamp"))
        publish_tables({"stg_telemetry": tel.by_day(staged), QUARANTINE: tel.quarantined(validated)}, _tables(spark),
                       partition_by={"stg_telemetry": ["reading_date"]})
    finally:
        validated.unpersist()
    return read_staged(spark)


def read_staged(spark: SparkSession) -> DataFrame:
    """The published staged readings; filters on ``reading_date`` prune its day partitions."""
    return read_published(spark, _tables(spark), "stg_telemetry").select(*tel.STAGED_COLUMNS)


def build_fleet_models(spark: SparkSession, root: str) -> DataFrame:
    """Stage and trend views, the funnel, survival and experiment marts as tables, then the fleet checks.

    Accepted readings are parsed once and checkpointed to the shared folder;
    every view and mart derives from that copy.
    """
    accepted = fleet_jobs.accepted(spark, root).checkpoint(eager=True)
    staged = tel.collapse_repeats(accepted)
    aircraft = tel.stage_aircraft(read_raw(spark, root, "raw_aircraft"))
    components = tel.stage_components(read_raw(spark, root, "raw_components"))
    views = {
        "stg_telemetry": staged, "stg_aircraft": aircraft, "stg_components": components,
        "int_sensor_trends": tr.sensor_trends(accepted),
    }
    for name, df in views.items():
        publish_view(df, name)
    tables = _tables(spark)
    marts = {
        "mart_degradation_funnel": rel.degradation_funnel(accepted),
        "mart_component_survival": rel.component_survival(components, accepted),
        "mart_maintenance_experiment": rel.maintenance_experiment(staged, components),
    }
    models = checks.Models({n: (lambda n=n: spark.table(n)) for n in views})
    publish_tables(marts | {"fleet_check_report": checks.check_suite(spark, models)}, tables)
    for name in marts:
        publish_view(read_published(spark, tables, name), name)
    parts = [(n, spark.table(n)) for n in [*views, *marts]]
    return _counts(parts, "model")


def _retail_staging(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "stg_customers": rt.stage_customers(read_raw(spark, root, "raw_customers")),
        "stg_locations": rt.stage_locations(read_raw(spark, root, "raw_stores")),
        "stg_orders": rt.stage_orders(read_raw(spark, root, "raw_orders")),
        "stg_order_items": rt.stage_order_items(read_raw(spark, root, "raw_items")),
        "stg_products": rt.stage_products(read_raw(spark, root, "raw_products")),
        "stg_supplies": rt.stage_supplies(read_raw(spark, root, "raw_supplies")),
    }


def build_retail_models(spark: SparkSession, root: str) -> DataFrame:
    """Six staging views; order_items, orders, customers and the dimension marts as tables; retail checks."""
    views = _retail_staging(spark, root)
    for name, df in views.items():
        publish_view(df, name)
    v = {n: spark.table(n) for n in views}
    tables = _tables(spark)
    items = rt.order_items_mart(v["stg_order_items"], v["stg_orders"], v["stg_products"], v["stg_supplies"])
    new = Publication(spark, tables)
    marts = {"order_items": new.write("order_items", items)}
    marts["orders"] = new.write("orders", rt.orders_mart(v["stg_orders"], marts["order_items"]))
    marts["customers"] = new.write("customers", rt.customers_mart(v["stg_customers"], marts["orders"]))
    for name, source in DIMENSIONS.items():
        marts[name] = new.write(name, v[source])
    for name, df in marts.items():
        publish_view(df, name)
    models = [*views, "order_items", "orders", "customers"]
    new.write("retail_check_report", checks.check_suite(spark, checks.Models({n: (lambda n=n: spark.table(n)) for n in models})))
    new.commit()
    parts = [(n, spark.table(n)) for n in [*views, *marts]]
    return _counts(parts, "model")


#: How component types degrade, from three fleet models.
DEGRADATION_BY_TYPE_SQL = """
WITH alerted AS (SELECT component_type, avg(CASE WHEN censored = 0 THEN 1D ELSE 0D END) AS alerted_share
                 FROM mart_component_survival GROUP BY component_type),
     severity AS (SELECT component_type, avg(alert_severity_score) AS avg_severity FROM int_sensor_trends GROUP BY component_type)
SELECT component_type, critical_count AS critical_components, alerted_share, avg_severity
FROM mart_degradation_funnel LEFT JOIN alerted USING (component_type) LEFT JOIN severity USING (component_type)
"""


def sql_over_models(spark: SparkSession, root: str, statement: str = DEGRADATION_BY_TYPE_SQL) -> DataFrame:
    """Build all fleet and retail models and run one SELECT over them by name."""
    build_fleet_models(spark, root)
    build_retail_models(spark, root)
    return spark.sql(statement)


def publish_dimension_marts(spark: SparkSession, root: str) -> DataFrame:
    """Locations, products and supplies published as tables, unchanged from staging."""
    staging = _retail_staging(spark, root)
    tables = _tables(spark)
    publish_tables({mart: staging[stg] for mart, stg in DIMENSIONS.items()}, tables)
    return _counts([(m, read_published(spark, tables, m)) for m in DIMENSIONS], "mart")


def export_fleet_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Write the health, funnel, survival, cost, experiment and risk tables as header CSV folders.

    Each export replaces the earlier one whole. Returns the data rows of each
    export, counted from the written files.
    """
    accepted = fleet_jobs.accepted(spark, root).checkpoint(eager=True)
    staged = tel.collapse_repeats(accepted)
    components = tel.stage_components(read_raw(spark, root, "raw_components"))
    exports = {
        "fleet_health": rel.fleet_health(staged),
        "degradation_funnel": rel.degradation_funnel(accepted),
        "component_survival": rel.component_survival(components, accepted),
        "maintenance_costs": rel.maintenance_costs(staged),
        "maintenance_experiment": rel.maintenance_experiment(staged, components),
        "high_risk_components": rel.high_risk_components(staged),
    }
    folder = workspace(spark, "exports")
    for name, df in exports.items():
        write_csv(df, posixpath.join(folder, name))
    parts = [(n, spark.read.option("header", True).csv(posixpath.join(folder, n))) for n in exports]
    return _counts(parts, "export")
