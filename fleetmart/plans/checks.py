"""The 38 declared checks over the fleet and retail models, and source profiling.

Models are built lazily; each check selects only the columns it needs, so
Catalyst prunes everything else (for example the trend windows when only the
reading id of the trends model is checked).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.operators import quality as q
from fleetmart.operators.aggregates import ranked_frequencies
from fleetmart.functions import parse_iso_timestamp

# (model, column) pairs declared unique; each is also declared not NULL.
UNIQUE_COLUMNS = (
    ("stg_telemetry", "reading_id"), ("stg_aircraft", "aircraft_id"), ("stg_components", "component_id"),
    ("int_sensor_trends", "reading_id"), ("stg_customers", "customer_id"), ("stg_locations", "location_id"),
    ("stg_order_items", "order_item_id"), ("stg_orders", "order_id"), ("stg_products", "product_id"),
    ("stg_supplies", "supply_uuid"), ("customers", "customer_id"), ("order_items", "order_item_id"),
    ("orders", "order_id"),
)
# Further columns declared not NULL.
EXTRA_NOT_NULL = (("stg_telemetry", "alert_severity_score"), ("stg_order_items", "order_id"))
# Accepted value lists.
ACCEPTED_VALUES = (
    ("stg_telemetry", "status", ("NORMAL", "ADVISORY", "WARNING", "CRITICAL")),
    ("customers", "customer_type", ("new", "returning")),
)
# (child model, child column, parent model, parent column).
RELATIONSHIPS = (
    ("stg_components", "aircraft_id", "stg_aircraft", "aircraft_id"),
    ("stg_order_items", "order_id", "stg_orders", "order_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("orders", "customer_id", "stg_customers", "customer_id"),
)
# (model, equality text, key column, left side, right side).
MONEY_INVARIANTS = (
    ("stg_orders", "order_total - tax_paid = subtotal", "order_id", "order_total - tax_paid", "subtotal"),
    ("orders", "order_items_subtotal = subtotal", "order_id", "order_items_subtotal", "subtotal"),
    ("orders", "order_total = subtotal + tax_paid", "order_id", "order_total", "subtotal + tax_paid"),
    ("customers", "lifetime_spend_pretax + lifetime_tax_paid = lifetime_spend", "customer_id",
     "lifetime_spend_pretax + lifetime_tax_paid", "lifetime_spend"),
)

FLEET_MODELS = ("stg_telemetry", "stg_aircraft", "stg_components", "int_sensor_trends")


class Models:
    """Lazily built models by name; ``builders`` maps a model name to a zero-argument builder."""

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def names(self):
        return self._builders.keys()


def _key(df: DataFrame) -> str:
    return df.columns[0]


def _wanted(models: Models, model: str) -> bool:
    return model in models.names()


def unique_key_violations(models: Models) -> DataFrame:
    return q.all_unique_violations([(models[m], m, c) for m, c in UNIQUE_COLUMNS if _wanted(models, m)])


def not_null_violations(models: Models) -> DataFrame:
    parts = []
    for m, c in UNIQUE_COLUMNS + EXTRA_NOT_NULL:
        if _wanted(models, m):
            df = models[m]
            key = _key(df)
            parts.append(q.not_null_violations(df.select(*dict.fromkeys([key, c])), m, c, key))
    return _union(parts)


def accepted_values_violations(models: Models) -> DataFrame:
    return _union([q.accepted_values_violations(models[m].select(c), m, c, vals)
                   for m, c, vals in ACCEPTED_VALUES if _wanted(models, m)])


def relationship_violations(models: Models) -> DataFrame:
    return _union([q.relationship_violations(models[cm].select(cc), cm, cc, models[pm].select(pc), pc)
                   for cm, cc, pm, pc in RELATIONSHIPS if _wanted(models, cm) and _wanted(models, pm)])


def money_invariant_violations(models: Models) -> DataFrame:
    return _union([q.expression_violations(models[m], f"{m}: {text}", key, F.expr(lhs), F.expr(rhs))
                   for m, text, key, lhs, rhs in MONEY_INVARIANTS if _wanted(models, m)])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def declared_checks(models: Models) -> list[tuple[str, str, str]]:
    """(kind, model, target) of every declared check whose model is available."""
    checks = [("unique", m, c) for m, c in UNIQUE_COLUMNS]
    checks += [("not_null", m, c) for m, c in UNIQUE_COLUMNS + EXTRA_NOT_NULL]
    checks += [("accepted_values", m, c) for m, c, _ in ACCEPTED_VALUES]
    checks += [("relationships", cm, cc) for cm, cc, pm, _ in RELATIONSHIPS if _wanted(models, pm)]
    checks += [("expression", m, text) for m, text, *_ in MONEY_INVARIANTS]
    return [c for c in checks if _wanted(models, c[1])]


def _row_checks(models: Models, model: str) -> DataFrame:
    """Failures of all checks of one model on keys, NULLs and equalities, from one scan of it.

    Rows are counted per key, which shows repeated keys, and the counts are added up.
    """
    df, key = models[model], next(c for m, c in UNIQUE_COLUMNS if m == model)
    counts = {("not_null", c): F.col(c).isNull() for m, c in UNIQUE_COLUMNS + EXTRA_NOT_NULL if m == model}
    counts |= {("expression", text): q.differ(F.expr(lhs), F.expr(rhs)) for m, text, _, lhs, rhs in MONEY_INVARIANTS if m == model}
    per_key = df.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_n"), *[F.count_if(bad).alias(f"_{i}") for i, bad in enumerate(counts.values())])
    total = per_key.agg(F.count_if((F.col("_n") > 1) & F.col("_key").isNotNull()).alias("_unique"), *[F.sum(f"_{i}").alias(f"_{i}") for i in range(len(counts))])
    facts = [("unique", key, "_unique"), *((kind, target, f"_{i}") for i, (kind, target) in enumerate(counts))]
    return total.select(F.explode(F.array(*[F.struct(
        F.lit(kind).alias("kind"), F.lit(model).alias("model"), F.lit(target).alias("target"), F.col(c).alias("failures")) for kind, target, c in facts])).alias("f")).select("f.*")


def check_suite(spark: SparkSession, models: Models) -> DataFrame:
    """One row per declared check: kind, model, target, failures, passed (every check listed)."""
    parts = [_row_checks(models, m) for m in dict.fromkeys(m for m, _ in UNIQUE_COLUMNS) if _wanted(models, m)]
    found = {"accepted_values": (accepted_values_violations, F.count("*"), [m for m, *_ in ACCEPTED_VALUES if _wanted(models, m)]),
             "relationships": (relationship_violations, F.sum("occurrences"), [c for c, _, p, _ in RELATIONSHIPS if _wanted(models, c) and _wanted(models, p)])}
    for kind, (violations, failures, present) in found.items():
        if present:
            parts.append(violations(models).groupBy(F.lit(kind).alias("kind"), "model", F.col("column_name").alias("target")).agg(failures.alias("failures")))
    declared = spark.createDataFrame(declared_checks(models), "kind string, model string, target string")
    return declared.join(_union(parts), ["kind", "model", "target"], "left").select(
        "kind", "model", "target", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
        (F.coalesce("failures", F.lit(0)) == 0).alias("passed"))


def missing_cells_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL cells per table and column, plus a '*' total per table."""
    return _union([q.missing_cells(df, name) for name, df in tables.items()])


def category_frequencies(tables: dict[str, DataFrame]) -> DataFrame:
    """Ranked frequencies of the fleet's categorical columns."""
    profiled = (("raw_aircraft", "model"), ("raw_aircraft", "maintenance_protocol"), ("raw_aircraft", "operator"),
                ("raw_components", "component_type"), ("raw_components", "maintenance_protocol"),
                ("raw_telemetry", "status"), ("raw_telemetry", "component_type"))
    parts = [ranked_frequencies(tables[t].select(c), c).select(
        F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "frequency", "rank")
        for t, c in profiled]
    return _union(parts)


def _fact(df: DataFrame, source: str, measure: str, item, value) -> DataFrame:
    return df.select(F.lit(source).alias("source"), F.lit(measure).alias("measure"),
                     (item if item is not None else F.lit(None).cast("string")).alias("item"),
                     value.cast("string").alias("value"))


def _timestamp_text(ts):
    micros = F.date_format(ts, "SSSSSS")
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
                    F.when(micros != "000000", F.concat(F.lit("."), micros)).otherwise(F.lit("")))


def source_profile(spark: SparkSession, aircraft: DataFrame, components: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Facts about the three fleet sources as (source, measure, item, value) text rows."""
    parts = []
    for name, df in (("raw_aircraft", aircraft), ("raw_components", components), ("raw_telemetry", telemetry)):
        parts.append(_fact(df.agg(F.count(F.lit(1)).alias("n")), name, "rows", None, F.col("n")))
    for name, df, col in (("raw_aircraft", aircraft, "model"), ("raw_aircraft", aircraft, "maintenance_protocol"),
                          ("raw_components", components, "component_type"), ("raw_telemetry", telemetry, "status")):
        counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        parts.append(_fact(counts, name, col, F.col(col), F.col("n")))
    missing = q.missing_cells(aircraft, "raw_aircraft").where(F.col("column_name") == "*")
    parts.append(_fact(missing, "raw_aircraft", "missing_cells", None, F.col("missing")))
    orphans = components.select("aircraft_id").join(aircraft.select("aircraft_id"), "aircraft_id", "left_anti")
    linked = orphans.agg(F.count(F.lit(1)).alias("n"))
    parts.append(_fact(linked, "raw_components", "linked_to_aircraft", None,
                       F.when(F.col("n") == 0, "true").otherwise("false")))
    columns = spark.createDataFrame([(c, i + 1) for i, c in enumerate(telemetry.columns)], "c string, i int")
    parts.append(_fact(columns, "raw_telemetry", "column", F.col("c"), F.col("i")))
    ts = parse_iso_timestamp(F.col("timestamp"))
    span = telemetry.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi"))
    parts.append(_fact(span, "raw_telemetry", "first_timestamp", None, _timestamp_text(F.col("lo"))))
    parts.append(_fact(span, "raw_telemetry", "last_timestamp", None, _timestamp_text(F.col("hi"))))
    return _union(parts)
