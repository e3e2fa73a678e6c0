"""Readings from raw JSON envelopes to staged, typed rows, and the registry lookups on them.

Each raw reading carries a ``properties`` JSON object with a ``sensor_readings``
object and five scalar fields. Staging rejects rows whose envelope or
timestamp is unusable, reads the envelope fields as text in one pass, casts
the ten sensor metrics to doubles and keeps one row per exact repeat group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions import json_fault, json_number, parse_iso_timestamp, text_fields

# Keys every envelope must hold (a JSON null value counts as present).
ENVELOPE_KEYS = ("sensor_readings", "alert_severity_score", "maintenance_protocol", "model", "operator", "base_location")

# The ten sensor metrics, two per component type, in staged column order.
SENSOR_METRICS = (
    "pressure_psi", "temp_c", "flow_rate_gph", "contamination_ppm", "vibration_hz",
    "temp_reading_c", "sensor_drift_pct", "oil_pressure_psi", "leakage_rate_ml_hr", "frequency_drift_hz",
)

# Metrics of each component type.
TYPE_METRICS = {
    "hydraulic_pump": ("pressure_psi", "temp_c"),
    "fuel_sensor": ("flow_rate_gph", "contamination_ppm"),
    "temperature_probe": ("temp_reading_c", "sensor_drift_pct"),
    "oil_pressure_valve": ("oil_pressure_psi", "leakage_rate_ml_hr"),
    "vibration_sensor": ("vibration_hz", "frequency_drift_hz"),
}

RAW_COLUMNS = ("reading_id", "component_id", "aircraft_id", "timestamp", "component_type", "status",
               "flight_hours_at_reading", "properties")

FLAT_COLUMNS = ("reading_id", "component_id", "aircraft_id", "timestamp", "component_type", "status",
                "flight_hours_at_reading", "sensor_readings", "alert_severity_score", "maintenance_protocol",
                "model", "operator", "base_location")

STAGED_COLUMNS = ("reading_id", "component_id", "aircraft_id", "component_type", "status", "reading_timestamp",
                  "flight_hours_at_reading", *SENSOR_METRICS, "alert_severity_score", "maintenance_protocol",
                  "model", "operator", "base_location")

REJECT_REASONS = ("invalid_json", "missing_key", "bad_timestamp")


def validate_readings(raw: DataFrame) -> DataFrame:
    """Raw columns plus the envelope fields as text ``_env``, ``reading_timestamp`` and ``reject_reason``.

    The reason is the first that applies of 'invalid_json' (not a JSON object),
    'missing_key' (an envelope key is absent) and 'bad_timestamp'; NULL when accepted.
    """
    props = F.col("properties")
    checked = raw.select(
        *raw.columns, json_fault(props, ENVELOPE_KEYS).alias("_fault"), text_fields(props, ENVELOPE_KEYS).alias("_env"),
        parse_iso_timestamp(F.col("timestamp")).alias("reading_timestamp"))
    reason = F.coalesce("_fault", F.when(F.col("reading_timestamp").isNull(), "bad_timestamp"))
    return checked.withColumn("reject_reason", reason).drop("_fault")


def _envelope_scalars():
    return [
        F.col("_env.alert_severity_score").try_cast("bigint").alias("alert_severity_score"),
        F.col("_env.maintenance_protocol").alias("maintenance_protocol"),
        F.col("_env.model").alias("model"),
        F.col("_env.operator").alias("operator"),
        F.col("_env.base_location").alias("base_location"),
    ]


def flatten_readings(validated: DataFrame) -> DataFrame:
    """Accepted-envelope rows with the scalars lifted out and the sensor object kept as JSON text."""
    ok = validated.where(F.col("reject_reason").isNull() | (F.col("reject_reason") == "bad_timestamp"))
    return ok.select(
        "reading_id", "component_id", "aircraft_id", "timestamp", "component_type", "status",
        "flight_hours_at_reading", F.col("_env.sensor_readings").alias("sensor_readings"), *_envelope_scalars(),
    )


def flatten_telemetry(raw: DataFrame) -> DataFrame:
    """Flattened readings: one row per input row whose envelope is valid, repeats included."""
    return flatten_readings(validate_readings(raw))


def _typed(validated: DataFrame, *more) -> DataFrame:
    sensors = text_fields(F.col("_env.sensor_readings"), SENSOR_METRICS)
    metrics = [json_number(F.col(f"_sensors.{m}")).alias(m) for m in SENSOR_METRICS]
    return validated.withColumn("_sensors", sensors).select(
        "reading_id", "component_id", "aircraft_id", "component_type", "status", "reading_timestamp",
        "flight_hours_at_reading", *metrics, *_envelope_scalars(), *more,
    )


def typed_readings(validated: DataFrame) -> DataFrame:
    """Accepted rows in staged form; exact repeats are still present."""
    return _typed(validated.where(F.col("reject_reason").isNull()))


def sorted_out(validated: DataFrame) -> DataFrame:
    """All rows in staged form with their ``reject_reason``; only rejected ones keep the raw time and envelope.

    These rows are small enough to be kept while accepted and rejected readings are written.
    """
    kept = [F.when(F.col("reject_reason").isNotNull(), F.col(c)).alias(c) for c in ("timestamp", "properties")]
    return _typed(validated, *kept, "reject_reason")


def by_day(readings: DataFrame) -> DataFrame:
    """Readings dealt out by ``reading_date`` for writing: one task a day, several only for days of much data."""
    return readings.hint("rebalance", F.col("reading_date"))


def quarantined(validated: DataFrame) -> DataFrame:
    """Rejected rows with their raw columns and reason."""
    return validated.where(F.col("reject_reason").isNotNull()).select(*RAW_COLUMNS, "reject_reason")


def accepted_readings(raw: DataFrame) -> DataFrame:
    """Staged-form rows of every accepted input row (repeats not yet collapsed)."""
    return typed_readings(validate_readings(raw))


def collapse_repeats(readings: DataFrame) -> DataFrame:
    """One row per reading_id: rows equal in reading_id are exact copies."""
    return readings.dropDuplicates(["reading_id"])


def stage_telemetry(raw: DataFrame) -> DataFrame:
    """The staged readings: accepted rows, typed, one per exact repeat group."""
    return collapse_repeats(accepted_readings(raw))


def stage_aircraft(raw_aircraft: DataFrame) -> DataFrame:
    """The aircraft registry with typed columns, rows unchanged."""
    return raw_aircraft.select(
        "aircraft_id", "model", "operator", F.col("install_date").cast("date").alias("install_date"),
        F.col("total_flight_hours").cast("bigint").alias("total_flight_hours"), "maintenance_protocol", "base_location")


def stage_components(raw_components: DataFrame) -> DataFrame:
    """The component master with typed columns, rows unchanged (orphans kept)."""
    return raw_components.select(
        "component_id", "aircraft_id", "component_type", F.col("install_date").cast("date").alias("install_date"),
        F.col("expected_life_hours").cast("bigint").alias("expected_life_hours"), "maintenance_protocol")


def enriched_readings(staged: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Each staged reading with its aircraft's registry attributes beside its own.

    The registry is one row per aircraft; Spark broadcasts it only when its
    estimated size is under the broadcast threshold and shuffles otherwise.
    """
    registry = aircraft.select(
        "aircraft_id", F.col("model").alias("registry_model"), F.col("operator").alias("registry_operator"),
        F.col("base_location").alias("registry_base_location"),
        F.col("maintenance_protocol").alias("registry_protocol"))
    return staged.join(registry, "aircraft_id", "left").select(
        "reading_id", "component_id", "aircraft_id", "reading_timestamp", "status", "alert_severity_score",
        "model", "operator", "base_location", "registry_model", "registry_operator",
        "registry_base_location", "registry_protocol")


def orphan_readings(staged: DataFrame, components: DataFrame) -> DataFrame:
    """Staged readings whose component_id is not in the component master."""
    return staged.join(components.select("component_id"), "component_id", "left_anti").select(
        "reading_id", "component_id", "aircraft_id", "reading_timestamp", "status")


def silent_components(components: DataFrame, readings: DataFrame) -> DataFrame:
    """Registered components with no staged reading (repeats do not matter here)."""
    seen = readings.select("component_id").distinct()  # a component may hold a large share of all readings
    return components.join(seen, "component_id", "left_anti").select(
        "component_id", "aircraft_id", "component_type", "install_date")


def components_on_several_aircraft(readings: DataFrame) -> DataFrame:
    """Components whose readings name two or more aircraft.

    Readings are first reduced to one row per (component, aircraft) with a
    partial aggregate, so a component with many readings costs one row per aircraft.
    """
    pairs = readings.groupBy("component_id", "aircraft_id").agg(
        F.min("reading_timestamp").alias("_first"), F.max("reading_timestamp").alias("_last"))
    return pairs.groupBy("component_id").agg(
        F.count("aircraft_id").alias("aircraft_count"),
        F.array_sort(F.collect_list("aircraft_id")).alias("aircraft_ids"),
        F.min("_first").alias("first_reading"), F.max("_last").alias("last_reading"),
    ).where(F.col("aircraft_count") >= 2)
