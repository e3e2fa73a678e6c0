"""Fleet jobs over the raw aircraft, component and telemetry tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.operators.aggregates import describe
from fleetmart.jobs.common import accepted, aircraft, components, export_result, publish_result, raw, spread, staged
from fleetmart.plans import condition, failures
from fleetmart.plans import reliability as rel
from fleetmart.plans import telemetry as tel
from fleetmart.plans import trends as tr


def flatten_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings with the envelope's scalars lifted out, exported as CSV; bad envelopes set aside.

    The rows whose envelope is unusable are published with their raw columns
    and reason as the ``telemetry_flat_rejected`` table.
    """
    validated = tel.validate_readings(spread(raw(spark, root, "raw_telemetry")))
    rejected = validated.where(F.col("reject_reason").isin("invalid_json", "missing_key")).select(
        *tel.RAW_COLUMNS, "reject_reason")
    publish_result(spark, "telemetry_flat_rejected", rejected)
    return export_result(spark, "telemetry_flat", tel.flatten_readings(validated))


def stage_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """The staged readings."""
    return staged(spark, root)


def stage_aircraft(spark: SparkSession, root: str) -> DataFrame:
    return aircraft(spark, root)


def stage_components(spark: SparkSession, root: str) -> DataFrame:
    return components(spark, root)


def enriched_readings(spark: SparkSession, root: str) -> DataFrame:
    return tel.enriched_readings(staged(spark, root), raw(spark, root, "raw_aircraft"))


def orphan_readings(spark: SparkSession, root: str) -> DataFrame:
    return tel.orphan_readings(staged(spark, root), raw(spark, root, "raw_components"))


def silent_components(spark: SparkSession, root: str) -> DataFrame:
    return tel.silent_components(components(spark, root), accepted(spark, root))


def components_on_several_aircraft(spark: SparkSession, root: str) -> DataFrame:
    return tel.components_on_several_aircraft(accepted(spark, root))


def trends_of(spark: SparkSession, root: str) -> DataFrame:
    """Trend columns per staged reading; repeats collapse inside the component windows."""
    return tr.sensor_trends(raw(spark, root, "raw_telemetry"), prepare=lambda r: tel.accepted_readings(spread(r)))


def sensor_trends(spark: SparkSession, root: str) -> DataFrame:
    """The trends, published as the ``int_sensor_trends`` table."""
    return publish_result(spark, "int_sensor_trends", trends_of(spark, root))


def latest_component_readings(spark: SparkSession, root: str) -> DataFrame:
    return tr.latest_component_readings(accepted(spark, root))


def status_history(spark: SparkSession, root: str) -> DataFrame:
    return rel.status_history(staged(spark, root))


def degradation_funnel(spark: SparkSession, root: str) -> DataFrame:
    return rel.degradation_funnel(accepted(spark, root))


def survival_of(spark: SparkSession, root: str) -> DataFrame:
    return rel.component_survival(components(spark, root), accepted(spark, root))


def component_survival(spark: SparkSession, root: str) -> DataFrame:
    """The survival table, published as ``mart_component_survival``."""
    return publish_result(spark, "mart_component_survival", survival_of(spark, root))


def survival_curve(spark: SparkSession, root: str) -> DataFrame:
    return rel.survival_curve(survival_of(spark, root))


def survival_kaplan_meier(spark: SparkSession, root: str) -> DataFrame:
    return condition.survival_kaplan_meier(components(spark, root), accepted(spark, root))


def component_health_index(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    # Stored once: the readings feed the trends, the alerts and the date of the score.
    return condition.component_health_index(staged(spark, root).checkpoint(eager=True), as_of)


def sensor_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return condition.sensor_anomalies(staged(spark, root))


def time_between_failures(spark: SparkSession, root: str) -> DataFrame:
    return condition.time_between_failures(components(spark, root), raw(spark, root, "raw_maintenance"))


def alert_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Whether alerts foretell failures, per component type and status."""
    return failures.alert_effectiveness(components(spark, root), staged(spark, root), raw(spark, root, "raw_maintenance"))


def sensor_failure_signs(spark: SparkSession, root: str) -> DataFrame:
    """Which sensor metrics foretell failures, and from which value on."""
    return failures.sensor_failure_signs(components(spark, root), staged(spark, root), raw(spark, root, "raw_maintenance"))


def failures_by_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Failures per aircraft that carried the component at that time."""
    return failures.failures_by_aircraft(aircraft(spark, root), components(spark, root), staged(spark, root), raw(spark, root, "raw_maintenance"))


def protocol_effect_on_failures(spark: SparkSession, root: str) -> DataFrame:
    """How predictive_v2 changes the failure rate, with an interval over aircraft."""
    return failures.protocol_effect_on_failures(aircraft(spark, root), components(spark, root), raw(spark, root, "raw_maintenance"))


def mtbf(spark: SparkSession, root: str) -> DataFrame:
    return rel.mtbf(survival_of(spark, root))


def experiment_of(spark: SparkSession, root: str) -> DataFrame:
    return rel.maintenance_experiment(staged(spark, root), components(spark, root))


def maintenance_experiment(spark: SparkSession, root: str) -> DataFrame:
    """The experiment table, published as ``mart_maintenance_experiment``."""
    return publish_result(spark, "mart_maintenance_experiment", experiment_of(spark, root))


def experiment_rates(spark: SparkSession, root: str) -> DataFrame:
    return rel.experiment_rates(experiment_of(spark, root))


def experiment_overall(spark: SparkSession, root: str) -> DataFrame:
    return rel.experiment_overall(experiment_of(spark, root))


def high_risk_components(spark: SparkSession, root: str) -> DataFrame:
    """Per-component risk figures, also exported as a header CSV folder."""
    return export_result(spark, "high_risk_components", rel.high_risk_components(staged(spark, root)))


def component_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return rel.component_outcomes(components(spark, root), staged(spark, root))


def component_features(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return rel.component_features(components(spark, root), staged(spark, root), as_of)


def health_of(spark: SparkSession, root: str) -> DataFrame:
    return rel.fleet_health(staged(spark, root))


def fleet_health(spark: SparkSession, root: str) -> DataFrame:
    """Daily fleet health, also exported as a header CSV folder."""
    return export_result(spark, "fleet_health", health_of(spark, root))


def fleet_health_by_operator(spark: SparkSession, root: str) -> DataFrame:
    """Daily health of each operator's readings at each base, also exported as a header CSV folder."""
    return export_result(spark, "fleet_health_by_operator", rel.fleet_health(staged(spark, root), by=("operator", "base_location")))


def fleet_health_approx(spark: SparkSession, root: str) -> DataFrame:
    """Daily health from mergeable sketches, which are kept as the table ``daily_health_sketches``."""
    return rel.health_from_sketches(publish_result(spark, "daily_health_sketches", rel.health_sketches(staged(spark, root))))


def fleet_health_mean(spark: SparkSession, root: str) -> DataFrame:
    return rel.fleet_health_mean(health_of(spark, root))


def daily_critical_events(spark: SparkSession, root: str) -> DataFrame:
    return rel.daily_critical_events(staged(spark, root))


def costs_of(spark: SparkSession, root: str, lo=None, hi=None, prices=None) -> DataFrame:
    # Dates are filtered before repeats collapse, which saves the shuffle of all other readings.
    return rel.maintenance_costs(tel.collapse_repeats(rel.dated(accepted(spark, root), lo, hi)), lo, hi, prices)


def maintenance_costs(spark: SparkSession, root: str, lo=None, hi=None, prices=None) -> DataFrame:
    """Per-aircraft costs over [lo, hi], also exported as a header CSV folder."""
    return export_result(spark, "maintenance_costs", costs_of(spark, root, lo, hi, prices))


def cost_tier_counts(spark: SparkSession, root: str) -> DataFrame:
    return rel.cost_tier_counts(costs_of(spark, root))


def fleet_cost_totals(spark: SparkSession, root: str) -> DataFrame:
    return rel.fleet_cost_totals(costs_of(spark, root))


def cost_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return rel.cost_box_stats(costs_of(spark, root))


def critical_count_describe(spark: SparkSession, root: str) -> DataFrame:
    return describe(component_outcomes(spark, root), "critical_count")


def critical_count_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return rel.critical_count_quantiles_approx(component_outcomes(spark, root))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, over views named after the raw tables) for the jobs
# whose result SQL can state exactly.

STAGED_READINGS_SQL = r"""
WITH parsed AS (
  SELECT *,
    CASE WHEN (CASE WHEN json_valid(properties) THEN json_type(properties::JSON) END) = 'OBJECT'
         THEN properties::JSON END AS env,
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN try_cast(replace("timestamp", 'T', ' ') AS TIMESTAMP) END AS ts
  FROM raw_telemetry
), accepted AS (
  SELECT * FROM parsed
  WHERE env IS NOT NULL AND ts IS NOT NULL
    AND json_extract(env, '$.sensor_readings') IS NOT NULL
    AND json_extract(env, '$.alert_severity_score') IS NOT NULL
    AND json_extract(env, '$.maintenance_protocol') IS NOT NULL
    AND json_extract(env, '$.model') IS NOT NULL
    AND json_extract(env, '$.operator') IS NOT NULL
    AND json_extract(env, '$.base_location') IS NOT NULL
), once AS (
  SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY reading_id) = 1
)
SELECT reading_id, component_id, aircraft_id, component_type, status, ts AS reading_timestamp,
  flight_hours_at_reading,
  try_cast(json_extract_string(env, '$.sensor_readings.pressure_psi') AS DOUBLE) AS pressure_psi,
  try_cast(json_extract_string(env, '$.sensor_readings.temp_c') AS DOUBLE) AS temp_c,
  try_cast(json_extract_string(env, '$.sensor_readings.flow_rate_gph') AS DOUBLE) AS flow_rate_gph,
  try_cast(json_extract_string(env, '$.sensor_readings.contamination_ppm') AS DOUBLE) AS contamination_ppm,
  try_cast(json_extract_string(env, '$.sensor_readings.vibration_hz') AS DOUBLE) AS vibration_hz,
  try_cast(json_extract_string(env, '$.sensor_readings.temp_reading_c') AS DOUBLE) AS temp_reading_c,
  try_cast(json_extract_string(env, '$.sensor_readings.sensor_drift_pct') AS DOUBLE) AS sensor_drift_pct,
  try_cast(json_extract_string(env, '$.sensor_readings.oil_pressure_psi') AS DOUBLE) AS oil_pressure_psi,
  try_cast(json_extract_string(env, '$.sensor_readings.leakage_rate_ml_hr') AS DOUBLE) AS leakage_rate_ml_hr,
  try_cast(json_extract_string(env, '$.sensor_readings.frequency_drift_hz') AS DOUBLE) AS frequency_drift_hz,
  try_cast(json_extract_string(env, '$.alert_severity_score') AS BIGINT) AS alert_severity_score,
  json_extract_string(env, '$.maintenance_protocol') AS maintenance_protocol,
  json_extract_string(env, '$.model') AS model,
  json_extract_string(env, '$.operator') AS operator,
  json_extract_string(env, '$.base_location') AS base_location
FROM once
"""


def _over_staged(body: str) -> str:
    return f"WITH staged AS ({STAGED_READINGS_SQL})\n{body}"


FLEET_HEALTH_SQL = _over_staged("""
SELECT CAST(reading_timestamp AS DATE) AS date,
  count(DISTINCT CASE WHEN status = 'NORMAL' THEN component_id END)::DOUBLE
    / count(DISTINCT component_id) AS health_ratio,
  count(DISTINCT CASE WHEN status IN ('WARNING', 'CRITICAL') THEN aircraft_id END) AS aircraft_with_alerts,
  avg(alert_severity_score) AS fleet_avg_severity,
  count(DISTINCT component_id) AS total_components_monitored
FROM staged GROUP BY 1
""")

FLEET_HEALTH_MEAN_SQL = f"SELECT avg(health_ratio) AS mean_health_ratio, count(*) AS days FROM ({FLEET_HEALTH_SQL})"

STATUS_HISTORY_SQL = _over_staged("""
SELECT component_id, component_type, status, min(CAST(reading_timestamp AS DATE)) AS first_seen_date,
  count(*) AS days_in_status
FROM staged GROUP BY 1, 2, 3
""")

DEGRADATION_FUNNEL_SQL = _over_staged("""
SELECT component_type, n AS normal_count, a AS advisory_count, w AS warning_count, c AS critical_count,
  round(CASE WHEN n > 0 THEN a::DOUBLE / n END, 4) AS normal_to_advisory_rate,
  round(CASE WHEN a > 0 THEN w::DOUBLE / a END, 4) AS advisory_to_warning_rate,
  round(CASE WHEN w > 0 THEN c::DOUBLE / w END, 4) AS warning_to_critical_rate
FROM (
  SELECT component_type,
    count(DISTINCT CASE WHEN status = 'NORMAL' THEN component_id END) AS n,
    count(DISTINCT CASE WHEN status = 'ADVISORY' THEN component_id END) AS a,
    count(DISTINCT CASE WHEN status = 'WARNING' THEN component_id END) AS w,
    count(DISTINCT CASE WHEN status = 'CRITICAL' THEN component_id END) AS c
  FROM staged GROUP BY 1)
""")

COMPONENT_SURVIVAL_SQL = _over_staged("""
, alerts AS (
  SELECT component_id, component_type, aircraft_id, min(CAST(reading_timestamp AS DATE)) AS first_alert_date
  FROM staged WHERE status IN ('WARNING', 'CRITICAL') GROUP BY 1, 2, 3)
SELECT c.component_id, c.component_type, c.aircraft_id, c.install_date, a.first_alert_date,
  CAST(a.first_alert_date - c.install_date AS BIGINT) AS days_to_failure,
  CAST(12 * (year(a.first_alert_date) - year(c.install_date)) + month(a.first_alert_date) - month(c.install_date)
       AS BIGINT) AS months_to_failure,
  CAST(CASE WHEN a.first_alert_date IS NULL THEN 1 ELSE 0 END AS INTEGER) AS censored
FROM raw_components c LEFT JOIN alerts a ON c.component_id = a.component_id
""")

SURVIVAL_CURVE_SQL = f"""
WITH s AS ({COMPONENT_SURVIVAL_SQL}), f AS (
  SELECT component_type, months_to_failure, count(*) AS failures FROM s
  WHERE censored = 0 AND months_to_failure IS NOT NULL GROUP BY 1, 2)
SELECT component_type, months_to_failure, failures,
  1 - sum(failures) OVER (PARTITION BY component_type ORDER BY months_to_failure)::DOUBLE
    / sum(failures) OVER (PARTITION BY component_type) AS survival_prob
FROM f
"""

MTBF_SQL = f"""
SELECT component_type, avg(days_to_failure) AS mtbf_days, median(days_to_failure)::DOUBLE AS median_days,
  count(days_to_failure) AS failure_count
FROM ({COMPONENT_SURVIVAL_SQL}) WHERE censored = 0 GROUP BY 1
"""

MAINTENANCE_EXPERIMENT_SQL = _over_staged("""
SELECT s.maintenance_protocol, s.component_type, count(DISTINCT s.component_id) AS total_components,
  count(DISTINCT CASE WHEN s.status = 'CRITICAL' THEN s.component_id END) AS critical_failures,
  count(DISTINCT CASE WHEN s.status = 'WARNING' THEN s.component_id END) AS warnings,
  avg(s.alert_severity_score) AS avg_severity,
  avg(CAST(s.reading_timestamp AS DATE) - c.install_date) AS avg_component_age_days
FROM staged s JOIN raw_components c ON s.component_id = c.component_id
GROUP BY 1, 2
""")

EXPERIMENT_RATES_SQL = f"""
SELECT *, critical_failures::DOUBLE / total_components AS critical_rate,
  warnings::DOUBLE / total_components AS warning_rate
FROM ({MAINTENANCE_EXPERIMENT_SQL})
"""

EXPERIMENT_OVERALL_SQL = f"""
SELECT maintenance_protocol, sum(critical_failures) AS critical_failures, sum(warnings) AS warnings,
  sum(total_components) AS total_components, avg(avg_severity) AS avg_severity,
  sum(critical_failures)::DOUBLE / sum(total_components) AS failure_rate
FROM ({MAINTENANCE_EXPERIMENT_SQL}) GROUP BY 1
"""

HIGH_RISK_COMPONENTS_SQL = _over_staged("""
SELECT component_id, aircraft_id, component_type, model, operator, maintenance_protocol,
  max(alert_severity_score) AS max_severity, avg(alert_severity_score) AS avg_severity,
  count(*) FILTER (WHERE status = 'CRITICAL') AS critical_count,
  count(*) FILTER (WHERE status = 'WARNING') AS warning_count
FROM staged GROUP BY 1, 2, 3, 4, 5, 6
""")

COMPONENT_OUTCOMES_SQL = _over_staged("""
SELECT c.component_id, c.component_type, c.maintenance_protocol,
  count(s.reading_id) FILTER (WHERE s.status = 'CRITICAL') AS critical_count,
  count(s.reading_id) FILTER (WHERE s.status IN ('WARNING', 'CRITICAL')) AS any_failure,
  avg(s.alert_severity_score) AS avg_severity, max(s.alert_severity_score) AS max_severity
FROM raw_components c LEFT JOIN staged s ON c.component_id = s.component_id
GROUP BY 1, 2, 3
""")

COMPONENT_FEATURES_SQL = _over_staged("""
SELECT c.component_id, c.component_type, c.maintenance_protocol, c.aircraft_id,
  count(s.reading_id) AS total_readings,
  count(s.reading_id) FILTER (WHERE s.status = 'CRITICAL') AS critical_count,
  count(s.reading_id) FILTER (WHERE s.status = 'WARNING') AS warning_count,
  count(s.reading_id) FILTER (WHERE s.status = 'ADVISORY') AS advisory_count,
  count(s.reading_id) FILTER (WHERE s.status = 'NORMAL') AS normal_count,
  avg(s.alert_severity_score) AS avg_severity, max(s.alert_severity_score) AS max_severity,
  min(s.alert_severity_score) AS min_severity, stddev_samp(s.alert_severity_score) AS std_severity,
  avg(s.pressure_psi) AS avg_pressure, avg(s.temp_c) AS avg_temp, max(s.reading_timestamp) AS last_reading,
  CAST(current_date - CAST(max(s.reading_timestamp) AS DATE) AS BIGINT) AS recency_days
FROM raw_components c LEFT JOIN staged s ON c.component_id = s.component_id
GROUP BY 1, 2, 3, 4
""")

DAILY_CRITICAL_EVENTS_SQL = _over_staged("""
SELECT CAST(reading_timestamp AS DATE) AS ds, count(*) FILTER (WHERE status = 'CRITICAL') AS y
FROM staged GROUP BY 1
""")

MAINTENANCE_COSTS_SQL = _over_staged("""
, costs AS (
  SELECT aircraft_id,
    sum(CASE status WHEN 'ADVISORY' THEN 500 WHEN 'WARNING' THEN 5000 WHEN 'CRITICAL' THEN 25000 ELSE 0 END)
      AS annual_maintenance_cost,
    count(DISTINCT CASE WHEN status = 'CRITICAL' THEN reading_id END) AS unplanned_events,
    count(DISTINCT CASE WHEN status = 'WARNING' THEN reading_id END) AS warning_events,
    avg(alert_severity_score) AS avg_severity
  FROM staged WHERE CAST(reading_timestamp AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  GROUP BY 1)
SELECT aircraft_id, CAST(annual_maintenance_cost AS BIGINT) AS annual_maintenance_cost, unplanned_events,
  warning_events, avg_severity,
  CASE WHEN annual_maintenance_cost = 0 THEN 'No Cost' WHEN annual_maintenance_cost <= 5000 THEN 'Low'
       WHEN annual_maintenance_cost <= 50000 THEN 'Medium' ELSE 'High' END AS cost_tier
FROM costs
""")

COST_TIER_COUNTS_SQL = f"SELECT cost_tier, count(*) AS aircraft FROM ({MAINTENANCE_COSTS_SQL}) GROUP BY 1"

FLEET_COST_TOTALS_SQL = f"""
SELECT count(*) AS aircraft, CAST(sum(annual_maintenance_cost) AS BIGINT) AS total_cost,
  sum(annual_maintenance_cost)::DOUBLE / count(*) AS mean_cost
FROM ({MAINTENANCE_COSTS_SQL})
"""

COST_BOX_STATS_SQL = f"""
WITH c AS ({MAINTENANCE_COSTS_SQL}), q AS (
  SELECT cost_tier, count(*) AS aircraft,
    quantile_cont(annual_maintenance_cost, 0.25) AS q1, quantile_cont(annual_maintenance_cost, 0.5) AS median,
    quantile_cont(annual_maintenance_cost, 0.75) AS q3
  FROM c GROUP BY 1)
SELECT q.cost_tier, q.aircraft, q.q1, q.median, q.q3,
  min(c.annual_maintenance_cost) FILTER (WHERE c.annual_maintenance_cost >= q.q1 - 1.5 * (q.q3 - q.q1))
    AS whisker_low,
  max(c.annual_maintenance_cost) FILTER (WHERE c.annual_maintenance_cost <= q.q3 + 1.5 * (q.q3 - q.q1))
    AS whisker_high,
  count(*) FILTER (WHERE c.annual_maintenance_cost < q.q1 - 1.5 * (q.q3 - q.q1)
                      OR c.annual_maintenance_cost > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN c ON q.cost_tier = c.cost_tier GROUP BY 1, 2, 3, 4, 5
"""

ENRICHED_READINGS_SQL = _over_staged("""
SELECT s.reading_id, s.component_id, s.aircraft_id, s.reading_timestamp, s.status, s.alert_severity_score,
  s.model, s.operator, s.base_location, a.model AS registry_model, a.operator AS registry_operator,
  a.base_location AS registry_base_location, a.maintenance_protocol AS registry_protocol
FROM staged s LEFT JOIN raw_aircraft a ON s.aircraft_id = a.aircraft_id
""")

ORPHAN_READINGS_SQL = _over_staged("""
SELECT reading_id, component_id, aircraft_id, reading_timestamp, status FROM staged s
WHERE NOT EXISTS (SELECT 1 FROM raw_components c WHERE c.component_id = s.component_id)
""")

SILENT_COMPONENTS_SQL = _over_staged("""
SELECT component_id, aircraft_id, component_type, install_date FROM raw_components c
WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.component_id = c.component_id)
""")

COMPONENTS_ON_SEVERAL_AIRCRAFT_SQL = _over_staged("""
SELECT component_id, count(DISTINCT aircraft_id) AS aircraft_count,
  list_sort(list(DISTINCT aircraft_id)) AS aircraft_ids,
  min(reading_timestamp) AS first_reading, max(reading_timestamp) AS last_reading
FROM staged GROUP BY 1 HAVING count(DISTINCT aircraft_id) >= 2
""")

LATEST_COMPONENT_READINGS_SQL = _over_staged("""
SELECT component_id, reading_id, aircraft_id, component_type, reading_timestamp, status, alert_severity_score
FROM staged QUALIFY row_number() OVER (PARTITION BY component_id ORDER BY reading_timestamp DESC, reading_id DESC) = 1
""")

SENSOR_TRENDS_SQL = _over_staged("""
SELECT reading_id, component_id, aircraft_id, component_type, reading_timestamp, status,
  pressure_psi, temp_c, flow_rate_gph, contamination_ppm, vibration_hz, temp_reading_c, sensor_drift_pct,
  oil_pressure_psi, leakage_rate_ml_hr, frequency_drift_hz, alert_severity_score, maintenance_protocol,
  model, operator, base_location,
  lag(pressure_psi) OVER w AS prev_pressure, lag(temp_c) OVER w AS prev_temp,
  lag(alert_severity_score) OVER w AS prev_severity,
  avg(pressure_psi) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS pressure_7d_avg,
  avg(temp_c) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS temp_7d_avg,
  stddev_samp(alert_severity_score) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS severity_14d_std,
  CASE WHEN lag(status) OVER w IN ('WARNING', 'CRITICAL')
       THEN CAST(date_diff('minute', lag(reading_timestamp) OVER w, reading_timestamp) AS BIGINT) END
    AS minutes_since_last_alert,
  CAST(row_number() OVER (PARTITION BY component_id ORDER BY reading_timestamp DESC, reading_id DESC) AS INTEGER)
    AS recency_rank
FROM staged
WINDOW w AS (PARTITION BY component_id ORDER BY reading_timestamp, reading_id)
""")
