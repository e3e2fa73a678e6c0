"""Fleet reliability marts: status history, funnel, survival, experiment, risk, costs and health.

Readings are reduced with partial (map-side) aggregates before any join with
the component master, so a component holding a large share of readings costs
one aggregated row per group, not one task full of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.functions import cost_tier, diff_days, diff_months, round_half_up, safe_ratio
from fleetmart.operators.aggregates import exact_median_by
from fleetmart.operators.aggregates import box_stats as _box_stats

STATUSES = ("NORMAL", "ADVISORY", "WARNING", "CRITICAL")
ALERTS = ("WARNING", "CRITICAL")

# Simulated price of one reading by exact status (others cost 0).
DEFAULT_PRICES = {"ADVISORY": 500, "WARNING": 5000, "CRITICAL": 25000}
DEFAULT_RANGE = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def _is(status: str):
    return F.col("status") == F.lit(status)


def status_history(readings: DataFrame) -> DataFrame:
    """Per (component, type, status): first date seen and the number of readings (NULLs group)."""
    return readings.groupBy("component_id", "component_type", "status").agg(
        F.min(F.to_date("reading_timestamp")).alias("first_seen_date"),
        F.count(F.lit(1)).alias("days_in_status"))


def degradation_funnel(readings: DataFrame) -> DataFrame:
    """Per type: components ever seen in each status and next-over-previous ratios (4 places).

    The status history has one row per (component, type, status), so counting
    its rows per status counts distinct components without a distinct aggregate.
    """
    hist = readings.groupBy("component_id", "component_type", "status").agg(F.count(F.lit(1)).alias("_n"))
    counts = hist.groupBy("component_type").agg(
        *[F.count(F.when(_is(s), 1)).alias(f"{s.lower()}_count") for s in STATUSES])

    def rate(num, den):
        return round_half_up(safe_ratio(F.col(num), F.col(den)), 4)

    return counts.select(
        "component_type", "normal_count", "advisory_count", "warning_count", "critical_count",
        rate("advisory_count", "normal_count").alias("normal_to_advisory_rate"),
        rate("warning_count", "advisory_count").alias("advisory_to_warning_rate"),
        rate("critical_count", "warning_count").alias("warning_to_critical_rate"))


def component_survival(components: DataFrame, readings: DataFrame) -> DataFrame:
    """Per master component and alert group: first alert date, days and months to it, censoring."""
    alerts = (readings.where(F.col("status").isin(*ALERTS))
              .groupBy("component_id", "component_type", "aircraft_id")
              .agg(F.min(F.to_date("reading_timestamp")).alias("first_alert_date"))
              .select("component_id", "first_alert_date"))
    joined = components.select("component_id", "component_type", "aircraft_id", "install_date").join(
        alerts, "component_id", "left")
    return joined.select(
        "component_id", "component_type", "aircraft_id", "install_date", "first_alert_date",
        diff_days(F.col("install_date"), F.col("first_alert_date")).alias("days_to_failure"),
        diff_months(F.col("install_date"), F.col("first_alert_date")).alias("months_to_failure"),
        F.when(F.col("first_alert_date").isNull(), 1).otherwise(0).cast("int").alias("censored"))


def survival_curve(survival: DataFrame) -> DataFrame:
    """Per type and month to failure: failures and the share of failed components still surviving.

    Rows are first counted per (type, month); the running sum runs over those
    counts, one row per distinct month, never over the components themselves.
    """
    failed = survival.where((F.col("censored") == 0) & F.col("months_to_failure").isNotNull())
    per_month = failed.groupBy("component_type", "months_to_failure").agg(F.count(F.lit(1)).alias("failures"))
    w = Window.partitionBy("component_type").orderBy("months_to_failure")
    running = F.sum("failures").over(w.rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("failures").over(Window.partitionBy("component_type"))
    return per_month.select(
        "component_type", "months_to_failure", "failures",
        (F.lit(1.0) - running / total).alias("survival_prob"))


def mtbf(survival: DataFrame) -> DataFrame:
    """Per type: mean and median days to the first alert, and the failure count."""
    failed = survival.where(F.col("censored") == 0)
    means = failed.groupBy("component_type").agg(
        F.avg("days_to_failure").alias("mtbf_days"), F.count("days_to_failure").alias("failure_count"))
    med = exact_median_by(failed, "days_to_failure", ["component_type"], "median_days").drop("n")
    return means.join(med, "component_type", "left").select("component_type", "mtbf_days", "median_days",
                                                             "failure_count")


def maintenance_experiment(readings: DataFrame, components: DataFrame) -> DataFrame:
    """Per reading protocol and type: components, alerting components, mean severity and age.

    Readings are reduced to one row per (component, protocol, type) before they meet
    the component master, so counting rows then counts distinct components. Ages add
    up from the sum of the reading days, in days since 1970.
    """
    day = F.datediff(F.to_date("reading_timestamp"), F.lit("1970-01-01").cast("date")).cast("bigint")
    per = readings.groupBy("component_id", "maintenance_protocol", "component_type").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(day).alias("_days"),
        F.sum("alert_severity_score").alias("_sev_sum"), F.count("alert_severity_score").alias("_sev_n"),
        F.max(_is("CRITICAL")).alias("_crit"), F.max(_is("WARNING")).alias("_warn"))
    joined = per.join(components.select("component_id", "install_date"), "component_id", "inner")
    installed = F.datediff(F.col("install_date"), F.lit("1970-01-01").cast("date"))
    return joined.groupBy("maintenance_protocol", "component_type").agg(
        F.count("component_id").alias("total_components"),
        F.count_if("_crit").alias("critical_failures"), F.count_if("_warn").alias("warnings"),
        F.try_divide(F.sum("_sev_sum").cast("double"), F.sum("_sev_n").cast("double")).alias("avg_severity"),
        F.try_divide(F.sum(F.col("_days") - installed * F.col("_n")).cast("double"),
                     F.sum(F.when(installed.isNotNull(), F.col("_n"))).cast("double")).alias("avg_component_age_days"))


def experiment_rates(experiment: DataFrame) -> DataFrame:
    """The experiment table plus critical and warning rates over total components."""
    return experiment.select(
        *experiment.columns,
        safe_ratio(F.col("critical_failures"), F.col("total_components")).alias("critical_rate"),
        safe_ratio(F.col("warnings"), F.col("total_components")).alias("warning_rate"))


def experiment_overall(experiment: DataFrame) -> DataFrame:
    """Per protocol: counts summed over types, unweighted mean of type severities, failure rate."""
    return experiment.groupBy("maintenance_protocol").agg(
        F.sum("critical_failures").alias("critical_failures"), F.sum("warnings").alias("warnings"),
        F.sum("total_components").alias("total_components"), F.avg("avg_severity").alias("avg_severity"),
    ).withColumn("failure_rate", safe_ratio(F.col("critical_failures"), F.col("total_components")))


def high_risk_components(readings: DataFrame) -> DataFrame:
    """Per component with its reading attributes: max and mean severity, critical and warning counts."""
    keys = ["component_id", "aircraft_id", "component_type", "model", "operator", "maintenance_protocol"]
    return readings.groupBy(*keys).agg(
        F.max("alert_severity_score").alias("max_severity"), F.avg("alert_severity_score").alias("avg_severity"),
        F.count(F.when(_is("CRITICAL"), 1)).alias("critical_count"),
        F.count(F.when(_is("WARNING"), 1)).alias("warning_count"))


def component_outcomes(components: DataFrame, readings: DataFrame) -> DataFrame:
    """Per master component: critical count, alert count, mean and max severity (0 and NULL when silent)."""
    per = readings.groupBy("component_id").agg(
        F.count(F.when(_is("CRITICAL"), 1)).alias("critical_count"),
        F.count(F.when(F.col("status").isin(*ALERTS), 1)).alias("any_failure"),
        F.avg("alert_severity_score").alias("avg_severity"), F.max("alert_severity_score").alias("max_severity"))
    joined = components.select("component_id", "component_type", "maintenance_protocol").join(per, "component_id", "left")
    return joined.select(
        "component_id", "component_type", "maintenance_protocol",
        F.coalesce("critical_count", F.lit(0)).cast("bigint").alias("critical_count"),
        F.coalesce("any_failure", F.lit(0)).cast("bigint").alias("any_failure"),
        "avg_severity", "max_severity")


def component_features(components: DataFrame, readings: DataFrame, as_of=None) -> DataFrame:
    """One feature row per master component: counts by status, severity statistics, recency.

    ``as_of`` is a date (default: the run's current date).
    """
    as_of_col = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    sev = "alert_severity_score"
    per = readings.groupBy("component_id").agg(
        F.count(F.lit(1)).alias("total_readings"),
        *[F.count(F.when(_is(s), 1)).alias(f"{s.lower()}_count") for s in ("CRITICAL", "WARNING", "ADVISORY", "NORMAL")],
        F.avg(sev).alias("avg_severity"), F.max(sev).alias("max_severity"), F.min(sev).alias("min_severity"),
        F.stddev_samp(sev).alias("std_severity"), F.avg("pressure_psi").alias("avg_pressure"),
        F.avg("temp_c").alias("avg_temp"), F.max("reading_timestamp").alias("last_reading"))
    joined = components.select("component_id", "component_type", "maintenance_protocol", "aircraft_id").join(
        per, "component_id", "left")
    counts = ["total_readings", "critical_count", "warning_count", "advisory_count", "normal_count"]
    return joined.select(
        "component_id", "component_type", "maintenance_protocol", "aircraft_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        "avg_severity", "max_severity", "min_severity", "std_severity", "avg_pressure", "avg_temp", "last_reading",
        F.datediff(as_of_col, F.to_date("last_reading")).cast("bigint").alias("recency_days"))


def fleet_health(readings: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per reading date, and per value of the columns ``by``: share of monitored components reporting NORMAL, alerting aircraft, mean severity.

    Every reading counts for its component, and an alert also for its aircraft. Both are
    reduced together to one row per day and component or aircraft, so readings are read once.
    """
    group, alert = ["date", *by], F.col("status").isin(*ALERTS)
    severity = F.col("alert_severity_score")
    component = F.struct(F.lit(False).alias("aircraft"), F.col("component_id").alias("id"), _is("NORMAL").alias("counts"), severity.alias("severity"))
    aircraft = F.struct(F.lit(True).alias("aircraft"), F.col("aircraft_id").alias("id"), alert.alias("counts"), F.lit(None).cast("bigint").alias("severity"))
    counted = readings.select(F.to_date("reading_timestamp").alias("date"), *by, F.explode(F.array(component, aircraft)).alias("_c")).select(
        *group, "_c.*").where("not aircraft or counts")
    reduced = counted.groupBy(*group, "aircraft", "id").agg(
        F.max("counts").alias("normal"), F.sum("severity").alias("_sev_sum"), F.count("severity").alias("_sev_n"))
    known = F.col("id").isNotNull()
    daily = reduced.groupBy(*group).agg(
        F.count_if(known & ~F.col("aircraft")).alias("_components"), F.count_if(known & ~F.col("aircraft") & F.col("normal")).alias("_normal"),
        F.count_if(known & F.col("aircraft")).alias("_alerts"), F.sum("_sev_sum").alias("_sev_sum"), F.sum("_sev_n").alias("_sev_n"))
    return _health(daily, group)


def _health(daily: DataFrame, group: list[str]) -> DataFrame:
    return daily.select(
        *group, safe_ratio(F.col("_normal"), F.col("_components")).alias("health_ratio"),
        F.coalesce("_alerts", F.lit(0)).cast("bigint").alias("aircraft_with_alerts"),
        F.try_divide(F.col("_sev_sum").cast("double"), F.col("_sev_n").cast("double")).alias("fleet_avg_severity"),
        F.col("_components").cast("bigint").alias("total_components_monitored"))


#: 2**14 registers count within about 0.8 %, so 5 % is six times that.
SKETCH_REGISTERS_LOG2 = 14


def health_sketches(readings: DataFrame) -> DataFrame:
    """Per reading date: mergeable sketches of monitored, normal and alerting components and aircraft, and severity sums.

    Sketches of different readings of one date can be stored side by side; ``health_from_sketches`` merges them.
    """
    def sketch(c):
        return F.hll_sketch_agg(c, SKETCH_REGISTERS_LOG2)

    return readings.groupBy(F.to_date("reading_timestamp").alias("date")).agg(
        sketch("component_id").alias("components"), sketch(F.when(_is("NORMAL"), F.col("component_id"))).alias("normal_components"),
        sketch(F.when(F.col("status").isin(*ALERTS), F.col("aircraft_id"))).alias("alerting_aircraft"),
        F.sum("alert_severity_score").alias("severity_sum"), F.count("alert_severity_score").alias("severity_count"))


def health_from_sketches(sketches: DataFrame) -> DataFrame:
    """The columns of ``fleet_health`` per date, with estimated counts and the exact mean severity."""
    def merged(c):
        return F.hll_sketch_estimate(F.hll_union_agg(c))

    daily = sketches.groupBy("date").agg(
        merged("components").alias("_components"), merged("normal_components").alias("_normal"), merged("alerting_aircraft").alias("_alerts"),
        F.sum("severity_sum").alias("_sev_sum"), F.sum("severity_count").alias("_sev_n"))
    return _health(daily, ["date"])


def fleet_health_mean(health: DataFrame) -> DataFrame:
    """Unweighted mean of the daily health ratio, and the number of days."""
    return health.agg(F.avg("health_ratio").alias("mean_health_ratio"), F.count(F.lit(1)).alias("days"))


def daily_critical_events(readings: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """(*by, ds, y): CRITICAL readings per date that has any reading, and per value of the columns ``by``."""
    return readings.groupBy(*by, F.to_date("reading_timestamp").alias("ds")).agg(
        F.count(F.when(_is("CRITICAL"), 1)).alias("y"))


def dated(readings: DataFrame, lo=None, hi=None) -> DataFrame:
    """Readings dated in [lo, hi]."""
    lo, hi = lo or DEFAULT_RANGE[0], hi or DEFAULT_RANGE[1]
    return readings.where(F.to_date("reading_timestamp").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))


def maintenance_costs(readings: DataFrame, lo=None, hi=None, prices: dict | None = None) -> DataFrame:
    """Per aircraft with readings dated in [lo, hi]: simulated cost, event counts, mean severity, tier."""
    prices = DEFAULT_PRICES if prices is None else prices
    price = F.lit(0)
    for status, amount in reversed(list(prices.items())):
        price = F.when(_is(status), F.lit(int(amount))).otherwise(price)
    costs = dated(readings, lo, hi).groupBy("aircraft_id").agg(
        F.sum(price.cast("bigint")).alias("annual_maintenance_cost"),
        F.count(F.when(_is("CRITICAL"), 1)).alias("unplanned_events"),
        F.count(F.when(_is("WARNING"), 1)).alias("warning_events"),
        F.avg("alert_severity_score").alias("avg_severity"))
    return costs.withColumn("cost_tier", cost_tier(F.col("annual_maintenance_cost")))


def cost_tier_counts(costs: DataFrame) -> DataFrame:
    """Aircraft per tier present, largest first."""
    return costs.groupBy("cost_tier").agg(F.count(F.lit(1)).alias("aircraft")).orderBy(F.desc("aircraft"), "cost_tier")


def fleet_cost_totals(costs: DataFrame) -> DataFrame:
    """Aircraft, fleet total cost and mean cost per aircraft (one row)."""
    return costs.agg(F.count(F.lit(1)).alias("aircraft"),
                     F.sum("annual_maintenance_cost").cast("bigint").alias("total_cost")).withColumn(
        "mean_cost", safe_ratio(F.col("total_cost"), F.col("aircraft")))


def cost_box_stats(costs: DataFrame) -> DataFrame:
    """Spread of aircraft cost within each tier: quartiles, whiskers and outliers."""
    out = _box_stats(costs, "annual_maintenance_cost", "cost_tier")
    return out.select("cost_tier", F.col("n").alias("aircraft"), "q1", "median", "q3",
                      F.col("whisker_low").cast("bigint"), F.col("whisker_high").cast("bigint"), "outliers")


def critical_count_quantiles_approx(outcomes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per type: approximate quartiles of critical counts (rank error about 1 / accuracy)."""
    q = F.percentile_approx("critical_count", [0.25, 0.5, 0.75], accuracy)
    return outcomes.groupBy("component_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "component_type", "n", F.col("_q")[0].cast("bigint").alias("q25"),
        F.col("_q")[1].cast("bigint").alias("median"), F.col("_q")[2].cast("bigint").alias("q75"))

