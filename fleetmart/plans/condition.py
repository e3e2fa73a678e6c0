"""The condition of components: survival with censoring, health scores, odd sensor values, and time between failures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.functions import diff_days, diff_months, safe_ratio
from fleetmart.operators.aggregates import attach_one_row, exact_median_by
from fleetmart.operators.windows import heavy_keys, hour_bucket, ordered_window, sequence_number
from fleetmart.plans.failures import unplanned_failures
from fleetmart.plans.telemetry import SENSOR_METRICS
from fleetmart.plans.trends import ALERTS, sensor_trends

BASELINE = 14  # values before the judged one


def survival_kaplan_meier(components: DataFrame, readings: DataFrame) -> DataFrame:
    """Per type and month: components at risk, failed and censored, and the share that survives (Kaplan-Meier).

    A component fails at its first alert; without one it is censored at its last
    reading. Components without an install date or a reading are left out.
    """
    day = F.to_date("reading_timestamp")
    ends = readings.groupBy("component_id").agg(F.min(F.when(F.col("status").isin(*ALERTS), day)).alias("_failed"), F.max(day).alias("_last"))
    subjects = components.where(F.col("install_date").isNotNull()).join(ends, "component_id").select(
        "component_type", "_failed", diff_months(F.col("install_date"), F.coalesce("_failed", "_last")).alias("months"))
    per_month = subjects.groupBy("component_type", "months").agg(
        F.count("_failed").alias("failures"), F.count(F.when(F.col("_failed").isNull(), 1)).alias("censored"))
    later = Window.partitionBy("component_type").orderBy(F.desc("months")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.partitionBy("component_type").orderBy("months").rowsBetween(Window.unboundedPreceding, 0)
    return (per_month.withColumn("at_risk", F.sum(F.col("failures") + F.col("censored")).over(later))
            .select("component_type", "months", "at_risk", "failures", "censored",
                    F.product(1 - F.col("failures") / F.col("at_risk")).over(so_far).alias("survival_prob")))


def component_health_index(readings: DataFrame, as_of: dt.date | None = None, partitions: int | None = None) -> DataFrame:
    """Health of every component from 0 (worst) to 100 on ``as_of`` (default: the latest reading date), ranked for inspection.

    Half of it follows the severity of the last 7 readings against the 7 before
    them, half the days since the last alert, up to 30.
    """
    day = F.to_date("reading_timestamp")
    if as_of is not None:
        readings = readings.where(day <= F.lit(as_of))
    today = readings.agg((F.lit(as_of) if as_of is not None else F.max(day)).alias("_today"))
    alerts = readings.where(F.col("status").isin(*ALERTS)).groupBy("component_id").agg(F.max(day).alias("_alert"))
    rank, severity = F.col("recency_rank"), F.col("alert_severity_score")
    recent = sensor_trends(readings).where(rank <= 14).groupBy("component_id").agg(
        F.max(F.when(rank == 1, F.struct("aircraft_id", "component_type"))).alias("_last"),
        (F.avg(F.when(rank <= 7, severity)) - F.avg(F.when(rank > 7, severity))).alias("severity_trend"))
    scored = attach_one_row(recent.join(alerts, "component_id", "left"), today).select(
        "component_id", "_last.aircraft_id", "_last.component_type", "severity_trend",
        diff_days(F.col("_alert"), F.col("_today")).alias("days_since_alert"))
    trend = F.greatest(F.lit(-100.0), F.least(F.lit(100.0), F.coalesce("severity_trend", F.lit(0.0))))
    days = F.least(F.coalesce("days_since_alert", F.lit(30)), F.lit(30))
    scored = scored.withColumn("health_index", F.round(50 * (100 - trend) / 200 + 50 * days / 30, 4))
    # Ranks run over all components: ranges of them are numbered apart, then shifted.
    order = [F.col("health_index"), F.col("component_id")]
    ranges = scored.repartitionByRange(partitions or readings.sparkSession.sparkContext.defaultParallelism, *order)
    ranges = ranges.withColumn("_range", F.spark_partition_id()).withColumn("_all", F.lit(1)).checkpoint(eager=True)
    ranked = sequence_number(ranges, "_all", order, F.col("_range"), "inspection_rank")
    return ranked.withColumn("inspection_rank", F.col("inspection_rank").cast("bigint")).drop("_all", "_range")


def _baselines(df: DataFrame, parts: list[str], order: list[Column]) -> DataFrame:
    before = Window.partitionBy(*parts).orderBy(*order).rowsBetween(-BASELINE, -1)
    return df.select(*df.columns, F.avg("value").over(before).alias("baseline_mean"), F.stddev_samp("value").over(before).alias("baseline_std"),
                     ((F.count("value").over(before) == BASELINE) & (F.min("value").over(before) < F.max("value").over(before))).alias("_judged"))


def sensor_anomalies(readings: DataFrame, limit: float = 3.0, heavy_min_rows: int = 2_000_000, block_rows: int = 1_000_000) -> DataFrame:
    """Sensor values more than ``limit`` deviations from the 14 values of the same component and metric before them."""
    shown = ["reading_id", "component_id", "aircraft_id", "reading_timestamp", "status"]
    values = readings.unpivot(shown, list(SENSOR_METRICS), "metric", "value").where("value is not null")
    # Stored once: the sizes of the series are counted before the windows run.
    values = values.withColumn("_series", F.concat_ws("/", "metric", "component_id")).checkpoint(eager=True)
    judged = ordered_window(values, "_series", ["reading_timestamp", "reading_id"], _baselines, chunk=hour_bucket(F.col("reading_timestamp")),
                            heavy=heavy_keys(values, "_series", heavy_min_rows), lookback=BASELINE, block_rows=block_rows)
    deviation = (F.col("value") - F.col("baseline_mean")) / F.col("baseline_std")
    return judged.where("_judged").withColumn("deviation", deviation).where(F.abs("deviation") > limit).select(
        "reading_id", "metric", "component_id", "aircraft_id", "reading_timestamp", "status", "value", "baseline_mean", "baseline_std", "deviation")


def _gaps(df: DataFrame, parts: list[str], order: list[Column]) -> DataFrame:
    gap = F.col("performed_at") - F.lag("performed_at").over(Window.partitionBy(*parts).orderBy(*order))
    return df.withColumn("gap", gap.cast("interval second").cast("decimal(18,6)").cast("double") / 86400)


def time_between_failures(components: DataFrame, maintenance: DataFrame, heavy_min_rows: int = 2_000_000) -> DataFrame:
    """Per type: unplanned repairs and replacements, days observed per failure, and the median days between two of a component."""
    events = maintenance.dropDuplicates(["event_id"])
    log = events.agg(F.min(F.to_date("performed_at")).alias("_start"), F.max(F.to_date("performed_at")).alias("_end"))
    observed = attach_one_row(components, log).groupBy("component_type").agg(F.sum(F.greatest(
        F.lit(0), F.datediff("_end", F.greatest("install_date", "_start")))).cast("bigint").alias("observed_days"))
    failures = (unplanned_failures(maintenance).join(components.select("component_id", "component_type"), "component_id")
                .select("component_id", "component_type", "performed_at", "event_id").checkpoint(eager=True))
    gaps = ordered_window(failures, "component_id", ["performed_at", "event_id"], _gaps, chunk=hour_bucket(F.col("performed_at")),
                          heavy=heavy_keys(failures, "component_id", heavy_min_rows), lookback=1)
    counts = failures.groupBy("component_type", "component_id").agg(F.count(F.lit(1)).alias("_n")).groupBy("component_type").agg(
        F.sum("_n").alias("failures"), F.count(F.lit(1)).alias("components_failed"))
    medians = exact_median_by(gaps, "gap", ["component_type"], "median_gap_days").drop("n")
    return observed.join(counts, "component_type", "left").join(medians, "component_type", "left").select(
        "component_type", F.coalesce("failures", F.lit(0)).alias("failures"), F.coalesce("components_failed", F.lit(0)).alias("components_failed"),
        "observed_days", safe_ratio(F.col("observed_days"), F.col("failures")).alias("mtbf_days"), "median_gap_days")
