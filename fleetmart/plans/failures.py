"""Real failures from the maintenance log: what foretells them, and which aircraft they hit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.functions import safe_ratio
from fleetmart.operators.aggregates import attach_one_row, exact_median_by
from fleetmart.operators.asof import nearest_rows
from fleetmart.operators.running import running_sums
from fleetmart.plans.reliability import STATUSES
from fleetmart.plans.telemetry import SENSOR_METRICS

FAILURES = ("repair", "replacement")
PROTOCOLS = ("standard", "predictive_v2")
#: A reading this long before a failure, or less, foretells it.
WARNING_DAYS = 30


def unplanned_failures(maintenance: DataFrame) -> DataFrame:
    """(event_id, component_id, performed_at) of unplanned repairs and replacements; repeated rows count once."""
    failed = F.col("unplanned") & F.col("event_type").isin(*FAILURES) & F.col("performed_at").isNotNull()
    return maintenance.where(failed).select("event_id", "component_id", "performed_at").dropDuplicates(["event_id"])


def _days(later: Column, earlier: Column) -> Column:
    return (later - earlier).cast("interval second").cast("decimal(18,6)").cast("double") / 86400


def _span(days: int) -> Column:
    return F.make_dt_interval(F.lit(days))


def followed_readings(readings: DataFrame, failures: DataFrame, days: int = WARNING_DAYS, heavy_min_rows: int = 2_000_000) -> DataFrame:
    """``readings`` with ``followed``: whether their component fails later, within ``days`` days.

    Only the next failure after a reading can decide that, so there is at most one match a reading.
    """
    events = failures.select("component_id", F.col("performed_at").alias("reading_timestamp"))
    found = nearest_rows(readings, events, "component_id", "reading_timestamp", {"_next": F.lit(True)}, F.col("reading_timestamp"), after=True,
                         heavy_min_rows=heavy_min_rows)
    soon = F.col("_next") <= F.col("reading_timestamp") + _span(days)
    return found.withColumn("followed", F.coalesce(soon, F.lit(False))).drop("_next")


def alert_effectiveness(components: DataFrame, readings: DataFrame, maintenance: DataFrame, days: int = WARNING_DAYS,
                        heavy_min_rows: int = 2_000_000) -> DataFrame:
    """Per component type and status: how many readings a failure follows, how many failures such readings precede, and how early.

    Readings and failures of components that are not in ``components`` are left out.
    """
    master = components.select("component_id", "component_type")
    failures = unplanned_failures(maintenance).join(master, "component_id").checkpoint(eager=True)
    slim = readings.select("component_id", "reading_timestamp", "status").where(F.col("status").isin(*STATUSES)).checkpoint(eager=True)
    flagged = followed_readings(slim, failures, days, heavy_min_rows).checkpoint(eager=True)
    # Counted per component first: one of them may hold a large share of the readings.
    counts = (flagged.groupBy("component_id", "status").agg(F.count("*").alias("readings"), F.count_if("followed").alias("readings_followed"))
              .join(master, "component_id").groupBy("component_type", "status")
              .agg(F.sum("readings").alias("readings"), F.sum("readings_followed").alias("readings_followed")))

    # The earliest reading that precedes a failure is the next one from the start of its warning time on.
    starts = failures.select("component_id", "component_type", "performed_at", (F.col("performed_at") - _span(days)).alias("reading_timestamp"))
    first = nearest_rows(starts, flagged.where("followed"), "component_id", "reading_timestamp", {s: F.col("status") == s for s in STATUSES},
                         F.col("reading_timestamp"), after=True, same_time=True, heavy_min_rows=heavy_min_rows)
    warned = first.select("component_type", "performed_at", F.explode(F.array(*[
        F.struct(F.lit(s).alias("status"), F.col(s).alias("first")) for s in STATUSES])).alias("_s")).where("_s.first < performed_at").select(
        "component_type", "_s.status", _days(F.col("performed_at"), F.col("_s.first")).alias("warning_days")).checkpoint(eager=True)
    medians = exact_median_by(warned, "warning_days", ["component_type", "status"], "median_warning_days").withColumnRenamed("n", "failures_preceded")

    grid = master.select("component_type").distinct().select("component_type", F.explode(F.array(*map(F.lit, STATUSES))).alias("status"))
    failed = failures.groupBy("component_type").agg(F.count("*").alias("failures"))
    both = ["component_type", "status"]
    table = grid.join(counts, both, "left").join(failed, "component_type", "left").join(medians, both, "left").fillna(
        0, ["readings", "readings_followed", "failures", "failures_preceded"])
    return table.select(
        *both, "readings", "readings_followed", safe_ratio(F.col("readings_followed"), F.col("readings")).alias("precision"),
        "failures", "failures_preceded", safe_ratio(F.col("failures_preceded"), F.col("failures")).alias("recall"), "median_warning_days")


def failures_by_aircraft(aircraft: DataFrame, components: DataFrame, readings: DataFrame, maintenance: DataFrame,
                         heavy_min_rows: int = 2_000_000) -> DataFrame:
    """Failures per aircraft, each charged to the aircraft that the component's last reading before it names.

    Without such a reading the component's registered aircraft counts. Aircraft
    without failures are shown, and so are those that only readings know.
    """
    failures = unplanned_failures(maintenance).join(components.select("component_id", F.col("aircraft_id").alias("_home")), "component_id").select(
        "component_id", "performed_at", "_home", F.col("performed_at").alias("reading_timestamp")).checkpoint(eager=True)
    slim = readings.select("component_id", "reading_timestamp", "reading_id", "aircraft_id").checkpoint(eager=True)
    charged = nearest_rows(failures, slim, "component_id", "reading_timestamp", {"aircraft_id": F.lit(True)}, F.col("aircraft_id"), after=False,
                           same_time=True, tie=F.col("reading_id"), heavy_min_rows=heavy_min_rows)
    per = charged.groupBy(F.coalesce("aircraft_id", "_home").alias("aircraft_id"), "component_id").agg(
        F.count("*").alias("n"), F.max("performed_at").alias("last")).groupBy("aircraft_id").agg(
        F.sum("n").alias("failures"), F.count("*").alias("components_failed"), F.max("last").alias("last_failure_at"))
    return aircraft.select("aircraft_id", "model", "operator").join(per, "aircraft_id", "full").fillna(0, ["failures", "components_failed"])


def sensor_failure_signs(components: DataFrame, readings: DataFrame, maintenance: DataFrame, days: int = WARNING_DAYS,
                         heavy_min_rows: int = 2_000_000) -> DataFrame:
    """Per sensor metric: how well its values tell readings that a failure follows from others, and the limit that parts them best.

    ``auc`` is the chance that a followed value is above another one. ``separation`` is the share of
    followed values from ``warning_limit`` up, less that share of the others, where it is furthest from 0.
    """
    known = components.select("component_id")
    failures = unplanned_failures(maintenance).join(known, "component_id", "left_semi").checkpoint(eager=True)
    slim = readings.select("component_id", "reading_timestamp", *SENSOR_METRICS).join(known, "component_id", "left_semi").checkpoint(eager=True)
    values = followed_readings(slim, failures, days, heavy_min_rows).unpivot(["followed"], list(SENSOR_METRICS), "metric", "value")
    per_value = values.where("value is not null").groupBy("metric", "value").agg(
        F.count_if("followed").alias("yes"), F.count_if(~F.col("followed")).alias("no"))
    below = running_sums(per_value, "metric", "value", {"yes": "yes_below", "no": "no_below"})  # sums of the smaller values
    totals = per_value.groupBy("metric").agg(F.sum("yes").alias("_yes"), F.sum("no").alias("_no"))
    gap = (F.col("_yes") - F.col("yes_below")) / F.col("_yes") - (F.col("_no") - F.col("no_below")) / F.col("_no")
    # Compared as whole numbers, so that equally far values are found equal.
    far = F.abs((F.col("_yes") - F.col("yes_below")).cast("decimal(38,0)") * F.col("_no") - (F.col("_no") - F.col("no_below")).cast("decimal(38,0)") * F.col("_yes"))
    wins = (F.col("yes").cast("decimal(38,0)") * (2 * F.col("no_below") + F.col("no")))
    both = (F.col("_yes") > 0) & (F.col("_no") > 0)
    found = below.join(F.broadcast(totals), "metric").groupBy("metric").agg(  # ten rows of totals
        F.sum(F.col("yes") + F.col("no")).alias("readings"), F.sum("yes").alias("readings_followed"), F.sum(wins).alias("_wins"),
        F.first("_yes").alias("_yes"), F.first("_no").alias("_no"),
        F.max(F.when(both, F.struct(far.alias("far"), (-F.col("value")).alias("low"), gap.alias("gap")))).alias("_best"))
    metrics = components.sparkSession.createDataFrame([(m,) for m in SENSOR_METRICS], "metric string")
    auc = F.when(both, F.col("_wins").cast("double") / 2 / F.col("_yes") / F.col("_no"))
    return metrics.join(found, "metric", "left").fillna(0, ["readings", "readings_followed"]).select(
        "metric", "readings", "readings_followed", auc.alias("auc"), F.col("_best.gap").alias("separation"), (-F.col("_best.low")).alias("warning_limit"))


def protocol_effect_on_failures(aircraft: DataFrame, components: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Failure rate under predictive_v2 over that under the standard protocol, per component type and for all together (NULL type).

    All components of an aircraft share its protocol, so the 95% interval follows how aircraft differ, not components.
    """
    events = maintenance.dropDuplicates(["event_id"])
    log = events.agg(F.min(F.to_date("performed_at")).alias("_start"), F.max(F.to_date("performed_at")).alias("_end"))
    failures = unplanned_failures(maintenance).groupBy("component_id").agg(F.count("*").alias("f"))
    protocol = aircraft.where(F.col("maintenance_protocol").isin(*PROTOCOLS)).select("aircraft_id", "maintenance_protocol")
    days = F.greatest(F.lit(0), F.datediff("_end", F.greatest("install_date", "_start")))
    own = attach_one_row(components.select("component_id", "component_type", "aircraft_id", "install_date"), log).join(protocol, "aircraft_id").join(
        failures, "component_id", "left").select("component_type", "aircraft_id", "maintenance_protocol", F.coalesce("f", F.lit(0)).alias("f"),
                                                 F.coalesce(days, F.lit(0)).alias("d"))
    per_type = own.groupBy("component_type", "aircraft_id", "maintenance_protocol").agg(F.sum("f").alias("f"), F.sum("d").alias("d")).withColumn("whole", F.lit(False))
    whole = per_type.groupBy("aircraft_id", "maintenance_protocol").agg(F.sum("f").alias("f"), F.sum("d").alias("d")).withColumns(
        {"component_type": F.lit(None).cast("string"), "whole": F.lit(True)})
    row = ["component_type", "whole"]
    # The spread of f - d * F / D over aircraft, from sums of whole numbers.
    sums = per_type.unionByName(whole).groupBy(*row).pivot("maintenance_protocol", list(PROTOCOLS)).agg(
        F.count("aircraft_id").alias("n"), F.sum("f").alias("f"), F.sum("d").alias("d"), F.sum(F.col("f") * F.col("f")).alias("ff"),
        F.sum(F.col("f") * F.col("d")).alias("fd"), F.sum(F.col("d").cast("decimal(20,0)") * F.col("d")).alias("dd")).fillna(0)

    def spread(p: str) -> Column:
        n, f, d, ff, fd, dd = (F.col(f"{p}_{c}").cast("double") for c in ("n", "f", "d", "ff", "fd", "dd"))
        rate = F.try_divide(f, d)
        return F.when((n > 1) & (f > 0), n / F.greatest(n - 1, F.lit(1)) * F.greatest(ff - 2 * rate * fd + rate * rate * dd, F.lit(0.0)) / (f * f))

    rate = lambda p: safe_ratio(F.col(f"{p}_f"), F.col(f"{p}_d"))
    ratio = F.when((F.col("standard_f") > 0) & (F.col("predictive_v2_d") > 0), F.try_divide(rate("predictive_v2"), rate("standard")))
    reach = 1.96 * F.sqrt(spread("standard") + spread("predictive_v2"))
    return sums.select(
        "component_type", F.col("standard_f").cast("bigint").alias("standard_failures"), F.col("standard_d").cast("bigint").alias("standard_days"),
        F.col("predictive_v2_f").cast("bigint").alias("predictive_failures"), F.col("predictive_v2_d").cast("bigint").alias("predictive_days"),
        ratio.alias("rate_ratio"), (ratio * F.exp(-reach)).alias("ci_low"), (ratio * F.exp(reach)).alias("ci_high"))
