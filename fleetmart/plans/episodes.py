"""Alert episodes: unbroken runs of alerts among one component's readings, from the first alert to the recovery.

Runs are found in two steps, so a component with a large share of the readings is never
one task: first within each hour, then across hours. Only the first and last run of an
hour can go on in another hour; the runs between them are complete and skip the second step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.operators.windows import hour_bucket
from fleetmart.plans.trends import ALERTS

EPISODE_COLUMNS = ("first_reading_id", "component_id", "aircraft_id", "component_type", "started_at", "last_alert_at",
                   "ended_at", "alerts", "critical_alerts", "max_severity")


def _joined(runs: DataFrame, parts: Sequence[str]) -> DataFrame:
    """Join neighbouring runs of one kind; each gets its ``place`` in ``parts`` and the start of the next as its end."""
    in_order = Window.partitionBy(*parts).orderBy("started_at", "first_reading_id")
    # A run that has ended doesn't go on, even if the next row is of its kind: complete runs between them are left out.
    begins = ~F.lag("alert").over(in_order).eqNullSafe(F.col("alert")) | F.lag("ended_at").over(in_order).isNotNull()
    numbered = runs.withColumn("_begins", begins.cast("int")).withColumn("place", F.sum("_begins").over(in_order))
    first = F.min(F.struct("started_at", "first_reading_id", "aircraft_id", "component_type")).alias("_first")
    whole = numbered.groupBy(*parts, "place", "alert").agg(
        first, F.max("last_alert_at").alias("last_alert_at"), F.max("ended_at").alias("_ended"), F.sum("alerts").alias("alerts"),
        F.sum("critical_alerts").alias("critical_alerts"), F.max("max_severity").alias("max_severity"))
    after = F.lead("_first.started_at").over(Window.partitionBy(*parts).orderBy("place"))
    return whole.select(*parts, "alert", "place", "_first.*", F.coalesce("_ended", after).alias("ended_at"),
                        "last_alert_at", "alerts", "critical_alerts", "max_severity")


def hourly_runs(readings: DataFrame) -> DataFrame:
    """Runs of alerts, and of other readings, within each component and hour of staged readings.

    ``complete`` runs neither began in an earlier hour nor go on in a later one; those of other readings are left out.
    """
    alert = F.coalesce(F.col("status").isin(*ALERTS), F.lit(False))
    single = readings.select(
        "component_id", hour_bucket(F.col("reading_timestamp")).alias("hour"), alert.alias("alert"),
        F.col("reading_id").alias("first_reading_id"), "aircraft_id", "component_type", F.col("reading_timestamp").alias("started_at"),
        F.col("reading_timestamp").alias("last_alert_at"), F.lit(None).cast("timestamp_ntz").alias("ended_at"), alert.cast("bigint").alias("alerts"),
        F.coalesce(F.col("status") == "CRITICAL", F.lit(False)).cast("bigint").alias("critical_alerts"),
        F.col("alert_severity_score").cast("bigint").alias("max_severity"))
    runs = _joined(single, ["component_id", "hour"])
    return runs.withColumn("complete", (F.col("place") > 1) & F.col("ended_at").isNotNull()).where("alert or not complete").drop("place", "hour")


def episodes_of_runs(runs: DataFrame) -> DataFrame:
    """One row per alert episode, from all runs of the components in ``runs``."""
    across = _joined(runs.where("not complete"), ["component_id"])
    return across.where("alert").select(*EPISODE_COLUMNS).unionByName(runs.where("complete").select(*EPISODE_COLUMNS))


def alert_episodes(readings: DataFrame) -> DataFrame:
    """One row per alert episode of staged readings; ``ended_at`` is null while it is open."""
    return episodes_of_runs(hourly_runs(readings))
