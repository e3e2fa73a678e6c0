"""Per-reading trend columns within each component, and each component's latest reading.

Window columns are computed in (reading_timestamp, reading_id) order within a
component. "7d" and "14d" are row frames, as in the model they come from: the
reading and the six, respectively thirteen, readings before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.functions import diff_minutes
from fleetmart.operators.windows import POS, SIZE, heavy_keys, hour_bucket, ordered_window
from fleetmart.plans.telemetry import SENSOR_METRICS

TREND_COLUMNS = (
    "reading_id", "component_id", "aircraft_id", "component_type", "reading_timestamp", "status",
    *SENSOR_METRICS, "alert_severity_score", "maintenance_protocol", "model", "operator", "base_location",
    "prev_pressure", "prev_temp", "prev_severity", "pressure_7d_avg", "temp_7d_avg", "severity_14d_std",
    "minutes_since_last_alert", "recency_rank",
)

LOOKBACK = 13  # the widest frame: the reading and the 13 before it
ALERTS = ("WARNING", "CRITICAL")


def _trend_columns(df: DataFrame, parts: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*parts).orderBy(*order)
    prev_status = F.lag("status").over(w)
    prev_time = F.lag("reading_timestamp").over(w)
    return df.select(
        *df.columns,
        F.lag("pressure_psi").over(w).alias("prev_pressure"),
        F.lag("temp_c").over(w).alias("prev_temp"),
        F.lag("alert_severity_score").over(w).alias("prev_severity"),
        F.avg("pressure_psi").over(w.rowsBetween(-6, 0)).alias("pressure_7d_avg"),
        F.avg("temp_c").over(w.rowsBetween(-6, 0)).alias("temp_7d_avg"),
        F.stddev_samp("alert_severity_score").over(w.rowsBetween(-LOOKBACK, 0)).alias("severity_14d_std"),
        F.when(prev_status.isin(*ALERTS), diff_minutes(prev_time, F.col("reading_timestamp")))
        .alias("minutes_since_last_alert"),
        (F.col(SIZE) - F.col(POS) + 1).cast("int").alias("recency_rank"),
    )


def sensor_trends(
    readings: DataFrame,
    *,
    prepare=None,
    heavy_min_rows: int = 2_000_000,
    broadcast_keys: int = 100_000,
    block_rows: int = 1_000_000,
) -> DataFrame:
    """Trend columns for each staged reading; ``readings`` may still hold exact repeats.

    Components holding more than ``heavy_min_rows`` rows are split over many
    tasks (see ``fleetmart.operators.windows``).
    With ``prepare``, ``readings`` are raw rows and ``prepare`` stages them
    after the split, so the heavy-key count reads only the component column.
    Pass ``heavy_min_rows=0`` to split every component (used to test both paths).
    """
    heavy = heavy_keys(readings.select("component_id"), "component_id", heavy_min_rows, broadcast_keys)

    def staged(frame):
        return (prepare(frame) if prepare else frame).drop("flight_hours_at_reading")

    out = ordered_window(
        readings, "component_id", ["reading_timestamp", "reading_id"], _trend_columns,
        chunk=hour_bucket(F.col("reading_timestamp")), heavy=heavy, lookback=LOOKBACK,
        block_rows=block_rows, dedupe_col="reading_id", prepare=staged,
    )
    return out.select(*TREND_COLUMNS)


def latest_component_readings(readings: DataFrame) -> DataFrame:
    """Each component's last reading by (reading_timestamp, reading_id): one partial aggregate, no sort."""
    latest = F.max_by(
        F.struct("reading_id", "aircraft_id", "component_type", "reading_timestamp", "status", "alert_severity_score"),
        F.struct("reading_timestamp", "reading_id"),
    )
    return readings.groupBy("component_id").agg(latest.alias("_r")).select(
        "component_id", "_r.reading_id", "_r.aircraft_id", "_r.component_type", "_r.reading_timestamp",
        "_r.status", "_r.alert_severity_score")
