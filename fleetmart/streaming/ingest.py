"""Structured Streaming ingest of raw readings, with optional tables of daily fleet health and of alert episodes.

Each micro-batch is validated and staged on its own. Rows go to
``<tables>/stg_telemetry/batch=<id>/reading_date=<day>/`` and rejected rows
to ``<tables>/telemetry_quarantine/batch=<id>/``. A batch keeps only readings
not staged by an earlier batch; a repeat has the same timestamp as its first
copy, so the check reads only the day partitions the batch touches.

Writes for a batch replace that batch's folder whole, so when Spark replays
a batch after a failure (foreachBatch is at-least-once) the result is the
same: no row is lost and none is written twice. Nothing is dropped for
lateness: there is no watermark, and a late reading simply lands in its own
day partition.

With ``health`` on, every batch then recomputes the fleet-health rows of the
days it touched from all staged rows of those days and replaces just those
day partitions of ``<tables>/fleet_health``.

With ``episodes`` on, every batch replaces the runs of alerts of the days it
touched in ``<tables>/alert_runs``. It then joins the runs of the components in
its buckets into episodes anew, so a late reading lengthens, joins, splits or
ends earlier episodes. Runs are far narrower than readings, and those of
untouched days are only read.
"""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetmart.plans import episodes as eps
from fleetmart.plans import reliability as rel
from fleetmart.plans import telemetry as tel
from fleetmart.sources import Publication
from fleetmart.sources.schemas import RAW_TELEMETRY
from fleetmart.sources.sinks import bucket_count, bucket_of, read_buckets

STAGED = "stg_telemetry"
QUARANTINE = "telemetry_quarantine"
HEALTH = "fleet_health"
RUNS, EPISODES = "alert_runs", "alert_episodes"
#: Buckets of a new table of episodes; an existing one keeps its number.
EPISODE_BUCKETS = 64


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def _read(spark: SparkSession, tables: str, name: str, schema: StructType) -> DataFrame:
    """A table with a declared schema; it may be missing, or its batches may hold no rows at all."""
    path = posixpath.join(tables, name)
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def _staged(spark: SparkSession, tables: str) -> DataFrame:
    columns = tel.stage_telemetry(spark.createDataFrame([], RAW_TELEMETRY)).schema.fields
    return _read(spark, tables, STAGED, StructType([*columns]).add("batch", "integer").add("reading_date", "date"))


def evenly(batch: DataFrame) -> DataFrame:
    """The readings of a batch dealt out evenly: files arrive in all sizes, and a large one would have its JSON parsed in one task."""
    return batch.hint("rebalance")


def _repeated(accepted: DataFrame, earlier: DataFrame) -> DataFrame:
    """The ids that come more than once in a batch and the ``earlier`` rows of its days, with the one row of the batch to keep, or -1 for none.

    Only ids are shuffled to find them. As repeats are few, Spark then sends them to the readings, not the readings to them.
    """
    ids = accepted.select("reading_id", "_row").unionByName(earlier.select("reading_id", F.lit(-1).cast("bigint").alias("_row")))
    return ids.groupBy("reading_id").agg(F.min("_row").alias("_kept"), F.count(F.lit(1)).alias("_n")).where("_n > 1").select(
        F.col("reading_id").alias("_repeated"), "_kept")


def _update_episodes(spark: SparkSession, tables: str, touched: DataFrame, batch_id: int) -> None:
    """Bring the episodes of the components in a batch up to date; ``touched`` holds all staged rows of its days."""
    count = bucket_count(spark, tables, EPISODES) or EPISODE_BUCKETS
    bucket = bucket_of("component_id", count)
    changed = {r[0] for r in touched.where(F.col("batch") == batch_id).select(bucket).distinct().collect()}  # at most ``count``
    if not changed:
        return
    by_day = eps.hourly_runs(touched).withColumn("reading_date", F.to_date("started_at"))
    (tel.by_day(by_day).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("reading_date")
     .parquet(posixpath.join(tables, RUNS)))
    stored = _read(spark, tables, RUNS, by_day.schema).where(bucket.isin(changed))
    update = Publication(spark, tables)
    update.write_buckets(EPISODES, eps.episodes_of_runs(stored), "component_id", count, changed)
    update.commit()


def stage_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables: str, health: bool, episodes: bool = False) -> None:
    """Stage one micro-batch of raw readings (and refresh the health of the days and the episodes it touched)."""
    rows = tel.sorted_out(tel.validate_readings(evenly(batch))).withColumn("_row", F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
    repeated = None
    try:
        tel.quarantined(rows).write.mode("overwrite").parquet(
            posixpath.join(tables, QUARANTINE, f"batch={batch_id}"))
        accepted = rows.where(F.col("reject_reason").isNull()).select(*tel.STAGED_COLUMNS, F.to_date("reading_timestamp").alias("reading_date"), "_row")
        # The days of one batch: bounded by the calendar, not by the row count.
        days = [r["reading_date"] for r in accepted.select("reading_date").distinct().collect()]
        earlier = _staged(spark, tables).where(F.col("reading_date").isin(days) & (F.col("batch") < batch_id))
        repeated = _repeated(accepted, earlier).persist(StorageLevel.MEMORY_AND_DISK)
        repeated.count()  # once they are stored, Spark knows how few they are
        fresh = accepted.join(repeated, F.col("reading_id").eqNullSafe(F.col("_repeated")), "left").where(
            "_kept is null or _kept = _row").drop("_row", "_repeated", "_kept")
        tel.by_day(fresh).write.mode("overwrite").partitionBy("reading_date").parquet(
            posixpath.join(tables, STAGED, f"batch={batch_id}"))
        touched = _staged(spark, tables).where(F.col("reading_date").isin(days) & (F.col("batch") <= batch_id))
        if episodes and days:
            _update_episodes(spark, tables, touched, batch_id)
        if health and days:
            daily = rel.fleet_health(touched.drop("batch", "reading_date"))
            (daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date")
             .parquet(posixpath.join(tables, HEALTH)))
    finally:
        rows.unpersist()
        if repeated is not None:
            repeated.unpersist()


def start_telemetry_stream(
    spark: SparkSession, source: str, tables: str, checkpoint: str, *, fmt: str = "parquet",
    health: bool = False, episodes: bool = False, max_files_per_trigger: int = 1, available_now: bool = True,
):
    """Start the ingest stream over files arriving in ``source``; returns the StreamingQuery."""
    reader = spark.readStream.schema(RAW_TELEMETRY).option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.format(fmt).load(source)
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: stage_batch(spark, df, batch_id, tables, health, episodes)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def staged_table(spark: SparkSession, tables: str) -> DataFrame:
    """The staged readings written so far, in staged column order."""
    return _staged(spark, tables).select(*tel.STAGED_COLUMNS)


def quarantine_table(spark: SparkSession, tables: str) -> DataFrame:
    schema = StructType([*RAW_TELEMETRY.fields]).add("reject_reason", "string").add("batch", "integer")
    return _read(spark, tables, QUARANTINE, schema).select(*tel.RAW_COLUMNS, "reject_reason")


def health_table(spark: SparkSession, tables: str) -> DataFrame:
    health = rel.fleet_health(staged_table(spark, tables).limit(0)).schema
    return _read(spark, tables, HEALTH, health).select(
        "date", "health_ratio", "aircraft_with_alerts", "fleet_avg_severity", "total_components_monitored")


def episodes_table(spark: SparkSession, tables: str) -> DataFrame:
    """The alert episodes of all readings staged so far."""
    return read_buckets(spark, tables, EPISODES, eps.alert_episodes(staged_table(spark, tables).limit(0)).schema)
