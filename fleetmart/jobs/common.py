"""Shared loading of the raw sources and the staged readings for jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmart.plans.telemetry import accepted_readings, collapse_repeats, stage_aircraft, stage_components
from fleetmart.sources import read_raw


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_raw(spark, root, name)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all cores when its scan yields fewer partitions than cores.

    Large inputs come as many files and splits, so this is a no-op there; a
    small file in one row group would otherwise parse its JSON in one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def accepted(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted reading in staged form, exact repeats still present."""
    return accepted_readings(spread(raw(spark, root, "raw_telemetry")))


def staged(spark: SparkSession, root: str) -> DataFrame:
    """The staged readings: accepted, typed, one row per reading_id."""
    return collapse_repeats(accepted(spark, root))


def components(spark: SparkSession, root: str) -> DataFrame:
    return stage_components(raw(spark, root, "raw_components"))


def aircraft(spark: SparkSession, root: str) -> DataFrame:
    return stage_aircraft(raw(spark, root, "raw_aircraft"))


def publish_result(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Rebuild table ``name`` in the workspace and return the stored table."""
    from fleetmart.session import workspace
    from fleetmart.sources import publish_table, read_published
    tables = workspace(spark, "tables")
    publish_table(df, tables, name)
    return read_published(spark, tables, name)


def export_result(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a stored table, export that as a header CSV folder, return the table.

    The CSV folder in the workspace is replaced whole on every run.
    """
    import posixpath
    from fleetmart.session import workspace
    from fleetmart.sources import write_csv
    stored = publish_result(spark, name, df)
    write_csv(stored, posixpath.join(workspace(spark, "exports"), name))
    return stored
