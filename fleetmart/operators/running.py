"""Running sums within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sums(df: DataFrame, by: str, order: str, sums: dict[str, str], partitions: int | None = None) -> DataFrame:
    """``df`` with, for every column named in ``sums``, its sum over the rows of the group ``by`` with a smaller ``order``.

    The rows are cut into ranges by group and order, summed within each, and
    shifted by the sums of the ranges before; there is one row a range and group for
    that. ``order`` must be unique within a group.
    """
    ranged = df.repartitionByRange(partitions or df.sparkSession.sparkContext.defaultParallelism, by, order)
    # Stored, as a range must hold the same rows each time it is read.
    ranged = ranged.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.partitionBy(by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranged.groupBy(by, "_range").agg(*[F.sum(c).alias(f"_sum_{c}") for c in sums]).select(
        F.col(by).alias("_by"), F.col("_range").alias("_at"), *[F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)).alias(f"_shift_{c}") for c in sums])
    within = Window.partitionBy(by, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    joined = ranged.withColumns({out: F.coalesce(F.sum(c).over(within), F.lit(0)) for c, out in sums.items()}).join(
        shifts, ranged[by].eqNullSafe(F.col("_by")) & (F.col("_range") == F.col("_at")))
    return joined.select(*df.columns, *[(F.col(out) + F.col(f"_shift_{c}")).alias(out) for c, out in sums.items()])
