"""Intermediate tables of one run, written to the shared folder to cut lineage."""

from __future__ import annotations

import posixpath
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.session import run_folder


def written_order() -> Column:
    """A number that grows, with gaps, in the order in which Spark wrote the rows of a stored Parquet table.

    Files are read back by size, so only their names (task, then file of the task)
    and the rows' places in them tell that order. To select from the table as read.
    """
    name = F.col("_metadata.file_name")
    number = lambda pattern: F.regexp_extract(name, pattern, 1).cast("long")
    return F.shiftleft(number("^part-(\\d+)"), 42) + F.shiftleft(number("-c(\\d+)\\."), 32) + F.col("_metadata.row_index")


class Run:
    """Stores tables of a run where every executor can read them again after a loss."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self._numbers = spark, run_folder(spark, job), count()

    def store(self, df: DataFrame, name: str = "step") -> DataFrame:
        path = posixpath.join(self.folder, f"{name}-{next(self._numbers)}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
