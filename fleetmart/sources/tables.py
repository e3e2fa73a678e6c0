"""Readers: raw sources by logical name, CSV and JSON Lines with declared schemas."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetmart.sources.schemas import SCHEMAS


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    suffix = {"parquet": ".parquet", "json": ".jsonl", "csv": ".csv"}[fmt]
    return posixpath.join(root, name + suffix)


def read_raw(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan raw source ``name`` under ``root`` with its declared schema.

    The same columns may come as Parquet (``name.parquet``), JSON Lines
    (``name.jsonl``) or header CSV (``name.csv``).
    """
    schema = SCHEMAS[name]
    path = table_path(root, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "json":
        return read_jsonl(spark, path, schema)
    return read_csv(spark, path, schema)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a raw source by logical name, or a registered view when ``root`` is None."""
    if root is None:
        return spark.table(name)
    return read_raw(spark, root, name)


#: What the CSV parser puts for a field without characters, so that a quoted empty text stays one.
ABSENT = "\ue000"


def read_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True) -> DataFrame:
    """Header CSV with quoted fields; ``True``/``False`` parse as booleans.

    Texts may hold line breaks unless ``multi_line`` is off, which lets Spark
    split large files.
    """
    return (spark.read.schema(schema).option("header", True).option("quote", '"')
            .option("escape", '"').option("multiLine", multi_line).option("nullValue", ABSENT).option("mode", "PERMISSIVE").csv(path))


def read_jsonl(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One JSON record per line, read with a declared schema."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
