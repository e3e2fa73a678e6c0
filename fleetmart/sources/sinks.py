"""Writers: CSV and JSON Lines exports, views, and tables replaced whole and atomically.

A published table is a folder of immutable versions. One manifest in the root
folder names the current version of every table. A rebuild writes new versions of
all the tables it changes and then replaces the manifest by a single overwriting
rename, so readers see either all the previous tables or all the new ones, and a
run that stops at any point leaves one or the other. One writer at a time may
publish under a root.

A table may also be kept in buckets by the hash of a key, each with a version of its
own, so that a change of a few keys rewrites only their buckets.
"""

from __future__ import annotations

import json
import posixpath
import time
import uuid

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_TABLES"
BUCKET = "_bucket"


def write_csv(df: DataFrame, path: str) -> str:
    """Export with a header row and no index column, replacing an earlier export whole.

    Quotes inside a text are doubled and padding stays, as CSV readers expect.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def write_jsonl(df: DataFrame, path: str) -> str:
    """Export one JSON record per line, replacing an earlier export whole."""
    df.write.mode("overwrite").json(path)
    return path


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as a temporary view (evaluated by each reader)."""
    df.createOrReplaceTempView(name)
    return df


def _hadoop_path(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _versions(spark: SparkSession, root: str) -> dict[str, str | dict]:
    """The current version of every table published under ``root``; of tables in buckets, their number and the version of each."""
    fs, jpath = _hadoop_path(spark, posixpath.join(root, MANIFEST))
    if not fs.exists(jpath):
        return {}
    stream = fs.open(jpath)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _replace_manifest(spark: SparkSession, root: str, versions: dict[str, str | dict]) -> None:
    fs, new = _hadoop_path(spark, posixpath.join(root, f"{MANIFEST}.{uuid.uuid4().hex}"))
    out = fs.create(new, True)
    out.write(bytearray(json.dumps(versions, sort_keys=True).encode()))
    out.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    overwrite[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    target = fs.makeQualified(hadoop.Path(posixpath.join(root, MANIFEST)))
    hadoop.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration()).rename(fs.makeQualified(new), target, overwrite)


def _new_version() -> str:
    return f"v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def bucket_of(key: str, count: int):
    """The bucket of a key, from 0 to ``count`` - 1."""
    return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")


class Publication:
    """New versions of related tables, which ``commit`` makes current all at once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.written = spark, root, {}

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Store a new version of table ``name`` and return it; readers don't see it yet."""
        version = _new_version()
        target = posixpath.join(self.root, name, version)
        df.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(target)
        self.written[name] = version
        return self.spark.read.schema(df.schema).parquet(target)

    def write_buckets(self, name: str, df: DataFrame, key: str, count: int, touched: Collection[int]) -> None:
        """Store new versions of the buckets ``touched`` of a table; ``df`` holds all rows that they have from now on, and no others."""
        version = _new_version()
        target = posixpath.join(self.root, name, version)
        placed = df.withColumn(BUCKET, bucket_of(key, count)).hint("rebalance", F.col(BUCKET))
        placed.write.mode("errorifexists").partitionBy(BUCKET).parquet(target)
        fs, folder = _hadoop_path(self.spark, target)
        filled = {f.getPath().getName().partition("=")[2] for f in fs.listStatus(folder) if f.isDirectory()}
        others = {b: v for b, v in _versions(self.spark, self.root).get(name, {"versions": {}})["versions"].items() if int(b) not in touched}
        self.written[name] = {"count": count, "versions": others | {b: version for b in filled}}

    def commit(self) -> None:
        _replace_manifest(self.spark, self.root, _versions(self.spark, self.root) | self.written)


def publish_tables(tables: dict[str, DataFrame], root: str, partition_by: dict[str, list[str]] | None = None) -> None:
    """Rebuild several tables and swap them in together; ``partition_by`` maps names to partition columns."""
    new = Publication(next(iter(tables.values())).sparkSession, root)
    for name, df in tables.items():
        new.write(name, df, (partition_by or {}).get(name))
    new.commit()


def publish_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> None:
    """Rebuild table ``name`` under ``root`` in full and publish it atomically."""
    publish_tables({name: df}, root, {name: partition_by or []})


def published_path(spark: SparkSession, root: str, name: str) -> str | None:
    version = _versions(spark, root).get(name)
    return posixpath.join(root, name, version) if version else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the current version of a published table."""
    path = published_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"table {name} has not been published under {root}")
    return spark.read.parquet(path)


def bucket_count(spark: SparkSession, root: str, name: str) -> int | None:
    """How many buckets a published table has; None before it is published."""
    return _versions(spark, root).get(name, {"count": None})["count"]


def read_buckets(spark: SparkSession, root: str, name: str, schema, only: Collection[int] | None = None) -> DataFrame:
    """The rows of a table in buckets, or of the buckets ``only``; empty before it is published."""
    versions = _versions(spark, root).get(name, {"versions": {}})["versions"]
    paths = [posixpath.join(root, name, v, f"{BUCKET}={b}") for b, v in versions.items() if only is None or int(b) in only]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
