"""Declarative data checks that return the violating values or rows (an empty result passes)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_violations(df: DataFrame, model: str, column: str) -> DataFrame:
    """Non-NULL values held by more than one row: model, column_name, value, occurrences."""
    return all_unique_violations([(df, model, column)])


def all_unique_violations(columns: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """``unique_violations`` of several columns, each given as (rows, model, column).

    The values of all columns are counted together. If each column were counted on its own, Spark could
    join the counts partition by partition, and a task would hold the values of all columns at once.
    """
    values = reduce(DataFrame.unionByName, [df.where(F.col(c).isNotNull()).select(
        F.lit(model).alias("model"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for df, model, c in columns])
    return values.groupBy("model", "column_name", "value").agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def not_null_violations(df: DataFrame, model: str, column: str, key: str) -> DataFrame:
    """Rows whose ``column`` is NULL, identified by the model's key column as text."""
    return df.where(F.col(column).isNull()).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.col(key).cast("string").alias("row_key"))


def accepted_values_violations(df: DataFrame, model: str, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct values outside ``values`` (exact text; NULL passes) with their row counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", "occurrences"))


def relationship_violations(child: DataFrame, model: str, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-NULL child keys with no parent, with the child rows holding them.

    Child keys are counted first, so the anti-join sees one row per distinct key.
    """
    keys = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_k")).agg(
        F.count(F.lit(1)).alias("occurrences"))
    parents = parent.select(F.col(field).alias("_k")).where(F.col("_k").isNotNull())
    return keys.join(parents, "_k", "left_anti").select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.col("_k").cast("string").alias("value"),
        "occurrences")


def differ(lhs: Column, rhs: Column) -> Column:
    """Whether two amounts differ; a NULL side passes."""
    return lhs.cast("decimal(38,2)") != rhs.cast("decimal(38,2)")


def expression_violations(df: DataFrame, check: str, key: str, lhs: Column, rhs: Column) -> DataFrame:
    """Rows where ``lhs = rhs`` is false; a NULL side passes."""
    return df.select(F.col(key).cast("string").alias("row_key"), lhs.cast("decimal(38,2)").alias("lhs"),
                     rhs.cast("decimal(38,2)").alias("rhs")).where(F.col("lhs") != F.col("rhs")).select(
        F.lit(check).alias("check"), "row_key", "lhs", "rhs")


def missing_cells(df: DataFrame, table: str) -> DataFrame:
    """NULL cells per column, plus a '*' row with the table's total (one pass over the table)."""
    cols = df.columns
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
    long = counts.unpivot([], cols, "column_name", "missing")
    total = counts.select(F.lit("*").alias("column_name"), sum((F.col(c) for c in cols), F.lit(0)).alias("missing"))
    return long.unionByName(total).select(F.lit(table).alias("table_name"), "column_name",
                                          F.col("missing").cast("bigint").alias("missing"))
