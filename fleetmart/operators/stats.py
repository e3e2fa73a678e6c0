"""Hypothesis tests reduced to sufficient statistics on Spark; p-values from commons-math via ``reflect``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.operators.aggregates import attach_one_row

Z95 = 1.959963984540054  # two-sided 95% normal quantile


def _java_double(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided tail probability of Student's t: I_{dof/(dof+t²)}(dof/2, 1/2)."""
    x = dof / (dof + t * t)
    p = _java_double("org.apache.commons.math3.special.Beta", "regularizedBeta", x, dof / 2, F.lit(0.5))
    return F.when(t.isNotNull() & dof.isNotNull() & ~F.isnan(t) & (dof > 0), p)


def chi_square_upper_p(chi2: Column, dof: Column) -> Column:
    """Upper tail of the chi-square distribution: Q(dof/2, chi2/2)."""
    q = _java_double("org.apache.commons.math3.special.Gamma", "regularizedGammaQ", dof / 2, chi2 / 2)
    return F.when(dof == 0, F.lit(1.0)).when(chi2.isNotNull(), q)


def welch_t_test(df: DataFrame, value: str, group: str, a: str, b: str) -> DataFrame:
    """Two-sided unequal-variance t-test of ``value``, group ``a`` minus group ``b`` (one row)."""
    v = F.col(value)
    in_a, in_b = F.col(group) == F.lit(a), F.col(group) == F.lit(b)
    s = df.where(v.isNotNull()).agg(
        F.count(F.when(in_a, v)).alias("n_a"), F.count(F.when(in_b, v)).alias("n_b"),
        F.avg(F.when(in_a, v)).alias("mean_a"), F.avg(F.when(in_b, v)).alias("mean_b"),
        F.var_samp(F.when(in_a, v)).alias("_va"), F.var_samp(F.when(in_b, v)).alias("_vb"))
    ua, ub = F.col("_va") / F.col("n_a"), F.col("_vb") / F.col("n_b")
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2)
    t = F.when(ok, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(ua + ub))
    dof = F.when(ok, F.pow(ua + ub, 2) / (F.pow(ua, 2) / (F.col("n_a") - 1) + F.pow(ub, 2) / (F.col("n_b") - 1)))
    out = s.select(F.lit(a).alias("protocol_a"), F.lit(b).alias("protocol_b"), "n_a", "n_b", "mean_a", "mean_b",
                   t.alias("t_stat"), dof.alias("dof"))
    return out.withColumn("p_value", student_t_two_sided_p(F.col("t_stat"), F.col("dof"))).withColumn(
        "significant", F.col("p_value") < 0.05)


def chi_square_test(cells: DataFrame, row: str, col: str, count: str) -> DataFrame:
    """Chi-square test of independence over a filled contingency table, Yates-corrected at one dof."""
    rows = cells.groupBy(row).agg(F.sum(count).alias("_r"))
    cols = cells.groupBy(col).agg(F.sum(count).alias("_c"))
    shape = cells.agg(F.sum(count).alias("_n"), F.count_distinct(row).alias("_nr"), F.count_distinct(col).alias("_nc"))
    full = attach_one_row(cells.join(rows, row).join(cols, col), shape)
    dof = (F.col("_nr") - 1) * (F.col("_nc") - 1)
    expected = F.col("_r") * F.col("_c") / F.col("_n")
    gap = F.abs(F.col(count) - expected)
    gap = F.when(dof == 1, F.greatest(gap - 0.5, F.lit(0.0))).otherwise(gap)
    stat = full.agg(F.sum(gap * gap / expected).alias("_chi2"), F.first(dof).alias("dof"))
    chi2 = F.when(F.col("dof") == 0, F.lit(0.0)).otherwise(F.col("_chi2"))
    return stat.select(chi2.alias("chi2"), F.col("dof").cast("bigint").alias("dof")).withColumn(
        "p_value", chi_square_upper_p(F.col("chi2"), F.col("dof"))).withColumn("significant", F.col("p_value") < 0.05)


def wilson_interval(p: Column, n: Column, z: float = Z95) -> tuple[Column, Column]:
    """Wilson score interval (low, high) of a proportion ``p`` over ``n`` trials."""
    z2 = z * z
    centre = p + z2 / (2 * n)
    half = z * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n))
    denom = 1 + z2 / n
    return (centre - half) / denom, (centre + half) / denom
