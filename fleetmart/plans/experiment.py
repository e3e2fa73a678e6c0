"""The maintenance-protocol experiment: failure labels, rates, intervals and tests.

A component is labelled failed when its critical-reading count is at or above
the fleet median. The label and the severity features come from the same
readings, so models trained on them see leaked information; that is kept on
purpose, as the analysis it reproduces does the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions import safe_ratio
from fleetmart.operators import stats
from fleetmart.operators.aggregates import attach_one_row, exact_median_by

STANDARD, PREDICTIVE = "standard", "predictive_v2"


def failure_labels(outcomes: DataFrame) -> DataFrame:
    """Each component with the fleet median of critical counts and ``failed`` = count >= median."""
    threshold = exact_median_by(outcomes, "critical_count", out="threshold").select("threshold")
    labelled = attach_one_row(outcomes, threshold)
    return labelled.select(
        "component_id", "component_type", "maintenance_protocol", "critical_count", "threshold",
        (F.col("critical_count") >= F.col("threshold")).cast("int").alias("failed"))


def protocol_label_crosstab(labels: DataFrame) -> DataFrame:
    """Protocol × label counts, zero-filled over protocols present and label values present."""
    present = labels.agg(F.max((F.col("failed") == 0).cast("int")).alias("_has0"),
                         F.max((F.col("failed") == 1).cast("int")).alias("_has1"))
    per = labels.where(F.col("maintenance_protocol").isNotNull()).groupBy("maintenance_protocol").agg(
        F.count(F.when(F.col("failed") == 0, 1)).alias("0"), F.count(F.when(F.col("failed") == 1, 1)).alias("1"))
    long = per.unpivot(["maintenance_protocol"], ["0", "1"], "failed", "components")
    long = attach_one_row(long, present).where(
        ((F.col("failed") == "0") & (F.col("_has0") == 1)) | ((F.col("failed") == "1") & (F.col("_has1") == 1)))
    return long.select("maintenance_protocol", F.col("failed").cast("int").alias("failed"),
                       F.col("components").cast("bigint").alias("components"))


def severity_welch_test(outcomes: DataFrame) -> DataFrame:
    """Welch's t-test of component mean severity, predictive_v2 against standard."""
    return stats.welch_t_test(outcomes, "avg_severity", "maintenance_protocol", PREDICTIVE, STANDARD)


def protocol_failure_chi_square(crosstab: DataFrame) -> DataFrame:
    return stats.chi_square_test(crosstab, "maintenance_protocol", "failed", "components")


def protocol_failure_rates(labels: DataFrame) -> DataFrame:
    return labels.where(F.col("maintenance_protocol").isNotNull()).groupBy("maintenance_protocol").agg(
        F.count(F.lit(1)).alias("components"), F.sum("failed").cast("bigint").alias("failures"),
    ).withColumn("failure_rate", safe_ratio(F.col("failures"), F.col("components")))


def failure_rate_intervals(rates: DataFrame) -> DataFrame:
    """95% Wilson interval per arm, error bar lengths and whether the two arms' intervals overlap."""
    p, n = F.col("failure_rate"), F.col("components")
    lo, hi = stats.wilson_interval(p, n)
    arms = rates.select("maintenance_protocol", "failure_rate", lo.alias("ci_low"), hi.alias("ci_high"))
    arms = arms.withColumn("err_low", F.col("failure_rate") - F.col("ci_low")).withColumn(
        "err_high", F.col("ci_high") - F.col("failure_rate"))
    is_s, is_p = F.col("maintenance_protocol") == STANDARD, F.col("maintenance_protocol") == PREDICTIVE
    ends = arms.agg(F.max(F.when(is_s, F.col("ci_low"))).alias("_s_lo"), F.max(F.when(is_s, F.col("ci_high"))).alias("_s_hi"),
                    F.max(F.when(is_p, F.col("ci_low"))).alias("_p_lo"), F.max(F.when(is_p, F.col("ci_high"))).alias("_p_hi"))
    disjoint = (F.col("_s_hi") < F.col("_p_lo")) | (F.col("_p_hi") < F.col("_s_lo"))
    both = F.col("_s_lo").isNotNull() & F.col("_p_lo").isNotNull()
    return attach_one_row(arms, ends).select(
        "maintenance_protocol", "failure_rate", "ci_low", "ci_high", "err_low", "err_high",
        F.when(both, ~disjoint).alias("intervals_overlap"))


def experiment_report(welch: DataFrame, chi: DataFrame, intervals: DataFrame, logistic_auc: DataFrame) -> DataFrame:
    """One summary row from the one-row test results, the two arms and the model's AUC."""
    is_s, is_p = F.col("maintenance_protocol") == STANDARD, F.col("maintenance_protocol") == PREDICTIVE
    arms = intervals.agg(
        F.max(F.when(is_s, F.col("failure_rate"))).alias("standard_rate"),
        F.max(F.when(is_s, F.col("ci_low"))).alias("standard_ci_low"),
        F.max(F.when(is_s, F.col("ci_high"))).alias("standard_ci_high"),
        F.max(F.when(is_p, F.col("failure_rate"))).alias("predictive_rate"),
        F.max(F.when(is_p, F.col("ci_low"))).alias("predictive_ci_low"),
        F.max(F.when(is_p, F.col("ci_high"))).alias("predictive_ci_high"),
        F.first("intervals_overlap", ignorenulls=True).alias("intervals_overlap"))
    row = attach_one_row(welch.select(F.col("p_value").alias("t_p_value"), F.col("significant").alias("t_significant")),
                         chi.select(F.col("p_value").alias("chi2_p_value"), F.col("significant").alias("chi2_significant")))
    row = attach_one_row(attach_one_row(row, arms), logistic_auc.select(F.col("roc_auc").alias("logistic_auc")))
    return row.select(
        "t_p_value", "t_significant", "chi2_p_value", "chi2_significant", "standard_rate", "standard_ci_low",
        "standard_ci_high", "predictive_rate", "predictive_ci_low", "predictive_ci_high",
        F.abs(F.col("standard_rate") - F.col("predictive_rate")).alias("absolute_reduction"),
        "intervals_overlap", "logistic_auc")
