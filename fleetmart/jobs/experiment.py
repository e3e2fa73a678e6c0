"""Protocol experiment jobs: labels, contingency table, tests, rates, intervals and the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmart.jobs import fleet
from fleetmart.operators import ml
from fleetmart.operators.splits import random_split, stratified_split
from fleetmart.plans import experiment as ex
from fleetmart.plans import models as md
from fleetmart.session import workspace
from fleetmart.sources import publish_table


def failure_labels(spark: SparkSession, root: str) -> DataFrame:
    # The labels read the outcomes twice: for the threshold of each type, and for the components.
    return ex.failure_labels(fleet.component_outcomes(spark, root).checkpoint(eager=True))


def protocol_label_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return ex.protocol_label_crosstab(failure_labels(spark, root))


def severity_welch_test(spark: SparkSession, root: str) -> DataFrame:
    return ex.severity_welch_test(fleet.component_outcomes(spark, root))


def protocol_failure_chi_square(spark: SparkSession, root: str) -> DataFrame:
    return ex.protocol_failure_chi_square(protocol_label_crosstab(spark, root))


def protocol_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    return ex.protocol_failure_rates(failure_labels(spark, root))


def failure_rate_intervals(spark: SparkSession, root: str) -> DataFrame:
    return ex.failure_rate_intervals(protocol_failure_rates(spark, root))


def random_split_assignment(spark: SparkSession, root: str) -> DataFrame:
    return random_split(failure_labels(spark, root), "component_id", 0.3, 42)


def stratified_split_assignment(spark: SparkSession, root: str) -> DataFrame:
    return stratified_split(failure_labels(spark, root), "component_id", "failed", 0.3, 42)


def _severity_model(spark: SparkSession, root: str):
    outcomes = fleet.component_outcomes(spark, root).checkpoint(eager=True)
    labels = ex.failure_labels(outcomes)
    inputs = md.severity_model_inputs(labels, outcomes)
    return outcomes, labels, md.severity_logistic(inputs, random_split(labels, "component_id", 0.3, 42))


def severity_logistic_model(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient and direction of each term of the severity logistic model."""
    _, _, (_, coefs, _) = _severity_model(spark, root)
    return coefs


def experiment_report(spark: SparkSession, root: str) -> DataFrame:
    """The one-row experiment summary, also published as the ``experiment_report`` table."""
    outcomes, labels, (_, _, scores) = _severity_model(spark, root)
    report = ex.experiment_report(
        ex.severity_welch_test(outcomes), ex.protocol_failure_chi_square(ex.protocol_label_crosstab(labels)),
        ex.failure_rate_intervals(ex.protocol_failure_rates(labels)), ml.roc_auc(scores))
    publish_table(report, workspace(spark, "tables"), "experiment_report")
    return report
