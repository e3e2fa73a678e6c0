"""Which components fail next, learned without looking ahead.

Every component is described as it was known at several past dates: its readings
and failures before that date, by how long ago they were. What happened in the
``horizon`` after each date is what the model learns, so all of that lies before
the date from which it predicts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.operators import ml

#: Days before a date over which readings and failures are summed up.
WINDOWS = (10, 30, 90)
FAILURE_WINDOWS = (30, 90, 360)
CATEGORIES = ("component_type", "maintenance_protocol")


def training_dates(cutoff: dt.date, horizon: int, count: int = 5, step: int = 30) -> list[dt.date]:
    """Past dates whose ``horizon`` ends by ``cutoff``, the latest first."""
    return [cutoff - dt.timedelta(days=horizon + step * i) for i in range(count)]


def _ago(day: str):
    return F.datediff("as_of", day)


def _per_date(days: DataFrame, dates: list[dt.date], lookback: int) -> DataFrame:
    """Each row of (component_id, day, ...) once for every date up to ``lookback`` days after it."""
    known = F.filter(F.array(*[F.lit(d) for d in dates]), lambda d: (F.col("day") < d) & (F.datediff(d, F.col("day")) <= lookback))
    return days.withColumn("as_of", F.explode(known))


def component_snapshots(components: DataFrame, readings: DataFrame, failures: DataFrame, dates: list[dt.date], horizon: int) -> DataFrame:
    """One row per component and date on which it was installed: features known by then, and whether it failed in the ``horizon`` days from then on.

    Sums are of whole numbers, so the features do not depend on the order of rows.
    """
    score, day = F.col("alert_severity_score"), F.to_date("reading_timestamp").alias("day")
    per_day = readings.where(F.to_date("reading_timestamp") < F.lit(max(dates))).groupBy("component_id", day).agg(
        F.count("*").alias("n"), F.count_if(F.col("status") == "WARNING").alias("warnings"), F.count_if(F.col("status") == "CRITICAL").alias("criticals"),
        F.sum(score).alias("severity"), F.count(score).alias("scored"), F.max("flight_hours_at_reading").alias("hours"))
    sums = [F.sum(F.when(_ago("day") <= w, F.col(c))).alias(f"{c}_{w}") for w in WINDOWS for c in ("n", "warnings", "criticals", "severity", "scored")]
    seen = _per_date(per_day, dates, WINDOWS[-1]).groupBy("component_id", "as_of").agg(
        *sums, F.min(F.when(F.col("criticals") > 0, _ago("day"))).alias("critical_ago"), F.max("hours").alias("flight_hours"))
    failed_days = failures.groupBy("component_id", F.to_date("performed_at").alias("day")).agg(F.count("*").alias("failures"))
    past = _per_date(failed_days, dates, FAILURE_WINDOWS[-1]).groupBy("component_id", "as_of").agg(
        *[F.sum(F.when(_ago("day") <= w, F.col("failures"))).alias(f"failures_{w}") for w in FAILURE_WINDOWS], F.min(_ago("day")).alias("failure_ago"))
    ahead = F.filter(F.array(*[F.lit(d) for d in dates]), lambda d: (F.col("day") >= d) & (F.datediff(F.col("day"), d) < horizon))
    later = failed_days.select("component_id", F.explode(ahead).alias("as_of")).distinct().withColumn("failed", F.lit(1))

    both = ["component_id", "as_of"]
    rows = components.select("component_id", *CATEGORIES, "install_date", "expected_life_hours", F.explode(F.array(*[F.lit(d) for d in dates])).alias("as_of"))
    rows = rows.where("install_date is null or install_date < as_of").join(seen, both, "left").join(past, both, "left").join(later, both, "left")
    means = [F.try_divide(F.col(f"severity_{w}").cast("double"), F.col(f"scored_{w}").cast("double")).alias(f"severity_{w}") for w in WINDOWS]
    counts = [f"{c}_{w}" for w in WINDOWS for c in ("n", "warnings", "criticals")] + [f"failures_{w}" for w in FAILURE_WINDOWS]
    unknown = F.lit(-1.0)  # tree models part it from all other values
    return rows.select(
        *both, *CATEGORIES, F.coalesce("failed", F.lit(0)).alias("failed"), *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in counts],
        *[F.coalesce(m, unknown).alias(f"severity_{w}") for m, w in zip(means, WINDOWS)],
        *[F.coalesce(F.col(c), F.lit(999)).cast("double").alias(c) for c in ("critical_ago", "failure_ago")],
        *[F.coalesce(F.col(c).cast("double"), unknown).alias(c) for c in ("flight_hours", "expected_life_hours")],
        F.coalesce(_ago("install_date").cast("double"), unknown).alias("age_days"))


def fit_next_failure(snapshots: DataFrame, seed: int = 42, trees: int = 200, depth: int = 6) -> PipelineModel:
    """A forest over the snapshots. It counts whole rows, so it is the same for the same rows in any order."""
    numbers = [c for c, kind in snapshots.dtypes if kind == "double"]
    rows = ml.in_fixed_order(snapshots.withColumn("label", F.col("failed").cast("double")), "component_id", "as_of").checkpoint(eager=True)
    ml.require_two_classes(rows, "label")
    indexed = [f"{c}_index" for c in CATEGORIES]
    prepare = Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORIES), outputCols=indexed, stringOrderType="alphabetAsc", handleInvalid="keep"),
        VectorAssembler(inputCols=[*indexed, *numbers], outputCol="features")]).fit(rows)
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, seed=seed).fit(prepare.transform(rows))
    return PipelineModel(stages=[*prepare.stages, forest])


def score_components(model: PipelineModel, snapshots: DataFrame) -> DataFrame:
    """component_id, failed and the learned probability of failing, for snapshots of one date."""
    return ml.score(model, snapshots, "component_id", "failed").drop("prediction")
