"""Additive daily forecasts: piecewise-linear trend plus yearly Fourier seasonality.

Following the decomposable model of Taylor and Letham (2018): the trend is a
line whose slope may change at 25 points spread over the first 80% of the
history, and the yearly term is a Fourier series of order 10 with period
365.25 days; there are no weekly or daily terms. Every series is fitted on its own
by ridge-penalised least squares (the penalty standing in for the priors). The
band takes in 80% of the history.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
YEARLY_ORDER = 10
YEAR_DAYS = 365.25
COVERED = 0.8

TREND_TERMS = ["t"] + [f"cp{j}" for j in range(1, CHANGEPOINTS + 1)]
YEARLY_TERMS = [f"{f}{n}" for n in range(1, YEARLY_ORDER + 1) for f in ("sin", "cos")]
#: What else is kept of a series: level, half the width of the band, first day since 1970, and length in days.
OTHER_TERMS = ["intercept", "band", "first_day", "span_days"]


def _days():
    return F.datediff(F.col("ds"), F.lit("1970-01-01").cast("date")).cast("double")


def design(days: np.ndarray, first: float, span: float) -> np.ndarray:
    """A row per day, with the trend and yearly terms in their order."""
    t = (days - first) / span
    bends = [np.maximum(t - CHANGEPOINT_RANGE * j / CHANGEPOINTS, 0.0) for j in range(1, CHANGEPOINTS + 1)]
    angles = [2 * math.pi * n / YEAR_DAYS * days for n in range(1, YEARLY_ORDER + 1)]
    return np.column_stack([t, *bends, *(f(a) for a in angles for f in (np.sin, np.cos))])


def fit_series(days: np.ndarray, y: np.ndarray, ridge: float) -> list[float]:
    """Values of OTHER_TERMS, TREND_TERMS and YEARLY_TERMS for one series; the level is not penalised."""
    first, span = days.min(), max(days.max() - days.min(), 1.0)
    x = design(days, first, span)
    centre, level = x.mean(0), y.mean()
    penalty = ridge * len(y) * np.eye(x.shape[1])
    weights = np.linalg.solve((x - centre).T @ (x - centre) + penalty, (x - centre).T @ (y - level))
    intercept = level - centre @ weights
    band = np.quantile(np.abs(y - intercept - x @ weights), COVERED)
    return [intercept, band, first, span, *weights]


def fit_forecasts(series: DataFrame, by: Sequence[str] = (), ridge: float = 0.001) -> DataFrame:
    """(*by, term, coefficient) of every series of (*by, ds, y); a series has one row a date, so each is fitted in one task."""
    by, terms = list(by), OTHER_TERMS + TREND_TERMS + YEARLY_TERMS

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        out = pd.DataFrame({"term": terms, "coefficient": fit_series(rows.day.to_numpy(), rows.y.to_numpy(), ridge)})
        for place, name in enumerate(by):
            out.insert(place, name, rows[name].iloc[0])
        return out

    keys = series.select(*by)
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in keys.schema], "term string, coefficient double"])
    return series.select(*by, _days().alias("day"), F.col("y").cast("double").alias("y")).groupBy(*by).applyInPandas(fit, schema)


def future_dates(series: DataFrame, periods: int = 90, by: Sequence[str] = ()) -> DataFrame:
    """The dates of every series plus the ``periods`` consecutive ones after its last (y NULL)."""
    last = series.groupBy(*by).agg(F.max("ds").alias("_last")).where("_last is not null")
    ahead = last.select(*by, F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", periods))).alias("ds"))
    return series.select(*by, "ds", F.col("y").cast("bigint").alias("y")).unionByName(ahead.withColumn("y", F.lit(None).cast("bigint")))


def predict(dates: DataFrame, coefs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(*by, ds, y), trend, yearly, yhat and the band, from a table of coefficients."""
    # One row a series. Its names are put apart, so that a series named NULL is found too.
    wide = coefs.groupBy(*by).pivot("term", OTHER_TERMS + TREND_TERMS + YEARLY_TERMS).agg(F.first("coefficient")).select(
        F.struct(F.lit(0), *by).alias("_own"), F.struct(*OTHER_TERMS, *TREND_TERMS, *YEARLY_TERMS).alias("_b"))
    rows = dates.withColumn("_series", F.struct(F.lit(0), *by)).join(wide, F.col("_series").eqNullSafe(F.col("_own")))
    b, days = (lambda term: F.col(f"_b.{term}")), _days()
    t = (days - b("first_day")) / b("span_days")
    trend = b("intercept") + b("t") * t
    for j in range(1, CHANGEPOINTS + 1):
        trend = trend + b(f"cp{j}") * F.greatest(t - F.lit(CHANGEPOINT_RANGE * j / CHANGEPOINTS), F.lit(0.0))
    yearly = F.lit(0.0)
    for n in range(1, YEARLY_ORDER + 1):
        angle = F.lit(2 * math.pi * n / YEAR_DAYS) * days
        yearly = yearly + b(f"sin{n}") * F.sin(angle) + b(f"cos{n}") * F.cos(angle)
    out = rows.select(*by, "ds", "y", trend.alias("trend"), yearly.alias("yearly"), b("band").alias("_band")).withColumn("yhat", F.col("trend") + F.col("yearly"))
    return out.select(*by, "ds", "y", "trend", "yearly", "yhat", (F.col("yhat") - F.col("_band")).alias("yhat_lower"),
                      (F.col("yhat") + F.col("_band")).alias("yhat_upper"))
