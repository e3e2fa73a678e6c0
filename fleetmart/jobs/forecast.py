"""Forecasts of daily critical readings, for the whole fleet and per component type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetmart.jobs import fleet
from fleetmart.jobs.common import publish_result, staged
from fleetmart.plans import forecast as fc
from fleetmart.plans.reliability import daily_critical_events


def _forecast(spark: SparkSession, series: DataFrame, name: str, periods: int, by: Sequence[str] = ()) -> DataFrame:
    """Fit every series, keep the coefficients as the table ``name``, and forecast ``periods`` days with them."""
    series = series.checkpoint(eager=True)
    coefs = publish_result(spark, name, fc.fit_forecasts(series, by))
    return fc.predict(fc.future_dates(series, periods, by), coefs, by)


def critical_events_forecast(spark: SparkSession, root: str, periods: int = 90) -> DataFrame:
    """The fleet's daily critical readings, past and ``periods`` days ahead."""
    return _forecast(spark, fleet.daily_critical_events(spark, root), "critical_events_forecast_coefficients", periods)


def critical_events_forecast_by_type(spark: SparkSession, root: str, periods: int = 90) -> DataFrame:
    """The same for every component type, each from its own history."""
    series = daily_critical_events(staged(spark, root), by=("component_type",))
    return _forecast(spark, series, "critical_events_forecast_by_type_coefficients", periods, ("component_type",))
