"""Time differences, safe ratios, rounding, money, surrogate keys and tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date-time: 'T' or one space between date and time, seconds required,
# optional fraction of up to six digits.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

# Placeholder for a NULL part of a surrogate key (the dbt-utils default).
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def parse_iso_timestamp(text: Column) -> Column:
    """Zone-less timestamp from ISO text; NULL when the text is not a valid date-time."""
    return F.when(text.rlike(ISO_TIMESTAMP), text.try_cast("timestamp_ntz"))


def diff_days(start: Column, end: Column) -> Column:
    """Day boundaries crossed from ``start`` to ``end``."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")


def diff_months(start: Column, end: Column) -> Column:
    """Month boundaries crossed: 2021-08-15 to 2024-01-03 is 29."""
    return (F.lit(12) * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)).cast("bigint")


def _minute_index(ts: Column) -> Column:
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 1440 + F.hour(ts) * 60 + F.minute(ts)


def diff_minutes(start: Column, end: Column) -> Column:
    """Minute boundaries crossed: 10:00:59 to 10:01:01 is 1. Independent of the session zone."""
    return (_minute_index(end) - _minute_index(start)).cast("bigint")


def safe_ratio(num: Column, den: Column) -> Column:
    """Fractional division as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def round_half_up(col: Column, places: int) -> Column:
    """Round half away from zero."""
    return F.round(col, places)


def cents_to_dollars(cents: Column) -> Column:
    """Integer cents to exact two-place money: 1232 is 12.32."""
    return (cents.cast("decimal(18,0)") / F.lit(100)).cast("decimal(16,2)")


def surrogate_key(*cols: Column) -> Column:
    """MD5 hex of the parts' text joined by '-', a NULL part replaced by a placeholder."""
    parts = [F.coalesce(c.cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def flag_equals(col: Column, value) -> Column:
    """Equality that is false, never NULL, on a NULL input."""
    return F.coalesce(col == F.lit(value), F.lit(False))


def cost_tier(cost: Column, low: int = 5000, medium: int = 50000) -> Column:
    """0 is 'No Cost'; up to ``low`` is 'Low'; up to ``medium`` is 'Medium'; else 'High'."""
    return (F.when(cost == 0, "No Cost").when(cost <= low, "Low")
            .when(cost <= medium, "Medium").otherwise("High"))
