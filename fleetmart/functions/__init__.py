"""Scalar column expressions: JSON, time, money, keys and tiers (all JVM-side)."""

from fleetmart.functions.scalars import (
    cents_to_dollars, cost_tier, diff_days, diff_minutes, diff_months, flag_equals,
    parse_iso_timestamp, round_half_up, safe_ratio, surrogate_key,
)
from fleetmart.functions.json import (
    json_fault, json_number, text_fields,
)

__all__ = [
    "cents_to_dollars", "cost_tier", "diff_days", "diff_minutes", "diff_months", "flag_equals",
    "parse_iso_timestamp", "round_half_up", "safe_ratio", "surrogate_key",
    "json_fault", "json_number", "text_fields",
]
