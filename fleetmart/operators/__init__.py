"""Reusable relational building blocks: skew-safe windows, quantiles, splits, checks, tests, models."""
