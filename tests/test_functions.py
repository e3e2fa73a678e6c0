"""Scalar functions: boundary-counting date differences, money, keys, tiers, timestamps."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fleetmart.functions import (
    cents_to_dollars, cost_tier, diff_days, diff_minutes, diff_months, parse_iso_timestamp, surrogate_key,
)


def test_date_differences_count_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2021, 8, 15), dt.date(2024, 1, 3)), (dt.date(2024, 1, 31), dt.date(2024, 2, 1))],
                               "s date, e date")
    got = df.select(diff_days(F.col("s"), F.col("e")), diff_months(F.col("s"), F.col("e"))).collect()
    assert [tuple(r) for r in got] == [(871, 29), (1, 1)]


def test_minutes_count_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 0, 59), dt.datetime(2024, 1, 1, 10, 1, 1))],
                               "s timestamp_ntz, e timestamp_ntz")
    assert df.select(diff_minutes(F.col("s"), F.col("e"))).first()[0] == 1


def test_cents_to_dollars_is_exact(spark):
    df = spark.createDataFrame([(30, 10, 20), (1232, 0, 1232)], "t long, x long, s long")
    out = df.select(cents_to_dollars(F.col("t")).alias("t"), cents_to_dollars(F.col("x")).alias("x"),
                    cents_to_dollars(F.col("s")).alias("s")).collect()
    assert out[0]["t"] - out[0]["x"] == out[0]["s"]
    assert out[1]["t"] == Decimal("12.32")


def test_surrogate_key_tells_null_positions_apart(spark):
    df = spark.createDataFrame([(None, "a"), ("a", None), ("SP-1", "FD-1")], "id string, sku string")
    keys = [r[0] for r in df.select(surrogate_key(F.col("id"), F.col("sku"))).collect()]
    assert keys[0] != keys[1]
    import hashlib
    assert keys[2] == hashlib.md5(b"SP-1-FD-1").hexdigest()


def test_cost_tiers(spark):
    df = spark.createDataFrame([(0,), (5000,), (5001,), (50000,), (50001,)], "c long")
    assert [r[0] for r in df.select(cost_tier(F.col("c"))).collect()] == ["No Cost", "Low", "Medium", "Medium", "High"]


def test_timestamp_forms(spark):
    texts = ["2024-01-05T10:00:00", "2024-01-05 10:00:00.123456", "2024-02-30T10:00:00", "n/a", "",
             "05-01-2024 10:00:00", "2024-01-05T10:00", "2024-01-05T10:00:00.1234567"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_timestamp(F.col("t"))).collect()]
    assert got[0] == dt.datetime(2024, 1, 5, 10)
    assert got[1] == dt.datetime(2024, 1, 5, 10, 0, 0, 123456)
    assert got[2:] == [None] * 6
