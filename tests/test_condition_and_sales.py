"""Component condition and sales over time, against plain Python over the same small rows."""

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest

from fleetmart.plans import condition, retail, sales
from fleetmart.plans import telemetry as tel
from tests.helpers import reading, telemetry

COMPONENTS = "component_id string, component_type string, install_date date"


def _master(spark, rows):
    return spark.createDataFrame([(c, t, d and dt.date.fromisoformat(d)) for c, t, d in rows], COMPONENTS)


def test_kaplan_meier_accounts_for_components_without_alert(spark):
    rows = [reading("R1", "A", "2024-02-10T00:00:00", "WARNING"), reading("R2", "B", "2024-02-20T00:00:00"),
            reading("R3", "C", "2024-03-01T00:00:00", "CRITICAL"), reading("R4", "C", "2024-04-01T00:00:00", "CRITICAL"),
            reading("R5", "D", "2024-04-01T00:00:00", "ADVISORY"), reading("R6", "E", "2024-04-01T00:00:00", "WARNING")]
    master = _master(spark, [(c, "pump", "2024-01-15") for c in "ABCD"] + [("E", "pump", None), ("F", "pump", "2024-01-15")])
    got = condition.survival_kaplan_meier(master, tel.stage_telemetry(telemetry(spark, rows))).orderBy("months").collect()
    assert [tuple(r)[1:5] for r in got] == [(1, 4, 1, 1), (2, 2, 1, 0), (3, 1, 0, 1)]
    assert [r.survival_prob for r in got] == pytest.approx([0.75, 0.375, 0.375])


def test_health_index_ranks_every_component_once(spark):
    rows = [reading(f"A{i:02d}", "A", f"2024-01-{i + 1:02d}T00:00:00", severity=10 if i < 8 else 60) for i in range(15)]
    rows += [reading("B1", "B", "2024-01-05T00:00:00", "CRITICAL", severity=50), reading("C1", "C", "2024-01-15T00:00:00", severity=1),
             reading("D1", "D", "2024-01-15T00:00:00", severity=1)]
    staged = tel.stage_telemetry(telemetry(spark, rows))
    got = {r.component_id: r for r in condition.component_health_index(staged, partitions=3).collect()}
    assert got["A"].severity_trend == 50 and got["A"].days_since_alert is None and got["A"].health_index == 62.5
    assert got["B"].days_since_alert == 10 and got["B"].health_index == pytest.approx(25 + 50 / 3, abs=1e-4)
    assert [got[c].inspection_rank for c in "BACD"] == [1, 2, 3, 4]
    early = condition.component_health_index(staged, as_of=dt.date(2024, 1, 6)).collect()
    assert {r.component_id: r.days_since_alert for r in early} == {"A": None, "B": 1}


@pytest.mark.parametrize("split", [{}, {"heavy_min_rows": 20, "block_rows": 16}])
def test_anomalies_match_a_plain_loop(spark, split):
    rng = random.Random(4)
    values = [None if rng.random() < 0.1 else rng.choice([rng.gauss(50, 1), rng.gauss(50, 1), rng.gauss(50, 9)]) for _ in range(90)]
    rows = [reading(f"R{i:03d}", "A", f"2024-01-{1 + i // 24:02d}T{i % 24:02d}:00:00", metrics={"pressure_psi": v, "temp_c": 5.0})
            for i, v in enumerate(values)]
    got = {(r.reading_id, r.metric): r.deviation for r in condition.sensor_anomalies(tel.stage_telemetry(telemetry(spark, rows)), **split).collect()}
    want, seen = {}, []
    for i, v in enumerate(values):
        if v is None:
            continue
        before = seen[-14:]
        if len(before) == 14 and abs(z := (v - statistics.mean(before)) / statistics.stdev(before)) > 3:
            want[f"R{i:03d}", "pressure_psi"] = z
        seen.append(v)
    assert want and got == pytest.approx(want)


@pytest.mark.parametrize("split", [{}, {"heavy_min_rows": 1}])
def test_time_between_failures(spark, split):
    at = lambda text: text and dt.datetime.fromisoformat(text)
    events = [("M1", "A", "2024-01-01T00:00:00", "inspection", False), ("M2", "A", "2024-01-03T00:00:00", "repair", True),
              ("M2", "A", "2024-01-03T00:00:00", "repair", True), ("M3", "A", "2024-01-04T12:00:00", "replacement", True),
              ("M4", "A", "2024-01-04T12:00:00", "repair", True), ("M5", "B", "2024-01-11T23:00:00", "repair", None),
              ("M6", "B", "2024-01-05T00:00:00", "Repair", True), ("M7", "X", "2024-01-05T00:00:00", "repair", True), ("M8", "B", None, "repair", True)]
    log = spark.createDataFrame([(e, c, at(t), k, u) for e, c, t, k, u in events],
                                "event_id string, component_id string, performed_at timestamp_ntz, event_type string, unplanned boolean")
    master = _master(spark, [("A", "pump", "2020-01-01"), ("B", "pump", "2024-01-06"), ("C", "probe", None), ("D", "probe", "2025-01-01")])
    got = {r.component_type: tuple(r)[1:] for r in condition.time_between_failures(master, log, **split).collect()}
    assert got == {"pump": (3, 1, 15, 5.0, 0.75), "probe": (0, 0, 10, None, None)}


def _orders(spark):
    day = lambda text: text and dt.datetime.fromisoformat(text)
    rows = [("1", "S", "a", 1000, "2024-01-05"), ("2", "S", "a", 500, "2024-03-05"), ("3", "S", "b", 200, "2024-03-09"),
            ("4", "S", None, 100, "2024-03-09"), ("5", "gone", "b", 900, "2024-04-01"), ("6", "S", "a", 900, None), ("7", "S", "zz", 300, "2024-01-01")]
    return retail.stage_orders(spark.createDataFrame([(i, s, c, n, 0, n, day(d)) for i, s, c, n, d in rows],
                               "id string, store_id string, customer string, subtotal long, tax_paid long, order_total long, ordered_at timestamp_ntz"))


def test_monthly_sales_show_months_without_orders(spark):
    stores = spark.createDataFrame([("S", "South"), ("N", "North")], "location_id string, location_name string")
    orders = _orders(spark).selectExpr("*", "cast(1 as decimal(36,2)) as order_cost")
    got = sales.store_monthly_sales(stores, orders).orderBy("location_name", "month").collect()
    assert [(r.location_name, r.month.month, r.orders, r.customers, r.revenue, r.gross_profit, r.growth) for r in got] == [
        *[("North", m, 0, 0, Decimal(0), Decimal(0), None) for m in (1, 2, 3)],
        ("South", 1, 2, 2, Decimal("13.00"), Decimal("11.00"), None), ("South", 2, 0, 0, Decimal(0), Decimal(0), -1.0),
        ("South", 3, 3, 2, Decimal("8.00"), Decimal("5.00"), None)]


def test_cohorts_keep_months_without_orders(spark):
    customers = spark.createDataFrame([("a",), ("b",), ("c",)], "customer_id string")
    got = sales.customer_cohort_retention(customers, _orders(spark)).orderBy("cohort_month", "months_since").collect()
    assert [(r.cohort_month.month, r.months_since, r.cohort_size, r.active_customers, r.retention, r.revenue) for r in got] == [
        (1, 0, 1, 1, 1.0, Decimal("10.00")), (1, 1, 1, 0, 0.0, Decimal(0)), (1, 2, 1, 1, 1.0, Decimal("5.00")), (1, 3, 1, 0, 0.0, Decimal(0)),
        (3, 0, 1, 1, 1.0, Decimal("2.00")), (3, 1, 1, 1, 1.0, Decimal("9.00"))]
