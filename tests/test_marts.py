"""Fleet and retail marts on hand-made rows: the edge cases of the analyses."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetmart.plans import reliability as rel
from fleetmart.plans import retail as rt
from fleetmart.plans import telemetry as tel
from fleetmart.sources.schemas import SCHEMAS
from tests.helpers import components, reading, telemetry


def test_funnel_ignores_order_and_can_exceed_one(spark):
    rows = [reading("R1", "C1", "2024-01-01T00:00:00", "NORMAL"),
            reading("R2", "C2", "2024-01-01T00:00:00", "ADVISORY"),
            reading("R3", "C3", "2024-01-01T00:00:00", "ADVISORY"),
            reading("R4", "C4", "2024-01-01T00:00:00", "ADVISORY", ctype="fuel_sensor")]
    got = {r["component_type"]: r for r in rel.degradation_funnel(tel.stage_telemetry(telemetry(spark, rows))).collect()}
    assert got["hydraulic_pump"]["normal_to_advisory_rate"] == 2.0
    assert got["fuel_sensor"]["normal_to_advisory_rate"] is None


def test_survival_curve_and_mtbf(spark):
    rows = [("C1", "A", "pump", 1, 1), ("C2", "A", "pump", 1, 1), ("C3", "A", "pump", 3, 3), ("C4", "A", "pump", 5, 5),
            ("C5", "A", "pump", None, None)]
    surv = spark.createDataFrame(
        [(c, t, a, m, d, 0 if m is not None else 1) for c, a, t, m, d in rows],
        "component_id string, component_type string, aircraft_id string, months_to_failure long, "
        "days_to_failure long, censored int")
    curve = {r["months_to_failure"]: r["survival_prob"] for r in rel.survival_curve(surv).collect()}
    assert curve == {1: 0.5, 3: 0.25, 5: 0.0}
    m = rel.mtbf(surv).first()
    assert (m["mtbf_days"], m["median_days"], m["failure_count"]) == (2.5, 2.0, 4)


def test_survival_splits_moved_component_and_censors_silent(spark):
    comps = components(spark, [("C1", "AC-1", "hydraulic_pump", dt.date(2021, 8, 15), 100, "standard"),
                               ("C2", "AC-1", "hydraulic_pump", dt.date(2024, 1, 1), 100, "standard")])
    rows = [reading("R1", "C1", "2024-01-03T00:00:00", "WARNING", aid="AC-1"),
            reading("R2", "C1", "2024-02-03T00:00:00", "CRITICAL", aid="AC-2"),
            reading("R3", "C2", "2024-02-03T00:00:00", "NORMAL")]
    out = rel.component_survival(comps, tel.stage_telemetry(telemetry(spark, rows))).collect()
    c1 = sorted((r["first_alert_date"], r["days_to_failure"], r["months_to_failure"]) for r in out
                if r["component_id"] == "C1")
    assert c1 == [(dt.date(2024, 1, 3), 871, 29), (dt.date(2024, 2, 3), 902, 30)]
    c2 = [r for r in out if r["component_id"] == "C2"][0]
    assert c2["censored"] == 1 and c2["days_to_failure"] is None


def test_costs_include_the_last_second_of_the_range(spark):
    rows = [reading("R1", "C1", "2024-12-31T23:59:59", "CRITICAL"), reading("R2", "C1", "2025-01-01T00:00:00", "CRITICAL"),
            reading("R3", "C2", "2024-06-01T00:00:00", "NORMAL", aid="AC-2")]
    got = {r["aircraft_id"]: r for r in rel.maintenance_costs(tel.stage_telemetry(telemetry(spark, rows))).collect()}
    assert got["AC-1"]["annual_maintenance_cost"] == 25000 and got["AC-1"]["unplanned_events"] == 1
    assert got["AC-2"]["cost_tier"] == "No Cost"


def test_box_stats_whiskers_and_outliers(spark):
    costs = spark.createDataFrame([("High", v) for v in [1, 2, 3, 4, 100]], "cost_tier string, annual_maintenance_cost long")
    r = rel.cost_box_stats(costs).first()
    assert (r["q1"], r["median"], r["q3"], r["whisker_low"], r["whisker_high"], r["outliers"]) == (2, 3, 4, 1, 4, 1)


def test_order_items_sum_supplies_per_product(spark):
    supplies = spark.createDataFrame([("S1", "a", 450, True, "P1"), ("S2", "b", 350, False, "P2"),
                                      ("S3", "c", 500, False, "P2")], SCHEMAS["raw_supplies"])
    items = spark.createDataFrame([("I1", "O1", "P1"), ("I2", "O2", "P2"), ("I3", "O2", "P2")], SCHEMAS["raw_items"])
    orders = spark.createDataFrame([], SCHEMAS["raw_orders"])
    products = spark.createDataFrame([], SCHEMAS["raw_products"])
    out = rt.order_items_mart(rt.stage_order_items(items), rt.stage_orders(orders), rt.stage_products(products),
                              rt.stage_supplies(supplies))
    got = {r["order_item_id"]: r["supply_cost"] for r in out.collect()}
    assert got == {"I1": Decimal("4.50"), "I2": Decimal("8.50"), "I3": Decimal("8.50")}


def test_order_flags_numbering_and_customers(spark):
    ts = dt.datetime(2024, 1, 1, 12)
    orders = spark.createDataFrame([
        ("O1", "S", "K1", 100, 10, 110, ts), ("O2", "S", "K1", 100, 10, 110, ts), ("O3", "S", "K1", 0, 0, 0, None),
        ("O4", "S", None, 5, 0, 5, ts)], SCHEMAS["raw_orders"])
    items = spark.createDataFrame([("I1", "O1", "F"), ("I2", "O1", "D"), ("I3", "O2", "F")], SCHEMAS["raw_items"])
    products = spark.createDataFrame([("F", "food", "jaffle", 50, None), ("D", "drink", "beverage", 50, None)],
                                     SCHEMAS["raw_products"])
    supplies = spark.createDataFrame([], SCHEMAS["raw_supplies"])
    st_orders = rt.stage_orders(orders)
    lines = rt.order_items_mart(rt.stage_order_items(items), st_orders, rt.stage_products(products),
                                rt.stage_supplies(supplies))
    mart = {r["order_id"]: r for r in rt.orders_mart(st_orders, lines).collect()}
    pick = ("count_food_items", "count_drink_items", "is_food_order", "is_drink_order")
    assert tuple(mart["O1"][k] for k in pick) == (1, 1, True, True)
    assert tuple(mart["O2"][k] for k in pick) == (1, 0, True, False)
    assert all(mart["O3"][k] is None for k in pick + ("count_order_items", "order_cost"))
    assert [mart[o]["customer_order_number"] for o in ("O1", "O2", "O3", "O4")] == [1, 2, 3, 1]
    customers = spark.createDataFrame([("K1", "Ann"), ("K2", "Bo")], SCHEMAS["raw_customers"])
    cust = {r["customer_id"]: r for r in rt.customers_mart(rt.stage_customers(customers),
                                                             rt.orders_mart(st_orders, lines)).collect()}
    assert cust["K1"]["count_lifetime_orders"] == 3 and cust["K1"]["customer_type"] == "returning"
    assert cust["K2"]["customer_type"] == "new" and cust["K2"]["lifetime_spend"] is None


def test_location_dates_truncate(spark):
    stores = spark.createDataFrame([("L1", "a", dt.datetime(2016, 9, 1), 0.05),
                                    ("L2", "b", dt.datetime(2079, 10, 27, 23, 59, 59, 999900), None)],
                                   SCHEMAS["raw_stores"])
    got = [r["opened_date"] for r in rt.stage_locations(stores).orderBy("location_id").collect()]
    assert got == [dt.date(2016, 9, 1), dt.date(2079, 10, 27)]


def test_product_flags_are_never_null(spark):
    products = spark.createDataFrame([("A", "a", "Beverage", 100, None), ("B", "b", None, 100, None)],
                                     SCHEMAS["raw_products"])
    assert [(r["is_food_item"], r["is_drink_item"]) for r in rt.stage_products(products).collect()] == [
        (False, False), (False, False)]


def test_approximate_health_within_stated_error(spark, sf01):
    from fleetmart.jobs import fleet
    exact = {r["date"]: r for r in fleet.fleet_health(spark, sf01).collect()}
    approx = {r["date"]: r for r in fleet.fleet_health_approx(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for d, e in exact.items():
        a = approx[d]
        assert a["fleet_avg_severity"] == e["fleet_avg_severity"]
        for c in ("total_components_monitored", "aircraft_with_alerts", "health_ratio"):
            if e[c] == 0:
                assert a[c] == 0
            else:
                assert abs(a[c] - e[c]) <= 0.05 * e[c]


def test_approximate_quartiles_within_rank_error(spark, sf01):
    from fleetmart.jobs import fleet
    outcomes = fleet.component_outcomes(spark, sf01).collect()
    got = {r["component_type"]: r for r in fleet.critical_count_quantiles_approx(spark, sf01).collect()}
    for t, r in got.items():
        vals = [o["critical_count"] for o in outcomes if o["component_type"] == t]
        assert r["n"] == len(vals)
        for p, col in ((0.25, "q25"), (0.5, "median"), (0.75, "q75")):
            v = r[col]
            assert sum(x < v for x in vals) / len(vals) <= p + 0.01
            assert sum(x <= v for x in vals) / len(vals) >= p - 0.01


def test_health_from_merged_sketches_is_close(spark):
    day = "timestamp_ntz'2024-05-01 00:00:00'"
    many = spark.range(60_000).selectExpr(
        "concat('C', id % 20000) AS component_id", "concat('A', id % 3000) AS aircraft_id", f"{day} + make_dt_interval(int(id % 2)) AS reading_timestamp",
        "CASE WHEN id % 6 < 4 THEN 'NORMAL' WHEN id % 2 = 0 THEN 'CRITICAL' END AS status", "id % 101 AS alert_severity_score")
    halves = rel.health_sketches(many.where("component_id < 'C2'")).unionByName(rel.health_sketches(many.where("component_id >= 'C2'")))
    exact = {r.date: r for r in rel.fleet_health(many).collect()}
    found = {r.date: r for r in rel.health_from_sketches(halves).collect()}
    assert set(found) == set(exact) and min(r.aircraft_with_alerts for r in exact.values()) == 0 < max(r.aircraft_with_alerts for r in exact.values())
    for date, r in found.items():
        assert r.fleet_avg_severity == exact[date].fleet_avg_severity
        assert tuple(r)[1:3] + tuple(r)[4:] == pytest.approx(tuple(exact[date])[1:3] + tuple(exact[date])[4:], rel=0.05)
