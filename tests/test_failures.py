"""Failures and what foretells them, against plain loops over small rows made up for the tests."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F
from fleetmart.operators.asof import nearest_rows
from fleetmart.operators.running import running_sums
from fleetmart.plans import failures as fl
from fleetmart.plans import next_failure as nf
from fleetmart.plans.telemetry import SENSOR_METRICS
from fleetmart.sources.schemas import SCHEMAS

START = dt.datetime(2024, 3, 1)
DAY = dt.timedelta(days=1)
TYPES = {"A": "pump", "B": "pump", "C": "probe", "D": "idle"}
STATUSES = ("NORMAL", "ADVISORY", "WARNING", "CRITICAL", "warning", None)
READINGS = "reading_id string, component_id string, aircraft_id string, reading_timestamp timestamp_ntz, status string, " + ", ".join(f"{m} double" for m in SENSOR_METRICS)


@pytest.fixture(scope="module")
def log(spark):
    """Components, readings and failures; some lie exactly 0 and 30 days apart, and component A has most of them."""
    rng = random.Random(6)
    when = lambda: START + rng.randrange(160 * 8) * DAY / 8
    events = [(f"E{i}", rng.choice("AAAAABCX"), when(), rng.choice(["repair", "replacement", "repair", "inspection", "Repair"]), rng.random() < 0.6)
              for i in range(40)] + [("N1", "A", None, "repair", True), ("N2", "B", START, "repair", None)]
    failed = [(c, t) for _, c, t, kind, bad in events if bad and t and kind in fl.FAILURES]
    edges = [(c, t - 30 * DAY * far + shift) for c, t in failed for far in (0, 1) for shift in (dt.timedelta(0), dt.timedelta(microseconds=1), dt.timedelta(microseconds=-1))]
    places = [(rng.choice("AAAAABCX"), when()) for _ in range(300)] + edges
    readings = [(f"R{i:04d}", c, f"AC-{rng.randint(1, 4)}", t, rng.choice(STATUSES), *[rng.choice([None, 1.0, 2.0, 3.0, 4.5]) for _ in SENSOR_METRICS[:-1]], None)
                for i, (c, t) in enumerate(places)]
    master = spark.createDataFrame([(c, f"AC-{c}", t, None, None, "standard") for c, t in TYPES.items()], SCHEMAS["raw_components"])
    return master, spark.createDataFrame(readings, READINGS), spark.createDataFrame(events + events[:5], SCHEMAS["raw_maintenance"]), readings, failed


@pytest.fixture(params=[2_000_000, 20], ids=["plain", "split"])
def heavy(request):
    return {"heavy_min_rows": request.param}


def precedes(reading, component, failure):
    return reading[1] == component and dt.timedelta(0) < failure - reading[3] <= 30 * DAY


def test_alert_effectiveness_equals_plain_loops(log, heavy):
    master, readings, maintenance, rows, failed = log
    found = {(r.component_type, r.status): tuple(r)[2:] for r in fl.alert_effectiveness(master, readings, maintenance, **heavy).collect()}
    assert len(found) == 3 * 4
    for (kind, status), got in found.items():
        own = [r for r in rows if TYPES.get(r[1]) == kind and r[4] == status]
        broken = [(c, t) for c, t in failed if TYPES.get(c) == kind]
        followed = sum(any(precedes(r, *f) for f in broken) for r in own)
        first = [min((r[3] for r in own if precedes(r, *f)), default=None) for f in broken]
        warned = [(t - at) / DAY for (_, t), at in zip(broken, first) if at]
        want = (len(own), followed, followed / len(own) if own else None, len(broken), len(warned), len(warned) / len(broken) if broken else None,
                statistics.median(warned) if warned else None)
        assert got == pytest.approx(want)


def test_sensor_signs_equal_plain_loops(log, heavy):
    master, readings, maintenance, rows, failed = log
    found = {r.metric: tuple(r)[1:] for r in fl.sensor_failure_signs(master, readings, maintenance, **heavy).collect()}
    assert list(sorted(found)) == sorted(SENSOR_METRICS) and found[SENSOR_METRICS[-1]] == (0, 0, None, None, None)
    for place, metric in enumerate(SENSOR_METRICS[:-1]):
        values = [(r[5 + place], any(precedes(r, *f) for f in failed)) for r in rows if r[1] in TYPES and r[5 + place] is not None]
        yes, no = ([v for v, followed in values if followed == side] for side in (True, False))
        auc = sum((a > b) + (a == b) / 2 for a in yes for b in no) / len(yes) / len(no)
        gap = lambda v: sum(a >= v for a in yes) / len(yes) - sum(b >= v for b in no) / len(no)
        limit = max(sorted({v for v, _ in values}), key=lambda v: round(abs(gap(v)), 12))
        assert found[metric] == pytest.approx((len(values), len(yes), auc, gap(limit), limit))


def test_failures_are_charged_to_the_aircraft_of_that_time(spark, log, heavy):
    master, readings, maintenance, rows, failed = log
    aircraft = spark.createDataFrame([(a, "M", "O", None, None, "standard", None) for a in ("AC-1", "AC-2", "AC-9", "AC-A")], SCHEMAS["raw_aircraft"])
    want = {a: [] for a in ("AC-1", "AC-2", "AC-9", "AC-A")}
    for c, t in failed:
        if c in TYPES:
            before = [(r[3], r[0], r[2]) for r in rows if r[1] == c and r[3] <= t]
            want.setdefault(max(before)[2] if before else f"AC-{c}", []).append((c, t))
    found = {r.aircraft_id: r for r in fl.failures_by_aircraft(aircraft, master, readings, maintenance, **heavy).collect()}
    assert {a: (r.failures, r.components_failed, r.last_failure_at) for a, r in found.items()} == {
        a: (len(own), len({c for c, _ in own}), max((t for _, t in own), default=None)) for a, own in want.items()}
    assert found["AC-3"].model is None and found["AC-1"].model == "M"


def test_rows_without_key_or_match_get_null(spark):
    left = spark.createDataFrame([("a", START), ("b", START), (None, START), ("a", None)], "k string, t timestamp_ntz")
    right = spark.createDataFrame([("a", START - DAY), ("a", START + DAY), (None, START), ("a", None)], "k string, t timestamp_ntz")
    found = nearest_rows(left, right, "k", "t", {"near": F.lit(True)}, F.col("t"), after=False).collect()
    assert sorted((r.near for r in found), key=str) == [START - DAY, None, None, None]


def test_running_sums_over_ranges(spark):
    rows = [(g, i, i % 7) for g in ("x", "y", None) for i in range(50)]
    found = running_sums(spark.createDataFrame(rows, "g string, i int, n int").repartition(5), "g", "i", {"n": "below"}, partitions=6).collect()
    assert {(r.g, r.i): r.below for r in found} == {(g, i): sum(n for h, j, n in rows if h == g and j < i) for g, i, _ in rows}


def test_protocol_effect_matches_a_plain_loop(spark):
    rng = random.Random(1)
    day = lambda n: dt.date(2024, 1, 1) + n * DAY
    aircraft = [(f"P{i}", "M", "O", None, None, ["standard", "predictive_v2", "Standard"][i % 3], None) for i in range(12)]
    parts = [(f"C{i}", f"P{rng.randint(0, 12)}", rng.choice(["pump", "probe"]), rng.choice([None, day(rng.randint(0, 150))]), None, "x") for i in range(50)]
    parts.append(("Z", "P0", "lone", None, None, "x"))
    events = [(f"E{i}", f"C{rng.randint(0, 49)}", dt.datetime(2024, 1, 1) + rng.randint(0, 100) * DAY, "repair", True) for i in range(90)]
    first, last = min(e[2] for e in events).date(), max(e[2] for e in events).date()
    found = {r.component_type: r for r in fl.protocol_effect_on_failures(*(
        spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in (("raw_aircraft", aircraft), ("raw_components", parts), ("raw_maintenance", events)))).collect()}
    assert set(found) == {"pump", "probe", "lone", None}
    for kind, r in found.items():
        sides = {}
        for a in aircraft:
            own = [c for c in parts if c[1] == a[0] and kind in (None, c[2])]
            if own:
                sides.setdefault(a[5], []).append((sum(e[1] == c[0] for e in events for c in own), sum(max(0, (last - max(c[3] or first, first)).days) for c in own)))
        total = lambda p: tuple(map(sum, zip(*sides.get(p, [(0, 0)]))))
        (f0, d0), (f1, d1) = total("standard"), total("predictive_v2")
        assert (r.standard_failures, r.standard_days, r.predictive_failures, r.predictive_days) == (f0, d0, f1, d1)
        if kind == "lone":
            assert r.rate_ratio is None and r.ci_low is None
            continue
        spread = sum(len(s) / (len(s) - 1) * sum((f - d * F_ / D) ** 2 for f, d in s) / F_ ** 2
                     for s, F_, D in ((sides["standard"], f0, d0), (sides["predictive_v2"], f1, d1)))
        ratio, reach = f1 / d1 / (f0 / d0), 2.718281828459045 ** (1.96 * spread ** 0.5)
        assert (r.rate_ratio, r.ci_low, r.ci_high) == pytest.approx((ratio, ratio / reach, ratio * reach))


CUTOFF, HORIZON = dt.date(2024, 10, 1), 60


def history(spark, late: bool, seed: int = 3):
    """Components whose readings worsen before they fail; with ``late``, other rows from the cutoff on."""
    rng, readings, events = random.Random(seed), [], []
    for c in range(60):
        for week in range(44):
            at = dt.datetime(2024, 1, 1) + week * 7 * DAY
            weak = (week // 6 + c) % 5 == 0
            readings.append((f"C{c}", at, "CRITICAL" if weak else "NORMAL", 90 if weak else 5, 10 * week))
            if weak and rng.random() < 0.4:
                events.append((f"E{c}-{week}", f"C{c}", at + 9 * DAY, "repair", True))
    if not late:
        readings, events = [r for r in readings if r[1].date() < CUTOFF], [e for e in events if e[2].date() < CUTOFF]
    master = [(f"C{c}", "P1", "pump" if c % 2 else "probe", dt.date(2024, 1, 1) + c * 7 * DAY if c % 4 else None, 100, "standard") for c in range(60)]
    return (spark.createDataFrame(master, SCHEMAS["raw_components"]),
            spark.createDataFrame(readings, "component_id string, reading_timestamp timestamp_ntz, status string, alert_severity_score long, flight_hours_at_reading long"),
            fl.unplanned_failures(spark.createDataFrame(events, SCHEMAS["raw_maintenance"])))


def test_snapshots_look_back_from_each_date(spark):
    master = spark.createDataFrame([("C", "P", "pump", None, None, "standard")], SCHEMAS["raw_components"])
    at = lambda days: dt.datetime(2024, 6, 1) + days * DAY
    readings = spark.createDataFrame([("C", at(d), s, v, 7) for d, s, v in ((-91, "CRITICAL", 99), (-90, "WARNING", 60), (-11, "CRITICAL", 80), (-1, "NORMAL", 4), (0, "CRITICAL", 99))],
                                     "component_id string, reading_timestamp timestamp_ntz, status string, alert_severity_score long, flight_hours_at_reading long")
    failures = spark.createDataFrame([("C", at(d)) for d in (-31, -1, 60)], "component_id string, performed_at timestamp_ntz")
    r = nf.component_snapshots(master, readings, failures, [at(0).date(), at(1).date()], 60).orderBy("as_of").collect()
    assert [(x.failed, x.n_10, x.n_30, x.n_90, x.criticals_90, x.severity_30, x.critical_ago, x.failure_ago, x.failures_30, x.failures_90) for x in r] == [
        (0, 1, 2, 3, 1, 42, 11, 1, 1, 2), (1, 2, 3, 3, 2, 61, 1, 2, 1, 2)]
