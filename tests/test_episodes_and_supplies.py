"""Alert episodes and supply forecasts, against plain Python over the same small rows."""

import datetime as dt
import random

import pytest

from fleetmart.plans import episodes, sales
from fleetmart.plans import telemetry as tel
from fleetmart.streaming import ingest
from tests.helpers import reading, telemetry

STATUSES = ["WARNING", "CRITICAL", "WARNING", "CRITICAL", "NORMAL", "ADVISORY", None, "warning"]


def _readings(seed, n=400):
    """Made-up readings of three components, several to an hour, with long runs of alerts and equal times."""
    rng, rows, status = random.Random(seed), [], "NORMAL"
    for i in range(n):
        status = rng.choice(STATUSES) if rng.random() < 0.5 else status
        time = dt.datetime(2024, 3, 1) + dt.timedelta(minutes=20 * rng.randrange(400))
        rows.append(reading(f"R{i:04d}", rng.choice("AAB") if i else "C", time.isoformat(), status, rng.choice([None, 5, 60, 90]), aid=rng.choice(["AC-1", "AC-2"])))
    return rows


def _expected(rows):
    found, of_component = {}, {}
    for r in sorted(set(rows), key=lambda r: (r[3], r[0])):
        of_component.setdefault(r[1], []).append(r)
    for component, own in of_component.items():
        now = None
        for rid, _, aircraft, time, kind, status, _, properties in own:
            time = dt.datetime.fromisoformat(time)
            if status not in ("WARNING", "CRITICAL"):
                if now:
                    now[6] = time
                now = None
                continue
            if now is None:
                now = found[rid] = [rid, component, aircraft, kind, time, time, None, 0, 0, None]
            severity = [s for s in (5, 60, 90) if f'"alert_severity_score": {s},' in properties]
            now[5], now[7], now[8] = time, now[7] + 1, now[8] + (status == "CRITICAL")
            now[9] = max([s for s in [now[9], *severity] if s is not None], default=None)
    return {tuple(e) for e in found.values()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_episodes_equal_a_plain_loop(spark, seed):
    rows = _readings(seed)
    want = _expected(rows)
    assert len(want) > 20 and {tuple(r) for r in episodes.alert_episodes(tel.stage_telemetry(telemetry(spark, rows))).collect()} == want


def test_late_and_repeated_readings_correct_episodes(spark, tmp_path):
    rows = _readings(4, 150)  # in no order of time, so that every batch is late for some episodes
    tables = str(tmp_path)
    assert ingest.episodes_table(spark, tables).count() == 0
    batches = [rows[:60], rows[60:149] + rows[:20], rows[:9], [], rows[149:]]  # the third has only repeats
    for i, batch in enumerate(batches):
        for _ in range(1 + (i == 1)):  # the second batch is replayed, as after a failure
            ingest.stage_batch(spark, telemetry(spark, batch), i, tables, health=False, episodes=True)
        so_far = [r for b in batches[:i + 1] for r in b]
        assert {tuple(r) for r in ingest.episodes_table(spark, tables).collect()} == _expected(so_far)


def test_stream_of_episodes_goes_on_after_a_stop(spark, tmp_path):
    rows, source = _readings(5, 90), str(tmp_path / "source")
    for part in (rows[:50], rows[50:]):
        telemetry(spark, part).coalesce(1).write.mode("append").parquet(source)
        ingest.start_telemetry_stream(spark, source, str(tmp_path / "tables"), str(tmp_path / "checkpoint"), episodes=True).awaitTermination()
    assert {tuple(r) for r in ingest.episodes_table(spark, str(tmp_path / "tables")).collect()} == _expected(rows)


CUTOFF = dt.date(2024, 12, 1)


def _forecast(spark, orders, items, **options):
    stores = spark.createDataFrame([("S",), ("N",)], "location_id string")
    supplies = spark.createDataFrame([("cup", "tea"), ("cup", "milk"), ("leaf", "tea"), ("leaf", "tea"), ("lid", "none")], "supply_id string, product_id string")
    orders = spark.createDataFrame(orders, "order_id string, location_id string, order_date date")
    items = spark.createDataFrame(items, "order_id string, product_id string")
    found = sales.supply_demand_forecast(stores, supplies, orders, items, **options).collect()
    assert len(found) == 6
    return {(r.location_id, r.supply_id): (r.used_quantity, r.forecast_quantity) for r in found}


def _sales(per_day):
    """Made-up orders of one line each at store S, ``per_day(days from the cutoff)`` a day."""
    orders = [(f"{day}-{i}", "S", CUTOFF + dt.timedelta(days=day)) for day in range(-560, 40) for i in range(per_day(day))]
    return orders, [(o[0], "tea" if o[0].endswith("0") else "milk") for o in orders]


def test_supply_forecast_follows_season_and_growth(spark):
    # More sales each half year, and three times as many in the same four weeks of both years.
    orders, items = _sales(lambda day: (1 + (day >= -364) + (day >= -182)) * (3 if day % 364 < 28 else 1))
    odd_orders = [("x1", "gone", CUTOFF), ("x2", "S", None), ("x3", None, CUTOFF)]
    odd_items = [("x1", "tea"), ("x2", "tea"), ("x3", "tea"), ("missing", "tea"), (orders[-20][0], None), (orders[-20][0], "unknown")]
    got = _forecast(spark, orders + odd_orders, items + odd_items)
    days = {o[0]: (o[2] - CUTOFF).days for o in orders}
    count = lambda first, end, product=None: sum(first <= days[o] < end and product in (None, p) for o, p in items)
    season = count(-364, -336) / count(-546, -364)
    assert got["S", "leaf"] == (count(0, 28, "tea"), pytest.approx(count(-182, 0, "tea") * season))
    assert got["S", "cup"] == (count(0, 28), pytest.approx(count(-182, 0) * season))
    assert got["S", "lid"] == got["N", "cup"] == (0, 0.0)


def test_supply_forecast_knows_nothing_from_the_cutoff_on(spark):
    orders, items = _sales(lambda day: 1 + day % 3)
    before = [o for o in orders if o[2] < CUTOFF]
    full, past = _forecast(spark, orders, items), _forecast(spark, before, items)
    assert {k: v[1] for k, v in full.items()} == {k: v[1] for k, v in past.items()} and full["S", "cup"][0] > past["S", "cup"][0] == 0
    short = [o for o in before if o[2] >= CUTOFF - dt.timedelta(days=182)]  # no year to learn a season from
    assert _forecast(spark, short, items)["S", "cup"][1] == pytest.approx(len(short) * 28 / 182)
    assert set(_forecast(spark, [], []).values()) == {(0, 0.0)}
