"""Envelope validation, typed metrics, repeats, trends windows and the skew-safe path."""

import json

import pytest
from pyspark.sql import functions as F

from fleetmart.plans import telemetry as tel
from fleetmart.plans import trends as tr
from tests.helpers import reading, telemetry


def _envelope(**over):
    base = {"sensor_readings": {"pressure_psi": 1.5, "temp_c": 2.5}, "alert_severity_score": 5,
            "maintenance_protocol": "standard", "model": "M", "operator": "O", "base_location": "B"}
    base.update(over)
    return json.dumps(base)


def test_reasons_and_values(spark):
    missing = json.loads(_envelope())
    del missing["operator"]
    rows = [
        reading("R1", "C1", "2024-01-01T00:00:00", properties=_envelope()),
        reading("R2", "C1", "2024-01-01T00:00:00", properties='{"sensor_readings": {"pressure_psi": 1'),
        reading("R3", "C1", "2024-01-01T00:00:00", properties=json.dumps(missing)),
        reading("R4", "C1", "2024-13-01T00:00:00", properties=_envelope()),
        reading("R5", "C1", "2024-01-01 00:00:00.5", properties=_envelope(
            sensor_readings={"pressure_psi": "7.25", "temp_c": None}, base_location=None)),
        reading("R6", "C1", "2024-01-01T00:00:00", properties="[1, 2]"),
    ]
    raw = telemetry(spark, rows)
    reasons = {r["reading_id"]: r["reject_reason"] for r in tel.validate_readings(raw).collect()}
    assert reasons == {"R1": None, "R2": "invalid_json", "R3": "missing_key", "R4": "bad_timestamp", "R5": None,
                       "R6": "invalid_json"}
    staged = {r["reading_id"]: r for r in tel.stage_telemetry(raw).collect()}
    assert set(staged) == {"R1", "R5"}
    assert staged["R5"]["pressure_psi"] == 7.25 and staged["R5"]["temp_c"] is None
    assert staged["R5"]["base_location"] is None and staged["R1"]["flow_rate_gph"] is None
    flat = {r["reading_id"]: r for r in tel.flatten_telemetry(raw).collect()}
    assert set(flat) == {"R1", "R4", "R5"}
    assert json.loads(flat["R1"]["sensor_readings"]) == {"pressure_psi": 1.5, "temp_c": 2.5}


def test_envelopes_are_validated_in_one_parse(spark, tmp_path):
    telemetry(spark, [reading("R1", "C1", "2024-01-01T00:00:00", properties=_envelope())]).write.parquet(str(tmp_path / "raw"))
    staged = tel.accepted_readings(spark.read.parquet(str(tmp_path / "raw")))
    plan = staged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(") + plan.count("json_object_keys(") == 1 and staged.count() == 1


def test_only_rejected_readings_keep_their_envelope(spark):
    raw = telemetry(spark, [reading(i, "C1", t, properties=_envelope()) for i, t in (("R1", "2024-01-01T00:00:00"), ("R2", "n/a"))])
    rows = tel.sorted_out(tel.validate_readings(raw))
    assert {r.reading_id: r.properties for r in rows.collect()} == {"R1": None, "R2": _envelope()}
    assert tel.quarantined(rows).drop("reject_reason").collect() == raw.where("reading_id = 'R2'").select(*tel.RAW_COLUMNS).collect()


def test_exact_repeats_collapse(spark):
    row = reading("R1", "C1", "2024-01-01T00:00:00")
    raw = telemetry(spark, [row, row, reading("R2", "C1", "2024-01-02T00:00:00")])
    assert tel.stage_telemetry(raw).count() == 2


def _trend_rows(spark, rows, **kw):
    raw = telemetry(spark, rows)
    out = tr.sensor_trends(tel.accepted_readings(raw), **kw)
    return {r["reading_id"]: r for r in out.collect()}


def test_alert_lag_sees_only_the_previous_row(spark):
    rows = [reading("R1", "C1", "2024-01-01T10:00:00", "WARNING"),
            reading("R2", "C1", "2024-01-01T10:10:00", "NORMAL"),
            reading("R3", "C1", "2024-01-01T10:20:00", "NORMAL")]
    got = _trend_rows(spark, rows)
    assert [got[r]["minutes_since_last_alert"] for r in ("R1", "R2", "R3")] == [None, 10, None]
    assert [got[r]["recency_rank"] for r in ("R1", "R2", "R3")] == [3, 2, 1]


def test_rolling_mean_is_a_row_frame(spark):
    rows = [reading(f"R{i}", "C1", f"2024-{i:02d}-01T00:00:00", metrics={"pressure_psi": float(i), "temp_c": 1.0})
            for i in range(1, 9)]
    got = _trend_rows(spark, rows)
    assert got["R8"]["pressure_7d_avg"] == pytest.approx(sum(range(2, 9)) / 7)
    assert got["R1"]["prev_pressure"] is None and got["R2"]["prev_pressure"] == 1.0


@pytest.mark.parametrize("kw", [dict(heavy_min_rows=0, block_rows=20), dict(heavy_min_rows=50, block_rows=20),
                                dict(heavy_min_rows=0, broadcast_keys=0, block_rows=20),
                                dict(heavy_min_rows=10 ** 9)])
def test_split_and_plain_windows_agree(spark, kw):
    rows = []
    for i in range(120):
        status = ["NORMAL", "WARNING", "CRITICAL", "ADVISORY"][i % 4]
        ts = f"2024-01-{1 + i // 24:02d}T{i % 24:02d}:{(i * 7) % 60:02d}:00"
        rows.append(reading(f"R{i:03d}", "HOT" if i % 3 else "C2", ts, status, severity=i % 100,
                            metrics={"pressure_psi": float(i), "temp_c": float(i % 7)}))
    rows.append(rows[5])  # an exact repeat
    rows.append(reading("R999", "HOT", "2024-01-01T01:35:00", "NORMAL"))  # same time as another row
    baseline = _trend_rows(spark, rows, heavy_min_rows=10 ** 9)
    got = _trend_rows(spark, rows, **kw)
    assert got == baseline and len(got) == 121


def test_same_result_after_repartitioning(spark):
    rows = [reading(f"R{i}", "C1", "2024-01-01T00:00:00", "WARNING" if i % 2 else "NORMAL") for i in range(10)]
    raw = telemetry(spark, rows)
    one = {r["reading_id"]: r for r in tr.sensor_trends(tel.accepted_readings(raw.coalesce(1))).collect()}
    many = {r["reading_id"]: r for r in tr.sensor_trends(tel.accepted_readings(raw.repartition(7))).collect()}
    assert one == many


def test_latest_reading_ties_go_to_greatest_id(spark):
    raw = telemetry(spark, [reading("R1", "C1", "2024-01-01T00:00:00"), reading("R2", "C1", "2024-01-01T00:00:00")])
    got = tr.latest_component_readings(tel.accepted_readings(raw)).collect()
    assert [r["reading_id"] for r in got] == ["R2"]
