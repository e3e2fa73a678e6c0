"""File round trips, atomic publishing, ingest with quarantine, builds and exports."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetmart.jobs import builds, fleet
from fleetmart.session import workspace
from fleetmart.sources import publish_table, read_csv, read_jsonl, read_published, read_raw, write_csv, write_jsonl
from fleetmart.sources.schemas import SCHEMAS
from tests.compare import assert_same, duck


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_csv_and_jsonl_round_trip(spark, odd):
    raw = read_raw(spark, odd, "raw_components")
    folder = tempfile.mkdtemp(dir="/tmp")
    assert _rows(read_csv(spark, write_csv(raw, os.path.join(folder, "c")), SCHEMAS["raw_components"])) == _rows(raw)
    assert _rows(read_jsonl(spark, write_jsonl(raw, os.path.join(folder, "j")), SCHEMAS["raw_components"])) == _rows(raw)


def test_failed_publish_keeps_previous_table(spark):
    root = tempfile.mkdtemp(dir="/tmp")
    publish_table(spark.range(3), root, "t")
    bad = spark.range(5).select((F.lit(1) / (F.col("id") - 4)).cast("int").alias("id"))  # fails on the last row
    with pytest.raises(Exception):
        publish_table(bad.select(F.assert_true(F.col("id") < 0).alias("id")), root, "t")
    assert read_published(spark, root, "t").count() == 3


def test_ingest_splits_rows_between_staged_and_quarantine(spark, odd):
    staged = builds.ingest_telemetry(spark, odd)
    quarantine = read_published(spark, workspace(spark, "tables"), builds.QUARANTINE)
    raw = read_raw(spark, odd, "raw_telemetry")
    distinct_ok = raw.join(quarantine.select("reading_id"), "reading_id", "left_anti").select("reading_id").distinct()
    assert staged.count() == distinct_ok.count() == fleet.stage_telemetry(spark, odd).count()
    assert set(r[0] for r in quarantine.select("reject_reason").distinct().collect()) <= {
        "invalid_json", "missing_key", "bad_timestamp"}
    assert quarantine.count() + raw.join(quarantine.select("reading_id").distinct(), "reading_id", "left_anti").count() \
        == raw.count()


def test_ingest_reads_json_lines(spark, odd):
    folder = tempfile.mkdtemp(dir="/tmp")
    write_jsonl(read_raw(spark, odd, "raw_telemetry"), os.path.join(folder, "raw_telemetry.jsonl"))
    assert _rows(builds.ingest_telemetry(spark, folder, fmt="json")) == _rows(fleet.stage_telemetry(spark, odd))


def test_builds_and_export(spark, odd):
    counts = {r[0]: r[1] for r in builds.build_fleet_models(spark, odd).collect()}
    assert counts["stg_telemetry"] == counts["int_sensor_trends"] == fleet.stage_telemetry(spark, odd).count()
    assert counts["mart_component_survival"] == fleet.component_survival(spark, odd).count()
    retail = {r[0]: r[1] for r in builds.build_retail_models(spark, odd).collect()}
    assert len(retail) == 12 and retail["orders"] == retail["stg_orders"]
    exports = {r[0]: r[1] for r in builds.export_fleet_analytics(spark, odd).collect()}
    assert exports["fleet_health"] == fleet.fleet_health(spark, odd).count()
    assert exports["high_risk_components"] == fleet.high_risk_components(spark, odd).count()
    health = spark.read.option("header", True).csv(os.path.join(workspace(spark, "exports"), "fleet_health"))
    assert health.columns[0] == "date"


def test_sql_over_all_models(spark, odd):
    from fleetmart.jobs import builds, fleet
    got = {r.component_type: r for r in builds.sql_over_models(spark, odd).collect()}
    funnel = {r.component_type: r.critical_count for r in fleet.degradation_funnel(spark, odd).collect()}
    assert {t: r.critical_components for t, r in got.items()} == funnel
    assert all(r.alerted_share is None or 0 <= r.alerted_share <= 1 for r in got.values())
    # The models stay readable by name, in any letter case.
    both = spark.sql("WITH o AS (SELECT count(*) AS n FROM ORDERS) SELECT o.n, (SELECT count(*) FROM Stg_Telemetry) AS readings FROM o").first()
    assert both.n > 0 and both.readings > 0
    with pytest.raises(Exception, match="no_such_model"):
        spark.sql("SELECT * FROM no_such_model")


def test_registry_and_master_keep_every_row(spark, odd):
    from fleetmart.jobs import fleet

    con = duck(odd)
    assert_same(fleet.stage_aircraft(spark, odd), con, "SELECT aircraft_id, model, operator, install_date::date, total_flight_hours::bigint, maintenance_protocol, base_location FROM raw_aircraft")
    assert_same(fleet.stage_components(spark, odd), con, "SELECT component_id, aircraft_id, component_type, install_date::date, expected_life_hours::bigint, maintenance_protocol FROM raw_components")


def test_dimension_marts_equal_their_staging(spark, odd):
    from fleetmart.jobs import retail

    counts = {r[0]: r[1] for r in builds.publish_dimension_marts(spark, odd).collect()}
    for name, stage in (("locations", retail.stage_locations), ("products", retail.stage_products), ("supplies", retail.stage_supplies)):
        rows, stored = stage(spark, odd), read_published(spark, workspace(spark, "tables"), name)
        assert counts[name] == rows.count() and stored.schema.names == rows.schema.names
        assert stored.exceptAll(rows).isEmpty() and rows.exceptAll(stored).isEmpty()


def test_experiment_report_repeats_its_parts(spark, odd):
    from fleetmart.jobs import experiment

    (report,) = experiment.experiment_report(spark, odd).collect()
    arms = {r.maintenance_protocol: r for r in experiment.failure_rate_intervals(spark, odd).collect()}
    standard, predictive = arms["standard"], arms["predictive_v2"]
    assert (report.standard_rate, report.standard_ci_low, report.standard_ci_high) == tuple(standard)[1:4]
    assert (report.predictive_rate, report.predictive_ci_low, report.predictive_ci_high) == tuple(predictive)[1:4]
    assert report.absolute_reduction == abs(standard.failure_rate - predictive.failure_rate) and report.intervals_overlap == standard.intervals_overlap
    assert report.t_p_value == pytest.approx(experiment.severity_welch_test(spark, odd).first().p_value)
    assert report.chi2_p_value == pytest.approx(experiment.protocol_failure_chi_square(spark, odd).first().p_value) and 0 <= report.logistic_auc <= 1
