"""Exports that other readers understand, strict parsing, and runs that stop halfway."""

import csv
import datetime as dt
import glob
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetmart.operators.aggregates import bracketed_quantiles
from fleetmart.plans import reliability as rel
from fleetmart.plans import telemetry as tel
from fleetmart.sources import publish_tables, read_csv, read_published, read_raw, sinks, write_csv
from fleetmart.sources.schemas import SCHEMAS
from fleetmart.streaming import ingest, upserts

ENVELOPE = {"sensor_readings": {"pressure_psi": 7.5, "temp_c": "8"}, "alert_severity_score": 3, "maintenance_protocol": "standard",
            "model": "m", "operator": "o", "base_location": None}


def readings(spark, rows):
    """Raw readings made up for the test from (timestamp, properties)."""
    data = [(f"R{i}", "C1", "A1", t, "hydraulic_pump", "NORMAL", 5, p) for i, (t, p) in enumerate(rows)]
    return spark.createDataFrame(data, "reading_id string, component_id string, aircraft_id string, timestamp string, "
                                       "component_type string, status string, flight_hours_at_reading long, properties string")


def test_csv_keeps_quotes_padding_and_line_breaks(spark, tmp_path):
    rows = [("1", '{"a": "b, c"}'), ("2", ' padded "x" '), ("3", "two\nlines"), ("4", ""), ("5", None), ("6", "back\\slash\\"), ("7", '"')]
    df = spark.createDataFrame(rows, "id string, text string")
    path = write_csv(df.coalesce(1), str(tmp_path / "out"))
    assert sorted(map(tuple, read_csv(spark, path, df.schema).collect())) == rows
    with open(glob.glob(path + "/part-*.csv")[0], newline="") as f:
        assert [tuple(r) for r in csv.reader(f)][1:] == [(i, t or "") for i, t in rows]


def test_only_whole_json_objects_and_exact_timestamps_pass(spark):
    good, time = json.dumps(ENVELOPE), "2024-01-01T00:00:00"
    bad_json = [good + " xyz", good + "}", good + good, good + "," + good, good + "],[1", good[:-1], "[1]", "7", "", good[:-1] + ', "model": "again"}']
    rows = [(time, good), (time, f" {good}\n")] + [(time, p) for p in bad_json] + [(time + "\n", good), ("01/02/2024", good), (time, '{"model": 1}')]
    found = [r[0] for r in tel.validate_readings(readings(spark, rows)).orderBy(F.length("reading_id"), "reading_id").select("reject_reason").collect()]
    assert found == [None, None] + ["invalid_json"] * len(bad_json) + ["bad_timestamp"] * 2 + ["missing_key"]


def test_metrics_are_json_numbers(spark):
    texts = ["7.5", "-1e3", "7.5d", "NaN", "Infinity", " 7", "7\n", "0x1"]
    rows = [("2024-01-01T00:00:00", json.dumps(ENVELOPE | {"sensor_readings": {"pressure_psi": t}})) for t in texts]
    assert [r.pressure_psi for r in tel.accepted_readings(readings(spark, rows)).orderBy("reading_id").collect()] == [7.5, -1000.0] + [None] * 6


def test_quartiles_of_small_groups(spark):
    rng = np.random.default_rng(1)
    groups = {n: rng.normal(size=n).tolist() for n in range(1, 21)}
    df = spark.createDataFrame([(n, x) for n, xs in groups.items() for x in xs], "g int, x double")
    for r in bracketed_quantiles(df, "x", [0.25, 0.5, 0.75], ["g"]).collect():
        assert np.allclose([r.q0, r.q1, r.q2], np.quantile(groups[r.g], [0.25, 0.5, 0.75]))


def test_related_tables_change_together_or_not_at_all(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    publish_tables({"a": spark.range(1), "b": spark.range(1)}, root)
    with monkeypatch.context() as stopped:
        stopped.setattr(sinks, "_replace_manifest", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            publish_tables({"a": spark.range(2), "b": spark.range(2)}, root)
    assert [read_published(spark, root, t).count() for t in "ab"] == [1, 1]
    publish_tables({"a": spark.range(3)}, root)
    assert [read_published(spark, root, t).count() for t in "ab"] == [3, 1]


def test_merge_that_stopped_can_be_repeated(spark, tmp_path, monkeypatch):
    state, good = str(tmp_path), json.dumps(ENVELOPE)
    rows = readings(spark, [(f"2024-01-0{d}T00:00:00", good) for d in range(1, 5)])
    first, second = rows.where("reading_id < 'R2'"), rows.where("reading_id >= 'R2'")
    upserts.merge_trends_batch(spark, state, first)
    with monkeypatch.context() as stopped:
        stopped.setattr(sinks, "_replace_manifest", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            upserts.merge_trends_batch(spark, state, second)
    assert upserts.merge_trends_batch(spark, state, second).count() == 4


def test_merged_readings_are_stored_once(spark, tmp_path):
    state, good = str(tmp_path), json.dumps(ENVELOPE)
    rows = readings(spark, [(f"2024-01-0{d}T00:00:00", good) for d in range(1, 5)])
    for batch in (rows.where("reading_id > 'R1'"), rows, rows):
        merged = upserts.merge_trends_batch(spark, state, batch)
    assert {r.reading_id: r.recency_rank for r in merged.collect()} == {"R0": 4, "R1": 3, "R2": 2, "R3": 1}
    assert list(sinks._versions(spark, state)) == [upserts.TRENDS]


def test_merged_orders_are_stored_once_and_repeats_write_nothing(spark, tmp_path):
    state, day = str(tmp_path), dt.datetime(2024, 1, 1)
    made_up = {
        "raw_orders": [(f"O{i}", "S", f"C{i % 2}", 100, 7, 107, day + dt.timedelta(days=i)) for i in range(5)],
        "raw_items": [(f"I{i}", f"O{i}", "P") for i in range(5)], "raw_customers": [("C0", "Ann"), ("C1", "Bo"), ("C2", "Cy")],
        "raw_products": [("P", "tea", "beverage", 100, "hot")], "raw_supplies": [("U", "cup", 10, False, "P")]}
    orders, items, *others = (spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in made_up.items())
    merge = lambda orders, items: {r.customer_id: r.count_lifetime_orders for r in upserts.merge_retail_batch(spark, state, orders, items, *others, buckets=4).collect()}
    assert merge(orders.where("id < 'O2'"), items.limit(0)) == {"C0": 1, "C1": 1, "C2": None}
    assert merge(orders, items) == {"C0": 3, "C1": 2, "C2": None}
    after = sinks._versions(spark, state)
    assert set(after) == {upserts.ITEMS, upserts.ORDERS_MART, upserts.CUSTOMERS_MART}
    assert merge(orders, items) == {"C0": 3, "C1": 2, "C2": None} and sinks._versions(spark, state) == after
    mart = sinks.read_buckets(spark, state, upserts.ORDERS_MART, "order_id string, customer_order_number int, count_drink_items long")
    assert sorted(map(tuple, mart.collect())) == [("O0", 1, 1), ("O1", 1, 1), ("O2", 2, 1), ("O3", 2, 1), ("O4", 3, 1)]


def test_merges_rewrite_only_the_buckets_of_new_rows(spark, tmp_path):
    state, good = str(tmp_path), json.dumps(ENVELOPE)
    rows = readings(spark, [(f"2024-01-{d:02d}T00:00:00", good) for d in range(1, 21)]).withColumn("component_id", F.concat(F.lit("C"), F.col("timestamp").substr(9, 2)))
    versions = lambda: sinks._versions(spark, state)[upserts.TRENDS]["versions"]
    upserts.merge_trends_batch(spark, state, rows.where("component_id < 'C20'"), buckets=16)
    before = versions()
    assert upserts.merge_trends_batch(spark, state, rows.where("component_id = 'C20'")).count() == 20
    changed = {b for b, v in versions().items() if before.get(b) != v}
    assert len(before) > 5 and changed == {str(b) for b in upserts._buckets(rows.where("component_id = 'C20'"), "component_id", 16)}
    after = versions()
    assert upserts.merge_trends_batch(spark, state, rows).count() == 20 and versions() == after


def test_stream_survives_rejected_and_empty_batches(spark, tmp_path):
    tables, good = str(tmp_path), json.dumps(ENVELOPE)
    batches = [readings(spark, [("n/a", good), ("2024-01-01T00:00:00", "{")]), readings(spark, []), readings(spark, [("2024-01-01T00:00:00", good)] * 2)]
    assert ingest.staged_table(spark, tables).count() == ingest.quarantine_table(spark, tables).count() == 0
    for i, batch in enumerate(batches):
        ingest.stage_batch(spark, batch.withColumn("reading_id", F.concat("reading_id", F.lit(f"-{i}"))), i, tables, health=True)
    assert ingest.staged_table(spark, tables).count() == 2
    assert {r.reject_reason for r in ingest.quarantine_table(spark, tables).collect()} == {"bad_timestamp", "invalid_json"}
    assert [r.date for r in ingest.health_table(spark, tables).collect()] == [dt.date(2024, 1, 1)]


def test_a_large_file_of_a_batch_is_parsed_in_several_tasks(spark):
    uneven = spark.range(0, 4_000_000, 1, 40).where("id < 100000").selectExpr("sha2(string(id), 512) AS properties")  # all in the first of 40 tasks
    dealt = ingest.evenly(uneven).withColumn("task", F.spark_partition_id()).persist()  # kept, as the stream keeps a batch
    sizes = [r["count"] for r in dealt.groupBy("task").count().collect()]
    dealt.unpersist()
    assert sum(sizes) == 100_000 and max(sizes) < 30_000


def test_stream_stages_repeated_readings_once(spark, tmp_path):
    rows = readings(spark, [("2024-01-01T00:00:00", json.dumps(ENVELOPE))])
    for i, ids in enumerate((["a", "b", "b"], ["b", "c", "c", "c", "d"], ["a", "d"])):
        batch = rows.withColumn("reading_id", F.explode(F.array(*map(F.lit, ids)))).select(rows.columns)
        ingest.stage_batch(spark, batch, i, str(tmp_path), health=False)
    assert sorted(r.reading_id for r in ingest.staged_table(spark, str(tmp_path)).collect()) == ["a", "b", "c", "d"]


def test_health_reads_the_readings_once(spark, tmp_path):
    ingest.stage_batch(spark, readings(spark, [("2024-01-01T00:00:00", json.dumps(ENVELOPE))]), 0, str(tmp_path), health=False)
    daily = rel.fleet_health(ingest.staged_table(spark, str(tmp_path)))
    assert daily.count() == 1 and daily._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_marts_answer_sql(spark, odd):
    from fleetmart.jobs import builds

    builds.build_fleet_models(spark, odd)
    builds.build_retail_models(spark, odd)
    best = spark.sql("WITH t AS (SELECT customer_id, count(*) AS n FROM orders GROUP BY customer_id) SELECT max(n) FROM t").first()[0]
    assert best >= 1 and spark.sql("SELECT * FROM mart_component_survival").count() == read_raw(spark, odd, "raw_components").count()


def test_health_by_operator_equals_pandas(spark, odd):
    from fleetmart.jobs import fleet

    keys = ["date", "operator", "base_location"]
    rows = fleet.stage_telemetry(spark, odd).toPandas()
    rows["date"] = rows.reading_timestamp.dt.date
    groups = {tuple(None if isinstance(k, float) else k for k in key): g for key, g in rows.groupby(keys, dropna=False)}
    found = fleet.fleet_health_by_operator(spark, odd).collect()
    assert len(found) == len(groups)
    for r in found:
        g = groups[r.date, r.operator, r.base_location]
        total = g.component_id.nunique()
        assert r.total_components_monitored == total and abs(r.health_ratio - g[g.status == "NORMAL"].component_id.nunique() / total) < 1e-12
        assert r.aircraft_with_alerts == g[g.status.isin(["WARNING", "CRITICAL"])].aircraft_id.nunique()
