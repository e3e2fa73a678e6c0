"""Declared checks: each kind catches a planted fault, a NULL key fails only not_null."""

import datetime as dt

from pyspark.sql import functions as F

from fleetmart.jobs import quality
from fleetmart.operators import quality as q
from fleetmart.plans import checks
from tests.compare import duck


def test_null_key_fails_only_not_null(spark):
    df = spark.createDataFrame([(None, "x"), ("a", "y"), ("a", "z")], "k string, v string")
    assert q.unique_violations(df, "m", "k").collect()[0]["occurrences"] == 2
    assert q.not_null_violations(df, "m", "k", "k").count() == 1
    assert q.accepted_values_violations(df, "m", "k", ["a"]).count() == 0


def test_unique_values_of_all_models_are_counted_together(spark):
    rows = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    models = checks.Models({"stg_aircraft": lambda: rows.toDF("aircraft_id"), "stg_components": lambda: rows.toDF("component_id")})
    found = checks.unique_key_violations(models)
    assert sorted(map(tuple, found.collect())) == [("stg_aircraft", "aircraft_id", "a", 2), ("stg_components", "component_id", "a", 2)]
    assert checks.unique_key_violations(models)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_relationship_and_expression(spark):
    child = spark.createDataFrame([("c1", "p1"), ("c2", "p9"), ("c3", "p9"), ("c4", None)], "id string, p string")
    parent = spark.createDataFrame([("p1",)], "pid string")
    r = q.relationship_violations(child, "child", "p", parent, "pid").collect()
    assert [(x["value"], x["occurrences"]) for x in r] == [("p9", 2)]
    money = spark.createDataFrame([("o1", 30, 10, 20), ("o2", 31, 10, 20), ("o3", None, 1, 2)],
                                  "id string, t long, x long, s long")
    bad = q.expression_violations(money, "m: t - x = s", "id", F.col("t") - F.col("x"), F.col("s")).collect()
    assert [b["row_key"] for b in bad] == ["o2"]


def test_suite_lists_every_check_and_matches_sql(spark, odd):
    suite = {(r["kind"], r["model"], r["target"]): r["failures"] for r in quality.check_suite(spark, odd).collect()}
    assert len(suite) == 38
    con = duck(odd)
    orphans = con.execute("""SELECT count(*) FROM (SELECT DISTINCT * FROM raw_items) i
        WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.id = i.order_id)""").fetchone()[0]
    assert suite[("relationships", "stg_order_items", "order_id")] == orphans
    bad_status = con.execute("""SELECT count(DISTINCT status) FROM raw_telemetry
        WHERE status NOT IN ('NORMAL', 'ADVISORY', 'WARNING', 'CRITICAL')""").fetchone()[0]
    assert 0 < suite[("accepted_values", "stg_telemetry", "status")] <= bad_status


def test_missing_cells_and_frequencies(spark, odd):
    miss = {(r[0], r[1]): r[2] for r in quality.missing_cells_profile(spark, odd).collect()}
    con = duck(odd)
    assert miss[("raw_aircraft", "base_location")] == con.execute(
        "SELECT count(*) - count(base_location) FROM raw_aircraft").fetchone()[0]
    assert miss[("raw_stores", "*")] == sum(v for (t, c), v in miss.items() if t == "raw_stores" and c != "*")
    freq = quality.category_frequencies(spark, odd).where("column_name = 'status'").orderBy("rank").collect()
    want = con.execute("""SELECT status, count(*) FROM raw_telemetry WHERE status IS NOT NULL GROUP BY 1
        ORDER BY 2 DESC, 1""").fetchall()
    assert [(r["value"], r["frequency"]) for r in freq] == [tuple(w) for w in want]


def test_source_profile(spark, odd):
    facts = {(r[0], r[1], r[2]): r[3] for r in quality.source_profile(spark, odd).collect()}
    con = duck(odd)
    assert facts[("raw_telemetry", "rows", None)] == str(con.execute("SELECT count(*) FROM raw_telemetry").fetchone()[0])
    assert facts[("raw_telemetry", "column", "properties")] == "8"
    assert facts[("raw_telemetry", "first_timestamp", None)].startswith("2024-01-01 00:00:00")
