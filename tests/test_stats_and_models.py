"""Statistics against known values, exact splits, model optimum, AUC, attributions and forecast."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetmart.operators import stats
from fleetmart.operators.treeshap import expected_value, explain_rows, tree_leaves
from fleetmart.plans import experiment as ex
from fleetmart.plans import forecast as fc


def test_p_values_match_tables(spark):
    df = spark.createDataFrame([(2.0, 10.0, 3.841459, 1.0)], "t double, dof double, chi double, k double")
    r = df.select(stats.student_t_two_sided_p(F.col("t"), F.col("dof")).alias("p"),
                  stats.chi_square_upper_p(F.col("chi"), F.col("k")).alias("q")).first()
    assert r["p"] == pytest.approx(0.073388, abs=1e-6) and r["q"] == pytest.approx(0.05, abs=1e-6)


def test_yates_corrected_chi_square(spark):
    cells = spark.createDataFrame([("a", 0, 30), ("a", 1, 20), ("b", 0, 20), ("b", 1, 30)],
                                  "maintenance_protocol string, failed int, components long")
    r = ex.protocol_failure_chi_square(cells).first()
    assert r["chi2"] == pytest.approx(3.24) and r["dof"] == 1


def test_welch_matches_formula(spark):
    a, b = [1.0, 2.0, 4.0, 7.0], [2.0, 3.0, 3.5]
    rows = [("predictive_v2", v) for v in a] + [("standard", v) for v in b] + [("standard", None)]
    out = ex.severity_welch_test(spark.createDataFrame(rows, "maintenance_protocol string, avg_severity double")).first()
    ua, ub = np.var(a, ddof=1) / 4, np.var(b, ddof=1) / 3
    assert out["t_stat"] == pytest.approx((np.mean(a) - np.mean(b)) / math.sqrt(ua + ub))
    assert out["dof"] == pytest.approx((ua + ub) ** 2 / (ua ** 2 / 3 + ub ** 2 / 2))
    assert out["n_b"] == 3


def _ids(spark, n, labels=None):
    rows = [(f"K{i:05d}", (labels[i] if labels else i % 2)) for i in range(n)]
    return spark.createDataFrame(rows, "component_id string, failed int")


def _brute_shap(x, tree):
    feats = sorted({f for f, l in zip(tree["feature"], tree["left"]) if l >= 0})

    def cond(j, s):
        if tree["left"][j] < 0:
            return tree["value"][j]
        f = tree["feature"][j]
        if f in s:
            nxt = tree["left"][j] if x[f] <= tree["threshold"][j] else tree["right"][j]
            return cond(nxt, s)
        lc, rc = tree["left"][j], tree["right"][j]
        return (tree["cover"][lc] * cond(lc, s) + tree["cover"][rc] * cond(rc, s)) / tree["cover"][j]

    m = len(feats)
    phi = {}
    for i in feats:
        others = [f for f in feats if f != i]
        total = 0.0
        for k in range(m):
            for s in itertools.combinations(others, k):
                wgt = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                total += wgt * (cond(0, set(s) | {i}) - cond(0, set(s)))
        phi[i] = total
    return phi


def test_tree_shap_equals_brute_force_shapley():
    # A hand-made tree: splits on features 0, 1 and 0 again, with training counts as cover.
    tree = {"left": [1, 3, 5, -1, -1, -1, -1], "right": [2, 4, 6, -1, -1, -1, -1],
            "feature": [0, 1, 0, -1, -1, -1, -1], "threshold": [0.5, 1.5, 2.5, 0, 0, 0, 0],
            "value": [0, 0, 0, 1.0, -2.0, 3.0, 0.5], "cover": [100, 60, 40, 45, 15, 10, 30]}
    rows = [[0.0, 1.0, 9.0], [0.0, 2.0, 0.0], [1.0, 0.0, 0.0], [3.0, 5.0, 1.0], [0.5, 1.5, 0.0], [2.5, 0.0, 0.0]]
    attributions, outputs = explain_rows(np.array(rows), tree_leaves(tree))
    for x, phi, output, leaf in zip(rows, attributions, outputs, (1.0, -2.0, 3.0, 0.5, 1.0, 3.0)):
        brute = _brute_shap(x, tree)
        for f, v in brute.items():
            assert phi[f] == pytest.approx(v)
        assert output == leaf and expected_value(tree) + phi.sum() == pytest.approx(leaf)


def test_single_leaf_tree_attributes_nothing():
    tree = {"left": [-1], "right": [-1], "feature": [-1], "threshold": [0], "value": [0.7], "cover": [10]}
    phi, output = explain_rows(np.zeros((2, 1)), tree_leaves(tree))
    assert not phi.any() and output.tolist() == [0.7, 0.7]


def test_forecast_recovers_trend_and_season(spark):
    import datetime as dt
    start = dt.date(2023, 1, 1)
    rows = []
    for d in range(730):
        day = start + dt.timedelta(days=d)
        season = 5 * math.sin(2 * math.pi * (day - dt.date(1970, 1, 1)).days / 365.25)
        rows.append((day, int(round(20 + 0.01 * d + season))))
    series = spark.createDataFrame(rows, "ds date, y long")
    coefs = fc.fit_forecasts(series)
    out = fc.predict(fc.future_dates(series, 90), coefs).orderBy("ds").collect()
    assert len(out) == 820 and out[-1]["y"] is None
    future = out[-90:]
    truth = [20 + 0.01 * (730 + i) + 5 * math.sin(2 * math.pi * ((start - dt.date(1970, 1, 1)).days + 730 + i) / 365.25)
             for i in range(90)]
    err = np.mean([abs(r["yhat"] - t) for r, t in zip(future, truth)])
    past = out[:730]
    assert err < 1.5 and np.std([r["y"] - r["yhat"] for r in past]) < 1.0
    assert 0.75 < np.mean([r["yhat_lower"] <= r["y"] <= r["yhat_upper"] for r in past]) < 0.85
    assert all(r["yhat_lower"] <= r["yhat"] <= r["yhat_upper"] for r in out)
    assert all(r["yhat"] == pytest.approx(r["trend"] + r["yearly"]) for r in out)


def test_describe_matches_numpy(spark):
    from fleetmart.operators.aggregates import describe
    vals = [0, 0, 1, 2, 2, 2, 7, 11, 30]
    r = describe(spark.createDataFrame([(v,) for v in vals], "critical_count long"), "critical_count").first()
    q = np.quantile(vals, [0.25, 0.5, 0.75])
    assert (r["count"], r["min"], r["max"]) == (9, 0, 30)
    assert (r["q25"], r["median"], r["q75"]) == tuple(q) and r["std"] == pytest.approx(np.std(vals, ddof=1))


def test_crosstab_fills_zero_cells_and_intervals(spark):
    rows = [("a", "t", "standard", 3, 2.0, 1), ("b", "t", "standard", 0, 2.0, 0), ("c", "t", "predictive_v2", 5, 2.0, 1),
            ("d", "t", None, 0, 2.0, 0)]
    labels = spark.createDataFrame(rows, "component_id string, component_type string, maintenance_protocol string, "
                                         "critical_count long, threshold double, failed int")
    cells = {(r[0], r[1]): r[2] for r in ex.protocol_label_crosstab(labels).collect()}
    assert cells == {("standard", 0): 1, ("standard", 1): 1, ("predictive_v2", 0): 0, ("predictive_v2", 1): 1}
    only = labels.where("maintenance_protocol = 'standard'")
    iv = ex.failure_rate_intervals(ex.protocol_failure_rates(only)).first()
    lo, hi = iv["ci_low"], iv["ci_high"]
    z = stats.Z95
    p, n = 0.5, 2
    centre, half = p + z * z / (2 * n), z * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
    assert lo == pytest.approx((centre - half) / (1 + z * z / n)) and hi == pytest.approx((centre + half) / (1 + z * z / n))
    assert iv["intervals_overlap"] is None


def test_both_quantile_methods_agree(spark):
    from fleetmart.operators.aggregates import bracketed_quantiles, exact_quantiles_by
    rng = np.random.default_rng(5)
    rows = [(int(g), int(v)) for g, v in zip(rng.integers(0, 3, 3000), rng.integers(0, 40, 3000))]
    df = spark.createDataFrame(rows, "g long, v long")
    probs = [0.1, 0.5, 0.9]
    a = {r["g"]: [r[f"q{i}"] for i in range(3)] for r in exact_quantiles_by(df, "v", probs, ["g"]).collect()}
    b = {r["g"]: [r[f"q{i}"] for i in range(3)] for r in bracketed_quantiles(df, "v", probs, ["g"]).collect()}
    for g in range(3):
        want = np.quantile([v for k, v in rows if k == g], probs)
        assert np.allclose(a[g], want) and np.allclose(b[g], want)


def test_each_series_is_forecast_as_if_alone(spark):
    import datetime as dt
    rng = np.random.default_rng(2)
    rows = [(kind, dt.date(2024, 1, 1) + dt.timedelta(days=int(d)), int(rng.poisson(level)))
            for kind, level, days in (("a", 9, range(0, 366)), (None, 30, range(0, 200, 2)), ("c", 3, [40])) for d in days]
    series = spark.createDataFrame(rows, "kind string, ds date, y long")
    found = {(r.kind, r.ds): tuple(r)[2:] for r in fc.predict(fc.future_dates(series, 90, ["kind"]), fc.fit_forecasts(series, ["kind"]), ["kind"]).collect()}
    assert len(found) == len(rows) + 3 * 90
    for kind in ("a", None, "c"):
        own = series.where(F.col("kind").eqNullSafe(F.lit(kind))).select("ds", "y")
        for r in fc.predict(fc.future_dates(own, 90), fc.fit_forecasts(own)).collect():
            assert found.pop((kind, r.ds)) == pytest.approx(tuple(r)[1:])
    assert not found


def test_medians_of_all_columns_are_exact(spark):
    from fleetmart.operators.aggregates import medians
    rng = np.random.default_rng(5)
    columns = {"even": rng.normal(size=4000), "odd": np.append(rng.lognormal(0, 30, 3998), [None, np.nan]), "same": np.full(4000, 7.0), "none": np.full(4000, None),
               "two": rng.choice([1e-300, 1e300], 4000), "ends": np.where(np.arange(4000) % 2, -1.7e308, 1.7e308), "close": 1 + rng.integers(0, 3, 4000) * 2.0 ** -52}
    rows = [tuple(None if v is None else float(v) for v in row) for row in zip(*columns.values())]
    found = medians(spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)), list(columns)).first()
    for name, values in columns.items():
        known = [v for v in values if v is not None and v == v]
        assert found[f"_med_{name}"] == (np.median(known) if known else None), name
