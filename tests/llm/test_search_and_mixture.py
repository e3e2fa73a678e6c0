import re

import numpy as np

import corpus_pipeline
from fleetmart.llm import metric_tree, queries
from fleetmart.llm.mixture import mixed, mixture
from fleetmart.llm.stored import Run
from tests.llm.rows import documents, texts


def test_top_products_equal_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "CANDIDATES", 150)
    monkeypatch.setattr(metric_tree, "QUERIES", 7)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 6)).tolist() + [[0.5] * 6] * 20 + [None, [0.0] * 6, [float("inf")] * 6, [None] * 6]
    table = spark.createDataFrame([*enumerate(vectors), (None, vectors[0])], "vec_id long, embedding array<double>")
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all()}
    found: dict = {}
    for r in metric_tree.top_products(table, table.where("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(found) == {i for i in whole if i % 20 == 0}
    for q, ranks in found.items():
        best = sorted(((i, int(v @ whole[q])) for i, v in whole.items() if i != q), key=lambda s: (-s[1], s[0]))[:10]
        assert [ranks[k] for k in range(1, 11)] == best
    assert metric_tree.top_products(table.limit(0), table).count() == 0


def test_search_skips_blocks_that_hold_no_top_score(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "CANDIDATES", 50)
    rng = np.random.default_rng(6)
    centres = 3 * np.eye(8)
    vectors = (centres[np.arange(800) % 8] + rng.normal(scale=0.05, size=(800, 8))).tolist() + [centres[0].tolist()] * 300  # a third are alike
    table = spark.createDataFrame([*enumerate(vectors)], "vec_id long, embedding array<double>")
    stored, store = [], Run.store

    def noted(run, df, name="step"):
        out = store(run, df, name)
        stored.append((name, out))
        return out

    monkeypatch.setattr(Run, "store", noted)
    found = metric_tree.top_products(table, table.where("vec_id % 20 = 0"), k=5).collect()
    whole = np.floor(1024 * np.array(vectors)).astype(int)
    for q in range(0, 1100, 20):
        scores = whole @ whole[q]
        best = sorted((i for i in range(1100) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert [(r.vec_id, r.score) for r in sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])] == [(i, scores[i]) for i in best]
    cells = next(df for name, df in stored if name == "candidates").select("cell").distinct().count()
    sent = [df.count() for name, df in stored if name == "queries"]
    assert cells > 5 and sent[0] == 55 and sum(sent) < 55 * cells / 2


def expected_targets(sizes: dict, weights=(3, 1, 2)) -> dict:
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    open_to, targets = set(order), {}
    while open_to:
        left = 1.5 * sum(sizes.values()) - sum(targets.values())
        level = left / sum(weight[s] for s in open_to)
        full = {s for s in open_to if level * weight[s] > 2 * sizes[s]}
        targets |= {s: 2.0 * sizes[s] if s in full else level * weight[s] for s in full or open_to}
        open_to = open_to - full if full else set()
    return targets


def test_mixture_meets_targets(spark):
    rows = texts(300)[:-1]
    docs = documents(spark, rows)
    found = mixture(docs).collect()
    sizes: dict = {}
    for r in found:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.row.text or "")) and r.taken <= 2 * r["size"]
        sizes[r.row.source] = sizes.get(r.row.source, 0) + r["size"]
    targets = expected_targets(sizes)
    for source, target in targets.items():
        own = [r for r in found if r.row.source == source]
        assert all(abs(r.target - target) < 1e-6 * target and r.source_size == sizes[source] for r in own)
        assert abs(sum(r.taken for r in own) - target) <= max(r["size"] for r in own)
        assert all(0 <= p <= 1 for r in own for p in r.positions)
    order = mixed(docs)
    assert order.columns == docs.columns and order.count() == sum(r.passes for r in found)
    assert mixture(docs.limit(0)).count() == 0 and mixture(docs.where("text = ''")).first().taken == 0


def test_token_ids_keep_the_training_order(spark):
    docs = spark.createDataFrame([(i, "word " * (1 + i * 37 % 400), f"src{i % 3}") for i in range(600)], "doc_id long, text string, source string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files, though the table is small
    try:
        stored = Run(spark, "test").store(mixed(docs), "mixture")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(stored.inputFiles()) > 3
    due = sorted((p, r.row.doc_id) for r in mixture(docs).collect() for p in r.positions)
    first = sum(p == 0 for p, _ in due)  # each source's first document is due at once, in any order
    tokens = corpus_pipeline.encode(spark, stored, "").orderBy("position").collect()
    order, wanted = [r.doc_id for r in tokens], [doc_id for _, doc_id in due]
    assert order[first:] == wanted[first:] and sorted(order[:first]) == wanted[:first]
    assert order != [r.doc_id for r in stored.collect()] and len({r.position for r in tokens}) == len(due)


def test_source_mixture_is_sorted_by_first_position(spark, tmp_path):
    docs = documents(spark, texts(200)[:-1])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.source_mixture(spark, str(tmp_path)).collect()
    positions = {r.row.doc_id: r.positions for r in mixture(docs).collect()}
    assert {r.doc_id: r.positions for r in found} == positions and len(found) == docs.count()
    first = [r.positions[0] if r.positions else 2 for r in found]
    assert first == sorted(first) and 0 < first.count(2) < len(first)
