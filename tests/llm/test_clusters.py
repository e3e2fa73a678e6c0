import hashlib
import math

import numpy as np

from fleetmart.llm.centroid_clusters import candidates, centroid_clusters, nearest
from fleetmart.llm.hilbert import hilbert_keys


def test_curve_visits_every_cell_by_single_steps():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_boxes_never_rule_out_a_nearest_centroid():
    rng, fewer = np.random.default_rng(2), 0
    for spread in (1, 5, 40, 2 ** 24):
        for _ in range(60):
            x = rng.integers(-spread, spread + 1, (16, 6)) // 2 + rng.integers(-2 * spread, 2 * spread, 6)
            centroids = rng.integers(-3 * spread, 3 * spread + 1, (9, 6))
            centroids[5] = centroids[2]
            apart = ((x[:, None].astype(object) - centroids[None].astype(object)) ** 2).sum(2)
            own, distance = nearest(x.astype(np.int32), x.min(0), x.max(0), centroids)
            assert own.tolist() == [row.tolist().index(min(row)) for row in apart] and distance.tolist() == apart.min(1).tolist()
            fewer += len(candidates(x.min(0), x.max(0), centroids)) < 9
    assert fewer > 100


def by_loops(rows: dict, count: int, rounds: int, scale: int) -> dict:
    points = {i: [math.floor(scale * x) for x in v] for i, v in rows.items()}
    centroids = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:count]]
    assign = lambda p: min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for p in points.values():
            groups.setdefault(assign(p)[1], []).append(p)
        centroids = [[sum(own) // len(groups[k]) for own in zip(*groups[k])] if k in groups else c for k, c in enumerate(centroids)]
    found = {i: assign(p) for i, p in points.items()}
    inertia = [sum(d for d, k in found.values() if k == c) for c in range(count)]
    return {i: (k, d, inertia[k], sum(inertia), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for i, (d, k) in found.items()}


def test_clusters_equal_plain_loops(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 5)) * 4
    vectors = [(centres[i % 9] + rng.normal(size=5) * 0.3).tolist() for i in range(700)] + [[0.5] * 5] * 90 + [[0.0] * 5, [1e4, -1e4, 0.0, 0.0, 0.0]]
    bad = [None, [], [1.0] * 4, [1.0] * 6, [None] * 5, [float("nan")] + [0.0] * 4, [float("-inf")] * 5]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + bad)], "vec_id long, embedding array<double>, ids string")
    found = centroid_clusters(table, count=12, rounds=4, scale=64, components=5).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == by_loops(dict(enumerate(vectors)), 12, 4, 64) and len(found) == len(vectors)


def test_odd_tables_of_vectors(spark):
    table = spark.createDataFrame([(1, [1e300, 0.0]), (1, [1e300, 0.0]), (None, [0.0, 0.0])], "vec_id long, embedding array<double>")
    found = centroid_clusters(table, components=2).collect()
    # Both centroids start at the repeated row; the first moves away from it with the row that has no key.
    assert sorted(((r.vec_id or 0), r.cluster) for r in found) == [(0, 0), (1, 1), (1, 1)]
    assert centroid_clusters(table).count() == 0 and centroid_clusters(table.limit(0), components=2).count() == 0
