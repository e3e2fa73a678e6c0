"""Path-dependent tree attributions (Lundberg et al., 2020) for Spark tree ensembles.

Trees are node arrays (split feature, threshold, sides, value and training count per
node), which are model-sized. What a leaf adds to a row depends only on
which of its path's features lead there, so that is tabled once per leaf, and
whole batches of rows look it up on the executors.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm.batches import slices
from fleetmart.operators.sparse_trees import TreeEnsemble, held_values

#: Attributions that a task holds at once.
VALUES_AT_ONCE = 1 << 20


def load_trees(spark: SparkSession, model: TreeEnsemble, folder: str) -> list[dict]:
    """Node arrays of each tree of a fitted ensemble, in tree order; ``folder`` keeps them as a Parquet table."""
    trees = [{k: v.tolist() for k, v in vars(tree).items()} for tree in model.trees]
    nodes = pd.concat([pd.DataFrame(tree).assign(tree=i, node=range(len(tree["left"]))) for i, tree in enumerate(trees)])
    spark.createDataFrame(nodes).write.mode("overwrite").parquet(posixpath.join(folder, "nodes"))
    return trees


@dataclass(frozen=True)
class Leaf:
    """A leaf's path: per split feature the interval that leads here, and the leaf's share of each row.

    ``shares[p]`` holds the Shapley values of the path's features for rows whose
    matching features are the bits of ``p``.
    """

    features: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    value: float
    shares: np.ndarray


def _leaf(path: dict[int, tuple[float, float, float]], value: float) -> Leaf:
    """``path`` gives per feature its interval and the share of training rows that follow it unseen."""
    d = len(path)
    above, up_to, unseen = np.array([*path.values()]).reshape(d, 3).T
    match = (np.arange(2 ** d)[:, None] >> np.arange(d)) & 1
    order = np.array([factorial(s) * factorial(d - 1 - s) / factorial(d) for s in range(d)])
    shares = np.zeros((2 ** d, d))
    for i in range(d):
        # Summed weights of the coalitions of the other features, by size.
        sums = np.zeros((2 ** d, d))
        sums[:, 0] = 1.0
        for k in range(d):
            if k != i:
                joined = sums[:, :-1] * match[:, [k]]
                sums = sums * unseen[k]
                sums[:, 1:] += joined
        shares[:, i] = value * (match[:, i] - unseen[i]) * (sums @ order)
    return Leaf(np.array([*path], dtype=np.int64), above, up_to, value, shares)


def tree_leaves(tree: dict) -> list[Leaf]:
    """The leaves of one tree with their tables; their size follows the depth, not the rows to explain."""
    leaves, todo = [], [(0, {})]
    while todo:
        j, path = todo.pop()
        if tree["left"][j] < 0:
            leaves.append(_leaf(path, tree["value"][j]))
            continue
        f, cut = tree["feature"][j], tree["threshold"][j]
        lo, hi, unseen = path.get(f, (-np.inf, np.inf, 1.0))
        for child, interval in ((tree["left"][j], (lo, min(hi, cut))), (tree["right"][j], (max(lo, cut), hi))):
            todo.append((child, path | {f: (*interval, unseen * tree["cover"][child] / tree["cover"][j])}))
    return leaves


def explain_rows(x: np.ndarray, leaves: list[Leaf]) -> tuple[np.ndarray, np.ndarray]:
    """Shapley values (rows by features) and the tree's output for all rows of ``x`` at once."""
    phi, output = np.zeros(x.shape), np.zeros(len(x))
    for leaf in leaves:
        own = x[:, leaf.features]
        pattern = ((own > leaf.above) & (own <= leaf.up_to)) @ (1 << np.arange(len(leaf.features)))
        phi[:, leaf.features] += leaf.shares[pattern]
        output += leaf.value * (pattern == 2 ** len(leaf.features) - 1)
    return phi, output


def expected_value(tree: dict) -> float:
    """Training-count weighted mean leaf value."""
    leaves = [j for j in range(len(tree["left"])) if tree["left"][j] < 0 and tree["cover"][j] > 0]
    root = tree["cover"][0]
    return sum(tree["value"][j] * tree["cover"][j] for j in leaves) / root


def split_features(trees: list[dict]) -> list[int]:
    used = set()
    for t in trees:
        used.update(f for f, l in zip(t["feature"], t["left"]) if l >= 0)
    return sorted(used)


def held_features(places: pd.Series, values: pd.Series, used: list[int]) -> np.ndarray:
    """Rows by ``used`` features, from the places and values that sparse vectors hold; memory follows ``used``, not the vectors' width."""
    out = np.zeros((len(places), len(used)))
    if len(places) and used:
        row, at = np.repeat(np.arange(len(places)), places.map(len)), np.concatenate(places.to_list()).astype(np.int64)
        column = np.minimum(np.searchsorted(used, at), len(used) - 1)
        held = np.array(used)[column] == at
        out[row[held], column[held]] = np.concatenate(values.to_list())[held]
    return out


def ensemble_attributions(
    rows: DataFrame, key: str, features_col: str, trees: list[dict], weights: list[float],
    names: list[str], scale: float = 1.0,
) -> DataFrame:
    """Per row and split feature: value, attribution, base value and margin of a weighted tree sum.

    ``scale`` converts the ensemble output to the reported unit (2 for the
    log-odds of Spark's boosted classifier, whose margin is half the log-odds).
    """
    used = split_features(trees)
    place = {f: i for i, f in enumerate(used)}
    base = scale * sum(w * expected_value(t) for t, w in zip(trees, weights))
    tables = [(scale * w, tree_leaves(t | {"feature": [place.get(f, -1) for f in t["feature"]]})) for t, w in zip(trees, weights)]
    shared = rows.sparkSession.sparkContext.broadcast(tables)
    used_names = [names[f] for f in used]

    rows_at_once = max(1, VALUES_AT_ONCE // max(1, len(used)))

    def explain(batches):
        for part in slices(batches, rows_at_once):
            keys, places, values = part.columns
            x = held_features(places.to_pandas(), values.to_pandas(), used)
            phi, margin = np.zeros(x.shape), np.zeros(len(x))
            for weight, leaves in shared.value:
                found, output = explain_rows(x, leaves)
                phi += weight * found
                margin += weight * output
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(np.repeat(np.arange(len(x)), len(used)))), pa.array(used_names, pa.string()).take(pa.array(np.tile(np.arange(len(used)), len(x)))),
                 pa.array(x.ravel()), pa.array(phi.ravel()), pa.array(np.full(x.size, base, float)), pa.array(np.repeat(margin, len(used)))],
                [key, "feature", "feature_value", "attribution", "base_value", "margin"])

    places, values = held_values(F.col(features_col))
    schema = f"{key} string, feature string, feature_value double, attribution double, base_value double, margin double"
    return rows.select(F.col(key).cast("string"), places.alias("_places"), values.alias("_values")).mapInArrow(explain, schema)
