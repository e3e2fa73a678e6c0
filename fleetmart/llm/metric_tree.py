"""Exact top-k search by inner product with M-trees.

Vectors become whole numbers, floor(scale * x). One more coordinate gives every
candidate the length of the longest, and the largest inner products are then the
smallest Euclidean distances, a metric. An M-tree has pages of entries with a
covering radius and the distance to their parent. Its top page is shared: every
candidate joins the nearest routing vector, and the members of each make up one
or more blocks with a tree of their own. A query first searches the blocks of its
nearest routing vector, then only those whose radius leaves room for a score among
its k best so far. In a tree it visits pages best first; the stored distances and
the triangle inequality rule out entries before their own distance is computed.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.llm.embedding_near_duplicates import valid_vectors
from fleetmart.llm.stored import Run

#: Candidates of one tree, queries that a task runs over it, and entries of a page.
CANDIDATES, QUERIES, PAGE = 8192, 2048, 128
#: Routing vectors of the top page, at most; every task holds them.
ROUTES = 256
#: Distances are sums of squares of whole numbers; rounding their roots stays below this.
SLACK = 1e-6


@dataclass
class Page:
    """Entries of a tree node: leaf rows, or routing rows with radii and child pages."""

    rows: np.ndarray
    to_parent: np.ndarray
    radii: np.ndarray | None = None
    children: list | None = None


class MTree:
    def __init__(self, vectors: np.ndarray, longest: int):
        """``longest``: the largest squared length of any candidate, in this tree or another."""
        self.vectors = vectors.astype(float)
        self.squares = (vectors * vectors).sum(1)
        self.longest = longest
        self.extra = np.sqrt((longest - self.squares).astype(float))
        self.root = self._page(np.arange(len(vectors)), None)

    def _between(self, a: int, rows: np.ndarray) -> np.ndarray:
        """Distances between candidates."""
        inner = self.vectors[rows] @ self.vectors[a] + self.extra[rows] * self.extra[a]
        return np.sqrt(np.maximum(0.0, 2.0 * self.longest - 2 * inner))

    def distance(self, squares: np.ndarray | float, scores: np.ndarray | float) -> np.ndarray:
        """Distances of candidates from queries with these squared lengths and inner products."""
        return np.sqrt(np.maximum(0.0, squares + float(self.longest) - 2 * scores))

    def from_queries(self, queries: np.ndarray) -> np.ndarray:
        """Distances of all candidates from each query."""
        return self.distance((queries * queries).sum(1).astype(float)[:, None], queries.astype(float) @ self.vectors.T)

    def from_candidates(self, others: np.ndarray) -> np.ndarray:
        """Distances of all candidates from each of ``others``, candidates of another tree."""
        extra = np.sqrt((self.longest - (others * others).sum(1)).astype(float))
        return self.distance(float(self.longest), others.astype(float) @ self.vectors.T + np.outer(extra, self.extra))

    def _page(self, rows: np.ndarray, parent: int | None) -> Page:
        to_parent = lambda r: self._between(parent, r) if parent is not None else np.zeros(len(r))
        if len(rows) <= PAGE:
            return Page(rows, to_parent(rows))
        fan = min(PAGE, -(-len(rows) // (PAGE // 2)))
        routing = rows[np.linspace(0, len(rows) - 1, fan).astype(int)]
        apart = np.stack([self._between(r, rows) for r in routing])
        nearest = apart.argmin(0)
        if np.bincount(nearest, minlength=fan).max() == len(rows):  # all alike: any split will do
            nearest = np.arange(len(rows)) * fan // len(rows)
        filled = [i for i in range(fan) if (nearest == i).any()]
        return Page(routing[filled], to_parent(routing[filled]), np.array([apart[i][nearest == i].max() for i in filled]),
                    [self._page(rows[nearest == i], routing[i]) for i in filled])

    def search(self, query: np.ndarray, k: int, ids: np.ndarray, own, least: float = -np.inf) -> list[tuple[int, object]]:
        """The k best (score, id), ties to the smaller id, without entries whose id is ``own``; scores below ``least`` may be left out."""
        square = float(query @ query)
        distance = lambda inner: self.distance(square, inner)
        query = query.astype(float)
        best: list[tuple[int, object]] = []
        limit = float(distance(least))
        queue = [(0.0, 0, self.root, None)]
        pushed = 0
        while queue:
            bound, _, page, from_parent = heapq.heappop(queue)
            if bound > limit + SLACK:
                break
            reach = 0.0 if page.radii is None else page.radii
            open_to = np.arange(len(page.rows))
            if from_parent is not None and np.isfinite(limit):
                open_to = np.flatnonzero(np.abs(from_parent - page.to_parent) - reach <= limit + SLACK)
            inner = self.vectors[page.rows[open_to]] @ query
            away = distance(inner)
            if page.radii is not None:
                for i, d in zip(open_to, away):
                    if (least := max(bound, d - page.radii[i])) <= limit + SLACK:
                        pushed += 1
                        heapq.heappush(queue, (least, pushed, page.children[i], d))
                continue
            near = np.flatnonzero(away <= limit + SLACK)
            if len(near):
                best += [(int(inner[i]), ids[page.rows[open_to[i]]]) for i in near if ids[page.rows[open_to[i]]] != own]
                best = sorted(best, key=lambda s: (-s[0], s[1]))[:k]
                if len(best) == k:
                    limit = min(limit, float(distance(best[-1][0])))
        return best


def top_products(table: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, vector_col: str = "embedding",
                 id_col: str = "vec_id") -> DataFrame:
    """For every row of ``queries`` the k rows of ``table`` with the largest inner products.

    Returns query_id, rank from 1, vec_id and score, a whole number; ties go to
    the smaller key. Rows with a query's own key are no candidates for it. Null
    vectors, those with null or non-finite components, and rows with a null key
    take no part; shorter vectors end in zeros. An all-zero vector takes part
    with score 0. Fewer than k candidates give fewer rows, none give none.
    """
    def whole(df: DataFrame) -> DataFrame:
        return (valid_vectors(df, vector_col, id_col, zero=True)
                .select("vec_id", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))

    spark, run = table.sparkSession, Run(table.sparkSession, "top-products")
    candidates, asked = whole(table), whole(queries)
    kind = dict(candidates.dtypes)["vec_id"]
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda s, x: s + x * x)
    rows, longest, width = candidates.agg(F.count("*"), F.max(square), F.max(F.size("vector"))).first()
    if not rows:
        return spark.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score long")
    width = max(width, asked.agg(F.max(F.size("vector"))).first()[0] or 1, 1)

    def matrix(vectors: pd.Series) -> np.ndarray:
        out = np.zeros((len(vectors), width), np.int64)
        for row, v in zip(out, vectors):
            row[:len(v)] = v[:width]
        return out

    # Every candidate joins the nearest of a few of them, which form the top page of the tree.
    first = candidates.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(ROUTES, -(-rows // CANDIDATES))).toPandas()
    top = MTree(matrix(first.vector), longest)

    def placed(batches):
        for batch in batches:
            away = top.from_candidates(matrix(batch.vector))
            yield batch.assign(cell=away.argmin(1), away=away.min(1))

    members = run.store(candidates.mapInPandas(placed, f"vec_id {kind}, vector array<long>, cell long, away double"), "candidates")
    cells = members.groupBy("cell").agg(F.count("*").alias("rows"), F.max("away").alias("radius")).orderBy("cell").toPandas()  # at most ROUTES rows
    routes, radii, numbers = cells.cell.to_numpy(), cells.radius.to_numpy(), cells.cell.tolist()

    def nearest(batches):
        for batch in batches:
            away = top.from_queries(matrix(batch.vector))[:, routes]
            yield batch.assign(cell=routes[away.argmin(1)], least=None)

    def others(batches):
        """Queries with each further cell that can hold a score of ``least`` or more."""
        for batch in batches:
            vectors = matrix(batch.vector)
            away = top.from_queries(vectors)[:, routes]
            least = batch.least.astype(float).fillna(-np.inf).to_numpy()
            limit = top.distance((vectors * vectors).sum(1), least)
            query, cell = np.nonzero((away - radii <= limit[:, None] + SLACK) & (routes != batch.cell.to_numpy()[:, None]))
            yield batch.iloc[query].assign(cell=routes[cell])

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            tree, ids = MTree(matrix(left.vector), longest), left.vec_id.to_numpy()
            for own, query, least in zip(right.vec_id, matrix(right.vector), right.least.astype(float).fillna(-np.inf)):
                found += [(own, i, score) for score, i in tree.search(query, k, ids, own, least)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    def met(sent: DataFrame) -> DataFrame:
        """The k best of each block in the cells that the queries are sent to; cells without queries are left out."""
        number = {r.cell: r["count"] for r in sent.groupBy("cell").count().collect()}
        sizes = [(c, -(-n // CANDIDATES), -(-number[c] // QUERIES)) for c, n in zip(numbers, cells.rows.tolist()) if c in number]
        plan = F.broadcast(spark.createDataFrame(sizes, "cell long, blocks long, groups long"))
        part = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
        every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
        keys = ["cell", "block", "part"]
        left = members.join(plan, "cell").withColumn("block", part("blocks")).withColumn("part", every("groups")).select("vec_id", "vector", *keys)
        right = sent.join(plan, "cell").withColumn("part", part("groups")).withColumn("block", every("blocks")).select("vec_id", "vector", "least", *keys)
        return run.store(left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, f"query_id {kind}, vec_id {kind}, score long"), "found")

    sent = f"vec_id {kind}, vector array<long>, cell long, least long"
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    at_first = run.store(asked.mapInPandas(nearest, sent), "queries")
    found = met(at_first)
    reached = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    further = at_first.drop("least").join(reached, "vec_id", "left").select("vec_id", "vector", "cell", "least")
    found = found.unionByName(met(run.store(further.mapInPandas(others, sent), "queries")))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
