"""Clusters around centroids, with zone maps over blocks in Hilbert order.

Vectors are sorted along a Hilbert curve and stored in blocks, each with the
smallest and largest value of every component. A centroid can only win a vector of
a block if it can beat the centroid nearest to the block's middle somewhere in that
box; only such candidates are compared with the vectors, all at once. All
arithmetic is on whole numbers, so results do not depend on the order of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetmart.llm.hilbert import hilbert_keys
from fleetmart.llm.stored import Run

BLOCK_ROWS = 64
#: The curve runs through the components that vary most, as many as this, with so many bits each.
CURVE_AXES, CURVE_BITS = 8, 7
#: Below this size of components, squared distances are exact in double precision.
EXACT_IN_DOUBLES = 2 ** 20


@dataclass(frozen=True)
class Grid:
    """Turns vectors of ``components`` values into whole numbers."""
    components: int
    scale: int

    @property
    def largest(self) -> int:
        """Values beyond this count as this, so that every squared distance fits a long."""
        return 2 ** ((62 - self.components.bit_length()) // 2 - 1)

    def whole(self, vectors: pa.Array) -> np.ndarray:
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, self.components)
        return np.clip(np.floor(values * self.scale), -self.largest, self.largest).astype(np.int32)


def usable(vectors: DataFrame, grid: Grid, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector) of the rows with the right number of components, all of them finite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = F.coalesce((F.size(vector_col) == grid.components) & ~F.exists(vector_col, bad), F.lit(False))
    return vectors.where(whole).select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))


def curve_axes(rows: DataFrame, grid: Grid) -> tuple[list[int], np.ndarray, np.ndarray]:
    """The components that vary most over all rows, with their smallest and largest values."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = grid.whole(batch.column(0)).astype(np.float64)
                yield pa.RecordBatch.from_pydict({
                    "place": np.arange(grid.components), "n": np.full(grid.components, float(len(x))), "total": x.sum(0),
                    "squares": (x * x).sum(0), "low": x.min(0), "high": x.max(0)})

    spread = F.sum("squares") / F.sum("n") - F.pow(F.sum("total") / F.sum("n"), 2)
    found = (rows.select("vector").mapInArrow(totals, "place long, n double, total double, squares double, low double, high double")
             .groupBy("place").agg(F.min("low").alias("low"), F.max("high").alias("high"), spread.alias("spread"))
             .orderBy(F.desc("spread"), "place").limit(CURVE_AXES).collect())  # one row a component
    return [r.place for r in found], np.array([r.low for r in found]), np.array([r.high for r in found])


def zone_maps(rows: DataFrame, grid: Grid, run: Run) -> DataFrame:
    """All rows in Hilbert order, stored as blocks: ids, packed values, and the box around them."""
    axes, low, high = curve_axes(rows, grid)
    id_type = rows.schema["vec_id"].dataType.simpleString()

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = grid.whole(batch.column(1))
            cells = ((x[:, axes] - low) / (high - low + 1) * 2 ** CURVE_BITS).astype(np.int64)
            packed = [row.tobytes() for row in x]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hilbert_keys(cells, CURVE_BITS)), pa.array(packed, pa.binary())], ["vec_id", "key", "packed"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                data = b"".join(part.column(1).to_pylist())
                x = np.frombuffer(data, np.int32).reshape(-1, grid.components)
                ids = pa.ListArray.from_arrays([0, part.num_rows], part.column(0))
                yield pa.RecordBatch.from_arrays([ids, pa.array([data]), pa.array([x.min(0).tolist()]), pa.array([x.max(0).tolist()])], ["ids", "data", "low", "high"])

    if not axes:
        return run.store(rows.select(F.array("vec_id").alias("ids"), F.lit(b"").alias("data"), F.array().cast("array<long>").alias("low"),
                                     F.array().cast("array<long>").alias("high")), "blocks")
    # Keys may repeat without limit, so equal ones are dealt on by id.
    ordered = (rows.mapInArrow(keyed, f"vec_id {id_type}, key long, packed binary")
               .repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id").select("vec_id", "packed"))
    return run.store(ordered.mapInArrow(blocks, f"ids array<{id_type}>, data binary, low array<long>, high array<long>"), "blocks")


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest, ties included, to some point of a box.

    The difference of two squared distances is linear in the point, so its least
    value over the box is exact.
    """
    near = centroids[((2 * centroids - low - high).astype(np.float64) ** 2).sum(1).argmin()]
    slope = 2 * (near - centroids)
    lead = np.minimum(slope * low, slope * high).sum(1) + (centroids ** 2).sum(1) - (near ** 2).sum()
    return np.flatnonzero(lead <= 0)


def nearest(x: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row the nearest centroid (ties: the smaller number) and its squared distance."""
    few = candidates(low, high, centroids)
    exact = np.float64 if max(np.abs(low).max(), np.abs(high).max(), np.abs(centroids).max()) < EXACT_IN_DOUBLES else np.int64
    x, c = x.astype(exact), centroids[few].astype(exact)
    apart = (x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)
    best = apart.argmin(1)
    return few[best], apart[np.arange(len(x)), best].astype(np.int64)


def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block: ids, values, nearest centroids and squared distances."""
    for batch in batches:
        for ids, data, low, high in zip(*batch.columns):
            x = np.frombuffer(data.as_buffer(), np.int32).reshape(-1, centroids.shape[1])
            yield ids.values, x, *nearest(x, *(np.array(side.as_py()) for side in (low, high)), centroids)


def totals(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Per centroid, as whole numbers of any size: summed components, then vectors, then summed squared distances."""
    count, width = centroids.shape

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, width + 3), np.int64)
        for _, x, own, apart in assigned(batches, centroids):
            np.add.at(sums, own, np.column_stack([x, np.ones(len(x), np.int64), apart >> 32, apart & 0xFFFFFFFF]))
        cluster, place = np.nonzero(sums)
        yield pa.RecordBatch.from_pydict({"cluster": cluster, "place": place, "total": sums[cluster, place]})

    out = np.zeros((count, width + 3), object)
    parts = blocks.mapInArrow(partial, "cluster long, place long, total long").groupBy("cluster", "place")
    for r in parts.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():  # one row a centroid and component
        out[r.cluster, r.place] = int(r.total)
    out[:, width + 1] = out[:, width + 1] * 2 ** 32 + out[:, width + 2]
    return out[:, :width + 2]


def first_centroids(rows: DataFrame, count: int, seed: int, grid: Grid) -> np.ndarray:
    """The vectors whose keys have the smallest hashes; rows without a key are never among them."""
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    drawn = rows.where("vec_id is not null").withColumn("mark", mark).orderBy("mark", "vec_id", "vector").limit(count).collect()
    return grid.whole(pa.array([r.vector for r in drawn], pa.list_(pa.float64()))).astype(np.int64)


def centroid_clusters(vectors: DataFrame, count: int = 40, rounds: int = 5, scale: int = 256, components: int = 64, seed: int = 2,
                      vector_col: str = "embedding", id_col: str = "vec_id") -> DataFrame:
    """Every vector's cluster and squared distance to its centroid, after ``rounds`` rounds of moving the centroids.

    Components become floor(scale * x); centroids start at ``count`` vectors drawn
    by a hash of ``seed`` and key, and move to the floor of their vectors' mean. One
    without vectors stays. Rows with another number of ``components``, or with a
    null or non-finite one, are left out; rows with a null key are clustered but
    never start a centroid. Components beyond 2**26 after scaling (for 64) count as
    that. With no usable row the result is empty.

    Returns vec_id, cluster, distance, cluster_inertia, inertia (null if too large
    for a long) and centroid_sha256, the hash of the centroid's comma-joined components.
    """
    grid, run = Grid(components, scale), Run(vectors.sparkSession, "centroid-clusters")
    rows = usable(vectors, grid, id_col, vector_col)
    id_type = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    centroids = first_centroids(rows, count, seed, grid)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], schema)
    blocks = zone_maps(rows, grid, run)
    for _ in range(rounds):
        moved = totals(blocks, centroids)
        centroids = np.array([[int(v) // own[components] for v in own[:components]] if own[components] else at for own, at in zip(moved, centroids.tolist())])
    inertia = totals(blocks, centroids)[:, components + 1].tolist()
    known = [v if v < 2 ** 63 else None for v in (*inertia, sum(inertia))]
    marks = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    per_cluster = pa.array(known[:-1], pa.int64()), pa.array(marks)

    def result(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x, own, apart in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([
                ids, pa.array(own, pa.int32()), pa.array(apart), per_cluster[0].take(pa.array(own)),
                pa.array([known[-1]] * len(x), pa.int64()), per_cluster[1].take(pa.array(own))], [c.split()[0] for c in schema.split(", ")])

    return blocks.mapInArrow(result, schema)
