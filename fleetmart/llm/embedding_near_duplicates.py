"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors at a cosine of c lie within sqrt(2 - 2c) of each other. Vectors are
projected on the leading principal directions of the whole table and sorted by
the cells of a grid of that width. The sorted sequence is cut into blocks. Only
blocks whose boxes of projections come within that distance are joined, and a
task goes on halving two blocks, skipping distant halves, before it multiplies.
A task returns counts and joining links, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.batches import slices
from fleetmart.llm.components import connected_components
from fleetmart.llm.stored import Run

#: Vectors of a block, and of the halves that are multiplied without halving on.
BLOCK, LEAF = 4096, 1024
DIRECTIONS = 4


def valid_vectors(table: DataFrame, vector_col: str, id_col: str, zero: bool = False) -> DataFrame:
    """vec_id and vector of the rows with a key and a finite vector, which is not all zero unless ``zero`` allows it."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return (table.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
            .where(v.isNotNull() & F.col("vec_id").isNotNull() & finite & (F.lit(zero) | F.exists(v, lambda x: x != 0))))


def unit_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of length one in double precision; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    out /= np.abs(out).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def principal_directions(vectors: DataFrame, width: int, count: int) -> np.ndarray:
    """The leading eigenvectors of the second moments of all unit vectors, as columns."""

    def moments(batches):
        total = np.zeros((width, width))
        for part in slices(batches, 8192):
            rows = unit_rows(part.column(1), width)
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"cell": np.arange(width * width), "value": total.ravel()})

    cells = vectors.mapInArrow(moments, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    square = np.zeros(width * width)  # its size depends on the dimension alone
    square[cells.cell] = cells.value
    return np.linalg.eigh(square.reshape(width, width))[1][:, ::-1][:, :count]


def near_pairs(a: slice, b: slice, rows: np.ndarray, places: np.ndarray, reach: float):
    """Pairs of short intervals of the sequence that may hold links, by halving and skipping."""
    gap = np.maximum(0, np.maximum(places[a].min(0) - places[b].max(0), places[b].min(0) - places[a].max(0)))
    if (gap ** 2).sum() > reach ** 2:
        return
    longer = max(a, b, key=lambda s: s.stop - s.start)
    if longer.stop - longer.start <= LEAF:
        yield a, b
        return
    middle = (longer.start + longer.stop) // 2
    halves = slice(longer.start, middle), slice(middle, longer.stop)
    if a == b:
        yield from near_pairs(halves[0], halves[0], rows, places, reach)
        yield from near_pairs(*halves, rows, places, reach)
        yield from near_pairs(halves[1], halves[1], rows, places, reach)
    else:
        for half in halves:
            yield from near_pairs(*((half, b) if longer is a else (a, half)), rows, places, reach)


def joined_block(rows: np.ndarray, cut: int, places: np.ndarray, cosine: float, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each row, and for each row another that it hangs together with (itself if none).

    Rows before ``cut`` are one block, the others a second; with two blocks only
    links across them count.
    """
    links, peer = np.zeros(len(rows), np.int64), np.arange(len(rows))
    whole = slice(0, len(rows))
    pairs = near_pairs(whole, whole, rows, places, reach) if cut == len(rows) else near_pairs(slice(0, cut), slice(cut, len(rows)), rows, places, reach)
    for a, b in pairs:
        close = rows[a] @ rows[b].T >= cosine
        if a == b:
            np.fill_diagonal(close, False)
        links[a] += close.sum(1)
        if a != b:
            links[b] += close.sum(0)
        for i in np.flatnonzero(close.any(1)):
            group = np.append(np.flatnonzero(close[i]) + b.start, i + a.start)
            names = np.unique(peer[group])
            if len(names) > 1:
                peer[np.isin(peer, names)] = names[0]
    return links, peer


def embedding_links(table: DataFrame, cosine: float = 0.9, vector_col: str = "embedding", id_col: str = "vec_id") -> DataFrame:
    """One row per row of ``table``: vec_id, n_links, component_id, kept.

    Vectors are linked if their cosine in double precision is at least
    ``cosine``. n_links counts the others linked directly; component_id is the
    smallest key reachable over links; kept marks the row that bears it. Vectors
    that are null, empty or zero, or hold a null or non-finite component, link
    with nothing, and so do rows with a null key, which stay without component
    and are kept. Rows that repeat a key are one node whose links add up.
    """
    run = Run(table.sparkSession, "embedding-links")
    vectors = valid_vectors(table, vector_col, id_col)
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    main = principal_directions(vectors, width, DIRECTIONS)
    reach = math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9
    kind, size = vectors.dtypes[0][1], "<f4" if vectors.dtypes[1][1] == "array<float>" else "<f8"

    def place(batches):
        for part in slices(batches, 8192):
            cells = np.floor(unit_rows(part.column(1), width) @ main / reach).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(c) for c in cells.T)], ["vec_id", "vector", *cell_names])

    def cut_blocks(batches):
        number = TaskContext.get().partitionId() << 32
        held: list[pa.RecordBatch] = []
        for last, part in ((False, p) for p in slices(batches, BLOCK)):
            held.append(part)
            if sum(p.num_rows for p in held) >= BLOCK:
                yield block_row(number, held)
                number, held = number + 1, []
        if held:
            yield block_row(number, held)

    def block_row(number: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids = pa.concat_arrays([p.column(0) for p in parts])
        rows = np.zeros((len(ids), width), size)
        vectors = pa.concat_arrays([p.column(1) for p in parts])
        rows[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = vectors.flatten().to_numpy()
        places = unit_rows(vectors, width) @ main
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([rows.tobytes()], pa.binary()),
             pa.array([places.min(0).tolist()]), pa.array([places.max(0).tolist()])], ["block", "ids", "rows", "low", "high"])

    cell_names = [f"cell{i}" for i in range(main.shape[1])]
    placed = vectors.mapInArrow(place, f"vec_id {kind}, vector {vectors.dtypes[1][1]}, " + ", ".join(f"{c} long" for c in cell_names))
    order = [*cell_names, F.xxhash64("vec_id")]  # the hash parts a cell that many vectors share
    blocks = run.store(placed.repartitionByRange(*order).sortWithinPartitions(*order).select("vec_id", "vector").mapInArrow(
        cut_blocks, f"block long, ids array<{kind}>, rows binary, low array<double>, high array<double>"), "blocks")

    # Blocks can only hold links if they come near on the first direction, so that joins them by cell.
    boxes = blocks.select("block", "low", "high")
    cell = lambda x: F.floor(x / reach)
    left = boxes.toDF("a", "low_a", "high_a").withColumn("cell", F.explode(F.sequence(cell(F.col("low_a")[0]) - 1, cell(F.col("high_a")[0]) + 1)))
    right = boxes.toDF("b", "low_b", "high_b").withColumn("cell", F.explode(F.sequence(cell(F.col("low_b")[0]), cell(F.col("high_b")[0]))))
    gaps = F.zip_with(F.zip_with("low_a", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high_a", lambda x, y: x - y),
                      lambda x, y: F.greatest(x, y, F.lit(0.0)))
    near = F.aggregate(gaps, F.lit(0.0), lambda s, g: s + g * g) <= reach ** 2
    pairs = left.join(right, "cell").where((F.col("a") <= F.col("b")) & near).select("a", "b").distinct()

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sides = [(group.ids_a[0], group.rows_a[0])] + ([(group.ids_b[0], group.rows_b[0])] if group.a[0] != group.b[0] else [])
        rows = np.concatenate([np.frombuffer(r, size).reshape(-1, width) for _, r in sides]).astype(float)
        rows /= np.abs(rows).max(axis=1, keepdims=True)
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        ids = np.concatenate([i for i, _ in sides])
        links, peer = joined_block(rows, len(sides[0][0]), rows @ main, cosine, reach)
        found = links > 0
        return pd.DataFrame({"vec_id": ids[found], "links": links[found], "peer": ids[peer[found]]})

    both = (pairs.join(blocks.select(F.col("block").alias("a"), F.col("ids").alias("ids_a"), F.col("rows").alias("rows_a")), "a")
            .join(blocks.select(F.col("block").alias("b"), F.col("ids").alias("ids_b"), F.col("rows").alias("rows_b")), "b"))
    found = run.store(both.groupBy("a", "b").applyInPandas(compare, f"vec_id {kind}, links long, peer {kind}"), "found")

    groups = connected_components(found.select("vec_id", "peer"), run).toDF("vec_id", "component")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    return (table.select(F.col(id_col).alias("vec_id")).join(counts, "vec_id", "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
