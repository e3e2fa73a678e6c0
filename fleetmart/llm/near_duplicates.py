"""Near-duplicate groups of texts: SuperMinHash, banding, exact checks, union-find.

1. A pass over the texts makes each one's shingle set, a digest of the set, and
   the bands of its signature. Texts with equal sets go on as one.
2. Texts that share a band meet under the smallest of them, the band's centre.
   All bands with one centre form one unit, so a text is sent to few units.
3. A task compares a unit's full sets, but only across parts that no link joins
   yet, and returns the links that join parts: fewer than it has texts. A unit
   too large for one task is dealt out as pairs of blocks.
4. Connected components over those links name the groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.llm.batches import keyed_text, slices
from fleetmart.llm.components import connected_components
from fleetmart.llm.shingles import shingle_sets, signatures
from fleetmart.llm.stored import Run

#: Texts that share one of 25 bands of 5 values are compared: of pairs at a
#: similarity of 0.85 all but 4 in 10 million are, at 0.8 all but 5 in 100,000.
BANDS, BAND_SIZE = 25, 5
#: Texts of a unit that one task compares with each other, about.
BLOCK = 1024


def profiles(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, text_key, n_shingles, set_key (a digest of the set) and bands, from (doc_id, text, text_key)."""

    def run(batches):
        for part in slices(batches):
            sets = shingle_sets(part.column(1).to_pylist(), words)
            rows = np.ascontiguousarray(signatures(sets, BANDS * BAND_SIZE))
            bands = [[xxhash.xxh3_64_intdigest(row[b * BAND_SIZE:(b + 1) * BAND_SIZE], seed=b) - (1 << 63) for b in range(BANDS)]
                     if len(s) else [] for row, s in zip(rows, sets)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_shingles", "set_key", "bands"])

    return docs.mapInArrow(run, f"doc_id {docs.dtypes[0][1]}, text_key long, n_shingles long, set_key binary, bands array<long>")


def shingle_table(docs: DataFrame, words: int) -> DataFrame:
    """node and the text's sorted shingle hashes as bytes, from (node, text)."""

    def run(batches):
        for part in slices(batches):
            sets = shingle_sets(part.column(1).to_pylist(), words)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])

    return docs.mapInArrow(run, "node long, shingles binary")


def joining_links(sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that are similar enough and join all parts that such pairs can join.

    With two blocks, only pairs across them are compared.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    blocks = blocks[order]
    apart = blocks.min() != blocks.max()
    names, flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    ends = np.cumsum(sizes)
    own = [flat[e - n:e] for e, n in zip(ends, sizes)]
    marked = np.zeros(len(names), np.int64)
    part = np.arange(len(order))
    links = []
    for i in range(1, len(order)):
        # A set shorter than this share of the other's length can't be similar enough.
        first = int(np.searchsorted(sizes, -(-percent * sizes[i] // 100)))
        open_to = np.arange(first, i)
        open_to = open_to[part[open_to] != part[i]]
        if apart:
            open_to = open_to[blocks[open_to] != blocks[i]]
        if not len(open_to):
            continue
        marked[own[i]] = 1
        common = np.add.reduceat(marked[np.concatenate([own[j] for j in open_to])], np.cumsum(sizes[open_to]) - sizes[open_to])
        marked[own[i]] = 0
        for j in open_to[100 * common >= percent * (sizes[i] + sizes[open_to] - common)]:
            if part[j] != part[i]:
                part[part == part[j]] = part[i]
                links.append((order[i], order[j]))
    return links


def text_key(text: Column) -> Column:
    """Tells rows apart that share a key."""
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))


def judged(docs: DataFrame, words: int, percent: int, text_col: str, id_col: str) -> DataFrame:
    """The columns of ``near_duplicate_groups`` and text_key."""
    run = Run(docs.sparkSession, "near-duplicates")
    texts = keyed_text(docs, id_col, text_col).withColumn("text_key", text_key(F.col("text")))
    profile = run.store(profiles(texts, words), "profiles")
    usable = profile.where("n_shingles > 0 and doc_id is not null")
    # Keys may repeat, so every set gets a number of its own, which is fixed once stored.
    row = F.struct("doc_id", "text_key")
    same = run.store(usable.groupBy("set_key").agg(F.min(row).alias("first"))
                     .select("set_key", "first.*", F.monotonically_increasing_id().alias("node")), "equal-sets")

    banded = usable.join(same, ["doc_id", "text_key", "set_key"]).select("node", F.explode("bands").alias("band"))
    centres = banded.groupBy("band").agg(F.min("node").alias("centre"), F.max("node").alias("last")).where("centre < last")
    units = run.store(banded.join(centres, "band").select("centre", "node").distinct(), "units")

    sizes = units.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (units.join(sizes, "centre").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("centre", "node", "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")))
    # The keys of similar texts grow with the table, so they are never broadcast.
    members = same.drop("set_key").join(units.select("node").distinct(), "node").hint("merge")
    sets = shingle_table(texts.join(members, ["doc_id", "text_key"]).select("node", "text"), words)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = joining_links([np.frombuffer(s, np.uint64) for s in group.shingles], group.block.to_numpy(), percent)
        nodes = group.node.to_numpy()
        return pd.DataFrame({"a": nodes[[i for i, _ in found]], "b": nodes[[j for _, j in found]]})

    links = dealt.join(sets, "node").groupBy("centre", "a", "b").applyInPandas(compare, "a long, b long")
    groups = connected_components(links, run)

    parts = same.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = parts.join(parts.groupBy("component").agg(F.min(row).alias("first")), "component").select("set_key", "first")
    alone = F.col("doc_id").isNull() | F.col("first").isNull()
    return (profile.select("doc_id", "text_key", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "text_key", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
                    (alone | (row == F.col("first"))).alias("kept")))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The group of every row: doc_id, n_shingles, component_id, kept.

    Rows are linked if their sets of ``words``-word shingles share at least
    ``percent`` hundredths of their union. component_id is the smallest key
    reachable over links; kept marks the row that bears it. Null, empty and blank
    texts have no shingles and link with nothing. Rows with a null key have
    no component and are kept; rows that repeat a key are judged each by its
    text, and those that repeat key and text alike.
    """
    return judged(docs, words, percent, text_col, id_col).drop("text_key")


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest key.

    Of rows that repeat both key and text, one stays; rows with a null key all do.
    """
    key = ["doc_id", "text_key"]
    dropped = judged(docs, words, percent, text_col, id_col).where("not kept").select(*key)
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("text_key"))
    # A merge join leaves equal rows side by side, so finding the first of them moves no text again.
    left = rows.join(dropped.hint("merge"), key, "left_anti").withColumn("number", F.monotonically_increasing_id())
    first = F.min("number").over(Window.partitionBy(*key))
    return left.withColumn("first", first).where("doc_id is null or number = first").select("row.*")
