"""As-of joins: for every row, the nearest row of another table before or after it in time.

Both tables are put in one order per key, and the last row seen of the other table is
carried along, so no pairs are made. Keys with many rows are cut into chunks of
time; a row with no match in its chunk takes the match from the nearest chunk that
has one, by way of one row per key and chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.operators.windows import heavy_keys, hour_bucket


def nearest_rows(left: DataFrame, right: DataFrame, key: str, time: str, lanes: dict[str, Column], value: Column, *, after: bool,
                 same_time: bool = False, tie: Column | None = None, heavy_min_rows: int = 2_000_000) -> DataFrame:
    """``left`` with one column per lane: ``value`` of the nearest row of ``right`` for which the lane's condition holds.

    Both tables have the columns ``key`` and ``time``. The match lies before the row, or
    with ``after`` behind it; ``same_time`` also allows the same time. Among rows of one
    time the largest ``tie`` counts as the last. Rows without a match get NULL, and so
    do NULL keys and times. Both tables are read twice, so they should be stored.
    """
    held = F.struct(F.col(time), (tie if tie is not None else F.lit(0)).alias("tie"), value.alias("value"))
    seen = right.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key), F.col(time), *[F.when(fits, held).alias(lane) for lane, fits in lanes.items()])
    rows = left.select(F.col(key), F.col(time), F.struct(*left.columns).alias("_left"))
    events = rows.unionByName(seen, allowMissingColumns=True)
    direction = F.desc if after else F.asc
    own_last = F.col("_left").isNotNull() if same_time else F.col("_left").isNull()
    tied = F.coalesce(*[F.col(lane)["tie"] for lane in lanes])
    order = [direction(time), own_last, direction(tied)]

    def carried(df: DataFrame, parts: list[str]) -> DataFrame:
        so_far = Window.partitionBy(*parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumns({lane: F.last(lane, ignorenulls=True).over(so_far) for lane in lanes}).where("_left is not null")

    heavy = heavy_keys(left.select(key).unionByName(right.select(key)), key, heavy_min_rows)
    found = carried(events if heavy is None else events.join(heavy, key, "left_anti"), [key]).select("_left", *lanes)
    if heavy is not None:
        split = events.join(heavy, key, "left_semi").withColumn("_chunk", hour_bucket(F.col(time)))
        edge = F.min if after else F.max  # the row of a chunk that is nearest to those beyond it
        before = Window.partitionBy(key).orderBy(direction("_chunk")).rowsBetween(Window.unboundedPreceding, -1)
        chunks = split.groupBy(key, "_chunk").agg(*[edge(lane).alias(lane) for lane in lanes]).select(
            key, "_chunk", *[F.last(lane, ignorenulls=True).over(before).alias(f"_far_{lane}") for lane in lanes])
        near = carried(split, [key, "_chunk"]).join(chunks, [key, "_chunk"])
        found = found.unionByName(near.select("_left", *[F.coalesce(lane, f"_far_{lane}").alias(lane) for lane in lanes]))
    known = F.col(f"_left.{key}").isNotNull() & F.col(f"_left.{time}").isNotNull()
    return found.select("_left.*", *[F.when(known, F.col(lane)["value"]).alias(lane) for lane in lanes])
