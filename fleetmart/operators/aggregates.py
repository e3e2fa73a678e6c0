"""Aggregate building blocks: one-row attachment, exact quantiles, summaries, frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row (a broadcast equi-join on a constant)."""
    left = df.withColumn("_one", F.lit(1))
    right = one_row.withColumn("_one", F.lit(1))
    return left.join(F.broadcast(right), "_one").drop("_one")


SKETCH_ACCURACY = 20_000  # rank error of the bracketing sketch: n / 20,000


def exact_quantiles_by(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                       accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Exact quantiles per group, interpolated at position p × (n - 1).

    Integer-valued columns (counts, days, cents) use Spark's exact
    ``percentile``, whose buffer holds one count per distinct value, so its
    size follows the value range, not the row count. Other columns use
    ``bracketed_quantiles``, which never gathers a group's values in one task.
    Returns ``by``, ``n`` and one column ``q{i}`` per probability.
    """
    kind = df.schema[value].dataType.typeName()
    if kind in ("byte", "short", "integer", "long"):
        out = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
            F.count(F.lit(1)).alias("n"), F.percentile(F.col(value).cast("double"), list(probs)).alias("_q"))
        if not by:
            out = out.select("n", F.when(F.col("n") > 0, F.col("_q")).alias("_q"))
        return out.select(*by, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])
    return bracketed_quantiles(df, value, probs, by, accuracy)


def bracketed_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                        accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Exact quantiles of any numeric column without one task per group.

    The (group, value) projection is checkpointed once to the shared folder.
    One quantile sketch (rank error about n / accuracy) then brackets every
    target rank between two values; one partial aggregate counts the rows below
    each bracket exactly, and only rows inside a bracket (about 8n / accuracy
    per quantile), counted per distinct value, are ranked to find the order
    statistics. Returns ``by``, ``n`` and one column ``q{i}`` per probability
    (NULL when a group has no values).
    """
    by = list(by)
    eps = 2.0 / accuracy
    rows = (df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
            .checkpoint(eager=True))
    lows = [max(0.0, p - 2 * eps) for p in probs]
    highs = [min(1.0, p + 2 * eps) for p in probs]
    sketch = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                   F.percentile_approx("_v", lows + highs, accuracy).alias("_e"),
                                   F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    k = len(probs)
    bounds = sketch.select(*by, "n", F.array(*[F.struct(
        F.lit(i).alias("i"), F.lit(float(p)).alias("p"),
        (F.col("_min") if lows[i] <= 0 else F.col("_e")[i]).alias("lo"),
        (F.col("_max") if highs[i] >= 1 else F.col("_e")[k + i]).alias("hi")) for i, p in enumerate(probs)]).alias("_b"))
    # A sketch may miss the neighbour of a rank in a small group, so each bracket takes in the next value on either side.
    edges = _join_groups(rows, bounds, by).groupBy(*by).agg(
        *[F.max(F.when(F.col("_v") < F.col("_b")[i]["lo"], F.col("_v"))).alias(f"_lo{i}") for i in range(k)],
        *[F.min(F.when(F.col("_v") > F.col("_b")[i]["hi"], F.col("_v"))).alias(f"_hi{i}") for i in range(k)])
    bounds = _join_groups(bounds, edges, by).select(*by, "n", F.array(*[F.struct(
        F.col("_b")[i]["i"].alias("i"), F.col("_b")[i]["p"].alias("p"), F.coalesce(f"_lo{i}", F.col("_b")[i]["lo"]).alias("lo"),
        F.coalesce(f"_hi{i}", F.col("_b")[i]["hi"]).alias("hi")) for i in range(k)]).alias("_b"))
    tagged = _join_groups(rows, bounds, by)
    below = tagged.groupBy(*by).agg(*[F.count(F.when(F.col("_v") < F.col("_b")[i]["lo"], 1)).alias(f"_below{i}")
                                      for i in range(k)])
    # Each row joins the brackets that hold it; rows inside are counted per distinct value.
    inside = tagged.select(*by, "n", "_v", F.explode(F.filter(
        "_b", lambda b: (F.col("_v") >= b["lo"]) & (F.col("_v") <= b["hi"]))).alias("_q")).groupBy(
        *by, "n", F.col("_q.i").alias("_i"), F.col("_q.p").alias("_p"), "_v").agg(F.count(F.lit(1)).alias("_c"))
    offset = F.element_at(F.array(*[F.col(f"_below{i}") for i in range(k)]), F.col("_i") + 1)
    w = Window.partitionBy(*by, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = _join_groups(inside, below, by).withColumn("_last", offset + F.sum("_c").over(w) - 1).withColumn(
        "_first", F.col("_last") - F.col("_c") + 1).withColumn("_pos", F.col("_p") * (F.col("n") - 1))
    lo_rank, hi_rank = F.floor(F.col("_pos")), F.ceil(F.col("_pos"))

    def holds(rank):
        return (F.col("_first") <= rank) & (rank <= F.col("_last"))

    picked = ranked.groupBy(*by, "_i").agg(
        F.max(F.when(holds(lo_rank), F.col("_v"))).alias("_a"),
        F.max(F.when(holds(hi_rank), F.col("_v"))).alias("_b"),
        F.first(F.col("_pos") - lo_rank).alias("_frac")).select(
        *by, "_i", (F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("_frac")).alias("_q"))
    wide = picked.groupBy(*by).pivot("_i", list(range(k))).agg(F.first("_q"))
    wide = wide.select(*by, *[F.col(str(i)).alias(f"q{i}") for i in range(k)])
    return _join_groups(sketch.select(*by, "n"), wide, by, "left")


def _join_groups(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    if by:
        return left.join(right, list(by), how)
    if how == "inner":
        return attach_one_row(left, right)
    lhs, rhs = left.withColumn("_one", F.lit(1)), right.withColumn("_one", F.lit(1))
    return lhs.join(F.broadcast(rhs), "_one", how).drop("_one")


def describe(df: DataFrame, value: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of one column (one row)."""
    moments = df.agg(F.count(value).alias("count"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"),
                     F.min(value).cast("bigint").alias("min"), F.max(value).cast("bigint").alias("max"))
    quart = exact_quantiles_by(df, value, [0.25, 0.5, 0.75])
    return attach_one_row(moments, quart.drop("n")).select(
        "count", "mean", "std", "min", F.col("q0").alias("q25"), F.col("q1").alias("median"),
        F.col("q2").alias("q75"), "max")


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Per group: n, quartiles, 1.5 × IQR whiskers at observed values, and outlier counts."""
    quart = exact_quantiles_by(df, value, [0.25, 0.5, 0.75], [by]).select(
        by, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    fences = quart.withColumn("_iqr", F.col("q3") - F.col("q1")).select(
        by, "n", "q1", "median", "q3",
        (F.col("q1") - 1.5 * F.col("_iqr")).alias("_lo"), (F.col("q3") + 1.5 * F.col("_iqr")).alias("_hi"),
    )
    # One row per group, joined back to the values. A value lies below the low
    # whisker exactly when it lies below the low fence, and likewise above.
    x = F.col(value)
    spread = df.join(fences, by).groupBy(by).agg(
        F.min(F.when(x >= F.col("_lo"), x)).alias("whisker_low"),
        F.max(F.when(x <= F.col("_hi"), x)).alias("whisker_high"),
        F.count(F.when((x < F.col("_lo")) | (x > F.col("_hi")), 1)).alias("outliers"),
    )
    return fences.join(spread, by).select(
        by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


RANGES = 1000  # ranges that a column's values are counted in at once


def medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with the exact median of each column, named ``_med_<column>`` (NULL when no values).

    The values between two bounds are counted in ranges, and the range that holds
    the middle gives the next bounds, until one value is left. All columns are counted
    in one pass, mostly two or three times, and no row is moved. ``df`` should be
    stored. NaN and infinite values count as missing.
    """
    big = float("inf")
    finite = df.select(*[F.when(F.abs(F.col(c).cast("double")) < big, F.col(c).cast("double")).alias(c) for c in columns])
    totals = finite.agg(*[f(c).alias(f"{name}_{i}") for i, c in enumerate(columns) for name, f in (("n", F.count), ("lo", F.min), ("hi", F.max))]).first()
    # Per column and middle value: its place among the values from lo to hi.
    open_targets = {(i, half): ((totals[f"n_{i}"] - 1 + half) // 2, totals[f"lo_{i}"], totals[f"hi_{i}"])
                    for i in range(len(columns)) for half in (0, 1) if totals[f"n_{i}"]}
    found = {}
    while open_targets:
        found |= {key: lo for key, (_, lo, hi) in open_targets.items() if lo == hi}
        open_targets = {key: target for key, target in open_targets.items() if key not in found}
        if not open_targets:
            break
        places = []
        for (i, half), (_, lo, hi) in open_targets.items():
            x, width = F.col(columns[i]), hi / RANGES - lo / RANGES
            part = F.floor((x - lo) / width) if width else (x > lo).cast("bigint")
            places.append(F.when(x.between(lo, hi), F.struct(F.lit(i).alias("i"), F.lit(half).alias("half"), part.alias("part"), x.alias("x"))))
        counted = finite.select(F.explode(F.array_compact(F.array(*places))).alias("p")).groupBy("p.i", "p.half", "p.part").agg(
            F.count("*").alias("n"), F.min("p.x").alias("lo"), F.max("p.x").alias("hi"))
        for r in sorted(counted.collect(), key=lambda r: r.lo):  # at most two times RANGES rows a column
            if (target := open_targets.get((r.i, r.half))) and len(target) == 3:
                open_targets[r.i, r.half] = (target[0] - r.n, *target[1:]) if target[0] >= r.n else (target[0], r.lo, r.hi, True)
        open_targets = {key: target[:3] for key, target in open_targets.items()}
    middle = [(found[i, 0] + found[i, 1]) / 2 if (i, 0) in found else None for i in range(len(columns))]
    return df.sparkSession.range(1).select(*[F.lit(m).cast("double").alias(f"_med_{c}") for m, c in zip(middle, columns)])


def exact_median_by(df: DataFrame, value: str, by: Sequence[str] = (), out: str = "median") -> DataFrame:
    return exact_quantiles_by(df, value, [0.5], by).withColumnRenamed("q0", out)


def ranked_frequencies(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-NULL values with their row counts, ranked by count then value.

    The ranking window runs over the distinct values only (one row per category).
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(*by, F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("frequency"))
    w = Window.partitionBy(*by).orderBy(F.desc("frequency"), F.asc("value"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))
