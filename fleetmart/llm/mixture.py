"""Mixing sources to target weights along a time-varying curriculum.

Every source's share of the words comes from its weight, and its weight may rise
or fall over the course of training. Its documents form a stream in a random but
repeatable order. The integral of the weight tells how much of the stream is due
by each point of training; its inverse gives every document its position.
All of it is SQL functions, and no source meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a source's stream whose words are added up on their own.
CHUNKS = 4096


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(chunks: DataFrame, weights: tuple[float, ...], growth: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words due from every source, from the words of its chunks.

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times all words. None gives more than ``most`` times its words;
    what is too much goes to the others by weight.
    """
    turn = lambda values: F.element_at(F.array(*map(F.lit, values)), (F.pmod(F.col("number") - 1, F.lit(len(values))) + 1).cast("int"))
    whole, by_name = Window.partitionBy(), Window.orderBy("no_source", "source")  # one row per source
    sources = (chunks.groupBy("no_source", "source").agg(F.sum("words").alias("source_size"))
               .withColumn("number", F.row_number().over(by_name))
               .withColumn("weight", turn([float(w) for w in weights])).withColumn("growth", turn([float(g) for g in growth]))
               .withColumn("due", share * F.sum("source_size").over(whole)).withColumn("limit", most * F.col("source_size")))
    # From the source that reaches its limit first: it does so if the words that are left, shared by weight, exceed it.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    sources = (sources.withColumn("left", F.col("due") - F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
               .withColumn("level", F.col("left") / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
               .withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
               .withColumn("level", F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "number", "level"))).over(whole)["level"]))
    return sources.select("no_source", "source", "source_size", "growth",
                          F.when(F.col("full"), F.col("limit")).otherwise(F.col("level") * F.col("weight")).alias("target"))


def due_time(part: Column, growth: Column) -> Column:
    """When the given part of a source's words is due, both from 0 to 1.

    The weight at time t is in proportion to 1 + growth * (2t - 1), so the part due
    is t + growth * (t * t - t); this is its inverse.
    """
    low = 1 - growth
    return F.when(part <= 0, 0.0).otherwise(F.least(F.lit(1.0), 2 * part / (low + F.sqrt(low * low + 4 * growth * part))))


def mixture(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), growth: tuple[float, ...] = (-0.5, 0.0, 0.5), share: float = 1.5,
            most: int = 2, seed: int = 42, text_col: str = "text", id_col: str = "doc_id", source_col: str = "source",
            size_col: str | None = None) -> DataFrame:
    """How often the mix takes every document, and when.

    Returns, per row of ``docs``: row (all its columns), size in words,
    source_size and target of its source, passes (how often it is taken whole),
    taken (the words of all passes) and positions (one from 0 to 1 per pass). A
    null or empty text has size 0; a null source is a source of its own, the
    last. Null and repeated keys and repeated rows each count as documents.
    An empty table, or one without words, gives rows that take nothing. Where
    ``size_col`` holds the words of each text, the texts are not read.
    """
    own, source = F.struct(*[F.col(c) for c in docs.columns]), F.col(source_col)
    sized = docs.select(own.alias("row"), source.isNull().alias("no_source"), F.coalesce(source.cast("string"), F.lit("")).alias("source"),
                        (F.col(size_col) if size_col else word_count(F.col(text_col))).alias("size"), F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw"))
    sized = sized.withColumn("chunk", F.pmod("draw", F.lit(CHUNKS)))
    chunks = sized.groupBy("no_source", "source", "chunk").agg(F.sum("size").alias("words"))
    key = ["no_source", "source"]
    earlier = Window.partitionBy(*key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*key, "chunk").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sized.join(chunks.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words")
                         .join(source_targets(chunks, weights, growth, share, most), key), [*key, "chunk"])
              .withColumn("start", F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))))
    # A document is taken in a pass if the words due reach its middle.
    passes = F.when(F.col("source_size") > 0, F.floor((F.col("target") - F.col("start") - F.col("size") / 2) / F.col("source_size")) + 1)
    placed = placed.withColumn("passes", F.greatest(F.lit(0), F.least(F.lit(most), F.coalesce(passes, F.lit(0)))).cast("int"))
    position = lambda n: due_time((F.col("start") + n * F.col("source_size")) / F.col("target"), F.col("growth"))
    positions = F.when(F.col("passes") > 0, F.transform(F.sequence(F.lit(0), F.col("passes") - 1), position)).otherwise(F.array().cast("array<double>"))
    return placed.select("row", "size", "source_size", "target", "passes", (F.col("size") * F.col("passes")).alias("taken"), positions.alias("positions"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix in training order, a row for each pass, with the columns of ``docs``."""
    taken = mixture(docs, **options).select("row", F.explode("positions").alias("position"))
    return taken.repartitionByRange("position").sortWithinPartitions("position").select("row.*")
