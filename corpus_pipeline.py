"""From raw documents to token ids for training, in stages.

Every stage takes (spark, docs, folder), where docs is what the stage before it
kept and folder holds the raw tables, and returns a DataFrame. All but the last
return the columns of documents.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm import byte_pairs, mixture, near_duplicates, queries, secret_scan, toxicity
from fleetmart.llm.stored import Run, written_order


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a model of the labelled ones finds toxic."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, folder, docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles overlap by 80 % or more."""
    return near_duplicates.drop_near_duplicates(docs, words=5, percent=80)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take every source by its weight, once, twice or not at all per document, in training order."""
    return mixture.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document; ``position`` sorts them in the order in which ``docs`` was written, that of training."""
    placed = docs.select(F.struct("doc_id", written_order().alias("position")).alias("key"), "text")
    return byte_pairs.encode_decode(placed, id_col="key").select("doc_id.doc_id", "doc_id.position", "n_tokens", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixture", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each stored before the next reads it."""
    stored = Run(spark, "corpus")
    docs = spark.read.parquet(posixpath.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored.store(stage(spark, docs, sf_dir), name)
    return docs
