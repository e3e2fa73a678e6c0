"""Runnable jobs ``job(spark, folder)`` over the tables in ``folder``, one per operator."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm import (byte_pairs, centroid_clusters, embedding_near_duplicates, language_id, metric_tree, mixture, near_duplicates, page_text,
                           personal_data, secret_scan, spans, token_files, toxicity)
from fleetmart.llm.stored import Run
from fleetmart.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and index what the files hold."""
    target = run_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), target)
    return token_files.read_token_files(spark, target)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents; counts and digests of ids and decoded texts."""
    return byte_pairs.encode_decode(_table(spark, folder, "documents"), keep_ids=False)


def _span_digests(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts per kind and a digest of the pattern-based spans, and all spans as text."""
    base, own = spans.by_pattern(F.col("spans")), F.col("spans")
    return found.select("doc_id", *[spans.count_kind(base, k).alias(f"n_{k}") for k in kinds],
                        F.sha2(spans.joined(base), 256).alias("base_sha256"), spans.joined(own).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in all documents."""
    return _span_digests(secret_scan.secret_spans(_table(spark, folder, "documents")), secret_scan.BASE_KINDS)


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and network addresses, card and phone numbers in all documents."""
    return _span_digests(personal_data.personal_spans(_table(spark, folder, "documents")), personal_data.KINDS)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 85 % or more."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), words=3, percent=85)


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return embedding_near_duplicates.embedding_links(_table(spark, folder, "embeddings"), cosine=0.9)


def nearest_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    table = _table(spark, folder, "embeddings")
    return metric_tree.top_products(table, table.where("vec_id % 100 = 0"), k=10, scale=1024)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, and at which points of training, sorted by the first."""
    table = _table(spark, folder, "documents").select("doc_id", "text", "source")
    run = Run(spark, "source-mixture")
    # The sizes are needed again for each step, so the texts are read and counted only once.
    sized = run.store(table.select("doc_id", "source", mixture.word_count(F.col("text")).alias("size")), "sizes")
    mixed = mixture.mixture(sized, size_col="size").select("row.doc_id", "size", "source_size", "target", "taken", "positions")
    # Documents that are never taken have no first position; their keys spread them over the tasks.
    return mixed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> toxicity.Model:
    """A model from the labels of the rows that are not held out."""
    labels = _table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.train(_table(spark, folder, "documents") if docs is None else docs, labels)


def held_out(doc_id: Column) -> Column:
    """A third of all rows, by a checksum of the key; their labels only serve to measure."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, and which of them the model never learned from."""
    scored = toxicity.toxicity(_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return page_text.page_texts(_table(spark, folder, "pages"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of 64 components in 40 clusters, after five rounds."""
    return centroid_clusters.centroid_clusters(_table(spark, folder, "embeddings"), count=40, rounds=5, scale=256, components=64, seed=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, and which of them the models never learned from."""
    documents = _table(spark, folder, "documents")
    model = language_id.train(documents.where(~held_out(F.col("doc_id"))))
    return language_id.languages(documents, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "fits")
