"""The corpus jobs: each applies one operator to whole input tables.

``data_dir`` holds one Parquet dataset per table: documents, benchmark, labels, pages, embeddings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm import (bucket_sampling, clustering, decontamination, exact_dedup, language, near_dedup, packing, passages,
                            resampling, scoring, sharding, warc)
from panelforge.session import new_work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary() -> str:
    """The vocabulary of the sequences: lower-case words with 49,408 ids."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with where they are."""
    return decontamination.benchmark_overlaps(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of the documents that reads like those labelled as good."""
    return resampling.sample_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which one of its exact copies stays."""
    return exact_dedup.find_copies(table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, its SimHash and the class of near copies it is in."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document."""
    return language.document_languages(table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and tell what these say when read back."""
    path = new_work_dir(spark, "page-archives")
    warc.write_archives(table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that an earlier document has as well, with their place in the text."""
    return passages.repeated_passages(table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096."""
    return packing.packed_digests(table(spark, data_dir, "documents"), vocabulary())


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document, now and with one shard more."""
    return sharding.document_shards(table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding among 40, with its distance to the centroid."""
    return clustering.cluster_vectors(table(spark, data_dir, "embeddings"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a byte model; a seventh of the documents is held out of it."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = scoring.score_documents(table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weight of each document by how much it reads like the benchmark, and a tenth drawn by it."""
    return bucket_sampling.sample_like(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
