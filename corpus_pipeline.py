"""From raw documents to training sequences, in five stages that each store their result.

Every stage takes (spark, docs, data_dir) and works on all documents that the one before it
kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm import decontamination, exact_dedup, language, near_dedup, packing
from panelforge.llm.jobs import table, vocabulary
from panelforge.llm.support import one_row_per_id, stored, without


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones are in; texts without letters go. Of rows
    that repeat an id one stays, and rows without an id get one, so that later stages can tell
    documents apart."""
    docs = one_row_per_id(docs)
    found = stored(language.document_languages(docs), "languages")
    return without(docs, found.where(F.col("lang_pred") == language.UNKNOWN))


def exactly_deduplicated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of those with equal texts."""
    found = stored(exact_dedup.find_copies(docs), "copies")
    return without(docs, found.where("not kept"))


def nearly_deduplicated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    found = stored(near_dedup.near_duplicates(docs, shingle_words=3, max_bits=3), "near-copies")
    return without(docs, found.where("doc_id != component_id"))


def decontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents without passages of the benchmark."""
    found = decontamination.benchmark_overlaps(docs, table(spark, data_dir, "benchmark"))
    return without(docs, stored(found, "leaks"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of all documents and their places in training sequences."""
    return packing.pack_pieces(packing.token_pieces(docs, vocabulary()))


STAGES = [
    ("language ID", identified),
    ("exact dedup", exactly_deduplicated),
    ("SimHash near-dedup", nearly_deduplicated),
    ("benchmark decontamination", decontaminated),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored and read again."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
