"""Choose raw documents that read like a target text: importance resampling.

Two generative models count hashed words and word pairs, one of the target documents and one
of all. The log ratio of a text's probabilities under the two is its importance weight. Features
whose counts differ no more than by chance have no part in it, since in a long text their sum
would hide the few words that tell. Adding Gumbel noise and keeping the largest sums draws a
sample without replacement whose odds are these weights.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.support import map_texts, stored
from panelforge.operators.aggregate import values_at_ranks

TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Hash columns whose counts travel together.
BLOCK = 1 << 12
#: A feature counts where its target count is this many standard deviations from the expected one.
LEAST_DEVIATIONS = 3
#: Added to both counts of a feature, so that none is impossible. A small number, as words that
#: target documents never use tell most.
PRIOR = 0.1
#: Target documents that the target model learns from, about: their ids go to every executor.
LEARNED_DOCS = 500_000


def feature_bits(docs: int) -> int:
    """The number of hash columns for so many documents, as a power of two. Vocabularies grow about
    as the square root of the text. A task counts in memory, which 2**24 columns still fit."""
    return min(max(18, 11 + math.ceil(math.log2(max(docs, 1)) / 2)), 24)


def features(text: str, bits: int) -> np.ndarray:
    """The hashed words, runs of symbols, and pairs of these in a text, in lower case."""
    tokens = TOKEN.findall(text.lower())
    codes = np.fromiter(map(xxhash.xxh32_intdigest, tokens), np.uint32, len(tokens))
    pairs = (codes[:-1] * np.uint32(2654435761) ^ codes[1:]) * np.uint32(2246822519)
    return np.concatenate([codes, pairs]) >> np.uint32(32 - bits)


def count_features(docs: DataFrame, bits: int) -> DataFrame:
    """How often each feature occurs in all texts (n), and in those with ``is_target`` (target).

    Tasks pass their counts on as compressed blocks of columns, a small part of the size that
    one row for each feature would have."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << bits), np.int32)
        for batch in batches:
            for text, target in zip(batch.column("text"), batch.column("is_target").to_pylist()):
                found = features(text.as_py() or "", bits)
                np.add.at(counts[0], found, 1)
                if target:
                    np.add.at(counts[1], found, 1)
        for block, at in enumerate(range(0, 1 << bits, BLOCK)):
            part = counts[:, at:at + BLOCK]
            if part.any():
                yield pa.record_batch({"block": pa.array([block], pa.int32()), "counts": [zlib.compress(part.tobytes(), 1)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                sums.setdefault(block, np.zeros((2, BLOCK), np.int64))
                sums[block] += np.frombuffer(zlib.decompress(counts), np.int32).reshape(2, BLOCK)
        for block, (n, target) in sums.items():
            seen = np.flatnonzero(n)
            yield pa.record_batch({"feature": pa.array(block * BLOCK + seen, pa.int32()), "n": n[seen], "target": target[seen]})

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (map_texts(docs.select("text", "is_target"), each, "block int, counts binary")
            .repartition(parts, "block").mapInArrow(add, "feature int, n long, target long"))


def log_ratios(counts: DataFrame, bits: int) -> np.ndarray:
    """Log of how much likelier each feature is in the target than in all texts; 0 where chance
    may explain the difference."""
    ratios = np.zeros(1 << bits, np.float32)
    total = counts.agg(F.sum("n").alias("n"), F.sum("target").alias("target")).first()
    if total["target"]:
        share = total["target"] / total["n"]
        expected = F.col("n") * share
        telling = F.abs(F.col("target") - expected) > LEAST_DEVIATIONS * F.sqrt(expected * (1 - share))
        found = counts.where(telling).select("feature", F.log((F.col("target") + PRIOR) / (expected + PRIOR)).alias("ratio")).toArrow()
        ratios[found["feature"].to_numpy()] = found["ratio"].to_numpy()
    return ratios


def _weigh(ratios: Broadcast, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [float(ratios.value[features(text.as_py() or "", bits)].sum(dtype=np.float64)) for text in batch.column("text")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "log_weight": pa.array(weights, pa.float64())})
    return each


def resample(docs: DataFrame, target: DataFrame, share: float, seed: int = 7) -> DataFrame:
    """Draw ``share`` of the documents (doc_id, text) without replacement: the sample's doc_id,
    log_weight and draw (the weight with its noise).

    ``target`` has the doc_id of documents that read as wanted. The target model learns from
    these, or from about ``LEARNED_DOCS`` of them picked by hash where there are more; the raw
    model learns from all documents. A null text counts as empty and has weight 0. The noise
    follows from doc_id and ``seed``, so rows that repeat a document are drawn together, and so are
    all rows that tie for the last place. Without target documents every text has about equal
    odds. An empty table gives no rows, and other columns have no part.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    chosen = target.select(F.col("doc_id").cast("long")).distinct()
    kept_share = min(LEARNED_DOCS / max(chosen.count(), 1), 1.0)
    learned = chosen.where(F.pmod(F.xxhash64("doc_id", F.lit("target")), F.lit(1 << 32)) < kept_share * (1 << 32))
    marked = (texts.join(F.broadcast(learned.withColumn("is_target", F.lit(True))), "doc_id", "left")
              .withColumn("is_target", F.coalesce("is_target", F.lit(False))))
    bits = feature_bits(docs.count())
    ratios = log_ratios(stored(count_features(marked, bits), "feature-counts"), bits)
    shared = docs.sparkSession.sparkContext.broadcast(ratios)
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    drawn = stored(map_texts(texts, _weigh(shared, bits), "doc_id long, log_weight double")
                   .withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))), "importance-weights")
    count = drawn.count()
    size = round(share * count)
    if not size:
        return drawn.limit(0)
    return drawn.where(F.col("draw") >= values_at_ranks(drawn, [("draw", count - size)])[0])


def sample_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Sample the documents that read like those labelled good and not toxic, as large a share of
    all as these are of the labelled ones. Without labels all documents stay."""
    wanted = F.expr("quality = 1 and toxic = 0")
    share = labels.agg(F.avg(wanted.cast("int"))).first()[0]
    return resample(docs, labels.where(wanted), 1.0 if share is None else share)
