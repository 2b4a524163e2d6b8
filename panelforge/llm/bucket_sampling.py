"""Sample documents that read like a target text, by the hash buckets of their word runs.

An Aho-Corasick automaton of delimited words finds every word of a text in one scan and emits
what the dictionary holds for it: its CRC-32 and its length. The checksum of a run of words
follows from those of its parts, so no run is ever put together as a text. Its remainder is the
run's bucket. Buckets are counted over all documents and over the target texts. The log ratio of
the two shares is a bucket's gain, the mean gain is a document's weight, and Gumbel noise turns
the weights into a sample without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.support import map_texts, stored
from panelforge.operators.ranking import ranked

#: ASCII letters in lower case, digits and all bytes above ASCII belong to words; the rest delimits them.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
SPACE = zlib.crc32(b" ")


def _appended(length: int) -> np.ndarray:
    """How a CRC-32 changes when ``length`` more bytes follow, as one column for each of its bits."""
    zeros = bytes(length)
    return np.array([zlib.crc32(zeros, 1 << bit) ^ zlib.crc32(zeros, 0) for bit in range(32)], np.uint32)


def joined_checksums(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of texts put together, from those of their two parts and the lengths of the second."""
    result = second.copy()
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        columns, crc = _appended(int(length)), first[at]
        for bit in range(32):
            result[at] ^= columns[bit] * (crc >> np.uint32(bit) & np.uint32(1))
    return result


def scanned_words(texts: list[str | None]) -> list[np.ndarray]:
    """For each text, the (CRC-32, length in bytes) of its words in order.

    The dictionary holds the words of these texts, so its size is bounded by theirs. Every entry
    starts and ends with a delimiter; neighbours share one, and no entry lies inside another.
    """
    folded = [b" " + (text or "").encode("utf-8", "replace").translate(FOLDED) + b" " for text in texts]
    words = set(b"".join(folded).split(b" ")) - {b""}
    if not words:
        return [np.zeros((0, 2), np.uint32) for _ in texts]
    automaton = ahocorasick.Automaton()
    payloads = np.array([(zlib.crc32(word), len(word)) for word in words], np.uint32)
    for number, word in enumerate(words):
        automaton.add_word(f" {word.decode()} ", number)
    automaton.make_automaton()
    return [payloads[np.fromiter((number for _, number in automaton.iter(text.decode())), np.int64)] for text in folded]


def run_buckets(words: np.ndarray, most_words: int, buckets: int) -> np.ndarray:
    """The buckets of all runs of 1 to ``most_words`` words, joined by one space."""
    crc, length = words[:, 0], words[:, 1]
    runs, found = crc, [crc]
    for more in range(1, most_words):
        runs = runs[:-1]
        if not len(runs):
            break
        spaced = joined_checksums(runs, np.full(len(runs), SPACE, np.uint32), np.ones(len(runs), np.uint32))
        runs = joined_checksums(spaced, crc[more:], length[more:])
        found.append(runs)
    return np.concatenate(found) % np.uint32(buckets)


def bucketed(docs: DataFrame, most_words: int, buckets: int) -> DataFrame:
    """(doc_id, n_words, runs): the buckets of a text's runs, as 32-bit numbers. Texts are scanned once
    and their buckets stored, as counting and weighing both need them."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = scanned_words(batch.column("text").to_pylist())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(map(len, found), pa.int64()),
                                   "runs": pa.array([run_buckets(words, most_words, buckets).tobytes() for words in found], pa.binary())})

    return stored(map_texts(docs, each, "doc_id long, n_words long, runs binary"), "word-runs")


def count_buckets(docs: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs. Each task adds up its own texts, so at most ``buckets`` rows
    leave it, and as many reach the driver."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for runs in batch.column("runs"):
                counts += np.bincount(np.frombuffer(runs.as_py(), np.uint32), minlength=buckets)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": pa.array(seen, pa.int32()), "n": counts[seen]})

    sums = docs.select("runs").mapInArrow(each, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in the target, rounded down."""
    all_raw, all_target, buckets = int(raw.sum()), int(target.sum()), len(raw)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_raw + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(raw.tolist(), target.tolist())], np.int64)


def _weigh(gains: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [gains[np.frombuffer(runs.as_py(), np.uint32)] for runs in batch.column("runs")]
            weights = [int(each_gain.sum()) // len(each_gain) if len(each_gain) else 0 for each_gain in found]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": batch.column("n_words"),
                                   "n_features": pa.array(map(len, found), pa.int64()), "weight": pa.array(weights, pa.int64())})
    return each


def sample_like(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, most_words: int = 1,
                buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents (doc_id, text) with at least ``least_words`` words.

    Returns a row for every document: doc_id, n_features, weight, score, and the rank of drawn
    ones, null for the others. ``target`` has a column text. A null text has no words. Without
    words the weight is 0. The noise follows from ``seed`` and doc_id, null counting as empty;
    rows that repeat an id and a text tie, and are ranked one after the other. Other columns have
    no part. Empty tables give an empty result, and an empty target makes rare buckets likelier.
    """
    texts = bucketed(docs.select(F.col("doc_id").cast("long"), "text"), most_words, buckets)
    wanted = bucketed(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), most_words, buckets)
    gains = bucket_gains(count_buckets(texts, buckets), count_buckets(wanted, buckets))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    scored = stored(texts.mapInArrow(_weigh(gains), "doc_id long, n_words long, n_features long, weight long")
                    .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "bucket-weights")
    long_enough = F.col("n_words") >= least_words
    eligible = scored.where(long_enough)
    size = eligible.count() * percent // 100
    place = F.col("place") + 1
    drawn = (ranked(eligible, [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], "place")
             .withColumn("rank", F.when(place <= size, place)))
    return (drawn.select("doc_id", "n_features", "weight", "score", "rank")
            .unionByName(scored.where(~long_enough).select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))))
