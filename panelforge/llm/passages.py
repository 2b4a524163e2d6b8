"""Passages that repeat across documents: all but the first occurrence are marked.

Texts are cut into sentences and lines. A unit is compared by the digest of its words, and of
equal units that of the smallest doc_id, and there the first, stays. Repeated neighbours make up
a passage if they have followed each other before, and only passages of some length are reported.
So short phrases that recur by chance stay where they are, also when several meet.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm.support import bitmap, bitmap_array, map_texts, may_hold, stored

#: A unit ends after a full stop, question or exclamation mark before white space, and with its line.
UNIT_END = re.compile(r"(?<=[.!?])\s+|\n+")
BITMAP_BITS = 1 << 26
UNITS = "doc_id long, place int, start int, end int, word int, words int, high long, low long, pair long"


def units(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Place, start, end, first word and number of words of each unit, as columns, and their
    128-bit digests. Case and white space don't count; units without words are left out."""
    rows, digests, start, word = [], [], 0, 0
    for begin, after in [*((end.start(), end.end()) for end in UNIT_END.finditer(text)), (len(text), len(text))]:
        found = text[start:begin].lower().split()
        if found:
            rows.append((len(rows), start, begin, word, len(found)))
            digests.append(xxhash.xxh3_128_digest(" ".join(found)))
            word += len(found)
        start = after
    return np.array(rows or np.empty((0, 5)), np.int32).T, np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2).T


def pairs(low: np.ndarray, kept: np.ndarray) -> pa.Array:
    """A number for each kept unit together with the next one; null where that isn't kept."""
    both = np.append(kept[1:], False)[kept]
    mixed = (low * np.uint64(0x9E3779B97F4A7C15)) ^ np.append(low[1:], np.uint64(0))
    return pa.array(mixed[kept].view(np.int64), mask=~both)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
            low = [units(text.as_py() or "")[1][1] for text in part.column("text")]
            yield pa.record_batch({"low": np.concatenate(low).view(np.int64)})


def repeated_passages(docs: DataFrame, least_words: int = 15) -> DataFrame:
    """Repeated passages to remove, one row each: doc_id, start and end (code points of the
    original text) and words.

    ``docs`` has doc_id and text; null counts as empty. Rows that repeat a doc_id are one
    document, and so are those without one. Within a document, too, only the first occurrence stays.
    Other columns have no part; an empty table gives no rows. ``least_words`` counts
    whole sentences and lines only. A passage that starts and stops inside sentences shares more
    words than that, so the minimum is well below the length of passages to find.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    again = map_texts(texts.select("text"), _digests, "low long").groupBy("low").count().where("count > 1")
    shared = docs.sparkSession.sparkContext.broadcast(bitmap_array(bitmap(again, F.col("low"), BITMAP_BITS), BITMAP_BITS))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                rows, (high, low) = units(text.as_py() or "")
                kept = may_hold(shared.value, low)
                if kept.any():
                    columns = [*rows[:, kept], high[kept].view(np.int64), low[kept].view(np.int64), pairs(low, kept)]
                    yield pa.record_batch([pa.array([doc] * int(kept.sum()), pa.int64()), *map(pa.array, columns)],
                                          ["doc_id", "place", "start", "end", "word", "words", "high", "low", "pair"])

    found = stored(map_texts(texts, each, UNITS), "repeated-units")
    here = F.struct("doc_id", "place")
    # stored, so that the joins shuffle both sides anew and Spark can split a very common unit
    first = stored(found.groupBy("high", "low").agg(F.min(here).alias("first")), "first-units")
    first_pair = stored(found.where("pair is not null").groupBy("pair").agg(F.min(here).alias("first_pair"), F.count(F.lit(1)).alias("n"))
                        .where("n > 1").drop("n"), "first-pairs")
    later = (found.join(first, ["high", "low"]).where(here != F.col("first")).join(first_pair, "pair", "left")
             .withColumn("goes_on", F.coalesce(here != F.col("first_pair"), F.lit(False))))
    in_order = Window.partitionBy("doc_id").orderBy("place")
    follows = F.lag("goes_on").over(in_order) & (F.lag("place").over(in_order) == F.col("place") - 1)
    starts = later.withColumn("starts", F.when(follows, 0).otherwise(1))
    return (starts.withColumn("run", F.sum("starts").over(in_order)).groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 (F.max(F.col("word") + F.col("words")) - F.min("word")).alias("words"))
            .where(F.col("words") >= least_words).drop("run"))


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the given passages cut out of ``text``; all other columns stay."""
    cuts = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    cut = lambda done, span: F.struct(
        F.concat(done["text"], F.substring("text", done["at"] + 1, span["start"] - done["at"])).alias("text"), span["end"].alias("at"))
    rest = lambda done: F.concat(done["text"], F.substring("text", done["at"] + 1, F.char_length("text")))
    text = F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(F.aggregate("_cuts", start, cut, rest))
    return docs.join(cuts, "doc_id", "left").withColumn("text", text).select(docs.columns)
