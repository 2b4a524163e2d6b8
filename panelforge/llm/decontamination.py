"""Documents that hold passages of a benchmark, also with some words replaced.

Spaced seeds find them: a mask selects some positions of a short run of words, and the words
there are hashed. Replaced words at the other positions don't change the hash. Hashes of
documents and benchmark are joined, and around each hit the words of both are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.support import bitmap, bitmap_array, map_texts, may_hold, stored

WORD = re.compile(r"[^\W_]+")
#: Positions of a run of SPAN words that count. Any WINDOW words with two of them replaced
#: hold a run in which one of the masks selects none of the two.
MASKS = ((0, 1, 2, 3, 6, 7), (0, 1, 3, 5, 6, 7))
SPAN, WINDOW, MOST_REPLACED = 8, 13, 2
#: Words before and after the start of a run that lie in a window together with all of it.
BEFORE, AFTER = WINDOW - SPAN, WINDOW
BITMAP_BITS = 1 << 26
SEEDS = "id long, size int, at int, hash long, words binary"


def word_codes(text: str) -> np.ndarray:
    """A number for each word: runs of letters and digits, in lower case."""
    words = WORD.findall(text.lower())
    return np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint32, len(words))


def seed_hashes(codes: np.ndarray) -> np.ndarray:
    """A row for each mask: the hash of the selected words from every position on."""
    runs = len(codes) - SPAN + 1
    wide = codes.astype(np.uint64)
    out = np.empty((len(MASKS), max(runs, 0)), np.uint64)
    for number, mask in enumerate(MASKS):
        mixed = np.full(out.shape[1], number + 1, np.uint64)
        for at in mask:
            mixed = (mixed ^ wide[at:at + runs]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        out[number] = mixed
    return out


def _seeds(rows: DataFrame, id_column: str, known: np.ndarray | None = None) -> DataFrame:
    """Seeds of each text with the words around them; only those in the bitmap ``known``."""
    shared = rows.sparkSession.sparkContext.broadcast(known)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                codes = word_codes(text.as_py() or "")
                if len(codes) < SPAN:
                    continue
                hashes = seed_hashes(codes)
                mask, at = np.nonzero(np.ones(hashes.shape, bool) if shared.value is None else may_hold(shared.value, hashes))
                if not len(at):
                    continue
                # 0 and 1 fill up what lies outside a document and an item, and never agree
                edge = np.full(AFTER, 0 if shared.value is None else 1, np.uint32)
                around = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge[:BEFORE], codes, edge]), BEFORE + AFTER)[at]
                yield pa.record_batch([pa.array([key] * len(at), pa.int64()), pa.array([len(codes)] * len(at), pa.int32()), pa.array(at, pa.int32()),
                                       pa.array(hashes[mask, at].view(np.int64)), pa.array([row.tobytes() for row in around], pa.binary())],
                                      ["id", "size", "at", "hash", "words"])

    return map_texts(rows.select(F.col(id_column).cast("long").alias("id"), "text"), each, SEEDS)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep hits around which WINDOW words in a row agree but for MOST_REPLACED, or all words of an
    item that has fewer. A passage starts and ends with a word that agrees."""
    for batch in batches:
        words = [np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint32).reshape(-1, BEFORE + AFTER)
                 for name in ("words", "item_words")]
        windows = np.lib.stride_tricks.sliding_window_view(words[0] == words[1], WINDOW, axis=1)
        agree = windows.sum(axis=2)
        best = agree.argmax(axis=1)
        most = agree[np.arange(len(agree)), best]
        rows = np.flatnonzero(most >= np.minimum(batch.column("item_size").to_numpy(), WINDOW - MOST_REPLACED))
        equal = windows[rows, best[rows]]
        start = batch.column("at").to_numpy()[rows] - BEFORE + best[rows]
        first, last = start + equal.argmax(axis=1), start + WINDOW - 1 - equal[:, ::-1].argmax(axis=1)
        yield pa.record_batch([batch.column("id").take(pa.array(rows)), batch.column("item_id").take(pa.array(rows)),
                               pa.array(first, pa.int32()), pa.array(last, pa.int32()), pa.array(most[rows], pa.int32())],
                              ["doc_id", "item_id", "first_word", "last_word", "agreeing"])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item with a common passage: doc_id, item_id,
    first_word and last_word of the passage in the document (counted from 0), and
    ``agreeing``, the most words of WINDOW in a row that are equal.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Whole texts are searched;
    case, punctuation and white space don't matter. Of an item with fewer than WINDOW -
    MOST_REPLACED words all must be there. Texts of under SPAN words, null ones included, are
    too short to tell a copy from chance and match nothing. Rows that repeat an id count as one
    document or item, those without an id too. Other columns have no part; an empty table gives no rows.
    """
    items = stored(_seeds(benchmark, "item_id"), "benchmark-seeds").select(
        "hash", F.col("id").alias("item_id"), F.col("size").alias("item_size"), F.col("words").alias("item_words")).distinct()
    known = bitmap_array(bitmap(items, F.col("hash"), BITMAP_BITS), BITMAP_BITS)
    hits = _seeds(docs, "doc_id", known).join(items, "hash")
    found = hits.select("id", "at", "words", "item_id", "item_size", "item_words").mapInArrow(
        _verify, "doc_id long, item_id long, first_word int, last_word int, agreeing int")
    return found.groupBy("doc_id", "item_id").agg(
        F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"), F.max("agreeing").alias("agreeing"))
