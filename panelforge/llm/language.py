"""Language identification by a string kernel, learned from labelled documents.

A text is the set of byte n-grams of two lengths and more that occur in it. The kernel of two
texts is the number of n-grams in both, over the root of the product of their numbers. Kernel
ridge regression, one language against the rest, is fitted in the space of a few *landmark*
texts (Nyström's approximation). As the kernel is a product of presence vectors, the landmarks'
weights fold into one weight for each n-gram and language, and a batch of texts is scored by
one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm.support import map_texts

#: Columns that n-grams are hashed to.
FEATURES = 1 << 15
NGRAMS = (2, 3, 4)
#: Bytes that aren't part of a letter in UTF-8 become spaces.
LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    """Whether any character is a letter; numbers such as ½ are none."""
    return any(map(str.isalpha, text))


def presence(texts: list[str]) -> np.ndarray:
    """A row for each text: which hashed n-grams occur in it, as 0 and 1."""
    found = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(found, texts):
        codes = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY) + b" ", np.uint8).astype(np.uint32)
        gram = codes
        for n in range(2, max(NGRAMS) + 1):
            gram = (gram[:-1] << np.uint32(8)) | codes[n - 1:]
            if n in NGRAMS:
                row[gram * np.uint32(2654435761) + np.uint32(n) * np.uint32(40503) >> np.uint32(17)] = 1
    return found


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # FEATURES x languages

    def scores(self, texts: list[str]) -> np.ndarray:
        """A row for each text: how well each language fits, about 1 for the right one."""
        rows = presence(texts)
        return rows @ self.weights / np.sqrt(np.maximum(rows.sum(axis=1), 1))[:, None]


def fit_languages(docs: DataFrame, per_language: int = 300, landmarks: int = 64, ridge: float = 1e-3) -> LanguageModel:
    """Learn from rows (doc_id, text, lang); rows without text, letters or lang teach nothing.

    At most ``per_language`` documents of each language are used, those with the smallest
    hashes of doc_id, and ``landmarks`` of these as landmarks. They are chosen by their ids
    alone, and only a bit for each n-gram of them reaches Spark's driver. Without any usable
    row the model has no language.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where("lang is not null and text is not null").select("doc_id", "lang", F.row_number().over(order).alias("place"))
              .where(F.col("place") <= per_language).select("doc_id", F.col("lang").alias("label")))

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 64) for i in range(0, len(whole), 64)):
                batch = batch.filter(pa.array([has_letter(text.as_py()) for text in batch.column("text")]))
                packed = np.packbits(presence(batch.column("text").to_pylist()).astype(bool), axis=1)
                yield pa.record_batch({"label": batch.column("label"), "id": batch.column("doc_id"),
                                       "bits": pa.array([row.tobytes() for row in packed], pa.binary())})

    # per_language rows of each language are few, so they may be broadcast to the texts
    taught = (docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
              .mapInArrow(bits, "label string, id long, bits binary").toArrow().sort_by([("label", "ascending"), ("id", "ascending")]))
    labels = np.array(taught["label"].to_pylist(), object)
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32))
    packed = np.frombuffer(b"".join(taught["bits"].to_pylist()), np.uint8).reshape(len(labels), -1)

    def unit(rows: np.ndarray) -> np.ndarray:
        found = np.unpackbits(rows, axis=1).astype(np.float32)
        return found / np.sqrt(found.sum(axis=1, keepdims=True))

    marks = unit(packed[np.concatenate([np.flatnonzero(labels == x)[:landmarks] for x in languages])])
    near = np.concatenate([unit(packed[i:i + 256]) @ marks.T for i in range(0, len(packed), 256)]).astype(float)
    among = (marks @ marks.T).astype(float)
    target = (labels[:, None] == np.array(languages, object)).astype(float)
    scale = ridge * len(labels)
    solved = np.linalg.lstsq(near.T @ near + scale * among, near.T @ target, rcond=1e-9)[0]
    return LanguageModel(languages, (marks.T @ solved).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (doc_id, text) with ``lang_pred`` and ``score``, 0 to 1, from whole texts.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if
    the model knows no language. Other columns of ``docs`` are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], object)
        for whole in batches:
            for batch in (whole.slice(i, 64) for i in range(0, len(whole), 64)):
                texts = [text or "" for text in batch.column("text").to_pylist()]
                best, score = np.full(len(texts), -1), np.zeros(len(texts))
                rows = [i for i, text in enumerate(texts) if has_letter(text)]
                if rows and known.languages:
                    scores = known.scores([texts[i] for i in rows])
                    best[rows], score[rows] = scores.argmax(axis=1), scores.max(axis=1).clip(0, 1)
                yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names[best], pa.string()), "score": score})

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), each, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, to measure accuracy: about one in four."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every document by a model of those that aren't held out."""
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
