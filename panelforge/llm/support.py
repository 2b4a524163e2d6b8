"""Helpers of the corpus operators: stored stages, membership bitmaps, gapless numbers."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.session import new_work_dir

#: Bits of a membership bitmap that Spark broadcasts: at most 2**18 rows of 64 bits.
BITMAP_BITS = 1 << 24
#: Rows that a Python worker gets at a time where they hold whole texts.
TEXTS_PER_BATCH = 256


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and return it read back.
    A lost executor then repeats nothing that lies before this point."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(texts: DataFrame, each: Callable, schema) -> DataFrame:
    """``texts.mapInArrow(each, schema)`` with few rows in a batch, as texts may be long.

    Spark reads that setting when the plan runs, so it stays lowered for the session."""
    conf, name = texts.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= TEXTS_PER_BATCH:
        conf.set(name, TEXTS_PER_BATCH)

    def lean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from each(batches)
        give_back_memory()

    return texts.mapInArrow(lean, schema)


def give_back_memory() -> None:
    """Return freed memory to the system. A Python worker outlives its task, and what it keeps
    for itself is missing in the next stages, the executor's JVM included."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def bitmap(keys: DataFrame, hashed: Column, bits: int = BITMAP_BITS) -> DataFrame:
    """Which values of a 64-bit hash occur, as rows (word, mask) of a bitmap of ``bits`` bits.

    The bitmap has a fixed size whatever the number of keys, so it may be broadcast. More
    keys only make it say "maybe" more often; an exact join must follow for those.
    """
    at = hashed.bitwiseAND(F.lit(bits - 1))
    return (keys.select(F.shiftright(at, 6).alias("word"), at.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
            .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("mask")))


def bitmap_array(marks: DataFrame, bits: int) -> np.ndarray:
    """The bitmap as an array of ``bits / 64`` words, for use inside tasks."""
    words = np.zeros(bits // 64, np.uint64)
    table = marks.toArrow()
    words[table["word"].to_numpy()] = table["mask"].to_numpy().view(np.uint64)
    return words


def may_hold(words: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash may be among the keys of the bitmap."""
    at = hashed & np.uint64(len(words) * 64 - 1)
    return (words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def split_by_bitmap(rows: DataFrame, hashed: Column, marks: DataFrame,
                    bits: int = BITMAP_BITS) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose hash may be in the bitmap, and those whose hash surely isn't."""
    at = hashed.bitwiseAND(F.lit(bits - 1))
    # the rows travel as one column, so that theirs may have any name
    looked_up = (rows.select(F.struct("*").alias("row"), F.shiftright(at, 6).alias("word"), at.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
                 .join(F.broadcast(marks), "word", "left"))
    held = F.coalesce(F.expr("getbit(mask, bit) = 1"), F.lit(False))
    return looked_up.where(held).select("row.*"), looked_up.where(~held).select("row.*")


def without(docs: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose ``key`` is in ``dropped``.

    Only rows that a bitmap can't clear are shuffled for the exact join, so most texts stay
    where they are. Rows without a key stay.
    """
    dropped = dropped.select(key)
    doubtful, clear = split_by_bitmap(docs, F.xxhash64(key), bitmap(dropped, F.xxhash64(key)))
    return clear.unionByName(doubtful.join(dropped, key, "left_anti"))


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, any others) with an id in every row, and each id once.

    A row without an id gets a negative one from its text. Of rows that repeat an id the one
    with the longest text stays, of these the one with the greatest text. Ids are counted without their texts,
    and only rows whose id may repeat are shuffled.
    """
    made = -1 - F.pmod(F.xxhash64("text"), F.lit(1 << 62))
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", made))
    again = docs.groupBy("doc_id").count().where("count > 1")
    doubtful, clear = split_by_bitmap(docs, F.xxhash64("doc_id"), bitmap(again, F.xxhash64("doc_id")))
    kept = doubtful.groupBy("doc_id").agg(F.max_by(F.struct("*"), F.struct(F.char_length("text"), "text")).alias("row")).select("row.*")
    return clear.unionByName(kept)


def numbered(rows: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps within each value of ``group`` (never null).

    Rows of a group are first spread over parts by a hash of ``order`` and numbered there;
    counts of the parts before give each part its first number. So no group, however large,
    is sorted in one task.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = (spread.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_rows"))
             .select(group, "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first")))
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return (spread.withColumn("_place", place).join(first, [group, "_part"])
            .select(*rows.columns, (F.col("_first") + F.col("_place")).alias(name)))
