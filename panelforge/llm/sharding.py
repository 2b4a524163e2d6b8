"""Jump consistent hashing: stable shards for keyed rows, without a table of the ring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.support import numbered

#: A key jumps about ln(shards) times; more than this many jumps never happen in practice,
#: and if they did, the key would stay where it is and still only ever move to new shards.
MOST_JUMPS = 96


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of a key of any type; null is a key like others.

    The key draws a fixed series of ever later shards to jump to, and stays at the last one
    that exists. With one shard more, a key either stays or moves to the new shard, which
    gets 1 in ``shards + 1`` of the keys.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, step: Column) -> Column:
        draw = (F.pmod(F.xxhash64(key, step), F.lit(1 << 52)) + 1) / F.lit(float(1 << 52))
        return F.when(state["next"] >= shards, state).otherwise(
            F.struct(state["next"].alias("at"), F.floor((state["next"] + 1) / draw).cast("double").alias("next")))

    start = F.struct(F.lit(0.0).alias("at"), F.lit(0.0).alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS)))
    return F.aggregate(steps, start, jump, lambda state: state["at"].cast("int"))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` (place in the shard, gapless from 0) and ``grown_shard`` (the
    shard if there were one more). Rows that repeat a key share its shard and get slots of
    their own. Columns of these names in ``rows`` are replaced."""
    rows = rows.drop("shard", "slot", "grown_shard")
    placed = rows.withColumns({"shard": jump_shard(F.col(key), shards),
                               "grown_shard": jump_shard(F.col(key), shards + 1)})
    return numbered(placed, "shard", [key], "slot")


def write_shards(rows: DataFrame, key: str, shards: int, path: str) -> None:
    """Write ``rows`` to one folder ``shard=N`` for each shard, several files in each."""
    rows.withColumn("shard", jump_shard(F.col(key), shards)).write.partitionBy("shard").parquet(path)


def document_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard, slot, size in bytes (one more than the UTF-8 text) and CRC-32 of each document.
    A null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return assign_shards(rows, "doc_id", shards)
