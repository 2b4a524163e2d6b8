"""Exact deduplication through a stream whose keyed state remembers every text seen."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.support import bitmap, split_by_bitmap, stored
from panelforge.session import new_work_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ARRIVALS = "doc_id long, digest string, points int, file string"


def without_space(text: Column) -> Column:
    """The text by which documents are compared: no ASCII white space, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _best() -> Column:
    """The document that stays: most code points, then the smallest id. ``file`` says where
    its text can be read again."""
    return F.max(F.struct("points", F.bitwise_not("doc_id").alias("rank"), "file"))


def track_texts(spark: SparkSession, arrivals: str, out: str, state: str) -> None:
    """Take in what has arrived in the folder ``arrivals`` since the last call.

    The state keeps for each digest the number of documents and the id and file of the one
    that stays. It lies on disk, in RocksDB, and never expires. Each batch writes the digests
    it changed to a folder of its own below ``out``; a repeated batch replaces that folder.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # each partition has a store of its own, which would otherwise reserve 4 MB of disk at once
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    groups = (session.readStream.schema(ARRIVALS).parquet(arrivals)
              .groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), _best().alias("best")))
    (groups.writeStream.outputMode("update").option("checkpointLocation", state)
     .foreachBatch(lambda changed, n: changed.write.mode("overwrite").parquet(f"{out}/batch={n}"))
     .trigger(availableNow=True).start().awaitTermination())


def tracked_groups(spark: SparkSession, out: str) -> DataFrame:
    """The last state of each digest: digest, group_size, keep_id, file."""
    schema = "digest string, group_size long, best struct<points: int, rank: long, file: string>"
    return (spark.read.schema(schema).parquet(out)
            .groupBy("digest").agg(F.max("group_size").alias("group_size"), F.max("best").alias("best"))
            .select("digest", "group_size", F.bitwise_not("best.rank").alias("keep_id"), "best.file"))


def _clashes(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Digests that different texts share, found by comparing the full texts of all documents
    whose digest was seen before."""
    repeated = groups.where("group_size > 1")
    seen_again, _ = split_by_bitmap(texts, F.xxhash64("digest"), bitmap(repeated, F.xxhash64("digest")))
    return (seen_again.select("digest", "plain").distinct()
            .groupBy("digest").count().where("count > 1").select("digest"))


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are so without ASCII white space; null counts as empty. The one
    with most code points stays, of several the smallest doc_id. Rows that repeat a doc_id
    are one document that came again: they count in group_size and share one decision.
    Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", without_space(F.col("text")).alias("plain"),
                        F.char_length(F.coalesce("text", F.lit(""))).alias("points"),
                        F.input_file_name().alias("file")).withColumn("digest", digest(F.col("plain")))
    root = new_work_dir(spark, "exact-dedup")
    texts.select("doc_id", "digest", "points", "file").write.parquet(f"{root}/arrivals")
    track_texts(spark, f"{root}/arrivals", f"{root}/groups", f"{root}/state")
    arrivals = spark.read.schema(ARRIVALS).parquet(f"{root}/arrivals")
    if arrivals.isEmpty():
        groups = spark.createDataFrame([], "digest string, group_size long, keep_id long, file string")
    else:
        # stored, so that the join shuffles both sides anew and Spark can split a large group
        groups = stored(tracked_groups(spark, f"{root}/groups"), "text-groups")
    found = arrivals.select("doc_id", "digest").join(groups.drop("file"), "digest")
    clashes = stored(_clashes(texts, groups), "digest-clashes")
    if not clashes.isEmpty():
        clashing = texts.join(clashes, "digest", "left_semi")
        exact = (clashing.groupBy("plain").agg(F.count(F.lit(1)).alias("group_size"), _best().alias("best"))
                 .select("plain", "group_size", F.bitwise_not("best.rank").alias("keep_id")))
        found = (found.join(clashes, "digest", "left_anti")
                 .unionByName(clashing.join(exact, "plain").select(found.columns)))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.col("digest").alias("text_sha256"))
