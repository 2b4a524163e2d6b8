"""Business opening counts kept current while reviews arrive as a stream.

State: the earliest review date text of every business, held by Spark's streaming aggregation
(``min(date)`` per business, in the state store under the checkpoint). Each micro-batch emits
only the businesses whose minimum it touched, and these are upserted into a table that is
divided into buckets by a hash of the business. A batch rewrites the buckets it touches and no
others, so its cost follows its own size and not that of the table.

Below ``out``, ``openings/v=<batch>/bucket=<n>`` holds the buckets that a batch wrote: for each
business its date and the ZIP and year it counts towards. ``contents/v=<batch>`` names the
version of every bucket. It is written last and makes the batch's version valid. A batch replayed after
a failure starts from the contents before it and replaces its own files, so a restart gives
the same result as an uninterrupted run. Late rows with an earlier date move a business back;
repeated rows leave the minimum unchanged. ``touched/v=<batch>`` logs what each batch changed.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelforge.functions.values import parse_review_time
from panelforge.plans.business import valid_zip_businesses
from panelforge.session import list_names, path_exists

REVIEW_SCHEMA = ("review_id STRING, business_id STRING, user_id STRING, stars INT, useful INT, "
                 "date STRING, text STRING")
OPENING_SCHEMA = "business_id STRING, first_date STRING, postal_code STRING, year INT"
CONTENTS_SCHEMA = "bucket INT, version LONG"
BUCKETS = 64


def bucket_of(business: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(business), F.lit(buckets)).cast("int")


def bucket_versions(spark: SparkSession, out: str, before: int | None = None) -> dict[int, int]:
    """The version of each bucket after the last complete batch, or the last one before ``before``."""
    path = os.path.join(out, "contents")
    complete = [int(n[2:]) for n in list_names(spark, path) if n.startswith("v=") and path_exists(spark, os.path.join(path, n, "_SUCCESS"))]
    earlier = [v for v in complete if before is None or v < before]
    if not earlier:
        return {}
    rows = spark.read.schema(CONTENTS_SCHEMA).parquet(os.path.join(path, f"v={max(earlier)}")).collect()
    return {row["bucket"]: row["version"] for row in rows}


def read_buckets(spark: SparkSession, out: str, versions: dict[int, int]) -> DataFrame:
    """The rows of some buckets, each in its version."""
    if not versions:
        return spark.createDataFrame([], OPENING_SCHEMA)
    return spark.read.schema(OPENING_SCHEMA).parquet(*[os.path.join(out, "openings", f"v={v}", f"bucket={b}") for b, v in sorted(versions.items())])


def apply_batch(spark: SparkSession, touched: DataFrame, valid: DataFrame, out: str, batch_id: int, buckets: int = BUCKETS) -> None:
    """Upsert the businesses touched by one micro-batch (business_id, first_date)."""
    path = os.path.join(out, "touched", f"v={batch_id}")
    touched.write.mode("overwrite").parquet(path)  # the state is read once, though its rows are used three times
    touched = spark.read.schema("business_id STRING, first_date STRING").parquet(path)
    changed = [row[0] for row in touched.select(bucket_of(F.col("business_id"), buckets)).distinct().collect()]
    if not changed:
        return
    versions = bucket_versions(spark, out, batch_id)
    new = (touched.join(valid, "business_id", "left")
           .select("business_id", "first_date", "postal_code", F.year(parse_review_time(F.col("first_date"))).cast("int").alias("year")))
    kept = read_buckets(spark, out, {b: v for b, v in versions.items() if b in changed}).join(touched, "business_id", "left_anti")
    (kept.unionByName(new).withColumn("bucket", bucket_of(F.col("business_id"), buckets)).repartition("bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(out, "openings", f"v={batch_id}")))
    versions |= dict.fromkeys(changed, batch_id)
    (spark.createDataFrame(sorted(versions.items()), CONTENTS_SCHEMA).coalesce(1)
     .write.mode("overwrite").parquet(os.path.join(out, "contents", f"v={batch_id}")))


def start_openings_stream(spark: SparkSession, landing: str, businesses: DataFrame, out: str,
                          checkpoint: str, files_per_batch: int = 1,
                          available_now: bool = True, buckets: int = BUCKETS) -> StreamingQuery:
    """Start the stream over review files arriving in ``landing``; returns the query.

    ``buckets`` must stay the same for as long as ``out`` is in use.
    """
    valid = valid_zip_businesses(businesses).dropDuplicates(["business_id"])
    reviews = (spark.readStream.schema(REVIEW_SCHEMA)
               .option("maxFilesPerTrigger", files_per_batch)
               .parquet(landing))
    firsts = reviews.select("business_id", "date").groupBy("business_id") \
                    .agg(F.min("date").alias("first_date"))

    def handle(touched: DataFrame, batch_id: int) -> None:
        apply_batch(spark, touched, valid, out, batch_id, buckets)

    w = (firsts.writeStream.outputMode("update").foreachBatch(handle)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """(postal_code, year, business_count) after the last complete batch, sorted by ZIP then year. A business
    without a valid ZIP, or whose smallest date is no date, counts nowhere."""
    rows = read_buckets(spark, out, bucket_versions(spark, out))
    return (rows.where("postal_code is not null and year is not null").groupBy("postal_code", "year")
            .agg(F.count(F.lit(1)).alias("business_count")).orderBy("postal_code", "year"))
