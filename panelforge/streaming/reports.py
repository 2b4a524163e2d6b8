"""Incremental ingest of agency report files into the monthly count table.

Reports arrive in a landing folder, either as the exported ``.csv`` files themselves or as rows
of the reports table in Parquet files. Spark's file stream source records in its checkpoint
which files each micro-batch took, so every file is taken exactly once across stops and
restarts. Each micro-batch is parsed once, with the same expressions as the batch job, and
written to its own folder (``reports/batch=<id>``) by overwrite: a batch replayed after a
failure replaces its own output instead of adding to it, so nothing is counted twice.

One row per delivered report holds its count cells, or the reason why it has none. The batch's
summary is counted while the rows are written. ``read_ingested`` gives the count and quarantine
tables; a report delivered again later replaces its earlier delivery there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelforge.plans.rate_tables import run_counts
from panelforge.sources import reports as R

REPORT_SCHEMA = ("report_id BIGINT, path STRING, kind STRING, state STRING, content BINARY, "
                 "modified_at TIMESTAMP_NTZ")
FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY"
SUMMARY_SCHEMA = "files LONG, failed LONG, rows LONG"


def _write_batch(parsed: DataFrame, out: str, batch_id: int) -> None:
    counted = Observation(f"reports of batch {batch_id}")
    rows = parsed.select("report_id", "path", "reason", "n_counts", "cells").observe(counted, *run_counts())
    rows.write.mode("overwrite").parquet(os.path.join(out, "reports", f"batch={batch_id}"))
    summary = counted.get
    (parsed.sparkSession.createDataFrame([(summary["files"], summary["failed"], summary["rows"])], SUMMARY_SCHEMA)
     .write.mode("overwrite").parquet(os.path.join(out, "summaries", f"batch={batch_id}")))


def start_report_ingest(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        years: tuple[int, int] = (2018, 2023), files_per_batch: int = 100,
                        available_now: bool = True, raw_files: bool = False) -> StreamingQuery:
    """Start the ingest stream over ``landing``; returns the running query.

    With ``raw_files`` the folder and those below it hold the ``.csv`` exports; otherwise it holds
    Parquet files of the reports table. With ``available_now`` the query takes every file present
    at start, in modification order and ``files_per_batch`` files per micro-batch, then stops;
    otherwise it keeps watching the folder.
    """
    stream = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if raw_files:
        stream = (stream.format("binaryFile").schema(FILE_SCHEMA).option("pathGlobFilter", "*.[cC][sS][vV]")
                  .option("recursiveFileLookup", "true").load(landing))
    else:
        stream = stream.schema(REPORT_SCHEMA).parquet(landing)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if raw_files:
            # File scans skip empty files, so each batch lists those that are in the folder.
            empty = R.empty_report_files(batch.sparkSession, landing, True)
            batch = R.file_rows(batch.drop("length").unionByName(empty))
        _write_batch(R.parsed_reports(batch, years), out, batch_id)

    w = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_ingested(spark: SparkSession, out: str, name: str = "counts") -> DataFrame:
    """The ingested ``counts`` (report_id, year, month, offences) or ``quarantine`` (report_id, path, reason).

    Only the last delivery of each report counts, in both tables. A report that fails a check,
    the label's included, has no counts.
    """
    delivered = spark.read.parquet(os.path.join(out, "reports"))
    latest = delivered.groupBy("report_id").agg(F.max("batch").alias("batch"))
    kept = delivered.join(latest, ["report_id", "batch"])
    if name == "quarantine":
        return kept.where(F.col("reason").isNotNull()).select("report_id", "path", "reason")
    return R.report_month_cells(kept.where(F.col("reason").isNull()))


def batch_summaries(spark: SparkSession, out: str) -> DataFrame:
    """(batch, files, failed, rows) of every micro-batch."""
    return spark.read.parquet(os.path.join(out, "summaries")).select("batch", "files", "failed", "rows")
