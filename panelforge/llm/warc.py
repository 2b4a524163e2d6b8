"""Web pages as WARC archives: ordered shards whose files roll by compressed size."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.support import bitmap, split_by_bitmap, stored

MANIFEST = "shard long, name string, staged string, records long, bytes long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
#: Ids sampled for each shard to find where it begins.
SAMPLE_PER_SHARD = 50


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, url: str | None = None, html: bytes = b"") -> str:
    """A page's record id; without a page id it follows from url and payload."""
    return f"<urn:page:{page_id}>" if page_id is not None else f"<urn:sha1:{hashlib.sha1((url or '').encode() + bytes(1) + html).hexdigest()}>"


def file_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path there. Spark's names for S3 are known too."""
    scheme, mark, rest = uri.partition("://")
    return fs.FileSystem.from_uri(f"s3://{rest}" if mark and scheme in ("s3a", "s3n") else uri)


def warc_record(page_id: int | None, url: str | None, html: bytes, refers_to: int | None, date: str) -> bytes:
    """One record with fresh headers and digests. A revisit has the payload's HTTP headers,
    its digest and the record it refers to, but not the payload."""
    target = "".join(c if " " < c < "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or record_id(page_id, url, html)[1:-1])
    revisit = refers_to is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(html)
    block += b"" if revisit else html
    head = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_id(page_id, url, html), "WARC-Date": date,
        "WARC-Target-URI": target, "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{payload_digest(html)}", "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Length": str(len(block)),
    }
    if revisit:
        head |= {"WARC-Refers-To": record_id(refers_to),
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a compressed WARC file."""
    with gzip.open(io.BytesIO(archive)) as lines:
        while lines.readline():
            head = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(lines.readline, b"\r\n"))
            yield head, lines.read(int(head["Content-Length"]))
            lines.read(4)


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, digest, refers_to): pages whose payload, of at least ``least_bytes``, is also
    that of a page with a larger id; the largest id is the one referred to."""
    html = F.coalesce("html", F.lit(""))
    payloads = stored(pages.select("page_id", F.sha2(html, 256).alias("digest"),
                                   F.octet_length(html).alias("size"))
                      .where(F.col("size") >= least_bytes).drop("size"), "payload-digests")
    last = payloads.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return payloads.join(last, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def shard_starts(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """The first page_id of each shard but the first, so that shards hold about ``shard_bytes``
    of text. They follow from the pages alone, by a sample of the smallest hashes of ids."""
    shards = -(-(pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0) // shard_bytes)
    sample = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PER_SHARD * shards)
    ids = np.sort(sample.dropna().toArrow()["page_id"].to_numpy())
    return ids[SAMPLE_PER_SHARD::SAMPLE_PER_SHARD]


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", file_bytes: int = 64 << 20,
                   shard_bytes: int = 64 << 20, least_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each row (page_id, url, html) to WARC files in the new folder
    ``path`` and return the manifest, which is also stored there.

    Records are in order of page_id over shards and files, and a file ends at ``file_bytes``
    of compressed data. The same pages give the same files. Tasks write under names of their
    own, and only files of tasks that Spark counted as done get their final names; so lost
    and repeated tasks leave no trace. A null html counts as empty, and a null url is replaced
    by the record's id. Rows that repeat a page_id give a record each. A row without page_id is always a
    response; such rows come after the others, in shards by a hash of their url and payload. An empty
    table gives no files. ``path`` must be on a file system that all executors reach.
    """
    starts = shard_starts(pages, shard_bytes)
    staging = f"{path}/_staging-{uuid.uuid4().hex}"

    @F.pandas_udf("long")
    def shard_of(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, page_id, "right"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = file_store(staging)
        store.create_dir(folder)
        shard, part, out, records = None, 0, None, 0

        def finish() -> pa.RecordBatch:
            size = out.tell()
            out.close()
            return pa.RecordBatch.from_pylist([{"shard": shard, "name": f"pages-{shard:06d}-{part:04d}.warc.gz",
                                                "staged": name, "records": records, "bytes": size}])

        for batch in batches:
            for row in (row for at in range(0, len(batch), 256) for row in batch.slice(at, 256).to_pylist()):
                if out and (row["shard"] != shard or out.tell() >= file_bytes):
                    yield finish()
                    out, part = None, part + 1
                if row["shard"] != shard:
                    shard, part = row["shard"], 0
                if not out:
                    name, records = uuid.uuid4().hex, 0
                    out = store.open_output_stream(f"{folder}/{name}", compression=None)
                record = warc_record(row["page_id"], row["url"], row["html"], row["refers_to"], date)
                out.write(gzip.compress(record, 5, mtime=0))
                records += 1
        if out:
            yield finish()

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            store, folder = file_store(path)
            for row in batch.to_pylist():
                staged = f"{folder}/{staging.rsplit('/', 1)[1]}/{row['staged']}"
                if store.get_file_info(staged).type == fs.FileType.File:  # else an earlier attempt moved it
                    store.move(staged, f"{folder}/{row['name']}")
            yield batch

    known = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    repeated = stored(revisits(pages.where("page_id is not null"), least_revisit_bytes), "revisits")
    shards = len(starts) + 1
    shard = F.when(F.col("page_id").isNull(), shards + F.pmod(F.xxhash64("url", "digest"), F.lit(shards))).otherwise(shard_of(F.coalesce("page_id", F.lit(0))))
    doubtful, first = split_by_bitmap(known, F.xxhash64("page_id"), bitmap(repeated, F.xxhash64("page_id")))
    rows = (doubtful.join(repeated, ["page_id", "digest"], "left").select(*known.columns, "refers_to")
            .unionByName(first.withColumn("refers_to", F.lit(None).cast("long")))
            .select("page_id", "url", F.col("html").cast("binary").alias("html"), "refers_to", shard.alias("shard")))
    # a task for each shard
    staged = stored(rows.repartitionById(2 * shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "page_id", "url", "html")
                    .mapInArrow(write, MANIFEST), "warc-staged")
    staged.mapInArrow(commit, MANIFEST).write.parquet(f"{path}/_manifest")
    store, folder = file_store(staging)
    if store.get_file_info(folder).type == fs.FileType.Directory:
        store.delete_dir(folder)
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{path}/_manifest")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """What the records of all archives in ``path`` say, by page. Digests and sizes of
    responses are computed from the payload that was read."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page = lambda text: int(text[len("<urn:page:"):-1]) if text.startswith("<urn:page:") else None
        for batch in batches:
            for archive in batch.column("content"):
                rows = []
                for head, block in read_records(archive.as_py()):
                    http, _, html = block.partition(b"\r\n\r\n")
                    revisit = head["WARC-Type"] == "revisit"
                    rows.append({
                        "page_id": page(head["WARC-Record-ID"]),
                        "payload_bytes": int(http.rpartition(b": ")[2]) if revisit else len(html),
                        "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(html),
                        "record_type": head["WARC-Type"],
                        "refers_to": page(head["WARC-Refers-To"]) if revisit else None})
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    return files.select("content").mapInArrow(each, RECORDS)
