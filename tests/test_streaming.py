"""Streaming jobs on small made-up arrivals: late and repeated rows, stops and restarts."""

import os
import tempfile

from panelforge.plans.business import first_reviews, openings, valid_zip_businesses
from panelforge.streaming.openings import REVIEW_SCHEMA, apply_batch, bucket_versions, current_counts, start_openings_stream
from panelforge.streaming.reports import REPORT_SCHEMA, batch_summaries, read_ingested, start_report_ingest


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_openings_stream_follows_late_repeated_and_bad_rows(spark):
    work = tempfile.mkdtemp(prefix="panelforge-openings-")
    landing, out, ckpt = (os.path.join(work, n) for n in ("landing", "out", "ckpt"))
    # Made-up businesses and reviews for the test.
    businesses = spark.createDataFrame(
        [("b1", " 85001 "), ("b2", "85002"), ("b3", "8500"), ("b4", "85004")],
        "business_id string, postal_code string")
    waves = [
        [("r1", "b1", "2019-05-01 10:00:00"), ("r2", "b2", "2020-01-01 09:00:00"),
         ("r3", "b3", "2018-01-01 00:00:00"), ("r4", "b4", "2021-07-01 00:00:00")],
        [("r5", "b1", "2017-03-01 10:00:00"), ("r2", "b2", "2020-01-01 09:00:00"),
         ("r6", "b4", "2021/06/30 23:00:00")],
        [("r7", "b2", ""), ("r8", "zz", "2018-01-01 00:00:00"), ("r9", "b1", "2016-02-30 00:00:00")],
    ]

    def arrive(rows):
        spark.createDataFrame([(i, b, "u", 5, 0, d, "t") for i, b, d in rows], REVIEW_SCHEMA) \
             .coalesce(1).write.mode("append").parquet(landing)

    arrive(waves[0])
    run(start_openings_stream(spark, landing, businesses, out, ckpt))
    assert sorted(tuple(r) for r in current_counts(spark, out).collect()) == \
        [("85001", 2019, 1), ("85002", 2020, 1), ("85004", 2021, 1)]
    arrive(waves[1])
    arrive(waves[2])
    run(start_openings_stream(spark, landing, businesses, out, ckpt))
    run(start_openings_stream(spark, landing, businesses, out, ckpt))

    everything = spark.createDataFrame([(i, b, "u", 5, 0, d, "t") for w in waves for i, b, d in w], REVIEW_SCHEMA)
    batch = openings(first_reviews(everything), valid_zip_businesses(businesses))
    got = sorted(tuple(r) for r in current_counts(spark, out).collect())
    assert got == sorted(tuple(r) for r in batch.collect())
    # b1's earliest text is the impossible date '2016-02-30', so b1 drops out; b2's is ''.
    assert got == [("85004", 2021, 1)]


def test_report_ingest_counts_each_file_once(spark):
    work = tempfile.mkdtemp(prefix="panelforge-ingest-")
    landing, out, ckpt = (os.path.join(work, n) for n in ("landing", "out", "ckpt"))
    months = ",".join(f'"{m}"' for m in ["January", "February", "March", "April", "May", "June", "July",
                                         "August", "September", "October", "November", "December"])
    # Made-up report exports for the test.
    good = ('"Jurisdiction by Geography: Alder PD"\n'
            f'"Summary Month","All Summary Months",{months},\n"Summary Date"\n'
            '"2018","30","1,204","","-1","0","1","2","3","4","5","6","7","8"\r\n')
    no_header = '"Jurisdiction: Birch PD"\n"2019","1","2"\n'
    rows = [(1, "reports/00/police/Alder PD.csv", "police", "00", bytearray(good.encode("latin-1")), None),
            (2, "reports/00/police/Birch PD.CSV", "police", "00", bytearray(no_header.encode("latin-1")), None),
            (3, "reports/00/police/notes.txt", "police", "00", bytearray(b"x"), None)]
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    df.where("report_id = 1").coalesce(1).write.mode("append").parquet(landing)
    run(start_report_ingest(spark, landing, out, ckpt, files_per_batch=1))
    df.where("report_id > 1").coalesce(1).write.mode("append").parquet(landing)
    run(start_report_ingest(spark, landing, out, ckpt, files_per_batch=1))
    run(start_report_ingest(spark, landing, out, ckpt, files_per_batch=1))

    counts = sorted(tuple(r) for r in read_ingested(spark, out).select("report_id", "year", "month", "offences").collect())
    assert counts == [(1, 2018, 1, 1204), (1, 2018, 3, -1), (1, 2018, 4, 0)] + \
        [(1, 2018, m, m - 4) for m in range(5, 13)]
    quarantine = sorted(tuple(r) for r in read_ingested(spark, out, "quarantine").collect())
    assert quarantine == [(2, "reports/00/police/Birch PD.CSV", "no_header")]


def test_report_delivered_again_replaces_its_earlier_delivery(spark):
    work = tempfile.mkdtemp(prefix="panelforge-redeliver-")
    landing, out, ckpt = (os.path.join(work, n) for n in ("landing", "out", "ckpt"))
    months = ",".join(f'"{m}"' for m in ["January", "February", "March", "April", "May", "June", "July",
                                         "August", "September", "October", "November", "December"])
    # Made-up report exports for the test: a first export and a corrected one.
    first = f'"Jurisdiction by Geography: Alder PD"\n"Year","Total",{months}\n"2019","5","2","3"\n'
    fixed = f'"Jurisdiction by Geography: Alder PD"\n"Year","Total",{months}\n"2019","4","4"\n'
    no_label = f'"Year","Total",{months}\n"2019","1","1"\n'
    for content in (first, no_label):
        spark.createDataFrame([(7, "reports/00/police/Alder PD.csv", "police", "00",
                                bytearray(content.encode("latin-1")), None)], REPORT_SCHEMA) \
             .coalesce(1).write.mode("append").parquet(landing)
        run(start_report_ingest(spark, landing, out, ckpt, files_per_batch=1))
    assert read_ingested(spark, out).collect() == []
    assert [r["reason"] for r in read_ingested(spark, out, "quarantine").collect()] == ["no_label"]
    spark.createDataFrame([(7, "reports/00/police/Alder PD.csv", "police", "00",
                            bytearray(fixed.encode("latin-1")), None)], REPORT_SCHEMA) \
         .coalesce(1).write.mode("append").parquet(landing)
    run(start_report_ingest(spark, landing, out, ckpt, files_per_batch=1))
    assert sorted(tuple(r) for r in read_ingested(spark, out).collect()) == [(7, 2019, 1, 4)]
    assert read_ingested(spark, out, "quarantine").count() == 0


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    out = str(tmp_path)
    valid = spark.createDataFrame([(f"b{i}", "85001") for i in range(200)], "business_id string, postal_code string")
    firsts = lambda ids, date: spark.createDataFrame([(f"b{i}", date) for i in ids], "business_id string, first_date string")
    apply_batch(spark, firsts(range(200), "2019-01-01 00:00:00"), valid, out, 0, buckets=16)
    assert bucket_versions(spark, out) == dict.fromkeys(range(16), 0)
    for _ in range(2):  # the second time as after a failure
        apply_batch(spark, firsts([7], "2018-01-01 00:00:00"), valid, out, 1, buckets=16)
    assert sorted(bucket_versions(spark, out).values()) == [0] * 15 + [1]
    assert len(os.listdir(tmp_path / "openings" / "v=1")) == 2 + 1  # one bucket, the marker and its checksum
    apply_batch(spark, firsts([], ""), valid, out, 2, buckets=16)
    assert [tuple(r) for r in current_counts(spark, out).collect()] == [("85001", 2018, 1), ("85001", 2019, 199)]


def test_ingest_takes_a_folder_of_exports_and_resumes(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    months = ",".join(f'"{m}"' for m in ["January", "February", "March", "April", "May", "June", "July",
                                         "August", "September", "October", "November", "December"])
    # Made-up report exports for the test, in Latin-1.
    export = lambda count: f'"Jurisdiction by Geography: Cañon PD"\n"Year","Total",{months}\n"2019","5","{count}"\n'.encode("latin-1")
    os.makedirs(os.path.join(landing, "police"))

    def arrive(name, content):
        with open(os.path.join(landing, "police", name), "wb") as f:
            f.write(content)

    arrive("a.csv", export(1))
    arrive("notes.txt", b"x")
    run(start_report_ingest(spark, landing, out, ckpt, raw_files=True))
    arrive("b.CSV", export(2))
    arrive("broken.csv", b"nothing")
    arrive("empty.csv", b"")
    for _ in range(2):
        run(start_report_ingest(spark, landing, out, ckpt, raw_files=True))
    assert sorted((r["year"], r["month"], r["offences"]) for r in read_ingested(spark, out).collect()) == [(2019, 1, 1), (2019, 1, 2)]
    assert sorted((os.path.basename(r["path"]), r["reason"]) for r in read_ingested(spark, out, "quarantine").collect()) == \
        [("broken.csv", "no_label"), ("empty.csv", "no_label")]
    assert sorted(tuple(r) for r in batch_summaries(spark, out).collect()) == [(0, 1, 0, 1), (1, 3, 2, 1)]
