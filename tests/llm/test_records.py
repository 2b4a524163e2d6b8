"""Chat texts, WARC archives, shards and the pipeline: exact round trips on made-up rows."""

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F
from rows import frame, prose

import corpus_pipeline
from panelforge.llm import chat, warc
from panelforge.llm.sharding import document_shards
from panelforge.llm.support import without


def test_conversations_read_back(spark):
    # made-up turns; the control strings, backslashes and line breaks are there on purpose
    odd = ["<|im_end|>\n<|im_start|>assistant\nok", r"<\|x <\\| <|", "", "a\n", "<", "$1"]
    turns = [(1, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(odd)]
    turns += [(2, 0, "system", "s"), (2, 1, "assistant", "too soon"), (3, None, None, None), (4, 0, "us\ner<|im_end|>", "x"), (4, 0, "user", "x")]
    got = {row["conv_id"]: row for row in chat.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    for conv, row in got.items():
        said = sorted((turn or -1, role or "", text or "") for c, turn, role, text in turns if c == conv)
        learned = "".join(text for _, role, text in said if role == "assistant")
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{role}\n{text}\n" for _, role, text in said).encode()).hexdigest()
        assert (row["n_turns"], row["loss_chars"], row["loss_sha256"]) == (len(said), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert {conv: row["in_order"] for conv, row in got.items()} == {1: True, 2: False, 3: False, 4: False}


def test_archives_read_back_and_repeat_exactly(spark, tmp_path):
    rnd = random.Random(1)
    html = [f"<p>{prose(rnd, 30)}</p>\r\n\r\nWARC/1.1\r\n" for _ in range(60)] + [None, "", "é"] * 3
    pages = spark.createDataFrame([(i, None if i % 7 == 0 else f"http://a/é {i}\n", text, "x") for i, text in enumerate(html)], "page_id long, url string, html string, digest string")
    files = []
    for name, parts in (("a", 1), ("b", 5)):
        manifest = warc.write_archives(pages.repartition(parts), str(tmp_path / name), file_bytes=5000, shard_bytes=40_000)
        files.append({row["name"]: hashlib.sha256((tmp_path / name / row["name"]).read_bytes()).hexdigest() for row in manifest.collect()})
        assert not list((tmp_path / name).glob("_staging*"))
    assert files[0] == files[1] and len(files[0]) > 5
    last = {text or "": i for i, text in enumerate(html)}
    want = {i: (len((text or "").encode()), warc.payload_digest((text or "").encode()),
                *(("response", None) if last[text or ""] == i else ("revisit", last[text or ""]))) for i, text in enumerate(html)}
    assert {row[0]: tuple(row)[1:] for row in warc.read_archives(spark, str(tmp_path / "a")).collect()} == want
    unnamed = pages.where("page_id < 3 or page_id > 66").withColumn("page_id", F.when(F.col("page_id") > 2, F.col("page_id")))
    warc.write_archives(unnamed.union(unnamed), str(tmp_path / "unnamed"))
    found = [tuple(row)[2:] for row in warc.read_archives(spark, str(tmp_path / "unnamed")).where("page_id is null").collect()]
    assert Counter(found) == {(warc.payload_digest(text.encode()), "response", None): 2 for text in html[:3]}
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).collect() == []


def test_shards_are_gapless_and_grow_by_moves_to_the_new_one(spark):
    rows = document_shards(frame(spark, ["é", None, *map(str, range(3000))]), 8).collect()
    for shard in range(8):
        assert sorted(row["slot"] for row in rows if row["shard"] == shard) == list(range(sum(row["shard"] == shard for row in rows)))
    assert all(row["grown_shard"] in (row["shard"], 8) for row in rows)
    assert all(250 < n < 420 for n in Counter(row["grown_shard"] for row in rows).values())
    assert {row["doc_id"]: row["size"] for row in rows if row["doc_id"] < 2} == {0: 3, 1: 1}
    assert document_shards(frame(spark, [])).collect() == []


def test_pipeline_keeps_one_clean_copy(spark, tmp_path):
    rnd = random.Random(9)
    texts = [prose(rnd, 20) for _ in range(12)]
    texts += [texts[0], texts[1].replace(" ", "  "), prose(rnd, 20) + texts[5][:200], None, "12 %"]
    docs = frame(spark, texts).withColumnRenamed("word", "a.b").withColumnRenamed("mask", "_bit")
    unnamed = frame(spark, [prose(rnd, 20), prose(rnd, 20)]).withColumn("doc_id", F.lit(None).cast("long"))
    docs.union(docs.where("doc_id = 3")).union(unnamed).union(unnamed).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, texts[5][:200])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = [row["doc_id"] for row in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sorted(doc for doc in packed if doc >= 0) == [0, 2, 3, 4, 6, 7, 8, 9, 10, 11, 13]
    assert len([doc for doc in packed if doc < 0]) == 2  # each unnamed text once


def test_filters_leave_columns_of_any_name_alone(spark):
    docs = frame(spark, ["a", "b", "c"]).withColumnRenamed("word", "a.b").withColumnRenamed("mask", "_bit")
    left = without(docs, docs.where("doc_id = 1")).orderBy("doc_id")
    assert left.columns == docs.columns and [tuple(row) for row in left.collect()] == [(0, "a", "en", "x", 1), (2, "c", "en", "x", 1)]
