import hashlib
import random

from pyspark.sql import functions as F
from rows import frame, prose

from panelforge.llm.exact_dedup import find_copies, track_texts, tracked_groups


def expected(texts):
    """Group by text without white space; the longest original stays, then the smallest id."""
    groups = {}
    for doc, text in enumerate(texts):
        plain = "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")
        groups.setdefault(plain, []).append((-len(text or ""), doc))
    return {doc: (min(group)[1], len(group), doc == min(group)[1], hashlib.sha256(plain.encode()).hexdigest())
            for plain, group in groups.items() for _, doc in group}


def found(result):
    return {row["doc_id"]: (row["keep_id"], row["group_size"], row["kept"], row["text_sha256"]) for row in result.collect()}


def test_copies_by_text_without_space(spark):
    rnd = random.Random(1)
    base = [prose(rnd) for _ in range(20)]
    texts = base + [text.replace(" ", "\n ") for text in base[:9]] + [base[3]] * 40 + [None, "", " \t", "a b", "ab", "é" * 200_000]
    assert found(find_copies(frame(spark, texts))) == expected(texts)


def test_different_texts_with_one_digest_stay_apart(spark):
    texts = ["a", "b", "a ", "c", None, "b"]
    got = found(find_copies(frame(spark, texts), digest=lambda text: F.lit("same")))
    assert {doc: row[:3] for doc, row in got.items()} == {doc: row[:3] for doc, row in expected(texts).items()}


def test_repeated_rows_and_empty_table(spark):
    twice = frame(spark, ["a", "b"]).union(frame(spark, ["a"]))
    assert sorted(map(tuple, find_copies(twice).select("doc_id", "group_size", "kept").collect())) == [(0, 2, True), (0, 2, True), (1, 1, True)]
    assert find_copies(frame(spark, [])).collect() == []


def test_state_lasts_over_restarts(spark, tmp_path):
    folders = [str(tmp_path / name) for name in ("arrivals", "groups", "state")]
    for rows in ([(5, "x", 1), (6, "y", 1)], [(4, "x", 1)], [(9, "x", 3), (1, "z", 1)]):
        (spark.createDataFrame(rows, "doc_id long, digest string, points int").withColumn("file", F.lit("part"))
         .write.mode("append").parquet(folders[0]))
        track_texts(spark, *folders)
    got = {row["digest"]: (row["group_size"], row["keep_id"]) for row in tracked_groups(spark, folders[1]).collect()}
    assert got == {"x": (3, 9), "y": (1, 6), "z": (1, 1)}
