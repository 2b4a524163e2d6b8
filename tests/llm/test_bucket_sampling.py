"""Bucket sampling against a plain Python version over made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import frame, prose

from panelforge.llm.bucket_sampling import run_buckets, sample_like, scanned_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, most):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def test_checksums_of_runs_follow_from_their_words():
    texts = ["The house, the HOUSE; ÉTÉ été", None, "", "a", "--", "a  b a_b\x7fc 12x3 " + "long" * 50]
    for most in (1, 2, 4):
        for text, words in zip(texts, scanned_words(texts)):
            assert sorted(run_buckets(words, most, 997)) == sorted(zlib.crc32(run.encode()) % 997 for run in runs(text, most)[1])


@pytest.mark.parametrize("most", [1, 2])
def test_sample_equals_a_plain_version(spark, most):
    rnd = random.Random(5)
    texts = [prose(rnd, rnd.randint(1, 9), rnd.choice(["en", "de"])) for _ in range(300)] + [None, "", "one", "é " * 3000] + ["same words again " * 9] * 5
    target = [prose(rnd, 5, "de") for _ in range(20)] + [None]
    count = lambda texts: Counter(zlib.crc32(run.encode()) % 500 for text in texts for run in runs(text, most)[1])
    raw, wanted = count(texts), count(target)
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (raw.total() + 500) / ((raw[b] + 1) * (wanted.total() + 500)))) for b in range(500)}
    want, eligible = {}, []
    for doc, text in enumerate(texts):
        words, found = runs(text, most)
        weight = sum(gain[zlib.crc32(run.encode()) % 500] for run in found) // len(found) if found else 0
        noise = (int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        want[doc] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log(noise))), None]
        if len(words) >= 20:
            eligible.append((-want[doc][2], doc))
    for rank, (_, doc) in enumerate(sorted(eligible)[:len(eligible) // 10], start=1):
        want[doc][3] = rank
    got = sample_like(frame(spark, texts), frame(spark, target).select("text"), most_words=most, buckets=500).collect()
    assert {row["doc_id"]: list(row)[1:] for row in got} == want


def test_odd_tables(spark):
    none = frame(spark, [])
    assert sample_like(none, none).collect() == []
    once = frame(spark, ["word " * 30])
    twice = once.union(once.withColumn("doc_id", F.lit(None).cast("long")))
    rows = sample_like(twice.union(twice), none, percent=50).collect()
    assert len(rows) == 4 and sorted(row["rank"] for row in rows if row["rank"]) == [1, 2]
    assert np.isfinite([row["score"] for row in rows]).all()
