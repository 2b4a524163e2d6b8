"""Byte scores against context-tree weighting written out for single bits."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from rows import frame, prose

from panelforge.llm import scoring


def plain_scores(texts, learned):
    """log10 probabilities, from counts of every context and a recursion over longer ones."""
    depth = scoring.DEPTH
    streams = [bytes(depth) + " ".join((text or "").split()).lower().encode() + b"\n" for text in texts]
    counts, longer = defaultdict(lambda: [0, 0]), defaultdict(set)

    def steps(stream):
        for i in range(depth, len(stream)):
            for bit in range(8):
                yield stream[i - depth:i], (bit, stream[i] >> (8 - bit)), stream[i] >> (7 - bit) & 1

    for stream, use in zip(streams, learned):
        for context, node, bit in steps(stream):
            for d in range(depth + 1):
                counts[context[depth - d:], node][bit] += use
                if d < depth:
                    longer[context[depth - d:], node].add(context[depth - d - 1:])
    block = lambda a, b: math.lgamma(a + .5) + math.lgamma(b + .5) - math.log(math.pi) - math.lgamma(a + b + 1)
    below, weighted = {}, {}
    for context, node in sorted(counts, key=lambda key: -len(key[0])):
        own = block(*counts[context, node])
        if len(context) < depth:
            rest = below[context, node] = sum(weighted[more, node] for more in longer[context, node])
            weighted[context, node] = max(own, rest) + math.log1p(math.exp(-abs(own - rest))) - math.log(2)
        else:
            weighted[context, node] = own
    scores = []
    for stream in streams:
        score = 0.0
        for context, node, bit in steps(stream):
            for d in range(depth, -1, -1):
                key = context[depth - d:], node
                estimate = (counts[key][bit] + .5) / (sum(counts[key]) + 1)
                share = 1 if d == depth else 1 / (1 + math.exp(min(below[key] - block(*counts[key]), 700)))
                mixed = estimate if d == depth else share * estimate + (1 - share) * mixed
            score += math.log10(mixed)
        scores.append(score)
    return scores


def test_scores_equal_the_written_out_recursion(spark, monkeypatch):
    rnd = random.Random(2)
    texts = [prose(rnd, 2) for _ in range(12)] + [None, "", "a", "Émile \t zzz\x00q", "the the the\nthe", "\x00\x00\x00b"]
    learned = [i % 3 != 0 for i in range(len(texts))]
    docs = frame(spark, texts).repartition(3)
    got = {row["doc_id"]: row for row in scoring.score_documents(docs, F.col("doc_id") % 3 != 0).collect()}
    tokens = [(text or "").split() + [None] for text in texts]
    fold = lambda word: word and "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in word)
    counts = Counter(fold(word) for words, use in zip(tokens, learned) if use for word in words)
    total = counts.total()
    for doc, score in enumerate(plain_scores([text and fold(text) for text in texts], learned)):
        row, words = got[doc], [fold(word) for word in tokens[doc]]
        size = len(" ".join(tokens[doc][:-1]).encode()) + 1
        assert score - size * 0.001 * math.log10(2) - 1e-6 <= row["score"] <= score + 1e-6  # code lengths are rounded up
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(counts[word] > 0 for word in words), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in words))


def test_learned_text_is_likelier_and_odd_tables_have_scores(spark):
    rnd = random.Random(8)
    texts = [prose(rnd, 30) for _ in range(40)]
    rows = scoring.score_documents(frame(spark, texts + ["".join(rnd.sample(texts[0], len(texts[0])))]), F.col("doc_id") < 30).collect()
    score = {row["doc_id"]: row["score"] for row in rows}
    assert min(score[i] for i in range(30, 40)) > score[40] / 2
    assert scoring.score_documents(frame(spark, []), F.lit(True)).collect() == []
    blank = scoring.score_documents(frame(spark, ["ab"] * 2), F.lit(None).cast("boolean")).collect()
    assert [round(row["score"], 6) for row in blank] == [round(-24 * math.log10(2), 6)] * 2 and blank[0]["base_score"] == 0
