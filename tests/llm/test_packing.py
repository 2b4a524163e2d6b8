import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from rows import frame, prose
from tokenizers import Tokenizer

from panelforge.llm.packing import best_fit, fill_sequences, pack_pieces, packed_digests, token_pieces

WORDS, BYTES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    odd = [None, "", "a|b | c", "x<|endoftext|>y", "foo\x1cbar baz ́b", "É ΑΣ it's 12", "word " * 9000]
    return odd + [prose(rnd, rnd.randint(1, 60)) for _ in range(60)] + ["same text"] * 30


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_ids_are_those_of_the_whole_text(spark, texts, path):
    tokenizer, got = Tokenizer.from_file(path), defaultdict(bytes)
    for row in token_pieces(frame(spark, texts), path, capacity=512).orderBy("doc_id", "piece").collect():
        assert row["start"] * 4 == len(got[row["doc_id"]]) and row["length"] * 4 == len(row["ids"]) <= 2048
        got[row["doc_id"]] += row["ids"]
    want = {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for i, text in enumerate(texts)}
    assert {i: np.frombuffer(ids, "<u4").tolist() for i, ids in got.items()} == want


def test_sequences_are_gapless_and_few(spark, texts):
    rows = packed_digests(frame(spark, texts), WORDS, capacity=512).collect()
    ids = {(r["doc_id"], r["piece"]): r["ids"] for r in token_pieces(frame(spark, texts), WORDS, capacity=512).collect()}
    assert {(r["doc_id"], r["piece"]): r["ids_crc32"] for r in rows} == {key: zlib.crc32(x) for key, x in ids.items()}
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) <= 1.03 * sum(r["length"] for r in rows) / 512 + 1


def test_bin_completion_beats_best_fit_and_loses_nothing():
    rnd, better = random.Random(1), 0
    for _ in range(60):
        capacity = rnd.choice([10, 20, 50, 4096])
        lengths = Counter(rnd.randint(max(1, capacity // 5), capacity // 2) for _ in range(rnd.choice([0, 1, 9, 300])))
        fewest, found = (sum(n for n, _ in fillings) for fillings in (best_fit(lengths, capacity), fill_sequences(lengths, capacity)))
        held = Counter()
        for count, filling in fill_sequences(lengths, capacity):
            assert sum(size * n for size, n in filling.items()) <= capacity
            held.update({size: n * count for size, n in filling.items()})
        assert held == lengths and found <= fewest
        better += found < fewest
    assert better > 5


def test_empty_table(spark):
    assert pack_pieces(token_pieces(frame(spark, []), WORDS)).collect() == []
