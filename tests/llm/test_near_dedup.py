import random

import numpy as np
import pytest
import xxhash
from rows import frame, prose

from panelforge.llm.components import components
from panelforge.llm.near_dedup import link_fingerprints, near_duplicates, simhash


def plain_simhash(text, k):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def classes(ids, fps, most):
    """The smallest id that links of at most ``most`` bits lead to, by comparing all pairs."""
    root = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, x in zip(ids, fps):
            for b, y in zip(ids, fps):
                if (x ^ y).bit_count() <= most and root[a] < root[b]:
                    root[b], changed = root[a], True
    return root


def test_documents_against_all_pairs(spark):
    rnd = random.Random(5)
    texts = [None, "", " \t ", "one", "One two", "ÉCOLE école a b c"] + [prose(rnd) for _ in range(30)]
    for text in texts[6:20]:
        words = text.split()
        for _ in range(4):
            words[rnd.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [texts[7]] * 20 + ["word " * 100_000]
    fps = [plain_simhash(text, 3) for text in texts]
    want = classes(range(len(texts)), fps, 3)
    got = {row["doc_id"]: (row["fingerprint"], row["component_id"]) for row in near_duplicates(frame(spark, texts)).collect()}
    assert got == {doc: (f"{fps[doc]:016x}", want[doc]) for doc in range(len(texts))}


@pytest.mark.parametrize("most", [2, 3])
def test_links_connect_all_within_the_radius(spark, most):
    """Chains of flips, also of three bits within one block, and a crowd around one fingerprint."""
    rnd = random.Random(most)
    fps = {0, (1 << 64) - 1}
    for _ in range(60):
        fp = rnd.getrandbits(64)
        block = rnd.choice([range(64), range(42, 64), range(21, 42), range(0, 21), range(0, 4)])
        for _ in range(4):
            fps.add(fp)
            fp ^= sum(1 << bit for bit in rnd.sample(block, rnd.randint(1, 4)))
    center = rnd.getrandbits(64)
    fps |= {center ^ sum(1 << bit for bit in rnd.sample(range(64), rnd.randint(0, 5))) for _ in range(250)}
    signed = [int(np.uint64(fp).view(np.int64)) for fp in sorted(fps)]
    frame_ = spark.createDataFrame([(fp,) for fp in signed], "fp long")
    root = {row["node"]: row["root"] for row in components(link_fingerprints(frame_, most)).collect()}
    want = classes(sorted(signed), [fp % (1 << 64) for fp in sorted(signed)], most)
    assert {fp: root.get(fp, fp) for fp in signed} == want


def test_components_of_a_long_chain(spark):
    chain = spark.range(306).selectExpr("(id * 7) % 307 as a", "((id + 1) * 7) % 307 as b")
    assert {tuple(row) for row in components(chain).collect()} == {(i, 0) for i in range(1, 307)}


def test_empty_table_and_other_distances(spark):
    assert near_duplicates(frame(spark, [])).collect() == []
    assert simhash(b"", 3) == 0
    with pytest.raises(ValueError):
        near_duplicates(frame(spark, []), max_bits=5)
