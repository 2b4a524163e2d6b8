"""Near-duplicate documents: SimHash fingerprints that meet in the middle.

Two fingerprints within three bits are found without comparing pairs. Each fingerprint is
looked at in three ways, with another third of its bits (the *block*) left out. In each way it
emits the rest and all variants of the rest with one bit flipped, which is half the radius. Two
fingerprints then share a variant unless all three differing bits lie in one block, and
that case is looked up among fingerprints whose rest is equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.components import components
from panelforge.llm.support import map_texts, stored

#: Left rotations that bring another block to the top, and the bits of that block.
VIEWS = ((0, 22), (22, 21), (43, 21))
SEED = 42


def simhash(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of the word shingles of a UTF-8 text, of which A-Z count as a-z.
    A text of fewer words is one shingle; one without words has the fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(size + 1) - 1
    k = min(shingle_words, len(words))
    cuts = map(slice, (end - size)[: len(words) - k + 1].tolist(), end[k - 1:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(line.__getitem__, cuts), repeat(SEED)),
                         np.uint64, len(words) - k + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fp) of every document, from its whole text; null counts as empty."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [simhash(text.as_py() or b"", shingle_words) for text in batch.column("text")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fp": pa.array(fps, pa.int64())})

    return map_texts(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")), each, "doc_id long, fp long")


def variants(fps: DataFrame) -> DataFrame:
    """(rest, turned): each fingerprint in each view, with every variant of its rest.

    ``turned`` is the fingerprint rotated so that the block is on top; ``rest`` has the
    number of the view there instead.
    """
    shapes = [F.struct(F.lit(turn).alias("turn"), F.lit((1 << 64 - block) - 1).alias("keep"),
                       F.lit((view << 43) ^ flip).alias("change"))
              for view, (turn, block) in enumerate(VIEWS)
              for flip in (0, *(1 << bit for bit in range(64 - block)))]
    turned = F.expr("shiftleft(fp, v.turn) | if(v.turn = 0, 0L, shiftrightunsigned(fp, 64 - v.turn))")
    return (fps.select("fp", F.explode(F.array(*shapes)).alias("v")).select("v", turned.alias("turned"))
            .select(F.col("turned").bitwiseAND(F.col("v.keep")).bitwiseXOR(F.col("v.change")).alias("rest"), "turned"))


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links (a, b) and the smallest node that each is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b, root[a], root[b]):
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, root):
            return nodes, nodes[root]
        root = new


def _link(rest: np.ndarray, turned: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share a variant, enough to connect all that are within
    ``max_bits``. The work is in proportion to the rows, however many share one variant."""
    if len(rest) < 2:
        return rest[:0], rest[:0]
    order = np.lexsort((turned, rest))
    rest, turned = rest[order], turned[order]
    same = rest[1:] == rest[:-1]
    shared = np.append(same, False) | np.insert(same, 0, False)
    rest, turned = rest[shared], turned[shared]
    if not len(rest):
        return rest, rest
    view = (rest >> np.uint64(43)).astype(np.int64)
    group = np.cumsum(np.insert(rest[1:] != rest[:-1], 0, False)).astype(np.uint64)
    found = []
    for number, (turn, block) in enumerate(VIEWS):
        of_view = view == number
        top = np.uint64(64 - block)
        low = np.uint64((1 << 64 - block) - 1)
        fp, key = turned[of_view], group[of_view] << np.uint64(block) | turned[of_view] >> top
        exact = (fp ^ rest[of_view]) & low == 0
        back = lambda x, turn=turn: x >> np.uint64(turn) | x << np.uint64(64 - turn) if turn else x

        def probe(fp, key, flips, back=back):
            keys, first = np.unique(key, return_index=True)
            for flip in flips:
                at = np.minimum(np.searchsorted(keys, keys ^ np.uint64(flip)), len(keys) - 1)
                hit = keys[at] == keys ^ np.uint64(flip)
                found.append((back(fp[first[hit]]), back(fp[first[at[hit]]])))

        equal = key[1:] == key[:-1]  # equal blocks: the rests are within two bits
        found.append((back(fp[:-1][equal]), back(fp[1:][equal])))
        if max_bits == 3 and len(fp):
            probe(fp, key, [1 << i for i in range(block)])
            of_group = group[of_view][exact]
            crowd = np.isin(of_group, of_group[1:][of_group[1:] == of_group[:-1]])
            if crowd.any():
                probe(fp[exact][crowd], key[exact][crowd], [sum(1 << i for i in bits) for bits in combinations(range(block), 3)])
    a, b = (np.concatenate(x) for x in zip(*found))
    apart = np.bitwise_count(a ^ b)
    near = (apart > 0) & (apart <= max_bits)
    return a[near], b[near]


def link_fingerprints(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits of each other."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.empty((2, 0), np.uint64)]
        for batch in _and_end(batches):
            if batch is not None:
                parts.append(np.stack([batch.column(i).to_numpy(zero_copy_only=False).view(np.uint64) for i in (0, 1)]))
                if sum(part.shape[1] for part in parts) < 1 << 18:
                    continue
                held = np.concatenate(parts, axis=1)
                last = int(np.argmax(held[0] == held[0, -1]))  # the last variant may go on
                ready, parts = held[:, :last], [held[:, last:]]
            else:
                ready = np.concatenate(parts, axis=1)
            a, b = _link(ready[0], ready[1], max_bits)
            if len(a):
                nodes, roots = _roots(a, b)
                moved = nodes != roots
                yield pa.record_batch({"a": nodes[moved].view(np.int64), "b": roots[moved].view(np.int64)})

    return variants(fps).repartition("rest").sortWithinPartitions("rest").mapInArrow(each, "a long, b long")


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def hex_digits(fp: Column) -> Column:
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (hex), component_id.

    Documents are linked if their fingerprints differ in at most ``max_bits`` (2 or 3) bits;
    component_id is the smallest doc_id that links lead to, the document's own included.
    Equal fingerprints meet before any search, so copies cost nothing. Texts without words,
    null ones included, all have fingerprint 0. Rows that repeat a doc_id each get a row.
    Other columns are ignored.
    """
    if max_bits not in (2, 3):
        raise ValueError("variants with one flipped bit find distances of 2 or 3 bits")
    known = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = known.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    links = components(link_fingerprints(first.select("fp"), max_bits))
    rooted = (first.join(links, F.col("fp") == F.col("node"), "left")
              .select("fp", "first_id", F.coalesce("root", "fp").alias("root")))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(lowest, "root").select("fp", "component_id")
    return known.join(classes, "fp").select("doc_id", hex_digits(F.col("fp")).alias("fingerprint"), "component_id")
