"""Score texts with a byte model learned from a corpus: context-tree weighting.

The model predicts a byte bit by bit. Each bit has a Krichevsky-Trofimov estimate from every
context length, from no byte before it to six. The estimates are mixed by context-tree
weighting: at each context, how well its own counts code the training text is weighed against
how well its longer contexts do. Adding up the code lengths of a text's bytes gives its
probability.

The corpus may hold more contexts than one machine can. Texts are cut into chunks, each of which
asks once for every context it holds. Questions meet in parts: a part has all contexts with the
same last two bytes. There the counts of all chunks are added, the tree is weighed and every
question answered. So each chunk gets the part of the model that it needs. The two topmost levels
span all parts; they have at most 65,536 rows and go through the driver.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.support import give_back_memory, map_texts, stored

#: Bytes of context; with the byte that follows they take 56 of 64 bits.
DEPTH = 6
#: Questions about contexts, and about words, are spread over this many parts each.
PARTS = 1024
#: Text in a chunk, unless one document has more.
CHUNK_BYTES = 32 << 20
#: Text whose contexts are sorted at once.
SORTED_BYTES = 4 << 20
#: Answers are code lengths in this fraction of a bit, rounded up.
UNITS_PER_BIT = 1000
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
END = b"\n"
BYTE = np.uint64(8)
#: Marks a taken place in a hash table; contexts leave the highest byte free.
TAKEN = np.uint64(1 << 63)


# ---- contexts and words of texts

def words_of(text: str | None) -> list[bytes]:
    """The words of a text, with A-Z in lower case. White space is what separates bytes here too."""
    return (text or "").encode("utf-8", "replace").translate(LOWER).split()


def contexts(words: list[bytes]) -> np.ndarray:
    """For each byte of a text, and one that ends it: the bytes before it, the latest in the
    highest place, and the byte itself in the lowest."""
    text = np.frombuffer(bytes(DEPTH) + b" ".join(words) + END, np.uint8).astype(np.uint64)
    keys = text[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        keys |= text[DEPTH - back:-back] << np.uint64(8 * (DEPTH + 1 - back))
    return keys


def added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, with their counts added up."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(counts[order], starts)


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all their first bytes first: neighbours hardly differ in these."""
    return zlib.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def part_slices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The places of sorted keys by part: contexts with the same last two bytes share one."""
    part = (keys >> np.uint64(8 * (DEPTH - 1))) * np.uint64(40503) % np.uint64(PARTS)
    order = np.argsort(part, kind="stable")
    starts = np.flatnonzero(np.diff(part[order].astype(np.int64), prepend=-1))
    for at, places in zip(starts, np.split(order, starts[1:])):
        yield int(part[order[at]]), places


def word_parts(words: Iterable[bytes]) -> dict[int, list[bytes]]:
    """Words by part; these parts follow those of the contexts."""
    parts: dict[int, list[bytes]] = {}
    for word in sorted(words):
        parts.setdefault(PARTS + zlib.crc32(word) % PARTS, []).append(word)
    return parts


class Questions:
    """The contexts and words of a chunk, with how often learned texts have them."""

    def __init__(self) -> None:
        self.sorted: list[tuple[np.ndarray, np.ndarray]] = []
        self.fresh: dict[bool, list[np.ndarray]] = {False: [], True: []}
        self.size = self.waiting = 0
        self.words: Counter[bytes] = Counter()
        self.other_words: set[bytes] = {END}

    def add(self, words: list[bytes], learned: bool) -> None:
        found = contexts(words)
        self.fresh[learned].append(found)
        self.size += len(found)
        self.waiting += len(found)
        if learned:
            self.words.update(words)
            self.words[END] += 1
        else:
            self.other_words.update(words)
        if self.waiting > SORTED_BYTES:
            self._sort()

    def _sort(self) -> None:
        for learned, texts in self.fresh.items():
            if texts:
                keys, counts = np.unique(np.concatenate(texts), return_counts=True)
                self.sorted.append((keys, counts * learned))
                texts.clear()
        self.waiting = 0

    def contexts(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct contexts in order, and their counts."""
        self._sort()
        self.sorted = [added(*map(np.concatenate, zip(*self.sorted)))]
        return self.sorted[0]

    def rows(self, chunk: int) -> pa.RecordBatch:
        keys, counts = self.contexts()
        rows = [(part, packed(keys[at]), packed(counts[at])) for part, at in part_slices(keys)]
        rows += [(part, zlib.compress(b" ".join(words), 1), packed(np.array([self.words[word] for word in words])))
                 for part, words in word_parts(self.words.keys() | self.other_words).items()]
        part, items, counts = zip(*rows)
        return _batch(len(rows), chunk=[chunk] * len(rows), part=part, items=items, counts=counts)


CHUNK_TYPES = {"chunk": pa.int64(), "part": pa.int32(), "items": pa.binary(), "counts": pa.binary(), "doc_ids": pa.list_(pa.int64()), "texts": pa.binary()}


def _batch(rows: int, **columns: Sequence) -> pa.RecordBatch:
    """Rows of the table of chunks; columns that aren't given are null."""
    return pa.record_batch({name: pa.array(columns.get(name, [None] * rows), kind) for name, kind in CHUNK_TYPES.items()})


def chunked(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text, learned) in chunks: rows with compressed texts and their ids, and
    rows with a chunk's questions to one part."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, asked = TaskContext.get().partitionId() << 32, Questions()
        for batch in batches:
            ids, texts = [], []
            for doc, text, learned in zip(*(batch.column(name) for name in ("doc_id", "text", "learned"))):
                words = words_of(text.as_py())
                asked.add(words, learned.as_py())
                ids.append(doc.as_py())
                texts.append(b" ".join(words))
            if ids:
                yield _batch(1, chunk=[chunk], doc_ids=[ids], texts=[zlib.compress(END.join(texts), 1)])
            if asked.size >= CHUNK_BYTES:
                yield asked.rows(chunk)
                chunk, asked = chunk + 1, Questions()
        if asked.size:
            yield asked.rows(chunk)

    return map_texts(docs, each, "chunk long, part int, items binary, counts binary, doc_ids array<long>, texts binary")


class CodeLengths:
    """Finds the code lengths of contexts by hashing, which takes a tenth of the time of a search in
    sorted ones."""

    def __init__(self, keys: np.ndarray, lengths: np.ndarray):
        self.bits = (len(keys) * 4 // 3 + 1).bit_length()  # at most three quarters full
        self.keys, self.lengths = np.zeros(1 << self.bits, np.uint64), np.zeros(1 << self.bits, np.int32)
        at, keys = self._places(keys), keys | TAKEN
        while len(keys):  # a key whose place is taken tries the next one
            free = self.keys[at] == 0
            self.keys[at[free]] = keys[free]
            placed = self.keys[at] == keys
            self.lengths[at[placed]] = lengths[placed]
            keys, lengths, at = keys[~placed], lengths[~placed], (at[~placed] + 1) & (len(self.keys) - 1)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def total(self, keys: np.ndarray) -> int:
        """The sum over ``keys``, all of which must be known."""
        at, keys, total = self._places(keys), keys | TAKEN, 0
        while len(keys):
            found = self.keys[at] == keys
            total += int(self.lengths[at[found]].sum(dtype=np.int64))
            keys, at = keys[~found], (at[~found] + 1) & (len(self.keys) - 1)
        return total


# ---- the tree

def _log_gamma(x: np.ndarray) -> np.ndarray:
    """By Stirling's series, after six steps up."""
    steps = np.ones_like(x)
    for step in range(6):
        steps *= x + step
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5) - np.log(steps)


#: The logarithms for small counts, which nearly all contexts have.
SMALL = 1 << 12
LOG_HALVES, LOG_WHOLES = (_log_gamma(np.arange(SMALL) + start) for start in (0.5, 1.0))


def log_block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of any order of so many zeros and ones."""
    total = zeros + ones
    small = np.minimum(total, SMALL - 1)
    result = LOG_HALVES[np.minimum(zeros, small)] + LOG_HALVES[np.minimum(ones, small)] - LOG_WHOLES[small]
    large = np.flatnonzero(total >= SMALL)
    result[large] = _log_gamma(zeros[large] + 0.5) + _log_gamma(ones[large] + 0.5) - _log_gamma(total[large] + 1.0)
    return result - np.log(np.pi)


class Tree:
    """Levels of the context tree from ``depth`` bytes of context up to ``top``.

    ``keys`` are distinct and sorted: the latest byte of context highest, the next byte lowest.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, depth: int, top: int):
        self.levels = [(keys, counts)]
        self.up = []
        for level in range(depth, top - 1, -1):
            keys, counts = self.levels[-1]
            # the context without its earliest byte; the next byte takes that one's place
            shorter = keys >> np.uint64(16) << BYTE | keys & np.uint64(255) if level else np.zeros_like(keys)
            above, up = np.unique(shorter, return_inverse=True)
            self.up.append(up)
            self.levels.append((above, np.bincount(up, counts, len(above)).astype(np.int64)))
        self.above = self.levels.pop()

    def weigh(self, bit: int, longer: np.ndarray | None = None) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """For each level the estimate of that bit of a row's byte and the weight of the level's own
        estimate; and for the rows above ``top``, the log probability of what lies below them.

        ``longer`` says the latter for the deepest level, where it isn't the tree's end."""
        levels = []
        for (keys, counts), up in zip(self.levels, self.up):
            node = keys >> np.uint64(8 - bit)
            new = np.concatenate([[True], node[1:] != node[:-1]])
            starts, at = np.flatnonzero(new), np.cumsum(new) - 1
            is_one = (keys >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)
            ones, total = np.add.reduceat(counts * is_one, starts), np.add.reduceat(counts, starts)
            own = log_block(total - ones, ones)
            estimate = (np.where(is_one, ones[at], (total - ones)[at]) + 0.5) / (total[at] + 1)
            if longer is None:
                weight, mixed = np.ones(len(keys)), own
            else:
                below = np.add.reduceat(longer, starts)
                weight = 1 / (1 + np.exp(np.clip(below - own, -700, 700)))[at]
                mixed = np.logaddexp(own, below) - np.log(2)
            levels.append((estimate, weight))
            put = np.zeros(len(keys))
            put[starts] = mixed
            longer = np.bincount(up, put, int(up.max()) + 1)
        return levels, longer

    def mix(self, levels: list[tuple[np.ndarray, np.ndarray]], start: float = 0.0) -> np.ndarray:
        """The weighted estimate for each row of the deepest level. ``start`` is what still longer
        contexts say."""
        at = np.arange(len(self.levels[0][0]))
        mixed = np.full(len(at), start)
        for (estimate, weight), up in zip(levels, self.up):
            mixed = weight[at] * estimate[at] + (1 - weight[at]) * mixed
            at = up[at]
        return mixed


class TopLevels:
    """The tree's levels of one and no byte of context, for all parts: what they make of an
    estimate from longer contexts is ``shift + scale * estimate``, for each bit of a byte."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, longer: np.ndarray):
        self.keys = keys
        if not len(keys):
            return
        tree = Tree(keys, counts, 1, 0)
        levels = [tree.weigh(bit, longer[:, bit])[0] for bit in range(8)]
        self.shift = np.array([tree.mix(level, 0.0) for level in levels])
        self.scale = np.array([tree.mix(level, 1.0) for level in levels]) - self.shift


# ---- answers

def merged_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray | list[bytes], np.ndarray]]:
    """(part, items, counts) with the counts of all chunks added, from rows in the order of parts."""
    rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in ("part", "items", "counts"))))
    for part, asked in groupby(rows, lambda row: row[0]):
        if part < PARTS:
            keys, counts, waiting = np.zeros(0, np.uint64), np.zeros(0, np.int64), []
            for _, items, more in asked:
                waiting.append((unpacked(items, np.uint64), unpacked(more, np.int64)))
                if sum(len(found) for found, _ in waiting) > len(keys):  # so few passes are made, and little is held twice
                    keys, counts = added(*map(np.concatenate, zip((keys, counts), *waiting)))
                    waiting = []
            yield part, *added(*map(np.concatenate, zip((keys, counts), *waiting)))
        else:
            words: Counter[bytes] = Counter()
            for _, items, more in asked:
                words.update(dict(zip(zlib.decompress(items).split(b" "), unpacked(more, np.int64).tolist())))
            yield part, list(words), np.array(list(words.values()))


def by_part(rows: DataFrame) -> DataFrame:
    """All rows of a part in one partition, one after the other; those without a chunk come first."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(partitions, "part").sortWithinPartitions("part", "chunk")


def merged_counts(asked: DataFrame) -> DataFrame:
    """For each part its items with the counts of all chunks, how many distinct ones were learned
    (seen), and how often (total). Rows without a part say what the topmost levels need to know: the
    count of each pair of latest byte and next byte (pair), and the log probabilities below it."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, below = np.zeros(1 << 16, np.int64), np.zeros((1 << 16, 8))
        known = np.zeros(1 << 16, bool)
        for part, items, counts in merged_parts(batches):
            if part < PARTS:
                tree = Tree(items, counts, DEPTH, 2)
                at = tree.above[0].astype(np.int64)
                known[at] = True
                pairs[at] += tree.above[1].astype(np.int64)
                below[at] += np.array([tree.weigh(bit)[1] for bit in range(8)]).T
            yield _merged(part=[part], items=[packed(items) if part < PARTS else zlib.compress(b" ".join(items), 1)], counts=[packed(counts)],
                          seen=[int((counts > 0).sum())], total=[int(counts.sum())])
        found = np.flatnonzero(known)
        yield _merged(pair=found, total=pairs[found], below=list(below[found]))
        give_back_memory()

    return by_part(asked).mapInArrow(each, "part int, items binary, counts binary, seen long, total long, pair int, below array<double>")


def _merged(**columns: Sequence) -> pa.RecordBatch:
    kinds = {"part": pa.int32(), "items": pa.binary(), "counts": pa.binary(), "seen": pa.int64(), "total": pa.int64(),
             "pair": pa.int32(), "below": pa.list_(pa.float64())}
    rows = len(next(iter(columns.values())))
    return pa.record_batch({name: pa.array(columns.get(name, [None] * rows), kind) for name, kind in kinds.items()})


def top_levels(merged: DataFrame) -> TopLevels:
    """The levels that span all parts, from at most 65,536 rows."""
    rows = (merged.where("pair is not null").groupBy("pair")
            .agg(F.sum("total").alias("n"), F.array(*[F.sum(F.col("below")[bit]) for bit in range(8)]).alias("below")).orderBy("pair").collect())
    return TopLevels(np.array([row["pair"] for row in rows], np.uint64), np.array([row["n"] for row in rows]), np.array([row["below"] for row in rows]))


def code_lengths(keys: np.ndarray, counts: np.ndarray, top: TopLevels) -> np.ndarray:
    """The code length of each context's next byte, for all contexts of a part."""
    tree = Tree(keys, counts, DEPTH, 2)
    pair = np.searchsorted(top.keys, keys >> np.uint64(8 * DEPTH) << BYTE | keys & np.uint64(255))
    bits = np.zeros(len(keys))
    for bit in range(8):
        bits -= np.log2(top.shift[bit][pair] + top.scale[bit][pair] * tree.mix(tree.weigh(bit)[0]))
    return np.ceil(bits * UNITS_PER_BIT).astype(np.int32)


def answered(asked: DataFrame, merged: DataFrame, top: TopLevels) -> DataFrame:
    """For each chunk and part the items it asked for, with the code lengths of contexts or the counts
    of words."""
    shared = asked.sparkSession.sparkContext.broadcast(top)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for chunk, part, items, counts in zip(*(batch.column(name).to_pylist() for name in ("chunk", "part", "items", "counts"))):
                found = unpacked(items, np.uint64) if part < PARTS else zlib.decompress(items).split(b" ")
                if chunk is None:
                    counts = unpacked(counts, np.int64)
                    keys, values = (found, code_lengths(found, counts, shared.value)) if part < PARTS else (None, dict(zip(found, counts.tolist())))
                    continue
                answer = values[np.searchsorted(keys, found)] if part < PARTS else np.array([values[word] for word in found])
                rows.append({"chunk": chunk, "part": part, "items": items, "answer": packed(answer)})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("chunk", pa.int64()), ("part", pa.int32()), ("items", pa.binary()), ("answer", pa.binary())]))
        give_back_memory()

    columns = ["part", "items", "counts"]
    model = merged.where("part is not null").select(F.lit(None).cast("long").alias("chunk"), *columns)
    return by_part(model.union(asked.select("chunk", *columns))).mapInArrow(each, "chunk long, part int, items binary, answer binary")


def _scored(total: int, seen: int):
    """Scores the texts of a chunk with the answers to its questions."""
    def each(texts: pa.Table, answers: pa.Table) -> pa.Table:
        docs = [doc for ids in texts["doc_ids"].to_pylist() for doc in ids]
        lines = [line for block in texts["texts"].to_pylist() for line in zlib.decompress(block).split(END)]
        asked, known = [], {}
        for part, items, answer in zip(*(answers[name].to_pylist() for name in ("part", "items", "answer"))):
            if part < PARTS:
                asked.append((unpacked(items, np.uint64), unpacked(answer, np.int32)))
            else:
                known.update(zip(zlib.decompress(items).split(b" "), np.log10(unpacked(answer, np.int64) + 1.0).tolist()))
        codes = CodeLengths(*map(np.concatenate, zip(*asked)))
        del asked
        rows = []
        for doc, line in zip(docs, lines):
            words = line.split()
            logs = np.fromiter(map(known.__getitem__, [*words, END]), np.float64, len(words) + 1)  # of one more than the count
            bits = codes.total(contexts(words)) / UNITS_PER_BIT
            rows.append((doc, len(logs), int(np.count_nonzero(logs)), total, float(logs.sum()) - len(logs) * math.log10(total + seen + 1),
                         -bits * math.log10(2)))
        give_back_memory()
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                        names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return each


def score_documents(docs: DataFrame, learned: Column) -> DataFrame:
    """Score every document (doc_id, text) with a model of those for which ``learned`` is true.

    Returns doc_id; n_tokens, the words and one end; n_known, those that learned texts have;
    train_tokens, all tokens of these; base_score, the log10 probability by single tokens with one
    added to each count; and score, that of the byte model. A null text counts as empty and is
    only an end, and a null condition as false. Rows that repeat are scored and learned each time. If nothing
    is learned, every bit is as likely as not. Other columns have no part; an empty table gives no rows.
    """
    result = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    chunks = stored(chunked(texts), "text-chunks")
    asked = chunks.where("part is not null")
    merged = stored(merged_counts(asked), "context-counts")
    top = top_levels(merged)
    if not len(top.keys):
        return docs.sparkSession.createDataFrame([], result)
    words = merged.where(F.col("part") >= PARTS).agg(F.sum("total").alias("total"), F.sum("seen").alias("seen")).first()
    answers = answered(asked, merged, top)
    return (chunks.where("part is null").select("chunk", "doc_ids", "texts").groupBy("chunk")
            .cogroup(answers.groupBy("chunk")).applyInArrow(_scored(words["total"], words["seen"]), result))
