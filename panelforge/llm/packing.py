"""Tokenised documents packed into as few training sequences as possible."""

from __future__ import annotations

import os
import re
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.llm.support import map_texts, numbered, stored

#: Words whose ids a task remembers; at this number it starts anew.
KNOWN_WORDS = 250_000
#: Marks right after a letter or digit: there they have ids of their own. Letters from U+0130
#: on are left out, as normalising may turn them into a letter and another mark.
END_MARK = re.compile("[.,!?](?<=[0-9A-Za-zÀ-ÖØ-öø-į][.,!?])")
#: A symbol that stands between words while many are encoded at once.
MARK = "|"


class WordIds(dict):
    """Word -> its token ids as little-endian unsigned 32-bit numbers, encoded when first met.

    This is for vocabularies that split text at white space and before a mark that ends a
    word, drop the space, and take A-Z for a-z. So a text's ids are those of its words, and
    few different words need encoding. ``by_word`` says whether all that holds.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, normalizers

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        # lower-case ASCII is normal as it is, and takes half the time without a normaliser
        self.normalizers = {True: normalizers.Sequence([]), False: self.tokenizer.normalizer or normalizers.Sequence([])}
        one = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.mark = one(MARK)
        self.by_word = len(self.mark) == 1 and one(f"aB1?! {MARK} \nb") == one("ab1") + one("?!") + self.mark + one("b")

    def texts(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text."""
        if not self.by_word:
            return [self._encoded(text) for text in texts]
        words = [split_words(text) for text in texts]
        self._learn(set().union(*words))
        return [b"".join(map(self.__getitem__, of_text)) for of_text in words]

    def _learn(self, words: set[str]) -> None:
        """Encode new words together, which takes a third of the time of one by one."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        new = [word for word in words - self.keys() if MARK not in word]
        for plain in (True, False):
            self.tokenizer.normalizer = self.normalizers[plain]
            some = [word for word in new if (word.isascii() and word == word.lower()) == plain]
            blocks = [some[i:i + 128] for i in range(0, len(some), 128)]
            coded = self.tokenizer.encode_batch_fast([f" {MARK} ".join(block) for block in blocks], add_special_tokens=False)
            for block, code in zip(blocks, coded):
                ids = np.array(code.ids, "<u4")
                ends = [-1, *np.flatnonzero(ids == self.mark[0]).tolist(), len(ids)]
                raw = ids.tobytes()
                self.update(zip(block, (raw[4 * a + 4:4 * b] for a, b in pairwise(ends))))

    def _encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._encoded(word)
        return ids


def split_words(text: str) -> list[str]:
    """The text cut at those white-space characters that every vocabulary takes for such, and
    before marks that end a word; A-Z become a-z, but not where a control string may be."""
    if "<" not in text:
        text = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    return END_MARK.sub(r" \g<0>", text).replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")


@cache
def _word_ids(path: str) -> WordIds:
    """One tokenizer for each Python worker, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """(doc_id, piece, start, length, ids): the token ids of each whole text and ``end_id``.

    Only documents of more than ``capacity`` ids are cut, into pieces of that length and one
    shorter last piece. ``start`` counts the document's ids before the piece; ``ids`` holds
    little-endian unsigned 32-bit numbers. A null text counts as empty.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end, step = _word_ids(tokenizer_path), np.array([end_id], "<u4").tobytes(), 4 * capacity
        for whole in batches:
            for batch in (whole.slice(i, 256) for i in range(0, len(whole), 256)):
                texts = [text or "" for text in batch.column("text").to_pylist()]
                rows = []
                for doc, ids in zip(batch.column("doc_id").to_pylist(), known.texts(texts)):
                    ids += end
                    rows += [(doc, at // step, at // 4, len(cut) // 4, cut)
                             for at in range(0, len(ids), step) for cut in [ids[at:at + step]]]
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids"])
        known.clear()  # the worker goes on to other tasks, which need the memory

    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), each, "doc_id long, piece int, start long, length long, ids binary")


#: So many sequences filled alike: (sequences, {length: pieces of it in each}).
Filling = tuple[int, dict[int, int]]


def best_fit(lengths: dict[int, int], capacity: int) -> list[Filling]:
    """Longest pieces first, each into the fullest sequence that has room. Equal pieces and
    equally filled sequences are handled together, so the work depends on the number of
    different lengths only."""
    rooms: list[int] = []
    open_: dict[int, list[Filling]] = {}

    def put(filling: Filling, room: int) -> None:
        if room not in open_:
            insort(rooms, room)
        open_.setdefault(room, []).append(filling)

    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                count, held = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            else:
                room, count, held = capacity, left, {}
            each = min(room // length, left)
            used = min(count, left // each)
            put((used, held | {length: each}), room - each * length)
            if used < count and held:
                put((count - used, held), room)
            left -= used * each
    return [filling for same in open_.values() for filling in same]


def completions(lengths: dict[int, int], room: int, most_waste: int, width: int = 4, steps: int = 400) -> list[dict[int, int]]:
    """Undominated ways to fill ``room``, the fullest first, at most ``width``.

    A way is dominated if a larger piece that is left over could take the place of one in it.
    Ways that waste more than ``most_waste`` are cut off. The search ends after ``steps``
    steps, or at a way that wastes nothing.
    """
    sizes = sorted(lengths)
    found: list[tuple[int, dict[int, int]]] = []
    stack = [(room, len(sizes), {})]
    while stack and steps and not (found and found[0][0] == 0):
        steps -= 1
        waste, top, held = stack.pop()
        top = min(top, bisect_left(sizes, waste + 1))
        if top == 0 or waste == 0:
            better = any(size > part and lengths[size] > held.get(size, 0) for part in held
                         for size in sizes[bisect_left(sizes, part + 1):bisect_left(sizes, part + waste + 1)][:1])
            if waste <= most_waste and not better:
                insort(found, (waste, held), key=lambda way: way[0])
                del found[width:]
            continue
        for at in range(max(0, top - width), top):  # the largest is tried first
            most = min(lengths[sizes[at]], waste // sizes[at])
            stack.append((waste - most * sizes[at], at, held | {sizes[at]: most}))
    return [way for _, way in found]


def fill_sequences(lengths: dict[int, int], capacity: int, steps: int = 20_000) -> list[Filling]:
    """As few sequences as found for so many pieces of each length: bin completion.

    The best-fit packing is the first incumbent. The search then fills the sequence of the
    longest piece left with each undominated completion in turn, repeats that filling while
    pieces last, and goes back where the waste so far rules out a packing with fewer sequences.
    It ends at the lower bound (total length over capacity), or after ``steps`` fillings.
    """
    best = best_fit(lengths, capacity)
    total = sum(size * count for size, count in lengths.items())
    count_all = lambda fillings: sum(count for count, _ in fillings)
    fewest = -(-total // capacity)
    left, done, waste = Counter(lengths), [], 0
    choices: list[list[dict[int, int]]] = []
    while count_all(best) > fewest and steps:
        steps -= 1
        spare = (count_all(best) - 1) * capacity - total - waste
        if left and len(choices) == len(done):
            longest = max(left)
            rest = dict(left)
            rest[longest] -= 1
            ways = completions({k: n for k, n in rest.items() if n}, capacity - longest, max(spare, -1))
            choices.append([way | {longest: way.get(longest, 0) + 1} for way in reversed(ways)])
        elif not left:
            best = list(done)
        if len(choices) > len(done) and choices[-1]:
            way = choices[-1].pop()
            lost = capacity - sum(size * n for size, n in way.items())
            times = min(left[size] // n for size, n in way.items())
            times = max(1, min(times, spare // lost)) if lost else times
            done.append((times, way))
            waste += times * lost
            left -= Counter({size: n * times for size, n in way.items()})
        else:
            if len(choices) > len(done):
                choices.pop()
            if not done:
                break
            times, way = done.pop()
            waste -= times * (capacity - sum(size * n for size, n in way.items()))
            left += Counter({size: n * times for size, n in way.items()})
    return best


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the piece's place in that sequence, gapless from 0.

    ``pieces`` has doc_id, piece and length (1 to ``capacity``); its other columns stay.
    Only the number of pieces of each length, at most ``capacity`` rows, reaches Spark's
    driver. Pieces of one length are numbered, and each number has its place in the plan.
    """
    pieces = stored(pieces, "pieces")
    lengths = {length: count for length, count in pieces.groupBy("length").count().collect()}
    places, taken, first = [], Counter(), 0
    for count, filling in fill_sequences(lengths, capacity):
        offset = 0
        for length, each in sorted(filling.items(), reverse=True):
            places.append((length, taken[length], count, first, offset))
            taken[length] += count * each
            offset += length * each
        first += count
    names = pieces.columns
    plan = np.array(sorted(places) or np.empty((0, 5)), np.int64).T
    key = plan[0] << 48 | plan[1]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(name).to_numpy() for name in ("length", "_number"))
            _, start, count, sequence, offset = plan[:, np.searchsorted(key, length << 48 | number, "right") - 1]
            row, turn = np.divmod(number - start, count)
            kept = [batch.column(name) for name in names]
            yield pa.record_batch([*kept, pa.array(sequence + turn), pa.array(offset + row * length)],
                                  [*names, "sequence_id", "offset"])

    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return numbered(pieces, "length", ["doc_id", "piece"], "_number").mapInArrow(each, schema)


def packed_digests(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Where each piece of each document lies, with a CRC-32 in place of its ids."""
    pieces = token_pieces(docs, tokenizer_path, end_id, capacity)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)
