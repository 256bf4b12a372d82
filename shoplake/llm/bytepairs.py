"""Byte-pair encoding and decoding of whole columns with numpy.

Texts are cut into pieces by character class. The distinct pieces of a chunk go into matrices by
length, one row a piece and one byte a cell. In each round every row finds its leftmost pair of
lowest rank, merges it and closes the gap; rows without a known pair are done. The pairs are looked
up in a hash table that is built once from the vocabulary.
"""

from __future__ import annotations

import heapq
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import ragged_index, text_chunks

SPACE, LETTER, NUMBER, OTHER = range(4)
#: Unicode's White_Space characters.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Endings that stay with their apostrophe when a piece starts there.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
NONE = np.iinfo(np.int32).max
#: Widths of the matrices. Longer pieces are merged one by one with a heap, by the same rule.
WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256)
ENCODE_BYTES = 1 << 18
#: Ids decoded at once. A longer single text is handled alone.
DECODE_IDS = 1 << 16


@cache
def character_classes() -> np.ndarray:
    """Class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], dtype=np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes and the position of each one's first byte."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at].astype(np.int32)
    points = lead.copy()
    padded = np.append(data, np.zeros(3, np.uint8)).astype(np.int32)
    for more, low, high in ((1, 0xC0, 0xE0), (2, 0xE0, 0xF0), (3, 0xF0, 0xF8)):
        own = np.flatnonzero((lead >= low) & (lead < high))
        value = lead[own] - low
        for k in range(1, more + 1):
            value = value << 6 | padded[at[own] + k] & 0x3F
        points[own] = value
    return points, at


def piece_starts(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """First byte of every piece of every text.

    A piece is a run of letters, of numbers, or of other characters, with one plain space before
    it if there is one; an apostrophe with one of ``ENDINGS``; or white space, of which the last
    character stands alone when something follows.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    points, at = code_points(data)
    n = len(points)
    first = np.zeros(n + 1, dtype=bool)  # where texts begin; the end counts too
    first[np.searchsorted(at, offsets)] = True
    kind = classes[points]
    before = np.append(np.uint8(255), kind[:-1])
    space = kind == SPACE
    start = (kind != before) | first[:n]
    last = space & ~first[1:] & ~np.append(space[1:], True)  # white space that something follows
    start |= last
    joined = np.append(False, (last & (points == 0x20))[:-1])  # the plain space before is part of the piece
    start &= ~joined
    quote = np.flatnonzero(start & (points == ord("'")))
    ends = np.append(np.flatnonzero(first), n)
    room = ends[np.searchsorted(ends, quote, side="right").clip(max=len(ends) - 1)] - quote
    for ending in ENDINGS:
        fits = quote[room > len(ending)]
        for k, letter in enumerate(ending, 1):
            fits = fits[points[fits + k] == ord(letter)]
        start[fits + 1] = False
        after = fits + 1 + len(ending)
        start[after[after < n]] = True
    return at[start]


class Merges:
    """A vocabulary: its tokens' bytes and a hash table from pairs of ids to the id they merge into."""

    def __init__(self, ranks: dict[bytes, int]):
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        pairs = [(ranks[t[:k]], ranks[t[k:]], r) for t, r in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        left, right, merged = np.array(pairs, dtype=np.int64).T
        self.mask = (1 << (4 * len(pairs)).bit_length()) - 1
        slot = self._slot(left, right)
        order = np.argsort(slot, kind="stable")
        slot, key = slot[order], (left << 32 | right)[order]
        depth = np.arange(len(slot)) - np.searchsorted(slot, slot)
        self.keys = np.full((depth.max() + 1, self.mask + 1), -1, dtype=np.int64)
        self.ids = np.full((depth.max() + 1, self.mask + 1), NONE, dtype=np.int32)
        self.keys[depth, slot], self.ids[depth, slot] = key, merged[order]

    def _slot(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = (left * 0x9E3779B1 + right * 0x85EBCA77) & 0x7FFFFFFFFFFFFFFF
        return (mixed >> 15 ^ mixed) & self.mask

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids that pairs merge into, which are also their ranks; ``NONE`` for unknown pairs."""
        left, right = left.astype(np.int64), right.astype(np.int64)
        slot, key = self._slot(left, right), left << 32 | right
        out = np.where(self.keys[0][slot] == key, self.ids[0][slot], NONE)
        for keys, ids in zip(self.keys[1:], self.ids[1:]):
            found = keys[slot] == key
            out[found] = ids[slot[found]]
        return out

    def merge_rows(self, rows: np.ndarray, sizes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Merge every row of byte ids until nothing is left to merge.

        ``rows`` is padded with -1 after ``sizes`` ids. Returns finished groups of (row numbers,
        padded ids, sizes).
        """
        number, done = np.arange(len(rows)), []
        rank = self.of(rows[:, :-1], rows[:, 1:])
        while len(rows):
            at = rank.argmin(1)
            live = rank[np.arange(len(rows)), at] != NONE
            if not live.all():
                done.append((number[~live], rows[~live], sizes[~live]))
                number, rows, sizes, rank, at = number[live], rows[live], sizes[live], rank[live], at[live]
                if not len(rows):
                    break
            n, width = rows.shape
            line = np.arange(n)
            rows[line, at] = rank[line, at]
            keep = np.ones((n, width), dtype=bool)
            keep[line, at + 1] = False
            rows = rows[keep].reshape(n, width - 1)
            if width == 2:
                done.append((number, rows, sizes - 1))
                break
            keep = np.ones((n, width - 1), dtype=bool)
            keep[line, at] = False
            rank = rank[keep].reshape(n, width - 2)
            sizes = sizes - 1
            left = np.flatnonzero(at > 0)
            rank[left, at[left] - 1] = self.of(rows[left, at[left] - 1], rows[left, at[left]])
            right = np.flatnonzero(at < width - 2)
            rank[right, at[right]] = self.of(rows[right, at[right]], rows[right, at[right] + 1])
        return done

    def merge_long(self, ids: list[int]) -> list[int]:
        """Merge one long piece with a heap of its pairs."""
        pairs = self.of(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(rank, k) for k, rank in enumerate(pairs) if rank != NONE]
        heapq.heapify(heap)
        pairs.append(NONE)
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        known = cache(lambda a, b: int(self.of(np.array([a]), np.array([b]))[0]))
        while heap:
            rank, k = heapq.heappop(heap)
            if pairs[k] != rank:
                continue
            gone = after[k]
            ids[k], pairs[gone], ids[gone] = rank, NONE, -1
            after[k] = after[gone]
            if after[k] < len(ids):
                before[after[k]] = k
            for left in (before[k], k):
                if left >= 0:
                    pairs[left] = known(ids[left], ids[after[left]]) if after[left] < len(ids) else NONE
                    if pairs[left] != NONE:
                        heapq.heappush(heap, (pairs[left], left))
        return [i for i in ids if i >= 0]

    def encode(self, data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after another, and where each text's ids begin."""
        starts = piece_starts(data, offsets, classes)
        sizes = np.diff(np.append(starts, len(data)))
        first, same = _distinct(data, starts, sizes)
        starts_of, sizes_of = starts[first], sizes[first]
        counts, pieces = np.zeros(len(first), dtype=np.int64), []
        least = 0
        for width in WIDTHS:
            own = np.flatnonzero((sizes_of > least) & (sizes_of <= width))
            least = width
            if not len(own):
                continue
            rows = np.full((len(own), max(width, 2)), -1, dtype=np.int32)
            inside = np.arange(rows.shape[1]) < sizes_of[own][:, None]
            rows[inside] = self.single[data[ragged_index(starts_of[own], sizes_of[own])]]
            for number, ids, n in self.merge_rows(rows, sizes_of[own]):
                counts[own[number]] = n
                pieces.append((own[number], ids[np.arange(ids.shape[1]) < n[:, None]]))
        for k in np.flatnonzero(sizes_of > WIDTHS[-1]).tolist():
            ids = self.merge_long(self.single[data[starts_of[k] : starts_of[k] + sizes_of[k]]].tolist())
            counts[k] = len(ids)
            pieces.append((np.array([k]), np.array(ids, dtype=np.int32)))
        begin = np.cumsum(counts) - counts
        flat = np.zeros(int(counts.sum()), dtype=np.int32)
        for own, ids in pieces:
            flat[ragged_index(begin[own], counts[own])] = ids
        per_piece = counts[same]
        ends = np.append(0, np.cumsum(per_piece))
        return flat[ragged_index(begin[same], per_piece)], ends[np.searchsorted(starts, offsets)]


def _distinct(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One position of every distinct piece, and which of them each piece equals (by 64-bit hash)."""
    if not len(starts):
        return starts, starts
    inside = np.arange(len(data)) - np.repeat(starts, sizes)
    power = np.full(int(sizes.max()), 0x9E3779B97F4A7C15, dtype=np.uint64)
    np.multiply.accumulate(power, out=power)
    mixed = (data.astype(np.uint64) + np.uint64(0x632BE59BD9B4E019)) * power[inside]
    mixed ^= mixed >> np.uint64(29)
    _, first, same = np.unique(np.add.reduceat(mixed * np.uint64(0xBF58476D1CE4E5B9), starts), return_index=True, return_inverse=True)
    return first, same


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of every whole text: doc_id, ids (array of int).

    ``ranks`` maps tokens to merge ranks, which are the ids, and must hold all single bytes. The
    strings of special tokens count as ordinary text. NULL and empty texts give no ids, and repeated rows are encoded each. Other
    columns are ignored.
    """
    tables = docs.sparkSession.sparkContext.broadcast((vars(Merges(ranks)), character_classes()))

    def encode(batches):
        state, classes = tables.value
        merges = Merges.__new__(Merges)
        vars(merges).update(state)
        for batch, data, offsets in text_chunks(batches, limit=ENCODE_BYTES):
            ids, begins = merges.encode(data, offsets, classes)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids, pa.int32()))], ["doc_id", "ids"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_ids(spark: SparkSession, ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that a column of token ids stands for. NULL arrays count as empty; ids must be known."""
    vocabulary = spark.sparkContext.broadcast([t for t, _ in sorted(ranks.items(), key=lambda x: x[1])])

    @F.arrow_udf("binary")
    def decode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sizes = np.array([len(t) for t in vocabulary.value])
        starts, tokens = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(vocabulary.value), dtype=np.uint8)
        for part in parts:
            flat = part.flatten().to_numpy(zero_copy_only=False)
            ends = np.append(0, np.cumsum(np.array(part.value_lengths().fill_null(0), dtype=np.int64)))
            out: list[bytes] = []
            while len(out) < len(part):
                first = len(out)
                last = max(int(np.searchsorted(ends, ends[first] + DECODE_IDS, side="right")) - 1, first + 1)
                own = flat[ends[first] : ends[last]]
                data = tokens[ragged_index(starts[own], sizes[own])].tobytes()
                cuts = np.append(0, np.cumsum(sizes[own]))[ends[first : last + 1] - ends[first]].tolist()
                out += [data[i:j] for i, j in zip(cuts, cuts[1:])]
            yield pa.array(out, pa.binary())

    return decode(ids)
