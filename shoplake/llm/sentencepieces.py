"""Encode text into SentencePiece ids that know which bytes of the text they stand for.

A text is first normalised: at each place the longest prefix that the model's compiled character
map holds is replaced, and every resulting character remembers where its source began. Neighbouring
symbols then merge in the order of the vocabulary's scores. Pieces are cut from the normalised text,
so the remembered places project each of them back to a span of the original bytes.
"""

from __future__ import annotations

import heapq
import re
import struct
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.bytepairs import ENCODE_BYTES, WIDTHS, Merges, code_points
from shoplake.llm.bytepairs import _distinct as distinct_ranges
from shoplake.llm.common import ragged_index, text_chunks

#: The character that stands for a space inside pieces.
MARK = "▁"
#: Kinds of pieces and the kind of model, as model files number them.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
PAIR_MERGES = 2
#: Words of up to this many characters merge by scanning all their pairs.
SHORT, NEVER = 64, float("inf")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of a serialised message's fields."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at, value, shift = at + 1, value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, message[at : at + size]
            at += size


def character_rules(compiled: bytes) -> dict[str, str]:
    """What each prefix of a compiled character map is replaced by.

    The map is a double-array trie of UTF-8 keys whose values point to zero-ended texts after it.
    """
    if not compiled:
        return {}
    size = struct.unpack_from("<I", compiled)[0]
    cells, texts = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64), compiled[4 + size :]
    labels = cells & (1 << 31 | 0xFF)
    moves = cells >> 10 << ((cells & 1 << 9) >> 6)
    rules, open_ = {}, [(int(moves[0]), b"")]
    letters = np.arange(1, 256)
    while open_:
        base, prefix = open_.pop()
        at = letters ^ base
        inside = at < len(cells)
        for letter in letters[inside][labels[at[inside]] == letters[inside]].tolist():
            cell, key = base ^ letter, prefix + bytes([letter])
            below = cell ^ int(moves[cell])
            if cells[cell] >> 8 & 1:
                start = int(cells[below]) & 0x7FFFFFFF
                rules[key.decode()] = texts[start : texts.index(b"\0", start)].decode()
            open_.append((below, key))
    return rules


class Normaliser:
    """How a model file prepares text: character rules, spaces, and a space before the text."""

    def __init__(self, model: bytes):
        normaliser = dict(_fields(dict(_fields(model)).get(3, b"")))
        self.prefixed, self.squeezed = bool(normaliser.get(3, 1)), bool(normaliser.get(4, 1))
        self.rules = character_rules(normaliser.get(2, b""))
        self.longest: dict[str, int] = {}  # longest rule by first character
        for key in self.rules:
            self.longest[key[0]] = max(self.longest.get(key[0], 0), len(key))

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """``text`` as the merges see it; where each of its characters, and its end, lies in ``text``."""
        if not text:
            return "", np.zeros(1, np.int64)
        if not self.rules and not self.squeezed:
            prefix = MARK if self.prefixed else ""
            return prefix + text.replace(" ", MARK), np.concatenate([np.zeros(len(prefix), np.int64), np.arange(len(text) + 1)])
        out: list[str] = []
        source: list[int] = []
        at, after_space = 0, self.squeezed
        while at < len(text):
            most = min(self.longest.get(text[at], 0), len(text) - at)
            size = next((n for n in range(most, 0, -1) if text[at : at + n] in self.rules), 0)
            new = self.rules[text[at : at + size]] if size else text[at]
            if after_space:
                new = new.lstrip(" ")
            if new:
                if not out and self.prefixed:
                    out.append(" ")
                    source.append(at)
                out.append(new)
                source += [at] * len(new)
                after_space = self.squeezed and new[-1] == " "
            at += size or 1
        plain = "".join(out)
        kept = plain.rstrip(" " + MARK) if self.squeezed else plain
        ends = source[len(kept)] if len(kept) < len(plain) else at
        return kept.replace(" ", MARK), np.array([*source[: len(kept)], ends], np.int64)


class Pieces(Normaliser):
    """A model file's vocabulary with its normaliser."""

    def __init__(self, model: bytes):
        super().__init__(model)
        parts: dict[int, list[bytes]] = {}
        for field, value in _fields(model):
            parts.setdefault(field, []).append(value)
        trainer, normaliser = (dict(_fields(parts.get(k, [b""])[0])) for k in (2, 3))
        entries = [dict(_fields(p)) for p in parts.get(1, [])]
        kinds = [e.get(3, NORMAL) for e in entries]
        self.names = [e[1].decode() for e in entries]
        if trainer.get(3) != PAIR_MERGES or trainer.get(24) or not normaliser.get(5, 1) or set(kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("only pair-merging models without user-defined or unused pieces are supported")
        scores = [struct.unpack("<f", e.get(2, bytes(4)))[0] for e in entries]
        self.order = {n: -s for n, s, k in zip(self.names, scores, kinds) if k == NORMAL}
        self.ids = {n: i for i, (n, k) in enumerate(zip(self.names, kinds)) if k == NORMAL}
        self.unknown = kinds.index(UNKNOWN) if UNKNOWN in kinds else 0
        self.bytes = {int(self.names[i][1:-1], 16): i for i, k in enumerate(kinds) if k == BYTE}
        self.begin, self.end = trainer.get(41, 1), trainer.get(42, 2)
        # Pieces are numbered by score, so that the number tells which pair merges first.
        ranked = sorted(self.order, key=self.order.get)
        numbers = {n.encode(): k for k, n in enumerate(ranked)}
        for byte in range(256):
            numbers.setdefault(bytes([byte]), len(numbers))
        self.merges = Merges(numbers)
        self.missing = len(numbers)
        self.number = {n: k for k, n in enumerate(ranked)}
        self.id_of = np.array([self.ids[n] for n in ranked] + [self.unknown] * (self.missing + 1 - len(ranked)), np.int64)
        self.length_of = np.array([len(n) for n in ranked] + [1] * (self.missing + 1 - len(ranked)), np.int64)
        self.symbol = np.full(sys.maxunicode + 1, self.missing, np.int32)
        for name in filter(lambda n: len(n) == 1, ranked):
            self.symbol[ord(name)] = self.number[name]
        self.byte_ids = np.array([self.bytes.get(b, self.unknown) for b in range(256)], np.int64)
        # No piece goes on after a word, and only runs of marks share a score: else words go one by one.
        self.apart = not any(MARK in n.lstrip(MARK) for n in ranked)
        worded = [self.order[n] for n in ranked if n.strip(MARK)]
        self.distinct = self.apart and len(set(worded)) == len(worded)
        surfaces = {UNKNOWN: lambda n: trainer.get(44, " ⁇ ".encode()), CONTROL: lambda n: b"", BYTE: lambda n: bytes([int(n[1:-1], 16)])}
        self.surfaces = [surfaces.get(k, lambda n: n.replace(MARK, " ").encode())(n) for n, k in zip(self.names, kinds)]

    def merged(self, word: str) -> list[str]:
        """The pieces that a word's characters merge into: best score first, then leftmost."""
        parts, order = list(word), self.order
        if len(parts) > SHORT:
            return self._merged_long(parts)
        scores = [order.get(a + b, NEVER) for a, b in pairwise(parts)]
        while scores and (best := min(scores)) != NEVER:
            k = scores.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del scores[k]
            if k:
                scores[k - 1] = order.get(parts[k - 1] + parts[k], NEVER)
            if k < len(scores):
                scores[k] = order.get(parts[k] + parts[k + 1], NEVER)
        return parts

    def _merged_long(self, parts: list[str]) -> list[str]:
        """The same for many characters, with an agenda of the pairs that may merge."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(self.order[a + b], k, 2) for k, (a, b) in enumerate(pairwise(parts)) if a + b in self.order]
        heapq.heapify(agenda)
        while agenda:
            _, k, size = heapq.heappop(agenda)
            gone = after[k]
            if gone == n or not parts[k] or len(parts[k]) + len(parts[gone]) != size:
                continue
            parts[k], parts[gone] = parts[k] + parts[gone], ""
            after[k] = after[gone]
            if after[k] < n:
                before[after[k]] = k
            for left in (before[k], k):
                if left >= 0 and after[left] < n:
                    pair = parts[left] + parts[after[left]]
                    if pair in self.order:
                        heapq.heappush(agenda, (self.order[pair], left, len(pair)))
        return [p for p in parts if p]

    def _numbers(self, points: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the pieces of all words one after another, and how many each word has."""
        first, same = distinct_ranges(points, starts, sizes)
        starts, sizes = starts[first], sizes[first]
        counts, found = np.zeros(len(first), np.int64), []
        second = np.append(points, 0)[starts + 1]
        single = (sizes <= WIDTHS[-1]) & ((sizes == 1) | (second != ord(MARK))) & self.distinct
        least = 0
        for width in WIDTHS:
            own = np.flatnonzero(single & (sizes > least) & (sizes <= width))
            least = width
            if len(own):
                rows = np.full((len(own), width), -1, np.int32)
                rows[np.arange(width) < sizes[own][:, None]] = self.symbol[points[ragged_index(starts[own], sizes[own])]]
                for line, numbers, n in self.merges.merge_rows(rows, sizes[own]):
                    counts[own[line]] = n
                    found.append((own[line], numbers[np.arange(numbers.shape[1]) < n[:, None]]))
        for k in np.flatnonzero(~single).tolist():
            word = "".join(map(chr, points[starts[k] : starts[k] + sizes[k]].tolist()))
            numbers = np.array([self.number.get(piece, self.missing) for piece in self.merged(word)])
            counts[k] = len(numbers)
            found.append((np.array([k]), numbers))
        begin = np.cumsum(counts) - counts
        flat = np.zeros(int(counts.sum()), np.int64)
        for own, numbers in found:
            flat[ragged_index(begin[own], counts[own])] = numbers
        return flat[ragged_index(begin[same], counts[same])], counts[same]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode many texts, given as UTF-8 bytes and where each begins, with begin and end marks.

        Returns all ids, the byte of its own text at which each id ends, and where each text's ids begin.
        """
        if self.rules or self.squeezed:
            raw, texts, places = data.tobytes(), [], []
            for i, j in pairwise(offsets.tolist()):
                plain, source = self.normalise(raw[i:j].decode())
                texts.append(plain)
                at = np.append(np.flatnonzero((data[i:j] & 0xC0) != 0x80), j - i)
                places.append(at[source])
            points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.int64)
            firsts = np.append(0, np.cumsum([len(t) for t in texts]))
            places = [p[:-1] for p in places], np.array([p[-1] for p in places], np.int64)
            at, last = np.concatenate(places[0]), places[1]
        else:
            points, at = code_points(data)
            points = np.where(points == 0x20, ord(MARK), points)
            firsts = np.searchsorted(at, offsets)
            at, last = at - np.repeat(offsets[:-1], np.diff(firsts)), np.diff(offsets)
            if self.prefixed:
                full = firsts[:-1][np.diff(firsts) > 0]
                points, at = np.insert(points, full, ord(MARK)), np.insert(at, full, 0)
                firsts = firsts + np.append(0, np.cumsum(np.diff(firsts) > 0))
        mark = points == ord(MARK)
        start = mark & ~np.append(False, mark[:-1])[: len(mark)] & self.apart
        start[firsts[:-1][np.diff(firsts) > 0]] = True
        starts = np.flatnonzero(start)
        numbers, _ = self._numbers(points, starts, np.diff(np.append(starts, len(points)))) if len(starts) else (np.zeros(0, np.int64), None)
        stops = np.cumsum(self.length_of[numbers])
        # A piece ends where the next character of its text begins.
        text = np.searchsorted(firsts, stops, side="left") - 1
        ends = np.where(stops == firsts[text + 1], last[text], np.append(at, 0)[stops]) if len(stops) else stops
        ids, begins = self.id_of[numbers], np.searchsorted(stops, firsts, side="right")
        odd = np.flatnonzero(numbers == self.missing)
        if len(odd) and self.bytes:
            # An unknown character is spelled out in bytes, of which the last covers it.
            spelled = [chr(c).encode() for c in points[stops[odd] - 1].tolist()]
            more = np.ones(len(ids), np.int64)
            more[odd] = [len(s) for s in spelled]
            before = np.append(0, np.cumsum(more))
            previous = np.where(np.isin(np.arange(len(ids)), begins), 0, np.append(0, ends[:-1])[: len(ends)])
            slots = ragged_index(before[odd], more[odd])
            ids, ends, previous = np.repeat(ids, more), np.repeat(ends, more), np.repeat(previous, more)
            ids[slots] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
            covered = np.setdiff1d(slots, before[odd + 1] - 1)
            ends[covered], begins = previous[covered], before[begins]
        outer = np.stack([begins[:-1], begins[1:]], 1).ravel()
        marks = np.tile([self.begin, self.end], len(last))
        ids = np.insert(ids, outer, marks)
        ends = np.insert(ends, outer, np.stack([np.zeros_like(last), last], 1).ravel())
        return ids, ends, begins + 2 * np.arange(len(begins))


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Piece ids of every whole text with their places: doc_id, ids, ends.

    ``model`` is the content of a model file. ``ids`` and ``ends`` hold unsigned 32-bit
    little-endian numbers, one for each piece, the begin and end marks included. A piece stands for
    the text's UTF-8 bytes from the end of the piece before it to its own end. NULL text counts as
    empty and has only the two marks. Repeated rows are encoded each. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches):
        pieces = Pieces(shared.value)
        for batch, data, offsets in text_chunks(batches, limit=ENCODE_BYTES):
            ids, ends, begins = pieces.encode(data, offsets)
            cuts = pa.py_buffer((4 * begins).astype(np.int64))
            columns = [pa.Array.from_buffers(pa.large_binary(), len(batch), [None, cuts, pa.py_buffer(x.astype("<u4"))]).cast(pa.binary()) for x in (ids, ends)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "ids", "ends"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary, ends binary")


def decode_pieces(spark: SparkSession, ids: Column, model: bytes) -> Column:
    """The text that a column of ids (as ``encode_pieces`` gives them) stands for; NULL stays NULL."""
    pieces = Pieces(model)
    opening = {i for i, n in enumerate(pieces.names) if n.startswith(MARK) and pieces.prefixed}
    silent = {i for i, s in enumerate(pieces.surfaces) if not s}
    shared = spark.sparkContext.broadcast((pieces.surfaces, opening, silent))

    @F.arrow_udf("string")
    def decode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        surfaces, opening, silent = shared.value
        for part in parts:
            out = []
            for row in part:
                if not row.is_valid:
                    out.append(None)
                    continue
                own = np.frombuffer(row.as_buffer(), "<u4").tolist()
                text = b"".join(map(surfaces.__getitem__, own))
                first = next((i for i in own if i not in silent), None)
                # The space that encoding put before the text goes again.
                out.append(text[first in opening :].decode(errors="replace"))
            yield pa.array(out, pa.string())

    return decode(ids)
