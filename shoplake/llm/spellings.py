"""Group spelling variants: words one letter apart, each led to its far more frequent neighbour.

A single edit leaves either the first half of a word or its last half as it was. So every word is
filed under its first half, and backwards under its last half, and only words of one file are
compared. A file's words are sorted, and the edit distances of a word to all of them are worked out
letter by letter for whole ranges that share a prefix: neighbours in the list reuse the rows of the
edit matrix up to where they part. Only the three cells around the diagonal matter, and a range is
skipped once its prefix is more than one edit away.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.bytepairs import code_points
from shoplake.llm.common import cut_lineage, ragged_index
from shoplake.llm.lines import CAPITALS, SMALL

#: Letters of words: those of ASCII and Latin-1's upper half.
LETTERS = r"A-Za-zÀ-ÿ"
#: Words compared in one place. A larger file is split and its parts are paired.
PART_WORDS = 16384
#: Words scanned together, which bounds a task's memory, and words searched for at once.
SCANNED, SOUGHT = 65536, 8192
FAR = 2


def count_words(docs: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """Words of all whole texts with their number of occurrences: word, n.

    A word is a longest run of ``LETTERS`` with A-Z in lower case. NULL text has none; repeated rows
    count each. Words shorter than ``min_letters`` or rarer than ``min_count`` are left out.
    """
    text = F.translate("text", CAPITALS, SMALL)
    words = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    return docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _shared_starts(points: np.ndarray, starts: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Letters that each word shares with the one before it; -1 for the first of a place."""
    shared = np.where(np.append(-1, places[:-1])[: len(places)] == places, 0, -1)
    shared[:1] = -1
    open_, depth = np.flatnonzero(shared == 0), 0
    while len(open_):
        open_ = open_[np.minimum(sizes[open_], sizes[open_ - 1]) > depth]
        open_ = open_[points[starts[open_] + depth] == points[starts[open_ - 1] + depth]]
        depth += 1
        shared[open_] = depth
    return shared


def one_edit_apart(points: np.ndarray, starts: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ordered pairs of words of one place that a single inserted, deleted or replaced letter tells apart.

    Words are distinct within a place and sorted by (place, letters); ``points`` holds their letters.
    """
    n, shared = len(starts), _shared_starts(points, starts, sizes, places)
    points = np.append(points, -1)
    firsts = np.flatnonzero(shared < 0)
    left, right = [], []

    def letter(words: np.ndarray, at: int) -> np.ndarray:
        return points[np.where(sizes[words] > at, starts[words] + at, -1)] if at >= 0 else np.full(len(words), -1)

    for low in range(0, n, SOUGHT):
        sought = np.arange(low, min(low + SOUGHT, n))
        ranges = firsts[np.searchsorted(firsts, sought, side="right") - 1]
        # Distances of a range's prefix to the word's prefixes that are one shorter, as long and one longer.
        row = np.tile(np.array([[FAR], [0], [1]], np.int8), len(sought))
        depth = 0
        while len(sought):
            ends = np.append(np.flatnonzero(shared < depth), n)
            longer = np.flatnonzero((shared <= depth) & (sizes > depth))
            begin = np.searchsorted(longer, ranges)
            parts = np.searchsorted(longer, ends[np.searchsorted(ends, ranges, side="right")]) - begin
            row, sought = np.repeat(row, parts, axis=1), np.repeat(sought, parts)
            ranges = longer[ragged_index(begin, parts)]
            new = points[starts[ranges] + depth]
            same = [letter(sought, depth + k) == new for k in (-1, 0, 1)]
            shorter = np.minimum(row[1] + 1, row[0] + ~same[0])
            even = np.minimum(np.minimum(row[2], shorter) + 1, row[1] + ~same[1])
            row = np.minimum(np.stack([shorter, even, np.minimum(even + 1, row[2] + ~same[2])]), FAR).astype(np.int8)
            depth += 1
            near = row.min(0) < FAR
            row, sought, ranges = row[:, near], sought[near], ranges[near]
            beyond = sizes[sought] - depth
            done = np.flatnonzero((sizes[ranges] == depth) & (np.abs(beyond) <= 1))
            done = done[row[beyond[done] + 1, done] == 1]
            left.append(sought[done])
            right.append(ranges[done])
    return np.concatenate(left or [starts]), np.concatenate(right or [starts])


def _neighbours(batches) -> Iterator[pa.RecordBatch]:
    """For each word of each place, how many words are near it there, and the most frequent of them."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            if sum(b.num_rows for b in held) < SCANNED:
                continue
        if not held:
            continue
        table = pa.Table.from_batches(held).combine_chunks().to_batches()
        rows = table[0] if table else held[0]
        places = rows.column(0).to_numpy()
        # The last place may go on in the next batch.
        whole = len(places) if batch is None else int(np.searchsorted(places, places[-1]))
        held = [rows.slice(whole)] if whole < len(places) else []
        if whole:
            yield _near_words(rows.slice(0, whole))


def _near_words(rows: pa.RecordBatch) -> pa.RecordBatch:
    places, letters, n, half, back, part, pair = (rows.column(k) for k in range(7))
    text = pa.array(letters.cast(pa.large_binary()))
    raw = text.buffers()[2]
    cuts = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    points, at = code_points(np.frombuffer(raw, np.uint8)[cuts[0] : cuts[-1]])
    ends = np.searchsorted(at, cuts - cuts[0])
    starts, sizes = ends[:-1], np.diff(ends)
    n, half, part = n.to_numpy(), half.to_numpy(), part.to_numpy()
    back, pair = back.to_numpy(zero_copy_only=False), pair.to_numpy(zero_copy_only=False)
    a, b = one_edit_apart(points, starts, sizes, places.to_numpy())
    # A pair counts where its shorter word's half is filed, and where two parts meet only across them.
    good = (np.minimum(sizes[a], sizes[b]) // 2 == half[a]) & (~pair[a] | (part[a] != part[b]))
    a, b = a[good], b[good]
    # Backwards, it counts unless its first halves agree too: then it is found forwards.
    agree = back[a].copy()
    for k in range(int(half[a].max(initial=0))):
        on = np.flatnonzero(agree & (half[a] > k))
        agree[on] = points[ends[a[on] + 1] - 1 - k] == points[ends[b[on] + 1] - 1 - k]
    a, b = a[~agree], b[~agree]
    order = np.lexsort((-n[b], a))
    a, b = a[order], b[order]
    words, first, count = np.unique(a, return_index=True, return_counts=True)
    # All that are equally frequent go on; the count stays with the first.
    top = np.flatnonzero(n[b] == np.repeat(n[b[first]], count))
    counted = np.zeros(len(a), np.int64)
    counted[first] = count
    take = lambda rows: letters.take(pa.array(rows))
    return pa.RecordBatch.from_arrays(
        [take(a[top]), take(b[top]), pa.array(n[b[top]]), pa.array(counted[top]), pa.array(back[a[top]])], ["letters", "near", "near_count", "n_near", "back"]
    )


def near_words(words: DataFrame) -> DataFrame:
    """For every word with one a single edit away: word, n_near (how many), form and form_n.

    ``words`` has distinct ``word`` values (not NULL, two letters at least) and n. ``form`` is the
    most frequent near word, of equal ones the first by code points, and ``form_n`` its n.
    """
    size = F.char_length("word")
    halves = F.array_distinct(F.array(F.expr("char_length(word) div 2"), F.expr("(char_length(word) - 1) div 2")))
    ways = [F.struct(F.lit(back).alias("back"), letters.alias("letters")) for back, letters in ((False, F.col("word")), (True, F.reverse("word")))]
    filed = (
        words.select("n", F.explode(F.array(*ways)).alias("way"), halves.alias("halves"))
        .select("n", "way.*", F.explode("halves").alias("half"))
        .withColumn("file", F.xxhash64("back", "half", F.expr("substring(letters, 1, int(half))")))
    )
    large = filed.groupBy("file").count().where(F.col("count") > PART_WORDS)
    parts = F.coalesce(F.ceil(F.col("count") / PART_WORDS), F.lit(1)).cast("int")
    own, other = F.pmod(F.xxhash64("letters"), F.col("parts")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    # Each pair of parts, and each part with itself, meets in one place.
    placed = (
        filed.join(large, "file", "left")
        .withColumn("parts", parts)
        .select("*", own.alias("part"), other.alias("other"))
        .select(F.xxhash64("file", F.least("part", "other"), F.greatest("part", "other")).alias("place"), "letters", "n", F.col("half").cast("int"), "back", "part", (F.col("part") != F.col("other")).alias("pair"))
    )
    found = placed.repartition("place").sortWithinPartitions("place", "letters").mapInArrow(
        _neighbours, "letters string, near string, near_count long, n_near long, back boolean"
    )

    def forwards(letters: str) -> Column:
        return F.when(F.col("back"), F.reverse(letters)).otherwise(F.col(letters))

    best = F.min(F.struct(-F.col("near_count"), forwards("near").alias("form")))
    return found.groupBy(forwards("letters").alias("word")).agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.col1")).alias("form_n")
    )


def group_spellings(words: DataFrame, times: int = 10) -> DataFrame:
    """Lead every word to the spelling it varies: word, form, root, n, n_near, form_n.

    ``words`` comes from ``count_words``. A word's ``form`` is its most frequent near word (see
    ``near_words``), if that is at least ``times`` as frequent. ``root`` is where following the forms
    ends, the word itself if it has none. Words without a near word have ``n_near`` 0.
    """
    words = cut_lineage(words.select("word", "n"))
    kept = F.col("form_n") >= F.col("n") * times
    told = cut_lineage(
        words.join(near_words(words), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[F.when(kept, F.col(c)).alias(c) for c in ("form", "form_n")]
        )
    )
    # Each form is `times` as frequent as the one before, which bounds their number; every step doubles the reach.
    most, least = told.agg(F.max("n"), F.min("n")).first()
    reach = int(math.log((most or 1) / (least or 1), times)) + 1
    roots = told.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    for _ in range(reach.bit_length()):
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("later"))
        roots = cut_lineage(roots.join(after, "root", "left").select("word", F.coalesce("later", "root").alias("root")))
    return told.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
