"""Pack tokenised documents into fixed-length sequences with little padding.

Every document gives as many full sequences as it can; its remainder has to share one. Remainders
are counted by length class, and a cutting-stock program over that histogram chooses how classes
combine: a linear program mixes patterns, and a knapsack over its prices proposes better patterns
until none is left. The rounded pattern counts are then dealt to the documents by their rank within
their class. Only the histogram, whose size is fixed, ever reaches the driver.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.common import cut_lineage, text_chunks

#: How byte-level vocabularies of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 0
#: Ranks are taken within this many hashed parts of a class, so that no class lands in one task.
RANK_PARTS = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte pairs' merge ranks from a file of base64 tokens and ranks."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def token_pieces(docs: DataFrame, ranks_path: str, length: int = 1024) -> DataFrame:
    """Every document's token ids, cut at multiples of ``length``.

    Returns doc_id, start (ids before the piece), length, doc_tokens and ids (unsigned 32-bit
    little-endian). Each document ends with ``END_ID``; NULL and empty texts have nothing else.
    Special tokens' strings count as ordinary text. Repeated rows are cut each. Other columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(batches):
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})

        def ids_of(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text, disallowed_special=())
            except ValueError:  # over a million white-space characters in a row exhaust its pattern matcher
                alone = tiktoken.Encoding("piece", pat_str=r"(?s).+", mergeable_ranks=ranks.value, special_tokens={})
                return np.concatenate([alone.encode_to_numpy(m, disallowed_special=()) for m in regex.findall(SPLIT_PATTERN, text)])

        for batch, data, offsets in text_chunks(batches):
            rows, starts, lengths, totals, pieces = [], [], [], [], []
            raw = data.tobytes()
            for row, (i, j) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                ids = np.append(ids_of(raw[i:j].decode()), END_ID).astype("<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece))
                    totals.append(len(ids))
                    pieces.append(piece.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), *(pa.array(x, pa.int64()) for x in (starts, lengths, totals)), pa.array(pieces, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary")


def _best_pattern(prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each class (class k takes k + 1 units) to put together for the highest price."""
    worth, last = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=int)
    for room in range(1, capacity + 1):
        options = np.append(worth[room - 1], prices[:room] + worth[room - 1 :: -1][:room])
        last[room] = options.argmax()
        worth[room] = options[last[room]]
    pattern, room = np.zeros(len(prices)), capacity
    while room:
        k = last[room]
        pattern[k - 1] += k > 0
        room -= max(k, 1)
    return pattern


def cutting_patterns(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that together they hold exactly ``demand``.

    Class k of the histogram ``demand`` takes k + 1 of as many units as there are classes.
    """
    capacity = len(demand)
    classes = np.flatnonzero(demand)
    need = demand[classes].astype(float)
    # One pattern for each class to begin with: as many of its items as fit.
    basis = np.zeros((capacity, len(classes)))
    basis[classes, np.arange(len(classes))] = capacity // (classes + 1)
    inverse = np.diag(1 / basis[classes, np.arange(len(classes))])
    amount = inverse @ need
    for _ in range(100 * capacity):
        prices = np.zeros(capacity)
        prices[classes] = inverse.sum(0)
        pattern = _best_pattern(prices, capacity)
        if prices @ pattern <= 1 + 1e-7:
            break
        change = inverse @ pattern[classes]
        usable = np.flatnonzero(change > 1e-9)
        leaves = usable[(amount[usable] / change[usable]).argmin()]
        step = amount[leaves] / change[leaves]
        amount -= step * change
        amount[leaves] = step
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
        basis[:, leaves] = pattern
    chosen, left = [], demand.copy()
    for column, x in zip(basis.T.astype(int), amount):
        most = min((left[k] // column[k] for k in np.flatnonzero(column)), default=0)
        times = int(min(np.floor(x + 1e-6), most))
        if times > 0:
            chosen.append((column, times))
            left -= times * column
    # What rounding left over, a few items of each class, goes largest first where it fits.
    bins: list[tuple[np.ndarray, int]] = []
    rooms = np.zeros(0, dtype=int)
    for k in np.flatnonzero(left)[::-1]:
        for _ in range(int(left[k])):
            fits = np.flatnonzero(rooms > k)
            if len(fits):
                at = fits[rooms[fits].argmin()]
            else:
                at, rooms = len(bins), np.append(rooms, capacity)
                bins.append((np.zeros(capacity, dtype=int), 1))
            bins[at][0][k] += 1
            rooms[at] -= k + 1
    return chosen + bins


def pack(pieces: DataFrame, length: int = 1024, unit: int = 8) -> DataFrame:
    """Assign every row of ``pieces`` to a sequence of at most ``length`` tokens.

    ``pieces`` has doc_id, start and length (1 to ``length``). Its rows come back with sequence_id
    and offset, the tokens before the piece in its sequence. Offsets have no gaps; the rest of a
    sequence is padding. Lengths are classed in steps of ``unit`` tokens, which bounds the padding
    of a planned sequence to ``unit - 1`` tokens a piece. Repeated rows are packed separately.
    """
    spark = pieces.sparkSession
    pieces = cut_lineage(pieces)
    full = pieces.where(F.col("length") == length)
    hashed = F.pmod(F.xxhash64("doc_id", "start", "length"), F.lit(RANK_PARTS))
    rest = pieces.where(F.col("length") < length).select(
        "*", F.ceil((F.col("length")) / unit).cast("int").alias("_class"), hashed.cast("int").alias("_part")
    )
    classes = -(-length // unit)
    counts = np.zeros((classes, RANK_PARTS), dtype=np.int64)
    for r in rest.groupBy("_class", "_part").count().collect():
        counts[r["_class"] - 1, r["_part"]] = r["count"]

    slots, used, sequences = [], np.zeros(classes, dtype=np.int64), 0
    for pattern, times in cutting_patterns(counts.sum(1)):
        for k in np.flatnonzero(pattern):
            each = int(pattern[k])
            slots.append((int(k) + 1, int(used[k]), int(used[k]) + each * times, each, sequences))
            used[k] += each * times
        sequences += times
    before = np.cumsum(counts, axis=1) - counts
    firsts = [(k + 1, p, int(before[k, p])) for k, p in zip(*np.nonzero(counts))]
    # Both tables are bounded by the number of classes, not by the data.
    firsts = spark.createDataFrame([(int(a), int(b), c) for a, b, c in firsts], "_class int, _part int, _before long")
    slots = spark.createDataFrame(slots, "_class int, _from long, _to long, _each long, _sequence long")

    order = Window.partitionBy("_class", "_part").orderBy("doc_id", "start")
    ranked = rest.withColumn("_n", F.row_number().over(order)).join(F.broadcast(firsts), ["_class", "_part"])
    ranked = ranked.withColumn("_rank", F.col("_before") + F.col("_n") - 1)
    dealt = ranked.join(
        F.broadcast(slots.withColumnRenamed("_class", "_slot_class")),
        (F.col("_class") == F.col("_slot_class")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")),
    ).withColumn("sequence_id", F.col("_sequence") + F.expr("(_rank - _from) div _each"))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "_rank").rowsBetween(Window.unboundedPreceding, -1)
    shared = dealt.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0).cast("long")))
    alone = full.withColumns({"sequence_id": F.lit(sequences) + F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    columns = [*pieces.columns, "sequence_id", "offset"]
    return alone.select(columns).unionAll(shared.select(columns))
