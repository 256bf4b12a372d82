"""Drop lines that many documents share.

A first pass files every line's hash in two Bloom filters: one for hashes seen once, one for
hashes seen again. Only lines that the second filter may hold are shuffled, and their exact
document counts decide. A false positive of the filters costs a shuffled line, never a wrong drop.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import carried, cut_lineage

#: White space stripped from both ends of a line before it is compared.
SPACE = " \t\n\x0b\f\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BITS_PER_LINE = 8
#: The filters' size in bits grows with the number of lines between these bounds; the upper one is
#: 128 MB, the most that a task holds. With more lines the filters fill up and more lines shuffle.
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 30
SLICE_BYTES = 1 << 16


def line_key(line: Column) -> Column:
    """What makes two lines equal: no white space around them, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACE)), CAPITALS, SMALL)


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The two filter bits of each hash."""
    h = hashes.view(np.uint64)
    return np.stack([h % np.uint64(bits), (h >> np.uint64(32)) * np.uint64(0x9E3779B1) % np.uint64(bits)]).astype(np.int64)


def _file(once: np.ndarray, twice: np.ndarray, hashes: np.ndarray) -> None:
    """Add hashes to the filter of those seen, and those seen before to the second filter."""
    values, counts = np.unique(hashes, return_counts=True)
    places = _places(values, len(once) * 8)
    byte, bit = places >> 3, (1 << (places & 7)).astype(np.uint8)
    again = ((once[byte] & bit) > 0).all(0) | (counts > 1)
    np.bitwise_or.at(once, byte.ravel(), bit.ravel())
    np.bitwise_or.at(twice, byte[:, again].ravel(), bit[:, again].ravel())


def repeat_filter(hashes: DataFrame, bits: int) -> np.ndarray:
    """Bloom filter of the values that the long column ``hashes`` may hold more than once."""

    def partial(batches):
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            _file(once, twice, batch.column(0).to_numpy())
        for k in np.flatnonzero(once.reshape(-1, SLICE_BYTES).any(1)).tolist():
            part = slice(k * SLICE_BYTES, (k + 1) * SLICE_BYTES)
            yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "once": [once[part].tobytes()], "twice": [twice[part].tobytes()]})

    def merged(batches):
        # Bits seen once by two tasks count as seen twice. That may add bits, never miss one.
        current, once, twice = None, None, None
        for batch in chain(batches, [None]):
            rows = zip(*(c.to_pylist() for c in batch.columns)) if batch is not None else [(None, b"", b"")]
            for k, seen, again in rows:
                seen, again = np.frombuffer(seen, np.uint8), np.frombuffer(again, np.uint8)
                if k != current:
                    if current is not None:
                        yield pa.RecordBatch.from_pydict({"slice": pa.array([current], pa.int32()), "twice": [twice.tobytes()]})
                    current, once, twice = k, seen.copy(), again.copy()
                else:
                    twice |= again | (once & seen)
                    once |= seen

    slices = (
        hashes.mapInArrow(partial, "slice int, once binary, twice binary")
        .repartition("slice")
        .sortWithinPartitions("slice")
        .mapInArrow(merged, "slice int, twice binary")
    )
    out = np.zeros((bits // 8 // SLICE_BYTES, SLICE_BYTES), np.uint8)
    for r in slices.toLocalIterator():
        out[r["slice"]] = np.frombuffer(r["twice"], np.uint8)
    return out.ravel()


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1, carry: Sequence[str] = ()) -> DataFrame:
    """``docs`` without the lines that at least ``min_documents`` of them share.

    Texts split at line feeds. Lines are equal when ``line_key`` is, keys shorter than
    ``min_length`` code points are never dropped, and a shared line goes everywhere it occurs. The
    other lines stay as they are, joined by line feeds. Every input row is one document, repeated
    rows included. Returns doc_id, text (what stays), n_lines (before dropping) and n_dropped. NULL
    or empty text is one empty line. Columns named in ``carry`` come along in a struct ``carried``;
    other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("row_key"), *carried(carry))
    lines = F.split("text", "\n", -1)
    # Equal keys have equal hashes; the reverse is left to the exact count.
    hashes = F.transform(lines, lambda line: F.xxhash64(F.lower(F.btrim(line, F.lit(SPACE)))))
    filed = cut_lineage(rows.select(F.array_distinct(hashes).alias("hashes")))
    total = filed.agg(F.sum(F.size("hashes"))).first()[0] or 1
    bits = min(max(1 << int(total * BITS_PER_LINE - 1).bit_length(), LEAST_BITS), MOST_BITS)
    repeated = spark.sparkContext.broadcast(repeat_filter(filed.select(F.explode("hashes").alias("hash")), bits))

    @F.arrow_udf("array<boolean>")
    def maybe_repeated(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            places = _places(part.flatten().to_numpy(), len(repeated.value) * 8)
            flags = ((repeated.value[places >> 3] >> (places & 7).astype(np.uint8)) & 1).all(0)
            ends = np.append(0, np.cumsum(np.array(part.value_lengths(), dtype=np.int64)))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flags.astype(bool)))

    marked = rows.select("row_key", F.zip_with(lines, maybe_repeated(hashes), lambda line, again: F.when(again, line)).alias("lines"))
    keys = F.array_distinct(F.transform(F.array_compact("lines"), line_key))
    suspects = marked.select("row_key", F.explode(F.filter(keys, lambda k: F.char_length(k) >= min_length)).alias("key"))
    shared = suspects.groupBy("key").count().where(F.col("count") >= min_documents).select("key")
    # A line may stand in a third of all documents, so both sides are dealt out by line and salt.
    salts = 32
    found = suspects.withColumn("salt", F.pmod("row_key", F.lit(salts)).cast("int")).join(
        shared.select("key", F.explode(F.array(*map(F.lit, range(salts)))).alias("salt")), ["key", "salt"]
    )
    gone = cut_lineage(found.groupBy("row_key").agg(F.collect_set("key").alias("gone")))

    @F.pandas_udf("text string, n_dropped long")
    def without(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        out = []
        for text, keys in zip(texts, gone):
            if keys is None:
                out.append((text, 0))
                continue
            dropped, parts = {k.encode() for k in keys}, text.encode().split(b"\n")
            kept = [x for x in parts if x.strip(SPACE.encode()).lower() not in dropped]
            out.append((b"\n".join(kept).decode(), len(parts) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_dropped"])

    along = ["carried"] if carry else []
    return (
        rows.join(gone, "row_key", "left")
        .select("doc_id", F.size(lines).cast("long").alias("n_lines"), without("text", "gone").alias("left"), *along)
        .select("doc_id", "left.text", "n_lines", "left.n_dropped", *along)
    )
