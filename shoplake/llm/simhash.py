"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint's bits are split into ``max_bits + 2`` blocks. Two fingerprints that differ in at
most ``max_bits`` bits agree on at least two whole blocks, so each distinct fingerprint is filed
once under every pair of blocks, and only fingerprints filed together are compared. Within a file
only the links that keep its groups joined leave the task, never all pairs.
"""

from __future__ import annotations

from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import cut_lineage, text_chunks
from shoplake.llm.components import connected_components, star_links

#: Fingerprints compared together in one task. A larger file is split and its parts are paired.
PART_ROWS = 4096


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of ``text``: the majority, bit by bit, of the XXH64 values (seed 42) of its shingles."""
    words = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0, *(len(w) + 1 for w in words)])
    n = max(1, len(words) - shingle_words + 1)
    ends = (starts[min(shingle_words, len(words)) :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts[:n].tolist(), ends)], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every whole text of ``docs``."""

    def signed(batches):
        for batch, data, offsets in text_chunks(batches):
            raw = data.tobytes()
            prints = [fingerprint(raw[i:j], shingle_words) for i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, dtype=np.uint64).view(np.int64))], ["doc_id", "fingerprint"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(signed, f"doc_id {kind}, fingerprint long")


def close_pairs(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs under the same key that differ in 1 to ``max_bits`` bits; keys are sorted."""
    first, second, step = [], [], 1
    left = np.arange(len(keys) - 1)
    while len(left):
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        differing = (prints[left] ^ prints[left + step]).view(np.uint64)  # a signed count would drop the sign
        near = left[np.bitwise_count(differing) <= max_bits]
        first.append(near)
        second.append(near + step)
        step += 1
    return np.concatenate(first or [left]), np.concatenate(second or [left])


def link_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_bits`` bits, directly or through others.

    ``prints`` has one distinct fingerprint a row. Every link returned is itself between members
    of one joined group.
    """
    blocks = max_bits + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    whole = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(blocks)]
    masks = [whole[i] | whole[j] for i, j in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    files = F.array(*[F.struct(F.lit(k).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(signed)])
    filed = prints.select("fingerprint", F.explode(files).alias("file")).select(F.xxhash64("file.pair", "file.bits").alias("file"), "fingerprint")
    # A file of more than PART_ROWS fingerprints becomes parts; each pair of parts meets in one place.
    large = filed.groupBy("file").count().where(F.col("count") > PART_ROWS)
    parts = F.coalesce(F.ceil(F.col("count") / PART_ROWS), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    placed = (
        filed.join(large, "file", "left")
        .select("file", "fingerprint", parts.alias("parts"))
        .select("file", "fingerprint", own.alias("own"), other.alias("other"))
        .select(F.xxhash64("file", F.least("own", "other"), F.greatest("own", "other")).alias("place"), "fingerprint")
    )

    def links(batches):
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                keys = np.concatenate([keys, batch.column(0).to_numpy()])
                values = np.concatenate([values, batch.column(1).to_numpy()])
            # The last key may go on in the next batch.
            whole = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole:
                i, j = close_pairs(keys[:whole], values[:whole], max_bits)
                a, b = star_links(values[i], values[j])
                keys, values = keys[whole:], values[whole:]
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return placed.repartition("place").sortWithinPartitions("place").mapInArrow(links, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked: doc_id, fingerprint, component_id.

    Fingerprints link when at most ``max_bits`` of their 64 bits differ. ``component_id`` is the
    smallest doc_id that links reach, the document's own included. Texts are read whole. A text
    with fewer than ``shingle_words`` words is one shingle; NULL text and text without words have
    fingerprint 0, which links like any other. Repeated rows stay repeated. Rows with NULL doc_id
    are kept and take the smallest id of their group, if it has one. Other columns are ignored.
    """
    printed = cut_lineage(fingerprints(docs, shingle_words))
    per_print = cut_lineage(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(link_fingerprints(per_print.select("fingerprint"), max_bits))
    grouped = per_print.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return printed.join(grouped.join(first, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
