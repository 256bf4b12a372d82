"""Exact search for the highest inner products with a pivot-distance index.

With one more component that gives all vectors the same length, the highest inner product is the
smallest distance. Every vector is filed under its nearest pivot by its distance to it. A query
first looks at the ring around each pivot where it lies itself; the results bound how far its
answers can be. By the triangle inequality only rings within that bound can hold better ones, and
just these are opened.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.common import cut_lineage
from shoplake.llm.vectors import blocks, matrix

#: Pivots are picked from a sample of this many vectors; the index itself holds every vector.
SAMPLE, PIVOTS = 2000, 24
INDEX_ROWS, QUERY_ROWS = 256, 64
#: Index blocks of one pivot that are searched together. A pivot with more is split into parts.
PART_BLOCKS = 64


def _pivots(sample: np.ndarray) -> np.ndarray:
    """Vectors far from one another: each is the farthest from those before it."""
    chosen = [0]
    nearest = ((sample - sample[0]) ** 2).sum(1)
    while len(chosen) < min(PIVOTS, len(sample)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(1))
    return sample[chosen]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product with each query.

    Both tables have vec_id (long) and vector (array of long, no NULL inside). Rows without an id
    take no part; rows that repeat an id are candidates each, so an id may be listed more than once. Returns
    query_id, rank (from 1), vec_id and score. A query's own id is no candidate; ties go to smaller
    ids; with fewer than ``k`` candidates all are returned. Shorter vectors count as padded with
    zeros. Inner products must stay below 2**53.
    """
    spark = vectors.sparkSession
    vectors, queries = (t.where(F.col("vec_id").isNotNull()) for t in (vectors, queries))
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    width, reach = vectors.unionAll(queries).agg(F.max(F.size("vector")), F.max(squares)).first()
    width, reach = max(width or 0, 1), reach or 0.0
    share = min(1.0, SAMPLE / max(vectors.count(), 1))
    drawn = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < max(share, 1e-6) * 1_000_000).select("vector").toArrow()

    def lengthened(rows: np.ndarray) -> np.ndarray:
        return np.column_stack([rows, np.sqrt(np.maximum(reach - (rows**2).sum(1), 0))])

    sample = lengthened(matrix(drawn.column(0).combine_chunks(), width)) if drawn.num_rows else np.zeros((1, width + 1))
    pivots = spark.sparkContext.broadcast(_pivots(sample))

    def distances(rows: np.ndarray, query: bool) -> np.ndarray:
        longer = np.column_stack([rows, np.zeros(len(rows))]) if query else lengthened(rows)
        square = (longer**2).sum(1)[:, None] + (pivots.value**2).sum(1) - 2 * longer @ pivots.value.T
        return np.sqrt(np.maximum(square, 0))

    def filed(query: bool):
        def file(batches):
            for batch in batches:
                rows = matrix(batch.column(1), width)
                far = distances(rows, query)
                nearest = far.argmin(1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(nearest, pa.int64()),
                        pa.array(far[np.arange(len(rows)), nearest], pa.float64()),
                        batch.column(0),
                        batch.column(2),
                        pa.array([r.tobytes() for r in rows], pa.binary()),
                    ],
                    ["group", "key", "id", "extra", "vector"],
                )

        return file

    shape = "group long, key double, id long, extra double, vector binary"
    index = cut_lineage(blocks(vectors.select("vec_id", "vector", F.lit(0.0).alias("extra")).mapInArrow(filed(False), shape), INDEX_ROWS))
    # One pivot may hold most vectors. Its blocks are dealt to parts, and queries go to each of them.
    held = dict(index.groupBy("group").count().collect())  # a row for each pivot
    parts = F.array(*[F.lit(-(-held.get(k, 1) // PART_BLOCKS)) for k in range(len(pivots.value))])
    index = index.withColumn("part", F.pmod(F.xxhash64("ids"), parts[F.col("group").cast("int")]))

    def asked(least: DataFrame) -> DataFrame:
        """Query blocks with, for every pivot, the distances at which answers above ``least`` can lie."""

        def rings(batches):
            for batch in batches:
                for size, ids, extra, data in zip(*(batch.column(c).to_pylist() for c in ("size", "ids", "extra", "matrix"))):
                    rows, least = np.frombuffer(data).reshape(size, width), np.frombuffer(extra)
                    far = distances(rows, True)
                    # Without a bound yet, only the ring where the query lies; a little more for rounding.
                    open_ = np.isnan(least)
                    room = np.sqrt(np.maximum((rows**2).sum(1) + reach - 2 * np.where(open_, 0, least), 0))
                    room = np.where(open_, 0, room) + 1e-6 * (1 + far.max())
                    n = far.shape[1]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.arange(n)),
                            pa.array((far - room[:, None]).min(0)),
                            pa.array((far + room[:, None]).max(0)),
                            *(pa.array([x] * n, pa.binary()) for x in (ids, extra, data)),
                        ],
                        ["pivot", "near", "far", "query_ids", "least", "queries"],
                    )

        rows = queries.join(least, "vec_id", "left").select("vec_id", "vector", "extra")
        packed = blocks(rows.mapInArrow(filed(True), shape), QUERY_ROWS)
        ringed = packed.mapInArrow(rings, "pivot long, near double, far double, query_ids binary, least binary, queries binary")
        return ringed.select("*", F.explode(F.sequence(F.lit(0), parts[F.col("pivot").cast("int")] - 1)).alias("searched"))

    def compare(batches):
        for batch in batches:
            for query_ids, least, q, ids, data in zip(*(c.to_pylist() for c in batch.columns)):
                query_ids, ids = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64)
                scores = np.frombuffer(q).reshape(-1, width) @ np.frombuffer(data).reshape(-1, width).T
                least = np.nan_to_num(np.frombuffer(least), nan=-np.inf)
                line, column = np.nonzero((scores >= least[:, None]) & (query_ids[:, None] != ids))
                found = scores[line, column]
                order = np.lexsort((ids[column], -found, line))
                line, column, found = line[order], column[order], found[order]
                best = np.arange(len(line)) - np.searchsorted(line, line) < k
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[line[best]]), pa.array(ids[column[best]]), pa.array(found[best].astype(np.int64))],
                    ["query_id", "vec_id", "score"],
                )

    def search(least: DataFrame) -> DataFrame:
        wanted = asked(least)
        same = (wanted["pivot"] == index["group"]) & (wanted["searched"] == index["part"])
        meets = same & (wanted["near"] <= index["high"]) & (wanted["far"] >= index["low"])
        pairs = wanted.join(index, meets).select("query_ids", "least", "queries", "ids", "matrix")
        found = pairs.mapInArrow(compare, "query_id long, vec_id long, score long")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    nothing = queries.select("vec_id", F.lit(float("nan")).alias("extra"))
    first = search(nothing).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("extra"))
    # A query that met fewer than k vectors has no bound: every ring is open to it.
    least = queries.select("vec_id").join(first, "vec_id", "left").select("vec_id", F.coalesce("extra", F.lit(-float(2**53))).alias("extra"))
    return search(cut_lineage(least)).select("query_id", "rank", "vec_id", "score")
