"""Vectors packed into rows of matrices, so that Spark deals out blocks and numpy multiplies them."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of a group that are joined in one task. A larger group is split and its parts are paired.
PART_BLOCKS = 16
BLOCK = "group long, low double, high double, size int, ids binary, extra binary, matrix binary"


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """List values as the rows of a matrix, padded with zeros to ``width``."""
    sizes = np.array(column.value_lengths(), dtype=np.int64)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def blocks(rows: DataFrame, most: int) -> DataFrame:
    """Pack rows of (group, key, id, extra, vector) into blocks of one group and neighbouring keys.

    ``vector`` is binary (64-bit floats); a block has at most ``most`` of them, the range of their
    keys, their ids and their ``extra`` numbers. Ranges of (group, key, id) are dealt to tasks, so
    neither a large group nor equal keys meet in one task.
    """

    def pack(batches):
        held: list[tuple] = []
        for row in chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) if b is not None else [None] for b in chain(batches, [None])):
            if held and (row is None or row[0] != held[0][0] or len(held) == most):
                group, keys, ids, extra, data = zip(*held)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([group[0]], pa.int64()),
                        pa.array([keys[0]], pa.float64()),
                        pa.array([keys[-1]], pa.float64()),
                        pa.array([len(ids)], pa.int32()),
                        pa.array([np.array(ids, dtype=np.int64).tobytes()], pa.binary()),
                        pa.array([np.array(extra, dtype=np.float64).tobytes()], pa.binary()),
                        pa.array([b"".join(data)], pa.binary()),
                    ],
                    ["group", "low", "high", "size", "ids", "extra", "matrix"],
                )
                held = []
            if row is not None:
                held.append(row)

    order = ["group", "key", "id"]
    return rows.select("group", "key", "id", "extra", "vector").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, BLOCK)


def block_pairs(packed: DataFrame) -> DataFrame:
    """All ordered pairs of blocks of one group, each block with itself included: left, right."""
    large = packed.groupBy("group").count().where(F.col("count") > PART_BLOCKS)
    parts = F.coalesce(F.ceil(F.col("count") / PART_BLOCKS), F.lit(1)).cast("int").alias("parts")
    dealt = packed.join(large, "group", "left").select("group", parts, F.struct(*[packed[c] for c in packed.columns]).alias("block"))
    own = F.pmod(F.xxhash64("block.ids"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    # Each side is copied once for each part of the other side, so every task holds two parts.
    left = dealt.select("group", own.alias("part"), other.alias("with"), F.col("block").alias("left"))
    right = dealt.select("group", other.alias("part"), own.alias("with"), F.col("block").alias("right"))
    return left.join(right, ["group", "part", "with"]).select("left", "right")
