"""Point-in-time (as-of) join: attach to each row the latest state at or before its time.

Spark has no as-of join, and a range join on (key, time interval) would put
all rows of a hot key against all of its history in one task. Instead:

1. Rows of both sides get a time bucket (one hour by default).
2. For every (key, bucket) that holds left rows, the state carried in from
   earlier buckets is the last right row of the newest earlier bucket that
   has right rows. It comes from a window over per-bucket summaries,
   partitioned by key; a key has at most one summary per bucket and side,
   so that window stays small however many rows the key has.
3. Left rows, right rows of the same bucket and the carried-in state are
   unioned and ordered by time inside (key, bucket); the state of a left row
   is the last right row at or before it (``last`` ignoring NULLs). Right
   rows sort before left rows of the same time, so equal times match.

Each step is a built-in window or aggregate; nothing leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 60 * 60 * 1000


def _bucket(ts: str, bucket_ms: int):
    c = F.col(ts)
    return F.call_function("div", c - F.pmod(c, F.lit(bucket_ms)), F.lit(bucket_ms))


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts: str,
    right_ts: str,
    value_cols: Sequence[str],
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """For each left row with a key and a time, the right row with the same key and the latest time at or before it.

    ``right`` must hold at most one row per (key, right_ts). Adds
    ``value_cols`` and ``right_ts`` (renamed ``<right_ts>_asof``) to the left
    columns; all NULL when no right row qualifies. Left rows with a NULL key
    or time are dropped.
    """
    value_cols = list(value_cols)
    state_fields = [F.col(right_ts).alias("_t"), *[F.col(c) for c in value_cols]]
    left_cols = left.columns

    lrows = left.where(F.col(key).isNotNull() & F.col(left_ts).isNotNull()).withColumn("_b", _bucket(left_ts, bucket_ms))
    rrows = (
        right.where(F.col(key).isNotNull() & F.col(right_ts).isNotNull())
        .withColumn("_b", _bucket(right_ts, bucket_ms))
        .select(key, "_b", F.col(right_ts).alias("_at"), F.struct(*state_fields).alias("_state"))
    )

    # Last state of every (key, bucket) that has right rows.
    last_in_bucket = rrows.groupBy(key, "_b").agg(F.max(F.struct("_at", "_state")).alias("_last")).select(
        key, "_b", F.lit(1).alias("_kind"), F.col("_last._state").alias("_state")
    )
    # A bucket asking for its carried-in state sorts before that bucket's own last state.
    wanted = lrows.select(key, "_b").distinct().select(key, "_b", F.lit(0).alias("_kind"), F.lit(None).alias("_state"))
    wanted = wanted.withColumn("_state", F.col("_state").cast(last_in_bucket.schema["_state"].dataType))
    w_key = Window.partitionBy(key).orderBy("_b", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = (
        last_in_bucket.unionByName(wanted)
        .withColumn("_carry", F.last("_state", ignorenulls=True).over(w_key))
        .where((F.col("_kind") == 0) & F.col("_carry").isNotNull())
        .select(key, "_b", F.lit(None).cast("long").alias("_at"), F.col("_carry").alias("_state"), F.lit(0).alias("_kind"))
    )

    lside = lrows.select(
        *[F.col(c) for c in left_cols],
        "_b",
        F.col(left_ts).cast("long").alias("_at"),
        F.lit(None).cast(last_in_bucket.schema["_state"].dataType).alias("_state"),
        F.lit(1).alias("_kind"),
    )
    if key not in left_cols:
        raise ValueError(f"left side lacks key {key}")
    rside = rrows.withColumn("_kind", F.lit(0))
    # Carried-in state sorts first (NULL time), right rows before left rows at equal times.
    merged = lside.unionByName(rside, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    w = (
        Window.partitionBy(key, "_b")
        .orderBy(F.col("_at").asc_nulls_first(), "_kind")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    resolved = merged.withColumn("_found", F.last("_state", ignorenulls=True).over(w)).where(F.col("_kind") == 1)
    return resolved.select(
        *[F.col(c) for c in left_cols],
        *[F.col(f"_found.{c}").alias(c) for c in value_cols],
        F.col("_found._t").alias(f"{right_ts}_asof"),
    )
