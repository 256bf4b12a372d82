"""Estimates with stated error: distinct counts, quantiles, heavy hitters and stratified samples.

Distinct counts use Spark's HyperLogLog++ aggregate, which merges per-task
sketches instead of shuffling every (group, value) pair; repeated values
never change a sketch. Quantiles use Spark's mergeable quantile summary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplake.functions import epoch_ms_to_date
from shoplake.sources.lake import overwrite_partitions
from shoplake.sources.workspace import stored

# Relative standard deviation of the distinct-count sketches. Errors beyond
# three to five standard deviations are vanishingly rare, which keeps every
# group within a few percent of the exact count.
DISTINCT_RSD = 0.01

# Accuracy of the quantile summary: rank error at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str, rsd: float = DISTINCT_RSD) -> Column:
    """Estimated number of distinct non-NULL values of ``col``."""
    return F.approx_count_distinct(col, rsd)


# Registers of a sketch that starts as a short list, as a power of two: a relative error of about 0.8% once it is full.
GROWING_SKETCH_BITS = 14


def small_approx_distinct(col: str) -> Column:
    """Like ``approx_distinct``, for very many groups: a group with few values has a sketch of a few bytes."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, GROWING_SKETCH_BITS))


def approx_quantiles(df: DataFrame, col: str, quantiles: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per requested quantile with an approximate value of ``col`` at that rank."""
    qs = [float(q) for q in quantiles]
    summary = df.agg(F.percentile_approx(col, qs, accuracy).alias("_v"))
    return summary.select(
        F.posexplode("_v").alias("_i", "_value")
    ).select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("quantile"), F.col("_value").alias(col))


def heavy_hitters(counts: DataFrame, count_col: str, total: int, share: float) -> DataFrame:
    """Keys whose count is at least ``share`` of ``total``."""
    return counts.where(F.col(count_col) >= F.lit(share * total))


def stratified_sample(df: DataFrame, col: str, fractions: Mapping[str, float], seed: int) -> DataFrame:
    """Keep each row independently with its stratum's fraction; other strata are never kept.

    ``df`` comes straight from files. The draw hashes the seed with each row's
    file and place in it, so one seed over the same files gives the same sample
    however Spark splits them.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    fraction = F.lit(0.0)
    for label, f in fractions.items():
        fraction = F.when(F.col(col) == F.lit(label), F.lit(float(f))).otherwise(fraction)
    return df.where(draw < fraction)


# Registers of a stored distinct-count sketch, as a power of two: 32 KB a sketch, with a relative error of about 0.6%.
STORED_SKETCH_BITS = 15


def update_daily_visitors(events: DataFrame, path: str) -> None:
    """Add the visitors of raw ``events`` to the table at ``path`` that keeps one sketch per UTC day.

    Only days with new rows are read and replaced. A sketch takes a visitor once however often they
    come, so adding the same events again changes nothing.
    """
    rows = events.where(F.col("visitorid").isNotNull() & F.col("timestamp").isNotNull())
    new = rows.groupBy(epoch_ms_to_date("timestamp").alias("event_date")).agg(
        F.hll_sketch_agg("visitorid", STORED_SKETCH_BITS).alias("visitors")
    )
    try:
        known = events.sparkSession.read.parquet(path).select("event_date", "visitors")
    except AnalysisException:  # the first delivery
        known = new.limit(0)
    new = stored(new)
    both = new.unionByName(known.join(new.select("event_date"), "event_date", "left_semi"))
    merged = both.groupBy("event_date").agg(F.hll_union_agg("visitors").alias("visitors"))
    # Stored before it is written, as the table itself is read here.
    overwrite_partitions(stored(merged), path, "event_date")


def trailing_visitors(daily: DataFrame, days: int) -> DataFrame:
    """Estimated distinct visitors of each day of ``daily`` and the ``days - 1`` dates before it: event_date, visitors_est."""
    later = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    spread = daily.select("event_date", "visitors", later.alias("_later")).select(F.date_add("event_date", F.col("_later")).alias("event_date"), "visitors")
    reached = spread.join(daily.select("event_date"), "event_date", "left_semi")
    return reached.groupBy("event_date").agg(F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitors_est"))
