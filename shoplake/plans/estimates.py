"""Queries that answer with estimates or samples instead of exact scans of every group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import epoch_ms_to_date
from shoplake.operators import sketches
from shoplake.sources import item_properties, read_lake, run_dir, shop_events

VIEW_QUANTILES = (0.5, 0.9, 0.99, 0.999)
HEAVY_HITTER_SHARE = 0.01
SAMPLE_FRACTIONS = {"view": 0.01, "addtocart": 0.1, "transaction": 1.0}
SAMPLE_SEED = 42


def approx_distinct_visitors_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct viewers per item."""
    rows = shop_events(spark, data_dir).where(
        (F.col("event") == "view") & F.col("itemid").isNotNull() & F.col("visitorid").isNotNull()
    )
    return rows.groupBy("itemid").agg(sketches.small_approx_distinct("visitorid").alias("viewers_est"))


def approx_daily_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per UTC day."""
    rows = shop_events(spark, data_dir).where(F.col("visitorid").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy(epoch_ms_to_date("timestamp").alias("event_date")).agg(
        # One sketch a day costs little, so it can afford a smaller error than those per item.
        sketches.approx_distinct("visitorid", 0.005).alias("visitors_est")
    )


def approx_property_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct value texts per property name."""
    rows = item_properties(spark, data_dir).where(F.col("property").isNotNull() & F.col("value").isNotNull())
    return rows.groupBy("property").agg(sketches.approx_distinct("value").alias("values_est"))


def approx_view_count_quantiles(spark: SparkSession, data_dir: str, quantiles=VIEW_QUANTILES) -> DataFrame:
    """Approximate quantiles of per-item view counts."""
    views = (
        shop_events(spark, data_dir)
        .where((F.col("event") == "view") & F.col("itemid").isNotNull())
        .groupBy("itemid")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    return sketches.approx_quantiles(views, "views", quantiles)


def heavy_hitter_items(spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Items drawing at least ``share`` of all event rows, with their row counts.

    Per-item counts are combined map-side, so a hot item costs one partial
    row per task; the total is a single scalar.
    """
    rows = shop_events(spark, data_dir).where(F.col("itemid").isNotNull())
    counts = rows.groupBy("itemid").agg(F.count(F.lit(1)).alias("rows_est"))
    total = rows.count()
    return sketches.heavy_hitters(counts, "rows_est", total, share)


HEAVY_HITTER_ITEMS_SQL = f"""
SELECT itemid, count(*) AS rows_est FROM shop_events WHERE itemid IS NOT NULL GROUP BY 1
HAVING count(*) >= {HEAVY_HITTER_SHARE} * (SELECT count(*) FROM shop_events WHERE itemid IS NOT NULL)
"""


def stratified_event_sample(spark: SparkSession, data_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """Events sampled per exact label: views 1%, cart additions 10%, every purchase."""
    rows = sketches.stratified_sample(shop_events(spark, data_dir), "event", SAMPLE_FRACTIONS, seed)
    return rows.select("timestamp", "visitorid", "event", "itemid", "transactionid")


def rolling_monthly_visitors(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Estimated distinct visitors of each UTC day and the 27 days before it, from stored daily sketches."""
    path = f"{run_dir(spark, 'daily-visitors')}/sketches"
    sketches.update_daily_visitors(shop_events(spark, data_dir), path)
    return sketches.trailing_visitors(read_lake(spark, path), days)
