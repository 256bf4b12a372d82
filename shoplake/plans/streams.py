"""Streaming queries over a data folder: the feed table is read as a stream of arriving files.

Each run drains everything available (``availableNow``) into sinks and
checkpoints under its own folder of the session's shared checkpoint folder,
then returns what the sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans.facts import CURRENT_PROPERTIES_SQL
from shoplake.plans.lake_jobs import INGEST_EVENTS_SQL
from shoplake.sources import read_lake, run_dir, write_lake
from shoplake.streaming import jobs


def _table(data_dir: str, name: str) -> str:
    """A pattern that only the table's own path matches, be it one file or a folder of part files."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.feed_stream(spark, _table(data_dir, "shop_events"), jobs.RAW_EVENTS)


def _props(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.feed_stream(spark, _table(data_dir, "item_properties"), jobs.RAW_PROPERTIES)


def streaming_events_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event feed continuously into the lake events table."""
    root = run_dir(spark, "stream-ingest")
    jobs.ingest_events_stream(_events(spark, data_dir), f"{root}/events", f"{root}/checkpoint").awaitTermination()
    return read_lake(spark, f"{root}/events")


STREAMING_EVENTS_INGEST_SQL = INGEST_EVENTS_SQL


def streaming_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exactly repeated event rows from the stream before they reach the lake."""
    root = run_dir(spark, "stream-dedup")
    jobs.dedup_events_stream(_events(spark, data_dir), f"{root}/events", f"{root}/checkpoint").awaitTermination()
    return read_lake(spark, f"{root}/events")


STREAMING_EVENT_DEDUP_SQL = "SELECT DISTINCT timestamp, visitorid, event, itemid, transactionid FROM shop_events"


def streaming_item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-item view, cart and purchase counts kept current while events stream in."""
    root = run_dir(spark, "stream-funnel")
    jobs.item_funnel_stream(_events(spark, data_dir), f"{root}/counts", f"{root}/checkpoint").awaitTermination()
    return jobs.fold_partials(spark, f"{root}/counts", jobs.merge_funnel_partials)


STREAMING_ITEM_FUNNEL_SQL = """
SELECT itemid,
  count(*) FILTER (WHERE event = 'view') AS views,
  count(*) FILTER (WHERE event = 'addtocart') AS added_to_cart,
  count(*) FILTER (WHERE event = 'transaction') AS purchased
FROM shop_events WHERE itemid IS NOT NULL GROUP BY itemid
"""


def streaming_hourly_item_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per item and event-time hour, computed while events stream in."""
    root = run_dir(spark, "stream-hourly")
    jobs.hourly_item_views_stream(_events(spark, data_dir), f"{root}/views", f"{root}/checkpoint").awaitTermination()
    return jobs.fold_partials(spark, f"{root}/views", jobs.merge_hourly_partials)


STREAMING_HOURLY_ITEM_VIEWS_SQL = """
SELECT itemid, make_timestamp(((timestamp // 1000) - (timestamp // 1000) % 3600) * 1000000) AS window_start,
  count(*) AS views
FROM shop_events WHERE event = 'view' AND itemid IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2
"""


def streaming_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor visits with a 30-minute inactivity gap, computed while events stream in."""
    root = run_dir(spark, "stream-sessions")
    jobs.session_windows_stream(_events(spark, data_dir), f"{root}/activity", f"{root}/checkpoint").awaitTermination()
    write_lake(jobs.visits_of(jobs.fold_partials(spark, f"{root}/activity", jobs.merge_activity)), f"{root}/visits")
    return read_lake(spark, f"{root}/visits")


STREAMING_SESSION_WINDOWS_SQL = """
WITH r AS (SELECT visitorid, timestamp FROM shop_events WHERE visitorid IS NOT NULL AND timestamp IS NOT NULL),
l AS (SELECT *, lag(timestamp) OVER (PARTITION BY visitorid ORDER BY timestamp) AS p FROM r),
s AS (SELECT *, sum(CASE WHEN p IS NULL OR timestamp - p > 1800000 THEN 1 ELSE 0 END)
  OVER (PARTITION BY visitorid ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM l)
SELECT visitorid, min(timestamp) AS start_ms, max(timestamp) AS end_ms, count(*) AS events FROM s GROUP BY visitorid, sn
"""


def streaming_current_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's current property values maintained while property rows stream in."""
    root = run_dir(spark, "stream-properties")
    jobs.current_properties_stream(_props(spark, data_dir), f"{root}/current", f"{root}/checkpoint").awaitTermination()
    return jobs.fold_partials(spark, f"{root}/current", jobs.merge_property_partials)


STREAMING_CURRENT_PROPERTIES_SQL = CURRENT_PROPERTIES_SQL


def streaming_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart additions that no purchase of the item followed within a day, found while events stream in."""
    root = run_dir(spark, "stream-carts")
    jobs.abandoned_carts_stream(_events(spark, data_dir), f"{root}/carts", f"{root}/checkpoint").awaitTermination()
    write_lake(jobs.abandoned_carts(jobs.fold_partials(spark, f"{root}/carts", jobs.merge_cart_partials)), f"{root}/abandoned")
    return read_lake(spark, f"{root}/abandoned")


STREAMING_ABANDONED_CARTS_SQL = """
WITH r AS (SELECT DISTINCT visitorid, itemid, timestamp AS ts, event FROM shop_events
  WHERE visitorid IS NOT NULL AND itemid IS NOT NULL AND timestamp IS NOT NULL)
SELECT visitorid, itemid, ts AS carted_at FROM r c
WHERE event = 'addtocart' AND ts + 86400000 < (SELECT max(ts) FROM r)
  AND NOT EXISTS (SELECT 1 FROM r b WHERE b.event = 'transaction' AND b.visitorid = c.visitorid AND b.itemid = c.itemid
    AND b.ts BETWEEN c.ts AND c.ts + 86400000)
"""
