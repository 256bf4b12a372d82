"""Queries that look at item state over time: as-of lookups, validity intervals, change logs and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import epoch_ms_to_date, lenient_int
from shoplake.operators import history
from shoplake.operators.asof import as_of_join
from shoplake.operators.conversions import lake_events, lake_properties
from shoplake.plans.sqltext import PROPS_CTE, date_of_ms, lenient
from shoplake.sources import category_tree, item_properties, overwrite_partitions, read_lake, run_dir, shop_events, write_lake


def property_states(props_raw: DataFrame, name: str, alias: str) -> DataFrame:
    """One row per (itemid, timestamp) of property ``name``: the smallest lenient integer of its values."""
    rows = props_raw.where(
        (F.col("property") == F.lit(name)) & F.col("itemid").isNotNull() & F.col("timestamp").isNotNull()
    )
    return rows.groupBy("itemid", "timestamp").agg(F.min(lenient_int("value")).alias(alias))


def events_with_category_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event tagged with the category its item had at the moment of the event."""
    events = shop_events(spark, data_dir).select("timestamp", "visitorid", "event", "itemid", "transactionid")
    states = property_states(item_properties(spark, data_dir), "categoryid", "categoryid")
    tagged = as_of_join(events, states, "itemid", "timestamp", "timestamp", ["categoryid"])
    return tagged.select("timestamp", "visitorid", "event", "itemid", "categoryid")


_CATEGORY_STATES = (
    "cs AS (SELECT itemid, timestamp AS ts, min(" + lenient("value") + ") AS categoryid FROM item_properties "
    "WHERE property = 'categoryid' AND itemid IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2)"
)

EVENTS_WITH_CATEGORY_AS_OF_SQL = f"""
WITH {_CATEGORY_STATES}
SELECT e.timestamp, e.visitorid, e.event, e.itemid, cs.categoryid
FROM shop_events e ASOF LEFT JOIN cs ON e.itemid = cs.itemid AND e.timestamp >= cs.ts
WHERE e.itemid IS NOT NULL AND e.timestamp IS NOT NULL
"""


def purchases_while_unavailable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows made while the item's latest recorded availability was exactly 0."""
    purchases = shop_events(spark, data_dir).where(F.col("event") == "transaction").select(
        "transactionid", "visitorid", "itemid", "timestamp"
    )
    states = property_states(item_properties(spark, data_dir), "available", "available")
    tagged = as_of_join(purchases, states, "itemid", "timestamp", "timestamp", ["available"])
    return tagged.where(F.col("available") == 0).select(
        "transactionid", "visitorid", "itemid", "timestamp", F.col("timestamp_asof").alias("available_since")
    )


PURCHASES_WHILE_UNAVAILABLE_SQL = """
WITH av AS (SELECT itemid, timestamp AS ts, min(CASE WHEN regexp_matches(value, '^\\s*[+-]?\\.\\d*\\s*$') THEN 0
  ELSE TRY_CAST(regexp_extract(value, '^\\s*([+-]?\\d+)(\\.\\d*)?\\s*$', 1) AS INTEGER) END) AS available
  FROM item_properties WHERE property = 'available' AND itemid IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2)
SELECT e.transactionid, e.visitorid, e.itemid, e.timestamp, av.ts AS available_since
FROM shop_events e ASOF JOIN av ON e.itemid = av.itemid AND e.timestamp >= av.ts
WHERE e.event = 'transaction' AND e.itemid IS NOT NULL AND e.timestamp IS NOT NULL AND av.available = 0
"""


def category_daily_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and baskets per UTC day and the category the item had at purchase time."""
    purchases = shop_events(spark, data_dir).where(F.col("event") == "transaction").select(
        "timestamp", "itemid", "transactionid"
    )
    states = property_states(item_properties(spark, data_dir), "categoryid", "categoryid")
    tagged = as_of_join(purchases, states, "itemid", "timestamp", "timestamp", ["categoryid"])
    return tagged.groupBy(epoch_ms_to_date("timestamp").alias("event_date"), "categoryid").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("transactionid").alias("baskets")
    )


CATEGORY_DAILY_PURCHASES_SQL = f"""
WITH {_CATEGORY_STATES}
SELECT {date_of_ms('e.timestamp')} AS event_date, cs.categoryid, count(*) AS purchases,
  count(DISTINCT e.transactionid) AS baskets
FROM shop_events e ASOF LEFT JOIN cs ON e.itemid = cs.itemid AND e.timestamp >= cs.ts
WHERE e.event = 'transaction' AND e.itemid IS NOT NULL AND e.timestamp IS NOT NULL GROUP BY 1, 2
"""


def availability_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each item's availability (one state per day, runs merged)."""
    props = lake_properties(item_properties(spark, data_dir))
    states = history.daily_states(props, "available", "available")
    return history.validity_intervals(states, "itemid", "available").select(
        "itemid", "available", "valid_from", "valid_to"
    )


def _intervals_sql(prop: str, col: str) -> str:
    return f"""
WITH {PROPS_CTE},
d AS (SELECT itemid, date, min({lenient('value')}) AS {col} FROM props
  WHERE property = '{prop}' AND itemid IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2),
m AS (SELECT *, lag({col}) OVER (PARTITION BY itemid ORDER BY date) AS prev,
  row_number() OVER (PARTITION BY itemid ORDER BY date) AS rn FROM d),
s AS (SELECT itemid, {col}, date AS valid_from FROM m WHERE rn = 1 OR prev IS DISTINCT FROM {col})
SELECT itemid, {col}, valid_from, lead(valid_from) OVER (PARTITION BY itemid ORDER BY valid_from) AS valid_to FROM s"""


AVAILABILITY_INTERVALS_SQL = _intervals_sql("available", "available")


def category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each item's category, with the category's parent."""
    props = lake_properties(item_properties(spark, data_dir))
    states = history.daily_states(props, "categoryid", "categoryid")
    intervals = history.validity_intervals(states, "itemid", "categoryid")
    parents = (
        category_tree(spark, data_dir)
        .where(F.col("categoryid").isNotNull())
        .groupBy("categoryid")
        .agg(F.min("parentid").alias("parentid"))
    )
    return intervals.join(parents, "categoryid", "left").select(
        "itemid", "categoryid", "parentid", "valid_from", "valid_to"
    )


CATEGORY_HISTORY_SQL = f"""
WITH i AS ({_intervals_sql("categoryid", "categoryid")}),
p AS (SELECT categoryid, min(parentid) AS parentid FROM category_tree WHERE categoryid IS NOT NULL GROUP BY 1)
SELECT i.itemid, i.categoryid, p.parentid, i.valid_from, i.valid_to FROM i LEFT JOIN p ON i.categoryid = p.categoryid
"""


def property_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which an item's property changed its set of values, with the sets before and after."""
    return history.value_change_log(lake_properties(item_properties(spark, data_dir)))


PROPERTY_CHANGE_LOG_SQL = f"""
WITH {PROPS_CTE},
d AS (SELECT itemid, property, date,
  coalesce(list_sort(list_distinct(list(value) FILTER (WHERE value IS NOT NULL))), []) AS vals
  FROM props WHERE itemid IS NOT NULL AND property IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2, 3),
m AS (SELECT *, lag(vals) OVER (PARTITION BY itemid, property ORDER BY date) AS prev,
  row_number() OVER (PARTITION BY itemid, property ORDER BY date) AS rn FROM d)
SELECT itemid, property, date, vals AS "values", prev AS previous FROM m
WHERE rn = 1 OR vals <> prev
"""

# Default cut-off day between the stored state and the merged batch.
UPSERT_CUTOFF = "2026-06-01"


def merge_current_properties(state: DataFrame, batch_props: DataFrame) -> DataFrame:
    """Merge a batch of lake-layout property rows into a current-properties table.

    For every (itemid, property) in the batch whose newest batch date is not
    older than the stored date, the stored rows are replaced by the batch's
    newest-date values; new pairs are inserted; other pairs keep their rows.
    Merging the same batch twice gives the same table.
    """
    incoming = history.newest_values(batch_props)
    pairs = incoming.groupBy("itemid", "property").agg(F.max("value_date").alias("_incoming_date"))
    stored_dates = state.groupBy("itemid", "property").agg(F.max("value_date").alias("_stored_date"))
    replacing = pairs.join(stored_dates, ["itemid", "property"], "left").where(
        F.col("_stored_date").isNull() | (F.col("_incoming_date") >= F.col("_stored_date"))
    ).select("itemid", "property")
    kept = state.join(replacing, ["itemid", "property"], "left_anti")
    added = incoming.join(replacing, ["itemid", "property"], "left_semi")
    return kept.unionByName(added)


def upsert_current_properties(spark: SparkSession, data_dir: str, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """Build a current-properties table from rows before ``cutoff``, then merge the later rows into it."""
    props = lake_properties(item_properties(spark, data_dir)).where(
        F.col("itemid").isNotNull() & F.col("property").isNotNull() & F.col("date").isNotNull()
    )
    day = F.lit(cutoff).cast("date")
    root = run_dir(spark, "current-properties")
    write_lake(history.newest_values(props.where(F.col("date") < day)), f"{root}/v0")
    merged = merge_current_properties(read_lake(spark, f"{root}/v0"), props.where(F.col("date") >= day))
    write_lake(merged, f"{root}/v1")
    return read_lake(spark, f"{root}/v1")


def events_by_day_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store lake events partitioned by UTC event day; rows per stored day.

    Writing uses dynamic partition overwrite, so a later run with the rows of
    some days replaces exactly those days.
    """
    raw = shop_events(spark, data_dir)
    events = lake_events(raw).withColumn("event_date", epoch_ms_to_date(F.col("timestamp").cast("long") * 1000))
    path = f"{run_dir(spark, 'events-by-day')}/events"
    overwrite_partitions(events, path, "event_date")
    return read_lake(spark, path).groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


EVENTS_BY_DAY_WRITE_SQL = f"SELECT {date_of_ms('timestamp')} AS event_date, count(*) AS rows FROM shop_events GROUP BY 1"


def category_stock_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the days its items spent in it and how many of those they were available."""
    props = lake_properties(item_properties(spark, data_dir))
    newest = props.agg(F.date_add(F.max("date"), 1)).first()[0]
    placed, stocked = (
        history.validity_intervals(history.daily_states(props, name, name), "itemid", name) for name in ("categoryid", "available")
    )
    days = F.datediff("valid_to", "valid_from")
    # First per item, so that an item which comes back to a category counts once.
    per_item = history.overlaps(placed, stocked, "itemid", newest).groupBy("categoryid", "itemid").agg(
        F.sum(days).alias("item_days"), F.sum(F.when(F.col("available") == 1, days).otherwise(0)).alias("available_days")
    )
    return per_item.groupBy("categoryid").agg(
        F.count(F.lit(1)).alias("items"), F.sum("item_days").alias("item_days"), F.sum("available_days").alias("available_days")
    )


CATEGORY_STOCK_DAYS_SQL = f"""
WITH c AS ({_intervals_sql("categoryid", "categoryid")}), a AS ({_intervals_sql("available", "available")}),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT {date_of_ms('timestamp')} AS d FROM item_properties)),
cd AS (SELECT itemid, categoryid, day FROM c JOIN days ON day >= valid_from AND (valid_to IS NULL OR day < valid_to)),
ad AS (SELECT itemid, available, day FROM a JOIN days ON day >= valid_from AND (valid_to IS NULL OR day < valid_to))
SELECT cd.categoryid, count(DISTINCT cd.itemid) AS items, count(*) AS item_days, count(*) FILTER (WHERE ad.available = 1) AS available_days
FROM cd JOIN ad ON cd.itemid = ad.itemid AND cd.day = ad.day GROUP BY 1
"""
