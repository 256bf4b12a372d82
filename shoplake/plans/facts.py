"""Queries over the current state of items: category, availability and the fact table.

Each query takes a session and a data folder holding the raw feed tables,
types the feeds the way the ingest jobs do, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import lenient_int
from shoplake.operators import conversions, facts, funnel, history, profiles
from shoplake.plans.sqltext import CURRENT_PROPERTY_CTE, PROPS_CTE, date_of_ms, lenient
from shoplake.sources import category_tree, item_properties, register_views, shop_events


def lake_props(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversions.lake_properties(item_properties(spark, data_dir))


def lake_cats(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversions.lake_categories(category_tree(spark, data_dir))


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_events(spark, data_dir)


def current_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's newest categoryid rows, value read as an integer, same-day ties kept."""
    return facts.current_category(lake_props(spark, data_dir))


CURRENT_CATEGORY_SQL = f"""
WITH {PROPS_CTE},
{CURRENT_PROPERTY_CTE.format(name="cc", alias="categoryid", prop="categoryid")}
SELECT itemid, categoryid FROM cc
"""


def current_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's newest available rows, value read as an integer, same-day ties kept."""
    return facts.current_availability(lake_props(spark, data_dir))


CURRENT_AVAILABILITY_SQL = f"""
WITH {PROPS_CTE},
{CURRENT_PROPERTY_CTE.format(name="ca", alias="available", prop="available")}
SELECT itemid, available FROM ca
"""


def item_category_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-category rows with the immediate parent from the category tree."""
    return facts.item_category_parent(lake_props(spark, data_dir), lake_cats(spark, data_dir))


ITEM_CATEGORY_PARENT_SQL = f"""
WITH {PROPS_CTE},
{CURRENT_PROPERTY_CTE.format(name="cc", alias="categoryid", prop="categoryid")}
SELECT cc.categoryid, cc.itemid, t.parentid
FROM cc LEFT JOIN category_tree t ON cc.categoryid = t.categoryid
"""


def item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item, category and parent rows with all-time view, cart and purchase counts."""
    return facts.item_funnel(lake_props(spark, data_dir), lake_cats(spark, data_dir), raw_events(spark, data_dir))


_COUNTS_CTE = """counts AS (SELECT itemid,
  count(*) FILTER (WHERE event = 'view') AS views,
  count(*) FILTER (WHERE event = 'addtocart') AS added_to_cart,
  count(*) FILTER (WHERE event = 'transaction') AS purchased
  FROM shop_events WHERE itemid IS NOT NULL GROUP BY itemid)"""

ITEM_FUNNEL_SQL = f"""
WITH {PROPS_CTE},
{CURRENT_PROPERTY_CTE.format(name="cc", alias="categoryid", prop="categoryid")},
{_COUNTS_CTE}
SELECT cc.categoryid, cc.itemid, t.parentid,
  CAST(coalesce(c.views, 0) AS INTEGER) AS views,
  CAST(coalesce(c.added_to_cart, 0) AS INTEGER) AS added_to_cart,
  CAST(coalesce(c.purchased, 0) AS INTEGER) AS purchased
FROM cc LEFT JOIN category_tree t ON cc.categoryid = t.categoryid
LEFT JOIN counts c ON cc.itemid = c.itemid
"""


def item_facts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item fact table computed straight from the feed tables, without storing it."""
    return facts.item_facts(lake_cats(spark, data_dir), conversions.lake_events(raw_events(spark, data_dir)), lake_props(spark, data_dir))


ITEM_FACTS_SQL = f"""
WITH {PROPS_CTE},
{CURRENT_PROPERTY_CTE.format(name="cc", alias="categoryid", prop="categoryid")},
{CURRENT_PROPERTY_CTE.format(name="ca", alias="available", prop="available")},
{_COUNTS_CTE}
SELECT cc.itemid, cc.categoryid, t.parentid,
  CAST(coalesce(c.views, 0) AS INTEGER) AS views,
  CAST(coalesce(c.added_to_cart, 0) AS INTEGER) AS added_to_cart,
  CAST(coalesce(c.purchased, 0) AS INTEGER) AS purchased,
  ca.available
FROM cc JOIN ca ON cc.itemid = ca.itemid
LEFT JOIN category_tree t ON cc.categoryid = t.categoryid
LEFT JOIN counts c ON cc.itemid = c.itemid
"""


def event_counts_by_item_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows per item and exact event label (the fact job's grouped counts)."""
    return funnel.event_counts(raw_events(spark, data_dir))


EVENT_COUNTS_BY_ITEM_TYPE_SQL = """
SELECT itemid, event, count(event) AS event_count FROM shop_events GROUP BY itemid, event
"""


def pivot_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item (NULL included), view, cart and purchase rows as three columns."""
    return funnel.pivot_counts(raw_events(spark, data_dir))


PIVOT_EVENT_COUNTS_SQL = """
SELECT itemid,
  count(*) FILTER (WHERE event = 'view') AS views,
  count(*) FILTER (WHERE event = 'addtocart') AS added_to_cart,
  count(*) FILTER (WHERE event = 'transaction') AS purchased
FROM shop_events GROUP BY itemid
"""


def distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item id of the property history once, NULL included."""
    return history.distinct_keys(item_properties(spark, data_dir), ["itemid"])


DISTINCT_ITEMS_SQL = "SELECT DISTINCT itemid FROM item_properties"


def latest_property_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest date per item and property, with the number of rows on it."""
    return history.latest_dates_with_counts(lake_props(spark, data_dir))


LATEST_PROPERTY_DATES_SQL = f"""
WITH {PROPS_CTE}, v AS (SELECT * FROM props WHERE itemid IS NOT NULL AND property IS NOT NULL AND date IS NOT NULL)
SELECT v.itemid, v.property, v.date AS latest_date, count(*) AS rows_on_latest
FROM v JOIN (SELECT itemid, property, max(date) AS md FROM v GROUP BY 1, 2) m
  ON v.itemid = m.itemid AND v.property = m.property AND v.date = m.md
GROUP BY 1, 2, 3
"""


def current_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value(s) of every property of every item from its newest date, with row counts."""
    return history.newest_values(lake_props(spark, data_dir))


CURRENT_PROPERTIES_SQL = f"""
WITH {PROPS_CTE}, v AS (SELECT * FROM props WHERE itemid IS NOT NULL AND property IS NOT NULL AND date IS NOT NULL)
SELECT v.itemid, v.property, v.value, v.date AS value_date, count(*) AS rows
FROM v JOIN (SELECT itemid, property, max(date) AS md FROM v GROUP BY 1, 2) m
  ON v.itemid = m.itemid AND v.property = m.property AND v.date = m.md
GROUP BY 1, 2, 3, 4
"""

# Default day of the point-in-time property lookup.
AS_OF_DAY = "2026-06-01"


def property_values_as_of(spark: SparkSession, data_dir: str, day: str = AS_OF_DAY) -> DataFrame:
    """Property values of every item as they stood on ``day``."""
    return history.values_as_of(lake_props(spark, data_dir), day)


PROPERTY_VALUES_AS_OF_SQL = f"""
WITH {PROPS_CTE}, v AS (SELECT * FROM props WHERE itemid IS NOT NULL AND property IS NOT NULL AND date IS NOT NULL
  AND date <= DATE '{AS_OF_DAY}')
SELECT v.itemid, v.property, v.value, v.date AS value_date, count(*) AS rows
FROM v JOIN (SELECT itemid, property, max(date) AS md FROM v GROUP BY 1, 2) m
  ON v.itemid = m.itemid AND v.property = m.property AND v.date = m.md
GROUP BY 1, 2, 3, 4
"""


def lenient_int_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every distinct categoryid or available value text reads as an integer."""
    props = item_properties(spark, data_dir).where(F.col("property").isin("categoryid", "available"))
    return props.groupBy("value").agg(F.count(F.lit(1)).alias("rows")).select(
        "value", lenient_int("value").alias("as_int"), "rows"
    )


LENIENT_INT_VALUES_SQL = f"""
SELECT value, {lenient('value')} AS as_int, count(*) AS rows
FROM item_properties WHERE property IN ('categoryid', 'available') GROUP BY value
"""


def item_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item: current category and availability, property count, first and last day."""
    return profiles.item_dimension(lake_props(spark, data_dir))


ITEM_DIMENSION_SQL = f"""
WITH {PROPS_CTE}, v AS (SELECT * FROM props WHERE itemid IS NOT NULL AND date IS NOT NULL),
cat AS (SELECT v.itemid, min({lenient('v.value')}) AS categoryid FROM v
  JOIN (SELECT itemid, max(date) md FROM v WHERE property = 'categoryid' GROUP BY 1) m
  ON v.itemid = m.itemid AND v.date = m.md WHERE v.property = 'categoryid' GROUP BY 1),
av AS (SELECT v.itemid, min({lenient('v.value')}) AS available FROM v
  JOIN (SELECT itemid, max(date) md FROM v WHERE property = 'available' GROUP BY 1) m
  ON v.itemid = m.itemid AND v.date = m.md WHERE v.property = 'available' GROUP BY 1),
b AS (SELECT itemid, count(DISTINCT property) AS properties, min(date) AS first_seen, max(date) AS last_updated
  FROM v GROUP BY 1)
SELECT b.itemid, cat.categoryid, av.available, b.properties, b.first_seen, b.last_updated
FROM b LEFT JOIN cat ON b.itemid = cat.itemid LEFT JOIN av ON b.itemid = av.itemid
"""


def new_items_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many items first appear in the property history each week (weeks start Monday)."""
    from shoplake.functions import epoch_ms_to_date, week_start

    props = item_properties(spark, data_dir).where(F.col("itemid").isNotNull() & F.col("timestamp").isNotNull())
    first = props.groupBy("itemid").agg(F.min("timestamp").alias("first_ms"))
    return first.groupBy(week_start(epoch_ms_to_date("first_ms")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("new_items")
    )


NEW_ITEMS_PER_WEEK_SQL = f"""
SELECT CAST(date_trunc('week', {date_of_ms('first_ms')}) AS DATE) AS week_start, count(*) AS new_items
FROM (SELECT itemid, min(timestamp) AS first_ms FROM item_properties
      WHERE itemid IS NOT NULL AND timestamp IS NOT NULL GROUP BY itemid)
GROUP BY 1
"""


def max_date_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest date of each item's categoryid rows (NULL dates and items ignored)."""
    rows = history.property_rows(lake_props(spark, data_dir), "categoryid").where(F.col("itemid").isNotNull())
    return history.latest_date(rows, ["itemid"], "date")


MAX_DATE_PER_ITEM_SQL = f"""
WITH {PROPS_CTE}
SELECT itemid, max(date) AS date FROM props
WHERE property = 'categoryid' AND itemid IS NOT NULL AND date IS NOT NULL GROUP BY itemid
"""

# One category and one availability for each item that has both, then a share for each category.
AVAILABILITY_SHARE_SPARK_SQL = """
WITH items AS (
  SELECT itemid, categoryid, available
  FROM (SELECT itemid, min(categoryid) AS categoryid FROM {categories} WHERE itemid IS NOT NULL GROUP BY itemid)
  JOIN (SELECT itemid, min(available) AS available FROM {stock} WHERE itemid IS NOT NULL GROUP BY itemid) USING (itemid)
)
SELECT categoryid, count(*) AS items, count_if(available = 1) AS available_items,
  count_if(available = 1) / CAST(count(*) AS DOUBLE) AS available_share
FROM items GROUP BY categoryid
"""


def category_availability_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each current category's items that are available, as Spark SQL over session views."""
    views = {"categories": "shoplake_current_category", "stock": "shoplake_current_availability"}
    register_views({views["categories"]: current_category(spark, data_dir), views["stock"]: current_availability(spark, data_dir)})
    return spark.sql(AVAILABILITY_SHARE_SPARK_SQL.format(**views))


CATEGORY_AVAILABILITY_SHARE_SQL = f"""
WITH cats AS ({CURRENT_CATEGORY_SQL}), stock AS ({CURRENT_AVAILABILITY_SQL}),
items AS (
  SELECT itemid, (SELECT min(categoryid) FROM cats c WHERE c.itemid = i.itemid) AS categoryid,
    (SELECT min(available) FROM stock s WHERE s.itemid = i.itemid) AS available
  FROM (SELECT itemid FROM cats INTERSECT SELECT itemid FROM stock) i WHERE itemid IS NOT NULL
)
SELECT categoryid, count(*) AS items, count(*) FILTER (WHERE available = 1) AS available_items,
  count(*) FILTER (WHERE available = 1) / count(*) AS available_share
FROM items GROUP BY categoryid
"""
