"""The fact job's individual steps, each run over the feed tables.

The fact table is built from a few kinds of step: scans and writes, column
projections and renames, exact-match filters, joins with the category tree
and the counts, and conversions of times and values. Each query here runs
one step on the full tables so it can be checked and timed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import epoch_ms_to_date, epoch_ms_to_timestamp, narrow_count
from shoplake.operators import conversions, facts, funnel
from shoplake.plans.facts import lake_props
from shoplake.plans.sqltext import CURRENT_PROPERTY_CTE, PROPS_CTE, date_of_ms, instant_of_ms
from shoplake.sources import (
    category_tree,
    item_properties,
    publish_table,
    read_lake,
    read_table,
    run_dir,
    shop_events,
    write_lake,
)
from shoplake.sources.lake import spread


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open the property table through a file glob, schema taken from the Parquet footers."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/item_properties*.parquet")


PARQUET_SCAN_SQL = "SELECT * FROM item_properties"


def parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the category tree's roots to a lake path, overwrite it with the whole tree, read it back."""
    path = f"{run_dir(spark, 'overwrite')}/cats"
    cats = conversions.lake_categories(category_tree(spark, data_dir))
    write_lake(cats.where(F.col("parentid").isNull()), path)
    write_lake(cats, path)
    return read_lake(spark, path)


PARQUET_OVERWRITE_SQL = "SELECT categoryid, parentid FROM category_tree"

# File count of the category lake table.
CATEGORY_FILES = 4


def repartition_output(spark: SparkSession, data_dir: str, files: int = CATEGORY_FILES) -> DataFrame:
    """Spread the category tree round-robin into ``files`` files; report files written and rows."""
    path = f"{run_dir(spark, 'repartition')}/cats"
    spread(conversions.lake_categories(category_tree(spark, data_dir)), files).write.parquet(path)
    stored = read_lake(spark, path)
    # The file count comes from the table's file listing, the row count from its data.
    return stored.agg(F.lit(len(stored.inputFiles())).alias("files"), F.count(F.lit(1)).alias("rows"))


REPARTITION_OUTPUT_SQL = f"SELECT {CATEGORY_FILES} AS files, count(*) AS rows FROM category_tree"


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the category tree to a catalog table twice and read the table back."""
    root = run_dir(spark, "table-overwrite")
    database = "shoplake_steps"
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/{database}.db'")
    cats = conversions.lake_categories(category_tree(spark, data_dir))
    location = f"{root}/cats"
    publish_table(cats.where(F.col("parentid").isNull()), "cats", database, location=location)
    publish_table(cats, "cats", database, location=location)
    return spark.table(f"{database}.cats")


TABLE_OVERWRITE_SQL = PARQUET_OVERWRITE_SQL


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the item ids and property names of the property history."""
    return item_properties(spark, data_dir).select("itemid", "property")


PROJECT_COLUMNS_SQL = "SELECT itemid, property FROM item_properties"


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the event time in place by its instant and append the UTC event day."""
    events = shop_events(spark, data_dir)
    return events.withColumns(
        {"timestamp": epoch_ms_to_timestamp("timestamp"), "event_date": epoch_ms_to_date("timestamp")}
    )


DERIVE_COLUMN_SQL = f"""
SELECT {instant_of_ms('timestamp')} AS timestamp, visitorid, event, itemid, transactionid,
  {date_of_ms('timestamp')} AS event_date FROM shop_events
"""


def drop_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The property history without its raw time column."""
    return item_properties(spark, data_dir).drop("timestamp")


DROP_COLUMN_SQL = "SELECT itemid, property, value FROM item_properties"


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-item view counts under the fact table's column name."""
    views = funnel.event_counts(shop_events(spark, data_dir)).where(F.col("event") == "view")
    return views.withColumnsRenamed({"event_count": "views"}).select("itemid", "views")


RENAME_COLUMN_SQL = "SELECT itemid, count(event) AS views FROM shop_events WHERE event = 'view' GROUP BY itemid"


def filter_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property rows whose name is exactly 'categoryid' (case and spaces matter)."""
    return item_properties(spark, data_dir).where(F.col("property") == F.lit("categoryid"))


FILTER_PROPERTY_SQL = "SELECT * FROM item_properties WHERE property = 'categoryid'"


def filter_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouped (item, label) counts kept for the purchase label only."""
    return funnel.event_counts(shop_events(spark, data_dir)).where(F.col("event") == "transaction")


FILTER_AGGREGATE_SQL = """
SELECT itemid, event, count(event) AS event_count FROM shop_events GROUP BY itemid, event HAVING event = 'transaction'
"""


def inner_join_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with both a current category and a current availability, ties multiplied."""
    props = lake_props(spark, data_dir)
    return facts.current_category(props).join(facts.current_availability(props), "itemid", "inner")


INNER_JOIN_ITEMS_SQL = f"""
WITH {PROPS_CTE},
{CURRENT_PROPERTY_CTE.format(name="cc", alias="categoryid", prop="categoryid")},
{CURRENT_PROPERTY_CTE.format(name="ca", alias="available", prop="available")}
SELECT cc.itemid, cc.categoryid, ca.available FROM cc JOIN ca ON cc.itemid = ca.itemid
"""


def sort_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grouped (item, label) counts ordered by item id, NULL first."""
    return funnel.event_counts(shop_events(spark, data_dir)).orderBy(F.col("itemid").asc_nulls_first())


SORT_BY_ITEM_SQL = "SELECT itemid, event, count(event) AS event_count FROM shop_events GROUP BY itemid, event"


def epoch_ms_to_timestamp_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event time as epoch milliseconds next to its instant, milliseconds dropped."""
    events = shop_events(spark, data_dir).select("timestamp").distinct()
    return events.select(F.col("timestamp").alias("ms"), epoch_ms_to_timestamp("timestamp").alias("instant"))


EPOCH_MS_TO_TIMESTAMP_SQL = f"SELECT DISTINCT timestamp AS ms, {instant_of_ms('timestamp')} AS instant FROM shop_events"


def epoch_ms_to_date_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every property time as epoch milliseconds next to its UTC date."""
    props = read_table(spark, data_dir, "item_properties").select("timestamp").distinct()
    return props.select(F.col("timestamp").alias("ms"), epoch_ms_to_date("timestamp").alias("date"))


EPOCH_MS_TO_DATE_SQL = f"SELECT DISTINCT timestamp AS ms, {date_of_ms('timestamp')} AS date FROM item_properties"


def narrow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-item view, cart and purchase counts narrowed to 32-bit integers (failing on overflow)."""
    counts = funnel.pivot_counts(shop_events(spark, data_dir).where(F.col("itemid").isNotNull()))
    return counts.select("itemid", *[narrow_count(c).alias(c) for c in ("views", "added_to_cart", "purchased")])


NARROW_COUNT_SQL = """
SELECT itemid,
  CAST(count(*) FILTER (WHERE event = 'view') AS INTEGER) AS views,
  CAST(count(*) FILTER (WHERE event = 'addtocart') AS INTEGER) AS added_to_cart,
  CAST(count(*) FILTER (WHERE event = 'transaction') AS INTEGER) AS purchased
FROM shop_events WHERE itemid IS NOT NULL GROUP BY itemid
"""
