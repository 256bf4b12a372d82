"""Data-quality queries: quarantine splits, profiles, feed audits and unknown references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import lenient_int
from shoplake.operators import quality
from shoplake.operators.conversions import lake_properties
from shoplake.operators.history import latest_rows, property_rows
from shoplake.plans.sqltext import PROPS_CTE, lenient
from shoplake.sources import category_tree, feed_lines, item_properties, read_lake, run_dir, shop_events

EVENT_COLUMNS = ["timestamp", "visitorid", "event", "itemid", "transactionid"]
PROPERTY_COLUMNS = ["timestamp", "itemid", "property", "value"]


def split_by_reason(tagged: DataFrame, path: str) -> tuple[str, str]:
    """Write rows with a NULL reason to a clean table and the others to a quarantine table.

    One pass writes both: rows are partitioned by their outcome, so the clean
    table is ``<path>/outcome=clean`` and the quarantine table
    ``<path>/outcome=quarantine``. Returns the two table paths.
    """
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    tagged.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(path)
    return f"{path}/outcome=clean", f"{path}/outcome=quarantine"


def _read_split(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Clean and quarantined rows read back together, with their reason."""
    return read_lake(spark, path).select(*columns, "reason")


def event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event row with the first validation rule it breaks (NULL when clean)."""
    tagged = shop_events(spark, data_dir).select(*EVENT_COLUMNS, quality.event_reason().alias("reason"))
    path = f"{run_dir(spark, 'event-quarantine')}/events"
    split_by_reason(tagged, path)
    return _read_split(spark, path, EVENT_COLUMNS)


EVENT_QUARANTINE_SQL = """
SELECT timestamp, visitorid, event, itemid, transactionid,
  CASE WHEN timestamp IS NULL THEN 'null_timestamp' WHEN visitorid IS NULL THEN 'null_visitor'
    WHEN itemid IS NULL THEN 'null_item'
    WHEN event IS NULL OR event NOT IN ('view', 'addtocart', 'transaction') THEN 'unknown_event'
    WHEN event = 'transaction' AND transactionid IS NULL THEN 'missing_transaction'
    WHEN event <> 'transaction' AND transactionid IS NOT NULL THEN 'stray_transaction' END AS reason
FROM shop_events
"""


def property_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every property row with the first validation rule it breaks (NULL when clean)."""
    tagged = item_properties(spark, data_dir).select(*PROPERTY_COLUMNS, quality.property_reason().alias("reason"))
    path = f"{run_dir(spark, 'property-quarantine')}/props"
    split_by_reason(tagged, path)
    return _read_split(spark, path, PROPERTY_COLUMNS)


PROPERTY_QUARANTINE_SQL = """
SELECT timestamp, itemid, property, value,
  CASE WHEN timestamp IS NULL THEN 'null_timestamp' WHEN itemid IS NULL THEN 'null_item'
    WHEN property IS NULL THEN 'null_property'
    WHEN property NOT IN ('categoryid', 'available') AND lower(trim(property)) IN ('categoryid', 'available')
      THEN 'misspelled_property'
    WHEN property = 'categoryid' AND (value IS NULL OR NOT regexp_matches(value, '^[0-9]+$')) THEN 'bad_value'
    WHEN property = 'available' AND (value IS NULL OR value NOT IN ('0', '1')) THEN 'bad_value' END AS reason
FROM item_properties
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, NULL and distinct counts and extremes for every column of the three raw feeds."""
    parts = [
        quality.profile_columns(shop_events(spark, data_dir), "shop_events"),
        quality.profile_columns(item_properties(spark, data_dir), "item_properties"),
        quality.profile_columns(category_tree(spark, data_dir), "category_tree"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _profile_sql(table: str, columns: list[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count(\"{c}\") AS nulls, "
        f"count(DISTINCT \"{c}\") AS distinct_values, CAST(min(\"{c}\") AS VARCHAR) AS min_value, "
        f"CAST(max(\"{c}\") AS VARCHAR) AS max_value FROM {table}"
        for c in columns
    )


COLUMN_PROFILE_SQL = "\nUNION ALL ".join(
    [
        _profile_sql("shop_events", EVENT_COLUMNS),
        _profile_sql("item_properties", PROPERTY_COLUMNS),
        _profile_sql("category_tree", ["categoryid", "parentid"]),
    ]
)

# Field count of each feed and the 1-based positions of its integer fields with their type.
FEED_LAYOUTS = {
    "events": (5, {1: "long", 2: "int", 4: "int", 5: "int"}),
    "props": (4, {1: "long", 2: "int"}),
    "cats": (2, {1: "int", 2: "int"}),
}


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw feed file: lines, header, data and blank lines, wrong field counts, unreadable integers."""
    lines = feed_lines(spark, data_dir).withColumn("feed", F.substring_index("file", "/", 1))
    fields = quality.split_csv_fields(F.col("line"))
    lines = lines.withColumn("_fields", fields)
    width = F.lit(None).cast("int")
    bad = F.lit(False)
    for feed, (n, ints) in FEED_LAYOUTS.items():
        width = F.when(F.col("feed") == feed, F.lit(n)).otherwise(width)
        any_bad = F.lit(False)
        for pos, type_name in ints.items():
            any_bad = any_bad | quality.bad_integer(F.try_element_at(F.col("_fields"), F.lit(pos)), type_name)
        bad = F.when(F.col("feed") == feed, any_bad).otherwise(bad)
    is_data = (F.col("line_no") > 1) & (F.col("line") != "")
    return lines.groupBy("file", "feed").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
        F.count_if(is_data).alias("data_lines"),
        F.count_if((F.col("line_no") > 1) & (F.col("line") == "")).alias("blank_lines"),
        F.count_if(is_data & (F.size("_fields") != width)).alias("wrong_width"),
        F.count_if(is_data & bad).alias("bad_integers"),
    )


def items_in_unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose current category value is unreadable or missing from the category tree."""
    props = lake_properties(item_properties(spark, data_dir))
    newest = latest_rows(property_rows(props, "categoryid"), ["itemid"], "date").select(
        "itemid", "value", lenient_int("value").alias("categoryid")
    )
    known = category_tree(spark, data_dir).where(F.col("categoryid").isNotNull()).select("categoryid").distinct()
    unknown = newest.join(known, "categoryid", "left_anti")
    return unknown.select("itemid", "value", "categoryid").distinct()


ITEMS_IN_UNKNOWN_CATEGORIES_SQL = f"""
WITH {PROPS_CTE},
n AS (SELECT p.itemid, p.value, {lenient('p.value')} AS categoryid FROM props p JOIN
  (SELECT itemid, max(date) AS md FROM props WHERE property = 'categoryid' AND itemid IS NOT NULL GROUP BY 1) m
  ON p.itemid = m.itemid AND p.date = m.md WHERE p.property = 'categoryid')
SELECT DISTINCT itemid, value, categoryid FROM n
WHERE categoryid IS NULL OR categoryid NOT IN (SELECT categoryid FROM category_tree WHERE categoryid IS NOT NULL)
"""


def property_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per property name: rows, items, distinct values, NULL values and the longest value."""
    props = item_properties(spark, data_dir).where(F.col("property").isNotNull())
    return props.groupBy("property").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("itemid").alias("items"),
        F.count_distinct("value").alias("distinct_values"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.max(F.length("value")).cast("int").alias("max_value_length"),
    )


PROPERTY_COVERAGE_SQL = """
SELECT property, count(*) AS rows, count(DISTINCT itemid) AS items, count(DISTINCT value) AS distinct_values,
  count(*) FILTER (WHERE value IS NULL) AS null_values, CAST(max(length(value)) AS INTEGER) AS max_value_length
FROM item_properties WHERE property IS NOT NULL GROUP BY property
"""
