"""The batch jobs: ingest the feeds, build the item fact table, publish, refresh.

Every job replaces what it writes, so a rerun, or a restart after a failure
at any step, rebuilds the same tables from the feeds without a run date.
The warehouse is the session catalog; tables are published only after all
four lake tables are complete, and no job writes to a path its own plan
reads.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplake import schemas
from shoplake.operators import conversions, profiles, snapshots
from shoplake.operators.facts import item_facts as build_item_facts
from shoplake.plans.facts import ITEM_FACTS_SQL
from shoplake.plans.sqltext import date_of_ms, lenient
from shoplake.sources import (
    category_tree,
    finely_split,
    item_properties,
    overwrite_partitions,
    publish_external,
    publish_table,
    read_csv_feed,
    read_lake,
    run_dir,
    shop_events,
    write_lake,
)
from shoplake.sources.lake import AS_THEY_LIE, COMPRESSION

# File counts of the lake tables when none is given.
CATEGORY_FILES = 4
EVENT_FILES = 24
PROPERTY_FILES = 24
ITEM_FILES = 24

# Visitors whose ids every task can hold while their events are erased.
SHORT_LIST = 2_000_000

# Default warehouse database and table names.
DEFAULT_DATABASE = "ecommerce_data"
LAKE_TABLES = ("cats", "events", "props", "items")
DEFAULT_TABLE_NAMES = {name: name for name in LAKE_TABLES}


@dataclass(frozen=True)
class LakePaths:
    """Locations of the four lake tables under one lake root."""

    root: str

    @property
    def cats(self) -> str:
        return f"{self.root}/cats"

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def props(self) -> str:
        return f"{self.root}/props"

    @property
    def items(self) -> str:
        return f"{self.root}/items"


def ingest_categories_job(raw: DataFrame, output: str, files: int | None = CATEGORY_FILES) -> None:
    """Type the category feed and store it unchanged as Parquet at ``output``."""
    write_lake(conversions.lake_categories(raw), output, files, scanned=True)


def _erasure_stopped(spark: SparkSession, events: str) -> bool:
    """Whether an erasure on the lake table ``events`` stopped after it had copied the events to keep."""
    try:
        return not read_lake(spark, f"{events}-kept-note").isEmpty()
    except AnalysisException:  # no erasure has run on this lake yet
        return False


def ingest_events_job(raw: DataFrame, output: str, files: int | None = EVENT_FILES) -> None:
    """Type the event feed, convert its time to a timestamp in place, store it at ``output``.

    The copy that a stopped erasure left is older than these events, so it is given up first.
    """
    if _erasure_stopped(raw.sparkSession, output):
        raw.sparkSession.range(0).write.mode("overwrite").parquet(f"{output}-kept-note")
    write_lake(conversions.lake_events(raw), output, files, scanned=True)


def ingest_properties_job(raw: DataFrame, output: str, files: int | None = PROPERTY_FILES) -> None:
    """Type the property feed, swap its time for a trailing UTC date, store it at ``output``."""
    write_lake(conversions.lake_properties(raw), output, files, scanned=True)


def item_facts_job(spark: SparkSession, lake: LakePaths, files: int | None = ITEM_FILES) -> None:
    """Build the item fact table from the lake tables cats, events and props and store it."""
    items = build_item_facts(read_lake(spark, lake.cats), read_lake(spark, lake.events), read_lake(spark, lake.props))
    write_lake(items, lake.items, files)


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the warehouse database at ``location`` unless it already exists."""
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def publish_tables_job(
    spark: SparkSession,
    lake: LakePaths,
    database: str = DEFAULT_DATABASE,
    table_names: dict[str, str] | None = None,
    warehouse_root: str | None = None,
    only: tuple[str, ...] = LAKE_TABLES,
) -> DataFrame:
    """Copy the lake tables unchanged into catalog tables, replacing their contents.

    Returns one row per published table with the row count it now holds.
    """
    names = {**DEFAULT_TABLE_NAMES, **(table_names or {})}
    root = warehouse_root or f"{lake.root}-warehouse"
    # Opening every table first keeps an incomplete lake from being published in part.
    tables = {key: read_lake(spark, getattr(lake, key)) for key in only}
    ensure_database(spark, database, f"{root}/{database}.db")
    for key, table in tables.items():
        publish_table(table, names[key], database, location=f"{root}/{database}.db/{names[key]}")
    counts = [
        spark.table(f"`{database}`.`{names[key]}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(key).alias("table_name"), "row_count"
        )
        for key in tables
    ]
    return reduce(DataFrame.unionByName, counts)


def publish_external_job(
    spark: SparkSession,
    lake: LakePaths,
    connector: str,
    options: dict[str, str],
    table_option: str = "table",
    table_pattern: str = DEFAULT_DATABASE + ".{table}",
    table_names: dict[str, str] | None = None,
) -> dict[str, dict[str, str]]:
    """Send the four lake tables to an external warehouse through its Spark connector.

    ``options`` reach the connector as given. ``table_option`` is the option in
    which it expects a table's name, and ``table_pattern`` that name, with
    ``{table}`` replaced by the table's own. Returns the options of each table,
    with which the same connector reads it back.
    """
    names = {**DEFAULT_TABLE_NAMES, **(table_names or {})}
    tables = {key: read_lake(spark, getattr(lake, key)) for key in LAKE_TABLES}
    targets = {key: {**options, table_option: table_pattern.format(table=names[key])} for key in LAKE_TABLES}
    for key, table in tables.items():
        publish_external(table, connector, targets[key])
    return targets


def column_summary(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: its type, the table's rows and the column's NULLs, from one scan."""
    nulls = [F.count_if(F.col(c).isNull()).alias(c) for c in table.columns]
    columns = [
        F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), F.col(f"_nulls.{c}").alias("null_count"))
        for c, t in table.dtypes
    ]
    return (
        table.agg(F.count(F.lit(1)).alias("row_count"), F.struct(*nulls).alias("_nulls"))
        .select("row_count", F.explode(F.array(*columns)).alias("_c"))
        .select(F.lit(name).alias("table_name"), "_c.column_name", "_c.data_type", "row_count", "_c.null_count")
    )


def without_visitors(events: DataFrame, visitors: DataFrame) -> DataFrame:
    """The events of all visitors but the listed ones; a list that is not very long leaves the events where they are."""
    listed = visitors.select("visitorid").where(F.col("visitorid").isNotNull()).distinct()
    if listed.limit(SHORT_LIST + 1).count() <= SHORT_LIST:
        listed = F.broadcast(listed)
    return events.join(listed, "visitorid", "left_anti").select(schemas.LAKE_EVENTS.fieldNames())


def erase_visitors_job(
    spark: SparkSession,
    lake: LakePaths,
    visitors: DataFrame,
    database: str = DEFAULT_DATABASE,
    table_names: dict[str, str] | None = None,
    warehouse_root: str | None = None,
) -> None:
    """Remove all events of the visitors listed in ``visitorid`` from lake and warehouse.

    The remaining events are first written beside the lake table and then
    replace it. A one-row note marks that copy as complete, so a rerun after a
    stop in the middle of the replacement goes on from the copy, unless newer
    events were ingested in between. Both are emptied once it is done. Then the fact table is rebuilt and the warehouse
    tables of events and items are replaced.
    """
    copy, note = f"{lake.events}-kept", f"{lake.events}-kept-note"
    if not _erasure_stopped(spark, lake.events):
        without_visitors(read_lake(spark, lake.events), visitors).write.mode("overwrite").parquet(copy, compression=COMPRESSION)
        spark.range(1).write.mode("overwrite").parquet(note)
    write_lake(without_visitors(read_lake(spark, copy), visitors), lake.events, AS_THEY_LIE)
    spark.range(0).write.mode("overwrite").parquet(note)
    spark.createDataFrame([], schemas.LAKE_EVENTS).write.mode("overwrite").parquet(copy)
    item_facts_job(spark, lake)
    publish_tables_job(spark, lake, database, table_names, warehouse_root, only=("events", "items"))


def full_refresh_job(
    spark: SparkSession,
    cats_raw: DataFrame,
    events_raw: DataFrame,
    props_raw: DataFrame,
    lake_root: str,
    database: str = DEFAULT_DATABASE,
    table_names: dict[str, str] | None = None,
) -> DataFrame:
    """Rebuild everything from the raw feeds: three ingests, the fact table, then publication."""
    lake = LakePaths(lake_root)
    ingest_categories_job(cats_raw, lake.cats)
    ingest_events_job(events_raw, lake.events)
    ingest_properties_job(props_raw, lake.props)
    item_facts_job(spark, lake)
    return publish_tables_job(spark, lake, database, table_names)


def full_refresh_from_csv(
    spark: SparkSession, source_root: str, lake_root: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Full refresh from CSV feeds under ``source_root``: ``cats/``, ``events/`` and ``props/``."""
    cats = read_csv_feed(spark, f"{source_root}/cats/*", schemas.RAW_CATEGORIES)
    events = read_csv_feed(spark, f"{source_root}/events/*", schemas.RAW_EVENTS)
    props = read_csv_feed(spark, f"{source_root}/props/*", schemas.RAW_PROPERTIES)
    lake = LakePaths(lake_root)
    with finely_split(spark, max(EVENT_FILES, PROPERTY_FILES)):
        ingest_categories_job(cats, lake.cats)
        ingest_events_job(events, lake.events)
        ingest_properties_job(props, lake.props)
    item_facts_job(spark, lake)
    return publish_tables_job(spark, lake, database)


# Queries over a data folder of feed tables. Each run writes under its own
# folder in the session's shared checkpoint folder.


def ingest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the category feed into the lake table cats and return what was stored."""
    out = LakePaths(run_dir(spark, "ingest-categories")).cats
    ingest_categories_job(category_tree(spark, data_dir), out)
    return read_lake(spark, out)


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event feed into the lake table events and return what was stored."""
    out = LakePaths(run_dir(spark, "ingest-events")).events
    ingest_events_job(shop_events(spark, data_dir), out)
    return read_lake(spark, out)


def ingest_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the property feed into the lake table props and return what was stored."""
    out = LakePaths(run_dir(spark, "ingest-properties")).props
    ingest_properties_job(item_properties(spark, data_dir), out)
    return read_lake(spark, out)


def build_lake(spark: SparkSession, data_dir: str, job: str) -> LakePaths:
    """Ingest the three feeds of ``data_dir`` and build the fact table in a new lake."""
    lake = LakePaths(run_dir(spark, job) + "/lake")
    ingest_categories_job(category_tree(spark, data_dir), lake.cats)
    ingest_events_job(shop_events(spark, data_dir), lake.events)
    ingest_properties_job(item_properties(spark, data_dir), lake.props)
    item_facts_job(spark, lake)
    return lake


def item_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: ingest the feeds, build and store the item fact table, return it."""
    lake = build_lake(spark, data_dir, "item-facts")
    return read_lake(spark, lake.items)


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake from the feeds and publish its four tables; row count per table."""
    lake = build_lake(spark, data_dir, "publish")
    return publish_tables_job(spark, lake)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the lake and the warehouse from the feed tables of ``data_dir``."""
    root = run_dir(spark, "full-refresh")
    return full_refresh_job(
        spark,
        category_tree(spark, data_dir),
        shop_events(spark, data_dir),
        item_properties(spark, data_dir),
        f"{root}/lake",
    )


def publish_external_warehouse(spark: SparkSession, data_dir: str, connector: str = "orc") -> DataFrame:
    """Build the lake, send its tables through a connector and describe what the warehouse then holds.

    A file format that keeps column types stands in for a warehouse; its
    tables are folders, named by the ``path`` option.
    """
    lake = build_lake(spark, data_dir, "external")
    targets = publish_external_job(spark, lake, connector, {}, "path", f"{lake.root}-external/{{table}}")
    held = [column_summary(spark.read.format(connector).options(**o).load(), key) for key, o in targets.items()]
    return reduce(DataFrame.unionByName, held)


def item_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysts' item table, store it in the lake and publish it; returns the published rows."""
    root = run_dir(spark, "item-profiles")
    props = conversions.lake_properties(item_properties(spark, data_dir))
    built = profiles.item_profiles(category_tree(spark, data_dir), shop_events(spark, data_dir), props)
    write_lake(built, f"{root}/profiles")
    ensure_database(spark, DEFAULT_DATABASE, f"{root}/warehouse/{DEFAULT_DATABASE}.db")
    publish_table(read_lake(spark, f"{root}/profiles"), "item_profiles", DEFAULT_DATABASE, f"{root}/warehouse/item_profiles")
    return spark.table(f"{DEFAULT_DATABASE}.item_profiles")


def item_facts_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one dated copy of the item fact table per day with feed rows, and return them all.

    Each day is a partition of its own: it can be read alone, and writing a
    day again replaces only that day.
    """
    path = f"{run_dir(spark, 'item-snapshots')}/snapshots"
    cats, events, props = category_tree(spark, data_dir), shop_events(spark, data_dir), item_properties(spark, data_dir)
    facts = snapshots.fact_snapshots(cats, events, props, snapshots.feed_days(events, props))
    overwrite_partitions(facts, path, "snapshot_date")
    return spark.read.schema(facts.schema).parquet(path).select(facts.columns)


# Feed rows are cut at each day with a row, then the fact table is built from what is left.
ITEM_FACTS_SNAPSHOTS_SQL = f"""
WITH days AS (SELECT DISTINCT {date_of_ms('timestamp')} AS d FROM (SELECT timestamp FROM shop_events
  UNION ALL SELECT timestamp FROM item_properties) WHERE timestamp IS NOT NULL),
p AS (SELECT itemid, property, {lenient('value')} AS v, {date_of_ms('timestamp')} AS date FROM item_properties
  WHERE property IN ('categoryid', 'available') AND itemid IS NOT NULL AND timestamp IS NOT NULL),
r AS (SELECT d, p.*, rank() OVER (PARTITION BY d, itemid, property ORDER BY date DESC) AS newest
  FROM days JOIN p ON p.date <= d),
e AS (SELECT d, itemid, count(*) FILTER (WHERE event = 'view') AS views,
  count(*) FILTER (WHERE event = 'addtocart') AS added_to_cart,
  count(*) FILTER (WHERE event = 'transaction') AS purchased
  FROM days JOIN shop_events s ON s.timestamp IS NULL OR {date_of_ms('s.timestamp')} <= d GROUP BY 1, 2)
SELECT c.d AS snapshot_date, c.itemid, c.v AS categoryid, t.parentid, coalesce(e.views, 0) AS views,
  coalesce(e.added_to_cart, 0) AS added_to_cart, coalesce(e.purchased, 0) AS purchased, a.v AS available
FROM r c JOIN r a ON c.d = a.d AND c.itemid = a.itemid AND a.property = 'available' AND a.newest = 1
LEFT JOIN category_tree t ON c.v = t.categoryid
LEFT JOIN e ON c.d = e.d AND c.itemid = e.itemid
WHERE c.property = 'categoryid' AND c.newest = 1
"""

INGEST_CATEGORIES_SQL = "SELECT categoryid, parentid FROM category_tree"

INGEST_EVENTS_SQL = """
SELECT make_timestamp((timestamp // 1000) * 1000000) AS timestamp, visitorid, event, itemid, transactionid
FROM shop_events
"""

INGEST_PROPERTIES_SQL = """
SELECT itemid, property, value, CAST(make_timestamp((timestamp // 1000) * 1000000) AS DATE) AS date
FROM item_properties
"""

# Row counts the warehouse holds after a refresh: the feeds and the fact table.
PUBLISHED_ROW_COUNTS_SQL = f"""
SELECT 'cats' AS table_name, count(*) AS row_count FROM category_tree
UNION ALL SELECT 'events', count(*) FROM shop_events
UNION ALL SELECT 'props', count(*) FROM item_properties
UNION ALL SELECT 'items', count(*) FROM ({ITEM_FACTS_SQL})
"""
