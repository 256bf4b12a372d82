"""Incremental refresh of the item fact table, one UTC day at a time.

Instead of rebuilding from all history, each run reads only one day's new
event and property rows and adds what they say to a stored state:

* ``event`` rows: per item and exact label, the number of event rows;
* ``categoryid`` and ``available`` rows: per item and date, the values read
  leniently, with how many rows carry each;
* one ``applied`` row, so that a day without any of these is stored too.

Each run writes its rows as partition ``run=<number>/day=<day>`` of the state
table with dynamic partition overwrite, which commits the partition only when
the run's job succeeds. A present partition therefore marks its day as applied:
a rerun of an applied day changes nothing and a restart resumes at the first
unapplied day. Earlier partitions are never copied, so a run costs as much as
its day has rows, however much the state holds. Reading the state adds the
counts up and keeps each item's values of its newest date, in whichever order
the days arrived. The fact table is derived from that: every combination of an
item's newest category rows and availability rows (copies multiplied), its
category's tree rows and its counts, as the full rebuild gives.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplake.functions import MS_PER_DAY, epoch_ms_to_date, lenient_int
from shoplake.operators.facts import ITEM_COLUMNS, with_parent
from shoplake.operators.history import latest_rows
from shoplake.schemas import AVAILABILITY_PROPERTY, CATEGORY_PROPERTY, FUNNEL_EVENTS
from shoplake.sources import category_tree, item_properties, overwrite_partitions, read_lake, run_dir, shop_events, write_lake

STATE_SCHEMA = "kind string, itemid int, date date, value int, label string, n long"
EVENT_KIND = "event"
APPLIED_KIND = "applied"
#: Most files that one day adds to the state.
DAY_FILES = 16
#: Partition column of feeds that are stored by UTC day.
FEED_DAY = "feed_day"


def _day_bounds(day: dt.date) -> tuple[int, int]:
    start = (day - dt.date(1970, 1, 1)).days * MS_PER_DAY
    return start, start + MS_PER_DAY


def day_rows(df: DataFrame, day: dt.date, first: bool) -> DataFrame:
    """Rows of ``df`` stamped on UTC ``day``; the first run also takes rows without a time.

    The bounds are literals on the raw millisecond column, so the filter
    reaches the Parquet scan. They are a day wider before the start, because
    dates before 1970 round toward it; the date itself decides. Of a feed that
    is stored by day, only that day's partition is read.
    """
    start, end = _day_bounds(day)
    near = (F.col("timestamp") >= F.lit(start - MS_PER_DAY)) & (F.col("timestamp") < F.lit(end))
    cond = near & (epoch_ms_to_date("timestamp") == F.lit(day))
    if FEED_DAY in df.columns:
        cond = F.col(FEED_DAY) == F.lit(day)
    if first:
        cond = cond | F.col(FEED_DAY if FEED_DAY in df.columns else "timestamp").isNull()
    return df.where(cond)


def day_parts(events: DataFrame, props: DataFrame) -> DataFrame:
    """What one day's rows add to the state, equal rows counted and combined map-side."""
    counted = (
        events.where(F.col("itemid").isNotNull() & F.col("event").isin(*FUNNEL_EVENTS))
        .groupBy("itemid", F.col("event").alias("label"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(EVENT_KIND).alias("kind"), "itemid", F.lit(None).cast("date").alias("date"), F.lit(None).cast("int").alias("value"), "label", "n")
    )
    valued = props.where(
        F.col("property").isin(CATEGORY_PROPERTY, AVAILABILITY_PROPERTY)
        & F.col("itemid").isNotNull()
        & F.col("timestamp").isNotNull()
    ).groupBy(
        F.col("property").alias("kind"),
        "itemid",
        epoch_ms_to_date("timestamp").alias("date"),
        lenient_int("value").alias("value"),
    ).agg(F.count(F.lit(1)).alias("n")).select("kind", "itemid", "date", "value", F.lit(None).cast("string").alias("label"), "n")
    return counted.unionByName(valued)


def merge_parts(parts: DataFrame) -> DataFrame:
    """The state that the parts of several days make together: summed counts and each item's newest values."""
    counts = parts.where(F.col("kind") == EVENT_KIND)
    newest = latest_rows(parts.where(F.col("kind").isin(CATEGORY_PROPERTY, AVAILABILITY_PROPERTY)), ["kind", "itemid"], "date")
    keys = ["kind", "itemid", "date", "value", "label"]
    return counts.unionByName(newest).groupBy(*keys).agg(F.sum("n").alias("n"))


def facts_from_state(state: DataFrame, cats: DataFrame) -> DataFrame:
    """The item fact table implied by a state, with the full rebuild's row multiplicities."""
    copies = F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int")))
    cat = state.where(F.col("kind") == CATEGORY_PROPERTY).select("itemid", F.col("value").alias("categoryid"), copies.alias("_c"))
    avail = state.where(F.col("kind") == AVAILABILITY_PROPERTY).select("itemid", F.col("value").alias("available"), copies.alias("_a"))
    counts = state.where(F.col("kind") == EVENT_KIND).groupBy("itemid").agg(
        *[F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0)).alias(name) for label, name in FUNNEL_EVENTS.items()]
    )
    members = cat.join(avail, "itemid")
    placed = with_parent(members, cats).join(counts, "itemid", "left")
    return placed.select(
        "itemid",
        "categoryid",
        "parentid",
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in FUNNEL_EVENTS.values()],
        "available",
    ).select(*ITEM_COLUMNS)


def applied_runs(spark: SparkSession, root: str) -> list[tuple[int, dt.date]]:
    """Number and day of every run whose state is stored, oldest first, from the state table's file listing."""
    try:
        files = spark.read.parquet(f"{root}/state").inputFiles()
    except AnalysisException:
        return []
    found = {m.groups() for f in files for m in [re.search(r"/run=(\d+)/day=(\d{4}-\d{2}-\d{2})/", f)] if m}
    return sorted((int(run), dt.date.fromisoformat(day)) for run, day in found)


def pending_days(events: DataFrame, props: DataFrame) -> list[dt.date]:
    """Distinct UTC days of the inputs, oldest first (one small row per day)."""
    days = events.select(epoch_ms_to_date("timestamp").alias("d")).unionByName(
        props.select(epoch_ms_to_date("timestamp").alias("d"))
    )
    return sorted(r[0] for r in days.where(F.col("d").isNotNull()).distinct().collect())


def read_state(spark: SparkSession, root: str, run: int) -> DataFrame:
    """The state as run number ``run`` left it."""
    states = spark.read.schema(f"{STATE_SCHEMA}, run int, day date").parquet(f"{root}/state")
    return merge_parts(states.where(F.col("run") <= F.lit(run)).drop("run", "day"))


def apply_day(spark: SparkSession, root: str, events: DataFrame, props: DataFrame, day: dt.date) -> None:
    """Store what one day's rows add to the state; an applied day changes nothing.

    Days may arrive in any order: counts add up, and older property rows never
    replace newer ones.
    """
    runs = applied_runs(spark, root)
    if day in {applied for _, applied in runs}:
        return
    parts = day_parts(day_rows(events, day, not runs), day_rows(props, day, not runs))
    mark = spark.range(1).select(F.lit(APPLIED_KIND).alias("kind"))
    (
        parts.unionByName(mark, allowMissingColumns=True)
        .withColumns({"run": F.lit(runs[-1][0] + 1 if runs else 1), "day": F.lit(day)})
        .coalesce(DAY_FILES)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run", "day")
        .parquet(f"{root}/state")
    )


def refresh(spark: SparkSession, root: str, events: DataFrame, props: DataFrame, cats: DataFrame) -> DataFrame:
    """Apply every day not yet applied, oldest first, then store and return the fact table."""
    applied = {day for _, day in applied_runs(spark, root)}
    for day in pending_days(events, props):
        if day not in applied:
            apply_day(spark, root, events, props, day)
    runs = applied_runs(spark, root)
    if not runs:
        return spark.createDataFrame([], ", ".join(f"{c} int" for c in ITEM_COLUMNS))
    write_lake(facts_from_state(read_state(spark, root, runs[-1][0]), cats), f"{root}/items")
    return read_lake(spark, f"{root}/items")


def stored_by_day(df: DataFrame, path: str) -> DataFrame:
    """Store feed rows in one partition per UTC day, as a daily feed arrives, and open them."""
    dated = df.withColumn(FEED_DAY, epoch_ms_to_date("timestamp"))
    overwrite_partitions(dated, path, FEED_DAY)
    return df.sparkSession.read.schema(dated.schema).parquet(path)


def incremental_item_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item fact table by applying the feeds one UTC day at a time."""
    root = run_dir(spark, "incremental-facts")
    return refresh(
        spark,
        root,
        stored_by_day(shop_events(spark, data_dir), f"{root}/feeds/events"),
        stored_by_day(item_properties(spark, data_dir), f"{root}/feeds/props"),
        category_tree(spark, data_dir),
    )
