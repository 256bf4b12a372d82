"""The item fact table as it stood at the end of given days, all days in one job.

The history is reduced to one row per item and date before anything is
repeated per day, so the work grows with the snapshots' own size, not with
the number of days times the feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import epoch_ms_to_date, lenient_int, narrow_count
from shoplake.operators.facts import ITEM_COLUMNS, with_parent
from shoplake.operators.funnel import label_counts
from shoplake.schemas import AVAILABILITY_PROPERTY, CATEGORY_PROPERTY, FUNNEL_EVENTS


def feed_days(events: DataFrame, props: DataFrame) -> DataFrame:
    """Distinct UTC dates on which the raw event or property feed has rows: snapshot_date."""
    days = events.select(epoch_ms_to_date("timestamp").alias("snapshot_date")).unionByName(
        props.select(epoch_ms_to_date("timestamp").alias("snapshot_date"))
    )
    return days.where(F.col("snapshot_date").isNotNull()).distinct()


def _dated_values(props: DataFrame) -> DataFrame:
    """Per item and date, each property's values of that date with their rows, NULL where it has none."""
    rows = props.where(
        F.col("property").isin(CATEGORY_PROPERTY, AVAILABILITY_PROPERTY) & F.col("itemid").isNotNull() & F.col("timestamp").isNotNull()
    )
    counted = rows.groupBy("itemid", epoch_ms_to_date("timestamp").alias("date"), "property", lenient_int("value").alias("value")).agg(
        F.count(F.lit(1)).alias("copies")
    )

    def found(name: str) -> Column:
        values = F.collect_list(F.when(F.col("property") == name, F.struct("value", "copies")))
        return F.when(F.size(values) > 0, values)

    return counted.groupBy("itemid", "date").agg(
        found(CATEGORY_PROPERTY).alias("_cats"), found(AVAILABILITY_PROPERTY).alias("_avail")
    )


def _dated_counts(events: DataFrame) -> DataFrame:
    """Event counts per item and date; rows without a time count from the start."""
    start = F.lit("0001-01-01").cast("date")
    return events.where(F.col("itemid").isNotNull()).groupBy(
        "itemid", F.coalesce(epoch_ms_to_date("timestamp"), start).alias("date")
    ).agg(*label_counts())


def fact_snapshots(cats: DataFrame, events: DataFrame, props: DataFrame, days: DataFrame) -> DataFrame:
    """Item facts as of each ``snapshot_date`` of ``days``, from the raw feeds.

    A snapshot holds what the fact table would hold if the feeds ended with
    that day: same membership, ties and repeats. Later rows never change it.
    An item's facts are put together once for each date on which they change
    and repeated for the days until the next change at the very end.
    """
    by_date = Window.partitionBy("itemid").orderBy("date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = _dated_values(props).join(_dated_counts(events), ["itemid", "date"], "full").select(
        "itemid",
        "date",
        F.lead("date").over(by_date).alias("_until"),
        *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("_cats", "_avail")],
        *[narrow_count(F.coalesce(F.sum(c).over(so_far), F.lit(0))).alias(c) for c in FUNNEL_EVENTS.values()],
    )
    # Items without a category or an availability so far drop out here.
    members = states.withColumn("_c", F.explode("_cats")).withColumn("_a", F.explode("_avail")).withColumns(
        {"categoryid": F.col("_c.value"), "available": F.col("_a.value"), "_copies": F.col("_c.copies") * F.col("_a.copies")}
    ).drop("_cats", "_avail", "_c", "_a")
    # One row with all days: a calendar, however large the feeds are.
    calendar = days.agg(F.collect_set("snapshot_date").alias("_days"))

    def valid(day: Column) -> Column:
        return (day >= F.col("date")) & (F.col("_until").isNull() | (day < F.col("_until")))

    return (
        with_parent(members, cats)
        .join(F.broadcast(calendar))
        .withColumn("snapshot_date", F.explode(F.filter("_days", valid)))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))))
        .select("snapshot_date", *ITEM_COLUMNS)
    )
