"""The item fact table: current category, parent, availability and funnel counts.

Plan shape: the newest-date rows of both properties come from one grouped
maximum and one semi-join on (item, property, date); one grouping by item
then gathers each item's newest category and availability rows, and
exploding the two lists gives their combinations (ties multiply). The result
is partitioned by item, so the join with the per-item event counts needs no
further shuffle of it. A single aggregate of the events supplies all three
counts, with one scan of the event log. Whether the small category tree is
broadcast for the one-hop parent lookup is left to Spark, which knows its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import lenient_int
from shoplake.operators.funnel import pivot_counts, with_counts
from shoplake.operators.history import current_property, latest_rows
from shoplake.schemas import AVAILABILITY_PROPERTY, CATEGORY_PROPERTY

ITEM_COLUMNS = ["itemid", "categoryid", "parentid", "views", "added_to_cart", "purchased", "available"]


def current_category(props: DataFrame) -> DataFrame:
    """Newest-date categoryid rows per item, ties and repeats kept: itemid, categoryid."""
    return current_property(props, CATEGORY_PROPERTY, "categoryid")


def current_availability(props: DataFrame) -> DataFrame:
    """Newest-date available rows per item, ties and repeats kept: itemid, available."""
    return current_property(props, AVAILABILITY_PROPERTY, "available")


def with_parent(rows: DataFrame, cats: DataFrame) -> DataFrame:
    """Left-join the immediate parent of each row's category (one hop).

    A category listed several times multiplies rows; NULL, root and unknown
    categories get a NULL parent. Output columns: categoryid, the other
    columns of ``rows``, parentid.
    """
    parents = cats.select("categoryid", "parentid").where(F.col("categoryid").isNotNull())
    return rows.join(parents, "categoryid", "left")


def item_category_parent(props: DataFrame, cats: DataFrame) -> DataFrame:
    """Current-category rows with their parent: categoryid, itemid, parentid."""
    return with_parent(current_category(props), cats).select("categoryid", "itemid", "parentid")


def item_funnel(props: DataFrame, cats: DataFrame, events: DataFrame) -> DataFrame:
    """Item, category and parent rows with all-time view, cart and purchase counts."""
    rows = item_category_parent(props, cats)
    counts = pivot_counts(events.where(F.col("itemid").isNotNull()).select("itemid", "event"))
    return with_counts(rows, counts).select(
        "categoryid", "itemid", "parentid", "views", "added_to_cart", "purchased"
    )


def current_members(props: DataFrame) -> DataFrame:
    """Items with both a newest categoryid row and a newest available row: every combination.

    Output: itemid, categoryid, available, one row per pair of the item's
    newest category row and newest availability row.
    """
    rows = props.where(F.col("property").isin(CATEGORY_PROPERTY, AVAILABILITY_PROPERTY))
    newest = latest_rows(rows, ["itemid", "property"], "date")
    # Equal rows are counted first, so however often a row repeats, an item's list stays short.
    counted = newest.groupBy("itemid", "property", lenient_int("value").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    value = F.struct("v", "n")
    per_item = counted.groupBy("itemid").agg(
        F.collect_list(F.when(F.col("property") == CATEGORY_PROPERTY, value)).alias("_cats"),
        F.collect_list(F.when(F.col("property") == AVAILABILITY_PROPERTY, value)).alias("_avail"),
    )
    return (
        per_item.select("itemid", F.explode("_cats").alias("_c"), "_avail")
        .select("itemid", "_c", F.explode("_avail").alias("_a"))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), (F.col("_c.n") * F.col("_a.n")).cast("int"))))
        .select("itemid", F.col("_c.v").alias("categoryid"), F.col("_a.v").alias("available"))
    )


def item_facts(cats: DataFrame, events: DataFrame, props: DataFrame) -> DataFrame:
    """Build the item fact table from the lake tables ``cats``, ``events`` and ``props``.

    An item appears once per combination of its newest category rows, its
    newest availability rows and its category's tree rows; only the counts
    are zero-filled.
    """
    placed = with_parent(current_members(props), cats)
    counts = pivot_counts(events.where(F.col("itemid").isNotNull()).select("itemid", "event"))
    return with_counts(placed, counts).select(*ITEM_COLUMNS)
