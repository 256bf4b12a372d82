"""One row per item: everything the property history currently says about it.

Rows are reduced in steps, each combined on the map side: first per (item,
property, date), then to the newest date per (item, property), then per item.
An item with a very long history therefore never meets in one task as raw rows,
and the history is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import lenient_int
from shoplake.operators.funnel import pivot_counts, with_counts
from shoplake.schemas import AVAILABILITY_PROPERTY, CATEGORY_PROPERTY


def _newest_states(props: DataFrame, *state) -> DataFrame:
    """Per (itemid, property), NULL properties included: first date, newest date and ``state`` on the newest."""
    dated = props.where(F.col("itemid").isNotNull() & F.col("date").isNotNull())
    daily = dated.groupBy("itemid", "property", "date").agg(F.struct(*state).alias("state"))
    return daily.groupBy("itemid", "property").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.max_by("state", "date").alias("state")
    )


def _current(name: str, alias: str):
    return F.max(F.when(F.col("property") == name, F.col("state.number"))).alias(alias)


def item_dimension(props: DataFrame) -> DataFrame:
    """Current category and availability, number of properties, first and last date of every item."""
    return _newest_states(props, F.min(lenient_int("value")).alias("number")).groupBy("itemid").agg(
        _current(CATEGORY_PROPERTY, "categoryid"),
        _current(AVAILABILITY_PROPERTY, "available"),
        F.count("property").alias("properties"),
        F.min("first_date").alias("first_seen"),
        F.max("last_date").alias("last_updated"),
    )


def item_profiles(cats: DataFrame, events: DataFrame, props: DataFrame) -> DataFrame:
    """One record per item: category, parent, availability, funnel counts and all current attributes.

    ``attributes`` maps each property to its distinct values on its newest
    date, sorted; NULL values are left out. A category with several parents
    shows the smallest.
    """
    states = _newest_states(
        props, F.min(lenient_int("value")).alias("number"), F.collect_set("value").alias("texts")
    )
    entry = F.when(F.col("property").isNotNull(), F.struct("property", F.array_sort("state.texts").alias("texts")))
    items = states.groupBy("itemid").agg(
        _current(CATEGORY_PROPERTY, "categoryid"),
        _current(AVAILABILITY_PROPERTY, "available"),
        F.map_from_entries(F.collect_list(entry)).alias("attributes"),
    )
    parents = cats.groupBy("categoryid").agg(F.min("parentid").alias("parentid"))
    counts = pivot_counts(events.where(F.col("itemid").isNotNull()).select("itemid", "event"))
    return with_counts(items.join(parents, "categoryid", "left"), counts, narrow=False).select(
        "itemid", "categoryid", "parentid", "available", "views", "added_to_cart", "purchased", "attributes"
    )
