"""Operators over the dated property history (entity-attribute-value rows).

The newest date of a key gives its current value, and every row on that date
counts: same-day updates are ties, and repeated rows stay. "Newest rows per
key" is computed as a grouped maximum joined back on (key, date) rather than
as a ranking window. The maximum is a partial aggregate, and the join back is
on the date as well as the key, so an item with a very long history is spread
over as many tasks as it has dates instead of landing in one window task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import lenient_int


def all_present(cols: Sequence[str]) -> Column:
    """TRUE when none of ``cols`` is NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def latest_rows(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Every row whose ``order_col`` equals the largest one of its key, ties and repeats kept.

    Rows with a NULL key or a NULL ``order_col`` never qualify.
    """
    keys = list(keys)
    valid = df.where(all_present([*keys, order_col]))
    newest = valid.groupBy(*keys).agg(F.max(order_col).alias(order_col))
    return valid.join(newest, [*keys, order_col], "left_semi")


def distinct_keys(df: DataFrame, cols: Sequence[str] = ("itemid",)) -> DataFrame:
    """Each combination of ``cols`` once, NULL included as a value."""
    return df.select(*cols).distinct()


def latest_date(props: DataFrame, keys: Sequence[str] = ("itemid",), date_col: str = "date") -> DataFrame:
    """Newest date per key, NULL dates ignored."""
    return props.where(F.col(date_col).isNotNull()).groupBy(*keys).agg(F.max(date_col).alias(date_col))


def property_rows(props: DataFrame, name: str) -> DataFrame:
    """Rows of one property, matched exactly (case and spaces matter, NULL never matches)."""
    return props.where(F.col("property") == F.lit(name))


def current_property(props: DataFrame, name: str, alias: str) -> DataFrame:
    """Newest-date rows of property ``name`` per item, value read leniently as ``alias``.

    ``props`` is in lake layout (itemid, property, value, date). One output
    row per kept row, so ties and repeats multiply; a malformed newest value
    reads as NULL and never falls back to an older one.
    """
    newest = latest_rows(property_rows(props, name), ["itemid"], "date")
    return newest.select("itemid", lenient_int("value").alias(alias))


def current_property_value(props: DataFrame, name: str, alias: str) -> DataFrame:
    """One row per item: the smallest lenient integer among its newest-date rows of ``name``."""
    return current_property(props, name, alias).groupBy("itemid").agg(F.min(alias).alias(alias))


def newest_values(props: DataFrame) -> DataFrame:
    """Distinct values of each (itemid, property) on its newest date, with their row counts.

    Output: itemid, property, value, value_date, rows. Values are compared as
    text and NULL is one value.
    """
    newest = latest_rows(props, ["itemid", "property"], "date")
    return newest.groupBy("itemid", "property", "value", F.col("date").alias("value_date")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def latest_dates_with_counts(props: DataFrame) -> DataFrame:
    """Newest date per (itemid, property) and how many rows fall on it."""
    newest = latest_rows(props, ["itemid", "property"], "date")
    return newest.groupBy("itemid", "property", F.col("date").alias("latest_date")).agg(
        F.count(F.lit(1)).alias("rows_on_latest")
    )


def values_as_of(props: DataFrame, day) -> DataFrame:
    """Like :func:`newest_values`, but only rows dated on or before ``day`` count."""
    return newest_values(props.where(F.col("date") <= F.lit(day).cast("date")))


def daily_value_sets(props: DataFrame) -> DataFrame:
    """Per (itemid, property, date): the sorted distinct non-NULL values of that date."""
    valid = props.where(F.col("itemid").isNotNull() & F.col("property").isNotNull() & F.col("date").isNotNull())
    return valid.groupBy("itemid", "property", "date").agg(F.array_sort(F.collect_set("value")).alias("values"))


def value_change_log(props: DataFrame) -> DataFrame:
    """Dates on which a property's value set differs from its previous date's set.

    The first date of each (itemid, property) always gives a row, with
    ``previous`` NULL. The window runs over one row per (item, property,
    date), already reduced from the raw rows.
    """
    daily = daily_value_sets(props)
    w = Window.partitionBy("itemid", "property").orderBy("date")
    with_prev = daily.withColumn("previous", F.lag("values").over(w)).withColumn(
        "is_first", F.row_number().over(w) == 1
    )
    return with_prev.where(F.col("is_first") | (F.col("values") != F.col("previous"))).select(
        "itemid", "property", "date", "values", "previous"
    )


def daily_states(props: DataFrame, name: str, state_col: str) -> DataFrame:
    """Per item and date of property ``name``: the smallest lenient integer of that date's values."""
    rows = property_rows(props, name).where(F.col("itemid").isNotNull() & F.col("date").isNotNull())
    return rows.groupBy("itemid", "date").agg(F.min(lenient_int("value")).alias(state_col))


def validity_intervals(states: DataFrame, key: str, state_col: str) -> DataFrame:
    """Collapse dated states into validity intervals (a slowly changing dimension).

    ``states`` has one row per (key, date). Runs of consecutive dates with an
    equal state (NULL equal to NULL) form one interval; ``valid_to`` is the
    first date of the next interval, NULL for the last one.
    """
    w = Window.partitionBy(key).orderBy("date")
    marked = states.withColumn(
        "starts", ~F.coalesce(F.lag(state_col).over(w).eqNullSafe(F.col(state_col)) & (F.row_number().over(w) > 1), F.lit(False))
    )
    starts = marked.where("starts").select(key, state_col, F.col("date").alias("valid_from"))
    w2 = Window.partitionBy(key).orderBy("valid_from")
    return starts.withColumn("valid_to", F.lead("valid_from").over(w2))


def overlaps(left: DataFrame, right: DataFrame, key: str, end) -> DataFrame:
    """Spans over which an interval of ``left`` and one of ``right`` hold for the same key.

    Both have valid_from and valid_to (exclusive); an open interval lasts until ``end`` (exclusive).
    Returns the key, both sides' other columns, valid_from and valid_to. A key has at most one
    interval a day on each side, so no key's share of the join outgrows the calendar.
    """
    until = F.lit(end).cast("date")
    closed = [side.withColumn("valid_to", F.coalesce("valid_to", until)) for side in (left, right)]
    other = closed[1].withColumnsRenamed({"valid_from": "_from", "valid_to": "_to"})
    both = closed[0].join(other, key).withColumns(
        {"valid_from": F.greatest("valid_from", "_from"), "valid_to": F.least("valid_to", "_to")}
    )
    return both.where(F.col("valid_from") < F.col("valid_to")).drop("_from", "_to")
