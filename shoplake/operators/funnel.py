"""Per-item event counts: views, cart additions and purchases.

Counts come from one grouped aggregate with a conditional count per label,
so Spark combines partial counts on the map side before the shuffle and a
very popular item costs one partial row per task, not one row per event.
Labels are matched exactly; other spellings count nowhere.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import narrow_count
from shoplake.operators.dealing import dealt
from shoplake.schemas import FUNNEL_EVENTS


def label_counts(event_col: str = "event", mapping: Mapping[str, str] = FUNNEL_EVENTS) -> list:
    """One ``count_if(event = label)`` aggregate per (label, column) of ``mapping``."""
    return [F.count_if(F.col(event_col) == F.lit(label)).alias(name) for label, name in mapping.items()]


def event_counts(events: DataFrame, keys=("itemid", "event")) -> DataFrame:
    """Rows per (itemid, event label); the count skips NULL labels, so a NULL-label group has 0."""
    return events.groupBy(*keys).agg(F.count("event").alias("event_count"))


def pivot_counts(events: DataFrame, key: str = "itemid", mapping: Mapping[str, str] = FUNNEL_EVENTS) -> DataFrame:
    """One row per ``key`` value (NULL included) with one count column per funnel label."""
    return events.groupBy(key).agg(*label_counts(mapping=mapping))


def with_counts(rows: DataFrame, counts: DataFrame, key: str = "itemid", narrow: bool = True) -> DataFrame:
    """Attach the count columns of ``counts`` to ``rows``; missing counts become 0.

    With ``narrow`` the counts become 32-bit integers and an overflow fails
    the job rather than wrapping around.
    """
    count_cols = [c for c in counts.columns if c != key]
    joined = rows.join(counts, key, "left")
    out = []
    for c in joined.columns:
        if c in count_cols:
            filled = F.coalesce(F.col(c), F.lit(0))
            out.append((narrow_count(filled) if narrow else filled).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def conversion_rates(events: DataFrame) -> DataFrame:
    """Per item with views: view, cart and purchase rows, and cart and purchase rates per view."""
    counts = pivot_counts(events.where(F.col("itemid").isNotNull()))
    return counts.where(F.col("views") > 0).select(
        "itemid",
        "views",
        "added_to_cart",
        "purchased",
        (F.col("added_to_cart") / F.col("views")).alias("cart_rate"),
        (F.col("purchased") / F.col("views")).alias("purchase_rate"),
    )


def distinct_visitors(events: DataFrame) -> DataFrame:
    """Exact distinct viewers and buyers per item.

    One row per (item, visitor) comes first, which spreads a popular item over
    many tasks and leaves plain counts. Few rows repeat such a pair, so they are
    dealt out before they are grouped.
    """
    valid = events.where(F.col("itemid").isNotNull() & F.col("visitorid").isNotNull()).select("itemid", "visitorid", "event")
    pairs = dealt(valid, ["itemid", "visitorid"], events.count()).groupBy("itemid", "visitorid").agg(*label_counts())
    return pairs.groupBy("itemid").agg(
        F.count_if(F.col("views") > 0).alias("viewers"), F.count_if(F.col("purchased") > 0).alias("buyers")
    )
