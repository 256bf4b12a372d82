"""Invariants of the fact table on generated inputs."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from table_helpers import spark_rows
from shoplake import schemas
from shoplake.operators import conversions
from shoplake.operators.facts import item_facts

DAY = 86_400_000
# Generated rows for the test: small ids so that items, dates and categories collide often.
event_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 5 * DAY)),
        st.one_of(st.none(), st.integers(1, 4)),
        st.one_of(st.none(), st.sampled_from(["view", "addtocart", "transaction", "View", "click"])),
        st.one_of(st.none(), st.integers(1, 6)),
        st.one_of(st.none(), st.integers(1, 3)),
    ),
    max_size=25,
)
property_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(2 * DAY, 5 * DAY)),
        st.one_of(st.none(), st.integers(1, 6)),
        st.sampled_from(["categoryid", "available", "Categoryid", "321"]),
        st.one_of(st.none(), st.sampled_from(["1", "0", "10", "11", " 12", "1.5", "abc", ""])),
    ),
    max_size=25,
)
CATS = [(10, 1), (11, 1), (11, 2), (12, None), (1, None)]


def _facts(spark, events, props, partitions=None):
    ev = spark.createDataFrame(events, schemas.RAW_EVENTS)
    pr = spark.createDataFrame(props, schemas.RAW_PROPERTIES)
    if partitions:
        ev, pr = ev.repartition(partitions), pr.repartition(partitions)
    cats = spark.createDataFrame(CATS, schemas.RAW_CATEGORIES)
    return item_facts(cats, conversions.lake_events(ev), conversions.lake_properties(pr))


@settings(max_examples=8, deadline=None)
@given(events=event_rows, props=property_rows)
def test_order_partitions_and_older_rows_change_nothing(spark, events, props):
    base = _facts(spark, events, props)
    want = spark_rows(base)
    assert spark_rows(_facts(spark, list(reversed(events)), list(reversed(props)), partitions=3)) == want
    # A property row older than every dated row of the same item and property changes nothing.
    dated = {itemid for ts, itemid, prop, _ in props if ts is not None and itemid is not None and prop == "categoryid"}
    older = [(0, itemid, "categoryid", "99") for itemid in sorted(dated)]
    assert spark_rows(_facts(spark, events, props + older)) == want
    assert base.where(F.col("views").isNull() | F.col("added_to_cart").isNull() | F.col("purchased").isNull()).count() == 0
