"""Dated copies of the fact table are spread over the days last."""

from __future__ import annotations

import datetime as dt

from shoplake import schemas
from shoplake.operators import snapshots

D = 86_400_000


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshots_repeat_days_after_every_join_on_items(spark):
    events = spark.createDataFrame([(5, 1, "view", 1, None), (2 * D, 1, "view", 1, None)], schemas.RAW_EVENTS)
    props = spark.createDataFrame([(1, 1, "categoryid", "7"), (D, 1, "available", "1")], schemas.RAW_PROPERTIES)
    cats = spark.createDataFrame([(7, 3)], schemas.RAW_CATEGORIES)
    facts = snapshots.fact_snapshots(cats, events, props, snapshots.feed_days(events, props))
    day = dt.date(1970, 1, 1)
    assert sorted(tuple(r) for r in facts.collect()) == [
        (day + dt.timedelta(1), 1, 7, 3, 1, 0, 0, 1), (day + dt.timedelta(2), 1, 7, 3, 2, 0, 0, 1)
    ]
    joins = [line for line in _plan(facts).splitlines() if "Join" in line and "snapshot_date" in line]
    assert joins == []
