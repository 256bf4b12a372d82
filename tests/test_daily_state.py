"""The daily refresh stores each day's rows once."""

from __future__ import annotations

import tempfile

from shoplake import schemas
from shoplake.plans import incremental

D = 86_400_000


def test_a_day_adds_only_its_own_rows_to_the_state(spark):
    events = spark.createDataFrame([(i, 1, "view", i, None) for i in range(50)] + [(D, 1, "view", 1, None), (2 * D, 1, "other", 1, None)], schemas.RAW_EVENTS)
    props = spark.createDataFrame([], schemas.RAW_PROPERTIES)
    root = tempfile.mkdtemp(prefix="incremental-size-")
    fed = incremental.stored_by_day(events, f"{root}/feeds/events")
    for day in incremental.pending_days(fed, props):
        incremental.apply_day(spark, root, fed, props, day)
    stored = spark.read.parquet(f"{root}/state").where("kind = 'event'").groupBy("run").count()
    assert sorted(tuple(r) for r in stored.collect()) == [(1, 50), (2, 1)]
    # A day whose rows count nowhere is applied all the same.
    assert [run for run, _ in incremental.applied_runs(spark, root)] == [1, 2, 3]
    assert incremental.read_state(spark, root, 3).where("itemid = 1").select("n").collect() == [(2,)]
