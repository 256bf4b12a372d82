"""Jobs that store state: incremental refresh, upserts, partition rewrites, quarantine splits, overwrites."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from table_helpers import rows_of, sf_dir, spark_rows
from shoplake import schemas
from shoplake.operators import conversions, history, quality
from shoplake.operators.facts import item_facts
from shoplake.plans import incremental, quality as quality_plans, timeline
from shoplake.sources import overwrite_partitions, publish_table, read_lake, write_lake

D = 86_400_000
# Made-up feed rows over three days: ties, a malformed value, a newer date replacing an older one.
EVENTS = [
    (None, 1, "view", 1, None),
    (0 * D + 10, 1, "view", 1, None),
    (0 * D + 20, 1, "addtocart", 1, None),
    (1 * D + 5, 2, "transaction", 1, 7),
    (1 * D + 6, 2, "view", 2, None),
    (2 * D + 1, 3, "View", 2, None),
    (2 * D + 2, 3, "view", 3, None),
    (2 * D + 3, 3, "view", None, None),
]
PROPS = [
    (0 * D + 1, 1, "categoryid", "10"),
    (0 * D + 1, 1, "available", "1"),
    (1 * D + 1, 1, "categoryid", "11"),
    (1 * D + 2, 1, "categoryid", "11"),
    (0 * D + 1, 2, "categoryid", "10"),
    (2 * D + 1, 2, "categoryid", "abc"),
    (2 * D + 1, 2, "available", "0"),
    (2 * D + 2, 2, "available", "1.0"),
    (None, 3, "categoryid", "10"),
    (0 * D + 5, 3, "available", "1"),
]
CATS = [(10, 1), (11, 1), (11, 2), (1, None)]


def _frames(spark):
    return (
        spark.createDataFrame(EVENTS, schemas.RAW_EVENTS),
        spark.createDataFrame(PROPS, schemas.RAW_PROPERTIES),
        spark.createDataFrame(CATS, schemas.RAW_CATEGORIES),
    )


def test_incremental_equals_rebuild_and_restarts(spark):
    events, props, cats = _frames(spark)
    want = spark_rows(item_facts(cats, conversions.lake_events(events), conversions.lake_properties(props)))
    root = tempfile.mkdtemp(prefix="incremental-")
    days = incremental.pending_days(events, props)
    assert days == [dt.date(1970, 1, 1), dt.date(1970, 1, 2), dt.date(1970, 1, 3)]
    # A run that stops after the first day, then a restart that resumes.
    incremental.apply_day(spark, root, events, props, days[0])
    assert incremental.applied_runs(spark, root) == [(1, days[0])]
    got = incremental.refresh(spark, root, events, props, cats)
    assert spark_rows(got) == want
    # Rerunning an applied day, or the whole refresh, changes nothing.
    incremental.apply_day(spark, root, events, props, days[1])
    assert spark_rows(incremental.refresh(spark, root, events, props, cats)) == want


def test_incremental_takes_late_days_and_times_before_the_epoch(spark):
    events, props, cats = _frames(spark)
    early = spark.createDataFrame([(-500, 1, "view", 1, None), (-D - 5, 1, "view", 1, None)], schemas.RAW_EVENTS)
    events = events.unionByName(early)
    want = spark_rows(item_facts(cats, conversions.lake_events(events), conversions.lake_properties(props)))
    root = tempfile.mkdtemp(prefix="incremental-late-")
    days = incremental.pending_days(events, props)
    for day in [days[-1], days[1]]:
        incremental.apply_day(spark, root, events, props, day)
    assert spark_rows(incremental.refresh(spark, root, events, props, cats)) == want


def test_upsert_merge_is_idempotent(spark):
    _, props, _ = _frames(spark)
    lake = conversions.lake_properties(props).where(F.col("date").isNotNull())
    cutoff = F.lit("1970-01-02").cast("date")
    state = history.newest_values(lake.where(F.col("date") < cutoff))
    batch = lake.where(F.col("date") >= cutoff)
    once = timeline.merge_current_properties(state, batch)
    root = tempfile.mkdtemp(prefix="upsert-")
    write_lake(once, f"{root}/v1")
    twice = timeline.merge_current_properties(read_lake(spark, f"{root}/v1"), batch)
    want = spark_rows(history.newest_values(lake))
    assert spark_rows(once) == want
    assert spark_rows(twice) == want


def test_lake_overwrite_keeps_only_the_last_rows(spark):
    path = tempfile.mkdtemp(prefix="lake-") + "/t"
    write_lake(spark.createDataFrame([(1,), (2,)], "x int"), path, files=4)
    write_lake(spark.createDataFrame([(3,)], "x int"), path, files=4)
    assert spark_rows(read_lake(spark, path)) == [(3,)]
    write_lake(spark.range(100).select(F.col("id").cast("int").alias("x")), path, files=4)
    assert len(read_lake(spark, path).inputFiles()) <= 4


def test_publish_replaces_table_contents(spark):
    where = tempfile.mkdtemp(prefix="wh-")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS pub_test LOCATION '{where}/pub_test.db'")
    publish_table(spark.createDataFrame([(1, "a")], "k int, v string"), "t", "pub_test", location=f"{where}/t")
    publish_table(spark.createDataFrame([(2, "b")], "k int, v string"), "t", "pub_test", location=f"{where}/t")
    assert spark_rows(spark.table("pub_test.t")) == [(2, "b")]


def test_partition_rewrite_touches_only_given_days(spark):
    path = tempfile.mkdtemp(prefix="by-day-") + "/events"
    rows = spark.createDataFrame([(1, "2026-03-01"), (2, "2026-03-02"), (3, None)], "x int, d string").withColumn(
        "event_date", F.col("d").cast("date")
    ).drop("d")
    overwrite_partitions(rows, path, "event_date")
    overwrite_partitions(rows.where(F.col("event_date") == "2026-03-02").withColumn("x", F.lit(9)), path, "event_date")
    got = spark_rows(read_lake(spark, path).select("x", F.col("event_date").cast("string")))
    assert got == rows_of([(1, "2026-03-01"), (9, "2026-03-02"), (3, None)])
    overwrite_partitions(rows.where(F.col("event_date") == "2026-03-02").withColumn("x", F.lit(9)), path, "event_date")
    assert spark_rows(read_lake(spark, path).select("x", F.col("event_date").cast("string"))) == got


def test_quarantine_split_keeps_every_row(spark):
    events, _, _ = _frames(spark)
    tagged = events.select("*", quality.event_reason().alias("reason"))
    path = tempfile.mkdtemp(prefix="quarantine-") + "/events"
    clean, quarantined = quality_plans.split_by_reason(tagged, path)
    n_clean, n_bad = spark.read.parquet(clean).count(), spark.read.parquet(quarantined).count()
    assert n_clean + n_bad == len(EVENTS)
    assert spark.read.parquet(clean).where(F.col("reason").isNotNull()).count() == 0
    reasons = sorted(r[0] for r in spark.read.parquet(quarantined).select("reason").collect())
    assert reasons == ["null_item", "null_timestamp", "unknown_event"]


def test_events_by_day_counts_every_row(spark):
    folder = sf_dir("sf0.001")
    total = spark.read.parquet(f"{folder}/shop_events.parquet").count()
    got = timeline.events_by_day_write(spark, folder)
    assert got.agg(F.sum("rows")).first()[0] == total
