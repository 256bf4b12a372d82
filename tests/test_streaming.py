"""Streams survive a stop and restart: results after two runs equal the batch answer over all rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

import pytest

from shoplake.plans import streams
from table_helpers import sf_dir, spark_rows
from shoplake import schemas
from shoplake.operators import conversions, funnel, history
from shoplake.streaming import jobs

H = 3_600_000
# Made-up event rows for the test: repeats, a late row, other spellings, NULLs.
WAVE_1 = [
    (1 * H, 1, "view", 10, None),
    (1 * H, 1, "view", 10, None),
    (1 * H + 60_000, 1, "addtocart", 10, None),
    (1 * H + 120_000, 1, "transaction", 10, 500),
    (2 * H, 2, "View", 11, None),
    (2 * H + 10, 2, "view", 11, None),
    (None, 3, "view", 12, None),
    (5 * H, None, "view", None, None),
]
WAVE_2 = [
    (1 * H + 30 * 60_000, 1, "view", 12, None),  # late: bridges nothing, still in the first visit
    (1 * H, 1, "view", 10, None),  # a third copy arriving later
    (3 * H, 2, "view", 11, None),
    (2 * H + 1_800_000 + 10, 2, "view", 13, None),  # exactly one gap after the previous row
    (10 * H, 4, "click", 14, None),
]
# Made-up property rows: a newer date replaces, an equal date adds, an older date changes nothing.
PROPS_1 = [(1 * H, 10, "categoryid", "5"), (1 * H, 10, "available", "1"), (30 * H, 11, "categoryid", "7")]
PROPS_2 = [(1 * H + 5, 10, "categoryid", "6"), (50 * H, 10, "available", "0"), (2 * H, 11, "categoryid", "8")]


def _write_wave(spark, folder, rows, schema, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def _stream(spark, folder, schema):
    return jobs.feed_stream(spark, f"{folder}/*", schema, glob="*.parquet", max_files_per_trigger=1)


def _two_runs(spark, start, rows_1, rows_2, schema):
    """Run a stream over the first wave, stop, add the second wave and run again on the same checkpoint."""
    root = tempfile.mkdtemp(prefix="stream-test-")
    src = f"{root}/source"
    _write_wave(spark, src, rows_1, schema, "wave1")
    start(_stream(spark, src, schema), f"{root}/sink", f"{root}/checkpoint").awaitTermination()
    _write_wave(spark, src, rows_2, schema, "wave2")
    start(_stream(spark, src, schema), f"{root}/sink", f"{root}/checkpoint").awaitTermination()
    # A third run with nothing new must change nothing.
    start(_stream(spark, src, schema), f"{root}/sink", f"{root}/checkpoint").awaitTermination()
    return f"{root}/sink", spark.createDataFrame(rows_1 + rows_2, schema)


def test_ingest_stream_restart(spark):
    sink, everything = _two_runs(spark, jobs.ingest_events_stream, WAVE_1, WAVE_2, schemas.RAW_EVENTS)
    assert spark_rows(spark.read.parquet(sink)) == spark_rows(conversions.lake_events(everything))


def test_dedup_stream_restart(spark):
    sink, everything = _two_runs(spark, jobs.dedup_events_stream, WAVE_1, WAVE_2, schemas.RAW_EVENTS)
    assert spark_rows(spark.read.parquet(sink)) == spark_rows(everything.distinct())


def test_funnel_stream_restart(spark):
    sink, everything = _two_runs(spark, jobs.item_funnel_stream, WAVE_1, WAVE_2, schemas.RAW_EVENTS)
    want = funnel.pivot_counts(everything.where(F.col("itemid").isNotNull()))
    assert spark_rows(jobs.read_item_funnel(spark, sink)) == spark_rows(want)


def test_hourly_stream_restart(spark):
    sink, everything = _two_runs(spark, jobs.hourly_item_views_stream, WAVE_1, WAVE_2, schemas.RAW_EVENTS)
    got = spark_rows(jobs.read_hourly_item_views(spark, sink))
    want = spark_rows(jobs._hourly_partials(everything))
    assert got == want and len(got) > 0


def test_current_properties_stream_restart(spark):
    sink, everything = _two_runs(spark, jobs.current_properties_stream, PROPS_1, PROPS_2, schemas.RAW_PROPERTIES)
    want = history.newest_values(conversions.lake_properties(everything))
    got = spark_rows(jobs.read_current_properties(spark, sink))
    assert got == spark_rows(want)
    assert (10, "categoryid", "5", "1970-01-01", 1) in got and (10, "categoryid", "6", "1970-01-01", 1) in got


def test_compaction_keeps_merged_results(spark):
    root = tempfile.mkdtemp(prefix="stream-compact-")
    src, sink, checkpoint = f"{root}/source", f"{root}/counts", f"{root}/checkpoint"
    _write_wave(spark, src, WAVE_1, schemas.RAW_EVENTS, "wave1")
    jobs.item_funnel_stream(_stream(spark, src, schemas.RAW_EVENTS), sink, checkpoint).awaitTermination()
    jobs.fold_partials(spark, sink, jobs.merge_funnel_partials)
    _write_wave(spark, src, WAVE_2, schemas.RAW_EVENTS, "wave2")
    jobs.item_funnel_stream(_stream(spark, src, schemas.RAW_EVENTS), sink, checkpoint).awaitTermination()
    everything = spark.createDataFrame(WAVE_1 + WAVE_2, schemas.RAW_EVENTS)
    want = spark_rows(funnel.pivot_counts(everything.where(F.col("itemid").isNotNull())))
    assert spark_rows(jobs.read_item_funnel(spark, sink)) == want
    jobs.fold_partials(spark, sink, jobs.merge_funnel_partials)
    jobs.fold_partials(spark, sink, jobs.merge_funnel_partials)
    assert spark_rows(jobs.read_item_funnel(spark, sink)) == want
    assert jobs.newest_version(spark, sink).number == 2
    assert spark_rows(jobs.fold_partials(spark, sink, jobs.merge_funnel_partials)) == want


def test_long_runs_fold_as_they_go(spark, monkeypatch):
    monkeypatch.setattr(jobs, "FOLD_EVERY", 1)
    sink, everything = _two_runs(spark, jobs.hourly_item_views_stream, WAVE_1, WAVE_2, schemas.RAW_EVENTS)
    newest = jobs.newest_version(spark, sink).upto
    assert spark_rows(spark.read.parquet(f"{sink}_table/upto={newest}")) == spark_rows(jobs._hourly_partials(everything))


def test_a_stop_while_folding_keeps_the_older_version(spark):
    sink, everything = _two_runs(spark, jobs.item_funnel_stream, WAVE_1, WAVE_2, schemas.RAW_EVENTS)
    last = jobs.open_partials(spark, sink, jobs.Version()).agg(F.max("batch_id")).first()[0]
    spark.read.parquet(f"{sink}/after=-1/batch_id={last}").limit(0).write.parquet(f"{sink}_table/upto={last}")
    want = spark_rows(funnel.pivot_counts(everything.where(F.col("itemid").isNotNull())))
    assert spark_rows(jobs.read_item_funnel(spark, sink)) == want
    assert spark_rows(jobs.fold_partials(spark, sink, jobs.merge_funnel_partials)) == want


def test_readers_list_as_many_folders_after_many_folds(spark):
    sink = f"{tempfile.mkdtemp(prefix='stream-folds-')}/views"
    write = jobs._keyed_sink(sink, jobs._hourly_partials, jobs.merge_hourly_partials)
    listed = []
    for batch in range(6):
        write(spark.createDataFrame(WAVE_1, schemas.RAW_EVENTS), batch)
        listed.append(len(jobs.open_partials(spark, sink, jobs.newest_version(spark, sink)).inputFiles()))
        jobs.fold_partials(spark, sink, jobs.merge_hourly_partials)
    assert len(set(listed[1:])) == 1
    want = jobs._hourly_partials(spark.createDataFrame(WAVE_1 * 6, schemas.RAW_EVENTS))
    assert spark_rows(jobs.read_hourly_item_views(spark, sink)) == spark_rows(want)


def test_batches_replayed_or_running_during_a_fold_count_once(spark):
    sink = f"{tempfile.mkdtemp(prefix='stream-replay-')}/views"
    write = jobs._keyed_sink(sink, jobs._hourly_partials, jobs.merge_hourly_partials)
    rows = spark.createDataFrame(WAVE_1, schemas.RAW_EVENTS)
    write(rows, 0)
    jobs.fold_partials(spark, sink, jobs.merge_hourly_partials)
    write(rows, 0)  # replayed after the fold that covers it
    # A batch that began before the fold ends after it, beside the older partials.
    jobs._hourly_partials(rows).write.parquet(f"{sink}/after=-1/batch_id=1")
    want = spark_rows(jobs._hourly_partials(rows.unionAll(rows)))
    assert spark_rows(jobs.read_hourly_item_views(spark, sink)) == want
    write(rows, 2)
    jobs.fold_partials(spark, sink, jobs.merge_hourly_partials)
    want = spark_rows(jobs._hourly_partials(rows.unionAll(rows).unionAll(rows)))
    assert spark_rows(jobs.read_hourly_item_views(spark, sink)) == want


def test_property_compaction_keeps_newest_values(spark):
    root = tempfile.mkdtemp(prefix="stream-compact-props-")
    src, sink, checkpoint = f"{root}/source", f"{root}/current", f"{root}/checkpoint"
    _write_wave(spark, src, PROPS_1, schemas.RAW_PROPERTIES, "wave1")
    jobs.current_properties_stream(_stream(spark, src, schemas.RAW_PROPERTIES), sink, checkpoint).awaitTermination()
    jobs.fold_partials(spark, sink, jobs.merge_property_partials)
    _write_wave(spark, src, PROPS_2, schemas.RAW_PROPERTIES, "wave2")
    jobs.current_properties_stream(_stream(spark, src, schemas.RAW_PROPERTIES), sink, checkpoint).awaitTermination()
    jobs.fold_partials(spark, sink, jobs.merge_property_partials)
    everything = spark.createDataFrame(PROPS_1 + PROPS_2, schemas.RAW_PROPERTIES)
    want = history.newest_values(conversions.lake_properties(everything))
    assert spark_rows(jobs.read_current_properties(spark, sink)) == spark_rows(want)


@pytest.mark.parametrize(
    "query",
    [
        streams.streaming_events_ingest,
        streams.streaming_event_dedup,
        streams.streaming_item_funnel,
        streams.streaming_hourly_item_views,
        streams.streaming_session_windows,
        streams.streaming_current_properties,
    ],
)
def test_streams_read_tables_of_several_files(spark, tmp_path, query):
    for name in ("shop_events", "item_properties"):
        spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    assert spark_rows(query(spark, str(tmp_path))) == spark_rows(query(spark, sf_dir("sf0.001")))


def test_abandoned_carts_survive_restarts_and_late_rows(spark):
    day = 24 * H
    # Made-up cart additions: bought in time, bought late, never bought, repeated, and still open.
    first = [
        (1 * H, 1, "addtocart", 10, None),
        (1 * H, 1, "addtocart", 10, None),
        (2 * H, 1, "addtocart", 11, None),
        (2 * H + day, 1, "transaction", 11, 1),
        (3 * H, 2, "addtocart", 10, None),
        (3 * H + day + 1, 2, "transaction", 10, 2),
        (4 * H, 3, "addtocart", 12, None),
    ]
    # The purchase that clears visitor 3's cart and another old addition arrive last.
    second = [(20 * H, 3, "transaction", 12, 3), (5 * H, 4, "addtocart", 13, None), (50 * H, 5, "addtocart", 10, None), (51 * H, None, "view", 10, None), (60 * H, 6, "click", 9, None)]
    sink, _ = _two_runs(spark, jobs.abandoned_carts_stream, first, second, schemas.RAW_EVENTS)
    want = [(1, 10, 1 * H), (2, 10, 3 * H), (4, 13, 5 * H)]
    assert spark_rows(jobs.abandoned_carts(jobs.merge_cart_partials(jobs.read_partials(spark, sink)))) == want
    assert spark_rows(jobs.abandoned_carts(jobs.fold_partials(spark, sink, jobs.merge_cart_partials))) == want
