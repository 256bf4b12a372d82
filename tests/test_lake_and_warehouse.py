"""Jobs run from their command line, external publishing, erasure, item profiles and snapshots."""

from __future__ import annotations

import os
import shutil
import subprocess
from pathlib import Path

import pyarrow.parquet as pq
import pyspark
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import shoplake
from shoplake import jobs, schemas
from shoplake.operators import conversions, facts, profiles, snapshots
from shoplake.plans import lake_jobs
from shoplake.sources import overwrite_partitions, read_lake, write_lake
from shoplake.sources.lake import spread
from table_helpers import sf_dir, spark_rows

D = 86_400_000
# Made-up feed rows for the test.
EVENTS = [
    (5, 1, "view", 1, None),
    (6, 2, "view", 1, None),
    (6, 2, "view", 1, None),
    (D, 2, "transaction", 1, 9),
    (D, None, "view", 2, None),
    (None, 1, "addtocart", 2, None),
]
PROPS = [
    (5, 1, "categoryid", "10"),
    (5, 1, "available", "1"),
    (D, 1, "available", "0"),
    (D, 1, "available", "0"),
    (D, 2, "categoryid", "11"),
    (D, 2, "available", "x"),
    (5, 2, "7", "b"),
    (5, 2, "7", "B"),
    (5, 2, "7", "b"),
    (5, 2, "8", None),
    (5, 3, None, "lost"),
    (None, 4, "7", "undated"),
]
CATS = [(10, 1), (11, 3), (11, 2), (11, None), (None, 5)]


def _frames(spark):
    return (
        spark.createDataFrame(CATS, schemas.RAW_CATEGORIES),
        spark.createDataFrame(EVENTS, schemas.RAW_EVENTS),
        spark.createDataFrame(PROPS, schemas.RAW_PROPERTIES),
    )


def _lake(spark, root) -> lake_jobs.LakePaths:
    cats, events, props = _frames(spark)
    lake = lake_jobs.LakePaths(str(root))
    lake_jobs.ingest_categories_job(cats, lake.cats, 1)
    lake_jobs.ingest_events_job(events, lake.events, 1)
    lake_jobs.ingest_properties_job(props, lake.props, 1)
    lake_jobs.item_facts_job(spark, lake, 1)
    return lake


def test_item_profiles(spark):
    cats, events, props = _frames(spark)
    rows = profiles.item_profiles(cats, events, conversions.lake_properties(props)).collect()
    assert {r["itemid"]: tuple(r)[1:] for r in rows} == {
        1: (10, 1, 0, 3, 0, 1, {"categoryid": ["10"], "available": ["0"]}),
        2: (11, 2, None, 1, 1, 0, {"categoryid": ["11"], "available": ["x"], "7": ["B", "b"], "8": []}),
        3: (None, None, None, 0, 0, 0, {}),
    }


def test_each_snapshot_equals_the_facts_of_its_day(spark, tmp_path):
    cats, events, props = _frames(spark)
    days = snapshots.feed_days(events, props)
    path = f"{tmp_path}/snapshots"
    overwrite_partitions(snapshots.fact_snapshots(cats, events, props, days), path, "snapshot_date")
    for day, end in (("1970-01-01", D), ("1970-01-02", 2 * D)):
        known = events.where(f"timestamp is null or timestamp < {end}"), props.where(f"timestamp < {end}")
        want = facts.item_facts(cats, conversions.lake_events(known[0]), conversions.lake_properties(known[1]))
        one_day = spark.read.parquet(path).where(f"snapshot_date = '{day}'").select(want.columns)
        assert spark_rows(one_day) == spark_rows(want)
    # Writing one day again leaves the rows as they were.
    before = spark_rows(spark.read.parquet(path))
    again = snapshots.fact_snapshots(cats, events, props, days.where("snapshot_date = '1970-01-01'"))
    overwrite_partitions(again, path, "snapshot_date")
    assert spark_rows(spark.read.parquet(path)) == before and len(before) > 0


def test_external_tables_hold_the_lake_and_nothing_older(spark, tmp_path):
    lake = _lake(spark, tmp_path / "lake")
    names, pattern = {"cats": "categories"}, f"{tmp_path}/out/{{table}}"
    spark.range(3).write.orc(f"{tmp_path}/out/categories")
    for _ in range(2):
        targets = lake_jobs.publish_external_job(spark, lake, "orc", {"compression": "zlib"}, "path", pattern, names)
    assert targets["cats"] == {"compression": "zlib", "path": f"{tmp_path}/out/categories"}
    for key, options in targets.items():
        held, stored = spark.read.format("orc").options(**options).load(), read_lake(spark, getattr(lake, key))
        assert held.dtypes == stored.dtypes and spark_rows(held) == spark_rows(stored)


def test_an_incomplete_lake_is_not_published(spark, tmp_path):
    lake = lake_jobs.LakePaths(str(tmp_path / "lake"))
    write_lake(spark.createDataFrame(CATS, schemas.RAW_CATEGORIES), lake.cats)
    with pytest.raises(PySparkException):
        lake_jobs.publish_external_job(spark, lake, "orc", {}, "path", f"{tmp_path}/out/{{table}}")
    assert not (tmp_path / "out").exists()


def test_scanned_parts_are_stored_without_a_shuffle(spark, tmp_path):
    rows = spark.range(0, 300, numPartitions=6).select(F.col("id").cast("int").alias("categoryid"), F.lit(1).alias("parentid"))
    assert "Exchange" not in spread(rows, 3, scanned=True)._jdf.queryExecution().executedPlan().toString()
    for files in (3, 9):
        lake_jobs.ingest_categories_job(rows, f"{tmp_path}/{files}", files)
        found = list((tmp_path / str(files)).glob("*.parquet"))
        assert len(found) == files and read_lake(spark, f"{tmp_path}/{files}").count() == 300
        assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in found} == {"ZSTD"}


def test_a_csv_feed_is_stored_without_a_shuffle(spark, tmp_path):
    files = 3 * spark.sparkContext.defaultParallelism
    (tmp_path / "events").mkdir()
    lines = [f"{n},{n},view,1," for n in range(100_000, 130_000)]
    (tmp_path / "events" / "1.csv").write_text("\n".join(["timestamp,visitorid,event,itemid,transactionid", *lines]))
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    try:
        jobs.main(["ingest-events", "--source", f"{tmp_path}/events", "--output", f"{tmp_path}/lake", "--files", str(files)])
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
    stored = sorted(pq.read_table(f)["visitorid"].to_pylist() for f in (tmp_path / "lake").glob("*.parquet"))
    # Every file holds lines that followed each other in the feed.
    assert len(stored) == files and [n for part in stored for n in sorted(part)] == list(range(100_000, 130_000))


def test_a_short_list_is_erased_without_shuffling_events(spark, monkeypatch):
    events = conversions.lake_events(spark.createDataFrame(EVENTS, schemas.RAW_EVENTS))
    gone = spark.createDataFrame([(2,), (2,), (None,)], "visitorid int")
    want = spark_rows(events.where("visitorid is null or visitorid <> 2"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for most, join in ((2, "BroadcastHashJoin"), (0, "SortMergeJoin")):
            monkeypatch.setattr(lake_jobs, "SHORT_LIST", most)
            left = lake_jobs.without_visitors(events, gone)
            assert join in left._jdf.queryExecution().executedPlan().toString()
            assert spark_rows(left) == want
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_erasure_and_its_rerun_after_a_stop(spark, tmp_path, monkeypatch):
    lake = _lake(spark, tmp_path / "lake")
    lake_jobs.publish_tables_job(spark, lake, "erasure_test")
    gone = spark.createDataFrame([(2,), (2,), (None,), (77,)], "visitorid int")
    cats, events, props = _frames(spark)
    left = conversions.lake_events(events.where("visitorid is null or visitorid <> 2"))
    want = spark_rows(facts.item_facts(cats, left, conversions.lake_properties(props)))

    # Stop in the middle: the lake table is damaged while it is replaced.
    def stop(df, path, files=None):
        df.limit(0).write.mode("overwrite").parquet(path)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(lake_jobs, "write_lake", stop)
        with pytest.raises(RuntimeError):
            lake_jobs.erase_visitors_job(spark, lake, gone, "erasure_test")
    for _ in range(2):
        lake_jobs.erase_visitors_job(spark, lake, gone, "erasure_test")
        assert spark_rows(read_lake(spark, lake.events)) == spark_rows(left)
        assert spark_rows(read_lake(spark, lake.items)) == want
        assert spark_rows(spark.table("erasure_test.events")) == spark_rows(left)
        assert spark_rows(spark.table("erasure_test.items")) == want
    assert read_lake(spark, f"{lake.root}/events-kept").isEmpty()


def test_events_ingested_after_a_stopped_erasure_stay(spark, tmp_path, monkeypatch):
    lake = _lake(spark, tmp_path / "lake")
    gone = spark.createDataFrame([(2,)], "visitorid int")

    def stop(df, path, files=None):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(lake_jobs, "write_lake", stop)
        with pytest.raises(RuntimeError):
            lake_jobs.erase_visitors_job(spark, lake, gone, "erasure_rerun")
    newer = spark.createDataFrame([*EVENTS, (3 * D, 1, "view", 2, None), (3 * D, 2, "view", 2, None), (4 * D, 8, "view", 1, None)], schemas.RAW_EVENTS)
    lake_jobs.ingest_events_job(newer, lake.events)
    lake_jobs.erase_visitors_job(spark, lake, gone, "erasure_rerun")
    want = spark_rows(conversions.lake_events(newer.where("visitorid is null or visitorid <> 2")))
    assert spark_rows(read_lake(spark, lake.events)) == want
    assert spark_rows(spark.table("erasure_rerun.events")) == want


def test_a_job_submitted_from_another_folder(tmp_path):
    package = Path(shoplake.__file__).parent
    archive = shutil.make_archive(str(tmp_path / "shoplake"), "zip", package.parent, package.name)
    (tmp_path / "events").mkdir()
    (tmp_path / "events" / "1.csv").write_text("timestamp,visitorid,event,itemid,transactionid\n5000,1,view,7,\n")
    submit = [str(Path(pyspark.__file__).parent / "bin" / "spark-submit"), "--master", "local[1]", "--conf", "spark.ui.enabled=false"]
    job = ["--py-files", archive, str(package / "jobs.py"), "ingest-events", "--source", "events", "--output", "lake/events", "--files", "1"]
    subprocess.run([*submit, *job], cwd=tmp_path, check=True, env={**os.environ, "PYTHONPATH": ""}, timeout=300)
    stored = pq.read_table(tmp_path / "lake" / "events").to_pylist()
    assert [(r["visitorid"], r["event"], r["itemid"]) for r in stored] == [(1, "view", 7)]


def test_jobs_from_the_command_line(spark, tmp_path):
    frames = dict(zip(("cats", "events", "props"), _frames(spark)))
    for name, frame in frames.items():
        frame.repartition(2).write.option("header", True).csv(f"{tmp_path}/raw/{name}")
    lake = f"{tmp_path}/lake"
    with pytest.raises(PySparkException):
        jobs.main(["ingest-events", "--source", f"{tmp_path}/raw/missing", "--output", f"{lake}/events"])
    for job, name in (("ingest-categories", "cats"), ("ingest-events", "events"), ("ingest-properties", "props")):
        jobs.main([job, "--source", f"{tmp_path}/raw/{name}", "--output", f"{lake}/{name}", "--files", "auto"])
    jobs.main(["item-facts", "--lake", lake, "--files", "1"])
    jobs.main(["publish", "--lake", lake, "--database", "cli_test", "--table", "items=facts"])
    want = facts.item_facts(
        frames["cats"], conversions.lake_events(frames["events"]), conversions.lake_properties(frames["props"])
    )
    assert spark_rows(spark.table("cli_test.facts")) == spark_rows(want)
    (tmp_path / "gone.csv").write_text("visitorid\n2\n")
    jobs.main(["erase-visitors", "--lake", lake, "--visitors", f"{tmp_path}/gone.csv", "--database", "cli_test", "--table", "items=facts"])
    assert spark.table("cli_test.events").where("visitorid = 2").isEmpty() and not spark.table("cli_test.events").isEmpty()


def test_external_summary_counts_rows_and_nulls(spark):
    rows = lake_jobs.publish_external_warehouse(spark, sf_dir("odd")).collect()
    assert len(rows) == 18
    cats = spark.read.parquet(f"{sf_dir('odd')}/category_tree.parquet")
    found = {r["column_name"]: (r["data_type"], r["row_count"], r["null_count"]) for r in rows if r["table_name"] == "cats"}
    assert found["parentid"] == ("int", cats.count(), cats.where("parentid is null").count())
