"""The worked example: hand-made feeds through ingest, the fact job and publication."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

from shoplake import schemas
from shoplake.operators.facts import item_facts
from shoplake.plans import lake_jobs
from shoplake.sources import read_csv_feed, read_lake

CATS = """categoryid,parentid
1,
10,1
11,1
12,10
13,1
13,10
"""

# 1704067200000 is the start of 2024-01-01 UTC; 1704153600000 and 1704240000000 the next two midnights.
PROPS = """timestamp,itemid,property,value
1704067200000,1,categoryid,10
1704153600000,1,categoryid,11
1704067200000,1,available,1
1704153600000,1,available,0
1704240000000,1,colour,dark red
1704067200000,2,categoryid,12
1704153600000,2,available,1
1704067200000,3,categoryid,99
1704067200000,3,available,1
1704067200000,4,categoryid,1
1704067200000,4,available,1
1704067200000,5,categoryid,10
1704067200000,6,available,1
1704067200000,7,categoryid,10
1704153599999,7,categoryid,11
1704067200000,7,available,0
1704153599999,7,available,1
1704067200000,8,categoryid,10
1704153600000,8,categoryid,abc
1704067200000,8,available,1.9
,9,categoryid,10
1704067200000,9,available,1
1704067200000,10,categoryid,13
1704067200000,10,available,1
1704067200000,11,categoryid,10
1704067200000,11,categoryid,10
1704067200000,11,available,
1704067200000,,categoryid,10
1704067200000,,available,1
"""

EVENTS = """timestamp,visitorid,event,itemid,transactionid
1704067200999,100,view,1,
1704067200999,100,view,1,
1704067260000,100,addtocart,1,
1704067320000,100,transaction,1,9001
1704067200000,101,View,3,
1704067200000,101,click,3,
1704067200000,101,,3,
oops,102,view,4,
1704067200000,102,view,5,
1704067200000,103,view,7,
1704067200000,104,view,404,
1704067200000,105,view,,
"""

EXPECTED_ITEMS = sorted(
    [
        (1, 11, 1, 2, 1, 1, 0),
        (2, 12, 10, 0, 0, 0, 1),
        (3, 99, None, 0, 0, 0, 1),
        (4, 1, None, 1, 0, 0, 1),
        (7, 10, 1, 1, 0, 0, 0),
        (7, 10, 1, 1, 0, 0, 1),
        (7, 11, 1, 1, 0, 0, 0),
        (7, 11, 1, 1, 0, 0, 1),
        (8, None, None, 0, 0, 0, 1),
        (10, 13, 1, 0, 0, 0, 1),
        (10, 13, 10, 0, 0, 0, 1),
        (11, 10, 1, 0, 0, 0, None),
        (11, 10, 1, 0, 0, 0, None),
    ],
    key=repr,
)


def _write_feeds(root: str) -> None:
    for folder, text in (("cats", CATS), ("props", PROPS), ("events", EVENTS)):
        os.makedirs(os.path.join(root, folder))
        with open(os.path.join(root, folder, "part-0.csv"), "w") as f:
            f.write(text)


def _rows(df):
    return sorted([tuple(r) for r in df.collect()], key=repr)


def test_golden_item_facts_from_csv(spark):
    root = tempfile.mkdtemp(prefix="golden-")
    _write_feeds(root)
    cats = read_csv_feed(spark, f"{root}/cats/*", schemas.RAW_CATEGORIES)
    events = read_csv_feed(spark, f"{root}/events/*", schemas.RAW_EVENTS)
    props = read_csv_feed(spark, f"{root}/props/*", schemas.RAW_PROPERTIES)
    lake = lake_jobs.LakePaths(f"{root}/lake")
    lake_jobs.ingest_categories_job(cats, lake.cats)
    lake_jobs.ingest_events_job(events, lake.events)
    lake_jobs.ingest_properties_job(props, lake.props)
    lake_jobs.item_facts_job(spark, lake)
    items = read_lake(spark, lake.items)
    assert items.columns == ["itemid", "categoryid", "parentid", "views", "added_to_cart", "purchased", "available"]
    assert [f.dataType.simpleString() for f in items.schema.fields] == ["int"] * 7
    assert _rows(items) == EXPECTED_ITEMS


def test_golden_full_refresh_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="golden-refresh-")
    _write_feeds(root)
    first = dict(lake_jobs.full_refresh_from_csv(spark, root, f"{root}/lake", "golden_wh").collect())
    second = dict(lake_jobs.full_refresh_from_csv(spark, root, f"{root}/lake", "golden_wh").collect())
    assert first == second == {"cats": 6, "events": 12, "props": 29, "items": len(EXPECTED_ITEMS)}
    assert _rows(spark.table("golden_wh.items")) == EXPECTED_ITEMS


def test_fact_plan_reads_events_once_without_python(spark):
    root = tempfile.mkdtemp(prefix="golden-plan-")
    _write_feeds(root)
    lake = lake_jobs.LakePaths(f"{root}/lake")
    lake_jobs.ingest_categories_job(read_csv_feed(spark, f"{root}/cats/*", schemas.RAW_CATEGORIES), lake.cats)
    lake_jobs.ingest_events_job(read_csv_feed(spark, f"{root}/events/*", schemas.RAW_EVENTS), lake.events)
    lake_jobs.ingest_properties_job(read_csv_feed(spark, f"{root}/props/*", schemas.RAW_PROPERTIES), lake.props)
    df = item_facts(read_lake(spark, lake.cats), read_lake(spark, lake.events), read_lake(spark, lake.props))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    plan = out.getvalue()
    scans = [line for line in plan.splitlines() if line.strip().startswith("Location:")]
    assert sum(1 for line in scans if line.rstrip().endswith("/events]")) == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # Only the columns the job needs are read from the event table.
    assert "ReadSchema: struct<event:string,itemid:int>" in plan
