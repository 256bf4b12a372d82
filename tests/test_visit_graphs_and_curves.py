"""View sequences, item importance, level shifts and stored visitor sketches against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.operators import importance, levels, sketches
from shoplake.plans import estimates
from shoplake.sources import shop_events
from shoplake.sources.workspace import stored
from table_helpers import sf_dir


def contains(visit, items):
    at = -1
    for item in items:
        at = min((t for x, t in visit if x == item and t > at), default=None)
        if at is None:
            return False
    return True


def exact_importance(groups):
    items = sorted({i for g in groups for i in g})
    place = {i: k for k, i in enumerate(items)}
    w = np.zeros((len(items), len(items)))
    for g in groups:
        for a, b in itertools.permutations(set(g), 2):
            w[place[a], place[b]] += 1
    total = w.sum(0)
    step = np.where(total > 0, w / np.maximum(total, 1), 1 / len(items))
    x = np.linalg.solve(np.eye(len(items)) - 0.85 * step, np.full(len(items), 0.15 / len(items)))
    return dict(zip(items, x))


def test_item_importance(spark):
    draw = random.Random(2)
    groups = [draw.choices(range(30), k=draw.randrange(1, 5)) for _ in range(40)] + [[40], [41], [42, 43]]
    table = spark.createDataFrame([(k, i) for k, g in enumerate(groups) for i in g], "visit long, item int")
    found = {r["item"]: r["importance"] for r in importance.item_importance(table, ["visit"], "item").collect()}
    want = exact_importance(groups)
    assert found.keys() == want.keys() and all(abs(found[k] / want[k] - 1) < 1e-3 for k in want)
    assert importance.item_importance(table.limit(0), ["visit"], "item").count() == 0


@pytest.mark.parametrize("group_items", [1000, 3])
def test_item_importance_over_several_blocks(spark, group_items):
    draw = random.Random(4)
    groups = [draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randrange(1, 9)) for _ in range(60)] + [["A"]]
    table = spark.createDataFrame([(k, k % 7, i) for k, g in enumerate(groups) for i in g], "visitor long, visit int, item string")
    found = importance.item_importance(table, ["visitor", "visit"], "item", block_rows=40, group_items=group_items)
    found = {r["item"]: r["importance"] for r in found.collect()}
    want = exact_importance(groups)
    assert found.keys() == want.keys() and all(abs(found[k] / want[k] - 1) < 1e-3 for k in want)


def test_steps_of_item_importance_move_few_rows(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(importance, "stored", lambda df: kept.append(stored(df)) or kept[-1])
    table = spark.range(5000).select((F.col("id") % 1000).alias("visit"), F.pmod(F.xxhash64("id"), F.lit(900)).alias("item"))
    assert importance.item_importance(table, ["visit"], "item").count() > 800
    # What the last step stored: one row for the only place of items and one for the only block of groups.
    assert kept[-1].count() == 2


def all_cuts(n, least):
    yield ()
    for first in range(least, n - least + 1):
        for rest in all_cuts(n - first, least):
            yield (first, *(first + c for c in rest))


def test_best_cuts_are_the_best_of_all():
    draw = np.random.default_rng(3)
    for n in range(1, 13):
        counts = np.concatenate([draw.poisson(1, n // 2), draw.poisson(9, n - n // 2)])

        def worth(cuts):
            runs = [counts[i:j] for i, j in itertools.pairwise((0, *cuts, n))]
            return sum(r.sum() * np.log(r.mean()) for r in runs if r.sum()) - 2 * len(cuts)

        ways = list(all_cuts(n, 3))
        best = max(map(worth, ways))
        # Of equally good ways the earlier first differing cut wins.
        assert tuple(levels.best_cuts(counts, 3, 2.0)) == min((w for w in ways if worth(w) > best - 1e-9), key=lambda w: (*w, n))


def test_series_are_cut_together_as_on_their_own():
    draw = np.random.default_rng(5)
    days = [np.flatnonzero(draw.random(90) < share) + start for share in (0.05, 0.3, 0.9) for start in (0, 10, 10)]
    days = [np.append(d, 5) if i == 0 else d for i, d in enumerate(days)]
    counts = [draw.integers(1, 9, len(d)) * np.where(d > 50, 4, 1) for d in days]
    together = levels.grouped_cuts(days, counts, 100, 4, 2.0)
    for own_days, own_counts, found in zip(days, counts, together):
        series = np.zeros(100 - own_days.min())
        np.add.at(series, own_days - own_days.min(), own_counts)
        assert [at - own_days.min() for at, _, _ in found] == levels.best_cuts(series, 4, 2.0)


def test_a_long_quiet_time_costs_nothing():
    # One count in 1970 and steady ones 56 years later.
    days, counts = np.append(0, np.arange(20_500, 20_600)), np.full(101, 5)
    began = time.process_time()
    found = levels.grouped_cuts([days], [counts], 20_600, 7, 5.0)[0]
    assert [at for at, _, _ in found] == [7, 20_500]
    assert time.process_time() - began < 2


def test_level_shifts(spark):
    start = dt.date(2026, 1, 1)
    rows = [(1, start + dt.timedelta(d), 1 if d < 20 else 12) for d in range(40)] + [(2, start, 2), (3, start + dt.timedelta(5), 40)]
    daily = spark.createDataFrame(rows, "item int, day date, n long")
    found = levels.level_shifts(daily, "item", start + dt.timedelta(39), 7, 5.0).collect()
    assert set(map(tuple, found)) == {(1, start + dt.timedelta(20), 1.0, 12.0), (3, start + dt.timedelta(12), 40 / 7, 0.0)}


def exact_visitors(rows):
    by_day = defaultdict(set)
    for visitor, ts in rows:
        if visitor is not None and ts is not None:
            by_day[(dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts)).date()].add(visitor)
    return {d: len(set().union(*(by_day.get(d - dt.timedelta(k), ()) for k in range(28)))) for d in by_day}


def close(found, want):
    return found.keys() == want.keys() and all(abs(found[d] - n) <= max(2, 0.03 * n) for d, n in want.items())


def test_rolling_monthly_visitors(spark):
    folder = sf_dir("sf0.01")
    rows = [tuple(r) for r in shop_events(spark, folder).select("visitorid", "timestamp").collect()]
    found = {r[0]: r[1] for r in estimates.rolling_monthly_visitors(spark, folder).collect()}
    assert close(found, exact_visitors(rows))


def test_later_deliveries_only_touch_their_own_days(spark, tmp_path):
    day, path = 24 * 60 * 60 * 1000, str(tmp_path / "sketches")
    first = [(v, d * day) for d in range(20, 40) for v in range(d, d + 50)]
    late = [(1000 + v, 21 * day + 5) for v in range(30)] + [(7, 45 * day), (None, 3 * day), (8, None)]
    schema = "visitorid int, timestamp long"
    sketches.update_daily_visitors(spark.createDataFrame(first, schema), path)
    untouched = sorted((tmp_path / "sketches" / "event_date=1970-02-05").iterdir())
    for _ in range(2):  # a repeated delivery changes nothing
        sketches.update_daily_visitors(spark.createDataFrame(late, schema), path)
        found = {r[0]: r[1] for r in sketches.trailing_visitors(spark.read.parquet(path), 28).collect()}
        assert close(found, exact_visitors(first + late))
    assert sorted((tmp_path / "sketches" / "event_date=1970-02-05").iterdir()) == untouched


def test_sketches_of_small_groups_are_small_and_exact(spark):
    rows = spark.range(3000).selectExpr("id DIV 3 AS item", "id AS visitor")
    sizes = rows.groupBy("item").agg(sketches.small_approx_distinct("visitor").alias("n"), F.length(F.hll_sketch_agg("visitor", sketches.GROWING_SKETCH_BITS)).alias("bytes"))
    assert sizes.where("n != 3 OR bytes > 64").isEmpty() and sizes.count() == 1000
    # The buffers are no rows of fixed length, which would take 13 KB for each group.
    assert "ObjectHashAggregate" in sizes._jdf.queryExecution().toString()
