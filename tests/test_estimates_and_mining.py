"""Queries without exact SQL: checked against brute force, stated error bounds or held-out accuracy."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from table_helpers import duck, rows_of, sf_dir, spark_rows
from shoplake.plans import estimates, quality

SCALES = ["sf0.001", "odd"]


def _exact(con, sql):
    return dict(con.execute(sql).fetchall())


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_estimates_within_bounds(spark, scale):
    folder = sf_dir(scale)
    con = duck(folder)
    checks = [
        (
            estimates.approx_distinct_visitors_per_item,
            "SELECT itemid, count(DISTINCT visitorid) FROM shop_events WHERE event = 'view' AND itemid IS NOT NULL"
            " AND visitorid IS NOT NULL GROUP BY 1",
            0.05,
        ),
        (
            estimates.approx_daily_active_visitors,
            "SELECT CAST(make_timestamp((timestamp // 1000) * 1000000) AS DATE), count(DISTINCT visitorid)"
            " FROM shop_events WHERE visitorid IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1",
            0.03,
        ),
        (
            estimates.approx_property_cardinality,
            "SELECT property, count(DISTINCT value) FROM item_properties WHERE property IS NOT NULL"
            " AND value IS NOT NULL GROUP BY 1",
            0.05,
        ),
    ]
    for query, sql, tol in checks:
        exact = _exact(con, sql)
        got = {r[0]: r[1] for r in query(spark, folder).collect()}
        assert set(got) == set(exact)
        for key, value in exact.items():
            assert abs(got[key] - value) <= max(2, tol * value), (query.__name__, key)


@pytest.mark.parametrize("scale", SCALES)
def test_view_quantiles_within_rank_error(spark, scale):
    folder = sf_dir(scale)
    views = sorted(
        r[0]
        for r in duck(folder)
        .execute("SELECT count(*) FROM shop_events WHERE event = 'view' AND itemid IS NOT NULL GROUP BY itemid")
        .fetchall()
    )
    n = len(views)
    got = estimates.approx_view_count_quantiles(spark, folder).collect()
    assert sorted(r.quantile for r in got) == list(estimates.VIEW_QUANTILES)
    for r in got:
        ranks = [i + 1 for i, v in enumerate(views) if v == r.views]
        assert any(abs(k - r.quantile * n) <= 0.01 * n + 1 for k in ranks), r


@pytest.mark.parametrize("scale", SCALES)
def test_stratified_sample(spark, scale):
    folder = sf_dir(scale)
    events = spark.read.parquet(f"{folder}/shop_events.parquet")
    sample = estimates.stratified_event_sample(spark, folder, seed=3)
    again = estimates.stratified_event_sample(spark, folder, seed=3)
    assert spark_rows(sample) == spark_rows(again)
    total = Counter(r[0] for r in events.select("event").collect())
    kept = Counter(r[0] for r in sample.select("event").collect())
    assert kept["transaction"] == total["transaction"]
    assert set(kept) <= {"view", "addtocart", "transaction"}
    for label, f in (("view", 0.01), ("addtocart", 0.1)):
        n = total[label]
        assert abs(kept[label] - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    # Sampled rows are input rows, each at most as often as it occurs.
    full = Counter(tuple(r) for r in events.collect())
    assert all(c <= full[k] for k, c in Counter(tuple(r) for r in sample.collect()).items())


def _brute_pairs(groups: dict, min_groups: int) -> list[tuple]:
    counts = Counter()
    for items in groups.values():
        for a, b in itertools.combinations(sorted(set(items)), 2):
            counts[(a, b)] += 1
    return rows_of([(a, b, n) for (a, b), n in counts.items() if n >= min_groups])


def _split_fields(line: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    return fields + ["".join(cur)]


def _bad_int(field, kind):
    if field is None:
        return False
    if len(field) >= 2 and field[0] == field[-1] == '"':
        field = field[1:-1]
    if field == "":
        return False
    body = field[1:] if field[:1] in "+-" else field
    if not (body.isascii() and body.isdigit()):
        return True
    bits = 63 if kind == "long" else 31
    return not (-(2**bits) <= int(field) < 2**bits)


@pytest.mark.parametrize("scale", SCALES)
def test_feed_audit_matches_line_by_line_reading(spark, scale):
    folder = sf_dir(scale)
    lines = spark.read.parquet(f"{folder}/feed_lines.parquet").collect()
    by_file = defaultdict(list)
    for file, line_no, line in lines:
        by_file[file].append((line_no, line))
    want = []
    for file, rows in by_file.items():
        feed = file.split("/", 1)[0]
        width, ints = quality.FEED_LAYOUTS[feed]
        data = [line for n, line in rows if n > 1 and line != ""]
        wrong = sum(1 for line in data if len(_split_fields(line)) != width)
        bad = 0
        for line in data:
            f = _split_fields(line)
            bad += any(_bad_int(f[p - 1] if p <= len(f) else None, k) for p, k in ints.items())
        header = next(line for n, line in rows if n == 1)
        blank = sum(1 for n, line in rows if n > 1 and line == "")
        want.append((file, feed, len(rows), header, len(data), blank, wrong, bad))
    assert spark_rows(quality.feed_file_audit(spark, folder)) == rows_of(want)


def test_sample_does_not_depend_on_file_splits(spark):
    whole = spark_rows(estimates.stratified_event_sample(spark, sf_dir("sf0.01")))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert spark_rows(estimates.stratified_event_sample(spark, sf_dir("sf0.01"))) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
