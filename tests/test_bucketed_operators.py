"""Sessionization and the as-of join at hour-bucket edges, against plain-Python versions."""

from __future__ import annotations

import random

from table_helpers import rows_of, spark_rows
from shoplake.operators.asof import as_of_join

H = 3_600_000
GAP = 1_800_000


def _sessions_by_hand(rows):
    out = []
    by_visitor = {}
    for v, ts in rows:
        if v is not None and ts is not None:
            by_visitor.setdefault(v, []).append(ts)
    for v, times in by_visitor.items():
        times.sort()
        n, prev = 0, None
        for ts in times:
            if prev is None or ts - prev > GAP:
                n += 1
            out.append((v, ts, n))
            prev = ts
    return rows_of(out)


def _as_of_by_hand(left, right):
    out = []
    for k, ts, tag in left:
        if k is None or ts is None:
            continue
        earlier = [(t, v) for rk, t, v in right if rk == k and t <= ts]
        if earlier:
            t, v = max(earlier, key=lambda x: x[0])
            out.append((k, ts, tag, v, t))
        else:
            out.append((k, ts, tag, None, None))
    return rows_of(out)


def test_as_of_join_edges(spark):
    # Made-up state changes and lookups for the test.
    right = [(1, H, 10), (1, 2 * H + 5, 11), (1, 9 * H, None), (2, -2 * H, 20), (3, 4 * H, 30)]
    left = [
        (1, H - 1, "before any state"),
        (1, H, "equal time"),
        (1, 2 * H + 4, "just before a change"),
        (1, 2 * H + 5, "at a change"),
        (1, 8 * H, "carried over empty hours"),
        (1, 9 * H + 1, "state with a NULL value"),
        (2, 50 * H, "carried far"),
        (3, 3 * H, "no state yet"),
        (4, H, "key without state"),
        (None, H, "no key"),
        (1, None, "no time"),
    ]
    got = as_of_join(
        spark.createDataFrame(left, "k int, ts long, tag string"),
        spark.createDataFrame(right, "k int, t long, v int"),
        "k",
        "ts",
        "t",
        ["v"],
    )
    assert spark_rows(got.select("k", "ts", "tag", "v", "t_asof")) == _as_of_by_hand(left, right)


def test_as_of_join_on_random_rows(spark):
    rng = random.Random(11)
    right = {}
    for _ in range(60):
        right[(rng.randint(1, 4), rng.randint(0, 40 * H))] = rng.choice([None, 1, 2, 3])
    right_rows = [(k, t, v) for (k, t), v in right.items()]
    left = [(rng.randint(1, 5), rng.randint(-H, 45 * H), str(i)) for i in range(300)]
    got = as_of_join(
        spark.createDataFrame(left, "k int, ts long, tag string"),
        spark.createDataFrame(right_rows, "k int, t long, v int"),
        "k",
        "ts",
        "t",
        ["v"],
        bucket_ms=H // 2,
    )
    assert spark_rows(got.select("k", "ts", "tag", "v", "t_asof")) == _as_of_by_hand(left, right_rows)
