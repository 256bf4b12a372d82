"""Scalar functions: lenient integer reading and epoch-millisecond conversions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.functions import epoch_ms_to_date, epoch_ms_to_hour, epoch_ms_to_timestamp, lenient_int, narrow_count, week_start

LENIENT_CASES = [
    ("12", 12),
    (" 7 ", 7),
    ("+3", 3),
    ("007", 7),
    ("-2147483648", -2147483648),
    ("2147483647", 2147483647),
    ("1.9", 1),
    ("-1.9", -1),
    ("5.", 5),
    ("1.0", 1),
    (".5", 0),
    ("-.5", 0),
    (".", 0),
    ("", None),
    ("-", None),
    ("abc", None),
    ("1 2", None),
    ("1.x", None),
    ("1e2", None),
    ("0x1F", None),
    ("1_0", None),
    ("2147483648", None),
    ("99999999999", None),
    ("true", None),
    ("n/a", None),
    (None, None),
]


def test_lenient_int(spark):
    df = spark.createDataFrame([(v,) for v, _ in LENIENT_CASES], "v string")
    got = dict(df.select("v", lenient_int("v").alias("i")).collect())
    for text, want in LENIENT_CASES:
        assert got[text] == want, text


EPOCH_CASES = [
    (1700000000999, dt.datetime(2023, 11, 14, 22, 13, 20), dt.date(2023, 11, 14)),
    (1700006399999, dt.datetime(2023, 11, 14, 23, 59, 59), dt.date(2023, 11, 14)),
    (1700006400000, dt.datetime(2023, 11, 15, 0, 0, 0), dt.date(2023, 11, 15)),
    (-1, dt.datetime(1970, 1, 1, 0, 0, 0), dt.date(1970, 1, 1)),
    (-1500, dt.datetime(1969, 12, 31, 23, 59, 59), dt.date(1969, 12, 31)),
    (None, None, None),
]


def test_epoch_conversions(spark):
    df = spark.createDataFrame([(ms,) for ms, _, _ in EPOCH_CASES], "ms long")
    rows = df.select(
        "ms",
        F.date_format(epoch_ms_to_timestamp("ms"), "yyyy-MM-dd HH:mm:ss").alias("ts"),
        epoch_ms_to_date("ms").alias("d"),
    ).collect()
    got = {r.ms: (r.ts, r.d) for r in rows}
    for ms, ts, d in EPOCH_CASES:
        want_ts = ts.strftime("%Y-%m-%d %H:%M:%S") if ts else None
        assert got[ms] == (want_ts, d), ms


def test_hour_and_week(spark):
    df = spark.createDataFrame([(1772330523435,)], "ms long")  # 2026-03-01 02:02:03.435 UTC, a Sunday
    r = df.select(
        F.date_format(epoch_ms_to_hour("ms"), "yyyy-MM-dd HH:mm:ss").alias("h"),
        week_start(epoch_ms_to_date("ms")).alias("w"),
    ).first()
    assert r.h == "2026-03-01 02:00:00"
    assert r.w == dt.date(2026, 2, 23)


def test_narrow_count_fails_instead_of_wrapping(spark):
    ok = spark.createDataFrame([(5,)], "n long").select(narrow_count("n").alias("n")).first()
    assert ok.n == 5
    with pytest.raises(Exception):
        spark.createDataFrame([(2**31,)], "n long").select(narrow_count("n")).collect()
