"""Days on which a daily count moves to another lasting level.

A series is cut into runs that are each as steady as possible. Every cut must explain more than a
penalty, which keeps noise from being taken for a change.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHIFT = "array<struct<at:int,before:double,after:double>>"


# Series that are cut at once: enough to share the cost of each step, and few enough to stay in the processor's cache.
TOGETHER = 128


def grouped_cuts(days: list[np.ndarray], counts: list[np.ndarray], end: int, min_days: int, penalty: float) -> list[list[tuple[int, float, float]]]:
    """Best cuts of many series that end before day ``end``: per series (day, level before, level after).

    Each series starts at the first of its ``days`` and has ``counts`` on them, otherwise 0. It is cut
    so that the sum of V * ln(V / d) is largest. V is a run's count and d its days, at least
    ``min_days``; each cut costs ``penalty``. Of equally good ways the one with the earlier first
    differing cut wins.
    """
    firsts = np.array([d.min() for d in days])
    order = np.argsort(firsts, kind="stable")
    firsts = firsts[order]
    # The sum is convex in each cut, so a best cut is near a day with a count, at most two shortest runs away.
    marks = np.unique(np.concatenate([*days, [end]]))
    if penalty > 0:
        near = np.unique((marks[:, None] + np.arange(-2 * min_days - 1, 2 * min_days + 2)).ravel())
        grid = near[(near >= firsts[0]) & (near <= end)]
    else:
        grid = np.arange(firsts[0], end + 1)
    last = len(grid) - 1
    before = np.zeros((last + 1, len(days)))
    for column, i in enumerate(order):
        np.add.at(before[:, column], np.searchsorted(grid, days[i]) + 1, counts[i])
    before = before.cumsum(axis=0)
    best, cut = np.full(before.shape, -np.inf), np.full(before.shape, last)
    for start in range(last - 1, -1, -1):
        nearest = np.searchsorted(grid, grid[start] + min_days)
        if nearest > last:
            continue
        begun = np.searchsorted(firsts, grid[start], side="right")
        views = before[nearest:, :begun] - before[start, :begun]
        worth = views * np.log(np.maximum(views, 1) / (grid[nearest:] - grid[start])[:, None])
        worth[:-1] += best[nearest:last, :begun] - penalty
        most = worth.max(axis=0)
        first = np.argmax(worth >= most - 1e-9 * (1 + np.abs(most)), axis=0)
        best[start, :begun], cut[start, :begun] = worth[first, np.arange(begun)], nearest + first
    found = [[] for _ in days]
    for column, i in enumerate(order):
        runs = [int(np.searchsorted(grid, firsts[column]))]
        while runs[-1] < last:
            runs.append(int(cut[runs[-1], column]))
        levels = np.diff(before[runs, column]) / np.diff(grid[runs])
        found[i] = [(int(grid[at]), float(a), float(b)) for at, a, b in zip(runs[1:], levels, levels[1:])]
    return found


def best_cuts(counts: np.ndarray, min_days: int, penalty: float) -> list[int]:
    """First days of the later runs when one series of daily ``counts`` is cut in the best way."""
    return [at for at, _, _ in grouped_cuts([np.arange(len(counts))], [np.asarray(counts)], len(counts), min_days, penalty)[0]]


def level_shifts(daily: DataFrame, key: str, last_day, min_days: int, penalty: float) -> DataFrame:
    """Lasting changes of each key's daily count: the key, shift_date, level_before, level_after.

    ``daily`` has one row per key and date (``day``) with a count ``n``; days without one count 0,
    from the key's first date to ``last_day``.
    """
    days = F.datediff(F.lit(last_day).cast("date"), F.col("first")) + 1
    series = daily.groupBy(key).agg(F.min("day").alias("first"), F.sum("n").alias("total"), F.collect_list(F.struct("day", "n")).alias("counts"))
    # No cut can be worth more than this, so most rare keys need no search.
    possible = (days >= 2 * min_days) & (F.col("total") * F.log(days / min_days) > penalty)
    placed = series.where(possible).select(key, F.transform("counts", lambda c: F.unix_date(c["day"])).alias("days"), F.col("counts.n").alias("n"), F.unix_date(F.lit(last_day).cast("date")).alias("last"))

    @F.pandas_udf(SHIFT)
    def shifts(days: pd.Series, n: pd.Series, last: pd.Series) -> pd.Series:
        out = []
        for i in range(0, len(days), TOGETHER):
            part = slice(i, i + TOGETHER)
            cuts = grouped_cuts(list(days.iloc[part]), list(n.iloc[part]), int(last.iloc[0]) + 1, min_days, penalty)
            out += [[{"at": c, "before": a, "after": b} for c, a, b in own] for own in cuts]
        return pd.Series(out)

    found = placed.select(key, F.explode(shifts("days", "n", "last")).alias("shift"))
    return found.select(key, F.date_from_unix_date("shift.at").alias("shift_date"), F.col("shift.before").alias("level_before"), F.col("shift.after").alias("level_after"))
