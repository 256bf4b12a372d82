"""Column profiles read each column on its own."""

from __future__ import annotations

from shoplake.operators import quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_makes_no_row_per_column(spark):
    table = spark.createDataFrame([(1, "b"), (1, None), (10, "a"), (9, "a")], "n int, t string")
    profile = quality.profile_columns(table, "made_up")
    assert "Expand" not in _plan(profile)
    assert sorted(tuple(r) for r in profile.collect()) == [("made_up", "n", 4, 0, 3, "1", "10"), ("made_up", "t", 4, 1, 2, "a", "b")]
    assert [tuple(r) for r in quality.profile_columns(table.where("n = 0").select("n"), "none").collect()] == [("none", "n", 0, 0, 0, None, None)]
