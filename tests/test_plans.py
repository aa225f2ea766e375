"""The physical plans keep the work on the JVM, prune the scans and never
build all pairs."""

import pytest

from txscreen.plans import activity, screening, statistics


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        statistics.stats_history,
        statistics.stats_history_reset,
        statistics.first_breach,
        screening.screen_history,
        activity.daily_party_counts,
        activity.party_directory,
        screening.blacklist_report,
    ],
)
def test_core_paths_have_no_python_and_no_cartesian(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_window_filter_reaches_the_scan_side(spark, small_dir):
    df = activity.window_transactions(spark, small_dir)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "2025-03-05" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(activity.daily_party_counts(spark, small_dir))
    assert "ReadSchema: struct<value:binary>" in plan or "struct<value:binary>" in plan
    assert "publish_ts" not in plan.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("query", [activity.daily_top_parties, screening.blacklist_report])
def test_top_k_per_group_is_limited_before_the_shuffle(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert "WindowGroupLimit" in plan
