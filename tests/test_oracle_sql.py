"""Every query with a DuckDB statement of its result must agree with it."""

import collections
import datetime as dt
import os

import duckdb
import pytest

from txscreen.plans import activity, duckdb_sql, ingestion, jobs, monitoring, replay, screening, statistics, streams

MODULES = (activity, ingestion, jobs, monitoring, replay, screening, statistics, streams)
TABLES = ("payment_messages", "payment_files", "sender_stats", "receiver_stats", "batch_ledger", "outcome_counters")


def _query(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small_dir, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(duckdb_sql.ORACLE_SQL))
def test_query_matches_sql(spark, small_dir, duck, name):
    got = collections.Counter(tuple(_norm(x) for x in r) for r in _query(name)(spark, small_dir).collect())
    want = collections.Counter(tuple(_norm(x) for x in r) for r in duck.execute(duckdb_sql.ORACLE_SQL[name]).fetchall())
    assert got == want


# Queries whose days, windows or hours could depend on calendar arithmetic.
ZONE_SENSITIVE = [
    "daily_party_counts",
    "next_window",
    "ready_windows",
    "stats_as_of",
    "daily_blacklist_changes",
    "first_breach_weekly",
    "late_transactions",
    "screen_history",
    "retention_view",
    "counter_series",
    "stream_window_counts",
    "early_volume_alerts",
]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_results_do_not_depend_on_the_session_time_zone(spark, small_dir, duck, name):
    """Days are UTC days and a day is 86,400 seconds whatever the session
    zone; New York changes its clocks within the data's date range."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = collections.Counter(tuple(_norm(x) for x in r) for r in _query(name)(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = collections.Counter(tuple(_norm(x) for x in r) for r in duck.execute(duckdb_sql.ORACLE_SQL[name]).fetchall())
    assert got == want
