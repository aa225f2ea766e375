import datetime as dt

from pyspark.sql import functions as F

from txscreen.operators import stats
from txscreen.plans import jobs
from txscreen.plans.inputs import Inputs
from txscreen.plans.store import StatsStore

STATE = [*stats.KEY, *stats.STATE_COLUMNS]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*STATE).collect())


def test_daily_runs_advance_one_window_each_and_match_history(spark, small_dir, scratch):
    store_dir = scratch + "/store"
    starts = [jobs.run_daily_stats(spark, small_dir, store_dir)[0] for _ in range(3)]
    assert [s.date() for s in starts] == [dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 3, 3)]
    store = StatsStore(spark, small_dir, store_dir)
    inp = Inputs(spark, small_dir)
    at = dt.datetime(2025, 3, 4, tzinfo=dt.timezone.utc)
    want = stats.states_as_of(inp.history("sticky"), inp.stored, at)
    assert _rows(store.current_stats()) == _rows(want)
    assert store.store_ledger().count() == 3


def test_rerun_after_a_crash_before_commit_applies_the_window_once(spark, small_dir, scratch):
    clean = scratch + "/clean"
    start, run = jobs.run_daily_stats(spark, small_dir, clean)
    want = _rows(spark.read.parquet(StatsStore(spark, small_dir, clean).stats_path(run)))
    # A run that stops before its ledger row: its files are written but not
    # committed. The rerun finds the same window and the same state.
    crashed = scratch + "/crashed"
    start1, run1 = jobs.run_daily_stats(spark, small_dir, crashed, commit=False)
    store = StatsStore(spark, small_dir, crashed)
    assert store.latest_commit() is None
    start2, run2 = jobs.run_daily_stats(spark, small_dir, crashed)
    assert start1 == start2 == start and run2 != run1
    assert store.latest_commit() == run2
    assert _rows(spark.read.parquet(store.stats_path(run2))) == want
    # The uncommitted run's state changes stay invisible to the screening stream.
    committed = store.committed_timeline()
    assert committed.count() == spark.read.parquet(store.timeline_path()).where(f"commit <> '{run1}'").count()


def test_catch_up_equals_history_and_then_has_nothing_left(spark, small_dir, scratch):
    store_dir = scratch + "/store"
    out = jobs.catch_up_windows(spark, small_dir, store_dir)
    inp = Inputs(spark, small_dir)
    last_day = inp.tx.agg(F.max("tx_dt")).first()[0]
    cutoff = dt.datetime(last_day.year, last_day.month, last_day.day, tzinfo=dt.timezone.utc)
    want = stats.states_as_of(inp.history("sticky"), inp.stored, cutoff)
    assert _rows(out) == _rows(want)
    ledger_rows = StatsStore(spark, small_dir, store_dir).store_ledger().count()
    again = jobs.catch_up_windows(spark, small_dir, store_dir)
    assert StatsStore(spark, small_dir, store_dir).store_ledger().count() == ledger_rows
    assert _rows(again) == _rows(out)


def test_catch_up_after_daily_runs_equals_one_pass(spark, small_dir, scratch):
    """State, times of change and directory are the same however the windows are run."""
    jobs.run_daily_stats(spark, small_dir, scratch + "/mixed")
    jobs.run_daily_stats(spark, small_dir, scratch + "/mixed")
    mixed = jobs.catch_up_windows(spark, small_dir, scratch + "/mixed")
    once = jobs.catch_up_windows(spark, small_dir, scratch + "/once")
    assert mixed.count() == once.count()
    assert mixed.exceptAll(once).count() == 0
    names = [StatsStore(spark, small_dir, f"{scratch}/{s}").current_directory() for s in ("mixed", "once")]
    assert names[0].count() == names[1].count() > 0
    assert names[0].exceptAll(names[1]).count() == 0


def test_file_load_reload_is_idempotent(spark, small_dir, scratch):
    out = scratch + "/load"
    first = jobs.file_load(spark, small_dir, out)
    n = first.count()
    second = jobs.file_load(spark, small_dir, out)
    assert second.count() == n
    assert second.select("origin", "part_no", "position").distinct().count() == n
    assert {r["reason"] for r in second.select("reason").distinct().collect()} == {"passthru"}


def test_store_timeline_screens_like_history(spark, small_dir, scratch):
    """The timeline the daily jobs maintain gives the same decisions as
    screening against the full history."""
    from txscreen.operators import screening

    store_dir = scratch + "/store"
    jobs.catch_up_windows(spark, small_dir, store_dir)
    store = StatsStore(spark, small_dir, store_dir)
    timeline = spark.read.parquet(store.timeline_path())
    inp = Inputs(spark, small_dir)
    last_day = inp.tx.agg(F.max("tx_dt")).first()[0]
    cutoff = dt.datetime(last_day.year, last_day.month, last_day.day)
    tx = inp.tx.where(F.col("tx_dt") < F.lit(cutoff)).select(
        "origin", "part_no", "position", "tx_dt", "from_party_id", "to_party_id"
    )
    got = screening.screen_as_of(tx, timeline)
    want = screening.screen_history(inp.tx, inp.history("sticky"), inp.stored, inp.origin).where(
        F.col("tx_dt") < F.lit(cutoff)
    )
    cols = ["origin", "part_no", "position", "denied", "unknown", "reason"]
    assert got.count() == want.count()
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0


def test_daily_runs_read_an_existing_log_and_no_raw_records(spark, small_dir, scratch):
    """The folder of the second store has no raw payments at all."""
    from txscreen.plans import payment_log

    payment_log.fill_log(spark, small_dir, scratch + "/log")
    for name in ("sender_stats", "receiver_stats", "batch_ledger"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{scratch}/data/{name}.parquet")
    for run in (jobs.daily_stats_run, jobs.catch_up_windows):
        log = payment_log.read_log(spark, scratch + "/log")
        from_log = run(spark, scratch + "/data", scratch + "/from_log", log)
        from_raw = run(spark, small_dir, scratch + "/from_raw")
        assert _rows(from_log) == _rows(from_raw)


def test_lists_are_read_again_only_after_a_commit(spark, small_dir, scratch, monkeypatch):
    from txscreen.operators import screening
    from txscreen.plans.store import CommittedLists

    store, inp = StatsStore(spark, small_dir, scratch), Inputs(spark, small_dir)
    store.ensure_timeline()
    reads, read = [], StatsStore.committed_timeline
    monkeypatch.setattr(StatsStore, "committed_timeline", lambda self: reads.append(1) or read(self))
    lists = CommittedLists(store)
    tx = inp.tx.select("origin", "part_no", "position", "tx_dt", "from_party_id", "to_party_id")
    for expected_reads in (1, 2):
        for _ in range(2):
            got = lists.screen(tx)
            want = screening.screen_as_of(tx, read(store)).select(*got.columns)
            assert got.exceptAll(want).count() == 0
        assert len(reads) == expected_reads
        jobs.run_catch_up(spark, small_dir, scratch)


def test_catch_up_takes_the_state_from_the_history_it_wrote(spark, small_dir, scratch, monkeypatch):
    read, latest = [], stats.latest_states

    def recorded(history, stored):
        read.extend(history.inputFiles())
        return latest(history, stored)

    monkeypatch.setattr(stats, "latest_states", recorded)
    run = jobs.run_catch_up(spark, small_dir, scratch)
    assert read and all(f"/history/commit={run}/" in path for path in read)
