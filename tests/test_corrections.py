"""Late payments and lagging partitions, on small made-up payments and the given tables."""

import datetime as dt

from pyspark.sql import functions as F

from txscreen.operators import screening, stats
from txscreen.plans import corrections, jobs, replay
from txscreen.plans.inputs import Inputs
from txscreen.plans.store import StatsStore

VALUES = ["cnt", "last_cnt", "max_cnt", "blacklisted"]
WINDOW = [*stats.KEY, "window_start"]


def _values(rows):
    return {tuple(r[c] for c in WINDOW): tuple(r[c] for c in VALUES) for r in rows.select(*WINDOW, *VALUES).collect()}


def test_corrections_in_place_of_live_rows_give_the_full_history(spark, small_dir, scratch):
    got = corrections.correct_late_statistics(spark, small_dir, scratch + "/out")
    store = StatsStore(spark, small_dir, scratch + "/out/store")
    inp = Inputs(spark, small_dir)
    changed, want = _values(got), _values(inp.history())
    assert changed and _values(store.committed_history()) == want
    first_run = store.finished_runs().orderBy("at").first()["at"]
    live = _values(store.committed_history(first_run))
    assert live | changed == want and all(live.get(k) != v for k, v in changed.items())
    # The snapshot and the logged decisions follow.
    state = [*stats.KEY, *stats.STATE_COLUMNS]
    assert sorted(map(tuple, store.current_stats().select(*state).collect())) == sorted(map(tuple, inp.latest().select(*state).collect()))
    decided = corrections.current_decisions(spark, scratch + "/out", corrections.DECISIONS_SCHEMA)
    expected = screening.screen_history(inp.tx, inp.history(), inp.stored, inp.origin)
    assert decided.count() == expected.count()
    assert decided.select(*expected.columns).exceptAll(expected).count() == 0

    runs = store.finished_runs().count()
    assert _values(corrections.correct_late_statistics(spark, small_dir, scratch + "/out")) == changed
    assert store.finished_runs().count() == runs


def test_every_ledger_row_gives_the_state_of_a_daily_run(spark, small_dir, scratch):
    jobs.run_daily_stats(spark, small_dir, scratch)
    jobs.run_catch_up(spark, small_dir, scratch, until=dt.datetime(2025, 3, 6, tzinfo=dt.timezone.utc))
    store, inp = StatsStore(spark, small_dir, scratch), Inputs(spark, small_dir)
    runs = store.store_ledger().orderBy("batch_end_dt").collect()
    assert len(runs) == 5
    state = [*stats.KEY, *stats.STATE_COLUMNS]
    for run in (runs[0], runs[2], runs[4]):
        want = stats.states_as_of(inp.history(), inp.stored, run["batch_end_dt"]).select(*state)
        got = store.state_after(run["id"]).select(*state)
        assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_partitions_delivered_one_by_one_equal_a_single_pass(spark, small_dir, scratch):
    tables = ("payment_files", "sender_stats", "receiver_stats", "batch_ledger")
    for name in tables:
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    topic = spark.read.parquet(f"{small_dir}/payment_messages.parquet")
    parts = sorted(r.part_no for r in topic.select("part_no").distinct().collect())
    for group in (parts[1:], parts[:1]):
        topic.where(F.col("part_no").isin(group)).coalesce(1).write.mode("append").parquet(f"{scratch}/payment_messages.parquet")
        lagging = replay.live_replay(spark, scratch, scratch + "/replay")
    once = replay.live_replay(spark, small_dir)
    assert lagging.count() == once.count() == topic.join(once, (topic.part_no == once.part_no) & (topic.msg_offset == once.position), "left_semi").count()
    assert lagging.exceptAll(once).count() == 0
    assert StatsStore(spark, scratch, scratch + "/replay/store").restated_parties().count() > 0


def test_payments_stay_in_place_while_few_parties_are_judged_again(spark, scratch):
    at = dt.datetime(2025, 3, 2)
    paid = [("f", 0, i, at, f"p{i % 9}", "shop", False, False, "neither party is blacklisted") for i in range(90)]
    schema = corrections.DECISIONS_SCHEMA
    spark.createDataFrame(paid, schema).write.parquet(f"{scratch}/decisions")
    parties, plans = spark.createDataFrame([("sender", "p3")], "role string, party_id string"), []

    def deny(some):
        plans.append(some._jdf.queryExecution().executedPlan().toString())
        return some.withColumn("denied", F.lit(True))

    payments = spark.createDataFrame(paid, schema)
    corrections.correct_decisions(payments, parties, deny, scratch, schema)
    assert "SortMergeJoin" not in plans[0]
    denied = corrections.current_decisions(spark, scratch, schema).where("denied").collect()
    assert sorted(r.position for r in denied) == list(range(3, 90, 9))
