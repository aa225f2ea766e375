import datetime as dt

from txscreen.operators import activity, ledger

UTC = dt.timezone.utc
LEDGER = "id string, batch_start_dt timestamp, batch_end_dt timestamp, process_start_dt timestamp, process_end_dt timestamp"
TX = "origin string, part_no int, position bigint, tx_dt timestamp, from_party_id string, to_party_id string"


def test_next_window_cases(spark):
    seed = ("s", dt.datetime(2016, 12, 31), dt.datetime(2017, 1, 1), dt.datetime(2016, 12, 31), dt.datetime(2017, 1, 1))
    unfinished = ("u", dt.datetime(2017, 1, 1), dt.datetime(2017, 1, 2), dt.datetime(2017, 1, 2), None)
    fallback = dt.datetime(2030, 1, 1)
    one = ledger.next_window(spark.createDataFrame([seed], LEDGER), fallback).first()
    assert (one["window_start"], one["window_end"]) == (dt.datetime(2017, 1, 1), dt.datetime(2017, 1, 2))
    two = ledger.next_window(spark.createDataFrame([seed, unfinished], LEDGER), fallback).first()
    assert two["window_start"] == dt.datetime(2017, 1, 1)
    empty = ledger.next_window(spark.createDataFrame([], LEDGER), fallback).first()
    assert empty["window_start"] == dt.datetime(2030, 1, 1)
    only_unfinished = ledger.next_window(spark.createDataFrame([unfinished], LEDGER), fallback).first()
    assert only_unfinished["window_start"] == dt.datetime(2030, 1, 1)


def test_default_start_is_previous_midnight():
    now = dt.datetime(2025, 3, 10, 15, 30, tzinfo=UTC)
    assert ledger.default_start(now) == dt.datetime(2025, 3, 9, tzinfo=UTC)


def test_window_bounds(spark):
    s, e = dt.datetime(2025, 3, 5), dt.datetime(2025, 3, 6)
    times = [s, s + dt.timedelta(seconds=1), e - dt.timedelta(seconds=1), e]
    tx = spark.createDataFrame([("o", 0, i, t, "a", "b") for i, t in enumerate(times)], TX)
    half = {r["position"] for r in activity.window_transactions(tx, s, e).collect()}
    opened = {r["position"] for r in activity.window_transactions(tx, s, e, "open").collect()}
    assert half == {0, 1, 2}
    assert opened == {1, 2}


def test_ready_windows_skip_finished_and_unpassed(spark):
    origin = dt.datetime(2025, 3, 1, tzinfo=UTC)
    tx = spark.createDataFrame([("o", 0, 1, dt.datetime(2025, 3, 4, 12), "a", "b")], TX)
    led = spark.createDataFrame(
        [
            ("x", dt.datetime(2025, 3, 2), dt.datetime(2025, 3, 3), dt.datetime(2025, 3, 3), dt.datetime(2025, 3, 3, 1)),
            ("y", dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2), dt.datetime(2025, 3, 2), None),
        ],
        LEDGER,
    )
    got = sorted(r["window_start"] for r in ledger.ready_windows(tx, led, origin).collect())
    assert got == [dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 3)]


def test_weekly_windows_align_to_origin(spark):
    origin = dt.datetime(2025, 3, 1, tzinfo=UTC)  # a Saturday
    times = [dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 7, 23), dt.datetime(2025, 3, 8), dt.datetime(2025, 2, 28)]
    tx = spark.createDataFrame([("o", 0, i, t, "a", "b") for i, t in enumerate(times)], TX)
    got = {
        (r["role"], r["window_start"]): r["cnt"]
        for r in activity.windowed_counts(tx, origin, 7, since=origin).collect()
    }
    assert got == {
        ("sender", dt.datetime(2025, 3, 1)): 2,
        ("receiver", dt.datetime(2025, 3, 1)): 2,
        ("sender", dt.datetime(2025, 3, 8)): 1,
        ("receiver", dt.datetime(2025, 3, 8)): 1,
    }


def test_daily_counts_match_model(spark, small_dir):
    from txscreen.plans.activity import daily_party_counts

    from . import sequential_model as model

    valid, _ = model.transactions(small_dir)
    want = {}
    for _, ts, f, _, t, _ in valid:
        d = model.day_of(ts).replace(tzinfo=None)
        want[("sender", f, d)] = want.get(("sender", f, d), 0) + 1
        want[("receiver", t, d)] = want.get(("receiver", t, d), 0) + 1
    got = {(r["role"], r["party_id"], r["window_start"]): r["cnt"] for r in daily_party_counts(spark, small_dir).collect()}
    assert got == want
