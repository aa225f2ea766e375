"""Monitoring queries and first-window rules on small made-up payments."""

import datetime as dt

import pytest

from txscreen.plans import activity, jobs, monitoring, screening, statistics

DAY = dt.datetime(2025, 3, 1)


def _line(second, sender, receiver, day=0):
    at = DAY + dt.timedelta(days=day, seconds=second)
    return f"{at:%Y-%m-%dT%H:%M:%SZ};{sender};{sender} Ltd;{receiver};{receiver} Ltd"


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Day 1: "busy" pays 34 times; "retried" pays 31 times, one of them a
    producer's copy; "exported" pays 31 times, one line exported twice; "grown"
    pays 7 times after 2. Day 2: "busy" pays once more."""
    folder = str(tmp_path_factory.mktemp("made_up"))
    busy = [_line(i // 2, "busy", f"r{i}") for i in range(34)] + [_line(0, "busy", "r0", day=1)]
    retried = [_line(i, "retried", f"s{i}") for i in range(30)]
    exported = [_line(i, "exported", f"t{i}") for i in range(30)]
    grown = [_line(i, "grown", f"u{i}") for i in range(7)]
    messages = busy + retried + retried[-1:] + grown
    lines = exported + exported[-1:]
    seen = DAY + dt.timedelta(days=2)

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    write(
        "payment_messages",
        [("pay", 0, i, seen, bytearray(f"1;2025-03-01T00:00:00Z;{v}\n".encode())) for i, v in enumerate(messages)],
        "topic string, part_no int, msg_offset bigint, publish_ts timestamp, value binary",
    )
    write("payment_files", [("day1.csv", i, v) for i, v in enumerate(lines)], "file_name string, line_no bigint, line string")
    state = "blacklisted boolean, chg_limit float, last_cnt int, max_cnt int, max_limit int, reason string"
    write("sender_stats", [("grown", False, 3.0, 2, 2, 30, None), ("idle", True, 3.0, 9, 9, 5, None)], f"from_party_id string, {state}")
    write("receiver_stats", [("r33", True, 3.0, 1, 40, 30, None)], f"to_party_id string, {state}")
    write(
        "batch_ledger",
        [("run", DAY, DAY - dt.timedelta(days=1), DAY, DAY)],
        "id string, batch_end_dt timestamp, batch_start_dt timestamp, process_end_dt timestamp, process_start_dt timestamp",
    )
    return folder


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_copies_counted_once_undo_flags(spark, made_up):
    got = _rows(monitoring.flags_from_copies(spark, made_up), "role", "party_id", "window_start", "once_window_start")
    assert got == [("sender", "exported", DAY, None), ("sender", "retried", DAY, None)]


def test_payments_after_the_limit_are_listed(spark, made_up):
    got = _rows(monitoring.payments_let_through(spark, made_up), "party_id", "position", "limit_dt")
    # The 31st payment of "busy" passes the limit; its 34th is denied for its
    # receiver. "grown" passes three times its 2 payments with its 7th and last.
    assert got == [("busy", 31, DAY + dt.timedelta(seconds=15)), ("busy", 32, DAY + dt.timedelta(seconds=15))]


def test_reports_name_the_rule(spark, made_up):
    got = {r["party_id"]: (r["since"], r["rule"]) for r in screening.blacklist_report(spark, made_up).collect()}
    assert got == {
        "busy": (DAY, "volume"), "exported": (DAY, "volume"), "retried": (DAY, "volume"),
        "grown": (DAY, "acceleration"), "idle": (None, None), "r33": (None, None),
    }


def test_first_window_rules(spark, made_up):
    assert _rows(statistics.rule_checks(spark, made_up), "party_id", "cnt", "volume", "acceleration") == [("grown", 7, False, True)]
    new = {r["party_id"]: r["stored_flagged"] for r in statistics.new_parties(spark, made_up).collect()}
    assert new["busy"] is False and new["r33"] is True and "grown" not in new and "idle" not in new
    limits = {r["party_id"]: r["from_default"] for r in statistics.effective_limits(spark, made_up).collect()}
    assert limits["busy"] is True and limits["grown"] is False and "idle" not in limits


def test_profile_puts_both_roles_side_by_side(spark, made_up):
    got = {r["party_id"]: r for r in screening.party_profile(spark, made_up).collect()}
    assert (got["busy"]["sender_max_cnt"], got["busy"]["sender_blacklisted"]) == (34, True)
    assert got["busy"]["receiver_max_cnt"] is None
    assert (got["r33"]["receiver_max_cnt"], got["r33"]["sender_max_cnt"]) == (40, None)


def test_directory_keeps_other_parties(spark, made_up):
    old = spark.createDataFrame([("busy", "Old name"), ("gone", "Gone Ltd")], "party_id string, party_name string")
    got = dict(_rows(activity.party_directory(spark, made_up, existing=old), "party_id", "party_name"))
    assert got["busy"] == "busy Ltd" and got["gone"] == "Gone Ltd" and got["t0"] == "t0 Ltd"


def test_name_changes_ignore_case_and_spaces(spark, tmp_path):
    names = [("a", "Ann  Lee"), ("a", " ann lee"), ("b", "Bo"), ("b", "Bob"), ("b", "BOB "), ("c", "C"), ("c", "D"), ("c", "C")]
    lines = [f"2025-03-01T00:00:{i:02d}Z;{p};{n};z;Z" for i, (p, n) in enumerate(names)]
    spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "file_name string, line_no bigint, line string").write.parquet(
        f"{tmp_path}/payment_files.parquet"
    )
    spark.createDataFrame([], "topic string, part_no int, msg_offset bigint, publish_ts timestamp, value binary").write.parquet(
        f"{tmp_path}/payment_messages.parquet"
    )
    got = _rows(monitoring.party_name_changes(spark, str(tmp_path)), "party_id", "earliest_name", "latest_name", "changed_at")
    assert got == [("b", "Bo", "BOB ", DAY + dt.timedelta(seconds=3)), ("c", "C", "C", DAY + dt.timedelta(seconds=7))]


def test_daily_run_reads_one_day_of_the_log(spark, made_up, scratch):
    log = jobs.write_payment_log(spark, made_up, scratch + "/log")
    start = dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc)
    day = jobs.log_since(log, start, start + dt.timedelta(days=1))
    plan = day._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "tx_date" in filters and day.count() == 1
