"""Limits that act at once, compared with a count of every party's day in plain Python."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from txscreen.config import REASON_BOTH, REASON_FROM, REASON_NEITHER, REASON_TO
from txscreen.operators import parse, screening
from txscreen.plans import streams
from txscreen.plans.inputs import Inputs
from txscreen.sources import tables
from txscreen.streaming import instant_limits, source


@pytest.fixture(scope="module")
def want(spark, small_dir):
    inp = Inputs(spark, small_dir)
    states = {(r.role, r.party_id, r.window_start.date()): r for r in inp.history().collect()}
    listed = {(r.origin, r.part_no, r.position): r for r in screening.screen_history(inp.tx, inp.history(), inp.stored, inp.origin).collect()}
    before = defaultdict(int)
    for r in parse.parse_file_lines(inp.files).collect():
        before["sender", r.from_party_id, r.tx_dt.date()] += 1
        before["receiver", r.to_party_id, r.tx_dt.date()] += 1

    def over(day):
        n, s = before[day], states[day]
        before[day] += 1
        return s.prev_blacklisted or n > 0 and (max(s.prev_max_cnt or 0, n) > s.max_limit or bool(s.prev_cnt) and n / s.prev_cnt > s.chg_limit)

    found = {}
    messages = parse.parse_messages(inp.messages, extra=("publish_ts",)).collect()
    for r in sorted(messages, key=lambda r: (r.publish_ts, r.origin, r.part_no, r.position)):
        day = r.tx_dt.date()
        sides = bool(over(("sender", r.from_party_id, day))), bool(over(("receiver", r.to_party_id, day)))
        reason = {(True, True): REASON_BOTH, (True, False): REASON_FROM, (False, True): REASON_TO, (False, False): REASON_NEITHER}[sides]
        old = listed[r.origin, r.part_no, r.position]
        assert any(sides) or not old.denied
        found[r.origin, r.part_no, r.position] = (any(sides), old.unknown, reason, any(sides) and not old.denied)
    return found


def _decisions(df):
    rows = df.collect()
    found = {(r.origin, r.part_no, r.position): (r.denied, r.unknown, r.reason, r.early) for r in rows}
    assert len(found) == len(rows)
    return found


def test_query_equals_a_count_in_order(spark, small_dir, want):
    assert _decisions(streams.screen_with_instant_limits(spark, small_dir)) == want
    assert any(early for *_, early in want.values())


def test_lagging_partitions_and_a_restart_change_nothing(spark, small_dir, scratch, want):
    """The last partition is delivered first, the others after a restart."""
    records = Inputs(spark, small_dir).messages
    folder = os.path.join(scratch, "records")
    numbers = sorted((r.part_no for r in records.select("part_no").distinct().collect()), reverse=True)
    for some in (numbers[:1], numbers[1:]):
        records.where(F.col("part_no").isin(some)).coalesce(1).write.mode("append").parquet(folder)
        streams.run_instant_screen(spark, small_dir, f"{scratch}/out", source.read_record_files(spark, folder))
    assert _decisions(instant_limits.current_decisions(spark, f"{scratch}/out")) == want


def test_only_days_that_passed_a_limit_are_put_in_order(spark, small_dir, scratch, want):
    """The stream keeps every party's count of the day and picks the few days to look at by it."""
    streams.run_instant_screen(spark, small_dir, scratch, source.read_record_table(spark, tables.table_path(small_dir, tables.MESSAGES)))
    counts = spark.read.parquet(f"{scratch}/counts/tier=0").agg(F.count("*"), F.sum("cnt")).first()
    assert counts[1] == 2 * len(want)
    passed = spark.read.parquet(f"{scratch}/passed").count()
    begins = spark.read.parquet(f"{scratch}/begins/tier=0").count()
    assert 0 < passed == begins < counts[0] / 10
