"""The live replay on made-up payments, and after a stop."""

import datetime as dt

import pytest

from txscreen.operators import directory
from txscreen.plans import replay
from txscreen.plans.store import StatsStore

DAY = dt.datetime(2025, 3, 1)
STATE = "blacklisted boolean, chg_limit float, last_cnt int, max_cnt int, max_limit int, reason string"


def _message(offset, sender, paid_day, arrives):
    value = f"1;x;{DAY + dt.timedelta(days=paid_day):%Y-%m-%dT%H:%M:%SZ};{sender};S;shop;Shop"
    return "pay", 0, offset, DAY + dt.timedelta(days=arrives), bytearray(value.encode())


@pytest.fixture()
def made_up(spark, tmp_path):
    """"busy" and "late" pay 31 times on day 1, which is one too many, but one
    payment of "late" only arrives at the midnight that ends the day."""
    busy = [_message(i, "busy", 0, 0.5) for i in range(31)]
    late = [_message(100 + i, "late", 0, 0.5) for i in range(30)] + [_message(130, "late", 0, 1)]
    later = [_message(200, "busy", 1, 1), _message(201, "late", 1, 1.5), _message(202, "busy", 0, 1.5), _message(203, "new", 1, 1.5)]

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    write("payment_messages", busy + late + later, "topic string, part_no int, msg_offset bigint, publish_ts timestamp, value binary")
    write("payment_files", [("f", 1, "header")], "file_name string, line_no bigint, line string")
    write("sender_stats", [], f"from_party_id string, {STATE}")
    write("receiver_stats", [("shop", False, 1000.0, 9, 9, 1000, None)], f"to_party_id string, {STATE}")
    write(
        "batch_ledger",
        [("run", DAY, DAY - dt.timedelta(days=1), DAY, DAY)],
        "id string, batch_end_dt timestamp, batch_start_dt timestamp, process_end_dt timestamp, process_start_dt timestamp",
    )
    return str(tmp_path)


def test_a_stopped_replay_goes_on_and_judges_by_arrival(spark, made_up, scratch, monkeypatch):
    out = scratch + "/replay"
    with monkeypatch.context() as stopped:
        stopped.setattr(replay, "_write_lists", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            replay.live_replay(spark, made_up, out)
    got = {r.position: r for r in replay.live_replay(spark, made_up, out).collect()}
    assert len(got) == 66
    assert not any(got[i].denied for i in range(31)) and got[0].unknown
    assert got[200].denied and got[202].denied and got[202].late
    assert got[130].late and not got[201].denied and not got[201].unknown
    assert got[203].unknown and not got[203].denied
    again = replay.live_replay(spark, made_up, out)
    assert again.count() == 66


def test_a_replay_keeps_no_payments_in_memory(spark, made_up, scratch, monkeypatch):
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda *_: 1 / 0)
    assert replay.live_replay(spark, made_up, scratch + "/replay").count() == 66


def test_the_first_directory_is_not_joined_with_an_empty_one(spark, made_up, scratch):
    names = spark.range(3).selectExpr("string(id) party_id", "'x' party_name")
    first = directory.upsert(StatsStore(spark, made_up, scratch).current_directory(), names, ["party_id"])
    assert "Join" not in first._jdf.queryExecution().optimizedPlan().toString()
    assert first.count() == 3
