"""The shared transaction log: merges change files, never rows."""

import datetime as dt

from txscreen.operators import parse
from txscreen.plans import jobs, payment_log
from txscreen.plans.inputs import Inputs
from txscreen.streaming import ingest

DAY = dt.datetime(2025, 3, 1)
FILE_SCHEMA = "file_name string, line_no bigint, line string"
RECORD_SCHEMA = "topic string, part_no int, msg_offset bigint, publish_ts timestamp, value binary"


def _line(second, day=0):
    return f"{DAY + dt.timedelta(days=day, seconds=second):%Y-%m-%dT%H:%M:%SZ};a;A;b;B"


def _load(spark, log_dir, rows):
    jobs.load_files(spark.createDataFrame(rows, FILE_SCHEMA), f"{log_dir}/files", f"{log_dir}/bad")


def _batch(spark, log_dir, batch_id, days):
    rows = [
        ("pay", 0, 100 * batch_id + i, DAY, bytearray(f"1;x;{_line(i, d)}\n".encode())) for i, d in enumerate(days)
    ]
    ingest.ingest_batch(spark.createDataFrame(rows, RECORD_SCHEMA), batch_id, f"{log_dir}/stream", f"{log_dir}/bad_messages")


def _rows(spark, log_dir):
    return sorted(tuple(r) for r in payment_log.read_log(spark, log_dir).collect())


def _files(spark, log_dir):
    return {r.tx_date.day: r.files for r in payment_log.log_sizes(payment_log.log_parts(spark, log_dir).rows()).collect()}


def test_batches_and_reloads_go_on_after_a_merge(spark, scratch):
    _load(spark, scratch, [("f1", 1, _line(1)), ("f1", 2, _line(2, day=1)), ("f2", 1, _line(3))])
    _batch(spark, scratch, 0, [0, 0, 1])
    _batch(spark, scratch, 1, [0])
    before = _rows(spark, scratch)
    assert len(before) == 7 and _files(spark, scratch)[1] > 1

    # A merge that stops before its record changes nothing for readers.
    assert payment_log.merge_log(spark, scratch, commit=False)
    assert _rows(spark, scratch) == before and _files(spark, scratch)[1] > 1

    assert payment_log.merge_log(spark, scratch)
    assert _rows(spark, scratch) == before and _files(spark, scratch) == {1: 1, 2: 1}
    assert payment_log.merge_log(spark, scratch) is None

    _batch(spark, scratch, 1, [0])  # replayed after a restart
    assert _rows(spark, scratch) == before
    _batch(spark, scratch, 2, [2])
    _load(spark, scratch, [("f1", 1, _line(9))])  # one line less than before
    _load(spark, scratch, [("f2", 1, "no payment")])
    after = _rows(spark, scratch)
    assert sorted((r[0], r[2]) for r in after) == [("f1", 1), ("pay", 0), ("pay", 1), ("pay", 2), ("pay", 100), ("pay", 200)]
    assert payment_log.merge_log(spark, scratch)
    assert _rows(spark, scratch) == after and _files(spark, scratch) == {1: 1, 2: 1, 3: 1}


def test_large_days_keep_several_files(spark, scratch):
    for n in range(4):
        _batch(spark, scratch, n, [0] * 50)
    before = _rows(spark, scratch)
    payment_log.merge_log(spark, scratch, payments_per_file=100)
    assert 1 <= _files(spark, scratch)[1] <= 2 and _rows(spark, scratch) == before


def test_merged_log_holds_every_valid_payment(spark, small_dir, scratch):
    days = {r.tx_date: r for r in payment_log.compact_log(spark, small_dir, scratch).collect()}
    tx = Inputs(spark, small_dir).tx
    want = {r.tx_date: r["count"] for r in jobs.passthru(tx).groupBy("tx_date").count().collect()}
    assert {d: r.payments for d, r in days.items()} == want
    assert all(r.files_after == 1 <= r.files_before for r in days.values())
    got = payment_log.read_log(spark, scratch).select(*parse.TX_COLUMNS)
    assert got.exceptAll(tx).isEmpty() and got.count() == sum(want.values())


def test_an_empty_log_has_nothing_to_merge(spark, scratch):
    assert payment_log.merge_log(spark, scratch) is None
    assert payment_log.read_log(spark, scratch).count() == 0
