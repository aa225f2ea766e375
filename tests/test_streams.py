import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from txscreen.operators import parse, screening
from txscreen.plans.inputs import Inputs
from txscreen.plans import streams
from txscreen.streaming import counts, day_counts, ingest, screen, source

from . import sequential_model as model

AVAILABLE_NOW = {"availableNow": True}


def _split_records(data_dir, folder, parts):
    """Write the topic records as several files in publish order."""
    table = pq.read_table(f"{data_dir}/payment_messages.parquet").sort_by([("publish_ts", "ascending"), ("part_no", "ascending"), ("msg_offset", "ascending")])
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        path = f"{folder}/records-{i:03d}.parquet"
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_ingest_restart_and_replay(spark, small_dir, scratch):
    src = f"{scratch}/src"
    staged = _split_records(small_dir, f"{scratch}/staged", 4)
    os.makedirs(src)
    for p in staged[:2]:
        os.link(p, f"{src}/{os.path.basename(p)}")
    out = f"{scratch}/out"
    reader = lambda: source.read_record_files(spark, src, "records-*.parquet", max_files_per_trigger=1)
    _run(ingest.start_ingest(reader(), f"{out}/log", f"{out}/q", f"{out}/ck", AVAILABLE_NOW))
    for p in staged[2:]:
        os.link(p, f"{src}/{os.path.basename(p)}")
    _run(ingest.start_ingest(reader(), f"{out}/log", f"{out}/q", f"{out}/ck", AVAILABLE_NOW))
    # Replaying a committed micro-batch rewrites its own partitions only.
    batch0 = spark.read.schema(source.RECORD_SCHEMA).parquet(staged[0])
    ingest.ingest_batch(batch0, 0, f"{out}/log", f"{out}/q")
    log = spark.read.parquet(f"{out}/log")
    want = parse.parse_messages(Inputs(spark, small_dir).messages)
    cols = parse.TX_COLUMNS
    assert log.count() == want.count()
    assert log.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert {r["reason"] for r in log.select("reason").distinct().collect()} == {"passthru"}
    q = spark.read.parquet(f"{out}/q")
    n_all = Inputs(spark, small_dir).messages.count()
    assert q.count() + log.count() == n_all


def test_screen_stream_matches_history(spark, small_dir, scratch):
    from txscreen.plans.streams import write_state_timeline

    src = f"{scratch}/src"
    _split_records(small_dir, src, 3)
    out = f"{scratch}/out"
    write_state_timeline(spark, small_dir, f"{out}/timeline")
    rec = source.read_record_files(spark, src, "records-*.parquet", max_files_per_trigger=1)
    timeline = f"{out}/timeline"
    _run(screen.start_screen(rec, lambda tx: screening.screen_as_of(tx, spark.read.parquet(timeline)), f"{out}/log", f"{out}/q", f"{out}/deltas", f"{out}/ck", AVAILABLE_NOW))
    _, decisions, _ = model.simulate(small_dir, "sticky")
    got = {(r["origin"], r["part_no"], r["position"]): (r["denied"], r["unknown"], r["reason"]) for r in spark.read.parquet(f"{out}/log").collect()}
    topic_rows = {loc for loc, (_, kind, _) in model.records(small_dir).items() if kind == "topic"}
    assert got == {k: v for k, v in decisions.items() if k in topic_rows}
    deltas = spark.read.parquet(f"{out}/deltas")
    assert deltas.select("batch_id").distinct().count() == 3
    totals = {r["id"]: r["cnt"] for r in deltas.groupBy("id").sum("cnt").withColumnRenamed("sum(cnt)", "cnt").collect()}
    assert totals["approved"] + totals["denied"] == len(got)


def test_message_counts(spark, small_dir, scratch):
    src = f"{scratch}/src"
    _split_records(small_dir, src, 3)
    rec = source.read_record_files(spark, src, "records-*.parquet", max_files_per_trigger=1)
    _run(counts.start_message_counts(rec, f"{scratch}/counts", f"{scratch}/ck", AVAILABLE_NOW))
    got = {r["part_no"]: r["messages"] for r in counts.message_totals(spark.read.parquet(f"{scratch}/counts")).collect()}
    table = pq.read_table(f"{small_dir}/payment_messages.parquet").to_pylist()
    want = {}
    for r in table:
        want[r["part_no"]] = want.get(r["part_no"], 0) + 1
    assert got == want


def _by_partition(data_dir, folder):
    """One file per topic partition: each micro-batch brings rows older than those before it."""
    table = pq.read_table(f"{data_dir}/payment_messages.parquet")
    os.makedirs(folder)
    for part in sorted(set(table["part_no"].to_pylist())):
        pq.write_table(table.filter(pc.equal(table["part_no"], part)), f"{folder}/records-{part:03d}.parquet")


def _closed_counts(data_dir):
    recs = model.records(data_dir)
    latest = max(p for _, k, p in recs.values() if k == "topic")
    want = {}
    for text, kind, pub in recs.values():
        err, row = model.classify(text, 7, 2) if kind == "topic" else (True, None)
        if err:
            continue
        day = model.day_of(row[0])
        close = day + dt.timedelta(days=1, hours=1)
        if pub < close and close <= latest:
            for role, p in (("sender", row[1]), ("receiver", row[3])):
                k = (role, p, day.replace(tzinfo=None))
                want[k] = want.get(k, 0) + 1
    return want


def _first_over_limit(data_dir, limit_of):
    rows = {}
    for (_, part, position), (text, kind, pub) in model.records(data_dir).items():
        err, row = model.classify(text, 7, 2) if kind == "topic" else (True, None)
        if not err:
            for role, p in (("sender", row[1]), ("receiver", row[3])):
                rows.setdefault((role, p, model.day_of(row[0]).replace(tzinfo=None)), []).append((pub.replace(tzinfo=None), part, position))
    return {k: sorted(v)[limit_of(k)] for k, v in rows.items() if len(v) > limit_of(k)}


@pytest.mark.parametrize("split", ["publish order", "lagging partitions", "restart"])
def test_day_counts_and_alerts_do_not_depend_on_the_batches(spark, small_dir, scratch, split):
    src = f"{scratch}/src"
    if split == "lagging partitions":
        _by_partition(small_dir, src)
    else:
        _split_records(small_dir, src, 2)
    stored = Inputs(spark, small_dir).stored
    out = f"{scratch}/out"
    late = sorted(os.listdir(src))[-1]
    if split == "restart":
        os.rename(f"{src}/{late}", f"{scratch}/{late}")
    for _ in range(1 + (split == "restart")):
        rec = lambda: source.read_record_files(spark, src, "records-*.parquet", max_files_per_trigger=1)
        _run(day_counts.start_day_counts(rec(), f"{out}/days", f"{out}/ck1", AVAILABLE_NOW))
        _run(day_counts.start_volume_alerts(rec(), stored, f"{out}/volume", f"{out}/ck2", AVAILABLE_NOW, default_limit=3))
        if split == "restart" and not os.path.exists(f"{src}/{late}"):
            os.rename(f"{scratch}/{late}", f"{src}/{late}")
    got = {(r["role"], r["party_id"], r["window_start"]): r["cnt"] for r in day_counts.closed_days(spark, f"{out}/days").collect()}
    assert got == _closed_counts(small_dir)
    limits = {(r["role"], r["party_id"]): r["max_limit"] for r in stored.collect()}
    want = _first_over_limit(small_dir, lambda k: limits.get(k[:2], 3))
    rows = day_counts.current_alerts(spark, f"{out}/volume").collect()
    assert len(rows) == len(want) > 0
    assert {(r[0], r[1], r[2]): (r[3], r[4], r[5]) for r in rows} == want


def test_log_and_totals_agree_when_stats_change_before_a_replay(spark, small_dir, scratch):
    """A batch stops after its log write; the replay sees stats that deny everyone."""
    batch = Inputs(spark, small_dir).messages
    empty = spark.createDataFrame([], "role string, party_id string, valid_from timestamp, known boolean, blacklisted boolean")
    screen.screen_batch(batch, 0, lambda tx: screening.screen_as_of(tx, empty), f"{scratch}/log", f"{scratch}/q", f"{scratch}/lost")
    parties = parse.parse_messages(batch).select(F.explode(F.array("from_party_id", "to_party_id")).alias("party_id")).distinct()
    denied = parties.select(
        F.explode(F.array(F.lit("sender"), F.lit("receiver"))).alias("role"), "party_id",
        F.lit(None).cast("timestamp").alias("valid_from"), F.lit(True).alias("known"), F.lit(True).alias("blacklisted"),
    )
    screen.screen_batch(batch, 0, lambda tx: screening.screen_as_of(tx, denied), f"{scratch}/log", f"{scratch}/q", f"{scratch}/deltas")
    log = spark.read.parquet(f"{scratch}/log")
    totals = {r["id"]: r["cnt"] for r in spark.read.parquet(f"{scratch}/deltas").collect()}
    assert totals["denied"] == log.where("denied").count() == 0
    assert totals["approved"] == log.count() > 0


def test_tables_stored_as_folders_are_read_whole(spark, small_dir, scratch):
    for name in os.listdir(small_dir):
        os.makedirs(f"{scratch}/data/{name}")
        shutil.copy(f"{small_dir}/{name}", f"{scratch}/data/{name}/part-0.parquet")
    got = streams.batch_message_counts(spark, f"{scratch}/data")
    assert got.agg(F.sum("messages")).first()[0] == Inputs(spark, small_dir).messages.count()


def test_an_empty_topic_gives_empty_results(spark, scratch):
    os.makedirs(f"{scratch}/data/payment_messages.parquet")
    pq.write_table(pa.table({"topic": pa.array([], pa.string()), "part_no": pa.array([], pa.int32()), "msg_offset": pa.array([], pa.int64()), "publish_ts": pa.array([], pa.timestamp("us", "UTC")), "value": pa.array([], pa.binary())}), f"{scratch}/data/payment_messages.parquet/part-0.parquet")
    assert streams.ingest_stream(spark, f"{scratch}/data").count() == 0
    assert streams.batch_message_counts(spark, f"{scratch}/data").count() == 0
    assert streams.stream_window_counts(spark, f"{scratch}/data").count() == 0
