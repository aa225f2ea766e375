"""Replays the history as the live system would have seen it.

The log holds the export files from the start and every message from its arrival
on. At each midnight the daily run counts the day that ends, as far as the log
holds it by then; from that moment on messages are screened with the result.
Decisions never change what is counted, so the messages are logged first, then
all windows run, then a second stream over the log decides each message by the
runs before its arrival.

A topic partition can lag behind: its messages reach the log after windows have
run that should have counted them. Those windows are then corrected for the
parties concerned, and so are the decisions that depended on them. The result
therefore does not depend on batches or on the order in which messages are
delivered.
"""

from __future__ import annotations

from datetime import timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import parse, screening
from ..session import new_attempt_id, new_run_dir, path_exists, read_written
from ..sources.tables import MESSAGES, table_path
from ..streaming import ingest, source
from ..streaming.sinks import write_batch_once
from .corrections import correct_decisions, correct_windows, current_decisions, is_late
from .inputs import Inputs
from .jobs import load_files, read_file_log, run_catch_up
from .store import StatsStore
from .streams import AVAILABLE_NOW, wait_for

ARRIVALS_SCHEMA = ingest.LOG_SCHEMA + ", publish_ts timestamp"
COUNTED_SCHEMA = "batch bigint"
SINCE_SCHEMA = "role string, party_id string, since timestamp"
DECISIONS_SCHEMA = (
    "origin string, part_no int, position bigint, publish_ts timestamp, "
    "denied boolean, unknown boolean, reason string, late boolean"
)


def _run_windows(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Every daily run up to the latest arrival, each on the log as it should have
    been then. Windows that ran without messages of a lagging partition are
    corrected first; if that is interrupted, it is done again without effect."""
    arrivals = read_written(spark, f"{out_dir}/arrivals", f"{ARRIVALS_SCHEMA}, batch_id bigint")
    in_time = arrivals.where(~is_late())
    log = read_file_log(spark, f"{out_dir}/files").unionByName(in_time.drop("publish_ts", "batch_id"))
    arrived = arrivals.agg(F.max("publish_ts").alias("latest"), F.max("batch_id").alias("batch")).first()
    counted = read_written(spark, f"{out_dir}/counted", COUNTED_SCHEMA).agg(F.max("batch")).first()[0]
    if counted is not None:
        store = StatsStore(spark, data_dir, f"{out_dir}/store")
        correct_windows(store, log, in_time.where(F.col("batch_id") > counted))
    until = arrived["latest"].astimezone(timezone.utc) if arrived["latest"] else None
    run_catch_up(spark, data_dir, f"{out_dir}/store", log=log, until=until)
    if arrived["batch"] is not None:
        spark.createDataFrame([(arrived["batch"],)], COUNTED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out_dir}/counted")


def _write_lists(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Writes the short blacklist and the known parties, each with the midnight
    they entered, to a new folder and returns it."""
    store = StatsStore(spark, data_dir, f"{out_dir}/store")
    store.ensure_timeline()
    timeline = store.committed_timeline()
    lists = f"{out_dir}/lists/{new_attempt_id()}"
    screening.state_since(timeline.where("blacklisted")).write.parquet(f"{lists}/blacklist")
    screening.state_since(timeline).write.parquet(f"{lists}/known")
    return lists


def _decide(messages: DataFrame, lists: str) -> DataFrame:
    spark = messages.sparkSession
    known = read_written(spark, f"{lists}/known", SINCE_SCHEMA)
    blacklist = read_written(spark, f"{lists}/blacklist", SINCE_SCHEMA)
    asked = messages.select(*parse.LOCATOR, "publish_ts", "from_party_id", "to_party_id", is_late().alias("late"))
    return screening.screen_by_list(asked, known, blacklist, "publish_ts").drop("from_party_id", "to_party_id")


def _correct_decisions(spark: SparkSession, data_dir: str, out_dir: str, lists: str) -> None:
    arrivals = read_written(spark, f"{out_dir}/arrivals", ARRIVALS_SCHEMA)
    parties = StatsStore(spark, data_dir, f"{out_dir}/store").restated_parties()
    correct_decisions(arrivals, parties, lambda messages: _decide(messages, lists), out_dir, DECISIONS_SCHEMA)


def live_replay(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every message as the live system would have decided it on arrival, and
    whether it came too late for its day's statistics.

    A replay that stopped goes on when it is started again with its ``out_dir``:
    both streams continue from their checkpoints, the windows from the ledger, and
    the export files replace their earlier load. Messages that were delivered in
    between correct the windows and decisions that should have known them.
    """
    out_dir = out_dir or new_run_dir(spark, "live_replay")
    arrivals = f"{out_dir}/arrivals"
    load_files(Inputs(spark, data_dir).files, f"{out_dir}/files", f"{out_dir}/quarantine/files")
    records = source.read_record_table(spark, table_path(data_dir, MESSAGES))
    wait_for(
        ingest.start_ingest(
            records, arrivals, f"{out_dir}/quarantine/messages", f"{out_dir}/checkpoints/arrivals",
            AVAILABLE_NOW, keep=("publish_ts",),
        )
    )
    _run_windows(spark, data_dir, out_dir)
    if path_exists(spark, arrivals):
        lists = _write_lists(spark, data_dir, out_dir)
        logged = spark.readStream.schema(f"{ARRIVALS_SCHEMA}, batch_id bigint").parquet(arrivals)
        wait_for(
            logged.writeStream.foreachBatch(lambda df, n: write_batch_once(_decide(df, lists), f"{out_dir}/decisions", n))
            .option("checkpointLocation", f"{out_dir}/checkpoints/decisions")
            .trigger(**AVAILABLE_NOW)
            .start()
        )
        if path_exists(spark, f"{out_dir}/store/restated"):
            _correct_decisions(spark, data_dir, out_dir, lists)
    return current_decisions(spark, out_dir, DECISIONS_SCHEMA)
