"""Batch jobs that write the transaction log and advance the party stats."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import PASSTHRU, SECONDS_PER_DAY, STICKY
from ..functions.fields import plus_days, plus_seconds, utc_date
from ..operators import activity, directory, ledger, parse, stats
from ..operators.retention import apply_retention
from ..session import new_attempt_id, new_run_dir, read_written
from ..streaming.ingest import LOG_SCHEMA
from .inputs import Inputs
from .store import StatsStore, new_run_id

LOG_COLUMNS = [
    "origin", "part_no", "position", "tx_id", "tx_dt",
    "from_party_id", "from_party_name", "to_party_id", "to_party_name",
    "denied", "reason", "tx_date",
]

LOADS_SCHEMA = "load string, attempt string"

# Moment of the retention view query.
RETENTION_AS_OF = datetime(2025, 6, 1, tzinfo=timezone.utc)
# Screened rows expire this many seconds after they are written.
SCREENED_TTL_SECONDS = 3600


def passthru(tx: DataFrame, *extra: str) -> DataFrame:
    """Rows logged without screening: denied false, reason passthru."""
    return tx.select(
        *parse.TX_COLUMNS,
        *extra,
        F.lit(False).alias("denied"),
        F.lit(PASSTHRU).alias("reason"),
        utc_date(F.col("tx_dt")).alias("tx_date"),
    )


def load_files(files: DataFrame, log_dir: str, quarantine_dir: str) -> str:
    """Validate and parse export lines into the log; bad lines to the quarantine.

    Each load writes a new attempt folder ``attempt=<id>`` (ids sort by
    time), partitioned by tx_date and by the loaded file (``load``, a hash
    of its name). Nothing is overwritten: :func:`read_file_log` keeps, for
    every file, the rows of its latest load, so loading the same files again
    replaces their rows for readers and never duplicates them. Returns the
    attempt id.
    """
    attempt = new_attempt_id()
    load = F.substring(F.sha2(F.col("origin"), 256), 1, 16).alias("load")
    prepared = parse.prepare_lines(files)
    # Reading the lines again for the few bad ones costs less than keeping them all.
    classified = parse.classify_lines(prepared)
    valid = parse.line_rows(classified).select("*", load)
    passthru(valid, "load").write.partitionBy("tx_date", "load").parquet(f"{log_dir}/attempt={attempt}")
    classified.where(F.col("error").isNotNull()).select(
        *parse.LOCATOR, F.col("text").alias("raw"), "error", load
    ).write.partitionBy("load").parquet(f"{quarantine_dir}/attempt={attempt}")
    prepared.select("origin").distinct().select(load).coalesce(1).write.parquet(f"{log_dir}/_loads/attempt={attempt}")
    return attempt


def recorded_loads(spark: SparkSession, log_dir: str) -> DataFrame:
    """(load, attempt): every finished load of every file."""
    return read_written(spark, f"{log_dir}/_loads", LOADS_SCHEMA)


def latest_loads(loads: DataFrame) -> DataFrame:
    return loads.groupBy("load").agg(F.max("attempt").alias("attempt"))


def read_file_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The file-loaded log: for every loaded file, the rows of its latest load."""
    log = read_written(spark, log_dir, f"{LOG_SCHEMA}, {LOADS_SCHEMA}")
    return log.join(latest_loads(recorded_loads(spark, log_dir)), ["load", "attempt"], "left_semi").select(*LOG_COLUMNS)


def file_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch load of the export lines into the log, marked passthru; returns the log."""
    out_dir = out_dir or new_run_dir(spark, "file_load")
    files = Inputs(spark, data_dir).files
    load_files(files, f"{out_dir}/log", f"{out_dir}/quarantine")
    return read_file_log(spark, f"{out_dir}/log")


def retention_view(spark: SparkSession, data_dir: str, as_of: datetime = RETENTION_AS_OF) -> DataFrame:
    """The log as visible at ``as_of``: file-loaded rows never expire, screened
    message rows expire an hour after they were written (their publish_ts).

    Retention is applied by the reader; the stored log keeps every row.
    """
    inp = Inputs(spark, data_dir)
    files = parse.parse_file_lines(inp.files).select(
        *parse.LOCATOR, "tx_dt", F.lit(None).cast("timestamp").alias("written_at"),
        F.lit(None).cast("timestamp").alias("expires_at"),
    )
    msgs = parse.parse_messages(inp.messages, extra=("publish_ts",)).select(
        *parse.LOCATOR, "tx_dt", F.col("publish_ts").alias("written_at"),
        plus_seconds(F.col("publish_ts"), SCREENED_TTL_SECONDS).alias("expires_at"),
    )
    return apply_retention(files.unionByName(msgs), as_of).select(*parse.LOCATOR, "tx_dt", "expires_at")


def write_payment_log(spark: SparkSession, data_dir: str, log_dir: str) -> DataFrame:
    """Writes every valid payment of both sources to a new transaction log,
    partitioned by tx_date, and returns the log."""
    passthru(Inputs(spark, data_dir).tx).write.partitionBy("tx_date").parquet(log_dir)
    return read_written(spark, log_dir, LOG_SCHEMA)


def log_since(log: DataFrame, start: datetime, end: datetime | None = None) -> DataFrame:
    """Logged payments of the UTC days from ``start`` to before ``end``; other
    days' partitions are not read."""
    days = F.col("tx_date") >= F.lit(start.date())
    return log.where(days if end is None else days & (F.col("tx_date") < F.lit(end.date())))


def run_daily_stats(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    policy: str = STICKY,
    now: datetime | None = None,
    commit: bool = True,
    log: DataFrame | None = None,
) -> tuple[datetime, str]:
    """Advance the store by one window; returns (window start, run id).

    Steps: find the window from the ledger, count both roles in it, merge
    into the current stats, write the new state, the directory and the
    state changes to folders of this run, then append the ledger row.
    ``commit=False`` stops before the ledger row, as a crash would. Payments
    come from ``log``, of which only the window's day is read, or else from the
    raw records.
    """
    store = StatsStore(spark, data_dir, store_dir)
    started = datetime.now(timezone.utc)
    start = ledger.next_window_start(store.ledger(), ledger.default_start(now))
    end = start + timedelta(days=1)
    run = new_run_id()
    tx = Inputs(spark, data_dir).tx if log is None else log_since(log, start, end)
    # One pass over the window's payments feeds both the counts and the
    # directory: its appearances (one day of data) are kept for the two uses.
    appearances = activity.party_activity(activity.window_transactions(tx, start, end)).persist()
    try:
        counts = appearances.groupBy("role", "party_id").agg(F.count(F.lit(1)).alias("cnt"))
        current = store.current_stats()
        one = counts.select("role", "party_id", F.lit(start).cast("timestamp").alias("window_start"), "cnt")
        hist = stats.stats_history(one, current, policy)
        stats.latest_states(hist, current).write.parquet(store.stats_path(run))
        store.append_history(hist, run)
        store.ensure_timeline()
        store.append_timeline(stats.flag_changes(hist), run)
        names = directory.party_directory(appearances)
        directory.upsert(store.current_directory(), names, ["party_id"]).write.parquet(store.party_path(run))
    finally:
        appearances.unpersist()
    if commit:
        finished = datetime.now(timezone.utc)
        store.append_ledger(spark.createDataFrame([(run, start, end, started, finished)], store.ledger().schema))
    return start, run


def daily_stats_run(spark: SparkSession, data_dir: str, store_dir: str | None = None, log: DataFrame | None = None) -> DataFrame:
    """Advance party statistics by one daily window and return the new state.

    With the transaction log that the streams and file loads fill, only the window's
    day is read from it; else the raw records are parsed."""
    store_dir = store_dir or new_run_dir(spark, "daily_stats")
    _, run = run_daily_stats(spark, data_dir, store_dir, log=log)
    return spark.read.parquet(StatsStore(spark, data_dir, store_dir).stats_path(run)).select(
        *stats.KEY, *stats.STATE_COLUMNS, "changed"
    )


def run_catch_up(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    policy: str = STICKY,
    log: DataFrame | None = None,
    until: datetime | None = None,
) -> str | None:
    """Apply every ready window in order and commit each; returns the last run id.

    All ready windows are applied in one job: the per-window history is the
    same fold the daily run applies one step at a time, so the state and the
    directory after the last window equal running the daily job once per
    window. The state after an earlier window is in the timeline. The ledger
    rows, one per window, are appended after everything else is written; a
    stop before that leaves the store at its last commit, and the next run
    starts again from the first uncommitted window. Payments come from ``log``,
    of which only the open days are read, or else from the raw records. A window
    is ready when it ended by ``until``, or else by the latest payment.
    """
    store = StatsStore(spark, data_dir, store_dir)
    started = datetime.now(timezone.utc)
    origin = ledger.next_window_start(store.ledger(), ledger.default_start())
    tx = Inputs(spark, data_dir).tx if log is None else log_since(log, origin)
    counts = activity.windowed_counts(tx, origin, 1, since=origin, with_latest=until is None)
    if until is None:
        # Read once for the latest payment and once for the history.
        counts = counts.persist()
    try:
        latest = until or counts.agg(F.max("latest_tx_dt")).first()[0]
        if latest is None:
            return store.latest_commit()
        # The ledger's next window follows all finished ones, so every day from
        # there to the latest payment is ready.
        days = (latest.astimezone(timezone.utc) - origin) // timedelta(days=1)
        if days < 1:
            return store.latest_commit()
        end = origin + timedelta(days=days)
        current = store.current_stats()
        run = new_run_id()
        ready = counts.where(F.col("window_start") < F.lit(end)).drop("latest_tx_dt")
        store.append_history(stats.stats_history(ready, current, policy), run)
    finally:
        counts.unpersist()
    # The state and its changes follow from the history as written.
    hist = store.run_history(run)
    stats.latest_states(hist, current).write.parquet(store.stats_path(run))
    store.ensure_timeline()
    store.append_timeline(stats.flag_changes(hist), run)
    names = directory.party_directory(activity.party_activity(activity.window_transactions(tx, origin, end)))
    directory.upsert(store.current_directory(), names, ["party_id"]).write.parquet(store.party_path(run))
    finished_at = datetime.now(timezone.utc)
    # One ledger row per window. The last one carries the run id, which names the
    # state after all of them.
    start_of = F.timestamp_seconds(F.lit(int(origin.timestamp())) + F.col("id") * SECONDS_PER_DAY)
    rows = spark.range(days).select(
        F.when(F.col("id") == days - 1, F.lit(run)).otherwise(F.expr("uuid()")).alias("id"),
        start_of.alias("batch_start_dt"),
        plus_days(start_of, 1).alias("batch_end_dt"),
        F.lit(started).alias("process_start_dt"),
        F.lit(finished_at).alias("process_end_dt"),
    )
    store.append_ledger(rows)
    return run


def catch_up_windows(spark: SparkSession, data_dir: str, store_dir: str | None = None, log: DataFrame | None = None) -> DataFrame:
    """Run the daily statistics for every ready window; return the final state.
    Payments come from ``log``, as for :func:`daily_stats_run`."""
    store_dir = store_dir or new_run_dir(spark, "catch_up")
    commit = run_catch_up(spark, data_dir, store_dir, log=log)
    store = StatsStore(spark, data_dir, store_dir)
    if commit is None:
        cur = store.current_stats().withColumn("last_window_start", F.lit(None).cast("timestamp"))
    else:
        cur = spark.read.parquet(store.stats_path(commit))
    return cur.select(*stats.KEY, *stats.STATE_COLUMNS, "last_window_start")
