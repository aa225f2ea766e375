"""Streaming jobs run over the stored topic records, and the counters they keep.

Each function starts its stream with ``availableNow`` (process everything
there is, then stop), waits for it, and returns what the stream wrote. In
production the same ``start_*`` functions run with a processing-time
trigger on the Kafka topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import OUTCOMES, STICKY
from ..functions.fields import time_steps, utc_hour
from ..operators import activity, parse, reports, screening
from ..session import new_run_dir, read_written
from ..sources.tables import MESSAGES, table_path
from ..streaming import counts, day_counts, ingest, instant_limits, screen, source
from .inputs import Inputs
from .jobs import run_catch_up
from .store import CommittedBreaches, CommittedLists, StatsStore

AVAILABLE_NOW = {"availableNow": True}


def _records(spark: SparkSession, data_dir: str):
    return source.read_record_table(spark, table_path(data_dir, MESSAGES))


def wait_for(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bulk-load stream: every valid record appended to the log, marked passthru."""
    out_dir = out_dir or new_run_dir(spark, "ingest_stream")
    wait_for(
        ingest.start_ingest(
            _records(spark, data_dir), f"{out_dir}/log", f"{out_dir}/quarantine", f"{out_dir}/checkpoint", AVAILABLE_NOW
        )
    )
    return read_written(spark, f"{out_dir}/log", ingest.LOG_SCHEMA)


def write_state_timeline(spark: SparkSession, data_dir: str, path: str, policy: str = STICKY) -> None:
    """Commit the state timeline the screening stream reads: the stored stats
    and the state after every daily window of the history, as the daily
    batch commits them."""
    inp = Inputs(spark, data_dir)
    screening.state_timeline(inp.history(policy), inp.stored).write.parquet(path)


def run_screen_stream(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """The daily batch commits every fully passed window to the stats store,
    then the stream screens the topic against the store's lists."""
    store = StatsStore(spark, data_dir, f"{out_dir}/store")
    run_catch_up(spark, data_dir, store.store_dir)
    store.ensure_timeline()
    wait_for(
        screen.start_screen(
            _records(spark, data_dir),
            CommittedLists(store).screen,
            f"{out_dir}/log",
            f"{out_dir}/quarantine",
            f"{out_dir}/deltas",
            f"{out_dir}/checkpoint",
            AVAILABLE_NOW,
        )
    )


def screen_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Screening stream: each message decided against the committed stats and logged."""
    out_dir = out_dir or new_run_dir(spark, "screen_stream")
    run_screen_stream(spark, data_dir, out_dir)
    return read_written(spark, f"{out_dir}/log", screen.LOG_SCHEMA).drop("publish_ts")


def _screened(spark: SparkSession, data_dir: str, out_dir: str | None, name: str) -> str:
    out_dir = out_dir or new_run_dir(spark, name)
    run_screen_stream(spark, data_dir, out_dir)
    return out_dir


def accumulate_counters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running outcome totals: seeded counters plus every micro-batch's deltas."""
    out_dir = _screened(spark, data_dir, out_dir, "accumulate_counters")
    deltas = read_written(spark, f"{out_dir}/deltas", screen.DELTA_SCHEMA)
    return reports.outcome_totals(Inputs(spark, data_dir).counters, deltas)


def counter_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current outcome totals as one record."""
    return reports.totals_wide(accumulate_counters(spark, data_dir, out_dir))


def counter_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cumulative outcome counters per hour of arrival, empty hours included.

    Hourly tallies are aggregated on the cluster; the running sum then runs
    over one row per hour of the covered period.
    """
    out_dir = _screened(spark, data_dir, out_dir, "counter_series")
    log = read_written(spark, f"{out_dir}/log", screen.LOG_SCHEMA)
    hourly = log.groupBy(utc_hour(F.col("publish_ts")).alias("bucket_start")).agg(
        F.count_if(~F.col("denied")).alias("approved"),
        F.count_if(F.col("denied")).alias("denied"),
        F.count_if(F.col("unknown")).alias("unknown"),
    )
    hours = hourly.agg(F.min("bucket_start").alias("lo"), F.max("bucket_start").alias("hi")).select(
        F.explode(time_steps(F.col("lo"), F.col("hi"), 3600)).alias("bucket_start")
    )
    seed = reports.totals_wide(reports.outcome_totals(Inputs(spark, data_dir).counters))
    seed_row = seed.select(*[F.col(o).alias(f"seed_{o}") for o in OUTCOMES])
    w = Window.orderBy("bucket_start").rowsBetween(Window.unboundedPreceding, 0)
    filled = hours.join(hourly, "bucket_start", "left").select(
        "bucket_start", *[F.coalesce(F.col(o), F.lit(0)).alias(o) for o in OUTCOMES]
    )
    running = filled.select("bucket_start", *[F.sum(o).over(w).alias(o) for o in OUTCOMES])
    # The seed is one row; attach it with a broadcast join on a constant key.
    keyed = running.withColumn("_k", F.lit(1))
    seed_k = F.broadcast(seed_row.withColumn("_k", F.lit(1)))
    return keyed.join(seed_k, "_k").select(
        "bucket_start", *[(F.col(o) + F.col(f"seed_{o}")).cast("bigint").alias(o) for o in OUTCOMES]
    )


def batch_message_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Messages received per topic partition, summed over the stream's micro-batches."""
    out_dir = out_dir or new_run_dir(spark, "batch_message_counts")
    wait_for(counts.start_message_counts(_records(spark, data_dir), f"{out_dir}/counts", f"{out_dir}/checkpoint", AVAILABLE_NOW))
    return counts.message_totals(read_written(spark, f"{out_dir}/counts", counts.COUNT_SCHEMA))


def stream_window_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily counts per role and party kept by the stream, for the days that have closed."""
    out_dir = out_dir or new_run_dir(spark, "stream_window_counts")
    wait_for(day_counts.start_day_counts(_records(spark, data_dir), out_dir, f"{out_dir}/checkpoint", AVAILABLE_NOW))
    return day_counts.closed_days(spark, out_dir)


def early_volume_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alerts raised inside the stream when a daily count passes the party's limit."""
    out_dir = out_dir or new_run_dir(spark, "early_volume_alerts")
    stored = Inputs(spark, data_dir).stored
    wait_for(day_counts.start_volume_alerts(_records(spark, data_dir), stored, out_dir, f"{out_dir}/checkpoint", AVAILABLE_NOW))
    return day_counts.current_alerts(spark, out_dir)


def run_instant_screen(spark: SparkSession, data_dir: str, out_dir: str, records: DataFrame) -> None:
    """The daily batch commits every passed window; then the stream screens ``records``
    and denies payments of a party as soon as it has passed a limit. Started again with
    the same ``out_dir``, it goes on where it stopped."""
    store = StatsStore(spark, data_dir, f"{out_dir}/store")
    run_catch_up(spark, data_dir, store.store_dir)
    store.ensure_timeline()
    path = new_run_dir(spark, "exported_counts")
    activity.daily_party_counts(parse.parse_file_lines(Inputs(spark, data_dir).files)).write.parquet(path)
    exported = read_written(spark, path, "role string, party_id string, window_start timestamp, cnt bigint")
    lists, breaches = CommittedLists(store), CommittedBreaches(store)
    wait_for(instant_limits.start_instant_screen(records, lists.screen, breaches.read, exported, out_dir, f"{out_dir}/checkpoint", AVAILABLE_NOW))


def screen_with_instant_limits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each message decided with limits that act at once, not only after the daily run."""
    out_dir = out_dir or new_run_dir(spark, "screen_with_instant_limits")
    run_instant_screen(spark, data_dir, out_dir, _records(spark, data_dir))
    return instant_limits.current_decisions(spark, out_dir)
