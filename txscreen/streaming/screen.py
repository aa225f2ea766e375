"""Screening stream: decide each payment against the committed stats.

How payments are decided is passed in and asked in every micro-batch, so states
committed by the daily batch while the stream runs are used from the next micro-batch
on; a static side read once at start would go stale. Each payment sees the state in
force at its tx_dt, so late payments are judged by the stats of their own time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.fields import utc_date
from ..operators import parse, screening
from ..session import read_written
from .sinks import batch_path, write_batch_once

LOG_SCHEMA = (
    "origin string, part_no int, position bigint, tx_id string, tx_dt timestamp, from_party_id string, to_party_id string, "
    "publish_ts timestamp, denied boolean, unknown boolean, reason string, tx_date date"
)
DELTA_SCHEMA = "id string, cnt bigint, batch_id bigint"


def screen_batch(
    batch: DataFrame,
    batch_id: int,
    decide: Callable[[DataFrame], DataFrame],
    log_dir: str,
    quarantine_dir: str,
    deltas_dir: str,
) -> None:
    """One micro-batch: quarantine bad records, decide the rest, log the
    decisions and store this batch's outcome deltas under its batch id.

    ``decide`` adds denied, unknown and reason to payments, by what is committed
    at that moment.
    """
    if batch.isEmpty():
        return
    spark = batch.sparkSession
    classified = parse.classify_messages(parse.prepare_messages(batch)).withColumn(
        "batch_id", F.lit(batch_id).cast("bigint")
    )
    classified = classified.persist()
    try:
        bad = classified.where(F.col("error").isNotNull()).select(
            *parse.LOCATOR, F.col("text").alias("raw"), "error", "batch_id"
        )
        write_batch_once(bad, quarantine_dir, batch_id)

        valid = parse.message_rows(classified, "publish_ts", "batch_id").select(
            *parse.LOCATOR, "tx_id", "tx_dt", "from_party_id", "to_party_id", "publish_ts", "batch_id",
        )
        decided = decide(valid).withColumn("tx_date", utc_date(F.col("tx_dt")))
        write_batch_once(decided, log_dir, batch_id, ["tx_date"])
        # Tallied from the log as written: after a crash between the two writes,
        # newer stats may decide otherwise, but log and totals still agree.
        logged = read_written(spark, batch_path(log_dir, batch_id), LOG_SCHEMA)
        deltas = screening.outcome_tally(logged).select(
            F.expr("stack(3, 'approved', approved, 'denied', denied, 'unknown', unknown) as (id, cnt)"),
        )
        write_batch_once(deltas, deltas_dir, batch_id)
    finally:
        classified.unpersist()


def start_screen(
    records: DataFrame,
    decide: Callable[[DataFrame], DataFrame],
    log_dir: str,
    quarantine_dir: str,
    deltas_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    trigger = trigger or {"processingTime": "2 seconds"}
    return (
        records.writeStream.foreachBatch(
            lambda df, bid: screen_batch(df, bid, decide, log_dir, quarantine_dir, deltas_dir)
        )
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
