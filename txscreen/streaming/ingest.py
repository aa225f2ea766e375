"""Bulk-load stream: validate, parse and append every payment to the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import PASSTHRU
from ..functions.fields import utc_date
from ..operators import parse
from .sinks import write_batch_once

LOG_SCHEMA = (
    "origin string, part_no int, position bigint, tx_id string, tx_dt timestamp, from_party_id string, from_party_name string, "
    "to_party_id string, to_party_name string, denied boolean, reason string, tx_date date"
)


def ingest_batch(
    batch: DataFrame, batch_id: int, log_dir: str, quarantine_dir: str, keep: tuple[str, ...] = ()
) -> None:
    """One micro-batch: valid rows to the log, invalid ones to the quarantine.
    ``keep`` names columns of the record, such as publish_ts, to log as well.

    Each output is written once per batch id, so a replayed batch neither
    adds nor loses rows. Empty micro-batches write nothing.
    """
    if batch.isEmpty():
        return
    classified = parse.classify_messages(parse.prepare_messages(batch)).withColumn(
        "batch_id", F.lit(batch_id).cast("bigint")
    )
    valid = parse.message_rows(classified, *keep, "batch_id").select(
        *parse.TX_COLUMNS,
        *keep,
        F.lit(False).alias("denied"),
        F.lit(PASSTHRU).alias("reason"),
        utc_date(F.col("tx_dt")).alias("tx_date"),
        "batch_id",
    )
    write_batch_once(valid, log_dir, batch_id, ["tx_date"])
    # Reading the records again for the few bad ones costs less than keeping them all.
    bad = classified.where(F.col("error").isNotNull()).select(
        *parse.LOCATOR, F.col("text").alias("raw"), "error", "batch_id"
    )
    write_batch_once(bad, quarantine_dir, batch_id)


def start_ingest(
    records: DataFrame,
    log_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    keep: tuple[str, ...] = (),
) -> StreamingQuery:
    """Start the bulk-load stream; ``trigger`` as for DataStreamWriter.trigger
    (every 2 seconds by default)."""
    trigger = trigger or {"processingTime": "2 seconds"}
    return (
        records.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, log_dir, quarantine_dir, keep))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
