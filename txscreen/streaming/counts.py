"""Per-micro-batch message counts per topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .sinks import write_batch_once

COUNT_SCHEMA = "part_no int, messages bigint, batch_id bigint"


def count_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Store (batch_id, part_no, messages) for a non-empty micro-batch."""
    if batch.isEmpty():
        return
    counts = batch.groupBy("part_no").agg(F.count(F.lit(1)).alias("messages")).withColumn(
        "batch_id", F.lit(batch_id).cast("bigint")
    )
    write_batch_once(counts, out_dir, batch_id)


def start_message_counts(records: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    trigger = trigger or {"processingTime": "2 seconds"}
    return (
        records.writeStream.foreachBatch(lambda df, bid: count_batch(df, bid, out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def message_totals(counts: DataFrame) -> DataFrame:
    """Messages per partition summed over all stored micro-batches."""
    return counts.groupBy(F.col("part_no").cast("int").alias("part_no")).agg(
        F.sum("messages").cast("bigint").alias("messages")
    )
