"""Queries and batch jobs over the raw inputs: parsing, quarantine, ids,
republishing and the sorted log."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.fields import format_tx_dt
from ..operators import parse
from ..session import new_run_dir, read_written
from ..sources.text import write_messages_text
from .inputs import Inputs

# Producer tag and send time stamped on republished export lines.
PUBLISH_SOURCE = "9"
PUBLISH_SENT_DT = datetime(2025, 6, 10, tzinfo=timezone.utc)


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records parsed into typed transactions; malformed ones left out."""
    return parse.parse_messages(Inputs(spark, data_dir).messages)


def parse_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export file lines parsed into typed transactions; malformed ones left out."""
    return parse.parse_file_lines(Inputs(spark, data_dir).files)


def assign_tx_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stable transaction id of every record of both sources."""
    inp = Inputs(spark, data_dir)
    return parse.assign_tx_id(inp.messages, inp.files)


def write_quarantine(quarantined: DataFrame, out_dir: str) -> None:
    """Store quarantined records, partitioned by error kind, in a new folder
    (an existing one is an error, never overwritten)."""
    quarantined.write.partitionBy("error").parquet(out_dir)


def quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes every malformed record with its first broken rule to the
    quarantine table and returns that table."""
    inp = Inputs(spark, data_dir)
    out_dir = out_dir or new_run_dir(spark, "quarantine")
    write_quarantine(parse.quarantine(inp.messages, inp.files), out_dir)
    # The schema is declared because clean input leaves a table without files.
    stored = read_written(spark, out_dir, "origin string, part_no int, position bigint, raw string, error string")
    return stored.select(*parse.QUARANTINE_COLUMNS)


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined records per source table and error kind, with their share."""
    inp = Inputs(spark, data_dir)
    return parse.error_summary(inp.messages, inp.files)


def publish_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str = PUBLISH_SOURCE,
    sent_dt: datetime = PUBLISH_SENT_DT,
) -> DataFrame:
    """Export lines as topic messages: ``source;sent_dt;`` then the line.

    Every non-empty line is forwarded, valid or not, as a producer does.
    The messages are written once as a table with their file and line, and
    once as a text folder of values (one message per line) that a topic
    writer or a file stream can pick up; the table is returned.
    """
    files = Inputs(spark, data_dir).files
    prepared = parse.prepare_lines(files)
    msgs = prepared.where(F.col("text") != "").select(
        F.col("origin").alias("file_name"),
        F.col("position").alias("line_no"),
        F.concat_ws(";", F.lit(source), format_tx_dt(F.lit(sent_dt)), "text").alias("value"),
    )
    out_dir = out_dir or new_run_dir(spark, "publish_messages")
    msgs.write.parquet(f"{out_dir}/messages")
    written = spark.read.parquet(f"{out_dir}/messages")
    write_messages_text(written, f"{out_dir}/text")
    return written


def sort_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the whole log sorted by time, split into time ranges, and
    returns it with seq = 1..N in (tx_dt, origin, part_no, position) order.

    The log is range-partitioned on the sort key, so each output file holds
    one time range and no single task sorts everything. seq is the global
    row number built from per-partition counts (a small table with one row
    per partition), so no window runs over the whole table in one task.
    """
    tx = Inputs(spark, data_dir).tx.select(
        "origin", "part_no", "position", "tx_dt", "from_party_id", "to_party_id"
    )
    order = ["tx_dt", "origin", "part_no", "position"]
    ranged = tx.repartitionByRange(*order).sortWithinPartitions(*order)
    # monotonically_increasing_id is (partition index << 33) + row index in
    # the partition, so after the sort it numbers rows in order per range.
    with_pid = ranged.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        (F.monotonically_increasing_id() - F.spark_partition_id().cast("bigint") * F.lit(1 << 33)).alias("_idx"),
    )
    out_dir = out_dir or new_run_dir(spark, "sort_transactions")
    # The written table is the sorted log, one file per time range; writing
    # it pins the ranges and in-range positions.
    with_pid.write.parquet(out_dir)
    written = spark.read.parquet(out_dir)
    # One row per range: the number of rows in all earlier ranges. It has as
    # many rows as the log has partitions, so broadcasting it is safe.
    sizes = written.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    return written.join(F.broadcast(offsets), "_pid").select(
        (F.col("_before") + F.col("_idx") + 1).cast("bigint").alias("seq"),
        "origin", "part_no", "position", "tx_dt", "from_party_id", "to_party_id",
    )
