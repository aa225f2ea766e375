"""Typed reads of the stored tables.

Each table lives as Parquet at ``<data_dir>/<name>.parquet``. Readers select
only the columns the jobs use, so the scan prunes everything else, and cast
them to the types the jobs expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGES = "payment_messages"
FILES = "payment_files"
SENDER_STATS = "sender_stats"
RECEIVER_STATS = "receiver_stats"
LEDGER = "batch_ledger"
COUNTERS = "outcome_counters"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records: topic, part_no, msg_offset, publish_ts, value (bytes)."""
    return read_table(spark, data_dir, MESSAGES).select(
        F.col("topic").cast("string"),
        F.col("part_no").cast("int"),
        F.col("msg_offset").cast("bigint"),
        F.col("publish_ts").cast("timestamp"),
        F.col("value").cast("binary"),
    )


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export file lines: file_name, line_no, line."""
    return read_table(spark, data_dir, FILES).select(
        F.col("file_name").cast("string"),
        F.col("line_no").cast("bigint"),
        F.col("line").cast("string"),
    )


def read_sender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SENDER_STATS)


def read_receiver_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RECEIVER_STATS)


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LEDGER).select(
        F.col("id").cast("string"),
        F.col("batch_start_dt").cast("timestamp"),
        F.col("batch_end_dt").cast("timestamp"),
        F.col("process_start_dt").cast("timestamp"),
        F.col("process_end_dt").cast("timestamp"),
    )


def read_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COUNTERS).select(
        F.col("id").cast("string"), F.col("cnt").cast("bigint")
    )
