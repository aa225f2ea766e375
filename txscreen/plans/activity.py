"""Queries over parsed payments and party activity."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RECEIVER, SENDER
from ..functions.fields import utc_date
from ..operators import activity, directory, parse
from ..operators.graph import connected_components
from ..session import new_run_dir, read_written
from .inputs import Inputs

# The sample window of the one-window queries.
SAMPLE_START = datetime(2025, 3, 5, tzinfo=timezone.utc)
SAMPLE_END = datetime(2025, 3, 6, tzinfo=timezone.utc)


def party_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every party appearance: one sender row and one receiver row per payment."""
    return activity.party_activity(Inputs(spark, data_dir).tx)


def daily_party_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per role, party and UTC day over the whole history."""
    return activity.daily_party_counts(Inputs(spark, data_dir).tx)


def window_transactions(spark: SparkSession, data_dir: str, start: datetime = SAMPLE_START, end: datetime = SAMPLE_END) -> DataFrame:
    """Payments of one window, start included and end excluded."""
    tx = Inputs(spark, data_dir).tx
    return activity.window_transactions(tx, start, end).select(
        "origin", "part_no", "position", "tx_dt", "from_party_id", "to_party_id"
    )


def window_counts_open_bounds(spark: SparkSession, data_dir: str, start: datetime = SAMPLE_START, end: datetime = SAMPLE_END) -> DataFrame:
    """Counts per role and party in one window with both bounds exclusive."""
    return activity.window_counts(Inputs(spark, data_dir).tx, start, end, bounds="open")


def sender_counts(spark: SparkSession, data_dir: str, start: datetime = SAMPLE_START, end: datetime = SAMPLE_END) -> DataFrame:
    """Transactions per sender in one daily window."""
    return activity.role_counts(Inputs(spark, data_dir).tx, SENDER, start, end)


def receiver_counts(spark: SparkSession, data_dir: str, start: datetime = SAMPLE_START, end: datetime = SAMPLE_END) -> DataFrame:
    """Transactions per receiver in one daily window."""
    return activity.role_counts(Inputs(spark, data_dir).tx, RECEIVER, start, end)


def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Party-days and parties per role and daily-count bucket."""
    return activity.activity_distribution(activity.daily_party_counts(Inputs(spark, data_dir).tx))


def daily_top_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest parties per role and day."""
    return activity.daily_top_parties(activity.daily_party_counts(Inputs(spark, data_dir).tx), 10)


def party_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last activity, active days and rows per role and party."""
    return activity.party_first_seen(Inputs(spark, data_dir).tx)


def counterparty_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counterparties and rows per role and party."""
    return activity.counterparty_counts(Inputs(spark, data_dir).tx)


def approx_daily_active_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct senders and receivers per day."""
    return activity.approx_daily_active_parties(Inputs(spark, data_dir).tx)


def party_directory(
    spark: SparkSession, data_dir: str, existing: DataFrame | None = None, out_dir: str | None = None
) -> DataFrame:
    """One row per party with the name of its latest appearance.

    The names replace those in the ``existing`` directory by party_id; its
    other parties stay. The result is stored as a new table and read back.
    """
    out_dir = out_dir or new_run_dir(spark, "party_directory")
    names = directory.party_directory(activity.party_activity(Inputs(spark, data_dir).tx))
    merged = names if existing is None else directory.upsert(existing, names, ["party_id"])
    merged.write.parquet(out_dir)
    return read_written(spark, out_dir, "party_id string, party_name string")


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, messages published after their day had closed."""
    msgs = parse.parse_messages(Inputs(spark, data_dir).messages, extra=("publish_ts",))
    d = utc_date(F.col("tx_dt"))
    late = F.col("publish_ts") >= F.timestamp_seconds(
        (F.unix_date(d).cast("bigint") + F.lit(1)) * F.lit(86400)
    )
    return (
        msgs.groupBy(d.alias("tx_date"))
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(late).cast("bigint").alias("late"))
        .select("tx_date", "total", "late", (F.col("late") / F.col("total")).alias("late_share"))
    )


def payment_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of parties that pay each other, directly or through others."""
    tx = Inputs(spark, data_dir).tx
    edges = tx.select(F.col("from_party_id").alias("src"), F.col("to_party_id").alias("dst"))
    vertices = tx.select(
        F.explode(F.array(F.col("from_party_id"), F.col("to_party_id"))).alias("vertex")
    )
    return connected_components(edges, vertices).select(
        F.col("vertex").alias("party_id"), "component", F.col("size").cast("bigint").alias("size")
    )


def repeat_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments recorded more than once: the same time, parties and names at
    several places, with how many copies came from the topic and from the
    export files. Producer retries, double exports and genuine repeats in the
    same second all show here; the counts help tell them apart."""
    inp = Inputs(spark, data_dir)
    content = ["tx_dt", "from_party_id", "from_party_name", "to_party_id", "to_party_name"]
    tagged = (
        parse.parse_messages(inp.messages).select(*content, F.lit(True).alias("_topic"))
        .unionByName(parse.parse_file_lines(inp.files).select(*content, F.lit(False).alias("_topic")))
    )
    return (
        tagged.groupBy(*content)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_if(F.col("_topic")).cast("bigint").alias("topic_copies"),
            F.count_if(~F.col("_topic")).cast("bigint").alias("file_copies"),
        )
        .where(F.col("copies") > 1)
    )
