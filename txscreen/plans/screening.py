"""Queries over screening decisions and the blacklist reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import OVERWRITE, REASON_BOTH, REASON_FROM, REASON_TO, RECEIVER, RESET, SENDER, STICKY
from ..functions.fields import window_start
from ..operators import activity, directory, parse, reports, screening, stats
from ..session import new_run_dir, read_written
from .inputs import Inputs

SPLIT_SCHEMA = (
    "origin string, part_no int, position bigint, decision string, tx_dt timestamp, from_party_id string, to_party_id string"
)
PARTY_DAYS_SCHEMA = "role string, party_id string, party_name string, window_start timestamp, n bigint, tx_dt timestamp"


def _screen(spark: SparkSession, data_dir: str, policy: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return screening.screen_history(inp.tx, inp.history(policy), inp.stored, inp.origin)


def screen_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment screened against the sticky stats in force at its time."""
    return _screen(spark, data_dir, STICKY)


def screen_history_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment screened against the reset-policy stats in force at its time."""
    return _screen(spark, data_dir, RESET)


def screen_history_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment screened against the overwrite-policy stats in force at its time."""
    return _screen(spark, data_dir, OVERWRITE)


def screen_against_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid message screened against the stored stats alone."""
    inp = Inputs(spark, data_dir)
    return screening.screen_against_stored(parse.parse_messages(inp.messages), inp.stored)


def decision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical decisions per reason, with how many had an unknown party."""
    return screening.decision_summary(screen_history(spark, data_dir))


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical decisions tallied as approved, denied and unknown."""
    return screening.outcome_counts(screen_history(spark, data_dir))


def daily_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical decisions per transaction date."""
    return screening.daily_outcome_counts(screen_history(spark, data_dir))


def split_decisions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes approved and denied payments as two tables and returns both, labelled.

    One pass writes both, to ``<out>/decision=approved`` and ``<out>/decision=denied``.
    """
    out_dir = out_dir or new_run_dir(spark, "split_decisions")
    screening.with_decision_label(screen_history(spark, data_dir)).write.partitionBy("decision").parquet(out_dir)
    return read_written(spark, out_dir, SPLIT_SCHEMA)


def blacklist_report(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Up to n blacklisted senders and receivers after the latest window, with cause."""
    inp = Inputs(spark, data_dir)
    return reports.blacklist_report(inp.history(STICKY), inp.stored, n)


def list_blacklisted(spark: SparkSession, data_dir: str, role: str = RECEIVER, n: int = 20) -> DataFrame:
    """Up to n blacklisted parties of one role after the latest window, with cause."""
    inp = Inputs(spark, data_dir)
    return reports.list_blacklisted(inp.history(STICKY), inp.stored, role, n)


def party_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender and receiver statistics side by side after the latest window."""
    return reports.party_profile(Inputs(spark, data_dir).latest(STICKY))


def blacklisted_parties(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parties blacklisted in either role after the latest window, with names.

    Statistics and names both come from one stored table of the parties' days, so
    the payments are read once.
    """
    out_dir = out_dir or new_run_dir(spark, "blacklisted_parties")
    inp = Inputs(spark, data_dir)
    start = window_start(F.col("tx_dt"), int(inp.origin.timestamp()))
    activity.party_activity(inp.tx).groupBy(*stats.KEY, "party_name", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.max("tx_dt").alias("tx_dt")
    ).write.parquet(out_dir)
    days = read_written(spark, out_dir, PARTY_DAYS_SCHEMA)
    since = days.where(F.col("window_start") >= F.lit(inp.origin))
    history = stats.stats_history(since.groupBy(*stats.KEY, "window_start").agg(F.sum("n").alias("cnt")), inp.stored)
    return reports.blacklisted_parties(stats.latest_states(history, inp.stored), directory.party_directory(days))


def denied_by_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per blacklisted role and party, the historical payments denied because
    of it and how many distinct counterparties those payments had.

    A payment denied with both parties blacklisted counts for both. Pairs
    are reduced first, so a hot party never gathers its payments in one
    group.
    """
    d = screen_history(spark, data_dir)
    blamed = d.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit(SENDER).alias("role"), F.col("from_party_id").alias("party_id"),
                    F.col("to_party_id").alias("other"), F.col("reason").isin(REASON_BOTH, REASON_FROM).alias("hit"),
                ),
                F.struct(
                    F.lit(RECEIVER).alias("role"), F.col("to_party_id").alias("party_id"),
                    F.col("from_party_id").alias("other"), F.col("reason").isin(REASON_BOTH, REASON_TO).alias("hit"),
                ),
            )
        )
    ).where("hit")
    pairs = blamed.groupBy("role", "party_id", "other").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("role", "party_id").agg(
        F.sum("n").cast("bigint").alias("denied_payments"), F.count(F.lit(1)).alias("counterparties")
    )
