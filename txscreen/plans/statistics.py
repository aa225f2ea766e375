"""Queries over party statistics: history, breaches and one-window merges."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import OVERWRITE, RECEIVER, RESET, SENDER, STICKY, Limits
from ..operators import activity, ledger, stats
from .inputs import Inputs

HISTORY_OUT = ["role", "party_id", "window_start", "cnt", "last_cnt", "max_cnt", "max_limit", "chg_limit", "blacklisted"]
STATE_OUT = ["role", "party_id", "last_cnt", "max_cnt", "max_limit", "chg_limit", "blacklisted"]

# Limits of the tighter variant of the first-breach report.
TIGHT_LIMITS = Limits(max_limit=6, chg_limit=4.0)
# Moment of the point-in-time stats query.
STATS_AS_OF = datetime(2025, 4, 1, 12, 0, 0, tzinfo=timezone.utc)


def stored_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both stored statistics tables as one typed table with a role column."""
    return Inputs(spark, data_dir).stored


def next_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next daily window to process, from the batch ledger."""
    inp = Inputs(spark, data_dir)
    return ledger.next_window(inp.ledger, ledger.default_start())


def ready_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily windows the data has fully passed that the batch has not processed."""
    inp = Inputs(spark, data_dir)
    return ledger.ready_windows(inp.tx, inp.ledger, inp.origin)


def _history(spark, data_dir, policy, limits=None, days=1) -> DataFrame:
    inp = Inputs(spark, data_dir)
    h = inp.history(policy, limits or stats.DEFAULT_LIMITS, days)
    return h.select(*HISTORY_OUT)


def stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Party statistics after every daily window under the sticky policy."""
    return _history(spark, data_dir, STICKY)


def stats_history_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Party statistics after every daily window under the reset policy."""
    return _history(spark, data_dir, RESET)


def stats_history_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Party statistics after every daily window under the overwrite policy."""
    return _history(spark, data_dir, OVERWRITE)


def first_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first breach per role and party: when, with which count, by which rule."""
    return stats.first_breach(Inputs(spark, data_dir).history(STICKY))


def first_breach_custom_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """First breaches when new rows get a volume limit of 6 and a growth limit of 4.0."""
    return stats.first_breach(Inputs(spark, data_dir).history(STICKY, TIGHT_LIMITS))


def first_breach_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """First breaches with seven-day windows aligned to the ledger."""
    return stats.first_breach(Inputs(spark, data_dir).history(STICKY, stats.DEFAULT_LIMITS, days=7))


def stats_as_of(spark: SparkSession, data_dir: str, at: datetime = STATS_AS_OF) -> DataFrame:
    """Statistics in force at a moment: every window that ended by then."""
    inp = Inputs(spark, data_dir)
    return stats.states_as_of(inp.history(STICKY), inp.stored, at).select(*STATE_OUT)


def policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parties and blacklisted parties per role after the last window, per policy.

    All three policies are folded over the same grouped windows in one job.
    """
    inp = Inputs(spark, data_dir)
    policies = (STICKY, RESET, OVERWRITE)
    finals = stats.final_states_by_policy(inp.counts(), inp.stored, policies)
    per_role = finals.groupBy("role").agg(
        F.count(F.lit(1)).alias("parties"),
        *[F.count_if(F.col(f"{p}_blacklisted")).alias(p) for p in policies],
    )
    stacked = ", ".join(f"'{p}', `{p}`" for p in policies)
    return per_role.select(
        F.expr(f"stack({len(policies)}, {stacked}) as (policy, blacklisted)"), "role", "parties"
    ).select("policy", "role", F.col("parties").cast("bigint"), F.col("blacklisted").cast("bigint"))


def daily_blacklist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and role, parties newly blacklisted and cleared under the reset policy."""
    inp = Inputs(spark, data_dir)
    h = inp.history(RESET)
    changes = h.groupBy("window_start", "role").agg(
        F.count_if(~F.col("prev_blacklisted") & F.col("blacklisted")).alias("newly_flagged"),
        F.count_if(F.col("prev_blacklisted") & ~F.col("blacklisted")).alias("cleared"),
    )
    return ledger.fill_idle_windows(changes, inp.origin, (SENDER, RECEIVER), ("newly_flagged", "cleared"))


def _first_window(inp: Inputs) -> DataFrame:
    """Counts per role and party in the window next_window gives."""
    start = inp.origin
    return activity.window_counts(inp.tx, start, start + timedelta(days=1))


def _first_window_steps(inp: Inputs) -> DataFrame:
    one = _first_window(inp).select("role", "party_id", F.lit(inp.origin).cast("timestamp").alias("window_start"), "cnt")
    return stats.stats_history(one, inp.stored, STICKY, stats.DEFAULT_LIMITS, plan="fold")


def rule_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule evidence of every stats row created or updated in the first window."""
    steps = _first_window_steps(Inputs(spark, data_dir))
    return steps.where(F.col("step") != stats.FROZEN).select(
        "role",
        "party_id",
        (F.col("step") == stats.FRESH).alias("is_new"),
        "cnt",
        "prev_cnt",
        F.col("prev_max_cnt"),
        "max_limit",
        "chg_limit",
        "volume",
        "acceleration",
        (F.col("volume") | F.col("acceleration")).alias("blacklisted"),
    )


def rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and growth rules of the first window for parties with an unflagged stored row."""
    steps = _first_window_steps(Inputs(spark, data_dir))
    return steps.where(F.col("step") == stats.UPDATE).select(
        "role", "party_id", "cnt", "prev_cnt", "prev_max_cnt", "max_limit", "chg_limit", "volume", "acceleration"
    )


def new_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parties counted in the first window with no unflagged stored row."""
    inp = Inputs(spark, data_dir)
    s = inp.stored.select("role", "party_id", F.col("blacklisted").alias("_bl"))
    return (
        _first_window(inp)
        .join(s, ["role", "party_id"], "left")
        .where(F.col("_bl").isNull() | F.col("_bl"))
        .select("role", "party_id", "cnt", F.coalesce(F.col("_bl"), F.lit(False)).alias("stored_flagged"))
    )


def effective_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limits for each party counted in the first window: stored, else the defaults."""
    inp = Inputs(spark, data_dir)
    s = inp.stored.select("role", "party_id", F.col("max_limit").alias("_ml"), F.col("chg_limit").alias("_cl"))
    d = stats.DEFAULT_LIMITS
    return (
        _first_window(inp)
        .join(s, ["role", "party_id"], "left")
        .select(
            "role",
            "party_id",
            F.coalesce(F.col("_ml"), F.lit(d.max_limit).cast("bigint")).alias("max_limit"),
            F.coalesce(F.col("_cl"), F.lit(float(d.chg_limit))).alias("chg_limit"),
            F.col("_ml").isNull().alias("from_default"),
        )
    )


def _merge_first(spark, data_dir, policy) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return stats.merge_window(inp.stored, _first_window(inp), policy)


def merge_stats_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first window merged into the stored stats under the reset policy."""
    return _merge_first(spark, data_dir, RESET)


def merge_stats_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first window merged into the stored stats under the overwrite policy."""
    return _merge_first(spark, data_dir, OVERWRITE)
