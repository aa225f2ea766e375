"""Reports over the latest party statistics and the outcome counters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import APPROVED, DENIED, OUTCOMES, RECEIVER, SENDER, UNKNOWN

ROLE_LABELS = {SENDER: "Senders", RECEIVER: "Receivers"}


def breach_rule(volume, acceleration):
    return (
        F.when(volume & acceleration, F.lit("both"))
        .when(volume, F.lit("volume"))
        .when(acceleration, F.lit("acceleration"))
    )


def blacklisted_with_cause(history: DataFrame, stored: DataFrame) -> DataFrame:
    """Parties blacklisted after the last window, with since (window of the
    first breach) and rule.

    Both are NULL for parties already blacklisted in the stored stats. The
    latest flag and the first breach come out of one aggregation, so the
    history is computed once.
    """
    breach = F.struct("window_start", "volume", "acceleration")
    h = history.select(
        "role", "party_id", F.col("window_start").alias("_at"), "blacklisted",
        F.when(~F.col("prev_blacklisted") & F.col("blacklisted"), breach).alias("_b"),
    )
    s = stored.select("role", "party_id", F.lit(datetime(1, 1, 1)).cast("timestamp").alias("_at"), "blacklisted")
    return (
        h.unionByName(s, allowMissingColumns=True)
        .groupBy("role", "party_id")
        .agg(F.max_by("blacklisted", "_at").alias("_flag"), F.min("_b").alias("_b"))
        .where("_flag")
        .select(
            "role",
            "party_id",
            F.col("_b.window_start").alias("since"),
            breach_rule(F.col("_b.volume"), F.col("_b.acceleration")).alias("rule"),
        )
    )


def list_blacklisted(history: DataFrame, stored: DataFrame, role: str, n: int) -> DataFrame:
    """Up to n blacklisted parties of one role, smallest party_id first."""
    if n <= 0:
        raise ValueError("n must be positive")
    return (
        blacklisted_with_cause(history.where(F.col("role") == role), stored.where(F.col("role") == role))
        .orderBy("party_id")
        .limit(n)
        .select("party_id", "since", "rule")
    )


def blacklist_report(history: DataFrame, stored: DataFrame, n: int = 20) -> DataFrame:
    """Up to n blacklisted parties per role, tagged Senders or Receivers.

    The per-role limit is a row_number filter, which Spark plans as a
    group limit before the window sort.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    rows = blacklisted_with_cause(history, stored)
    w = Window.partitionBy("role").orderBy("party_id")
    label = F.when(F.col("role") == SENDER, F.lit(ROLE_LABELS[SENDER])).otherwise(F.lit(ROLE_LABELS[RECEIVER]))
    return (
        rows.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .select(label.alias("type"), "party_id", "since", "rule")
    )


def party_profile(latest: DataFrame) -> DataFrame:
    """Sender and receiver stats side by side, one row per party.

    A party has at most one row per role, so ``max`` picks that row's value.
    """
    return latest.groupBy("party_id").agg(
        *[
            F.max(F.when(F.col("role") == role, F.col(c))).alias(f"{role}_{c}")
            for role in (SENDER, RECEIVER)
            for c in ("last_cnt", "max_cnt", "blacklisted")
        ]
    )


def blacklisted_parties(latest: DataFrame, directory: DataFrame) -> DataFrame:
    """Parties blacklisted in either role, with their directory name.

    The result is meant to be broadcast to screening jobs; it holds only
    blacklisted parties, a small share of all parties.
    """
    flags = latest.where(F.col("blacklisted")).groupBy("party_id").agg(
        F.max(F.col("role") == SENDER).alias("as_sender"),
        F.max(F.col("role") == RECEIVER).alias("as_receiver"),
    )
    return flags.join(directory, "party_id", "left").select("party_id", "party_name", "as_sender", "as_receiver")


def outcome_totals(seed: DataFrame, *deltas: DataFrame) -> DataFrame:
    """Running totals (id, cnt): the seed counters plus every delta table.

    All three ids are present; a counter missing from the seed starts at 0.
    Everything is one union and one aggregation, no join.
    """
    spark = seed.sparkSession
    zero = spark.createDataFrame([(o, 0) for o in OUTCOMES], "id string, cnt bigint")
    parts = [zero, seed.select("id", F.col("cnt").cast("bigint"))]
    parts += [d.select("id", F.col("cnt").cast("bigint")) for d in deltas]
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    return (
        allrows.where(F.col("id").isin(*OUTCOMES))
        .groupBy("id")
        .agg(F.sum("cnt").cast("bigint").alias("cnt"))
    )


def totals_wide(totals: DataFrame) -> DataFrame:
    """(id, cnt) rows as one record of approved, denied and unknown."""
    return totals.agg(
        *[F.coalesce(F.sum(F.when(F.col("id") == o, F.col("cnt"))), F.lit(0)).cast("bigint").alias(o) for o in OUTCOMES]
    )


def tally_long(tally_wide: DataFrame) -> DataFrame:
    """One wide tally row as (id, cnt) rows."""
    return tally_wide.select(
        F.expr(f"stack(3, '{APPROVED}', {APPROVED}, '{DENIED}', {DENIED}, '{UNKNOWN}', {UNKNOWN}) as (id, cnt)")
    )
