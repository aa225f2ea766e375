"""Screening: approve or deny each payment from its parties' stats.

The sender is looked up in role ``sender`` and the receiver in role
``receiver``; the roles are independent. ``unknown`` marks a payment with a
party that has no stats row (it never denies by itself), ``denied`` a
payment with a blacklisted party, and ``reason`` names the blacklisted side.

Historical screening asks for the state in force at each payment's time: the
stored state updated by every window that ended at or before it. A party's flag
changes in few of its windows, so its whole course fits in one short row. The
payments are joined with those rows by party alone, with no range condition and
no fan-out, and each picks the last change before it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import APPROVED, DENIED, REASONS, RECEIVER, SENDER, UNKNOWN
from ..functions.fields import plus_days, utc_date, utc_day
from ..functions.rules import decision_reason
from . import stats

DECISION_COLUMNS = [
    "origin",
    "part_no",
    "position",
    "tx_dt",
    "from_party_id",
    "to_party_id",
    "denied",
    "unknown",
    "reason",
]


def decide(tx: DataFrame, sender_state: DataFrame, receiver_state: DataFrame, keys: tuple[str, str]) -> DataFrame:
    """Left-join each side's state on (party, key column) and derive the decision.

    ``keys`` names the join column of tx and of the state tables. Joins are
    equi-joins; adaptive execution splits a hot party's partition and turns
    a side that proves small at run time into a broadcast.
    """
    tx_key, st_key = keys
    s = sender_state.select(
        F.col("party_id").alias("_s_party"), F.col(st_key).alias("_s_key"),
        F.col("known").alias("_s_known"), F.col("blacklisted").alias("_s_bl"),
    )
    r = receiver_state.select(
        F.col("party_id").alias("_r_party"), F.col(st_key).alias("_r_key"),
        F.col("known").alias("_r_known"), F.col("blacklisted").alias("_r_bl"),
    )
    j = tx.join(s, (tx["from_party_id"] == s["_s_party"]) & (tx[tx_key] == s["_s_key"]), "left")
    j = j.join(r, (j["to_party_id"] == r["_r_party"]) & (j[tx_key] == r["_r_key"]), "left")
    from_bl = F.coalesce(F.col("_s_bl"), F.lit(False))
    to_bl = F.coalesce(F.col("_r_bl"), F.lit(False))
    unknown = ~F.coalesce(F.col("_s_known"), F.lit(False)) | ~F.coalesce(F.col("_r_known"), F.lit(False))
    return j.select(
        *[c for c in tx.columns if c != tx_key],
        (from_bl | to_bl).alias("denied"),
        unknown.alias("unknown"),
        decision_reason(from_bl, to_bl).alias("reason"),
    )


def flag_course(history: DataFrame, stored: DataFrame) -> DataFrame:
    """(role, party_id, course): the moments at which each party became known or its flag
    changed, in order, with the flag from then on. One row per party, however many
    windows it was active in."""
    early = F.lit(datetime(1, 1, 1)).cast("timestamp")
    changes = stats.flag_changes(history).unionByName(stats.as_timeline(stored))
    step = F.struct(F.coalesce("valid_from", early).alias("since"), "blacklisted")
    return changes.groupBy("role", "party_id").agg(F.array_sort(F.collect_list(step)).alias("course"))


def screen_history(tx: DataFrame, history: DataFrame, stored: DataFrame, origin: datetime) -> DataFrame:
    """Every payment screened against the state in force at its time."""
    return screen_by_course(tx, flag_course(history, stored))


def screen_by_course(tx: DataFrame, course: DataFrame) -> DataFrame:
    """The same for a ``flag_course`` that is at hand."""
    out = tx.select("origin", "part_no", "position", "tx_dt", "from_party_id", "to_party_id")
    for side, role in (("from", SENDER), ("to", RECEIVER)):
        own = course.where(F.col("role") == role).select(F.col("party_id").alias(f"{side}_party_id"), "course")
        # The last change at or before the payment; none if the party was unknown then.
        so_far = F.filter("course", lambda step: step["since"] <= F.col("tx_dt"))
        flag = F.try_element_at(so_far["blacklisted"], F.lit(-1))
        out = out.join(own, f"{side}_party_id", "left").withColumn(f"_{side}", flag).drop("course")
    from_bl, to_bl = F.coalesce("_from", F.lit(False)), F.coalesce("_to", F.lit(False))
    return out.select(
        "*",
        (from_bl | to_bl).alias("denied"),
        (F.col("_from").isNull() | F.col("_to").isNull()).alias("unknown"),
        decision_reason(from_bl, to_bl).alias("reason"),
    ).select(*DECISION_COLUMNS)


def screen_against_stored(tx: DataFrame, stored: DataFrame) -> DataFrame:
    """Every payment screened against the stored stats alone."""
    state = stored.select("role", "party_id", F.lit(0).alias("k"), F.lit(True).alias("known"), "blacklisted")
    keyed = tx.select(
        "origin", "part_no", "position", "tx_dt", "from_party_id", "to_party_id", F.lit(0).alias("_k")
    )
    return decide(
        keyed,
        state.where(F.col("role") == SENDER),
        state.where(F.col("role") == RECEIVER),
        ("_k", "k"),
    ).select(*DECISION_COLUMNS)


def decision_summary(decisions: DataFrame) -> DataFrame:
    """Rows and unknown rows per reason; all four reasons present.

    One global aggregate with a conditional count per reason (combined
    map-side into a single row), then unpivoted: no grouping shuffle and no
    join against a list of reasons.
    """
    aggs = []
    for i, r in enumerate(REASONS):
        hit = F.col("reason") == r
        aggs += [F.count_if(hit).alias(f"c{i}"), F.count_if(hit & F.col("unknown")).alias(f"u{i}")]
    stacked = ", ".join(f"'{r}', c{i}, u{i}" for i, r in enumerate(REASONS))
    return decisions.agg(*aggs).select(
        F.expr(f"stack({len(REASONS)}, {stacked}) as (reason, cnt, unknown)")
    ).select("reason", F.col("cnt").cast("bigint"), F.col("unknown").cast("bigint"))


def outcome_tally(decisions: DataFrame) -> DataFrame:
    """One wide row: approved, denied and unknown counts."""
    return decisions.agg(
        F.count_if(~F.col("denied")).cast("bigint").alias(APPROVED),
        F.count_if(F.col("denied")).cast("bigint").alias(DENIED),
        F.count_if(F.col("unknown")).cast("bigint").alias(UNKNOWN),
    )


def outcome_counts(decisions: DataFrame) -> DataFrame:
    """Three rows (id, cnt): approved, denied and unknown."""
    return outcome_tally(decisions).select(
        F.expr(f"stack(3, '{APPROVED}', {APPROVED}, '{DENIED}', {DENIED}, '{UNKNOWN}', {UNKNOWN}) as (id, cnt)")
    )


def daily_outcome_counts(decisions: DataFrame) -> DataFrame:
    return decisions.groupBy(utc_date(F.col("tx_dt")).alias("tx_date")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~F.col("denied")).cast("bigint").alias("approved"),
        F.count_if(F.col("denied")).cast("bigint").alias("denied"),
        F.count_if(F.col("unknown")).cast("bigint").alias("unknown"),
    )


def with_decision_label(decisions: DataFrame) -> DataFrame:
    """Adds decision = 'approved' or 'denied'."""
    return decisions.select(
        "origin", "part_no", "position",
        F.when(F.col("denied"), F.lit(DENIED)).otherwise(F.lit(APPROVED)).alias("decision"),
        "tx_dt", "from_party_id", "to_party_id",
    )


def state_timeline(history: DataFrame, stored: DataFrame, window_days: int = 1) -> DataFrame:
    """(role, party_id, valid_from, valid_to, known, blacklisted): every state a
    party has been in, valid from the end of the window that produced it until
    the next change. The stored state has no start (valid_from NULL); the
    latest state has no end (valid_to NULL).

    This is what a live screening stream joins against: the daily batch only
    appends rows when it commits a window, and a payment at t sees the row
    with valid_from <= t < valid_to.
    """
    h = history.select(
        "role", "party_id", plus_days(F.col("window_start"), window_days).alias("valid_from"),
        F.lit(True).alias("known"), "blacklisted",
    )
    s = stored.select(
        "role", "party_id", F.lit(None).cast("timestamp").alias("valid_from"),
        F.lit(True).alias("known"), "blacklisted",
    )
    w = Window.partitionBy("role", "party_id").orderBy(F.col("valid_from").asc_nulls_first())
    return h.unionByName(s).withColumn("valid_to", F.lead("valid_from").over(w)).select(
        "role", "party_id", "valid_from", "valid_to", "known", "blacklisted"
    )


def resolve_as_of(keys: DataFrame, timeline: DataFrame) -> DataFrame:
    """State in force for each (role, party_id, day) key: the latest timeline
    row with valid_from at or before the day.

    Keys and timeline rows are unioned and each key carries the last state
    forward with ``last(..., ignorenulls)`` over a window by party. A party's
    partition holds its states plus its distinct days, never its payments,
    so a hot party costs no more than a quiet one. States of parties without a
    key are left out first. Keys with no earlier state come out unknown.
    """
    early = F.lit(datetime(1, 1, 1)).cast("timestamp")
    t = timeline.join(keys.select("role", "party_id"), ["role", "party_id"], "left_semi").select(
        "role", "party_id", F.coalesce(F.col("valid_from"), early).alias("_at"), F.lit(0).alias("_kind"),
        F.col("known").alias("_known"), F.col("blacklisted").alias("_bl"),
    )
    k = keys.select(
        "role", "party_id", F.col("day").alias("_at"), F.lit(1).alias("_kind"),
        F.lit(None).cast("boolean").alias("_known"), F.lit(None).cast("boolean").alias("_bl"),
    )
    w = (
        Window.partitionBy("role", "party_id")
        .orderBy("_at", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = t.unionByName(k).select(
        "role", "party_id", "_at", "_kind",
        F.last("_known", ignorenulls=True).over(w).alias("known"),
        F.last("_bl", ignorenulls=True).over(w).alias("blacklisted"),
    )
    return carried.where(F.col("_kind") == 1).select(
        "role", "party_id", F.col("_at").alias("day"),
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        F.coalesce(F.col("blacklisted"), F.lit(False)).alias("blacklisted"),
    )


def screen_as_of(tx: DataFrame, timeline: DataFrame) -> DataFrame:
    """Screen payments against a state timeline, each at its own tx_dt.

    States change only at window ends (midnights), so the state at tx_dt is
    the state at the start of its UTC day: the payments' distinct (party,
    day) keys are resolved once, and the payments equi-join on them.
    """
    keyed = tx.withColumn("_day", utc_day(F.col("tx_dt")))
    keys = keyed.select(
        F.inline(
            F.array(
                F.struct(F.lit(SENDER).alias("role"), F.col("from_party_id").alias("party_id"), F.col("_day").alias("day")),
                F.struct(F.lit(RECEIVER).alias("role"), F.col("to_party_id").alias("party_id"), F.col("_day").alias("day")),
            )
        )
    ).distinct()
    resolved = resolve_as_of(keys, timeline)
    return decide(
        keyed,
        resolved.where(F.col("role") == SENDER),
        resolved.where(F.col("role") == RECEIVER),
        ("_day", "day"),
    )


def state_since(timeline: DataFrame) -> DataFrame:
    """(role, party_id, since) of a state timeline: the first moment each party
    has a row in it. Under the sticky policy a flag, once set, stays, so this says
    all there is to know about the rows that are flagged."""
    early = F.lit(datetime(1, 1, 1)).cast("timestamp")
    return timeline.groupBy("role", "party_id").agg(F.min(F.coalesce("valid_from", early)).alias("since"))


def screen_by_list(tx: DataFrame, known: DataFrame, blacklist: DataFrame, at: str) -> DataFrame:
    """Screen payments at the moment in their column ``at`` against a short
    blacklist and the list of known parties, both (role, party_id, since).

    The blacklist is small next to the parties, so Spark broadcasts it as long as
    its size allows; the known parties are joined by id.
    """
    out = tx
    for side, role in (("from", SENDER), ("to", RECEIVER)):
        for name, parties in (("flagged", blacklist), ("known", known)):
            since = parties.where(F.col("role") == role).select(
                F.col("party_id").alias(f"{side}_party_id"), F.col("since").alias(f"_{side}_{name}")
            )
            out = out.join(since, f"{side}_party_id", "left")

    def by_then(since: str):
        return F.coalesce(F.col(since) <= F.col(at), F.lit(False))

    from_bl, to_bl = by_then("_from_flagged"), by_then("_to_flagged")
    return out.select(
        *tx.columns,
        (from_bl | to_bl).alias("denied"),
        (~by_then("_from_known") | ~by_then("_to_known")).alias("unknown"),
        decision_reason(from_bl, to_bl).alias("reason"),
    )
