"""Party statistics: the blacklisting rules applied window after window.

State is one row per (role, party_id): last_cnt (count of the last active
window), max_cnt (highest count), the party's limits max_limit and chg_limit,
and the blacklisted flag. For every window in which a party is active, one
step is applied to its state:

* ``fresh``  - a new row: last_cnt = max_cnt = cnt, default limits,
  blacklisted = cnt > default max_limit;
* ``update`` - last_cnt = cnt, max_cnt = greatest(max_cnt, cnt), limits kept,
  blacklisted = volume or acceleration;
* ``frozen`` - the state stays as it is (a blacklisted row under ``sticky``).

Which step applies depends on the previous state and the policy
(see :mod:`txscreen.config`). Idle parties are never touched.

Two plans compute the per-window history:

* sticky has a closed form: until the first breach every step is an update,
  so running ``max`` and ``lag`` over a window partitioned by party give the
  states, and everything after the first breach is frozen;
* reset and overwrite are recurrences on the state, evaluated with the
  ``aggregate`` higher-order function over the party's active windows in
  order. The array holds one item per active window of one party, so its
  length is bounded by the number of windows, not by the number of rows.

Both run on the (role, party, window) count table after one shuffle by
(role, party_id); no party's transactions are ever gathered in one place.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_LIMITS, OVERWRITE, RECEIVER, RESET, SENDER, STICKY, Limits, check_policy
from ..functions.fields import plus_days
from ..functions.rules import acceleration_breach, volume_breach

KEY = ["role", "party_id"]
STATE_COLUMNS = ["last_cnt", "max_cnt", "max_limit", "chg_limit", "blacklisted"]
HISTORY_COLUMNS = ["role", "party_id", "window_start", "cnt", *STATE_COLUMNS]

# Start given to the single window of a one-window merge; later than the
# sentinel that orders stored rows first in latest_states.
WINDOW_PLACEHOLDER = datetime(1970, 1, 1)

FRESH = "fresh"
UPDATE = "update"
FROZEN = "frozen"

# A party's active windows in order.
SEQ_TYPE = T.ArrayType(
    T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("cnt", T.LongType())])
)

# One history step, as produced by both plans.
STEP_TYPE = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("cnt", T.LongType()),
        T.StructField("last_cnt", T.LongType()),
        T.StructField("max_cnt", T.LongType()),
        T.StructField("max_limit", T.LongType()),
        T.StructField("chg_limit", T.DoubleType()),
        T.StructField("blacklisted", T.BooleanType()),
        T.StructField("step", T.StringType()),
        T.StructField("volume", T.BooleanType()),
        T.StructField("acceleration", T.BooleanType()),
        T.StructField("prev_exists", T.BooleanType()),
        T.StructField("prev_blacklisted", T.BooleanType()),
        T.StructField("prev_cnt", T.LongType()),
        T.StructField("prev_max_cnt", T.LongType()),
    ]
)


def stored_stats(sender_stats: DataFrame, receiver_stats: DataFrame) -> DataFrame:
    """Both stored tables as one typed table keyed by (role, party_id).

    chg_limit is stored as a 32-bit float; the cast to double widens it
    exactly (a stored 2.1 reads as 2.0999999046325684).
    """

    def typed(df: DataFrame, role: str, key: str) -> DataFrame:
        return df.select(
            F.lit(role).alias("role"),
            F.col(key).cast("string").alias("party_id"),
            F.col("last_cnt").cast("bigint").alias("last_cnt"),
            F.col("max_cnt").cast("bigint").alias("max_cnt"),
            F.col("max_limit").cast("bigint").alias("max_limit"),
            F.col("chg_limit").cast("double").alias("chg_limit"),
            F.col("blacklisted").cast("boolean").alias("blacklisted"),
            F.col("reason").cast("string").alias("reason"),
        )

    return typed(sender_stats, SENDER, "from_party_id").unionByName(
        typed(receiver_stats, RECEIVER, "to_party_id")
    )


def active_parties(stats_rows: DataFrame) -> DataFrame:
    """Stats rows that are not blacklisted: the rows the update rule applies to."""
    return stats_rows.where(~F.col("blacklisted"))


def _with_stored(counts: DataFrame, stored: DataFrame) -> DataFrame:
    s = stored.select(
        *KEY,
        F.lit(True).alias("s_exists"),
        F.col("last_cnt").alias("s_last_cnt"),
        F.col("max_cnt").alias("s_max_cnt"),
        F.col("max_limit").alias("s_max_limit"),
        F.col("chg_limit").alias("s_chg_limit"),
        F.col("blacklisted").alias("s_blacklisted"),
    )
    return counts.join(s, KEY, "left").withColumn("s_exists", F.coalesce(F.col("s_exists"), F.lit(False)))


def _sticky_closed_form(joined: DataFrame, limits: Limits) -> DataFrame:
    """History under sticky, with window functions only."""
    w = Window.partitionBy(*KEY).orderBy("window_start")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    cnt = F.col("cnt")
    first = F.row_number().over(w) == 1
    prev_last = F.coalesce(F.lag("cnt").over(w), F.col("s_last_cnt"))
    prev_max = F.greatest(F.col("s_max_cnt"), F.max("cnt").over(before))
    max_limit = F.coalesce(F.col("s_max_limit"), F.lit(limits.max_limit).cast("bigint"))
    chg_limit = F.coalesce(F.col("s_chg_limit"), F.lit(float(limits.chg_limit)))
    stored_flag = F.coalesce(F.col("s_blacklisted"), F.lit(False))

    step1 = joined.select(
        "*",
        first.alias("_first"),
        prev_last.alias("_prev_last"),
        prev_max.alias("_prev_max"),
        max_limit.alias("_ml"),
        chg_limit.alias("_cl"),
    )
    vol = volume_breach(cnt, F.col("_prev_max"), F.col("_ml"))
    acc = acceleration_breach(cnt, F.col("_prev_last"), F.col("_cl"))
    step2 = step1.select("*", vol.alias("_vol"), acc.alias("_acc"))
    new_max = F.greatest(F.col("_prev_max"), cnt)
    # The first breach, with the state it leaves behind, in one pass.
    breach = F.when(F.col("_vol") | F.col("_acc"), F.struct("window_start", cnt.alias("cnt"), new_max.alias("max")))
    step3 = step2.select("*", F.min(breach).over(whole).alias("_breach"))
    step4 = step3.select(
        "*",
        F.col("_breach.window_start").alias("_breach_ws"),
        F.col("_breach.cnt").alias("_breach_cnt"),
        F.col("_breach.max").alias("_breach_max"),
    )
    frozen_stored = F.col("s_exists") & stored_flag
    after_breach = F.col("_breach_ws").isNotNull() & (F.col("window_start") > F.col("_breach_ws"))
    frozen = frozen_stored | after_breach
    is_fresh = ~F.col("s_exists") & F.col("_first")

    def pick(frozen_stored_v: Column, after_v: Column, live_v: Column) -> Column:
        return F.when(frozen_stored, frozen_stored_v).when(after_breach, after_v).otherwise(live_v)

    return step4.select(
        *KEY,
        "window_start",
        cnt.cast("bigint").alias("cnt"),
        pick(F.col("s_last_cnt"), F.col("_breach_cnt"), cnt).cast("bigint").alias("last_cnt"),
        pick(F.col("s_max_cnt"), F.col("_breach_max"), new_max).cast("bigint").alias("max_cnt"),
        F.col("_ml").alias("max_limit"),
        F.col("_cl").alias("chg_limit"),
        pick(F.lit(True), F.lit(True), F.col("_vol") | F.col("_acc")).alias("blacklisted"),
        F.when(frozen, F.lit(FROZEN)).when(is_fresh, F.lit(FRESH)).otherwise(F.lit(UPDATE)).alias("step"),
        F.when(~frozen, F.col("_vol")).alias("volume"),
        F.when(~frozen, F.col("_acc")).alias("acceleration"),
        (F.col("s_exists") | ~F.col("_first")).alias("prev_exists"),
        (frozen_stored | after_breach).alias("prev_blacklisted"),
        F.when(frozen_stored, F.col("s_last_cnt"))
        .when(after_breach, F.col("_breach_cnt"))
        .otherwise(F.col("_prev_last"))
        .cast("bigint")
        .alias("prev_cnt"),
        F.when(frozen_stored, F.col("s_max_cnt"))
        .when(after_breach, F.col("_breach_max"))
        .otherwise(F.col("_prev_max"))
        .cast("bigint")
        .alias("prev_max_cnt"),
    )


def fold_steps(policy: str, limits: Limits = DEFAULT_LIMITS):
    """Column: the array of history steps of one party under ``policy``.

    Evaluated over rows with ``seq`` (the party's (window_start, cnt) structs
    in window order) and the stored state columns s_exists, s_last_cnt,
    s_max_cnt, s_max_limit, s_chg_limit, s_blacklisted.
    """
    acc_type = T.StructType(
        [
            T.StructField("ex", T.BooleanType()),
            T.StructField("last", T.LongType()),
            T.StructField("mx", T.LongType()),
            T.StructField("ml", T.LongType()),
            T.StructField("cl", T.DoubleType()),
            T.StructField("bl", T.BooleanType()),
            T.StructField("out", T.ArrayType(STEP_TYPE)),
        ]
    )
    init = F.struct(
        F.col("s_exists").alias("ex"),
        F.col("s_last_cnt").cast("bigint").alias("last"),
        F.col("s_max_cnt").cast("bigint").alias("mx"),
        F.col("s_max_limit").cast("bigint").alias("ml"),
        F.col("s_chg_limit").cast("double").alias("cl"),
        F.coalesce(F.col("s_blacklisted"), F.lit(False)).alias("bl"),
        F.array().cast(T.ArrayType(STEP_TYPE)).alias("out"),
    ).cast(acc_type)
    default_ml = F.lit(limits.max_limit).cast("bigint")
    default_cl = F.lit(float(limits.chg_limit))

    def merge(acc: Column, x: Column) -> Column:
        cnt = x["cnt"]
        upd_vol = volume_breach(cnt, acc["mx"], acc["ml"])
        upd_acc = acceleration_breach(cnt, acc["last"], acc["cl"])
        upd_bl = upd_vol | upd_acc
        fresh_vol = cnt > default_ml
        if policy == STICKY:
            step = F.when(acc["ex"] & acc["bl"], F.lit(FROZEN)).when(~acc["ex"], F.lit(FRESH)).otherwise(F.lit(UPDATE))
        elif policy == RESET:
            step = F.when(~acc["ex"] | acc["bl"], F.lit(FRESH)).otherwise(F.lit(UPDATE))
        else:
            step = F.when(~acc["ex"] | acc["bl"] | upd_bl, F.lit(FRESH)).otherwise(F.lit(UPDATE))
        is_fresh = step == FRESH
        is_frozen = step == FROZEN
        last = F.when(is_frozen, acc["last"]).otherwise(cnt)
        mx = F.when(is_frozen, acc["mx"]).when(is_fresh, cnt).otherwise(F.greatest(acc["mx"], cnt))
        ml = F.when(is_fresh, default_ml).otherwise(acc["ml"])
        cl = F.when(is_fresh, default_cl).otherwise(acc["cl"])
        bl = F.when(is_frozen, acc["bl"]).when(is_fresh, fresh_vol).otherwise(upd_bl)
        vol = F.when(is_fresh, fresh_vol).when(~is_frozen, upd_vol)
        accel = F.when(is_fresh, F.lit(False)).when(~is_frozen, upd_acc)
        rec = F.struct(
            x["window_start"].alias("window_start"),
            cnt.alias("cnt"),
            last.alias("last_cnt"),
            mx.alias("max_cnt"),
            ml.alias("max_limit"),
            cl.alias("chg_limit"),
            bl.alias("blacklisted"),
            step.alias("step"),
            vol.alias("volume"),
            accel.alias("acceleration"),
            acc["ex"].alias("prev_exists"),
            acc["bl"].alias("prev_blacklisted"),
            acc["last"].alias("prev_cnt"),
            acc["mx"].alias("prev_max_cnt"),
        )
        return F.struct(
            F.lit(True).alias("ex"),
            last.alias("last"),
            mx.alias("mx"),
            ml.alias("ml"),
            cl.alias("cl"),
            bl.alias("bl"),
            F.concat(acc["out"], F.array(rec)).alias("out"),
        ).cast(acc_type)

    return F.aggregate(F.col("seq"), init, merge, lambda acc: acc["out"])


def _fold(joined_seq: DataFrame, policy: str, limits: Limits) -> DataFrame:
    """History under any policy, as a left fold over the party's windows."""
    return joined_seq.select(*KEY, F.inline(fold_steps(policy, limits)))


def stats_history(
    counts: DataFrame,
    stored: DataFrame,
    policy: str = STICKY,
    limits: Limits = DEFAULT_LIMITS,
    plan: str = "auto",
) -> DataFrame:
    """State after every active window of every party.

    counts: (role, party_id, window_start, cnt) of the windows to apply, cnt > 0.
    stored: stored_stats, the state before the first window.
    Returns one row per (role, party_id, window_start) with the count, the
    state after the step (STATE_COLUMNS) and how it was reached: step,
    volume, acceleration, prev_exists, prev_blacklisted, prev_cnt,
    prev_max_cnt (the state in force during the window).

    plan: "auto" (closed form for sticky, fold otherwise), "window" or "fold".
    """
    check_policy(policy)
    counts = counts.select(*KEY, "window_start", F.col("cnt").cast("bigint").alias("cnt"))
    if plan == "auto":
        plan = "window" if policy == STICKY else "fold"
    if plan == "window":
        if policy != STICKY:
            raise ValueError("the window-function plan only covers the sticky policy")
        return _sticky_closed_form(_with_stored(counts, stored), limits)
    return _fold(_with_stored(window_sequences(counts), stored), policy, limits)


def window_sequences(counts: DataFrame) -> DataFrame:
    """(role, party_id, seq): each party's active windows in order."""
    return counts.groupBy(*KEY).agg(
        F.array_sort(F.collect_list(F.struct("window_start", F.col("cnt").cast("bigint").alias("cnt")))).alias("seq")
    )


def final_states_by_policy(
    counts: DataFrame, stored: DataFrame, policies=(STICKY, RESET, OVERWRITE), limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """(role, party_id, <policy>_blacklisted...) after the last window, for
    several policies at once.

    One shuffle groups each party's windows; every policy is one fold over
    the same array, and the party's final state is the fold's last step.
    Stored rows of parties without windows keep their stored flag.
    """
    seq = window_sequences(counts)
    s = stored.select(
        *KEY,
        F.lit(True).alias("s_exists"),
        F.col("last_cnt").alias("s_last_cnt"),
        F.col("max_cnt").alias("s_max_cnt"),
        F.col("max_limit").alias("s_max_limit"),
        F.col("chg_limit").alias("s_chg_limit"),
        F.col("blacklisted").alias("s_blacklisted"),
    )
    j = seq.join(s, KEY, "full_outer").select(
        *KEY,
        F.coalesce(F.col("seq"), F.array().cast(SEQ_TYPE)).alias("seq"),
        F.coalesce(F.col("s_exists"), F.lit(False)).alias("s_exists"),
        "s_last_cnt", "s_max_cnt", "s_max_limit", "s_chg_limit", "s_blacklisted",
    )
    out = [*KEY]
    for p in policies:
        last = F.element_at(fold_steps(p, limits), -1)
        flag = F.when(F.size("seq") > 0, last["blacklisted"]).otherwise(F.col("s_blacklisted"))
        out.append(flag.alias(f"{p}_blacklisted"))
    return j.select(*out)


def latest_states(history: DataFrame, stored: DataFrame) -> DataFrame:
    """State per (role, party_id) after the last window in ``history``; stored
    rows of parties that were never active keep their stored values.

    A union and one aggregation by key (max_by on the window), so there is
    a single shuffle and no join.
    """
    early = F.lit(datetime(1, 1, 1)).cast("timestamp")
    h = history.select(
        *KEY,
        F.col("window_start").alias("_order"),
        F.struct(*STATE_COLUMNS, F.col("window_start").alias("last_window_start"),
                 (F.col("step") != FROZEN).alias("changed")).alias("_s"),
        F.when(F.col("step") != FROZEN, F.col("window_start")).alias("_changed_at"),
    )
    # A saved state knows when its rows last changed; the given tables do not.
    known = "last_window_start" in stored.columns
    before = F.col("last_window_start") if known else F.lit(None).cast("timestamp")
    s = stored.select(
        *KEY,
        early.alias("_order"),
        F.struct(*STATE_COLUMNS, before.alias("last_window_start"), F.lit(False).alias("changed")).alias("_s"),
        before.alias("_changed_at"),
    )
    agg = h.unionByName(s).groupBy(*KEY).agg(
        F.max_by("_s", "_order").alias("_s"),
        F.max("_changed_at").alias("last_changed"),
        F.max(F.when(F.col("_s.changed"), F.lit(1)).otherwise(F.lit(0))).alias("_any_change"),
    )
    return agg.select(
        *KEY,
        *[F.col(f"_s.{c}").alias(c) for c in STATE_COLUMNS],
        (F.col("_any_change") == 1).alias("changed"),
        F.col("last_changed").alias("last_window_start"),
    )


def states_as_of(history: DataFrame, stored: DataFrame, at: datetime, window_days: int = 1) -> DataFrame:
    """State in force at ``at``: every window whose end is at or before it."""
    end = plus_days(F.col("window_start"), window_days)
    return latest_states(history.where(end <= F.lit(at)), stored)


def flag_changes(history: DataFrame, window_days: int = 1) -> DataFrame:
    """(role, party_id, valid_from, known, blacklisted): the steps that made a
    party known or changed its flag, valid from the end of their window.

    All that screening asks of a state; a busy party adds no row per window.
    """
    changed = ~F.col("prev_exists") | (F.col("prev_blacklisted") != F.col("blacklisted"))
    return history.where(changed).select(
        *KEY, plus_days(F.col("window_start"), window_days).alias("valid_from"), F.lit(True).alias("known"), "blacklisted"
    )


def as_timeline(stored: DataFrame) -> DataFrame:
    """Stored rows as state changes without a start."""
    return stored.select(*KEY, F.lit(None).cast("timestamp").alias("valid_from"), F.lit(True).alias("known"), "blacklisted")


def corrected_history(
    recounted: DataFrame, live: DataFrame, stored: DataFrame, policy: str = STICKY, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """History of some parties after payments were added to windows that had run.

    recounted: (role, party_id, window_start, cnt), for every such party all its
    windows from the first one with added payments on. live: the history so far,
    stored: the state before it. Each party goes on from its state before its first
    recounted window; other parties are not computed again.
    """
    since = recounted.groupBy(*KEY).agg(F.min("window_start").alias("_since"))
    earlier = live.join(since, KEY).where(F.col("window_start") < F.col("_since")).drop("_since")
    before = latest_states(earlier, stored.join(since, KEY, "left_semi"))
    return stats_history(recounted, before, policy, limits)


def first_breach(history: DataFrame) -> DataFrame:
    """Windows in which a party goes from absent or unflagged to blacklisted.

    Under sticky there is at most one per role and party; under the other
    policies a party can be flagged again after a reset.
    """
    return history.where(~F.col("prev_blacklisted") & F.col("blacklisted")).select(
        *KEY, "window_start", "cnt", "volume", "acceleration"
    )


def merge_window(
    stored: DataFrame,
    counts: DataFrame,
    policy: str = STICKY,
    limits: Limits = DEFAULT_LIMITS,
    start: datetime | None = None,
) -> DataFrame:
    """Apply one window's counts (role, party_id, cnt) to the stored state.

    Returns the full new state, one row per role and party with a stored row
    or a count, and ``changed`` for rows created or updated. With the window's
    ``start``, last_window_start tells when each row last changed.
    """
    # The window's start only orders steps; one window needs no real value.
    one = counts.select(*KEY, F.lit(start or WINDOW_PLACEHOLDER).cast("timestamp").alias("window_start"), "cnt")
    hist = stats_history(one, stored, policy, limits)
    return latest_states(hist, stored).select(*KEY, *STATE_COLUMNS, "changed", *["last_window_start"] * bool(start))
