"""Queries that watch the screening itself: what it let through, how late
payments arrive, and which parties or names deserve a second look."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import RECEIVER, SENDER
from ..functions.fields import utc_date, utc_day
from ..functions.rules import acceleration_breach, volume_breach
from ..operators import activity, graph, loops, parse, risk, screening, stats
from ..session import new_run_dir, read_written
from ..streaming import screen
from .inputs import Inputs, store_numbered
from .streams import run_screen_stream

# The risk model learns from what happened before this moment and scores the windows from it on.
RISK_SINCE = datetime(2025, 5, 10, tzinfo=timezone.utc)

PARTY_DAY_SCHEMA = (
    "origin string, part_no int, position bigint, tx_dt timestamp, denied boolean, role string, party_id string, "
    "prev_cnt bigint, prev_max_cnt bigint, max_limit bigint, chg_limit double"
)


def hot_party_share(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per day, the share of payments that involve one of the n busiest parties.

    The busiest parties are those of the whole history, so days compare. Only
    their n ids are broadcast.
    """
    tx = Inputs(spark, data_dir).tx
    sides = F.array_distinct(F.array("from_party_id", "to_party_id"))
    busiest = (
        tx.select(F.explode(sides).alias("party_id"))
        .groupBy("party_id")
        .count()
        .orderBy(F.col("count").desc(), "party_id")
        .limit(n)
    )
    hot_from = F.broadcast(busiest.select(F.col("party_id").alias("from_party_id"), F.lit(True).alias("_from")))
    hot_to = F.broadcast(busiest.select(F.col("party_id").alias("to_party_id"), F.lit(True).alias("_to")))
    hot = F.col("_from").isNotNull() | F.col("_to").isNotNull()
    return (
        tx.select("tx_dt", "from_party_id", "to_party_id")
        .join(hot_from, "from_party_id", "left")
        .join(hot_to, "to_party_id", "left")
        .groupBy(utc_date(F.col("tx_dt")).alias("tx_date"))
        .agg(F.count(F.lit(1)).alias("payments"), F.count_if(hot).alias("hot_payments"))
        .select("*", (F.col("hot_payments") / F.col("payments")).alias("hot_share"))
    )


def party_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parties that appear under different names: first and last name, and since
    when the last one holds. Case and extra spaces make no difference.

    Appearances are reduced to one row per party, name and day before any party
    is gathered, so a hot party costs no more than its spellings per day.
    """
    act = activity.party_activity(Inputs(spark, data_dir).tx)
    seen = F.struct("tx_dt", "party_name")
    same = F.lower(F.trim(F.regexp_replace("party_name", " +", " ")))
    daily = act.groupBy("party_id", same.alias("_same"), utc_date(F.col("tx_dt")).alias("_day")).agg(
        F.min(seen).alias("_first"), F.max(seen).alias("_last")
    )
    party = Window.partitionBy("party_id")
    latest = F.max(F.struct("_last", "_same")).over(party)
    named = daily.select("*", latest.alias("_latest"))
    other = F.col("_same") != F.col("_latest._same")
    # The last appearance under another name; the change is the next appearance.
    marked = named.select("*", F.max(F.when(other, F.col("_last"))).over(party).alias("_other")).where("_other is not null")
    # A day with both names hides the appearance after the change behind the
    # day's first one, so that day is looked up in the appearances.
    changes = marked.groupBy("party_id").agg(
        F.min("_first").alias("_earliest"),
        F.max("_latest").alias("_latest"),
        F.max("_other").alias("_other"),
        F.min(F.when(F.col("_last") > F.col("_other"), F.col("_day"))).alias("_day"),
    )
    on_day = act.select("party_id", utc_date(F.col("tx_dt")).alias("_day"), seen.alias("_seen"))
    return (
        on_day.join(changes, ["party_id", "_day"])
        .where(F.col("_seen") > F.col("_other"))
        .groupBy("party_id")
        .agg(
            F.max("_earliest.party_name").alias("earliest_name"),
            F.max("_latest._last.party_name").alias("latest_name"),
            F.min("_seen.tx_dt").alias("changed_at"),
        )
    )


def screening_latency(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per screened message, how long the payment waited from its transaction
    time to its arrival, with the stream's decision. Clocks can differ, so a wait
    can be negative."""
    out_dir = out_dir or new_run_dir(spark, "screening_latency")
    run_screen_stream(spark, data_dir, out_dir)
    wait = F.unix_micros("publish_ts") - F.unix_micros("tx_dt")
    return read_written(spark, f"{out_dir}/log", screen.LOG_SCHEMA).select(
        *parse.LOCATOR, "tx_dt", "publish_ts", wait.alias("wait_us"), "denied", "unknown", "reason"
    )


def flags_from_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parties whose blacklisting changes when copies of a record count once.

    Copies are messages of a topic with the same bytes (producer retries) and
    equal lines of one export file (double exports).
    """
    inp = Inputs(spark, data_dir)
    once = parse.transactions(
        inp.messages.dropDuplicates(["topic", "value"]), inp.files.dropDuplicates(["file_name", "line"])
    )
    counts = activity.windowed_counts(once, inp.origin, since=inp.origin)
    as_is = stats.first_breach(inp.history()).select(*stats.KEY, "window_start")
    single = stats.first_breach(stats.stats_history(counts, inp.stored)).select(
        *stats.KEY, F.col("window_start").alias("once_window_start")
    )
    return as_is.join(single, stats.KEY, "full_outer").where(
        ~F.col("window_start").eqNullSafe(F.col("once_window_start"))
    )


def _breaks_a_rule(cnt: Column) -> Column:
    """Whether a day's count blacklists the party, given its state before the day."""
    return volume_breach(cnt, F.col("prev_max_cnt"), F.col("max_limit")) | acceleration_breach(
        cnt, F.col("prev_cnt"), F.col("chg_limit")
    )


def payments_let_through(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Payments approved on the day a party broke a rule, after the payment that
    passed its limit: what the daily run was too late to stop.

    The payments of those party-days are stored first. Their running count goes
    over one row per second, at most 86,400 for a party, and only the payments
    within the deciding second are ordered one by one.
    """
    out_dir = out_dir or new_run_dir(spark, "payments_let_through")
    inp = Inputs(spark, data_dir)
    history = inp.history()
    breaches = history.where(~F.col("prev_blacklisted") & F.col("blacklisted")).select(
        *stats.KEY, F.col("window_start").alias("_day"), "prev_cnt", "prev_max_cnt", "max_limit", "chg_limit"
    )
    sides = F.array(
        F.struct(F.lit(SENDER).alias("role"), F.col("from_party_id").alias("party_id")),
        F.struct(F.lit(RECEIVER).alias("role"), F.col("to_party_id").alias("party_id")),
    )
    decided = screening.screen_history(inp.tx, history, inp.stored, inp.origin)
    decided.select(*parse.LOCATOR, "tx_dt", "denied", utc_day(F.col("tx_dt")).alias("_day"), F.inline(sides)).join(
        breaches, [*stats.KEY, "_day"]
    ).drop("_day").write.parquet(out_dir)
    rows = read_written(spark, out_dir, PARTY_DAY_SCHEMA)

    state = ["prev_cnt", "prev_max_cnt", "max_limit", "chg_limit"]
    seconds = rows.groupBy(*stats.KEY, "tx_dt", *state).agg(F.count(F.lit(1)).alias("_n"))
    running = F.sum("_n").over(Window.partitionBy(*stats.KEY).orderBy("tx_dt"))
    passed = (
        seconds.select("*", running.alias("_running"))
        .where(_breaks_a_rule(F.col("_running")))
        .groupBy(*stats.KEY)
        .agg(F.min(F.struct("tx_dt", (F.col("_running") - F.col("_n")).alias("before"))).alias("_p"))
        .select(*stats.KEY, F.col("_p.tx_dt").alias("limit_dt"), F.col("_p.before").alias("_before"))
    )
    after = rows.join(passed, stats.KEY)
    later = after.where(F.col("tx_dt") > F.col("limit_dt"))
    nth = F.row_number().over(Window.partitionBy(*stats.KEY).orderBy(*parse.LOCATOR))
    tied = after.where(F.col("tx_dt") == F.col("limit_dt")).select("*", nth.alias("_nth"))
    # Passed already by the payment before this one.
    tied = tied.where((F.col("_nth") > 1) & _breaks_a_rule(F.col("_before") + F.col("_nth") - 1)).drop("_nth")
    return later.unionByName(tied).where(~F.col("denied")).select(*parse.LOCATOR, *stats.KEY, "tx_dt", "limit_dt")


def payment_loops(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Money that returns to its sender through two other parties within a week:
    each such trio, from the party that starts, with when its first loop closed."""
    out_dir = out_dir or new_run_dir(spark, "payment_loops")
    paid, numbers = store_numbered(Inputs(spark, data_dir).tx.select(*graph.SIDES, "tx_dt"), out_dir)
    trio = ["party_a", "party_b", "party_c"]
    return graph.with_party_ids(loops.payment_loops(paid), numbers, *trio).select(*trio, "first_closed")


def breach_risk(spark: SparkSession, data_dir: str, since: datetime = RISK_SINCE, out_dir: str | None = None) -> DataFrame:
    """How likely each active, unflagged party is to be blacklisted in its next
    active window, for the windows from ``since`` on. The model learns from
    earlier windows only and is saved under ``out_dir``/model for later scoring."""
    out_dir = out_dir or new_run_dir(spark, "breach_risk")
    past = risk.with_past(Inputs(spark, data_dir).history())
    past.write.parquet(f"{out_dir}/past")
    rows = read_written(spark, f"{out_dir}/past", past.schema)
    model = risk.learn(rows, since)
    if model:
        model.write().save(f"{out_dir}/model")
        model = PipelineModel.load(f"{out_dir}/model")
    return risk.score(rows.where(F.col("window_start") >= F.lit(since)), model)
