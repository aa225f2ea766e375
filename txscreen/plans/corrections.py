"""Corrects statistics and decisions for payments that reached the log after the
daily runs that should have counted them.

Only the parties of such payments are computed again, each from its first window
that was wrong on. Nothing is overwritten: a correction is one more run of the
store, and corrected decisions are added next to the first ones.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RECEIVER, SENDER, STICKY
from ..functions.fields import plus_days, utc_day
from ..operators import activity, directory, ledger, parse, screening, stats
from ..session import new_attempt_id, new_run_dir, path_exists, read_written
from ..sources import tables
from ..streaming import ingest
from .inputs import Inputs
from .jobs import log_since, passthru, run_catch_up
from .store import StatsStore, new_run_id

DAYS_SCHEMA = "role string, party_id string, party_name string, window_start timestamp, cnt bigint, tx_dt timestamp"
CORRECTIONS_SCHEMA = (
    "role string, party_id string, window_start timestamp, cnt bigint, last_cnt bigint, max_cnt bigint, blacklisted boolean, "
    "live_cnt bigint, live_blacklisted boolean, commit string"
)


def correct_windows(store: StatsStore, log: DataFrame, added: DataFrame, policy: str = STICKY) -> str | None:
    """Recompute committed windows after payments were added to them; returns the
    run id, or None if nothing changed.

    log: every payment that counts, the added ones included. added: payments that
    some committed window missed. Only parties with an added payment are computed
    again, each from its first such window on, and counted anew from the log's days
    since then, so that a repeated or interrupted correction counts nothing twice.
    The changed rows are kept under ``corrections``, with what they replace.
    """
    spark, started = store.spark, datetime.now(timezone.utc)
    last = store.store_ledger().where("process_end_dt is not null").agg(F.max("batch_end_dt")).first()[0]
    if last is None:
        return None
    end = last.astimezone(timezone.utc)
    origin = ledger.next_window_start(tables.read_ledger(spark, store.data_dir), ledger.default_start())
    missed = activity.windowed_counts(added.where(F.col("tx_dt") < F.lit(end)), origin, since=origin)
    run = new_run_id()
    folder = f"{store.store_dir}/recounts/{run}"
    missed.groupBy(*stats.KEY).agg(F.min("window_start").alias("since")).write.parquet(f"{folder}/parties")
    touched = read_written(spark, f"{folder}/parties", "role string, party_id string, since timestamp")
    first = touched.agg(F.min("since")).first()[0]
    if first is None:
        return None
    start = first.astimezone(timezone.utc)

    # One row per party, name and day before any party is gathered.
    seen = activity.party_activity(log_since(log, start, end).where(F.col("tx_dt") >= F.lit(start)))
    daily = seen.groupBy(*stats.KEY, "party_name", utc_day(F.col("tx_dt")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("cnt"), F.max("tx_dt").alias("tx_dt")
    )
    daily.join(touched.select("party_id"), "party_id", "left_semi").write.parquet(f"{folder}/days")
    days = read_written(spark, f"{folder}/days", DAYS_SCHEMA)
    counts = days.join(touched, stats.KEY).where("window_start >= since").groupBy(*stats.KEY, "window_start").agg(F.sum("cnt").alias("cnt"))

    live = store.committed_history()
    stats.corrected_history(counts, live, store.stored_stats(), policy).select(*store.HISTORY_COLUMNS).write.parquet(f"{folder}/history")
    hist = read_written(spark, f"{folder}/history", store.HISTORY_SCHEMA.removesuffix(", commit string"))
    compared = ["cnt", "last_cnt", "max_cnt", "blacklisted"]
    old = live.select(*stats.KEY, "window_start", F.struct(*compared).alias("live"))
    differs = ~F.col("live").eqNullSafe(F.struct(*compared))
    hist.join(old, [*stats.KEY, "window_start"], "left").where(differs).select(
        *stats.KEY, "window_start", *compared, F.col("live.cnt").alias("live_cnt"), F.col("live.blacklisted").alias("live_blacklisted")
    ).write.parquet(f"{store.store_dir}/corrections/commit={run}")
    changed = read_written(spark, f"{store.store_dir}/corrections", CORRECTIONS_SCHEMA).where(F.col("commit") == run)
    if changed.isEmpty():
        return None

    stats.latest_states(hist, store.current_stats()).write.parquet(store.stats_path(run))
    store.append_history(hist, run)
    names = directory.party_directory(days)
    directory.upsert(store.current_directory(), names, ["party_id"]).write.parquet(store.party_path(run))
    # Screening asks for flags only, so only parties whose flags changed are restated.
    flags = changed.where(~F.col("blacklisted").eqNullSafe(F.col("live_blacklisted"))).select(*stats.KEY).distinct()
    whole = live.join(touched, stats.KEY).where("window_start < since").select(*hist.columns).unionByName(hist)
    restated = stats.flag_changes(whole).unionByName(stats.as_timeline(store.stored_stats()))
    store.restate(restated.join(flags, stats.KEY, "left_semi"), run)
    row = (run, start, end, started, datetime.now(timezone.utc))
    store.append_ledger(spark.createDataFrame([row], store.ledger().schema))
    return run


def is_late() -> Column:
    """Whether a message arrived after the daily run of its day."""
    return F.col("publish_ts") >= plus_days(utc_day(F.col("tx_dt")), 1)


def current_decisions(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """One row per payment: its decision, as last corrected."""
    first = read_written(spark, f"{out_dir}/decisions", schema)
    if not path_exists(spark, f"{out_dir}/corrected"):
        return first
    again = read_written(spark, f"{out_dir}/corrected", f"{schema}, attempt string")
    rest = [c for c in first.columns if c not in parse.LOCATOR]
    latest = again.groupBy(*parse.LOCATOR).agg(F.max_by(F.struct(*rest), "attempt").alias("_row"))
    return first.join(latest, parse.LOCATOR, "left_anti").unionByName(latest.select(*parse.LOCATOR, "_row.*"))


def correct_decisions(
    payments: DataFrame, parties: DataFrame, decide: Callable[[DataFrame], DataFrame], out_dir: str, schema: str
) -> None:
    """Decides the payments of ``parties`` (role, party_id) again and stores the
    decisions that changed."""
    spark, attempt = payments.sparkSession, new_attempt_id()
    # Stored first, so that Spark knows how few they are and leaves all other payments where they are.
    parties.select(*stats.KEY).write.parquet(f"{out_dir}/rechecked/attempt={attempt}")
    parties = read_written(spark, f"{out_dir}/rechecked/attempt={attempt}", "role string, party_id string")
    sides = [
        payments.join(parties.where(F.col("role") == role).select(F.col("party_id").alias(side)), side, "left_semi").select(*payments.columns)
        for role, side in ((SENDER, "from_party_id"), (RECEIVER, "to_party_id"))
    ]
    again = decide(sides[0].union(sides[1]).dropDuplicates(parse.LOCATOR))
    verdict = ["denied", "unknown", "reason"]
    logged = current_decisions(spark, out_dir, schema).select(*parse.LOCATOR, F.struct(*verdict).alias("logged"))
    changed = again.join(logged, parse.LOCATOR).where(F.col("logged") != F.struct(*verdict)).drop("logged")
    changed.write.parquet(f"{out_dir}/corrected/attempt={attempt}")


LOG_SCHEMA = f"{ingest.LOG_SCHEMA}, late boolean"
DECISIONS_SCHEMA = (
    "origin string, part_no int, position bigint, tx_dt timestamp, from_party_id string, to_party_id string, "
    "denied boolean, unknown boolean, reason string"
)


def correct_late_statistics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Statistics that change once late payments count too: one row per party and
    window, with what the live run had.

    The live statistics and the decisions based on them are computed without the
    messages that arrived after their day's run. A correction then adds those: a new
    snapshot of the state, and new decisions for payments of parties whose flag
    changed. Run again with the same ``out_dir``, it finds nothing left to correct.
    """
    out_dir = out_dir or new_run_dir(spark, "correct_late_statistics")
    inp = Inputs(spark, data_dir)
    messages = parse.parse_messages(inp.messages, extra=("publish_ts",)).withColumn("late", is_late()).drop("publish_ts")
    lines = parse.parse_file_lines(inp.files).withColumn("late", F.lit(False))
    log_dir = f"{out_dir}/log-{new_attempt_id()}"
    passthru(messages.unionByName(lines), "late").write.partitionBy("tx_date").parquet(log_dir)
    log = read_written(spark, log_dir, LOG_SCHEMA)

    store = StatsStore(spark, data_dir, f"{out_dir}/store")
    last_day = log.agg(F.max("tx_date")).first()[0]
    if last_day is not None:
        until = datetime.combine(last_day + timedelta(days=1), time(), timezone.utc)
        run_catch_up(spark, data_dir, store.store_dir, log=log.where("not late").drop("late"), until=until)
    store.ensure_timeline()
    paid = log.select(*parse.LOCATOR, "tx_dt", "from_party_id", "to_party_id")
    if not path_exists(spark, f"{out_dir}/decisions/_SUCCESS"):
        screening.screen_as_of(paid, store.committed_timeline()).write.mode("append").parquet(f"{out_dir}/decisions")
    correct_windows(store, log.drop("late"), log.where("late").drop("late"))
    if path_exists(spark, f"{store.store_dir}/restated"):
        timeline = store.committed_timeline()
        correct_decisions(paid, store.restated_parties(), lambda some: screening.screen_as_of(some, timeline), out_dir, DECISIONS_SCHEMA)
    return committed_corrections(store)


def committed_corrections(store: StatsStore) -> DataFrame:
    """Every party and window that a correction changed: the latest values, and
    those of the run that was corrected first."""
    rows = read_written(store.spark, f"{store.store_dir}/corrections", CORRECTIONS_SCHEMA).join(store.finished_runs(), "commit")
    new, old = ["cnt", "last_cnt", "max_cnt", "blacklisted"], ["live_cnt", "live_blacklisted"]
    return (
        rows.groupBy(*stats.KEY, "window_start")
        .agg(F.max_by(F.struct(*new), "at").alias("new"), F.min_by(F.struct(*old), "at").alias("old"))
        .select(*stats.KEY, "window_start", "new.*", "old.*")
    )
