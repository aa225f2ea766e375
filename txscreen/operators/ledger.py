"""The batch ledger: which windows the daily statistics job has finished.

A ledger row records one run: the window [batch_start_dt, batch_end_dt) and
when the run started and finished. Only finished rows (process_end_dt set)
count; a window run twice counts once.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.fields import plus_days, plus_seconds, time_steps


def default_start(now: datetime | None = None, window_days: int = 1) -> datetime:
    """The run day's UTC midnight minus one window: where an empty ledger starts."""
    now = now or datetime.now(timezone.utc)
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    midnight = now.astimezone(timezone.utc).replace(hour=0, minute=0, second=0, microsecond=0)
    return midnight - timedelta(days=window_days)


def next_window(ledger: DataFrame, start_if_empty: datetime, window_days: int = 1) -> DataFrame:
    """One row (window_start, window_end): the latest finished batch_end_dt,
    or ``start_if_empty`` when no run has finished."""
    finished = ledger.where(F.col("process_end_dt").isNotNull())
    start = F.coalesce(F.max("batch_end_dt"), F.lit(start_if_empty).cast("timestamp"))
    return finished.agg(start.alias("window_start")).select(
        "window_start",
        plus_days(F.col("window_start"), window_days).alias("window_end"),
    )


def next_window_start(ledger: DataFrame, start_if_empty: datetime, window_days: int = 1) -> datetime:
    """The cursor as a Python value: the one scalar a batch run takes back to
    the driver, so that later scans can prune on it."""
    row = next_window(ledger, start_if_empty, window_days).first()
    value = row["window_start"]
    if value.tzinfo is None:
        # PySpark returns naive local datetimes; make the instant explicit.
        value = value.astimezone(timezone.utc)
    return value.astimezone(timezone.utc)


def ready_windows(tx: DataFrame, ledger: DataFrame, origin: datetime, window_days: int = 1) -> DataFrame:
    """Windows from ``origin`` whose end is at or before the latest tx_dt and
    that no finished ledger run covers.

    The candidate list is generated on the cluster from one aggregate, and
    the finished runs are removed with an anti-join; nothing is collected.
    """
    width = window_days * 86400
    latest = tx.agg(F.max("tx_dt").alias("latest"))
    starts = latest.select(
        F.explode(
            time_steps(F.lit(origin).cast("timestamp"), plus_seconds(F.col("latest"), -width), width)
        ).alias("window_start")
    )
    done = ledger.where(F.col("process_end_dt").isNotNull()).select(F.col("batch_start_dt").alias("window_start"))
    return starts.join(done, "window_start", "left_anti").select(
        "window_start", plus_days(F.col("window_start"), window_days).alias("window_end")
    )


def fill_idle_windows(
    tallies: DataFrame, origin: datetime, roles: tuple[str, ...], columns: tuple[str, ...], window_days: int = 1
) -> DataFrame:
    """One row per window and role, from ``origin`` to the last window in
    ``tallies`` (window_start, role, *columns); windows without a row get zeros.

    Each active window also yields the idle ones since the active window before
    it, so the tallies are read once. The ordering spans one row per active window.
    """
    width = window_days * 86400
    active = tallies.groupBy("window_start").agg(
        F.array(
            *[
                F.struct(
                    F.lit(r).alias("role"),
                    *[F.coalesce(F.sum(F.when(F.col("role") == r, F.col(c))), F.lit(0)).alias(c) for c in columns],
                )
                for r in roles
            ]
        ).alias("_rows")
    )
    before = F.lag("window_start").over(Window.orderBy("window_start"))
    first = F.coalesce(plus_seconds(before, width), F.lit(origin).cast("timestamp"))
    spans = active.select("_rows", F.col("window_start").alias("_active"), first.alias("_first"))
    windows = spans.select("_rows", "_active", F.explode(time_steps(F.col("_first"), F.col("_active"), width)).alias("window_start"))
    at = F.col("window_start") == F.col("_active")
    return windows.select("window_start", at.alias("_at"), F.inline("_rows")).select(
        "window_start", "role", *[F.when(F.col("_at"), F.col(c)).otherwise(F.lit(0)).cast("bigint").alias(c) for c in columns]
    )
