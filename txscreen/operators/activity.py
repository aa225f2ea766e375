"""Party appearances and their counts per time window.

A payment is one appearance of its sender (role ``sender``) and one of its
receiver (role ``receiver``). Counting both roles from one long table means a
single scan and a single aggregation, whose partial (map-side) step absorbs
hot parties before the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import RECEIVER, SENDER
from ..functions.fields import utc_date, utc_day, window_start


def party_activity(tx: DataFrame, with_names: bool = True) -> DataFrame:
    """Two rows per transaction: (role, party_id, party_name) for each side,
    with the locator and tx_dt. Built with inline over a two-item array, so
    the input is scanned once."""
    name_from = F.col("from_party_name") if with_names else F.lit(None).cast("string")
    name_to = F.col("to_party_name") if with_names else F.lit(None).cast("string")
    sides = F.array(
        F.struct(F.lit(SENDER).alias("role"), F.col("from_party_id").alias("party_id"), name_from.alias("party_name")),
        F.struct(F.lit(RECEIVER).alias("role"), F.col("to_party_id").alias("party_id"), name_to.alias("party_name")),
    )
    return tx.select("origin", "part_no", "position", "tx_dt", F.inline(sides)).select(
        "origin", "part_no", "position", "role", "party_id", "party_name", "tx_dt"
    )


def _epoch(ts: datetime) -> int:
    return int(ts.timestamp())


def windowed_counts(
    tx: DataFrame, origin: datetime, days: int = 1, since: datetime | None = None, with_latest: bool = False
) -> DataFrame:
    """Count per role, party and window [origin + k*days, ...).

    Rows before ``since`` (when given) are ignored, which keeps the filter on
    tx_dt next to the scan. ``with_latest`` adds each group's latest tx_dt,
    so the latest payment time comes out of the same pass.
    """
    if since is not None:
        tx = tx.where(F.col("tx_dt") >= F.lit(since))
    act = party_activity(tx, with_names=False)
    aggs = [F.count(F.lit(1)).alias("cnt")]
    if with_latest:
        aggs.append(F.max("tx_dt").alias("latest_tx_dt"))
    return act.groupBy(
        "role", "party_id", window_start(F.col("tx_dt"), _epoch(origin), days).alias("window_start")
    ).agg(*aggs)


def daily_party_counts(tx: DataFrame) -> DataFrame:
    """Count per role, party and UTC day over the whole history."""
    act = party_activity(tx, with_names=False)
    return act.groupBy("role", "party_id", utc_day(F.col("tx_dt")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def in_window(tx_dt: Column, start: datetime, end: datetime, bounds: str = "half_open") -> Column:
    """``half_open`` keeps start <= t < end; ``open`` keeps start < t < end,
    so a row exactly on a boundary is in no window."""
    if bounds == "half_open":
        return (tx_dt >= F.lit(start)) & (tx_dt < F.lit(end))
    if bounds == "open":
        return (tx_dt > F.lit(start)) & (tx_dt < F.lit(end))
    raise ValueError(f"unknown bounds {bounds!r}")


def window_transactions(tx: DataFrame, start: datetime, end: datetime, bounds: str = "half_open") -> DataFrame:
    return tx.where(in_window(F.col("tx_dt"), start, end, bounds))


def window_counts(tx: DataFrame, start: datetime, end: datetime, bounds: str = "half_open") -> DataFrame:
    """Count per role and party for one window."""
    act = party_activity(window_transactions(tx, start, end, bounds), with_names=False)
    return act.groupBy("role", "party_id").agg(F.count(F.lit(1)).alias("cnt"))


def role_counts(tx: DataFrame, role: str, start: datetime, end: datetime) -> DataFrame:
    """Count per sender or per receiver in one half-open window."""
    key = "from_party_id" if role == SENDER else "to_party_id"
    return (
        window_transactions(tx, start, end)
        .groupBy(F.col(key).alias("party_id"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


ACTIVITY_BUCKETS = ("under_3", "3_to_30", "31_to_100", "over_100")


def activity_distribution(daily: DataFrame) -> DataFrame:
    """Party-days and distinct parties per role and daily-count bucket.

    Every role and bucket is present. The distinct count is exact: each
    party is reduced to one row per bucket first, on the shuffle by party.
    """
    bucket = (
        F.when(F.col("cnt") <= 2, F.lit("under_3"))
        .when(F.col("cnt") <= 30, F.lit("3_to_30"))
        .when(F.col("cnt") <= 100, F.lit("31_to_100"))
        .otherwise(F.lit("over_100"))
    )
    per_party = daily.groupBy("role", bucket.alias("bucket"), "party_id").agg(
        F.count(F.lit(1)).alias("days")
    )
    got = per_party.groupBy("role", "bucket").agg(
        F.sum("days").alias("party_days"), F.count(F.lit(1)).alias("parties")
    )
    spark = daily.sparkSession
    grid = spark.createDataFrame(
        [(r, b) for r in (SENDER, RECEIVER) for b in ACTIVITY_BUCKETS], "role string, bucket string"
    )
    return grid.join(got, ["role", "bucket"], "left").select(
        "role",
        "bucket",
        F.coalesce(F.col("party_days"), F.lit(0)).cast("bigint").alias("party_days"),
        F.coalesce(F.col("parties"), F.lit(0)).cast("bigint").alias("parties"),
    )


def daily_top_parties(daily: DataFrame, n: int = 10) -> DataFrame:
    """The n busiest parties per role and day; ties go to the smaller id."""
    w = Window.partitionBy("role", "window_start").orderBy(F.col("cnt").desc(), F.col("party_id"))
    return (
        daily.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("role", "window_start", F.col("rank").cast("int"), "party_id", "cnt")
    )


def party_first_seen(tx: DataFrame) -> DataFrame:
    """First and last activity, active days and rows per role and party.

    Aggregates per day first, so a hot party's rows are combined map-side
    before the shuffle by party.
    """
    act = party_activity(tx, with_names=False)
    per_day = act.groupBy("role", "party_id", utc_date(F.col("tx_dt")).alias("d")).agg(
        F.min("tx_dt").alias("first_tx_dt"), F.max("tx_dt").alias("last_tx_dt"), F.count(F.lit(1)).alias("tx")
    )
    return per_day.groupBy("role", "party_id").agg(
        F.min("first_tx_dt").alias("first_tx_dt"),
        F.max("last_tx_dt").alias("last_tx_dt"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("tx").cast("bigint").alias("tx"),
    )


def counterparty_counts(tx: DataFrame) -> DataFrame:
    """Distinct counterparties and rows per role and party.

    Pairs are reduced first (one row per party and counterparty), so the
    distinct count never holds a party's whole history in one group.
    """
    pairs = tx.select(
        F.inline(
            F.array(
                F.struct(F.lit(SENDER).alias("role"), F.col("from_party_id").alias("party_id"), F.col("to_party_id").alias("other")),
                F.struct(F.lit(RECEIVER).alias("role"), F.col("to_party_id").alias("party_id"), F.col("from_party_id").alias("other")),
            )
        )
    )
    per_pair = pairs.groupBy("role", "party_id", "other").agg(F.count(F.lit(1)).alias("tx"))
    return per_pair.groupBy("role", "party_id").agg(
        F.count(F.lit(1)).alias("counterparties"), F.sum("tx").cast("bigint").alias("tx")
    )


def approx_daily_active_parties(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct senders and receivers per UTC date (HyperLogLog++).

    With rsd=0.01 the estimate is within a few percent of the exact count;
    the sketch is merged map-side, so no party list is ever shuffled.
    """
    return tx.groupBy(utc_date(F.col("tx_dt")).alias("tx_date")).agg(
        F.approx_count_distinct("from_party_id", rsd).cast("double").alias("senders_est"),
        F.approx_count_distinct("to_party_id", rsd).cast("double").alias("receivers_est"),
    )
