"""When parties are active: bursts of payments, lasting changes of activity, and
how many different parties were active over a range of days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.fields import utc_date
from .stats import KEY

BURST_GAP_SECONDS = 600
BURST_PAYMENTS = 5
SHIFT_SIGNIFICANCE = 0.01
ROWS_PER_TASK = 250_000
# Sketches of 2**14 values estimate a count within 0.8% in two cases of three.
SKETCH_SIZE_LOG2 = 14


def payment_bursts(activity: DataFrame, gap_seconds: int = BURST_GAP_SECONDS, least: int = BURST_PAYMENTS) -> DataFrame:
    """(role, party_id, burst_start, burst_end, payments): the longest runs of at least
    ``least`` payments that follow each other by less than ``gap_seconds``.

    activity: (role, party_id, tx_dt), times in whole seconds. Payments are counted per
    second first, so what is gathered of a party grows with time, not with its volume.
    """
    seconds = activity.groupBy(*KEY, "tx_dt").agg(F.count(F.lit(1)).alias("n"))
    # A session takes in what comes up to its gap later, that moment included.
    session = F.session_window("tx_dt", f"{gap_seconds - 1} seconds")
    return (
        seconds.groupBy(*KEY, session)
        .agg(F.min("tx_dt").alias("burst_start"), F.max("tx_dt").alias("burst_end"), F.sum("n").alias("payments"))
        .where(F.col("payments") >= least)
        .select(*KEY, "burst_start", "burst_end", "payments")
    )


def activity_shifts(daily: DataFrame, first_day: date, last_day: date, significance: float = SHIFT_SIGNIFICANCE) -> DataFrame:
    """(role, party_id, shift_date, before_avg, after_avg) of parties whose daily
    activity changed lastingly, by Pettitt's test.

    daily: (role, party_id, day, cnt), one row per active day of the period; idle days
    count 0. For a split into earlier and later days, U is the number of pairs in which
    the later day is busier, minus those in which it is quieter. That equals the sum over
    the earlier days of each day's busier days minus its quieter ones. Only order
    matters, so the height of a single peak does not.

    Idle days have no rows: each of them adds the same to U, so U is greatest in size
    next to an active day. A party has at most one row per day.
    """
    n = (last_day - first_day).days + 1
    rows = daily.select(*KEY, (F.datediff("day", F.lit(first_day)) + 1).alias("nth"), "cnt")
    # Parties are dealt out in pieces that one task can sort in memory, however many there are.
    pieces = rows.count() // ROWS_PER_TASK + 1
    rows = rows.repartition(max(pieces, daily.sparkSession.sparkContext.defaultParallelism), *KEY)
    party = Window.partitionBy(*KEY)
    # One order serves all four values, so each party's days are sorted by count only once.
    by_count = party.orderBy("cnt")
    whole = by_count.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = rows.select(
        "*",
        F.count(F.lit(1)).over(whole).alias("active"),
        F.sum("cnt").over(whole).alias("total"),
        (F.rank().over(by_count) - 1).alias("quieter"),
        F.count(F.lit(1)).over(by_count.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("up_to"),
    ).withColumn("busier", F.col("active") - F.col("up_to"))
    own = F.col("busier") - F.col("quieter") - (F.lit(n) - F.col("active"))
    so_far = party.orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    summed = ranked.withColumn("own", own.cast("bigint")).select(
        *KEY, "nth", "cnt", "own", "total",
        F.sum("cnt").over(so_far).alias("paid"),
        (F.sum("own").over(so_far) + F.col("active") * (F.col("nth") - F.count(F.lit(1)).over(so_far))).alias("u"),
    )
    before = F.struct((F.col("nth") - 1).alias("days"), (F.col("u") - F.col("own")).alias("u"), (F.col("paid") - F.col("cnt")).alias("paid"))
    after = F.struct(F.col("nth").alias("days"), "u", "paid")
    split = summed.select(*KEY, "total", F.inline(F.array(before, after))).where((F.col("days") >= 1) & (F.col("days") < n))
    best = split.groupBy(*KEY).agg(F.max(F.struct(F.abs("u").alias("size"), (-F.col("days")).alias("sooner"), "days", "paid", "total")).alias("s"))
    chance = 2 * F.exp(-6 * F.col("s.size").cast("double") ** 2 / float(n**3 + n**2))
    return best.where(chance < significance).select(
        *KEY,
        F.date_add(F.lit(first_day), F.col("s.days")).alias("shift_date"),
        (F.col("s.paid") / F.col("s.days")).alias("before_avg"),
        ((F.col("s.total") - F.col("s.paid")) / (n - F.col("s.days"))).alias("after_avg"),
    )


def daily_summaries(activity: DataFrame) -> DataFrame:
    """(tx_date, parties): a sketch of each day's distinct parties, of bounded size."""
    sketch = F.hll_sketch_agg("party_id", F.lit(SKETCH_SIZE_LOG2))
    return activity.groupBy(utc_date(F.col("tx_dt")).alias("tx_date")).agg(sketch.alias("parties"))


def active_parties(summaries: DataFrame, days: int) -> DataFrame:
    """(tx_date, active): estimated distinct parties on each summarised day and the
    ``days`` - 1 days before it, from the summaries alone."""
    reach = F.explode(F.sequence("tx_date", F.date_add("tx_date", days - 1)))
    united = summaries.select("parties", reach.alias("tx_date")).groupBy("tx_date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("parties")).cast("double").alias("active")
    )
    return united.join(summaries.select("tx_date"), "tx_date", "left_semi")
