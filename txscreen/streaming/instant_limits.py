"""Screening stream that enforces the limits at once.

A party's state before a day says from which payment of the day on it has passed a
limit. The stream finds that payment as the day goes on; the party's later payments
are denied without waiting for the daily run.

Topic partitions lag behind each other, so earlier payments of a day may come later.
Each micro-batch therefore stores, once, its payments and how many each party has made
on each day. The running count tells which days passed a limit. Those are few, and only
their payments are put in order, to find where the denials begin. A decision is logged
as it was made on arrival, next to what the lists alone said, and readers correct it by
the latest beginning. The result therefore does not depend on how the payments were
delivered.

What a day allows is taken from what is committed when its payments arrive, so the
run of the day before should be finished by then.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import DEFAULT_LIMITS, REASON_BOTH, REASON_FROM, REASON_TO, RECEIVER, SENDER
from ..functions.fields import plus_days, utc_date, utc_day
from ..functions.rules import acceleration_breach, decision_reason
from ..operators import parse
from ..operators.stats import FROZEN, KEY
from ..session import read_written
from .sinks import batch_path, write_batch_once
from .tiers import read_tiers, store_batch

DAY = (*KEY, "window_start")
ORDER = ("publish_ts", *parse.LOCATOR)
_ORDER_SCHEMA = "publish_ts timestamp, origin string, part_no int, position bigint"
ARRIVAL_SCHEMA = f"{_ORDER_SCHEMA}, tx_dt timestamp, from_party_id string, to_party_id string, day date"
COUNT_SCHEMA = "role string, party_id string, window_start timestamp, cnt bigint, day date"
PASSED_SCHEMA = "role string, party_id string, window_start timestamp, allowed bigint, day date"
BEGIN_SCHEMA = f"role string, party_id string, window_start timestamp, begin struct<{_ORDER_SCHEMA.replace(' ', ':').replace(',:', ', ')}>"
LOG_SCHEMA = (
    f"{_ORDER_SCHEMA}, tx_dt timestamp, from_party_id string, to_party_id string, "
    "unknown boolean, listed string, denied boolean, reason string, tx_date date"
)


def breaching_count(last_cnt: Column, max_cnt: Column, max_limit: Column, chg_limit: Column) -> Column:
    """The smallest count of a day that passes a limit."""
    one = F.lit(1).cast("bigint")
    volume = F.when(max_cnt > max_limit, one).otherwise(F.greatest(max_limit + 1, one))
    # The product may be rounded either way, so the rule itself decides near it.
    near = F.greatest(F.floor(last_cnt * chg_limit), one)
    growth = F.when(acceleration_breach(near, last_cnt, chg_limit), near).when(acceleration_breach(near + 1, last_cnt, chg_limit), near + 1).otherwise(near + 2)
    return F.when(last_cnt > 0, F.least(volume, growth)).otherwise(volume)


def breaching_counts(history: DataFrame, stored: DataFrame) -> DataFrame:
    """(role, party_id, since, breach): the count that passes a limit, from each change
    of state on; 0 for blacklisted parties."""
    start = F.lit(datetime(1, 1, 1)).cast("timestamp")
    state = ["last_cnt", "max_cnt", "max_limit", "chg_limit"]
    # A frozen step leaves the state as it was.
    changes = history.where(F.col("step") != FROZEN)
    rows = changes.select(*KEY, plus_days(F.col("window_start"), 1).alias("since"), *state, "blacklisted").unionByName(
        stored.select(*KEY, start.alias("since"), *state, "blacklisted")
    )
    breach = F.when(F.col("blacklisted"), F.lit(0).cast("bigint")).otherwise(breaching_count(*map(F.col, state)))
    return rows.select(*KEY, "since", breach.alias("breach"))


def _sides(messages: DataFrame) -> DataFrame:
    """Each message as one row of its sender's day and one of its receiver's."""
    sides = F.array(*[F.struct(F.lit(role).alias("role"), F.col(side).alias("party_id")) for role, side in ((SENDER, "from_party_id"), (RECEIVER, "to_party_id"))])
    return messages.select("day", *ORDER, utc_day(F.col("tx_dt")).alias("window_start"), F.inline(sides))


def _sum_days(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day", *DAY).agg(F.sum("cnt").alias("cnt"))


def _busy_days(counts: DataFrame, exported: DataFrame) -> DataFrame:
    """Adds ``before``, the exported payments of each party's day. The first payment of
    a day never passes a limit, so days without another are left out; most have none."""
    before = exported.select(*DAY, F.col("cnt").alias("before"))
    return counts.join(before, [*DAY], "left").withColumn("before", F.coalesce("before", F.lit(0))).where("cnt + before > 1")


def _passed(days: DataFrame, breaches: DataFrame, default_limit: int) -> DataFrame:
    """(role, party_id, window_start, allowed, day): those of the ``_busy_days`` on which
    a party is in more messages than it may be in before it has passed a limit; days of
    blacklisted ones are left out."""
    asked = days.select(*KEY, F.col("window_start").alias("since"), F.lit(None).cast("bigint").alias("breach"), "cnt", "before")
    none = F.lit(None).cast("bigint")
    states = breaches.join(days, [*KEY], "left_semi").select(*KEY, "since", "breach", none.alias("cnt"), none.alias("before"))
    # At the same moment, the state (without a count) comes before the day.
    so_far = Window.partitionBy(*KEY).orderBy("since", F.col("cnt").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    breach = F.coalesce(F.last("breach", ignorenulls=True).over(so_far), F.lit(default_limit + 1).cast("bigint"))
    in_force = states.unionByName(asked).withColumn("breach", breach).where("cnt is not null and breach > 0")
    allowed = F.greatest(F.col("breach") - F.col("before"), F.lit(0)).cast("bigint")
    return in_force.select(*KEY, F.col("since").alias("window_start"), "cnt", allowed.alias("allowed")).where("cnt > allowed").select(
        *DAY, "allowed", utc_date(F.col("window_start")).alias("day")
    )


def _latest_begin(begins: DataFrame) -> DataFrame:
    return begins.groupBy(*DAY).agg(F.max_by("begin", "batch_id").alias("begin"))


def _decide(rows: DataFrame, begins: DataFrame) -> DataFrame:
    """Sets denied and reason from the lists and from where the denials of each day begin."""
    out, columns = rows.withColumn("_day", utc_day(F.col("tx_dt"))), [c for c in rows.columns if c not in ("denied", "reason")]
    for side, role in (("from", SENDER), ("to", RECEIVER)):
        begin = begins.where(F.col("role") == role).select(
            F.col("party_id").alias(f"{side}_party_id"), F.col("window_start").alias("_day"), F.col("begin").alias(f"_{side}")
        )
        out = out.join(begin, [f"{side}_party_id", "_day"], "left")
    sender, receiver = (
        F.col("listed").isin(REASON_BOTH, reason) | F.coalesce(F.struct(*ORDER) >= F.col(side), F.lit(False))
        for side, reason in (("_from", REASON_FROM), ("_to", REASON_TO))
    )
    return out.select(*columns, (sender | receiver).alias("denied"), decision_reason(sender, receiver).alias("reason"))


def screen_batch(
    batch: DataFrame, batch_id: int, screen: Callable[[DataFrame], DataFrame], breaches: Callable[[], DataFrame],
    exported: DataFrame, out_dir: str, default_limit: int = DEFAULT_LIMITS.max_limit,
) -> None:
    """Decide and log one micro-batch.

    screen: adds denied, unknown and reason by the committed lists. breaches: gives the
    committed ``breaching_counts``. exported: (role, party_id, window_start, cnt), the
    payments of export files, which come before all messages of their day."""
    spark = batch.sparkSession
    messages = parse.parse_messages(batch, extra=("publish_ts",)).select(*ORDER, "tx_dt", "from_party_id", "to_party_id")
    dated = messages.withColumn("day", utc_date(F.col("tx_dt")))
    # The day is a partition column, so only the folders of touched days are read.
    store_batch(dated, f"{out_dir}/arrivals", batch_id, ARRIVAL_SCHEMA, lambda rows: rows, ["day"])
    arrived = read_written(spark, batch_path(f"{out_dir}/arrivals/tier=0", batch_id), ARRIVAL_SCHEMA)
    counted = _sides(arrived).groupBy("day", *DAY).agg(F.count(F.lit(1)).alias("cnt"))
    store_batch(counted, f"{out_dir}/counts", batch_id, COUNT_SCHEMA, _sum_days, ["day"])

    new = read_written(spark, batch_path(f"{out_dir}/counts/tier=0", batch_id), COUNT_SCHEMA)
    so_far = new
    if batch_id > 0:
        earlier = read_tiers(spark, f"{out_dir}/counts", COUNT_SCHEMA, batch_id - 1).drop("batch_id")
        so_far = _sum_days(earlier.join(new, ["day", *DAY], "left_semi").unionByName(new))
    busy = _busy_days(so_far, exported).persist()
    try:
        # Stored first, so that Spark knows how few they are and leaves all other payments where they are.
        write_batch_once(_passed(busy, breaches(), default_limit), f"{out_dir}/passed", batch_id)
    finally:
        busy.unpersist()
    passed = read_written(spark, batch_path(f"{out_dir}/passed", batch_id), PASSED_SCHEMA)
    touched = _sides(read_tiers(spark, f"{out_dir}/arrivals", ARRIVAL_SCHEMA, batch_id)).join(passed, ["day", *DAY])
    numbered = touched.withColumn("n", F.row_number().over(Window.partitionBy(*DAY).orderBy(*ORDER)))
    begins = numbered.where(F.col("n") == F.col("allowed") + 1).select(*DAY, F.struct(*ORDER).alias("begin"))
    store_batch(begins, f"{out_dir}/begins", batch_id, BEGIN_SCHEMA, _latest_begin)

    begun = read_written(spark, batch_path(f"{out_dir}/begins/tier=0", batch_id), BEGIN_SCHEMA)
    listed = screen(arrived.drop("day")).withColumnRenamed("reason", "listed").drop("denied")
    write_batch_once(_decide(listed, begun).withColumn("tx_date", utc_date(F.col("tx_dt"))), f"{out_dir}/log", batch_id, ["tx_date"])


def current_decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every logged payment with its decision, corrected for payments that came later.
    ``early`` marks those that the lists alone would have let through."""
    begins = _latest_begin(read_tiers(spark, f"{out_dir}/begins", BEGIN_SCHEMA))
    decided = _decide(read_written(spark, f"{out_dir}/log", LOG_SCHEMA), begins)
    let_through = ~F.col("listed").isin(REASON_BOTH, REASON_FROM, REASON_TO)
    return decided.select(
        *parse.LOCATOR, "tx_dt", "from_party_id", "to_party_id", "denied", "unknown", "reason", (F.col("denied") & let_through).alias("early")
    )


def start_instant_screen(
    records: DataFrame, screen: Callable[[DataFrame], DataFrame], breaches: Callable[[], DataFrame], exported: DataFrame,
    out_dir: str, checkpoint_dir: str, trigger: dict | None = None,
) -> StreamingQuery:
    return (
        records.writeStream.foreachBatch(lambda df, n: screen_batch(df, n, screen, breaches, exported, out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger or {"processingTime": "2 seconds"})
        .start()
    )
