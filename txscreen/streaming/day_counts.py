"""Daily counts and volume alerts kept by the stream.

Topic partitions lag behind each other, so a micro-batch may bring rows older
than those of earlier ones. Nothing is therefore ever closed for good: each
micro-batch stores what its own rows add, once, under its batch id, and the
result is the sum over all batches. A day shows once the topic has passed its
end, and a late partition corrects it. Old results are merged in tiers, so a
micro-batch costs the same however long the stream has run.

The rows of a party are counted with partial aggregates and ranked with a group
limit before the shuffle, so a hot party is not held in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import DEFAULT_LIMITS
from ..functions.fields import plus_seconds, utc_date, utc_day
from ..operators import parse
from ..session import read_written
from .sinks import batch_path, write_batch_once
from .tiers import read_tiers, store_batch

# A day closes this long after its end.
CLOSE_DELAY = 3600

DAY = ("role", "party_id", "window_start")
ARRIVAL = ("publish_ts", "part_no", "msg_offset")
_DAY_SCHEMA = "role string, party_id string, window_start timestamp"
COUNT_SCHEMA = f"{_DAY_SCHEMA}, cnt bigint"
CLOCK_SCHEMA = "latest timestamp"
EARLIEST_SCHEMA = f"{_DAY_SCHEMA}, max_limit bigint, publish_ts timestamp, part_no int, msg_offset bigint, day date"
ALERT_SCHEMA = f"{_DAY_SCHEMA}, alert_ts timestamp, part_no int, msg_offset bigint"


def appearances(records: DataFrame) -> DataFrame:
    """Valid records as sender and receiver rows with the UTC day of tx_dt."""
    c = parse.classify_messages(parse.prepare_messages(records, dedupe=False))
    return c.where(F.col("error").isNull()).select(
        "part_no",
        F.col("position").alias("msg_offset"),
        "publish_ts",
        utc_day(F.col("tx_dt")).alias("window_start"),
        F.inline(
            F.array(
                F.struct(F.lit("sender").alias("role"), F.col("from_party_id").alias("party_id")),
                F.struct(F.lit("receiver").alias("role"), F.col("to_party_id").alias("party_id")),
            )
        ),
    )


def _close(day_start: Column, delay: int = CLOSE_DELAY) -> Column:
    return plus_seconds(day_start, 86400 + delay)


def _sum_days(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*DAY).agg(F.sum("cnt").alias("cnt"))


def _latest(clock: DataFrame) -> DataFrame:
    return clock.agg(F.max("latest").alias("latest"))


def count_days(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Store one micro-batch's counts per role, party and day, and its latest
    publish time. Rows published after their day closed are left out."""
    in_time = appearances(batch).where(F.col("publish_ts") < _close(F.col("window_start")))
    store_batch(in_time.groupBy(*DAY).agg(F.count(F.lit(1)).alias("cnt")), f"{out_dir}/counts", batch_id, COUNT_SCHEMA, _sum_days)
    store_batch(_latest(batch.select(F.col("publish_ts").alias("latest"))), f"{out_dir}/clock", batch_id, CLOCK_SCHEMA, _latest)


def closed_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """(role, party_id, window_start, cnt) of every day the topic has passed."""
    clock = _latest(read_tiers(spark, f"{out_dir}/clock", CLOCK_SCHEMA)).first()[0]
    counts = read_tiers(spark, f"{out_dir}/counts", COUNT_SCHEMA)
    return _sum_days(counts.where(_close(F.col("window_start")) <= F.lit(clock).cast("timestamp")))


def _crossing_rows(rows: DataFrame) -> DataFrame:
    """The row of each role, party and day that makes the count exceed the limit."""
    w = Window.partitionBy(*DAY).orderBy(*ARRIVAL)
    return rows.withColumn("n", F.row_number().over(w)).where(F.col("n") == F.col("max_limit") + 1).drop("n")


def _earliest(rows: DataFrame) -> DataFrame:
    """Of each party's day the first rows, up to the one that passes the limit."""
    w = Window.partitionBy(*DAY).orderBy(*ARRIVAL)
    return rows.withColumn("n", F.row_number().over(w)).where(F.col("n") <= F.col("max_limit") + 1).drop("n")


def _latest_alerts(alerts: DataFrame) -> DataFrame:
    """One alert per role, party and day, as the latest micro-batch has it."""
    latest = F.max_by(F.struct("alert_ts", "part_no", "msg_offset"), "batch_id").alias("alert")
    return alerts.groupBy(*DAY).agg(latest).select(*DAY, "alert.*")


def raise_alerts(batch: DataFrame, batch_id: int, stored: DataFrame, out_dir: str, default_limit: int = DEFAULT_LIMITS.max_limit) -> None:
    """Store the rows of one micro-batch that could pass a limit, then the
    alerts of the parties and days it touched.

    Of each party's day only the first limit + 1 rows matter, in each batch as
    over all of them. An alert that earlier rows of a lagging partition change
    is written again under the new batch id, and readers take the latest."""
    limits = stored.select("role", "party_id", F.col("max_limit").cast("bigint").alias("max_limit"))
    rows = appearances(batch).join(limits, ["role", "party_id"], "left").withColumns(
        {"max_limit": F.coalesce("max_limit", F.lit(default_limit).cast("bigint")), "day": utc_date(F.col("window_start"))}
    )
    write_batch_once(_earliest(rows), f"{out_dir}/new", batch_id, ["day"])
    new = read_written(batch.sparkSession, batch_path(f"{out_dir}/new", batch_id), EARLIEST_SCHEMA)
    store_batch(new, f"{out_dir}/earliest", batch_id, EARLIEST_SCHEMA, _earliest, ["day"])

    # The day is a partition column, so only the folders of touched days are read.
    kept = read_tiers(batch.sparkSession, f"{out_dir}/earliest", EARLIEST_SCHEMA, batch_id)
    candidates = kept.join(new.select("day", *DAY).distinct(), ["day", *DAY], "left_semi")
    alerts = _crossing_rows(candidates).select(*DAY, F.col("publish_ts").alias("alert_ts"), "part_no", "msg_offset")
    store_batch(alerts, f"{out_dir}/alerts", batch_id, ALERT_SCHEMA, _latest_alerts)


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One alert per role, party and day."""
    return _latest_alerts(read_tiers(spark, f"{out_dir}/alerts", ALERT_SCHEMA))


def _start(records: DataFrame, run, checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    trigger = trigger or {"processingTime": "2 seconds"}
    return records.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()


def start_day_counts(records: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    return _start(records, lambda df, k: count_days(df, k, out_dir), checkpoint_dir, trigger)


def start_volume_alerts(
    records: DataFrame,
    stored: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    default_limit: int = DEFAULT_LIMITS.max_limit,
) -> StreamingQuery:
    return _start(records, lambda df, k: raise_alerts(df, k, stored, out_dir, default_limit), checkpoint_dir, trigger)
