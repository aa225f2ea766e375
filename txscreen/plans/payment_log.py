"""The transaction log that streams and file loads share, and the job that merges
its small files.

Layout under the log's folder:

* ``stream/batch_id=<n>/``   rows of one micro-batch (see :mod:`txscreen.streaming.sinks`);
* ``files/attempt=<id>/``    rows of one file load (see :func:`txscreen.plans.jobs.load_files`);
* ``merged/run=<id>/``       rows of the days that one merge rewrote;
* ``merges/``                one row per merge and day, written last: what the merge has taken in.

A merge adds files and never changes or removes any, so it can stop anywhere.
Until its row is in ``merges`` readers use the small files, from then on the merged
ones. Micro-batches and loads keep their own folders, by which a replayed batch is
recognised, and merged rows keep their load, so a later reload replaces them too.
The owner of the log may delete folders that a merge has taken in.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_attempt_id, new_run_dir, read_written
from ..sources.tables import MESSAGES, table_path
from ..streaming import ingest, source
from .inputs import Inputs
from .jobs import LOADS_SCHEMA, LOG_COLUMNS, latest_loads, load_files, recorded_loads
from .streams import AVAILABLE_NOW, wait_for

STORED_SCHEMA = f"{ingest.LOG_SCHEMA}, {LOADS_SCHEMA}"
MERGES_SCHEMA = "tx_date date, run string, last_batch bigint, attempts array<string>"
SIZES_SCHEMA = "tx_date date, payments bigint, files bigint"

# A day with fewer payments than this is merged into one file.
PAYMENTS_PER_FILE = 1_000_000


@dataclass
class LogParts:
    """The stored rows readers use, each with its data file: ``merged`` ones, and
    ``new`` ones that no merge has taken in."""

    new: DataFrame
    merged: DataFrame
    loads: DataFrame
    last_batch: int
    attempts: list[str]

    def rows(self) -> DataFrame:
        """The log: of every loaded file only the latest load."""
        replaced = self.loads.join(latest_loads(self.loads), ["load", "attempt"], "left_anti")
        return self.merged.unionByName(self.new).join(replaced, ["load", "attempt"], "left_anti")


def log_parts(spark: SparkSession, log_dir: str) -> LogParts:
    """Finds the live parts of the log. The driver holds one path per merged day
    and one id per file load, as it does for any partitioned table."""
    merges = read_written(spark, f"{log_dir}/merges", MERGES_SCHEMA)
    done = merges.agg(F.max("last_batch").alias("batch"), F.flatten(F.collect_set("attempts")).alias("attempts")).first()
    last_batch = -1 if done["batch"] is None else done["batch"]
    days = merges.groupBy("tx_date").agg(F.max("run").alias("run")).collect()

    def stored(df: DataFrame) -> DataFrame:
        return df.withColumn("data_file", F.input_file_name())

    no_load = [F.lit(None).cast("string").alias(c) for c in ("load", "attempt")]
    batches = read_written(spark, f"{log_dir}/stream", f"{ingest.LOG_SCHEMA}, batch_id bigint")
    loads = recorded_loads(spark, f"{log_dir}/files")
    finished = [r["attempt"] for r in loads.select("attempt").distinct().collect()]
    open_loads = sorted(set(finished) - set(done["attempts"]))
    loaded = read_written(spark, f"{log_dir}/files", STORED_SCHEMA).where(F.col("attempt").isin(open_loads))
    new = stored(batches.where(F.col("batch_id") > last_batch).select("*", *no_load)).unionByName(
        stored(loaded.withColumn("batch_id", F.lit(None).cast("bigint")))
    )
    if days:
        root = f"{log_dir}/merged"
        paths = [f"{root}/run={d['run']}/tx_date={d['tx_date']}" for d in days]
        merged = spark.read.schema(STORED_SCHEMA).option("basePath", root).parquet(*paths).drop("run")
    else:
        merged = spark.createDataFrame([], STORED_SCHEMA)
    merged = stored(merged).withColumn("batch_id", F.lit(None).cast("bigint"))
    return LogParts(new, merged, loads, last_batch, finished)


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every payment in the log, merged or not."""
    return log_parts(spark, log_dir).rows().select(*LOG_COLUMNS)


def log_sizes(rows: DataFrame) -> DataFrame:
    """Payments and data files per day. Files are reduced to one row each first."""
    files = rows.groupBy("tx_date", "data_file").agg(F.count(F.lit(1)).alias("n"))
    return files.groupBy("tx_date").agg(F.sum("n").alias("payments"), F.count(F.lit(1)).alias("files"))


def merge_log(spark: SparkSession, log_dir: str, payments_per_file: int = PAYMENTS_PER_FILE, commit: bool = True) -> str | None:
    """Merges the files of every day that has new ones; returns the run id, or
    None when there is nothing to merge. ``commit=False`` stops before the record
    of the merge, as a crash would.

    A day's payments are spread evenly over its new files, so a day that holds most
    of the log is written by as many tasks as it needs files.
    """
    parts = log_parts(spark, log_dir)
    run = new_attempt_id()
    plan = f"{log_dir}/merge_plans/{run}"
    rows = parts.rows()
    touched = parts.new.groupBy("tx_date").agg(F.max("batch_id").alias("last_batch"))
    log_sizes(rows).join(touched, "tx_date").write.parquet(plan)
    days = read_written(spark, plan, f"{SIZES_SCHEMA}, last_batch bigint")
    if days.isEmpty():
        return None
    wanted = F.least("files", F.ceil(F.col("payments") / payments_per_file))
    spread = F.pmod(F.xxhash64("tx_id"), F.col("wanted"))
    (
        rows.select(*LOG_COLUMNS, "load", "attempt")
        .join(days.select("tx_date", wanted.alias("wanted")), "tx_date")
        .repartition("tx_date", spread)
        .drop("wanted")
        .write.partitionBy("tx_date")
        .parquet(f"{log_dir}/merged/run={run}")
    )
    if commit:
        attempts = F.array(*map(F.lit, parts.attempts)).cast("array<string>")
        last = F.coalesce("last_batch", F.lit(parts.last_batch))
        days.select("tx_date", F.lit(run).alias("run"), last.cast("bigint").alias("last_batch"), attempts.alias("attempts")).coalesce(
            1
        ).write.mode("append").parquet(f"{log_dir}/merges")
    return run


def fill_log(spark: SparkSession, data_dir: str, log_dir: str) -> None:
    """Loads the export files and streams the topic's records into the log."""
    load_files(Inputs(spark, data_dir).files, f"{log_dir}/files", f"{log_dir}/quarantine/files")
    records = source.read_record_table(spark, table_path(data_dir, MESSAGES))
    wait_for(
        ingest.start_ingest(
            records, f"{log_dir}/stream", f"{log_dir}/quarantine/messages", f"{log_dir}/checkpoint", AVAILABLE_NOW
        )
    )


def compact_log(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Merges the small files that the streams and loads left in the log: per day,
    its payments and its number of data files before and after."""
    log_dir = log_dir or new_run_dir(spark, "compact_log")
    fill_log(spark, data_dir, log_dir)
    report = f"{log_dir}/reports/{new_attempt_id()}"
    log_sizes(log_parts(spark, log_dir).rows()).write.parquet(report)
    merge_log(spark, log_dir)
    before = read_written(spark, report, SIZES_SCHEMA).withColumnRenamed("files", "files_before")
    after = log_sizes(log_parts(spark, log_dir).rows()).select("tx_date", F.col("files").alias("files_after"))
    return before.join(after, "tx_date").select("tx_date", "payments", "files_before", "files_after")
