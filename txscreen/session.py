"""Where jobs write their tables.

Jobs that cut lineage or write intermediate tables use the shared folder the
cluster names in ``spark.checkpoint.dir``. It is read from the session, never
guessed, so that every executor sees the same storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/txscreen/{name}-{uuid.uuid4().hex}"


# Target bytes per shuffle partition and per input split.
PARTITION_BYTES = 128 * 1024 * 1024


def size_for_input(spark: SparkSession, input_bytes: int, cores: int | None = None) -> dict[str, str]:
    """Shuffle and scan settings for a job over ``input_bytes`` of Parquet.

    The shuffle partition count starts at one partition per 128 MB of input
    (at least two per core), adaptive execution merges small partitions and
    splits skewed ones at run time, and a hot key on either side of a join is
    split by the skew-join rule. Returns the settings applied.
    """
    cores = cores or spark.sparkContext.defaultParallelism
    wanted = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(max(2 * cores, input_bytes // PARTITION_BYTES)),
    }
    for key, value in wanted.items():
        spark.conf.set(key, value)
    return wanted


def _file_system(spark: SparkSession, path: str):
    """(file system, path object) of a path, whatever file system holds it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def rename_folder(spark: SparkSession, source: str, target: str) -> None:
    """Gives a finished folder its final name; the target must not exist."""
    fs, p = _file_system(spark, source)
    _, t = _file_system(spark, target)
    if fs.exists(t) or not fs.rename(p, t):
        raise RuntimeError(f"cannot rename {source} to {target}")


def read_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A table that a job wrote, with its declared schema. It is empty when the
    job had no rows to write, or nothing to write them for."""
    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, path):
        return empty
    # Spark adds partition columns that the schema leaves out.
    return spark.read.schema(schema).parquet(path).select(*empty.columns)


def new_attempt_id() -> str:
    """A fresh id that sorts by creation time: microseconds, then random."""
    import time

    return f"{time.time_ns() // 1000:017d}-{uuid.uuid4().hex[:8]}"
