"""Stream readers of topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import is_folder

# Declared schema of a topic record, as stored or as mapped from Kafka.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("part_no", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("publish_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def read_record_files(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Topic records stored as Parquet files in ``folder``, as a stream.

    A file stream needs a folder; ``pattern`` picks the record files in it.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_record_table(spark: SparkSession, table: str) -> DataFrame:
    """The topic records of a stored table as a stream, whether the table is one
    Parquet file or a folder of them."""
    if is_folder(spark, table):
        return read_record_files(spark, table)
    folder, _, name = table.rpartition("/")
    return read_record_files(spark, folder, name)


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """The payment topic from Kafka, mapped to the record schema.

    Needs the Kafka connector on the classpath; offsets and progress are kept
    in the query's checkpoint, so a restart resumes where it stopped.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("topic"),
        F.col("partition").alias("part_no"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("publish_ts"),
        F.col("value"),
    )
