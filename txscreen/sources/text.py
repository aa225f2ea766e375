"""Export files as text lines, and topic messages as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_export_files(spark: SparkSession, path: str, pattern: str = "*.txt") -> DataFrame:
    """Export files as (file_name, line_no, line), line_no 1-based.

    Line numbers need a file's lines in order, so each file is read whole by
    one task (an export file holds one day of one node). Line ends are cut
    at LF only; a CR before it stays, as in the stored line table.
    """
    whole = spark.read.option("pathGlobFilter", pattern).text(path, wholetext=True)
    lines = whole.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.posexplode(F.split(F.col("value"), "\n", -1)).alias("idx", "line"),
        F.size(F.split(F.col("value"), "\n", -1)).alias("_n"),
    )
    # A final line end leaves one empty piece after it, which is not a line.
    return lines.where(~((F.col("idx") == F.col("_n") - 1) & (F.col("line") == ""))).select(
        "file_name", (F.col("idx") + 1).cast("bigint").alias("line_no"), "line"
    )


def write_messages_text(messages: DataFrame, path: str) -> None:
    """Write message values as a new text folder, one message per line."""
    messages.select("value").write.text(path)
