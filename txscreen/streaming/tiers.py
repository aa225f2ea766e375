"""Results of micro-batches, merged in tiers.

A stream that stores something in every micro-batch leaves ever more folders, and a
job that reads them all gets slower with the stream's age. Here each FAN results are
merged into one of the next tier, as are each FAN of those. Everything up to a
micro-batch is then in fewer than FAN folders per tier, whose names follow from the
micro-batch's number, so nothing is listed. After a year of two-second batches there
are five tiers.

Layout: ``<root>/tier=<k>/batch_id=<n>``, where n is the last micro-batch merged.
Merged folders stay; the owner of the stream may delete those below a merged one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..session import path_exists
from .sinks import batch_path, write_batch_once

FAN = 64


def _tier(root: str, k: int) -> str:
    return f"{root}/tier={k}"


def parts(through: int, fan: int = FAN) -> list[tuple[int, int]]:
    """(tier, last micro-batch) of the folders that hold micro-batches 0 to ``through``."""
    found, start, k = [], 0, 0
    while fan ** (k + 1) <= through + 1:
        k += 1
    for tier in range(k, -1, -1):
        while start + fan**tier <= through + 1:
            start += fan**tier
            found.append((tier, start - 1))
    return found


def last_batch(spark: SparkSession, root: str) -> int:
    """The latest stored micro-batch, -1 without any. Numbers have no gaps, so it is
    found by halving."""
    low, high = -1, 0
    while path_exists(spark, batch_path(_tier(root, 0), high)):
        low, high = high, 2 * high + 1
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if path_exists(spark, batch_path(_tier(root, 0), middle)) else (low, middle)
    return low


def _read(spark: SparkSession, root: str, schema: str, folders: list[tuple[int, int]]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    paths = [batch_path(_tier(root, k), n) for k, n in folders]
    rows = spark.read.schema(f"{schema}, tier int, batch_id bigint").option("basePath", root).parquet(*paths)
    return rows.drop("tier")


def read_tiers(spark: SparkSession, root: str, schema: str, through: int | None = None, fan: int = FAN) -> DataFrame:
    """The results of all micro-batches up to ``through``, with batch_id: the
    micro-batch, or the last one of those merged."""
    return _read(spark, root, schema, parts(last_batch(spark, root) if through is None else through, fan))


def store_batch(
    df: DataFrame, root: str, batch_id: int, schema: str, merge: Callable[[DataFrame], DataFrame],
    partition_cols: list[str] | None = None, fan: int = FAN,
) -> None:
    """Stores one micro-batch's result once, then merges every tier that it fills.

    ``merge`` turns the rows of several results, with their batch_id, into those of one."""
    write_batch_once(df, _tier(root, 0), batch_id, partition_cols)
    k = 1
    while (batch_id + 1) % fan**k == 0:
        step = fan ** (k - 1)
        below = [(k - 1, n) for n in range(batch_id - (fan - 1) * step, batch_id + 1, step)]
        write_batch_once(merge(_read(df.sparkSession, root, schema, below)), _tier(root, k), batch_id, partition_cols)
        k += 1
