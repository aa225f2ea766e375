"""Micro-batch writes that are done exactly once.

Each micro-batch has its own folder ``<root>/batch_id=<id>``, which a reader of
``<root>`` sees as a partition column. Its files are first written to a fresh
folder under ``<root>/_staging``, which readers skip, and the finished folder is
then renamed. A crash at any moment leaves either no batch folder or a whole
one, so a replayed batch writes nothing or everything. Renaming a folder is one
step on local disks and HDFS; an object store needs a committer that makes it so.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ..session import path_exists, rename_folder


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch_once(df: DataFrame, root: str, batch_id: int, partition_cols: list[str] | None = None) -> bool:
    """Write one micro-batch's rows under its batch folder unless it is already
    there; returns whether it wrote."""
    path = batch_path(root, batch_id)
    if path_exists(df.sparkSession, path):
        return False
    staged = f"{root}/_staging/{uuid.uuid4().hex}"
    df.drop("batch_id").write.partitionBy(*partition_cols or []).parquet(staged)
    rename_folder(df.sparkSession, staged, path)
    return True
