"""The party directory: one current name per party id, and keyed upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def party_directory(activity: DataFrame) -> DataFrame:
    """One row per party_id with the name of its latest appearance.

    Ties on tx_dt go to the greatest name in code-point order. Appearances are
    first reduced to one row per party and name, map-side, so a hot party costs
    no more than its spellings.
    """
    names = activity.groupBy("party_id", "party_name").agg(F.max("tx_dt").alias("tx_dt"))
    return names.groupBy("party_id").agg(
        F.max(F.struct("tx_dt", "party_name")).alias("_latest")
    ).select("party_id", F.col("_latest.party_name").alias("party_name"))


def upsert(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` replace rows of ``old`` with the same keys; the other
    rows of ``old`` stay."""
    return old.join(new.select(*keys), keys, "left_anti").unionByName(new)
