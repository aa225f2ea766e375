"""Daily volume limits learned from what is usual for each party.

Most parties have too few active days to show what one day in a hundred looks like.
A party's own days therefore only set its level, and how far unusual days lie above
the level is learned from all parties of a similar level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .stats import KEY

# The share of its active days on which a party should exceed its limit.
EXCEEDED_SHARE = 0.01
# The average day of all parties counts as this many days of each party.
COMMON_DAYS = 2


def _level(total: Column, days: Column) -> Column:
    """Usual count of an active day, drawn towards that of all parties."""
    return (total + COMMON_DAYS * F.col("common")) / (days + COMMON_DAYS)


def suggested_limits(daily: DataFrame, exceeded_share: float = EXCEEDED_SHARE) -> DataFrame:
    """(role, party_id, max_limit) for every party in ``daily``.

    daily: (role, party_id, cnt), one row per active day. Each day is compared with the
    level that the party's other days give, as later days will be. Levels are grouped by
    powers of two, so there are at most 64 groups, whatever the number of parties.
    """
    parties = daily.groupBy(*KEY).agg(F.sum("cnt").alias("total"), F.count(F.lit(1)).alias("days"))
    common = daily.agg(F.avg("cnt").alias("common"))
    own = Window.partitionBy(*KEY)
    others = daily.select(
        "cnt",
        (F.sum("cnt").over(own) - F.col("cnt")).alias("total"),
        (F.count(F.lit(1)).over(own) - 1).alias("days"),
    )
    excess = F.percentile_approx(F.col("cnt") / F.col("level"), F.lit(1 - exceeded_share), F.lit(10_000))
    group = F.floor(F.log2("level"))
    compared = others.join(F.broadcast(common)).select("cnt", _level(F.col("total"), F.col("days")).alias("level"))
    # The row without a group holds what is usual at any level.
    learned = compared.select("*", group.alias("near")).rollup("near").agg(excess.alias("excess"))
    levels = parties.join(F.broadcast(common)).select(*KEY, _level(F.col("total"), F.col("days")).alias("level"))
    at_any = learned.where("near is null").select(F.col("excess").alias("any_excess"))
    limit = F.round(F.col("level") * F.coalesce("excess", "any_excess")).cast("bigint")
    return (
        levels.withColumn("near", group)
        .join(F.broadcast(learned.where("near is not null")), "near", "left")
        .join(F.broadcast(at_any))
        .select(*KEY, F.greatest(limit, F.lit(1).cast("bigint")).alias("max_limit"))
    )
