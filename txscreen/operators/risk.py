"""How likely a party is to be blacklisted in its next active window.

A random forest learns the share of parties that were blacklisted next among
parties with a similar past. Its trees are fitted on the cluster, on every
example, and averaging the shares of their leaves gives a probability.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import SENDER
from .stats import KEY

FEATURES = ["is_sender", "cnt", "mean_cnt", "max_cnt", "windows", "idle_days", "growth_room", "volume_room", "growth"]


def with_past(history: DataFrame) -> DataFrame:
    """The unflagged rows of a stats history with FEATURES, which look at the
    party's windows up to the row's own, and with its next window: next_start and
    next_flag, null where there is none."""
    party = Window.partitionBy(*KEY).orderBy("window_start")
    past = party.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.lag("window_start").over(party)
    mean = F.avg("cnt").over(past)
    # How far the usual and the highest count lie from the counts that break a rule.
    to_grow = F.col("chg_limit") * F.greatest(F.col("cnt"), F.lit(1))
    rows = history.select(
        *KEY,
        "window_start",
        "blacklisted",
        (F.col("role") == SENDER).cast("double").alias("is_sender"),
        F.col("cnt").cast("double").alias("cnt"),
        mean.alias("mean_cnt"),
        F.col("max_cnt").cast("double").alias("max_cnt"),
        F.count(F.lit(1)).over(past).cast("double").alias("windows"),
        F.coalesce((F.unix_seconds("window_start") - F.unix_seconds(before)) / 86400, F.lit(-1.0)).alias("idle_days"),
        (mean / to_grow).alias("growth_room"),
        (F.col("max_cnt") / F.greatest(F.col("max_limit"), F.lit(1))).alias("volume_room"),
        F.coalesce(F.try_divide(F.col("cnt"), F.col("prev_cnt")), F.lit(1.0)).cast("double").alias("growth"),
        F.lead("window_start").over(party).alias("next_start"),
        F.lead("blacklisted").over(party).alias("next_flag"),
    )
    return rows.where(~F.col("blacklisted")).drop("blacklisted")


def learn(rows: DataFrame, until: datetime, trees: int = 40, depth: int = 7, min_leaf: int = 20) -> PipelineModel | None:
    """Fits the model on every row of :func:`with_past` whose next window starts
    before ``until``; None when there is no such row."""
    examples = rows.where(F.col("next_start") < F.lit(until)).withColumn("label", F.col("next_flag").cast("double"))
    if examples.isEmpty():
        return None
    forest = RandomForestRegressor(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=min_leaf, seed=1, predictionCol="risk"
    )
    features = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return PipelineModel([features, forest.fit(features.transform(examples))])


def score(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """(role, party_id, window_start, risk); risk is null without a model."""
    scored = model.transform(rows) if model else rows.withColumn("risk", F.lit(None).cast("double"))
    return scored.select(*KEY, "window_start", "risk")
