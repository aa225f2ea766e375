"""Prepares a corpus for training: filters, deduplicates, cleans and packs it.

Each stage is a function (spark, docs, data_dir) -> DataFrame. The result of a
stage is stored, and the next stage reads it from there, so a lost executor
never repeats more than one stage. All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscreen.llm import decontamination, near_duplicates, packing, pii, quality
from txscreen.session import new_run_dir
from txscreen.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that a quality rule rejects."""
    return quality.keep_good(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.keep_first(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def personal_data_masking(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by its kind; n_chars follows the new text."""
    masked = pii.mask_documents(docs)
    return masked.withColumn("n_chars", F.length("text").cast(masked.schema["n_chars"].dataType))


def length_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turns the documents into token sequences in batches of similar length."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data masking", personal_data_masking),
    ("length packing", length_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, start=1):
        path = new_run_dir(spark, f"stage-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
