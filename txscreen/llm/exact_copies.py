"""Finds texts that are equal but for their spacing, and keeps one of each.

Copies are combined in three steps, each of which compares whole contents: first
inside every input task, then by digest, then, for the few digests that hold a
large share of the corpus, over the salts that spread them. So a text that fills
a third of the corpus reaches no task more than once per input task and salt.

Afterwards every row finds its group by digest alone. That is exact, because the
steps above have shown that a digest stands for a single content. Should one ever
stand for several, its rows are grouped by their contents instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txscreen.session import new_run_dir
from txscreen.sources.tables import read_table

# A digest with more than one in HOT_SHARE rows is salted, so there are fewer than HOT_SHARE of them.
HOT_SHARE = 1000
SALTS = 64

_SPACES = " \t\n\x0b\f\r"


def _sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = _sha256
) -> DataFrame:
    """(id, keep_id, group_size, kept, digest) for every row.

    Texts are equal if they are identical without spaces, tabs and line ends; null
    counts as empty. Of equal texts the row with the longest text stays, then the one
    with the smallest id; rows without an id come last. ids should tell the rows
    apart: rows that share id and text are kept or dropped together."""
    spark = docs.sparkSession
    out = new_run_dir(spark, "exact-copies")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.struct((-F.length(text)).alias("shorter"), F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id")).alias("best"),
        F.translate(text, _SPACES, "").alias("content"),
    ).withColumn("digest", digest(F.col("content")))
    marks = stored(rows.select("digest", F.col("best.id").alias("id")), "marks")
    limit = marks.count() / HOT_SHARE
    hot = marks.groupBy("digest").count().where(F.col("count") > limit).select("digest", F.lit(True).alias("hot"))
    hot = F.broadcast(stored(hot, "hot"))

    combined = [F.min("best").alias("best"), F.sum("n").alias("n")]
    salt = F.when(F.col("hot"), F.spark_partition_id() % SALTS).alias("salt")
    merged = (
        rows.join(hot, "digest", "left")
        .select("digest", salt, "content", "best", F.lit(1).cast("long").alias("n"))
        .groupBy("digest", "salt", "content")
        .agg(*combined)
    )
    # Only salted groups still have to be compared, so only they keep their content.
    parts = stored(merged.withColumn("content", F.when(F.col("salt").isNotNull(), F.col("content"))), "parts")
    salted = parts.where("salt is not null").groupBy("digest", "content").agg(*combined)
    groups = parts.where("salt is null").select("digest", "best", "n").unionByName(salted.select("digest", "best", "n"))

    # Each row of a hot digest asks one of SALTS copies of its group.
    copies = F.when(F.col("hot"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    targets = groups.join(hot, "digest", "left").select("digest", "best", "n", F.explode(copies).alias("salt"))
    pick = F.when(F.col("hot"), F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")).otherwise(0)
    asking = marks.join(hot, "digest", "left").select("digest", "id", pick.alias("salt"))
    result = ["id", F.col("best.id").alias("keep_id"), F.col("n").alias("group_size"), F.col("id").eqNullSafe(F.col("best.id")).alias("kept"), "digest"]

    clashes = groups.groupBy("digest").count().where("count > 1").select("digest")
    if clashes.isEmpty():
        return asking.join(targets, ["digest", "salt"]).select(*result)
    clashes = stored(clashes, "clashes")
    mixed = rows.join(clashes, "digest", "left_semi")
    by_content = mixed.select("content", "best", F.lit(1).cast("long").alias("n")).groupBy("content").agg(*combined)
    exact = mixed.select("digest", "content", F.col("best.id").alias("id")).join(by_content, "content")
    plain = asking.join(clashes, "digest", "left_anti").join(targets, ["digest", "salt"])
    return plain.select(*result).unionByName(exact.select(*result))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, with its columns as they were.

    The rows are stored with a key of their own first, so repeated and missing ids
    lose no text and leave no copy."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "keyed-documents")
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("place"))
    docs.select(F.struct("*").alias("row"), key.alias("key"), F.col(text_col).alias("text")).write.parquet(path)
    keyed = spark.read.parquet(path)
    kept = copy_groups(keyed, "key", "text").where("kept").select("id.place")
    return keyed.select("row", "key.place").join(kept, "place", "left_semi").select("row.*")


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which equal document stays and how many there are."""
    groups = copy_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return groups.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )
