"""A Merkle manifest of a dataset: proves which rows it held, row by row.

Every row is a leaf. The leaves of a group, in order, are hashed in runs of
sixteen, the results again, and so on up to the group's subroot; the subroots form
the top tree in the same way. A row's proof lists the digests beside its path, from
which anyone can recompute the root without the other rows.

A node is labelled with the interval of leaf ranks that it covers. A node's parent
is the node one level up whose interval contains its own, found by joining on the
interval's place at that level, and its siblings are what is left of the parent's
interval without its own. Every join meets at most sixteen nodes per parent, so no
key is hot, however many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txscreen.session import new_run_dir
from txscreen.sources.tables import read_table

RUN = 16


def encoded(value: Column) -> Column:
    """A value as text that cannot run into its neighbour: byte count, colon,
    value; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    return F.sha2(F.concat(*map(encoded, values)), 256)


def _text_of(code: Column) -> Column:
    """The text that :func:`encoded` was given."""
    return F.when(code != "-", F.substring(code, F.instr(code, ":") + 1, F.length(code)))


def _ranked(leaves: DataFrame, order: str, path: str) -> DataFrame:
    """Adds to every leaf its rank in its tree, as an interval, and the tree's size.

    leaves: (tree, digest, row). They are stored in ranges of (tree, order). A rank is
    the place within the range plus the tree's leaves in earlier ranges, so a tree
    with most of the rows is numbered by many tasks."""
    spark = leaves.sparkSession
    spread = leaves.repartitionByRange("tree", order, "digest").withColumn("range", F.spark_partition_id())
    spread.write.parquet(path)
    stored = spark.read.schema(spread.schema).parquet(path)
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per tree and range that it lies in.
    sizes = stored.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("n")).select(
        "tree", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(tree).alias("size")
    )
    place = F.row_number().over(Window.partitionBy("tree", "range").orderBy(order, "digest"))
    rank = F.col("before") + F.col("place") - 1
    return stored.withColumn("place", place).join(sizes, ["tree", "range"]).select(
        "tree", "size", rank.alias("lo"), (rank + 1).alias("hi"), "digest", "row"
    )


def _is_top() -> Column:
    return F.col("hi") - F.col("lo") == F.col("size")


def _grow(leaves: DataFrame, path: str) -> list[DataFrame]:
    """The stored nodes of each level: leaves first, then every node with its children."""
    spark = leaves.sparkSession
    leaves.write.parquet(f"{path}/level-0")
    levels = [spark.read.schema(leaves.schema).parquet(f"{path}/level-0")]
    largest = levels[0].agg(F.max("size")).first()[0] or 1
    width = 1
    while width < largest:
        width *= RUN
        child = F.struct("lo", "hi", "digest", *(["row"] if len(levels) == 1 else []))
        above = (
            levels[-1].where(~_is_top())
            .groupBy("tree", "size", F.expr(f"lo div {width}").alias("place"))
            .agg(F.sort_array(F.collect_list(child)).alias("children"))
            .select(
                "tree", "size", F.array_min("children.lo").alias("lo"), F.array_max("children.hi").alias("hi"),
                F.sha2(F.array_join("children.digest", ""), 256).alias("digest"), "children",
            )
        )
        above.write.parquet(f"{path}/level-{len(levels)}")
        levels.append(spark.read.schema(above.schema).parquet(f"{path}/level-{len(levels)}"))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """(tree, subroot) of every tree."""
    tops = [nodes.where(_is_top()).select("tree", F.col("digest").alias("subroot")) for nodes in levels]
    found = tops[0]
    for more in tops[1:]:
        found = found.unionByName(more)
    return found


def _siblings(children: Column, lo: Column, hi: Column) -> Column:
    """The digests on both sides of one child."""

    def side(wanted) -> Column:
        return F.array_join(F.transform(F.filter(children, wanted), lambda c: c["digest"]), "")

    return F.struct(side(lambda c: c["hi"] <= lo).alias("left"), side(lambda c: c["lo"] >= hi).alias("right"))


def _leaf_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """(subroot, digest, row, path) of every leaf.

    above: (tree, subroot, path), the path of each tree's top. Going down, nodes take
    over their parent's path and put their own siblings before it."""
    down = None
    for level in range(len(levels) - 1, 0, -1):
        nodes = levels[level]
        here = nodes.where(_is_top()).join(above, "tree")
        if down is not None:
            width = RUN ** (level + 1)
            parents = down.select(
                "tree", F.expr(f"lo div {width}").alias("place"), F.col("lo").alias("first"), F.col("hi").alias("end"),
                F.col("children").alias("family"), "subroot", "path",
            )
            inner = (
                nodes.where(~_is_top())
                .withColumn("place", F.expr(f"lo div {width}"))
                .join(parents, ["tree", "place"])
                .where("first <= lo and hi <= end")
                .withColumn("path", F.concat(F.array(_siblings(F.col("family"), F.col("lo"), F.col("hi"))), "path"))
            )
            here = here.unionByName(inner.select(*here.columns))
        down = here
    alone = levels[0].where("size = 1").join(above, "tree").select("subroot", "digest", "row", "path")
    if down is None:
        return alone
    leaves = down.select("subroot", "path", "children", F.explode("children").alias("leaf"))
    own = F.array(_siblings(F.col("children"), F.col("leaf.lo"), F.col("leaf.hi")))
    return leaves.select("subroot", "leaf.digest", "leaf.row", F.concat(own, "path").alias("path")).unionByName(alone)


def proofs(rows: DataFrame, digest: Column, group: str, order: str) -> DataFrame:
    """(row, leaf, subroot, root, path) for every row.

    ``digest`` names a row's content, ``group`` its tree and ``order`` its place there.
    ``path`` has one item per level, from the leaf to the root: the digests to the left
    and to the right, joined as text. Groups are ordered by their text, null first. Rows
    that agree in group, order and digest are interchangeable; a null in ``order`` comes
    first. An empty table has no rows and no root."""
    spark = rows.sparkSession
    out = new_run_dir(spark, "manifest")
    leaves = rows.select(
        encoded(F.col(group)).alias("tree"), F.col(order).alias("order"), digest.alias("digest"), F.struct("*").alias("row")
    )
    levels = _grow(_ranked(leaves, "order", f"{out}/rows"), f"{out}/groups")
    subroots = _tops(levels).select(
        F.lit("").alias("tree"), _text_of(F.col("tree")).alias("order"), F.col("subroot").alias("digest"), F.struct("tree").alias("row")
    )
    top_levels = _grow(_ranked(subroots, "order", f"{out}/subroots"), f"{out}/top")
    top = _tops(top_levels).withColumnRenamed("subroot", "root").first()
    root = F.lit(top["root"] if top else None).cast("string")
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    start = _tops(top_levels).withColumn("path", no_path)
    above = _leaf_paths(top_levels, start).select("row.tree", F.col("digest").alias("subroot"), "path")
    above.write.parquet(f"{out}/above")
    above = spark.read.schema(above.schema).parquet(f"{out}/above")
    return _leaf_paths(levels, above).select("row", F.col("digest").alias("leaf"), "subroot", root.alias("root"), "path")


def recomputed_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda digest, beside: F.sha2(F.concat(beside["left"], digest, beside["right"]), 256))


def path_digest(path: Column) -> Column:
    """One digest for all digests of a path."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def manifest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its proof, checked against a damaged copy of the corpus.

    In the copy, one document in five has its capital letters lower-cased. Its digest,
    folded with the original path, misses the root unless the text had no capitals."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    named = [F.col(c) for c in docs.columns[:-1]]
    damaged = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    copy = F.when(damaged, row_digest(*named, F.translate("text", upper, upper.lower())))
    leaves = docs.select("doc_id", "source", row_digest(*named, F.col("text")).alias("digest"), copy.alias("copy"))
    proved = proofs(leaves, F.col("digest"), "source", "doc_id")
    folded = recomputed_root(F.coalesce("row.copy", "leaf"), F.col("path"))
    return proved.select(
        "row.doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
