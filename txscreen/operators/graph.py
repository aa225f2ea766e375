"""Connected components of the payment graph.

Alternating large-star and small-star rounds (Kiveris, Lattanzi, Mirrokni,
Rastogi, Vassilvitskii: "Connected Components in MapReduce and Beyond",
SoCC 2014) turn every component into a star around its smallest vertex in
O(log^2 n) rounds. Each round is one min-aggregation by vertex (combined
map-side, so a hub vertex costs no more than its partial minima) and one
equi-join; the edge set only shrinks towards one edge per vertex.

Rounds are checkpointed to the cluster's checkpoint folder, which cuts the
lineage and lets a lost executor recompute one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIDES = ["from_party_id", "to_party_id"]


def number_parties(payments: DataFrame) -> DataFrame:
    """(party_id, number): every party of ``payments`` with a number of its own.

    Jobs that send party ids around again and again send the numbers instead, which
    take a fraction of the space. They are stored at once, so they stay as they are.
    """
    parties = payments.select(F.explode(F.array(*SIDES)).alias("party_id")).distinct()
    return parties.select("party_id", F.monotonically_increasing_id().alias("number")).checkpoint()


def with_numbers(rows: DataFrame, numbers: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with the parties in ``columns`` replaced by their numbers."""
    for c in columns:
        rows = rows.join(numbers.select(F.col("party_id").alias(c), F.col("number").alias("_n")), c).withColumn(c, F.col("_n")).drop("_n")
    return rows


def with_party_ids(rows: DataFrame, numbers: DataFrame, *columns: str) -> DataFrame:
    """The reverse of :func:`with_numbers`."""
    return with_numbers(rows, numbers.select(F.col("number").alias("party_id"), F.col("party_id").alias("number")), *columns)


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (a, b) with a > b, without self loops or repeats."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest vertex of u's
    neighbourhood (u included)."""
    sym = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    m = sym.groupBy("u").agg(F.min("v").alias("mv"))
    return (
        sym.join(m, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("a"), F.least(F.col("u"), F.col("mv")).alias("b"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    m = e.groupBy("a").agg(F.min("b").alias("mb"))
    j = e.join(m, "a")
    leaves = j.where(F.col("b") != F.col("mb")).select(F.col("b").alias("a"), F.col("mb").alias("b"))
    centre = j.select(F.col("a"), F.col("mb").alias("b"))
    return leaves.unionByName(centre).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when the edges form stars around their smallest vertices, the
    fixed point of the rounds: every child (a) has exactly one parent (b),
    and no parent is itself a child. Edges always run from the larger vertex
    a to the smaller b."""
    two_parents = e.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    parent_is_child = e.select("b").join(e.select(F.col("a").alias("b")), "b", "left_semi")
    return two_parents.isEmpty() and parent_is_child.isEmpty()


def connected_components(edges: DataFrame, vertices: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(vertex, component, size): component is the smallest vertex of the
    vertex's component, size the number of vertices in it.

    edges: (src, dst) string pairs; vertices: (vertex) of every vertex,
    including those with no edge.
    """
    e = _canonical(edges).checkpoint()
    rounds = 0
    while not _is_star_forest(e):
        if rounds == max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        e = _small_star(_large_star(e)).checkpoint()
        rounds += 1
    # At the fixed point every non-root vertex a has the single edge (a, root).
    root = e.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    labelled = vertices.distinct().join(root, "vertex", "left").select(
        "vertex", F.coalesce(F.col("component"), F.col("vertex")).alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("vertex", "component", "size")
