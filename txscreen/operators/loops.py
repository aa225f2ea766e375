"""Money that returns to its sender through two other parties.

Three parties can only close a loop if each pair of them trades, so triangles of
the payment graph are found first, and only their payments are put in order.
Triangles are listed from the corner with the fewest partners: in a graph of m
pairs no such corner has more than sqrt(2 m) partners that rank above it, so a
party that trades with everyone is never expanded into pairs of its partners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEEK_SECONDS = 7 * 86400


def _triangles(pairs: DataFrame) -> DataFrame:
    """(period, ring): three parties of which each pays the next and the last
    pays the first, once per direction.

    pairs: (period, a, b, a_pays, b_pays), a < b, one row per trading pair.
    """
    ends = pairs.select("period", F.explode(F.array("a", "b")).alias("party"))
    partners = ends.groupBy("period", "party").agg(F.count(F.lit(1)).alias("n"))
    ranked = pairs
    for end in ("a", "b"):
        n = partners.select("period", F.col("party").alias(end), F.col("n").alias(f"{end}_n"))
        ranked = ranked.join(n, ["period", end])
    # Of two parties with as many partners, a is the lower one, as a < b.
    a_low = F.col("a_n") <= F.col("b_n")
    arms = ranked.select(
        "period",
        F.when(a_low, F.col("a")).otherwise(F.col("b")).alias("low"),
        F.when(a_low, F.col("b")).otherwise(F.col("a")).alias("high"),
        F.when(a_low, F.col("a_pays")).otherwise(F.col("b_pays")).alias("out"),
        F.when(a_low, F.col("b_pays")).otherwise(F.col("a_pays")).alias("back"),
    )
    left = arms.select("period", "low", F.col("high").alias("a"), F.col("out").alias("out_a"), F.col("back").alias("back_a"))
    right = arms.select("period", "low", F.col("high").alias("b"), F.col("out").alias("out_b"), F.col("back").alias("back_b"))
    through = (F.col("out_a") & F.col("back_b")) | (F.col("out_b") & F.col("back_a"))
    corners = left.join(right, ["period", "low"]).where((F.col("a") < F.col("b")) & through)
    rings = F.array(
        F.when(F.col("out_a") & F.col("a_pays") & F.col("back_b"), F.array("low", "a", "b")),
        F.when(F.col("out_b") & F.col("b_pays") & F.col("back_a"), F.array("low", "b", "a")),
    )
    return corners.join(pairs, ["period", "a", "b"]).select("period", F.explode(F.array_compact(rings)).alias("ring"))


def payment_loops(payments: DataFrame, within_seconds: int = WEEK_SECONDS) -> DataFrame:
    """(party_a, party_b, party_c, first_closed): a pays b, then b pays c, then c
    pays a, each in a later second and all ``within_seconds`` of the first.

    payments: (from_party_id, to_party_id, tx_dt), read several times, so pass a
    stored table. Time is cut into periods of that length, and every payment is
    looked at with its own period and with the one before: a loop lies within
    the two periods that follow its start, and no graph spans more than those.
    """
    period = F.floor(F.unix_seconds("tx_dt") / within_seconds)
    paid = payments.where(F.col("from_party_id") != F.col("to_party_id")).select(
        F.explode(F.array(period - 1, period)).alias("period"),
        F.col("from_party_id").alias("payer"),
        F.col("to_party_id").alias("payee"),
        F.unix_seconds("tx_dt").alias("at"),
    )
    forward = F.col("payer") < F.col("payee")
    pairs = paid.groupBy("period", F.least("payer", "payee").alias("a"), F.greatest("payer", "payee").alias("b")).agg(
        F.max(forward).alias("a_pays"), F.max(~forward).alias("b_pays")
    )
    # Leg k of a ring is what its party k pays to the next one.
    legs = _triangles(pairs).select("*", F.explode(F.array(*map(F.lit, range(3)))).alias("leg"))
    steps = legs.select(
        "*", F.get("ring", F.col("leg")).alias("payer"), F.get("ring", (F.col("leg") + 1) % 3).alias("payee")
    ).join(paid, ["period", "payer", "payee"])

    earlier = Window.partitionBy("period", "ring").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)

    def leg_before(value: Column) -> Column:
        """The greatest value on the leg before this one, in earlier seconds."""
        latest = [F.max(F.when(F.col("leg") == k, value)).over(earlier) for k in range(3)]
        return F.get(F.array(*latest), (F.col("leg") + 2) % 3)

    # The latest possible start of a loop that this payment continues, then closes.
    second = steps.select("*", leg_before(F.col("at")).alias("start_2"))
    third = second.select("*", leg_before(F.col("start_2")).alias("start_3"))
    return (
        third.where(F.col("at") - F.col("start_3") <= within_seconds)
        .groupBy(
            F.col("payee").alias("party_a"), F.get("ring", (F.col("leg") + 2) % 3).alias("party_b"), F.col("payer").alias("party_c")
        )
        .agg(F.timestamp_seconds(F.min("at")).alias("first_closed"))
    )
