"""Parties that soon pass on what they receive.

A received payment can be matched with one payment that its receiver makes within
the next 24 hours. As every received payment waits equally long, it is best to pass
on the one that has waited longest: what is gone, passed on or too old, is then
always the first part of all that was received, and one number says how long it is.

Each UTC day of a party is worked out on its own, so that a party with a large share
of all payments is spread over many tasks. A day depends on the one before only by
how much of what came in then is gone. It is worked out for the two extremes, none
and all of it, and what lies between follows from them:

* of g gone payments, min(max(g + made, end if none), end if all) are gone in the end
* each further payment that is gone costs nothing at first, and from some point on
  exactly one match, because the matches can move up to later payments until then
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def _one_day(payments: Column, gone: Column) -> Column:
    """(gone, passed_on) after the payments a party made on one day."""

    def pay(state: Column, p: Column) -> Column:
        first = F.greatest(state["gone"], p["lapsed"])
        gone = F.least(first + p["made"], p["arrived"])
        return F.struct(gone.alias("gone"), (state["passed_on"] + gone - first).alias("passed_on"))

    return F.aggregate(payments, F.struct(gone.alias("gone"), F.lit(0).cast("bigint").alias("passed_on")), pay)


def _all_days(days: Column) -> Column:
    """Payments passed on over all days of a party, in order."""

    def add(state: Column, d: Column) -> Column:
        gone = F.least(state["gone"], d["waiting"])
        end = F.least(F.greatest(gone + d["made"], d["none"]["gone"]), d["all"]["gone"])
        passed_on = F.least(d["none"]["passed_on"], d["all"]["passed_on"] + d["waiting"] - gone)
        return F.struct(
            F.greatest(end - d["waiting"], F.lit(0).cast("bigint")).alias("gone"),
            (state["passed_on"] + passed_on).alias("passed_on"),
        )

    zero = F.lit(0).cast("bigint")
    return F.aggregate(days, F.struct(zero.alias("gone"), zero.alias("passed_on")), add, lambda state: state["passed_on"])


def pass_through_parties(payments: DataFrame) -> DataFrame:
    """(party_id, received, passed_on, passed_share) of every party that received a
    payment: how many of them it can have passed on, each with a payment of its own
    that is later by at most 24 hours.

    payments: (from_party_id, to_party_id, tx_dt), times in whole seconds. Payments of
    a party to itself are left out. They are counted per second first, so that what is
    gathered of a party's day is bounded by its length.
    """
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    sides = F.inline(
        F.array(
            F.struct(F.col("from_party_id").alias("party_id"), zero.alias("received"), one.alias("made")),
            F.struct(F.col("to_party_id").alias("party_id"), one.alias("received"), zero.alias("made")),
        )
    )
    seconds = (
        payments.where("from_party_id != to_party_id")
        .select(F.unix_seconds("tx_dt").alias("at"), sides)
        .groupBy("party_id", "at")
        .agg(F.sum("received").alias("received"), F.sum("made").alias("made"))
    )
    # What came in on one day can still be passed on during the next.
    day = F.floor(F.col("at") / DAY_SECONDS)
    today = F.struct(day.alias("day"), zero.alias("waiting"), F.col("received").alias("fresh"), F.col("made").alias("made"))
    tomorrow = F.struct((day + 1).alias("day"), F.col("received").alias("waiting"), zero.alias("fresh"), zero.alias("made"))
    spread = seconds.select("party_id", "at", F.inline(F.when(F.col("received") > 0, F.array(today, tomorrow)).otherwise(F.array(today))))
    so_far = Window.partitionBy("party_id", "day").orderBy("at")

    def came_in(seconds_ago: int) -> Column:
        until = so_far.rangeBetween(Window.unboundedPreceding, -seconds_ago)
        return F.coalesce(F.sum(F.col("waiting") + F.col("fresh")).over(until), zero)

    made = F.when(F.col("made") > 0, F.struct("at", "made", "arrived", "lapsed"))
    days = (
        spread.select("*", came_in(1).alias("arrived"), came_in(DAY_SECONDS + 1).alias("lapsed"))
        .groupBy("party_id", "day")
        .agg(
            F.sum("waiting").alias("waiting"), F.sum("fresh").alias("fresh"), F.sum("made").alias("made"),
            F.array_sort(F.collect_list(made)).alias("payments"),
        )
    )
    worked_out = days.select(
        "party_id", "day", "waiting", "fresh", "made",
        _one_day(F.col("payments"), zero).alias("none"),
        _one_day(F.col("payments"), F.col("waiting")).alias("all"),
    )
    parties = worked_out.groupBy("party_id").agg(
        F.sum("fresh").alias("received"),
        F.array_sort(F.collect_list(F.struct("day", "waiting", "made", "none", "all"))).alias("days"),
    )
    return parties.where("received > 0").select("party_id", "received", _all_days(F.col("days")).alias("passed_on")).withColumn(
        "passed_share", F.col("passed_on") / F.col("received")
    )
