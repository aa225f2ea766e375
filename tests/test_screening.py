import datetime as dt

import pytest
from pyspark.sql import functions as F

from txscreen.operators import screening, stats

from . import sequential_model as model

STORED = "role string, party_id string, last_cnt bigint, max_cnt bigint, max_limit bigint, chg_limit double, blacklisted boolean, reason string"


def test_golden_decisions(spark):
    # Made-up parties: c = clear, f = flagged, a = absent, per role.
    stored = spark.createDataFrame(
        [
            ("sender", "c", 1, 1, 30, 3.0, False, None),
            ("sender", "f", 1, 1, 30, 3.0, True, None),
            ("receiver", "c", 1, 1, 30, 3.0, False, None),
            ("receiver", "f", 1, 1, 30, 3.0, True, None),
        ],
        STORED,
    )
    pairs = [(s, r) for s in "cfa" for r in "cfa"]
    tx = spark.createDataFrame(
        [("o", 0, i, dt.datetime(2025, 3, 1), s, r) for i, (s, r) in enumerate(pairs)],
        "origin string, part_no int, position bigint, tx_dt timestamp, from_party_id string, to_party_id string",
    )
    got = {(r["from_party_id"], r["to_party_id"]): (r["denied"], r["unknown"], r["reason"]) for r in screening.screen_against_stored(tx, stored).collect()}
    assert got == {
        ("c", "c"): (False, False, "neither party is blacklisted"),
        ("c", "f"): (True, False, "to party is blacklisted"),
        ("c", "a"): (False, True, "neither party is blacklisted"),
        ("f", "c"): (True, False, "from party is blacklisted"),
        ("f", "f"): (True, False, "both parties are blacklisted"),
        ("f", "a"): (True, True, "from party is blacklisted"),
        ("a", "c"): (False, True, "neither party is blacklisted"),
        ("a", "f"): (True, True, "to party is blacklisted"),
        ("a", "a"): (False, True, "neither party is blacklisted"),
    }
    counts = {r["id"]: r["cnt"] for r in screening.outcome_counts(screening.screen_against_stored(tx, stored)).collect()}
    assert counts == {"approved": 4, "denied": 5, "unknown": 5}


@pytest.mark.parametrize("policy", ["sticky", "reset", "overwrite"])
def test_screen_history_matches_model(spark, small_dir, policy):
    from txscreen.plans.inputs import Inputs

    _, decisions, _ = model.simulate(small_dir, policy)
    inp = Inputs(spark, small_dir)
    got = {
        (r["origin"], r["part_no"], r["position"]): (r["denied"], r["unknown"], r["reason"])
        for r in screening.screen_history(inp.tx, inp.history(policy), inp.stored, inp.origin).collect()
    }
    assert got == decisions


def test_sticky_law(spark, mid_dir):
    """Under sticky, once a party is seen blacklisted in a role, every later
    payment of it in that role sees it blacklisted."""
    from pyspark.sql import Window

    from txscreen.plans.screening import screen_history

    d = screen_history(spark, mid_dir)
    side = d.select(
        F.col("from_party_id").alias("party_id"), "tx_dt",
        F.col("reason").isin("both parties are blacklisted", "from party is blacklisted").alias("bl"),
    )
    w = Window.partitionBy("party_id").orderBy("tx_dt").rowsBetween(Window.unboundedPreceding, 0)
    seen = side.withColumn("ever", F.max(F.col("bl").cast("int")).over(w))
    assert seen.where((F.col("ever") == 1) & ~F.col("bl")).count() == 0


def test_summaries_add_up(spark, mid_dir):
    from txscreen.plans import screening as plans

    total = plans.screen_history(spark, mid_dir).count()
    summary = {r["reason"]: r for r in plans.decision_summary(spark, mid_dir).collect()}
    assert len(summary) == 4 and sum(r["cnt"] for r in summary.values()) == total
    outcomes = {r["id"]: r["cnt"] for r in plans.outcome_counts(spark, mid_dir).collect()}
    assert outcomes["approved"] + outcomes["denied"] == total
    denied = sum(summary[k]["cnt"] for k in summary if k != "neither party is blacklisted")
    assert denied == outcomes["denied"]
    daily = plans.daily_outcome_counts(spark, mid_dir).collect()
    assert all(r["approved"] + r["denied"] == r["total"] for r in daily)
    assert sum(r["total"] for r in daily) == total


def test_a_party_has_one_row_of_flags_however_long_it_was_active(spark):
    day = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    counts = [("sender", "a", day + dt.timedelta(days=i), 1 + 500 * (i == 20)) for i in range(60)]
    history = stats.stats_history(
        spark.createDataFrame(counts, "role string, party_id string, window_start timestamp, cnt bigint"),
        spark.createDataFrame([], "role string, party_id string, last_cnt bigint, max_cnt bigint, max_limit bigint, chg_limit double, blacklisted boolean"),
    )
    stored = spark.createDataFrame([("sender", "b", True)], "role string, party_id string, blacklisted boolean")
    flags = {r.party_id: [step.blacklisted for step in r.course] for r in screening.flag_course(history, stored).collect()}
    assert flags == {"a": [False, True], "b": [True]}
