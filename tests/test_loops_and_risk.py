"""Payment loops against a brute-force search, and the breach model on made-up histories."""

import datetime as dt
import itertools
import random

from txscreen.operators import loops, risk

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
HISTORY = (
    "role string, party_id string, window_start timestamp, cnt bigint, max_cnt bigint, prev_cnt bigint, "
    "max_limit bigint, chg_limit double, blacklisted boolean"
)


def _brute_force(paid, span):
    found = {}
    for (a, b, t1), (b2, c, t2), (c2, a2, t3) in itertools.product(paid, repeat=3):
        if b == b2 and c == c2 and a == a2 and len({a, b, c}) == 3 and t1 < t2 < t3 <= t1 + span:
            found[a, b, c] = min(t3, found.get((a, b, c), t3))
    return found


def test_loops_equal_a_brute_force_search(spark):
    rng = random.Random(5)
    # "hub" trades with everyone; times repeat, so some payments share a second.
    parties = ["hub", "hub", "a", "b", "c", "d", "e"]
    span = 50
    paid = [(rng.choice(parties), rng.choice(parties), rng.randrange(0, 400)) for _ in range(110)]
    paid += [("x", "y", 0), ("y", "z", 1), ("z", "x", 50), ("p", "q", 0), ("q", "r", 1), ("r", "p", 51)]
    rows = [(a, b, START + dt.timedelta(seconds=t)) for a, b, t in paid + paid[:5]]
    df = spark.createDataFrame(rows, "from_party_id string, to_party_id string, tx_dt timestamp")
    got = {
        (r.party_a, r.party_b, r.party_c): r.closed - int(START.timestamp())
        for r in loops.payment_loops(df, span).selectExpr("*", "unix_seconds(first_closed) as closed").collect()
    }
    want = _brute_force(set(paid), span)
    assert got == want and ("x", "y", "z") in want and ("p", "q", "r") not in want


def test_no_payments_have_no_loops(spark):
    df = spark.createDataFrame([], "from_party_id string, to_party_id string, tx_dt timestamp")
    assert loops.payment_loops(df).count() == 0


def test_risk_learns_from_earlier_windows_only(spark):
    """Parties whose count doubles are blacklisted next, steady ones never are."""
    rows = []
    for i in range(200):
        jumpy = i % 4 == 0
        counts = [5, 10, 40] if jumpy else [5, 5, 5]
        for day, cnt in enumerate(counts):
            at = START + dt.timedelta(days=day + (10 if i >= 150 else 0))
            before = counts[day - 1] if day else None
            rows.append(("sender", f"p{i}", at, cnt, max(counts[: day + 1]), before, 30, 3.0, cnt > 30))
    past = risk.with_past(spark.createDataFrame(rows, HISTORY)).persist()
    since = START + dt.timedelta(days=10)
    model = risk.learn(past, since, trees=10, min_leaf=2)
    scored = {(r.party_id, r.cnt): r.risk for r in model.transform(past.where(past.window_start >= since)).collect()}
    assert len(scored) == 12 * 2 + 38 * 1
    assert min(v for (_, cnt), v in scored.items() if cnt == 10) > 0.8
    assert max(v for (_, cnt), v in scored.items() if cnt == 5) < 0.2
    assert risk.learn(past, START) is None
    assert {r.risk for r in risk.score(past, None).collect()} == {None}
    past.unpersist()
