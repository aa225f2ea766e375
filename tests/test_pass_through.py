"""Payments passed on, compared with a search for the greatest matching."""

import datetime as dt
import random
from collections import Counter

from txscreen.operators.pass_through import pass_through_parties

START = dt.datetime(2025, 3, 1)
DAY = 86_400


def _greatest_matching(received, made):
    """Augmenting paths over every allowed pair."""
    taken = {}

    def place(r, seen):
        for m, at in enumerate(made):
            if 0 < at - received[r] <= DAY and m not in seen:
                seen.add(m)
                if m not in taken or place(taken[m], seen):
                    taken[m] = r
                    return True
        return False

    return sum(place(r, set()) for r in range(len(received)))


def test_passed_on_equals_the_greatest_matching(spark):
    """Made-up parties over up to five days, with many payments at or near the limits."""
    rng = random.Random(8)
    rows, want = [], {}
    for i in range(250):
        step = rng.choice([1, 3_600, 21_600, 43_200])
        days = rng.randint(1, 5)

        def times(most, step=step, days=days):
            return [min(days * DAY, rng.randrange(0, days * DAY + 1, step) + rng.choice([0, 0, 1])) for _ in range(rng.randint(0, most))]

        received, made = times(14), times(14)
        rows += [("payer", f"p{i}", t) for t in received] + [(f"p{i}", "shop", t) for t in made]
        rows += [(f"p{i}", f"p{i}", t + 1) for t in received[:2]]
        if received:
            want[f"p{i}"] = (len(received), _greatest_matching(received, made))
    table = spark.createDataFrame([(a, b, START + dt.timedelta(seconds=t)) for a, b, t in rows], "from_party_id string, to_party_id string, tx_dt timestamp")
    got = {r.party_id: (r.received, r.passed_on) for r in pass_through_parties(table).collect()}
    assert got.pop("shop") == (Counter(b for a, b, _ in rows if a != b)["shop"], 0)
    assert got == want


def test_no_payments(spark):
    assert pass_through_parties(spark.createDataFrame([], "from_party_id string, to_party_id string, tx_dt timestamp")).count() == 0
