"""Flows and rhythms of made-up payments, compared with plain Python."""

import datetime as dt
import itertools
import math
import random
from collections import Counter

import pytest

from txscreen.operators import rhythm

START = dt.datetime(2025, 3, 1)


def _at(seconds):
    return START + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def paid():
    """(sender, receiver, seconds): a busy hub, chains, circles, repeats and self-payments."""
    rng = random.Random(11)
    rows = [(f"p{rng.randint(0, 60)}", f"p{rng.randint(0, 60)}", rng.randint(0, 400)) for _ in range(160)]
    rows += [(f"p{i}", "hub", 10 * i) for i in range(50)] + rows[:20] + [("p1", "p1", 5), ("island", "island", 5)]
    rows += [(f"c{i}", f"c{i + 1}", 1000 + i) for i in range(12)] + [("p3", "c0", 999), ("b1", "b2", 3), ("b2", "b3", 3)]
    return rows + [(a, b, 7) for a, b in itertools.permutations(["k1", "k2", "k3", "k4", "k5"], 2)]


@pytest.fixture(scope="module")
def payments(spark, paid):
    return spark.createDataFrame([(a, b, _at(t)) for a, b, t in paid], "from_party_id string, to_party_id string, tx_dt timestamp").persist()


BLACKLISTED = ["p3", "p7", "b1", "nobody"]


def test_bursts_end_at_a_gap_of_ten_minutes(spark):
    times = {"all within": [0, 599, 599, 1198, 1797], "one gap": [0, 599, 1198, 1797, 2397, 2397], "midnight": [86000, 86100, 86399, 86400, 86500, 99999]}
    rows = [("sender", p, _at(t)) for p, ts in times.items() for t in ts]
    got = rhythm.payment_bursts(spark.createDataFrame(rows, "role string, party_id string, tx_dt timestamp")).collect()
    assert {tuple(r) for r in got} == {("sender", "all within", _at(0), _at(1797), 5), ("sender", "midnight", _at(86000), _at(86500), 5)}


def _shift(counts):
    """(first later day, averages) by comparing all pairs of days, or None."""
    n = len(counts)
    sign = [[(b > a) - (b < a) for b in counts] for a in counts]
    u = {t: sum(sum(row[t:]) for row in sign[:t]) for t in range(1, n)}
    t = min(u, key=lambda t: (-abs(u[t]), t))
    if 2 * math.exp(-6 * u[t] ** 2 / (n**3 + n**2)) >= 0.01:
        return None
    return t, sum(counts[:t]) / t, sum(counts[t:]) / (n - t)


def test_shifts_equal_a_comparison_of_all_days(spark):
    rng = random.Random(6)
    n = 60
    series = {"level": [1] * 30 + [3] * 30, "peak": [0] * 20 + [500] + [0] * 39, "flat": [2] * n, "stops": [2] * 25 + [0] * 35, "starts": [0] * 40 + [1] * 20}
    for i in range(40):
        at, low, high = rng.randint(0, n), rng.random(), rng.random()
        series[f"r{i}"] = [int(rng.random() < (low if d < at else high)) * rng.randint(1, 4) for d in range(n)]
    rows = [("sender", p, START.date() + dt.timedelta(days=d), c) for p, s in series.items() for d, c in enumerate(s) if c]
    daily = spark.createDataFrame(rows, "role string, party_id string, day date, cnt bigint")
    got = rhythm.activity_shifts(daily, START.date(), START.date() + dt.timedelta(days=n - 1)).collect()
    found = {r.party_id: ((r.shift_date - START.date()).days, r.before_avg, r.after_avg) for r in got}
    want = {p: _shift(s) for p, s in series.items() if any(s)}
    assert found == {p: pytest.approx(s) for p, s in want.items() if s}
    assert {"level", "stops", "starts"} <= set(found) and not {"peak", "flat"} & set(found)


def test_shifts_are_sorted_in_pieces_of_bounded_size(spark, monkeypatch):
    rows = [("sender", f"p{i}", START.date() + dt.timedelta(days=d), 1 + 9 * (d > 20)) for i in range(30) for d in range(40)]
    daily = spark.createDataFrame(rows, "role string, party_id string, day date, cnt bigint")
    monkeypatch.setattr(rhythm, "ROWS_PER_TASK", 10)
    got = rhythm.activity_shifts(daily, START.date(), START.date() + dt.timedelta(days=39))
    assert got.rdd.getNumPartitions() == len(rows) // 10 + 1
    assert {(r.shift_date, r.before_avg, r.after_avg) for r in got.collect()} == {(dt.date(2025, 3, 22), 1.0, 10.0)}
