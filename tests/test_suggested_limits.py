"""Learned limits, tested on days they were not learned from."""

import random
from datetime import date
from txscreen.operators.suggestions import suggested_limits


def _cost(cnt, limit):
    return 0.99 * (cnt - limit) if cnt > limit else 0.01 * (limit - cnt)


def _assert_useful(earlier, later):
    """later: (count, learned limit) of each tested day."""
    ranked = sorted(earlier)
    common = ranked[-(-99 * len(ranked) // 100) - 1]
    assert 0.002 <= sum(cnt > limit for cnt, limit in later) / len(later) <= 0.03
    assert sum(_cost(*day) for day in later) <= 0.7 * sum(_cost(cnt, common) for cnt, _ in later)


def test_limits_follow_the_level_of_each_party(spark):
    """Made-up parties from one payment a day to thousands, some with a single day."""
    rng = random.Random(4)
    earlier, later = [], []
    for i in range(400):
        level = rng.choice([1, 1, 1, 2, 5, 20]) if i else 4000
        for rows, days in ((earlier, rng.choice([1, 10, 60]) if i else 60), (later, 30)):
            rows += [("sender", f"p{i}", max(1, round(rng.gauss(level, level**0.5)))) for _ in range(days)]
    limits = {r.party_id: r.max_limit for r in suggested_limits(spark.createDataFrame(earlier, "role string, party_id string, cnt bigint")).collect()}
    assert set(limits) == {p for _, p, _ in earlier} and 4000 < limits["p0"] < 5000
    _assert_useful([cnt for *_, cnt in earlier], [(cnt, limits[p]) for _, p, cnt in later])


def test_no_days_and_one_day(spark):
    schema = "role string, party_id string, cnt bigint"
    assert suggested_limits(spark.createDataFrame([], schema)).count() == 0
    assert [r.max_limit for r in suggested_limits(spark.createDataFrame([("sender", "a", 7)], schema)).collect()] == [7]
