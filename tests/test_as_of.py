import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from txscreen.operators.screening import resolve_as_of

D0 = dt.datetime(2025, 3, 1)
TIMELINE = "role string, party_id string, valid_from timestamp, valid_to timestamp, known boolean, blacklisted boolean"
KEYS = "role string, party_id string, day timestamp"

# Made-up states: (party, day offset or None for the stored state, blacklisted).
states = st.lists(
    st.tuples(st.sampled_from(["p1", "p2", "p3"]), st.one_of(st.none(), st.integers(0, 12)), st.booleans()),
    max_size=12,
    unique_by=lambda s: (s[0], s[1]),
)
keys = st.lists(st.tuples(st.sampled_from(["p1", "p2", "p3", "p4"]), st.integers(0, 14)), min_size=1, max_size=15, unique=True)


@settings(max_examples=25, deadline=None)
@given(states=states, keys=keys)
def test_resolution_matches_a_direct_lookup(spark, states, keys):
    timeline = [
        ("sender", p, None if d is None else D0 + dt.timedelta(days=d), None, True, bl) for p, d, bl in states
    ]
    key_rows = [("sender", p, D0 + dt.timedelta(days=k)) for p, k in keys]
    got = {
        (r["party_id"], (r["day"] - D0).days): (r["known"], r["blacklisted"])
        for r in resolve_as_of(spark.createDataFrame(key_rows, KEYS), spark.createDataFrame(timeline, TIMELINE)).collect()
    }
    want = {}
    for p, k in keys:
        # The latest state valid at or before the key's day; the stored
        # state (no start) comes before every dated one.
        candidates = [(-1 if d is None else d, bl) for q, d, bl in states if q == p and (d is None or d <= k)]
        want[(p, k)] = (True, max(candidates)[1]) if candidates else (False, False)
    assert got == want
