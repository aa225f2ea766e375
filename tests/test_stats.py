import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from txscreen.config import Limits
from txscreen.operators import stats

from . import sequential_model as model

D0 = dt.datetime(2025, 3, 1)
EMPTY_STORED = "role string, party_id string, last_cnt bigint, max_cnt bigint, max_limit bigint, chg_limit double, blacklisted boolean, reason string"

# Daily counts of one new party, and per policy the flags after each day
# and the final (last_cnt, max_cnt). A count of 0 is an idle day.
GOLDEN = [
    ("steady", [2, 2, 2], {"sticky": ("FFF", (2, 2)), "reset": ("FFF", (2, 2)), "overwrite": ("FFF", (2, 2))}),
    ("at_volume_limit", [30, 30, 0], {"sticky": ("FFF", (30, 30)), "reset": ("FFF", (30, 30)), "overwrite": ("FFF", (30, 30))}),
    ("exactly_3x", [2, 6, 0], {"sticky": ("FFF", (6, 6)), "reset": ("FFF", (6, 6)), "overwrite": ("FFF", (6, 6))}),
    ("over_then_idle", [31, 0, 0], {"sticky": ("TTT", (31, 31)), "reset": ("TTT", (31, 31)), "overwrite": ("TTT", (31, 31))}),
    ("over_then_quiet", [31, 1, 0], {"sticky": ("TTT", (31, 31)), "reset": ("TFF", (1, 1)), "overwrite": ("TFF", (1, 1))}),
    ("grows_past_limit", [20, 31, 0], {"sticky": ("FTT", (31, 31)), "reset": ("FTT", (31, 31)), "overwrite": ("FTT", (31, 31))}),
    ("one_surge", [2, 7, 1], {"sticky": ("FTT", (7, 7)), "reset": ("FTF", (1, 1)), "overwrite": ("FFF", (1, 7))}),
    ("surge_across_gap", [1, 0, 4], {"sticky": ("FFT", (4, 4)), "reset": ("FFT", (4, 4)), "overwrite": ("FFF", (4, 4))}),
    ("two_surges", [1, 4, 13], {"sticky": ("FTT", (4, 4)), "reset": ("FTF", (13, 13)), "overwrite": ("FFF", (13, 13))}),
    ("surge_below_old_peak", [9, 2, 7], {"sticky": ("FFT", (7, 9)), "reset": ("FFT", (7, 9)), "overwrite": ("FFF", (7, 7))}),
]


def _counts(spark, cases):
    rows = []
    for name, daily in cases:
        for i, c in enumerate(daily):
            if c:
                rows.append(("sender", name, D0 + dt.timedelta(days=i), c))
    return spark.createDataFrame(rows, "role string, party_id string, window_start timestamp, cnt bigint")


@pytest.mark.parametrize("policy", ["sticky", "reset", "overwrite"])
@pytest.mark.parametrize("plan", ["fold", "window"])
def test_golden_policies(spark, policy, plan):
    if plan == "window" and policy != "sticky":
        pytest.skip("the window plan covers sticky only")
    counts = _counts(spark, [(n, d) for n, d, _ in GOLDEN])
    stored = spark.createDataFrame([], EMPTY_STORED)
    hist = stats.stats_history(counts, stored, policy, plan=plan).collect()
    by_party = {}
    for r in hist:
        by_party.setdefault(r["party_id"], []).append(r)
    for name, daily, expect in GOLDEN:
        rows = sorted(by_party[name], key=lambda r: r["window_start"])
        flags, flag = "", False
        it = iter(rows)
        cur = None
        for i, c in enumerate(daily):
            if c:
                cur = next(it)
                flag = cur["blacklisted"]
            flags += "T" if flag else "F"
        want_flags, (want_last, want_max) = expect[policy]
        assert flags == want_flags, (name, policy)
        assert (cur["last_cnt"], cur["max_cnt"]) == (want_last, want_max), (name, policy)


def test_limits_are_strict_and_chg_limit_is_widened(spark):
    # A stored growth limit of 2.1 as a 32-bit float is 2.0999999046...;
    # 21 / 10 = 2.1 exceeds it.
    stored = spark.createDataFrame(
        [("sender", "p", 10, 10, 30, 2.0999999046325684, False, None)], EMPTY_STORED
    )
    counts = spark.createDataFrame([("sender", "p", D0, 21)], "role string, party_id string, window_start timestamp, cnt bigint")
    r = stats.stats_history(counts, stored, "sticky").collect()[0]
    assert r["acceleration"] is True and r["volume"] is False and r["blacklisted"] is True


sequences = st.lists(st.integers(min_value=0, max_value=40), min_size=1, max_size=12)
stored_rows = st.one_of(
    st.none(),
    st.tuples(st.integers(0, 20), st.integers(0, 40), st.integers(1, 40), st.sampled_from([1.5, 2.0, 3.0]), st.booleans()),
)


@settings(max_examples=25, deadline=None)
@given(cases=st.lists(st.tuples(sequences, stored_rows), min_size=1, max_size=8))
def test_history_matches_sequential_steps(spark, cases):
    """Both plans agree with the one-step-at-a-time model for random histories."""
    counts, stored, expect = [], [], {}
    for i, (daily, srow) in enumerate(cases):
        p = f"p{i}"
        state = None
        if srow is not None:
            last, mx, ml, cl, bl = srow
            mx = max(mx, last)
            state = dict(last=last, mx=mx, ml=ml, cl=cl, bl=bl)
            stored.append(("sender", p, last, mx, ml, cl, bl, None))
        for policy in ("sticky", "reset", "overwrite"):
            s = state
            for d, c in enumerate(daily):
                if c:
                    s, *_ = model.step(s, c, policy)
                    expect[(policy, p, d)] = (s["last"], s["mx"], s["ml"], s["cl"], s["bl"])
        for d, c in enumerate(daily):
            if c:
                counts.append(("sender", p, D0 + dt.timedelta(days=d), c))
    cdf = spark.createDataFrame(counts, "role string, party_id string, window_start timestamp, cnt bigint")
    sdf = spark.createDataFrame(stored, EMPTY_STORED)
    for policy, plan in (("sticky", "window"), ("sticky", "fold"), ("reset", "fold"), ("overwrite", "fold")):
        got = {
            (policy, r["party_id"], (r["window_start"] - D0).days): (r["last_cnt"], r["max_cnt"], r["max_limit"], r["chg_limit"], r["blacklisted"])
            for r in stats.stats_history(cdf, sdf, policy, plan=plan).collect()
        }
        want = {k: v for k, v in expect.items() if k[0] == policy}
        assert got == want, (policy, plan)


@pytest.mark.parametrize("policy", ["sticky", "reset", "overwrite"])
def test_history_matches_model_on_tables(spark, small_dir, policy):
    from txscreen.plans.inputs import Inputs

    history, _, final = model.simulate(small_dir, policy)
    inp = Inputs(spark, small_dir)
    got = {
        (r["role"], r["party_id"], r["window_start"].replace(tzinfo=dt.timezone.utc)): (r["cnt"], r["last_cnt"], r["max_cnt"], r["blacklisted"])
        for r in inp.history(policy).collect()
    }
    want = {k: (v[0], v[1]["last"], v[1]["mx"], v[1]["bl"]) for k, v in history.items()}
    assert got == want
    latest = {(r["role"], r["party_id"]): (r["last_cnt"], r["max_cnt"], r["blacklisted"]) for r in inp.latest(policy).collect()}
    assert latest == {k: (s["last"], s["mx"], s["bl"]) for k, s in final.items()}


def test_sticky_plans_agree_on_tables(spark, mid_dir):
    from txscreen.plans.inputs import Inputs

    inp = Inputs(spark, mid_dir)
    a = stats.stats_history(inp.counts(), inp.stored, "sticky", plan="window")
    b = stats.stats_history(inp.counts(), inp.stored, "sticky", plan="fold")
    assert a.count() == b.count()
    assert a.exceptAll(b.select(a.columns)).count() == 0


def test_first_breach_rules(spark, small_dir):
    from txscreen.plans.statistics import first_breach

    history, _, _ = model.simulate(small_dir, "sticky")
    want = {}
    for (role, p, d), (c, s, vol, acc, kind) in sorted(history.items(), key=lambda kv: kv[0][2]):
        if s["bl"] and kind != "frozen" and (role, p) not in want:
            want[(role, p)] = (d, c, vol, acc)
    got = {
        (r["role"], r["party_id"]): (r["window_start"].replace(tzinfo=dt.timezone.utc), r["cnt"], r["volume"], r["acceleration"])
        for r in first_breach(spark, small_dir).collect()
    }
    assert got == want


def test_custom_limits_only_affect_new_rows(spark, small_dir):
    from txscreen.plans.inputs import Inputs

    history, _, _ = model.simulate(small_dir, "sticky", ml0=6, cl0=4.0)
    inp = Inputs(spark, small_dir)
    got = {
        (r["role"], r["party_id"], r["window_start"].replace(tzinfo=dt.timezone.utc)): (r["last_cnt"], r["max_cnt"], r["blacklisted"])
        for r in inp.history("sticky", Limits(6, 4.0)).collect()
    }
    assert got == {k: (v[1]["last"], v[1]["mx"], v[1]["bl"]) for k, v in history.items()}
