"""A plain-Python, one-record-at-a-time model of the screening rules.

It reads the raw tables with pyarrow and applies the parsing rules, the
daily statistics and the screening decision in loops, day after day, with
no Spark involved. The Spark jobs must agree with it.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pyarrow.parquet as pq

SHAPE = re.compile(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\Z")
UTC = dt.timezone.utc


def parse_time(text):
    if text is None or not SHAPE.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=UTC)
    except ValueError:
        return None


def classify(text, n, first):
    fields = text.split(";")
    if len(fields) != n:
        return "field_count", None
    ts = parse_time(fields[first])
    if ts is None:
        return "bad_timestamp", None
    if fields[first + 1] == "" or fields[first + 3] == "":
        return "missing_party", None
    return None, (ts, fields[first + 1], fields[first + 2], fields[first + 3], fields[first + 4])


def records(data_dir):
    """All records as (origin, part_no, position, text, kind, publish_ts)."""
    out = {}
    m = pq.read_table(f"{data_dir}/payment_messages.parquet").to_pylist()
    for r in m:
        text = r["value"].decode("utf-8", errors="replace").rstrip("\r\n")
        out[(r["topic"], r["part_no"], r["msg_offset"])] = (text, "topic", r["publish_ts"])
    f = pq.read_table(f"{data_dir}/payment_files.parquet").to_pylist()
    for r in f:
        line = r["line"] or ""
        if line.endswith("\r"):
            line = line[:-1]
        out[(r["file_name"], 0, r["line_no"])] = (line, "file", None)
    return out


def transactions(data_dir, topic_only=False):
    """(locator, tx_dt, from_id, from_name, to_id, to_name) of valid records,
    and (locator, error) of invalid ones."""
    valid, bad = [], []
    for loc, (text, kind, _) in records(data_dir).items():
        if topic_only and kind != "topic":
            continue
        err, row = classify(text, 7, 2) if kind == "topic" else classify(text, 5, 0)
        if err:
            bad.append((loc, err))
        else:
            valid.append((loc, *row))
    return valid, bad


def stored(data_dir):
    st = {}
    for role, name, key in (("sender", "sender_stats", "from_party_id"), ("receiver", "receiver_stats", "to_party_id")):
        for r in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist():
            st[(role, r[key])] = dict(
                last=r["last_cnt"], mx=r["max_cnt"], ml=r["max_limit"], cl=float(r["chg_limit"]), bl=r["blacklisted"]
            )
    return st


def origin(data_dir):
    led = pq.read_table(f"{data_dir}/batch_ledger.parquet").to_pylist()
    ends = [r["batch_end_dt"] for r in led if r["process_end_dt"] is not None]
    return max(ends).astimezone(UTC)


def step(state, cnt, policy, ml0=30, cl0=3.0):
    """One window for one party: returns (new_state, volume, acceleration, kind)."""
    fresh = dict(last=cnt, mx=cnt, ml=ml0, cl=cl0, bl=cnt > ml0)
    if state is None:
        return fresh, cnt > ml0, False, "fresh"
    if state["bl"]:
        if policy == "sticky":
            return state, None, None, "frozen"
        return fresh, cnt > ml0, False, "fresh"
    vol = max(state["mx"], cnt) > state["ml"]
    acc = state["last"] != 0 and cnt / state["last"] > state["cl"]
    upd = dict(last=cnt, mx=max(state["mx"], cnt), ml=state["ml"], cl=state["cl"], bl=vol or acc)
    if policy == "overwrite" and upd["bl"]:
        return fresh, cnt > ml0, False, "fresh"
    return upd, vol, acc, "update"


def day_of(ts):
    return ts.astimezone(UTC).replace(hour=0, minute=0, second=0, microsecond=0)


def simulate(data_dir, policy="sticky", ml0=30, cl0=3.0):
    """Day-by-day history and screening.

    Returns (history, decisions): history maps (role, party, day) to
    (cnt, state, volume, acceleration, kind); decisions maps the locator to
    (denied, unknown, reason).
    """
    valid, _ = transactions(data_dir)
    start = origin(data_dir)
    counts = defaultdict(int)
    for loc, ts, f, _, t, _ in valid:
        if ts >= start:
            d = day_of(ts)
            counts[("sender", f, d)] += 1
            counts[("receiver", t, d)] += 1
    by_day = defaultdict(list)
    for (role, p, d), c in counts.items():
        by_day[d].append((role, p, c))
    state = dict(stored(data_dir))
    in_force = {}  # (role, party, day) -> state before that day's step
    history = {}
    for d in sorted(by_day):
        for role, p, c in by_day[d]:
            before = state.get((role, p))
            in_force[(role, p, d)] = before
            new, vol, acc, kind = step(before, c, policy, ml0, cl0)
            state[(role, p)] = new
            history[(role, p, d)] = (c, new, vol, acc, kind)
    base = stored(data_dir)
    decisions = {}
    for loc, ts, f, _, t, _ in valid:
        d = day_of(ts)
        if ts < start:
            s, r = base.get(("sender", f)), base.get(("receiver", t))
        else:
            s, r = in_force[("sender", f, d)], in_force[("receiver", t, d)]
        fb = bool(s and s["bl"])
        tb = bool(r and r["bl"])
        reason = (
            "both parties are blacklisted" if fb and tb
            else "from party is blacklisted" if fb
            else "to party is blacklisted" if tb
            else "neither party is blacklisted"
        )
        decisions[loc] = (fb or tb, s is None or r is None, reason)
    return history, decisions, state
