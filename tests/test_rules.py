"""Sequential sign-in rules against brute-force replays on small made-up logs."""

from collections import defaultdict

import pytest

from salespulse.operators import signin
from salespulse.operators.timeline import gap_sessions, trailing_sum
from pyspark.sql import functions as F

T0 = 1_780_000_000


def _text(sec):
    from datetime import datetime, timezone
    return datetime.fromtimestamp(sec, timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


@pytest.fixture
def attempts(spark):
    # Made-up sign-in attempts: one busy account with bursts, same-second ties, quiet gaps,
    # a second account, and an attempt without a time.
    rows, i = [], 0
    for sec, ok in [(0, 0), (10, 0), (10, 0), (60, 0), (61, 1), (100, 0), (120, 0), (400, 0), (899, 0),
                    (900, 0), (901, 0), (1000, 1), (2000, 0), (2900, 0), (2901, 0), (5000, 0)]:
        i += 1
        rows.append((i, "busy@example.com", "10.0.0.1", _text(T0 + sec), ok))
    for sec in range(0, 3000, 170):
        i += 1
        rows.append((i, "other@example.com", "10.0.0.2", _text(T0 + sec), 0))
    rows.append((i + 1, "busy@example.com", "10.0.0.1", None, 0))
    return spark.createDataFrame(rows, "id long, email string, ip_address string, attempted_at string, success int")


def _brute_replay(rows, window, limit):
    out, by_email = {}, defaultdict(list)
    for r in rows:
        by_email[r["email"]].append(r)
    for evs in by_email.values():
        timed = sorted((r for r in evs if r["sec"] is not None), key=lambda r: (r["sec"], r["id"]))
        recorded = []
        for r in timed:
            n = sum(1 for s in recorded if r["sec"] - window <= s <= r["sec"])
            blocked = n >= limit
            if r["success"] == 0 and not blocked:
                recorded.append(r["sec"])
            out[r["id"]] = (blocked, n)
        for r in evs:
            if r["sec"] is None:
                out[r["id"]] = (False, 0)
    return out


def test_lockout_replay_matches_brute_force(spark, attempts):
    timed = signin.timed_attempts(attempts).collect()
    expected = _brute_replay(timed, 900, 3)
    got = {r["id"]: (r["blocked"], r["recorded_failures"]) for r in signin.lockout_replay(attempts, 900, 3).collect()}
    assert got == expected


def test_rolling_count_matches_brute_force(spark, attempts):
    timed = signin.timed_attempts(attempts).collect()
    got = {r["id"]: r["failures"] for r in signin.lockout_rolling(attempts, 900, 3).collect()}
    for r in timed:
        if r["sec"] is None:
            assert got[r["id"]] == 0
            continue
        n = sum(1 for o in timed if o["email"] == r["email"] and o["sec"] is not None and o["success"] == 0
                and r["sec"] - 900 <= o["sec"] <= r["sec"])
        assert got[r["id"]] == n


def test_throttle_matches_brute_force(spark):
    secs = [0, 100, 299, 300, 301, 302, 700, 700, 1000, 1001, 5000]
    rows = [(i, "a@example.com", "tok", _text(T0 + s + 3600), 0, _text(T0 + s)) for i, s in enumerate(secs)]
    rows.append((99, "a@example.com", "tok", None, 0, None))
    tokens = spark.createDataFrame(rows, "id long, email string, token string, expires_at string, used int, created_at string")
    got = {r["id"]: r["granted"] for r in signin.reset_throttle(tokens, 300).collect()}
    last, expected = None, {}
    for i, s in sorted(enumerate(secs), key=lambda p: (p[1], p[0])):
        ok = last is None or s - last > 300
        last = s if ok else last
        expected[i] = ok
    expected[99] = True
    assert got == expected


def test_gap_sessions_split_at_quiet_gaps(spark):
    secs = [0, 5, 15, 40, 41, 100, 101, 130]
    df = spark.createDataFrame([(i, "k", s) for i, s in enumerate(secs)], "id long, key string, sec long")
    got = {r["id"]: r["session"] for r in gap_sessions(df, "key", "sec", 20).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 40, 4: 40, 5: 100, 6: 100, 7: 130}


def test_trailing_sum_includes_both_ends(spark):
    df = spark.createDataFrame([(1, "k", 0, 1), (2, "k", 10, 1), (3, "k", 20, 0), (4, "k", 30, 1)],
                               "id long, key string, sec long, w int")
    got = {r["id"]: r["s"] for r in trailing_sum(df, "key", "sec", F.col("w"), 20, "s").collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 2}
