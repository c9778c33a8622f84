"""Sign-in and password-reset rules over the portal's event logs.

* Lockout: an account is locked while it has ``limit`` failed sign-ins in the trailing window.
  On a log *as recorded* this is a trailing count; replaying *raw* attempts is sequential, because
  a blocked attempt is not recorded and so does not prolong the lock.
* Throttle: a reset request is granted only if no *granted* request of the account happened in the
  previous interval; refused requests do not start a new interval.
* Token validity, newest token per account, time-based retention.

The sequential rules run per (account, session), where a session is a run of events with no quiet
gap longer than the window: state never crosses such a gap, so sessions are independent and a busy
account is split into many small groups. Sessions are hash-partitioned, sorted within partitions and
replayed in one ordered ``mapInPandas`` pass per partition.
"""

from __future__ import annotations

from collections import deque
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from salespulse.functions.timefmt import parse_utc, utc_literal
from salespulse.operators.timeline import gap_sessions, trailing_sum

LOCKOUT_WINDOW_S = 15 * 60
LOCKOUT_LIMIT = 5
ALERT_WINDOW = "15 minutes"
THROTTLE_INTERVAL_S = 5 * 60


def timed_attempts(attempts: DataFrame) -> DataFrame:
    """Attempts with ``ts`` (parsed UTC time), ``sec`` (epoch seconds) and ``failed``."""
    ts = parse_utc(F.col("attempted_at"))
    return attempts.withColumn("ts", ts).withColumn("sec", F.unix_seconds(ts)).withColumn(
        "failed", F.col("success") == 0)


def lockout_at(attempts: DataFrame, at: datetime | str, window_s: int = LOCKOUT_WINDOW_S,
               limit: int = LOCKOUT_LIMIT) -> DataFrame:
    """Accounts with failed attempts in [at - window, at]: their count and whether it locks."""
    at_ts = utc_literal(at)
    lo = F.timestamp_seconds(F.unix_seconds(at_ts) - F.lit(window_s))
    t = timed_attempts(attempts)
    return (
        t.where(F.col("failed") & (F.col("ts") >= lo) & (F.col("ts") <= at_ts))
        .groupBy("email").agg(F.count(F.lit(1)).alias("failures"))
        .withColumn("locked", F.col("failures") >= F.lit(limit))
    )


def lockout_rolling(attempts: DataFrame, window_s: int = LOCKOUT_WINDOW_S, limit: int = LOCKOUT_LIMIT) -> DataFrame:
    """Every attempt with the failures of its account in [t - window, t] and the lock flag."""
    t = timed_attempts(attempts)
    counted = trailing_sum(t, "email", "sec", F.coalesce(F.col("failed"), F.lit(False)).cast("int"), window_s, "failures")
    return counted.select("id", "email", F.col("ts").alias("attempted_at"), F.col("failures").cast("long"),
                          (F.col("failures") >= F.lit(limit)).alias("locked"))


def sliding_windows(attempts: DataFrame, window: str = ALERT_WINDOW, slide: str = "1 minute") -> GroupedData:
    """Timed attempts grouped by account and window ``w`` = [s, s + window), with s on every ``slide`` mark."""
    return attempts.groupBy("email", F.window("ts", window, slide).alias("w"))


def lockout_sliding(attempts: DataFrame, window: str = ALERT_WINDOW, slide: str = "1 minute",
                    limit: int = LOCKOUT_LIMIT) -> DataFrame:
    """Failures per account in sliding windows."""
    failed = timed_attempts(attempts).where(F.col("failed") & F.col("ts").isNotNull())
    return (
        sliding_windows(failed, window, slide)
        .agg(F.count(F.lit(1)).alias("failures"))
        .select("email", F.col("w.start").alias("window_start"), "failures",
                (F.col("failures") >= F.lit(limit)).alias("flagged"))
    )


REPLAY_SCHEMA = "id long, email string, blocked boolean, recorded_failures long"
THROTTLE_SCHEMA = "id long, granted boolean"


def _in_session_order(sessions: DataFrame, key: str) -> DataFrame:
    """Co-locate each (key, session) in one partition and sort it by time, then id. A partition
    holds many small sessions; each is processed in one ordered pass without a Python call per group."""
    return sessions.repartition(key, "session").sortWithinPartitions(key, "session", "sec", "id")


def _session_starts(keys, sessions):
    """Boolean array: True where a row starts a new (key, session) group in sorted input."""
    import numpy as np
    changed = np.ones(len(keys), dtype=bool)
    if len(keys) > 1:
        changed[1:] = (keys[1:] != keys[:-1]) | (sessions[1:] != sessions[:-1])
    return changed


def decide_attempt(recorded: deque[int] | list[int], sec: int, failed: bool, window_s: int = LOCKOUT_WINDOW_S,
                   limit: int = LOCKOUT_LIMIT) -> tuple[bool, int]:
    """Whether an attempt is blocked and how many failures count against it. ``recorded`` holds the times of the account's
    recorded failures and is brought up to date."""
    while recorded and recorded[0] < sec - window_s:
        del recorded[0]
    n = len(recorded)
    if failed and n < limit:
        recorded.append(sec)
    return n >= limit, n


def decide_request(granted: list[int], sec: int, interval_s: int = THROTTLE_INTERVAL_S) -> bool:
    """Whether a reset request is granted. ``granted`` holds the time of the last granted one and is brought up to date."""
    if granted and sec - granted[0] <= interval_s:
        return False
    granted[:] = [sec]
    return True


def _replay_partitions(window_s: int, limit: int):
    def replay(batches):
        recorded: deque[int] = deque()
        last_group = None
        for pdf in batches:
            keys, sessions = pdf["email"].to_numpy(), pdf["session"].to_numpy()
            starts = _session_starts(keys, sessions)
            blocked, counts = [], []
            for i, (sec, failed) in enumerate(zip(pdf["sec"].to_numpy(), pdf["failed"].to_numpy())):
                group = (keys[i], sessions[i])
                if (i > 0 and starts[i]) or (i == 0 and group != last_group):
                    recorded.clear()
                last_group = group
                is_blocked, n = decide_attempt(recorded, sec, failed, window_s, limit)
                blocked.append(is_blocked)
                counts.append(n)
            yield pd.DataFrame({"id": pdf["id"].to_numpy(), "email": keys,
                                "blocked": blocked, "recorded_failures": counts})
    return replay


def lockout_replay(attempts: DataFrame, window_s: int = LOCKOUT_WINDOW_S, limit: int = LOCKOUT_LIMIT) -> DataFrame:
    """Replay raw attempts per account in (time, id) order: an attempt is blocked when the account
    already has ``limit`` recorded failures in [t - window, t]; blocked attempts are not recorded.
    Attempts without a readable time are not blocked and see no failures."""
    t = timed_attempts(attempts).select("id", "email", "sec", F.coalesce("failed", F.lit(False)).alias("failed"))
    sessions = gap_sessions(t.where(F.col("sec").isNotNull()), "email", "sec", window_s)
    replayed = _in_session_order(sessions, "email").mapInPandas(_replay_partitions(window_s, limit), REPLAY_SCHEMA)
    untimed = t.where(F.col("sec").isNull()).select("id", "email", F.lit(False).alias("blocked"),
                                                    F.lit(0).cast("long").alias("recorded_failures"))
    return replayed.unionByName(untimed)


def _throttle_partitions(interval_s: int):
    def throttle(batches):
        last: list[int] = []
        last_group = None
        for pdf in batches:
            keys, sessions = pdf["email"].to_numpy(), pdf["session"].to_numpy()
            starts = _session_starts(keys, sessions)
            granted = []
            for i, sec in enumerate(pdf["sec"].to_numpy()):
                group = (keys[i], sessions[i])
                if (i > 0 and starts[i]) or (i == 0 and group != last_group):
                    last = []
                last_group = group
                granted.append(decide_request(last, sec, interval_s))
            yield pd.DataFrame({"id": pdf["id"].to_numpy(), "granted": granted})
    return throttle


def reset_throttle(tokens: DataFrame, interval_s: int = THROTTLE_INTERVAL_S) -> DataFrame:
    """Every reset request with ``granted``: no earlier granted request of the same account in
    [t - interval, t]. Requests without a readable time cannot collide and are granted."""
    ts = parse_utc(F.col("created_at"))
    t = tokens.select("id", "email", ts.alias("created_at"), F.unix_seconds(ts).alias("sec"))
    sessions = gap_sessions(t.where(F.col("sec").isNotNull()).select("id", "email", "sec"), "email", "sec", interval_s)
    decided = _in_session_order(sessions, "email").mapInPandas(_throttle_partitions(interval_s), THROTTLE_SCHEMA)
    return (
        t.join(decided, "id", "left")
        .select("id", "email", "created_at", F.coalesce("granted", F.lit(True)).alias("granted"))
    )


def timed_tokens(tokens: DataFrame) -> DataFrame:
    return tokens.withColumn("created_ts", parse_utc(F.col("created_at"))).withColumn(
        "expires_ts", parse_utc(F.col("expires_at")))


def valid_tokens_at(tokens: DataFrame, at: datetime | str) -> DataFrame:
    """Tokens accepted at ``at``: created by then, unused, not expired, and the newest token of
    their account among those created by then (ties: higher id)."""
    at_ts = utc_literal(at)
    t = timed_tokens(tokens).where(F.col("created_ts") <= at_ts)
    newest = t.groupBy("email").agg(F.max(F.struct("created_ts", "id")).alias("n")).select(
        "email", F.col("n.id").alias("id"))
    return (
        t.join(newest, ["email", "id"])
        .where((F.col("used") == 0) & (F.col("expires_ts") >= at_ts))
        .select("token", "email", F.col("expires_ts").alias("expires_at"))
    )


def latest_tokens(tokens: DataFrame) -> DataFrame:
    """Per account: newest token (highest created time, then id) and how many older tokens were
    never used."""
    t = timed_tokens(tokens)
    return (
        t.groupBy("email")
        .agg(F.max(F.struct("created_ts", "id", "token", "used")).alias("n"),
             F.count(F.when(F.col("used") == 0, True)).alias("_unused"))
        .select("email", F.col("n.token").alias("token"), F.col("n.created_ts").alias("created_at"),
                F.col("n.used").alias("used"),
                (F.col("_unused") - F.when(F.col("n.used") == 0, 1).otherwise(0)).cast("long").alias("older_unused"))
    )


def keep_recent(df: DataFrame, time_text: str, now: datetime | str, keep_seconds: int) -> DataFrame:
    """Rows whose time (UTC text column) is at or after ``now - keep_seconds``; rows with a missing
    or unreadable time are dropped."""
    cutoff = F.timestamp_seconds(F.unix_seconds(utc_literal(now)) - F.lit(keep_seconds))
    return df.where(parse_utc(F.col(time_text)) >= cutoff)
