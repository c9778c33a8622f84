"""Failed sign-ins per account in sliding windows on a stream, each window counted once, when it closes.

The state holds failures by account and minute. A window's count is the sum of its minutes, so a failure is kept once and not in each
of the windows that it belongs to. Successful attempts only move the watermark. As in :mod:`salespulse.streaming.accounts`,
accounts are dealt into groups, whose states are stored together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from salespulse.operators.signin import ALERT_WINDOW
from salespulse.streaming.accounts import DELAY, GROUPS

#: Length of :data:`~salespulse.operators.signin.ALERT_WINDOW`; a window starts every minute.
WINDOW_MIN = int(ALERT_WINDOW.split()[0])
KEPT = ["email", "minute", "failures"]
STATE = "passed long, email array<string>, minute array<long>, failures array<long>"


def closed_windows(attempts: DataFrame) -> DataFrame:
    """``email``, ``window_start`` and ``alerted`` of every window with failures that the stream of timed attempts has closed.

    Spark drops rows behind the watermark before they meet the state. An attempt matters until its last window closes, so the
    watermark follows that time."""
    group = F.pmod(F.hash("email"), F.lit(GROUPS)).alias("group")
    until = (F.col("ts") + F.expr(f"INTERVAL {ALERT_WINDOW}")).alias("until")
    failures = F.coalesce(F.col("failed"), F.lit(False)).cast("long").alias("failures")
    return (attempts.where("ts IS NOT NULL").select(group, "email", F.floor(F.col("sec") / 60).alias("minute"), failures, until)
            .withWatermark("until", f"{DELAY} {ALERT_WINDOW}").groupBy("group")
            .applyInPandasWithState(count_group, "email string, start long, alerted long", STATE, "append", GroupStateTimeout.EventTimeTimeout)
            .select("email", F.timestamp_seconds(60 * F.col("start")).alias("window_start"), "alerted"))


def count_group(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Issues the windows of a group that have closed since it was last seen, then adds the failures that arrived."""
    passed = state.getCurrentWatermarkMs() // 60_000
    since, *columns = state.get if state.exists else (passed, [], [], [])
    kept = pd.DataFrame(dict(zip(KEPT, columns, strict=True))).astype({"minute": "int64", "failures": "int64"})
    if since < passed and len(kept):
        yield _closed(kept, since, passed)
    if not state.hasTimedOut:
        kept = pd.concat([kept, *map(_by_minute, frames)])
    kept = _by_minute(kept[kept["minute"] + WINDOW_MIN > passed])
    if len(kept):
        state.update((passed, *(kept[name].tolist() for name in KEPT)))
        closes = max(passed, int(kept["minute"].min())) + 1
        state.setTimeoutTimestamp(60_000 * closes - 1)  # a state expires once the watermark is past this time
    elif state.exists:
        state.remove()


def _by_minute(rows: pd.DataFrame) -> pd.DataFrame:
    return rows[rows["failures"] > 0].groupby(["email", "minute"], as_index=False)["failures"].sum()


def _closed(kept: pd.DataFrame, since: int, passed: int) -> pd.DataFrame:
    """Counts of the windows that end after minute ``since`` and not after ``passed``."""
    starts = (kept["minute"].to_numpy("int64")[:, None] - np.arange(WINDOW_MIN)).ravel()
    ended = (starts + WINDOW_MIN > since) & (starts + WINDOW_MIN <= passed)
    rows = np.repeat(np.arange(len(kept)), WINDOW_MIN)[ended]
    windows = pd.DataFrame({"email": kept["email"].to_numpy()[rows], "start": starts[ended], "alerted": kept["failures"].to_numpy()[rows]})
    return windows.groupby(["email", "start"], as_index=False)["alerted"].sum()
