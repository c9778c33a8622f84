"""Sequential per-account rules on streams, with a small state for each account.

The state of an account is what its next event needs: the time of its latest event, when its current run of events began (a run
has no quiet gap longer than the rule's window), and the few event times that the rule remembers. An event later than all before it
is decided from that state alone. An event that comes late may change decisions already given, so its run is read from the
stored events and decided again; until the run is over, the account's further events take the same way, as its state can't be
trusted. State expires once the stream's watermark has passed the account's latest event by the window. No event is dropped for being
late: without a state, one behind the watermark counts as late.

Accounts are dealt into groups by a hash of their e-mail. A group's states are stored together and its events decided in one Python
call, as a call takes much longer than a decision. All events that a micro-batch holds for one group are sorted together in one
task; the size of a batch bounds them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from salespulse.functions.timefmt import parse_utc
from salespulse.operators import daily
from salespulse.operators.timeline import gap_sessions
from salespulse.plans.log_jobs import log_day

DELAY = "10 minutes"
STATE = "accounts array<struct<email: string, latest: long, latest_id: long, run_start: long, remembered: array<long>, certain: boolean>>"
#: Groups of accounts. A stream that has begun must keep their number.
GROUPS = 256


class Rule(NamedTuple):
    """A sequential rule: ``step(remembered, sec, event)`` decides one event, changes ``remembered`` in place and returns the
    values of ``decision``. ``replay`` decides whole runs of events in one go. ``columns`` are those of an event that both need."""

    time_column: str
    columns: str
    decision: str
    window_s: int
    step: Callable[[list[int], int, tuple], tuple]
    alone: tuple
    replay: Callable[[DataFrame], DataFrame]


def _names(columns: str) -> list[str]:
    return [column.split()[0] for column in columns.split(", ")]


def decided(events: DataFrame, rule: Rule) -> DataFrame:
    """Every event of a stream with its decision; ``late`` marks those that have to be decided from stored events.

    Spark drops rows behind the watermark before they meet a state that expires by event time. So an event's time travels in a row
    of its own, which moves the watermark and may be dropped, and the event itself has none."""
    names = _names(rule.columns)
    at = parse_utc(F.col(rule.time_column))
    rows = F.array(F.struct(F.lit(True).alias("event"), F.lit(None).cast("timestamp").alias("at")), F.struct(F.lit(False).alias("event"), at.alias("at")))
    group = F.pmod(F.hash("email"), F.lit(GROUPS)).alias("group")
    return (events.select(*names, group, F.unix_seconds(at).alias("sec"), F.inline(rows)).withWatermark("at", DELAY).groupBy("group")
            .applyInPandasWithState(_decider(rule, names), f"{rule.columns}, sec long, {rule.decision}, late boolean", STATE, "append",
                                    GroupStateTimeout.EventTimeTimeout))


def _decider(rule: Rule, names: list[str]):
    def decide(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:  # for all accounts of the group
            state.remove()
            return
        passed = state.getCurrentWatermarkMs() // 1000
        events = pd.concat([frame[frame["event"]] for frame in frames], ignore_index=True).sort_values(["sec", "id"])
        stored = state.get[0] if state.exists else []
        accounts = {email: Account(rule.window_s, passed, latest, *rest) for email, latest, *rest in stored if latest + rule.window_s >= passed}
        timed = events["sec"].notna()
        rows = []
        for row, sec in zip(events[timed].itertuples(index=False), events["sec"][timed], strict=True):
            account = accounts.get(row.email) or accounts.setdefault(row.email, Account(rule.window_s, passed))
            rows.append(account.decide(rule, int(sec), int(row.id), row))
        rows += [(*rule.alone, False)] * int((~timed).sum())  # nothing collides with an event without a time
        if accounts:
            state.update(([(email, *account.state()) for email, account in accounts.items()],))
            state.setTimeoutTimestamp(1000 * (max(passed, *[account.latest + rule.window_s for account in accounts.values()]) + 1))
        elif state.exists:
            state.remove()
        decisions = pd.DataFrame(rows, columns=[*_names(rule.decision), "late"], index=events.index)
        yield pd.concat([events[[*names, "sec"]], decisions], axis=1)

    return decide


class Account:
    """What is known of one account while a batch is decided; ``passed`` is the watermark."""

    def __init__(self, window_s: int, passed: int, latest: int | None = None, latest_id: int = 0, run_start: int = 0,
                 remembered: list[int] | None = None, certain: bool = True):
        self.window_s, self.passed = window_s, passed
        self.latest, self.latest_id, self.run_start = latest, latest_id, run_start
        self.remembered, self.certain = list(remembered or ()), certain

    def state(self) -> tuple:
        return self.latest, self.latest_id, self.run_start, self.remembered, self.certain

    def decide(self, rule: Rule, sec: int, number: int, event: tuple) -> tuple:
        if self.begins_run(sec):
            self.run_start, self.remembered, self.certain = sec, [], True
        elif self.latest is None:
            self.certain = False
        elif (sec, number) <= (self.latest, self.latest_id):
            self.certain = self.certain and sec < self.run_start - self.window_s
            return (*rule.alone, True)
        self.latest, self.latest_id = max((sec, number), (self.latest if self.latest is not None else sec, self.latest_id))
        return (*rule.step(self.remembered, sec, event), False) if self.certain else (*rule.alone, True)

    def begins_run(self, sec: int) -> bool:
        """Whether no earlier event can matter, be it one whose state has expired."""
        if self.latest is None:
            return sec > self.passed
        return sec > self.latest + self.window_s and (self.certain or sec > self.passed)


def store_decisions(batch: DataFrame, batch_id: int, rule: Rule, root: str) -> None:
    """Stores a batch of :func:`decided` events and their decisions. Only late events make it read stored ones. A batch that is
    applied twice leaves the same decisions."""
    session = batch.sparkSession
    names = _names(rule.columns)
    events = batch.withColumn("event_month", _month(F.timestamp_seconds("sec"))).persist()
    events.select(*names, "sec", "event_month").hint("rebalance", "event_month").write.mode("append").partitionBy("event_month").parquet(f"{root}/events")
    on_time = events.where("NOT late").select("id", *_names(rule.decision))
    _store(on_time, batch_id, False, root)
    late = events.where("late")
    months = {r.event_month for r in late.select("event_month").distinct().collect()}  # one value for each month
    if months:
        stored = session.read.schema(T.StructType.fromDDL(f"{rule.columns}, sec long, event_month date")).parquet(f"{root}/events")
        runs, cached = _touched_runs(stored, late, months, rule.window_s)
        _store(rule.replay(runs.select(*names)).select(*on_time.columns), batch_id, True, root)
        cached.unpersist()
    events.unpersist()


def _store(decisions: DataFrame, batch_id: int, again: bool, root: str) -> None:
    decisions.select("*", F.lit(batch_id).cast("long").alias("batch_id"), F.lit(again).alias("again")).write.mode("append").parquet(f"{root}/decisions")


def latest_decisions(spark, rule: Rule, root: str) -> DataFrame:
    """``id`` and the decision that was given last for each event."""
    columns = ["id", *_names(rule.decision)]
    rows = spark.read.schema(T.StructType.fromDDL(f"id long, {rule.decision}, batch_id long, again boolean")).parquet(f"{root}/decisions")
    return rows.groupBy("id").agg(F.max_by(F.struct(*columns[1:]), F.struct("batch_id", "again")).alias("d")).select("id", "d.*")


def stored_events(spark, rule: Rule, root: str) -> DataFrame:
    """Every event once."""
    return spark.read.schema(T.StructType.fromDDL(f"{rule.columns}, sec long")).parquet(f"{root}/events").dropDuplicates(["id"])


def _month(ts) -> F.Column:
    return daily.month_of(log_day(ts))


def _touched_runs(store: DataFrame, late: DataFrame, months: set[date], gap_s: int) -> tuple[DataFrame, DataFrame]:
    """Stored events of the runs that ``late`` events belong to: events of one account without a quiet gap of more than
    ``gap_s`` seconds. Starts with the months of the late events and reads a further month while a run may go on there.
    Also returns the cached rows that the events come from, to be released after use."""
    around = set(months)
    ids = late.select("id").distinct().withColumn("_late", F.lit(True))
    while True:
        history = (store.where(F.col("event_month").isin(sorted(around))).join(late.select("email").distinct(), "email", "left_semi")
                   .dropDuplicates(["id"]))
        runs = gap_sessions(history.persist(), "email", "sec", gap_s, "run").persist()
        touched = (runs.join(ids, "id", "left").groupBy("email", "run")
                   .agg(F.max("_late").alias("_late"), F.min("sec").alias("lo"), F.max("sec").alias("hi")).where("_late"))
        reach = F.array(*[_month(F.timestamp_seconds(c)) for c in (F.col("lo") - gap_s, F.col("hi") + gap_s)])
        beyond = touched.select(F.explode(reach).alias("month")).where(~F.col("month").isin(sorted(around))).distinct().collect()
        history.unpersist()
        if not beyond:
            return runs.join(touched, ["email", "run"], "left_semi").drop("run"), runs
        runs.unpersist()
        around |= {r.month for r in beyond}
