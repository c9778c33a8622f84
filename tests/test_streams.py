"""Streams end where their batch twins end, and a restart from the checkpoint changes nothing."""

import random

import pandas as pd
import pytest

from salespulse.operators import log_sql, signin
from salespulse.plans import log_jobs
from salespulse.session import fresh_dir
from salespulse.streaming import accounts, alerts, jobs
from salespulse.sources.tables import SCHEMAS, read_table
from tests.helpers import as_multiset, duck_rows


def test_lockout_stream_equals_batch_replay_and_restarts(spark, small):
    root = fresh_dir(spark, "test_lockout_stream")
    first = as_multiset(jobs.login_lockout_stream(spark, small, root).collect())
    batch = as_multiset(log_jobs.lockout_replay_raw(spark, small).collect())
    assert first == batch
    again = as_multiset(jobs.login_lockout_stream(spark, small, root).collect())
    assert again == batch


def test_aggregate_stream_equals_sql(spark, small):
    root = fresh_dir(spark, "test_aggregate_stream")
    got = jobs.daily_sales_aggregate_stream(spark, small, root).collect()
    assert as_multiset(got) == as_multiset(duck_rows(small, log_sql.DAILY_SALES_AGGREGATE))


def test_upsert_in_steps_equals_one_build(spark, small):
    root = fresh_dir(spark, "test_upsert_steps")
    from salespulse.plans import refresh_jobs
    for cutoff in ("2024-01-01 00:00:00", "2025-06-01 00:00:00", None):
        out = refresh_jobs.daily_sales_aggregate_upsert(spark, small, cutoff, table_root=root)
    assert as_multiset(out.collect()) == as_multiset(duck_rows(small, log_sql.DAILY_SALES_AGGREGATE))


@pytest.mark.parametrize("table, stream, batch", [
    ("login_attempts", jobs.login_lockout_stream, log_jobs.lockout_replay_raw),
    ("reset_tokens", jobs.reset_throttle_stream, log_jobs.reset_request_throttle)])
def test_late_deliveries_change_earlier_decisions(spark, small, tmp_path, table, stream, batch):
    events, tables, root = read_table(spark, small, table), str(tmp_path), fresh_dir(spark, "test_late")
    for turn in (2, 0, 1):  # each delivery holds events from the whole time span
        events.where(f"id % 3 = {turn}").coalesce(1).write.mode("append").parquet(f"{tables}/{table}.parquet")
        if turn != 0:
            got = stream(spark, tables, root)
    assert as_multiset(got.collect()) == as_multiset(batch(spark, small).collect())


def test_runs_over_midnight_and_unreadable_times(spark, tmp_path):
    # made-up sign-in attempts: a run of failures over three days, delivered from its middle outwards
    def attempt(number, minute):
        day, rest = divmod(minute, 1440)
        return (number, "a@x.com", "1.1.1.1", f"2026-01-{day + 1:02d} {rest // 60:02d}:{rest % 60:02d}:00", 0)
    attempts = [attempt(n, n * 14) for n in range(290)] + [(1000, "a@x.com", "1.1.1.1", "soon", 0)]
    tables, root = str(tmp_path), fresh_dir(spark, "test_midnight")
    for part in (attempts[100:180], attempts[180:], attempts[:100]):
        frame = spark.createDataFrame(part, SCHEMAS["login_attempts"])
        frame.coalesce(1).write.mode("append").parquet(f"{tables}/login_attempts.parquet")
        got = jobs.login_lockout_stream(spark, tables, root)
    assert as_multiset(got.collect()) == as_multiset(log_jobs.lockout_replay_raw(spark, tables).collect())


def test_second_delivery_changes_nothing(spark, small):
    root = fresh_dir(spark, "test_ingest")
    first = log_jobs.activity_log_ingest(spark, small, root).count()
    assert log_jobs.activity_log_ingest(spark, small, root).count() == first


def test_an_earlier_cutoff_builds_the_table_as_of_then(spark, small):
    from salespulse.plans import refresh_jobs
    early = "2025-06-01 00:00:00"
    once = refresh_jobs.daily_sales_aggregate_upsert(spark, small, early, table_root=fresh_dir(spark, "test_upsert_once"))
    root = fresh_dir(spark, "test_upsert_back")
    refresh_jobs.daily_sales_aggregate_upsert(spark, small, table_root=root)
    back = refresh_jobs.daily_sales_aggregate_upsert(spark, small, early, table_root=root)
    assert as_multiset(back.collect()) == as_multiset(once.collect())
    last = refresh_jobs.daily_sales_aggregate_upsert(spark, small, table_root=root)
    assert as_multiset(last.collect()) == as_multiset(duck_rows(small, log_sql.DAILY_SALES_AGGREGATE))


def test_quarantine_keeps_rows_of_earlier_deliveries(spark, tmp_path):
    # made-up log rows, one of each delivery with an unreadable time
    root = str(tmp_path / "table")
    for turn in (0, 1, 1):
        rows = [(10 * turn + i, "soon" if i else "2026-01-01 10:00:00", "a@x.com", "BM", "Login", "") for i in range(2)]
        spark.createDataFrame(rows, SCHEMAS["activity_log"]).write.mode("overwrite").parquet(f"{tmp_path}/{turn}/activity_log.parquet")
        stored = log_jobs.activity_log_ingest(spark, f"{tmp_path}/{turn}", root)
    assert {r.id for r in stored.collect()} == {0, 10}
    assert sorted(r.id for r in spark.read.parquet(f"{root}/quarantine").collect()) == [1, 11]


def _deliver(spark, tables, rows):
    spark.createDataFrame(rows, SCHEMAS["login_attempts"]).coalesce(1).write.mode("append").parquet(f"{tables}/login_attempts.parquet")


def test_attempts_in_time_order_need_no_history(spark, tmp_path):
    # made-up failures of two accounts, one every two minutes; stored events are hidden between deliveries
    tables, root = str(tmp_path / "tables"), tmp_path / "root"
    rows = [(n, f"{n % 2}@x.com", "1.1.1.1", f"2026-01-01 {n // 60:02d}:{n % 60:02d}:00", 0) for n in range(120)]
    for turn in range(3):
        _deliver(spark, tables, rows[40 * turn: 40 * turn + 40])
        jobs.login_lockout_stream(spark, tables, str(root))
        (root / "events").rename(root / f"events{turn}")
    found = accounts.latest_decisions(spark, jobs.LOCKOUT, str(root))
    batch = log_jobs.lockout_replay_raw(spark, tables).drop("email")
    assert as_multiset(found.collect()) == as_multiset(batch.collect())
    assert spark.read.parquet(f"{root}/decisions").where("again").isEmpty()


def test_random_deliveries_equal_the_batch_rule():
    """Decisions from state are right whenever they are given, whatever came late or expired before."""
    rng = random.Random(5)
    for _ in range(300):
        window = 10
        events = [(rng.randrange(150), n) for n in range(rng.randrange(2, 40))]
        order = sorted(events, key=lambda e: e[0] + rng.choice([0, 0, 0, 5, 60]))
        account, passed, seen, certain = None, 0, [], 0
        for at in range(0, len(order), 3):
            if account and account[0] + window < passed:
                account = None
            held = accounts.Account(window, passed, *account) if account else accounts.Account(window, passed)
            seen += order[at: at + 3]
            rule = jobs.LOCKOUT._replace(step=lambda kept, sec, _: signin.decide_attempt(kept, sec, True, window, 3))
            for sec, number in sorted(order[at: at + 3]):
                *decision, late = held.decide(rule, sec, number, ())
                kept = []
                expected = [signin.decide_attempt(kept, s, True, window, 3) for s, n in sorted(seen) if (s, n) <= (sec, number)][-1]
                assert late or tuple(decision) == expected
                certain += not late
            account, passed = held.state(), max(passed, max(seen)[0] - 5)
        assert certain


@pytest.mark.parametrize("table, stream", [
    ("billing_lines", jobs.daily_sales_aggregate_stream), ("reset_tokens", jobs.reset_throttle_stream),
    ("login_attempts", jobs.login_lockout_stream), ("activity_log", jobs.activity_log_ingest_stream),
    ("login_attempts", jobs.login_alert_stream)])
def test_small_deliveries_are_taken_together(spark, small, tmp_path, table, stream):
    tables, root = str(tmp_path / "tables"), tmp_path / "root"
    read_table(spark, small, table).limit(60).repartition(6).write.parquet(f"{tables}/{table}.parquet")
    assert stream(spark, tables, str(root)).count()
    sources = [path for path in (root / "_checkpoint" / "sources" / "0").iterdir() if path.name.isdigit()]
    assert len(sources) == 1  # one entry for each micro-batch with files


class GroupOfAccounts:
    """Stands for the state that Spark hands over with a group."""
    hasTimedOut, exists, watermark, get, until = False, False, 0, None, None

    def getCurrentWatermarkMs(self):
        return 1000 * self.watermark

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, until):
        self.until = until

    def remove(self):
        self.exists, self.get = False, None


def test_accounts_of_a_group_are_decided_apart():
    # made-up requests of two accounts, and a third one that comes when the state of the first is over
    names = ["id", "email", "created_at"]
    decide, state = accounts._decider(jobs.THROTTLE, names), GroupOfAccounts()

    def granted(*requests):
        frame = pd.DataFrame([(n, email, "", sec, True) for n, email, sec in requests], columns=[*names, "sec", "event"])
        return {r.id: (r.granted, r.late) for r in next(decide((7,), iter([frame]), state)).itertuples()}

    assert granted((1, "a@x.com", 1000), (2, "b@x.com", 1200), (3, "a@x.com", 1100), (4, "b@x.com", None)) == {
        1: (True, False), 2: (True, False), 3: (False, False), 4: (True, False)}
    assert {account[0] for account in state.get[0]} == {"a@x.com", "b@x.com"} and state.until == 1_501_000
    state.watermark = 1450
    assert granted((5, "c@x.com", 1460), (6, "b@x.com", 1480)) == {5: (True, False), 6: (False, False)}
    assert {account[0] for account in state.get[0]} == {"b@x.com", "c@x.com"}


def test_alerts_keep_a_failure_once_and_are_not_broadcast(spark, tmp_path):
    # made-up attempts of 20 accounts within a minute; every second one fails, and each lies in 15 open windows
    tables, root = str(tmp_path / "tables"), str(tmp_path / "root")
    _deliver(spark, tables, [(n, f"{n}@x.com", "1.1.1.1", f"2026-01-01 10:00:{n:02d}", n % 2) for n in range(20)])
    found = jobs.login_alert_stream(spark, tables, root)
    assert found.count() == 10 * 15
    assert spark.read.format("statestore").load(f"{root}/_checkpoint").count() <= 10
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_a_window_is_issued_when_the_watermark_passes_its_end():
    # made-up failures of one account; the windows that hold minute 100 end from minute 101 to 115
    state = GroupOfAccounts()

    def issued(watermark_min, *arrivals):
        state.watermark = 60 * watermark_min
        frame = pd.DataFrame(arrivals, columns=["email", "minute", "failures"]).astype({"minute": "int64", "failures": "int64"})
        return {r.start: r.alerted for part in alerts.count_group((7,), iter([frame]), state) for r in part.itertuples()}

    assert issued(90, ("a@x.com", 100, 1), ("a@x.com", 100, 1), ("a@x.com", 101, 0)) == {}
    assert state.get == (90, ["a@x.com"], [100], [2]) and state.until == 101 * 60_000 - 1
    assert issued(103, ("a@x.com", 100, 1)) == {86: 2, 87: 2, 88: 2}
    assert issued(104) == {89: 3}
    assert issued(200) == {start: 3 for start in range(90, 101)} and not state.exists
