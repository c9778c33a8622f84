"""Lookups by time, roster files and the live sign-in monitor, against plain Python versions."""

import csv
import io
import random
from collections import Counter
from datetime import date, datetime, timedelta, timezone

from salespulse.operators import asof, roster_files
from salespulse.plans import log_jobs
from salespulse.sources.tables import SCHEMAS, read_table
from salespulse.streaming import jobs
from tests.helpers import as_multiset

START = datetime(2026, 3, 1, 8, tzinfo=timezone.utc)


def test_report_seen(spark):
    # made-up portal events and billing lines over three days, with ties to the second
    rng = random.Random(4)
    def moment():
        return START + timedelta(minutes=30 * rng.randrange(150))
    events = [(i, "a@x.com", moment(), asof.REFRESH if rng.random() < 0.1 else "Login") for i in range(300)]
    events += [(400, "b@x.com", START, "Login"), (401, "b@x.com", datetime(2026, 3, 2, 9, tzinfo=timezone.utc), "Login")]
    lines = [(moment(), rng.randrange(-5, 40) / 10) for _ in range(400)]
    found = asof.report_seen(spark.createDataFrame(events, "id long, email string, logged_at timestamp, action string"),
                             spark.createDataFrame(lines, "loaded_at timestamp, sales_quantity double"), date(2026, 3, 1)).collect()
    builds = [datetime(2026, 3, d, 9, tzinfo=timezone.utc) for d in range(1, 9)] + [at for _, _, at, action in events if action == asof.REFRESH]
    refreshed = {at for _, _, at, action in events if action == asof.REFRESH}
    expected = []
    for number, email, at, _ in events:
        built = max((b for b in builds if b <= at), default=None)
        missing = [q for loaded, q in lines if built and built < loaded <= at]
        expected.append((number, email, at, built, built in refreshed if built else None, len(missing) if built else None, sum(missing) if built else None))
    assert any(e[3] is None for e in expected)
    assert as_multiset(found) == as_multiset(expected)


def test_no_lines_and_no_events(spark):
    events = spark.createDataFrame([(1, "a@x.com", START + timedelta(days=1), "Login")], "id long, email string, logged_at timestamp, action string")
    none = spark.createDataFrame([], "loaded_at timestamp, sales_quantity double")
    assert [tuple(r)[5:] for r in asof.report_seen(events, none, date(2026, 3, 1)).collect()] == [(0, 0.0)]
    assert asof.report_seen(events.limit(0), none, date(2026, 3, 1)).count() == 0


def test_lines_and_events_with_gaps(spark):
    # made-up rows: two events and two loads in the same second, a repeated event, nulls, and a refresh before the first daily build
    def at(day, hour):
        return datetime(2026, 3, day, hour, tzinfo=timezone.utc)
    events = [(1, "a@x.com", at(1, 7), None), (2, None, at(1, 8), asof.REFRESH), (3, "a@x.com", at(1, 8), "Login"),
              (4, "a@x.com", at(4, 8), "Login"), (4, "a@x.com", at(4, 8), "Login"), (5, "a@x.com", at(6, 12), None)]
    lines = [(None, 9.0), (at(1, 6), 8.0), (at(1, 8), 4.0), (at(2, 1), None), (at(3, 1), 0.5), (at(3, 1), 0.5), (at(6, 10), 2.0), (at(6, 13), 7.0)]
    found = asof.report_seen(spark.createDataFrame(events, "id long, email string, logged_at timestamp, action string"),
                             spark.createDataFrame(lines, "loaded_at timestamp, sales_quantity double"), date(2026, 3, 5)).collect()
    waited = (4, "a@x.com", at(4, 8), at(1, 8), True, 3, 1.0)
    assert as_multiset(found) == as_multiset([
        (1, "a@x.com", at(1, 7), None, None, None, None), (2, None, at(1, 8), at(1, 8), True, 0, 0.0), (3, "a@x.com", at(1, 8), at(1, 8), True, 0, 0.0),
        waited, waited, (5, "a@x.com", at(6, 12), at(6, 9), False, 1, 2.0)])


def test_billing_lines_are_read_for_hours_and_for_moments_only(spark, small):
    plan = log_jobs.report_seen_by_users(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet [billing_date") == 2


def _expected_records(file_id, layout, body):
    needed, name = (8, 2) if layout == "bm" else (6, 4)
    rows = [r for r in csv.reader(io.StringIO(body, newline="")) if r][1:]
    for number, cells in enumerate(rows, 1):
        good = [c or None for c in cells] if len(cells) >= needed else None
        yield (file_id, number, *((good[1], good[name], good[5]) if good else (None,) * 3), good is None)


def test_roster_file_gives_the_rows_of_the_roster_table(spark, small):
    rows = read_table(spark, small, "roster_bm").orderBy("row_no").collect()
    text = io.StringIO(newline="")
    writer = csv.writer(text)
    writer.writerows([["h"] * 10, *[[*("" if v is None else v for v in tuple(r)[1:]), "a remark", ""] for r in rows], ["cut", "short"]])
    files = spark.createDataFrame([(1, "bm", text.getvalue())], "file_id long, layout string, body string")
    records = roster_files.records(files)
    found = roster_files.roster_rows(records, "bm").orderBy("record_no").collect()
    assert [tuple(r)[2:] for r in found] == [tuple(v or None for v in tuple(r)[1:]) for r in rows]
    assert roster_files.quarantine(records).count() == 1


def test_alerts_are_counted_once(spark, tmp_path):
    # made-up failures in three deliveries, some of them an hour or more late
    rng = random.Random(2)
    tables, root = str(tmp_path / "tables"), str(tmp_path / "root")
    window, delay, reached = timedelta(minutes=15), timedelta(minutes=10), datetime.min
    expected, alerted = Counter(), Counter()
    for turn in range(3):
        rows = []
        for i in range(60):
            at = START.replace(tzinfo=None) + timedelta(minutes=60 * turn + rng.randrange(60) - rng.choice([0, 0, 90]), seconds=rng.randrange(60))
            rows.append((100 * turn + i, f"{i % 3}@x.com", "1.1.1.1", str(at), int(i % 10 == 0)))
            for k in range(15) if i % 10 else ():
                begin = at.replace(second=0) - timedelta(minutes=k)
                expected[f"{i % 3}@x.com", begin] += 1
                alerted[f"{i % 3}@x.com", begin] += begin + window > reached
        reached = max(reached, max(datetime.fromisoformat(r[3]) for r in rows) - delay)
        spark.createDataFrame(rows, SCHEMAS["login_attempts"]).coalesce(1).write.mode("append").parquet(f"{tables}/login_attempts.parquet")
        found = jobs.login_alert_stream(spark, tables, root).collect()
    rows = [(*key, n, alerted[key], n - alerted[key], alerted[key] >= 5) for key, n in expected.items()]
    assert as_multiset(found) == as_multiset(rows) and any(r.late for r in found)
    assert as_multiset(r[:3] for r in found) == as_multiset(r[:3] for r in log_jobs.login_lockout_sliding_approx(spark, tables).collect())
