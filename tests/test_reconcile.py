from datetime import date

import pytest

from salespulse.functions.calendar import period_table, report_periods
from salespulse.operators import activity, reconcile_sql
from salespulse.plans import log_jobs, report_jobs
from tests.helpers import as_multiset, duck_rows


@pytest.mark.parametrize("job, sql", [
    (report_jobs.billing_reconciliation, reconcile_sql.BILLING_RECONCILIATION),
    (report_jobs.calendar_periods, reconcile_sql.CALENDAR_PERIODS),
    (report_jobs.master_data_gaps, reconcile_sql.MASTER_DATA_GAPS),
    (report_jobs.report_changes, reconcile_sql.REPORT_CHANGES),
    (log_jobs.portal_sessions, reconcile_sql.PORTAL_SESSIONS),
])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_equals_sql(spark, data_dir, tables, job, sql):
    folder = f"{data_dir}/{tables}"
    assert as_multiset(job(spark, folder).collect()) == as_multiset(duck_rows(folder, sql))


def test_period_table_equals_the_report_periods(spark):
    days = [date(2024, 2, 29), date(2025, 3, 31), date(2026, 11, 1), date(2026, 12, 6), date(2026, 12, 7)]
    rows = period_table(spark.createDataFrame([(d,) for d in days], "as_of date")).collect()
    assert {tuple(r) for r in rows} == {(d, p.name, p.lo, p.hi, p.days) for d in days for p in report_periods(d)}


def test_sessions_over_bucket_edges(spark):
    # made-up usage events: (id, hour, action)
    events = [(1, 0, "Tab Switch"), (2, 11, "Tab Switch"), (3, 23, "Tab Switch"), (4, 36, "Session End"),
              (5, 37, "Tab Switch"), (6, 38, "Login"), (7, 38, "Logout"), (8, 100, "Tab Switch")]
    rows = spark.createDataFrame(events, "id long, hour long, action string").selectExpr(
        "id", "'a@x.com' AS email", "timestamp_seconds(hour * 3600) AS logged_at", "action")
    found = {(r.first_id, r.events, r.seconds, r.closed) for r in activity.portal_sessions(rows).collect()}
    assert found == {(1, 3, 23 * 3600, False), (4, 1, 0, True), (5, 1, 0, False), (6, 2, 0, True), (8, 1, 0, False)}


def test_reconciliation_holds_no_group_for_each_line(spark, small, capsys):
    report_jobs.billing_reconciliation(spark, small).explain()
    aggregates = [line for line in capsys.readouterr().out.splitlines() if "Aggregate" in line]
    assert aggregates and not any("billing_doc" in line for line in aggregates)
