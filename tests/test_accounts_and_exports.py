"""Written users tables and export documents, read back and compared with rows worked out otherwise."""

import json
from collections import Counter

from pyspark.sql import functions as F

from salespulse.functions.timefmt import displayed_time, next_refresh
from salespulse.operators import access, export
from salespulse.plans import access_jobs, report_jobs
from salespulse.sources.tables import read_table


def test_documents_hold_all_visible_rows(spark, small, tmp_path):
    docs, parts = access_jobs.write_export(spark, small, out_dir=str(tmp_path))
    users = read_table(spark, small, "portal_users")
    report = report_jobs.build_report(spark, small).cache()
    chosen = users.where("is_active = 1").groupBy("scope_type").agg(F.min("email").alias("email")).collect()
    assert len(chosen) > 1
    for row in chosen:
        visible = access.scoped_report_for(spark, report, users, row.email)
        expected = Counter(tuple(r) for r in visible.select(*[F.col(c).cast("string") for c in report.columns]).collect())
        mine = export.data_of(docs.where(F.col("email") == row.email).first(), parts)
        assert Counter(tuple(r.data) for r in mine.collect()) == expected
    summary = {r.email: r.n for r in export.document_summary(docs, parts).groupBy("email").agg(F.sum("part_rows").alias("n")).collect()}
    assert summary == {r.email: r.visible_rows for r in access.scope_visibility(report, users).collect()}
    report.unpersist()


def test_displayed_times():
    assert displayed_time("2026-12-16 09:05:00") == "16 Dec, 09:05 AM"
    assert [displayed_time(next_refresh(f"2026-12-16 {t}:00")) for t in ("08:59", "09:00")] == ["16 Dec, 09:00 AM", "17 Dec, 09:00 AM"]
