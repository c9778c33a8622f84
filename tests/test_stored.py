from datetime import date

from pyspark.sql import functions as F

from salespulse.operators import signin
from salespulse.plans import refresh_jobs
from salespulse.plans.snapshots import has_partition, read_partition, write_partition
from salespulse.session import list_names, work_dir
from tests.helpers import as_multiset


def test_an_empty_build_replaces_the_old_one(spark, tmp_path):
    day, rows = date(2026, 12, 1), spark.range(5)
    kind = spark.createDataFrame([], "d date").schema["d"].dataType
    write_partition(rows, str(tmp_path), "day", day)
    write_partition(rows, str(tmp_path), "day", date(2026, 12, 2))
    assert read_partition(spark, str(tmp_path), rows.schema, "day", kind, day).count() == 5
    write_partition(rows.where("id < 0"), str(tmp_path), "day", day)
    assert has_partition(spark, str(tmp_path), "day", day)
    assert read_partition(spark, str(tmp_path), rows.schema, "day", kind, day).count() == 0
    assert read_partition(spark, str(tmp_path), rows.schema, "day", kind, date(2026, 12, 2)).count() == 5


def test_backfill_rebuilds_only_chosen_days(spark, small, tmp_path):
    first, last = date(2026, 12, 5), date(2026, 12, 6)
    before = refresh_jobs.report_backfill_range(spark, small, first, last, str(tmp_path))
    files = {r[0] for r in before.select(F.input_file_name()).distinct().collect()}
    again = refresh_jobs.report_backfill_range(spark, small, first, last, str(tmp_path), rebuild=(last,))
    counts = {r.as_of: r["count"] for r in again.groupBy("as_of").count().collect()}
    assert counts == {r.as_of: r["count"] for r in before.groupBy("as_of").count().collect()} and set(counts) == {first, last}
    kept = {r[0] for r in again.where(F.col("as_of") == F.lit(first)).select(F.input_file_name()).distinct().collect()}
    assert kept <= files


def test_missing_outcome_is_no_failure(spark):
    # made-up sign-in attempts
    rows = [(1, "a@x.com", "1.1.1.1", "2026-01-01 00:00:00", None), (2, "a@x.com", "1.1.1.1", "2026-01-01 00:01:00", 0)]
    attempts = spark.createDataFrame(rows, "id long, email string, ip_address string, attempted_at string, success int")
    found = {r.id: (r.failures, r.locked) for r in signin.lockout_rolling(attempts).collect()}
    assert found == {1: (0, False), 2: (1, False)}


def test_late_lines_reach_only_rebuilt_days(spark, small, tmp_path):
    first, last, early = date(2026, 12, 5), date(2026, 12, 6), "2026-12-01 00:00:00"
    rows = refresh_jobs.report_days_rebuild(spark, small, (first,), early, first, last, str(tmp_path)).drop("rebuilt")
    now = refresh_jobs.report_backfill_range(spark, small, first, last, f"{tmp_path}/now")
    then = refresh_jobs.report_backfill_range(spark, small, first, last, f"{tmp_path}/then", loaded_before=early)
    expected = now.where(F.col("as_of") == F.lit(first)).unionByName(then.where(F.col("as_of") == F.lit(last)))
    assert as_multiset(rows.collect()) == as_multiset(expected.collect())
    assert as_multiset(now.collect()) != as_multiset(then.collect())


def test_rebuild_reads_the_lines_once_and_builds_its_days_together(spark, small, tmp_path):
    rollups = f"{work_dir(spark)}/salespulse/report_backfill_rollup"
    before, days = len(list_names(spark, rollups)), (date(2026, 12, 5), date(2026, 12, 7))
    rows = refresh_jobs.report_days_rebuild(spark, small, days, "2026-12-01 00:00:00", days[0], days[1], str(tmp_path))
    assert {r.as_of for r in rows.where("rebuilt").select("as_of").distinct().collect()} == set(days)
    assert len(list_names(spark, rollups)) == before + 1
    assert len([name for name in list_names(spark, str(tmp_path)) if name.startswith("build=")]) == 2
