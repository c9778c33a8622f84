from pyspark.sql import functions as F

from salespulse.operators import access_sql
from salespulse.plans import access_jobs, report_jobs
from tests.helpers import as_multiset, duck_rows


def test_visibility_laws(spark, small):
    vis = access_jobs.scope_visibility_all_users(spark, small).collect()
    total = report_jobs.build_report(spark, small).count()
    assert vis and all(r["total_rows"] == total and r["visible_rows"] <= total for r in vis)
    assert all(r["visible_rows"] == total for r in vis if r["scope_type"] in (None, "", "ALL"))


def test_scoped_rows_are_a_subset(spark, small):
    report = report_jobs.build_report(spark, small)
    user = spark.read.parquet(f"{small}/portal_users.parquet").where(
        (F.col("scope_type") == "SO") & (F.col("is_active") == 1)).orderBy("id").first()
    scoped = access_jobs.scoped_report_one_user(spark, small, user["email"])
    assert scoped.exceptAll(report.select(*scoped.columns)).count() == 0


def test_access_queries_against_sql(spark, small):
    for fn, sql in [(access_jobs.region_canonical, access_sql.REGION_CANONICAL),
                    (access_jobs.user_office_entitlements, access_sql.USER_OFFICE_ENTITLEMENTS)]:
        assert as_multiset(fn(spark, small).collect()) == as_multiset(duck_rows(small, sql))
