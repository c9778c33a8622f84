from datetime import date, datetime, timedelta

import pytest

from salespulse.functions.calendar import report_periods
from salespulse.operators import report, report_sql, sales
from salespulse.plans import report_jobs
from salespulse.sources.tables import SCHEMAS, read_table
from tests.helpers import as_multiset, duck_rows


def _compare(spark, tables, fn, sql):
    df = fn(spark, tables)
    assert as_multiset(df.collect()) == as_multiset(duck_rows(tables, sql))


def _tables(spark, folder, **rows):
    for name in ("billing_lines", "customer_master", "sales_offices", "se_assignments"):
        spark.createDataFrame(rows.get(name, []), SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _line(number, day, quantity):
    values = {"billing_doc": number, "item_no": 10, "billing_date": date.fromisoformat(day), "loaded_at": datetime(2026, 12, 31),
              "customer_id": "100000001", "customer_group": "Retail", "sales_office_id": "2101",
              "product_hierarchy1": "Milk", "material": "M1", "sales_quantity": quantity}
    return tuple(values[f] for f in SCHEMAS["billing_lines"].fieldNames())


def test_older_report_worked_by_hand(spark, tmp_path):
    lines = [_line(1, "2026-11-10", 30.0), _line(2, "2026-12-15", 15.0), _line(3, "2026-12-16", 99.0)]
    tables = _tables(spark, tmp_path / "a", billing_lines=lines)
    rows = report_jobs.sales_report_last_month_anchor(spark, tables, as_of="2026-12-16").collect()
    assert len(rows) == 1
    expected = {"LM": 1.0, "LMTD": 2.0, "MTD": 1.0, "LYMTD": None, "LYSM": None, "YoY_Abs_LPD_Diff": None,
                "MTD_vs_LMTD_Abs_LPD_Diff": -1.0, "Sales_Trend": "New Customer", "CustomerGroup": "Retail"}
    assert {k: rows[0][k] for k in expected} == expected
    only_new = _tables(spark, tmp_path / "b", billing_lines=lines[1:])  # nothing bought last month
    assert report_jobs.sales_report_last_month_anchor(spark, only_new, as_of="2026-12-16").count() == 0


def test_small_quantities_count(spark, tmp_path):
    tables = _tables(spark, tmp_path, billing_lines=[_line(1, "2026-12-01", 0.0000004), _line(2, "2026-12-02", 0.0000004)])
    assert report_jobs.period_averages(spark, tables).first()["MTD"] == pytest.approx(0.0000008 / 15)


def test_building_blocks(spark, small):
    for fn, sql in [
        (report_jobs.period_averages, report_sql.PERIOD_AVERAGES),
        (report_jobs.latest_customer_group, report_sql.LATEST_CUSTOMER_GROUP),
        (report_jobs.office_dedup, report_sql.OFFICE_DEDUP),
        (report_jobs.executive_first, report_sql.EXECUTIVE_FIRST),
        (report_jobs.report_geography_rollup, report_sql.REPORT_GEOGRAPHY_ROLLUP),
    ]:
        _compare(spark, small, fn, sql)


def test_report_as_text_parses_back(spark, small):
    typed = report_jobs.build_report(spark, small).collect()
    text = report_jobs.report_as_text(spark, small).collect()
    assert len(typed) == len(text)
    assert all(v is not None for r in text for v in r)
    key = ("SO", "CustomerID", "Product", "SE_EmpID", "SE_Name", "SE_Mobile")
    by_key = {tuple(r[k] or "" for k in key): r for r in text}
    for r in typed:
        t = by_key[tuple(r[k] or "" for k in key)]
        assert float(t["MTD"]) == r["MTD"]
        assert t["Last_Order_Date"] == r["Last_Order_Date"].isoformat()


def test_fused_plan_reads_the_fact_once_without_python(spark, small):
    df = report_jobs.build_report(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("billing_lines") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rolled_up_trend_compares_exact_totals(spark, tmp_path):
    """Two products sum to last year's volume, though not in floating-point averages."""
    def line(number, day, quantity, office="2101", customer="100000001"):
        row = dict(zip(SCHEMAS["billing_lines"].fieldNames(), _line(number, day, quantity), strict=True))
        return tuple((row | {"customer_id": customer, "sales_office_id": office}).values())
    lines = [line(1, "2026-12-01", 1.5), line(2, "2026-12-01", 3.0, customer="100000002"), line(3, "2025-12-01", 4.5, customer="100000003")]
    row = report_jobs.report_geography_rollup(spark, _tables(spark, tmp_path, billing_lines=lines), "2026-12-16").collect()
    assert [(r.customers, r.MTD == r.LYMTD, r.Sales_Trend) for r in row] == [(3, True, "Stagnant")]


@pytest.mark.parametrize(("first", "last"), [("2026-11-28", "2026-12-07"), ("2024-02-27", "2024-03-03"), ("2026-12-13", "2026-12-13")])
def test_running_sums_equal_one_day_reports(spark, small, first, last):
    """Over a month end, a Sunday and 29 February."""
    first, last = date.fromisoformat(first), date.fromisoformat(last)
    base = sales.base_sales(read_table(spark, small, "billing_lines")).where("customer_id < '100300000' OR customer_id = '100990017'")
    found = report.range_averages(sales.daily_rollup(base), first, last).collect()
    ranged = {(r.as_of, r.customer_id, r.sales_office_id, r.product_hierarchy1): tuple(r)[4:] for r in found}
    names = found[0].__fields__[4:]
    assert len(ranged) == len(found)
    for i in range((last - first).days + 1):
        day = first + timedelta(days=i)
        for r in sales.period_averages(base, report_periods(day)).collect():
            assert tuple(r[n] for n in names) == ranged.get((day, *tuple(r)[:3]), (0.0,) * 8)
