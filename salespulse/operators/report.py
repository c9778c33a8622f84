"""The sales-performance report: kept keys joined to their dimensions, 28 columns.

Three variants:

* :func:`sales_report` – the current report; one row per kept key and distinct executive of the
  customer (``executives="distinct"``) or one row per kept key (``executives="first"``).
* :func:`sales_report_last_month_anchor` – the older variant anchored on last month's buyers, with
  the customer group in the key, inclusive "to date" ends and nulls instead of zeros.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salespulse.functions.calendar import PERIOD_NAMES, last_month_anchor_periods, report_periods
from salespulse.operators import dims, sales
from salespulse.operators.joins import broadcast_if_small

REPORT_COLUMNS = (
    "State", "Region", "PLANT_NAME", "SO_Name", "SO", "CustomerID", "CustomerName", "CustomerGroup",
    "SE_EmpID", "SE_Name", "SE_Mobile", "Product",
    *PERIOD_NAMES,
    "YoY_Abs_LPD_Diff", "MTD_vs_LMTD_Abs_LPD_Diff", "MTD_vs_LYMTD_Abs_LPD_Diff", "Sales_Trend",
    "YoY_Growth_Percentage", "MTD_vs_LMTD_Growth_Percentage", "MTD_vs_LYMTD_Growth_Percentage",
    "Last_Order_Date",
)
REPORT_KEY = ("SO", "CustomerID", "Product", "SE_EmpID", "SE_Name", "SE_Mobile")
TEXT_COLUMNS = tuple(c for c in REPORT_COLUMNS[:12] + ("Sales_Trend",))


def _rename_out() -> dict[str, Column]:
    return {
        "State": F.col("state"), "Region": F.col("region_name"), "PLANT_NAME": F.col("plant_name"),
        "SO_Name": F.col("short_name"), "SO": F.col("sales_office_id"), "CustomerID": F.col("customer_id"),
        "CustomerName": F.col("customer_name"), "SE_EmpID": F.col("employee_id"),
        "SE_Name": F.col("employee_name"), "SE_Mobile": F.col("employee_mobile"),
        "Product": F.col("product_hierarchy1"), "Last_Order_Date": F.col("last_order_date"),
    }


def _project(joined: DataFrame) -> DataFrame:
    names = _rename_out()
    return joined.select(*[names.get(c, F.col(c)).alias(c) for c in REPORT_COLUMNS])


def report_metrics(lines: DataFrame, as_of: date, floor_date: date = sales.FLOOR_DATE,
                   products=sales.REPORT_PRODUCTS) -> DataFrame:
    """Kept keys of the report with all metric columns, before any dimension join."""
    base = sales.base_sales(lines, floor_date, products)
    return sales.kept_keys(sales.key_metrics(base, report_periods(as_of)))


def report_from_base(base: DataFrame, customers: DataFrame, offices: DataFrame, executives: DataFrame,
                     as_of: date, executives_mode: str = "distinct") -> DataFrame:
    """The report from base rows (or their daily rollup) instead of raw billing lines."""
    kept = sales.kept_keys(sales.key_metrics(base, report_periods(as_of)))
    return _with_dimensions(kept, customers, offices, executives, executives_mode)


def sales_report(lines: DataFrame, customers: DataFrame, offices: DataFrame, executives: DataFrame,
                 as_of: date, executives_mode: str = "distinct", floor_date: date = sales.FLOOR_DATE,
                 products=sales.REPORT_PRODUCTS) -> DataFrame:
    """The report for ``as_of``. Joins: plant master (deduplicated, broadcast when small), the
    customer's executives (fan-out for ``distinct``), the customer name. Unordered; see
    :func:`order_report` for the delivered order."""
    kept = report_metrics(lines, as_of, floor_date, products)
    return _with_dimensions(kept, customers, offices, executives, executives_mode)


def _with_dimensions(kept: DataFrame, customers: DataFrame, offices: DataFrame, executives: DataFrame,
                     executives_mode: str) -> DataFrame:
    office = broadcast_if_small(dims.office_rows(offices), dims.OFFICE_BROADCAST_ROWS)
    if executives_mode == "distinct":
        execs = dims.executive_distinct(executives)
    elif executives_mode == "first":
        execs = dims.executive_first(executives)
    else:
        raise ValueError(f"executives_mode must be 'distinct' or 'first', not {executives_mode!r}")
    joined = (
        kept.join(office, kept["sales_office_id"] == office["plant"], "left")
        .join(execs, "customer_id", "left")
        .join(dims.customer_names(customers), "customer_id", "left")
    )
    return _project_with(joined, ("as_of",)) if "as_of" in kept.columns else _project(joined)


def order_report(report: DataFrame) -> DataFrame:
    """Delivered order: MTD vs last year's MTD difference ascending (nulls first), then the key."""
    return report.orderBy(F.asc_nulls_first("MTD_vs_LYMTD_Abs_LPD_Diff"),
                          *[F.asc_nulls_first(c) for c in REPORT_KEY])


def sales_report_last_month_anchor(lines: DataFrame, customers: DataFrame, offices: DataFrame,
                                   executives: DataFrame, as_of: date,
                                   floor_date: date = sales.FLOOR_DATE,
                                   products=sales.REPORT_PRODUCTS) -> DataFrame:
    """Older report: rows are last month's (customer, group, office, product) combinations with an
    average above the threshold. Other periods are summed per (customer, office, product), so their
    values repeat over a customer's groups; they stay null when missing and a null office matches
    nothing. Dimensions are joined as stored: every plant-master row, distinct executives of all
    divisions, distinct customer names."""
    periods = last_month_anchor_periods(as_of)
    by_name = {p.name: p for p in periods}
    base = sales.base_sales(lines, floor_date, products).where(F.col("customer_group").isNotNull())
    keys4 = ("customer_id", "customer_group", "sales_office_id", "product_hierarchy1")
    sums = sales.key_sums(base, periods, keys=keys4).drop("latest_group")
    per_key3 = Window.partitionBy(*sales.KEY)
    per_customer = Window.partitionBy("customer_id")
    metrics = sums.select(
        *keys4,
        *[
            (sales.average(F.col(n), by_name[n].days) if n == "LM" else
             F.when(F.col("sales_office_id").isNotNull(),
                    sales.average(F.sum(n).over(per_key3), by_name[n].days))).alias(n)
            for n in PERIOD_NAMES
        ],
        F.max("last_order_date").over(per_customer).alias("last_order_date"),
    ).where(F.col("LM") > F.lit(sales.ACTIVITY_THRESHOLD))
    metrics = (
        metrics.withColumns(sales.differences())
        .withColumn("Sales_Trend", sales.trend_nullable(F.col("MTD"), F.col("LYMTD")))
        .withColumns(sales.growth_ratios())
        .withColumnRenamed("customer_group", "CustomerGroup")
    )
    office = broadcast_if_small(offices, dims.OFFICE_BROADCAST_ROWS)
    execs = executives.select("customer_id", "employee_id", "employee_name", "employee_mobile").distinct()
    names = customers.select("customer_id", "customer_name").distinct()
    joined = (
        metrics.join(office, metrics["sales_office_id"] == office["plant"], "left")
        .join(execs, "customer_id", "left")
        .join(names, "customer_id", "left")
    )
    return _project(joined)


def report_as_text(report_df: DataFrame) -> DataFrame:
    """All-text projection for display: null -> '', numbers as text that parses back to the same
    double, dates as yyyy-MM-dd, text unchanged."""
    return report_df.select(
        *[F.coalesce(F.col(f).cast("string"), F.lit("")).alias(f) for f in report_df.columns]
    )


def report_range(rollup: DataFrame, customers: DataFrame, offices: DataFrame, executives: DataFrame,
                 first: date, last: date, executives_mode: str = "distinct", only: Collection[date] | None = None) -> DataFrame:
    """Reports for every ``as_of`` in [first, last], or those in ``only``, in one plan, tagged with ``as_of``.

    Last order date and latest customer group do not depend on the report date and are computed
    once per key. The averages of all report dates come from :func:`range_averages`."""
    # a first step per group needs no sorting, unlike the latest group itself
    latest = rollup.groupBy(*sales.KEY, "customer_group").agg(F.max("billing_date").alias("billing_date"))
    per_key = sales.key_sums(latest, ()).select(*sales.KEY, "last_order_date", "latest_group")
    per_key = per_key.withColumn(
        "CustomerGroup", F.max("latest_group").over(Window.partitionBy("customer_id")).getField("group")
    ).drop("latest_group")
    kept = (
        range_averages(rollup, first, last, only).where(sales.active())
        .join(per_key, list(sales.KEY))
        .withColumns(sales.differences())
        .withColumn("Sales_Trend", sales.trend(F.col("MTD"), F.col("LYMTD")))
        .withColumns(sales.growth_ratios())
    )
    return _with_dimensions(kept, customers, offices, executives, executives_mode)


def range_averages(rollup: DataFrame, first: date, last: date, only: Collection[date] | None = None) -> DataFrame:
    """Averages per day of every period, for each ``as_of`` in [first, last] (or in ``only``) and each key with a known office and
    a row in one of the periods.

    The first days and ends of all periods cut the calendar into stretches. Quantities are summed once per key and stretch,
    and these sums are added up for the periods that hold the stretch. Report dates share many periods, so each average is
    taken once per key; periods without rows cost nothing. A stretch lies in a few periods for each report date, so ranges
    of a month or so suit best."""
    days = [first + timedelta(days=i) for i in range((last - first).days + 1)]
    days = [day for day in days if only is None or day in only]
    spans = sorted({(p.lo, p.hi, p.days) for day in days for p in report_periods(day) if p.days and p.lo < p.hi})
    cuts = sorted({cut for lo, hi, _ in spans for cut in (lo, hi)})
    holding = [[i for i, (lo, hi, _) in enumerate(spans) if lo <= cut < hi] for cut in cuts]
    # for each day from the first cut on, the number of cuts up to it, less one
    stretch = F.lit([bisect_right(cuts, cuts[0] + timedelta(days=i)) - 1 for i in range((cuts[-1] - cuts[0]).days + 1)])
    d = F.col("billing_date")
    summed = (rollup.where((d >= F.lit(cuts[0])) & (d < F.lit(cuts[-1])) & F.col("sales_office_id").isNotNull())
              .groupBy(*sales.KEY, F.get(stretch, F.datediff(d, F.lit(cuts[0]))).alias("stretch")).agg(F.sum("units").alias("units")))
    held = F.array(*[F.array(*map(F.lit, found)).cast("array<int>") for found in holding])
    average = (F.sum("units") / F.get(F.lit([n for *_, n in spans]), F.col("span"))).cast("double")
    averages = (summed.select(*sales.KEY, "units", F.explode(F.get(held, F.col("stretch"))).alias("span"))
                .groupBy(*sales.KEY, "span").agg(average.alias("average"))
                .groupBy(*sales.KEY).agg(F.map_from_entries(F.collect_list(F.struct("span", "average"))).alias("averages")))
    number = {span: i for i, span in enumerate(spans)}
    places = [(day, *(number.get((p.lo, p.hi, p.days), -1) for p in report_periods(day))) for day in days]
    calendar = rollup.sparkSession.createDataFrame(places, ", ".join(["as_of date", *[f"{n}_span int" for n in PERIOD_NAMES]]))
    rows = averages.withColumn("as_of", F.explode(F.lit(days))).join(F.broadcast(calendar), "as_of")  # one row per day
    return rows.select(*sales.KEY, "as_of", *[
        F.coalesce(F.try_element_at("averages", F.col(f"{name}_span")), F.lit(0.0)).alias(name) for name in PERIOD_NAMES])


def _project_with(joined: DataFrame, extra: tuple[str, ...]) -> DataFrame:
    names = _rename_out()
    return joined.select(*[names.get(c, F.col(c)).alias(c) for c in REPORT_COLUMNS], *extra)
