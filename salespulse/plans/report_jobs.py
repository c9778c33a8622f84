"""Report jobs: the report, its variants, its building blocks and its rollups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salespulse.functions.calendar import parse_date, period_table, report_periods
from salespulse.operators import dims, reconcile, report, rollups, sales
from salespulse.plans.snapshots import read_partition, write_partition
from salespulse.session import job_dir
from salespulse.sources.tables import read_table

REPORT_INPUTS = ("billing_lines", "customer_master", "sales_offices", "se_assignments")
PREVIOUS_AS_OF = date(2026, 12, 9)


def _inputs(spark: SparkSession, tables_dir: str):
    return [read_table(spark, tables_dir, t) for t in REPORT_INPUTS]


def _base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.base_sales(read_table(spark, tables_dir, "billing_lines"))


def build_report(spark: SparkSession, tables_dir: str, as_of: date | str = sales.DEFAULT_AS_OF,
                 executives_mode: str = "distinct") -> DataFrame:
    """The report for ``as_of`` as an unordered DataFrame, without writing it."""
    lines, customers, offices, executives = _inputs(spark, tables_dir)
    return report.sales_report(lines, customers, offices, executives, parse_date(as_of), executives_mode)


def sales_performance_report(spark: SparkSession, tables_dir: str, as_of: date | str = sales.DEFAULT_AS_OF,
                             snapshot_root: str | None = None) -> DataFrame:
    """Build the report, store it as the ``as_of`` partition of the report snapshot table (a rerun
    replaces that partition only) and return the stored rows in delivered order."""
    as_of = parse_date(as_of)
    root = snapshot_root or job_dir(spark, "report_snapshot", tables_dir)
    built = build_report(spark, tables_dir, as_of)
    write_partition(built, root, "as_of", as_of)
    stored = read_partition(spark, root, built.schema, "as_of", T.DateType(), as_of).drop("as_of")
    return report.order_report(stored)


def sales_report_single_executive(spark: SparkSession, tables_dir: str,
                                  as_of: date | str = sales.DEFAULT_AS_OF) -> DataFrame:
    """The report with at most one executive per customer (lowest employee id)."""
    return build_report(spark, tables_dir, as_of, executives_mode="first")


def sales_report_last_month_anchor(spark: SparkSession, tables_dir: str,
                                   as_of: date | str = sales.DEFAULT_AS_OF) -> DataFrame:
    """The older report variant anchored on last month's buyers."""
    lines, customers, offices, executives = _inputs(spark, tables_dir)
    return report.order_report(
        report.sales_report_last_month_anchor(lines, customers, offices, executives, parse_date(as_of))
    )


def base_sales_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _base(spark, tables_dir)


def latest_customer_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.latest_customer_group(_base(spark, tables_dir))


def report_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.report_keys(_base(spark, tables_dir))


def period_averages(spark: SparkSession, tables_dir: str, as_of: date | str = sales.DEFAULT_AS_OF) -> DataFrame:
    return sales.period_averages(_base(spark, tables_dir), report_periods(parse_date(as_of)))


def last_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.last_order_date(_base(spark, tables_dir))


def last_order_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.last_order_date(_base(spark, tables_dir), keys=("customer_id",))


def _averages(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    return period_averages(spark, tables_dir, as_of)


def period_differences(spark: SparkSession, tables_dir: str, as_of: date | str = sales.DEFAULT_AS_OF) -> DataFrame:
    diffs = sales.differences()
    return _averages(spark, tables_dir, as_of).select(*sales.KEY, *[c.alias(n) for n, c in diffs.items()])


def growth_ratios(spark: SparkSession, tables_dir: str, as_of: date | str = sales.DEFAULT_AS_OF) -> DataFrame:
    ratios = sales.growth_ratios()
    return _averages(spark, tables_dir, as_of).select(*sales.KEY, *[c.alias(n) for n, c in ratios.items()])


def sales_trend_label(spark: SparkSession, tables_dir: str, as_of: date | str = sales.DEFAULT_AS_OF) -> DataFrame:
    return _averages(spark, tables_dir, as_of).select(
        *sales.KEY, sales.trend(F.col("MTD"), F.col("LYMTD")).alias("Sales_Trend")
    )


def active_report_keys(spark: SparkSession, tables_dir: str, as_of: date | str = sales.DEFAULT_AS_OF) -> DataFrame:
    return _averages(spark, tables_dir, as_of).where(sales.active()).select(*sales.KEY, "LM", "MTD", "LYMTD", "LYSM")


def customer_name_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.customer_names(read_table(spark, tables_dir, "customer_master"))


def office_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.office_rows(read_table(spark, tables_dir, "sales_offices"))


def executive_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.executive_distinct(read_table(spark, tables_dir, "se_assignments"))


def executive_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.executive_first(read_table(spark, tables_dir, "se_assignments"))


def report_as_text(spark: SparkSession, tables_dir: str, as_of: date | str = sales.DEFAULT_AS_OF) -> DataFrame:
    return report.report_as_text(build_report(spark, tables_dir, as_of))


def _kept(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    return report.report_metrics(read_table(spark, tables_dir, "billing_lines"), parse_date(as_of))


def report_geography_rollup(spark: SparkSession, tables_dir: str, as_of: date | str = sales.DEFAULT_AS_OF) -> DataFrame:
    return rollups.geography_rollup(_kept(spark, tables_dir, as_of), read_table(spark, tables_dir, "sales_offices"), report_periods(parse_date(as_of)))


def report_executive_rollup(spark: SparkSession, tables_dir: str, as_of: date | str = sales.DEFAULT_AS_OF) -> DataFrame:
    return rollups.executive_rollup(_kept(spark, tables_dir, as_of), read_table(spark, tables_dir, "se_assignments"), report_periods(parse_date(as_of)))


def report_customer_rollup(spark: SparkSession, tables_dir: str, as_of: date | str = sales.DEFAULT_AS_OF) -> DataFrame:
    return rollups.customer_rollup(_kept(spark, tables_dir, as_of), read_table(spark, tables_dir, "customer_master"), report_periods(parse_date(as_of)))


def trend_mix_by_region(spark: SparkSession, tables_dir: str, as_of: date | str = sales.DEFAULT_AS_OF) -> DataFrame:
    return rollups.trend_mix_by_region(_kept(spark, tables_dir, as_of), read_table(spark, tables_dir, "sales_offices"))


def calendar_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comparison periods of the report for every billing day."""
    lines = read_table(spark, tables_dir, "billing_lines")
    return period_table(lines.select(F.col("billing_date").alias("as_of")).distinct())


def billing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.billing_reconciliation(read_table(spark, tables_dir, "billing_lines"))


def master_data_gaps(spark: SparkSession, tables_dir: str, as_of: date | str = sales.DEFAULT_AS_OF) -> DataFrame:
    _, customers, offices, executives = _inputs(spark, tables_dir)
    return reconcile.master_data_gaps(active_report_keys(spark, tables_dir, as_of), customers, offices, executives)


def report_changes(spark: SparkSession, tables_dir: str, as_of: date | str = sales.DEFAULT_AS_OF,
                   previous: date | str = PREVIOUS_AS_OF) -> DataFrame:
    return reconcile.report_changes(_base(spark, tables_dir), parse_date(as_of), parse_date(previous))


def report_sql_text() -> str:
    """The report as one parameterised Spark SQL text (see ``sales_report.sql``)."""
    from importlib import resources

    return resources.files("salespulse.plans").joinpath("sales_report.sql").read_text()


def sales_report_sql_text(spark: SparkSession, tables_dir: str, as_of: date | str = sales.DEFAULT_AS_OF,
                          floor_date: date | str = sales.FLOOR_DATE, products=sales.REPORT_PRODUCTS) -> DataFrame:
    """Run the report's SQL text over the input tables, with bound parameters. The session's own views stay as they are.
    Each product is a parameter of its own, so that the list reaches the scan as a filter."""
    wanted = {f"product_{i}": p for i, p in enumerate(products)}
    text = report_sql_text().replace(":products", ", ".join(f":{name}" for name in wanted) or "NULL")
    args = {"as_of": parse_date(as_of), "floor_date": parse_date(floor_date), **wanted}
    return spark.sql(text, args=args, **dict(zip(REPORT_INPUTS, _inputs(spark, tables_dir), strict=True)))
