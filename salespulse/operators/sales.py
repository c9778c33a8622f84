"""Report metrics: base rows, the fused period aggregation, differences, ratios and trend.

The report needs eight period sums, the last order date and the latest customer group per
(customer, office, product). Instead of one scan, one aggregation and one join per period, all of
them come from **one** aggregation over the base rows: each period is a conditional sum, so Spark
combines partial sums map-side and shuffles one row per key and task. A customer holding a large
share of the lines therefore does not skew the shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salespulse.functions.calendar import Period

# Parameters of the report's base filter.
FLOOR_DATE = date(2023, 1, 1)
REPORT_PRODUCTS = ("Milk", "Curd", "ButterMilk")
DEFAULT_AS_OF = date(2026, 12, 16)
# A key stays in the report if one of its comparison averages exceeds this volume per day.
ACTIVITY_THRESHOLD = 0.0001

KEY = ("customer_id", "sales_office_id", "product_hierarchy1")
BASE_COLUMNS = ("billing_date", "customer_id", "customer_group", "sales_office_id", "product_hierarchy1", "sales_quantity")

TREND_NEW, TREND_DECLINE, TREND_GROWTH, TREND_STAGNANT = "New Customer", "Decline", "Growth", "Stagnant"


def base_rows(lines: DataFrame, floor_date: date = FLOOR_DATE, products=REPORT_PRODUCTS) -> DataFrame:
    """Billing lines the report is built from: from ``floor_date`` on, no one-time customers (ids
    with a capital 'O'), and only the reported product lines, matched exactly. Copies stay."""
    return lines.where(
        (F.col("billing_date") >= F.lit(floor_date))
        & ~F.col("customer_id").contains("O")
        & F.col("product_hierarchy1").isin(*products)
    )


def base_sales(lines: DataFrame, floor_date: date = FLOOR_DATE, products=REPORT_PRODUCTS) -> DataFrame:
    """:func:`base_rows` with the columns that the report needs."""
    return base_rows(lines, floor_date, products).select(*BASE_COLUMNS)


def in_period(d: Column, p: Period) -> Column:
    upper = d <= F.lit(p.hi) if p.inclusive else d < F.lit(p.hi)
    return (d >= F.lit(p.lo)) & upper


def _latest_group_struct() -> Column:
    g, d = F.col("customer_group"), F.col("billing_date")
    return F.max(F.when(g.isNotNull(), F.struct(d.alias("date"), g.alias("group"))))


def key_sums(base: DataFrame, periods: tuple[Period, ...], keys=KEY) -> DataFrame:
    """One aggregation: per key, the sum of quantity (exact; a pre-summed ``units`` column is
    used when present, so a daily rollup of the base rows works as input too) in each period (null when the key has no row
    in it), the last billing date, and the (date, group) of its latest non-null customer group."""
    d = F.col("billing_date")
    q = F.col("units") if "units" in base.columns else quantity_units(F.col("sales_quantity"))
    aggs = [F.sum(F.when(in_period(d, p), q)).alias(p.name) for p in periods]
    aggs += [F.max(d).alias("last_order_date"), _latest_group_struct().alias("latest_group")]
    return base.groupBy(*keys).agg(*aggs)


def quantity_units(q: Column) -> Column:
    """Quantity as a decimal, for exact and order-independent sums."""
    return q.cast("decimal(38,18)")


def average(sum_col: Column, days: int | None) -> Column:
    """Average per day of an exact period sum; null when there is no row or no day count. The division is
    exact to 18 digits after the point, so ties round as in decimal arithmetic."""
    return (sum_col / F.lit(days)).cast("double") if days else F.lit(None).cast("double")


def with_averages(sums: DataFrame, periods: tuple[Period, ...], zero_fill: bool = True) -> DataFrame:
    """Replace period sums with averages per day (0 when missing, if ``zero_fill``)."""
    out = sums
    for p in periods:
        avg = average(F.col(p.name), p.days)
        out = out.withColumn(p.name, F.coalesce(avg, F.lit(0.0)) if zero_fill else avg)
    return out


def active(c_lm: str = "LM", c_mtd: str = "MTD", c_lymtd: str = "LYMTD", c_lysm: str = "LYSM") -> Column:
    t = F.lit(ACTIVITY_THRESHOLD)
    return (F.col(c_lm) > t) | (F.col(c_mtd) > t) | (F.col(c_lymtd) > t) | (F.col(c_lysm) > t)


def differences() -> dict[str, Column]:
    """Rounded differences of averages (halves away from zero)."""
    return {
        "YoY_Abs_LPD_Diff": F.round(F.col("LM") - F.col("LYSM"), 2),
        "MTD_vs_LMTD_Abs_LPD_Diff": F.round(F.col("MTD") - F.col("LMTD"), 2),
        "MTD_vs_LYMTD_Abs_LPD_Diff": F.round(F.col("MTD") - F.col("LYMTD"), 2),
    }


def _ratio(a: str, b: str) -> Column:
    return F.round((F.col(a) - F.col(b)) / F.nullif(F.col(b), F.lit(0.0)), 4)


def growth_ratios() -> dict[str, Column]:
    """Plain growth ratios (not times 100), null when the base is 0; never a division error."""
    return {
        "YoY_Growth_Percentage": _ratio("LM", "LYSM"),
        "MTD_vs_LMTD_Growth_Percentage": _ratio("MTD", "LMTD"),
        "MTD_vs_LYMTD_Growth_Percentage": _ratio("MTD", "LYMTD"),
    }


def trend(mtd: Column, lymtd: Column) -> Column:
    """Trend label of month-to-date volume against the same days last year; first rule wins."""
    return (
        F.when((lymtd == 0) & (mtd > 0), TREND_NEW)
        .when((mtd == 0) & (lymtd > 0), TREND_DECLINE)
        .when(mtd > lymtd, TREND_GROWTH)
        .when(mtd < lymtd, TREND_DECLINE)
        .otherwise(TREND_STAGNANT)
    )


def trend_nullable(mtd: Column, lymtd: Column) -> Column:
    """Trend rule of the older report, where missing periods are null instead of 0."""
    return (
        F.when((lymtd.isNull() | (lymtd == 0)) & (mtd > 0), TREND_NEW)
        .when((mtd == 0) & (lymtd > 0), TREND_DECLINE)
        .when(mtd > lymtd, TREND_GROWTH)
        .when(mtd < lymtd, TREND_DECLINE)
        .otherwise(TREND_STAGNANT)
    )


def key_metrics(base: DataFrame, periods: tuple[Period, ...]) -> DataFrame:
    """Per key: zero-filled averages, differences, ratios, trend, last order date and the
    customer's latest group. Keys with a null office are kept here (they carry group history). ``quantity`` holds the
    exact period sums, for totals over several keys."""
    sums = key_sums(base, periods).withColumn("quantity", F.struct(*[p.name for p in periods]))
    by_customer = Window.partitionBy("customer_id")
    return (
        with_averages(sums, periods)
        .withColumn("CustomerGroup", F.max("latest_group").over(by_customer).getField("group"))
        .withColumns(differences())
        .withColumn("Sales_Trend", trend(F.col("MTD"), F.col("LYMTD")))
        .withColumns(growth_ratios())
        .drop("latest_group")
    )


def kept_keys(metrics: DataFrame) -> DataFrame:
    """Keys that stay in the report: a known office and real volume in a comparison period."""
    return metrics.where(F.col("sales_office_id").isNotNull() & active())


def period_averages(base: DataFrame, periods: tuple[Period, ...]) -> DataFrame:
    """Averages per day of every period, one row per key with a known office."""
    sums = key_sums(base.where(F.col("sales_office_id").isNotNull()), periods)
    return with_averages(sums, periods).select(*KEY, *(p.name for p in periods))


def latest_customer_group(base: DataFrame) -> DataFrame:
    """Each customer's group on its latest billing date with a non-null group (ties: greatest group)."""
    return (
        base.where(F.col("customer_group").isNotNull())
        .groupBy("customer_id")
        .agg(_latest_group_struct().getField("group").alias("customer_group"))
    )


def report_keys(base: DataFrame) -> DataFrame:
    return base.select(*KEY).distinct()


def last_order_date(base: DataFrame, keys=KEY) -> DataFrame:
    return base.groupBy(*keys).agg(F.max("billing_date").alias("last_order_date"))


def daily_rollup(base: DataFrame, *marks: str) -> DataFrame:
    """Base rows summed per key, billing day and customer group (as micro-units), and per value of the columns ``marks``. The
    report over this rollup equals the report over the base rows, at a fraction of the input size."""
    return base.groupBy(*KEY, "billing_date", "customer_group", *marks).agg(
        F.sum(quantity_units(F.col("sales_quantity"))).alias("units"))
