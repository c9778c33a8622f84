"""Dashboard rollups of the report: geography, executive, customer and trend mix.

Every rollup starts from the kept keys *before* the executive fan-out, so a key with several
executives is counted once (the executive rollup counts it once per executive, by design).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salespulse.functions.calendar import Period
from salespulse.operators import dims, sales
from salespulse.operators.joins import broadcast_if_small


def _totals(periods: tuple[Period, ...], names: tuple[str, ...]) -> list[Column]:
    """Sums of the keys' averages per day: exact quantities are summed and then divided once, so that equal volumes give
    equal totals."""
    days = {p.name: p.days for p in periods}
    return [F.coalesce(sales.average(F.sum(f"quantity.{n}"), days[n]), F.lit(0.0)).alias(n) for n in names]


def _with_office(kept: DataFrame, offices: DataFrame) -> DataFrame:
    office = broadcast_if_small(dims.office_rows(offices), dims.OFFICE_BROADCAST_ROWS)
    return kept.join(office, kept["sales_office_id"] == office["plant"], "left")


def geography_rollup(kept: DataFrame, offices: DataFrame, periods: tuple[Period, ...]) -> DataFrame:
    """Totals of average daily volume by (State, Region, SO, Product); the trend is recomputed from
    the summed MTD and LYMTD."""
    return (
        _with_office(kept, offices)
        .groupBy(F.col("state").alias("State"), F.col("region_name").alias("Region"),
                 F.col("sales_office_id").alias("SO"), F.col("product_hierarchy1").alias("Product"))
        .agg(F.countDistinct("customer_id").alias("customers"),
             *_totals(periods, ("LM", "LMTD", "MTD", "LYMTD", "LYSM")))
        .withColumn("Sales_Trend", sales.trend(F.col("MTD"), F.col("LYMTD")))
    )


def executive_rollup(kept: DataFrame, executives: DataFrame, periods: tuple[Period, ...]) -> DataFrame:
    """Per executive (id, name): customers served, kept keys, summed averages and trend counts.
    Keys of customers without an executive are left out."""
    serving = dims.executive_distinct(executives).select("customer_id", "employee_id", "employee_name").distinct()
    label = F.col("Sales_Trend")

    def count_label(name: str):
        return F.count(F.when(label == name, True))

    return (
        kept.join(serving, "customer_id", "inner")
        .groupBy(F.col("employee_id").alias("SE_EmpID"), F.col("employee_name").alias("SE_Name"))
        .agg(F.countDistinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("keys"),
             *_totals(periods, ("LM", "MTD", "LYMTD")),
             count_label(sales.TREND_GROWTH).alias("growth_keys"),
             count_label(sales.TREND_DECLINE).alias("decline_keys"),
             count_label(sales.TREND_NEW).alias("new_keys"),
             count_label(sales.TREND_STAGNANT).alias("stagnant_keys"))
    )


def customer_rollup(kept: DataFrame, customers: DataFrame, periods: tuple[Period, ...]) -> DataFrame:
    """Per customer: products and offices among its kept keys, summed averages, MTD difference."""
    per_customer = kept.groupBy("customer_id").agg(
        F.countDistinct("product_hierarchy1").alias("products"),
        F.countDistinct("sales_office_id").alias("offices"),
        *_totals(periods, ("LM", "MTD", "LYMTD", "LYSM")),
    )
    return (
        per_customer.join(dims.customer_names(customers), "customer_id", "left")
        .select(F.col("customer_id").alias("CustomerID"), F.col("customer_name").alias("CustomerName"),
                "products", "offices", "LM", "MTD", "LYMTD", "LYSM",
                F.round(F.col("MTD") - F.col("LYMTD"), 2).alias("MTD_vs_LYMTD_Abs_LPD_Diff"))
    )


def trend_mix_by_region(kept: DataFrame, offices: DataFrame) -> DataFrame:
    """Kept keys per (Region as written in the plant master, Product, trend) and their share of the
    region and product."""
    counts = (
        _with_office(kept, offices)
        .groupBy(F.col("region_name").alias("Region"), F.col("product_hierarchy1").alias("Product"), "Sales_Trend")
        .agg(F.count(F.lit(1)).alias("keys"))
    )
    total = F.sum("keys").over(Window.partitionBy("Region", "Product"))
    return counts.withColumn("share", F.col("keys") / total)
