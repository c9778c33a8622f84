"""Controls around the report: what it counts of the billed volume, gaps in master data, changes between days."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salespulse.functions.calendar import report_periods
from salespulse.operators import dims, sales

COUNTED = "counted"
ENTERED, LEFT, TURNED, SAME = "entered", "left", "turned", "same"
COMPARISON_PERIODS = ("LM", "MTD", "LYMTD", "LYSM")


def billing_outcome(floor_date: date = sales.FLOOR_DATE, products=sales.REPORT_PRODUCTS) -> Column:
    """Why the report leaves a billing line out, or that it counts it; the first reason wins."""
    return (F.when(F.col("billing_date") < F.lit(floor_date), "before floor date")
            .when(F.col("customer_id").contains("O"), "one-time customer")
            .when(~F.coalesce(F.col("product_hierarchy1").isin(*products), F.lit(False)), "other product")
            .when(F.col("sales_office_id").isNull(), "no office")
            .otherwise(COUNTED))


def billing_reconciliation(lines: DataFrame) -> DataFrame:
    """Lines and quantity per billing month and outcome, and how much of them are repeated loads of a line.

    Copies of a line share their document and item number. Nearly every line has a number of its own, so grouping by it would
    hold all lines of a task in memory; they are sorted instead, which can spill, and each row but the first counts as repeated."""
    rows = lines.select("billing_doc", "item_no", F.trunc("billing_date", "MM").alias("month"), billing_outcome().alias("outcome"), "sales_quantity")
    copies = Window.partitionBy("billing_doc", "item_no", "month", "outcome").orderBy(F.desc_nulls_last("sales_quantity"))
    again = F.col("copy") > 1
    units = sales.quantity_units(F.col("sales_quantity"))
    return rows.withColumn("copy", F.row_number().over(copies)).groupBy("month", "outcome").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(units), F.lit(0)).cast("double").alias("quantity"),
        F.count_if(again).alias("repeated_lines"),
        F.coalesce(F.sum(F.when(again, units)), F.lit(0)).cast("double").alias("repeated_quantity"))


def master_data_gaps(kept: DataFrame, customers: DataFrame, offices: DataFrame, executives: DataFrame) -> DataFrame:
    """Ids of kept report keys that the master tables don't know, with the keys and volume affected.

    The keys are first summed per id, in one pass for all three kinds; what the masters know is then removed."""
    wanted = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("id")) for kind, c in (
        ("customer", "customer_id"), ("office", "sales_office_id"), ("executive", "customer_id"))])
    per_id = (kept.select(F.explode(wanted).alias("w"), "LM", "MTD").groupBy("w.kind", "w.id")
              .agg(F.count(F.lit(1)).alias("keys"), F.sum("LM").alias("LM"), F.sum("MTD").alias("MTD")))
    known = reduce(DataFrame.unionByName, [
        ids.select(F.lit(kind).alias("kind"), F.col(c).alias("id")).distinct() for kind, ids, c in (
            ("customer", customers.where(F.col("customer_name").isNotNull()), "customer_id"), ("office", offices, "plant"),
            ("executive", dims.executive_distinct(executives), "customer_id"))])
    return per_id.join(known, ["kind", "id"], "left_anti")


def report_changes(base: DataFrame, as_of: date, previous: date) -> DataFrame:
    """Keys kept in the report of ``as_of`` or of ``previous``, with trend and volume on both days and what changed.
    The periods of both days are summed in one pass over the base rows."""
    days = {"now": as_of, "before": previous}
    periods = tuple(replace(p, name=f"{p.name}_{tag}") for tag, day in days.items()
                    for p in report_periods(day) if p.name in COMPARISON_PERIODS)
    rows = sales.with_averages(sales.key_sums(base.where(F.col("sales_office_id").isNotNull()), periods), periods)
    for tag in days:
        mtd, lymtd = F.col(f"MTD_{tag}"), F.col(f"LYMTD_{tag}")
        kept = sales.active(*[f"{name}_{tag}" for name in COMPARISON_PERIODS])
        rows = rows.withColumns({f"trend_{tag}": F.when(kept, sales.trend(mtd, lymtd)), f"volume_{tag}": F.when(kept, mtd)})
    now, before = F.col("trend_now"), F.col("trend_before")
    change = F.when(before.isNull(), ENTERED).when(now.isNull(), LEFT).when(now != before, TURNED).otherwise(SAME)
    return rows.where(now.isNotNull() | before.isNotNull()).select(
        F.col("sales_office_id").alias("SO"), F.col("customer_id").alias("CustomerID"),
        F.col("product_hierarchy1").alias("Product"), before.alias("previous_trend"), now.alias("Sales_Trend"),
        F.col("volume_before").alias("previous_MTD"), F.col("volume_now").alias("MTD"), change.alias("change"))
