"""Stored daily aggregate of billed quantity per customer, office, product and billing day.

Lines loaded twice are exact copies sharing (billing_doc, item_no) and count once. The aggregate of
a day is always recomputed from all distinct lines of its month, so merging batches in any steps, or
replaying a batch after a failure, gives the same table as one build.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salespulse.functions.calendar import add_months
from salespulse.operators.sales import quantity_units

LINE_KEY = ("billing_doc", "item_no")
DAY_KEY = ("billing_date", "customer_id", "sales_office_id", "product_hierarchy1")


def distinct_lines(lines: DataFrame) -> DataFrame:
    return lines.dropDuplicates(list(LINE_KEY))


def daily_aggregate(distinct: DataFrame) -> DataFrame:
    """Quantity (exact sum) and number of lines per day key, from distinct lines."""
    return distinct.groupBy(*DAY_KEY).agg(
        F.sum(quantity_units(F.col("sales_quantity"))).cast("double").alias("quantity"),
        F.count(F.lit(1)).alias("line_count"))


def month_of(d: Column) -> Column:
    return F.trunc(d, "MM")


def in_months(d: Column, months: Iterable[date]) -> Column:
    """Whether the date ``d`` lies in one of ``months`` (first days), as ranges of literals that reach the scan."""
    return reduce(or_, [(d >= F.lit(m)) & (d < F.lit(add_months(m, 1))) for m in months], F.lit(False))
