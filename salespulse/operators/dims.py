"""Dimension deduplication: one row per customer, per plant, and the executives of a customer.

Each is an aggregation (map-side combined) rather than a ranked window, so repeated keys never
gather in one task before being reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXCLUDED_DIVISION = 4
# A plant master is bounded by the number of plants; it is broadcast only below this size.
OFFICE_BROADCAST_ROWS = 100_000


def customer_names(customers: DataFrame) -> DataFrame:
    """One name per customer: the greatest in binary order, nulls ignored."""
    return customers.groupBy("customer_id").agg(F.max("customer_name").alias("customer_name"))


def office_rows(offices: DataFrame) -> DataFrame:
    """One master row per plant: the row with the greatest plant name, its other columns from that
    same row (further ties broken by the remaining columns)."""
    pick = F.max(F.struct("plant_name", "state", "region_name", "short_name")).alias("r")
    return offices.groupBy("plant").agg(pick).select(
        "plant", "r.state", "r.region_name", "r.plant_name", "r.short_name"
    )


def _serving(executives: DataFrame) -> DataFrame:
    return executives.where(F.col("division").isNotNull() & (F.col("division") != EXCLUDED_DIVISION))


def executive_distinct(executives: DataFrame) -> DataFrame:
    """Distinct executives per customer outside the excluded division (division itself dropped)."""
    return _serving(executives).select("customer_id", "employee_id", "employee_name", "employee_mobile").distinct()


def executive_first(executives: DataFrame) -> DataFrame:
    """One executive per customer: the lowest employee id (text order, null lowest)."""
    pick = F.min(F.struct("employee_id", "employee_name", "employee_mobile")).alias("e")
    return _serving(executives).groupBy("customer_id").agg(pick).select(
        "customer_id", "e.employee_id", "e.employee_name", "e.employee_mobile"
    )
