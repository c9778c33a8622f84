"""Lookups by time: what was current, or how much had come in, at each moment.

A running total over one time line would put all rows into one task. Here the line is cut into hours: each hour is worked through on
its own, and what earlier hours add up to comes from one row per hour.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salespulse.functions.timefmt import business_day, day_start
from salespulse.operators.sales import quantity_units

STRETCH_S = 3600
REFRESH = "Data Refresh"


def latest(moments: DataFrame, fact: str, name: str) -> DataFrame:
    """``moments``, one row for each ``at``, with ``<name>``: the latest ``at`` up to and including their own where ``fact`` holds, or null."""
    rows = moments.withColumn("value", F.when(F.col(fact), F.col("at")))
    found = _running(rows, rows, F.max, ["value"])
    return found.select(*moments.columns, F.greatest("value", "value_before").alias(name))


def totals(facts: DataFrame, moments: DataFrame, *values: str) -> DataFrame:
    """One row for each ``at`` of ``moments``, with the values of ``facts(at, ...)`` summed up to and including it. Rows of ``moments``
    that share their ``at`` become one, with the greatest value of every other column."""
    marks = [c for c in moments.columns if c != "at"]
    rows = facts.select("at", *values).unionByName(moments.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    per_moment = rows.groupBy("at").agg(*[F.sum(v).alias(v) for v in values], *[F.max(c).alias(c) for c in (*marks, "asked")])
    found = _running(per_moment, rows, F.sum, list(values)).where("asked")
    return found.select("at", *marks, *[(F.coalesce(v, F.lit(0)) + F.coalesce(f"{v}_before", F.lit(0))).alias(v) for v in values])


def _running(per_moment: DataFrame, rows: DataFrame, combine, values: list[str]) -> DataFrame:
    """``per_moment``, one row for each ``at``, with each value combined over its own hour so far, and (``<value>_before``) over all hours
    before. Hours are summed up from ``rows``, which ``per_moment`` was made of: they needn't be brought together by moment first."""
    stretch = F.floor(F.unix_seconds("at") / STRETCH_S).alias("stretch")
    so_far = Window.partitionBy("stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)  # over one row per hour
    before = (rows.groupBy(stretch).agg(*[combine(v).alias(v) for v in values])
              .select("stretch", *[combine(v).over(earlier).alias(f"{v}_before") for v in values]))
    return per_moment.select("*", stretch).withColumns({v: combine(v).over(so_far) for v in values}).join(before, "stretch")


def report_seen(events: DataFrame, base: DataFrame, first_day: date, hour: int = 9) -> DataFrame:
    """For each event (``id, email, logged_at, action``) the build of the report that its user saw.

    The report is built at ``hour``:00 UTC on every day from ``first_day`` on, and whenever a user refreshes it; a build in the
    same second counts. ``missing_lines`` and ``missing_quantity`` tell what had been loaded into ``base(loaded_at, sales_quantity)``
    since that build. They are null, as is ``built_at``, for events before the first build.

    All this depends on an event's time alone. It is worked out once for each time, and the events only join the result."""
    daily = day_start(business_day(F.col("at"), hour), hour)
    times = events.groupBy(F.col("logged_at").alias("at")).agg(F.max(F.col("action") == REFRESH).alias("refresh"))
    seen = (latest(times, "refresh", "refreshed_at")
            .withColumn("built_at", F.greatest(F.when(daily >= day_start(F.lit(first_day), hour), daily), "refreshed_at"))
            .withColumn("refreshed", F.when(F.col("built_at").isNotNull(), F.col("refreshed_at").eqNullSafe(F.col("built_at")))))
    # a build is a moment of its own, from which the lines are counted
    moments = seen.select(F.explode(F.array("at", "built_at")).alias("at"), "built_at", "refreshed").where("at IS NOT NULL")
    loaded = base.select(F.col("loaded_at").alias("at"), F.lit(1).alias("lines"), quantity_units(F.col("sales_quantity")).alias("quantity"))
    since_build = Window.partitionBy(F.coalesce("built_at", "at")).orderBy("at")
    missing = {v: F.when(F.col("built_at").isNotNull(), F.col(v) - F.first(v).over(since_build)) for v in ("lines", "quantity")}
    known = totals(loaded, moments, "lines", "quantity").withColumns(missing).withColumnRenamed("at", "logged_at")
    return events.join(known, "logged_at").select(
        "id", "email", "logged_at", "built_at", "refreshed", F.col("lines").alias("missing_lines"), F.col("quantity").cast("double").alias("missing_quantity"))
