"""Refresh jobs: daily report snapshot, backfill over a date range, incremental daily aggregate,
and the warehouse extract into the lake."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salespulse.functions.calendar import parse_date
from salespulse.functions.timefmt import as_utc, business_day_of, utc_literal
from salespulse.operators import daily, report, sales
from salespulse.plans.report_jobs import _inputs, build_report
from salespulse.plans.snapshots import (has_partition, partition_values, read_partition, read_partitions, write_partition,
                                        write_partitions)
from salespulse.session import fresh_dir, job_dir, read_text, write_text
from salespulse.sources.tables import SCHEMAS, read_table

SNAPSHOT_NOW = "2026-12-16 10:00:00"
BACKFILL_FIRST, BACKFILL_LAST = date(2026, 12, 1), date(2026, 12, 16)
FIRST_LOAD, REBUILD_DAYS = "2026-12-17 00:00:00", (date(2026, 12, 5), date(2026, 12, 10))

SNAPSHOT_COLUMNS = ("snapshot_day", "SO", "CustomerID", "Product", "SE_EmpID", "SE_Name", "SE_Mobile", "MTD",
                    "LYMTD", "Sales_Trend")
BACKFILL_COLUMNS = ("as_of", "SO", "CustomerID", "Product", "SE_EmpID", "SE_Name", "SE_Mobile", "LM", "MTD",
                    "LYMTD", "LYSM", "Sales_Trend", "Last_Order_Date")


def _report_schema(spark: SparkSession, tables_dir: str) -> T.StructType:
    return build_report(spark, tables_dir, sales.DEFAULT_AS_OF).schema


def daily_report_snapshot(spark: SparkSession, tables_dir: str, now: datetime | str = SNAPSHOT_NOW,
                          force: bool = False, snapshot_root: str | None = None) -> DataFrame:
    """Build the report once per business day: if the day's snapshot exists and ``force`` is
    false, it is returned unchanged; otherwise it is rebuilt and replaces only that day."""
    day = business_day_of(now)
    root = snapshot_root or job_dir(spark, "daily_report_snapshot", tables_dir)
    if force or not has_partition(spark, root, "snapshot_day", day):
        write_partition(build_report(spark, tables_dir, day), root, "snapshot_day", day)
    stored = read_partition(spark, root, _report_schema(spark, tables_dir), "snapshot_day", T.DateType(), day)
    return stored.select(*SNAPSHOT_COLUMNS)


def _runs(days: list[date], longest: int = 31) -> list[list[date]]:
    """The ascending ``days`` in groups, each within ``longest`` days."""
    runs: list[list[date]] = []
    for d in days:
        if runs and (d - runs[-1][0]).days < longest:
            runs[-1].append(d)
        else:
            runs.append([d])
    return runs


def _days(first_day: date | str, last_day: date | str) -> list[date]:
    first, last = parse_date(first_day), parse_date(last_day)
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def _missing(spark: SparkSession, root: str, days: list[date]) -> list[date]:
    return [day for day in days if not has_partition(spark, root, "as_of", day)]


def _stored_rollup(rollup: DataFrame) -> DataFrame:
    """The rollup, written once so that each build reads it instead of the billing lines."""
    path = fresh_dir(rollup.sparkSession, "report_backfill_rollup")
    rollup.write.parquet(path)
    return rollup.sparkSession.read.schema(rollup.schema).parquet(path)


def _build_days(rollup: DataFrame, dimensions: list[DataFrame], root: str, days: list[date]) -> None:
    """Store the reports of ``days``. Days within a month are built by one plan; each replaces only its own partition."""
    for run in _runs(days):
        write_partitions(report.report_range(rollup, *dimensions, run[0], run[-1], only=run), root, "as_of", run)


def _read_days(spark: SparkSession, rollup: DataFrame, dimensions: list[DataFrame], root: str, days: list[date]) -> DataFrame:
    schema = report.report_from_base(rollup, *dimensions, sales.DEFAULT_AS_OF).schema
    return read_partitions(spark, root, schema, "as_of", T.DateType(), days).select(*BACKFILL_COLUMNS)


def report_backfill_range(spark: SparkSession, tables_dir: str, first_day: date | str = BACKFILL_FIRST,
                          last_day: date | str = BACKFILL_LAST, snapshot_root: str | None = None,
                          rebuild: tuple[date, ...] = (), loaded_before: datetime | str | None = None) -> DataFrame:
    """Rebuild one report snapshot partition per day in [first_day, last_day].

    The base rows are first reduced to a daily rollup, stored for this run (read once per run instead of
    once per day). Days whose partition is already complete are skipped, so a restarted run resumes
    where it stopped; days in ``rebuild`` are built again from the lines as they are now. Days within a month
    are built by one plan (:func:`~salespulse.operators.report.report_range`), and
    each day replaces only its own partition. ``loaded_before`` leaves out lines loaded at that time or later.
    """
    root = snapshot_root or job_dir(spark, "report_backfill", tables_dir)
    lines, *dimensions = _inputs(spark, tables_dir)
    if loaded_before is not None:
        lines = lines.where(F.col("loaded_at") < utc_literal(loaded_before))
    rollup = sales.daily_rollup(sales.base_sales(lines))
    days = _days(first_day, last_day)
    due = sorted({*_missing(spark, root, days), *(day for day in days if day in rebuild)})
    if due:
        _build_days(_stored_rollup(rollup), dimensions, root, due)
    return _read_days(spark, rollup, dimensions, root, days)


def report_days_rebuild(spark: SparkSession, tables_dir: str, rebuild_days: tuple[date, ...] = REBUILD_DAYS,
                        first_load: datetime | str = FIRST_LOAD, first_day: date | str = BACKFILL_FIRST,
                        last_day: date | str = BACKFILL_LAST, snapshot_root: str | None = None) -> DataFrame:
    """Store a report per day from the lines known at ``first_load``, then build ``rebuild_days`` again from all lines.
    The other days keep their first build; ``rebuilt`` tells which is which. Without ``snapshot_root`` the reports are
    stored anew; with it, complete days are kept. Both builds read one rollup of the billing lines, which keeps lines
    known at ``first_load`` apart from later ones."""
    root = snapshot_root or fresh_dir(spark, "report_days_rebuild")
    lines, *dimensions = _inputs(spark, tables_dir)
    known = F.coalesce(F.col("loaded_at") < utc_literal(first_load), F.lit(False))
    rollup = sales.daily_rollup(sales.base_rows(lines).select(*sales.BASE_COLUMNS, known.alias("known")), "known")
    days = _days(first_day, last_day)
    missing, again = _missing(spark, root, days), [day for day in days if day in rebuild_days]
    if missing or again:
        stored = _stored_rollup(rollup)
        _build_days(stored.where("known"), dimensions, root, missing)
        _build_days(stored, dimensions, root, again)
    return _read_days(spark, rollup, dimensions, root, days).withColumn("rebuilt", F.col("as_of").isin(*rebuild_days))


AGGREGATE_SCHEMA = T.StructType([
    T.StructField("billing_date", T.DateType()),
    T.StructField("customer_id", T.StringType()), T.StructField("sales_office_id", T.StringType()),
    T.StructField("product_hierarchy1", T.StringType()), T.StructField("quantity", T.DoubleType()),
    T.StructField("line_count", T.LongType()),
])


def write_daily_aggregate(aggregate: DataFrame, table: str, months: list[date]) -> None:
    """Replace the given months of the stored aggregate; other months are untouched."""
    write_partitions(aggregate.withColumn("billing_month", daily.month_of(F.col("billing_date"))), table, "billing_month", months)


def read_daily_aggregate(spark: SparkSession, table: str) -> DataFrame:
    months = [date.fromisoformat(m) for m in partition_values(spark, table, "billing_month")]
    return read_partitions(spark, table, AGGREGATE_SCHEMA, "billing_month", T.DateType(), months).drop("billing_month")


def touched_months(lines: DataFrame) -> list[date]:
    """First days of the billing months of ``lines``: as many values as there are months."""
    return sorted(r.m for r in lines.select(daily.month_of(F.col("billing_date")).alias("m")).distinct().collect())


def daily_sales_aggregate_upsert(spark: SparkSession, tables_dir: str, cutoff: datetime | str | None = None,
                                 table_root: str | None = None) -> DataFrame:
    """Merge billing lines loaded since the last run (up to ``cutoff``; all loaded lines when None)
    into the stored daily aggregate. Days touched by new lines are recomputed from all their
    distinct lines loaded by the cutoff, so late lines update their old day and copies count once.
    The cutoff reached is recorded; a restart resumes from it. An earlier cutoff than the recorded one builds the whole
    table again, as of that cutoff."""
    root = table_root or job_dir(spark, "daily_sales_aggregate", tables_dir)
    table, marker = f"{root}/daily", f"{root}/_cutoff_micros"
    lines = read_table(spark, tables_dir, "billing_lines")
    if cutoff is None:
        reached = lines.agg(F.unix_micros(F.max("loaded_at"))).first()[0]  # a number, free of any time zone
    else:
        reached = round(as_utc(cutoff).timestamp() * 1_000_000)
    loaded = lines.where(F.col("loaded_at") <= F.timestamp_micros(F.lit(reached).cast("long")))
    last = read_text(spark, marker)
    stale = []  # months that may hold lines loaded after the cutoff
    if last is not None and (reached is None or reached < int(last)):
        last, stale = None, [date.fromisoformat(m) for m in partition_values(spark, table, "billing_month")]
    new = loaded if last is None else loaded.where(F.col("loaded_at") > F.timestamp_micros(F.lit(int(last))))
    months = sorted({*touched_months(new), *stale})
    if months:
        touched = loaded.where(daily.in_months(F.col("billing_date"), months))
        write_daily_aggregate(daily.daily_aggregate(daily.distinct_lines(touched)), table, months)
    if reached is not None:
        write_text(spark, marker, str(reached))
    return read_daily_aggregate(spark, table)


def month_slices(first: date, last: date) -> list[tuple[date, date]]:
    """Half-open month ranges covering [first, last]."""
    out, lo = [], first.replace(day=1)
    while lo <= last:
        hi = date(lo.year + (lo.month == 12), lo.month % 12 + 1, 1)
        out.append((lo, hi))
        lo = hi
    return out


def jdbc_billing_lines(spark: SparkSession, url: str, table: str, first: date, last: date,
                       properties: dict[str, str]) -> DataFrame:
    """Billing lines from the operational SQL warehouse, read in parallel: one JDBC partition per
    billing month (each a range predicate the database can serve from its date index)."""
    predicates = [f"billing_date >= '{lo.isoformat()}' AND billing_date < '{hi.isoformat()}'"
                  for lo, hi in month_slices(first, last)]
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties).select(
        *SCHEMAS["billing_lines"].fieldNames())


def land_billing_lines(source: DataFrame, lake_root: str) -> None:
    """Write billing lines into the lake partitioned by billing month, replacing only the months
    present in ``source``. Month partitions let report scans prune to the periods they need."""
    months = touched_months(source)
    write_partitions(source.withColumn("billing_month", daily.month_of(F.col("billing_date"))), lake_root, "billing_month", months)


def read_landed_lines(spark: SparkSession, lake_root: str, months: list[date] | None = None) -> DataFrame:
    """Landed billing lines of the given months (first days), of all months when None."""
    held = [date.fromisoformat(m) for m in partition_values(spark, lake_root, "billing_month")]
    wanted = held if months is None else [m for m in held if m in months]
    return read_partitions(spark, lake_root, SCHEMAS["billing_lines"], "billing_month", T.DateType(), wanted).drop("billing_month")


def warehouse_fact_extract(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Land the billing-line table in the lake, partitioned by billing month, and return the landed
    table. With a JDBC source, pass ``jdbc_billing_lines(...)`` to :func:`land_billing_lines`."""
    root = lake_root or job_dir(spark, "billing_lines_lake", tables_dir)
    land_billing_lines(read_table(spark, tables_dir, "billing_lines"), root)
    return read_landed_lines(spark, root)
