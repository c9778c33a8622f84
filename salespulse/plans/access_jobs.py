"""Access jobs: scope parsing, entitlements, scoped views of the report, regions, user admin."""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespulse.functions.timefmt import displayed_time, next_refresh
from salespulse.operators import access, export, sales, users
from salespulse.operators.report import REPORT_COLUMNS, REPORT_KEY
from salespulse.plans.report_jobs import build_report
from salespulse.session import fresh_dir
from salespulse.sources.tables import read_table

EXPORT_LOADED_AT = "2026-12-16 09:05:00"


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "portal_users")


def office_code_normalise(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access.office_codes(_users(spark, tables_dir))


def scope_list_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access.scope_lists(_users(spark, tables_dir))


def user_office_entitlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access.office_entitlements(_users(spark, tables_dir))


def scoped_report_one_user(spark: SparkSession, tables_dir: str, email: str,
                           as_of: date | str = sales.DEFAULT_AS_OF) -> DataFrame:
    """Report rows the user with ``email`` may see."""
    report = build_report(spark, tables_dir, as_of)
    return access.scoped_report_for(spark, report, _users(spark, tables_dir), email).select(*REPORT_KEY, "MTD")


def scope_by_column(spark: SparkSession, tables_dir: str, column: str = "State", value: str | None = "Castria",
                    as_of: date | str = sales.DEFAULT_AS_OF) -> DataFrame:
    report = build_report(spark, tables_dir, as_of)
    out = access.filter_by_column(report, column, value)
    return out.select(*REPORT_KEY, column if column in report.columns else F.lit(None).cast("string").alias(column))


def scope_visibility_all_users(spark: SparkSession, tables_dir: str,
                               as_of: date | str = sales.DEFAULT_AS_OF) -> DataFrame:
    return access.scope_visibility(build_report(spark, tables_dir, as_of), _users(spark, tables_dir))


def write_export(spark: SparkSession, tables_dir: str, as_of: date | str = sales.DEFAULT_AS_OF,
                 loaded_at: datetime | str = EXPORT_LOADED_AT, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the report's export for every active user as JSON, and read it back: (documents, data rows by part); see
    :mod:`salespulse.operators.export`. Each run writes a folder of its own below ``out_dir``."""
    out = f"{out_dir.rstrip('/')}/export-{uuid.uuid4().hex}" if out_dir else fresh_dir(spark, "report_export")
    portal = _users(spark, tables_dir)
    scopes = portal.where((F.col("is_active") == 1) & F.col("scope_type").isin(*REPORT_COLUMNS)).select("scope_type").distinct()
    columns = sorted(r.scope_type for r in scopes.collect() if r.scope_type != access.SCOPE_OFFICES)  # at most the report's columns
    built = export.report_parts(build_report(spark, tables_dir, as_of), columns)
    # rows of a part lie together; a part of any size may be split over tasks
    built.hint("rebalance", "kind", "key").sortWithinPartitions("kind", "key").write.option("ignoreNullFields", False).json(f"{out}/parts")
    parts = spark.read.schema(export.PART_SCHEMA).json(f"{out}/parts")
    total = parts.where(F.col("kind") == access.SCOPE_OFFICES).count()
    docs = export.documents(portal, total, displayed_time(loaded_at), displayed_time(next_refresh(loaded_at)))
    docs.write.json(f"{out}/documents")
    return spark.read.schema(export.DOCUMENT_SCHEMA).json(f"{out}/documents"), parts


def scoped_report_export(spark: SparkSession, tables_dir: str, as_of: date | str = sales.DEFAULT_AS_OF,
                         out_dir: str | None = None) -> DataFrame:
    """Export the report for every active user and count the rows that each document shows."""
    held = export.document_summary(*write_export(spark, tables_dir, as_of, out_dir=out_dir))
    return held.groupBy("email", "total_rows").agg(F.sum("part_rows").alias("visible_rows"))


def report_export_documents(spark: SparkSession, tables_dir: str, as_of: date | str = sales.DEFAULT_AS_OF,
                            loaded_at: datetime | str = EXPORT_LOADED_AT, out_dir: str | None = None) -> DataFrame:
    """Export the report for every active user and show what each document holds per sales office."""
    return export.document_summary(*write_export(spark, tables_dir, as_of, loaded_at, out_dir))


def region_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access.region_canonical(read_table(spark, tables_dir, "sales_offices"),
                                   read_table(spark, tables_dir, "region_aliases"))


def user_regions(spark: SparkSession, tables_dir: str, as_of: date | str = sales.DEFAULT_AS_OF) -> DataFrame:
    return access.user_regions(build_report(spark, tables_dir, as_of), _users(spark, tables_dir),
                               read_table(spark, tables_dir, "region_aliases"))


def active_users_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.active_users(_users(spark, tables_dir))


def soft_delete_users(spark: SparkSession, tables_dir: str, delete_list: DataFrame) -> DataFrame:
    """Deactivate the accounts of ``delete_list`` (never a Superadmin)."""
    out = users.soft_delete(_users(spark, tables_dir), delete_list)
    return out.select("id", "email", "role", "is_active", "deleted")
