"""Explicit schemas of the input tables and one reader for all of them.

Every job reads its inputs through :func:`read_table`, so a schema change shows up as a read error
instead of a silently inferred type. Tables are Parquet files or folders named ``<table>.parquet``
below one tables folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, D, TS, DBL, I, L = T.StringType(), T.DateType(), T.TimestampType(), T.DoubleType(), T.IntegerType(), T.LongType()

SCHEMAS: dict[str, T.StructType] = {
    # warehouse fact of billed quantities, one row per billing document line
    "billing_lines": _schema(
        ("billing_doc", L), ("item_no", I), ("billing_date", D), ("customer_id", S),
        ("customer_group", S), ("sales_office_id", S), ("product_hierarchy1", S),
        ("material", S), ("sales_quantity", DBL), ("loaded_at", TS),
    ),
    "customer_master": _schema(("customer_id", S), ("customer_name", S)),
    "se_assignments": _schema(
        ("customer_id", S), ("employee_id", S), ("employee_name", S), ("employee_mobile", S), ("division", I),
    ),
    "sales_offices": _schema(
        ("plant", S), ("state", S), ("region_name", S), ("plant_name", S), ("short_name", S),
    ),
    "region_aliases": _schema(("alias", S), ("region", S)),
    "portal_users": _schema(
        ("id", L), ("email", S), ("name", S), ("password_hash", S), ("role", S), ("title", S),
        ("scope_type", S), ("scope_value", S), ("is_active", I), ("created_at", S), ("last_login", S),
    ),
    "activity_log": _schema(
        ("id", L), ("logged_at", S), ("email", S), ("role", S), ("action", S), ("details", S),
    ),
    "login_attempts": _schema(
        ("id", L), ("email", S), ("ip_address", S), ("attempted_at", S), ("success", I),
    ),
    "reset_tokens": _schema(
        ("id", L), ("email", S), ("token", S), ("expires_at", S), ("used", I), ("created_at", S),
    ),
    "roster_bm": _schema(
        ("row_no", L), ("region", S), ("sales_office", S), ("bm", S), ("rh", S), ("bm_mobile", DBL),
        ("bm_email", S), ("rh_mobile", DBL), ("rh_email", S),
    ),
    "roster_so": _schema(
        ("row_no", L), ("region", S), ("so_code", DBL), ("so", S), ("bm_id", S), ("bm_name", S), ("email", S),
    ),
    "legacy_exports": _schema(
        ("export_id", L), ("kind", S), ("exported_at", S), ("source", S), ("body", S),
    ),
    "roster_files": _schema(("file_id", L), ("desk", S), ("layout", S), ("delivered_at", TS), ("body", S)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def with_field(schema: T.StructType, name: str, dtype: T.DataType) -> T.StructType:
    """A copy of ``schema`` with one more nullable field (``StructType.add`` would change it in place)."""
    return T.StructType(list(schema.fields) + [T.StructField(name, dtype, True)])
