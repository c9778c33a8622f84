"""Portal account tables: listing, soft delete, upsert merge.

There is no MERGE on plain Parquet, so an upsert is a full outer join of the current table and the
incoming batch on the key. The accounts are stored in buckets, so that a small batch leaves most files alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROTECTED_ROLE = "Superadmin"
USER_COLUMNS = ("id", "email", "name", "password_hash", "role", "title", "scope_type", "scope_value",
                "is_active", "created_at", "last_login")

ACCOUNT_BUCKETS = 64


def bucket(email: Column, buckets: int = ACCOUNT_BUCKETS) -> Column:
    """The bucket in which an account is stored."""
    return F.pmod(F.xxhash64(email), F.lit(buckets)).cast("int")


def active_users(users: DataFrame) -> DataFrame:
    """Active users without the password hash, ordered by e-mail."""
    return users.where(F.col("is_active") == 1).drop("password_hash").orderBy("email")


def soft_delete(users: DataFrame, delete_list: DataFrame) -> DataFrame:
    """Deactivate the e-mails of ``delete_list`` (column ``email``) except Superadmin accounts.
    Every row is kept; ``deleted`` marks rows the delete applied to (also if already inactive)."""
    targets = delete_list.select("email").distinct().withColumn("_listed", F.lit(True))
    hit = F.coalesce(F.col("_listed"), F.lit(False)) & (F.coalesce(F.col("role"), F.lit("")) != F.lit(PROTECTED_ROLE))
    return (
        users.join(targets, "email", "left")
        .withColumn("deleted", hit)
        .withColumn("is_active", F.when(F.col("deleted"), F.lit(0)).otherwise(F.col("is_active")))
        .drop("_listed")
    )


def merge_users(current: DataFrame, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert ``incoming`` (email, name, role, title, scope_type, scope_value, secret) into
    ``current``. Matched users take the incoming fields, become active and keep their old hash when
    the incoming secret is blank. An unmatched incoming record without a secret is an error.
    Returns (merged users, error rows)."""
    blank = F.coalesce(F.trim(F.col("i.secret")), F.lit("")) == F.lit("")
    joined = current.alias("c").join(incoming.alias("i"), F.col("c.email") == F.col("i.email"), "full_outer")
    matched = F.col("c.email").isNotNull() & F.col("i.email").isNotNull()
    only_new = F.col("c.email").isNull()
    errors = joined.where(only_new & blank).select("i.*")
    fields = ("name", "role", "title", "scope_type", "scope_value")
    merged = joined.where(~(only_new & blank)).select(
        F.coalesce("c.email", "i.email").alias("email"),
        *[F.when(F.col("i.email").isNotNull(), F.col(f"i.{f}")).otherwise(F.col(f"c.{f}")).alias(f) for f in fields],
        F.when(F.col("i.email").isNotNull(), F.lit(1)).otherwise(F.col("c.is_active")).alias("is_active"),
        F.when(matched & blank, F.col("c.password_hash"))
        .when(F.col("i.email").isNotNull(), F.col("i.secret"))
        .otherwise(F.col("c.password_hash")).alias("password_hash"),
    )
    return merged, errors
