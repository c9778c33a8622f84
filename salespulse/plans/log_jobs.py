"""Jobs over the portal's event logs: sign-in lockout, reset throttling and tokens, activity log."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salespulse.functions.timefmt import as_utc, parse_utc
from salespulse.operators import activity, asof, sales, signin
from salespulse.plans.snapshots import partition_values, read_partition, read_partitions, sync_partitions, write_partition
from salespulse.session import job_dir, path_exists
from salespulse.sources.tables import SCHEMAS, read_table, with_field

FIRST_REPORT = date(2025, 7, 1)
LOCKOUT_AT = "2026-06-15 12:00:00"
TOKENS_AT = "2026-10-01 12:00:00"
HOUSEKEEPING_NOW = "2027-01-01 00:00:00"
TOKEN_GRACE_S = 24 * 3600
ATTEMPT_RETENTION_S = 30 * 24 * 3600


def _attempts(spark, tables_dir):
    return read_table(spark, tables_dir, "login_attempts")


def _tokens(spark, tables_dir):
    return read_table(spark, tables_dir, "reset_tokens")


def _log(spark, tables_dir):
    return read_table(spark, tables_dir, "activity_log")


def lockout_as_of(spark: SparkSession, tables_dir: str, at: datetime | str = LOCKOUT_AT) -> DataFrame:
    return signin.lockout_at(_attempts(spark, tables_dir), at)


def lockout_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signin.lockout_rolling(_attempts(spark, tables_dir))


def lockout_replay_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signin.lockout_replay(_attempts(spark, tables_dir))


def login_lockout_sliding_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signin.lockout_sliding(_attempts(spark, tables_dir))


def reset_request_throttle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signin.reset_throttle(_tokens(spark, tables_dir))


def reset_token_validity_at(spark: SparkSession, tables_dir: str, at: datetime | str = TOKENS_AT) -> DataFrame:
    return signin.valid_tokens_at(_tokens(spark, tables_dir), at)


def latest_active_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signin.latest_tokens(_tokens(spark, tables_dir))


def _version_label(now: datetime | str) -> str:
    return as_utc(now).strftime("%Y%m%dT%H%M%S")


def _write_version(spark: SparkSession, df: DataFrame, root: str, now) -> DataFrame:
    """Store ``df`` as the table version for ``now`` (a rerun with the same ``now`` replaces it)."""
    label = _version_label(now)
    write_partition(df, root, "version", label)
    return read_partition(spark, root, df.schema, "version", T.StringType(), label).drop("version")


def _keep_days(spark: SparkSession, kept: DataFrame, time_text: str, root: str) -> DataFrame:
    """Store ``kept`` as the new version of a table partitioned by the UTC day of ``time_text``. Days before the cutoff are
    dropped whole; later ones keep their files, but for the day of the cutoff and days with new rows."""
    sync_partitions(kept.withColumn("kept_day", log_day(parse_utc(F.col(time_text)))), root, "kept_day")
    days = [date.fromisoformat(d) for d in partition_values(spark, root, "kept_day")]
    return read_partitions(spark, root, kept.schema, "kept_day", T.DateType(), days).drop("kept_day")


def reset_tokens_ttl_prune(spark: SparkSession, tables_dir: str, now: datetime | str = HOUSEKEEPING_NOW,
                           table_root: str | None = None) -> DataFrame:
    """Drop tokens that expired more than a day before ``now``; the kept rows are the table's new version."""
    kept = signin.keep_recent(_tokens(spark, tables_dir), "expires_at", now, TOKEN_GRACE_S)
    return _keep_days(spark, kept, "expires_at", table_root or job_dir(spark, "reset_tokens", tables_dir))


def login_attempts_retention(spark: SparkSession, tables_dir: str, now: datetime | str = HOUSEKEEPING_NOW,
                             table_root: str | None = None) -> DataFrame:
    """Keep the last thirty days of sign-in attempts before ``now``, as the table's new version."""
    kept = signin.keep_recent(_attempts(spark, tables_dir), "attempted_at", now, ATTEMPT_RETENTION_S)
    return _keep_days(spark, kept, "attempted_at", table_root or job_dir(spark, "login_attempts", tables_dir))


def activity_log_retention(spark: SparkSession, tables_dir: str, n: int = activity.LOG_LIMIT,
                           table_root: str | None = None) -> DataFrame:
    """Keep the newest ``n`` events (by id) as the new version of the log table."""
    kept = activity.newest_events(_log(spark, tables_dir), n)
    root = table_root or job_dir(spark, "activity_log_bounded", tables_dir)
    return _write_version(spark, kept, root, datetime(1970, 1, 1)).select(*SCHEMAS["activity_log"].fieldNames())


def activity_log_latest(spark: SparkSession, tables_dir: str, limit: int = activity.LOG_LIMIT) -> DataFrame:
    return activity.newest_events(_log(spark, tables_dir), limit)


LOG_TABLE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("logged_at", T.TimestampType()),
    T.StructField("email", T.StringType()), T.StructField("role", T.StringType()),
    T.StructField("action", T.StringType()), T.StructField("details", T.StringType()),
])


def log_day(ts) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def append_new_events(spark: SparkSession, typed: DataFrame, table: str) -> None:
    """Append typed log rows whose id is not yet in the log table. The table is partitioned by UTC day, and only the days
    of the new rows are read, named as literals."""
    rows = typed.withColumn("log_date", log_day(F.col("logged_at")))
    if path_exists(spark, table):
        days = [r.log_date for r in rows.select("log_date").distinct().collect()]  # one value per day
        existing = spark.read.schema(with_field(LOG_TABLE_SCHEMA, "log_date", T.DateType())).parquet(table)
        rows = rows.join(existing.where(F.col("log_date").isin(days)).select("log_date", "id"), ["log_date", "id"], "left_anti")
    # few files per day, and a busy day is split over tasks
    rows.hint("rebalance", "log_date").write.mode("append").partitionBy("log_date").parquet(table)


def read_log_table(spark: SparkSession, table: str) -> DataFrame:
    full = T.StructType(list(LOG_TABLE_SCHEMA.fields) + [T.StructField("log_date", T.DateType())])
    return spark.read.schema(full).parquet(table).drop("log_date")


def activity_log_ingest(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Load a delivery of activity rows into the log table: typed time, one row per id, rows whose
    time does not parse quarantined. Loading the same delivery again changes nothing, and later deliveries add to both."""
    root = table_root or job_dir(spark, "activity_log_table", tables_dir)
    good, bad = activity.typed_log(_log(spark, tables_dir))
    append_new_events(spark, good, f"{root}/log")
    quarantine = f"{root}/quarantine"
    if path_exists(spark, quarantine):
        bad = bad.join(spark.read.schema(bad.schema).parquet(quarantine).select("id"), "id", "left_anti")
    bad.write.mode("append").parquet(quarantine)
    return read_log_table(spark, f"{root}/log")


def business_day_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.business_days(_log(spark, tables_dir))


def usage_by_business_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.usage_by_business_day(_log(spark, tables_dir))


def tab_usage_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.tab_usage_by_role(_log(spark, tables_dir))


def portal_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits to the portal: when each user came, how long they stayed and how many tabs they opened."""
    return activity.portal_sessions(activity.typed_log(_log(spark, tables_dir))[0])


def report_seen_by_users(spark: SparkSession, tables_dir: str, first_day: date = FIRST_REPORT) -> DataFrame:
    """Which build of the report each portal event's user saw, and what had been loaded since."""
    events, _ = activity.typed_log(_log(spark, tables_dir))
    base = sales.base_rows(read_table(spark, tables_dir, "billing_lines")).select("loaded_at", "sales_quantity")
    return asof.report_seen(events, base, first_day)
