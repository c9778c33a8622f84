"""Streaming versions of the incremental jobs.

Each job reads an input table as a file stream (new files are new deliveries), runs with a
checkpoint, and applies every micro-batch with ``foreachBatch`` in an idempotent way: rows already
stored are removed with an anti-join on their key, and derived results are recomputed for the
partitions the batch touched and replace only those partitions. A batch replayed after a failure
therefore leaves the same tables, and a restart from the checkpoint neither loses nor repeats rows.

Sign-in attempts and reset requests arrive out of time order and none may be dropped for lateness. They are
decided from a small state per account, late ones from stored events (see :mod:`salespulse.streaming.accounts`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salespulse.functions.timefmt import parse_utc
from salespulse.operators import activity, daily, signin
from salespulse.plans.log_jobs import append_new_events, read_log_table
from salespulse.plans.refresh_jobs import read_daily_aggregate, touched_months, write_daily_aggregate
from salespulse.plans.snapshots import write_partition
from salespulse.session import job_dir, path_exists
from salespulse.sources.tables import SCHEMAS, read_table, table_path, with_field
from salespulse.streaming import accounts, alerts

#: Files that wait are taken together up to this size, as every micro-batch has a price of its own.
BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, tables_dir: str, table: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """An input table read as a stream of delivered files, with its explicit schema. The table may
    be a folder of delivery files or a single file; a glob pattern covers both."""
    pattern = table_path(tables_dir, table) + "*"
    return (spark.readStream.schema(SCHEMAS[table]).option("maxBytesPerTrigger", batch_bytes)
            .parquet(pattern))


def run_until_caught_up(stream: DataFrame, apply_batch, checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop (restartable from ``checkpoint``)."""
    query = (stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def activity_log_ingest_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Continuously load activity-log deliveries into the log table, once per event id."""
    root = root or job_dir(spark, "activity_log_stream", tables_dir)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        good, bad = activity.typed_log(batch)
        append_new_events(batch.sparkSession, good, f"{root}/log")
        write_partition(bad, f"{root}/quarantine", "batch_id", batch_id)

    run_until_caught_up(file_stream(spark, tables_dir, "activity_log"), apply_batch, f"{root}/_checkpoint")
    return read_log_table(spark, f"{root}/log")


def daily_sales_aggregate_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep the daily aggregate current from a stream of billing lines, late lines included."""
    root = root or job_dir(spark, "daily_sales_aggregate_stream", tables_dir)
    store, table = f"{root}/lines", f"{root}/daily"
    line_schema = with_field(SCHEMAS["billing_lines"], "billing_month", T.DateType())

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        months = touched_months(batch)
        lines = daily.distinct_lines(batch).withColumn("billing_month", daily.month_of(F.col("billing_date")))
        if path_exists(session, store):
            seen = session.read.schema(line_schema).parquet(store).where(F.col("billing_month").isin(months))
            lines = lines.join(seen.select(*daily.LINE_KEY), list(daily.LINE_KEY), "left_anti")
        lines.hint("rebalance", "billing_month").write.mode("append").partitionBy("billing_month").parquet(store)
        touched = session.read.schema(line_schema).parquet(store).where(F.col("billing_month").isin(months))
        write_daily_aggregate(daily.daily_aggregate(touched), table, months)

    run_until_caught_up(file_stream(spark, tables_dir, "billing_lines"), apply_batch, f"{root}/_checkpoint")
    return read_daily_aggregate(spark, table)


def _decide_accounts(spark: SparkSession, tables_dir: str, table: str, rule: accounts.Rule, root: str) -> DataFrame:
    """Feed a table of events to a per-account rule and return every event with its latest decision."""
    stream = accounts.decided(file_stream(spark, tables_dir, table), rule)
    run_until_caught_up(stream, lambda batch, batch_id: accounts.store_decisions(batch, batch_id, rule, root), f"{root}/_checkpoint")
    return accounts.stored_events(spark, rule, root).join(accounts.latest_decisions(spark, rule, root), "id")


LOCKOUT = accounts.Rule(
    "attempted_at", "id long, email string, attempted_at string, success int", "blocked boolean, recorded_failures long",
    signin.LOCKOUT_WINDOW_S, lambda recorded, sec, attempt: signin.decide_attempt(recorded, sec, attempt.success == 0), (False, 0), signin.lockout_replay)
THROTTLE = accounts.Rule(
    "created_at", "id long, email string, created_at string", "granted boolean",
    signin.THROTTLE_INTERVAL_S, lambda granted, sec, _: (signin.decide_request(granted, sec),), (True,), signin.reset_throttle)


def login_lockout_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Sign-in attempts as a stream, each marked blocked or recorded by the exact replay rule."""
    root = root or job_dir(spark, "login_lockout_stream", tables_dir)
    return _decide_accounts(spark, tables_dir, "login_attempts", LOCKOUT, root).select("id", "email", "blocked", "recorded_failures")


def reset_throttle_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Reset requests as a stream, each granted or refused by the throttle rule."""
    root = root or job_dir(spark, "reset_throttle_stream", tables_dir)
    return (_decide_accounts(spark, tables_dir, "reset_tokens", THROTTLE, root)
            .select("id", "email", parse_utc(F.col("created_at")).alias("created_at"), "granted"))


def login_alert_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Failed sign-ins per account in sliding windows, counted once and for all when a window closes.

    A window closes when the stream has got :data:`~salespulse.streaming.accounts.DELAY` past its end; its count is then stored and
    its state forgotten. ``alerted`` is that count, ``late`` the failures that came after it. Windows that are open when the table
    ends count as they are."""
    root = root or job_dir(spark, "login_window_alerts", tables_dir)
    closing = alerts.closed_windows(signin.timed_attempts(file_stream(spark, tables_dir, "login_attempts")))
    (closing.writeStream.format("parquet").outputMode("append").option("path", f"{root}/alerts").option("checkpointLocation", f"{root}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    issued = spark.read.schema(closing.schema).parquet(f"{root}/alerts")
    table = read_table(spark, tables_dir, "login_attempts")
    reached = signin.timed_attempts(table).agg(F.max("sec")).first()[0] or 0
    is_open = F.col("window_start") + F.expr(f"INTERVAL {signin.ALERT_WINDOW}") + F.expr(f"INTERVAL {accounts.DELAY}") > F.timestamp_seconds(F.lit(reached))
    alerted = F.coalesce("alerted", F.when(is_open, F.col("failures")), F.lit(0))
    # merged, never broadcast: the files of issued counts are far smaller than their rows in memory
    return (signin.lockout_sliding(table).join(issued.hint("merge"), ["email", "window_start"], "left")
            .select("email", "window_start", "failures", alerted.alias("alerted"), (F.col("failures") - alerted).alias("late"),
                    (alerted >= signin.LOCKOUT_LIMIT).alias("flagged")))
