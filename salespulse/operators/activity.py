"""Activity-log operators: typed ingestion with quarantine, retention, listing and usage rollups.

Redelivered rows are exact copies with the same id, so every operator first collapses the log to
one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salespulse.functions.text import clean_email
from salespulse.functions.timefmt import business_day, day_start, parse_utc

LOG_LIMIT = 10_000
BUSINESS_DAY_HOUR = 9
TAB_SWITCH, SIGN_IN = "Tab Switch", "Login"
SESSION_ENDS = ("Session End", "Logout")
SESSION_GAP_S = 12 * 3600


def distinct_events(log: DataFrame) -> DataFrame:
    return log.dropDuplicates(["id"])


def typed_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantine). Typed rows: one per id, ``logged_at`` as a UTC timestamp, e-mail
    trimmed and lower-cased, role/action/details with null as ''. Quarantine: rows whose time does
    not parse, with a reason."""
    events = distinct_events(log).withColumn("_ts", parse_utc(F.col("logged_at")))
    good = events.where(F.col("_ts").isNotNull()).select(
        "id", F.col("_ts").alias("logged_at"), clean_email(F.col("email")).alias("email"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "action", "details")])
    bad = events.where(F.col("_ts").isNull()).drop("_ts").withColumn("reason", F.lit("unreadable logged_at"))
    return good, bad


def newest_events(log: DataFrame, n: int = LOG_LIMIT) -> DataFrame:
    """The ``n`` events with the highest ids (ids grow with time), newest first. A top-n per task
    and one merge: no full sort of the log."""
    return distinct_events(log).orderBy(F.col("id").desc()).limit(n)


def with_business_day(log: DataFrame, hour: int = BUSINESS_DAY_HOUR) -> DataFrame:
    ts = parse_utc(F.col("logged_at"))
    return log.withColumn("ts", ts).withColumn("business_day", business_day(ts, hour))


def business_days(log: DataFrame, hour: int = BUSINESS_DAY_HOUR) -> DataFrame:
    """Each event with its time and business day (a time before ``hour``:00 belongs to the day
    before) and the start of that business day."""
    return (
        with_business_day(distinct_events(log), hour)
        .select("id", "ts", "business_day", day_start(F.col("business_day"), hour).alias("window_start"))
    )


def usage_by_business_day(log: DataFrame, hour: int = BUSINESS_DAY_HOUR) -> DataFrame:
    """Events and distinct users (normalised e-mail) per business day and action."""
    return (
        with_business_day(distinct_events(log), hour)
        .where(F.col("business_day").isNotNull())
        .groupBy("business_day", "action")
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct(clean_email(F.col("email"))).alias("users"))
    )


def tab_usage_by_role(log: DataFrame) -> DataFrame:
    """Tab switches per role (as stored) and tab (details trimmed), with distinct users."""
    return (
        distinct_events(log).where(F.col("action") == F.lit(TAB_SWITCH))
        .groupBy("role", F.trim(F.col("details")).alias("tab"))
        .agg(F.count(F.lit(1)).alias("switches"), F.countDistinct(clean_email(F.col("email"))).alias("users"))
    )


def portal_sessions(events: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Visits rebuilt from typed events (one per id), in order of time and id per e-mail. A sign-in, a closed session
    before, or a quiet gap of more than ``gap_s`` seconds starts a new one.

    A busy account is split into time buckets as long as the gap: the event before lies in the same bucket or the one
    before it, or the gap is over. Sessions that began in an earlier bucket are found from one row per bucket."""
    at = F.struct("logged_at", "id")
    rows = events.select("id", "email", "logged_at", "action").withColumn("_b", F.floor(F.unix_seconds("logged_at") / gap_s))
    event = F.struct("logged_at", "id", "action")
    before = rows.groupBy("email", (F.col("_b") + 1).alias("_b")).agg(F.max(event).alias("_before"))
    in_bucket = Window.partitionBy("email", "_b").orderBy("logged_at", "id")
    last = F.coalesce(F.lag(event).over(in_bucket), F.col("_before"))
    rows = rows.join(before, ["email", "_b"], "left").withColumn("_last", last)
    starts = (F.col("_last").isNull() | (F.col("action") == SIGN_IN) | F.col("_last.action").isin(*SESSION_ENDS)
              | (F.unix_micros("logged_at") - F.unix_micros("_last.logged_at") > gap_s * 1_000_000))
    so_far = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_start", F.when(starts, at)).withColumn("_start", F.max("_start").over(so_far))
    earlier = Window.partitionBy("email").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("email", "_b").agg(F.max("_start").alias("_open"))
               .select("email", "_b", F.max("_open").over(earlier).alias("_open")))
    return (
        rows.join(carried, ["email", "_b"], "left").groupBy("email", F.coalesce("_start", "_open").alias("first"))
        .agg(F.max(event).alias("last"), F.count(F.lit(1)).alias("events"),
             F.count(F.when(F.col("action") == TAB_SWITCH, True)).alias("tab_switches"))
        .select(F.col("first.id").alias("first_id"), "email", F.col("first.logged_at").alias("started_at"),
                F.col("last.logged_at").alias("ended_at"),
                (F.unix_seconds("last.logged_at") - F.unix_seconds("first.logged_at")).alias("seconds"),
                "events", "tab_switches", F.col("last.action").isin(*SESSION_ENDS).alias("closed"))
    )
