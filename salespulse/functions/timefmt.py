"""Time parsing and business-day arithmetic, independent of the session time zone.

Text timestamps are ``yyyy-MM-dd HH:mm:ss`` in UTC. Parsing appends an explicit offset, so the
resulting instant does not depend on ``spark.sql.session.timeZone``; text that does not parse gives
null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_utc(c: Column) -> Column:
    """UTC text timestamp -> timestamp; null when the text does not parse."""
    return F.try_to_timestamp(F.concat(c, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))


def business_day(ts: Column, hour: int = 9) -> Column:
    """Calendar date (UTC) of ``ts - hour hours``: a time before ``hour``:00 belongs to the day before."""
    return F.date_from_unix_date(F.floor((F.unix_seconds(ts) - F.lit(hour * 3600)) / F.lit(86400)).cast("int"))


def day_start(day: Column, hour: int = 0) -> Column:
    """Timestamp of ``day`` at ``hour``:00 UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400 + F.lit(hour * 3600))


def utc_literal(value: datetime | str) -> Column:
    """A UTC instant as a timestamp literal, whatever the session time zone."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.timestamp_seconds(F.lit(int(value.timestamp())))


def as_utc(value: datetime | str) -> datetime:
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    return value.replace(tzinfo=timezone.utc) if value.tzinfo is None else value


def displayed_time(value: datetime | str) -> str:
    """A UTC time as the portal shows it: '16 Dec, 09:05 AM'."""
    return as_utc(value).strftime("%d %b, %I:%M %p")


def business_day_of(now: datetime | str, hour: int = 9) -> date:
    """The portal's business day of ``now`` (UTC): a time before ``hour``:00 belongs to the day before."""
    return (as_utc(now) - timedelta(hours=hour)).date()


def next_refresh(loaded_at: datetime | str, hour: int = 9) -> datetime:
    """When the business day after that of ``loaded_at`` begins, and with it the next report."""
    following = business_day_of(loaded_at, hour) + timedelta(days=1)
    return datetime.combine(following, time(hour), timezone.utc)
