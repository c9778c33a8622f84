"""Calendar periods of the sales report, computed from one ``as_of`` date.

All bounds are plain dates computed on the driver from the report date, so they enter the plan as
literals: Catalyst folds them, and a fact table partitioned by billing month is pruned to the months
the periods touch. Ranges are half-open ``[lo, hi)`` unless a period says ``inclusive``.

Week start follows the warehouse's week arithmetic: weeks are counted in Sunday boundaries and start
on a Monday, so on a Sunday the "current week" starts on the next day and is empty.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

# Metric columns of the report, in report order.
PERIOD_NAMES = ("LYSM", "LYMTD", "LQ", "LM", "LMTD", "MTD", "LW", "CW")


@dataclass(frozen=True)
class Period:
    """One averaging period: rows with ``lo <= billing_date < hi`` (``<= hi`` when inclusive),
    summed and divided by ``days``; ``days`` None means the average is undefined (reported as 0)."""

    name: str
    lo: date
    hi: date
    days: int | None
    inclusive: bool = False


def add_months(d: date, months: int) -> date:
    """Calendar month arithmetic that clamps to the last day of the target month."""
    total = d.year * 12 + (d.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    return date(year, month, min(d.day, calendar.monthrange(year, month)[1]))


def days_in_month(d: date) -> int:
    return calendar.monthrange(d.year, d.month)[1]


def month_start(d: date) -> date:
    return d.replace(day=1)


def quarter_start(d: date) -> date:
    return date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)


def week_start(d: date) -> date:
    """Monday of the week counted in Sunday boundaries: the Monday on or before ``d + 1``."""
    nxt = d + timedelta(days=1)
    return nxt - timedelta(days=nxt.weekday())


def report_periods(as_of: date) -> tuple[Period, ...]:
    """The eight periods of the current report, in :data:`PERIOD_NAMES` order."""
    ms = month_start(as_of)
    prev_ms = add_months(ms, -1)
    to_date_days = (as_of - timedelta(days=1)).day
    qs = quarter_start(as_of)
    ws = week_start(as_of)
    cw_days = (as_of - ws).days
    return (
        Period("LYSM", add_months(ms, -12), add_months(ms, -11), days_in_month(add_months(as_of, -12))),
        Period("LYMTD", add_months(ms, -12), add_months(as_of, -12), to_date_days),
        Period("LQ", add_months(qs, -3), qs, (qs - add_months(qs, -3)).days),
        Period("LM", prev_ms, ms, days_in_month(prev_ms)),
        Period("LMTD", prev_ms, add_months(as_of, -1), to_date_days),
        Period("MTD", ms, as_of, to_date_days),
        Period("LW", ws - timedelta(days=7), ws, 7),
        Period("CW", ws, as_of, cw_days if cw_days != 0 else None),
    )


def last_month_anchor_periods(as_of: date) -> tuple[Period, ...]:
    """Periods of the older report variant: "to date" periods end yesterday, inclusive, and the
    last-month-to-date range runs for as many days as the current month has had."""
    ms = month_start(as_of)
    prev_ms = add_months(ms, -1)
    yesterday = as_of - timedelta(days=1)
    to_date_days = yesterday.day
    qs = quarter_start(as_of)
    ws = week_start(as_of)
    cw_days = (yesterday - ws).days + 1
    return (
        Period("LYSM", add_months(ms, -12), add_months(ms, -11), days_in_month(add_months(as_of, -12))),
        Period("LYMTD", add_months(ms, -12), add_months(yesterday, -12), to_date_days, inclusive=True),
        Period("LQ", add_months(qs, -3), qs, (qs - add_months(qs, -3)).days),
        Period("LM", prev_ms, ms, days_in_month(prev_ms)),
        Period("LMTD", prev_ms, prev_ms + timedelta(days=to_date_days), to_date_days),
        Period("MTD", ms, yesterday, to_date_days, inclusive=True),
        Period("LW", ws - timedelta(days=7), ws, 7),
        Period("CW", ws, yesterday, cw_days if cw_days != 0 else None, inclusive=True),
    )


def earliest_bound(periods: tuple[Period, ...]) -> date:
    return min(p.lo for p in periods)


def parse_date(value: date | str) -> date:
    return value if isinstance(value, date) else date.fromisoformat(str(value))


def period_columns(as_of):
    """The report periods as column expressions of a date column ``as_of`` (same rules as
    :func:`report_periods`), for plans that compute many report dates at once.
    Returns a list of (name, lo, hi, days) columns."""
    from pyspark.sql import functions as F

    ms = F.trunc(as_of, "MM")
    qs = F.trunc(as_of, "QUARTER")
    ws = F.date_trunc("WEEK", F.date_add(as_of, 1)).cast("date")
    to_date_days = F.dayofmonth(F.date_sub(as_of, 1))
    return [
        ("LYSM", F.add_months(ms, -12), F.add_months(ms, -11), F.dayofmonth(F.last_day(F.add_months(as_of, -12)))),
        ("LYMTD", F.add_months(ms, -12), F.add_months(as_of, -12), to_date_days),
        ("LQ", F.add_months(qs, -3), qs, F.datediff(qs, F.add_months(qs, -3))),
        ("LM", F.add_months(ms, -1), ms, F.dayofmonth(F.last_day(F.add_months(as_of, -1)))),
        ("LMTD", F.add_months(ms, -1), F.add_months(as_of, -1), to_date_days),
        ("MTD", ms, as_of, to_date_days),
        ("LW", F.date_sub(ws, 7), ws, F.lit(7)),
        ("CW", ws, as_of, F.nullif(F.datediff(as_of, ws), F.lit(0))),
    ]


def period_table(days):
    """One row per ``as_of`` day of ``days`` and report period: its first day, its end and its day count."""
    from pyspark.sql import functions as F

    periods = F.array(*[
        F.struct(F.lit(name).alias("period"), lo.alias("lo"), hi.alias("hi"), n.cast("int").alias("days"))
        for name, lo, hi, n in period_columns(F.col("as_of"))])
    return days.select("as_of", F.inline(periods))
