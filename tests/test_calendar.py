from datetime import date, timedelta

from salespulse.functions.calendar import add_months, report_periods, week_start


def weeks_from_origin(d: date) -> int:
    # Week start counted in Sunday boundaries since 1900-01-01 (a Monday).
    origin = date(1900, 1, 1)
    return sum(1 for i in range(1, (d - origin).days + 1) if (origin + timedelta(days=i)).weekday() == 6)


def test_week_start_matches_sunday_boundary_count():
    d = date(2023, 1, 1)
    for _ in range(60):
        expected = date(1900, 1, 1) + timedelta(weeks=weeks_from_origin(d))
        assert week_start(d) == expected
        d += timedelta(days=1)


def test_week_start_sunday_is_next_monday():
    assert week_start(date(2026, 12, 6)) == date(2026, 12, 7)   # Sunday
    assert week_start(date(2026, 12, 7)) == date(2026, 12, 7)   # Monday
    assert week_start(date(2026, 12, 5)) == date(2026, 11, 30)  # Saturday


def test_month_arithmetic_clamps():
    assert add_months(date(2001, 3, 31), -1) == date(2001, 2, 28)
    assert add_months(date(2000, 2, 29), -12) == date(1999, 2, 28)
    assert add_months(date(2026, 1, 15), -1) == date(2025, 12, 15)


def test_periods_every_day_of_four_years():
    d = date(2023, 1, 1)
    while d < date(2027, 1, 1):
        p = {x.name: x for x in report_periods(d)}
        ms = d.replace(day=1)
        assert p["MTD"].lo == ms and p["MTD"].hi == d
        assert p["LM"].hi == ms and p["LM"].lo.day == 1 and (ms - p["LM"].lo).days == p["LM"].days
        assert p["LMTD"].days == (d - timedelta(days=1)).day
        assert p["LW"].hi - p["LW"].lo == timedelta(days=7)
        assert p["LQ"].hi.month in (1, 4, 7, 10) and p["LQ"].days == (p["LQ"].hi - p["LQ"].lo).days
        assert p["LYSM"].lo == date(ms.year - 1, ms.month, 1)
        if d.weekday() in (0, 6):   # Monday or Sunday: the current week has no full day yet
            assert p["CW"].days is None or p["CW"].hi <= p["CW"].lo
        d += timedelta(days=1)


def test_first_of_month_has_empty_to_date_ranges():
    p = {x.name: x for x in report_periods(date(2026, 12, 1))}
    assert p["MTD"].lo == p["MTD"].hi
    assert p["LMTD"].lo == p["LMTD"].hi
    assert p["LMTD"].days == 30
