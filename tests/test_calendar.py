"""The calendar dimension, every column on every day, against Python's datetime."""

from __future__ import annotations

import calendar as pycal
import datetime as dt

import pytest

from salesmart.plans.calendar import date_dimension

AS_OF = dt.date(2021, 4, 12)
QUARTERS = ["First", "second", "third", "fourth"]


def weekday(d: dt.date) -> int:
    """Sunday = 1 ... Saturday = 7."""
    return (d.isoweekday() % 7) + 1


def sunday_weeks(first: dt.date, d: dt.date) -> int:
    return ((d - first).days + weekday(first) - 1) // 7 + 1


def expected(d: dt.date, as_written: bool) -> dict:
    q = (d.month - 1) // 3 + 1
    qd = AS_OF if as_written else d
    qq = (qd.month - 1) // 3 + 1
    q_first = dt.date(qd.year, 3 * qq - 2, 1)
    q_last = dt.date(qd.year, 3 * qq, pycal.monthrange(qd.year, 3 * qq)[1])
    suffix = {1: "st", 21: "st", 31: "st", 2: "nd", 22: "nd", 3: "rd", 23: "rd"}.get(d.day, "th")
    sun_start = d - dt.timedelta(days=weekday(d) - 1)
    a_start = AS_OF - dt.timedelta(days=weekday(AS_OF) - 1)
    return {
        "DateID": d.year * 10000 + d.month * 100 + d.day,
        "Day": d.day, "DaySuffix": suffix, "Weekday": weekday(d),
        "WeekDayName": d.strftime("%A"), "WeekDayNameShort": d.strftime("%a").upper(),
        "WeekDayNameFirstLetter": d.strftime("%A")[0],
        "DOWInMonth": d.day if as_written else (d.day - 1) // 7 + 1,
        "DayOfYear": d.timetuple().tm_yday,
        "WeekOfMonth": sunday_weeks(d.replace(day=1), d),
        "WeekOfYear": sunday_weeks(d.replace(month=1, day=1), d),
        "Month": d.month, "MonthName": d.strftime("%B"), "MonthNameShort": d.strftime("%b").upper(),
        "MonthNameFirstLetter": d.strftime("%B")[0], "Quarter": q, "QuarterName": QUARTERS[q - 1],
        "Year": d.year, "YearMonth": d.strftime("%Y%m"), "MMYYYY": d.strftime("%m%Y"),
        "MonthYear": d.strftime("%Y") + d.strftime("%b").upper(),
        "IsWeekend": weekday(d) in (1, 7), "IsHoliday": (d.month, d.day) == (12, 25),
        "HolidayName": "Christmas" if (d.month, d.day) == (12, 25) else None,
        "SpecialDays": "Valentines Day" if (d.month, d.day) == (2, 14) else None,
        "FinancialYear": None, "FinancialQuater": None, "FinancialMonth": None,
        "FirstDateofYear": dt.date(d.year, 1, 1), "LastDateofYear": dt.date(d.year, 12, 31),
        "FirstDateofQuater": q_first, "LastDateofQuater": q_last,
        "FirstDateofMonth": d.replace(day=1),
        "LastDateofMonth": d.replace(day=pycal.monthrange(d.year, d.month)[1]),
        "FirstDateofWeek": sun_start, "LastDateofWeek": sun_start + dt.timedelta(days=6),
        "CurrentYear": d.year - AS_OF.year,
        "CurrentQuater": (d.year - AS_OF.year) * 4 + q - ((AS_OF.month - 1) // 3 + 1),
        "CurrentMonth": (d.year - AS_OF.year) * 12 + d.month - AS_OF.month,
        "CurrentWeek": (sun_start - a_start).days // 7,
        "CurrentDay": (d - AS_OF).days,
    }


@pytest.mark.parametrize("as_written", [False, True])
def test_every_column_of_every_day(spark, as_written):
    rows = date_dimension(spark, dt.date(1990, 1, 1), dt.date(2030, 12, 31), AS_OF, as_written).collect()
    assert len(rows) == 14974
    for r in rows:
        got = r.asDict()
        want = expected(got["Date"], as_written)
        for k, v in want.items():
            assert got[k] == v, (got["Date"], k, got[k], v)


def test_calendar_totals(spark):
    cal = date_dimension(spark)
    counts = cal.selectExpr("count(*)", "count_if(IsWeekend)", "count_if(IsHoliday)", "count(SpecialDays)").first()
    assert tuple(counts) == (14974, 4278, 41, 41)


@pytest.mark.parametrize("day, weekday_, woy, wom, first_week, month, week, days", [
    ("1990-01-01", 2, 1, 1, "1989-12-31", -375, -1632, -11424),
    ("2000-12-31", 1, 54, 6, "2000-12-31", -244, -1058, -7407),
    ("2020-02-29", 7, 9, 5, "2020-02-23", -14, -59, -408),
    ("2021-01-02", 7, 1, 1, "2020-12-27", -3, -15, -100),
    ("2021-01-03", 1, 2, 2, "2021-01-03", -3, -14, -99),
    ("2021-02-14", 1, 8, 3, "2021-02-14", -2, -8, -57),
    ("2021-04-11", 1, 16, 3, "2021-04-11", 0, 0, -1),
    ("2021-12-25", 7, 52, 4, "2021-12-19", 8, 36, 257),
    ("2030-12-30", 2, 53, 5, "2030-12-29", 116, 507, 3549),
])
def test_known_days(spark, day, weekday_, woy, wom, first_week, month, week, days):
    d = dt.date.fromisoformat(day)
    r = date_dimension(spark, d, d + dt.timedelta(days=1), AS_OF).first()
    assert (r.Weekday, r.WeekOfYear, r.WeekOfMonth, r.FirstDateofWeek.isoformat(),
            r.CurrentMonth, r.CurrentWeek, r.CurrentDay) == (weekday_, woy, wom, first_week, month, week, days)


def test_empty_range(spark):
    assert date_dimension(spark, dt.date(2000, 1, 2), dt.date(2000, 1, 1)).count() == 0
