"""Calendar attributes of a date column.

Each function takes a date ``Column`` (and, where needed, the as-of date) and
returns named columns. Weeks start on Sunday (Sunday = 1). Spark's
``weekofyear`` (ISO weeks) and ``trunc(d, 'WEEK')`` (Monday) give different
answers, so week arithmetic is spelled out from ``dayofweek``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the quarters as the calendar stores them; only the first is
# capitalised.
QUARTER_NAMES = ["First", "second", "third", "fourth"]

# English weekday names from Sunday, and month names from January.
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]

HOLIDAY_NAME = "Christmas"
SPECIAL_DAY_NAME = "Valentines Day"


def as_date(value) -> Column:
    """A DATE literal from a ``datetime.date`` or an ISO string."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def date_key(d: Column) -> Column:
    """yyyyMMdd as an integer (1990-01-01 gives 19900101)."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_parts(d: Column) -> dict[str, Column]:
    """Day, DayOfYear, Month, Quarter and Year."""
    return {
        "Day": F.dayofmonth(d).cast("tinyint"),
        "DayOfYear": F.dayofyear(d).cast("smallint"),
        "Month": F.month(d).cast("tinyint"),
        "Quarter": F.quarter(d).cast("tinyint"),
        "Year": F.year(d).cast("int"),
    }


def day_suffix(d: Column) -> Column:
    """English ordinal suffix of the day of month; 11 to 13 take 'th'."""
    day = F.dayofmonth(d)
    return (
        F.when(day.isin(1, 21, 31), F.lit("st"))
        .when(day.isin(2, 22), F.lit("nd"))
        .when(day.isin(3, 23), F.lit("rd"))
        .otherwise(F.lit("th"))
    )


def _pick(names: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), index)


def weekday_name(d: Column) -> Column:
    """English weekday name ('Monday')."""
    return _pick(WEEKDAY_NAMES, F.dayofweek(d))


def month_name(d: Column) -> Column:
    """English month name ('April')."""
    return _pick(MONTH_NAMES, F.month(d))


def weekday(d: Column) -> dict[str, Column]:
    """Weekday (Sunday = 1), its name, three-letter upper-case form and first letter."""
    name = weekday_name(d)
    return {
        "Weekday": F.dayofweek(d).cast("tinyint"),
        "WeekDayName": name,
        "WeekDayNameShort": F.upper(F.substring(name, 1, 3)),
        "WeekDayNameFirstLetter": F.upper(F.substring(name, 1, 1)),
    }


def dow_in_month(d: Column) -> Column:
    """Which occurrence of its weekday the day is within its month (1 to 5)."""
    return (F.floor((F.dayofmonth(d) - 1) / 7) + 1).cast("tinyint")


def dow_in_month_as_written(d: Column) -> Column:
    """The as-written value: a copy of the day of the month."""
    return F.dayofmonth(d).cast("tinyint")


def week_of_year(d: Column) -> Column:
    """Week 1 holds 1 January; every Sunday starts a new week (1 to 54)."""
    first = F.trunc(d, "year")
    return (F.floor((F.dayofyear(d) + F.dayofweek(first) - 2) / 7) + 1).cast("tinyint")


def week_of_month(d: Column) -> Column:
    """Week 1 holds the 1st; every Sunday starts a new week (1 to 6)."""
    first = F.trunc(d, "month")
    return (F.floor((F.dayofmonth(d) + F.dayofweek(first) - 2) / 7) + 1).cast("tinyint")


def month_names(d: Column) -> dict[str, Column]:
    """Month name, its three-letter upper-case form and first letter."""
    name = month_name(d)
    return {
        "MonthName": name,
        "MonthNameShort": F.upper(F.substring(name, 1, 3)),
        "MonthNameFirstLetter": F.upper(F.substring(name, 1, 1)),
    }


def quarter_name(d: Column) -> Column:
    """The quarter's name as the calendar stores it."""
    return F.element_at(F.array(*[F.lit(n) for n in QUARTER_NAMES]), F.quarter(d))


def period_labels(d: Column) -> dict[str, Column]:
    """YearMonth ('202104'), MMYYYY ('042021') and MonthYear ('2021APR')."""
    year = F.lpad(F.year(d).cast("string"), 4, "0")
    month = F.lpad(F.month(d).cast("string"), 2, "0")
    return {
        "YearMonth": F.concat(year, month),
        "MMYYYY": F.concat(month, year),
        "MonthYear": F.concat(year, F.upper(F.substring(month_name(d), 1, 3))),
    }


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(d).isin(1, 7)


def is_christmas(d: Column) -> Column:
    """25 December."""
    return (F.month(d) == 12) & (F.dayofmonth(d) == 25)


def is_valentines(d: Column) -> Column:
    """14 February."""
    return (F.month(d) == 2) & (F.dayofmonth(d) == 14)


def holidays(d: Column) -> dict[str, Column]:
    """25 December is the only holiday; no shifting off weekends."""
    return {
        "IsHoliday": is_christmas(d),
        "HolidayName": F.when(is_christmas(d), F.lit(HOLIDAY_NAME)).otherwise(F.lit(None).cast("string")),
    }


def special_days(d: Column) -> Column:
    """'Valentines Day' on 14 February, else null; not a holiday."""
    return F.when(is_valentines(d), F.lit(SPECIAL_DAY_NAME)).otherwise(F.lit(None).cast("string"))


def year_month_bounds(d: Column) -> dict[str, Column]:
    """First and last dates of the year and of the month."""
    return {
        "FirstDateofYear": F.trunc(d, "year"),
        "LastDateofYear": F.make_date(F.year(d), F.lit(12), F.lit(31)),
        "FirstDateofMonth": F.trunc(d, "month"),
        "LastDateofMonth": F.last_day(d),
    }


def quarter_bounds(d: Column) -> dict[str, Column]:
    """First and last dates of the quarter holding ``d``."""
    first = F.trunc(d, "quarter")
    return {
        "FirstDateofQuater": first,
        "LastDateofQuater": F.last_day(F.add_months(first, 2)),
    }


def week_bounds(d: Column) -> dict[str, Column]:
    """The Sunday starting the day's week and the Saturday ending it."""
    dow = F.dayofweek(d)
    return {
        "FirstDateofWeek": F.date_sub(d, dow - 1),
        "LastDateofWeek": F.date_add(d, 7 - dow),
    }


def fiscal_placeholders() -> dict[str, Column]:
    """Declared fiscal columns; no fiscal year is defined, so always null."""
    return {
        "FinancialYear": F.lit(None).cast("int"),
        "FinancialQuater": F.lit(None).cast("int"),
        "FinancialMonth": F.lit(None).cast("int"),
    }


def relative_offsets(d: Column, as_of: Column) -> dict[str, Column]:
    """Period boundaries crossed from ``as_of`` to ``d``; 0 in the as-of period.

    Weeks count Sundays s with as_of < s <= d (negated when d is earlier).
    ``d - dayofweek(d)`` is the Saturday before d's week, so the difference of
    the two Saturdays is a whole number of weeks.
    """
    years = F.year(d) - F.year(as_of)
    days = F.datediff(d, as_of)
    return {
        "CurrentYear": years.cast("smallint"),
        "CurrentQuater": (years * 4 + F.quarter(d) - F.quarter(as_of)).cast("smallint"),
        "CurrentMonth": (years * 12 + F.month(d) - F.month(as_of)).cast("smallint"),
        "CurrentWeek": ((days - F.dayofweek(d) + F.dayofweek(as_of)) / 7).cast("int").cast("smallint"),
        "CurrentDay": days.cast("smallint"),
    }


def calendar_columns(d: Column, as_of: Column, as_written: bool = False) -> dict[str, Column]:
    """All 42 calendar columns of a date, in table order.

    ``as_written`` gives the as-written variant: DOWInMonth copies the day
    of the month and the quarter bounds are those of the as-of date.
    """
    cols: dict[str, Column] = {"DateID": date_key(d), "Date": d}
    parts = date_parts(d)
    cols["Day"] = parts["Day"]
    cols["DaySuffix"] = day_suffix(d)
    cols.update(weekday(d))
    cols["DOWInMonth"] = dow_in_month_as_written(d) if as_written else dow_in_month(d)
    cols["DayOfYear"] = parts["DayOfYear"]
    cols["WeekOfMonth"] = week_of_month(d)
    cols["WeekOfYear"] = week_of_year(d)
    cols["Month"] = parts["Month"]
    cols.update(month_names(d))
    cols["Quarter"] = parts["Quarter"]
    cols["QuarterName"] = quarter_name(d)
    cols["Year"] = parts["Year"]
    cols.update(period_labels(d))
    cols["IsWeekend"] = is_weekend(d)
    cols.update(holidays(d))
    cols["SpecialDays"] = special_days(d)
    cols.update(fiscal_placeholders())
    bounds = year_month_bounds(d)
    cols["FirstDateofYear"] = bounds["FirstDateofYear"]
    cols["LastDateofYear"] = bounds["LastDateofYear"]
    cols.update(quarter_bounds(as_of if as_written else d))
    cols["FirstDateofMonth"] = bounds["FirstDateofMonth"]
    cols["LastDateofMonth"] = bounds["LastDateofMonth"]
    cols.update(week_bounds(d))
    cols.update(relative_offsets(d, as_of))
    return cols
