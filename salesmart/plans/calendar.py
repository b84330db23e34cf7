"""The calendar dimension.

One row per day with 42 attributes: keys, names, week numbers (weeks start
on Sunday), period bounds, the holiday and special day, and offsets from an
as-of date. The days come from ``spark.range``; every attribute is one
projection over them, so the build is a single stage with no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions import calendar as cal
from salesmart.operators.orders import order_days, to_date_value
from salesmart.operators.spine import date_spine, day_span
from salesmart.operators.update import update_where
from salesmart.sinks.tables import table_overwrite

# The calendar's standard span: 1990-01-01 up to, not including, 2030-12-31.
CALENDAR_START = dt.date(1990, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)
DEFAULT_AS_OF = dt.date(2021, 4, 12)


def calendar_for_days(days: DataFrame, as_of=DEFAULT_AS_OF, as_written: bool = False,
                      annotate: bool = True) -> DataFrame:
    """The 42 calendar columns for the dates in column ``Date`` of ``days``.

    ``annotate=False`` gives the rows as first generated, before the holiday
    and special-day updates (IsHoliday false, names null).
    """
    cols = cal.calendar_columns(F.col("Date"), cal.as_date(as_of), as_written)
    if not annotate:
        cols["IsHoliday"] = F.lit(False)
        cols["HolidayName"] = F.lit(None).cast("string")
        cols["SpecialDays"] = F.lit(None).cast("string")
    return days.select(*[
        col.cast(field.dataType).alias(field.name)
        for field, col in ((f, cols[f.name]) for f in schemas.CALENDAR.fields)
    ])


def annotate_calendar(calendar: DataFrame) -> DataFrame:
    """Mark 25 December as the holiday and 14 February as the special day."""
    d = F.col("Date")
    marked = update_where(calendar, cal.is_christmas(d), {"IsHoliday": True, "HolidayName": cal.HOLIDAY_NAME})
    return update_where(marked, cal.is_valentines(d), {"SpecialDays": cal.SPECIAL_DAY_NAME})


def date_dimension(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END,
                   as_of=DEFAULT_AS_OF, as_written: bool = False) -> DataFrame:
    """The calendar for every day in ``[start, end)``.

    ``as_written`` gives the as-written variant: DOWInMonth copies the day
    of the month and every row's quarter bounds are those of ``as_of``.
    """
    return calendar_for_days(date_spine(spark, start, end), as_of, as_written)


def order_calendar_span(headers: DataFrame, start=CALENDAR_START, end=CALENDAR_END) -> tuple[dt.date, dt.date]:
    """``[first, end)`` covering the standard span and every order day."""
    first, stop = to_date_value(start), to_date_value(end)
    span = day_span(headers.where(F.col("OrderDate").isNotNull())
                    .select(F.to_date("OrderDate").alias("Date")))
    if span is not None:
        first = min(first, span[0])
        stop = max(stop, span[1] + dt.timedelta(days=1))
    return first, stop


def date_dimension_for_orders(spark: SparkSession, headers: DataFrame, as_of=DEFAULT_AS_OF,
                              as_written: bool = False) -> DataFrame:
    """The calendar from 1990-01-01 (or the first order day, if earlier) through
    2030-12-30 (or the last order day, if later)."""
    first, stop = order_calendar_span(headers, CALENDAR_START, CALENDAR_END)
    return date_dimension(spark, first, stop, as_of, as_written)


def write_calendar(calendar: DataFrame, path: str) -> None:
    """Write the calendar table, replacing any earlier calendar."""
    table_overwrite(calendar, path)


def calendar_month_days(calendar: DataFrame, year: int, month: int) -> DataFrame:
    """The date keys of one month of the calendar."""
    return calendar.where((F.col("Year") == year) & (F.col("Month") == month)).select("DateID")


def order_day_calendar(headers: DataFrame, as_of=DEFAULT_AS_OF, as_written: bool = False) -> DataFrame:
    """Calendar rows for the distinct order days only."""
    return calendar_for_days(order_days(headers), as_of, as_written)
