"""The run-date map: replaying history on today's schedule.

Each run day maps to the same calendar day eight years earlier, so a job
scheduled today processes that older day's data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.calendar import as_date
from salesmart.functions.orders import reporting_period, shift_years
from salesmart.operators.spine import date_spine
from salesmart.plans.revenue import first_match
from salesmart.sinks.tables import table_overwrite

MAP_START = dt.date(2020, 1, 1)
MAP_END = dt.date(2022, 1, 1)
YEARS_BACK = -8


def run_date_map_for_days(days: DataFrame, start=MAP_START, years: int = YEARS_BACK) -> DataFrame:
    """(Id, Date, ReplacementDate) for the distinct run days in column ``Date``.

    Id = days from ``start`` to Date, plus 1. ReplacementDate is the same
    month and day ``years`` earlier; 29 February maps to 28 February when the
    target year is not a leap year.
    """
    run_days = days.select("Date").where(F.col("Date").isNotNull()).distinct()
    return run_days.select(
        (F.datediff(F.col("Date"), as_date(start)) + 1).cast("bigint").alias("Id"),
        "Date",
        shift_years(F.col("Date"), years).alias("ReplacementDate"),
    )


def run_date_map(spark: SparkSession, start=MAP_START, end=MAP_END, years: int = YEARS_BACK) -> DataFrame:
    """The map for every run day in ``[start, end)`` (731 rows for 2020-2021)."""
    return run_date_map_for_days(date_spine(spark, start, end), start, years)


def write_run_date_map(run_map: DataFrame, path: str) -> None:
    """Write the run-date table, replacing any earlier map."""
    table_overwrite(run_map, path)


def lookup_replacement_date(spark: SparkSession, run_dates: DataFrame, start, end) -> DataFrame:
    """For each run day in ``[start, end)``: the smallest mapped replacement day,
    null when the map has none."""
    days = date_spine(spark, start, end)
    return days.join(first_match(run_dates, "Date", "ReplacementDate"), "Date", "left").select(
        "Date", "ReplacementDate")


def shift_years_report(run_dates: DataFrame) -> DataFrame:
    """Each distinct run day eight and seven years earlier."""
    return run_dates.select("Date").distinct().select(
        "Date",
        shift_years(F.col("Date"), -8).alias("Minus8"),
        shift_years(F.col("Date"), -7).alias("Minus7"),
    )


def reporting_months(run_dates: DataFrame) -> DataFrame:
    """The monthly job's period for each distinct processed day, corrected and as written."""
    d = F.col("Date")
    fixed = reporting_period(d)
    return run_dates.select(F.col("ReplacementDate").alias("Date")).distinct().select(
        "Date", fixed["Year"].alias("Year"), fixed["Month"].alias("Month"),
        reporting_period(d, as_written=True)["Year"].alias("YearAsWritten"),
    )
