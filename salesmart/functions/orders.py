"""Order-level expressions: day, day key, total due, period arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.calendar import as_date, date_key


def ts_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal (midnight for a date), independent of the session zone."""
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return as_date(value).cast("timestamp_ntz")


def order_day(order_date: Column) -> Column:
    """The wall-clock date of an order timestamp (D <= ts < D + 1 day)."""
    return F.to_date(order_date)


def order_date_key(order_date: Column) -> Column:
    """yyyyMMdd integer of the order timestamp's date, whatever its time."""
    return date_key(order_day(order_date))


def total_due(sub_total: Column, tax: Column, freight: Column) -> Column:
    """SubTotal + TaxAmt + Freight, or 0 when any part is null, as decimal(19,4)."""
    return F.coalesce(sub_total + tax + freight, F.lit(0)).cast("decimal(19,4)")


def shift_years(d: Column, years: int) -> Column:
    """The same calendar day ``years`` later (negative: earlier); 29 February
    becomes 28 February when the target year is not a leap year."""
    return F.add_months(d, 12 * years)


def reporting_period(d: Column, as_written: bool = False) -> dict[str, Column]:
    """Year and month of the calendar month before ``d``.

    ``as_written`` keeps ``d``'s own year, which is wrong only in January.
    """
    prev = F.add_months(F.trunc(d, "month"), -1)
    year = F.year(d) if as_written else F.year(prev)
    return {"Year": year.cast("int"), "Month": F.month(prev).cast("int")}
