"""Order preparation: period filters, repeat removal, amounts, day keys.

The source delivers about one order in a hundred twice, as an exact copy of
the whole row. Every job counts an order once, so repeats are removed by key.
Removal is a hash aggregation on the key: map-side partial aggregation drops
copies within a partition, and the key (an order id, never hot) spreads rows
evenly. Filters and projections run before it so the shuffle carries only the
rows and columns a job needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import date_key
from salesmart.functions.orders import order_day, total_due, ts_literal


def in_period(ts: Column, start, end) -> Column:
    """``start <= ts < end`` on the raw timestamp, so Parquet can skip row groups; None leaves a side open."""
    inside = ts.isNotNull()
    if start is not None:
        inside = inside & (ts >= ts_literal(start))
    return inside if end is None else inside & (ts < ts_literal(end))


def distinct_orders(headers: DataFrame, key: str = "SalesOrderID") -> DataFrame:
    """One row per order; repeated deliveries are exact copies."""
    return headers.dropDuplicates([key])


def orders_for_day(headers: DataFrame, day) -> DataFrame:
    """One day's orders as the daily extract takes them: Id and the amounts.

    An order falls on day D when D <= OrderDate < D + 1; a null OrderDate
    falls on no day; Status is not filtered.
    """
    start = to_date_value(day)
    return distinct_orders(
        headers.where(in_period(F.col("OrderDate"), start, start + dt.timedelta(days=1)))
        .select("SalesOrderID", "OrderDate", "SubTotal", "TaxAmt", "Freight")
    ).withColumnRenamed("SalesOrderID", "Id")


def order_amounts(headers: DataFrame) -> DataFrame:
    """Per input row: SalesOrderID, its day and TotalDue (null rule applied)."""
    return headers.select(
        "SalesOrderID",
        order_day(F.col("OrderDate")).alias("Day"),
        total_due(F.col("SubTotal"), F.col("TaxAmt"), F.col("Freight")).alias("TotalDue"),
    )


def revenue_by_day(headers: DataFrame, start=None, end=None) -> DataFrame:
    """Daily revenue over ``[start, end)``: Day, DateId, Orders, TotalRevenue.

    Orders are counted once; days without orders give no row. The day range is
    applied on the raw timestamp before the repeat removal, and the amounts
    are computed before it, so the one wide shuffle moves three narrow
    columns. The second aggregation is partial per task, so a day holding a
    large share of the orders never lands whole on one task.
    """
    rows = headers.where(F.col("OrderDate").isNotNull())
    if start is not None:
        rows = rows.where(F.col("OrderDate") >= ts_literal(start))
    if end is not None:
        rows = rows.where(F.col("OrderDate") < ts_literal(end))
    per_order = distinct_orders(order_amounts(rows))
    return (
        per_order.groupBy("Day")
        .agg(
            F.count(F.lit(1)).alias("Orders"),
            F.sum("TotalDue").cast("decimal(19,4)").alias("TotalRevenue"),
        )
        .select(
            "Day",
            date_key(F.col("Day")).cast("bigint").alias("DateId"),
            "Orders",
            "TotalRevenue",
        )
    )


def order_days(headers: DataFrame) -> DataFrame:
    """Distinct dates of non-null order timestamps, as column ``Date``."""
    return (
        headers.where(F.col("OrderDate").isNotNull())
        .select(order_day(F.col("OrderDate")).alias("Date"))
        .distinct()
    )


def to_date_value(value) -> dt.date:
    """Parse a date given as ``date``, ``datetime`` or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def lookup_date_id(df: DataFrame, calendar: DataFrame, date_column: str = "Date") -> DataFrame:
    """Add DateId (bigint) from the calendar row of each date; null when the
    calendar lacks the date. The calendar has one row per day of a fixed
    span, so it is broadcast."""
    keys = calendar.select(F.col("Date").alias(date_column), F.col("DateID").cast("bigint").alias("DateId"))
    return df.join(F.broadcast(keys), date_column, "left")
