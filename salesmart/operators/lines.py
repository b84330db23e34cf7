"""Order lines: joins to orders and products, and per-product totals.

Plan shape. Orders are deduplicated first (narrow rows), then lines join them
on SalesOrderID, and one repeat removal keyed on (SalesOrderID,
SalesOrderDetailID) after the join removes repeated lines; the join's hash
partitioning on SalesOrderID already satisfies it, so it adds no shuffle.
ProductID is skewed (one product can hold a large share of all lines), so
totals are aggregated per product and period first - partial aggregation
collapses a hot product within each task - and the product name is attached to
the aggregated rows afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.orders import order_date_key
from salesmart.operators.orders import in_period
from salesmart.operators.sizing import dealt_by

LINE_COLUMNS = ["SalesOrderDetailID", "SalesOrderID", "ProductID", "OrderQty", "LineTotal"]


def line_rows(details: DataFrame) -> DataFrame:
    """The line columns the jobs use, typed."""
    return details.select(
        F.col("SalesOrderDetailID").cast("bigint"),
        F.col("SalesOrderID").cast("bigint"),
        F.col("ProductID").cast("bigint"),
        F.col("OrderQty").cast("int"),
        F.col("LineTotal").cast("decimal(38,6)"),
    )


def join_order_lines(headers: DataFrame, details: DataFrame, start=None, end=None,
                     broadcast_orders_below: int | None = None) -> DataFrame:
    """Lines whose order exists, with the order's OrderDate, each line once.

    ``start``/``end`` restrict to orders placed in ``[start, end)`` (the
    filter runs on the raw timestamp inside the header scan). When
    ``broadcast_orders_below`` is given (one-period jobs), the filtered
    orders are broadcast if a count proves them that small, so the large line
    table is not shuffled for the join, and the lines are limited to the
    orders' id range in the scan; otherwise both sides are shuffled, to as many
    tasks as their counted rows need.
    """
    orders = headers.select(F.col("SalesOrderID").cast("bigint"), "OrderDate")
    if start is not None or end is not None:
        orders = orders.where(in_period(F.col("OrderDate"), start, end))
    lines = line_rows(details)
    if broadcast_orders_below is not None:
        # One small aggregation over the period's orders gives a size bound for
        # the broadcast and the id range their lines must fall in; the range
        # reaches the line scan, so row groups outside it are skipped.
        stats = orders.agg(F.count(F.lit(1)).alias("n"), F.min("SalesOrderID").alias("lo"),
                           F.max("SalesOrderID").alias("hi")).first()
        if stats["lo"] is None:
            lines = lines.where(F.lit(False))
        else:
            lines = lines.where(F.col("SalesOrderID").between(stats["lo"], stats["hi"]))
    # Orders are deduplicated before the join (on narrow rows, already
    # partitioned for the join), so copies of an order and copies of its lines
    # never multiply each other.
    if broadcast_orders_below is not None and stats["n"] <= broadcast_orders_below:
        orders = F.broadcast(orders.dropDuplicates(["SalesOrderID"]))
    else:
        lines, orders = dealt_by("SalesOrderID", lines, orders)
        orders = orders.dropDuplicates(["SalesOrderID"])
    joined = lines.join(orders, "SalesOrderID", "inner")
    return joined.dropDuplicates(["SalesOrderID", "SalesOrderDetailID"]).select(
        "SalesOrderDetailID", "SalesOrderID", "OrderDate", "ProductID", "OrderQty", "LineTotal"
    )


def join_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Attach the current product name; lines of unknown products drop out.

    Products are matched by id only, never by name. The product list is a
    dimension: adaptive execution broadcasts it when small and splits a hot
    product's partition otherwise.
    """
    names = products.select(F.col("ProductID").cast("bigint"), F.col("Name").alias("ProductName"))
    return lines.join(names, "ProductID", "inner")


def product_totals(lines: DataFrame, products: DataFrame, period_columns: list[str]) -> DataFrame:
    """Per period and product: AmountOrdered and TotalRevenue, with the name.

    ``lines`` carries the period columns, ProductID, OrderQty and LineTotal,
    each line once. Sums skip nulls and are null when every value is null.
    Products sharing a name stay separate.
    """
    totals = lines.groupBy(*period_columns, "ProductID").agg(
        F.sum("OrderQty").alias("AmountOrdered"),
        F.sum("LineTotal").alias("TotalRevenue"),
    )
    named = join_products(totals, products)
    return named.select(
        *[F.col(c).cast("int").alias(c) for c in period_columns],
        F.col("ProductID").alias("ProductId"),
        "ProductName",
        F.col("AmountOrdered").cast("int").alias("AmountOrdered"),
        F.col("TotalRevenue").cast("decimal(38,6)").alias("TotalRevenue"),
    )


def lines_by_month(headers: DataFrame, details: DataFrame, start=None, end=None,
                   broadcast_orders_below: int | None = None) -> DataFrame:
    """Counted lines labelled with the Year and Month of their order."""
    lines = join_order_lines(headers, details, start, end, broadcast_orders_below)
    return lines.where(F.col("OrderDate").isNotNull()).select(
        F.year("OrderDate").alias("Year"),
        F.month("OrderDate").alias("Month"),
        "SalesOrderDetailID",
        "ProductID",
        "OrderQty",
        "LineTotal",
    )


def orders_in_month(headers: DataFrame, calendar: DataFrame, year: int, month: int) -> DataFrame:
    """Orders whose day key is among the calendar's date keys of one month.

    The month's keys (at most 31 rows) are broadcast into a semi-join, and the
    month's raw timestamp range is added so the header scan skips other row
    groups. Orders on days missing from the calendar, or with a null
    OrderDate, drop out. Each order once: SalesOrderID, OrderDate.
    """
    keys = calendar.where((F.col("Year") == year) & (F.col("Month") == month)).select("DateID")
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    orders = headers.where(in_period(F.col("OrderDate"), start, end)).select(
        F.col("SalesOrderID").cast("bigint"), "OrderDate", order_date_key(F.col("OrderDate")).alias("DateID"))
    return (orders.join(F.broadcast(keys), "DateID", "left_semi")
            .dropDuplicates(["SalesOrderID"]).select("SalesOrderID", "OrderDate"))
