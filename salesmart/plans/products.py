"""Monthly quantity and line revenue per product.

A line counts when its order exists and its product is known; it belongs to
the month of its order's OrderDate. Revenue here is the sum of LineTotal
(no tax or freight), so it does not reconcile with daily revenue by design.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions import messages as msg
from salesmart.functions.orders import order_date_key
from salesmart.operators.ids import UNIQUE_ID_SPAN, assign_ids, unique_ids
from salesmart.operators.lines import join_products, lines_by_month, orders_in_month, product_totals
from salesmart.operators.orders import to_date_value
from salesmart.operators.quality import check_before_load
from salesmart.operators.update import load_time
from salesmart.plans.audit import AuditTrail
from salesmart.plans.month_lines import read_month
from salesmart.session import checkpointed
from salesmart.sinks.tables import (
    append_periods,
    read_folders,
    read_or_empty,
    replace_periods,
    stage_append,
    staged,
    table_overwrite,
)
from salesmart.sinks.versions import reserve_ids
from salesmart.warehouse import Warehouse

# A month's orders up to this many rows are broadcast to the line scan.
MONTH_ORDERS_BROADCAST_ROWS = 2_000_000

FACT_KEY = ["Year", "Month", "ProductId"]


def reporting_month(run_date, as_written: bool = False) -> tuple[int, int]:
    """(year, month) of the month before ``run_date``.

    ``as_written`` keeps the run date's own year, which differs only in
    January (2013-01-10 gives December 2013 instead of December 2012).
    """
    d = to_date_value(run_date)
    prev = (d.replace(day=1) - dt.timedelta(days=1))
    return (d.year if as_written else prev.year), prev.month


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    """``[first day, first day of the next month)``."""
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return start, end


def period_product_totals(headers: DataFrame, details: DataFrame, products: DataFrame,
                          year: int, month: int) -> DataFrame:
    """Product totals of one month: Month, Year, ProductId, ProductName,
    AmountOrdered, TotalRevenue. No rows for a month without lines."""
    start, end = month_bounds(year, month)
    lines = lines_by_month(headers, details, start, end, MONTH_ORDERS_BROADCAST_ROWS)
    totals = product_totals(lines, products, ["Year", "Month"])
    return totals.select("Month", "Year", "ProductId", "ProductName", "AmountOrdered", "TotalRevenue")


def top_products_monthly(spark: SparkSession, headers: DataFrame, details: DataFrame, products: DataFrame,
                         run_date, warehouse: Warehouse, as_written: bool = False,
                         now: dt.datetime | None = None, trail: AuditTrail | None = None,
                         calendar: DataFrame | None = None, month_lines_path: str | None = None) -> dict[str, int]:
    """Load last month's per-product totals through staging, with an audit trail.

    ``run_date`` None means today. Corrected behaviour: staging is replaced
    each run and the month's mart rows are replaced. ``as_written``
    gives the as-written variant: January picks the run date's own
    year, staging is only ever appended to (each run re-sums every earlier
    extract under the new month) and the mart is appended to. A month
    without lines loads no rows and is not an error. With ``calendar``, an
    order counts only when its day key is among the calendar's keys for the
    month (orders on days missing from the calendar drop out). With
    ``month_lines_path`` (a table kept by ``refresh_month_lines``), the
    month's lines are read from its partition instead of joining every line
    to the orders; the table must have been refreshed with what has arrived.
    """
    if calendar is not None and month_lines_path is not None:
        raise ValueError("give either a calendar or a month-lines table, not both")
    run_date = to_date_value(run_date or dt.date.today())
    year, month = reporting_month(run_date, as_written)
    start, end = month_bounds(year, month)
    trail = trail or AuditTrail(spark, warehouse.etl_log, msg.MONTHLY_PROCESS)
    stage = stage_append if as_written else table_overwrite

    def steps(t: AuditTrail) -> dict[str, int]:
        counts: dict[str, int] = {}
        t.info(msg.step_start_message("extract"))
        if month_lines_path is not None:
            lines = read_month(spark, month_lines_path, year, month)
        else:
            month_orders = headers if calendar is None else orders_in_month(headers, calendar, year, month)
            lines = lines_by_month(month_orders, details, start, end, MONTH_ORDERS_BROADCAST_ROWS)
        named = join_products(lines, products)
        # Staging ids only identify rows: unique in one pass, no ranking of the month's lines.
        first_id = reserve_ids(spark, warehouse.monthly_extract, UNIQUE_ID_SPAN) if as_written else 0
        extract = (
            unique_ids(named, start=first_id)
            .select("Id", F.col("ProductID").alias("ProductId"), "ProductName", "OrderQty", "LineTotal",
                    load_time(now).alias("InsertDate"))
        )
        month_lines, counts["extract"] = staged(extract, warehouse.monthly_extract, schemas.MONTHLY_EXTRACT, stage)
        t.info(f"Finished extract step. {counts['extract']} rows moved into extract table.")

        t.info(msg.step_start_message("transform"))
        if as_written:
            month_lines = read_or_empty(spark, warehouse.monthly_extract, schemas.MONTHLY_EXTRACT)
        totals = month_lines.groupBy("ProductId", "ProductName").agg(
            F.sum("OrderQty").cast("int").alias("AmountOrdered"),
            F.sum("LineTotal").cast("decimal(38,6)").alias("TotalRevenue"),
        ).select(F.lit(month).alias("Month"), F.lit(year).alias("Year"), "ProductId", "ProductName",
                 "AmountOrdered", "TotalRevenue")
        first_t = reserve_ids(spark, warehouse.monthly_transform, UNIQUE_ID_SPAN) if as_written else 0
        transform = unique_ids(totals, start=first_t).withColumn("InsertDate", load_time(now)).select(
            *schemas.MONTHLY_FACT.names)
        month_totals, counts["transform"] = staged(transform, warehouse.monthly_transform, schemas.MONTHLY_FACT, stage)
        t.info(f"Finished transform step. {counts['transform']} rows moved into transform table.")

        t.info(msg.step_start_message("load"))
        if as_written:
            month_totals = read_or_empty(spark, warehouse.monthly_transform, schemas.MONTHLY_FACT)
        counts["load"] = load_monthly_facts(spark, month_totals, warehouse.monthly_fact,
                                            "append" if as_written else "replace", now, [(year, month)]).rows
        t.success(f"Finished load step. {counts['load']} rows moved into load table.")
        return counts

    return trail.run(steps)


class Loaded(NamedTuple):
    """What a load wrote: its row count and the rows, read back."""

    rows: int
    frame: DataFrame


def load_monthly_facts(spark: SparkSession, stored: DataFrame, mart_path: str, mode: str = "replace",
                       now: dt.datetime | None = None, periods: list[tuple[int, int]] = ()) -> Loaded:
    """Check and load product-month rows, read from a stored table, into the monthly mart.

    Keys and periods must be non-null and (in replace mode) each (Year,
    Month, ProductId) unique. Sums may be null when every summed value was
    null; product names are kept whole. ``replace`` takes the place of the
    months in the rows and of the (year, month) ``periods``, which are left
    empty when they have no rows, all in one step. Ids are the load's own.
    """
    rows = stored.select("Year", "Month", "ProductId", "ProductName", "AmountOrdered", "TotalRevenue")
    checked = check_before_load(rows, "sales.top_products_monthly", ["Month", "Year", "ProductId"],
                                key=FACT_KEY if mode == "replace" else None)
    start = reserve_ids(spark, mart_path, checked["rows"]) if checked["rows"] else 0
    # Id assignment leaves the rows sorted by period and product, and the write keeps that layout.
    load = assign_ids(rows, FACT_KEY if mode == "replace" else FACT_KEY + ["ProductName", "AmountOrdered"], start=start,
                      rows=checked["rows"], is_stored=True).withColumn("InsertDate", load_time(now)).select(
        *schemas.MONTHLY_FACT.names)
    if mode == "replace":
        folder = replace_periods(load, mart_path, ["Year", "Month"], periods)
    else:
        folder = append_periods(load, mart_path, ["Year", "Month"])
    return Loaded(checked["rows"], read_folders(spark, mart_path, [folder], schemas.MONTHLY_FACT))


def top_products_backfill(spark: SparkSession, headers: DataFrame, details: DataFrame, products: DataFrame,
                          start, end, mart_path: str, now: dt.datetime | None = None,
                          calendar: DataFrame | None = None) -> DataFrame:
    """Per-product totals of every whole month in ``[start, end)`` in one pass, loaded.

    Each month with lines replaces its mart rows; months in range without
    lines are left without rows. With ``calendar``, only orders whose day key
    is in the calendar count (its keys, one row per day, are broadcast).
    Returns the loaded rows.
    """
    start, end = to_date_value(start), to_date_value(end)
    if calendar is not None:
        keys = calendar.select("DateID")
        headers = headers.withColumn("_key", order_date_key(F.col("OrderDate"))).join(
            F.broadcast(keys), F.col("_key") == F.col("DateID"), "left_semi").drop("_key")
    lines = lines_by_month(headers, details, start, end)
    totals = checkpointed(product_totals(lines, products, ["Year", "Month"]))
    months = [divmod(m, 12) for m in range(12 * start.year + start.month - 1, 12 * end.year + end.month - 1)]
    return load_monthly_facts(spark, totals, mart_path, "replace", now, [(y, m + 1) for y, m in months]).frame


def backfill_totals(headers: DataFrame, details: DataFrame, products: DataFrame, start, end) -> DataFrame:
    """The rows a product backfill loads, without loading: Year, Month, ProductId,
    ProductName, AmountOrdered, TotalRevenue."""
    lines = lines_by_month(headers, details, to_date_value(start), to_date_value(end))
    return product_totals(lines, products, ["Year", "Month"])


def top_products_ranked(totals: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products of each month by TotalRevenue, ties included.

    Rank = 1 + the number of the month's products with strictly higher
    revenue; a null revenue ranks below every value. The rank filter lets
    Spark keep only each task's local leaders before the shuffle by month.
    """
    w = Window.partitionBy("Year", "Month").orderBy(F.col("TotalRevenue").desc_nulls_last())
    return (
        totals.withColumn("Rank", F.rank().over(w))
        .where(F.col("Rank") <= top)
        .select("Year", "Month", "ProductId", "ProductName", "TotalRevenue", F.col("Rank").cast("int"))
    )
