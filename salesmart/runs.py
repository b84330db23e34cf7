"""Ready-to-run jobs over a folder of source tables.

Each function takes a session and the folder holding the raw tables
(``order_headers``, ``order_details``, ``products``, ``etl_log_events``,
``replay_dates`` as ``<name>.parquet``), runs one warehouse job or report
with its standard parameters over the whole tables, and returns the result
as a DataFrame. Jobs that load tables write into a fresh warehouse folder
under the session's shared checkpoint root and return what they wrote, read
back.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions import calendar as cal
from salesmart.functions.messages import prefixed_message
from salesmart.functions.orders import order_date_key as order_date_key_expr
from salesmart.functions.orders import total_due
from salesmart.operators.ids import assign_ids as assign_ids_op
from salesmart.operators.lines import join_order_lines as join_order_lines_op
from salesmart.operators.lines import join_products as join_products_op
from salesmart.operators.lines import line_rows
from salesmart.operators.lines import orders_in_month as orders_in_month_op
from salesmart.operators.orders import distinct_orders, in_period, order_days, revenue_by_day
from salesmart.operators.orders import lookup_date_id as lookup_date_id_op
from salesmart.operators.orders import orders_for_day as orders_for_day_op
from salesmart.operators.quality import (
    DataQualityError,
    conform_to_schema as conform_op,
    not_null_violations as not_null_op,
    primary_key_violations as pk_op,
    type_limit_violations as widths_op,
)
from salesmart.operators.spine import date_spine as date_spine_op
from salesmart.operators.spine import day_span
from salesmart.operators.update import stamp_insert_date as stamp_op
from salesmart.plans import audit, customers, forecast, products, reports, replay, revenue, scheduled
from salesmart.plans import calendar as calendar_plan
from salesmart.plans.month_lines import read_month_lines, refresh_month_lines
from salesmart.session import checkpointed, new_run_folder
from salesmart.sinks.tables import read_or_empty, stage_append as stage_append_op
from salesmart.sinks.tables import table_overwrite as table_overwrite_op
from salesmart.sources.tables import (
    read_table,
    source_scan_details as scan_details,
    source_scan_headers as scan_headers,
    source_scan_products as scan_products,
)
from salesmart.warehouse import Warehouse

# Standard parameters of the jobs below.
AS_OF = dt.date(2021, 4, 12)
HISTORY_START = dt.date(2011, 6, 1)
HISTORY_END = dt.date(2014, 7, 1)
DAILY_DAY = dt.date(2013, 12, 2)
EMPTY_DAY = dt.date(2012, 11, 25)
MONTHLY_RUN_DATE = dt.date(2013, 1, 10)
RUN_DAY = dt.date(2021, 12, 2)
STAMP_TIME = dt.datetime(2021, 4, 12, 8, 30, 0)
MERGE_CUTOFF = dt.datetime(2013, 6, 1, 0, 0, 0)


# ---------------------------------------------------------------- inputs

def raw_headers(spark: SparkSession, folder: str) -> DataFrame:
    """The order header table as stored."""
    return read_table(spark, folder, "order_headers")


def headers(spark: SparkSession, folder: str) -> DataFrame:
    """The order header columns the jobs use, typed."""
    return scan_headers(raw_headers(spark, folder))


def raw_details(spark: SparkSession, folder: str) -> DataFrame:
    """The order line table as stored."""
    return read_table(spark, folder, "order_details")


def product_list(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids and names."""
    return scan_products(read_table(spark, folder, "products"))


def log_events(spark: SparkSession, folder: str) -> DataFrame:
    """The audit events sent by earlier runs."""
    return read_table(spark, folder, "etl_log_events")


def run_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The run-date map as loaded."""
    return read_table(spark, folder, "replay_dates")


def fresh_warehouse(spark: SparkSession, name: str) -> Warehouse:
    """A new, empty warehouse folder under the shared checkpoint root."""
    return Warehouse(new_run_folder(spark, name))


# ---------------------------------------------------------------- sources

def source_scan_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Order header columns the warehouse uses (SalesOrderID, OrderDate, SubTotal, TaxAmt, Freight), typed, one row per input row."""
    return headers(spark, folder)


def source_scan_details(spark: SparkSession, folder: str) -> DataFrame:
    """Order line columns the warehouse uses (SalesOrderID, ProductID, OrderQty, LineTotal), typed, one row per input row."""
    return scan_details(raw_details(spark, folder))


def source_scan_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids and names exactly as stored."""
    return product_list(spark, folder)


# ---------------------------------------------------------------- calendar

def _order_calendar(spark: SparkSession, folder: str, as_written: bool = False) -> DataFrame:
    return calendar_plan.order_day_calendar(headers(spark, folder), AS_OF, as_written)


def _calendar_columns(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return _order_calendar(spark, folder).select("Date", *columns)


def calendar_date_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order day with its yyyyMMdd integer key (DateID)."""
    return _calendar_columns(spark, folder, "DateID")


def calendar_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order day with its day of month, day of year, month, quarter and year."""
    return _calendar_columns(spark, folder, "Day", "DayOfYear", "Month", "Quarter", "Year")


def calendar_day_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order day with the English ordinal suffix of its day of month (st, nd, rd, th)."""
    return _calendar_columns(spark, folder, "DaySuffix")


def calendar_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order day with its weekday number (Sunday = 1) and English weekday names."""
    return _calendar_columns(spark, folder, "Weekday", "WeekDayName", "WeekDayNameShort", "WeekDayNameFirstLetter")


def calendar_dow_in_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order day with which occurrence of its weekday it is in its month, and the as-written copy of the day of month."""
    d = F.col("Date")
    return order_days(headers(spark, folder)).select(
        "Date", cal.dow_in_month(d).alias("DOWInMonth"), cal.dow_in_month_as_written(d).alias("DOWInMonthAsWritten"))


def calendar_week_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order day with its Sunday-started week of the year (1-54) and of the month (1-6)."""
    return _calendar_columns(spark, folder, "WeekOfYear", "WeekOfMonth")


def calendar_month_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order day with its English month name, three-letter upper-case form and first letter."""
    return _calendar_columns(spark, folder, "MonthName", "MonthNameShort", "MonthNameFirstLetter")


def calendar_quarter_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order day with its quarter's name ('First', 'second', 'third', 'fourth')."""
    return _calendar_columns(spark, folder, "QuarterName")


def calendar_period_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order day with its year-month labels: yyyyMM, MMyyyy and yyyy plus the upper-case month abbreviation."""
    return _calendar_columns(spark, folder, "YearMonth", "MMYYYY", "MonthYear")


def calendar_weekend(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order day flagged when it falls on a Saturday or Sunday."""
    return _calendar_columns(spark, folder, "IsWeekend")


def calendar_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order day with the holiday flag and name: 25 December is Christmas, the only holiday."""
    return _calendar_columns(spark, folder, "IsHoliday", "HolidayName")


def calendar_special_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order day with its special-day name: 14 February is Valentines Day."""
    return _calendar_columns(spark, folder, "SpecialDays")


def calendar_year_month_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order day with the first and last dates of its year and of its month."""
    return _calendar_columns(spark, folder, "FirstDateofYear", "LastDateofYear", "FirstDateofMonth", "LastDateofMonth")


def calendar_quarter_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order day with its own quarter's first and last dates, and the as-written ones of the as-of date's quarter."""
    d = F.col("Date")
    own = cal.quarter_bounds(d)
    anchored = cal.quarter_bounds(cal.as_date(AS_OF))
    return order_days(headers(spark, folder)).select(
        "Date",
        own["FirstDateofQuater"].alias("FirstDateofQuater"),
        own["LastDateofQuater"].alias("LastDateofQuater"),
        anchored["FirstDateofQuater"].alias("FirstDateofQuaterAsWritten"),
        anchored["LastDateofQuater"].alias("LastDateofQuaterAsWritten"),
    )


def calendar_week_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order day with the Sunday that starts its week and the Saturday that ends it."""
    return _calendar_columns(spark, folder, "FirstDateofWeek", "LastDateofWeek")


def calendar_fiscal_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order day with the calendar's fiscal year, quarter and month columns, which are always null."""
    return _calendar_columns(spark, folder, "FinancialYear", "FinancialQuater", "FinancialMonth")


def calendar_relative_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order day with the years, quarters, months, Sunday-started weeks and days it lies from the as-of date."""
    return _calendar_columns(spark, folder, "CurrentYear", "CurrentQuater", "CurrentMonth", "CurrentWeek", "CurrentDay")


def _write_and_read_calendar(spark: SparkSession, calendar: DataFrame, name: str) -> DataFrame:
    wh = fresh_warehouse(spark, name)
    calendar_plan.write_calendar(calendar, wh.calendar)
    return read_or_empty(spark, wh.calendar, schemas.CALENDAR)


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The 42-column calendar from 1990-01-01 (or the first order day) through 2030-12-30 (or the last order day), written to the calendar table and read back."""
    cal_df = calendar_plan.date_dimension_for_orders(spark, headers(spark, folder), AS_OF)
    return _write_and_read_calendar(spark, cal_df, "date_dimension")


def date_dimension_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar in its as-written form (DOWInMonth copies the day, quarter bounds from the as-of date), written and read back."""
    cal_df = calendar_plan.date_dimension_for_orders(spark, headers(spark, folder), AS_OF, as_written=True)
    return _write_and_read_calendar(spark, cal_df, "date_dimension_as_written")


def update_where(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar's holiday and special-day columns after the two conditional updates (Christmas, Valentine's Day)."""
    first, stop = calendar_plan.order_calendar_span(headers(spark, folder))
    raw = calendar_plan.calendar_for_days(date_spine_op(spark, first, stop), AS_OF, annotate=False)
    return calendar_plan.annotate_calendar(raw).select("DateID", "IsHoliday", "HolidayName", "SpecialDays")


def calendar_month_days(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar's date keys of February 2012, as the monthly period filter uses them."""
    first, stop = calendar_plan.order_calendar_span(headers(spark, folder))
    return calendar_plan.calendar_month_days(calendar_plan.date_dimension(spark, first, stop, AS_OF), 2012, 2)


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """One row per day from the first to the last order day, days without orders included."""
    span = day_span(order_days(headers(spark, folder)))
    if span is None:
        return date_spine_op(spark, dt.date(2000, 1, 1), dt.date(2000, 1, 1))
    return date_spine_op(spark, span[0], span[1] + dt.timedelta(days=1))


def lookup_date_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order day with its DateId from the calendar (1990-2030), null when the calendar lacks the day."""
    return lookup_date_id_op(order_days(headers(spark, folder)), calendar_plan.date_dimension(spark)).select(
        "Date", "DateId")


def orders_in_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of February 2012 found through the calendar's date keys, each order once."""
    return orders_in_month_op(headers(spark, folder), calendar_plan.date_dimension(spark), 2012, 2)


# ---------------------------------------------------------------- revenue

def order_total_due(spark: SparkSession, folder: str) -> DataFrame:
    """Each order once with TotalDue = SubTotal + TaxAmt + Freight (0 when a part is missing)."""
    return distinct_orders(headers(spark, folder)).select(
        "SalesOrderID", total_due(F.col("SubTotal"), F.col("TaxAmt"), F.col("Freight")).alias("TotalDue"))


def order_date_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with a date, once, with its OrderDate as a yyyyMMdd integer."""
    rows = headers(spark, folder).where(F.col("OrderDate").isNotNull()).select(
        "SalesOrderID", order_date_key_expr(F.col("OrderDate")).alias("OrderDateKey"))
    return distinct_orders(rows)


def orders_for_day(spark: SparkSession, folder: str) -> DataFrame:
    """The orders of 2013-12-02, each once, as the daily extract takes them."""
    return orders_for_day_op(headers(spark, folder), DAILY_DAY)


def revenue_total(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue due (tax and freight included) of December 2013 as one row; null without orders."""
    return reports.revenue_total(headers(spark, folder), dt.date(2013, 12, 1), dt.date(2014, 1, 1))


def order_revenue_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue of every day from June 2011 to June 2014, loaded into a daily mart in one pass and read back."""
    wh = fresh_warehouse(spark, "order_revenue_backfill")
    revenue.order_revenue_backfill(spark, headers(spark, folder), HISTORY_START, HISTORY_END, wh.daily_fact)
    return revenue.read_daily_mart(spark, wh.daily_fact).select("DateId", "TotalRevenue")


def order_revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The daily mart after one audited daily load of 2013-12-02 into an empty warehouse."""
    wh = fresh_warehouse(spark, "order_revenue_daily")
    revenue.order_revenue_daily(spark, headers(spark, folder), DAILY_DAY, wh)
    return revenue.read_daily_mart(spark, wh.daily_fact)


def order_revenue_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """The daily mart after the scheduled job for run day 2021-12-02, whose replacement day comes from the run-date map."""
    wh = fresh_warehouse(spark, "order_revenue_daily_job")
    revenue.order_revenue_daily_job(spark, headers(spark, folder), run_dates(spark, folder), RUN_DAY, wh)
    return revenue.read_daily_mart(spark, wh.daily_fact)


def replay_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """For each run day of the run-date map, the revenue the scheduled job would load for its replacement day."""
    return revenue.replay_revenue(headers(spark, folder), run_dates(spark, folder))


def table_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue of all days written to a table twice in overwrite mode and read back: one copy only."""
    wh = fresh_warehouse(spark, "table_overwrite")
    daily = revenue_by_day(headers(spark, folder)).select("DateId", "TotalRevenue")
    path = wh.table("stg_transform", "order_revenue_by_day")
    table_overwrite_op(daily, path)
    table_overwrite_op(daily, path)
    return read_or_empty(spark, path, daily.schema)


def fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """The daily mart after March 2013 is loaded twice in replace mode: one row per day."""
    return _load_march_twice(spark, folder, "replace")


def fact_load_append(spark: SparkSession, folder: str) -> DataFrame:
    """The daily mart after March 2013 is loaded twice in append mode: two rows per day, ids continuing."""
    return _load_march_twice(spark, folder, "append")


def _load_march_twice(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    """Run the daily load for every day of March 2013 with orders into an empty mart, then again.

    Replacing loads of different days run at the same time; appending ones run in date order.
    """
    wh, source = fresh_warehouse(spark, f"fact_load_{mode}"), headers(spark, folder)
    march = source.where(in_period(F.col("OrderDate"), dt.date(2013, 3, 1), dt.date(2013, 4, 1)))
    loads = [partial(revenue.order_revenue_daily, spark, source, r.Date, wh, mode)
             for r in order_days(march).orderBy("Date").collect()]
    for _ in range(2):
        scheduled.run_together(loads, at_once=8 if mode == "replace" else 1)
    return revenue.read_daily_mart(spark, wh.daily_fact)


def stamp_insert_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every header row stamped with one load time (2021-04-12 08:30)."""
    return stamp_op(headers(spark, folder).select("SalesOrderID"), STAMP_TIME)


def empty_revenue_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days from June 2011 to June 2014 without any order, on which a daily load fails."""
    return reports.empty_revenue_days(spark, headers(spark, folder), HISTORY_START, HISTORY_END)


def late_order_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per order day: orders that arrived after their day ended, their revenue, and the rest of the day's revenue."""
    return reports.late_order_impact(raw_headers(spark, folder))


def daily_revenue_with_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue with the weekday, weekend, holiday, month and year of each day."""
    return reports.daily_revenue_with_calendar(headers(spark, folder))


def monthly_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: orders, days with orders, revenue and weekend revenue."""
    return reports.monthly_revenue_rollup(headers(spark, folder))


def orders_outside_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Orders the monthly period filter cannot place: null order date or a day outside 1990-2030."""
    return reports.orders_outside_calendar(headers(spark, folder))


def headers_null_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with a missing required value and the names of the missing columns; clean and quarantined orders are written apart."""
    wh = fresh_warehouse(spark, "headers_null_quarantine")
    return reports.headers_null_quarantine(
        headers(spark, folder),
        clean_path=wh.table("stg_extract", "order_headers"),
        quarantine_path=wh.table("stg_quarantine", "order_headers"),
    )


# ---------------------------------------------------------------- products

def _all_product_totals(spark: SparkSession, folder: str) -> DataFrame:
    return products.backfill_totals(headers(spark, folder), raw_details(spark, folder),
                                    product_list(spark, folder), HISTORY_START, HISTORY_END)


def join_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each line whose order exists, once, with the order's OrderDate."""
    return join_order_lines_op(headers(spark, folder), raw_details(spark, folder))


def join_products(spark: SparkSession, folder: str) -> DataFrame:
    """Each line whose product exists, once, with the product's current name."""
    lines = line_rows(raw_details(spark, folder)).select("SalesOrderDetailID", "SalesOrderID", "ProductID")
    lines = lines.dropDuplicates(["SalesOrderDetailID"])
    return join_products_op(lines, product_list(spark, folder)).select(
        "SalesOrderDetailID", "ProductID", "ProductName")


def product_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity and line revenue per product sold in March 2013."""
    return products.period_product_totals(headers(spark, folder), raw_details(spark, folder),
                                          product_list(spark, folder), 2013, 3)


def top_products_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly product mart after one audited monthly load for run date 2013-01-10 (December 2012)."""
    wh = fresh_warehouse(spark, "top_products_monthly")
    products.top_products_monthly(spark, headers(spark, folder), raw_details(spark, folder),
                                  product_list(spark, folder), MONTHLY_RUN_DATE, wh)
    return read_or_empty(spark, wh.monthly_fact, schemas.MONTHLY_FACT)


def top_products_monthly_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly product mart after one as-written monthly load for 2013-01-10 (the run date's own year: December 2013)."""
    wh = fresh_warehouse(spark, "top_products_monthly_as_written")
    products.top_products_monthly(spark, headers(spark, folder), raw_details(spark, folder),
                                  product_list(spark, folder), MONTHLY_RUN_DATE, wh, as_written=True)
    return read_or_empty(spark, wh.monthly_fact, schemas.MONTHLY_FACT)


def top_products_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity and line revenue per product for every month from June 2011 to June 2014, loaded in one pass and read back."""
    wh = fresh_warehouse(spark, "top_products_backfill")
    products.top_products_backfill(spark, headers(spark, folder), raw_details(spark, folder),
                                   product_list(spark, folder), HISTORY_START, HISTORY_END, wh.monthly_fact)
    return read_or_empty(spark, wh.monthly_fact, schemas.MONTHLY_FACT).select(
        "Year", "Month", "ProductId", "ProductName", "AmountOrdered", "TotalRevenue")


def top_products_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best products of each month by line revenue, ties included."""
    return products.top_products_ranked(_all_product_totals(spark, folder))


def revenue_reconciliation_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: header revenue (tax and freight included) beside line revenue of known products, and the difference."""
    return reports.revenue_reconciliation_monthly(headers(spark, folder), _all_product_totals(spark, folder))


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free ids after 1000 for the product backfill rows, in Year, Month, ProductId order."""
    totals = _all_product_totals(spark, folder).select("Year", "Month", "ProductId")
    return assign_ids_op(totals, ["Year", "Month", "ProductId"], start=1000).select(
        "Id", "Year", "Month", "ProductId")



def stage_append(spark: SparkSession, folder: str) -> DataFrame:
    """March 2013 product totals appended twice to a staging table and read back: every row twice."""
    wh = fresh_warehouse(spark, "stage_append")
    rows = checkpointed(products.period_product_totals(headers(spark, folder), raw_details(spark, folder),
                                                       product_list(spark, folder), 2013, 3))
    stage_append_op(rows, wh.monthly_transform)
    stage_append_op(rows, wh.monthly_transform)
    return read_or_empty(spark, wh.monthly_transform, rows.schema)


def orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose order or product is unknown, with a flag for each."""
    return reports.orphan_order_lines(headers(spark, folder), raw_details(spark, folder), product_list(spark, folder))


def orders_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that have no lines at all."""
    return reports.orders_without_lines(headers(spark, folder), raw_details(spark, folder))


def product_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Product names shared by several products once case and surrounding white space are ignored."""
    return reports.product_name_collisions(product_list(spark, folder))


# ---------------------------------------------------------------- checks

def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of the required header and line columns."""
    return not_null_op({
        "order_headers": (raw_headers(spark, folder), ["SalesOrderID", "OrderDate", "SubTotal", "TaxAmt", "Freight"]),
        "order_details": (raw_details(spark, folder), ["SalesOrderID", "ProductID", "OrderQty", "LineTotal"]),
    })


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Key values held by more than one row in headers, lines, products and the run-date map."""
    return pk_op({
        "order_headers": (raw_headers(spark, folder), "SalesOrderID"),
        "order_details": (raw_details(spark, folder), "SalesOrderDetailID"),
        "products": (read_table(spark, folder, "products"), "ProductID"),
        "replay_dates": (run_dates(spark, folder), "Date"),
    })


def type_limit_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of product names and audit-event texts longer than the warehouse's column widths."""
    return widths_op({
        "products": (read_table(spark, folder, "products"), {"Name": 50}),
        "etl_log_events": (log_events(spark, folder), {
            "ServerName": 50, "ProcessName": 50, "ExecutingUser": 50, "LogType": 1, "Message": 4000}),
    })


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order lines converted to the monthly extract schema; values that do not fit raise an error."""
    return conform_op(raw_details(spark, folder), schemas.MONTHLY_EXTRACT,
                      {"Id": "SalesOrderDetailID", "ProductId": "ProductID"})


# ---------------------------------------------------------------- replay

def run_date_map(spark: SparkSession, folder: str) -> DataFrame:
    """The run-date map rebuilt from the loaded map's run days (each eight years back), written and read back."""
    wh = fresh_warehouse(spark, "run_date_map")
    replay.write_run_date_map(replay.run_date_map_for_days(run_dates(spark, folder)), wh.run_dates)
    return read_or_empty(spark, wh.run_dates, schemas.RUN_DATES)


def first_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each run day of the map with its smallest replacement day."""
    return revenue.first_match(run_dates(spark, folder), "Date", "ReplacementDate")


def lookup_replacement_date(spark: SparkSession, folder: str) -> DataFrame:
    """For each day from 2019-12-25 to 2022-01-07, the replacement day from the map, null when unmapped."""
    return replay.lookup_replacement_date(spark, run_dates(spark, folder), dt.date(2019, 12, 25), dt.date(2022, 1, 8))


def shift_years(spark: SparkSession, folder: str) -> DataFrame:
    """Each run day of the map eight and seven years earlier."""
    return replay.shift_years_report(run_dates(spark, folder))


def reporting_month(spark: SparkSession, folder: str) -> DataFrame:
    """For each processed day of the map, the monthly job's reporting year and month, corrected and as written."""
    return replay.reporting_months(run_dates(spark, folder))


# ---------------------------------------------------------------- audit

def log_prefix_message(spark: SparkSession, folder: str) -> DataFrame:
    """Every audit event's message with its type prefix, cut to 4000 characters."""
    return log_events(spark, folder).select(
        "LogType", "Message", prefixed_message(F.col("LogType"), F.col("Message")).alias("Prefixed"))


def log_step_message(spark: SparkSession, folder: str) -> DataFrame:
    """The six step messages of each daily run over December 2013, with the day's order count."""
    return reports.log_step_messages(headers(spark, folder), dt.date(2013, 12, 1), dt.date(2014, 1, 1))


def log_error_message(spark: SparkSession, folder: str) -> DataFrame:
    """The audit text of a stand-in error for each distinct process name."""
    return reports.log_error_messages(log_events(spark, folder))


def log_run_context(spark: SparkSession, folder: str) -> DataFrame:
    """Every audit event with its run id, time, server name cut to 50 characters, process name or fallback, and user."""
    return audit.log_run_context(log_events(spark, folder))


def log_etl_events(spark: SparkSession, folder: str) -> DataFrame:
    """The audit log after writing the event table through the logger: repeats once, incomplete events rejected, ids 1 to n."""
    wh = fresh_warehouse(spark, "log_etl_events")
    audit.log_etl_events(log_events(spark, folder), wh.etl_log,
                         order_by=("EventTime", "RunId", "LogType", "Message"))
    return read_or_empty(spark, wh.etl_log, schemas.ETL_LOG)


def etl_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: process, first and last event, event and warning counts, and the outcome."""
    return audit.etl_run_summary(log_events(spark, folder))


def _log_of(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_or_empty(spark, wh.etl_log, schemas.ETL_LOG).select(
        "Id", "RunId", "ProcessName", "LogType", "Message")


def audited_run(spark: SparkSession, folder: str) -> DataFrame:
    """The audit log of one successful daily load (2013-12-02): six events under one run id."""
    wh = fresh_warehouse(spark, "audited_run")
    revenue.order_revenue_daily(spark, headers(spark, folder), DAILY_DAY, wh)
    return _log_of(spark, wh)


def audited_failure(spark: SparkSession, folder: str) -> DataFrame:
    """The audit log of one failing daily load (2012-11-25, no orders): three information events and one error."""
    wh = fresh_warehouse(spark, "audited_failure")
    try:
        revenue.order_revenue_daily(spark, headers(spark, folder), EMPTY_DAY, wh)
    except DataQualityError:
        pass  # the failure is the subject: the log and the untouched mart show it
    return _log_of(spark, wh)


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written by each step of a daily and a monthly load, as their audit messages state."""
    wh = fresh_warehouse(spark, "stage_row_counts")
    h = headers(spark, folder)
    try:
        revenue.order_revenue_daily(spark, h, DAILY_DAY, wh)
    except DataQualityError:
        pass  # a day without orders reports its extract count only
    products.top_products_monthly(spark, h, raw_details(spark, folder), product_list(spark, folder),
                                  MONTHLY_RUN_DATE, wh)
    log = read_or_empty(spark, wh.etl_log, schemas.ETL_LOG)
    pattern = r"Finished (\w+) step\. (\d+) rows moved"
    return log.where(F.col("Message").rlike(pattern)).select(
        "ProcessName",
        F.regexp_extract("Message", pattern, 1).alias("Step"),
        F.regexp_extract("Message", pattern, 2).cast("bigint").alias("Rows"),
    )


# ---------------------------------------------------------------- further reports

def daily_revenue_month_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue with the month's running total."""
    return reports.daily_revenue_month_to_date(headers(spark, folder))


def product_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each product-month's line revenue beside the previous calendar month's and the change."""
    return reports.product_month_over_month(_all_product_totals(spark, folder))


def etl_run_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Per process and outcome: runs and their average and longest duration."""
    return reports.etl_run_durations(log_events(spark, folder))


def territory_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue and orders per sales territory."""
    return reports.territory_daily_revenue(raw_headers(spark, folder))


def customer_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: customers, revenue and the share held by the ten largest customers."""
    return reports.customer_revenue_concentration(raw_headers(spark, folder))


def product_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each product-month's share of its month's line revenue."""
    return reports.product_revenue_share(_all_product_totals(spark, folder))


def order_lines_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Counted order lines under the Year and Month of their order, built into a
    month-partitioned table and read back (lines of unknown orders excluded)."""
    path = new_run_folder(spark, "order_lines_by_month") + "/stg_extract/order_lines_by_month"
    refresh_month_lines(spark, raw_headers(spark, folder), raw_details(spark, folder), path)
    return read_month_lines(spark, path)


# ---------------------------------------------------------------- customers and baskets

def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by month of first order: how many order again in each later month, and their revenue."""
    return customers.cohort_retention(raw_headers(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer scored from 1 to 5 on recency, frequency and revenue."""
    return customers.rfm_scores(raw_headers(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that at least ten orders hold, and how much more often than chance."""
    return customers.bought_together(raw_headers(spark, folder), raw_details(spark, folder), product_list(spark, folder))


def product_revenue_with_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly product revenue with each order's tax and freight spread over its products."""
    return customers.revenue_with_charges(headers(spark, folder), raw_details(spark, folder))


def scheduled_warehouse_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Eight days of scheduled loads into one warehouse, the first day's run again at the end, and what each run left."""
    days = [dt.date(2020, 11, 24) + dt.timedelta(days=i) for i in range(8)]
    return scheduled.run_days(spark, folder, fresh_warehouse(spark, "scheduled_warehouse_runs"), [*days, days[0]])


def concurrent_warehouse_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Both marts after a week's daily loads, one day twice, and three monthly loads have run at the same time."""
    wh, source = fresh_warehouse(spark, "concurrent_warehouse_loads"), headers(spark, folder)
    days = [dt.date(2013, 12, day) for day in (1, 2, 2, 3, 4, 5, 6, 7)]
    month_runs = [dt.date(2013, 11, 1), dt.date(2013, 12, 1), dt.date(2014, 1, 1)]
    scheduled.run_together(
        [partial(revenue.order_revenue_daily, spark, source, day, wh) for day in days]
        + [partial(products.top_products_monthly, spark, source, raw_details(spark, folder), product_list(spark, folder),
                   run_date, wh) for run_date in month_runs],
        at_once=len(days) + len(month_runs))
    return scheduled.warehouse_rows(spark, wh)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, customers and revenue for every mix of month or year, territory and channel, with all subtotals."""
    return reports.sales_cube(raw_headers(spark, folder))


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quantity of every product for July 2013 to June 2014, each month from the months before it."""
    totals = products.backfill_totals(headers(spark, folder), raw_details(spark, folder), product_list(spark, folder),
                                      HISTORY_START, HISTORY_END)
    return forecast.demand_forecast(totals, product_list(spark, folder), dt.date(2013, 7, 1), dt.date(2014, 6, 1))
