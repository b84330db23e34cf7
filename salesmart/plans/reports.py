"""Reports and data-quality listings over the raw tables and the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions import calendar as cal
from salesmart.functions import messages as msg
from salesmart.functions.orders import order_day, total_due, ts_literal
from salesmart.operators.lines import line_rows
from salesmart.operators.orders import (
    distinct_orders,
    order_amounts,
    revenue_by_day,
    to_date_value,
)
from salesmart.operators.sizing import TASK_ROWS, dealt_by, tasks_for
from salesmart.operators.spine import date_spine
from salesmart.plans.calendar import CALENDAR_END, CALENDAR_START
from salesmart.session import checkpointed
from salesmart.sinks.tables import table_overwrite


def late_order_impact(headers: DataFrame) -> DataFrame:
    """Per order day: orders that arrived after their day ended, and revenue.

    An order is late when ModifiedDate (its arrival) is on or after the start
    of the day after its order day. One row per day with a late order.
    """
    per_order = distinct_orders(
        headers.where(F.col("OrderDate").isNotNull()).select(
            "SalesOrderID",
            order_day(F.col("OrderDate")).alias("Day"),
            F.coalesce(F.col("ModifiedDate") >= F.date_add(order_day(F.col("OrderDate")), 1).cast("timestamp_ntz"),
                       F.lit(False)).alias("Late"),
            total_due(F.col("SubTotal"), F.col("TaxAmt"), F.col("Freight")).alias("TotalDue"),
        )
    )
    return (
        per_order.groupBy("Day")
        .agg(
            F.count_if(F.col("Late")).alias("LateOrders"),
            F.sum(F.when(F.col("Late"), F.col("TotalDue"))).alias("LateRevenue"),
            F.sum(F.when(~F.col("Late"), F.col("TotalDue"))).alias("OnTimeRevenue"),
        )
        .where(F.col("LateOrders") > 0)
        .select(
            cal.date_key(F.col("Day")).cast("bigint").alias("DateId"),
            F.col("LateOrders").cast("bigint"),
            F.col("LateRevenue").cast("decimal(19,4)"),
            F.coalesce(F.col("OnTimeRevenue"), F.lit(0)).cast("decimal(19,4)").alias("OnTimeRevenue"),
        )
    )


def daily_revenue_with_calendar(headers: DataFrame) -> DataFrame:
    """Daily revenue with the calendar attributes analysts slice it by.

    The attributes come from the same expressions that build the calendar
    dimension, applied to the revenue rows (one per day), so the report
    needs no join and no second scan.
    """
    daily = revenue_by_day(headers)
    d = F.col("Day")
    return daily.select(
        "DateId",
        d.alias("Date"),
        cal.weekday(d)["WeekDayName"].alias("WeekDayName"),
        cal.is_weekend(d).alias("IsWeekend"),
        cal.is_christmas(d).alias("IsHoliday"),
        cal.month_names(d)["MonthName"].alias("MonthName"),
        F.year(d).cast("int").alias("Year"),
        "TotalRevenue",
    )


def monthly_revenue_rollup(headers: DataFrame) -> DataFrame:
    """Months with orders: Orders, OrderDays, TotalRevenue, WeekendRevenue.

    Rolled up from the daily revenue rows (one per day), so the monthly
    grouping works on a tiny input.
    """
    daily = revenue_by_day(headers)
    weekend = cal.is_weekend(F.col("Day"))
    return (
        daily.groupBy(F.year("Day").alias("Year"), F.month("Day").alias("Month"))
        .agg(
            F.sum("Orders").alias("Orders"),
            F.count(F.lit(1)).alias("OrderDays"),
            F.sum("TotalRevenue").alias("TotalRevenue"),
            F.sum(F.when(weekend, F.col("TotalRevenue"))).alias("WeekendRevenue"),
        )
        .select(
            F.col("Year").cast("int"), F.col("Month").cast("int"),
            F.col("Orders").cast("bigint"), F.col("OrderDays").cast("int"),
            F.col("TotalRevenue").cast("decimal(19,4)"),
            F.coalesce(F.col("WeekendRevenue"), F.lit(0)).cast("decimal(19,4)").alias("WeekendRevenue"),
        )
    )


def revenue_reconciliation_monthly(headers: DataFrame, product_totals: DataFrame) -> DataFrame:
    """Per month with orders: header revenue (tax and freight included) beside
    the summed line revenue of known products, and their difference."""
    daily = revenue_by_day(headers)
    header_months = daily.groupBy(F.year("Day").alias("Year"), F.month("Day").alias("Month")).agg(
        F.sum("TotalRevenue").cast("decimal(19,4)").alias("HeaderRevenue"))
    line_months = product_totals.groupBy("Year", "Month").agg(
        F.sum("TotalRevenue").cast("decimal(38,6)").alias("LineRevenue"))
    joined = header_months.join(line_months, ["Year", "Month"], "left")
    return joined.select(
        F.col("Year").cast("int"), F.col("Month").cast("int"), "HeaderRevenue", "LineRevenue",
        (F.col("HeaderRevenue") - F.coalesce(F.col("LineRevenue"), F.lit(0))).cast("decimal(38,6)")
        .alias("Difference"),
    )


def empty_revenue_days(spark: SparkSession, headers: DataFrame, start, end) -> DataFrame:
    """Days in ``[start, end)`` on which no order falls (a daily run fails there)."""
    start, end = to_date_value(start), to_date_value(end)
    with_orders = (
        headers.where((F.col("OrderDate") >= ts_literal(start)) & (F.col("OrderDate") < ts_literal(end)))
        .select(order_day(F.col("OrderDate")).alias("Date")).distinct()
    )
    return date_spine(spark, start, end).join(with_orders, "Date", "left_anti").select(
        "Date", cal.date_key(F.col("Date")).cast("bigint").alias("DateId"))


def orders_outside_calendar(headers: DataFrame, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Orders the monthly period filter cannot place: a null OrderDate, or a day
    outside ``[start, end)``. The test runs in the scan, before the repeat removal."""
    lo, hi = ts_literal(to_date_value(start)), ts_literal(to_date_value(end))
    ts = F.col("OrderDate")
    outside = headers.where(ts.isNull() | (ts < lo) | (ts >= hi)).select("SalesOrderID", "OrderDate")
    return distinct_orders(outside).select(
        "SalesOrderID", "OrderDate",
        F.when(ts.isNull(), F.lit("null date")).otherwise(F.lit("not in calendar")).alias("Reason"),
    )


def orphan_order_lines(headers: DataFrame, details: DataFrame, products: DataFrame) -> DataFrame:
    """Lines that product totals drop: unknown order or unknown product.

    Lines and orders meet on SalesOrderID (never hot) and the line repeat
    removal reuses that partitioning. The product check is a left join on
    ProductID; adaptive execution broadcasts a small product list and splits
    a hot product's partition otherwise.
    """
    product_ids = products.select(F.col("ProductID").cast("bigint")).withColumn("_product", F.lit(True))
    lines, order_ids = dealt_by("SalesOrderID", line_rows(details).select("SalesOrderDetailID", "SalesOrderID", "ProductID"),
                                headers.select(F.col("SalesOrderID").cast("bigint")))
    order_ids = order_ids.distinct().withColumn("_order", F.lit(True))
    with_order = lines.join(order_ids, "SalesOrderID", "left").dropDuplicates(
        ["SalesOrderID", "SalesOrderDetailID"])
    flagged = with_order.join(product_ids, "ProductID", "left").select(
        "SalesOrderDetailID", "SalesOrderID", "ProductID",
        F.col("_order").isNull().alias("MissingOrder"),
        F.col("_product").isNull().alias("MissingProduct"),
    )
    return flagged.where(F.col("MissingOrder") | F.col("MissingProduct"))


def orders_without_lines(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Orders with no line at all (they count in daily revenue, never in product totals)."""
    line_orders = details.select(F.col("SalesOrderID").cast("bigint"))
    orders = headers.select(F.col("SalesOrderID").cast("bigint"), "OrderDate")
    return orders.join(line_orders, "SalesOrderID", "left_anti").dropDuplicates(["SalesOrderID"])


def product_name_collisions(products: DataFrame) -> DataFrame:
    """Names shared by several products once case and surrounding white space
    are ignored: NameKey, Products, FirstProductId."""
    key = F.lower(F.regexp_replace(F.col("Name"), r"(?U)^\s+|\s+$", ""))
    return (
        products.groupBy(key.alias("NameKey"))
        .agg(F.count(F.lit(1)).alias("Products"), F.min(F.col("ProductID").cast("bigint")).alias("FirstProductId"))
        .where(F.col("Products") >= 2)
        .select("NameKey", F.col("Products").cast("bigint"), "FirstProductId")
    )


HEADER_REQUIRED = ["OrderDate", "SubTotal", "TaxAmt", "Freight"]


def headers_null_quarantine(headers: DataFrame, clean_path: str | None = None,
                            quarantine_path: str | None = None) -> DataFrame:
    """Orders with a missing required value, with the names of what is missing.

    When paths are given, clean orders are written to the staging mirror at
    ``clean_path`` and quarantined ones, with their reason, at
    ``quarantine_path``. Repeats are removed on the four fixed-width columns,
    before the reason's text is built.
    """
    reason = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in HEADER_REQUIRED])
    rows = distinct_orders(headers.select(
        F.col("SalesOrderID").cast("bigint"), "OrderDate", "SubTotal", "TaxAmt", "Freight")
    ).withColumn("NullColumns", reason)
    if clean_path is not None and quarantine_path is not None:
        rows = checkpointed(rows)
        table_overwrite(rows.where(F.col("NullColumns") == "").drop("NullColumns"), clean_path)
        table_overwrite(rows.where(F.col("NullColumns") != ""), quarantine_path)
    return rows.where(F.col("NullColumns") != "").select("SalesOrderID", "NullColumns")


def log_step_messages(headers: DataFrame, start, end) -> DataFrame:
    """The six step messages of each daily run over ``[start, end)`` (days with
    orders), numbered 1 to 6, with the day's distinct order count."""
    daily = revenue_by_day(headers, to_date_value(start), to_date_value(end))
    return daily.select(
        "DateId", F.posexplode(msg.step_messages(F.col("Orders"))).alias("pos", "Message")
    ).select("DateId", (F.col("pos") + 1).cast("int").alias("Seq"), "Message")


def log_error_messages(events: DataFrame) -> DataFrame:
    """A stand-in error per distinct process (null counts as one): number
    50000, severity 16, state 1, no line, message 'Process failed'."""
    return events.select("ProcessName").distinct().select(
        "ProcessName",
        msg.error_message(F.lit(50000), F.lit(16), F.lit(1), F.col("ProcessName"),
                          F.lit(None).cast("int"), F.lit("Process failed")).alias("Text"),
    )


def revenue_total(headers: DataFrame, start, end) -> DataFrame:
    """Revenue of all orders in ``[start, end)`` as one row; null without orders."""
    rows = headers.where((F.col("OrderDate") >= ts_literal(to_date_value(start)))
                         & (F.col("OrderDate") < ts_literal(to_date_value(end))))
    return distinct_orders(order_amounts(rows)).agg(
        F.sum("TotalDue").cast("decimal(19,4)").alias("TotalRevenue"))




def daily_revenue_month_to_date(headers: DataFrame) -> DataFrame:
    """Daily revenue with the month's running total up to and including each day.

    The window is partitioned by month and holds at most 31 daily rows.
    """
    daily = revenue_by_day(headers)
    w = (Window.partitionBy(F.year("Day"), F.month("Day")).orderBy("Day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select(
        "DateId", F.col("Day").alias("Date"), "TotalRevenue",
        F.sum("TotalRevenue").over(w).cast("decimal(19,4)").alias("MonthToDateRevenue"),
    )


def product_month_over_month(product_totals: DataFrame) -> DataFrame:
    """Each product-month's line revenue beside the same product's revenue in
    the calendar month before (null when it sold nothing then) and the change.

    The previous month is found by an equi-join on (ProductId, month number),
    one row per product and month on each side, so no key is hot.
    """
    t = product_totals.select("Year", "Month", "ProductId", "ProductName", "TotalRevenue",
                              (F.col("Year") * 12 + F.col("Month") - 1).alias("_m"))
    prev = t.select("ProductId", (F.col("_m") + 1).alias("_m"), F.col("TotalRevenue").alias("PreviousRevenue"))
    return t.join(prev, ["ProductId", "_m"], "left").select(
        "Year", "Month", "ProductId", "ProductName", "TotalRevenue", "PreviousRevenue",
        (F.col("TotalRevenue") - F.col("PreviousRevenue")).cast("decimal(38,6)").alias("Change"),
    )


def etl_run_durations(events: DataFrame) -> DataFrame:
    """Per process and outcome: runs, and average and longest run time in seconds
    from first to last event."""
    from salesmart.plans.audit import etl_run_summary
    # Microseconds between wall-clock times, with no time-zone conversion.
    runs = etl_run_summary(events).withColumn(
        "_secs", F.timestamp_diff("MICROSECOND", F.col("FirstEventTime"), F.col("LastEventTime")))
    return runs.groupBy("ProcessName", "Outcome").agg(
        F.count(F.lit(1)).cast("bigint").alias("Runs"),
        (F.avg("_secs") / 1e6).cast("decimal(18,3)").alias("AvgSeconds"),
        (F.max("_secs") / 1e6).cast("decimal(18,3)").alias("MaxSeconds"),
    )


def territory_daily_revenue(headers: DataFrame) -> DataFrame:
    """Daily revenue per sales territory; orders without a territory form
    their own group (TerritoryID null)."""
    rows = headers.where(F.col("OrderDate").isNotNull()).select(
        "SalesOrderID", F.col("TerritoryID").cast("int").alias("TerritoryID"),
        order_day(F.col("OrderDate")).alias("Day"),
        total_due(F.col("SubTotal"), F.col("TaxAmt"), F.col("Freight")).alias("TotalDue"),
    )
    return (
        distinct_orders(rows).groupBy("Day", "TerritoryID")
        .agg(F.count(F.lit(1)).alias("Orders"), F.sum("TotalDue").alias("TotalRevenue"))
        .select(cal.date_key(F.col("Day")).cast("bigint").alias("DateId"), "TerritoryID",
                F.col("Orders").cast("bigint"), F.col("TotalRevenue").cast("decimal(19,4)"))
    )


def customer_revenue_concentration(headers: DataFrame, top: int = 10) -> DataFrame:
    """Per month: revenue, customers, and the share held by the ``top`` customers.

    Revenue is summed per month and customer first (a hot customer collapses
    map-side); the ranking keeps each task's local leaders before the
    shuffle by month, so a month never gathers all its customers in one task.
    Ties at the cut-off are all included.
    """
    rows = headers.where(F.col("OrderDate").isNotNull()).select(
        "SalesOrderID", F.col("CustomerID").cast("bigint").alias("CustomerID"),
        F.year("OrderDate").alias("Year"), F.month("OrderDate").alias("Month"),
        total_due(F.col("SubTotal"), F.col("TaxAmt"), F.col("Freight")).alias("TotalDue"),
    )
    per_customer = distinct_orders(rows).groupBy("Year", "Month", "CustomerID").agg(
        F.sum("TotalDue").alias("Revenue"))
    months = per_customer.groupBy("Year", "Month").agg(
        F.sum("Revenue").alias("TotalRevenue"), F.count(F.lit(1)).alias("Customers"))
    w = Window.partitionBy("Year", "Month").orderBy(F.col("Revenue").desc())
    leaders = (per_customer.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= top)
               .groupBy("Year", "Month").agg(F.sum("Revenue").alias("TopRevenue")))
    return months.join(leaders, ["Year", "Month"], "left").select(
        F.col("Year").cast("int"), F.col("Month").cast("int"),
        F.col("Customers").cast("bigint"),
        F.col("TotalRevenue").cast("decimal(19,4)"),
        F.col("TopRevenue").cast("decimal(19,4)"),
        F.when(F.col("TotalRevenue") != 0, F.col("TopRevenue") / F.col("TotalRevenue"))
        .cast("decimal(9,6)").alias("TopShare"),
    )


def product_revenue_share(product_totals: DataFrame) -> DataFrame:
    """Each product-month's share of its month's line revenue.

    Month totals are aggregated separately (one row per month, bounded by the
    months of the data) and broadcast back, so no month's products are ever
    gathered into one window partition. A null revenue has a null share; a
    month whose total is zero or null gives null shares.
    """
    months = product_totals.groupBy("Year", "Month").agg(F.sum("TotalRevenue").alias("_month_total"))
    return product_totals.join(F.broadcast(months), ["Year", "Month"], "inner").select(
        "Year", "Month", "ProductId", "ProductName", "TotalRevenue",
        F.when(F.col("_month_total") != 0, F.col("TotalRevenue") / F.col("_month_total"))
        .cast("decimal(9,6)").alias("RevenueShare"),
    )


def sales_cube(headers: DataFrame) -> DataFrame:
    """Orders, customers and revenue for every mix of period, territory and channel, with all subtotals.

    PeriodLevel is month, year or all; ByTerritory and ByChannel tell a
    subtotal from a group of orders without a value. Orders are first summed
    per customer and finest group. In every group, a customer is counted at
    the first of its rows there, so customers add up as orders do, and only
    the few finest groups are copied once per subtotal.
    """
    orders = distinct_orders(headers.where(F.col("OrderDate").isNotNull()).select(
        "SalesOrderID", F.year("OrderDate").alias("Year"), F.month("OrderDate").alias("Month"), "TerritoryID",
        "OnlineOrderFlag", "CustomerID", total_due(F.col("SubTotal"), F.col("TaxAmt"), F.col("Freight")).alias("TotalDue")))
    year, month, territory, channel = keys = ["Year", "Month", "TerritoryID", "OnlineOrderFlag"]
    rows = orders.groupBy(*keys, "CustomerID").agg(F.count(F.lit(1)).alias("Orders"), F.sum("TotalDue").alias("Revenue"))
    rows = rows.repartition(tasks_for(headers.count(), TASK_ROWS, headers.sparkSession), "CustomerID")
    # Sorting a customer's rows brings those together that are equal in the first columns: four sorts serve all groupings.
    sorts = [((year, month, territory, channel), range(5)), ((territory, year, channel, month), range(1, 4)),
             ((channel, year, month, territory), range(1, 4)), ((territory, channel, year, month), [2])]
    first_in = {}
    for order, lengths in sorts:
        before = Window.partitionBy("CustomerID").orderBy(*order)
        firsts = {}
        for group in (order[:length] for length in lengths):
            values = F.struct(F.lit(True), *group)
            first_in[frozenset(group)] = name = "_".join(["First", *group])
            firsts[name] = F.col("CustomerID").isNotNull() & ~F.lag(values).over(before).eqNullSafe(values)
        rows = rows.withColumns(firsts)
    finest = rows.groupBy(*keys).agg(F.sum("Orders").alias("Orders"), F.sum("Revenue").alias("Revenue"),
                                     *[F.count_if(name).alias(name) for name in first_in.values()])
    groupings = [[*period, *by_territory, *by_channel] for period in ([year, month], [year], [])
                 for by_territory in ([], [territory]) for by_channel in ([], [channel])]
    # grouping_id has a binary digit for each key, 1 where the grouping leaves it out.
    customers = [F.when(F.grouping_id() == int("".join("01"[key not in group] for key in keys), 2),
                        F.sum(first_in[frozenset(group)])) for group in groupings]
    level = F.when(F.grouping(year) == 1, "all").when(F.grouping(month) == 1, "year").otherwise("month")
    return finest.groupingSets([[F.col(key) for key in group] for group in groupings], *keys).agg(
        level.alias("PeriodLevel"), (F.grouping(territory) == 0).alias("ByTerritory"),
        (F.grouping(channel) == 0).alias("ByChannel"), F.sum("Orders").alias("Orders"),
        F.coalesce(*customers, F.lit(0)).alias("Customers"), F.sum("Revenue").alias("Revenue")).select(
        "PeriodLevel", "Year", "Month", "ByTerritory", "TerritoryID", "ByChannel", "OnlineOrderFlag",
        "Orders", "Customers", F.col("Revenue").cast("decimal(19,4)").alias("TotalRevenue"))
