"""The scheduled loads, as a scheduler or a command line starts them.

A run day stands for the day that the run-date map gives it. Every run day
loads that day's revenue; the first run day of a month also loads the month
before per product. Both keep their marts and the audit log in one lasting
warehouse folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import schemas
from salesmart.functions import messages as msg
from salesmart.operators.quality import DataQualityError
from salesmart.plans import products, revenue
from salesmart.sinks.tables import read_or_empty
from salesmart.sources.tables import literal_rows, read_table, source_scan_headers, source_scan_products
from salesmart.warehouse import Warehouse

_RUN = T.StructType([T.StructField("RunDate", T.DateType()), T.StructField("ProcessName", T.StringType()),
                     T.StructField("Period", T.LongType()), T.StructField("Outcome", T.StringType())])


def daily_load(spark: SparkSession, folder: str, warehouse: Warehouse, run_day: dt.date | None = None) -> None:
    """Load the revenue of the day that ``run_day`` (today when None) stands for; raises what fails."""
    revenue.order_revenue_daily_job(spark, source_scan_headers(read_table(spark, folder, "order_headers")),
                                    read_table(spark, folder, "replay_dates"), run_day, warehouse)


def monthly_load(spark: SparkSession, folder: str, warehouse: Warehouse, run_day: dt.date | None = None) -> None:
    """Load product totals of the month before the day that ``run_day`` (today when None) stands for."""
    day = revenue.revenue_day_for_run(read_table(spark, folder, "replay_dates"), run_day or dt.date.today())
    products.top_products_monthly(spark, source_scan_headers(read_table(spark, folder, "order_headers")),
                                  read_table(spark, folder, "order_details"),
                                  source_scan_products(read_table(spark, folder, "products")), day, warehouse)


def run_together(loads: Sequence[Callable[[], object]], at_once: int = 8) -> list[DataQualityError | None]:
    """Run loads at the same time; returns for each None or the check that refused it.

    A refused load does not stop the others. Any other error is raised once all have ended.
    """
    with ThreadPoolExecutor(at_once) as pool:
        errors = [run.exception() for run in [pool.submit(load) for load in loads]]
    for error in errors:
        if error is not None and not isinstance(error, DataQualityError):
            raise error
    return errors


def warehouse_rows(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The rows of both marts: ProcessName, Id, Period, ProductId (null for days) and TotalRevenue."""
    daily = read_or_empty(spark, warehouse.daily_fact, schemas.DAILY_FACT).select(
        F.lit(msg.DAILY_PROCESS).alias("ProcessName"), "Id", F.col("DateId").alias("Period"),
        F.lit(None).cast("bigint").alias("ProductId"), F.col("TotalRevenue").cast("decimal(38,6)"))
    monthly = read_or_empty(spark, warehouse.monthly_fact, schemas.MONTHLY_FACT).select(
        F.lit(msg.MONTHLY_PROCESS).alias("ProcessName"), "Id", (100 * F.col("Year") + F.col("Month")).cast("bigint").alias("Period"),
        "ProductId", "TotalRevenue")
    return daily.unionByName(monthly)


def run_days(spark: SparkSession, folder: str, warehouse: Warehouse, days: list[dt.date]) -> DataFrame:
    """Run the loads due on each day, in order; a row for each day and load.

    RunDate, ProcessName, Period (the loaded day or month as a number),
    Outcome, and the period's rows and revenue in its mart after all runs. A
    failed run is reported and later ones go on.
    """
    run_dates, outcomes = read_table(spark, folder, "replay_dates"), {}
    for run_day in days:
        for process, load in ((msg.DAILY_PROCESS, daily_load), (msg.MONTHLY_PROCESS, monthly_load)):
            if load is monthly_load and run_day.day != 1:
                continue
            period = None
            try:
                day = revenue.revenue_day_for_run(run_dates, run_day)
                year, month = products.reporting_month(day)
                period = int(f"{day:%Y%m%d}") if load is daily_load else 100 * year + month
                load(spark, folder, warehouse, run_day)
                outcome = "succeeded"
            except (DataQualityError, revenue.UnmappedRunDay):
                outcome = "failed"
            outcomes[run_day, process] = (run_day, process, period, outcome)
    loaded = lambda process, mart, period: mart.groupBy(
        F.lit(process).alias("ProcessName"), period.cast("bigint").alias("Period")).agg(
        F.count(F.lit(1)).alias("LoadedRows"), F.sum("TotalRevenue").cast("decimal(38,6)").alias("TotalRevenue"))
    marts = loaded(msg.DAILY_PROCESS, revenue.read_daily_mart(spark, warehouse.daily_fact), F.col("DateId")).unionByName(
        loaded(msg.MONTHLY_PROCESS, read_or_empty(spark, warehouse.monthly_fact, schemas.MONTHLY_FACT),
               100 * F.col("Year") + F.col("Month")))
    return literal_rows(spark, list(outcomes.values()), _RUN).join(marts, ["ProcessName", "Period"], "left").select(
        "RunDate", "ProcessName", "Period", "Outcome", F.coalesce("LoadedRows", F.lit(0)).cast("bigint").alias("LoadedRows"),
        "TotalRevenue")
