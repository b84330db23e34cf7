"""Releases: both marts, rebuilt from what had arrived by a closing day and published together.

A release goes live in one step, for both marts at once; until then readers
see the release before it. Every release stays readable, so a report can show
how far published months have changed since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.orders import ts_literal
from salesmart.operators.lines import lines_by_month, product_totals
from salesmart.operators.orders import revenue_by_day
from salesmart.sinks.tables import read_folders, write_load
from salesmart.sinks.versions import newest_version, publish, version_folders

DAILY, MONTHLY = "order_revenue_daily", "top_products_monthly"
_DAILY = T.StructType([T.StructField("DateId", T.LongType()), T.StructField("TotalRevenue", T.DecimalType(19, 4))])
_MONTHLY = T.StructType([
    T.StructField("Year", T.IntegerType()), T.StructField("Month", T.IntegerType()),
    T.StructField("ProductId", T.LongType()), T.StructField("ProductName", T.StringType()),
    T.StructField("AmountOrdered", T.IntegerType()), T.StructField("TotalRevenue", T.DecimalType(38, 6))])


def publish_release(spark: SparkSession, headers: DataFrame, details: DataFrame, products: DataFrame,
                    close: dt.date, path: str) -> int:
    """Rebuild both marts from orders and lines that arrived before ``close`` and publish them; returns the version.

    ``headers`` and ``details`` are the raw tables, with ModifiedDate. A
    release that breaks off changes nothing for readers; run it again. A
    second release of one close takes the place of the first.
    """
    headers, details = (df.where(F.col("ModifiedDate") < ts_literal(close)) for df in (headers, details))
    marts = {DAILY: revenue_by_day(headers).select(*_DAILY.names),
             MONTHLY: product_totals(lines_by_month(headers, details), products, ["Year", "Month"]).select(*_MONTHLY.names)}
    folders = []
    for name, rows in marts.items():
        place = f"Close={close.isoformat()}/{name}"
        folders.append(f"{place}/{write_load(rows, f'{path}/{place}')}")
    return publish(spark, path, lambda current, version: folders)


def releases(spark: SparkSession, path: str) -> dict[dt.date, int]:
    """The closing days released so far, each with the version that holds it."""
    return {dt.date.fromisoformat(version_folders(spark, path, version)[0].split("/")[0].removeprefix("Close=")): version
            for version in range(1, newest_version(spark, path) + 1)}


def read_release(spark: SparkSession, path: str, version: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(daily mart, monthly mart) of one release, the current one by default."""
    folders = version_folders(spark, path, newest_version(spark, path) if version is None else version)
    return tuple(read_folders(spark, path, [f for f in folders if f"/{name}/" in f], schema)
                 for name, schema in ((DAILY, _DAILY), (MONTHLY, _MONTHLY)))


def release_changes(spark: SparkSession, path: str) -> DataFrame:
    """Per release and month with orders: both marts' revenue, and the change since the release before.

    Columns: CloseDate, Year, Month, OrderRevenue, ProductRevenue, Change
    (null for a month that the release before doesn't have).
    """
    found = []
    for place, (close, version) in enumerate(sorted(releases(spark, path).items())):
        daily, monthly = read_release(spark, path, version)
        orders = daily.groupBy((F.col("DateId") / 10000).cast("int").alias("Year"),
                               (F.col("DateId") / 100 % 100).cast("int").alias("Month")).agg(
            F.sum("TotalRevenue").cast("decimal(19,4)").alias("OrderRevenue"))
        lines = monthly.groupBy("Year", "Month").agg(F.sum("TotalRevenue").cast("decimal(38,6)").alias("ProductRevenue"))
        found.append(orders.join(lines, ["Year", "Month"], "left").select(
            F.lit(close.isoformat()).cast("date").alias("CloseDate"), "*", F.lit(place).alias("place")))
    rows = found[0]
    for frame in found[1:]:
        rows = rows.unionByName(frame)
    before = Window.partitionBy("Year", "Month").orderBy("place")
    change = F.when(F.lag("place").over(before) == F.col("place") - 1,
                    F.col("OrderRevenue") - F.lag("OrderRevenue").over(before))
    return rows.select("CloseDate", "Year", "Month", "OrderRevenue", "ProductRevenue",
                       change.cast("decimal(19,4)").alias("Change"))
