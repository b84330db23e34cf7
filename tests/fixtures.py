"""Small hand-made tables with edge cases: the last microsecond of a day, a
leap day, an order without lines, a line without an order, an unknown
product and two products sharing a name. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import DataFrame, SparkSession

HEADERS = [
    (1, dt.datetime(2012, 2, 28, 23, 59, 59, 999999), D("100"), D("8"), D("2.5")),
    (2, dt.datetime(2012, 2, 29, 0, 0, 0), D("200"), D("16"), D("5")),
    (3, dt.datetime(2012, 2, 29, 23, 59, 59, 999999), D("0.0001"), D("0"), D("0")),
    (4, dt.datetime(2012, 3, 1, 0, 0, 0), D("50"), D("4"), D("1.25")),
    (5, dt.datetime(2012, 12, 15, 12, 0, 0), D("70"), D("5.6"), D("1.75")),
    (6, dt.datetime(2013, 12, 15, 12, 0, 0), D("90"), D("7.2"), D("2.25")),
]

DETAILS = [
    (101, 1, 10, 2, D("100")),
    (102, 2, 10, 1, D("50")),
    (103, 2, 11, 5, D("150")),
    (104, 2, 99, 1, D("5")),
    (105, 4, 10, 1, D("50")),
    (106, 5, 12, 7, D("70")),
    (107, 6, 12, 9, D("90")),
    (108, 7, 10, 1, D("5")),
]

PRODUCTS = [(10, "Widget"), (11, "Widget"), (12, "Bolt"), (13, "Unsold")]


def headers(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(HEADERS, "SalesOrderID bigint, OrderDate timestamp_ntz, SubTotal decimal(19,4), "
                                          "TaxAmt decimal(19,4), Freight decimal(19,4)")


def details(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(DETAILS, "SalesOrderDetailID bigint, SalesOrderID bigint, ProductID bigint, "
                                          "OrderQty int, LineTotal decimal(38,6)")


def products(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PRODUCTS, "ProductID bigint, Name string")


def run_dates(spark: SparkSession) -> DataFrame:
    from salesmart.plans.replay import run_date_map
    return run_date_map(spark)
