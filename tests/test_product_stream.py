"""The stream of monthly product totals: records in any order, copies, stops and repeated batches."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal as D

import pytest

from salesmart import schemas
from salesmart.operators.lines import lines_by_month, product_totals
from salesmart.sinks.tables import read_or_empty
from salesmart.streaming import product_revenue_stream
from salesmart.streaming.product_stream import add_arrivals, update_months

import fixtures
from compare import rows_of

COLUMNS = ["Year", "Month", "ProductId", "ProductName", "AmountOrdered", "TotalRevenue"]


@pytest.fixture
def root(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/product-stream-{uuid.uuid4().hex}"


def mart(spark, path):
    return rows_of(tuple(r) for r in read_or_empty(spark, path, schemas.MONTHLY_FACT).select(*COLUMNS).collect())


def at_once(spark, headers, details):
    return rows_of(tuple(r) for r in product_totals(
        lines_by_month(headers, details), fixtures.products(spark), ["Year", "Month"]).select(*COLUMNS).collect())


def test_lines_before_and_after_their_orders_count_once(spark, root):
    headers, details, products = fixtures.headers(spark), fixtures.details(spark), fixtures.products(spark)

    def land(orders, lines, name):
        headers.where(orders).write.parquet(f"{root}/orders/{name}")
        details.where(lines).write.parquet(f"{root}/lines/{name}")
        product_revenue_stream(spark, f"{root}/orders/*", headers.schema, f"{root}/lines/*", details.schema, products,
                               f"{root}/mart", f"{root}/stream").awaitTermination()
        return mart(spark, f"{root}/mart")

    # Order 1 comes after its line, order 2 before two of its lines, order 6 with its line.
    first = land("SalesOrderID in (2, 6)", "SalesOrderDetailID in (101, 102, 107, 108)", "a")
    assert first == rows_of([(2012, 2, 10, "Widget", 1, D("50")), (2013, 12, 12, "Bolt", 9, D("90"))])
    # Copies of order 2 and line 107 come again, in later files.
    land("SalesOrderID in (1, 2, 3)", "SalesOrderDetailID in (103, 104, 107)", "b")
    last = land("SalesOrderID in (4, 5, 1)", "SalesOrderDetailID in (105, 106, 101)", "c")
    assert last == at_once(spark, headers, details)


def test_a_batch_that_runs_again_changes_nothing(spark, root):
    headers, details, products = fixtures.headers(spark), fixtures.details(spark), fixtures.products(spark)
    batches = [(headers.where("SalesOrderID > 2"), details.where("SalesOrderID < 5")),
               (headers.where("SalesOrderID <= 2"), details.where("SalesOrderID >= 5"))]
    for orders, lines in batches:
        for _ in range(2):
            update_months(orders, lines, products, f"{root}/stores", f"{root}/mart")
    assert mart(spark, f"{root}/mart") == at_once(spark, headers, details)


def test_arrivals_are_read_no_more_than_needed(spark, root):
    """Orders once, and lines for their blocks of ids and for their matches, also when lines of both batches wait."""
    headers, details = fixtures.headers(spark), fixtures.details(spark)

    def counted(rows):
        reads = spark.sparkContext.accumulator(0)

        def count(batches):
            for batch in batches:
                reads.add(batch.num_rows)
                yield batch

        return rows.mapInArrow(count, rows.schema), reads

    add_arrivals(headers.where("SalesOrderID = 2"), details.where("SalesOrderDetailID < 104"), f"{root}/stores")
    orders, order_reads = counted(headers.where("SalesOrderID = 1"))
    lines, line_reads = counted(details.where("SalesOrderDetailID >= 104"))
    assert add_arrivals(orders, lines, f"{root}/stores") == [(2012, 2)]
    assert (order_reads.value, line_reads.value) == (1, 2 * 5)


def test_odd_rows(spark, root):
    """An order without a date, rows without an order id, null amounts and an unknown product."""
    headers = spark.createDataFrame([(1, None), (2, dt.datetime(2013, 5, 1)), (None, dt.datetime(2013, 5, 2))],
                                    "SalesOrderID bigint, OrderDate timestamp_ntz")
    details = spark.createDataFrame(
        [(1, 1, 10, 1, D("5")), (2, 2, 10, None, None), (3, None, 10, 1, D("5")), (4, 2, 99, 1, D("5"))],
        fixtures.details(spark).schema)
    empty = headers.limit(0), details.limit(0)
    for orders, lines in [empty, (headers.limit(0), details), (headers, details.limit(0)), empty]:
        update_months(orders, lines, fixtures.products(spark), f"{root}/stores", f"{root}/mart")
    assert mart(spark, f"{root}/mart") == rows_of([(2013, 5, 10, "Widget", None, None)])
