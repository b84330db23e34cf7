"""The month-partitioned line table, built at once or from arrivals, gives the
same product totals as the direct header-to-line join."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from salesmart.functions.orders import ts_literal
from salesmart.operators.lines import product_totals
from salesmart.plans.month_lines import read_month, refresh_month_lines
from salesmart.plans.products import period_product_totals
from salesmart.sources.tables import read_table, source_scan_headers, source_scan_products

from compare import rows_of


def totals_from_table(spark, path, products, year, month):
    lines = read_month(spark, path, year, month)
    return product_totals(lines, products, ["Year", "Month"]).select(
        "Month", "Year", "ProductId", "ProductName", "AmountOrdered", "TotalRevenue")


def test_built_and_refreshed_tables_give_the_direct_totals(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    headers = read_table(spark, folder, "order_headers")
    details = read_table(spark, folder, "order_details")
    products = source_scan_products(read_table(spark, folder, "products"))
    root = spark.conf.get("spark.checkpoint.dir")
    whole, stepped = f"{root}/ml-{uuid.uuid4().hex}", f"{root}/ml-{uuid.uuid4().hex}"
    refresh_month_lines(spark, headers, details, whole)
    # The same table grown in three arrival steps: each refresh sees what arrived by then.
    cuts = [dt.datetime(2012, 6, 1), dt.datetime(2013, 6, 1)]
    since = None
    for cut in cuts + [None]:
        arrived_h = headers if cut is None else headers.where(F.col("ModifiedDate") < ts_literal(cut))
        arrived_d = details if cut is None else details.where(F.col("ModifiedDate") < ts_literal(cut))
        refresh_month_lines(spark, arrived_h, arrived_d, stepped, since)
        since = cut
    for year, month in [(2012, 5), (2012, 12), (2013, 6), (2014, 6)]:
        direct = rows_of(tuple(r) for r in period_product_totals(
            source_scan_headers(headers), details, products, year, month).collect())
        assert rows_of(tuple(r) for r in totals_from_table(spark, whole, products, year, month).collect()) == direct
        assert rows_of(tuple(r) for r in totals_from_table(spark, stepped, products, year, month).collect()) == direct


def test_monthly_load_from_the_table_equals_the_direct_load(spark, data_dir):
    from salesmart import schemas
    from salesmart.plans.products import top_products_monthly
    from salesmart.sinks.tables import read_or_empty
    from salesmart.warehouse import Warehouse
    folder = f"{data_dir}/sf0.01"
    headers = read_table(spark, folder, "order_headers")
    details = read_table(spark, folder, "order_details")
    products = source_scan_products(read_table(spark, folder, "products"))
    root = spark.conf.get("spark.checkpoint.dir")
    lines_path = f"{root}/ml-{uuid.uuid4().hex}"
    refresh_month_lines(spark, headers, details, lines_path)
    results = []
    for source in (None, lines_path):
        wh = Warehouse(f"{root}/wh-{uuid.uuid4().hex}")
        top_products_monthly(spark, source_scan_headers(headers), details, products, dt.date(2013, 1, 10), wh,
                             month_lines_path=source)
        mart = read_or_empty(spark, wh.monthly_fact, schemas.MONTHLY_FACT)
        results.append(rows_of(tuple(r) for r in mart.drop("Id", "InsertDate").collect()))
    assert results[0] == results[1] and results[0]


def test_rerunning_a_refresh_changes_nothing(spark, data_dir):
    folder = f"{data_dir}/odd"
    headers = read_table(spark, folder, "order_headers")
    details = read_table(spark, folder, "order_details")
    path = f"{spark.conf.get('spark.checkpoint.dir')}/ml-{uuid.uuid4().hex}"
    refresh_month_lines(spark, headers, details, path)
    from salesmart.plans.month_lines import read_month_lines
    once = rows_of(tuple(r) for r in read_month_lines(spark, path).collect())
    since = dt.datetime(2013, 1, 1)
    refresh_month_lines(spark, headers, details, path, since)
    refresh_month_lines(spark, headers, details, path, since)
    assert rows_of(tuple(r) for r in read_month_lines(spark, path).collect()) == once
