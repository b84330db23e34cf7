"""Results do not depend on how the input is split or how wide the shuffles are."""

from __future__ import annotations

import datetime as dt

import pytest

from salesmart.operators.orders import revenue_by_day
from salesmart.plans.products import backfill_totals
from salesmart.sources.tables import read_table, source_scan_headers, source_scan_products

from compare import rows_of


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    return (source_scan_headers(read_table(spark, folder, "order_headers")),
            read_table(spark, folder, "order_details"),
            source_scan_products(read_table(spark, folder, "products")))


def _collect(df):
    return rows_of(tuple(r) for r in df.collect())


@pytest.mark.parametrize("parts, shuffle", [(1, "1"), (13, "7"), (40, "64")])
def test_partitioning_does_not_change_results(spark, tables, parts, shuffle):
    headers, details, products = tables
    base_daily = _collect(revenue_by_day(headers))
    base_totals = _collect(backfill_totals(headers, details, products, dt.date(2011, 6, 1), dt.date(2014, 7, 1)))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shuffle)
    try:
        daily = _collect(revenue_by_day(headers.repartition(parts)))
        totals = _collect(backfill_totals(headers.repartition(parts), details.repartition(parts), products,
                                          dt.date(2011, 6, 1), dt.date(2014, 7, 1)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert daily == base_daily
    assert totals == base_totals


def test_backfill_equals_union_of_single_months(spark, tables):
    from salesmart.plans.products import period_product_totals
    headers, details, products = tables
    whole = _collect(backfill_totals(headers, details, products, dt.date(2013, 1, 1), dt.date(2013, 4, 1))
                     .select("Month", "Year", "ProductId", "ProductName", "AmountOrdered", "TotalRevenue"))
    parts = sum((_collect(period_product_totals(headers, details, products, 2013, m)) for m in (1, 2, 3)),
                start=type(whole)())
    assert whole == parts


@pytest.mark.parametrize("name", ["order_revenue_backfill", "late_order_impact", "etl_run_durations",
                                  "orders_for_day", "stamp_insert_date"])
def test_session_time_zone_does_not_move_results(spark, data_dir, name):
    from compare import assert_same, duck
    from salesmart import runs
    from salesmart.expected_sql import expected_sql
    folder = f"{data_dir}/sf0.01"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        result = getattr(runs, name)(spark, folder)
        assert_same(result, duck(folder), expected_sql(name))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
