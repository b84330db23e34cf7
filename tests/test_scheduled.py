"""Loads into a lasting warehouse: what a run may touch, and what it restores."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal as D

import pytest

from salesmart import runs, schemas
from salesmart.__main__ import main
from salesmart.operators.lines import join_order_lines
from salesmart.operators.quality import DataQualityError, conform_to_schema
from salesmart.plans.month_lines import read_month_lines, refresh_month_lines
from salesmart.plans.products import top_products_monthly
from salesmart.plans.reports import product_name_collisions
from salesmart.plans.revenue import load_daily_facts, read_daily_mart
from salesmart.sinks.tables import read_or_empty
from salesmart.warehouse import Warehouse

import fixtures


def scratch(spark, name):
    return f"{spark.conf.get('spark.checkpoint.dir')}/{name}-{uuid.uuid4().hex}"


def test_a_load_replaces_its_day_and_leaves_the_others(spark):
    path = scratch(spark, "mart")
    frame = lambda *days: spark.createDataFrame([(d, D(d % 7)) for d in days], "DateId long, TotalRevenue decimal(19,4)")
    load_daily_facts(spark, frame(20120101, 20120102, 20120103), path)
    before = {r.DateId: r for r in read_daily_mart(spark, path).collect()}
    load_daily_facts(spark, frame(20120102), path)
    after = {r.DateId: r for r in read_daily_mart(spark, path).collect()}
    assert sorted(after) == [20120101, 20120102, 20120103] and after[20120102].Id == 4
    assert all(after[day] == before[day] for day in (20120101, 20120103))


def test_a_month_that_lost_its_lines_is_emptied(spark):
    wh = Warehouse(scratch(spark, "warehouse"))
    headers, details, products = fixtures.headers(spark), fixtures.details(spark), fixtures.products(spark)
    months = lambda: {(r.Year, r.Month) for r in read_or_empty(spark, wh.monthly_fact, schemas.MONTHLY_FACT).collect()}
    top_products_monthly(spark, headers, details, products, dt.date(2013, 1, 5), wh)
    top_products_monthly(spark, headers, details, products, dt.date(2012, 3, 5), wh)
    assert months() == {(2012, 12), (2012, 2)}
    top_products_monthly(spark, headers, details.limit(0), products, dt.date(2013, 1, 5), wh)
    assert months() == {(2012, 2)}


def test_scheduled_loads_build_up_one_warehouse(spark, data_dir):
    root, folder = scratch(spark, "warehouse"), f"{data_dir}/sf0.01"
    for day in ("2020-12-01", "2020-12-03"):
        main(["daily_load", folder, "--warehouse", root, "--date", day])
    main(["monthly_load", folder, "--warehouse", root, "--date", "2020-12-01"])
    assert {r.DateId for r in read_daily_mart(spark, Warehouse(root).daily_fact).collect()} == {20121201, 20121203}
    assert read_or_empty(spark, Warehouse(root).etl_log, schemas.ETL_LOG).select("RunId").distinct().count() == 3
    with pytest.raises(DataQualityError):
        main(["daily_load", folder, "--warehouse", root, "--date", "2020-11-25"])


def test_scheduled_runs_report_failures_and_go_on(spark, data_dir):
    rows = {(r.RunDate.isoformat(), r.ProcessName): r for r in runs.scheduled_warehouse_runs(spark, f"{data_dir}/sf0.01").collect()}
    assert len(rows) == 9
    failed = rows["2020-11-25", "uspOrderRevenueDaily"]
    assert (failed.Period, failed.Outcome, failed.LoadedRows, failed.TotalRevenue) == (20121125, "failed", 0, None)
    assert rows["2020-11-24", "uspOrderRevenueDaily"].LoadedRows == 1
    month = rows["2020-12-01", "uspTopProductsMonthly"]
    assert month.Period == 201211 and month.LoadedRows > 1


def test_the_failing_load_logs_three_steps_and_one_error(spark, data_dir):
    log = runs.audited_failure(spark, f"{data_dir}/sf0.01").orderBy("Id").collect()
    assert [r.LogType for r in log] == ["I", "I", "I", "E"] and len({r.RunId for r in log}) == 1


def test_charges_spread_over_products_add_up_to_the_month(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    spread = {}
    for r in runs.product_revenue_with_charges(spark, folder).collect():
        spread[r.Year, r.Month] = spread.get((r.Year, r.Month), 0) + r.TotalRevenue
    assert spread == {(r.Year, r.Month): r.TotalRevenue for r in runs.monthly_revenue_rollup(spark, folder).collect()}


def test_periods_may_be_open_on_one_side(spark):
    headers, details = fixtures.headers(spark), fixtures.details(spark)
    lines = join_order_lines(headers, details).where("OrderDate is not null").count()
    assert join_order_lines(headers, details, start=dt.date(1990, 1, 1)).count() == lines > 0
    assert join_order_lines(headers, details, end=dt.date(2090, 1, 1)).count() == lines


def test_fractions_do_not_become_whole_numbers(spark):
    target = spark.createDataFrame([], "v int").schema
    fits = spark.createDataFrame([(D("2.0"),), (None,)], "v decimal(5,1)")
    assert [r.v for r in conform_to_schema(fits, target).collect()] == [2, None]
    with pytest.raises(Exception, match="does not fit"):
        conform_to_schema(spark.createDataFrame([(D("1.7"),)], "v decimal(5,1)"), target).collect()


def test_names_collide_whatever_white_space_surrounds_them(spark):
    products = spark.createDataFrame([(1, "Bolt"), (2, "bolt\u00a0"), (3, "\u3000BOLT")], "ProductID long, Name string")
    assert [r.Products for r in product_name_collisions(products).collect()] == [3]


def test_held_lines_survive_a_broken_refresh(spark):
    path, when = scratch(spark, "month-lines"), dt.datetime(2013, 1, 1)
    stamp = lambda df: df.selectExpr("*", "timestamp_ntz'2013-01-01 00:00:00' as ModifiedDate")
    headers, details = stamp(fixtures.headers(spark)), stamp(fixtures.details(spark))
    held = refresh_month_lines(spark, headers.limit(0), details, path)["held"]
    os.makedirs(f"{path}/_pending/1")  # a later holding table that was never finished
    found = refresh_month_lines(spark, headers, details.limit(0), path, since=when)
    assert found["matched"] + found["held"] == held and found["matched"] == read_month_lines(spark, path).count() > 0
