"""The daily and monthly loads, their staging, audit trail and failure paths."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal as D

import pytest

from salesmart import schemas
from salesmart.plans import products as products_plan
from salesmart.plans import revenue
from salesmart.plans.revenue import UnmappedRunDay
from salesmart.sinks.tables import read_or_empty
from salesmart.warehouse import Warehouse

import fixtures


@pytest.fixture()
def wh(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    return Warehouse(f"{root}/wh-{uuid.uuid4().hex}")


def mart_rows(spark, wh):
    return sorted((r.DateId, r.TotalRevenue) for r in revenue.read_daily_mart(spark, wh.daily_fact).collect())


def log_rows(spark, wh):
    return [(r.LogType, r.Message) for r in
            read_or_empty(spark, wh.etl_log, schemas.ETL_LOG).orderBy("Id").collect()]


def test_daily_leap_day_counts_the_last_microsecond(spark, wh):
    counts = revenue.order_revenue_daily(spark, fixtures.headers(spark), dt.date(2012, 2, 29), wh)
    assert counts == {"extract": 2, "transform": 1, "load": 1}
    assert mart_rows(spark, wh) == [(20120229, D("221.0001"))]
    log = log_rows(spark, wh)
    assert [t for t, _ in log] == ["I", "I", "I", "I", "I", "S"]
    assert log[1][1] == "Information! Finished extract step. 2 rows moved into extract table."
    assert log[4][1] == "Information! Starting Load Step."
    assert log[5][1] == "Success! Finished load step. 1 rows moved into load table."
    run_ids = {r.RunId for r in read_or_empty(spark, wh.etl_log, schemas.ETL_LOG).collect()}
    assert len(run_ids) == 1


def test_daily_rerun_replaces_and_append_duplicates(spark, wh):
    h = fixtures.headers(spark)
    revenue.order_revenue_daily(spark, h, dt.date(2012, 2, 29), wh)
    revenue.order_revenue_daily(spark, h, dt.date(2012, 2, 29), wh)
    assert mart_rows(spark, wh) == [(20120229, D("221.0001"))]
    revenue.order_revenue_daily(spark, h, dt.date(2012, 2, 29), wh, mode="append")
    assert mart_rows(spark, wh) == [(20120229, D("221.0001"))] * 2
    ids = sorted(r.Id for r in revenue.read_daily_mart(spark, wh.daily_fact).collect())
    assert len(set(ids)) == 2


def test_daily_without_orders_fails_logs_and_leaves_mart(spark, wh):
    h = fixtures.headers(spark)
    revenue.order_revenue_daily(spark, h, dt.date(2012, 2, 29), wh)
    before = mart_rows(spark, wh)
    with pytest.raises(Exception):
        revenue.order_revenue_daily(spark, h, dt.date(2012, 3, 2), wh)
    assert mart_rows(spark, wh) == before
    log = log_rows(spark, wh)[6:]
    assert [t for t, _ in log] == ["I", "I", "I", "E"]
    assert log[1][1].endswith("0 rows moved into extract table.")
    msg = log[3][1]
    assert msg.startswith("Error! Error Number: ")
    for part in [". Error Severity: ", ". Error State: ", ". Error Procedure: ", ". Error Line: ", ". Error Message: "]:
        assert part in msg
    assert msg.endswith(".") and not msg.endswith("Error Message: .")


def test_daily_skip_on_empty_day(spark, wh):
    counts = revenue.order_revenue_daily(spark, fixtures.headers(spark), dt.date(2012, 3, 2), wh, on_empty="skip")
    assert counts == {"extract": 0}
    assert mart_rows(spark, wh) == []


def test_job_maps_run_day_eight_years_back(spark, wh):
    revenue.order_revenue_daily_job(spark, fixtures.headers(spark), fixtures.run_dates(spark), dt.date(2020, 2, 29), wh)
    assert mart_rows(spark, wh) == [(20120229, D("221.0001"))]


def test_job_on_unmapped_day_fails_before_any_write(spark, wh):
    with pytest.raises(UnmappedRunDay, match="2022-01-01"):
        revenue.order_revenue_daily_job(spark, fixtures.headers(spark), fixtures.run_dates(spark),
                                        dt.date(2022, 1, 1), wh)
    assert log_rows(spark, wh) == []
    assert read_or_empty(spark, wh.daily_extract, schemas.DAILY_EXTRACT).count() == 0


def monthly(spark, wh, run_date, **kw):
    products_plan.top_products_monthly(spark, fixtures.headers(spark), fixtures.details(spark),
                                       fixtures.products(spark), run_date, wh, **kw)
    return read_or_empty(spark, wh.monthly_fact, schemas.MONTHLY_FACT)


def test_monthly_previous_month_keeps_same_named_products_apart(spark, wh):
    rows = monthly(spark, wh, dt.date(2012, 3, 31)).collect()
    got = sorted((r.Year, r.Month, r.ProductId, r.ProductName, r.AmountOrdered, r.TotalRevenue) for r in rows)
    assert got == [(2012, 2, 10, "Widget", 3, D("150")), (2012, 2, 11, "Widget", 5, D("150"))]
    assert len({r.Id for r in rows}) == 2


def test_monthly_january_takes_previous_year(spark, wh):
    rows = monthly(spark, wh, dt.date(2013, 1, 10)).collect()
    assert [(r.Year, r.Month, r.ProductId, r.AmountOrdered) for r in rows] == [(2012, 12, 12, 7)]


def test_monthly_january_as_written_keeps_run_year(spark, wh):
    rows = monthly(spark, wh, dt.date(2013, 1, 10), as_written=True).collect()
    assert [(r.Year, r.Month, r.ProductId, r.AmountOrdered, r.TotalRevenue) for r in rows] == [(2013, 12, 12, 9, D("90"))]


def test_monthly_as_written_twice_resums_staging(spark, wh):
    monthly(spark, wh, dt.date(2012, 3, 31), as_written=True)
    rows = monthly(spark, wh, dt.date(2012, 3, 31), as_written=True).collect()
    assert len(rows) == 6
    assert sum(r.TotalRevenue for r in rows) == D("1200")


def test_monthly_rerun_replaces(spark, wh):
    monthly(spark, wh, dt.date(2012, 3, 31))
    rows = monthly(spark, wh, dt.date(2012, 3, 31)).collect()
    assert sorted((r.ProductId, r.TotalRevenue) for r in rows) == [(10, D("150")), (11, D("150"))]


def test_monthly_empty_month_is_not_an_error(spark, wh):
    assert monthly(spark, wh, dt.date(2012, 6, 1)).count() == 0
    log = log_rows(spark, wh)
    assert log[-1] == ("S", "Success! Finished load step. 0 rows moved into load table.")


def test_backfill_equals_union_of_daily_runs(spark, wh):
    h = fixtures.headers(spark)
    revenue.order_revenue_backfill(spark, h, dt.date(2012, 1, 1), dt.date(2014, 1, 1), wh.daily_fact)
    backfill = mart_rows(spark, wh)
    other = Warehouse(wh.root + "-daily")
    for day in sorted({r[1].date() for r in fixtures.HEADERS}):
        revenue.order_revenue_daily(spark, h, day, other)
    assert backfill == mart_rows(spark, other)


def test_backfill_clears_days_left_without_orders(spark, wh):
    h = fixtures.headers(spark)
    revenue.order_revenue_backfill(spark, h, dt.date(2012, 1, 1), dt.date(2014, 1, 1), wh.daily_fact)
    fewer = h.where("SalesOrderID <> 5")
    revenue.order_revenue_backfill(spark, fewer, dt.date(2012, 12, 1), dt.date(2013, 1, 1), wh.daily_fact)
    assert 20121215 not in [d for d, _ in mart_rows(spark, wh)]
    assert 20120229 in [d for d, _ in mart_rows(spark, wh)]


def test_daily_with_calendar_fails_on_a_day_outside_it(spark, wh):
    from salesmart.plans.calendar import date_dimension
    h = fixtures.headers(spark)
    calendar = date_dimension(spark, dt.date(2012, 1, 1), dt.date(2012, 12, 31))
    revenue.order_revenue_daily(spark, h, dt.date(2012, 2, 29), wh, calendar=calendar)
    assert mart_rows(spark, wh) == [(20120229, D("221.0001"))]
    with pytest.raises(Exception, match="DateId"):
        revenue.order_revenue_daily(spark, h, dt.date(2013, 12, 15), wh, calendar=calendar)
    assert mart_rows(spark, wh) == [(20120229, D("221.0001"))]


def test_monthly_with_calendar_drops_orders_on_days_outside_it(spark, wh):
    from salesmart.plans.calendar import date_dimension
    calendar = date_dimension(spark, dt.date(2012, 2, 1), dt.date(2012, 2, 29))  # leaves out 29 February
    rows = monthly(spark, wh, dt.date(2012, 3, 31), calendar=calendar).collect()
    assert sorted((r.ProductId, r.AmountOrdered) for r in rows) == [(10, 2)]


def test_backfills_with_calendar(spark, wh):
    from salesmart.plans.calendar import date_dimension
    h = fixtures.headers(spark)
    full = date_dimension(spark, dt.date(2012, 1, 1), dt.date(2014, 1, 1))
    revenue.order_revenue_backfill(spark, h, dt.date(2012, 1, 1), dt.date(2014, 1, 1), wh.daily_fact, calendar=full)
    assert len(mart_rows(spark, wh)) == 5
    short = date_dimension(spark, dt.date(2012, 1, 1), dt.date(2013, 1, 1))
    with pytest.raises(Exception, match="DateId"):
        revenue.order_revenue_backfill(spark, h, dt.date(2012, 1, 1), dt.date(2014, 1, 1), wh.daily_fact + "2",
                                       calendar=short)
    products_plan.top_products_backfill(spark, h, fixtures.details(spark), fixtures.products(spark),
                                        dt.date(2012, 1, 1), dt.date(2014, 1, 1), wh.monthly_fact, calendar=short)
    rows = read_or_empty(spark, wh.monthly_fact, schemas.MONTHLY_FACT).collect()
    assert sorted({(r.Year, r.Month) for r in rows}) == [(2012, 2), (2012, 3), (2012, 12)]


def test_product_backfill_clears_months_left_without_lines(spark, wh):
    h, d, p = fixtures.headers(spark), fixtures.details(spark), fixtures.products(spark)
    products_plan.top_products_backfill(spark, h, d, p, dt.date(2012, 1, 1), dt.date(2014, 1, 1), wh.monthly_fact)
    months = {(r.Year, r.Month) for r in read_or_empty(spark, wh.monthly_fact, schemas.MONTHLY_FACT).collect()}
    assert (2012, 12) in months
    products_plan.top_products_backfill(spark, h.where("SalesOrderID <> 5"), d, p,
                                        dt.date(2012, 12, 1), dt.date(2013, 1, 1), wh.monthly_fact)
    after = {(r.Year, r.Month) for r in read_or_empty(spark, wh.monthly_fact, schemas.MONTHLY_FACT).collect()}
    assert after == months - {(2012, 12)}
