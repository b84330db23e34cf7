"""Tables that switch from version to version: stopped, repeated and simultaneous loads."""

from __future__ import annotations

import datetime as dt
import os
import signal
import subprocess
import sys
import time
import uuid
from decimal import Decimal as D
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salesmart import runs, schemas
from salesmart.plans import audit
from salesmart.plans.releases import publish_release, read_release, release_changes, releases
from salesmart.plans.revenue import load_daily_facts, read_daily_mart
from salesmart.sinks.tables import table_overwrite

import fixtures

ROOT = str(Path(__file__).resolve().parents[1])

# Loads 200 days again and again, each time with one new revenue for all of them.
ENDLESS_LOADS = """
import itertools, sys
from decimal import Decimal
from pyspark.sql import functions as F
from salesmart.plans.revenue import load_daily_facts
from salesmart.session import build_session
spark = build_session("local[2]", conf={"spark.sql.shuffle.partitions": "2"})
for turn in itertools.count(1):
    days = spark.range(20120001, 20120201).select(F.col("id").alias("DateId"), F.lit(Decimal(turn)).alias("TotalRevenue"))
    load_daily_facts(spark, days, sys.argv[1])
"""


def scratch(spark, name):
    return f"{spark.conf.get('spark.checkpoint.dir')}/{name}-{uuid.uuid4().hex}"


def test_loads_at_the_same_time_leave_what_single_loads_leave(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = runs.concurrent_warehouse_loads(spark, folder).collect()
    days = {r.Period: r.TotalRevenue for r in rows if r.ProductId is None}
    assert days == {r.DateId: r.TotalRevenue for r in runs.order_revenue_backfill(spark, folder).where(
        "DateId between 20131201 and 20131207").collect()}
    months = sorted((r.Period, r.ProductId, r.TotalRevenue) for r in rows if r.ProductId is not None)
    assert months == sorted((100 * r.Year + r.Month, r.ProductId, r.TotalRevenue) for r in runs.top_products_backfill(
        spark, folder).where("Year = 2013 and Month >= 10").collect())
    for process in {r.ProcessName for r in rows}:
        ids = [r.Id for r in rows if r.ProcessName == process]
        assert len(ids) == len(set(ids))


def test_the_first_error_reaches_the_caller_when_the_log_fails_too(spark, monkeypatch):
    def full(*args):
        raise OSError("disk full")

    def steps(trail):
        trail.info("Starting.")
        raise ValueError("the job's own error")

    monkeypatch.setattr(audit, "log_append", full)
    with pytest.raises(ValueError, match="own error") as failed:
        audit.AuditTrail(spark, scratch(spark, "log"), "p").run(steps)
    assert "disk full" in failed.value.__notes__[0]


def test_releases_switch_both_marts_at_once(spark):
    stamp = lambda df, day: df.withColumn("ModifiedDate", F.lit(day).cast("timestamp_ntz"))
    headers = stamp(fixtures.headers(spark).where("SalesOrderID < 3"), "2012-03-01").unionByName(
        stamp(fixtures.headers(spark).where("SalesOrderID >= 3"), "2013-01-05"))
    details, products = stamp(fixtures.details(spark), "2012-03-01"), fixtures.products(spark)
    path, closes = scratch(spark, "releases"), [dt.date(2012, 4, 1), dt.date(2014, 1, 1)]
    publish_release(spark, headers, details, products, closes[0], path)
    broken = details.withColumn("OrderQty", F.when(F.col("SalesOrderDetailID") == 107, F.raise_error(F.lit("no power")).cast(
        "int")).otherwise(F.col("OrderQty")))
    with pytest.raises(Exception, match="no power"):
        publish_release(spark, headers, broken, products, closes[1], path)
    assert list(releases(spark, path)) == closes[:1]
    assert {r.DateId for r in read_release(spark, path)[0].collect()} == {20120228, 20120229}
    publish_release(spark, headers, details, products, closes[1], path)
    rows = {(r.CloseDate, r.Year, r.Month): r for r in release_changes(spark, path).collect()}
    february = rows[closes[1], 2012, 2]
    assert (february.OrderRevenue, february.Change) == (D("331.5001"), D("0.0001"))
    assert rows[closes[1], 2012, 3].Change is None and rows[closes[1], 2012, 12].ProductRevenue == D("70")
    assert {month[1:] for month in rows if month[0] == closes[0]} == {(2012, 2)}


def test_a_forecast_beats_repeating_the_last_month_and_ignores_later_sales(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    sold = {(12 * r.Year + r.Month, r.ProductId): r.AmountOrdered or 0 for r in runs.top_products_backfill(spark, folder).collect()}
    forecast = {(12 * r.Year + r.Month, r.ProductId): r.ForecastQuantity
                for r in runs.product_demand_forecast(spark, folder).collect()}
    assert len(forecast) == 12 * runs.product_list(spark, folder).count() and min(forecast.values()) >= 0
    error = lambda guess: sum(abs(guess(month, product) - sold.get((month, product), 0)) for month, product in forecast)
    assert error(lambda m, p: forecast[m, p]) <= 0.9 * error(lambda m, p: sold.get((m - 1, p), 0))
    weights = runs.forecast.WEIGHTS
    for (month, product), value in forecast.items():
        by_hand = sum(w * sold.get((month - ago, product), 0) for ago, w in enumerate(weights, 1)) / sum(weights)
        assert value == pytest.approx(by_hand)
