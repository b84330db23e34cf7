"""Building blocks: ids, checks, conformance, log text, run-date map."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salesmart.functions import messages as msg
from salesmart.operators import sizing
from salesmart.operators.ids import assign_ids, unique_ids
from salesmart.operators.lines import join_order_lines
from salesmart.operators.quality import (
    DataQualityError,
    check_before_load,
    conform_to_schema,
    primary_key_violations,
)
from salesmart.plans.audit import etl_run_summary
from salesmart.plans.replay import run_date_map
from salesmart.plans.reports import orphan_order_lines
from salesmart import schemas


def test_assign_ids_matches_a_brute_force_rank(spark):
    rows = [(y, m, p) for y in (2012, 2013) for m in range(1, 13) for p in range(1, 40) if (y + m + p) % 5]
    df = spark.createDataFrame(rows, "Year int, Month int, ProductId bigint").repartition(7)
    got = sorted((r.Id, r.Year, r.Month, r.ProductId) for r in
                 assign_ids(df, ["Year", "Month", "ProductId"], start=1000, partitions=5).collect())
    want = [(1000 + i + 1, *t) for i, t in enumerate(sorted(rows))]
    assert got == want


def test_assign_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "k int")
    assert assign_ids(df, ["k"], start=3).count() == 0


def test_check_before_load_names_each_breach(spark):
    df = spark.createDataFrame([(1, None, "x" * 60), (1, "a", "b")], "k int, v string, name string")
    with pytest.raises(DataQualityError) as err:
        check_before_load(df, "t", ["v"], key="k", widths={"name": 50})
    text = str(err.value)
    assert "v has 1 null" in text and "over its width" in text and "duplicate" in text


def test_primary_key_violations_count_exact_repeats(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k bigint")
    rows = {(r.KeyValue, r.Occurrences) for r in primary_key_violations({"t": (df, "k")}).collect()}
    assert rows == {("1", 2), (None, 2)}


def test_conform_to_schema_refuses_values_that_do_not_fit(spark):
    ok = spark.createDataFrame([(1, 2, 3, D("1.5"))], "SalesOrderDetailID bigint, ProductID bigint, "
                                                       "OrderQty bigint, LineTotal decimal(38,6)")
    out = conform_to_schema(ok, schemas.MONTHLY_EXTRACT, {"Id": "SalesOrderDetailID", "ProductId": "ProductID"})
    assert out.dtypes == [(f.name, f.dataType.simpleString()) for f in schemas.MONTHLY_EXTRACT.fields]
    bad = ok.withColumn("OrderQty", F.lit(2 ** 40))
    with pytest.raises(Exception, match="does not fit"):
        conform_to_schema(bad, schemas.MONTHLY_EXTRACT, {"Id": "SalesOrderDetailID"}).collect()


@pytest.mark.parametrize("log_type, message, expected", [
    ("S", "ok", "Success! ok"),
    ("s", "ok", "Success! ok"),
    ("X", "ok", "Event Type Not Known! Message: ok"),
    (None, "ok", "Event Type Not Known! Message: ok"),
    ("I", None, None),
    ("E", "e" * 5000, "Error! " + "e" * 3993),
])
def test_prefixed_message(spark, log_type, message, expected):
    df = spark.createDataFrame([(log_type, message)], "t string, m string")
    assert df.select(msg.prefixed_message(F.col("t"), F.col("m"))).first()[0] == expected


def test_error_text_prints_missing_parts_as_nothing():
    assert msg.error_text(50000, 16, 1, None, None, "Process failed") == (
        "Error Number: 50000. Error Severity: 16. Error State: 1. Error Procedure: . "
        "Error Line: . Error Message: Process failed.")


def test_run_date_map_leap_day_and_size(spark):
    rows = {r.Date: (r.Id, r.ReplacementDate) for r in run_date_map(spark).collect()}
    assert len(rows) == 731
    assert rows[dt.date(2020, 2, 29)] == (60, dt.date(2012, 2, 29))
    assert rows[dt.date(2021, 12, 31)] == (731, dt.date(2013, 12, 31))


def test_run_summary_outcomes(spark):
    # Made-up audit events for three runs.
    t = dt.datetime(2013, 1, 1)
    events = spark.createDataFrame([
        ("A", "s1", "p", "u", "I", "x", t), ("A", "s1", "p", "u", "s", "y", t),
        ("A", "s1", "p", "u", "s", "y", t),
        ("B", "s1", None, "u", "I", "x", t), ("B", "s1", "q", "u", "e", "z", t), ("B", "s1", "q", "u", "w", "z", t),
        ("C", "s1", None, "u", None, "x", t),
    ], "RunId string, ServerName string, ProcessName string, ExecutingUser string, LogType string, "
       "Message string, EventTime timestamp_ntz")
    got = {r.RunId: (r.ProcessName, r.Events, r.Warnings, r.Outcome) for r in etl_run_summary(events).collect()}
    assert got == {"A": ("p", 2, 0, "succeeded"), "B": ("q", 3, 1, "failed"), "C": (None, 1, 0, "incomplete")}


def test_unique_ids_are_unique_and_after_start(spark):
    df = spark.range(0, 5000, numPartitions=9).repartition(7)
    ids = [r.Id for r in unique_ids(df, start=41).collect()]
    assert len(set(ids)) == 5000 and min(ids) > 41


@pytest.mark.parametrize("log_type, message", [("S", "ok"), ("w", "x"), (None, "y"), ("Q", "e" * 5000), ("I", None)])
def test_driver_side_prefix_matches_the_column_rule(spark, log_type, message):
    df = spark.createDataFrame([(log_type, message)], "t string, m string")
    assert df.select(msg.prefixed_message(F.col("t"), F.col("m"))).first()[0] == msg.prefixed_text(log_type, message)


def test_width_checks_count_code_points_not_bytes(spark):
    from salesmart.operators.quality import type_limit_violations
    # Made-up names: accented letters and an emoji take several bytes each.
    names = ["é" * 50, "é" * 51, "\U0001F600" * 50, "\U0001F600" * 51, "a" * 50, None]
    df = spark.createDataFrame([(n,) for n in names], "Name string")
    row = type_limit_violations({"products": (df, {"Name": 50})}).first()
    assert row.Violations == sum(1 for n in names if n is not None and len(n) > 50) == 2
    cut = df.select(msg.cut(F.col("Name"))).collect()
    assert [r[0] for r in cut] == [None if n is None else n[:50] for n in names]


def test_conform_refuses_decimals_that_would_round(spark):
    rows = spark.createDataFrame([(1, 2, 3, D("1.1234567"))], "SalesOrderDetailID bigint, ProductID bigint, "
                                                             "OrderQty int, LineTotal decimal(20,7)")
    with pytest.raises(Exception, match="does not fit LineTotal"):
        conform_to_schema(rows, schemas.MONTHLY_EXTRACT, {"Id": "SalesOrderDetailID", "ProductId": "ProductID"}).collect()
    exact = rows.withColumn("LineTotal", F.lit(D("1.1234560")).cast("decimal(20,7)"))
    out = conform_to_schema(exact, schemas.MONTHLY_EXTRACT, {"Id": "SalesOrderDetailID", "ProductId": "ProductID"})
    assert out.first().LineTotal == D("1.123456")


def test_error_text_of_a_spark_exception(spark):
    from salesmart.plans.audit import exception_text
    with pytest.raises(Exception) as err:
        spark.range(1).select("no_such_column").collect()
    text = exception_text(err.value, "uspOrderRevenueDaily")
    assert text.startswith("Error Number: UNRESOLVED_COLUMN")
    assert ". Error Procedure: uspOrderRevenueDaily. Error Line: . Error Message: " in text and text.endswith(".")


def test_error_text_of_an_own_error():
    from salesmart.operators.quality import DataQualityError
    from salesmart.plans.audit import exception_text
    text = exception_text(DataQualityError("load refused: x has 1 null value(s)"), "p")
    assert text == ("Error Number: 50000. Error Severity: 16. Error State: 1. Error Procedure: p. "
                    "Error Line: . Error Message: load refused: x has 1 null value(s).")


def orders_with_lines(spark, orders=2000, each=3):
    """Orders and their lines, with ids in a row."""
    headers = spark.range(orders).select(F.col("id").alias("SalesOrderID"), F.lit("2013-03-01").cast("timestamp_ntz").alias("OrderDate"))
    details = spark.range(orders * each).select(
        F.col("id").alias("SalesOrderDetailID"), (F.col("id") % orders).alias("SalesOrderID"), F.lit(1).alias("ProductID"),
        F.lit(1).alias("OrderQty"), F.lit(1).alias("LineTotal"))
    return headers, details


def rows_by_task(df):
    return [row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()]


def test_joined_lines_are_dealt_out_by_number(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 200)
    sizes = rows_by_task(join_order_lines(*orders_with_lines(spark)))
    assert sum(sizes) == 6000 and max(sizes) <= 400


def test_orphan_lines_are_dealt_out_by_number(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 200)
    headers, details = orders_with_lines(spark)
    products = spark.createDataFrame([(2, "other")], "ProductID long, Name string")
    sizes = rows_by_task(orphan_order_lines(headers, details, F.broadcast(products)))
    assert sum(sizes) == 6000 and max(sizes) <= 400
