"""Plan shape: no Python in the data path, no cartesian products, pushed filters."""

from __future__ import annotations

import contextlib
import io

import pytest

from salesmart import runs
from salesmart.expected_sql import names

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", names())
def test_no_python_or_cartesian_operators(spark, data_dir, name):
    plan = plan_of(getattr(runs, name)(spark, f"{data_dir}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_period_filter_reaches_the_scan(spark, data_dir):
    plan = plan_of(runs.orders_for_day(spark, f"{data_dir}/sf0.001"))
    assert "GreaterThanOrEqual(OrderDate,2013-12-02T00:00), LessThan(OrderDate,2013-12-03T00:00)" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = plan_of(runs.revenue_total(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<SalesOrderID:bigint,OrderDate:timestamp_ntz,SubTotal:decimal(19,4)," \
           "TaxAmt:decimal(19,4),Freight:decimal(19,4)>" in plan


def test_cube_copies_no_customers_per_subtotal(spark, data_dir):
    copied = [part for part in plan_of(runs.sales_cube(spark, f"{data_dir}/sf0.001")).split("\n\n") if ") Expand" in part]
    assert copied and not any("CustomerID" in part for part in copied)
