"""The revenue stream, the revenue merge and the audit-log writer."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal as D

from salesmart import schemas
from salesmart.plans.audit import log_etl_events
from salesmart.plans.revenue import load_daily_facts, merge_new_orders, read_daily_mart
from salesmart.operators.orders import revenue_by_day
from salesmart.sinks.tables import read_or_empty

import fixtures

HEADER_DDL = ("SalesOrderID bigint, OrderDate timestamp_ntz, SubTotal decimal(19,4), "
              "TaxAmt decimal(19,4), Freight decimal(19,4)")


def scratch(spark, name):
    return f"{spark.conf.get('spark.checkpoint.dir')}/{name}-{uuid.uuid4().hex}"


def mart(spark, path):
    return sorted((r.DateId, r.TotalRevenue) for r in read_daily_mart(spark, path).collect())


STREAM_DDL = HEADER_DDL + ", ModifiedDate timestamp_ntz"


def arrived(rows, when):
    return [r + (when,) for r in rows]


def test_merge_rewrites_only_touched_days(spark):
    path = scratch(spark, "merge")
    all_rows = fixtures.headers(spark)
    first = all_rows.where("SalesOrderID < 4")
    load_daily_facts(spark, revenue_by_day(first).select("DateId", "TotalRevenue"), path)
    before = {r.DateId: r.Id for r in read_daily_mart(spark, path).collect()}
    new = all_rows.where("SalesOrderID >= 3")  # order 3 arrives again, as a repeat
    merge_new_orders(spark, path, new, all_rows)
    after = {r.DateId: (r.Id, r.TotalRevenue) for r in read_daily_mart(spark, path).collect()}
    assert after[20120228][0] == before[20120228]
    assert after[20120229][1] == D("221.0001")
    assert sorted(after) == [20120228, 20120229, 20120301, 20121215, 20131215]


def test_log_writer_prefixes_dedups_rejects_and_numbers(spark):
    path = scratch(spark, "log")
    # Made-up logger calls: a repeat delivery, a null message, a long server name.
    t = dt.datetime(2013, 1, 1, 3, 0)
    rows = [
        ("R1", "srv", "p", "u ", "I", "Starting extract step.", t),
        ("R1", "srv", "p", "u ", "I", "Starting extract step.", t),
        ("R1", "s" * 60, "p", "u ", "s", "done", t + dt.timedelta(seconds=1)),
        ("R2", "srv", "p", "u", "X", "odd", t),
        ("R2", "srv", "p", "u", "E", None, t),
    ]
    events = spark.createDataFrame(rows, "RunId string, ServerName string, ProcessName string, "
                                         "ExecutingUser string, LogType string, Message string, EventTime timestamp_ntz")
    stats = log_etl_events(events, path, order_by=("EventTime", "RunId", "LogType"))
    assert stats == {"written": 3, "rejected": 1}
    log = read_or_empty(spark, path, schemas.ETL_LOG).orderBy("Id").collect()
    assert [r.Id for r in log] == [1, 2, 3]
    assert [r.Message for r in log] == ["Information! Starting extract step.",
                                        "Event Type Not Known! Message: odd", "Success! done"]
    assert log[2].ServerName == "s" * 50 and log[0].ExecutingUser == "u "
    log_etl_events(events, path, order_by=("EventTime", "RunId", "LogType"))
    assert sorted(r.Id for r in read_or_empty(spark, path, schemas.ETL_LOG).collect()) == [1, 2, 3, 4, 5, 6]
