"""Daily order revenue: the daily load, the backfill, replay and merges.

Revenue of a day = the sum over that day's orders (each counted once) of
TotalDue = SubTotal + TaxAmt + Freight, or 0 when a part is missing. An order
falls on day D when D <= OrderDate < D + 1; Status is not filtered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import schemas
from salesmart.functions import messages as msg
from salesmart.functions.calendar import date_key
from salesmart.functions.orders import order_day, total_due, ts_literal
from salesmart.operators.orders import (
    distinct_orders,
    lookup_date_id,
    order_amounts,
    orders_for_day,
    revenue_by_day,
    to_date_value,
)
from salesmart.operators.quality import check_rows
from salesmart.operators.sizing import broadcast_if_small
from salesmart.operators.update import load_time
from salesmart.plans.audit import AuditTrail
from salesmart.session import checkpointed
from salesmart.sinks.tables import read_or_empty, replace_keys, stage_append, staged
from salesmart.sinks.versions import reserve_ids
from salesmart.sources.tables import literal_rows
from salesmart.warehouse import Warehouse


class UnmappedRunDay(LookupError):
    """The run-date map has no replacement day for a run day."""


def _day_key(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def load_daily_facts(spark: SparkSession, rows: DataFrame, mart_path: str, mode: str = "replace",
                     now: dt.datetime | None = None, replace_range: tuple[int, int] | None = None) -> int:
    """Check and load (DateId, TotalRevenue) rows into the daily mart; return the rows loaded.

    Nulls and duplicate days are checked before anything is written. New rows
    get ids of their own, in DateId order. There is one row per day whatever
    the order volume, so they are numbered on the driver, and the mart is one
    small file that each load writes anew: readers see all of a load or
    nothing of it. ``replace`` takes the place of the days in ``rows`` and,
    with ``replace_range`` = (first, end) DateIds, of every day of that range.
    ``append`` adds rows, so a rerun duplicates its days.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"unknown load mode {mode!r}")
    found = sorted(rows.select("DateId", "TotalRevenue").collect(), key=lambda r: (r["DateId"] is None, r["DateId"]))
    check_rows(found, "sales.order_revenue_daily", ["DateId", "TotalRevenue"],
               key="DateId" if mode == "replace" else None)
    if not found and replace_range is None:
        return 0
    start = reserve_ids(spark, mart_path, len(found)) if found else 0
    schema = T.StructType(schemas.DAILY_FACT.fields[:3])
    new = literal_rows(spark, [(start + i, *r) for i, r in enumerate(found, 1)], schema).withColumn(
        "InsertDate", load_time(now))
    if mode == "append":
        stage_append(new, mart_path)
        return len(found)
    replaced = F.col("DateId").isin([r["DateId"] for r in found])
    if replace_range is not None:
        replaced |= (F.col("DateId") >= replace_range[0]) & (F.col("DateId") < replace_range[1])
    replace_keys(new, mart_path, schemas.DAILY_FACT, replaced)
    return len(found)


def order_revenue_daily(spark: SparkSession, headers: DataFrame, day, warehouse: Warehouse,
                        mode: str = "replace", on_empty: str = "error", now: dt.datetime | None = None,
                        trail: AuditTrail | None = None, calendar: DataFrame | None = None) -> dict[str, int]:
    """Load one day's revenue into the daily mart through staging, with an audit trail.

    Extract: the day's orders replace the extract staging table. Transform:
    their TotalDue sum replaces the transform staging table with one row.
    Load: checked, then the day's mart row is replaced (``mode='replace'``)
    or appended (``'append'``, the as-written behaviour). A day without orders
    fails in the transform, because its revenue is null (``on_empty='error'``),
    or loads nothing (``'skip'``). With ``calendar``, the DateId is looked up
    in the calendar dimension, so a day missing from it fails the load like a
    day without orders; without it, DateId is the day's yyyyMMdd number. Five
    information events and one success
    event are logged under one run id; a failure logs one error event, leaves
    the mart unchanged and is raised again. Returns the step row counts.
    """
    day = to_date_value(day)
    trail = trail or AuditTrail(spark, warehouse.etl_log, msg.DAILY_PROCESS)

    def steps(t: AuditTrail) -> dict[str, int]:
        counts: dict[str, int] = {}
        t.info(msg.step_start_message("extract"))
        extract = orders_for_day(headers, day).select(
            "Id", "OrderDate", "SubTotal", "TaxAmt", "Freight",
            total_due(F.col("SubTotal"), F.col("TaxAmt"), F.col("Freight")).alias("TotalDue"),
            load_time(now).alias("InsertDate"),
        )
        orders, counts["extract"] = staged(extract, warehouse.daily_extract, schemas.DAILY_EXTRACT)
        t.info(f"Finished extract step. {counts['extract']} rows moved into extract table.")
        if counts["extract"] == 0 and on_empty == "skip":
            t.warning(f"No orders on {day.isoformat()}; nothing loaded.")
            return counts

        t.info(msg.step_start_message("transform"))
        if calendar is None:
            date_id = _day_key(day)
        else:
            # A scalar lookup of the day's key; None when the calendar lacks the day.
            date_id = (calendar.where(F.col("Date") == F.lit(day.isoformat()).cast("date"))
                       .agg(F.min("DateID")).first()[0])
        total = orders.agg(F.sum("TotalDue").cast("decimal(19,4)").alias("TotalRevenue")).first()["TotalRevenue"]
        day_row = literal_rows(spark, [(1, date_id, total)], T.StructType(schemas.DAILY_FACT.fields[:3])).withColumn(
            "InsertDate", load_time(now))
        # One row by construction: check it on the driver.
        check_rows([{"Id": 1, "DateId": date_id, "TotalRevenue": total}], "stg_transform.order_revenue_daily",
                   ["Id", "DateId", "TotalRevenue"])
        totals, counts["transform"] = staged(day_row, warehouse.daily_transform, schemas.DAILY_FACT)
        t.info(f"Finished transform step. {counts['transform']} rows moved into transform table.")

        t.info(msg.step_start_message("load"))
        counts["load"] = load_daily_facts(spark, totals, warehouse.daily_fact, mode, now)
        t.success(f"Finished load step. {counts['load']} rows moved into load table.")
        return counts

    return trail.run(steps)


def revenue_day_for_run(run_dates: DataFrame, run_day) -> dt.date:
    """The day a scheduled run processes: the smallest replacement day mapped
    to ``run_day``. Raises ``UnmappedRunDay`` when there is none."""
    run_day = to_date_value(run_day)
    value = (run_dates.where(F.col("Date") == F.lit(run_day.isoformat()).cast("date"))
             .agg(F.min("ReplacementDate")).first()[0])
    if value is None:
        raise UnmappedRunDay(f"run day {run_day.isoformat()} has no replacement date in the run-date map")
    return value


def order_revenue_daily_job(spark: SparkSession, headers: DataFrame, run_dates: DataFrame, run_day: object | None,
                            warehouse: Warehouse, **kwargs) -> dict[str, int]:
    """The scheduled step: map the run day through the run-date map, then run
    the daily load for that day. ``run_day`` None means today. An unmapped run
    day fails before any write."""
    day = revenue_day_for_run(run_dates, run_day or dt.date.today())
    return order_revenue_daily(spark, headers, day, warehouse, **kwargs)


def order_revenue_backfill(spark: SparkSession, headers: DataFrame, start, end, mart_path: str,
                           now: dt.datetime | None = None, calendar: DataFrame | None = None) -> int:
    """Daily revenue for every day in ``[start, end)`` in one pass, loaded.

    Each day with orders replaces its mart row, and days in range that have no
    orders are left without one, all in one step: after an interrupted run
    readers still see the mart as it was before. With ``calendar``, DateIds come from the calendar
    dimension (one row per day, broadcast) and a day missing from it fails
    the load before anything is written. Returns the number of days loaded.
    """
    start, end = to_date_value(start), to_date_value(end)
    daily = revenue_by_day(headers, start, end)
    if calendar is None:
        rows = daily.select("DateId", "TotalRevenue")
    else:
        rows = lookup_date_id(daily.select(F.col("Day").alias("Date"), "TotalRevenue"), calendar).select(
            "DateId", "TotalRevenue")
    return load_daily_facts(spark, rows, mart_path, "replace", now,
                            replace_range=(_day_key(start), _day_key(end)))


def read_daily_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    """The daily mart's rows: Id, DateId, TotalRevenue, InsertDate."""
    return read_or_empty(spark, mart_path, schemas.DAILY_FACT).select(
        *[f.name for f in schemas.DAILY_FACT.fields])


def first_match(df: DataFrame, key: str, value: str) -> DataFrame:
    """Resolve a non-unique lookup to one deterministic value per key: the smallest."""
    return df.groupBy(key).agg(F.min(value).alias(value))


def replay_revenue(headers: DataFrame, run_dates: DataFrame) -> DataFrame:
    """The revenue the scheduled job would load on each run day of the map.

    Each run day takes its smallest replacement day. Only orders on
    replacement days are read: the day range is pushed into the header scan
    and the map's days (one row per day, checked by count) filter the orders
    before the repeat removal.
    """
    mapping = first_match(run_dates, "Date", "ReplacementDate")
    days = mapping.select(F.col("ReplacementDate").alias("Day")).distinct()
    span = days.agg(F.min("Day"), F.max("Day")).first()
    if span[0] is None:
        return mapping.select("Date", "ReplacementDate",
                              F.lit(None).cast("bigint").alias("DateId"),
                              F.lit(None).cast("decimal(19,4)").alias("TotalRevenue")).limit(0)
    rows = headers.where(
        (F.col("OrderDate") >= ts_literal(span[0]))
        & (F.col("OrderDate") < ts_literal(span[1] + dt.timedelta(days=1)))
    )
    amounts = order_amounts(rows).join(broadcast_if_small(days), "Day", "left_semi")
    revenue = distinct_orders(amounts).groupBy("Day").agg(
        F.sum("TotalDue").cast("decimal(19,4)").alias("TotalRevenue"))
    return mapping.join(revenue, mapping["ReplacementDate"] == revenue["Day"], "inner").select(
        "Date", "ReplacementDate",
        date_key(F.col("ReplacementDate")).cast("bigint").alias("DateId"),
        "TotalRevenue",
    )


def merge_new_orders(spark: SparkSession, mart_path: str, new_headers: DataFrame,
                     all_headers: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Merge newly arrived order records into the daily mart.

    Every day touched by a new record is recomputed from all records (orders
    counted once, so a repeat delivered again adds nothing) and replaces its
    mart row; other days keep theirs. Returns the number of days rewritten.
    """
    touched = checkpointed(new_headers.where(F.col("OrderDate").isNotNull())
                           .select(order_day(F.col("OrderDate")).alias("Day")).distinct())
    span = touched.agg(F.min("Day"), F.max("Day")).first()
    if span[0] is None:
        return 0
    # One row per touched day: bounded by the days of the calendar, checked by count.
    touched = broadcast_if_small(touched)
    # The touched days' span reaches the header scan; the semi-join keeps the exact days.
    recent = all_headers.where(
        (F.col("OrderDate") >= ts_literal(span[0])) & (F.col("OrderDate") < ts_literal(span[1] + dt.timedelta(days=1))))
    amounts = order_amounts(recent).join(touched, "Day", "left_semi")
    revenue = distinct_orders(amounts).groupBy("Day").agg(
        F.sum("TotalDue").cast("decimal(19,4)").alias("TotalRevenue"))
    rows = revenue.select(date_key(F.col("Day")).cast("bigint").alias("DateId"), "TotalRevenue")
    return load_daily_facts(spark, rows, mart_path, "replace", now)
