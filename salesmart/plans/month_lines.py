"""Counted order lines kept partitioned by their order's month.

Order lines carry no order date, so a one-month product job has to read
every line to find the month's. This table keeps each counted line (its
order exists, each line once) under the Year and Month of its order, so a
month is one partition. It is maintained from what has arrived since the
last refresh (lines and orders by ModifiedDate): new lines are matched to
their orders and appended to their months, so a refresh costs what arrived,
never a rewrite of a month; a line whose order has not arrived yet waits in
a holding table and is matched again on every refresh. Repeated deliveries
are exact copies, so readers drop repeats when they read a month (one
month's lines, keyed on line ids), and rerunning a refresh is harmless.
Unknown products are kept (the product join happens in the product job).

Layout under ``path``: the month partitions (``Year=/Month=``) and the
holding table in ``_pending`` (skipped by readers of the month table).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.orders import ts_literal
from salesmart.operators.lines import line_rows
from salesmart.session import checkpointed
from salesmart.sinks.tables import read_or_empty, stage_append, table_overwrite

MONTH_LINES = T.StructType([
    T.StructField("SalesOrderDetailID", T.LongType()),
    T.StructField("SalesOrderID", T.LongType()),
    T.StructField("ProductID", T.LongType()),
    T.StructField("OrderQty", T.IntegerType()),
    T.StructField("LineTotal", T.DecimalType(38, 6)),
    T.StructField("Year", T.IntegerType()),
    T.StructField("Month", T.IntegerType()),
])
PENDING = T.StructType([f for f in MONTH_LINES.fields if f.name not in ("Year", "Month")])
PENDING_DIR = "_pending"


def _arrived(df: DataFrame, since: dt.datetime | None) -> DataFrame:
    return df if since is None else df.where(F.col("ModifiedDate") >= ts_literal(since))


def refresh_month_lines(spark: SparkSession, headers: DataFrame, details: DataFrame, path: str,
                        since: dt.datetime | None = None) -> dict[str, int]:
    """Add lines that arrived at or after ``since`` to the table.

    ``since`` None (re)builds the table from every line, replacing it.
    ``headers`` and ``details`` are the raw tables (with ModifiedDate).
    Candidates are the newly arrived lines and the held ones (lines of newly
    arrived orders that came earlier are among the held ones). They are
    matched to orders (only order ids and dates are read), matched lines are
    appended under their order's month, and the unmatched ones replace the
    holding table in one step, so a refresh that breaks off loses none. Returns the matched and held line counts.
    """
    pending = f"{path}/{PENDING_DIR}"
    new_lines = line_rows(_arrived(details, since))
    candidates = new_lines
    if since is not None:
        candidates = candidates.unionByName(read_or_empty(spark, pending, PENDING))
    candidates = candidates.dropDuplicates(["SalesOrderID", "SalesOrderDetailID"])
    if since is not None:
        # Only headers in the candidates' id range are read.
        candidates = checkpointed(candidates)
        ids = candidates.agg(F.min("SalesOrderID"), F.max("SalesOrderID")).first()
        headers = headers.where(F.col("SalesOrderID").between(*ids) if ids[0] is not None else F.lit(False))
    orders = (headers.where(F.col("OrderDate").isNotNull())
              .select(F.col("SalesOrderID").cast("bigint"), F.year("OrderDate").alias("Year"),
                      F.month("OrderDate").alias("Month"))
              .dropDuplicates(["SalesOrderID"]))
    placed = checkpointed(candidates.join(orders, "SalesOrderID", "left"))
    matched = placed.where(F.col("Year").isNotNull()).select(*[f.name for f in MONTH_LINES.fields])
    held = placed.where(F.col("Year").isNull()).select(*[f.name for f in PENDING.fields])
    if since is None:
        table_overwrite(matched.repartitionByRange("Year", "Month", "SalesOrderID"), path, ["Year", "Month"])
    else:
        stage_append(matched.repartitionByRange("Year", "Month", "SalesOrderID"), path, ["Year", "Month"])
    # Last, so that a refresh that breaks off before it matches these lines again.
    table_overwrite(held, pending)
    return {"matched": matched.count(), "held": held.count()}


def read_month(spark: SparkSession, path: str, year: int, month: int) -> DataFrame:
    """The counted lines of one month, each once: a partition-pruned read."""
    rows = read_or_empty(spark, path, MONTH_LINES).where((F.col("Year") == year) & (F.col("Month") == month))
    return rows.dropDuplicates(["SalesOrderID", "SalesOrderDetailID"])


def read_month_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every month's counted lines, each once."""
    return read_or_empty(spark, path, MONTH_LINES).dropDuplicates(["SalesOrderID", "SalesOrderDetailID"])
