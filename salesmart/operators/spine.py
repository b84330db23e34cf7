"""Generating runs of days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.orders import to_date_value


def date_spine(spark: SparkSession, start, end, column: str = "Date") -> DataFrame:
    """One row per day in ``[start, end)``; empty when ``end <= start``.

    Built on ``spark.range`` so the days are generated in parallel by id; no
    array of dates is ever held in a single row.
    """
    first = to_date_value(start)
    days = (to_date_value(end) - first).days
    return spark.range(max(days, 0)).select(
        F.date_add(F.lit(first.isoformat()).cast("date"), F.col("id").cast("int")).alias(column)
    )


def day_span(df: DataFrame, column: str = "Date") -> tuple[dt.date, dt.date] | None:
    """Smallest and largest date of a column, or None when it has no value."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]
