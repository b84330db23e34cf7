"""Conditional column updates and load stamps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.orders import ts_literal


def update_where(df: DataFrame, condition: Column | None, assignments: Mapping[str, object]) -> DataFrame:
    """Set columns on the rows matching ``condition`` (all rows when None).

    One projection over the frame: every assigned column becomes
    ``CASE WHEN condition THEN value ELSE column END``, keeping its type.
    """
    types = dict(df.dtypes)
    updates = {}
    for name, value in assignments.items():
        new = value if isinstance(value, Column) else F.lit(value)
        new = new.cast(types[name])
        updates[name] = new if condition is None else F.when(condition, new).otherwise(F.col(name))
    return df.withColumns(updates)


def load_time(now: dt.datetime | None = None) -> Column:
    """The load timestamp: ``now`` when given, else the query's local time.

    ``localtimestamp()`` is folded to one constant per query, so every row of
    a write carries the same value.
    """
    if now is not None:
        return ts_literal(now)
    return F.localtimestamp().cast("timestamp_ntz")


def stamp_insert_date(df: DataFrame, now: dt.datetime | None = None,
                      column: str = "InsertDate") -> DataFrame:
    """Stamp every row with the load time, replacing any earlier stamp."""
    return df.withColumn(column, load_time(now))
