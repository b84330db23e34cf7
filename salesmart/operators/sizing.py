"""Sizing by counted rows: what is broadcast, and how many rows a task gets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default row bound for broadcasting a key set of narrow rows (an id and a
# timestamp, about 16 bytes each): 2 million rows is about 32 MB per executor.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when a count shows at most ``max_rows`` rows, else ``df``.

    For key sets of narrow rows. The count is one partial sum a task. Beyond the bound the caller's join falls back to a
    shuffle join planned by Spark.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


# Rows that one task sorts and hashes at a time: some 100 MB of order lines.
TASK_ROWS = 250_000


def tasks_for(rows: int, task_rows: int, spark: SparkSession) -> int:
    """How many tasks take ``rows`` rows at up to ``task_rows`` each, and use the session's cores."""
    return max(-(-rows // task_rows), spark.sparkContext.defaultParallelism)


def dealt_by(key: str, *frames: DataFrame) -> tuple[DataFrame, ...]:
    """``frames`` dealt out by ``key``, about ``TASK_ROWS`` of their rows to a task, for a join on it.

    Adaptive execution sizes tasks by compressed bytes. Ids and amounts shrink
    so well that one of its tasks can get millions of rows, and needs memory
    for all of them. Up to ``TASK_ROWS`` rows in all are left to it. For keys
    without hot values: a key's rows stay together.
    """
    rows = sum(df.count() for df in frames)
    if rows <= TASK_ROWS:
        return frames
    tasks = tasks_for(rows, TASK_ROWS, frames[0].sparkSession)
    return tuple(df.repartition(tasks, key) for df in frames)
