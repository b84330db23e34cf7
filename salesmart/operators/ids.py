"""Gap-free surrogate ids without a single-task window.

A global ``row_number()`` runs in one task and ``monotonically_increasing_id``
leaves gaps between partitions. Instead the rows are range-partitioned and
sorted by the ordering columns (Spark samples the boundaries, so a large
period is split across tasks), each row gets its position inside its
partition, and a per-partition offset - a running total over one small row
per partition - is added.

The input is checkpointed before the range partitioning: sampling the
boundaries runs the input's plan, and without the checkpoint an expensive
input (a join and aggregation over the source tables) would be computed
twice. The ordered rows are checkpointed too, so the count pass and the id
pass see the same partitions even if an executor is lost in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import checkpointed

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits

# Up to so many rows (some MB) are ranked in one task: sampling and two checkpoints would take longer.
ONE_TASK_ROWS = 100_000

# The ids that one load through unique_ids can take: 2**17 partitions of 2**33 rows.
UNIQUE_ID_SPAN = 2**50


def assign_ids(df: DataFrame, order_by: Sequence[str], start: int = 0,
               id_column: str = "Id", partitions: int | None = None, rows: int | None = None,
               is_stored: bool = False) -> DataFrame:
    """Add ``id_column`` = ``start`` + the row's rank in ``order_by`` order.

    Ids are unique, without gaps, and rise with the ordering columns, which
    should form a unique key. ``start`` is the target table's largest id
    (0 for an empty table).

    ``rows`` is the row count where the caller knows it: up to
    ``ONE_TASK_ROWS`` are ranked by one ``row_number`` window, without the
    sampling and checkpoint passes of the distributed path.
    ``is_stored`` says that ``df`` is read from a table or a checkpoint with
    little work on top, so it may be read twice instead of being copied first.
    """
    if rows is not None and rows <= ONE_TASK_ROWS:
        w = Window.orderBy(*order_by)
        return df.withColumn(id_column, (F.lit(int(start)) + F.row_number().over(w)).cast("bigint"))
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = checkpointed(
        (df if is_stored else checkpointed(df))
        .repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("bigint"), _POSITION_BITS))
    )
    sizes = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__before"),
    ).fillna(0, subset=["__before"])
    # One row per partition: bounded by the partition count, safe to broadcast.
    return (
        ordered.join(F.broadcast(offsets), "__part")
        .withColumn(id_column, (F.lit(int(start)) + F.col("__before") + F.col("__pos") + 1).cast("bigint"))
        .drop("__part", "__pos", "__before")
    )


def unique_ids(df: DataFrame, start: int = 0, id_column: str = "Id") -> DataFrame:
    """Add unique, increasing ids after ``start`` in a single pass, with gaps.

    For staging tables, where an id only has to identify a row: it is
    ``monotonically_increasing_id`` (partition index in the high bits, row
    position in the low bits) offset past ``start``, so no sampling,
    checkpoint or second pass is needed. A retried task keeps its partition's
    id range, so ids stay unique.
    """
    return df.withColumn(id_column, (F.lit(int(start) + 1) + F.monotonically_increasing_id()).cast("bigint"))
