"""Daily order revenue kept current from a stream of arriving order records.

The source is a folder that order-record files land in, in arrival order. Each
batch adds its orders to a store kept by order month and sorted by day, then
sums the days it brought orders for again, from all orders of those days, and
replaces just those days in the daily mart. An order counts once however
often it arrives: copies carry the same OrderDate, so a repeat can only sit in
its own day, where it is dropped by its id. No order is too late to count.

The stream keeps no state of its own, however many orders it has seen. A
stopped or failed stream resumes from its checkpoint, and a batch that runs
again adds repeats only and writes the same day totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.calendar import date_key
from salesmart.operators.orders import distinct_orders, order_amounts
from salesmart.plans.revenue import load_daily_facts

# The header columns the stream reads; files may carry more.
STREAM_COLUMNS = ["SalesOrderID", "OrderDate", "SubTotal", "TaxAmt", "Freight"]


def add_orders(batch: DataFrame, store: str) -> DataFrame:
    """Add a batch's dated orders to the order store; returns all stored orders of the days it touched."""
    spark = batch.sparkSession
    month = F.date_format("Day", "yyyyMM").cast("int").alias("Month")
    orders = order_amounts(batch.where(F.col("OrderDate").isNotNull())).select("*", month)
    days = [r["Day"] for r in orders.select("Day").distinct().collect()]  # some of the calendar's days
    if not days:
        return orders.drop("Month")
    orders.repartitionByRange("Month", "Day").sortWithinPartitions("Month", "Day").write.mode("append").partitionBy(
        "Month").parquet(store)
    months = sorted({f"{store}/Month={day:%Y%m}" for day in days})
    stored = spark.read.schema(orders.drop("Month").schema).parquet(*months)
    # The days' span skips files and row groups of other days.
    return stored.where(F.col("Day").between(min(days), max(days)) & F.col("Day").isin(days))


def order_revenue_stream(spark: SparkSession, source_dir: str, schema: T.StructType, mart_path: str,
                         checkpoint_path: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``source_dir`` into the daily mart at ``mart_path``.

    ``schema`` is the schema of the arriving files. With ``available_now``
    the query processes everything that has arrived and stops; otherwise it
    keeps running. ``checkpoint_path`` must be on shared storage; it holds the
    stream's progress and the order store.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    orders = reader.parquet(source_dir).select(*STREAM_COLUMNS)

    def update_changed_days(batch: DataFrame, batch_id: int) -> None:
        revenue = distinct_orders(add_orders(batch, f"{checkpoint_path}/orders")).groupBy("Day").agg(
            F.sum("TotalDue").cast("decimal(19,4)").alias("TotalRevenue"))
        load_daily_facts(batch.sparkSession, revenue.select(date_key(F.col("Day")).cast("bigint").alias("DateId"),
                                                            "TotalRevenue"), mart_path)

    writer = orders.writeStream.option("checkpointLocation", f"{checkpoint_path}/progress").foreachBatch(
        update_changed_days)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
