"""Monthly product totals kept current from two streams: order records and order lines.

Both arrive as files, in any order: a line may come weeks before or after its
order. One streaming query reads both, so they share one checkpoint. What has
arrived is kept in three stores that are only ever added to:

* ``orders``: month of each dated order, by block of order ids;
* ``waiting``: lines that came before their order, by the same blocks;
* ``lines``: lines whose order is known, by the month of that order.

A batch reads only the blocks that its own records fall in. Its lines look for
their orders, and its orders for lines that wait; then the months that gained
lines are summed again and replaced in the monthly mart in one step.

Copies of an order carry the same date and copies of a line the same order, so
every copy of a line lands in one month, where it is dropped by its id,
however late it comes. A batch that runs again after a stop therefore adds
copies only and writes the same totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesmart.operators.lines import LINE_COLUMNS, line_rows, product_totals
from salesmart.plans.month_lines import MONTH_LINES, PENDING
from salesmart.plans.products import load_monthly_facts
from salesmart.sinks.tables import read_folders
from salesmart.sinks.versions import path_exists

# Order ids in one block of the stores: about 100 MB of waiting lines if none of their orders had come.
BLOCK_ORDERS = 1_000_000

ORDER_MONTHS = T.StructType([T.StructField("SalesOrderID", T.LongType())]
                            + [f for f in MONTH_LINES.fields if f.name in ("Year", "Month")])


def _block():
    return F.floor(F.col("SalesOrderID") / BLOCK_ORDERS).cast("bigint").alias("Block")


def _add(rows: DataFrame, store: str, partition_by: list[str]) -> None:
    """Append rows to a store; a large block or month is spread over several tasks."""
    rows.repartitionByRange(*partition_by, "SalesOrderID").write.mode("append").partitionBy(*partition_by).parquet(store)


def _in_blocks_of(records: DataFrame, store: str, schema: T.StructType) -> DataFrame:
    """The stored rows of the id blocks that ``records`` fall in."""
    spark = records.sparkSession
    blocks = [f"Block={row['Block']}" for row in records.select(_block()).distinct().collect()]
    return read_folders(spark, store, [b for b in blocks if path_exists(spark, f"{store}/{b}")], schema)


def add_arrivals(orders: DataFrame, lines: DataFrame, stores: str) -> list[tuple[int, int]]:
    """Add a batch's orders and lines to the stores; returns the (year, month) pairs that gained lines.

    Orders without a date, and rows without an order id, count in no month.
    """
    # Kept, for three steps use the dated orders; without it each would read the batch's files again.
    dated = orders.where(F.col("SalesOrderID").isNotNull() & F.col("OrderDate").isNotNull()).select(
        F.col("SalesOrderID").cast("bigint"), F.year("OrderDate").alias("Year"), F.month("OrderDate").alias("Month")
    ).dropDuplicates(["SalesOrderID"]).persist()
    try:
        return _match(dated, line_rows(lines.where(F.col("SalesOrderID").isNotNull())), stores)
    finally:
        dated.unpersist()


def _match(dated: DataFrame, lines: DataFrame, stores: str) -> list[tuple[int, int]]:
    """Store the orders, and the lines by month or as waiting; returns the months that gained lines."""
    _add(dated.withColumn("Block", _block()), f"{stores}/orders", ["Block"])
    known = _in_blocks_of(lines, f"{stores}/orders", ORDER_MONTHS).dropDuplicates(["SalesOrderID"])
    waited = _in_blocks_of(dated, f"{stores}/waiting", PENDING)
    placed = lines.join(known, "SalesOrderID", "left").unionByName(waited.join(dated, "SalesOrderID")).persist()
    try:
        matched = placed.where(F.col("Month").isNotNull()).select(*MONTH_LINES.names)
        _add(matched, f"{stores}/lines", ["Year", "Month"])
        months = [(row["Year"], row["Month"]) for row in matched.select("Year", "Month").distinct().collect()]
        # Last: a write to a store drops the cached rows that were made from it.
        _add(placed.where(F.col("Month").isNull()).select(*PENDING.names, _block()), f"{stores}/waiting", ["Block"])
        return months
    finally:
        placed.unpersist()


def update_months(orders: DataFrame, lines: DataFrame, products: DataFrame, stores: str, mart_path: str) -> None:
    """Take a batch in and replace the months it changed in the monthly mart."""
    spark = orders.sparkSession
    months = add_arrivals(orders, lines, stores)
    if not months:
        return
    month_lines = read_folders(spark, f"{stores}/lines", [f"Year={y}/Month={m}" for y, m in months], MONTH_LINES)
    once = month_lines.dropDuplicates(["SalesOrderID", "SalesOrderDetailID"])
    totals = product_totals(once, products, ["Year", "Month"]).persist()
    try:
        load_monthly_facts(spark, totals, mart_path, periods=months)
    finally:
        totals.unpersist()


def product_revenue_stream(spark: SparkSession, orders_dir: str, orders_schema: T.StructType, lines_dir: str,
                           lines_schema: T.StructType, products: DataFrame, mart_path: str, checkpoint_path: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from the two folders into the monthly mart at ``mart_path``.

    ``products`` is the product list, read again for each batch; a month takes
    up its changes when its next line arrives. With ``available_now`` the
    query processes everything that has arrived and stops; otherwise it keeps
    running. ``max_files_per_trigger`` counts for each folder.
    ``checkpoint_path`` must be on shared storage; it holds the progress and
    the stores.
    """
    def arriving(folder: str, schema: T.StructType, columns: list[str], is_line: bool) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(folder).select(*columns, F.lit(is_line).alias("IsLine"))

    records = arriving(orders_dir, orders_schema, ["SalesOrderID", "OrderDate"], False).unionByName(
        arriving(lines_dir, lines_schema, LINE_COLUMNS, True), allowMissingColumns=True)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        update_months(batch.where(~F.col("IsLine")), batch.where("IsLine"), products, f"{checkpoint_path}/stores",
                      mart_path)

    writer = records.writeStream.option("checkpointLocation", f"{checkpoint_path}/progress").foreachBatch(take_in)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
