"""Shuffled training shards by a two-pass external shuffle.

The first pass scatters the documents over buckets by a seeded hash, each
small enough for a task's memory. The second pass loads one bucket at a time,
shuffles it (Fisher-Yates) and writes it. Buckets in order, each in random
order, are a random order of the whole corpus, at any size. That order is cut
into shards whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import stored

ROW_BYTES = 16
BUCKET_BYTES = 32 << 20
MOST_TASKS = 100_000


def shuffle_into_shards(docs: DataFrame, folder: str, shards: int = 40, bucket_bytes: int = BUCKET_BYTES,
                        seed: int = 42) -> DataFrame:
    """Write all documents in random order to ``folder``, a partition for each shard; returns what was written.

    Columns: document (all columns of the row), size (bytes of the text plus
    16), slot (the place in the shard, from 0 without gaps) and shard. Within
    a shard, files hold runs of slots in order. A null text has no bytes. Rows that repeat
    are written as often as they come; those with equal doc_id and text fall into
    one bucket, so such rows should be few. Other columns may have any name.
    An empty table gives no files and no rows.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ROW_BYTES
    total, size_sum = docs.agg(F.count(F.lit(1)), F.sum(size)).first()
    buckets = max(1, -(-(size_sum or 0) // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets))
    # A task for each bucket, as far as Spark can plan so many.
    tasks = min(max(buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))), MOST_TASKS)

    # Where each bucket starts in the whole order: one row for every bucket_bytes of text.
    counts = docs.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = stored(counts.select("bucket", F.coalesce(before, F.lit(0)).alias("start")), "buckets")

    loaded = (
        docs.select(bucket.alias("bucket"), size.alias("size"), F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("document"))
        .repartition(tasks, "bucket").groupBy("bucket")
        .agg(F.shuffle(F.collect_list(F.struct("size", "document")), F.lit(seed)).alias("rows"))
    )
    place = F.col("start") + F.col("position")
    shard = F.floor((F.lit(shards) * (place + 1) - 1) / F.lit(max(1, total)))
    placed = (
        loaded.join(F.broadcast(starts), "bucket").select("start", F.posexplode("rows").alias("position", "row"))
        .select("row.document", "row.size", place.alias("place"), shard.cast("int").alias("shard"))
        .withColumn("slot", F.col("place") - F.expr(f"(shard * {total}L) div {shards}"))
        .select("document", "size", "slot", "shard")
    )
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    return spark.read.schema(placed.schema).parquet(folder)
