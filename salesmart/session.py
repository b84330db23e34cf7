"""Spark session settings and shared work folders."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI arithmetic (overflow and bad casts raise
# instead of producing nulls), adaptive execution with skew-join splitting and
# partition coalescing, and a fixed UTC session zone. All timestamps in the
# warehouse are TIMESTAMP_NTZ, so the zone never moves an order to another
# day; pinning it only keeps LTZ conversions reproducible.
SESSION_DEFAULTS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A mart's version lists a folder for each month; the driver reads their file lists faster than a job does.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "5000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

# Settings that only take effect when the session is created.
STARTUP_ONLY = ("spark.ui.", "spark.sql.streaming.stateStore.providerClass")


def build_session(master: str | None = None, app_name: str = "salesmart",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the warehouse's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in SESSION_DEFAULTS.items():
        if not key.startswith(STARTUP_ONLY):
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    When the session has none, one is set under the session's warehouse
    directory. On a cluster that must be shared storage too: a folder on the
    machine's own disk is refused, since executors elsewhere cannot read it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith(("file:", "/")) and not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError(f"{warehouse} is on one machine: set spark.checkpoint.dir to a folder that "
                             "the driver and all executors share")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, on any session."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run's tables."""
    return f"{shared_root(spark)}/salesmart/{name}-{uuid.uuid4().hex}"
