"""Steps that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.session import new_run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder, with the writer's ``options``, and read it back.

    What follows then reads finished files: it survives lost executors,
    never computes ``df`` twice, and adaptive execution can split a hot key
    of a join whose input would otherwise come straight from an aggregation.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
