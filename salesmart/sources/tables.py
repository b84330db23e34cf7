"""Reading the raw tables.

Every scan selects only the columns the warehouse uses and casts them to the
declared types, so Spark prunes the Parquet read to those columns and later
filters on them are pushed into the scan.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import schemas


def literal_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small DataFrame of driver-side values in one partition.

    Used for the few rows a job makes itself: a run's audit events, one row a
    day, an empty table. They go to the JVM as one JSON text, which takes a
    fraction of the time of a literal per value or of a Python worker. Dates,
    times and decimals go in as text, so none is shifted or rounded.
    """
    plain = lambda value: value if value is None or isinstance(value, (bool, int, str)) else str(value)
    text = json.dumps([{name: plain(value) for name, value in zip(schema.names, row)} for row in rows])
    parsed = F.from_json(F.lit(text), T.ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def source_scan_headers(raw_headers: DataFrame) -> DataFrame:
    """Order header columns used by the warehouse, one row per input row.

    Repeats and nulls are kept; OrderDate stays a wall-clock TIMESTAMP_NTZ.
    """
    return _typed(raw_headers, schemas.HEADERS)


def source_scan_details(raw_details: DataFrame) -> DataFrame:
    """Order line columns used by the warehouse, one row per input row."""
    return _typed(raw_details, schemas.DETAILS)


def source_scan_products(raw_products: DataFrame) -> DataFrame:
    """Product ids and names, names exactly as stored."""
    return _typed(raw_products, schemas.PRODUCTS)
