"""Parquet table writes of the warehouse.

Every write goes to a folder of its own (``Load=<id>``) and takes effect when
the table's next version lists it (see ``salesmart.sinks.versions``). Readers
therefore see the old table or the new one, whatever happens to the load, and
loads that run at once never touch each other's files. Read tables with
``read_or_empty``: the folder itself also holds loads that were replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.sinks.versions import file_system, newest_version, path_exists, publish, version_folders
from salesmart.sources.tables import literal_rows


def read_folders(spark: SparkSession, path: str, folders: Sequence[str], schema: T.StructType) -> DataFrame:
    """The rows of some ``folders`` of the table at ``path``, with the declared schema."""
    if not folders:
        return literal_rows(spark, [], schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*[f"{path}/{folder}" for folder in folders]).select(*schema.names)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """The table at ``path`` with the declared schema, or no rows if it does not exist.

    Reads its current version, or an earlier one by number. A folder without
    versions (an append-only log, files from elsewhere) is read whole.
    """
    version = newest_version(spark, path) if version is None else version
    if version:
        return read_folders(spark, path, version_folders(spark, path, version), schema)
    return read_folders(spark, path, [""] if path_exists(spark, path) else [], schema)


def write_load(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` to a new folder of the table at ``path``; no reader sees it until it is published."""
    load = f"Load={uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(f"{path}/{load}")
    return load


def table_overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Replace the whole table with ``df`` in one step; returns the folder of this load's rows."""
    load = write_load(df, path, partition_by)
    publish(df.sparkSession, path, lambda folders, version: [load])
    return load


def stage_append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Add rows to a table and keep what was there; returns the folder of this load's rows."""
    load = write_load(df, path, partition_by)
    publish(df.sparkSession, path, lambda folders, version: [*folders, load])
    return load


def staged(df: DataFrame, path: str, schema: T.StructType, write=table_overwrite) -> tuple[DataFrame, int]:
    """Write one step's rows to a staging table; returns them, read back, and their count.

    The rows are this load's own, also when other runs stage theirs meanwhile.
    """
    seen = Observation()
    folder = write(df.observe(seen, F.count(F.lit(1)).alias("rows")), path)
    return read_folders(df.sparkSession, path, [folder], schema), int(seen.get["rows"])


def log_append(df: DataFrame, path: str) -> None:
    """Add rows to an append-only log, which keeps no versions however long it grows.

    The rows are written out of readers' sight and appear with one rename.
    """
    load = uuid.uuid4().hex
    df.write.parquet(f"{path}/_{load}")
    fs, written = file_system(df.sparkSession, f"{path}/_{load}")
    if not fs.rename(written, file_system(df.sparkSession, f"{path}/Load={load}")[1]):
        raise OSError(f"could not add the rows in {written} to the log")


def _periods(spark: SparkSession, path: str, load: str, depth: int) -> list[str]:
    """The period folders that a partitioned load has written."""
    fs, pattern = file_system(spark, f"{path}/{load}" + "/*=*" * depth)
    return ["/".join([load, *str(found.getPath()).split("/")[-depth:]]) for found in fs.globStatus(pattern) or []]


def replace_periods(df: DataFrame, path: str, period_columns: Sequence[str],
                    emptied: Iterable[Sequence[object]] = ()) -> str:
    """Replace the periods present in ``df``, and those ``emptied``, in one step.

    ``period_columns`` partition the table; other periods keep their files.
    Periods in ``emptied`` without rows in ``df`` are left without rows.
    Returns the folder of this load's rows.
    """
    spark = df.sparkSession
    load = write_load(df, path, period_columns)
    new = _periods(spark, path, load, len(period_columns))
    period = lambda folder: folder.split("/", 1)[1]
    gone = {period(folder) for folder in new} | {
        "/".join(f"{column}={value}" for column, value in zip(period_columns, values)) for values in emptied}
    publish(spark, path, lambda folders, version: [f for f in folders if period(f) not in gone] + new)
    return load


def append_periods(df: DataFrame, path: str, period_columns: Sequence[str]) -> str:
    """Add rows to a table partitioned by ``period_columns``; a period loaded twice holds both loads' rows."""
    load = write_load(df, path, period_columns)
    new = _periods(df.sparkSession, path, load, len(period_columns))
    publish(df.sparkSession, path, lambda folders, version: folders + new)
    return load


def replace_keys(new: DataFrame, path: str, schema: T.StructType, replaced: Column) -> None:
    """Replace the rows that the condition ``replaced`` picks by ``new``, in one step.

    For small tables, such as one row a day: the rest of the table is copied
    into the same new file, so a long history stays one file. The copy is
    made again when another load was published meanwhile.
    """
    spark = new.sparkSession

    def change(folders: list[str], version: int) -> list[str]:
        kept = read_folders(spark, path, folders, schema).where(~F.coalesce(replaced, F.lit(False)))
        return [write_load(kept.unionByName(new.select(*schema.names)).coalesce(1), path)]

    publish(spark, path, change)
