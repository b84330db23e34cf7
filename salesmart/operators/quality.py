"""Data-quality checks run before a load, and schema conformance.

Parquet tables accept but do not enforce NOT NULL, primary keys or text
widths, so the warehouse checks them itself before any write. Each check is
one aggregation pass (partial per task, so a hot key or a large table never
lands whole on one task) and returns a small report DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def any_of(conditions: Sequence[Column]) -> Column:
    """OR of one or more boolean columns."""
    return reduce(lambda a, b: a | b, conditions)


class DataQualityError(ValueError):
    """A load was refused because its rows break the target's constraints."""


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def not_null_violations(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Null count of every required column: TableName, ColumnName, NullCount.

    ``tables`` maps a table name to (rows, required columns). One row per
    required column, including those without nulls.
    """
    frames = []
    for name, (df, columns) in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = counts.select(
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("ColumnName"), F.col(c).cast("bigint").alias("NullCount"))
                for c in columns
            ])).alias("v")
        )
        frames.append(stacked.select(F.lit(name).alias("TableName"), "v.ColumnName", "v.NullCount"))
    return _union(frames)


def primary_key_violations(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values held by more than one row: TableName, KeyValue, Occurrences.

    Exact repeats count as duplicates. KeyValue is the key as text: integers
    in decimal digits, dates as yyyy-MM-dd.
    """
    frames = []
    for name, (df, key) in tables.items():
        dup = (df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("Occurrences"))
               .where(F.col("Occurrences") > 1))
        frames.append(dup.select(
            F.lit(name).alias("TableName"),
            F.col("k").cast("string").alias("KeyValue"),
            F.col("Occurrences").cast("bigint"),
        ))
    return _union(frames)


def type_limit_violations(tables: Mapping[str, tuple[DataFrame, Mapping[str, int]]]) -> DataFrame:
    """Text values longer than their column width: TableName, ColumnName, Violations.

    Lengths count characters (code points), spaces included; nulls never
    violate. One row per listed column, including those without violations.
    """
    frames = []
    for name, (df, widths) in tables.items():
        cols = list(widths)
        counts = df.agg(*[F.count_if(F.char_length(F.col(c)) > widths[c]).alias(c) for c in cols])
        stacked = counts.select(
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("ColumnName"), F.col(c).cast("bigint").alias("Violations"))
                for c in cols
            ])).alias("v")
        )
        frames.append(stacked.select(F.lit(name).alias("TableName"), "v.ColumnName", "v.Violations"))
    return _union(frames)


def conform_to_schema(df: DataFrame, schema: T.StructType,
                      renames: Mapping[str, str] | None = None) -> DataFrame:
    """Rows in the target's column order and types.

    ``renames`` maps target column -> source column. Target columns the
    source lacks are null. A value that does not fit its target type raises
    an error when the row is evaluated; it is never silently changed.
    """
    renames = dict(renames or {})
    source_types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        source = renames.get(field.name, field.name)
        if source not in df.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        value = F.col(source)
        converted = value.try_cast(field.dataType)
        if isinstance(field.dataType, T.DecimalType) or all(
                isinstance(kind, T.NumericType) for kind in (field.dataType, source_types[source])):
            # A cast between numbers may round or cut. The fit is checked by casting back to the
            # source type: comparing across types would promote both sides to a
            # common type that can round as well.
            fits = converted.isNotNull() & (converted.try_cast(source_types[source]) == value)
        else:
            fits = converted.isNotNull()
        cols.append(
            F.when(value.isNull() | fits, converted)
            .otherwise(F.raise_error(F.concat(
                F.lit(f"value does not fit {field.name} {field.dataType.simpleString()}: "),
                value.cast("string"))).cast(field.dataType))
            .alias(field.name)
        )
    return df.select(*cols)


def check_rows(rows: Sequence, table: str, required: Sequence[str],
               key: str | Sequence[str] | None = None,
               widths: Mapping[str, int] | None = None) -> dict[str, int]:
    """The checks of ``check_before_load`` on rows already collected.

    For loads whose size is fixed by construction (one row per day), where
    collecting the rows is cheaper than a distributed distinct count.
    """
    widths = dict(widths or {})
    keys = [key] if isinstance(key, str) else list(key or [])
    problems = []
    for c in required:
        n = sum(1 for r in rows if r[c] is None)
        if n:
            problems.append(f"{c} has {n} null value(s)")
    for c, w in widths.items():
        n = sum(1 for r in rows if r[c] is not None and len(r[c]) > w)
        if n:
            problems.append(f"{c} has {n} value(s) over its width")
    if keys:
        seen = [tuple(r[k] for k in keys) for r in rows if all(r[k] is not None for k in keys)]
        if len(seen) != len(set(seen)):
            problems.append(f"key ({', '.join(keys)}) has duplicate values")
    if problems:
        raise DataQualityError(f"load into {table} refused: " + "; ".join(problems))
    return {"rows": len(rows)}


def check_before_load(df: DataFrame, table: str, required: Sequence[str],
                      key: str | Sequence[str] | None = None,
                      widths: Mapping[str, int] | None = None) -> dict[str, int]:
    """Run the null, key and width checks in one pass and raise on any breach.

    Returns the row count. One aggregation over the rows (partial per task)
    and one duplicate-key probe, so it suits loads of any size.
    """
    widths = dict(widths or {})
    keys = [key] if isinstance(key, str) else list(key or [])
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in required]
    aggs += [F.count_if(F.char_length(F.col(c)) > w).alias(f"width:{c}") for c, w in widths.items()]
    row = df.agg(*aggs).first().asDict()
    problems = [f"{k.split(':', 1)[1]} has {v} null value(s)" for k, v in row.items()
                if k.startswith("null:") and v]
    problems += [f"{k.split(':', 1)[1]} has {v} value(s) over its width" for k, v in row.items()
                 if k.startswith("width:") and v]
    if keys:
        # Counts per key combine map-side; the probe stops at the first duplicate.
        duplicated = (df.where(~any_of([F.col(k).isNull() for k in keys]))
                      .groupBy(*keys).count().where(F.col("count") > 1).limit(1).count())
        if duplicated:
            problems.append(f"key ({', '.join(keys)}) has duplicate values")
    if problems:
        raise DataQualityError(f"load into {table} refused: " + "; ".join(problems))
    return {"rows": row["__rows"]}
