"""Bulk changes and schema changes as DataFrame transformations.

Each operation returns a new DataFrame; the caller writes it to a new
location. ``UPDATE`` keeps a row's other columns, ``DELETE`` keeps rows whose
condition is unknown (NULL), and schema changes keep column order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.functions.numbers import fit_decimal


def update_all(df: DataFrame, column: str, value: Column) -> DataFrame:
    """Set ``column`` to ``value`` in every row."""
    return df.withColumn(column, value.cast(df.schema[column].dataType))


def update_where(df: DataFrame, column: str, value: Column, condition: Column) -> DataFrame:
    """Set ``column`` to ``value`` where ``condition`` is true."""
    dtype = df.schema[column].dataType
    return df.withColumn(column, F.when(condition, value.cast(dtype)).otherwise(F.col(column)))


def update_from_lookup(df: DataFrame, column: str, lookup: DataFrame, on: str,
                       value: str, condition: Column) -> DataFrame:
    """Set ``column`` from ``lookup`` (one row per ``on``) where ``condition`` holds.

    Rows without a match get NULL, as a scalar subquery gives.
    """
    picked = lookup.select(F.col(on).alias("_on"), F.col(value).alias("_value"))
    joined = df.join(picked, df[on] == picked["_on"], "left")
    dtype = df.schema[column].dataType
    changed = F.when(condition, F.col("_value").cast(dtype)).otherwise(df[column])
    return joined.select(*[changed.alias(c) if c == column else df[c] for c in df.columns])


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; unknown (NULL) keeps the row."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def delete_and_reload(df: DataFrame, new_rows: DataFrame) -> DataFrame:
    """All rows replaced by ``new_rows``, in ``df``'s columns and types."""
    return df.limit(0).unionByName(
        new_rows.select(*[F.col(f.name).cast(f.dataType) for f in df.schema.fields]))


def add_column(df: DataFrame, name: str, dtype: T.DataType) -> DataFrame:
    """Append ``name``, NULL in every existing row."""
    if name.lower() in (c.lower() for c in df.columns):
        raise ValueError(f"column {name} exists")
    return df.withColumn(name, F.lit(None).cast(dtype))


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename ``old`` (matched case-insensitively) to ``new``, keeping its position."""
    matches = [c for c in df.columns if c.lower() == old.lower()]
    if len(matches) != 1:
        raise ValueError(f"no single column named {old}")
    return df.withColumnsRenamed({matches[0]: new})


def retype_decimal(df: DataFrame, column: str, precision: int, scale: int,
                   failed_col: str = "failed") -> DataFrame:
    """Convert ``column`` to decimal(precision, scale), flagging values that overflow.

    Values are rounded half away from zero; one that no longer fits becomes
    NULL with ``failed_col`` true. NULL stays NULL and is not a failure.
    """
    source = F.col(column).cast(T.DecimalType(38, 18))
    converted = fit_decimal(source, precision, scale)
    return df.withColumns({
        failed_col: F.col(column).isNotNull() & converted.isNull(),
        column: converted})
