"""A file layout that serves lookups by several columns at once.

Sorting a table on one column leaves every other column scattered over all
files. Here each column's values are numbered by rank in a fixed number of
equally full bins, and the bits of the bin numbers are interleaved (a Z-order
curve). Rows close on the curve are close in every column, so a file covers a
small range of each, and Parquet's file statistics let a lookup by any of the
columns skip most files.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_FILE = 4_000_000
MIN_FILES = 256


def _bin(value: Column, bounds: Column, bits: int, spread: Column) -> Column:
    """The bin of ``value`` among sorted ``bounds``.

    A value that fills several bins has several equal bounds; its rows are
    spread over those bins.
    """
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(bits))])

    def bounds_below(passes) -> Column:
        return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
            passes(F.element_at(bounds, at + step)), at + step).otherwise(at))

    low, high = bounds_below(lambda bound: bound < value), bounds_below(lambda bound: bound <= value)
    return F.coalesce(low + F.pmod(spread, high - low + 1), F.lit(0))


def curve_position(bins: Sequence[Column], bits: int) -> Column:
    """The bits of the bin numbers interleaved, highest first."""
    position = F.lit(0).cast("long")
    for bit in reversed(range(bits)):
        for number in bins:
            position = position * 2 + F.shiftright(number, bit).bitwiseAND(F.lit(1))
    return position


def cluster_by_all(df: DataFrame, columns: Sequence[str], rows_per_file: int = ROWS_PER_FILE,
                   min_files: int = MIN_FILES) -> DataFrame:
    """``df`` in partitions that each cover a small range of every one of ``columns``.

    One pass counts the rows and estimates the bin bounds. A lookup by one of k
    columns reads about ``files ** (1 - 1/k)`` of the files.
    """
    rows = df.count()
    files = max(min_files, math.ceil(rows / rows_per_file))
    bits = math.ceil(math.log2(files) / len(columns)) + 1
    shares = [i / 2 ** bits for i in range(1, 2 ** bits)]
    bounds = df.agg(*[F.percentile_approx(c, shares, 100 * 2 ** bits).alias(c) for c in columns]).first()
    if not rows or any(bounds[c] is None for c in columns):
        return df
    spread = F.xxhash64(*df.columns)
    bins = [_bin(F.col(c), F.lit(bounds[c]), bits, spread).alias(f"_bin_{i}") for i, c in enumerate(columns)]
    numbers = [F.col(f"_bin_{i}") for i in range(len(columns))]
    placed = df.select("*", *bins).withColumn("_at", curve_position(numbers, bits))
    return placed.repartitionByRange(files, "_at", spread).sortWithinPartitions(*columns).select(*df.columns)
