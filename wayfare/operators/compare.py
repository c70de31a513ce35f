"""Comparing two versions of a table without relying on a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digests(df: DataFrame, part: Column, version: str) -> DataFrame:
    """(part, version's digest): row count and two sums of row hashes per part of the table.

    The two 64-bit hashes are independent, and sums, unlike exclusive ors, also
    tell how often a row occurs.
    """
    hashes = [F.xxhash64(*df.columns), F.xxhash64(F.lit(1), *df.columns)]
    sums = [F.sum(h.cast("decimal(38,0)")) for h in hashes]
    return df.groupBy(part.alias("part")).agg(F.struct(F.count("*"), *sums).alias(version))


def changed_rows(before: DataFrame, after: DataFrame, part: Column) -> DataFrame:
    """Each distinct row that the tables hold a different number of times.

    Adds ``rows_before`` and ``rows_after`` to the tables' columns. Rows are
    equal if all values are, NULL being equal to NULL. ``part`` is an expression
    over the columns (the month of a date, say) that splits the table into
    parts, a few of which hold the changes: only parts whose digests differ are
    compared row by row, the others are read once and never shuffled.
    """
    old, new = _digests(before, part, "old").alias("o"), _digests(after, part, "new").alias("n")
    pairs = old.join(new, F.col("o.part").eqNullSafe(F.col("n.part")), "full")
    differing = pairs.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.coalesce("o.part", "n.part").alias("_part"))
    columns = before.columns

    def suspects(df: DataFrame, is_before: int) -> DataFrame:
        rows = df.select(*columns, part.alias("_own"))
        return rows.join(differing, F.col("_own").eqNullSafe(F.col("_part")), "left_semi").select(
            *columns, F.lit(is_before).alias("_before"))

    both = suspects(before, 1).unionByName(suspects(after, 0))
    counted = both.groupBy(*columns).agg(F.sum("_before").alias("rows_before"),
                                         F.sum(1 - F.col("_before")).alias("rows_after"))
    return counted.where("rows_before != rows_after")
