"""Single-valued lookups and name resolution.

A correlated scalar subquery (``SELECT v FROM t WHERE t.k = outer.k``) gives
one value per key: NULL when no row matches, and an error when several do.
Here the lookup table is reduced to one row per key with its match count, so
the caller joins once and chooses the policy for ambiguous keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POLICIES = ("error", "min", "null")


def single_value_lookup(df: DataFrame, key: str, value: str, on_multiple: str = "error",
                        key_alias: str | None = None, value_alias: str | None = None) -> DataFrame:
    """One row per ``key``: ``value``, ``matches`` and ``ambiguous``.

    ``on_multiple`` decides the value of a key with several rows: ``'min'``
    takes the lowest non-NULL value, ``'null'`` gives NULL, and ``'error'``
    fails the job when that value is used (see :func:`checked_value`).
    """
    if on_multiple not in POLICIES:
        raise ValueError(f"on_multiple must be one of {POLICIES}")
    k = key_alias or key
    v = value_alias or value
    grouped = df.groupBy(F.col(key).alias(k)).agg(
        F.count(F.lit(1)).alias("matches"),
        F.min(value).alias("_min"))
    if on_multiple == "min":
        chosen = F.col("_min")
    else:
        chosen = F.when(F.col("matches") == 1, F.col("_min"))
    return grouped.select(k, chosen.alias(v), "matches",
                          (F.col("matches") > 1).alias("ambiguous"))


def checked_value(value: Column, ambiguous: Column, what: str) -> Column:
    """``value``, or a job failure when the lookup behind it was ambiguous.

    Put this inside the branch that uses the value, so an ambiguous key that
    no row needs does not fail the job.
    """
    failure = F.raise_error(F.lit(f"more than one row for {what}"))
    return F.when(F.coalesce(ambiguous, F.lit(False)), failure).otherwise(value)
