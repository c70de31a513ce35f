"""Folding rows into one ordered text.

Lists are built in two steps so that no task has to gather more than it must:

1. repeated items are pre-aggregated to one row with a multiplicity, so a hot
   item costs one row, not one row per occurrence;
2. items are concatenated per group. With ``spread`` (the default for an
   ungrouped list) the items are range-partitioned on (group, sort keys),
   every partition concatenates its own slice, and only the ordered partial
   texts meet in the final step, so one huge group is built by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PIECE = "_piece"
_COUNT = "_count"
_CHUNK = "_chunk"


def _quote(sep: str) -> str:
    return "'" + sep.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _listagg(col: str, sep: str, order: Sequence[str]) -> Column:
    keys = ", ".join(f"`{k}`" for k in order)
    return F.expr(f"listagg(`{col}`, {_quote(sep)}) WITHIN GROUP (ORDER BY {keys})")


def ordered_text(df: DataFrame, item: str, sep: str, order: Sequence[str],
                 group_by: Sequence[str] = (), alias: str = "text",
                 keep_repeats: bool = True, weight: str | None = None,
                 count_alias: str | None = None, spread: bool | None = None,
                 chunks: int | None = None) -> DataFrame:
    """Concatenate ``item`` in ``order`` with ``sep``, per ``group_by``.

    ``order`` names columns of ``df``; together with ``item`` they must give
    a total order of distinct items (equal rows give the same text, so their
    relative order does not matter). NULL items are skipped. ``weight`` names
    a column holding how many times a row's item occurs (default one).
    With ``keep_repeats=False`` each distinct item appears once.
    ``count_alias`` adds the number of items in each text.
    Groups with no items are absent; an ungrouped list gives one row, NULL
    when there are no items. ``chunks`` sets how many range partitions build
    a spread list (default: the shuffle partition count).
    """
    group_by = list(group_by)
    sort_keys = list(order) + ([item] if item not in order else [])
    items = df.where(F.col(item).isNotNull())
    occurrences = F.sum(weight) if weight else F.count(F.lit(1))
    counted = items.groupBy(*group_by, *sort_keys).agg(occurrences.cast("long").alias(_COUNT))
    if keep_repeats:
        piece = F.array_join(F.array_repeat(F.col(item), F.col(_COUNT).cast("int")), sep)
        size = F.col(_COUNT)
    else:
        piece = F.col(item)
        size = F.lit(1).cast("long")
    pieces = counted.select(*group_by, *sort_keys, piece.alias(_PIECE), size.alias(_COUNT))
    if spread is None:
        spread = not group_by

    def finish(grouped_or_df, keys):
        aggs = [_listagg(_PIECE, sep, keys).alias(alias)]
        if count_alias:
            aggs.append(F.sum(_COUNT).cast("long").alias(count_alias))
        return grouped_or_df.agg(*aggs)

    if not spread:
        return finish(pieces.groupBy(*group_by), sort_keys)
    n = chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (pieces.repartitionByRange(n, *group_by, *sort_keys)
              .withColumn(_CHUNK, F.spark_partition_id()))
    partial = ranged.groupBy(*group_by, _CHUNK).agg(
        _listagg(_PIECE, sep, sort_keys).alias(_PIECE), F.sum(_COUNT).alias(_COUNT))
    if group_by:
        return finish(partial.groupBy(*group_by), [_CHUNK])
    return finish(partial, [_CHUNK])
