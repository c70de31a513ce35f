"""Finding the keys of tables that declare none.

A set of columns is a key if none of them holds NULL and no two different rows
agree in all of them. Sets are tried level by level, smallest first, leaving
out those that hold a smaller key.

Two different rows that agree disprove a key wherever they are found. So each
level first looks for them among a fixed number of rows per table, which rules
out most sets, then among a share of each set's values over all rows. Only the
sets that are still left are confirmed on every row and every value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.session import materialize, task_count

# About how many rows of a table are searched for agreeing rows first.
FIRST_ROWS = 100_000

# One in so many values of a column set is searched next, over all rows.
VALUE_SHARE = 64

ColumnSet = tuple[str, tuple[int, ...]]


def _value(field: T.StructField) -> Column:
    """A column as it is hashed: values that are not atomic are hashed as text."""
    column = F.col(field.name)
    return column if isinstance(field.dataType, T.AtomicType) else column.cast("string")


def _filled_columns(tables: Mapping[str, DataFrame]) -> tuple[dict[str, int], dict[str, list[int]]]:
    """The number of rows per table, and the positions of its columns without NULL."""
    counts = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("rows"), F.array(*[F.count(c) for c in df.columns]).alias("filled"))
        .withColumn("table_name", F.lit(name)) for name, df in tables.items()]).collect()
    return ({r["table_name"]: r["rows"] for r in counts},
            {r["table_name"]: [i for i, n in enumerate(r["filled"]) if n == r["rows"] > 0] for r in counts})


def _digests(df: DataFrame, name: str, filled: Sequence[int]) -> DataFrame:
    """(table_name, first, second, row): two digests per value of the ``filled`` columns, and one of the whole row."""
    values = [_value(f) for f in df.schema.fields]
    # Hashing skips NULL, so the row's digest also takes in which values are missing.
    missing = [v.isNull() for i, v in enumerate(values) if i not in filled]
    first, second = (F.array(*[F.xxhash64(F.lit(seed), values[i]) for i in filled]) for seed in (1, 2))
    return df.select(F.lit(name).alias("table_name"), first.alias("first"), second.alias("second"),
                     F.xxhash64(*values, *missing).alias("row"))


def _disproved(rows: DataFrame, sets: Sequence[ColumnSet], size: int, expected: int, share: int = 1) -> set[ColumnSet]:
    """The ``sets`` of ``size`` columns in which two different ``rows`` agree.

    Only one in ``share`` values of a set is looked at. ``expected`` is about
    how many pairs of a row and a set there are; they are dealt out by value
    before they are grouped, so a task's groups don't grow with the tables.
    """
    if not sets:
        return set()
    tried = rows.sparkSession.createDataFrame([(i, t, list(p)) for i, (t, p) in enumerate(sets)],
                                              "at int, table_name string, positions array<int>")
    a, b = (F.xxhash64(*[F.get(digests, F.get("positions", F.lit(i))) for i in range(size)])
            for digests in ("first", "second"))
    keyed = (rows.where(F.col("table_name").isin(sorted({t for t, _ in sets})))
             .join(F.broadcast(tried), "table_name").select("at", a.alias("a"), b.alias("b"), "row"))
    if share > 1:
        keyed = keyed.where(F.pmod("a", F.lit(share)) == 0)
    agree = (keyed.repartition(task_count(expected // share), "at", "a").groupBy("at", "a", "b")
             .agg(F.min("row").alias("low"), F.max("row").alias("high")).where("low < high"))
    return {sets[r["at"]] for r in agree.select("at").distinct().collect()}


def find_table_keys(tables: Mapping[str, DataFrame], max_columns: int = 3) -> DataFrame:
    """(table_name, key_columns) of every minimal key of up to ``max_columns`` columns.

    ``key_columns`` are joined by ``,`` in table order. Rows equal in every
    column count once. A table without rows or without such a key gives no row.
    """
    spark = next(iter(tables.values())).sparkSession
    sizes, filled = _filled_columns(tables)
    keys: list[ColumnSet] = []
    digests = {t: _digests(tables[t], t, columns) for t, columns in filled.items() if columns}
    if not digests:
        return spark.createDataFrame([], "table_name string, key_columns string")
    rows = reduce(DataFrame.unionByName, digests.values())
    first_rows = materialize(reduce(DataFrame.unionByName, [
        df.where(F.pmod("row", F.lit(sizes[t] // FIRST_ROWS + 1)) == 0) for t, df in digests.items()]))
    for size in range(1, max_columns + 1):
        left = [(t, p) for t in digests for p in combinations(range(len(filled[t])), size)
                if not any(t == other and set(key) <= set(p) for other, key in keys)]
        broken = _disproved(first_rows, left, size, sum(min(sizes[t], FIRST_ROWS) for t, _ in left))
        left = [s for s in left if s not in broken]
        for share in (VALUE_SHARE, 1):
            broken = _disproved(rows, left, size, sum(sizes[t] for t, _ in left), share)
            left = [s for s in left if s not in broken]
        keys += left
    named = [(t, ",".join(tables[t].columns[filled[t][i]] for i in positions)) for t, positions in keys]
    return spark.createDataFrame(named, "table_name string, key_columns string")
