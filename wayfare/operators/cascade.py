"""Cascading deletes and key changes over the declared references.

A delete starts from a set of keys of one table and follows the references
whose action is ``cascade`` down the levels, with semi-joins, until no table
gains removed rows. References with a ``restrict`` action that point at a
removed row are blockers; a delete with any blocker must not happen, so all
affected keys and all blockers are worked out before anything is written.

A key change maps old keys to new ones: every ``cascade`` reference takes
the new value with a left join and ``coalesce``; a ``restrict`` reference to
an old key blocks the change.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.schema import FOREIGN_KEYS, TABLES, ForeignKey
from wayfare.session import materialize

Tables = Mapping[str, DataFrame]


class ChangeBlocked(RuntimeError):
    """A restricting reference points at a row that would be removed or re-keyed."""


def _union(frames: Sequence[DataFrame]) -> DataFrame | None:
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def cascade_keys(tables: Tables, table: str, keys: DataFrame,
                 references: Sequence[ForeignKey] = FOREIGN_KEYS) -> dict[str, DataFrame]:
    """Removed keys per table (one ``key`` column each) when ``keys`` of ``table`` go.

    A table that is reached again (tables may refer to each other in a circle,
    or to themselves) is followed only while it loses further rows.
    """
    removed = {table: keys.select(F.col(keys.columns[0]).alias("key")).distinct()}
    frontier = [table]
    while frontier:
        parent = frontier.pop(0)
        for fk in references:
            if fk.parent != parent or fk.on_delete != "cascade":
                continue
            child = tables[fk.child]
            gone = (child.join(removed[parent].withColumnRenamed("key", fk.column), fk.column,
                               "left_semi")
                    .select(F.col(TABLES[fk.child].key).alias("key")))
            if fk.child in removed:
                further = materialize(gone.join(removed[fk.child], "key", "left_anti").distinct())
                if further.isEmpty():
                    continue
                removed[fk.child] = materialize(removed[fk.child].unionByName(further))
            else:
                removed[fk.child] = gone.distinct()
            frontier.append(fk.child)
    return removed


def blockers(tables: Tables, removed: Mapping[str, DataFrame], action: str = "on_delete",
             references: Sequence[ForeignKey] = FOREIGN_KEYS) -> DataFrame | None:
    """(child_table, child_column, row_id, parent_table, value) of restricting rows."""
    parts = []
    for fk in references:
        if fk.parent not in removed or getattr(fk, action) != "restrict":
            continue
        child = tables[fk.child]
        hit = child.join(removed[fk.parent].withColumnRenamed("key", fk.column), fk.column,
                         "left_semi")
        if fk.child in removed:
            hit = hit.join(removed[fk.child].withColumnRenamed("key", TABLES[fk.child].key),
                           TABLES[fk.child].key, "left_anti")
        parts.append(hit.select(F.lit(fk.child).alias("child_table"),
                                F.lit(fk.column).alias("child_column"),
                                F.col(TABLES[fk.child].key).alias("row_id"),
                                F.lit(fk.parent).alias("parent_table"),
                                F.col(fk.column).alias("value")))
    return _union(parts)


def removed_rows(removed: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_id) for every removed row."""
    return _union([keys.select(F.lit(t).alias("table_name"), F.col("key").alias("row_id"))
                   for t, keys in removed.items()])


def apply_delete(tables: Tables, removed: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables without their removed rows."""
    return {t: tables[t].join(keys.withColumnRenamed("key", TABLES[t].key), TABLES[t].key,
                              "left_anti")
            for t, keys in removed.items()}


def rekey_references(tables: Tables, parent: str, mapping: DataFrame,
                     references: Sequence[ForeignKey] = FOREIGN_KEYS):
    """Changes that carrying ``mapping`` (old, new) into references would make.

    Returns (changes, blocking): changes are (child_table, child_column,
    row_id, old_value, new_value) for cascading references holding an old
    key; blocking rows are restricting references holding one.
    """
    old_new = mapping.select(F.col("old").alias("_old"), F.col("new").alias("_new"))
    changes, blocking = [], []
    for fk in references:
        if fk.parent != parent:
            continue
        child = tables[fk.child]
        hit = child.join(old_new, F.col(fk.column) == F.col("_old"))
        row = [F.lit(fk.child).alias("child_table"), F.lit(fk.column).alias("child_column"),
               F.col(TABLES[fk.child].key).alias("row_id")]
        if fk.on_update == "cascade":
            changes.append(hit.select(*row, F.col("_old").alias("old_value"),
                                      F.col("_new").alias("new_value")))
        else:
            blocking.append(hit.select(*row, F.col("_old").alias("value")))
    return _union(changes), _union(blocking)


def apply_rekey(tables: Tables, parent: str, mapping: DataFrame,
                references: Sequence[ForeignKey] = FOREIGN_KEYS) -> dict[str, DataFrame]:
    """The parent and every cascading child with old keys replaced by new ones."""
    old_new = mapping.select(F.col("old").alias("_old"), F.col("new").alias("_new"))
    out = {}

    def rekey(df: DataFrame, column: str) -> DataFrame:
        joined = df.join(old_new, F.col(column) == F.col("_old"), "left")
        changed = F.coalesce(F.col("_new"), F.col(column))
        return joined.select(*[changed.alias(c) if c == column else F.col(c) for c in df.columns])

    out[parent] = rekey(tables[parent], TABLES[parent].key)
    for fk in references:
        if fk.parent == parent and fk.on_update == "cascade":
            out[fk.child] = rekey(out.get(fk.child, tables[fk.child]), fk.column)
    return out
