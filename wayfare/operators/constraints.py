"""Integrity rules as validation jobs.

Parquet tables enforce none of the rules a relational schema declares, so
each rule is a job that returns the offending rows, tagged with what they
break; the caller decides whether to fail or to set the rows aside.

* Row rules (required values, text widths, allowed values) need one pass
  over a table and no shuffle: every row yields an array of its findings,
  which is filtered and exploded.
* Key rules (primary keys, unique names) count rows per key. Primary keys
  are nearly all different, so they are first dealt out over enough tasks
  that none has to hold many of them.
* References are anti-joins of the child's non-NULL values against the
  parent's distinct keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.text import char_length_rtrim, collated
from wayfare.schema import (CHECKED_TABLES, FLIGHT_CLASSES, FOREIGN_KEYS, KEYED_TABLES, TABLES,
                            UNIQUE_RULES, ForeignKey, UniqueRule)
from wayfare.session import task_count

Tables = Mapping[str, DataFrame]


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def missing_values(df: DataFrame, table: str, columns: Sequence[str], key: str) -> DataFrame:
    """(table_name, column_name, row_id) for each NULL in ``columns``."""
    flagged = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    found = F.filter(flagged, lambda x: x.isNotNull())
    return (df.select(F.col(key).alias("row_id"), F.explode(found).alias("column_name"))
            .select(F.lit(table).alias("table_name"), "column_name", "row_id"))


def check_not_null(tables: Tables, names: Sequence[str] = CHECKED_TABLES) -> DataFrame:
    """Missing values in required columns (each table's first column included)."""
    parts = []
    for name in names:
        spec = TABLES[name]
        required = [spec.key] + [c for c in spec.required if c != spec.key]
        parts.append(missing_values(tables[name], name, required, spec.key))
    return _union(parts)


def repeated_keys(df: DataFrame, table: str, key: str | Sequence[str]) -> DataFrame:
    """(table_name, key_value, occurrences) for non-NULL keys on two or more rows.

    The ``key_value`` of a key of several columns is a struct of them.
    """
    columns = [key] if isinstance(key, str) else list(key)
    value = F.col(columns[0]) if len(columns) == 1 else F.struct(*columns)
    keys = df.dropna(subset=columns).select(value.alias("key_value"))
    return (keys.repartition(task_count(df.count()), "key_value").groupBy("key_value")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), "key_value", "occurrences"))


def check_primary_key(tables: Tables, names: Sequence[str] = KEYED_TABLES) -> DataFrame:
    """Key values held by more than one row, per table."""
    return _union([repeated_keys(tables[n], n, TABLES[n].key) for n in names])


def unique_violations(df: DataFrame, rule: UniqueRule, key: str) -> DataFrame:
    """(rule, row_id, group_size) for rows sharing a unique key with another row.

    Text columns compare ignoring case and accents; nothing is trimmed. A key
    with a NULL part is exempt.
    """
    parts = {c: (collated(c) if c in rule.collated else F.col(c)).alias(f"_k{i}")
             for i, c in enumerate(rule.columns)}
    keyed = df.dropna(subset=list(rule.columns)).select(F.col(key).alias("row_id"), *parts.values())
    key_cols = [f"_k{i}" for i in range(len(rule.columns))]
    sizes = (keyed.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("group_size"))
             .where(F.col("group_size") > 1))
    return (keyed.join(sizes, key_cols)
            .select(F.lit(rule.name).alias("rule"), "row_id", "group_size"))


def check_unique(tables: Tables, rules: Sequence[UniqueRule] = UNIQUE_RULES) -> DataFrame:
    return _union([unique_violations(tables[r.table], r, TABLES[r.table].key) for r in rules])


def orphans(child: DataFrame, parent: DataFrame, fk: ForeignKey, child_key: str) -> DataFrame:
    """(child_table, child_column, row_id, missing_value) for dangling references."""
    keys = parent.select(F.col(fk.parent_key).alias("_ref")).distinct()
    refs = (child.where(F.col(fk.column).isNotNull())
            .select(F.col(child_key).alias("row_id"), F.col(fk.column).alias("_ref")))
    return (refs.join(keys, "_ref", "left_anti")
            .select(F.lit(fk.child).alias("child_table"), F.lit(fk.column).alias("child_column"),
                    "row_id", F.col("_ref").alias("missing_value")))


def check_foreign_key(tables: Tables, keys: Sequence[ForeignKey] = FOREIGN_KEYS) -> DataFrame:
    return _union([orphans(tables[fk.child], tables[fk.parent], fk, TABLES[fk.child].key)
                   for fk in keys])


def dangling_references(tables: Tables, table: str, keys: Sequence[ForeignKey] = FOREIGN_KEYS) -> DataFrame:
    """(table_name, violations) per value that ``table`` refers to and no parent row holds.

    All references of the table are read in one scan. They meet the parents' keys
    in one grouping, dealt out by value so that a task's groups don't grow with the tables.
    """
    own = [fk for fk in keys if fk.child == table]
    held = F.array(*[F.struct(F.lit(i).alias("reference"), F.col(fk.column).alias("value")) for i, fk in enumerate(own)])
    used = tables[table].select(F.inline(held)).where("value is not null").withColumn("used", F.lit(1).cast("long"))
    known = _union([tables[fk.parent].select(F.lit(i).alias("reference"), F.col(fk.parent_key).alias("value"))
                    for i, fk in enumerate(own)]).where("value is not null").withColumn("used", F.lit(None).cast("long"))
    rows = len(own) * tables[table].count() + sum(tables[fk.parent].count() for fk in own)
    return (used.unionByName(known).repartition(task_count(rows), "reference", "value").groupBy("reference", "value")
            .agg(F.sum("used").alias("violations"), F.count_if(F.col("used").isNull()).alias("parents"))
            .where("parents = 0").select(F.lit(table).alias("table_name"), "violations"))


def over_length(df: DataFrame, table: str, widths: Mapping[str, int], key: str) -> DataFrame:
    """(table_name, column_name, row_id, length, max_length) for text over its width."""
    findings = F.array(*[
        F.when(char_length_rtrim(c) > w,
               F.struct(F.lit(c).alias("column_name"), char_length_rtrim(c).alias("length"),
                        F.lit(w).alias("max_length")))
        for c, w in widths.items()])
    found = F.filter(findings, lambda x: x.isNotNull())
    return (df.select(F.col(key).alias("row_id"), F.explode(found).alias("f"))
            .select(F.lit(table).alias("table_name"), F.col("f.column_name").alias("column_name"),
                    "row_id", F.col("f.length").cast("int").alias("length"),
                    F.col("f.max_length").cast("int").alias("max_length")))


LENGTH_TABLES = ("continents", "countries", "cities", "customers", "hotels", "flights",
                 "employees", "packages")


def check_length(tables: Tables, names: Sequence[str] = LENGTH_TABLES) -> DataFrame:
    return _union([over_length(tables[n], n, TABLES[n].widths, TABLES[n].key) for n in names])


def outside_domain(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` is set and equals none of ``allowed`` by collation."""
    ok = collated(column).isin([collated(F.lit(v)) for v in allowed])
    return df.where(F.col(column).isNotNull() & ~ok)


def check_enum(flights: DataFrame, allowed: Sequence[str] = FLIGHT_CLASSES) -> DataFrame:
    """Flights whose class is outside the allowed list."""
    return outside_domain(flights, "fli_class", allowed).select("fli_id", "fli_class")


def row_rule_findings(df: DataFrame, table: str) -> DataFrame:
    """(table_name, rule) for every row-level finding of ``table``, in one pass.

    Required values, text widths and, for flights, the allowed classes are
    all evaluated on the same scan; each finding becomes one row.
    """
    spec = TABLES[table]
    found = []
    if table in CHECKED_TABLES:
        required = [spec.key] + [c for c in spec.required if c != spec.key]
        found += [F.when(F.col(c).isNull(), F.lit("not_null")) for c in required]
    if table in LENGTH_TABLES:
        found += [F.when(char_length_rtrim(c) > w, F.lit("length")) for c, w in spec.widths.items()]
    if table == "flights":
        allowed = collated("fli_class").isin([collated(F.lit(v)) for v in FLIGHT_CLASSES])
        found.append(F.when(F.col("fli_class").isNotNull() & ~allowed, F.lit("enum")))
    rules = F.filter(F.array(*found), lambda x: x.isNotNull())
    return df.select(F.lit(table).alias("table_name"), F.explode(rules).alias("rule"))


def integrity_audit(tables: Tables) -> DataFrame:
    """(table_name, rule, violations) per table and rule with findings.

    Row-level rules and references take one scan per table each; key rules add
    one aggregation each.
    """
    unique_tables = F.element_at(F.split(F.col("rule"), r"\."), 1)
    row_tables = sorted(set(CHECKED_TABLES) | set(LENGTH_TABLES))
    found = [row_rule_findings(tables[t], t) for t in row_tables] + [
        check_primary_key(tables).select("table_name", F.lit("primary_key").alias("rule")),
        check_unique(tables).select(unique_tables.alias("table_name"), F.lit("unique").alias("rule"))]
    dangling = _union([dangling_references(tables, t) for t in dict.fromkeys(fk.child for fk in FOREIGN_KEYS)])
    counted = _union(found).withColumn("violations", F.lit(1).cast("long")).unionByName(
        dangling.withColumn("rule", F.lit("foreign_key")))
    return counted.groupBy("table_name", "rule").agg(F.sum("violations").alias("violations"))
