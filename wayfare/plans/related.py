"""Loading tables that refer to each other, so that no loaded row points at nothing.

Files arrive in any order and with key checks off. A row is accepted if each
reference it holds names an accepted row; rejecting a row therefore rejects
what refers to it, through every level. Tables are settled parents first.
Tables that refer to each other in a circle (or to themselves) are settled
together, again and again until no further row falls.

References are compared as distinct values, so a parent with very many
children costs one value per task, and only the failing values are joined back
to the (wide, skewed) rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.schema import FOREIGN_KEYS, TABLES, ForeignKey
from wayfare.session import materialize, run_dir
from wayfare.sources.tables import Tables, write_and_read

RELATED_TABLES = ("continents", "countries", "cities", "customers", "hotels", "flights", "employees",
                  "buses", "packages", "bookings")


def load_order(names: Iterable[str], references: Sequence[ForeignKey]) -> list[list[str]]:
    """Groups of tables, parents first; a group of several tables has to be settled together."""
    parents = {n: {fk.parent for fk in references if fk.child == n} for n in names}
    groups: list[list[str]] = []
    done: set[str] = set()
    while len(done) < len(parents):
        ready = [n for n in parents if n not in done and parents[n] <= done]
        found = [[n] for n in ready] or [[n for n in parents if n not in done]]
        groups += found
        done.update(n for group in found for n in group)
    return groups


def _referred(tables: Mapping[str, DataFrame], references: Sequence[ForeignKey]) -> DataFrame:
    """(column, value): the keys that each referring column may name."""
    return reduce(DataFrame.unionByName, [
        tables[fk.parent].select(F.lit(fk.column).alias("column"), F.col(fk.parent_key).alias("value"))
        for fk in references])


def failing_values(rows: DataFrame, references: Sequence[ForeignKey], accepted: Mapping[str, DataFrame],
                   given: Mapping[str, DataFrame]) -> DataFrame:
    """(column, value, cause) of the references in ``rows`` that no accepted row answers."""
    held = F.array(*[F.struct(F.lit(fk.column).alias("column"), F.col(fk.column).alias("value"))
                     for fk in references])
    values = rows.select(F.inline(held)).where("value is not null").distinct()
    failing = values.join(_referred(accepted, references), ["column", "value"], "left_anti")
    known = _referred(given, references).distinct().withColumn("known", F.lit(True))
    cause = F.when(F.col("known").isNull(), "missing").otherwise("rejected")
    return failing.join(known, ["column", "value"], "left").select("column", "value", cause.alias("cause"))


def with_causes(rows: DataFrame, references: Sequence[ForeignKey], failing: DataFrame) -> DataFrame:
    """``rows`` with ``causes``: one (column, value, cause) per failing reference."""
    found = []
    for fk in references:
        bad = failing.where(F.col("column") == fk.column).select(
            F.col("value").alias(fk.column), F.col("cause").alias(f"_{fk.column}"))
        rows = rows.join(bad, fk.column, "left")
        found.append(F.when(F.col(f"_{fk.column}").isNotNull(), F.struct(
            F.lit(fk.column).alias("column"), F.col(fk.column).alias("value"),
            F.col(f"_{fk.column}").alias("cause"))))
    return rows.withColumn("causes", F.array_compact(F.array(*found))).drop(
        *[f"_{fk.column}" for fk in references])


def _settle(group: Sequence[str], tables: Mapping[str, DataFrame], accepted: Mapping[str, DataFrame],
            references: Sequence[ForeignKey]) -> dict[str, DataFrame]:
    """The failing values of each table of ``group``, given the accepted rows of earlier groups."""
    own = {n: [fk for fk in references if fk.child == n] for n in group}
    circular = any(fk.parent in group for n in group for fk in own[n])
    standing = {n: tables[n] for n in group}
    fallen = -1
    while True:
        failing = {n: materialize(failing_values(tables[n], own[n], {**accepted, **standing}, tables))
                   for n in group if own[n]}
        total = sum(f.count() for f in failing.values()) if circular else fallen
        if total == fallen:
            return failing
        fallen = total
        standing = {n: materialize(with_causes(tables[n], own[n], failing[n]).where(F.size("causes") == 0)
                                   .select(TABLES[n].key)) if own[n] else tables[n] for n in group}


def load_related_tables(spark: SparkSession, tables: Mapping[str, DataFrame], out: str,
                        names: Sequence[str] = RELATED_TABLES,
                        references: Sequence[ForeignKey] = FOREIGN_KEYS) -> DataFrame:
    """Write the accepted rows of every table and, beside them, the rejected rows with causes.

    Returns one row per rejected row and failing reference: child_table,
    child_column, row_id, missing_value and cause. The cause is ``missing`` if
    the parent table never held that key, ``rejected`` if its row was rejected.
    """
    accepted: dict[str, DataFrame] = {}
    findings = []
    for group in load_order(names, references):
        failing = _settle(group, tables, accepted, references)
        for name in group:
            if name not in failing:
                accepted[name] = write_and_read(spark, tables[name], f"{out}/{name}.parquet")
                continue
            own = [fk for fk in references if fk.child == name]
            ruled = with_causes(tables[name], own, failing[name]).select(*tables[name].columns, "causes")
            accepted[name] = write_and_read(spark, ruled.where(F.size("causes") == 0).drop("causes"),
                                            f"{out}/{name}.parquet")
            rejected = write_and_read(spark, ruled.where(F.size("causes") > 0), f"{out}/{name}_rejected.parquet")
            findings.append(rejected.select(F.lit(name).alias("child_table"), F.col(TABLES[name].key).alias("row_id"),
                                            F.inline("causes"))
                            .select("child_table", F.col("column").alias("child_column"), "row_id",
                                    F.col("value").alias("missing_value"), "cause"))
    return reduce(DataFrame.unionByName, findings)


def load_related_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Load all travel tables without dangling references; every rejected reference with its cause."""
    return load_related_tables(spark, Tables(spark, root), run_dir(spark, "load_related_tables"))


def _related_sql() -> str:
    """The same result in SQL (DuckDB dialect), for the tests: one accepted table after the other."""
    accepted, findings = [], []
    for (name,) in load_order(RELATED_TABLES, FOREIGN_KEYS):
        conditions = ["true"]
        for fk in (fk for fk in FOREIGN_KEYS if fk.child == name):
            fails = (f"({fk.column} IS NOT NULL AND {fk.column} NOT IN "
                     f"(SELECT {fk.parent_key} FROM ok_{fk.parent} WHERE {fk.parent_key} IS NOT NULL))")
            conditions.append(f"NOT {fails}")
            findings.append(
                f"SELECT '{name}' AS child_table, '{fk.column}' AS child_column, {TABLES[name].key} AS row_id, "
                f"{fk.column} AS missing_value, CASE WHEN {fk.column} IN (SELECT {fk.parent_key} FROM {fk.parent}) "
                f"THEN 'rejected' ELSE 'missing' END AS cause FROM {name} WHERE {fails}")
        accepted.append(f"ok_{name} AS MATERIALIZED (SELECT * FROM {name} WHERE {' AND '.join(conditions)})")
    return "WITH " + ",\n".join(accepted) + "\n" + "\nUNION ALL ".join(findings)


LOAD_RELATED_TABLES_SQL = _related_sql()
