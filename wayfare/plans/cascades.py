"""Deleting continents with their countries and cities, and re-keying cities.

Both jobs work out every affected key and every blocking row first. Only
when nothing blocks are the changed tables written, all into one new
version folder, which is marked committed after the last table is written;
a failed run leaves no committed version behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.cascade import (ChangeBlocked, apply_delete, apply_rekey, blockers,
                                       cascade_keys, rekey_references, removed_rows)
from wayfare.session import materialize, run_dir
from wayfare.sources.tables import Tables, write_table

def restrict_change(tables: Tables, continent_ids: DataFrame) -> DataFrame:
    """(child_table, child_column, row_id, city_id) blocking the delete of the continents."""
    removed = cascade_keys(tables, "continents", continent_ids)
    found = blockers(tables, removed)
    return found.select("child_table", "child_column", "row_id", F.col("value").alias("city_id"))


def delete_cascade(tables: Tables, continent_ids: DataFrame):
    """(removed rows, new tables) for deleting the continents; fails if anything blocks."""
    removed = cascade_keys(tables, "continents", continent_ids)
    found = blockers(tables, removed)
    if found is not None and found.limit(1).count() > 0:
        raise ChangeBlocked("rows refer to cities that the delete would remove")
    return removed_rows(removed), apply_delete(tables, removed)


def update_cascade(tables: Tables, mapping: DataFrame):
    """(changes, new tables) for re-keying cities; fails if a layover refers to an old id."""
    changes, blocking = rekey_references(tables, "cities", mapping)
    if blocking is not None and blocking.limit(1).count() > 0:
        raise ChangeBlocked("flight layovers refer to city ids that would change")
    return changes, apply_rekey(tables, "cities", mapping)


def commit_version(spark: SparkSession, job: str, new_tables: dict[str, DataFrame]) -> str:
    """Write all tables into one new version folder, then mark it committed."""
    version = run_dir(spark, job)
    for name, df in new_tables.items():
        write_table(df, f"{version}/{name}.parquet")
    spark.createDataFrame([(sorted(new_tables),)], "tables array<string>") \
        .coalesce(1).write.json(f"{version}/_committed")
    return version


def blocking_continents(tables: Tables) -> DataFrame:
    """Continent ids whose delete some hotel, package or flight would block."""
    every = tables["continents"].select("cont_id")
    found = restrict_change(tables, every)
    city_continent = (tables["cities"].select(F.col("cit_id").alias("city_id"), "id_country")
                      .join(tables["countries"].select(F.col("ctry_id").alias("id_country"),
                                                       "id_cont"), "id_country"))
    return found.join(city_continent, "city_id").select(F.col("id_cont").alias("cont_id")).distinct()


def deletable_continents(tables: Tables) -> DataFrame:
    """Continent ids that can be deleted with everything that cascades from them."""
    return tables["continents"].select("cont_id").join(blocking_continents(tables), "cont_id",
                                                       "left_anti")


def delete_continents(spark: SparkSession, tables: Tables, continent_ids: DataFrame) -> DataFrame:
    """Delete the continents and what cascades from them; write all changed tables together.

    Fails, writing nothing, when a restricting row exists. Returns the
    removed rows as stored in the new version.
    """
    removed, new_tables = delete_cascade(tables, materialize(continent_ids))
    version = commit_version(spark, "delete_cascade", {**new_tables, "removed_rows": removed})
    return spark.read.parquet(f"{version}/removed_rows.parquet")


def rekey_cities(spark: SparkSession, tables: Tables, mapping: DataFrame) -> DataFrame:
    """Move cities to new ids and carry them into every cascading reference.

    Fails, writing nothing, when a layover refers to an old id. Writes cities
    and the changed child tables together and returns the changed references.
    """
    changes, new_tables = update_cascade(tables, materialize(mapping))
    version = commit_version(spark, "update_cascade", {**new_tables, "changes": changes})
    return spark.read.parquet(f"{version}/changes.parquet")
