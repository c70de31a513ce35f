"""Merging places that are stored twice under different spellings.

Names are compared normalised, ignoring case and accents. Of equal places the
one with the lowest id stays, and everything that refers to another one is
pointed at it. Continents are merged first and countries next, so that cities
are compared within their merged country.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions.text import normalized_key
from wayfare.schema import FOREIGN_KEYS, TABLES
from wayfare.session import materialize, run_dir
from wayfare.sources.tables import Tables, write_and_read, write_table

# Place tables, parents first, with the name column and what else has to be equal.
PLACES = (("continents", "cont_name", ()), ("countries", "ctry_name", ()), ("cities", "cit_name", ("id_country",)))
CHANGED_TABLES = ("continents", "countries", "cities", "hotels", "flights", "packages")


def merged_rows(places: DataFrame, key: str, name: str, same: tuple[str, ...] = ()) -> DataFrame:
    """(row_id, kept_id) of every row that another one with an equal name and a lower id replaces.

    Only names held by several rows are joined back to the table.
    """
    named = places.where(F.col(name).isNotNull()).select(
        F.col(key).alias("row_id"), normalized_key(name).alias("_name"), *same)
    groups = named.groupBy("_name", *same).agg(F.min("row_id").alias("kept_id"), F.max("row_id").alias("_last"))
    return (named.join(groups.where("kept_id < _last"), ["_name", *same]).where("row_id != kept_id")
            .select("row_id", "kept_id"))


def point_at_kept(rows: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """``rows`` with every merged id in ``column`` replaced by the kept one."""
    found = merged.select(F.col("row_id").alias(column), F.col("kept_id").alias("_kept"))
    joined = rows.join(found, column, "left")
    return joined.select(*[F.coalesce("_kept", column).alias(c) if c == column else F.col(c) for c in rows.columns])


def merge_duplicate_places(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """((table_name, row_id, kept_id) of the merged rows, all tables that change)."""
    changed = {name: tables[name] for name in CHANGED_TABLES}
    log = []
    for table, name, same in PLACES:
        key = TABLES[table].key
        merged = materialize(merged_rows(changed[table], key, name, same))
        log.append(merged.select(F.lit(table).alias("table_name"), "row_id", "kept_id"))
        changed[table] = changed[table].join(merged.select(F.col("row_id").alias(key)), key, "left_anti")
        for fk in FOREIGN_KEYS:
            if fk.parent == table:
                changed[fk.child] = point_at_kept(changed[fk.child], fk.column, merged)
    return reduce(DataFrame.unionByName, log), changed


def merge_duplicate_places_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge repeated places and write every table that names them; the rows merged away."""
    log, changed = merge_duplicate_places(Tables(spark, root))
    out = run_dir(spark, "merge_duplicate_places")
    for name, rows in changed.items():
        write_table(rows, f"{out}/{name}.parquet")
    return write_and_read(spark, log, f"{out}/merged.parquet")


def _merged_sql(table: str, key: str, name: str, same: str = "") -> str:
    equal = f"lower(strip_accents(trim(upper({name}), ' '))){same}"
    return (f"SELECT {key} AS row_id, min({key}) OVER (PARTITION BY {equal}) AS kept_id "
            f"FROM {table} WHERE {name} IS NOT NULL")


MERGE_DUPLICATE_PLACES_SQL = f"""
WITH k AS ({_merged_sql("continents", "cont_id", "cont_name")}),
n AS ({_merged_sql("countries", "ctry_id", "ctry_name")}),
c AS ({_merged_sql("cities LEFT JOIN n ON n.row_id = id_country", "cit_id", "cit_name", ", coalesce(n.kept_id, id_country)")})
SELECT 'continents' AS table_name, row_id, kept_id FROM k WHERE row_id <> kept_id
UNION ALL SELECT 'countries', row_id, kept_id FROM n WHERE row_id <> kept_id
UNION ALL SELECT 'cities', row_id, kept_id FROM c WHERE row_id <> kept_id
"""
