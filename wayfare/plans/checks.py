"""Integrity checks of the stored travel tables, and the audit of a load.

The rules come from the table declarations in :mod:`wayfare.schema`; the
checks are in :mod:`wayfare.operators.constraints`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions.text import collated
from wayfare.operators import constraints as C
from wayfare.operators.table_keys import find_table_keys
from wayfare.schema import (CHECKED_TABLES, FLIGHT_CLASSES, FOREIGN_KEYS, KEYED_TABLES, TABLES,
                            UNIQUE_RULES)
from wayfare.session import run_dir
from wayfare.sources.tables import Tables, write_and_read


def check_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing values in required columns."""
    return C.check_not_null(Tables(spark, root))


def check_primary_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one row."""
    return C.check_primary_key(Tables(spark, root))


def check_unique_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows that break a unique name rule, compared by collation."""
    return C.check_unique(Tables(spark, root))


def check_foreign_key_job(spark: SparkSession, root: str) -> DataFrame:
    """References that point at no parent row."""
    return C.check_foreign_key(Tables(spark, root))


def check_length_job(spark: SparkSession, root: str) -> DataFrame:
    """Text values longer than their declared width."""
    return C.check_length(Tables(spark, root))


def check_enum_job(spark: SparkSession, root: str) -> DataFrame:
    """Flights whose class is outside the allowed list."""
    return C.check_enum(Tables(spark, root).flights)


KEY_SEARCH_TABLES = ("continents", "countries", "cities", "customers", "hotels", "flights", "employees",
                     "buses", "packages", "bookings", "place_requests", "package_drafts", "agent_orders",
                     "day_orders", "dump_lines", "script_lines")


def find_table_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Every column set of up to three columns that could serve as a table's key."""
    t = Tables(spark, root)
    return find_table_keys({name: t[name] for name in KEY_SEARCH_TABLES})


def repair_flight_classes(flights: DataFrame) -> DataFrame:
    """(fli_id, fli_class, clean_class, status) for every flight row.

    A class equal to an allowed one ignoring case, accents and surrounding
    white space takes the allowed spelling: status ``valid`` when it was
    already spelled so, else ``repaired``. Other values get no clean class and
    status ``unknown``; a missing class is ``missing``.
    """
    trimmed = F.trim(F.regexp_replace("fli_class", r"^[\s]+|[\s]+$", ""))
    canonical = F.lit(None).cast("string")
    for allowed in reversed(FLIGHT_CLASSES):
        canonical = F.when(collated(trimmed) == collated(F.lit(allowed)), F.lit(allowed)) \
            .otherwise(canonical)
    status = (F.when(F.col("fli_class").isNull(), F.lit("missing"))
              .when(canonical.isNull(), F.lit("unknown"))
              .when(canonical == F.col("fli_class"), F.lit("valid"))
              .otherwise(F.lit("repaired")))
    return flights.select("fli_id", "fli_class", canonical.alias("clean_class"),
                          status.alias("status"))


def repair_flight_classes_job(spark: SparkSession, root: str) -> DataFrame:
    """Flight classes mapped to the allowed spellings where they can be."""
    return repair_flight_classes(Tables(spark, root).flights)


def integrity_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Count violations per table and rule, and write the audit table."""
    audit = C.integrity_audit(Tables(spark, root))
    return write_and_read(spark, audit, f"{run_dir(spark, 'integrity_audit')}/audit.parquet")


# The results stated in SQL (DuckDB dialect), for the tests, generated from the
# same declarations.
def _key_text(col: str, collated: bool) -> str:
    return f"lower(strip_accents({col}))" if collated else col


def _not_null_sql() -> str:
    parts = []
    for name in CHECKED_TABLES:
        spec = TABLES[name]
        for col in [spec.key] + [c for c in spec.required if c != spec.key]:
            parts.append(f"SELECT '{name}' AS table_name, '{col}' AS column_name, "
                         f"{spec.key} AS row_id FROM {name} WHERE {col} IS NULL")
    return "\nUNION ALL ".join(parts)


def _primary_key_sql() -> str:
    parts = []
    for name in KEYED_TABLES:
        key = TABLES[name].key
        parts.append(f"SELECT '{name}' AS table_name, {key} AS key_value, "
                     f"CAST(count(*) AS BIGINT) AS occurrences FROM {name} "
                     f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1")
    return "\nUNION ALL ".join(parts)


def _unique_sql() -> str:
    parts = []
    for rule in UNIQUE_RULES:
        key = TABLES[rule.table].key
        cols = ", ".join(_key_text(c, c in rule.collated) for c in rule.columns)
        filled = " AND ".join(f"{c} IS NOT NULL" for c in rule.columns)
        parts.append(
            f"SELECT '{rule.name}' AS rule, row_id, group_size FROM ("
            f"SELECT {key} AS row_id, CAST(count(*) OVER (PARTITION BY {cols}) AS BIGINT) AS group_size "
            f"FROM {rule.table} WHERE {filled}) WHERE group_size > 1")
    return "\nUNION ALL ".join(parts)


def _foreign_key_sql() -> str:
    parts = []
    for fk in FOREIGN_KEYS:
        key = TABLES[fk.child].key
        parts.append(
            f"SELECT '{fk.child}' AS child_table, '{fk.column}' AS child_column, "
            f"c.{key} AS row_id, c.{fk.column} AS missing_value FROM {fk.child} c "
            f"WHERE c.{fk.column} IS NOT NULL AND c.{fk.column} NOT IN "
            f"(SELECT {fk.parent_key} FROM {fk.parent} WHERE {fk.parent_key} IS NOT NULL)")
    return "\nUNION ALL ".join(parts)


def _length_sql() -> str:
    parts = []
    for name in C.LENGTH_TABLES:
        spec = TABLES[name]
        for col, width in spec.widths.items():
            n = f"length(rtrim({col}, ' '))"
            parts.append(f"SELECT '{name}' AS table_name, '{col}' AS column_name, "
                         f"{spec.key} AS row_id, CAST({n} AS INTEGER) AS length, "
                         f"CAST({width} AS INTEGER) AS max_length FROM {name} WHERE {n} > {width}")
    return "\nUNION ALL ".join(parts)


_ALLOWED = ", ".join(f"'{v.lower()}'" for v in FLIGHT_CLASSES)
CHECK_ENUM_SQL = (f"SELECT fli_id, fli_class FROM flights WHERE fli_class IS NOT NULL "
                  f"AND lower(strip_accents(fli_class)) NOT IN ({_ALLOWED})")
CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_PRIMARY_KEY_SQL = _primary_key_sql()
CHECK_UNIQUE_SQL = _unique_sql()
CHECK_FOREIGN_KEY_SQL = _foreign_key_sql()
CHECK_LENGTH_SQL = _length_sql()

INTEGRITY_AUDIT_SQL = f"""
SELECT table_name, rule, CAST(count(*) AS BIGINT) AS violations FROM (
  SELECT table_name, 'not_null' AS rule FROM ({CHECK_NOT_NULL_SQL})
  UNION ALL SELECT table_name, 'primary_key' FROM ({CHECK_PRIMARY_KEY_SQL})
  UNION ALL SELECT split_part(rule, '.', 1), 'unique' FROM ({CHECK_UNIQUE_SQL})
  UNION ALL SELECT child_table, 'foreign_key' FROM ({CHECK_FOREIGN_KEY_SQL})
  UNION ALL SELECT table_name, 'length' FROM ({CHECK_LENGTH_SQL})
  UNION ALL SELECT 'flights', 'enum' FROM ({CHECK_ENUM_SQL}))
GROUP BY table_name, rule
"""

REPAIR_FLIGHT_CLASSES_SQL = """
SELECT fli_id, fli_class, c AS clean_class,
       CASE WHEN fli_class IS NULL THEN 'missing' WHEN c IS NULL THEN 'unknown'
            WHEN c = fli_class THEN 'valid' ELSE 'repaired' END AS status
FROM (SELECT fli_id, fli_class,
             CASE lower(strip_accents(regexp_replace(fli_class, '^\\s+|\\s+$', '', 'g')))
                  WHEN 'first' THEN 'First' WHEN 'business' THEN 'Business'
                  WHEN 'economy' THEN 'Economy' END AS c
      FROM flights)
"""
