"""Writing the travel tables back out as SQL dump files that load them unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.schema import TABLES
from wayfare.session import run_dir
from wayfare.sources.tables import Tables

# Parents come before the tables that refer to them.
DUMPED_TABLES = ("continents", "countries", "cities", "customers", "hotels", "flights", "employees", "buses",
                 "packages", "bookings")
# Characters written as escapes in quoted text; the backslash has to be first.
ESCAPES = (("\\", "\\\\"), ("'", "\\'"), ("\r", "\\r"), ("\n", "\\n"), ("\t", "\\t"))
CHECKS_OFF = "SET @OLD_FOREIGN_KEY_CHECKS=@@FOREIGN_KEY_CHECKS, FOREIGN_KEY_CHECKS=0;"
CHECKS_RESTORED = "SET FOREIGN_KEY_CHECKS=@OLD_FOREIGN_KEY_CHECKS;"


def sql_value(column: str, dtype: T.DataType) -> Column:
    """One value as it stands in an insert; ``NULL`` for a missing one."""
    text = F.col(column).cast("string")
    if isinstance(dtype, T.StringType):
        for character, escape in ESCAPES:
            text = F.replace(text, F.lit(character), F.lit(escape))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)
    if isinstance(dtype, (T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType)):
        text = F.concat(F.lit("'"), text, F.lit("'"))
    return F.coalesce(text, F.lit("NULL"))


def insert_statements(rows: DataFrame, table: str) -> DataFrame:
    """(table_name, row_id, statement): one single-line insert per row, repeats kept."""
    values = F.concat_ws(",", *[sql_value(f.name, f.dataType) for f in rows.schema.fields])
    return rows.select(F.lit(table).alias("table_name"), F.col(TABLES[table].key).alias("row_id"),
                       F.concat(F.lit(f"INSERT INTO `{table}` VALUES ("), values, F.lit(");")).alias("statement"))


def write_dump_files(spark: SparkSession, tables: Mapping[str, DataFrame], out: str,
                     names: Sequence[str] = DUMPED_TABLES) -> None:
    """Write each table's inserts as text files, in the order of its first column.

    The folders under ``out`` and the files in each are to be run in the order of
    their names: the first folder switches key checks off, the last restores them.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def setting(line: str) -> DataFrame:
        return spark.range(1).select(F.lit(line).alias("value"))

    setting(CHECKS_OFF).write.text(f"{out}/00_begin")
    for number, name in enumerate(names, 1):
        in_order = insert_statements(tables[name], name).repartitionByRange(parts, "row_id", "statement")
        in_order.sortWithinPartitions("row_id", "statement").select("statement").write.text(f"{out}/{number:02d}_{name}")
    setting(CHECKS_RESTORED).write.text(f"{out}/99_end")


def write_dump_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all travel tables as SQL dump files; every row's statement."""
    t = Tables(spark, root)
    write_dump_files(spark, t, run_dir(spark, "write_dump_files"))
    return reduce(DataFrame.unionByName, [insert_statements(t[name], name) for name in DUMPED_TABLES])
