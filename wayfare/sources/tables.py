"""Reading travel tables under their declared schema, and writing tables.

A stored table is read with its declared columns and types. Column names are
matched case-insensitively; a stored type that differs from the declaration
fails the read before any row is used, so nothing is converted silently.

Tables are always written to a new location, never over the files a plan is
reading; a job that replaces a table writes the new version beside the old
one and hands back the new path.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wayfare.schema import TABLES, TableSpec


class SchemaMismatch(ValueError):
    """A stored table does not match its declared schema."""


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(stored, T.StringType) and isinstance(declared, T.StringType):
        return True
    return stored == declared


def conform(df: DataFrame, spec: TableSpec, source: str = "") -> DataFrame:
    """Select ``spec``'s columns from ``df`` in declared order and names.

    Raises :class:`SchemaMismatch` when a declared column is missing or its
    stored type differs from the declared one.
    """
    stored = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    picked = []
    for name, dtype in spec.columns:
        field = stored.get(name.lower())
        if field is None:
            problems.append(f"missing column {name}")
        elif not _same_type(field.dataType, dtype):
            problems.append(f"{name} is {field.dataType.simpleString()}, "
                            f"declared {dtype.simpleString()}")
        else:
            picked.append(df[field.name].alias(name))
    if problems:
        where = f" in {source}" if source else ""
        raise SchemaMismatch(f"table {spec.name}{where}: " + "; ".join(problems))
    return df.select(*picked)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               spec: TableSpec | None = None) -> DataFrame:
    """Read table ``name`` stored under ``root`` with its declared schema."""
    spec = spec or TABLES[name]
    path = table_path(root, name)
    return conform(spark.read.parquet(path), spec, path)


class Tables:
    """The travel tables stored under one folder, read on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self[name]


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path`` (a new location by default)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(spark: SparkSession, df: DataFrame, path: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to the new location ``path`` and return the stored table."""
    write_table(df, path, partition_by=partition_by)
    stored = spark.read.schema(df.schema).parquet(path)
    return stored.select(*df.columns)


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def stage(spark: SparkSession, out: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The rows of ``build()``, written under ``out`` once; a rerun reads them back.

    Spark marks a finished write with the file ``_SUCCESS``. A copy without it
    was cut off; it is left alone, and the next free ``<name>-<n>`` is written.
    """
    for n in count(1):
        path = f"{out}/{name}-{n}"
        if _exists(spark, f"{path}/_SUCCESS"):
            break
        if not _exists(spark, path):
            write_table(build(), path)
            break
    return spark.read.parquet(path)


def swap_table(spark: SparkSession, name: str, path: str, namespace_location: str) -> DataFrame:
    """Point catalog table ``name`` (``db.table``) at the files in ``path``.

    The earlier version's files are left where they are: the table is an
    external one, so replacing it changes only the catalog entry. If the
    columns stay the same, the entry is re-pointed in one step. Otherwise the
    new version is first registered as ``<name>_next_<id>``, which keeps it in
    the catalog if the job stops before it has taken the old one's name. A database
    that does not exist yet is created at ``namespace_location``. A managed
    table of that name is refused, since dropping it would delete its files.
    """
    db = name.split(".")[0]
    if not spark.catalog.databaseExists(db):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{namespace_location}'")
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table; it is not replaced")
        if spark.table(name).schema == spark.read.parquet(path).schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        following = f"{name}_next_{uuid.uuid4().hex[:12]}"
        spark.catalog.createTable(following, path=path, source="parquet")
        spark.sql(f"DROP TABLE {name}")
        spark.sql(f"ALTER TABLE {following} RENAME TO {name}")
    else:
        spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)
