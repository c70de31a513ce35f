"""Table maintenance jobs: bulk updates, schema changes, typed rebuilds, layout.

Every job that changes a table writes the new version to a new location
under the session's shared folder and returns the stored rows; the input
files are never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.functions.numbers import date_from_text, decimal_from_text, failed
from wayfare.operators import mutations as M
from wayfare.operators.layout import cluster_by_all
from wayfare.schema import EMPLOYEES_TYPED, TABLES
from wayfare.session import run_dir
from wayfare.sources.tables import Tables, conform, swap_table, write_and_read, write_table

NAMESPACE = "travel"


def coerce_employees(employees: DataFrame) -> DataFrame:
    """(emp_id, salary, salary_error, start_date, start_date_error).

    The salary is a plain decimal numeral, spaces trimmed, rounded half away
    from zero to 2 places and below 100 in absolute value; the start date is a
    real date written yyyy-MM-dd. NULL gives NULL without an error.
    """
    salary = decimal_from_text(F.trim("emp_salary"), 4, 2)
    start = date_from_text("emp_start_date")
    return employees.select(
        "emp_id", salary.alias("salary"), failed("emp_salary", salary).alias("salary_error"),
        start.alias("start_date"), failed("emp_start_date", start).alias("start_date_error"))


def typed_employees(employees: DataFrame) -> DataFrame:
    """The staff table with salary and start date in their declared types."""
    salary = decimal_from_text(F.trim("emp_salary"), 4, 2)
    start = date_from_text("emp_start_date")
    typed = employees.withColumns({"emp_salary": salary, "emp_start_date": start})
    return typed.select(*[F.col(c).cast(t).alias(c) for c, t in EMPLOYEES_TYPED.columns])


def cluster_by(df: DataFrame, key: str, tie_breakers: list[str], partitions: int) -> DataFrame:
    """Range-cluster rows on ``key`` and sort them within each file.

    The tie-breakers join the range key, so the rows of one very frequent key
    value are split over several ranges instead of landing in one task.
    """
    keys = [key] + tie_breakers
    return df.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)


def update_all_job(spark: SparkSession, root: str) -> DataFrame:
    """Hotels with every currency set to EUR."""
    hotels = Tables(spark, root).hotels
    return M.update_all(hotels, "hot_price_currency", F.lit("EUR"))


def update_from_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing package hotels with the lowest hotel id of the city; write packages."""
    t = Tables(spark, root)
    first_hotel = t.hotels.groupBy("hot_loc_id").agg(F.min("hot_id").alias("hot_id"))
    filled = M.update_from_lookup(t.packages, "pack_hotel_id", first_hotel.withColumnRenamed(
        "hot_loc_id", "pack_location_id"), "pack_location_id", "hot_id",
        F.col("pack_hotel_id").isNull())
    stored = write_and_read(spark, filled,
                            f"{run_dir(spark, 'update_from_lookup')}/packages.parquet")
    return stored.select("pack_id", "pack_hotel_id")


def delete_where_job(spark: SparkSession, root: str) -> DataFrame:
    """Bookings without those whose quantity is below one (unknown quantities stay)."""
    bookings = Tables(spark, root).bookings
    return M.delete_where(bookings, F.col("book_no_of_pack_purchased") < 1)


def add_column_job(spark: SparkSession, root: str) -> DataFrame:
    """Hotels with a new, empty ``hot_stars`` column."""
    return M.add_column(Tables(spark, root).hotels, "hot_stars", T.ByteType())


def rename_column_job(spark: SparkSession, root: str) -> DataFrame:
    """Cities with ``cit_name`` renamed to ``city_name``."""
    return M.rename_column(Tables(spark, root).cities, "CIT_NAME", "city_name")


def retype_column_job(spark: SparkSession, root: str) -> DataFrame:
    """Hotel rates converted to decimal(5,1), flagging values that no longer fit."""
    hotels = Tables(spark, root).hotels
    return M.retype_decimal(hotels, "hot_price_per_night", 5, 1).select(
        "hot_id", "hot_price_per_night", "failed")


def coerce_types_job(spark: SparkSession, root: str) -> DataFrame:
    """Staff salary and start date typed, with conversion error flags."""
    return coerce_employees(Tables(spark, root).employees)


def replace_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the staff table with declared types as ``travel.employees``."""
    typed = typed_employees(Tables(spark, root).employees)
    path = f"{run_dir(spark, 'replace_table')}/employees.parquet"
    write_table(typed, path)
    return swap_table(spark, f"{NAMESPACE}.employees", path,
                      f"{run_dir(spark, 'namespace')}/{NAMESPACE}.db")


def table_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Packages under their declared schema; a mismatching file fails the read."""
    return Tables(spark, root).packages


def clustered_write_job(spark: SparkSession, root: str) -> DataFrame:
    """Write bookings range-clustered and sorted by package id."""
    bookings = Tables(spark, root).bookings
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = cluster_by(bookings, "book_package_id", ["book_id"], n)
    return write_and_read(spark, laid_out,
                          f"{run_dir(spark, 'clustered_write')}/bookings.parquet")


def bookings_lookup_layout_job(spark: SparkSession, root: str) -> DataFrame:
    """Write bookings so that lookups by customer and lookups by package both read few files."""
    laid_out = cluster_by_all(Tables(spark, root).bookings, ["book_customer_id", "book_package_id"])
    return write_and_read(spark, laid_out,
                          f"{run_dir(spark, 'bookings_lookup_layout')}/bookings.parquet")


def scan_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read any stored copy of table ``name`` under its declaration."""
    return conform(spark.read.parquet(path), TABLES[name], path)


# The results stated in SQL (DuckDB dialect), for the tests.
UPDATE_ALL_SQL = "SELECT * REPLACE ('EUR' AS hot_price_currency) FROM hotels"

UPDATE_FROM_LOOKUP_SQL = """
SELECT p.pack_id, coalesce(p.pack_hotel_id,
       (SELECT min(h.hot_id) FROM hotels h WHERE h.hot_loc_id = p.pack_location_id)) AS pack_hotel_id
FROM packages p
"""

DELETE_WHERE_SQL = """
SELECT * FROM bookings WHERE NOT coalesce(book_no_of_pack_purchased < 1, false)
"""

ADD_COLUMN_SQL = "SELECT *, CAST(NULL AS TINYINT) AS hot_stars FROM hotels"

RENAME_COLUMN_SQL = "SELECT cit_id, cit_name AS city_name, id_country FROM cities"

RETYPE_COLUMN_SQL = """
SELECT hot_id, CASE WHEN abs(r) < 10000 THEN CAST(r AS DECIMAL(5,1)) END AS hot_price_per_night,
       coalesce(abs(r) >= 10000, false) AS failed
FROM (SELECT hot_id, round(hot_price_per_night, 1) AS r FROM hotels)
"""

_SALARY = """CASE WHEN regexp_full_match(trim(emp_salary, ' '), '[+-]?[0-9]+([.][0-9]+)?')
                 THEN round(CAST(trim(emp_salary, ' ') AS DECIMAL(38,18)), 2) END"""
_START = """CASE WHEN regexp_full_match(emp_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(emp_start_date, '%Y-%m-%d') AS DATE) END"""

COERCE_TYPES_SQL = f"""
SELECT emp_id, CASE WHEN abs(s) < 100 THEN CAST(s AS DECIMAL(4,2)) END AS salary,
       emp_salary IS NOT NULL AND NOT coalesce(abs(s) < 100, false) AS salary_error,
       d AS start_date, emp_start_date IS NOT NULL AND d IS NULL AS start_date_error
FROM (SELECT *, {_SALARY} AS s, {_START} AS d FROM employees)
"""

REPLACE_TABLE_SQL = f"""
SELECT emp_id, emp_name, emp_surname, position_id,
       CASE WHEN abs(s) < 100 THEN CAST(s AS DECIMAL(4,2)) END AS emp_salary,
       d AS emp_start_date, emp_end_date, emp_phone_no
FROM (SELECT *, {_SALARY} AS s, {_START} AS d FROM employees)
"""

TABLE_SCAN_SQL = "SELECT * FROM packages"

CLUSTERED_WRITE_SQL = "SELECT * FROM bookings"
