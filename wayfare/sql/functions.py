"""The reports as SQL functions in the session catalog.

Scalar functions return one text each: ``destinations()``,
``hotel_cities()`` and ``cities_of(p_name)``. Table functions return report
rows: ``customer_status(p_cust_id)``, ``customer_status_all()`` and
``package_status()``. Parameters carry a ``p_`` prefix so that no column of
the same name can hide them. The function bodies read the tables through
temporary views of the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.plans.lists import NO_CITIES, NO_PACKAGES
from wayfare.session import task_count
from wayfare.sources.tables import Tables

LIST_TABLES = ("packages", "cities", "hotels", "countries", "continents")
REPORT_TABLES = ("customers", "bookings", "packages", "cities")

CI_AI = "UNICODE_CI_AI"

DESTINATIONS_FN = f"""
CREATE OR REPLACE TEMPORARY FUNCTION destinations() RETURNS STRING
RETURN SELECT coalesce(
  listagg(piece, '; ') WITHIN GROUP (ORDER BY k, name), '{NO_PACKAGES}')
FROM (SELECT collate(c.cit_name, '{CI_AI}') AS k, c.cit_name AS name,
             array_join(array_repeat(c.cit_name, CAST(count(*) AS INT)), '; ') AS piece
      FROM packages p JOIN cities c ON p.pack_location_id = c.cit_id
      GROUP BY c.cit_name)
"""

HOTEL_CITIES_FN = f"""
CREATE OR REPLACE TEMPORARY FUNCTION hotel_cities() RETURNS STRING
RETURN SELECT listagg(name, ', ') WITHIN GROUP (ORDER BY k)
FROM (SELECT collate(cit_name, '{CI_AI}') AS k, min_by(cit_name, cit_id) AS name
      FROM cities WHERE cit_id IN (SELECT hot_loc_id FROM hotels)
      GROUP BY collate(cit_name, '{CI_AI}'))
"""

CITIES_OF_FN = f"""
CREATE OR REPLACE TEMPORARY FUNCTION cities_of(p_name STRING) RETURNS STRING
RETURN SELECT coalesce(listagg(ci.cit_name, ',') WITHIN GROUP (ORDER BY ci.cit_id), '{NO_CITIES}')
FROM continents k JOIN countries n ON n.id_cont = k.cont_id
JOIN cities ci ON ci.id_country = n.ctry_id
WHERE collate(k.cont_name, '{CI_AI}') = collate(p_name, '{CI_AI}')
"""

# Some customers and packages hold a large share of all bookings. So prices are looked
# up in a hash table, without sorting bookings by package, and sums are taken per
# customer and slice of packages before they are taken per customer. {tasks} grows with
# the bookings, so what one task groups or sorts does not.
_SPEND_BODY = """
SELECT /*+ SHUFFLE_HASH(c) */ c.cust_id AS customer_id, concat(c.cust_name, ' ', c.cust_surname) AS name,
       CAST(sum(s.bookings) AS BIGINT) AS bookings,
       CAST(sum(s.spent) AS DECIMAL(20,2)) AS total_spent
FROM (SELECT /*+ REPARTITION({tasks}, customer) */ customer, bookings, spent
      FROM (SELECT customer, slice, count(*) AS bookings, sum(price) AS spent
            FROM (SELECT /*+ SHUFFLE_HASH(p), REPARTITION({tasks}, customer, slice) */
                         b.book_customer_id AS customer, b.book_package_id % 64 AS slice, p.pack_price AS price
                  FROM bookings b JOIN packages p ON b.book_package_id = p.pack_id)
            GROUP BY customer, slice)) s
JOIN customers c ON s.customer = c.cust_id
{where}
GROUP BY c.cust_id, c.cust_name, c.cust_surname
"""

_SPEND_COLUMNS = "customer_id BIGINT, name STRING, bookings BIGINT, total_spent DECIMAL(20,2)"

CUSTOMER_STATUS_FN = f"""
CREATE OR REPLACE TEMPORARY FUNCTION customer_status(p_cust_id BIGINT)
RETURNS TABLE ({_SPEND_COLUMNS})
RETURN {_SPEND_BODY.replace("{where}", "WHERE c.cust_id = p_cust_id")}
"""

CUSTOMER_STATUS_ALL_FN = f"""
CREATE OR REPLACE TEMPORARY FUNCTION customer_status_all()
RETURNS TABLE ({_SPEND_COLUMNS})
RETURN {_SPEND_BODY.replace("{where}", "")}
"""

PACKAGE_STATUS_FN = """
CREATE OR REPLACE TEMPORARY FUNCTION package_status()
RETURNS TABLE (location_id BIGINT, title STRING, city_name STRING, reservations BIGINT)
RETURN SELECT p.pack_location_id AS location_id, min_by(p.pack_title, p.pack_id) AS title,
              any_value(ci.cit_name) AS city_name,
              CAST(coalesce(sum(b.n), 0) AS BIGINT) AS reservations
FROM packages p
LEFT JOIN (SELECT book_package_id, count(*) AS n FROM bookings GROUP BY book_package_id) b
  ON b.book_package_id = p.pack_id
JOIN cities ci ON p.pack_location_id = ci.cit_id
GROUP BY p.pack_location_id
"""


def register_views(tables: Tables, names) -> None:
    for name in names:
        tables[name].createOrReplaceTempView(name)


def register_list_functions(spark: SparkSession, tables: Tables) -> None:
    """Register views of the list tables and the three scalar list functions."""
    register_views(tables, LIST_TABLES)
    for ddl in (DESTINATIONS_FN, HOTEL_CITIES_FN, CITIES_OF_FN):
        spark.sql(ddl)


def register_report_functions(spark: SparkSession, tables: Tables) -> None:
    """Register views of the report tables and the three table functions."""
    register_views(tables, REPORT_TABLES)
    tasks = task_count(tables["bookings"].count())
    for ddl in (CUSTOMER_STATUS_FN, CUSTOMER_STATUS_ALL_FN, PACKAGE_STATUS_FN):
        spark.sql(ddl.replace("{tasks}", str(tasks)))


def sql_list_functions_job(spark: SparkSession, root: str) -> DataFrame:
    """All three list functions in one query; the continent is continent 1."""
    register_list_functions(spark, Tables(spark, root))
    return spark.sql("""
        SELECT destinations() AS destinations, hotel_cities() AS hotel_cities,
               cities_of(cont_name) AS continent_cities
        FROM continents WHERE cont_id = 1""")


def sql_report_procedures_job(spark: SparkSession, root: str) -> DataFrame:
    """customer_status called for every customer id, through a lateral join."""
    register_report_functions(spark, Tables(spark, root))
    return spark.sql("""
        SELECT s.* FROM customers c, LATERAL customer_status(c.cust_id) s""")
