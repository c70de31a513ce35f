"""Booking reports: customer spend, reservations per destination, revenue.

Bookings are by far the largest table and are skewed (one package draws a
large share of all bookings, some customers book a lot). Every report
therefore first counts bookings per (customer, package) or per package, a
partial aggregate that Spark combines map-side before any shuffle, and joins
the dimension tables to those counts rather than to raw booking rows.
A price sum over n bookings of one package is price * n.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.functions.text import full_name
from wayfare.sources.tables import Tables

MONEY_TOTAL = T.DecimalType(20, 2)


def bookings_per_customer_package(bookings: DataFrame) -> DataFrame:
    """(customer_id, pack_id, n): booking rows per customer and package."""
    return (bookings
            .groupBy(F.col("book_customer_id").alias("customer_id"),
                     F.col("book_package_id").alias("pack_id"))
            .agg(F.count(F.lit(1)).alias("n")))


def bookings_per_package(bookings: DataFrame) -> DataFrame:
    """(pack_id, n): booking rows per package."""
    return (bookings.groupBy(F.col("book_package_id").alias("pack_id"))
            .agg(F.count(F.lit(1)).alias("n")))


def spend_of_counts(pairs: DataFrame, customers: DataFrame, packages: DataFrame) -> DataFrame:
    """:func:`customer_spend` from booking counts ``n`` per customer_id and pack_id."""
    priced = pairs.join(packages.select("pack_id", "pack_price"), "pack_id")
    per_customer = priced.groupBy("customer_id").agg(
        F.sum("n").alias("bookings"),
        F.sum(F.col("pack_price") * F.col("n")).cast(MONEY_TOTAL).alias("total_spent"))
    names = customers.select(F.col("cust_id").alias("customer_id"),
                             full_name("cust_name", "cust_surname").alias("name"))
    return (per_customer.join(names, "customer_id")
            .select("customer_id", "name", F.col("bookings").cast("long").alias("bookings"),
                    "total_spent"))


def customer_spend(bookings: DataFrame, customers: DataFrame, packages: DataFrame) -> DataFrame:
    """Booking count and total package spend per customer who has bookings.

    Bookings join customers and packages with inner joins; every booking row
    counts, a NULL price adds nothing, and the quantity is not multiplied in.
    """
    return spend_of_counts(bookings_per_customer_package(bookings), customers, packages)


def customer_spend_for(bookings: DataFrame, customers: DataFrame, packages: DataFrame,
                       customer_ids: DataFrame | Iterable[int]) -> DataFrame:
    """:func:`customer_spend` restricted to a list of customer ids.

    ``customer_ids`` is a one-column DataFrame or a Python list; repeats are
    treated as a set. Each customer is counted on their own bookings only.
    """
    if not isinstance(customer_ids, DataFrame):
        spark = bookings.sparkSession
        customer_ids = spark.createDataFrame([(int(i),) for i in customer_ids],
                                             "customer_id long")
    wanted = customer_ids.select(F.col(customer_ids.columns[0]).cast("long")
                                 .alias("book_customer_id")).distinct()
    chosen = bookings.join(wanted, "book_customer_id", "left_semi")
    return customer_spend(chosen, customers, packages)


def package_reservations(packages: DataFrame, bookings: DataFrame, cities: DataFrame) -> DataFrame:
    """Reservations per package destination, zeros included.

    One row per location with a package and a city row. ``title`` is the
    title of the lowest package id there; every booking row of any package at
    the location counts.
    """
    return reservations_of_counts(packages, bookings_per_package(bookings), cities)


def reservations_of_counts(packages: DataFrame, counts: DataFrame, cities: DataFrame) -> DataFrame:
    """:func:`package_reservations` from booking counts ``n`` per pack_id."""
    located = (packages.select("pack_id", "pack_title", "pack_location_id")
               .join(counts, "pack_id", "left"))
    per_location = located.groupBy(F.col("pack_location_id").alias("location_id")).agg(
        F.min_by("pack_title", "pack_id").alias("title"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("reservations"))
    city = cities.select(F.col("cit_id").alias("location_id"), F.col("cit_name").alias("city_name"))
    return per_location.join(city, "location_id").select(
        "location_id", "title", "city_name", "reservations")


def revenue_by_continent(bookings: DataFrame, packages: DataFrame, cities: DataFrame,
                         countries: DataFrame, continents: DataFrame) -> DataFrame:
    """Bookings and package revenue per continent of the package's city."""
    counts = bookings_per_package(bookings)
    chain = (counts.join(packages.select("pack_id", "pack_price", "pack_location_id"), "pack_id")
             .join(cities.select(F.col("cit_id").alias("pack_location_id"), "id_country"),
                   "pack_location_id")
             .join(countries.select(F.col("ctry_id").alias("id_country"), "id_cont"), "id_country"))
    per_continent = chain.groupBy(F.col("id_cont").alias("continent_id")).agg(
        F.sum("n").cast("long").alias("bookings"),
        F.sum(F.col("pack_price") * F.col("n")).cast(MONEY_TOTAL).alias("revenue"))
    names = continents.select(F.col("cont_id").alias("continent_id"),
                              F.col("cont_name").alias("continent_name"))
    return per_continent.join(names, "continent_id").select(
        "continent_id", "continent_name", "bookings", "revenue")


def unbooked_packages(packages: DataFrame, bookings: DataFrame) -> DataFrame:
    """Packages that no booking refers to."""
    booked = bookings.select(F.col("book_package_id").alias("pack_id")).distinct()
    return (packages.select("pack_id", "pack_title", "pack_location_id")
            .join(booked, "pack_id", "left_anti"))


# The results stated in SQL (DuckDB dialect, tables registered under their
# names), for the tests.
CUSTOMER_SPEND_SQL = """
SELECT c.cust_id AS customer_id,
       c.cust_name || ' ' || c.cust_surname AS name,
       CAST(count(*) AS BIGINT) AS bookings,
       CAST(sum(p.pack_price) AS DECIMAL(20,2)) AS total_spent
FROM bookings b
JOIN customers c ON b.book_customer_id = c.cust_id
JOIN packages p ON b.book_package_id = p.pack_id
GROUP BY c.cust_id, c.cust_name, c.cust_surname
"""

PACKAGE_RESERVATIONS_SQL = """
SELECT p.pack_location_id AS location_id,
       arg_min(p.pack_title, p.pack_id) AS title,
       any_value(c.cit_name) AS city_name,
       CAST(count(b.book_package_id) AS BIGINT) AS reservations
FROM packages p
LEFT JOIN bookings b ON b.book_package_id = p.pack_id
JOIN cities c ON p.pack_location_id = c.cit_id
GROUP BY p.pack_location_id
"""

REVENUE_BY_CONTINENT_SQL = """
SELECT k.cont_id AS continent_id, any_value(k.cont_name) AS continent_name,
       CAST(count(*) AS BIGINT) AS bookings,
       CAST(sum(p.pack_price) AS DECIMAL(20,2)) AS revenue
FROM bookings b
JOIN packages p ON b.book_package_id = p.pack_id
JOIN cities c ON p.pack_location_id = c.cit_id
JOIN countries n ON c.id_country = n.ctry_id
JOIN continents k ON n.id_cont = k.cont_id
GROUP BY k.cont_id
"""

UNBOOKED_PACKAGES_SQL = """
SELECT pack_id, pack_title, pack_location_id FROM packages p
WHERE NOT EXISTS (SELECT 1 FROM bookings b WHERE b.book_package_id = p.pack_id)
"""


def customer_spend_job(spark: SparkSession, root: str) -> DataFrame:
    """Booking count and total package spend per customer who has bookings."""
    t = Tables(spark, root)
    return customer_spend(t.bookings, t.customers, t.packages)


def package_reservations_job(spark: SparkSession, root: str) -> DataFrame:
    """Reservations per package destination with a title and the city name, zeros included."""
    t = Tables(spark, root)
    return package_reservations(t.packages, t.bookings, t.cities)


def revenue_by_continent_job(spark: SparkSession, root: str) -> DataFrame:
    """Bookings and package revenue per continent of the package's city."""
    t = Tables(spark, root)
    return revenue_by_continent(t.bookings, t.packages, t.cities, t.countries, t.continents)


def unbooked_packages_job(spark: SparkSession, root: str) -> DataFrame:
    """Packages that no booking refers to."""
    t = Tables(spark, root)
    return unbooked_packages(t.packages, t.bookings)
