"""Text lists: package destinations, a continent's cities, hotel cities.

Each list is one text built from many rows. Names are sorted ignoring case
and accents (Unicode root collation, primary strength), ties by code points.
The lists differ in separator, order, repeats and the text for no items:

=====================  =========  ==========  ========  ====================================
list                   separator  order       repeats   when empty
=====================  =========  ==========  ========  ====================================
destinations           ``'; '``   name        kept      ``No packages added yet.``
a continent's cities   ``','``    city id     kept      ``No cities served for this continent.``
hotel cities           ``', '``   name        removed   NULL
=====================  =========  ==========  ========  ====================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions.lists import ordered_text
from wayfare.functions.text import collated
from wayfare.plans.reports import bookings_per_customer_package
from wayfare.sources.tables import Tables

NO_PACKAGES = "No packages added yet."
NO_CITIES = "No cities served for this continent."


def destination_list(packages: DataFrame, cities: DataFrame) -> DataFrame:
    """One text with the city of every package, sorted by name, repeats kept."""
    per_city = packages.groupBy(F.col("pack_location_id").alias("cit_id")).agg(
        F.count(F.lit(1)).alias("n"))
    items = (per_city.join(cities.select("cit_id", "cit_name"), "cit_id")
             .select("cit_name", collated("cit_name").alias("k"), "n"))
    text = ordered_text(items, "cit_name", "; ", ["k", "cit_name"], weight="n", alias="t")
    return text.select(F.coalesce("t", F.lit(NO_PACKAGES)).alias("destinations"))


def continent_city_list(continents: DataFrame, countries: DataFrame, cities: DataFrame,
                        names: DataFrame) -> DataFrame:
    """For each requested continent name, its cities' names in city id order.

    ``names`` has one column of requested names. A continent matches when its
    name equals the request ignoring case and accents; nothing is trimmed.
    """
    requested = names.select(F.col(names.columns[0]).alias("continent_name")).distinct()
    matched = requested.join(
        continents.select("cont_id", "cont_name"),
        collated("continent_name") == collated("cont_name"))
    items = (matched.select("continent_name", F.col("cont_id").alias("id_cont"))
             .join(countries.select(F.col("ctry_id").alias("id_country"), "id_cont"), "id_cont")
             .join(cities.select("cit_id", "cit_name", "id_country"), "id_country")
             .select("continent_name", "cit_id", "cit_name"))
    texts = ordered_text(items, "cit_name", ",", ["cit_id"], group_by=["continent_name"],
                         alias="t", spread=True)
    return (requested.join(texts, "continent_name", "left")
            .select("continent_name", F.coalesce("t", F.lit(NO_CITIES)).alias("cities")))


def hotel_city_list(cities: DataFrame, hotels: DataFrame) -> DataFrame:
    """One text of the distinct names of cities with a hotel, sorted by name.

    Names equal ignoring case and accents count once, spelled as the city
    with the lowest id spells it. NULL when no city has a hotel.
    """
    with_hotel = cities.join(hotels.select(F.col("hot_loc_id").alias("cit_id")).distinct(),
                             "cit_id", "left_semi")
    names = (with_hotel.groupBy(collated("cit_name").alias("k"))
             .agg(F.min_by("cit_name", "cit_id").alias("cit_name")))
    text = ordered_text(names, "cit_name", ", ", ["k"], keep_repeats=False, alias="cities")
    return text


def customer_destination_list(bookings: DataFrame, customers: DataFrame, packages: DataFrame,
                              cities: DataFrame) -> DataFrame:
    """Per customer with bookings: the cities of the booked packages, sorted by name."""
    pairs = bookings_per_customer_package(bookings)
    known = pairs.join(customers.select(F.col("cust_id").alias("customer_id")), "customer_id",
                       "left_semi")
    items = (known.join(packages.select("pack_id", F.col("pack_location_id").alias("cit_id")),
                        "pack_id")
             .join(cities.select("cit_id", "cit_name"), "cit_id")
             .select("customer_id", "cit_name", collated("cit_name").alias("k"), "n"))
    # Spread: a customer with a very large share of bookings is built by many tasks.
    return ordered_text(items, "cit_name", "; ", ["k", "cit_name"], group_by=["customer_id"],
                        weight="n", alias="destinations", count_alias="bookings", spread=True)


# The results stated in SQL (DuckDB dialect), for the tests.
# lower(strip_accents(x)) stands in for the collation.
DESTINATION_LIST_SQL = f"""
SELECT coalesce(string_agg(c.cit_name, '; ' ORDER BY lower(strip_accents(c.cit_name)), c.cit_name),
                '{NO_PACKAGES}') AS destinations
FROM packages p JOIN cities c ON p.pack_location_id = c.cit_id
"""

HOTEL_CITY_LIST_SQL = """
SELECT string_agg(name, ', ' ORDER BY k) AS cities FROM (
  SELECT lower(strip_accents(cit_name)) AS k, arg_min(cit_name, cit_id) AS name
  FROM cities c WHERE EXISTS (SELECT 1 FROM hotels h WHERE h.hot_loc_id = c.cit_id)
  GROUP BY 1)
"""

CUSTOMER_DESTINATION_LIST_SQL = """
SELECT b.book_customer_id AS customer_id,
       string_agg(ci.cit_name, '; ' ORDER BY lower(strip_accents(ci.cit_name)), ci.cit_name) AS destinations,
       CAST(count(*) AS BIGINT) AS bookings
FROM bookings b
JOIN customers cu ON b.book_customer_id = cu.cust_id
JOIN packages p ON b.book_package_id = p.pack_id
JOIN cities ci ON p.pack_location_id = ci.cit_id
GROUP BY 1
"""


def destination_list_job(spark: SparkSession, root: str) -> DataFrame:
    """One text with the city of every package, sorted by name, repeats kept."""
    t = Tables(spark, root)
    return destination_list(t.packages, t.cities)


def hotel_city_list_job(spark: SparkSession, root: str) -> DataFrame:
    """One text of the distinct names of cities with a hotel, sorted by name."""
    t = Tables(spark, root)
    return hotel_city_list(t.cities, t.hotels)


def customer_destination_list_job(spark: SparkSession, root: str) -> DataFrame:
    """Per customer with bookings, the booked cities sorted by name."""
    t = Tables(spark, root)
    return customer_destination_list(t.bookings, t.customers, t.packages, t.cities)
