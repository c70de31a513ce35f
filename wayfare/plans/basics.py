"""Everyday travel queries, each built around one relational construct.

These are the small queries the agency's reports are made of: projections
with constants, filters, the join kinds, grouped counts and sums, ordered
lists, collated sorts, set union and the scalar functions. Each reads whole
tables and states its result in SQL beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.functions.lists import ordered_text
from wayfare.functions.text import collated, full_name, normalized_key
from wayfare.operators.lookup import single_value_lookup
from wayfare.plans.fares import FARE_LIST_SQL, fare_list
from wayfare.plans.pricing import BASE_FEE
from wayfare.sources.tables import Tables
from wayfare.sql.functions import register_list_functions, register_report_functions

HUB = 1
FARE_VIEW = "flight_price_list"


def named_view_job(spark: SparkSession, root: str) -> DataFrame:
    """The fare list registered as the view ``flight_price_list`` and read back by name."""
    fare_list(Tables(spark, root).flights).createOrReplaceTempView(FARE_VIEW)
    return spark.table(FARE_VIEW)


def project_alias_job(spark: SparkSession, root: str) -> DataFrame:
    """One-way fare rows: renamed columns plus constant flag, NULL return date and currency."""
    f = Tables(spark, root).flights
    return f.select(F.col("fli_id").alias("flight"), F.col("fli_start_point").alias("from_city"),
                    F.col("fli_end_point").alias("destination"), F.lit(False).alias("round_trip"),
                    F.lit(None).cast(T.DateType()).alias("date_return"),
                    F.lit("EUR").alias("currency"))


def filter_compare_job(spark: SparkSession, root: str) -> DataFrame:
    """Flights out of the hub that land after they leave."""
    f = Tables(spark, root).flights
    return f.where((F.col("fli_start_point") == HUB)
                   & (F.col("fli_start_time") < F.col("fli_end_time"))).select(
        "fli_id", "fli_end_point", "fli_start_time", "fli_end_time")


def filter_null_job(spark: SparkSession, root: str) -> DataFrame:
    """Packages with a flight and no bus."""
    p = Tables(spark, root).packages
    return p.where(F.col("pack_flight_no").isNotNull() & F.col("pack_bus_no").isNull()).select(
        "pack_id", "pack_flight_no")


def filter_collated_job(spark: SparkSession, root: str) -> DataFrame:
    """Countries whose continent name equals a country request's continent, by collation."""
    t = Tables(spark, root)
    asked = (t.place_requests.where((F.col("kind") == "country") & F.col("parent_name").isNotNull())
             .select(collated("parent_name").alias("k")).distinct())
    matching = t.continents.join(asked, collated("cont_name") == F.col("k"), "left_semi")
    return t.countries.join(matching.select(F.col("cont_id").alias("id_cont")), "id_cont").select(
        "ctry_id", "ctry_name", "id_cont")


def derived_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Packages with their booking count, read from a derived table of counts."""
    t = Tables(spark, root)
    d = t.bookings.groupBy("book_package_id").agg(F.count(F.lit(1)).alias("n")).alias("d")
    return (t.packages.alias("p").join(d, F.col("p.pack_id") == F.col("d.book_package_id"))
            .select(F.col("p.pack_id").alias("pack_id"), F.col("d.n").alias("bookings")))


def join_inner_job(spark: SparkSession, root: str) -> DataFrame:
    """Each booking with its customer's name and its package's title."""
    t = Tables(spark, root)
    return (t.bookings.join(t.customers, F.col("book_customer_id") == F.col("cust_id"))
            .join(t.packages, F.col("book_package_id") == F.col("pack_id"))
            .select("book_id", full_name("cust_name", "cust_surname").alias("name"), "pack_title"))


def join_comma_job(spark: SparkSession, root: str) -> DataFrame:
    """Package destinations written as a filtered product of two tables."""
    t = Tables(spark, root)
    t.packages.createOrReplaceTempView("packages")
    t.cities.createOrReplaceTempView("cities")
    return spark.sql("SELECT p.pack_id, c.cit_name FROM packages p, cities c "
                     "WHERE p.pack_location_id = c.cit_id")


def join_left_job(spark: SparkSession, root: str) -> DataFrame:
    """Every package with the number of its bookings that name a customer (0 for none)."""
    t = Tables(spark, root)
    # Counted before the join, so a package booked very often is one row in it.
    booked = t.bookings.groupBy(F.col("book_package_id").alias("pack_id")).agg(
        F.count("book_customer_id").alias("n"))
    return (t.packages.select("pack_id").join(booked, "pack_id", "left").groupBy("pack_id")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("customers_booked")))


def join_self_reverse_job(spark: SparkSession, root: str) -> DataFrame:
    """Out-and-back flight pairs: the round-trip rows of the fare list."""
    return fare_list(Tables(spark, root).flights).where("round_trip")


def join_semi_job(spark: SparkSession, root: str) -> DataFrame:
    """Cities that have at least one hotel."""
    t = Tables(spark, root)
    return t.cities.join(t.hotels.select(F.col("hot_loc_id").alias("cit_id")), "cit_id",
                         "left_semi").select("cit_id", "cit_name")


def join_anti_job(spark: SparkSession, root: str) -> DataFrame:
    """Flight packages whose city has no hotel."""
    t = Tables(spark, root)
    return (t.packages.where(F.col("pack_flight_no").isNotNull())
            .join(t.hotels.select(F.col("hot_loc_id").alias("pack_location_id")),
                  "pack_location_id", "left_anti").select("pack_id", "pack_location_id"))


def scalar_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """Each package with its city's hotel rate: NULL for none, flagged when ambiguous."""
    t = Tables(spark, root)
    rates = single_value_lookup(t.hotels, "hot_loc_id", "hot_price_per_night", on_multiple="null",
                                key_alias="pack_location_id", value_alias="rate")
    return (t.packages.select("pack_id", "pack_location_id").join(rates, "pack_location_id", "left")
            .select("pack_id", "rate", F.coalesce("ambiguous", F.lit(False)).alias("ambiguous")))


def join_normalized_name_job(spark: SparkSession, root: str) -> DataFrame:
    """Country requests resolved to the lowest continent id of their normalised name."""
    t = Tables(spark, root)
    ids = (t.continents.groupBy(normalized_key("cont_name").alias("k"))
           .agg(F.min("cont_id").alias("cont_id")))
    reqs = t.place_requests.where(F.col("kind") == "country").select(
        "req_id", normalized_key("parent_name").alias("k"))
    return reqs.join(ids, "k", "left").select("req_id", "cont_id")


def group_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Per package: bookings with a stated quantity (NULL quantities are not counted)."""
    b = Tables(spark, root).bookings
    return b.groupBy("book_package_id").agg(F.count("book_no_of_pack_purchased").alias("stated"))


def group_sum_job(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: packages bought, summing stated quantities."""
    b = Tables(spark, root).bookings
    return b.groupBy("book_customer_id").agg(
        F.sum("book_no_of_pack_purchased").alias("packages_bought"))


def group_representative_job(spark: SparkSession, root: str) -> DataFrame:
    """Per location: the title of its lowest-numbered package."""
    p = Tables(spark, root).packages
    return p.groupBy("pack_location_id").agg(F.min_by("pack_title", "pack_id").alias("title"))


def distinct_values_job(spark: SparkSession, root: str) -> DataFrame:
    """The distinct cities that hotels are in."""
    return Tables(spark, root).hotels.select("hot_loc_id").distinct()


def ordered_string_agg_job(spark: SparkSession, root: str) -> DataFrame:
    """Per country: its city names in city id order, joined with ','."""
    c = Tables(spark, root).cities
    return ordered_text(c, "cit_name", ",", ["cit_id"], group_by=["id_country"], alias="cities",
                        spread=True)


def sort_by_name_job(spark: SparkSession, root: str) -> DataFrame:
    """Cities sorted by name ignoring case and accents, ties by code points and id."""
    c = Tables(spark, root).cities
    return c.orderBy(collated("cit_name"), "cit_name", "cit_id").select("cit_id", "cit_name")


def union_distinct_job(spark: SparkSession, root: str) -> DataFrame:
    """Cities that flights leave from or fly to, each once."""
    f = Tables(spark, root).flights
    return (f.select(F.col("fli_start_point").alias("city_id"))
            .unionByName(f.select(F.col("fli_end_point").alias("city_id"))).distinct())


def fn_concat_job(spark: SparkSession, root: str) -> DataFrame:
    """Customer full names; NULL when either part is NULL."""
    c = Tables(spark, root).customers
    return c.select("cust_id", full_name("cust_name", "cust_surname").alias("name"))


def fn_concat_ws_job(spark: SparkSession, root: str) -> DataFrame:
    """Customer name and address joined with ', ', skipping missing parts."""
    c = Tables(spark, root).customers
    return c.select("cust_id", F.concat_ws(", ", "cust_name", "cust_surname", "cust_address")
                    .alias("label"))


def fn_upper_job(spark: SparkSession, root: str) -> DataFrame:
    """City names upper-cased."""
    c = Tables(spark, root).cities
    return c.select("cit_id", F.upper("cit_name").alias("name"))


def fn_trim_job(spark: SparkSession, root: str) -> DataFrame:
    """City names trimmed of spaces only, and of spaces and carriage returns."""
    c = Tables(spark, root).cities
    return c.select("cit_id", F.trim("cit_name").alias("trimmed"),
                    F.btrim("cit_name", F.lit(" \r")).alias("trimmed_cr"))


def fn_date_job(spark: SparkSession, root: str) -> DataFrame:
    """Flight departure dates."""
    f = Tables(spark, root).flights
    return f.select("fli_id", F.to_date("fli_start_time").alias("day"))


def fn_datediff_job(spark: SparkSession, root: str) -> DataFrame:
    """Package nights: end date minus start date, signed."""
    p = Tables(spark, root).packages
    return p.select("pack_id", F.datediff("pack_end_date", "pack_start_date").alias("nights"))


def fn_arithmetic_job(spark: SparkSession, root: str) -> DataFrame:
    """Hotel-only price of each package: lowest city rate times nights plus the base fee."""
    t = Tables(spark, root)
    rates = t.hotels.groupBy(F.col("hot_loc_id").alias("pack_location_id")).agg(
        F.min("hot_price_per_night").alias("rate"))
    nights = F.datediff("pack_end_date", "pack_start_date")
    return (t.packages.join(rates, "pack_location_id", "left")
            .select("pack_id", (F.col("rate") * nights + F.lit(BASE_FEE))
                    .cast(T.DecimalType(10, 2)).alias("price")))


def fn_conditional_job(spark: SparkSession, root: str) -> DataFrame:
    """A transport label per package."""
    p = Tables(spark, root).packages
    t = F.col("pack_transport_included")
    label = (F.when(t.isNull(), F.lit("unknown"))
             .when(~t, F.lit("no transport"))
             .when(F.col("pack_bus_no").isNotNull(), F.lit("bus"))
             .when(F.col("pack_flight_no").isNotNull(), F.lit("flight"))
             .otherwise(F.lit("transport to arrange")))
    return p.select("pack_id", label.alias("transport"))


def sql_scalar_function_job(spark: SparkSession, root: str) -> DataFrame:
    """``hotel_cities()`` called from SQL."""
    register_list_functions(spark, Tables(spark, root))
    return spark.sql("SELECT hotel_cities() AS cities")


def sql_table_function_job(spark: SparkSession, root: str) -> DataFrame:
    """``package_status()`` called from SQL."""
    register_report_functions(spark, Tables(spark, root))
    return spark.sql("SELECT * FROM package_status()")


# The results stated in SQL (DuckDB dialect), for the tests.
NAMED_VIEW_SQL = FARE_LIST_SQL
JOIN_SELF_REVERSE_SQL = f"SELECT * FROM ({FARE_LIST_SQL}) f WHERE round_trip"
SORT_BY_NAME_SQL = "SELECT cit_id, cit_name FROM cities"
FN_UPPER_SQL = "SELECT cit_id, upper(cit_name) AS name FROM cities"
PROJECT_ALIAS_SQL = """SELECT fli_id AS flight, fli_start_point AS from_city,
  fli_end_point AS destination, false AS round_trip, CAST(NULL AS DATE) AS date_return,
  'EUR' AS currency FROM flights"""
FILTER_COMPARE_SQL = f"""SELECT fli_id, fli_end_point, fli_start_time, fli_end_time FROM flights
  WHERE fli_start_point = {HUB} AND fli_start_time < fli_end_time"""
FILTER_NULL_SQL = """SELECT pack_id, pack_flight_no FROM packages
  WHERE pack_flight_no IS NOT NULL AND pack_bus_no IS NULL"""
FILTER_COLLATED_SQL = """SELECT ctry_id, ctry_name, id_cont FROM countries WHERE id_cont IN (
  SELECT cont_id FROM continents WHERE lower(strip_accents(cont_name)) IN (
    SELECT lower(strip_accents(parent_name)) FROM place_requests
    WHERE kind = 'country' AND parent_name IS NOT NULL))"""
DERIVED_TABLE_SQL = """SELECT p.pack_id, d.n AS bookings FROM packages p
  JOIN (SELECT book_package_id, count(*) AS n FROM bookings GROUP BY 1) d
  ON p.pack_id = d.book_package_id"""
JOIN_INNER_SQL = """SELECT b.book_id, c.cust_name || ' ' || c.cust_surname AS name, p.pack_title
  FROM bookings b JOIN customers c ON b.book_customer_id = c.cust_id
  JOIN packages p ON b.book_package_id = p.pack_id"""
JOIN_COMMA_SQL = """SELECT p.pack_id, c.cit_name FROM packages p, cities c
  WHERE p.pack_location_id = c.cit_id"""
JOIN_LEFT_SQL = """SELECT p.pack_id, count(b.book_customer_id) AS customers_booked
  FROM packages p LEFT JOIN bookings b ON b.book_package_id = p.pack_id GROUP BY p.pack_id"""
JOIN_SEMI_SQL = """SELECT cit_id, cit_name FROM cities c
  WHERE EXISTS (SELECT 1 FROM hotels h WHERE h.hot_loc_id = c.cit_id)"""
JOIN_ANTI_SQL = """SELECT pack_id, pack_location_id FROM packages p WHERE pack_flight_no IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM hotels h WHERE h.hot_loc_id = p.pack_location_id)"""
SCALAR_LOOKUP_SQL = """SELECT p.pack_id,
  CASE WHEN r.n = 1 THEN r.rate END AS rate, coalesce(r.n > 1, false) AS ambiguous
  FROM packages p LEFT JOIN (SELECT hot_loc_id, count(*) AS n, min(hot_price_per_night) AS rate
                             FROM hotels GROUP BY 1) r ON r.hot_loc_id = p.pack_location_id"""
JOIN_NORMALIZED_NAME_SQL = """SELECT r.req_id, k.cont_id FROM place_requests r
  LEFT JOIN (SELECT lower(strip_accents(trim(upper(cont_name), ' '))) AS k, min(cont_id) AS cont_id
             FROM continents GROUP BY 1) k
  ON k.k = lower(strip_accents(trim(upper(r.parent_name), ' ')))
  WHERE r.kind = 'country'"""
GROUP_COUNT_SQL = """SELECT book_package_id, count(book_no_of_pack_purchased) AS stated
  FROM bookings GROUP BY 1"""
GROUP_SUM_SQL = """SELECT book_customer_id, sum(book_no_of_pack_purchased) AS packages_bought
  FROM bookings GROUP BY 1"""
GROUP_REPRESENTATIVE_SQL = """SELECT pack_location_id, arg_min(pack_title, pack_id) AS title
  FROM packages GROUP BY 1"""
DISTINCT_VALUES_SQL = "SELECT DISTINCT hot_loc_id FROM hotels"
ORDERED_STRING_AGG_SQL = """SELECT id_country, string_agg(cit_name, ',' ORDER BY cit_id) AS cities
  FROM cities GROUP BY 1"""
UNION_DISTINCT_SQL = """SELECT fli_start_point AS city_id FROM flights
  UNION SELECT fli_end_point FROM flights"""
FN_CONCAT_SQL = "SELECT cust_id, cust_name || ' ' || cust_surname AS name FROM customers"
FN_CONCAT_WS_SQL = """SELECT cust_id, concat_ws(', ', cust_name, cust_surname, cust_address) AS label
  FROM customers"""
FN_TRIM_SQL = """SELECT cit_id, trim(cit_name, ' ') AS trimmed, trim(cit_name, ' ' || chr(13)) AS trimmed_cr
  FROM cities"""
FN_DATE_SQL = "SELECT fli_id, CAST(fli_start_time AS DATE) AS day FROM flights"
FN_DATEDIFF_SQL = """SELECT pack_id, CAST(date_diff('day', pack_start_date, pack_end_date) AS INTEGER)
  AS nights FROM packages"""
FN_ARITHMETIC_SQL = f"""SELECT p.pack_id, CAST(r.rate * date_diff('day', p.pack_start_date,
  p.pack_end_date) + {BASE_FEE} AS DECIMAL(10,2)) AS price FROM packages p
  LEFT JOIN (SELECT hot_loc_id, min(hot_price_per_night) AS rate FROM hotels GROUP BY 1) r
  ON r.hot_loc_id = p.pack_location_id"""
FN_CONDITIONAL_SQL = """SELECT pack_id, CASE WHEN pack_transport_included IS NULL THEN 'unknown'
  WHEN NOT pack_transport_included THEN 'no transport' WHEN pack_bus_no IS NOT NULL THEN 'bus'
  WHEN pack_flight_no IS NOT NULL THEN 'flight' ELSE 'transport to arrange' END AS transport
  FROM packages"""
