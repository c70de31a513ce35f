"""Package repricing from hotel rates, round-trip fares and fixed fees.

Repricing is a sequence of four updates in which later steps overwrite
earlier ones and none reads the price, so it reduces to one first-match rule
per package (``nights`` is end date minus start date in days, signed):

1. transport included and a bus:                 rate * nights + bus fee
2. transport included, a flight, no hotel row:   fare
3. transport included, a flight, a hotel row:    fare + rate * nights
4. transport not included:                       rate * nights + base fee
5. otherwise (flag NULL, or neither bus nor flight): price unchanged

``rate`` is the city's lowest non-NULL nightly rate and ``fare`` its cheapest
round trip. A NULL operand in rules 1 to 4 gives NULL. Hotels and fares are
first reduced to one row per city, then joined once to the packages; the
rule is applied in a single projection and the table written once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.operators.lookup import checked_value, single_value_lookup
from wayfare.plans.fares import CHEAPEST_ROUND_TRIP_SQL, cheapest_round_trip, register_fare_view
from wayfare.session import run_dir
from wayfare.sources.tables import Tables, write_and_read

PRICE = T.DecimalType(10, 2)
BUS_FEE = 100
BASE_FEE = 50
CURRENCY = "EUR"


def hotel_rates(hotels: DataFrame) -> DataFrame:
    """(city_id, rate, hotels): lowest non-NULL nightly rate and hotel rows per city."""
    return hotels.groupBy(F.col("hot_loc_id").alias("city_id")).agg(
        F.min("hot_price_per_night").alias("rate"),
        F.count(F.lit(1)).alias("hotels"))


def city_hotel_rate(hotels: DataFrame) -> DataFrame:
    """Per city, the rate of its only hotel; NULL and flagged when there are several."""
    lookup = single_value_lookup(hotels, "hot_loc_id", "hot_price_per_night", on_multiple="null",
                                 key_alias="city_id", value_alias="rate")
    return lookup.select("city_id", F.col("matches").alias("hotels"),
                         F.col("rate").cast(PRICE).alias("rate"), "ambiguous")


def city_prices(hotels: DataFrame, fares: DataFrame) -> DataFrame:
    """(city_id, rate, hotels, fare, round_trips): everything pricing reads, per city."""
    return hotel_rates(hotels).join(cheapest_round_trip(fares), "city_id", "full")


def _priced_inputs(packages: DataFrame, hotels: DataFrame, fares: DataFrame) -> DataFrame:
    # One join of the (wide) package rows with one per-city table.
    per_city = city_prices(hotels, fares).withColumnRenamed("city_id", "pack_location_id")
    return (packages.join(per_city, "pack_location_id", "left")
            .withColumn("nights", F.datediff("pack_end_date", "pack_start_date"))
            .withColumn("has_hotel", F.coalesce(F.col("hotels"), F.lit(0)) > 0))


def price_rule() -> Column:
    """The number of the first rule that applies (NULL for rule 5)."""
    t = F.col("pack_transport_included")
    flight = F.col("pack_flight_no").isNotNull()
    return (F.when(t & F.col("pack_bus_no").isNotNull(), F.lit(1))
            .when(t & flight & ~F.col("has_hotel"), F.lit(2))
            .when(t & flight & F.col("has_hotel"), F.lit(3))
            .when(~t, F.lit(4)))


def _hotel_nights() -> Column:
    return F.col("rate") * F.col("nights")


def new_price(bus_fee: int = BUS_FEE, base_fee: int = BASE_FEE, strict: bool = False) -> Column:
    rule, hotel, fare = price_rule(), _hotel_nights(), F.col("fare")
    if strict:
        hotel = checked_value(hotel, F.col("hotels") > 1, "the hotel rate of a city")
        fare = checked_value(fare, F.col("round_trips") > 1, "the fare to a city")
    return (F.when(rule == 1, hotel + F.lit(bus_fee))
            .when(rule == 2, fare)
            .when(rule == 3, fare + hotel)
            .when(rule == 4, hotel + F.lit(base_fee))
            .otherwise(F.col("pack_price"))).cast(PRICE)


def reprice_packages(packages: DataFrame, hotels: DataFrame, fares: DataFrame,
                     bus_fee: int = BUS_FEE, base_fee: int = BASE_FEE,
                     currency: str = CURRENCY, strict: bool = False) -> DataFrame:
    """Every package with its recomputed price and currency; other columns unchanged.

    Of several hotels or fares in a city the cheapest counts. With ``strict``
    the job fails instead if a package's rule reads such a rate or fare.
    """
    priced = _priced_inputs(packages, hotels, fares).withColumns({
        "pack_price": new_price(bus_fee, base_fee, strict),
        "pack_price_currency": F.lit(currency)})
    return priced.select(*packages.columns)


def price_flight_hotel(packages: DataFrame, hotels: DataFrame, fares: DataFrame) -> DataFrame:
    """Packages with transport and a flight: fare + rate * nights."""
    p = _priced_inputs(packages, hotels, fares)
    return (p.where(F.col("pack_transport_included") & F.col("pack_flight_no").isNotNull())
            .select("pack_id", (F.col("fare") + _hotel_nights()).cast(PRICE).alias("price")))


def price_bus_hotel(packages: DataFrame, hotels: DataFrame, bus_fee: int = BUS_FEE) -> DataFrame:
    """Packages with transport by bus: rate * nights + bus fee."""
    rates = hotel_rates(hotels).withColumnRenamed("city_id", "pack_location_id")
    p = (packages.where(F.col("pack_transport_included") & F.col("pack_bus_no").isNotNull())
         .join(rates, "pack_location_id", "left")
         .withColumn("nights", F.datediff("pack_end_date", "pack_start_date")))
    return p.select("pack_id", (_hotel_nights() + F.lit(bus_fee)).cast(PRICE).alias("price"))


def price_hotel_only(packages: DataFrame, hotels: DataFrame, base_fee: int = BASE_FEE) -> DataFrame:
    """Packages without transport: rate * nights + base fee."""
    rates = hotel_rates(hotels).withColumnRenamed("city_id", "pack_location_id")
    p = (packages.where(~F.col("pack_transport_included"))
         .join(rates, "pack_location_id", "left")
         .withColumn("nights", F.datediff("pack_end_date", "pack_start_date")))
    return p.select("pack_id", (_hotel_nights() + F.lit(base_fee)).cast(PRICE).alias("price"))


def price_flight_only(packages: DataFrame, hotels: DataFrame, fares: DataFrame) -> DataFrame:
    """Flight packages without a bus in a city with no hotel: the fare alone."""
    hotel_cities = hotels.select(F.col("hot_loc_id").alias("pack_location_id")).distinct()
    trips = cheapest_round_trip(fares).withColumnRenamed("city_id", "pack_location_id")
    p = (packages.where(F.col("pack_transport_included") & F.col("pack_flight_no").isNotNull()
                        & F.col("pack_bus_no").isNull())
         .join(hotel_cities, "pack_location_id", "left_anti")
         .join(trips, "pack_location_id", "left"))
    return p.select("pack_id", F.col("fare").cast(PRICE).alias("price"))


def ambiguous_price_lookups(packages: DataFrame, hotels: DataFrame, fares: DataFrame) -> DataFrame:
    """Packages whose rule reads a hotel rate or a fare that is not unique in the city."""
    p = _priced_inputs(packages, hotels, fares).withColumn("rule", price_rule())
    hotels_n = F.coalesce(F.col("hotels"), F.lit(0)).cast("long")
    trips_n = F.coalesce(F.col("round_trips"), F.lit(0)).cast("long")
    reads_hotel = F.col("rule").isin(1, 3, 4)
    reads_fare = F.col("rule").isin(2, 3)
    return (p.where((reads_hotel & (hotels_n > 1)) | (reads_fare & (trips_n > 1)))
            .select("pack_id", F.col("pack_location_id").alias("location_id"),
                    F.col("rule").cast("int").alias("rule"), hotels_n.alias("hotels"),
                    trips_n.alias("round_trips")))


def package_price_changes(packages: DataFrame, hotels: DataFrame, fares: DataFrame) -> DataFrame:
    """Audit of repricing: (pack_id, rule, old_price, new_price, changed).

    ``rule`` is the first rule that applies, 5 when the price is kept.
    """
    p = _priced_inputs(packages, hotels, fares)
    new = new_price()
    return p.select("pack_id", F.coalesce(price_rule(), F.lit(5)).cast("int").alias("rule"),
                    F.col("pack_price").alias("old_price"), new.alias("new_price"),
                    (~new.eqNullSafe(F.col("pack_price"))).alias("changed"))


def _inputs(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return t.packages, t.hotels, register_fare_view(t.flights)


def reprice_packages_job(spark: SparkSession, root: str) -> DataFrame:
    """Reprice all packages and write the new table to a new location."""
    packages, hotels, fares = _inputs(spark, root)
    out = reprice_packages(packages, hotels, fares)
    path = f"{run_dir(spark, 'reprice_packages')}/packages.parquet"
    return write_and_read(spark, out, path)


def price_flight_hotel_job(spark: SparkSession, root: str) -> DataFrame:
    """Price of each package with transport and a flight: fare plus hotel nights."""
    return price_flight_hotel(*_inputs(spark, root))


def price_bus_hotel_job(spark: SparkSession, root: str) -> DataFrame:
    """Price of each bus package: hotel nights plus the bus fee."""
    t = Tables(spark, root)
    return price_bus_hotel(t.packages, t.hotels)


def price_hotel_only_job(spark: SparkSession, root: str) -> DataFrame:
    """Price of each package without transport: hotel nights plus the base fee."""
    t = Tables(spark, root)
    return price_hotel_only(t.packages, t.hotels)


def price_flight_only_job(spark: SparkSession, root: str) -> DataFrame:
    """Price of each flight package in a city without a hotel: the fare alone."""
    return price_flight_only(*_inputs(spark, root))


def package_price_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Old and new price of every package with the rule that sets it."""
    return package_price_changes(*_inputs(spark, root))


def city_hotel_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Per city, the rate of its only hotel, flagged when several hotels make it ambiguous."""
    return city_hotel_rate(Tables(spark, root).hotels)


def ambiguous_price_lookups_job(spark: SparkSession, root: str) -> DataFrame:
    """Packages whose price rule reads a rate or fare that is not unique in the city."""
    return ambiguous_price_lookups(*_inputs(spark, root))


# The results stated in SQL (DuckDB dialect), for the tests: the four updates
# applied in sequence, as written.
_CITY_RATE = "(SELECT min(h.hot_price_per_night) FROM hotels h WHERE h.hot_loc_id = p.pack_location_id)"
_HAS_HOTEL = "EXISTS (SELECT 1 FROM hotels h WHERE h.hot_loc_id = p.pack_location_id)"
_CITY_FARE = ("(SELECT c.fare FROM (" + CHEAPEST_ROUND_TRIP_SQL + ") c "
              "WHERE c.city_id = p.pack_location_id)")
_NIGHTS = "date_diff('day', p.pack_start_date, p.pack_end_date)"

REPRICE_PACKAGES_SQL = f"""
WITH s0 AS (SELECT p.*, {_CITY_RATE} AS rate, {_HAS_HOTEL} AS has_hotel, {_CITY_FARE} AS fare,
                   {_NIGHTS} AS nights FROM packages p),
s1 AS (SELECT * REPLACE (CASE WHEN pack_transport_included AND pack_flight_no IS NOT NULL
                              THEN CAST(fare + rate * nights AS DECIMAL(10,2)) ELSE pack_price END AS pack_price) FROM s0),
s2 AS (SELECT * REPLACE (CASE WHEN pack_transport_included AND pack_bus_no IS NOT NULL
                              THEN CAST(rate * nights + {BUS_FEE} AS DECIMAL(10,2)) ELSE pack_price END AS pack_price) FROM s1),
s3 AS (SELECT * REPLACE (CASE WHEN pack_transport_included = false
                              THEN CAST(rate * nights + {BASE_FEE} AS DECIMAL(10,2)) ELSE pack_price END AS pack_price) FROM s2),
s4 AS (SELECT * REPLACE (CASE WHEN pack_transport_included AND pack_flight_no IS NOT NULL
                                   AND pack_bus_no IS NULL AND NOT has_hotel
                              THEN CAST(fare AS DECIMAL(10,2)) ELSE pack_price END AS pack_price) FROM s3)
SELECT pack_id, pack_title, pack_description, pack_location_id, pack_hotel_id, pack_duration,
       pack_price, 'EUR' AS pack_price_currency, pack_ppl_no, pack_start_date, pack_end_date,
       pack_discount_at, pack_discount_amnt, pack_transport_included, pack_flight_no, pack_bus_no
FROM s4
"""

PRICE_FLIGHT_HOTEL_SQL = f"""
SELECT p.pack_id, CAST({_CITY_FARE} + {_CITY_RATE} * {_NIGHTS} AS DECIMAL(10,2)) AS price
FROM packages p WHERE p.pack_transport_included AND p.pack_flight_no IS NOT NULL
"""

PRICE_BUS_HOTEL_SQL = f"""
SELECT p.pack_id, CAST({_CITY_RATE} * {_NIGHTS} + {BUS_FEE} AS DECIMAL(10,2)) AS price
FROM packages p WHERE p.pack_transport_included AND p.pack_bus_no IS NOT NULL
"""

PRICE_HOTEL_ONLY_SQL = f"""
SELECT p.pack_id, CAST({_CITY_RATE} * {_NIGHTS} + {BASE_FEE} AS DECIMAL(10,2)) AS price
FROM packages p WHERE p.pack_transport_included = false
"""

PRICE_FLIGHT_ONLY_SQL = f"""
SELECT p.pack_id, CAST({_CITY_FARE} AS DECIMAL(10,2)) AS price
FROM packages p WHERE p.pack_transport_included AND p.pack_flight_no IS NOT NULL
  AND p.pack_bus_no IS NULL AND NOT {_HAS_HOTEL}
"""

CITY_HOTEL_RATE_SQL = """
SELECT hot_loc_id AS city_id, CAST(count(*) AS BIGINT) AS hotels,
       CASE WHEN count(*) = 1 THEN min(hot_price_per_night) END AS rate,
       count(*) > 1 AS ambiguous
FROM hotels GROUP BY hot_loc_id
"""

AMBIGUOUS_PRICE_LOOKUPS_SQL = f"""
WITH p AS (
  SELECT p.pack_id, p.pack_location_id,
         (SELECT count(*) FROM hotels h WHERE h.hot_loc_id = p.pack_location_id) AS hotels,
         coalesce((SELECT c.round_trips FROM ({CHEAPEST_ROUND_TRIP_SQL}) c
                   WHERE c.city_id = p.pack_location_id), 0) AS round_trips,
         p.pack_transport_included AS t, p.pack_bus_no, p.pack_flight_no
  FROM packages p),
r AS (
  SELECT *, CASE WHEN t AND pack_bus_no IS NOT NULL THEN 1
                 WHEN t AND pack_flight_no IS NOT NULL AND hotels = 0 THEN 2
                 WHEN t AND pack_flight_no IS NOT NULL THEN 3
                 WHEN NOT t THEN 4 END AS rule
  FROM p)
SELECT pack_id, pack_location_id AS location_id, CAST(rule AS INTEGER) AS rule,
       CAST(hotels AS BIGINT) AS hotels, CAST(round_trips AS BIGINT) AS round_trips
FROM r
WHERE (rule IN (1, 3, 4) AND hotels > 1) OR (rule IN (2, 3) AND round_trips > 1)
"""

PACKAGE_PRICE_CHANGES_SQL = f"""
WITH n AS ({REPRICE_PACKAGES_SQL}),
o AS (
  SELECT p.pack_id, p.pack_price AS old_price,
         CASE WHEN p.pack_transport_included AND p.pack_bus_no IS NOT NULL THEN 1
              WHEN p.pack_transport_included AND p.pack_flight_no IS NOT NULL AND NOT {_HAS_HOTEL} THEN 2
              WHEN p.pack_transport_included AND p.pack_flight_no IS NOT NULL THEN 3
              WHEN p.pack_transport_included = false THEN 4 ELSE 5 END AS rule
  FROM packages p)
SELECT o.pack_id, CAST(o.rule AS INTEGER) AS rule, o.old_price, n.pack_price AS new_price,
       o.old_price IS DISTINCT FROM n.pack_price AS changed
FROM o JOIN n ON o.pack_id = n.pack_id
"""
