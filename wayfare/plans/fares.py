"""Fare list: every one-way fare and every out-and-back pair of flights.

A flight ``a`` pairs with every strictly later flight ``b`` on the reversed
route; the pair's row carries the two departure dates and the summed price.
Because rows that agree in all columns count once, flights are first reduced
to one row per (route, departure date, price) holding the earliest and the
latest departure time of that group; those groups are the one-way rows. Two such groups give a round-trip row
exactly when the earliest outbound departure is before the latest return
departure, so the self-join emits distinct result rows only, never one row
per pair of raw flights. Both route columns are join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.sources.tables import Tables

FARE = T.DecimalType(9, 2)
CURRENCY = "EUR"
FARE_VIEW = "fare_list"


def fare_list(flights: DataFrame, currency: str = CURRENCY) -> DataFrame:
    """(from_city, destination, round_trip, date_start, date_return, price, currency)."""
    legs = flights.select(
        F.col("fli_start_point").alias("src"), F.col("fli_end_point").alias("dst"),
        F.to_date("fli_start_time").alias("day"), F.col("fli_price").alias("price"),
        F.col("fli_start_time").alias("t"))
    groups = legs.groupBy("src", "dst", "day", "price").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"))
    # The groups are the distinct one-way rows already.
    one_way = groups.select(
        F.col("src").alias("from_city"), F.col("dst").alias("destination"),
        F.lit(False).alias("round_trip"), F.col("day").alias("date_start"),
        F.lit(None).cast(T.DateType()).alias("date_return"),
        F.col("price").cast(FARE).alias("price"), F.lit(currency).alias("currency"))
    out = groups.alias("a")
    back = groups.alias("b")
    pairs = out.join(
        back,
        (F.col("b.src") == F.col("a.dst")) & (F.col("b.dst") == F.col("a.src"))
        & (F.col("a.first_t") < F.col("b.last_t")))
    round_trips = pairs.select(
        F.col("a.src").alias("from_city"), F.col("a.dst").alias("destination"),
        F.lit(True).alias("round_trip"), F.col("a.day").alias("date_start"),
        F.col("b.day").alias("date_return"),
        (F.col("a.price") + F.col("b.price")).cast(FARE).alias("price"),
        F.lit(currency).alias("currency"))
    # One-way and round-trip rows differ in their flag, so only round trips
    # (several price pairs can give one sum) need removing of repeats.
    return one_way.unionByName(round_trips.distinct())


def register_fare_view(flights: DataFrame, name: str = FARE_VIEW) -> DataFrame:
    """Register the fare list as a named view and return the view."""
    fare_list(flights).createOrReplaceTempView(name)
    return flights.sparkSession.table(name)


def cheapest_round_trip(fares: DataFrame) -> DataFrame:
    """Per destination: lowest non-NULL round-trip price and number of round trips."""
    return (fares.where(F.col("round_trip"))
            .groupBy(F.col("destination").alias("city_id"))
            .agg(F.min("price").alias("fare"),
                 F.count(F.lit(1)).alias("round_trips")))


FARE_LIST_SQL = """
SELECT DISTINCT * FROM (
  SELECT fli_start_point AS from_city, fli_end_point AS destination, false AS round_trip,
         CAST(fli_start_time AS DATE) AS date_start, CAST(NULL AS DATE) AS date_return,
         CAST(fli_price AS DECIMAL(9,2)) AS price, 'EUR' AS currency
  FROM flights
  UNION ALL
  SELECT a.fli_start_point, a.fli_end_point, true, CAST(a.fli_start_time AS DATE),
         CAST(b.fli_start_time AS DATE), CAST(a.fli_price + b.fli_price AS DECIMAL(9,2)), 'EUR'
  FROM flights a JOIN flights b
    ON b.fli_start_point = a.fli_end_point AND b.fli_end_point = a.fli_start_point
   AND a.fli_start_time < b.fli_start_time
)
"""

CHEAPEST_ROUND_TRIP_SQL = f"""
SELECT destination AS city_id, min(price) AS fare, CAST(count(*) AS BIGINT) AS round_trips
FROM ({FARE_LIST_SQL}) f WHERE round_trip GROUP BY destination
"""


def fare_list_job(spark: SparkSession, root: str) -> DataFrame:
    """Every one-way fare and out-and-back pair, registered as the view ``fare_list``."""
    return register_fare_view(Tables(spark, root).flights)


def cheapest_round_trip_job(spark: SparkSession, root: str) -> DataFrame:
    """Cheapest round-trip fare and number of round trips per destination."""
    return cheapest_round_trip(register_fare_view(Tables(spark, root).flights))
