"""Trips from the hub with up to three flights, without those that another beats.

A trip beats another one to the same city if it leaves no earlier, lands no
later and costs no more, and is better in at least one of the three.

Waits may be as long as one likes, so joining every trip with every later
flight would grow with the square of a busy city's traffic. For an onward
flight, though, only those earlier arrivals matter that no other one beats on
departure and price. These are worked out per day and per month of arrival.
An onward flight then meets the few left of earlier months, the few left of
earlier days of its month, and the trips that arrive on its own day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.session import materialize
from wayfare.sources.tables import Tables

HUB = 1
PRICE = T.DecimalType(10, 2)
TRIP = ["city_id", "departure", "arrival", "price", "legs", "flights"]


def _unbeaten(trips: DataFrame, *scope: str) -> DataFrame:
    """The trips that no other one of the same scope beats on departure and price."""
    own = F.struct((-F.col("price")).alias("saving"), F.col("departure"))
    best = F.max(own).over(Window.partitionBy(*scope).orderBy(F.desc("departure")))
    return trips.withColumn("_best", best).where(F.col("_best") == own).drop("_best")


def _with_periods(df: DataFrame, time: str) -> DataFrame:
    return df.withColumns({"day": F.to_date(time), "month": F.trunc(time, "month").cast("date")})


def _arrived_before(trips: DataFrame, moments: DataFrame, scope: list[str]) -> tuple[DataFrame, DataFrame]:
    """What is left of the trips of earlier months and of earlier days, for each month and day.

    ``moments`` holds city_id, day and month. The results are keyed by city_id
    and month, and by city_id and day.
    """
    per_day = _unbeaten(_with_periods(trips, "arrival"), "city_id", "day", *scope)
    per_month = _unbeaten(per_day, "city_id", "month", *scope)
    days = moments.select("city_id", "month", F.col("day").alias("_at")).distinct()
    months = moments.select("city_id", F.col("month").alias("_at")).distinct()
    earlier_days = _unbeaten(per_day.join(days, ["city_id", "month"]).where("day < _at"), "city_id", "_at", *scope)
    earlier_months = _unbeaten(per_month.join(months, "city_id").where("month < _at"), "city_id", "_at", *scope)
    return (earlier_months.drop("day", "month").withColumnRenamed("_at", "month"),
            earlier_days.drop("day", "month").withColumnRenamed("_at", "day"))


def _extend(trips: DataFrame, flights: DataFrame, scope: list[str]) -> DataFrame:
    """``trips`` (with the city ``via`` in their middle) continued by one flight each."""
    onward = _with_periods(flights.select(
        F.col("src").alias("city_id"), "dst", "leaves", "lands", "fare", "fli_id"), "leaves")
    months, days = _arrived_before(trips, onward, scope)
    same_day = _with_periods(trips, "arrival").drop("month")
    joined = [onward.join(months, ["city_id", "month"]), onward.join(days, ["city_id", "day"]),
              onward.join(same_day, ["city_id", "day"]).where("arrival <= leaves")]
    columns = [*onward.columns, "departure", "arrival", "price", "legs", "flights", "via"]
    pairs = reduce(DataFrame.unionByName, [j.select(*columns) for j in joined])
    met = _unbeaten(pairs.where("via is null or via != dst"), "fli_id")
    return met.select(F.col("dst").alias("city_id"), "departure", F.col("lands").alias("arrival"),
                      (F.col("price") + F.col("fare")).cast(PRICE).alias("price"),
                      (F.col("legs") + 1).alias("legs"),
                      F.concat_ws(";", "flights", F.col("fli_id").cast("string")).alias("flights"),
                      F.col("city_id").alias("via"))


def _beaten_by(other: DataFrame, keys: list[str], *more):
    """The conditions of a join with trips that beat a trip ``t`` to the same city."""
    same = [F.col(f"t.{k}") == F.col(f"o.{k}") for k in keys]
    return reduce(lambda a, b: a & b, [*same, F.col("o.departure") >= F.col("t.departure"),
                                       F.col("o.price") <= F.col("t.price"), *more])


def best_of(trips: DataFrame) -> DataFrame:
    """The trips that no other one to the same city beats; equal ones all stay."""
    points = _with_periods(trips.select("city_id", "departure", "arrival", "price").distinct(), "arrival")
    months, days = _arrived_before(points, points, [])
    better = ((F.col("o.departure") > F.col("t.departure")) | (F.col("o.arrival") < F.col("t.arrival"))
              | (F.col("o.price") < F.col("t.price")))
    left = points.alias("t")
    for other, period, more in ((months, "month", []), (days, "day", []),
                                (points, "day", [F.col("o.arrival") <= F.col("t.arrival"), better])):
        left = left.join(other.alias("o"), _beaten_by(other, ["city_id", period], *more), "left_anti").alias("t")
    return trips.join(left.select("city_id", "departure", "arrival", "price"),
                      ["city_id", "departure", "arrival", "price"], "left_semi")


def trips_with_layovers(flights: DataFrame, hub: int = HUB) -> DataFrame:
    """(city_id, departure, arrival, price, legs, flights) of the best trips to every city.

    Each flight leaves from where the one before landed, at or after that
    landing; no city occurs twice. Flights without a price and flights that land
    before they leave aren't used, and repeated rows count once. ``flights``
    lists the flight ids in order, joined by ``;``.
    """
    usable = materialize(flights.where(
        "fli_price is not null and fli_end_time >= fli_start_time and fli_end_point != fli_start_point").select(
        "fli_id", F.col("fli_start_point").alias("src"), F.col("fli_end_point").alias("dst"),
        F.col("fli_start_time").alias("leaves"), F.col("fli_end_time").alias("lands"),
        F.col("fli_price").cast(PRICE).alias("fare")).where(F.col("fli_end_point") != hub).distinct())
    direct = usable.where(F.col("src") == hub).select(
        F.col("dst").alias("city_id"), F.col("leaves").alias("departure"), F.col("lands").alias("arrival"),
        F.col("fare").alias("price"), F.lit(1).alias("legs"), F.col("fli_id").cast("string").alias("flights"),
        F.lit(None).cast("long").alias("via"))
    onward = usable.where(F.col("src") != hub)
    # A trip over X may be left out for a better one over Y, even before a flight to Y: the better one's
    # own first flight to Y then beats the whole. That needs fares of 0 or more; else X and Y stay apart.
    scope = ["via"] if usable.where("fare < 0").limit(1).count() else []
    twice = materialize(_extend(direct, onward, []))
    thrice = _extend(twice, onward, scope)
    every = materialize(reduce(DataFrame.unionByName, [direct, twice, thrice]).select(*TRIP))
    return best_of(every).select(*TRIP)


def trips_with_layovers_job(spark: SparkSession, root: str) -> DataFrame:
    """The best trips from the hub to every city with up to three flights."""
    return trips_with_layovers(Tables(spark, root).flights)


TRIPS_WITH_LAYOVERS_SQL = f"""
WITH f AS MATERIALIZED (
  SELECT DISTINCT fli_id, fli_start_point AS src, fli_end_point AS dst, fli_start_time AS t0,
         fli_end_time AS t1, fli_price AS fare FROM flights
  WHERE fli_price IS NOT NULL AND fli_end_time >= fli_start_time AND fli_end_point <> {HUB}
    AND fli_start_point <> fli_end_point),
trips AS MATERIALIZED (
  SELECT dst AS city_id, t0 AS departure, t1 AS arrival, fare AS price, 1 AS legs,
         CAST(fli_id AS VARCHAR) AS flights FROM f WHERE src = {HUB}
  UNION ALL
  SELECT b.dst, a.t0, b.t1, a.fare + b.fare, 2, concat_ws(';', a.fli_id, b.fli_id)
  FROM f a JOIN f b ON b.src = a.dst AND b.t0 >= a.t1 WHERE a.src = {HUB}
  UNION ALL
  SELECT c.dst, a.t0, c.t1, a.fare + b.fare + c.fare, 3, concat_ws(';', a.fli_id, b.fli_id, c.fli_id)
  FROM f a JOIN f b ON b.src = a.dst AND b.t0 >= a.t1
  JOIN f c ON c.src = b.dst AND c.t0 >= b.t1 AND c.dst <> a.dst WHERE a.src = {HUB})
SELECT city_id, departure, arrival, CAST(price AS DECIMAL(10,2)) AS price, CAST(legs AS INTEGER) AS legs, flights
FROM trips t WHERE NOT EXISTS (
  SELECT 1 FROM trips o WHERE o.city_id = t.city_id AND o.departure >= t.departure AND o.arrival <= t.arrival
    AND o.price <= t.price AND (o.departure > t.departure OR o.arrival < t.arrival OR o.price < t.price))
"""
