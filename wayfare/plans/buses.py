"""How packages share the agency's buses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.sources.tables import Tables

BUS_DOUBLE_BOOKINGS_SQL = """
WITH used AS (SELECT pack_bus_no AS bus_id, pack_start_date AS s, pack_end_date AS e
              FROM packages WHERE pack_bus_no IS NOT NULL AND pack_start_date <= pack_end_date),
days AS (SELECT bus_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM used),
loads AS (SELECT bus_id, day, count(*) AS n FROM days GROUP BY ALL),
peaks AS (SELECT bus_id, max(n) AS most_at_once, count(*) FILTER (n > 1) AS shared_days FROM loads GROUP BY bus_id)
SELECT bus_id, (SELECT count(*) FROM used u WHERE u.bus_id = p.bus_id) AS packages, most_at_once,
       (SELECT min(day) FROM loads l WHERE l.bus_id = p.bus_id AND n = most_at_once) AS first_day, shared_days
FROM peaks p
"""


def bus_double_bookings(packages: DataFrame) -> DataFrame:
    """(bus_id, packages, most_at_once, first_day, shared_days) per bus that a package uses.

    A package uses its bus from its start to its end date, both included. No
    pair of packages and no single day is listed: each package adds one to the
    bus's load on its first day and takes it off after its last, changes are
    summed per bus and day, and a running total over those days is the load. A
    bus has at most one row per calendar day there, however many packages use it.
    """
    used = packages.where("pack_bus_no is not null and pack_start_date <= pack_end_date")
    changes = F.array(
        F.struct(F.col("pack_start_date").alias("day"), F.lit(1).alias("change"), F.lit(1).alias("begun")),
        F.struct(F.date_add("pack_end_date", 1).alias("day"), F.lit(-1).alias("change"), F.lit(0).alias("begun")))
    per_day = (used.select(F.col("pack_bus_no").alias("bus_id"), F.inline(changes)).groupBy("bus_id", "day")
               .agg(F.sum("change").alias("change"), F.sum("begun").alias("begun")))
    in_order = Window.partitionBy("bus_id").orderBy("day")
    loads = per_day.select("bus_id", "day", "begun", F.sum("change").over(in_order).alias("at_once"),
                           F.datediff(F.lead("day").over(in_order), "day").alias("days"))
    # The largest load and, of the days on which it begins, the earliest.
    peak = F.max(F.struct("at_once", (-F.unix_date("day")).alias("before")))
    return (loads.groupBy("bus_id").agg(
        F.sum("begun").alias("packages"), peak.alias("peak"),
        F.coalesce(F.sum(F.when(F.col("at_once") > 1, F.col("days"))), F.lit(0)).alias("shared_days"))
        .select("bus_id", "packages", F.col("peak.at_once").alias("most_at_once"),
                F.date_from_unix_date(-F.col("peak.before")).alias("first_day"), "shared_days"))


def bus_double_bookings_job(spark: SparkSession, root: str) -> DataFrame:
    """How many packages use each bus at once, from when, and on how many days."""
    return bus_double_bookings(Tables(spark, root).packages)
