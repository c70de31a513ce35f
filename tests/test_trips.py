"""Trips with layovers and refreshed fare lists."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, data_set, rows_of
from wayfare.plans import fare_changes, trips
from wayfare.plans.fares import fare_list
from wayfare.schema import TABLES
from wayfare.sources.tables import Tables


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_trips_match_sql(spark, name):
    root = data_set(name)
    assert_matches_sql(trips.trips_with_layovers_job(spark, root), root, trips.TRIPS_WITH_LAYOVERS_SQL)


def made_up_flights(spark, seed, lowest_fare, n=150):
    """Flights made up for the test: few cities, times and fares, so that many trips tie or cross."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        start = dt.datetime(2019, 1, 30) + dt.timedelta(hours=rng.randrange(0, 120, 6))
        end = start + dt.timedelta(hours=rng.choice([-6, 0, 0, 6, 30]))
        fare = rng.choice([None, *range(lowest_fare, lowest_fare + 4)])
        rows.append((i, rng.randint(1, 5), rng.randint(1, 5), start, end, "First", False, 0, None, None, None,
                     None if fare is None else Decimal(fare), "EUR"))
    return spark.createDataFrame(rows + rows[:5], TABLES["flights"].struct)


@pytest.mark.parametrize("seed,lowest_fare", [(1, 1), (2, 0), (3, -2)])
def test_trips_match_sql_on_crossing_trips(spark, tmp_path, seed, lowest_fare):
    made_up_flights(spark, seed, lowest_fare).coalesce(1).write.parquet(f"{tmp_path}/t")
    next((tmp_path / "t").glob("*.parquet")).rename(tmp_path / "flights.parquet")
    got = trips.trips_with_layovers(spark.read.parquet(f"{tmp_path}/flights.parquet"))
    assert_matches_sql(got, str(tmp_path), trips.TRIPS_WITH_LAYOVERS_SQL)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_refreshed_fares_equal_a_new_list(spark, name):
    t = Tables(spark, data_set(name))
    moved = t.flights.where("fli_id % 50 = 0").withColumn("fli_price", F.col("fli_price") + 10)
    after = t.flights.where(~fare_changes.backwards() & F.expr("fli_id % 40 != 0")).unionByName(moved)
    groups = fare_changes.leg_groups(t.flights, after)
    new_list, changes = fare_changes.refresh_fare_list(fare_changes.counted_fares(groups), groups)
    before, now = fare_list(t.flights), fare_list(after)
    assert rows_of(new_list.drop("pairs")) == rows_of(now)
    fares = changes.drop("change")
    assert rows_of(fares.where(changes["change"] == "added")) == rows_of(now.exceptAll(before)) != []
    assert rows_of(fares.where(changes["change"] == "removed")) == rows_of(before.exceptAll(now)) != []


def test_a_fare_stays_until_its_last_pair_goes(spark):
    columns = ["fli_start_point", "fli_end_point", "fli_start_time", "fli_end_time", "fli_price"]
    day = dt.datetime(2019, 1, 1)
    rows = [(1, 2, day, day, 10), (1, 2, day, day, 20), (2, 1, day + dt.timedelta(1), day + dt.timedelta(1), 20),
            (2, 1, day + dt.timedelta(1), day + dt.timedelta(1), 10)]
    df = spark.createDataFrame(rows, "a long, b long, c timestamp_ntz, d timestamp_ntz, e int").toDF(*columns)
    flights = df.withColumn("fli_price", F.col("fli_price").cast("decimal(8,2)"))

    def vanished(kept):
        groups = fare_changes.leg_groups(flights, kept)
        _, changes = fare_changes.refresh_fare_list(fare_changes.counted_fares(groups), groups)
        return {(r["round_trip"], int(r["price"])) for r in changes.where("change = 'removed'").collect()}

    # 10 + 20 and 20 + 10 make the same fare, so it outlives the first pair.
    assert vanished(flights.where("not (fli_start_point = 1 and fli_price = 10)")) == {(False, 10), (True, 20)}
    assert (True, 30) in vanished(flights.where("fli_start_point = 2"))
