import datetime as dt
from decimal import Decimal

import pytest

from tests.conftest import assert_matches_sql, data_set, rows_of
from wayfare.plans import fares, pricing

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", SETS)
@pytest.mark.parametrize("job,sql", [
    (fares.fare_list_job, fares.FARE_LIST_SQL),
    (fares.cheapest_round_trip_job, fares.CHEAPEST_ROUND_TRIP_SQL),
    (pricing.reprice_packages_job, pricing.REPRICE_PACKAGES_SQL),
    (pricing.price_flight_hotel_job, pricing.PRICE_FLIGHT_HOTEL_SQL),
    (pricing.price_bus_hotel_job, pricing.PRICE_BUS_HOTEL_SQL),
    (pricing.price_hotel_only_job, pricing.PRICE_HOTEL_ONLY_SQL),
    (pricing.price_flight_only_job, pricing.PRICE_FLIGHT_ONLY_SQL),
    (pricing.city_hotel_rate_job, pricing.CITY_HOTEL_RATE_SQL),
    (pricing.ambiguous_price_lookups_job, pricing.AMBIGUOUS_PRICE_LOOKUPS_SQL),
])
def test_matches_sql(spark, name, job, sql):
    root = data_set(name)
    assert_matches_sql(job(spark, root), root, sql)


FLIGHT_COLS = ("fli_id long, fli_start_point long, fli_end_point long, fli_start_time timestamp_ntz, "
               "fli_price decimal(8,2)")


def _flights(spark, rows):
    return spark.createDataFrame(rows, FLIGHT_COLS)


def test_fare_pairs_every_later_return(spark):
    t = dt.datetime
    rows = [
        (1, 0, 5, t(2017, 1, 1, 8), Decimal("100")),
        (2, 5, 0, t(2017, 1, 3, 8), Decimal("50")),
        (3, 5, 0, t(2017, 1, 5, 8), Decimal("60")),
        (4, 5, 0, t(2017, 1, 1, 8), Decimal("70")),    # same time as flight 1: no pair
        (5, 0, 5, t(2017, 1, 1, 9), Decimal("100")),   # same day and price as 1
        (6, 0, 5, t(2017, 1, 2, 9), None),
        (6, 0, 5, t(2017, 1, 2, 9), None),             # an exact repeat
    ]
    got = rows_of(fares.fare_list(_flights(spark, rows)))
    d = dt.date
    trips = sorted((r for r in got if r[2]), key=str)
    assert trips == sorted([
        (0, 5, True, d(2017, 1, 1), d(2017, 1, 3), Decimal("150"), "EUR"),
        (0, 5, True, d(2017, 1, 1), d(2017, 1, 5), Decimal("160"), "EUR"),
        (0, 5, True, d(2017, 1, 2), d(2017, 1, 3), None, "EUR"),
        (0, 5, True, d(2017, 1, 2), d(2017, 1, 5), None, "EUR"),
        (5, 0, True, d(2017, 1, 1), d(2017, 1, 1), Decimal("170"), "EUR"),
        (5, 0, True, d(2017, 1, 1), d(2017, 1, 2), None, "EUR"),
    ], key=str)
    one_way = sorted((r for r in got if not r[2]), key=str)
    assert one_way == sorted([
        (0, 5, False, d(2017, 1, 1), None, Decimal("100"), "EUR"),
        (0, 5, False, d(2017, 1, 2), None, None, "EUR"),
        (5, 0, False, d(2017, 1, 1), None, Decimal("70"), "EUR"),
        (5, 0, False, d(2017, 1, 3), None, Decimal("50"), "EUR"),
        (5, 0, False, d(2017, 1, 5), None, Decimal("60"), "EUR"),
    ], key=str)


def test_fare_list_plan_has_no_cartesian_product(spark):
    plan = fares.fare_list_job(spark, data_set("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_reprice_is_idempotent(spark):
    root = data_set("odd")
    from wayfare.sources.tables import Tables
    t = Tables(spark, root)
    fl = fares.register_fare_view(t.flights)
    once = pricing.reprice_packages(t.packages, t.hotels, fl)
    twice = pricing.reprice_packages(once, t.hotels, fl)
    assert rows_of(once) == rows_of(twice)


@pytest.mark.parametrize("name", SETS)
def test_price_changes_match_sql(spark, name):
    root = data_set(name)
    assert_matches_sql(pricing.package_price_changes_job(spark, root), root,
                       pricing.PACKAGE_PRICE_CHANGES_SQL)


def test_strict_repricing_fails_only_where_an_ambiguous_rate_is_read(spark):
    day = dt.date
    packages = spark.createDataFrame(
        [(1, 5, day(2017, 1, 1), day(2017, 1, 3), False, None, None, None, None),
         (2, 6, day(2017, 1, 1), day(2017, 1, 3), None, None, None, Decimal("7"), None)],
        "pack_id long, pack_location_id long, pack_start_date date, pack_end_date date, "
        "pack_transport_included boolean, pack_bus_no long, pack_flight_no long, "
        "pack_price decimal(10,2), pack_price_currency string")
    no_fares = fares.fare_list(_flights(spark, []))

    def prices(cities, strict):
        hotels = spark.createDataFrame([(c, Decimal(10 * i + 10)) for i, c in enumerate(cities)],
                                       "hot_loc_id long, hot_price_per_night decimal(8,2)")
        out = pricing.reprice_packages(packages, hotels, no_fares, strict=strict)
        return {r["pack_id"]: r["pack_price"] for r in out.collect()}

    assert prices([5, 6, 6], True) == {1: 70, 2: 7}  # two hotels where the price is kept
    assert prices([5, 5, 6], False) == {1: 70, 2: 7}
    with pytest.raises(Exception, match="more than one row for the hotel rate"):
        prices([5, 5, 6], True)
