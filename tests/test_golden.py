"""A small travel agency with results worked out by hand.

All names, dates and prices are made up for the test. Each flight package
flies from city 16 on its start date and back on its end date.
"""

import datetime as dt
from decimal import Decimal

import pytest

from tests.conftest import rows_of
from wayfare.operators.cascade import ChangeBlocked
from wayfare.plans import cascades, fares, lists, places, pricing, reports
from wayfare.schema import TABLES

D = dt.date
CONTINENTS = [(1, "AFRICA"), (2, "EUROPE"), (4, "SOUTH AMERICA"), (5, "NORTH AMERICA"),
              (6, "AUSTRALIA"), (7, "ANTARCTICA"), (8, "ASIA")]
COUNTRIES = [(1, "ITALY", 2), (2, "GREECE", 2), (3, "SPAIN", 2), (4, "PORTUGAL", 2),
             (5, "GERMANY", 2), (6, "ROMANIA", 2), (7, "AUSTRIA", 2), (8, "BELGIUM", 2),
             (9, "POLAND", 2), (10, "TURKEY", 8), (11, "RUSSIA", 8), (12, "NETHERLANDS", 2),
             (13, "FRANCE", 2), (14, "AUSTRALIA", 6)]
CITIES = [(1, "ROME", 1), (2, "VENICE", 1), (3, "MILANO", 1), (4, "ATHENS", 2), (5, "BARCELONA", 3),
          (6, "PORTO", 4), (7, "BERLIN", 5), (8, "ANTALYA", 10), (9, "ISTANBUL", 10),
          (10, "MOSCOW", 11), (11, "SANKT PETERSBURG", 11), (12, "AMSTERDAM", 12), (13, "PARIS", 13),
          (14, "NISA", 13), (15, "SYDNEY", 14), (16, "BUCHAREST", 6)]
RATES = {1: 45, 2: 55, 3: 50, 4: 30, 5: 55, 6: 70, 7: 40, 8: 30, 9: 35, 12: 50, 13: 90, 15: 60}
# package: city, start, nights, transport ('bus', 'flight', 'none'), out fare, back fare
PACKAGES = {
    1: (9, D(2017, 9, 20), 7, "bus", None, None), 2: (8, D(2017, 9, 3), 7, "bus", None, None),
    3: (4, D(2017, 10, 13), 3, "bus", None, None), 4: (3, D(2017, 9, 21), 6, "flight", 130, 120),
    5: (12, D(2017, 9, 25), 8, "flight", 200, 210), 6: (7, D(2017, 12, 29), 5, "flight", 110, 100),
    7: (13, D(2017, 12, 20), 7, "flight", 320, 300), 8: (6, D(2017, 8, 25), 5, "flight", 210, 190),
    9: (14, D(2017, 9, 13), 5, "flight", 340, 350), 10: (5, D(2017, 10, 11), 4, "flight", 130, 120),
    11: (2, D(2017, 11, 16), 6, "none", None, None), 12: (15, D(2018, 3, 12), 15, "none", None, None),
}
BOOKED = {1: [7, 9], 2: [1], 3: [5], 4: [3], 5: [11], 6: [11, 4], 7: [6, 4], 8: [11], 9: [11, 7],
          10: [2, 10], 11: [8]}
PRICES = {1: 345, 2: 310, 3: 190, 4: 550, 5: 810, 6: 410, 7: 1250, 8: 750, 9: 690, 10: 470,
          11: 380, 12: 950}
TOTALS = {1: 1940, 2: 345, 3: 810, 4: 190, 5: 380, 6: 930, 7: 960, 8: 380, 9: 1630, 10: 780,
          11: 750}
RESERVATIONS = {9: 1, 8: 1, 4: 1, 3: 2, 12: 1, 7: 1, 13: 2, 6: 1, 14: 1, 5: 1, 2: 4, 15: 0}


@pytest.fixture(scope="module")
def travel(spark):
    t = {
        "continents": spark.createDataFrame(CONTINENTS, TABLES["continents"].struct),
        "countries": spark.createDataFrame(COUNTRIES, TABLES["countries"].struct),
        "cities": spark.createDataFrame(CITIES, TABLES["cities"].struct),
        "customers": spark.createDataFrame(
            [(i, f"Name{i}", f"Surname{i}", None, None) for i in range(1, 12)],
            TABLES["customers"].struct),
        "hotels": spark.createDataFrame(
            [(i + 1, city, Decimal(rate), "EUR", None, None, None, f"HOTEL {i + 1}")
             for i, (city, rate) in enumerate(sorted(RATES.items()))], TABLES["hotels"].struct),
    }
    flights, packages, fid = [], [], 0
    for pid, (city, start, nights, transport, out, back) in PACKAGES.items():
        end = start + dt.timedelta(days=nights)
        flight_no = None
        if transport == "flight":
            legs = [(16, city, start, out), (city, 16, end, back)]
            ids = []
            for src, dst, day, price in legs:
                fid += 1
                ids.append(str(fid))
                t0 = dt.datetime.combine(day, dt.time(10, 0))
                flights.append((fid, src, dst, t0, t0 + dt.timedelta(hours=3), "Economy", False, 0,
                                None, None, None, Decimal(price), "EUR"))
            flight_no = ";".join(ids)
        packages.append((pid, f"Package {pid}", None, city, None, nights, Decimal(999), "USD", 1,
                         start, end, None, None, transport != "none", flight_no,
                         1 if transport == "bus" else None))
    t["flights"] = spark.createDataFrame(flights, TABLES["flights"].struct)
    t["packages"] = spark.createDataFrame(packages, TABLES["packages"].struct)
    bookings = [(0, c, p, 1) for c, ps in BOOKED.items() for p in ps]
    t["bookings"] = spark.createDataFrame([(i + 1, c, p, q) for i, (_, c, p, q) in enumerate(bookings)],
                                          TABLES["bookings"].struct)
    return t


def test_fare_list_has_14_one_way_fares_and_7_round_trips(travel):
    got = rows_of(fares.fare_list(travel["flights"]))
    assert len(got) == 21
    trips = [r for r in got if r[2]]
    assert len(trips) == 7
    assert (16, 3, True, D(2017, 9, 21), D(2017, 9, 27), Decimal("250"), "EUR") in trips


def test_repricing_reaches_all_four_rules(travel):
    fl = fares.fare_list(travel["flights"])
    repriced = pricing.reprice_packages(travel["packages"], travel["hotels"], fl)
    got = {r["pack_id"]: (r["pack_price"], r["pack_price_currency"]) for r in repriced.collect()}
    assert got == {p: (Decimal(v), "EUR") for p, v in PRICES.items()}


def test_spend_and_reservations(travel):
    fl = fares.fare_list(travel["flights"])
    repriced = pricing.reprice_packages(travel["packages"], travel["hotels"], fl)
    spend = reports.customer_spend(travel["bookings"], travel["customers"], repriced)
    got = {r["customer_id"]: r["total_spent"] for r in spend.collect()}
    assert got == {c: Decimal(v) for c, v in TOTALS.items()}
    assert sum(got.values()) == 9095
    one = rows_of(reports.customer_spend_for(travel["bookings"], travel["customers"], repriced, [1]))
    assert one == [(1, "Name1 Surname1", 2, Decimal("1940"))]
    res = reports.package_reservations(travel["packages"], travel["bookings"], travel["cities"])
    assert {r["location_id"]: r["reservations"] for r in res.collect()} == RESERVATIONS


def test_lists(spark, travel):
    dest = lists.destination_list(travel["packages"], travel["cities"]).collect()[0][0]
    assert dest == ("AMSTERDAM; ANTALYA; ATHENS; BARCELONA; BERLIN; ISTANBUL; MILANO; NISA; "
                    "PARIS; PORTO; SYDNEY; VENICE")
    hotels = lists.hotel_city_list(travel["cities"], travel["hotels"]).collect()[0][0]
    assert hotels == ("AMSTERDAM, ANTALYA, ATHENS, BARCELONA, BERLIN, ISTANBUL, MILANO, PARIS, "
                      "PORTO, ROME, SYDNEY, VENICE")


def test_inserts_and_the_continent_list(spark, travel):
    requests = spark.createDataFrame(
        [(1, dt.datetime(2018, 1, 1), "city", "Marseille", "France"),
         (2, dt.datetime(2018, 1, 1), "country", "Japan", "Asia")], TABLES["place_requests"].struct)
    city_log = rows_of(places.insert_cities(requests, travel["countries"], travel["cities"]))
    assert city_log == [(1, places.CITY_INSERTED, True, 17, "MARSEILLE", 13)]
    country_log = rows_of(places.insert_countries(requests, travel["continents"], travel["countries"]))
    assert country_log == [(2, places.COUNTRY_INSERTED, True, 15, "JAPAN", 8)]
    grown = travel["cities"].unionByName(spark.createDataFrame([(17, "MARSEILLE", 13)],
                                                               TABLES["cities"].struct))
    names = spark.createDataFrame([("EUROPE",), ("AFRICA",)], "name string")
    got = dict(rows_of(lists.continent_city_list(travel["continents"], travel["countries"], grown,
                                                 names)))
    assert got["EUROPE"] == ("ROME,VENICE,MILANO,ATHENS,BARCELONA,PORTO,BERLIN,AMSTERDAM,PARIS,NISA,"
                             "BUCHAREST,MARSEILLE")
    assert got["AFRICA"] == lists.NO_CITIES


def test_cascades(spark, travel):
    removed_countries = spark.createDataFrame([(11,)], "k long")
    from wayfare.operators.cascade import cascade_keys, removed_rows
    removed = rows_of(removed_rows(cascade_keys(travel, "countries", removed_countries)))
    assert removed == [("cities", 10), ("cities", 11), ("countries", 11)]
    with pytest.raises(ChangeBlocked):
        cascades.delete_cascade(travel, spark.createDataFrame([(8,)], "k long"))
    blockers = rows_of(cascades.restrict_change(travel, spark.createDataFrame([(8,)], "k long")))
    assert {(r[0], r[3]) for r in blockers} == {("hotels", 8), ("hotels", 9), ("packages", 8),
                                                ("packages", 9)}
