import pytest

from tests.conftest import assert_matches_sql, data_set, rows_of
from wayfare.functions.lists import ordered_text
from wayfare.plans import lists

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", SETS)
@pytest.mark.parametrize("job,sql", [
    (lists.destination_list_job, lists.DESTINATION_LIST_SQL),
    (lists.hotel_city_list_job, lists.HOTEL_CITY_LIST_SQL),
    (lists.customer_destination_list_job, lists.CUSTOMER_DESTINATION_LIST_SQL),
])
def test_matches_sql(spark, name, job, sql):
    root = data_set(name)
    assert_matches_sql(job(spark, root), root, sql)


def test_ordered_text_is_the_same_for_any_chunk_count(spark):
    rows = [(i % 7, f"n{i % 13:02d}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, name string, id int")
    expected = "; ".join(sorted(r[1] for r in rows))
    for chunks in (1, 3, 16):
        got = ordered_text(df, "name", "; ", ["name"], chunks=chunks).collect()[0][0]
        assert got == expected
    grouped = {g: ",".join(r[1] for r in sorted(rows, key=lambda r: r[2]) if r[0] == g)
               for g in range(7)}
    for spread in (False, True):
        got = ordered_text(df, "name", ",", ["id"], group_by=["g"], spread=spread, chunks=5,
                           alias="t").collect()
        assert {r["g"]: r["t"] for r in got} == grouped


def test_empty_lists_use_their_fallbacks(spark):
    # Places made up for the test.
    cities = spark.createDataFrame([(1, "Rome", 1)], "cit_id long, cit_name string, id_country long")
    packages = spark.createDataFrame([], "pack_location_id long")
    hotels = spark.createDataFrame([], "hot_loc_id long")
    assert rows_of(lists.destination_list(packages, cities)) == [(lists.NO_PACKAGES,)]
    assert rows_of(lists.hotel_city_list(cities, hotels)) == [(None,)]
    continents = spark.createDataFrame([(1, "Europe")], "cont_id long, cont_name string")
    countries = spark.createDataFrame([(1, "Italy", 1)], "ctry_id long, ctry_name string, id_cont long")
    names = spark.createDataFrame([("EUROPE",), ("Éurope",), (" Europe",), ("Asia",)], "n string")
    got = dict(rows_of(lists.continent_city_list(continents, countries, cities, names)))
    assert got == {"EUROPE": "Rome", "Éurope": "Rome", " Europe": lists.NO_CITIES,
                   "Asia": lists.NO_CITIES}


def test_names_sort_ignoring_case_and_accents_then_by_code_points(spark):
    # Names made up for the test.
    cities = spark.createDataFrame(
        [(1, "émile", 1), (2, "Emile", 1), (3, "zoe", 1), (4, "Bern", 1), (5, "emile", 1)],
        "cit_id long, cit_name string, id_country long")
    packages = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,), (5,)], "pack_location_id long")
    got = rows_of(lists.destination_list(packages, cities))[0][0]
    assert got == "Bern; Emile; emile; emile; émile; zoe"
    hotels = spark.createDataFrame([(1,), (2,), (4,)], "hot_loc_id long")
    assert rows_of(lists.hotel_city_list(cities, hotels))[0][0] == "Bern, émile"


@pytest.mark.parametrize("name", SETS)
def test_continent_city_list_matches_sql(spark, name):
    root = data_set(name)
    from wayfare.sources.tables import Tables
    t = Tables(spark, root)
    names = t.continents.select("cont_name").union(
        spark.createDataFrame([("europe",), ("Nowhere",)], "n string"))
    got = lists.continent_city_list(t.continents, t.countries, t.cities, names)
    sql = """
    SELECT r.name AS continent_name,
           coalesce((SELECT string_agg(ci.cit_name, ',' ORDER BY ci.cit_id)
                     FROM continents k JOIN countries n ON n.id_cont = k.cont_id
                     JOIN cities ci ON ci.id_country = n.ctry_id
                     WHERE lower(strip_accents(k.cont_name)) = lower(strip_accents(r.name))),
                    'No cities served for this continent.') AS cities
    FROM (SELECT DISTINCT name FROM (SELECT cont_name AS name FROM continents
          UNION ALL SELECT 'europe' UNION ALL SELECT 'Nowhere')) r
    """
    assert_matches_sql(got, root, sql)
