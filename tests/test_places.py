import pytest

from tests.conftest import assert_matches_sql, data_set, rows_of
from wayfare.plans import places

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", SETS)
@pytest.mark.parametrize("job,sql", [
    (places.normalize_names_job, places.NORMALIZE_NAMES_SQL),
    (places.clean_text_keys_job, places.CLEAN_TEXT_KEYS_SQL),
    (places.resolve_place_names_job, places.RESOLVE_PLACE_NAMES_SQL),
    (places.insert_countries_job, places.INSERT_COUNTRIES_SQL),
    (places.insert_cities_job, places.INSERT_CITIES_SQL),
])
def test_matches_sql(spark, name, job, sql):
    root = data_set(name)
    assert_matches_sql(job(spark, root), root, sql)


def test_normalising_is_idempotent_and_ignores_case(spark):
    # Names made up for the test.
    df = spark.createDataFrame([(1, "  rome\t "), (2, "Rome"), (3, None), (4, " sankt  petersburg ")],
                               "cit_id long, cit_name string")
    once = places.normalize_table(df, "cit_name")
    twice = places.normalize_table(once, "cit_name")
    assert rows_of(once) == rows_of(twice)
    assert rows_of(once) == [(1, "ROME\t"), (2, "ROME"), (3, None), (4, "SANKT  PETERSBURG")]
    lower = places.normalize_table(df.selectExpr("cit_id", "lower(cit_name) cit_name"), "cit_name")
    assert rows_of(lower) == rows_of(once)


def test_clean_text_keys_folds_white_space(spark):
    df = spark.createDataFrame([(1, " Nisa \r"), (2, "Sankt \t Petersburg"), (3, "Porto")],
                               "cit_id long, cit_name string")
    got = rows_of(places.clean_text_keys(df))
    assert got == [(1, "Nisa", True), (2, "Sankt Petersburg", True), (3, "Porto", False)]


def test_country_requests(spark):
    # Places and requests made up for the test.
    continents = spark.createDataFrame([(1, "Europe"), (2, "ASIA"), (4, "asia")],
                                       "cont_id long, cont_name string")
    countries = spark.createDataFrame([(1, "FRANCE", 1), (7, "ITALY", 1)],
                                      "ctry_id long, ctry_name string, id_cont long")
    requests = spark.createDataFrame([
        (1, "country", " Japan", "Asia "),
        (2, "country", "japan", "asia"),       # repeat of an earlier inserted request
        (3, "country", "France", "Europe"),    # exists already
        (4, "country", "Spain", "Atlantis"),   # unknown continent
        (5, "country", None, "europe"),        # inserted as NULL
        (6, "country", "Spain", "ÉUROPE"),     # first Spain with a known continent
        (7, "city", "Lyon", "France"),
    ], "req_id long, kind string, place_name string, parent_name string")
    got = rows_of(places.insert_countries(requests, continents, countries))
    assert got == [
        (1, places.COUNTRY_INSERTED, True, 8, "JAPAN", 2),
        (2, places.COUNTRY_EXISTS, False, None, None, None),
        (3, places.COUNTRY_EXISTS, False, None, None, None),
        (4, places.WRONG_CONTINENT, False, None, None, None),
        (5, places.COUNTRY_INSERTED, True, 9, None, 1),
        (6, places.COUNTRY_INSERTED, True, 10, "SPAIN", 1),
    ]


def test_city_requests_are_scoped_by_country(spark):
    # Places and requests made up for the test.
    countries = spark.createDataFrame([(1, "FRANCE", 1), (2, "ITALY", 1)],
                                      "ctry_id long, ctry_name string, id_cont long")
    cities = spark.createDataFrame([(10, "PARIS", 1)], "cit_id long, cit_name string, id_country long")
    requests = spark.createDataFrame([
        (1, "city", "paris", "france"),
        (2, "city", "Paris", "Italy"),
        (3, "city", "Nice", "France"),
        (4, "city", "nice ", "FRANCE"),
        (5, "city", None, "France"),
        (6, "city", "Bonn", None),
    ], "req_id long, kind string, place_name string, parent_name string")
    got = rows_of(places.insert_cities(requests, countries, cities))
    assert got == [
        (1, places.CITY_EXISTS, False, None, None, None),
        (2, places.CITY_INSERTED, True, 11, "PARIS", 2),
        (3, places.CITY_INSERTED, True, 12, "NICE", 1),
        (4, places.CITY_EXISTS, False, None, None, None),
        (5, places.CITY_NAME_MISSING, False, None, None, None),
        (6, places.UNKNOWN_COUNTRY, False, None, None, None),
    ]
