import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, data_set, rows_of
from wayfare import session
from wayfare.functions.text import collated_latin
from wayfare.operators import constraints as C
from wayfare.plans import checks
from wayfare.schema import UniqueRule

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", SETS)
@pytest.mark.parametrize("job,sql", [
    (checks.check_not_null_job, checks.CHECK_NOT_NULL_SQL),
    (checks.check_primary_key_job, checks.CHECK_PRIMARY_KEY_SQL),
    (checks.check_unique_job, checks.CHECK_UNIQUE_SQL),
    (checks.check_foreign_key_job, checks.CHECK_FOREIGN_KEY_SQL),
    (checks.check_length_job, checks.CHECK_LENGTH_SQL),
    (checks.check_enum_job, checks.CHECK_ENUM_SQL),
    (checks.integrity_audit_job, checks.INTEGRITY_AUDIT_SQL),
])
def test_matches_sql(spark, name, job, sql):
    root = data_set(name)
    assert_matches_sql(job(spark, root), root, sql)


def test_planted_faults_are_found_and_nothing_else(spark):
    # Cities made up for the test, with planted faults.
    cities = spark.createDataFrame(
        [(1, "Rome", 1), (2, "ROME", 1), (3, "Rome", 2), (4, "Rome ", 1), (5, None, 1),
         (6, "Rôme", 1), (6, "Milano", None)],
        "cit_id long, cit_name string, id_country long")
    rule = UniqueRule("cities.name_country", "cities", ("cit_name", "id_country"), ("cit_name",))
    got = rows_of(C.unique_violations(cities, rule, "cit_id"))
    assert got == [("cities.name_country", 1, 3), ("cities.name_country", 2, 3),
                   ("cities.name_country", 6, 3)]
    assert rows_of(C.repeated_keys(cities, "cities", "cit_id")) == [("cities", 6, 2)]
    nulls = rows_of(C.missing_values(cities, "cities", ["cit_id", "cit_name", "id_country"], "cit_id"))
    assert nulls == [("cities", "cit_name", 5), ("cities", "id_country", 6)]
    widths = rows_of(C.over_length(cities, "cities", {"cit_name": 4}, "cit_id"))
    assert widths == [("cities", "cit_name", 6, 6, 4)]


def test_enum_ignores_case_and_accents_but_not_blanks(spark):
    flights = spark.createDataFrame(
        [(1, "economy"), (2, "ÉCONOMY"), (3, "Economy "), (4, "Coach"), (5, None), (5, "First")],
        "fli_id long, fli_class string")
    assert rows_of(C.check_enum(flights)) == [(3, "Economy "), (4, "Coach")]


@pytest.mark.parametrize("name", SETS)
def test_repair_flight_classes_matches_sql(spark, name):
    root = data_set(name)
    assert_matches_sql(checks.repair_flight_classes_job(spark, root), root,
                       checks.REPAIR_FLIGHT_CLASSES_SQL)


def test_repair_cases(spark):
    # Classes made up for the test.
    flights = spark.createDataFrame(
        [(1, "Economy"), (2, " ÉCONOMY\t"), (3, "Coach"), (4, None), (5, "first")],
        "fli_id long, fli_class string")
    got = rows_of(checks.repair_flight_classes(flights))
    assert got == [(1, "Economy", "Economy", "valid"), (2, " ÉCONOMY\t", "Economy", "repaired"),
                   (3, "Coach", None, "unknown"), (4, None, None, "missing"),
                   (5, "first", "First", "repaired")]


def test_repeated_keys_of_several_columns(spark):
    rows = spark.createDataFrame([("NL", "a"), ("NL", "a"), ("NL", "b"), ("BE", None), ("BE", None)], "c string, l string")
    assert rows_of(C.repeated_keys(rows, "spoken", ["c", "l"])) == [("spoken", ("NL", "a"), 2)]


def test_old_tables_compare_accents_but_not_trailing_blanks(spark):
    row = spark.range(1).select(*[collated_latin(F.lit(a)) == collated_latin(F.lit(b))
                                  for a, b in (("Rome  ", "ROME"), ("Rôme", "Rome"), (" Rome", "Rome"))]).first()
    assert tuple(row) == (True, False, False)


def test_references_and_keys_are_dealt_out_by_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "GROUPED_ROWS", 10)
    # Buses and drivers made up for the test: drivers 0 to 19 exist, the rest and NULL don't.
    buses = spark.range(30).selectExpr("id % 25 as bus_id", "if(id = 29, null, id) as driver_id")
    employees = spark.range(20).selectExpr("id as emp_id").unionByName(spark.createDataFrame([(None,)], "emp_id long"))
    dangling = C.dangling_references({"buses": buses, "employees": employees}, "buses")
    assert rows_of(dangling) == [("buses", 1)] * 9
    assert dangling.rdd.getNumPartitions() == 6
    repeated = C.repeated_keys(buses, "buses", "bus_id")
    assert rows_of(repeated) == [("buses", i, 2) for i in range(5)]
    assert repeated.rdd.getNumPartitions() == 4
