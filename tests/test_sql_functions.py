from tests.conftest import data_set, rows_of
from wayfare import session
from wayfare.plans import lists, reports
from wayfare.sql import functions as sqlf
from wayfare.sources.tables import Tables


def test_list_functions_equal_the_reports(spark):
    root = data_set("odd")
    got = sqlf.sql_list_functions_job(spark, root).collect()
    assert len(got) == 1
    t = Tables(spark, root)
    name = t.continents.where("cont_id = 1").collect()[0]["cont_name"]
    assert got[0]["destinations"] == lists.destination_list(t.packages, t.cities).collect()[0][0]
    assert got[0]["hotel_cities"] == lists.hotel_city_list(t.cities, t.hotels).collect()[0][0]
    names = spark.createDataFrame([(name,)], "n string")
    expected = lists.continent_city_list(t.continents, t.countries, t.cities, names).collect()[0][1]
    assert got[0]["continent_cities"] == expected


def test_report_procedures_equal_the_reports(spark):
    root = data_set("odd")
    got = sqlf.sql_report_procedures_job(spark, root)
    assert got.columns == ["customer_id", "name", "bookings", "total_spent"]
    t = Tables(spark, root)
    assert rows_of(got) == rows_of(reports.customer_spend(t.bookings, t.customers, t.packages))
    assert rows_of(spark.sql("SELECT * FROM customer_status_all()")) == rows_of(got)
    assert rows_of(spark.sql("SELECT * FROM package_status()")) == rows_of(
        reports.package_reservations(t.packages, t.bookings, t.cities))


def test_bookings_are_not_sorted_for_the_customer_report(spark, monkeypatch):
    monkeypatch.setattr(session, "GROUPED_ROWS", 10)
    # Tables made up for the test: customer 1 and package 1 have most of the bookings.
    tables = {
        "customers": spark.range(1, 4).selectExpr("id as cust_id", "'A' as cust_name", "'B' as cust_surname"),
        "packages": spark.range(1, 4).selectExpr("id as pack_id", "'T' as pack_title", "1 as pack_location_id",
                                                 "if(id = 3, null, cast(id as decimal(10,2))) as pack_price"),
        "cities": spark.range(1, 2).selectExpr("id as cit_id", "'C' as cit_name"),
        "bookings": spark.range(45).selectExpr("if(id < 40, 1, id - 39) as book_customer_id",
                                               "if(id < 30, 1, id % 4) as book_package_id")}
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sqlf.register_report_functions(spark, tables)
        got = spark.sql("SELECT * FROM customer_status_all()")
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert rows_of(got) == rows_of(reports.customer_spend(
            tables["bookings"], tables["customers"], tables["packages"]))
        assert rows_of(spark.sql("SELECT * FROM customer_status(1)")) == [r for r in rows_of(got) if r[0] == 1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Sort [book_package_id" not in plan and "Sort [book_customer_id" not in plan
    assert plan.count("5), REPARTITION_BY_NUM") == 2
