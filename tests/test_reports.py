import pytest
from pyspark.sql import types as T

from tests.conftest import assert_matches_sql, data_set, rows_of
from wayfare.plans import reports

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", SETS)
def test_customer_spend_matches_sql(spark, name):
    root = data_set(name)
    df = reports.customer_spend_job(spark, root)
    assert [f.dataType for f in df.schema.fields] == [
        T.LongType(), T.StringType(), T.LongType(), T.DecimalType(20, 2)]
    assert_matches_sql(df, root, reports.CUSTOMER_SPEND_SQL)


@pytest.mark.parametrize("name", SETS)
def test_package_reservations_matches_sql(spark, name):
    root = data_set(name)
    assert_matches_sql(reports.package_reservations_job(spark, root), root,
                       reports.PACKAGE_RESERVATIONS_SQL)


@pytest.mark.parametrize("name", SETS)
def test_revenue_by_continent_matches_sql(spark, name):
    root = data_set(name)
    assert_matches_sql(reports.revenue_by_continent_job(spark, root), root,
                       reports.REVENUE_BY_CONTINENT_SQL)


@pytest.mark.parametrize("name", SETS)
def test_unbooked_packages_matches_sql(spark, name):
    root = data_set(name)
    assert_matches_sql(reports.unbooked_packages_job(spark, root), root,
                       reports.UNBOOKED_PACKAGES_SQL)


def test_customer_spend_rules_on_small_rows(spark):
    # Customers, packages and bookings made up for the test.
    customers = spark.createDataFrame(
        [(1, "Ann", "Lee", None, None), (2, "Bo", None, None, None), (3, "Cy", "Ng", None, None),
         (4, "Ann", "Lee", None, None)],
        "cust_id long, cust_name string, cust_surname string, cust_card_no string, cust_address string")
    packages = spark.createDataFrame([(10, "10.50"), (11, None), (12, "1.25")],
                                     "pack_id long, pack_price string") \
        .selectExpr("pack_id", "cast(pack_price as decimal(10,2)) pack_price")
    bookings = spark.createDataFrame(
        [(1, 1, 10, 3), (1, 1, 10, 3), (2, 1, 11, None), (3, 2, 11, 1), (4, 4, 12, 0),
         (5, 9, 10, 1), (6, 3, 99, 1)],
        "book_id long, book_customer_id long, book_package_id long, book_no_of_pack_purchased int")
    got = rows_of(reports.customer_spend(bookings, customers, packages))
    from decimal import Decimal
    assert got == [(1, "Ann Lee", 3, Decimal("21")), (2, None, 1, None), (4, "Ann Lee", 1, Decimal("1.25"))]
    only = rows_of(reports.customer_spend_for(bookings, customers, packages, [2, 2, 77]))
    assert only == [(2, None, 1, None)]
