import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, data_set, rows_of
from wayfare.plans import loading, reports
from wayfare.sources.tables import Tables

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", SETS)
def test_load_bookings_checked_matches_sql(spark, name):
    root = data_set(name)
    assert_matches_sql(loading.load_bookings_checked_job(spark, root), root,
                       loading.LOAD_BOOKINGS_CHECKED_SQL)


@pytest.mark.parametrize("name", SETS)
def test_valid_plus_quarantined_are_the_distinct_rows(spark, name):
    t = Tables(spark, data_set(name))
    valid, quarantined = loading.load_bookings_checked(t.bookings, t.customers, t.packages)
    assert valid.count() + quarantined.count() == t.bookings.distinct().count()


def test_rules_on_small_rows(spark):
    # Bookings made up for the test, breaking each rule.
    customers = spark.createDataFrame([(1,), (2,)], "cust_id long")
    packages = spark.createDataFrame([(10,)], "pack_id long")
    bookings = spark.createDataFrame(
        [(1, 1, 10, None), (1, 1, 10, None), (2, 2, 10, 3), (2, 1, 10, 3), (3, 9, 10, 1),
         (4, None, 10, 1), (5, 2, 11, 2)],
        "book_id long, book_customer_id long, book_package_id long, book_no_of_pack_purchased int")
    valid, quarantined = loading.load_bookings_checked(bookings, customers, packages)
    assert rows_of(valid) == [(1, 1, 10, 1)]
    got = sorted((r["book_id"], tuple(r["rules"])) for r in quarantined.collect())
    assert got == [(2, ("primary_key",)), (2, ("primary_key",)), (3, ("foreign_key",)),
                   (4, ("not_null",)), (5, ("foreign_key",))]


@pytest.mark.parametrize("name", SETS)
def test_upsert_equals_the_full_report(spark, name, tmp_path):
    t = Tables(spark, data_set(name))
    path = str(tmp_path / "spend")
    for batch in ("first", "second", "second"):
        part = t.bookings.where((F.col("book_id") % 3 == 0) == (batch == "second"))
        loading.merge_spend(path, part, t.customers, t.packages, batch)
    merged = loading.read_spend(spark, path)
    assert rows_of(merged) == rows_of(reports.customer_spend(t.bookings, t.customers, t.packages))


def test_a_small_batch_rewrites_nothing(spark, tmp_path):
    t = Tables(spark, data_set("sf0.001"))
    path = tmp_path / "spend"
    loading.merge_spend(str(path), t.bookings, t.customers, t.packages, "a")
    before = {f: f.stat().st_mtime_ns for f in path.rglob("*.parquet")}
    loading.merge_spend(str(path), t.bookings.limit(1), t.customers, t.packages, "b")
    after = {f: f.stat().st_mtime_ns for f in path.rglob("*.parquet")}
    assert before.items() <= after.items() and len(after) > len(before)
