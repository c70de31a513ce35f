"""Loads without dangling references, and shared buses."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, data_set, rows_of
from wayfare.plans import buses, related
from wayfare.schema import TABLES, ForeignKey
from wayfare.sources.tables import Tables


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_related_loads_match_sql(spark, name):
    root = data_set(name)
    assert_matches_sql(related.load_related_tables_job(spark, root), root, related.LOAD_RELATED_TABLES_SQL)


def test_a_second_load_rejects_nothing_and_no_row_is_lost(spark, tmp_path):
    t = Tables(spark, data_set("odd"))
    related.load_related_tables(spark, t, f"{tmp_path}/a")
    loaded = Tables(spark, f"{tmp_path}/a")
    for name in ("countries", "packages", "bookings"):
        rejected = spark.read.parquet(f"{tmp_path}/a/{name}_rejected.parquet")
        assert loaded[name].count() + rejected.count() == t[name].count()
        assert rows_of(loaded[name].union(rejected.drop("causes"))) == rows_of(t[name])
    assert related.load_related_tables(spark, loaded, f"{tmp_path}/b").count() == 0


def test_references_in_a_circle(spark, tmp_path):
    # Made-up buses whose driver_id names another bus: 1 and 2 name each other, 6 -> 5 -> 4 -> nothing.
    rows = spark.createDataFrame([(1, 2), (2, 1), (3, None), (4, 99), (5, 4), (6, 5), (6, 5), (7, 3)],
                                 TABLES["buses"].struct)
    circle = [ForeignKey("buses", "driver_id", "buses", "bus_id")]
    got = related.load_related_tables(spark, {"buses": rows}, str(tmp_path), ["buses"], circle)
    assert rows_of(got.select("row_id", "missing_value", "cause")) == [
        (4, 99, "missing"), (5, 4, "rejected"), (6, 5, "rejected"), (6, 5, "rejected")]
    kept = spark.read.parquet(f"{tmp_path}/buses.parquet")
    assert [r[0] for r in rows_of(kept)] == [1, 2, 3, 7]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_shared_buses_match_sql(spark, name):
    root = data_set(name)
    assert_matches_sql(buses.bus_double_bookings_job(spark, root), root, buses.BUS_DOUBLE_BOOKINGS_SQL)


def test_packages_that_meet_share_a_day(spark):
    days = [(1, "2019-01-01", "2019-01-03"), (1, "2019-01-03", "2019-01-03"), (1, "2019-01-04", "2019-01-05"),
            (2, "2019-01-02", "2019-01-01"), (None, "2019-01-01", "2019-01-02"), (3, "2019-01-01", "2019-01-01")]
    packages = spark.createDataFrame(days, "pack_bus_no long, s string, e string").select(
        "pack_bus_no", F.to_date("s").alias("pack_start_date"), F.to_date("e").alias("pack_end_date"))
    got = [(r[0], r[1], r[2], str(r[3]), r[4]) for r in rows_of(buses.bus_double_bookings(packages))]
    assert got == [(1, 3, 2, "2019-01-03", 1), (3, 1, 1, "2019-01-01", 0)]
