"""Streams over tables stored as a folder of part files, and text at its limits."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_set, rows_of
from wayfare.functions.numbers import date_from_text, decimal_from_text, integer_from_text
from wayfare.plans import dumps as dump_plans
from wayfare.plans.reports import customer_spend_job, package_reservations_job
from wayfare.sources import dumps
from wayfare.sources.tables import Tables
from wayfare.streaming.bookings import customer_spend_stream_job, package_reservations_stream_job

PART_TABLES = ("bookings", "customers", "packages", "cities")


@pytest.fixture(scope="module")
def in_parts(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("parts"))
    for name in PART_TABLES:
        spark.read.parquet(f"{data_set('sf0.001')}/{name}.parquet").repartition(3).write.parquet(
            f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("stream,batch", [(customer_spend_stream_job, customer_spend_job),
                                          (package_reservations_stream_job, package_reservations_job)])
def test_streams_read_tables_of_part_files(spark, in_parts, stream, batch):
    expected = rows_of(batch(spark, in_parts))
    assert expected
    assert_same_rows(rows_of(stream(spark, in_parts, max_files=2)), expected)


def test_numbers_end_where_the_text_ends(spark):
    texts = ["45.00", "45.00\r", "45.00\n", "0.0049999999999999999999", "-0.005", "1.005"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [None if r[0] is None else str(r[0]) for r in df.select(decimal_from_text("t", 10, 2)).collect()]
    assert got == ["45.00", None, None, "0.00", "-0.01", "1.01"]
    one = spark.createDataFrame([("0000-01-01", "7\n")], "d string, n string")
    assert one.select(date_from_text("d"), integer_from_text("n")).first() == (None, None)


def test_every_insert_is_loaded_or_rejected(spark):
    # Dump lines made up for the test; each holds one tuple.
    lines = ["INSERT INTO hotels (hot_id, hot_loc_id) VALUES (1,2);",
             "INSERT INTO hotels (1,2,3);",
             "INSERT INTO Hotels VALUES(1,1,10,'EUR','a','b','c','d');",
             "INSERT INTO customers (cust_name,, VALUES (",
             "('Ann','Lee');",
             "INSERT INTO customers (cust_name, cust_surname) VALUES",
             "('Ann','Lee');"]
    df = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(lines)],
                               "file_name string, line_no long, line string")
    text = dumps.DumpText(df, checkpointed=False)
    loaded = {r["line_no"] for r in text.rows.collect()} | {r["line_no"] for r in text.batches.collect()}
    rejected = [r["line_no"] for r in dumps.reject_tuples(text).collect()]
    assert loaded == {3, 7}
    assert sorted(rejected) == [1, 2, 4, 5]


def test_blanks_count_towards_hotel_text_limits(spark):
    lines = spark.createDataFrame(
        [("f", 1, "INSERT INTO hotels VALUES(9,1,10,'EUR     ','a','b','c','d');")],
        "file_name string, line_no long, line string")
    hotels = spark.read.parquet(f"{data_set('sf0.001')}/hotels.parquet").limit(0)
    cities = spark.range(1, 2).select(F.col("id").alias("cit_id"))
    _, rejected = dump_plans.append_hotels(lines, hotels, cities)
    assert [r["rule"] for r in rejected.collect()] == ["length"]


def test_flights_are_checked_before_loading(spark):
    # Flight tuples made up for the test; each but the first breaks one rule.
    row = "INSERT INTO flights VALUES({},{},2,{},'2019-01-01 10:00',{},false,0,NULL,NULL,NULL,{},'EUR');"
    start = "'2019-01-01 08:00'"
    lines = [row.format(1, 1, start, "'First'", 10), row.format(1, 1, start, "'First'", 10),
             row.format(2, 99, start, "'First'", 10), row.format(3, 1, "NULL", "'First'", 10),
             row.format(4, 1, start, "'Middle'", 10), row.format(5, 1, start, "'First'", "'x'"),
             row.format(7, 1, start, "'First'", 10)]
    df = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(lines)],
                               "file_name string, line_no long, line string")
    cities = spark.range(1, 3).select(F.col("id").alias("cit_id"))
    stored = spark.read.parquet(f"{data_set('sf0.001')}/flights.parquet").limit(1).withColumn(
        "fli_id", F.lit(7).cast("long"))
    ruled = dump_plans.dump_candidates(dumps.DumpText(df), "flights", {"flights": stored, "cities": cities})
    assert [r["rule"] for r in ruled.orderBy("line_no").collect()] == [
        None, "primary_key", "foreign_key", "not_null", "enum", "type", "primary_key"]


def test_both_insert_forms_load_into_every_table(spark, tmp_path):
    # Dump lines made up for the test: one good tuple per table and form, and one of an unknown table.
    flight = "1,2,'2019-01-01 08:00','2019-01-01 10:00','First'"
    lines = ["INSERT INTO hotels VALUES(9000001,1,10,'EUR','a','b','c','Inn');",
             "INSERT INTO Hotels (HOT_LOC_ID, hot_name) VALUES", "(1,' spa ');",
             f"INSERT INTO flights VALUES(9000001,{flight},false,0,NULL,NULL,NULL,10,'EUR');",
             "INSERT INTO flights (fli_id, fli_start_point, fli_end_point, fli_start_time, fli_end_time, fli_class) VALUES",
             f"(9000002,{flight}),", f"(NULL,{flight});",
             "INSERT INTO customers VALUES(9000001,'Ann','Lee',NULL,NULL);",
             "INSERT INTO customers (cust_name, cust_surname) VALUES", "('Bo','Ray'),", "('Cy',NULL);",
             "INSERT INTO pets (name) VALUES", "('Rex');"]
    df = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(lines)],
                               "file_name string, line_no long, line string")
    t = Tables(spark, data_set("sf0.001"))
    out = str(tmp_path)
    counts = {r[0]: (r[1], r[2]) for r in dump_plans.load_travel_dumps(spark, dumps.DumpText(df), t, out).collect()}
    assert counts == {"dump_lines": (0, 1), "hotels": (2, 0), "flights": (3, 0), "customers": (2, 1)}
    added = spark.read.parquet(f"{out}/hotels-1").where("hot_id > 9000000").orderBy("hot_id").collect()
    assert [(r["hot_id"], r["hot_name"]) for r in added] == [(9000001, "INN"), (9000002, "SPA")]
    new = spark.read.parquet(f"{out}/flights-1").where("fli_id > 9000000").orderBy("fli_id").collect()
    assert [(r["fli_id"], r["fli_layover_bool"]) for r in new] == [(9000001, False), (9000002, False), (9000003, False)]


def test_every_given_dump_tuple_is_accounted_for(spark, tmp_path):
    t = Tables(spark, data_set("odd"))
    text = dumps.DumpText(t.dump_lines)
    counts = dump_plans.load_travel_dumps(spark, text, t, str(tmp_path)).collect()
    loadable = text.rows.count() + text.batches.count()
    whole = dumps.reject_tuples(text).where("reason = 'unparsable' or tuple_no is null").count()
    assert sum(r["accepted"] + r["rejected"] for r in counts) == loadable + whole
