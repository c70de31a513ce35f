import pytest
from pyspark.sql import functions as F

from tests import plain_dump_reader
from tests.conftest import data_set, rows_of
from wayfare import session
from wayfare.plans import dumps as D
from wayfare.schema import TABLES
from wayfare.sources import dumps
from wayfare.sources.tables import Tables

SETS = ["sf0.01", "odd"]


def _plain_reading(spark, root):
    lines = [(r[0], r[1], r[2]) for r in Tables(spark, root).dump_lines.collect()]
    return plain_dump_reader.read(lines)


@pytest.mark.parametrize("name", SETS)
def test_extraction_equals_a_plain_reading(spark, name):
    root = data_set(name)
    lines = Tables(spark, root).dump_lines
    rows, batches, rejects = _plain_reading(spark, root)
    got_rows = sorted(tuple(r) for r in dumps.ingest_rows(lines).selectExpr(
        "file_name", "line_no", "tuple_no", "table_name", "fields").collect())
    assert got_rows == sorted((f, n, k, t, list(v)) for f, n, k, t, v in rows)
    got_batches = sorted((r[0], r[1], r[2], r[3], dict(r[4]))
                         for r in dumps.ingest_batches(lines).collect())
    assert got_batches == sorted(batches)
    got_rejects = sorted((r[0], r[1], r[2], r[3]) for r in dumps.reject_tuples(lines).collect())
    assert sorted(got_rejects, key=str) == sorted(rejects, key=str)


def test_field_forms(spark):
    # Made-up dump lines covering each quoting and escape form.
    lines = [
        "INSERT INTO `t` VALUES (1,'a,b;c(d)#e','it''s','x\\'y','back\\\\slash','\\r\\n\\t\\q',NULL,'','-',-5.5,'0012');",
        "insert into t values(2,'''''','ü');",
        "INSERT INTO t VALUES (3,'broken);",
        "INSERT INTO t VALUES (4),(5, 6) ;  ",
    ]
    df = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)],
                               "file_name string, line_no long, line string")
    got = {(r["line_no"], r["tuple_no"]): list(r["fields"]) for r in dumps.ingest_rows(df).collect()}
    assert got[(1, 1)] == ["1", "a,b;c(d)#e", "it's", "x'y", "back\\slash", "\r\n\tq", None, "",
                           "-", "-5.5", "0012"]
    assert got[(2, 1)] == ["2", "''", "ü"]
    assert got[(4, 1)] == ["4"] and got[(4, 2)] == ["5", "6"]
    assert (3, 1) not in got
    rejects = {(r["line_no"], r["reason"]) for r in dumps.reject_tuples(df).collect()}
    assert (3, "unparsable") in rejects


def test_statements_with_column_lists(spark):
    # Made-up multi-line statements.
    lines = [
        "INSERT INTO flights\t(fli_start_point, `fli_end_point`, fli_class) values",
        "  (1, 2, 'First'),",
        "  (3, 4),",
        "  (5, 6, 'Eco'), junk",
        "  (7, NULL, 'Business');",
        "  (8, 9, 'First');",
    ]
    df = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)],
                               "file_name string, line_no long, line string")
    got = {r["line_no"]: dict(r["field_map"]) for r in dumps.ingest_batches(df).collect()}
    assert got == {2: {"fli_start_point": "1", "fli_end_point": "2", "fli_class": "First"},
                   5: {"fli_start_point": "7", "fli_end_point": None, "fli_class": "Business"}}
    rejects = sorted((r["line_no"], r["reason"]) for r in dumps.reject_tuples(df).collect())
    assert rejects == [(3, "field_count"), (4, "unparsable")]
    full = {r["line_no"]: r for r in D.flights_without_ids(df).collect()}
    assert full[2]["fli_layover_bool"] is False and full[2]["fli_layover_no"] == 0
    assert full[5]["fli_end_point"] is None and full[5]["fli_layover_pos"] is None


@pytest.mark.parametrize("name", SETS)
def test_surrogate_ids_are_dense_and_above_the_mark(spark, name):
    t = Tables(spark, data_set(name))
    ids = D.surrogate_keys_job(spark, data_set(name)).orderBy("file_name", "line_no").collect()
    mark = D.flight_high_water_mark(t.dump_lines, t.flights)
    assert [r["fli_id"] for r in ids] == list(range(mark + 1, mark + 1 + len(ids)))


@pytest.mark.parametrize("name", SETS)
def test_accepted_plus_rejected_hotels_are_the_candidates(spark, name):
    t = Tables(spark, data_set(name))
    candidates = D.hotel_candidates(t.dump_lines, t.hotels, t.cities)
    new_hotels, rejected = D.append_hotels(t.dump_lines, t.hotels, t.cities)
    assert new_hotels.count() - t.hotels.count() + rejected.count() == candidates.count()
    stored = {r[0] for r in t.hotels.select("hot_id").collect()}
    added = [r for r in new_hotels.collect() if r["hot_id"] not in stored]
    assert len({r["hot_id"] for r in added}) == len(added)
    assert all(r["hot_name"] is None or r["hot_name"] == r["hot_name"].upper().strip(" ")
               for r in added)


def test_tuples_that_share_a_value_do_not_meet_in_one_task(spark, monkeypatch):
    # Dump lines made up for the test: flights without ids, from one city that exists and one that doesn't.
    head = "INSERT INTO flights (fli_start_point, fli_end_point, fli_start_time, fli_end_time, fli_class) VALUES"
    lines = [head] + [f"({1 if i % 2 else 77},{i % 9 + 1},'2019-01-01 08:00','2019-01-01 10:00','First')," for i in range(2000)]
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string")
    tables = {"cities": spark.range(1, 10).withColumnRenamed("id", "cit_id"),
              "flights": spark.createDataFrame([], TABLES["flights"].struct)}
    monkeypatch.setattr(session, "TASK_ROWS", 200)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = D.dump_candidates(df, "flights", tables).groupBy(F.spark_partition_id().alias("task"), "rule").count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {rule: sum(r["count"] for r in found if r["rule"] == rule) for rule in (None, "foreign_key")} == {
        None: 1000, "foreign_key": 1000}
    assert max(sum(r["count"] for r in found if r["task"] == t) for t in {r["task"] for r in found}) < 500


def test_load_is_resumable(spark, tmp_path):
    root = data_set("sf0.001")
    t = Tables(spark, root)
    out = str(tmp_path / "load")
    first = rows_of(D.load_travel_dumps(spark, t.dump_lines, t, out))
    again = rows_of(D.load_travel_dumps(spark, t.dump_lines, t, out))
    assert first == again
