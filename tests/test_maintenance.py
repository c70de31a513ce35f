import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import assert_matches_sql, data_set, rows_of
from wayfare.operators import mutations as M
from wayfare.plans import maintenance as mt
from wayfare.sources.tables import SchemaMismatch, conform
from wayfare.schema import TABLES

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", SETS)
@pytest.mark.parametrize("job,sql", [
    (mt.update_all_job, mt.UPDATE_ALL_SQL),
    (mt.update_from_lookup_job, mt.UPDATE_FROM_LOOKUP_SQL),
    (mt.delete_where_job, mt.DELETE_WHERE_SQL),
    (mt.add_column_job, mt.ADD_COLUMN_SQL),
    (mt.rename_column_job, mt.RENAME_COLUMN_SQL),
    (mt.retype_column_job, mt.RETYPE_COLUMN_SQL),
    (mt.coerce_types_job, mt.COERCE_TYPES_SQL),
    (mt.replace_table_job, mt.REPLACE_TABLE_SQL),
    (mt.table_scan_job, mt.TABLE_SCAN_SQL),
    (mt.clustered_write_job, mt.CLUSTERED_WRITE_SQL),
])
def test_matches_sql(spark, name, job, sql):
    root = data_set(name)
    assert_matches_sql(job(spark, root), root, sql)


def test_schema_changes_keep_order(spark):
    hotels = mt.add_column_job(spark, data_set("sf0.001"))
    assert hotels.columns == TABLES["hotels"].column_names + ["hot_stars"]
    assert hotels.schema["hot_stars"].dataType == T.ByteType()
    cities = mt.rename_column_job(spark, data_set("sf0.001"))
    assert cities.columns == ["cit_id", "city_name", "id_country"]


def test_coercion_cases(spark):
    # Salary and date text made up for the test, with deliberately bad values.
    rows = [(1, " 12.345 ", "2019-02-28"), (2, "99.995", "2019-02-30"), (3, "n/a", "28/02/2019"),
            (4, "", None), (5, None, "2019-2-1"), (6, "-99.994", "2016-01-01"), (7, "12.", "x")]
    df = spark.createDataFrame(rows, "emp_id long, emp_salary string, emp_start_date string")
    import datetime as dt
    from decimal import Decimal
    got = rows_of(mt.coerce_employees(df))
    assert got == [
        (1, Decimal("12.35"), False, dt.date(2019, 2, 28), False),
        (2, None, True, None, True),
        (3, None, True, None, True),
        (4, None, True, None, False),
        (5, None, False, None, True),
        (6, Decimal("-99.99"), False, dt.date(2016, 1, 1), False),
        (7, None, True, None, True),
    ]


def test_delete_keeps_unknown_and_update_keeps_other_rows(spark):
    df = spark.createDataFrame([(1, 0), (2, None), (3, 2), (3, 2)], "id long, q int")
    assert rows_of(M.delete_where(df, F.col("q") < 1)) == [(2, None), (3, 2), (3, 2)]
    assert rows_of(M.update_where(df, "q", F.lit(9), F.col("q") > 1)) == [(1, 0), (2, None), (3, 9), (3, 9)]


def test_mismatched_types_fail_the_scan(spark):
    bad = spark.createDataFrame([(1, "x")], "cit_id int, cit_name string").withColumn(
        "id_country", F.lit(1).cast("long"))
    with pytest.raises(SchemaMismatch):
        conform(bad, TABLES["cities"])
    upper = spark.createDataFrame([(1, "x", 2)], "CIT_ID long, Cit_Name string, ID_COUNTRY long")
    assert conform(upper, TABLES["cities"]).columns == ["cit_id", "cit_name", "id_country"]


def test_clustered_write_spreads_a_hot_package(spark):
    rows = [(i, i % 50, 1 if i % 3 else 2 + i % 40, 1) for i in range(3000)]
    df = spark.createDataFrame(rows, "book_id long, book_customer_id long, book_package_id long, "
                                     "book_no_of_pack_purchased int")
    laid = mt.cluster_by(df, "book_package_id", ["book_id"], 6)
    per_part = laid.groupBy(F.spark_partition_id().alias("p")).agg(
        F.sum((F.col("book_package_id") == 1).cast("int")).alias("hot"))
    holding = [r["p"] for r in per_part.collect() if r["hot"] > 0]
    assert len(holding) >= 2


def test_swap_keeps_old_files_and_refuses_managed_tables(spark, tmp_path):
    import os
    from wayfare.sources.tables import swap_table, write_table
    first, second = str(tmp_path / "v1"), str(tmp_path / "v2")
    write_table(spark.createDataFrame([(1,)], "x long"), first)
    write_table(spark.createDataFrame([(2,), (3,)], "x long"), second)
    location = str(tmp_path / "swaps.db")
    assert swap_table(spark, "swaps.t", first, location).count() == 1
    assert swap_table(spark, "swaps.t", second, location).count() == 2
    assert any(name.endswith(".parquet") for name in os.listdir(first))
    with pytest.raises(Exception):
        swap_table(spark, "swaps.t", str(tmp_path / "never written"), location)
    assert spark.table("swaps.t").count() == 2
    wider = str(tmp_path / "v3")
    write_table(spark.createDataFrame([(4, "a")], "x long, y string"), wider)
    assert [tuple(r) for r in swap_table(spark, "swaps.t", wider, location).collect()] == [(4, "a")]
    assert [t.name for t in spark.catalog.listTables("swaps") if not t.isTemporary] == ["t"]
    spark.createDataFrame([(1,)], "x long").write.saveAsTable("swaps.managed")
    with pytest.raises(ValueError):
        swap_table(spark, "swaps.managed", first, location)


def test_outputs_can_have_a_folder_of_their_own(spark, tmp_path):
    from wayfare.session import OUTPUT_DIR, checkpoint_root, run_dir
    assert run_dir(spark, "job").startswith(checkpoint_root(spark))
    spark.conf.set(OUTPUT_DIR, str(tmp_path))
    try:
        assert run_dir(spark, "job").startswith(f"{tmp_path}/job-")
    finally:
        spark.conf.unset(OUTPUT_DIR)
