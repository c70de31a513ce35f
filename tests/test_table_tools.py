"""Key search, table comparison, lookup layout and place suggestions."""

from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, data_set, rows_of
from wayfare.operators import table_keys
from wayfare.operators.compare import changed_rows
from wayfare.operators.layout import cluster_by_all
from wayfare.operators.table_keys import find_table_keys
from wayfare.plans import checks, suggestions
from wayfare.plans.maintenance import bookings_lookup_layout_job
from wayfare.sources.tables import Tables


def plain_keys(rows, columns):
    """All minimal keys of up to three columns, by trying every set on every row."""
    rows, keys = set(rows), []
    for size in (1, 2, 3):
        for positions in combinations(range(len(columns)), size):
            if any(set(k) <= set(positions) for k in keys):
                continue
            values = [tuple(r[i] for i in positions) for r in rows]
            if rows and None not in {v for t in values for v in t} and len(set(values)) == len(values):
                keys.append(positions)
    return {",".join(columns[i] for i in k) for k in keys}


def test_keys_equal_a_plain_search(spark):
    t = Tables(spark, data_set("odd"))
    expected = set()
    for name in checks.KEY_SEARCH_TABLES:
        rows = [tuple(r) for r in t[name].collect()]
        expected |= {(name, k) for k in plain_keys(rows, t[name].columns)}
    got = rows_of(checks.find_table_keys_job(spark, data_set("odd")))
    assert got == sorted(expected) and len(got) > 16


def test_keys_of_small_tables(spark):
    repeated = spark.createDataFrame([(1, "a", None), (1, "b", 1), (1, "b", 1)], "x int, y string, z int")
    empty = repeated.limit(0)
    assert rows_of(find_table_keys({"t": repeated, "e": empty})) == [("t", "y")]
    assert find_table_keys({"e": empty}).count() == 0


def test_few_column_sets_are_confirmed_on_every_row(spark, monkeypatch):
    n = F.col("id")
    rows = spark.range(20_000).select(
        # Only the last two rows agree in "near".
        F.least(n, F.lit(19_998)).alias("near"), (n % 7).alias("a"), (n % 11).alias("b"), (n % 13).alias("c"),
        (n % 17).cast("string").alias("d"), F.when(n > 0, n).alias("gap"), n.alias("k"))
    confirmed, search = [], table_keys._disproved

    def recorded(searched, sets, size, expected, share=1):
        if expected > len(sets) * 1_000 and share == 1:
            confirmed.extend(sets)
        return search(searched, sets, size, expected, share)

    monkeypatch.setattr(table_keys, "FIRST_ROWS", 1_000)
    monkeypatch.setattr(table_keys, "_disproved", recorded)
    found = {k for _, k in rows_of(find_table_keys({"t": rows.unionByName(rows.limit(50))}))}
    assert found == {"k", "near,a", "near,b", "near,c", "near,d"}
    assert len(confirmed) < 10


def test_changed_rows_turn_one_table_into_the_other(spark):
    before = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "n"), (12, "x")], "k int, v string")
    after = spark.createDataFrame([(1, "a"), (2, None), (2, None), (3, "C"), (12, "x"), (25, None)], "k int, v string")
    part = F.floor(F.col("k") / 10)
    assert rows_of(changed_rows(before, after, part)) == [
        (1, "a", 2, 1), (2, None, 1, 2), (25, None, 0, 1), (3, "C", 0, 1), (3, "c", 1, 0), (None, "n", 1, 0)]
    assert changed_rows(before, before.repartition(3), part).count() == 0


def test_lookups_by_either_column_read_few_files(spark, tmp_path):
    bookings = Tables(spark, data_set("sf0.01")).bookings
    cluster_by_all(bookings, ["book_customer_id", "book_package_id"]).write.parquet(f"{tmp_path}/b")
    stored = spark.read.parquet(f"{tmp_path}/b")
    assert rows_of(stored) == rows_of(bookings)
    files = [pq.ParquetFile(f).metadata for f in (tmp_path / "b").glob("*.parquet")]
    sizes = [m.num_rows for m in files]
    assert len(files) > 200 and max(sizes) < 4 * sum(sizes) / len(sizes)
    for position, column in ((1, "book_customer_id"), (2, "book_package_id")):
        ranges = [(s.min, s.max) for s in (m.row_group(0).column(position).statistics for m in files)]
        rare = [r[0] for r in stored.groupBy(column).count().where("count < 5").orderBy(column).collect()]
        touched = [sum(low <= v <= high for low, high in ranges) for v in rare[::len(rare) // 50]]
        assert sum(touched) / len(touched) < len(files) / 7


def test_layout_of_an_empty_table(spark):
    bookings = Tables(spark, data_set("sf0.001")).bookings
    assert cluster_by_all(bookings.limit(0), ["book_customer_id"]).count() == 0
    assert bookings_lookup_layout_job(spark, data_set("sf0.001")).schema == bookings.schema


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_suggestions_match_sql(spark, name):
    root = data_set(name)
    assert_matches_sql(suggestions.suggest_place_names_job(spark, root), root, suggestions.SUGGEST_PLACE_NAMES_SQL)


def test_names_compare_without_accents_and_case(spark):
    continents = spark.createDataFrame([(1, "Europe"), (2, "ASIA"), (3, None)], "cont_id long, cont_name string")
    countries = spark.createDataFrame([(7, "Côte d’Ivoire "), (8, "Éire"), (9, "X")], "ctry_id long, ctry_name string")
    requests = spark.createDataFrame(
        [(1, "country", " éuröpa "), (2, "country", "Asia"), (3, "city", "eir"), (4, "city", ""), (5, "city", None)],
        "req_id long, kind string, parent_name string")
    got = suggestions.suggest_place_names(requests, continents, countries)
    assert [(r[0], r[2], r[4]) for r in rows_of(got)] == [(1, 1, 1), (3, 8, 1), (4, 9, 1)]
