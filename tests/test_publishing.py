"""Published drafts, merged places and written dump files."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, data_set, rows_of
from wayfare.plans import drafts, exports, merging
from wayfare.plans.dumps import convert
from wayfare.schema import FOREIGN_KEYS, TABLES
from wayfare.sources import dumps
from wayfare.sources.tables import Tables


@pytest.mark.parametrize("job,sql", [(drafts.publish_package_drafts_job, drafts.PUBLISH_PACKAGE_DRAFTS_SQL),
                                     (merging.merge_duplicate_places_job, merging.MERGE_DUPLICATE_PLACES_SQL)])
def test_matches_sql(spark, job, sql):
    root = data_set("odd")
    assert_matches_sql(job(spark, root), root, sql)


def test_merging_leaves_nothing_to_merge_and_no_stale_reference(spark):
    log, changed = merging.merge_duplicate_places(Tables(spark, data_set("odd")))
    gone = {}
    for table, row_id, _ in log.collect():
        gone.setdefault(table, []).append(row_id)
    assert gone["countries"] and gone["cities"]
    for fk in FOREIGN_KEYS:
        if fk.parent in gone:
            assert changed[fk.child].where(F.col(fk.column).isin(gone[fk.parent])).count() == 0
    assert merging.merge_duplicate_places(changed)[0].count() == 0


def test_dump_files_give_back_every_row(spark, tmp_path):
    # A hotel and a flight made up for the test, with every kind of value that needs care.
    hotel = (1, 2, Decimal("0.50"), "", "it's; a \\ (b), c", "a\r\n\tb", None, " É# ")
    flight = (1, 1, 2, dt.datetime(2019, 1, 2, 3, 4), dt.datetime(2019, 1, 2, 3, 4, 5, 60), "First", True, 0, None, None,
              Decimal("-1.00"), Decimal("10.00"), "NULL")
    tables = {name: spark.createDataFrame([row, row], TABLES[name].struct)
              for name, row in (("hotels", hotel), ("flights", flight))}
    exports.write_dump_files(spark, tables, str(tmp_path), list(tables))
    folders = sorted(p.name for p in tmp_path.iterdir())
    assert folders == ["00_begin", "01_hotels", "02_flights", "99_end"]
    written = [spark.read.text(f"{tmp_path}/{f}").collect() for f in folders]
    assert [len(lines) for lines in written] == [1, 2, 2, 1]
    assert "'2019-01-02 03:04:00','2019-01-02 03:04:05.000060'" in written[2][0][0]
    lines = spark.createDataFrame([("f", i, r[0]) for i, r in enumerate(sum(written[1:3], []))],
                                  "file_name string, line_no long, line string")
    fields = [r["fields"] for r in dumps.ingest_rows(lines).orderBy("line_no").collect()]
    assert fields[0] == fields[1] == ["1", "2", "0.50", "", "it's; a \\ (b), c", "a\r\n\tb", None, " É# "]
    assert fields[2][5:] == ["First", "true", "0", None, None, "-1.00", "10.00", "NULL"]


@pytest.mark.parametrize("name", ["hotels", "packages"])
def test_stored_rows_survive_a_round_trip(spark, name):
    rows = Tables(spark, data_set("sf0.001"))[name]
    lines = exports.insert_statements(rows, name).select(
        F.lit("f").alias("file_name"), F.monotonically_increasing_id().alias("line_no"), F.col("statement").alias("line"))
    fields = dumps.ingest_rows(lines)

    def typed(i, dtype):
        text = F.element_at("fields", i + 1)
        return text.cast(dtype) if dtype.typeName() == "date" else convert(text, dtype)

    back = fields.select(*[typed(i, t).alias(c) for i, (c, t) in enumerate(TABLES[name].columns)])
    assert rows_of(back) == rows_of(rows)
