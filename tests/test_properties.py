"""Properties: results do not depend on the partition count, and table rows
survive a round trip through dump text."""

import random

import pytest

from tests.conftest import data_set, rows_of
from wayfare.plans import dumps as D
from wayfare.plans import fares, lists, places, reports
from wayfare.sources import dumps
from wayfare.sources.tables import Tables

JOBS = [reports.customer_spend_job, fares.fare_list_job, lists.destination_list_job,
        lists.customer_destination_list_job, places.insert_countries_job, D.surrogate_keys_job]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partition_count(spark, job):
    root = data_set("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of(job(spark, root))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        many = rows_of(job(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def _quote(value: str, rng: random.Random) -> str:
    out = []
    for ch in value:
        if ch == "'":
            out.append(rng.choice(["''", "\\'"]))
        elif ch == "\\":
            out.append("\\\\")
        elif ch == "\r":
            out.append("\\r")
        elif ch == "\n":
            out.append("\\n")
        elif ch == "\t":
            out.append(rng.choice(["\\t", "\t"]))
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def _literal(value, rng):
    if value is None:
        return "NULL"
    if isinstance(value, (int, float)) or type(value).__name__ == "Decimal":
        text = str(value)
        return text if rng.random() < 0.5 else "'" + text + "'"
    return _quote(str(value), rng)


def test_hotels_survive_a_round_trip_through_dump_text(spark):
    rng = random.Random(7)
    hotels = Tables(spark, data_set("odd")).hotels.collect()
    lines, expected = [], {}
    for i, row in enumerate(hotels, start=1):
        name = rng.choice(["hotels", "`hotels`"])
        gap = rng.choice(["", " ", "  "])
        lines.append(("made_up.sql", i, f"INSERT INTO {name} VALUES{gap}("
                      + ",".join(_literal(v, rng) for v in row) + ");"))
        expected[i] = [None if v is None else str(v) for v in row]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = {r["line_no"]: list(r["fields"]) for r in dumps.ingest_rows(df).collect()}
    assert got == expected
    assert dumps.reject_tuples(df).count() == 0
