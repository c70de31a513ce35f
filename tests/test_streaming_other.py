import os

from pyspark.sql import functions as F

from tests.conftest import data_set, rows_of
from wayfare.plans import places
from wayfare.sources import dumps
from wayfare.sources.tables import Tables
from wayfare.streaming.dumps import dump_ingest_stream, dump_ingest_stream_job
from wayfare.streaming.places import place_requests_stream, place_requests_stream_job


def land_parts(df, folder, staging, parts, by):
    """Land ``df`` as ``parts`` files in ``by`` order, each arriving after the last."""
    df.repartitionByRange(parts, *by).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    arrived = max([os.path.getmtime(os.path.join(folder, f)) for f in os.listdir(folder)] or [0])
    for name in sorted(os.listdir(staging)):
        if name.endswith(".parquet"):
            target = os.path.join(folder, f"{os.path.basename(staging)}-{name}")
            os.link(os.path.join(staging, name), target)
            arrived = max(arrived + 1, os.path.getmtime(target))
            os.utime(target, (arrived, arrived))


def test_dump_stream_equals_batch_extraction(spark, tmp_path):
    t = Tables(spark, data_set("odd"))
    lines = t.dump_lines
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    half = files[: len(files) // 2 + 1]
    folder = str(tmp_path / "landing")
    first = lines.where(F.col("file_name").isin(half))
    rest = lines.where(~F.col("file_name").isin(half))
    land_parts(first, folder, str(tmp_path / "r1"), 2, ["file_name"])
    out = str(tmp_path / "out")
    dump_ingest_stream(spark, folder, out)
    land_parts(rest, folder, str(tmp_path / "r2"), 2, ["file_name"])
    tuples, rejects = dump_ingest_stream(spark, folder, out)
    assert rows_of(tuples) == rows_of(dumps.ingest_rows(lines))
    assert rows_of(rejects) == rows_of(dumps.reject_tuples(lines))


def batch_request_log(t):
    reqs = t.place_requests
    countries = places.insert_countries(reqs, t.continents, t.countries).select(
        "req_id", F.lit("country").alias("kind"), "status", "inserted", "ctry_id", "ctry_name", "id_cont")
    cities = places.insert_cities(reqs, t.countries, t.cities).select(
        "req_id", F.lit("city").alias("kind"), "status", "inserted", "cit_id", "cit_name", "id_country")
    return countries.union(cities)


def test_request_stream_equals_the_batch_jobs(spark, tmp_path):
    t = Tables(spark, data_set("odd"))
    folder = str(tmp_path / "landing")
    land_parts(t.place_requests, folder, str(tmp_path / "r1"), 3, ["req_id"])
    got = place_requests_stream(spark, folder, t.continents, t.countries, t.cities, str(tmp_path / "out"), 1)
    assert rows_of(got) == rows_of(batch_request_log(t))
    # The grown tables are those of the batch jobs.
    log = places.insert_cities(t.place_requests, t.countries, t.cities)
    grown = places.append_inserted(t.cities, log, ["cit_id", "cit_name", "id_country"])
    assert rows_of(spark.read.parquet(f"{tmp_path}/out/cities-2-1")) == rows_of(grown)
    log = places.insert_countries(t.place_requests, t.continents, t.countries)
    grown = places.append_inserted(t.countries, log, ["ctry_id", "ctry_name", "id_cont"])
    assert rows_of(spark.read.parquet(f"{tmp_path}/out/countries-2-1")) == rows_of(grown)


def test_registered_streams_read_the_stored_tables(spark):
    t = Tables(spark, data_set("sf0.001"))
    assert rows_of(dump_ingest_stream_job(spark, data_set("sf0.001"))) == rows_of(dumps.ingest_rows(t.dump_lines))
    assert rows_of(place_requests_stream_job(spark, data_set("sf0.001"))) == rows_of(batch_request_log(t))


def test_requests_may_arrive_in_reverse_order(spark, tmp_path):
    t = Tables(spark, data_set("sf0.001"))
    folder, out = str(tmp_path / "landing"), str(tmp_path / "out")
    middle = t.place_requests.agg(F.median("req_id")).first()[0]
    for name, half in (("late", F.col("req_id") > middle), ("early", F.col("req_id") <= middle)):
        land_parts(t.place_requests.where(half), folder, str(tmp_path / name), 2, [F.desc("req_id")])
        got = place_requests_stream(spark, folder, t.continents, t.countries, t.cities, out, 1)
    assert rows_of(got) == rows_of(batch_request_log(t))
