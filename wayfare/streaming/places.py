"""Requests to add countries and cities, handled continuously as they arrive.

The result is that of the batch jobs, in whatever order the requests arrive.
Each micro-batch is handled like a batch job, against the stored places plus
those inserted by requests with lower ids. If a request arrives after others
with higher ids were decided, those are decided again with it. A batch appends
its requests and its decisions under its batch id; of several decisions on a
request the one of the latest batch holds. A batch reads only what earlier
batches wrote, so a replayed batch reproduces its own output; the checkpoint
makes a restart resume where it stopped. Once all new requests are decided, the
countries and cities tables are written with the places inserted so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.plans.places import insert_cities, insert_countries
from wayfare.schema import TABLES
from wayfare.session import materialize, run_dir
from wayfare.sources.tables import Tables, stage, table_path
from wayfare.streaming.common import (EPOCH, FILES_PER_BATCH, append_epoch, file_stream, read_epochs,
                                      run_until_drained, schema_of, start_epochs)

LOG_SCHEMA = ("req_id long, kind string, status string, inserted boolean, new_id long, "
              "new_name string, parent_id long")


def _decisions(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """The decisions that hold, one per request (after the epochs below ``before``)."""
    schema = schema_of(spark, LOG_SCHEMA)
    decisions = read_epochs(spark, folder, schema, ["req_id"], before)
    latest = F.max_by(F.struct(*schema.names[1:]), EPOCH).alias("d")
    return decisions.groupBy("req_id").agg(latest).select("req_id", "d.*")


def _with_inserted(places: DataFrame, decided: DataFrame, kind: str) -> DataFrame:
    """``places`` (id, name, parent) and those that requests of that kind inserted."""
    new = decided.where(F.col("inserted") & (F.col("kind") == kind))
    return places.union(new.select("new_id", "new_name", "parent_id"))


def place_requests_stream(spark: SparkSession, source: str, continents: DataFrame,
                          countries: DataFrame, cities: DataFrame, out: str,
                          max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Handle every new request file in ``source``; return the log of all requests so far.

    The grown tables are the stages ``countries-<n>`` and ``cities-<n>`` of
    ``out`` (see :func:`~wayfare.sources.tables.stage`), ``n`` being the last batch.
    """
    schema = TABLES["place_requests"].struct
    stream = file_stream(spark, source, schema, max_files)
    seen, logs = f"{out}/requests", f"{out}/log"
    start_epochs(spark, seen, schema)
    start_epochs(spark, logs, schema_of(spark, LOG_SCHEMA))
    stored_countries = countries.select("ctry_id", "ctry_name", "id_cont")
    stored_cities = cities.select("cit_id", "cit_name", "id_country")

    def apply(batch: DataFrame, epoch: int) -> None:
        arrived = materialize(batch)
        lowest = arrived.agg(F.min("req_id")).first()[0]
        if lowest is None:  # nothing that could change an earlier decision
            again, settled = arrived, _decisions(spark, logs, epoch)
        else:
            again = arrived.union(read_epochs(spark, seen, schema, ["req_id"], epoch).drop(EPOCH)
                                  .where(F.col("req_id") >= lowest))
            settled = _decisions(spark, logs, epoch).where(F.col("req_id") < lowest)
        append_epoch(arrived, seen, epoch)
        again, settled = materialize(again), materialize(settled)
        country_log = insert_countries(again, continents, _with_inserted(stored_countries, settled, "country"))
        city_log = insert_cities(again, countries, _with_inserted(stored_cities, settled, "city"))
        log = country_log.select("req_id", F.lit("country").alias("kind"), "status", "inserted",
                                 F.col("ctry_id").alias("new_id"), F.col("ctry_name").alias("new_name"),
                                 F.col("id_cont").alias("parent_id")).unionByName(
            city_log.select("req_id", F.lit("city").alias("kind"), "status", "inserted",
                            F.col("cit_id").alias("new_id"), F.col("cit_name").alias("new_name"),
                            F.col("id_country").alias("parent_id")))
        append_epoch(log, logs, epoch)

    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation",
                                                            f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    run_until_drained(query)
    decided = _decisions(spark, logs)
    last = spark.read.parquet(logs).agg(F.max(EPOCH)).first()[0]
    for table, kind, rows in (("countries", "country", stored_countries), ("cities", "city", stored_cities)):
        stage(spark, out, f"{table}-{last}", lambda: _with_inserted(rows, decided, kind))
    return decided


def place_requests_stream_job(spark: SparkSession, root: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Country and city requests handled as they are read as a stream; the request log."""
    t = Tables(spark, root)
    return place_requests_stream(spark, table_path(root, "place_requests"), t.continents, t.countries, t.cities,
                                 run_dir(spark, "place_requests_stream"), max_files)
