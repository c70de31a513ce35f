"""Booking reports and the validated booking load, kept current from a stream.

Bookings arrive as files; customers, packages and cities are static tables.

* For spend and reservations each micro-batch appends its own booking counts,
  so a small late batch touches nothing stored earlier. The reports add up the
  counts of all batches and only then join prices and names, so a package with
  very many bookings is one row per customer and batch by then.
* For the validated load each arriving row is appended with the rules that it
  breaks by itself. Exact repeats and ids shared by different rows can lie in
  different batches; they are settled when the stored rows are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.plans.loading import BOOKING_COLUMNS, own_rules, settle_repeated_ids, split_by_rules
from wayfare.plans.reports import reservations_of_counts, spend_of_counts
from wayfare.schema import TABLES
from wayfare.session import run_dir
from wayfare.sources.tables import Tables, table_path
from wayfare.streaming.common import (FILES_PER_BATCH, append_epoch, file_stream, read_epochs,
                                      run_until_drained, schema_of, start_epochs)

BOOKINGS = TABLES["bookings"]


def _stored_counts(spark: SparkSession, source: str, keys: dict[str, str], folder: str,
                   checkpoint: str, max_files: int) -> DataFrame:
    """Count the bookings of every new file in ``source`` per ``keys``; the counts so far.

    ``keys`` maps result columns to booking columns. A key may have one row
    (with its count ``n``) per micro-batch.
    """
    schema = schema_of(spark, ", ".join(f"{k} long" for k in keys) + ", n long")
    start_epochs(spark, folder, schema)

    def count_batch(batch: DataFrame, epoch: int) -> None:
        counts = (batch.dropna(subset=list(keys.values()))
                  .groupBy(*[F.col(c).alias(k) for k, c in keys.items()])
                  .agg(F.count(F.lit(1)).alias("n")))
        append_epoch(counts, folder, epoch)

    stream = file_stream(spark, source, BOOKINGS.struct, max_files)
    run_until_drained(stream.writeStream.foreachBatch(count_batch).option("checkpointLocation", checkpoint)
                      .trigger(availableNow=True).start())
    return read_epochs(spark, folder, schema, list(keys)).groupBy(*keys).agg(F.sum("n").alias("n"))


def customer_spend_stream(spark: SparkSession, source: str, customers: DataFrame,
                          packages: DataFrame, out: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Count every new booking file in ``source``; return the spend of all bookings so far."""
    counts = _stored_counts(spark, source, {"customer_id": "book_customer_id", "pack_id": "book_package_id"},
                            f"{out}/booking_counts", f"{out}/_checkpoint", max_files)
    return spend_of_counts(counts, customers, packages)


def package_reservations_stream(spark: SparkSession, source: str, packages: DataFrame,
                                cities: DataFrame, out: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Count every new booking file in ``source``; return the reservations so far."""
    counts = _stored_counts(spark, source, {"pack_id": "book_package_id"},
                            f"{out}/reservation_counts", f"{out}/_checkpoint", max_files)
    return reservations_of_counts(packages, counts, cities)


def load_bookings_stream(spark: SparkSession, source: str, customers: DataFrame,
                         packages: DataFrame, out: str, max_files: int = FILES_PER_BATCH):
    """Validate every new booking file in ``source``; return all (accepted, quarantined) rows.

    ``<out>/bookings_checked`` is written by Spark's file sink, which records
    each micro-batch once.
    """
    stream = file_stream(spark, source, BOOKINGS.struct, max_files)
    checked = own_rules(stream, customers, packages)
    path = f"{out}/bookings_checked"
    spark.createDataFrame([], checked.schema).write.mode("ignore").parquet(path)
    run_until_drained(checked.writeStream.format("parquet").option("path", path)
                      .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    stored = spark.read.schema(checked.schema).parquet(path).dropDuplicates(BOOKING_COLUMNS)
    accepted, quarantined = split_by_rules(settle_repeated_ids(stored))
    return accepted, quarantined.drop("rule")


def customer_spend_stream_job(spark: SparkSession, root: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Spend kept current while the stored bookings file is read as a stream."""
    t = Tables(spark, root)
    return customer_spend_stream(spark, table_path(root, "bookings"), t.customers, t.packages,
                                 run_dir(spark, "customer_spend_stream"),
        max_files=max_files)


def package_reservations_stream_job(spark: SparkSession, root: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Reservations per destination kept current while bookings are read as a stream."""
    t = Tables(spark, root)
    return package_reservations_stream(spark, table_path(root, "bookings"), t.packages, t.cities,
                                       run_dir(spark, "package_reservations_stream"),
        max_files=max_files)


def load_bookings_stream_job(spark: SparkSession, root: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Bookings validated as a stream; the accepted rows."""
    t = Tables(spark, root)
    accepted, _ = load_bookings_stream(spark, table_path(root, "bookings"), t.customers, t.packages,
                                       run_dir(spark, "load_bookings_stream"),
        max_files=max_files)
    return accepted
