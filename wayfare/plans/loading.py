"""Loading bookings under their rules, and merging new bookings into spend.

A validated load keeps one copy of exactly repeated rows, quarantines rows
that break a rule (with every rule they break) and fills the declared
default quantity. Valid plus quarantined rows are the distinct input rows.

The stored spend table has one partition per batch of bookings, holding that
batch's amounts per customer. Merging a batch adds its partition and leaves
the others alone; readers add up each customer's amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.plans.reports import MONEY_TOTAL, customer_spend
from wayfare.schema import BOOKING_QUANTITY_DEFAULT, TABLES
from wayfare.session import materialize, run_dir
from wayfare.sources.tables import Tables, write_and_read, write_table

BOOKING_COLUMNS = TABLES["bookings"].column_names
BATCH = "batch"
SPEND_SCHEMA = f"customer_id long, name string, bookings long, total_spent decimal(20,2), {BATCH} string"


def own_rules(bookings: DataFrame, customers: DataFrame, packages: DataFrame) -> DataFrame:
    """Bookings with ``rules``: what each row breaks whatever the other rows are."""
    known_customers = customers.select(F.col("cust_id").alias("book_customer_id")).distinct() \
        .withColumn("_customer", F.lit(True))
    known_packages = packages.select(F.col("pack_id").alias("book_package_id")).distinct() \
        .withColumn("_package", F.lit(True))
    checked = (bookings.select(*BOOKING_COLUMNS).join(known_customers, "book_customer_id", "left")
               .join(known_packages, "book_package_id", "left"))
    missing = F.col("book_customer_id").isNull() | F.col("book_package_id").isNull()
    dangling = ((F.col("book_customer_id").isNotNull() & F.col("_customer").isNull())
                | (F.col("book_package_id").isNotNull() & F.col("_package").isNull()))
    found = F.array(F.when(missing, F.lit("not_null")), F.when(dangling, F.lit("foreign_key")))
    return checked.select(*BOOKING_COLUMNS, F.array_compact(found).alias("rules"))


def settle_repeated_ids(rows: DataFrame) -> DataFrame:
    """Distinct checked rows; those that share their id with another one break ``primary_key``."""
    shared = rows.groupBy("book_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    rules = F.when(F.col("_n").isNull(), F.col("rules")).otherwise(
        F.concat("rules", F.array(F.lit("primary_key"))))
    return rows.join(shared, "book_id", "left").select(*BOOKING_COLUMNS, rules.alias("rules"))


def split_by_rules(ruled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid bookings with the default quantity filled, quarantined rows with rules)."""
    valid = ruled.where(F.size("rules") == 0).select(
        "book_id", "book_customer_id", "book_package_id",
        F.coalesce("book_no_of_pack_purchased", F.lit(BOOKING_QUANTITY_DEFAULT))
        .alias("book_no_of_pack_purchased"))
    quarantined = ruled.where(F.size("rules") > 0).withColumn("rule", F.element_at("rules", 1))
    return valid, quarantined


def load_bookings_checked(bookings: DataFrame, customers: DataFrame, packages: DataFrame):
    """(valid bookings, quarantined rows with rules) of the distinct ``bookings``."""
    rows = bookings.select(*BOOKING_COLUMNS).distinct()
    return split_by_rules(materialize(settle_repeated_ids(own_rules(rows, customers, packages))))


def merge_spend(path: str, bookings: DataFrame, customers: DataFrame, packages: DataFrame,
                batch_id: str) -> None:
    """Add one batch of bookings to the spend table at ``path``.

    Merging a batch again (after a failure, say) changes nothing: its rows are
    then stored twice, and count once.
    """
    spend = customer_spend(bookings, customers, packages)
    spend.write.mode("append").parquet(f"{path}/{BATCH}={batch_id}")


def read_spend(spark: SparkSession, path: str) -> DataFrame:
    """(customer_id, name, bookings, total_spent) over all batches merged so far."""
    stored = spark.read.schema(SPEND_SCHEMA).parquet(path).dropDuplicates([BATCH, "customer_id"])
    return stored.groupBy("customer_id").agg(
        F.max_by("name", BATCH).alias("name"), F.sum("bookings").alias("bookings"),
        F.sum("total_spent").cast(MONEY_TOTAL).alias("total_spent"))


def load_bookings_checked_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate bookings; write the valid table and the quarantine; return the valid rows."""
    t = Tables(spark, root)
    valid, quarantined = load_bookings_checked(t.bookings, t.customers, t.packages)
    out = run_dir(spark, "load_bookings_checked")
    write_table(quarantined, f"{out}/bookings_quarantine.parquet")
    return write_and_read(spark, valid, f"{out}/bookings.parquet")


LOAD_BOOKINGS_CHECKED_SQL = """
WITH d AS (SELECT DISTINCT book_id, book_customer_id, book_package_id, book_no_of_pack_purchased
           FROM bookings),
v AS (SELECT book_id FROM d GROUP BY book_id HAVING count(*) = 1)
SELECT book_id, book_customer_id, book_package_id,
       coalesce(book_no_of_pack_purchased, 1) AS book_no_of_pack_purchased
FROM d
WHERE book_id IN (SELECT book_id FROM v)
  AND book_customer_id IN (SELECT cust_id FROM customers)
  AND book_package_id IN (SELECT pack_id FROM packages)
"""
