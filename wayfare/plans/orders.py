"""Reports and checks on orders, products and package drafts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions.numbers import integer_from_text
from wayfare.session import spread
from wayfare.sources.tables import table_path

COMPARED = ("order_amount", "advance_amount", "order_date", "customer_id", "agent_id")
PAIRS_PER_LINE = 3  # roughly, for orders of about seven products; only sets how many tasks share the pairs

CATEGORY_SALES_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS month, p_type AS category,
       count(DISTINCT l_orderkey) AS orders, sum(l_quantity) AS units,
       sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
WHERE o_orderdate IS NOT NULL AND p_type IS NOT NULL
GROUP BY ALL
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT l_orderkey, l_partkey FROM lineitem WHERE l_partkey IS NOT NULL),
     uses AS (SELECT l_partkey, count(*) AS n FROM held GROUP BY l_partkey)
SELECT a.l_partkey AS product_a, b.l_partkey AS product_b, count(*) AS orders,
       any_value(x.n) AS orders_a, any_value(y.n) AS orders_b
FROM held a JOIN held b ON a.l_orderkey = b.l_orderkey AND a.l_partkey < b.l_partkey
JOIN uses x ON x.l_partkey = a.l_partkey JOIN uses y ON y.l_partkey = b.l_partkey
GROUP BY a.l_partkey, b.l_partkey
"""

DRAFT_FLIGHT_AUDIT_SQL = """
WITH items AS (
  SELECT draft_id, location_id, start_date, end_date,
         unnest(string_split(flight_no, ';')) AS item,
         generate_subscripts(string_split(flight_no, ';'), 1) AS leg
  FROM package_drafts WHERE flight_no IS NOT NULL),
numbered AS (
  SELECT *, CASE WHEN regexp_full_match(trim(item, ' '), '[+-]?[0-9]+')
                 THEN try_cast(trim(item, ' ') AS BIGINT) END AS flight_id FROM items),
known AS (SELECT DISTINCT fli_id, fli_start_point, fli_end_point, fli_start_time FROM flights)
SELECT draft_id, CAST(leg AS INTEGER) AS leg, flight_id, fli_id IS NOT NULL AS known,
       CASE WHEN leg = 1 THEN location_id = fli_end_point ELSE location_id = fli_start_point END AS city_ok,
       CAST(fli_start_time AS DATE) = CASE WHEN leg = 1 THEN start_date ELSE end_date END AS date_ok
FROM numbered LEFT JOIN known ON flight_id = fli_id
"""


def category_sales_by_month(lineitem: DataFrame, orders: DataFrame, part: DataFrame) -> DataFrame:
    """Distinct orders, units and revenue per month and product category."""
    sold = lineitem.join(orders, F.col("l_orderkey") == F.col("o_orderkey")).join(
        part, F.col("l_partkey") == F.col("p_partkey"))
    return (sold.where("o_orderdate is not null and p_type is not null")
            .groupBy(F.trunc("o_orderdate", "month").alias("month"), F.col("p_type").alias("category"))
            .agg(F.count_distinct("l_orderkey").alias("orders"),
                 F.sum("l_quantity").cast("double").alias("units"),
                 F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).cast("double").alias("revenue")))


def products_bought_together(lineitem: DataFrame) -> DataFrame:
    """Every pair of products that an order holds, with the orders of both and of each.

    Each product takes its number of orders along into the pairs, which far
    outnumber the order lines and so are shuffled only once.
    """
    rows = lineitem.count()
    held = spread(lineitem.where("l_partkey is not null").select("l_orderkey", "l_partkey"),
                  rows, "l_orderkey").distinct()
    uses = held.groupBy("l_partkey").agg(F.count("*").alias("n"))
    used = spread(held.join(uses, "l_partkey"), rows, "l_orderkey")
    pairs = (used.toDF("product_a", "l_orderkey", "orders_a")
             .join(used.toDF("product_b", "l_orderkey", "orders_b"), "l_orderkey")
             .where("product_a < product_b").select("product_a", "product_b", "orders_a", "orders_b"))
    return (spread(pairs, PAIRS_PER_LINE * rows, "product_a", "product_b")
            .groupBy("product_a", "product_b")
            .agg(F.count("*").alias("orders"), F.min("orders_a").alias("orders_a"), F.min("orders_b").alias("orders_b")))


def reconcile_day_orders(reported: DataFrame, booked: DataFrame) -> DataFrame:
    """Per reported order, whether it was booked and the columns in which the two differ."""
    first = reported.select("order_id", *COMPARED).distinct()
    other = booked.select(F.col("order_id").alias("booked_id"),
                          *[F.col(c).alias(f"booked_{c}") for c in COMPARED])
    differences = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"booked_{c}")), F.lit(c)) for c in COMPARED]))
    missing = F.col("booked_id").isNull()
    return (first.join(other, F.col("order_id") == F.col("booked_id"), "left")
            .select("order_id", missing.alias("missing"),
                    F.when(missing, F.array().cast("array<string>")).otherwise(differences)
                    .alias("differences"))
            .select("order_id", F.when(F.col("missing"), "missing").when(
                F.size("differences") == 0, "match").otherwise("differs").alias("status"), "differences"))


def draft_flight_audit(drafts: DataFrame, flights: DataFrame) -> DataFrame:
    """Per draft and listed flight: is it known, and does it fit the draft's city and dates?"""
    legs = (drafts.where("flight_no is not null")
            .select("draft_id", "location_id", "start_date", "end_date",
                    F.posexplode(F.split("flight_no", ";")).alias("at", "item"))
            .withColumn("flight_id", integer_from_text(F.trim("item"))))
    known = flights.select("fli_id", "fli_start_point", "fli_end_point",
                           F.to_date("fli_start_time").alias("leaves")).distinct()
    outbound = F.col("at") == 0
    return (legs.join(known, F.col("flight_id") == F.col("fli_id"), "left")
            .select("draft_id", (F.col("at") + 1).cast("int").alias("leg"), "flight_id",
                    F.col("fli_id").isNotNull().alias("known"),
                    (F.col("location_id") == F.when(outbound, F.col("fli_end_point"))
                     .otherwise(F.col("fli_start_point"))).alias("city_ok"),
                    (F.col("leaves") == F.when(outbound, F.col("start_date"))
                     .otherwise(F.col("end_date"))).alias("date_ok")))


def category_sales_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales of every product category."""
    return category_sales_by_month(*(spark.read.parquet(table_path(root, t))
                                     for t in ("lineitem", "orders", "part")))


def products_bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    """Products that orders hold together."""
    return products_bought_together(spark.read.parquet(table_path(root, "lineitem")))


def reconcile_day_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Day lists compared with the orders as booked."""
    return reconcile_day_orders(*(spark.read.parquet(table_path(root, t))
                                  for t in ("day_orders", "agent_orders")))


def draft_flight_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """The flights that package drafts list, checked before loading."""
    return draft_flight_audit(*(spark.read.parquet(table_path(root, t))
                                for t in ("package_drafts", "flights")))
