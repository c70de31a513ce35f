"""Turning the package drafts of branch offices into priced packages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.keys import dense_ids
from wayfare.plans.fares import CHEAPEST_ROUND_TRIP_SQL, fare_list
from wayfare.plans.orders import DRAFT_FLIGHT_AUDIT_SQL, draft_flight_audit
from wayfare.plans.pricing import BASE_FEE, reprice_packages
from wayfare.schema import TABLES
from wayfare.session import materialize, run_dir
from wayfare.sources.tables import Tables, write_and_read, write_table

PACKAGES = TABLES["packages"]


def checked_drafts(drafts: DataFrame, flights: DataFrame, cities: DataFrame) -> DataFrame:
    """The drafts with ``failures``: what keeps each from becoming a package (empty if nothing).

    A failure is ``unknown city`` or names the leg and the check it fails. A
    draft without flights has no legs that could fail.
    """
    checks = F.array_compact(F.array(*[
        F.when(~F.coalesce(F.col(column), F.lit(False)), F.concat(F.lit("leg "), F.col("leg"), F.lit(f": {text}")))
        for column, text in (("known", "unknown flight"), ("city_ok", "wrong city"), ("date_ok", "wrong date"))]))
    legs = (draft_flight_audit(drafts, flights).groupBy("draft_id")
            .agg(F.array_sort(F.flatten(F.collect_list(checks))).alias("legs")))
    known = cities.select(F.col("cit_id").alias("location_id"), F.lit(True).alias("_known")).distinct()
    place = F.when(F.col("_known").isNull(), F.array(F.lit("unknown city"))).otherwise(F.array())
    return (drafts.join(legs, "draft_id", "left").join(known, "location_id", "left")
            .select(*drafts.columns, F.concat(place, F.coalesce("legs", F.array())).alias("failures")))


def packages_from(drafts: DataFrame, first_free: int) -> DataFrame:
    """Package rows for accepted drafts, numbered in draft order, with their ``draft_id``; no prices yet."""
    numbered = dense_ids(drafts, ["draft_id"], first_free - 1, id_col="pack_id")
    nights = F.datediff("end_date", "start_date")
    values = {
        "pack_id": F.col("pack_id"), "pack_title": F.concat(F.lit("Draft "), F.col("draft_id")),
        "pack_location_id": F.col("location_id"), "pack_duration": nights.try_cast("byte"), "pack_ppl_no": F.lit(1),
        "pack_start_date": F.col("start_date"), "pack_end_date": F.col("end_date"),
        "pack_transport_included": F.col("flight_no").isNotNull(), "pack_flight_no": F.col("flight_no")}
    return numbered.select("draft_id", *[values.get(c, F.lit(None)).cast(t).alias(c) for c, t in PACKAGES.columns])


def publish_package_drafts(drafts: DataFrame, packages: DataFrame, cities: DataFrame, flights: DataFrame,
                           hotels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(all drafts with their ``failures``, the new packages with their ``draft_id`` and price)."""
    checked = materialize(checked_drafts(drafts, flights, cities))
    highest = packages.agg(F.max("pack_id")).first()[0] or 0
    new = packages_from(checked.where(F.size("failures") == 0), highest + 1)
    return checked, reprice_packages(new, hotels, fare_list(flights))


def publish_package_drafts_job(spark: SparkSession, root: str) -> DataFrame:
    """Add good drafts to the packages, write the others with what fails; one row per draft."""
    t = Tables(spark, root)
    checked, new = publish_package_drafts(t.package_drafts, t.packages, t.cities, t.flights, t.hotels)
    out = run_dir(spark, "publish_package_drafts")
    added = write_and_read(spark, new, f"{out}/new_packages.parquet")
    write_table(t.packages.unionByName(added.drop("draft_id")), f"{out}/packages.parquet")
    write_table(checked.where(F.size("failures") > 0), f"{out}/rejected_drafts.parquet")
    return checked.select("draft_id", (F.size("failures") == 0).alias("accepted")).join(
        added.select("draft_id", "pack_id", "pack_price"), "draft_id", "left")


PUBLISH_PACKAGE_DRAFTS_SQL = f"""
WITH bad AS (SELECT draft_id FROM ({DRAFT_FLIGHT_AUDIT_SQL}) WHERE NOT coalesce(known AND city_ok AND date_ok, false)),
d AS (SELECT *, location_id IN (SELECT cit_id FROM cities) AND draft_id NOT IN (SELECT draft_id FROM bad) AS accepted
      FROM package_drafts),
n AS (SELECT draft_id, (SELECT max(pack_id) FROM packages) + row_number() OVER (ORDER BY draft_id) AS pack_id
      FROM d WHERE accepted),
h AS (SELECT hot_loc_id, min(hot_price_per_night) AS rate FROM hotels GROUP BY hot_loc_id),
f AS ({CHEAPEST_ROUND_TRIP_SQL})
SELECT d.draft_id, accepted, CAST(n.pack_id AS BIGINT) AS pack_id,
       CAST(CASE WHEN NOT accepted THEN NULL WHEN flight_no IS NULL THEN rate * (end_date - start_date) + {BASE_FEE}
                 WHEN hot_loc_id IS NULL THEN fare ELSE fare + rate * (end_date - start_date) END
            AS DECIMAL(10,2)) AS pack_price
FROM d LEFT JOIN n ON n.draft_id = d.draft_id LEFT JOIN h ON hot_loc_id = location_id LEFT JOIN f ON city_id = location_id
"""
