"""Keeping the stored fare list up to date as flights are added and withdrawn.

A fare can have many flights behind it: one fare row stands for every pair of
(route, day, price) groups that gives the same dates and sum. The stored list
therefore counts the pairs behind each fare. When flights change, only the
changed groups are joined with the others, each new pair counting one up and
each lost pair one down, and a fare appears with its first pair and vanishes
with its last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.plans.dumps import flights_without_ids
from wayfare.plans.fares import CURRENCY, FARE
from wayfare.session import materialize, run_dir
from wayfare.sources import dumps
from wayfare.sources.tables import Tables, write_and_read

FARE_COLUMNS = ["from_city", "destination", "round_trip", "date_start", "date_return", "price", "currency"]
GROUP = ["src", "dst", "day", "price"]


def backwards() -> Column:
    """True for flights that land before they leave."""
    return F.coalesce(F.col("fli_end_time") < F.col("fli_start_time"), F.lit(False))


def leg_groups(before: DataFrame, after: DataFrame) -> DataFrame:
    """(src, dst, day, price, old, new): the first and last departure of each group, before and after.

    ``old`` or ``new`` is NULL where the group has no flight.
    """
    legs = [df.select(F.col("fli_start_point").alias("src"), F.col("fli_end_point").alias("dst"),
                      F.to_date("fli_start_time").alias("day"), F.col("fli_price").alias("price"),
                      F.col("fli_start_time").alias("t"), F.lit(version).alias("version"))
            for df, version in ((before, "old"), (after, "new"))]

    def span(version: str) -> Column:
        t = F.when(F.col("version") == version, F.col("t"))
        held = F.count_if(F.col("version") == version) > 0
        return F.when(held, F.struct(F.min(t).alias("first"), F.max(t).alias("last"))).alias(version)

    return legs[0].unionByName(legs[1]).groupBy(*GROUP).agg(span("old"), span("new"))


def _round_trips(out: DataFrame, back: DataFrame, sign: Column) -> DataFrame:
    """(fare columns, pairs): groups ``out`` paired with later groups ``back`` on the reversed route."""
    o, b = out.alias("o"), back.alias("b")
    pairs = o.join(b, (F.col("b.src") == F.col("o.dst")) & (F.col("b.dst") == F.col("o.src"))
                   & (F.col("o.span.first") < F.col("b.span.last")))
    return pairs.select(
        F.col("o.src").alias("from_city"), F.col("o.dst").alias("destination"), F.lit(True).alias("round_trip"),
        F.col("o.day").alias("date_start"), F.col("b.day").alias("date_return"),
        (F.col("o.price") + F.col("b.price")).cast(FARE).alias("price"), F.lit(CURRENCY).alias("currency"),
        sign.alias("pairs"))


def _one_way(groups: DataFrame, sign: Column) -> DataFrame:
    return groups.select(
        F.col("src").alias("from_city"), F.col("dst").alias("destination"), F.lit(False).alias("round_trip"),
        F.col("day").alias("date_start"), F.lit(None).cast("date").alias("date_return"),
        F.col("price").cast(FARE).alias("price"), F.lit(CURRENCY).alias("currency"), sign.alias("pairs"))


def _summed(fares: DataFrame) -> DataFrame:
    return fares.groupBy(*FARE_COLUMNS).agg(F.sum("pairs").alias("pairs"))


def counted_fares(groups: DataFrame, version: str = "old") -> DataFrame:
    """The fare list of one version of the groups, with the ``pairs`` behind each fare."""
    legs = groups.where(F.col(version).isNotNull()).select(*GROUP, F.col(version).alias("span"))
    one = F.lit(1)
    return _summed(_one_way(legs, one).unionByName(_round_trips(legs, legs, one)))


def pair_changes(groups: DataFrame) -> DataFrame:
    """(fare columns, pairs): by how much the pairs behind each touched fare change (never 0)."""
    changed = groups.where(~F.col("old").eqNullSafe(F.col("new")))
    versions = F.array(F.struct(F.col("old").alias("span"), F.lit(-1).alias("sign")),
                       F.struct(F.col("new").alias("span"), F.lit(1).alias("sign")))
    delta = materialize(changed.select(*GROUP, F.inline(versions)).where("span is not null"))
    old = groups.where("old is not null").select(*GROUP, F.col("old").alias("span"))
    new = groups.where("new is not null").select(*GROUP, F.col("new").alias("span"))
    changes = (_one_way(delta, F.col("sign"))
               .unionByName(_round_trips(delta, new, F.col("o.sign")))
               .unionByName(_round_trips(old, delta, F.col("b.sign"))))
    return _summed(changes).where("pairs != 0")


def refreshed(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Fares with pairs ``before`` and ``after`` the changes; ``stored`` and ``changes`` are keyed alike."""
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"c.{c}")) for c in FARE_COLUMNS]
    joined = stored.alias("s").join(changes.alias("c"), same, "full")
    held, change = F.coalesce("s.pairs", F.lit(0)), F.coalesce("c.pairs", F.lit(0))
    # A fare's NULL columns are NULL on both sides.
    columns = [F.coalesce(f"s.{c}", f"c.{c}").alias(c) for c in FARE_COLUMNS]
    return joined.select(*columns, held.alias("before"), (held + change).alias("after"))


def refresh_fare_list(stored: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(the new stored list, (change, fare columns) of the fares that appear or vanish)."""
    fares = materialize(refreshed(stored, materialize(pair_changes(groups))))
    change = F.when(F.col("before") == 0, "added").otherwise("removed")
    return (fares.where("after > 0").select(*FARE_COLUMNS, F.col("after").alias("pairs")),
            fares.where("(before = 0) != (after = 0)").select(change.alias("change"), *FARE_COLUMNS))


def refresh_fare_list_job(spark: SparkSession, root: str) -> DataFrame:
    """Add the dump flights without ids, withdraw flights that land before they leave; the changed fares."""
    t = Tables(spark, root)
    added = flights_without_ids(dumps.DumpText(t.dump_lines))
    columns = ["fli_start_point", "fli_end_point", "fli_start_time", "fli_end_time", "fli_price"]
    after = t.flights.select(*columns).unionByName(added.select(*columns)).where(~backwards())
    groups = materialize(leg_groups(t.flights, after))
    out = run_dir(spark, "refresh_fare_list")
    stored = write_and_read(spark, counted_fares(groups), f"{out}/fares.parquet")
    new_list, changes = refresh_fare_list(stored, groups)
    write_and_read(spark, new_list, f"{out}/fares-refreshed.parquet")
    return write_and_read(spark, changes, f"{out}/changes.parquet")
