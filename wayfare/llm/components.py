"""Connected components of a link table, computed as a series of Spark joins.

Each round points every node's neighbours at the smallest node it knows (a
"star"), first for the larger neighbours, then for the smaller ones, until
the links stop changing. The number of rounds grows with the logarithm of the
longest chain. Links stay in Spark throughout, and each round is
checkpointed, so a lost executor costs no more than one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Point the larger neighbours of each node at its smallest neighbour."""
    both = links.union(links.select("low", "high")).toDF("node", "near")
    smallest = (both.groupBy("node").agg(F.min("near").alias("root"))
                .select("node", F.least("node", "root").alias("root")))
    return (both.where("near > node").join(smallest, "node")
            .select(F.col("near").alias("high"), F.col("root").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("root"))
    return (links.join(smallest, "high").where("low > root")
            .select(F.col("low").alias("high"), F.col("root").alias("low"))
            .union(smallest).toDF("high", "low").distinct())


def connected_components(pairs: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``pairs``, a two-column link table.

    ``root`` is the smallest node that can be reached. Links may repeat and
    run in either direction; links of a node with itself or with null are
    ignored, so a node that has no others is not in the result.
    """
    a, b = (F.col(f"`{c}`") for c in pairs.columns)
    links = materialize(pairs.where(a != b)
                        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                        .distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if now[0] == 0 or now == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                links.select("low", "low").distinct())
        state = now
        links = materialize(_small_star(_large_star(links)))
