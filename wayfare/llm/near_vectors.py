"""Near-duplicate embeddings by random projections.

Vectors are scaled to unit length, where a cosine of ``c`` is a Euclidean
distance of ``sqrt(2 - 2c)``. Each hash projects a vector on a random
Gaussian direction, shifts it and rounds it down to a multiple of a bucket
width; vectors close to each other tend to round alike. Sixteen such numbers
make one bucket key, and 32 tables of independent keys make it unlikely that
a close pair meets in none (about 5 in 100,000 for a cosine of exactly 0.98,
fewer above it). Every pair that meets is checked by its exact cosine, so no
pair below the threshold is linked.

Identical vectors collapse into one before the search. Only ids and keys are
shuffled for the search; vectors follow for the pairs found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.components import connected_components
from wayfare.session import materialize
from wayfare.sources.tables import table_path

TABLES = 32
HASHES_PER_KEY = 16
BUCKET_WIDTH = 2.0
SEED = 20240229


def bucket_keys(vectors: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """One 64-bit bucket key per unit vector and table."""
    size = vectors.shape[1]
    random = np.random.default_rng([SEED, size])
    directions = random.standard_normal((size, tables * HASHES_PER_KEY))
    shifts = random.uniform(0, BUCKET_WIDTH, tables * HASHES_PER_KEY)
    mixers = random.integers(1, 2**63, (tables, HASHES_PER_KEY), dtype=np.int64) | 1
    steps = np.floor((vectors @ directions + shifts) / BUCKET_WIDTH).astype(np.int64)
    return (steps.reshape(-1, tables, HASHES_PER_KEY) * mixers).sum(axis=2)


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sizes = batch["vector"].map(len)
        for _, rows in batch.groupby(sizes, sort=False):
            vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares stay finite
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            yield pd.DataFrame({"id": rows["id"].to_numpy(), "keys": list(bucket_keys(vectors))})


def linked_vectors(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of ids whose vectors have at least that cosine.

    ``vectors`` holds ``id`` (unique), ``label`` and ``vector``; only vectors
    with equal labels and lengths are compared.
    """
    keys = vectors.select("id", "vector").mapInPandas(_hashed, "id long, keys array<long>")
    labels = vectors.select("id", "label", F.size("vector").alias("length"))
    entries = materialize(keys.join(labels, "id").select(
        "id", "label", "length", F.posexplode("keys").alias("table", "key")))
    other = entries.withColumnRenamed("id", "b")
    met = (entries.withColumnRenamed("id", "a").join(other, ["label", "length", "table", "key"])
           .where("a < b").select("a", "b").distinct())
    left = vectors.select(F.col("id").alias("a"), F.col("vector").alias("x"))
    right = vectors.select(F.col("id").alias("b"), F.col("vector").alias("y"))

    def dot(x: str, y: str):
        return F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double")),
                           F.lit(0.0), lambda total, p: total + p)

    return (met.join(left, "a").join(right, "b")
            .where(dot("x", "y") >= min_cosine * F.sqrt(dot("x", "x")) * F.sqrt(dot("y", "y")))
            .select("a", "b"))


def near_vector_groups(embeddings: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``embeddings``.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest ``vec_id`` reachable over links and ``kept`` marks the row that
    has it. A vector links with nothing if it is null, empty or all zeros,
    holds a null or non-finite component, or has no label or no id. Rows that
    repeat an id count as separate vectors.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                             F.col("embedding").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != float("inf")))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
              & finite & F.exists("vector", lambda x: x != 0))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    distinct = materialize(rows.where("usable").groupBy("label", "vector")
                           .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    # An id shared by different vectors would make the search key ambiguous.
    distinct = materialize(distinct.withColumn("id", F.monotonically_increasing_id()))
    links = materialize(linked_vectors(distinct.select("id", "label", "vector"), min_cosine))
    copies = distinct.select("id", "copies")
    degree = (links.union(links.select("b", "a")).toDF("id", "other")
              .join(copies.withColumnRenamed("id", "other"), "other")
              .groupBy("id").agg(F.sum("copies").alias("others")))
    roots = connected_components(links).withColumnRenamed("node", "id")
    groups = (distinct.join(degree, "id", "left").join(roots, "id", "left")
              .select("label", "vector", F.coalesce("root", "id").alias("root"), "first",
                      (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")))
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = groups.join(smallest, "root").select("label", "vector", "n_links", "component_id")
    linked = rows.where("usable").join(groups, ["label", "vector"]).select(
        "vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_vector_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over all stored embeddings."""
    return near_vector_groups(spark.read.parquet(table_path(root, "embeddings")))
