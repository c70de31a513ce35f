"""Removal of lines that many sites share.

Menus, notices and slogans repeat across sites, so a line is judged by the
number of distinct sites it occurs on, not by how often it occurs. One
HyperLogLog sketch of sites per line hash is built and merged by aggregation,
which holds a few bytes per line however common the line is. A sketch is an
estimate: lines whose estimate lies near the limit get an exact distinct
count before they are judged. Lines of one or two words also recur by chance,
so they must be on twice as many sites as others.

The document with the smallest id keeps its copy, so nothing disappears from
the corpus as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.session import materialize
from wayfare.sources.tables import table_path

SKETCH_LOG_SIZE = 12
_RELATIVE_ERROR = 0.05  # three standard errors of a sketch of that size


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def shared_lines(lines: DataFrame) -> DataFrame:
    """``(line, keeper)`` for each line hash found on its ``min_sites`` sites or more.

    ``lines`` has ``doc_id``, ``site``, ``line`` and ``min_sites``, the same for
    all rows of a line; ``keeper`` is the smallest id of a document with the
    line. Null sites are not counted.
    """
    margin = F.greatest(F.lit(1), F.col("min_sites") * _RELATIVE_ERROR)
    spread = materialize(lines.groupBy("line").agg(
        F.hll_sketch_agg("site", SKETCH_LOG_SIZE).alias("sites"), F.min("doc_id").alias("keeper"),
        F.max("min_sites").alias("min_sites"))
        .select("line", "keeper", "min_sites", F.hll_sketch_estimate("sites").alias("sites"))
        .where(F.col("sites") >= F.col("min_sites") - margin))
    near = F.col("sites") <= F.col("min_sites") + margin
    exact = (lines.select("line", "site").distinct().join(spread.where(near), "line")
             .groupBy("line", "keeper", "min_sites").agg(F.count("site").alias("sites")))
    return (spread.where(~near).select("line", "keeper")
            .union(exact.where(F.col("sites") >= F.col("min_sites")).select("line", "keeper")))


def remove_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = 5) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, and ``n_removed_lines``.

    A line is shared if it is on ``min_sites`` sites, or on twice as many if it
    has one or two words. Blank lines stay, and blanks around a line don't
    matter. Null and empty texts are returned unchanged, and so is a text without shared lines. Every row is returned, repeated rows
    and rows without an id included; a document made up of shared lines only
    is left with an empty text. An input column ``n_removed_lines`` is
    replaced.
    """
    docs = docs.drop("n_removed_lines")
    all_lines = docs.select("doc_id", F.col(f"`{site}`").cast("string").alias("site"),
                            F.explode(F.split("text", "\n")).alias("line"))
    needed = F.when(F.col("line").rlike(r"\S\s+\S+\s+\S"), min_sites).otherwise(2 * min_sites)
    lines = materialize(all_lines.where(F.col("line").rlike(r"\S")).select(
        "doc_id", "site", _key(F.col("line")).alias("line"), needed.alias("min_sites")))
    shared = shared_lines(lines)
    removals = (lines.select("doc_id", "line").join(shared, "line")
                .where(~F.col("doc_id").eqNullSafe(F.col("keeper")) & F.col("keeper").isNotNull())
                .groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
                .select(F.struct("doc_id", "lines").alias("removal")))
    whole = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"))
    joined = whole.join(removals, F.col("doc.doc_id").eqNullSafe(F.col("removal.doc_id")), "left")
    split = F.split("doc.text", "\n")
    kept = F.filter(split, lambda line: ~F.array_contains("removal.lines", _key(line)))
    text = F.when(F.col("removal").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    joined = joined.select("doc", text.alias("text"))
    left = F.coalesce(F.size(F.split("doc.text", "\n")) - F.when(
        F.col("text") == "", F.lit(0)).otherwise(F.size(F.split("text", "\n"))), F.lit(0))
    unchanged = F.col("text").eqNullSafe(F.col("doc.text"))
    return joined.select(
        *[F.col("text") if c.lower() == "text" else F.col(f"doc.`{c}`") for c in docs.columns],
        F.when(unchanged, F.lit(0)).otherwise(left).alias("n_removed_lines"))


def remove_shared_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """All stored documents without the lines that several sources share."""
    return remove_shared_lines(spark.read.parquet(table_path(root, "documents")))
