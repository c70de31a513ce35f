"""Benchmark decontamination over a positional inverted index.

A benchmark item is contaminated text wherever a window of its consecutive
words occurs in a document. The search works on postings, which say at which
word position of which document a term stands:

1. Count how often each benchmark term occurs in all documents.
2. Pick the two rarest terms of every window, and index the postings of
   those terms only.
3. Subtract each term's position in the item from its positions in a
   document. Terms of one occurrence then agree on a single offset, so
   intersecting the lists by offset leaves the few places worth reading.
4. Compare the words at those places with the item, window by window.

Rare terms that lie close to each other without agreeing on one offset are
reported as a proximity match: the passage may have been edited.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.session import materialize
from wayfare.sources.tables import table_path

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def index_words(text: Column) -> Column:
    """The lower-cased words of a text: runs of ASCII letters, digits and non-ASCII characters."""
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), _BETWEEN_WORDS), "")


def _with_value(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _broadcast_small(df: DataFrame, max_bytes: int = 32_000_000) -> DataFrame:
    """``df``, to be sent to every executor if it is small and to be shuffled otherwise.

    Its size is measured as JSON.
    """
    size = df.select(F.octet_length(F.to_json(F.struct("*"))).alias("size")).agg(F.sum("size")).first()[0]
    return F.broadcast(df) if (size or 0) <= max_bytes else df


def _window_length(words: Column, window: int) -> Column:
    return F.least(F.lit(window), F.size(words))


def _rare_terms(items: DataFrame, tokens: DataFrame, window: int) -> DataFrame:
    """``(item, position, term)`` of the two rarest terms of every window."""
    terms = items.select("item", F.posexplode("words").alias("position", "term"))
    counts = (tokens.join(_broadcast_small(terms.select("term").distinct()), "term")
              .groupBy("term").agg(F.count("*").alias("uses")))
    weighed = (terms.join(counts, "term", "left").groupBy("item")
               .agg(F.array_sort(F.collect_list(F.struct(
                   "position", F.coalesce("uses", F.lit(0)).alias("uses"), "term"))).alias("terms")))
    length = _window_length(F.col("terms"), window)
    starts = F.sequence(F.lit(1), F.size("terms") - length + 1)
    rarest = F.transform(starts, lambda start: F.slice(F.array_sort(F.transform(
        F.slice("terms", start, length),
        lambda t: F.struct(t["uses"], t["position"], t["term"]))), 1, 2))
    return (weighed.select("item", F.explode(F.array_distinct(F.flatten(rarest))).alias("t"))
            .select("item", "t.position", "t.term"))


def _matches(words: Column, places: Column, window: int) -> Column:
    """Per place: the item, and the document positions where one of its windows begins."""
    def windows_at(place: Column) -> Column:
        length = _window_length(place["words"], window)
        first = F.greatest(F.lit(0), -place["offset"])
        last = F.least(F.size(place["words"]), F.size(words) - place["offset"]) - length
        starts = F.when(last >= first, F.sequence(first, last)).otherwise(
            F.array().cast("array<int>"))
        found = F.filter(starts, lambda i: F.slice(words, place["offset"] + i + 1, length)
                         == F.slice(place["words"], i + 1, length))
        return F.struct(place["item_id"].alias("item_id"), F.flatten(F.transform(
            found, lambda i: F.sequence(place["offset"] + i, place["offset"] + i + length - 1)))
            .alias("hit"))
    return F.filter(F.transform(places, windows_at), lambda m: F.size(m["hit"]) > 0)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13, slack: int = 13,
                   min_share: float = 0.05) -> DataFrame:
    """For every row of ``docs``, its ``doc_id`` and the benchmark text found in it.

    * ``n_words``: words in the text; null and wordless texts have none
    * ``n_hit``: words inside an occurrence of a window of some item
    * ``n_items``, ``items_sha256``: the items with such occurrences, as a
      count and as the hash of their sorted, comma-joined ids
    * ``contaminated``: whether ``n_hit`` is at least ``min_share`` of the words
    * ``n_near_items``: items of which two rare terms stand at most ``slack``
      words out of their places; includes most items with exact occurrences

    An item with fewer words than ``window`` is one window; an item without
    words is never found. Repeated rows, and rows without an id, each get
    their own result.
    """
    hits = _row_hits(docs.select("doc_id", "text"), benchmark, window, slack, min_share)
    return hits.select("doc.doc_id", *[c for c in hits.columns if c != "doc"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                        min_share: float = 0.05) -> DataFrame:
    """``docs`` without the rows that :func:`benchmark_hits` calls contaminated."""
    return _row_hits(docs, benchmark, window, 0, min_share).where("not contaminated").select("doc.*")


def _row_hits(docs: DataFrame, benchmark: DataFrame, window: int, slack: int,
              min_share: float) -> DataFrame:
    """Each row of ``docs`` as a struct ``doc``, with what was found in it."""
    items = materialize(benchmark.select("item_id", index_words(F.col("text")).alias("words"))
                        .where(F.size("words") > 0)
                        .withColumn("item", F.monotonically_increasing_id()))
    rare = materialize(_rare_terms(
        items, docs.select(F.explode(index_words(F.col("text"))).alias("term")), window))
    tokens = docs.select("doc_id", F.posexplode(index_words(F.col("text"))).alias("at", "term"))
    postings = materialize(tokens.join(_broadcast_small(rare.select("term").distinct()), "term"))

    by_offset = Window.partitionBy("doc_id", "item").orderBy("offset", "position")
    aligned = (postings.join(_broadcast_small(rare), "term")
               .select("doc_id", "item", "position", (F.col("at") - F.col("position")).alias("offset"))
               .distinct()
               .withColumn("gap", F.col("offset") - F.lag("offset").over(by_offset)))
    found = (aligned.where(F.col("gap") <= slack).select("doc_id", "item", "offset", "gap")
             .union(aligned.join(items.where(F.size("words") == 1), "item", "left_semi")
                    .select("doc_id", "item", "offset", F.lit(0))))
    places = materialize(found.join(items, "item").groupBy("doc_id")
              .agg(F.collect_set(F.when(F.col("gap") == 0, F.struct("item", "item_id", "words",
                                                                    "offset"))).alias("places"),
                   F.count_distinct("item").alias("near")))

    def report(words: Column) -> Column:
        return F.struct(F.size(words).alias("n_words"), F.when(
            F.size("places") > 0, _matches(words, F.col("places"), window)).alias("matches"))

    read = (docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"))
            .join(_broadcast_small(places), F.col("doc.doc_id").eqNullSafe(F.col("doc_id")), "left")
            .select("doc", "near", _with_value(index_words(F.col("doc.text")), report).alias("r")))
    ids = F.array_sort(F.array_distinct(F.transform("r.matches", lambda m: m["item_id"].cast("string"))))
    hit = F.size(F.array_distinct(F.flatten(F.transform("r.matches", lambda m: m["hit"]))))
    return (read.select(
        "doc", F.col("r.n_words").cast("long").alias("n_words"),
        F.when(F.col("r.matches").isNull(), 0).otherwise(hit).cast("long").alias("n_hit"),
        F.coalesce(ids, F.array().cast("array<string>")).alias("items"),
        F.coalesce("near", F.lit(0)).alias("n_near_items"))
        .select("doc", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                ((F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(min_share) * F.col("n_words")))
                .alias("contaminated"), "n_near_items"))


def benchmark_hits_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark text found in every stored document."""
    return benchmark_hits(spark.read.parquet(table_path(root, "documents")),
                          spark.read.parquet(table_path(root, "benchmark")))
