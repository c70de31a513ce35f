"""Suggesting existing places for names that nobody knows.

Names compare upper-cased, trimmed and without accents. Most wrong names are
one or two letters off, so both sides are first indexed under every text that
leaves out up to two of their letters: names within two edits always share such
a text, and only names that do are measured. Distinct names without a place
that close are then measured against all (few) places of their kind.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions.text import normalize_name, normalized_key
from wayfare.session import materialize
from wayfare.sources.tables import Tables

CLOSE = 2  # edits that the index of left-out letters covers


def _accented_letters() -> tuple[str, str]:
    """All single characters that decompose into one letter and combining marks, and those letters."""
    accented, plain = [], []
    for code in range(0x80, 0x30000):
        base = [c for c in unicodedata.normalize("NFD", chr(code)) if not unicodedata.category(c).startswith("M")]
        if len(base) == 1 and base[0] != chr(code):
            accented.append(chr(code))
            plain.append(base[0])
    return "".join(accented), "".join(plain)


ACCENTED, PLAIN = _accented_letters()


def plain_name(name: str | Column) -> Column:
    """``name`` trimmed of spaces, upper-cased and without accents."""
    return F.regexp_replace(F.translate(normalize_name(name), ACCENTED, PLAIN), r"\p{M}", "")


def _one_left_out(text: Column) -> Column:
    letters = F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1)))
    return F.transform(letters, lambda i: F.concat(F.substring(text, F.lit(1), i - 1),
                                                   F.substring(text, i + 1, F.char_length(text))))


def left_out(text: Column) -> Column:
    """``text`` and all texts that leave out one or two of its letters."""
    once = _one_left_out(text)
    return F.array_distinct(F.concat(F.array(text), once, F.flatten(F.transform(once, _one_left_out))))


def nearest_names(typed: DataFrame, places: DataFrame) -> DataFrame:
    """(kind, name, place, distance): for each typed name the places at its smallest distance.

    Both inputs hold distinct (kind, name) rows; names compare within their kind.
    """
    places = places.withColumnRenamed("name", "place")
    distance = F.levenshtein("name", "place").alias("distance")
    shared = typed.select("kind", "name", F.explode(left_out(F.col("name"))).alias("part")).join(
        places.select("kind", "place", F.explode(left_out(F.col("place"))).alias("part")), ["kind", "part"])
    close = materialize(shared.select("kind", "name", "place").distinct().select("*", distance)
                        .where(F.col("distance") <= CLOSE))
    rest = typed.join(close, ["kind", "name"], "left_anti")
    measured = close.unionByName(rest.join(places, "kind").select("kind", "name", "place", distance))
    smallest = measured.groupBy("kind", "name").agg(F.min("distance").alias("distance"))
    return measured.join(smallest, ["kind", "name", "distance"]).select("kind", "name", "place", "distance")


def suggest_place_names(place_requests: DataFrame, continents: DataFrame, countries: DataFrame) -> DataFrame:
    """(req_id, parent_name, suggestion_id, suggestion, distance) for requests with an unknown parent.

    Country requests name a continent, city requests a country. All places at
    the smallest distance are suggested; the distance counts the characters to
    insert, delete or replace.
    """
    stored = continents.select(F.lit("country").alias("kind"), F.col("cont_id").alias("suggestion_id"),
                               F.col("cont_name").alias("suggestion")).unionByName(
        countries.select(F.lit("city").alias("kind"), F.col("ctry_id").alias("suggestion_id"),
                         F.col("ctry_name").alias("suggestion"))).where("suggestion is not null")
    stored = stored.withColumn("place", plain_name("suggestion"))
    known = stored.select("kind", normalized_key("suggestion").alias("pkey")).distinct()
    unknown = materialize(place_requests.where("parent_name is not null")
                          .select("req_id", "kind", "parent_name", normalized_key("parent_name").alias("pkey"))
                          .join(known, ["kind", "pkey"], "left_anti")
                          .select("req_id", "kind", "parent_name", plain_name("parent_name").alias("name")))
    nearest = nearest_names(unknown.select("kind", "name").distinct(),
                            stored.select("kind", F.col("place").alias("name")).distinct())
    return (unknown.join(nearest, ["kind", "name"]).join(stored, ["kind", "place"])
            .select("req_id", "parent_name", "suggestion_id", "suggestion", "distance"))


def suggest_place_names_job(spark: SparkSession, root: str) -> DataFrame:
    """The closest continents and countries for place requests that name an unknown one."""
    t = Tables(spark, root)
    return suggest_place_names(t.place_requests, t.continents, t.countries)


SUGGEST_PLACE_NAMES_SQL = """
WITH p AS (
  SELECT 'country' AS kind, cont_id AS id, cont_name AS stored FROM continents WHERE cont_name IS NOT NULL
  UNION ALL SELECT 'city', ctry_id, ctry_name FROM countries WHERE ctry_name IS NOT NULL),
r AS (SELECT req_id, kind, parent_name FROM place_requests WHERE parent_name IS NOT NULL),
d AS (SELECT req_id, parent_name, id, stored,
             levenshtein(strip_accents(trim(upper(parent_name), ' ')), strip_accents(trim(upper(stored), ' '))) AS distance
      FROM r JOIN p ON r.kind = p.kind
      WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.kind = r.kind AND lower(strip_accents(trim(upper(q.stored), ' ')))
                                              = lower(strip_accents(trim(upper(r.parent_name), ' ')))))
SELECT req_id, parent_name, id AS suggestion_id, stored AS suggestion, CAST(distance AS INTEGER) AS distance
FROM d QUALIFY distance = min(distance) OVER (PARTITION BY req_id)
"""
