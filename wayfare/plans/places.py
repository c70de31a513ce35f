"""Place names: normalising, cleaning, resolving, and requests to add places.

Names are normalised as the insert triggers of the travel schema do it:
upper-cased and stripped of leading and trailing spaces only. Normalised
names compare ignoring case and accents.

Requests to add a country (under a continent name) or a city (under a
country name) are handled in request order by one lookup-and-insert
operator: resolve the parent by name (lowest id when several match), refuse
unknown parents, refuse duplicates of existing places or of earlier inserted
requests in the same scope, and number the inserted rows above the largest
existing id. The first request of each name is found by a grouped minimum
and joined back by request id, so a name requested very often is not
gathered into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions.text import clean_white_space, normalize_name, normalized_key
from wayfare.operators.keys import dense_ids
from wayfare.session import run_dir
from wayfare.sources.tables import Tables, write_and_read

COUNTRY_INSERTED = "Country inserted."
WRONG_CONTINENT = "Wrong continent name. Please try again."
COUNTRY_EXISTS = "Country already exists."
CITY_INSERTED = "City inserted."
UNKNOWN_COUNTRY = "Country does not exist in the database. Please add it or try again."
CITY_NAME_MISSING = "City name is missing. Please try again."
CITY_EXISTS = "City already exists in this country."

NAMED_TABLES = (("continents", "cont_id", "cont_name"), ("countries", "ctry_id", "ctry_name"),
                ("cities", "cit_id", "cit_name"), ("hotels", "hot_id", "hot_name"))


def normalize_table(df: DataFrame, name_col: str) -> DataFrame:
    """``df`` with ``name_col`` normalised, every other column unchanged."""
    return df.withColumn(name_col, normalize_name(name_col))


def normalized_names(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_id, name) for every row of the four named tables."""
    parts = [tables[t].select(F.lit(t).alias("table_name"), F.col(k).alias("row_id"),
                              F.col(n).alias("name"))
             for t, k, n in NAMED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_text_keys(cities: DataFrame) -> DataFrame:
    """(cit_id, clean_name, changed): names cleaned of stray white space."""
    clean = clean_white_space("cit_name")
    return cities.select("cit_id", clean.alias("clean_name"),
                         (~clean.eqNullSafe(F.col("cit_name"))).alias("changed"))


def _parents_by_name(parents: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """(pkey, parent_id): lowest parent id per normalised name."""
    return (parents.where(F.col(name_col).isNotNull())
            .groupBy(normalized_key(name_col).alias("pkey"))
            .agg(F.min(id_col).alias("parent_id")))


def resolve_place_names(place_requests: DataFrame, countries: DataFrame) -> DataFrame:
    """(req_id, country_id, matches) for every city request."""
    by_name = (countries.where(F.col("ctry_name").isNotNull())
               .groupBy(normalized_key("ctry_name").alias("pkey"))
               .agg(F.min("ctry_id").alias("country_id"), F.count(F.lit(1)).alias("matches")))
    reqs = (place_requests.where(F.col("kind") == "city")
            .select("req_id", normalized_key("parent_name").alias("pkey")))
    return (reqs.join(by_name, "pkey", "left")
            .select("req_id", "country_id",
                    F.coalesce("matches", F.lit(0)).cast("long").alias("matches")))


@dataclass(frozen=True)
class RequestRules:
    """How one kind of place request is resolved and recorded."""
    kind: str
    inserted: str
    unknown_parent: str
    duplicate: str
    missing_name: str | None = None     # None: a NULL name is inserted as NULL
    scoped: bool = False                # duplicates are checked per parent


COUNTRY_RULES = RequestRules("country", COUNTRY_INSERTED, WRONG_CONTINENT, COUNTRY_EXISTS)
CITY_RULES = RequestRules("city", CITY_INSERTED, UNKNOWN_COUNTRY, CITY_EXISTS,
                          missing_name=CITY_NAME_MISSING, scoped=True)


def process_requests(requests: DataFrame, parents: DataFrame, parent_id: str, parent_name: str,
                     existing: DataFrame, existing_name: str, existing_parent: str | None,
                     high_water_mark: int, rules: RequestRules) -> DataFrame:
    """(req_id, status, inserted, new_id, new_name, parent_id) per request.

    ``requests`` holds req_id, place_name and parent_name. ``existing`` holds
    the places already stored; with ``rules.scoped`` a duplicate must share
    the parent (``existing_parent``).
    """
    scope = ["parent_id"] if rules.scoped else []
    reqs = requests.select("req_id", "place_name", normalize_name("place_name").alias("new_name"),
                           normalized_key("place_name").alias("nkey"),
                           normalized_key("parent_name").alias("pkey"))
    found = reqs.join(_parents_by_name(parents, parent_id, parent_name), "pkey", "left")
    stored_cols = [F.col(existing_parent).alias("parent_id")] if rules.scoped else []
    stored = (existing.where(F.col(existing_name).isNotNull())
              .select(*stored_cols, normalized_key(existing_name).alias("nkey"))
              .distinct().withColumn("exists", F.lit(True)))
    candidates = found.join(stored, scope + ["nkey"], "left")
    fresh = candidates.where(F.col("parent_id").isNotNull() & F.col("nkey").isNotNull()
                             & F.col("exists").isNull())
    firsts = (fresh.groupBy(*scope, "nkey").agg(F.min("req_id").alias("req_id"))
              .select("req_id", F.lit(True).alias("first")))
    marked = candidates.join(firsts, "req_id", "left")
    has_parent = F.col("parent_id").isNotNull()
    no_name = F.col("place_name").isNull()
    if rules.missing_name is None:
        takes = has_parent & (no_name | F.coalesce(F.col("first"), F.lit(False)))
        status = (F.when(~has_parent, F.lit(rules.unknown_parent))
                  .when(takes, F.lit(rules.inserted)).otherwise(F.lit(rules.duplicate)))
    else:
        takes = has_parent & ~no_name & F.coalesce(F.col("first"), F.lit(False))
        status = (F.when(~has_parent, F.lit(rules.unknown_parent))
                  .when(no_name, F.lit(rules.missing_name))
                  .when(takes, F.lit(rules.inserted)).otherwise(F.lit(rules.duplicate)))
    decided = marked.select("req_id", status.alias("status"), takes.alias("inserted"),
                            "new_name", "parent_id")
    numbered = dense_ids(decided.where("inserted").select("req_id"), ["req_id"],
                         high_water_mark, id_col="new_id")
    out = decided.join(numbered, "req_id", "left")
    keep = F.col("inserted")
    return out.select("req_id", "status", "inserted", "new_id",
                      F.when(keep, F.col("new_name")).alias("new_name"),
                      F.when(keep, F.col("parent_id")).alias("parent_id"))


def _max_id(df: DataFrame, col: str) -> int:
    return df.agg(F.max(col)).collect()[0][0] or 0


def insert_countries(place_requests: DataFrame, continents: DataFrame, countries: DataFrame,
                     high_water_mark: int | None = None) -> DataFrame:
    """Handle country requests: (req_id, status, inserted, ctry_id, ctry_name, id_cont)."""
    mark = _max_id(countries, "ctry_id") if high_water_mark is None else high_water_mark
    reqs = place_requests.where(F.col("kind") == "country")
    out = process_requests(reqs, continents, "cont_id", "cont_name", countries, "ctry_name",
                           None, mark, COUNTRY_RULES)
    return out.select("req_id", "status", "inserted", F.col("new_id").alias("ctry_id"),
                      F.col("new_name").alias("ctry_name"), F.col("parent_id").alias("id_cont"))


def insert_cities(place_requests: DataFrame, countries: DataFrame, cities: DataFrame,
                  high_water_mark: int | None = None) -> DataFrame:
    """Handle city requests: (req_id, status, inserted, cit_id, cit_name, id_country)."""
    mark = _max_id(cities, "cit_id") if high_water_mark is None else high_water_mark
    reqs = place_requests.where(F.col("kind") == "city")
    out = process_requests(reqs, countries, "ctry_id", "ctry_name", cities, "cit_name",
                           "id_country", mark, CITY_RULES)
    return out.select("req_id", "status", "inserted", F.col("new_id").alias("cit_id"),
                      F.col("new_name").alias("cit_name"), F.col("parent_id").alias("id_country"))


def append_inserted(table: DataFrame, log: DataFrame, columns: list[str]) -> DataFrame:
    """``table`` plus the inserted rows of a request log, in ``table``'s columns."""
    new_rows = log.where("inserted").select(*columns)
    return table.unionByName(new_rows)


def normalize_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the four tables with normalised names, then list the stored names."""
    t = Tables(spark, root)
    out = run_dir(spark, "normalize_names")
    stored = {}
    for table, _, name_col in NAMED_TABLES:
        stored[table] = write_and_read(spark, normalize_table(t[table], name_col),
                                       f"{out}/{table}.parquet")
    return normalized_names(stored)


def clean_text_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """City names cleaned of stray white space, with a changed flag."""
    return clean_text_keys(Tables(spark, root).cities)


def resolve_place_names_job(spark: SparkSession, root: str) -> DataFrame:
    """The country id (and number of matches) named by each city request."""
    t = Tables(spark, root)
    return resolve_place_names(t.place_requests, t.countries)


def insert_countries_job(spark: SparkSession, root: str) -> DataFrame:
    """Process country requests; write the request log and the grown countries table."""
    t = Tables(spark, root)
    out = run_dir(spark, "insert_countries")
    log = write_and_read(spark, insert_countries(t.place_requests, t.continents, t.countries),
                         f"{out}/country_requests.parquet")
    write_and_read(spark, append_inserted(t.countries, log, ["ctry_id", "ctry_name", "id_cont"]),
                   f"{out}/countries.parquet")
    return log


def insert_cities_job(spark: SparkSession, root: str) -> DataFrame:
    """Process city requests; write the request log and the grown cities table."""
    t = Tables(spark, root)
    out = run_dir(spark, "insert_cities")
    log = write_and_read(spark, insert_cities(t.place_requests, t.countries, t.cities),
                         f"{out}/city_requests.parquet")
    write_and_read(spark, append_inserted(t.cities, log, ["cit_id", "cit_name", "id_country"]),
                   f"{out}/cities.parquet")
    return log


# The results stated in SQL (DuckDB dialect), for the tests.
# lower(strip_accents(x)) stands in for the collation.
NORMALIZE_NAMES_SQL = """
SELECT 'continents' AS table_name, cont_id AS row_id, trim(upper(cont_name), ' ') AS name FROM continents
UNION ALL SELECT 'countries', ctry_id, trim(upper(ctry_name), ' ') FROM countries
UNION ALL SELECT 'cities', cit_id, trim(upper(cit_name), ' ') FROM cities
UNION ALL SELECT 'hotels', hot_id, trim(upper(hot_name), ' ') FROM hotels
"""

CLEAN_TEXT_KEYS_SQL = """
SELECT cit_id, clean_name, clean_name IS DISTINCT FROM cit_name AS changed FROM (
  SELECT cit_id, cit_name,
         trim(regexp_replace(cit_name, '[ \\t\\r\\n]+', ' ', 'g'), ' ') AS clean_name
  FROM cities)
"""

RESOLVE_PLACE_NAMES_SQL = """
WITH k AS (SELECT lower(strip_accents(trim(upper(ctry_name), ' '))) AS pkey,
                  min(ctry_id) AS country_id, count(*) AS matches
           FROM countries WHERE ctry_name IS NOT NULL GROUP BY 1)
SELECT r.req_id, k.country_id, CAST(coalesce(k.matches, 0) AS BIGINT) AS matches
FROM place_requests r
LEFT JOIN k ON k.pkey = lower(strip_accents(trim(upper(r.parent_name), ' ')))
WHERE r.kind = 'city'
"""

INSERT_COUNTRIES_SQL = f"""
WITH r AS (
  SELECT req_id, place_name, trim(upper(place_name), ' ') AS new_name,
         lower(strip_accents(trim(upper(place_name), ' '))) AS nkey,
         (SELECT min(cont_id) FROM continents
          WHERE lower(strip_accents(trim(upper(cont_name), ' ')))
              = lower(strip_accents(trim(upper(parent_name), ' ')))) AS parent_id
  FROM place_requests WHERE kind = 'country'),
e AS (SELECT DISTINCT lower(strip_accents(trim(upper(ctry_name), ' '))) AS nkey
      FROM countries WHERE ctry_name IS NOT NULL),
f AS (SELECT nkey, min(req_id) AS req_id FROM r
      WHERE parent_id IS NOT NULL AND nkey IS NOT NULL AND nkey NOT IN (SELECT nkey FROM e)
      GROUP BY nkey),
d AS (SELECT r.*, parent_id IS NOT NULL
                  AND (place_name IS NULL OR req_id IN (SELECT req_id FROM f)) AS inserted
      FROM r),
n AS (SELECT req_id, (SELECT max(ctry_id) FROM countries)
                     + row_number() OVER (ORDER BY req_id) AS new_id
      FROM d WHERE inserted)
SELECT d.req_id,
       CASE WHEN parent_id IS NULL THEN '{WRONG_CONTINENT}'
            WHEN inserted THEN '{COUNTRY_INSERTED}' ELSE '{COUNTRY_EXISTS}' END AS status,
       inserted, CAST(n.new_id AS BIGINT) AS ctry_id,
       CASE WHEN inserted THEN new_name END AS ctry_name,
       CASE WHEN inserted THEN parent_id END AS id_cont
FROM d LEFT JOIN n ON d.req_id = n.req_id
"""

INSERT_CITIES_SQL = f"""
WITH r AS (
  SELECT req_id, place_name, trim(upper(place_name), ' ') AS new_name,
         lower(strip_accents(trim(upper(place_name), ' '))) AS nkey,
         (SELECT min(ctry_id) FROM countries
          WHERE lower(strip_accents(trim(upper(ctry_name), ' ')))
              = lower(strip_accents(trim(upper(parent_name), ' ')))) AS parent_id
  FROM place_requests WHERE kind = 'city'),
e AS (SELECT DISTINCT id_country AS parent_id,
             lower(strip_accents(trim(upper(cit_name), ' '))) AS nkey
      FROM cities WHERE cit_name IS NOT NULL),
f AS (SELECT parent_id, nkey, min(req_id) AS req_id FROM r
      WHERE parent_id IS NOT NULL AND nkey IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM e WHERE e.parent_id = r.parent_id AND e.nkey = r.nkey)
      GROUP BY parent_id, nkey),
d AS (SELECT r.*, parent_id IS NOT NULL AND place_name IS NOT NULL
                  AND req_id IN (SELECT req_id FROM f) AS inserted
      FROM r),
n AS (SELECT req_id, (SELECT max(cit_id) FROM cities)
                     + row_number() OVER (ORDER BY req_id) AS new_id
      FROM d WHERE inserted)
SELECT d.req_id,
       CASE WHEN parent_id IS NULL THEN '{UNKNOWN_COUNTRY}'
            WHEN place_name IS NULL THEN '{CITY_NAME_MISSING}'
            WHEN inserted THEN '{CITY_INSERTED}' ELSE '{CITY_EXISTS}' END AS status,
       inserted, CAST(n.new_id AS BIGINT) AS cit_id,
       CASE WHEN inserted THEN new_name END AS cit_name,
       CASE WHEN inserted THEN parent_id END AS id_country
FROM d LEFT JOIN n ON d.req_id = n.req_id
"""
