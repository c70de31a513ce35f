"""Loading branch-office dump files into the travel tables.

The steps of a load, each a Spark job over all dump lines:

1. extract tuples (:mod:`wayfare.sources.dumps`) and set aside every line or
   tuple that cannot be loaded as written;
2. fill columns a statement omits with their declared defaults;
3. convert text fields to the declared types, flagging what does not convert;
4. normalise hotel names;
5. number rows that arrive without ids above a high-water mark;
6. check keys, references and text widths;
7. write accepted rows and quarantined rows with the rule each breaks.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.functions.numbers import (boolean_from_text, decimal_from_text, integer_from_text,
                                       timestamp_from_text)
from wayfare.functions.text import char_length_rtrim, collated, normalize_name
from wayfare.operators.keys import dense_ids
from wayfare.operators.mutations import delete_and_reload
from wayfare.schema import (COLUMN_DEFAULTS, FLIGHT_CLASSES, FOREIGN_KEYS, NORMALIZED_COLUMNS,
                            TABLES)
from wayfare.session import materialize, run_dir, spread
from wayfare.sources import dumps
from wayfare.sources.tables import Tables, stage, swap_table, write_and_read, write_table

FLIGHT_COLUMNS = TABLES["flights"].column_names
HOTEL_COLUMNS = TABLES["hotels"].column_names


def convert(text: Column, dtype: T.DataType) -> Column:
    """Dump field text to ``dtype``; NULL when it does not convert."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return integer_from_text(text, dtype)
    if isinstance(dtype, T.DecimalType):
        return decimal_from_text(text, dtype.precision, dtype.scale)
    if isinstance(dtype, T.TimestampNTZType):
        return timestamp_from_text(text)
    if isinstance(dtype, T.BooleanType):
        return boolean_from_text(text)
    return text.cast(dtype)


def typed_positional(fields: Column, spec_columns) -> tuple[list[Column], Column]:
    """Typed columns from a positional field array, and whether all converted."""
    typed, ok = [], F.lit(True)
    for i, (name, dtype) in enumerate(spec_columns):
        raw = F.element_at(fields, i + 1)
        value = convert(raw, dtype)
        typed.append(value.alias(name))
        ok = ok & (raw.isNull() | value.isNotNull())
    return typed, ok


def flight_tuples_with_ids(lines: DataFrame) -> DataFrame:
    """Single-line flight tuples with 13 fields, typed, with ``converts``."""
    rows = dumps.as_text(lines).rows.where((F.lower("table_name") == "flights")
                                          & (F.size("fields") == len(FLIGHT_COLUMNS)))
    typed, ok = typed_positional(F.col("fields"), TABLES["flights"].columns)
    return rows.select("file_name", "line_no", "tuple_no", *typed, ok.alias("converts"))


def rows_with_defaults(lines: DataFrame, table: str) -> DataFrame:
    """Column-list tuples for ``table`` that don't give its key, as rows without the key.

    Listed columns take their typed value (an explicit NULL stays NULL);
    omitted columns take their declared defaults. ``converts`` tells whether
    every given value fits its column's type.
    """
    spec = TABLES[table]
    batches = dumps.as_text(lines).batches.where(
        (F.lower("table_name") == table) & ~F.map_contains_key("field_map", spec.key))
    cols, ok = [], F.lit(True)
    for name, dtype in spec.columns[1:]:
        raw = F.try_element_at("field_map", F.lit(name))
        given = convert(raw, dtype)
        ok = ok & (raw.isNull() | given.isNotNull())
        default = F.lit(COLUMN_DEFAULTS.get(table, {}).get(name)).cast(dtype)
        cols.append(F.when(F.map_contains_key("field_map", name), given).otherwise(default).alias(name))
    return batches.select("file_name", "line_no", *cols, ok.alias("converts"))


def flights_without_ids(lines: DataFrame) -> DataFrame:
    """Column-list flight tuples without ids, as full flight rows."""
    return rows_with_defaults(lines, "flights")


def flight_high_water_mark(lines: DataFrame, flights: DataFrame) -> int:
    """Largest flight id in the table and in dump tuples that carry ids."""
    rows = dumps.as_text(lines).rows.where(F.lower("table_name") == "flights")
    in_dumps = rows.select(integer_from_text(F.element_at("fields", 1)).alias("id"))
    top = (flights.select(F.col("fli_id").alias("id")).unionByName(in_dumps)
           .agg(F.max("id")).collect()[0][0])
    return top or 0


def surrogate_flight_ids(lines: DataFrame, flights: DataFrame,
                         high_water_mark: int | None = None) -> DataFrame:
    """(file_name, line_no, fli_id) for flight tuples without ids, numbered in order."""
    mark = (flight_high_water_mark(lines, flights) if high_water_mark is None
            else high_water_mark)
    keys = flights_without_ids(lines).select("file_name", "line_no")
    return dense_ids(keys, ["file_name", "line_no"], mark, id_col="fli_id")


def reloaded_flights(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new flights, quarantined tuples) from the single-line flight tuples."""
    typed = flight_tuples_with_ids(lines)
    good = typed.where("converts").select(*FLIGHT_COLUMNS)
    bad = typed.where(~F.col("converts")).select("file_name", "line_no", "tuple_no",
                                                 F.lit("type").alias("rule"))
    return good, bad


HOTEL_TEXT_LIMITS = {"hot_price_currency": 6, "hot_address": 50, "hot_telephone_no": 20,
                     "hot_contact_email": 45, "hot_name": 30}


def hotel_candidates(lines: DataFrame, hotels: DataFrame, cities: DataFrame) -> DataFrame:
    """Hotel tuples with their typed values and the first rule each breaks (or NULL)."""
    rows = dumps.as_text(lines).rows.where((F.lower("table_name") == "hotels")
                                          & (F.size("fields") == len(HOTEL_COLUMNS)))

    def f(i: int) -> Column:
        return F.element_at("fields", i + 1)

    typed = rows.select(
        "file_name", "line_no", "tuple_no",
        integer_from_text(f(0)).alias("hot_id"), integer_from_text(f(1)).alias("hot_loc_id"),
        decimal_from_text(f(2), 10, 2).alias("hot_price_per_night"),
        f(2).alias("_rate_text"),
        f(3).alias("hot_price_currency"), f(4).alias("hot_address"),
        f(5).alias("hot_telephone_no"), f(6).alias("hot_contact_email"),
        normalize_name(f(7)).alias("hot_name"))
    first = (typed.where(F.col("hot_id").isNotNull())
             .groupBy("hot_id").agg(F.min(F.struct("file_name", "line_no", "tuple_no")).alias("_first")))
    known_cities = cities.select(F.col("cit_id").alias("hot_loc_id")).distinct().withColumn(
        "_city", F.lit(True))
    stored_ids = hotels.select("hot_id").distinct().withColumn("_stored", F.lit(True))
    checked = (typed.join(first, "hot_id", "left").join(known_cities, "hot_loc_id", "left")
               .join(stored_ids, "hot_id", "left"))
    too_long = F.lit(False)
    for col, width in HOTEL_TEXT_LIMITS.items():
        too_long = too_long | F.coalesce(F.char_length(col) > width, F.lit(False))
    is_first = F.struct("file_name", "line_no", "tuple_no") == F.col("_first")
    rule = (F.when(F.col("hot_id").isNull() | F.col("hot_loc_id").isNull()
                   | (F.col("_rate_text").isNotNull() & F.col("hot_price_per_night").isNull()),
                   F.lit("type"))
            .when(F.col("_city").isNull(), F.lit("foreign_key"))
            .when(F.col("_stored").isNotNull() | ~is_first, F.lit("primary_key"))
            .when(too_long, F.lit("length")))
    return checked.withColumn("rule", rule)


def append_hotels(lines: DataFrame, hotels: DataFrame, cities: DataFrame):
    """(hotels plus accepted candidates, quarantined candidates with their rule)."""
    candidates = hotel_candidates(lines, hotels, cities)
    accepted = candidates.where(F.col("rule").isNull()).select(*HOTEL_COLUMNS)
    rejected = candidates.where(F.col("rule").isNotNull()).select(
        "file_name", "line_no", "tuple_no", "rule")
    return hotels.unionByName(accepted), rejected


def _given_by_name(text: dumps.DumpText, table: str) -> DataFrame:
    """(file_name, line_no, tuple_no, given, clash) per loadable tuple of either form.

    ``given`` maps lower-case column names to field texts; ``clash`` marks
    column lists that name a column twice.
    """
    names = TABLES[table].column_names
    here = F.lower("table_name") == table
    # Later filters may run before this one, so the sizes are tested again for the map.
    whole = F.size("fields") == len(names)
    by_position = text.rows.where(here & whole).select(
        "file_name", "line_no", "tuple_no",
        F.when(whole, F.map_from_arrays(F.array(*[F.lit(n) for n in names]), "fields")).alias("given"),
        F.lit(False).alias("clash"))
    listed = F.transform(F.map_keys("field_map"), lambda k: F.lower(k))
    clash = F.size(F.array_distinct(listed)) < F.size(listed)
    nothing = F.create_map().cast("map<string,string>")
    by_name = text.batches.where(here).select(
        "file_name", "line_no", F.lit(1).alias("tuple_no"),
        F.when(clash, nothing).otherwise(F.map_from_arrays(listed, F.map_values("field_map"))).alias("given"),
        clash.alias("clash"))
    return by_position.unionByName(by_name)


# Values that more than one in so many rows hold are looked up apart from the others.
SHARED_BY = 1000


def look_up(checked: DataFrame, found: DataFrame, column: str, rows: DataFrame, count: int) -> DataFrame:
    """``checked`` left-joined with ``found``, which holds each value of ``column`` once.

    Many tuples may have no value there, or all the same one. They don't meet in
    one task: their few values are sent to every task, and they are dealt out by
    their place in the dumps. ``rows`` are the ``count`` tuples to find these values in.
    """
    extra = [c for c in found.columns if c != column]
    shared = (rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
              .where(F.col("_rows") * SHARED_BY > count).join(found, column, "left")
              .select(column, F.lit(True).alias("_shared"), *[F.col(c).alias(f"_shared{c}") for c in extra]))
    marked = checked.join(F.broadcast(shared), column, "left")
    apart = F.col(column).isNull() | F.col("_shared").isNotNull()
    dealt = marked.withColumns({
        "_value": F.when(~apart, F.col(column)),
        "_deal": F.when(apart, F.xxhash64("file_name", "line_no", "tuple_no")).otherwise(F.xxhash64(column))})
    single = found.select(F.col(column).alias("_value"), F.xxhash64(column).alias("_deal"), *extra)
    return spread(dealt, count, "_value", "_deal").join(single, ["_value", "_deal"], "left").select(
        *checked.columns, *[F.coalesce(c, f"_shared{c}").alias(c) for c in extra])


def dump_candidates(text: dumps.DumpText | DataFrame, table: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every tuple for ``table``, typed, with the first rule that it breaks (or NULL).

    Covers inserts with and without a column list. Omitted columns take their
    declared defaults and names are normalised. A tuple without a key is not
    missing one: it is numbered later. Of tuples that share a key the first one
    in the dumps may be loaded, unless the key is already stored.
    """
    spec = TABLES[table]
    given = _given_by_name(dumps.as_text(text), table)
    columns, converts = [], ~F.col("clash")
    for name, dtype in spec.columns:
        raw = F.try_element_at("given", F.lit(name))
        value = convert(normalize_name(raw) if name in NORMALIZED_COLUMNS else raw, dtype)
        converts = converts & (raw.isNull() | value.isNotNull())
        default = F.lit(COLUMN_DEFAULTS.get(table, {}).get(name)).cast(dtype)
        columns.append(F.when(F.map_contains_key("given", name), value).otherwise(default).alias(name))
    known = F.array(*[F.lit(n) for n in spec.column_names])
    unknown = F.size(F.array_except(F.map_keys("given"), known)) > 0
    rows = materialize(given.select("file_name", "line_no", "tuple_no", *columns, converts.alias("_converts"),
                                    unknown.alias("_unknown")))

    place = F.struct("file_name", "line_no", "tuple_no")
    first = (rows.where(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(F.min(place).alias("_first"))
             .join(tables[table].select(spec.key, F.lit(True).alias("_stored")).distinct(), spec.key, "left"))
    count = rows.count()
    checked = look_up(rows, first, spec.key, rows, count)
    dangling = F.lit(False)
    for fk in FOREIGN_KEYS:
        if fk.child == table:
            keys = tables[fk.parent].select(F.col(fk.parent_key).alias(fk.column),
                                            F.lit(True).alias(f"_{fk.column}")).distinct()
            checked = look_up(checked, keys, fk.column, rows, count)
            dangling = dangling | (F.col(fk.column).isNotNull() & F.col(f"_{fk.column}").isNull())
    missing, too_long, outside = F.lit(False), F.lit(False), F.lit(False)
    for column in spec.required:
        if column != spec.key:
            missing = missing | F.col(column).isNull()
    for column, width in spec.widths.items():
        too_long = too_long | F.coalesce(char_length_rtrim(column) > width, F.lit(False))
    if table == "flights":
        outside = ~collated("fli_class").isin([collated(F.lit(c)) for c in FLIGHT_CLASSES])
    rule = (F.when(F.col("_unknown"), "unknown_column").when(~F.col("_converts"), "type")
            .when(missing, "not_null").when(dangling, "foreign_key")
            .when(F.col("_stored").isNotNull() | (place != F.col("_first")), "primary_key")
            .when(outside, "enum").when(too_long, "length"))
    return checked.select("file_name", "line_no", "tuple_no", rule.alias("rule"), *spec.column_names)


def accepted_rows(ruled: DataFrame, table: str, stored: DataFrame) -> DataFrame:
    """The candidates that break no rule; those without a key are numbered above all others."""
    spec = TABLES[table]
    good = ruled.where("rule is null")
    mark = (ruled.select(spec.key).unionByName(stored.select(spec.key)).agg(F.max(spec.key)).first()[0]) or 0
    numbered = dense_ids(good.where(F.col(spec.key).isNull()).drop(spec.key),
                         ["file_name", "line_no", "tuple_no"], mark, id_col=spec.key)
    return (good.where(F.col(spec.key).isNotNull()).select(*spec.column_names)
            .unionByName(numbered.select(*spec.column_names)))


LOADED_TABLES = ("hotels", "flights", "customers")


def load_travel_dumps(spark: SparkSession, lines: dumps.DumpText | DataFrame, tables: Tables,
                      out: str) -> DataFrame:
    """Load every dump into hotels, flights and customers under ``out``.

    Every tuple ends up in its table, in its table's quarantine with the rule
    it breaks, or among the dump rejects. Each stage is written once; running
    again with the same ``out`` resumes after the last finished stage. Returns
    (table_name, accepted, rejected), with ``dump_lines`` for the dump rejects.
    """
    text = dumps.as_text(lines)

    def all_rejects() -> DataFrame:
        foreign = text.batches.where(~F.lower("table_name").isin(*LOADED_TABLES)).select(
            "file_name", "line_no", F.lit(1).alias("tuple_no"), F.lit("unknown_table").alias("reason"))
        return dumps.reject_tuples(text).drop("line").unionByName(foreign)

    counts = [stage(spark, out, "dump_rejects", all_rejects).agg(
        F.lit("dump_lines").alias("table_name"), F.lit(0).cast("long").alias("accepted"),
        F.count("*").alias("rejected"))]
    for table in LOADED_TABLES:
        ruled = stage(spark, out, f"{table}_candidates", lambda: dump_candidates(text, table, tables))
        stage(spark, out, f"{table}_quarantine", lambda: ruled.where("rule is not null"))
        stage(spark, out, table, lambda: tables[table].unionByName(accepted_rows(ruled, table, tables[table])))
        counts.append(ruled.agg(F.lit(table).alias("table_name"), F.count_if(F.col("rule").isNull()).alias("accepted"),
                                F.count("rule").alias("rejected")))
    return reduce(DataFrame.unionByName, counts)


def dump_ingest_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Tuples of single-line dump inserts, unescaped, as text fields."""
    return dumps.ingest_rows(Tables(spark, root).dump_lines)


def dump_ingest_batches_job(spark: SparkSession, root: str) -> DataFrame:
    """Tuples of multi-line dump inserts, matched to their column names."""
    return dumps.ingest_batches(Tables(spark, root).dump_lines)


def dump_reject_tuples_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the extracted tuples and, beside them, the rejects; return the rejects."""
    lines = dumps.DumpText(Tables(spark, root).dump_lines)
    out = run_dir(spark, "dump_reject_tuples")
    write_table(lines.rows, f"{out}/tuples.parquet")
    return write_and_read(spark, dumps.reject_tuples(lines), f"{out}/rejects.parquet")


def column_defaults_job(spark: SparkSession, root: str) -> DataFrame:
    """Flight tuples without ids as full flight rows with declared defaults."""
    lines = dumps.DumpText(Tables(spark, root).dump_lines, checkpointed=False)
    return flights_without_ids(lines).drop("converts")


def surrogate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Flight ids for dump tuples that arrive without one, above the high-water mark."""
    t = Tables(spark, root)
    return surrogate_flight_ids(dumps.DumpText(t.dump_lines), t.flights)


def delete_and_reload_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace all flights with the dump flights: write a new table, then swap it in."""
    t = Tables(spark, root)
    good, bad = reloaded_flights(dumps.DumpText(t.dump_lines))
    out = run_dir(spark, "delete_and_reload")
    write_table(bad, f"{out}/flights_quarantine.parquet")
    path = f"{out}/flights.parquet"
    write_table(delete_and_reload(t.flights, good), path)
    return swap_table(spark, "travel.flights", path, f"{run_dir(spark, 'namespace')}/travel.db")


def append_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Append dump hotels under the hotel rules; write table and quarantine."""
    t = Tables(spark, root)
    new_hotels, rejected = append_hotels(dumps.DumpText(t.dump_lines), t.hotels, t.cities)
    out = run_dir(spark, "append_rows")
    write_table(rejected, f"{out}/hotels_quarantine.parquet")
    return write_and_read(spark, new_hotels, f"{out}/hotels.parquet")


def load_travel_dumps_job(spark: SparkSession, root: str) -> DataFrame:
    """Load every dump into hotels, flights and customers; counts of accepted and rejected rows."""
    t = Tables(spark, root)
    return load_travel_dumps(spark, dumps.DumpText(t.dump_lines), t,
                             run_dir(spark, "load_travel_dumps"))

