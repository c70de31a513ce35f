"""Extracting rows from SQL dump text, one row per dump line.

Two statement forms carry data:

* single-line statements ``INSERT INTO name VALUES (...), (...);`` with the
  table's columns in order, and
* multi-line statements: a header ``INSERT INTO name (col, ...) VALUES``
  followed by one tuple per line, each ending in ``,`` or, on the last line
  of the statement, ``;``.

A field is ``NULL``, a bare token (number, ``true``, ``false``) kept as
written, or a quoted string in which ``''`` and ``\\'`` are a quote, ``\\\\``
a backslash, ``\\r``, ``\\n``, ``\\t`` control characters and a backslash
before any other character that character. Quoted text may hold commas,
semicolons, brackets and ``#``.

Parsing uses Spark's regular-expression functions only (possessive
quantifiers keep them linear) and runs on the executors; unescaping is one
pass over the escape tokens. Nothing is dropped silently: every line that
starts an insert and does not parse, and every tuple with the wrong number
of fields, is returned by :func:`reject_tuples`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.operators.scan import latest_before
from wayfare.session import materialize

# Column counts of the tables that dumps insert into.
TABLE_WIDTHS = {"hotels": 8, "flights": 13, "customers": 5}

QUOTED = r"'(?:[^'\\]++|\\.|'')*+'"
FIELD = rf"(?:{QUOTED}|[^,'()\s]++)"
TUPLE = rf"\(\s*{FIELD}(?:\s*,\s*{FIELD})*+\s*\)"
NAME = r"(`[^`]+`|[A-Za-z_][A-Za-z0-9_$]*)"
ROW_STATEMENT = rf"(?is)^\s*INSERT\s+INTO\s+{NAME}\s*VALUES\s*({TUPLE}(?:\s*,\s*{TUPLE})*+)\s*;\s*$"
ROW_PARTS = rf"(?is)^\s*INSERT\s+INTO\s+{NAME}\s*VALUES\s*(.*);\s*$"
HEADER = r"(?is)^\s*INSERT\s+INTO\s+" + NAME + r"\s*\(([^()]*)\)\s*VALUES\s*$"
TUPLE_LINE = rf"(?s)^\s*({TUPLE})\s*[,;]\s*$"
INSERT_START = r"(?is)^\s*INSERT\s+INTO\b"
ENDS_STATEMENT = r";\s*$"
ESCAPE_TOKENS = r"(?s)\\.|''|[^\\']++"


def _lit(p: str) -> Column:
    return F.lit(p)


def _fields(tuple_text: Column) -> Column:
    raw = F.regexp_extract_all(tuple_text, _lit(FIELD), 0)
    return F.transform(raw, unescape_field)


def tuples_in(text: Column) -> Column:
    """The fields of every tuple in ``text``, as an array of arrays."""
    return F.transform(F.regexp_extract_all(text, _lit(TUPLE), 0), _fields)


def unescape_field(f: Column) -> Column:
    """The value of one field as written in a tuple; NULL for ``NULL``.

    Only quoted text that holds a backslash or a doubled quote is split into
    escape tokens; other quoted text just loses its quotes.
    """
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    escaped = inner.contains("\\") | inner.contains("''")
    tokens = F.regexp_extract_all(inner, _lit(ESCAPE_TOKENS), 0)
    decoded = F.transform(tokens, lambda t: (
        F.when(t == "''", F.lit("'"))
        .when(t.startswith("\\"),
              F.when(F.substring(t, 2, 1) == "r", F.lit("\r"))
              .when(F.substring(t, 2, 1) == "n", F.lit("\n"))
              .when(F.substring(t, 2, 1) == "t", F.lit("\t"))
              .otherwise(F.substring(t, 2, 1)))
        .otherwise(t)))
    return (F.when(f.startswith("'") & escaped, F.array_join(decoded, ""))
            .when(f.startswith("'"), inner)
            .when(F.upper(f) == "NULL", F.lit(None).cast("string"))
            .otherwise(f))


def _table_name(name: Column) -> Column:
    return F.regexp_replace(name, "`", "")


def row_statements(lines: DataFrame) -> DataFrame:
    """Lines holding a whole single-line insert, with their tuples' fields.

    Columns: file_name, line_no, line, table_name, tuples (array of field arrays).
    """
    matched = lines.where(F.col("line").rlike(ROW_STATEMENT))
    values = F.regexp_extract("line", ROW_PARTS, 2)
    return matched.select(
        "file_name", "line_no", "line",
        _table_name(F.regexp_extract("line", ROW_PARTS, 1)).alias("table_name"),
        tuples_in(values).alias("tuples"))


def ingest_rows(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, tuple_no, table_name, fields): one row per tuple."""
    return _tuples_of(row_statements(lines))


def _tuples_of(stmts: DataFrame) -> DataFrame:
    return stmts.select("file_name", "line_no", F.posexplode("tuples").alias("pos", "fields"),
                        "table_name").select(
        "file_name", "line_no", (F.col("pos") + 1).cast("int").alias("tuple_no"),
        "table_name", "fields")


def _classified(lines: DataFrame) -> DataFrame:
    """Lines with the statement they belong to, for multi-line inserts."""
    flagged = lines.withColumns({"_start": F.col("line").rlike(INSERT_START),
                                 "_end": F.col("line").rlike(ENDS_STATEMENT)})
    marked = latest_before(flagged, "file_name", "line_no",
                           {"header_line": F.col("_start"), "last_end": F.col("_end")})
    inside = (~F.col("_start") & F.col("header_line").isNotNull()
              & (F.col("last_end").isNull() | (F.col("last_end") < F.col("header_line"))))
    return marked.where(inside).select("file_name", "line_no", "line", "header_line")


def headers(lines: DataFrame) -> DataFrame:
    """(file_name, header_line, table_name, columns) of multi-line inserts."""
    cols = F.transform(F.split(F.regexp_extract("line", HEADER, 2), ","),
                       lambda c: F.regexp_replace(c, r"[\s`]", ""))
    return lines.where(F.col("line").rlike(HEADER)).select(
        "file_name", F.col("line_no").alias("header_line"),
        _table_name(F.regexp_extract("line", HEADER, 1)).alias("table_name"),
        cols.alias("columns"))


def batch_tuples(lines: DataFrame) -> DataFrame:
    """Every tuple line of a multi-line insert, parsed where it parses.

    Columns: file_name, line_no, line, header_line, table_name, columns,
    fields (NULL when the line does not parse). A tuple line below an insert
    that does not parse is kept, with NULL for table_name and columns.
    """
    members = _classified(lines)
    parsed = F.when(F.col("line").rlike(TUPLE_LINE),
                    _fields(F.regexp_extract("line", TUPLE_LINE, 1)))
    return (members.withColumn("fields", parsed)
            .join(headers(lines), ["file_name", "header_line"], "left")
            .where(F.col("columns").isNotNull() | F.col("fields").isNotNull()))


def ingest_batches(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, table_name, header_line, field_map) per matching tuple line."""
    return _good_batches(batch_tuples(lines))


def _good_batches(tuples: DataFrame) -> DataFrame:
    fits = (F.col("fields").isNotNull() & (F.size("fields") == F.size("columns"))
            & (F.size(F.array_distinct("columns")) == F.size("columns")))
    # Filters of later steps may run before this one, so the map tests the sizes again.
    field_map = F.when(fits, F.map_from_arrays("columns", "fields"))
    return tuples.where(fits).select("file_name", "line_no", "table_name", "header_line",
                                     field_map.alias("field_map"))


class DumpText:
    """Dump lines with their extracted tuples, each extracted once.

    The extracted single-line tuples and multi-line tuple lines are
    checkpointed on first use, so a job that reads them several times parses
    the text once and a lost executor does not re-parse from the start.
    """

    def __init__(self, lines: DataFrame, checkpointed: bool = True):
        self.lines = lines
        self.checkpointed = checkpointed
        self._statements: DataFrame | None = None
        self._tuples: DataFrame | None = None

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.checkpointed else df

    @property
    def statements(self) -> DataFrame:
        """As :func:`row_statements`."""
        if self._statements is None:
            self._statements = self._keep(row_statements(self.lines))
        return self._statements

    @property
    def rows(self) -> DataFrame:
        """As :func:`ingest_rows`."""
        return _tuples_of(self.statements)

    @property
    def tuples(self) -> DataFrame:
        """As :func:`batch_tuples`."""
        if self._tuples is None:
            self._tuples = self._keep(batch_tuples(self.lines))
        return self._tuples

    @property
    def batches(self) -> DataFrame:
        """As :func:`ingest_batches`."""
        return _good_batches(self.tuples)


def as_text(dump: DumpText | DataFrame) -> DumpText:
    return dump if isinstance(dump, DumpText) else DumpText(dump, checkpointed=False)


def reject_tuples(dump: DumpText | DataFrame,
                  widths: Mapping[str, int] = TABLE_WIDTHS) -> DataFrame:
    """(file_name, line_no, tuple_no, reason, line) for everything that cannot load."""
    text = as_text(dump)
    lines = text.lines
    starts = F.col("line").rlike(INSERT_START) & ~F.col("line").rlike(HEADER)
    unparsable_rows = (lines.where(starts & ~F.col("line").rlike(ROW_STATEMENT))
                       .select("file_name", "line_no", F.lit(None).cast("int").alias("tuple_no"),
                               F.lit("unparsable").alias("reason"), "line"))
    width_map = F.create_map(*[x for k, v in widths.items() for x in (F.lit(k), F.lit(v))])
    width = F.try_element_at(width_map, F.lower("table_name"))
    wrong = width.isNull() | F.exists("tuples", lambda t: F.size(t) != width)
    exploded = (text.statements.where(wrong)
                .select("file_name", "line_no", "line", width.alias("_width"),
                        F.posexplode("tuples").alias("pos", "fields")))
    wrong_rows = (exploded.where(F.col("_width").isNull() | (F.size("fields") != F.col("_width")))
                  .select("file_name", "line_no", (F.col("pos") + 1).cast("int").alias("tuple_no"),
                          F.lit("field_count").alias("reason"), "line"))
    tuples = text.tuples
    bad_batch = tuples.where(
        F.col("fields").isNull() | F.col("columns").isNull()
        | (F.size("fields") != F.size("columns"))
        | (F.size(F.array_distinct("columns")) != F.size("columns")))
    reason = F.when(F.col("fields").isNull() | F.col("columns").isNull(), F.lit("unparsable")).otherwise(F.lit("field_count"))
    wrong_batch = bad_batch.select("file_name", "line_no", F.lit(None).cast("int").alias("tuple_no"),
                                   reason.alias("reason"), "line")
    return unparsable_rows.unionByName(wrong_rows).unionByName(wrong_batch)
