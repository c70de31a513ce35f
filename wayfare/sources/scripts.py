"""Extracting rows from hand-written SQL scripts, one row per script line.

People write inserts more freely than dump programs do: the first tuples may
stand on the line of the ``INSERT`` itself, a line holds any number of tuples,
the closing ``;`` may have a line of its own, and comments stand anywhere, also
inside statements and with switched-off inserts in them.

What a line means depends on the lines before it, in two steps that each need
only the latest mark before a line, so long files are read by many tasks:

1. a line lies in a comment block if the latest line that opened one is later
   than the latest line holding ``*/``;
2. among the lines left, those after the latest line ending in ``;`` form one
   statement, which starts at its first ``INSERT``.

Every tuple is returned once, either by :func:`script_rows` or by
:func:`script_rejects`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.operators.scan import latest_before
from wayfare.sources.dumps import ENDS_STATEMENT, INSERT_START, NAME, TUPLE, tuples_in

COMMENT_LINE = r"^\s*(?:#|--)"
BLOCK_START = r"^\s*/\*"
BLOCK_END = "*/"
INSERT_COLUMNS = rf"(?is)^\s*INSERT\s+INTO\s+{NAME}\s*\(([^()]*)\)\s*VALUES(?![A-Za-z0-9_$])(.*)$"
TUPLES = rf"(?s)^\s*(?:{TUPLE}(?:\s*,\s*{TUPLE})*+)?+\s*[,;]?\s*$"


def without_comments(lines: DataFrame) -> DataFrame:
    """The lines (file_name, line_no, line) outside comments."""
    opens, closes = F.col("line").rlike(BLOCK_START), F.col("line").contains(BLOCK_END)
    marked = latest_before(lines, "file_name", "line_no", {"opened": opens & ~closes, "closed": closes})
    in_block = F.col("opened").isNotNull() & (F.col("opened") > F.coalesce("closed", F.lit(-1)))
    commented = in_block | opens | F.col("line").rlike(COMMENT_LINE)
    return marked.where(~commented).select("file_name", "line_no", "line")


def insert_lines(lines: DataFrame) -> DataFrame:
    """Every line of an insert, with its statement's columns and its own tuples.

    Columns: file_name, line_no, line, table_name, columns, tuples (an array of
    field arrays). ``tuples`` is NULL for a line that doesn't parse, and for
    every line of an insert without a readable column list.
    """
    code = latest_before(without_comments(lines), "file_name", "line_no",
                         {"ended": F.col("line").rlike(ENDS_STATEMENT)})
    code = code.withColumn("ended", F.coalesce("ended", F.lit(-1)))
    readable = F.col("line").rlike(INSERT_COLUMNS)
    columns = F.transform(F.split(F.regexp_extract("line", INSERT_COLUMNS, 2), ","),
                          lambda c: F.regexp_replace(c, r"[\s`]", ""))
    header = F.struct("line_no", F.regexp_replace(F.regexp_extract("line", INSERT_COLUMNS, 1), "`", "")
                      .alias("table_name"), columns.alias("columns"))
    starts = (code.where(F.col("line").rlike(INSERT_START)).groupBy("file_name", "ended")
              .agg(F.min("line_no").alias("first_line"), F.min(F.when(readable, header)).alias("header")))
    members = code.join(starts, ["file_name", "ended"]).where("line_no >= first_line")
    own_part = F.when(F.col("line_no") == F.col("header.line_no"),
                      F.regexp_extract("line", INSERT_COLUMNS, 3)).otherwise(F.col("line"))
    parses = (F.col("line_no") >= F.col("header.line_no")) & own_part.rlike(TUPLES)
    return members.select("file_name", "line_no", "line", "header.table_name", "header.columns",
                          F.when(parses, tuples_in(own_part)).alias("tuples"))


def _tuples_of(inserts: DataFrame) -> DataFrame:
    exploded = inserts.select("*", F.posexplode("tuples").alias("at", "fields"))
    fits = ((F.size("fields") == F.size("columns"))
            & (F.size(F.array_distinct("columns")) == F.size("columns")))
    return exploded.withColumns({"tuple_no": F.col("at") + 1, "fits": fits})


def script_rows(inserts: DataFrame) -> DataFrame:
    """(file_name, line_no, tuple_no, table_name, field_map) per tuple that fits its columns."""
    fitting = F.when(F.col("fits"), F.map_from_arrays("columns", "fields"))
    return _tuples_of(inserts).where("fits").select(
        "file_name", "line_no", "tuple_no", "table_name", fitting.alias("field_map"))


def script_rejects(inserts: DataFrame) -> DataFrame:
    """(file_name, line_no, tuple_no, reason, line) for everything that can't be loaded."""
    unparsable = inserts.where(F.col("tuples").isNull() & (F.trim("line") != "")).select(
        "file_name", "line_no", F.lit(None).cast("int").alias("tuple_no"),
        F.lit("unparsable").alias("reason"), "line")
    wrong = _tuples_of(inserts).where("not fits").select(
        "file_name", "line_no", "tuple_no", F.lit("field_count").alias("reason"), "line")
    return unparsable.unionByName(wrong)
