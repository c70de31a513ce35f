"""Dump files ingested continuously as they land.

Each landed file holds whole dump files (all lines of a dump arrive
together), so every micro-batch can be parsed on its own. Each batch appends
its tuples and its rejects under its batch id, and the checkpoint records which
files are done: a restart resumes after the last committed batch, and what a
replayed batch appends again counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.schema import TABLES
from wayfare.session import run_dir
from wayfare.sources import dumps
from wayfare.sources.tables import table_path
from wayfare.streaming.common import (EPOCH, FILES_PER_BATCH, append_epoch, file_stream, read_epochs,
                                      run_until_drained, schema_of, start_epochs)

ROWS_SCHEMA = ("file_name string, line_no long, tuple_no int, table_name string, "
               "fields array<string>")
REJECTS_SCHEMA = "file_name string, line_no long, tuple_no int, reason string, line string"


def dump_ingest_stream(spark: SparkSession, source: str, out: str,
                       max_files: int = FILES_PER_BATCH) -> tuple[DataFrame, DataFrame]:
    """Ingest every new dump-lines file in ``source``; return all (tuples, rejects) so far."""
    stream = file_stream(spark, source, TABLES["dump_lines"].struct, max_files)
    rows_schema, rejects_schema = schema_of(spark, ROWS_SCHEMA), schema_of(spark, REJECTS_SCHEMA)
    tuples, rejects = f"{out}/tuples", f"{out}/rejects"
    start_epochs(spark, tuples, rows_schema)
    start_epochs(spark, rejects, rejects_schema)

    def apply(batch: DataFrame, epoch: int) -> None:
        text = dumps.DumpText(batch)
        append_epoch(text.rows, tuples, epoch)
        append_epoch(dumps.reject_tuples(text), rejects, epoch)

    run_until_drained(stream.writeStream.foreachBatch(apply)
                      .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    place = ["file_name", "line_no", "tuple_no"]
    return (read_epochs(spark, tuples, rows_schema, place).drop(EPOCH),
            read_epochs(spark, rejects, rejects_schema, place).drop(EPOCH))


def dump_ingest_stream_job(spark: SparkSession, root: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Dump tuples ingested as dump files are read as a stream."""
    tuples, _ = dump_ingest_stream(spark, table_path(root, "dump_lines"),
                                   run_dir(spark, "dump_ingest_stream"), max_files)
    return tuples
