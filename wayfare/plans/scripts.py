"""Loading rows from the SQL scripts that staff write by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.session import materialize, run_dir
from wayfare.sources.scripts import insert_lines, script_rejects, script_rows
from wayfare.sources.tables import Tables, write_and_read, write_table


def script_ingest_inserts_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of hand-written inserts; rejected tuples and lines are written beside them."""
    inserts = materialize(insert_lines(Tables(spark, root).script_lines))
    out = run_dir(spark, "script_ingest_inserts")
    write_table(script_rejects(inserts), f"{out}/rejects.parquet")
    return write_and_read(spark, script_rows(inserts), f"{out}/rows.parquet")
