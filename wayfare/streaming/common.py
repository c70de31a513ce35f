"""Shared pieces of the streaming jobs: file sources, runs, epoch folders.

Sources are folders where files land; each file is read whole, in arrival
order, at most ``max_files`` per micro-batch. Progress lives in a checkpoint
folder, so a restarted query resumes after the last committed batch.

What a micro-batch computes is appended to a folder partitioned by batch id
(``epoch=<id>``). Nothing is rewritten, however late or small a batch is. A
batch that is replayed after a failure holds the same input and so appends the
same rows again; readers count the rows of an epoch once per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

# Files read per micro-batch, unless a job says otherwise.
FILES_PER_BATCH = 1000

EPOCH = "epoch"


def file_stream(spark: SparkSession, folder: str, schema: T.StructType,
                max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Parquet files landing in ``folder``, or the one file of that name."""
    # A plain path has to be a folder; a pattern that only this path fits may be a file too.
    only = f"{folder[:-1]}[{folder[-1]}]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(only)


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, surfacing its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def schema_of(spark: SparkSession, ddl: str) -> T.StructType:
    return spark.createDataFrame([], ddl).schema


def start_epochs(spark: SparkSession, folder: str, schema: T.StructType) -> None:
    """Make ``folder`` readable before its first batch: an empty epoch, written once."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{folder}/{EPOCH}=-1")


def append_epoch(df: DataFrame, folder: str, epoch: int) -> None:
    """Append one batch's rows to ``folder`` under its batch id."""
    df.write.mode("append").parquet(f"{folder}/{EPOCH}={epoch}")


def read_epochs(spark: SparkSession, folder: str, schema: T.StructType, keys: Sequence[str],
                before: int | None = None) -> DataFrame:
    """The rows of all batches (only of epochs below ``before``) with their ``epoch``.

    ``keys`` identify a row within its batch; rows that a replay appended
    again count once.
    """
    with_epoch = T.StructType([*schema.fields, T.StructField(EPOCH, T.LongType())])
    rows = spark.read.schema(with_epoch).parquet(folder)
    if before is not None:
        rows = rows.where(F.col(EPOCH) < before)
    return rows.dropDuplicates([EPOCH, *keys])
