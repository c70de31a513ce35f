"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# The setting that names the shared folder for job outputs.
OUTPUT_DIR = "spark.wayfare.output.dir"

# Rows of one task where a job deals out a large table itself.
TASK_ROWS = 250_000

# Rows of one task where it only counts or sums them by a key.
GROUPED_ROWS = 1_000_000

# Up to so many shuffle partitions Spark writes rows straight to a file for each;
# with more, a task holds and sorts what it writes in memory.
DIRECT_PARTITIONS = 200

# Settings every job relies on: adaptive execution (runtime re-planning,
# skew-join splitting, partition coalescing), ANSI SQL semantics, UTC, and a
# state store that keeps large streaming state on local disk, not the heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Starting points for a large cluster: many shuffle partitions that adaptive
# execution coalesces to about 256 MB each, 256 MB input splits, and skew
# splitting for partitions five times the median and over 512 MB.
CLUSTER_CONF = {
    **RECOMMENDED_CONF,
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "wayfare", extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    if master.startswith("local"):
        # Keep the catalog's default folder out of the working directory.
        builder = builder.config("spark.sql.warehouse.dir",
                                 tempfile.mkdtemp(prefix="wayfare-warehouse-"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage that every executor can reach.
    Only a local-mode session without the setting gets a fresh temporary
    folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="wayfare-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def materialize(df: DataFrame) -> DataFrame:
    """``df`` checkpointed (eagerly) to the shared folder, cutting its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` over one partition per ``TASK_ROWS`` of its ``rows``.

    Adaptive execution leaves these partitions as they are, so what a task sorts
    or groups does not grow with the table.
    """
    return df.repartition(rows // TASK_ROWS + 1, *keys)


def task_count(rows: int) -> int:
    """How many tasks share ``rows`` rows so that neither writing nor grouping them takes much memory."""
    return min(rows // GROUPED_ROWS + 1, DIRECT_PARTITIONS)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for the outputs of one run of one job.

    It lies under ``spark.wayfare.output.dir``, or under the checkpoint folder
    if that is not set. Set it where old checkpoints are purged, since stored
    tables live there.
    """
    root = spark.conf.get(OUTPUT_DIR, None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
