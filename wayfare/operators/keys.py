"""Surrogate keys: dense ids in a given order, above a high-water mark.

A global ``row_number()`` moves every row into one partition, and
``monotonically_increasing_id()`` alone leaves gaps. Instead the rows are
range-partitioned on the order and sorted within partitions, and the result
is checkpointed, so the partitioning is fixed even though range boundaries
are sampled. Only the row count of each partition reaches the driver; the id
of a row is the mark, plus the rows in earlier partitions, plus its position
in its own partition (the low bits of ``monotonically_increasing_id()``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.session import materialize

_POSITION_BITS = 33


def dense_ids(df: DataFrame, order_by: Sequence[str], high_water_mark: int,
              id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """``df`` with ``id_col`` = mark + 1, mark + 2, ... in ``order_by`` order.

    ``order_by`` must be a total order of the rows. Ids are dense and never
    reuse a value at or below the mark, so a deleted top id is not refilled
    as long as the caller keeps the mark.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = materialize(df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by))
    counts = (ordered.groupBy(F.spark_partition_id().alias("pid")).count().collect())
    sizes = {r["pid"]: r["count"] for r in counts}
    parts = ordered.rdd.getNumPartitions()
    offsets, running = [], 0
    for pid in range(parts):
        offsets.append(running)
        running += sizes.get(pid, 0)
    mid = F.monotonically_increasing_id()
    pid = F.shiftright(mid, _POSITION_BITS).cast("int")
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _POSITION_BITS)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets] or [F.lit(0)]),
                          F.col("_pid") + 1)
    numbered = (ordered.withColumn("_mid", mid).withColumn("_pid", pid)
                .withColumn(id_col, F.lit(high_water_mark).cast("long") + offset + position + 1))
    return numbered.drop("_mid", "_pid")
