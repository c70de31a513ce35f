"""Ordered scans over very long groups.

"The latest marked row before this one" is a running maximum over a group
ordered by position. A window over the whole group would hold one group in
one task, and one file of a dump may hold a large share of all lines. The
scan is therefore split: positions are cut into fixed-size buckets, a window
over (group, bucket) finds the latest mark inside the bucket, and a small
table of one row per bucket carries the latest mark of all earlier buckets.
Several kinds of marks are scanned in the same pass.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = 4096


def latest_before(df: DataFrame, group: str, position: str, marks: Mapping[str, Column],
                  bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """``df`` with one column per entry of ``marks``: the largest ``position`` of a
    row of the same ``group``, strictly before this row, for which that
    entry's condition holds (NULL when there is none)."""
    names = list(marks)
    bucket = F.floor(F.col(position) / F.lit(bucket_size)).cast("long")
    rows = df.withColumn("_bucket", bucket).withColumns(
        {f"_m_{n}": F.when(c, F.col(position)) for n, c in marks.items()})
    inside = Window.partitionBy(group, "_bucket").orderBy(position).rowsBetween(
        Window.unboundedPreceding, -1)
    local = rows.withColumns({f"_l_{n}": F.max(f"_m_{n}").over(inside) for n in names})
    per_bucket = rows.groupBy(group, "_bucket").agg(
        *[F.max(f"_m_{n}").alias(f"_b_{n}") for n in names])
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(group, "_bucket",
                              *[F.max(f"_b_{n}").over(earlier).alias(f"_c_{n}") for n in names])
    joined = local.join(carry, [group, "_bucket"], "left")
    out = joined.withColumns({n: F.coalesce(f"_l_{n}", f"_c_{n}") for n in names})
    return out.drop("_bucket", *[f"_{k}_{n}" for k in "mlc" for n in names])
