"""Bounded, repeatable samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 20


def remainder(doc_id: str, parts: int) -> Column:
    """The document's part of a fixed split: crc32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def balanced_sample(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, or all if there are fewer.

    Rows are picked by a hash of ``key``, so a rerun picks the same ones.
    """
    counts = rows.groupBy(label).count().collect()
    share = F.lit(0)
    for value, count in counts:
        keep = min(_STEPS, -(-per_label * _STEPS // count))
        share = F.when(F.col(label) == value, keep).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(_STEPS)) < share)


def rows_stood_for(rows: DataFrame, sample: DataFrame, label: str) -> dict[int, float]:
    """For each value of ``label``, how many of ``rows`` one row of their ``sample`` stands for."""
    sampled = dict(sample.groupBy(label).count().collect())
    return {value: count / sampled[value]
            for value, count in rows.groupBy(label).count().collect() if value in sampled}
