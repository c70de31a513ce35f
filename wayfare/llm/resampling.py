"""Drawing the documents that resemble a target collection most.

Every feature (a run of up to ``max_words`` consecutive words) falls into one
of a fixed number of buckets by its CRC-32. A bucket's gain says how much more
often the target's features fall into it than the corpus's do, and a document's
weight is the mean gain of its features. A repeatable random term (Gumbel
noise from a hash of the id) is added, so the highest scores are a sample
without replacement in which likelier documents are likelier to be drawn.

Checksums are computed for many features at once: the distinct features of
equal length form the rows of a byte matrix, all checksums advance by one
column at a time, and the buckets are scattered back to where the features
stand in the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.keys import dense_ids
from wayfare.session import materialize
from wayfare.sources.tables import table_path

BUCKETS = 10_000
_SLICE_BYTES = 4_000_000  # texts are split into features in slices of about this size
_FEATURES = "row_key string, n_words long, buckets binary"

# Digits, lower-case letters and all bytes of non-ASCII characters make up words.
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _crc_steps() -> np.ndarray:
    """What each byte value adds to a CRC-32 (polynomial 0xEDB88320, bits reversed)."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_STEPS = _crc_steps()


def _distinct(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a byte matrix, and for each row the place of its equal."""
    width = rows.shape[1]
    if width <= 8:
        codes = np.zeros((len(rows), 8), dtype=np.uint8)
        codes[:, :width] = rows
        keys = codes.view(np.uint64).ravel()
    else:
        keys = np.ascontiguousarray(rows).view(np.dtype((np.void, width))).ravel()
    _, first, place = np.unique(keys, return_index=True, return_inverse=True)
    return rows[first], place


def crc_buckets(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, buckets: int) -> np.ndarray:
    """CRC-32 modulo ``buckets`` of each slice of ``data``."""
    out = np.empty(len(starts), dtype=np.uint32)
    by_length = np.argsort(lengths, kind="stable")
    widths, begin = np.unique(lengths[by_length], return_index=True)
    for width, rows in zip(widths, np.split(by_length, begin[1:])):
        matrix, place = _distinct(data[starts[rows][:, None] + np.arange(width)])
        crc = np.full(len(matrix), 0xFFFFFFFF, dtype=np.uint32)
        for column in matrix.T:
            crc = _STEPS[(crc ^ column) & 0xFF] ^ (crc >> 8)
        out[rows] = ((crc ^ np.uint32(0xFFFFFFFF)) % np.uint32(buckets))[place]
    return out


def feature_buckets(texts: Sequence[str | None], max_words: int = 1,
                    buckets: int = BUCKETS) -> list[tuple[int, np.ndarray]]:
    """(number of words, buckets of all features) per text; a missing text has none.

    A-Z are lower-cased; words are runs of ASCII letters and digits and of any
    non-ASCII characters; a feature's words are joined by one space.
    """
    raw = [b"" if t is None else t.encode("utf-8") for t in texts]
    ends = np.cumsum([len(r) + 1 for r in raw])
    data = np.frombuffer(b" ".join([*raw, b""]).lower(), dtype=np.uint8)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    lengths = edges[1::2] - edges[::2]
    text_of = np.searchsorted(ends, edges[::2], side="right")
    n_words = np.bincount(text_of, minlength=len(raw))
    # The words again, now one space apart, so that every run of words is one slice.
    joined = np.insert(data[inside], np.cumsum(lengths)[:-1], 0x20)
    starts = np.cumsum(lengths + 1) - lengths - 1
    found, owners = [], []
    for run in range(1, max_words + 1):
        first = np.arange(max(0, len(starts) - run + 1))
        first = first[text_of[first] == text_of[first + run - 1]]
        last = first + run - 1
        found.append(crc_buckets(joined, starts[first], starts[last] + lengths[last] - starts[first], buckets))
        owners.append(text_of[first])
    owner = np.concatenate(owners)
    grouped = np.concatenate(found)[np.argsort(owner, kind="stable")]
    parts = np.split(grouped, np.cumsum(np.bincount(owner, minlength=len(raw)))[:-1])
    return [(int(n), part) for n, part in zip(n_words, parts)]


def _slices(texts: Sequence[str | None]) -> Iterator[slice]:
    size = np.cumsum([0 if t is None else len(t) for t in texts]) // _SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(size)) + 1), len(texts)]
    return (slice(a, b) for a, b in zip(cuts, cuts[1:]) if a < b)


def _featurized(rows: DataFrame, max_words: int, buckets: int) -> DataFrame:
    """``rows`` (row_key, text) with each text replaced by the buckets of its features."""
    dtype = np.uint16 if buckets <= 1 << 16 else np.uint32

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _slices(list(batch["text"])):
                found = feature_buckets(list(batch["text"][part]), max_words, buckets)
                yield pd.DataFrame({"row_key": batch["row_key"][part].to_numpy(), "n_words": [n for n, _ in found],
                                    "buckets": [b.astype(dtype).tobytes() for _, b in found]})

    return materialize(rows.mapInPandas(split, _FEATURES))


def _bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; tasks add up their own first."""
    dtype = np.uint16 if buckets <= 1 << 16 else np.uint32

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["buckets"]), dtype=dtype), minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counts = np.zeros(buckets, dtype=np.int64)
    summed = features.select("buckets").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in summed.collect():  # at most one row per bucket
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log ratio of the smoothed shares of each bucket, rounded down."""
    buckets, in_corpus, in_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (in_corpus + buckets) / ((s + 1.0) * (in_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def _mean_gain(packed: Column, gains: np.ndarray) -> Column:
    dtype = np.uint16 if len(gains) <= 1 << 16 else np.uint32

    @F.pandas_udf("long")
    def mean_gain(rows: pd.Series) -> pd.Series:
        values = (np.frombuffer(r, dtype=dtype) for r in rows)
        return pd.Series([int(gains[v].sum()) // len(v) if len(v) else 0 for v in values], dtype="int64")

    return mean_gain(packed)


def resampling_ranks(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
                     max_words: int = 1, buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; drawn ones have a rank.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    (rounded down) are drawn: those with the highest scores, ties going to the
    smaller id. Missing and empty texts have no features and weight 0. Repeated
    rows are ranked one by one, and a missing id counts as an empty one. Other
    columns of the two tables don't matter.
    """
    key = F.col("doc_id").cast("string").alias("row_key")
    corpus = _featurized(docs.select(key, "text"), max_words, buckets)
    wanted = _featurized(target.select(F.lit(None).cast("string").alias("row_key"), "text"), max_words, buckets)
    gains = bucket_gains(_bucket_counts(corpus, buckets), _bucket_counts(wanted, buckets))

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce("row_key", F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(2.0 ** 32)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(share)))
    width = 2 if buckets <= 1 << 16 else 4
    scored = materialize(corpus.select(
        F.col("row_key").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "n_words",
        (F.octet_length("buckets") / width).cast("long").alias("n_features"),
        _mean_gain(F.col("buckets"), gains).alias("weight"), noise.alias("noise"))
        .withColumn("score", F.col("weight") + F.col("noise")).drop("noise"))
    long_enough = scored.where(F.col("n_words") >= min_words)
    drawn = long_enough.count() * percent // 100
    ranked = dense_ids(long_enough.withColumn("_order", -F.col("score")), ["_order", "doc_id"], 0, "rank").drop("_order")
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    others = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", rank).unionByName(others).drop("n_words")


def draw_like_target(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn documents whole, in ``docs``' columns; for options see :func:`resampling_ranks`."""
    drawn = resampling_ranks(docs, target, **options).where("rank is not null").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(*docs.columns)


def resampling_ranks_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents ranked by how well they match the benchmark's words."""
    return resampling_ranks(spark.read.parquet(table_path(root, "documents")),
                            spark.read.parquet(table_path(root, "benchmark")))
