"""Near-duplicate documents by SimHash fingerprints.

A text's fingerprint holds, for each of 64 bits, the majority vote of the
hashes of its word shingles; texts that share most shingles differ in few
bits. Fingerprints within a given number of bits of each other are linked.

Comparing all fingerprints would be quadratic, so the search runs on a
coarser view first. Each fingerprint is cut into 32 segments of two bits and
mapped to the number of set bits in each segment. The Manhattan distance of
two such count vectors never exceeds the number of differing bits. If the
counts are divided into ``d // 2 + 1`` parts, two fingerprints at most ``d``
bits apart have a part in which their counts differ by one step at most.
A range join on the grid of count vectors finds exactly those: each
fingerprint meets the ones in its own cell and in the cells one step away.

One differing bit changes one segment and leaves the part's others equal bit
by bit, so cells also tell apart which bit makes up a count of one. That
leaves far fewer strangers in a cell and loses no link. The pairs found are
then compared bit by bit, so the links are exact.

Copies collapse into one fingerprint before the search, so a large group of
copies costs one row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.components import connected_components
from wayfare.session import materialize
from wayfare.sources.tables import table_path

HASH_SEED = 42
SEGMENTS = 32
_LOW_BITS = 0x5555555555555555  # the lower bit of every two-bit segment
_CHUNK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of one text.

    A-Z are lower-cased and words are split at ASCII white space. A text with
    fewer words than a shingle is one shingle; one without words, or null, has
    the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = zip(*(words[i:] for i in range(n))) if n > 1 else ((w,) for w in words)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(s), HASH_SEED) for s in shingles), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _CHUNK):
        part = hashes[start:start + _CHUNK].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each text as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        bits = (text_fingerprint(t, shingle_words) for t in texts)
        return pd.Series(np.fromiter(bits, np.uint64, len(texts)).view(np.int64))

    return fingerprints(text)


def _signed(mask: int) -> Column:
    return F.lit(mask - (mask >> 63 << 64))


def _cells(counts: Column, parts: int) -> tuple[Column, Column]:
    """Per part of the count vector: its own cell, and the cells one step below it.

    A segment's count is 0, 2, or one of 1 and 3, which both stand for one set bit.
    """
    own, below = [], []
    for part in range(parts):
        segments = range(part, SEGMENTS, parts)
        cell = counts.bitwiseAND(_signed(sum(3 << 2 * s for s in segments)))
        own.append(F.struct(F.lit(part).alias("part"), cell.alias("cell")))
        for s in segments:
            count = F.shiftrightunsigned(counts, 2 * s).bitwiseAND(F.lit(3))
            # A single set bit goes away; of two set bits either one may stay.
            for one in (1, 3):
                changed = F.when(count == one, _signed(one << 2 * s)).when(count == 2, _signed((2 ^ one) << 2 * s))
                below.append(F.when(changed.isNotNull(), F.struct(F.lit(part).alias("part"),
                                                                  cell.bitwiseXOR(changed).alias("cell"))))
    return F.array(*own), F.array_compact(F.array(*below))


def close_candidates(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` that hold every two fingerprints at most ``max_bits`` apart.

    Other pairs are rare: the two agree in a whole part but for one bit.
    """
    bits = prints.select(F.col(f"`{prints.columns[0]}`").alias("bits"))
    upper, low = F.shiftrightunsigned("bits", 1), F.lit(_LOW_BITS)
    ones = F.col("bits").bitwiseXOR(upper).bitwiseAND(low)
    counts = bits.select("bits", F.shiftleft(upper.bitwiseAND(low), 1).bitwiseOR(ones).alias("counts"))
    own, below = _cells(F.col("counts"), max_bits // 2 + 1)
    here = counts.select(F.col("bits").alias("a"), F.inline(own))
    near = counts.select(F.col("bits").alias("b"), F.lit(False).alias("same"), F.inline(below))
    near = near.union(here.select("a", F.lit(True), "part", "cell"))
    return here.join(near, ["part", "cell"]).where(~F.col("same") | (F.col("a") < F.col("b"))).select("a", "b")


def linked_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Every pair ``(a, b)`` of distinct fingerprints at most ``max_bits`` apart.

    ``prints`` has one column of distinct 64-bit integers. A pair may be
    returned more than once, and in either order.
    """
    return close_candidates(prints, max_bits).where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def near_text_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` among all documents reachable
    over links of at most ``max_bits`` differing bits, the document itself
    included. Empty and null texts share the fingerprint 0. Rows without an id
    keep it null and belong to the group of their text; a group of such rows
    only has a null ``component_id``. Repeated rows are all returned.
    """
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle_words)
                                     .alias("bits")))
    firsts = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("first")))
    roots = connected_components(linked_fingerprints(firsts.select("bits"), max_bits))
    grouped = (firsts.join(roots, firsts["bits"] == roots["node"], "left")
               .select("bits", "first", F.coalesce("root", "bits").alias("root")))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = grouped.join(smallest, "root").select("bits", "component_id")
    return prints.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document left of each group of near-duplicates.

    The document with the smallest id stays. Of rows that repeat that id one
    stays; rows without an id cannot be told apart from other documents and
    all stay.
    """
    groups = materialize(near_text_groups(docs, shingle_words, max_bits)
                         .where("doc_id is not null").select("doc_id", "component_id"))
    copies = groups.where("doc_id != component_id").select("doc_id")
    repeated = (groups.where("doc_id = component_id").groupBy("doc_id").count()
                .where("count > 1").select("doc_id"))
    once = docs.join(copies.union(repeated), "doc_id", "left_anti").select(*docs.columns)
    return once.union(docs.join(repeated, "doc_id", "left_semi").select(*docs.columns)
                      .dropDuplicates(["doc_id"]))


def near_text_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over all stored documents."""
    return near_text_groups(spark.read.parquet(table_path(root, "documents")))
