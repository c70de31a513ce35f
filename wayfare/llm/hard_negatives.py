"""Hard negatives: rows of another label that score nearly as high as a positive.

The score of two rows is the inner product of their vectors, whose components
are first turned into whole numbers, so scores are exact. Every row is stored
in a block of one label, packed as an R-tree: sort-tile-recursive packing puts
close vectors into the same leaf, and every node keeps the smallest box around
its vectors. With an anchor's vector, a box bounds the scores of all vectors in
it, coordinate by coordinate. A search takes the most promising box first, and
leaves out boxes outside the wanted range of scores and those that can't reach
the k-th best score found.

Blocks have a fixed size, whatever the number of rows of a label, and so have
the groups of anchors that visit them. The anchors of a group share one queue,
each dropping out of the boxes that it can do without. Each visit returns at
most k rows per anchor and range of scores.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.session import materialize

LEAF_ROWS = 64
FAN_OUT = 16
BLOCK_ROWS = 4096
ANCHOR_ROWS = 512
LANES = 128  # every anchor is sent to each lane, so more lanes mean more copies of the anchors
_PACK = "length int, label long, ids binary, labels binary, vectors binary, windows binary"
_FOUND = "anchor_id long, low long, high long, other_id long, score long"
_LONG = 2 ** 63 - 1
_EXACT = 2.0 ** 53  # whole numbers below this are exact in double precision


def tile(vectors: np.ndarray, rows: np.ndarray, leaf_rows: int = LEAF_ROWS, axis: int = 0) -> list[np.ndarray]:
    """Sort-tile-recursive packing: ``rows`` cut into leaves of close vectors."""
    if len(rows) <= leaf_rows or axis == vectors.shape[1]:
        return [rows[i:i + leaf_rows] for i in range(0, len(rows), leaf_rows)]
    leaves = math.ceil(len(rows) / leaf_rows)
    slabs = math.ceil(leaves ** (1 / (vectors.shape[1] - axis)))
    in_order = rows[np.argsort(vectors[rows, axis], kind="stable")]
    return [leaf for slab in np.array_split(in_order, slabs) for leaf in tile(vectors, slab, leaf_rows, axis + 1)]


class PackedTree:
    """An R-tree over one block; ``levels[0]`` holds the boxes of the leaves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        leaves = [rows[np.argsort(ids[rows])] for rows in tile(vectors, np.arange(len(ids)))]
        self.leaves = [(ids[rows], vectors[rows]) for rows in leaves]
        self.largest = np.abs(vectors).max(initial=0.0)
        boxes = (np.array([v.min(axis=0) for _, v in self.leaves]), np.array([v.max(axis=0) for _, v in self.leaves]))
        self.levels = [boxes]
        while len(boxes[0]) > 1:
            cuts = np.arange(0, len(boxes[0]), FAN_OUT)
            boxes = np.minimum.reduceat(boxes[0], cuts), np.maximum.reduceat(boxes[1], cuts)
            self.levels.append(boxes)

    def best(self, ids: np.ndarray, vectors: np.ndarray, ranges: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """For each row (anchor, low, high) of ``ranges``, the ``k`` highest scores from low to high and their ids.

        ``anchor`` is a position in ``ids`` and ``vectors``. Ties go to smaller
        ids, an anchor never finds itself, and missing places hold the id ``_LONG``.
        """
        anchor, low, high = ranges.T
        exact = self.largest * np.abs(vectors).max(initial=0.0) * max(1, vectors.shape[1]) < _EXACT
        above, below = np.maximum(vectors, 0), np.minimum(vectors, 0)
        scores = np.full((len(ranges), k), -_LONG)
        found = np.full((len(ranges), k), _LONG)
        queue: list[tuple[float, int, int, np.ndarray]] = []

        def add(level: int, start: int, stop: int | None) -> None:
            smallest, largest = (edge[start:stop] for edge in self.levels[level])
            if exact:
                tops, bottoms = above @ largest.T + below @ smallest.T, above @ smallest.T + below @ largest.T
            else:  # rounding could put a bound on the wrong side, so every box is opened
                tops = np.full((len(ids), len(smallest)), np.inf)
                bottoms = -tops
            for i in range(len(smallest)):
                top, bottom = tops[anchor, i], bottoms[anchor, i]
                reach = np.where((top >= low) & (bottom <= high), np.minimum(top, high), -np.inf)
                heapq.heappush(queue, (-reach.max(), level, start + i, reach))

        add(len(self.levels) - 1, 0, None)
        while queue:
            _, level, node, reach = heapq.heappop(queue)
            wanted = np.flatnonzero((reach > -np.inf) & (reach >= scores[:, -1]))
            if not len(wanted):
                continue
            if level:
                add(level - 1, node * FAN_OUT, (node + 1) * FAN_OUT)
                continue
            leaf_ids, leaf = self.leaves[node]
            visitors, place = np.unique(anchor[wanted], return_inverse=True)
            own = _products(vectors[visitors], leaf, exact)[place]
            fits = ((own >= low[wanted, None]) & (own <= high[wanted, None]) & (own >= scores[wanted, -1:])
                    & (leaf_ids != ids[anchor[wanted], None]))
            better = fits.any(axis=1)
            rows = wanted[better]
            left = np.where(fits[better], own[better], -_LONG)
            merged, merged_ids = [scores[rows]], [found[rows]]
            for _ in range(min(k, len(leaf_ids))):  # the leaf's ids ascend, so the first of equal scores is taken
                at = left.argmax(axis=1)[:, None]
                merged.append(np.take_along_axis(left, at, 1))
                merged_ids.append(np.where(merged[-1] > -_LONG, leaf_ids[at], _LONG))
                np.put_along_axis(left, at, -_LONG, 1)
            merged, merged_ids = np.hstack(merged), np.hstack(merged_ids)
            first = np.lexsort((merged_ids, -merged), axis=1)[:, :k]
            scores[rows], found[rows] = np.take_along_axis(merged, first, 1), np.take_along_axis(merged_ids, first, 1)
        return scores, found


def _products(a: np.ndarray, b: np.ndarray, exact: bool) -> np.ndarray:
    """All inner products as whole numbers; those that exceed 64 bits come out below any range."""
    rough = a @ b.T
    if exact:
        return rough.astype(np.int64)
    fits = np.abs(rough) < 2.0 ** 62.9
    return np.where(fits, a.astype(np.int64) @ b.astype(np.int64).T, -_LONG - 1)


def _packed(rows: DataFrame, size: int, by_label: bool) -> DataFrame:
    """``rows`` (id, label, vector, windows) in blocks of at most ``size`` rows of equal vector length.

    The rows are range-partitioned, so any number of tasks can share one label.
    """
    order = ["length", "label", "first", "id"] if by_label else ["length", "id"]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = rows.withColumns({"length": F.size("vector"), "first": F.try_element_at("vector", F.lit(1))})
    keys = ["length", "label"] if by_label else ["length"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = pd.DataFrame()

        def block(part: pd.DataFrame) -> dict:
            return {"length": part["length"].iloc[0], "label": part["label"].iloc[0],
                    "ids": part["id"].to_numpy(np.int64).tobytes(), "labels": part["label"].to_numpy(np.int64).tobytes(),
                    "vectors": np.concatenate([*part["vector"], []]).astype(np.float64).tobytes(),
                    "windows": np.concatenate([np.zeros(0, np.int64), *part["windows"]]).tobytes()}

        for batch in batches:
            waiting = pd.concat([waiting, batch], ignore_index=True)
            full = []
            for _, group in waiting.groupby(keys, sort=False):
                cut = len(group) // size * size if group.index[-1] == waiting.index[-1] else len(group)
                full += [group.iloc[i:min(i + size, cut)] for i in range(0, cut, size)]
                rest = group.iloc[cut:]
            if full:
                yield pd.DataFrame([block(part) for part in full])
            waiting = rest
        if len(waiting):
            yield pd.DataFrame([block(waiting)])

    return (keyed.repartitionByRange(parts, *order).sortWithinPartitions(*order)
            .select("id", "label", "vector", "windows", "length").mapInPandas(pack, _PACK))


def _search(blocks: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """Each anchor's best ``k`` rows per window, from every block of its own or of another label.

    Without windows the whole range of scores is searched.
    """
    lanes = min(LANES, int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    groups = _packed(anchors, ANCHOR_ROWS, by_label=False)
    # Blocks are dealt to lanes, and every group of anchors visits all of them.
    visitors = groups.select("length", F.col("ids").alias("anchor_ids"), F.col("labels").alias("anchor_labels"),
                             F.col("vectors").alias("anchor_vectors"), F.col("windows").alias("anchor_windows"),
                             F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"))
    dealt = blocks.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int"))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                tree = PackedTree(np.frombuffer(row.ids, np.int64),
                                  np.frombuffer(row.vectors, np.float64).reshape(-1, row.length)
                                  if row.length else np.zeros((len(row.ids) // 8, 0)))
                ids, labels = np.frombuffer(row.anchor_ids, np.int64), np.frombuffer(row.anchor_labels, np.int64)
                vectors = np.frombuffer(row.anchor_vectors, np.float64).reshape(len(ids), row.length)
                windows = np.frombuffer(row.anchor_windows, np.int64).reshape(len(ids), -1, 2)
                ranges = [(i, low, high) for i in np.flatnonzero((labels == row.label) == same_label)
                          for low, high in np.unique(windows[i], axis=0) if low <= high]
                if not ranges:
                    continue
                ranges = np.array(ranges, dtype=np.int64)
                scores, found = tree.best(ids, vectors, ranges, k)
                hit = found < _LONG
                at = np.nonzero(hit)[0]
                yield pd.DataFrame({"anchor_id": ids[ranges[at, 0]], "low": ranges[at, 1], "high": ranges[at, 2],
                                    "other_id": found[hit], "score": scores[hit]})

    # A fixed number of partitions: the work lies in the search, not in the bytes.
    # A merge join: Spark takes the anchors for small, as it doesn't count their copies,
    # and would gather them all on the driver to broadcast them.
    found = (dealt.repartition(lanes, "length", "lane").join(visitors.hint("merge"), ["length", "lane"])
             .mapInPandas(visit, _FOUND))
    best = Window.partitionBy("anchor_id", "low", "high").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        lowest: int = 50, highest: int = 95, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` holds vec_id, embedding and label. An anchor's positives are the
    ``positives`` other rows of its label with the highest scores. For each of
    them, the ``negatives`` highest-scoring rows of other labels are returned
    whose score lies between ``lowest`` and ``highest`` percent of the
    positive's. Ties go to smaller ids, and there may be fewer. Components are
    multiplied by ``scale`` and rounded down.

    Rows without an id, a label or a vector, and rows whose vector holds a
    missing, infinite or not-a-number component or one beyond 63 bits, take no part. Vectors of
    different lengths are never compared. Repeated rows each count, except as
    positives of themselves. Pairs whose score exceeds 64 bits are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(2.0 ** 62 / scale)))
    usable = materialize(rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        is_anchor.alias("is_anchor")))
    no_window = F.array().cast("array<long>")
    blocks = materialize(_packed(usable.select("id", "label", "vector", no_window.alias("windows")),
                                 BLOCK_ROWS, by_label=True))
    anchors = usable.where("is_anchor").select("id", "label", "vector")
    everything = F.array(F.lit(-_LONG), F.lit(_LONG))
    found = materialize(_search(blocks, anchors.withColumn("windows", everything), positives, same_label=True).select(
        "anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")))

    # lowest * p <= 100 * n <= highest * p, for whole numbers n.
    score = F.col("positive_score").cast("decimal(38,0)")
    low, high = F.ceil(score * lowest / 100).cast("long"), F.floor(score * highest / 100).cast("long")
    ranged = found.withColumns({"low": low, "high": high})
    empty = F.array(F.lit(1), F.lit(0)).cast("array<long>")  # fills up the lists of anchors with fewer positives
    windows = ranged.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set(F.array("low", "high")).alias("w")).select(
        "id", F.flatten(F.slice(F.concat("w", F.array_repeat(empty, positives)), 1, positives)).alias("windows"))
    hard = _search(blocks, anchors.join(windows, "id"), negatives, same_label=False)
    return ranged.join(hard, ["anchor_id", "low", "high"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("other_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
