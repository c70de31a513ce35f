"""Mixing sources in target proportions by proportionate-fair scheduling.

Documents of a source are dealt into blocks. Under a target weight ``w`` the
``k``-th block of a source (from 0) is due no earlier than slot ``k / w`` and
no later than slot ``(k + 1) / w``. Filling each slot with the released block
that has the earliest deadline keeps every source within one block of its
exact share at any point of the mix.

Weights are whole numbers of blocks per period, so the order within one
period fixes the order of all of them: the schedule is worked out once per
period layout, and Spark computes every document's slot from it. When a
source runs out, a new layout shares its part among the others in proportion,
so every document is used exactly once.

A corpus can have very many small sources. Beyond ``MAX_UNITS`` sources the two
lightest are merged into one unit, again and again, and the units left are
scheduled as above. A merged unit deals its slots to its two parts by the same
release times and deadlines. With two parts these fix every slot by a formula,
so the plan has a few numbers per source and merge, and no slot is listed.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.sources.tables import table_path

MAX_UNITS = 32
_PERIOD = 1600  # slots per period of merged units, at most about
_BUCKET_ROWS = 100_000


def fair_slots(blocks: Mapping[str, int]) -> dict[str, list[int]]:
    """The slots of each source's blocks in a period that holds all of them once."""
    period = sum(blocks.values())
    waiting = [(0, -(-period // n), s, 0) for s, n in blocks.items() if n]
    heapq.heapify(waiting)  # by release time
    released: list[tuple[int, str, int]] = []  # by deadline
    slots: dict[str, list[int]] = {s: [] for s in blocks}
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, deadline, source, k = heapq.heappop(waiting)
            heapq.heappush(released, (deadline, source, k))
        _, source, k = heapq.heappop(released)
        slots[source].append(slot)
        if (k := k + 1) < (n := blocks[source]):
            heapq.heappush(waiting, (k * period // n, -(-(k + 1) * period // n), source, k))
    return slots


def plan_mix(available: Mapping[str, int], weights: Mapping[str, int]) -> list[dict]:
    """The period layouts that use up the ``available`` blocks of each source.

    One row per layout and source: the source's first block in it, its blocks
    per period with their slots, the slot at which the layout starts, the
    length of its period and how often it repeats.
    """
    left = {s: n for s, n in available.items() if n}
    used = dict.fromkeys(left, 0)
    rows, start = [], 0
    while left:
        repeats = min(n // weights[s] for s, n in left.items())
        # Less than a period is left of some source: one period with the rest of it.
        blocks = {s: weights[s] if repeats else min(n, weights[s]) for s, n in left.items()}
        repeats = max(1, repeats)
        period = sum(blocks.values())
        for source, slots in fair_slots(blocks).items():
            rows.append({"source": source, "first": used[source], "per": blocks[source],
                         "slots": slots, "start": start, "period": period, "repeats": repeats})
            used[source] += blocks[source] * repeats
            left[source] -= blocks[source] * repeats
        start += period * repeats
        left = {s: n for s, n in left.items() if n}
    return rows


def merge_sources(available: Mapping[str, int], weights: Mapping[str, int],
                  units: int = MAX_UNITS) -> tuple[dict[str, tuple[str, list[dict]]], dict[str, int], dict[str, int]]:
    """Sources merged into at most ``units`` units.

    Returns each source's unit and its steps there, and the units' blocks and
    weights. A step tells a part's own weight ``own``, that of both parts
    ``both``, the blocks of the other part and whether this part comes first.
    """
    blocks = {f"source {s}": n for s, n in available.items()}
    weight = {f"source {s}": weights[s] for s in available}
    lightest = [(n, part) for part, n in weight.items()]
    heapq.heapify(lightest)
    above: dict[str, tuple[str, dict]] = {}
    while len(lightest) > units:
        (a, first), (b, second) = heapq.heappop(lightest), heapq.heappop(lightest)
        merged = f"merge {len(above) // 2}"
        for part, own, other in ((first, a, second), (second, b, first)):
            above[part] = merged, {"own": own, "both": a + b, "other": blocks[other], "leads": part == first}
        blocks[merged], weight[merged] = blocks[first] + blocks[second], a + b
        heapq.heappush(lightest, (a + b, merged))
    paths = {}
    for source in available:
        unit, steps = f"source {source}", []
        while unit in above:
            unit, step = above[unit]
            steps.append(step)
        paths[source] = unit, steps
    left = [unit for _, unit in lightest]
    shrink = max(1.0, sum(weight[u] for u in left) / _PERIOD) if above else 1.0
    return paths, {u: blocks[u] for u in left}, {u: max(1, round(weight[u] / shrink)) for u in left}


def merged_slot(block: int, steps: Sequence[Mapping]) -> int:
    """The place of a source's block (from 0) among all blocks of its unit.

    The leading part takes the last slot before each block's deadline, the other
    one the slots left, which are those of its release times. Once a part has run
    out, the other takes every slot.
    """
    for s in steps:
        due = -(-(block + 1) * s["both"] // s["own"]) - 1 if s["leads"] else block * s["both"] // s["own"]
        block = min(due, block + s["other"])
    return block


def _div(a: Column, b: Column) -> Column:
    """Whole division of numbers from 0."""
    return F.call_function("div", a, b)


def _merged_slot(block: Column, steps: Column) -> Column:
    """:func:`merged_slot` as a column expression."""
    def step(at: Column, s: Column) -> Column:
        due = F.when(s["leads"], _div((at + 1) * s["both"] + s["own"] - 1, s["own"]) - 1).otherwise(
            _div(at * s["both"], s["own"]))
        return F.least(due, at + s["other"])
    return F.aggregate(steps, block, step)


def tempered_weights(sizes: Mapping[str, int], power: float = 0.5, period: int = 200) -> dict[str, int]:
    """Whole weights in proportion to ``size ** power``, about ``period`` or ten a source in all.

    A power below 1 gives small sources a larger part than they would have
    by size. Every source gets at least 1.
    """
    total = sum(n ** power for n in sizes.values())
    period = max(period, 10 * len(sizes))
    return {s: max(1, round(period * n ** power / total)) for s, n in sizes.items()}


def mix_sources(docs: DataFrame, weights: Mapping[str, int] | None = None, source: str = "source",
                block_rows: int = 8) -> DataFrame:
    """``docs`` with ``mix_slot`` and ``mix_position``, their place in the mix.

    ``weights`` gives each source's blocks per period; without it they follow
    the square root of the sources' sizes. Sources that ``weights`` leaves out
    get 1. Reading the rows by ``mix_position``, counted from 0, gives the
    mixed corpus. Every row is used once: repeated rows get places of their
    own, rows without a source form a source named ``""``, and an empty table
    gives an empty result. Columns of the same names as the two new ones are
    replaced. The last block of a source may be short.

    Up to ``MAX_UNITS`` sources, none is ever more than one block away from its
    exact share. With more, merged ones may be up to three blocks away from it.
    """
    docs = docs.drop("mix_slot", "mix_position")
    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"))
    rows = packed.select("doc", F.coalesce(F.col(f"doc.`{source}`").cast("string"), F.lit(""))
                         .alias("source"),
                         F.xxhash64("doc.doc_id", "doc.text").alias("shuffled"))
    sizes = {r["source"]: r["count"] for r in rows.groupBy("source").count().collect()}
    if weights is None:
        weights = tempered_weights(sizes)
    per_period = {s: max(1, int(weights.get(s, 1))) for s in sizes}
    paths, unit_blocks, unit_weights = merge_sources({s: -(-n // block_rows) for s, n in sizes.items()}, per_period)
    plan = plan_mix(unit_blocks, unit_weights)
    one = docs.sparkSession.range(1)
    layouts = one.select(F.inline(F.from_json(
        F.lit(json.dumps([{**row, "unit": row["source"]} for row in plan])),
        "array<struct<unit:string,first:long,per:long,slots:array<int>,start:long,period:long,repeats:long>>")))
    members = one.select(F.inline(F.from_json(
        F.lit(json.dumps([{"source": s, "unit": unit, "steps": steps} for s, (unit, steps) in paths.items()])),
        "array<struct<source:string,unit:string,steps:array<struct<own:long,both:long,other:long,leads:boolean>>>>")))

    # Number the documents of a source in buckets, so that no task gets a whole source.
    buckets = 1 + max(sizes.values(), default=0) // _BUCKET_ROWS * 2 + 32
    rows = rows.withColumn("bucket", F.pmod("shuffled", F.lit(buckets)))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("source", "bucket").count()
               .select("source", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
               .join(members, "source"))
    within = Window.partitionBy("source", "bucket").orderBy("shuffled")
    numbered = (rows.withColumn("rank", F.row_number().over(within) - 1)
                .join(offsets, ["source", "bucket"])
                .withColumn("index", F.col("offset") + F.col("rank"))
                .withColumn("block", _merged_slot(F.floor(F.col("index") / block_rows), F.col("steps"))))

    done = F.col("block") - F.col("first")
    slot = (F.col("start") + F.floor(done / F.col("per")) * F.col("period")
            + F.element_at("slots", (done % F.col("per") + 1).cast("int")))
    # There are at most MAX_UNITS ** 2 layouts.
    placed = (numbered.join(F.broadcast(layouts), "unit")
              .where((done >= 0) & (done < F.col("per") * F.col("repeats")))
              .withColumn("mix_slot", slot.cast("long")))
    # Only the last block of each source can be short: later rows move up by what it lacks.
    by_unit: dict[str, list[dict]] = {}
    for row in plan:
        by_unit.setdefault(row["source"], []).append(row)
    gaps = []
    for name, n in sizes.items():
        unit, steps = paths[name]
        last = merged_slot(-(-n // block_rows) - 1, steps)
        row = next(r for r in reversed(by_unit[unit]) if r["first"] <= last)
        full, rest = divmod(last - row["first"], row["per"])
        gaps.append((row["start"] + full * row["period"] + row["slots"][rest], -n % block_rows))
    gaps.sort()
    ends = F.from_json(F.lit(json.dumps([end for end, _ in gaps])), "array<long>")
    lacking = F.from_json(F.lit(json.dumps([0, *accumulate(missing for _, missing in gaps)])), "array<long>")
    halves = F.array(*[F.lit(1 << b) for b in reversed(range(len(gaps).bit_length()))] or [F.lit(0)])
    passed = F.aggregate(halves, F.lit(0), lambda at, step: F.when(
        F.get(ends, at + step - 1) < F.col("mix_slot"), at + step).otherwise(at))
    short = F.get(lacking, passed)
    position = F.col("mix_slot") * block_rows + F.col("index") % block_rows - short
    return placed.select("doc.*", "mix_slot", position.cast("long").alias("mix_position"))


def mix_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """All stored documents with their place in the mix of sources."""
    return mix_sources(spark.read.parquet(table_path(root, "documents")))
