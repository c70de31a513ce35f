"""Near-duplicates, shared lines, benchmark text and mixing, on rows made up for the test."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wayfare.llm import boilerplate, decontamination, mixing, near_texts
from wayfare.llm.components import connected_components

DOCS = "doc_id long, text string, source string, bucket int, doc string"
LONG = " ".join(f"word{i}" for i in range(5000))


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(1, LONG, "a"), (2, LONG, "b"), (2, LONG, "b"), (3, LONG + " more", "a"), (4, "", "a"),
            (5, None, None), (None, "no id here", "c"), (7, "one", "c"), (8, "Some other text", "b")]
    return spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS)


def test_components_follow_long_chains(spark):
    pairs = [(i, i + 1) for i in range(60)] + [(100, 99), (99, 100), (5, 5), (None, 3)]
    got = {r["node"]: r["root"] for r in connected_components(
        spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 99: 99, 100: 99}


def test_fingerprint_links_equal_brute_force(spark):
    base = [0, -1, 0x123456789ABCDEF, -(2 ** 63)]
    bits = sorted({b ^ m for b in base for m in (0, 1, 3, 7, 15, 1 << 40, (1 << 40) + (1 << 20) + 4)})
    got = {tuple(sorted(r)) for r in near_texts.linked_fingerprints(
        spark.createDataFrame([(b,) for b in bits], "bits long")).collect()}
    assert got == {(a, b) for a in bits for b in bits
                   if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3}


def test_near_text_groups(odd_docs):
    groups = [(r["doc_id"], r["component_id"]) for r in near_texts.near_text_groups(odd_docs).collect()]
    assert Counter(groups) == Counter([(1, 1), (2, 1), (2, 1), (3, 1), (4, 4), (5, 4), (None, None),
                                       (7, 7), (8, 8)])
    left = near_texts.first_of_each_group(odd_docs)
    assert left.columns == odd_docs.columns
    assert {r["doc_id"] for r in left.collect()} == {1, 4, None, 7, 8}


def test_shared_lines_go_but_one_copy_stays(spark):
    line = "All of these words recur everywhere"
    rows = [(i, f"Own line number {i} of this text\n {line}\nok", f"s{i}") for i in range(6)]
    rows += [(6, line, "s6"), (7, None, "s7"), (None, line, None)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS)
    got = {r["doc_id"]: (r["text"], r["n_removed_lines"])
           for r in boilerplate.remove_shared_lines(docs).collect()}
    assert got[0] == (rows[0][1], 0)
    assert got[3] == ("Own line number 3 of this text\nok", 1)
    assert got[6] == ("", 1) and got[7] == (None, 0) and got[None] == ("", 1)


def test_short_shared_lines_go_too(spark):
    rows = [(i, f"Home\nAll rights reserved.\n\n\t\nOwn line number {i}" + "\nWell then" * (i < 9), f"s{i}")
            for i in range(10)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS)
    got = {r["doc_id"]: (r["text"], r["n_removed_lines"])
           for r in boilerplate.remove_shared_lines(docs).collect()}
    assert got[0] == (rows[0][1], 0)
    assert got[8] == ("\n\t\nOwn line number 8\nWell then", 2)
    assert got[9] == ("\n\t\nOwn line number 9", 2)


def test_benchmark_windows(spark):
    words = [f"w{i}" for i in range(20)]
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, "Short item"), (3, None), (4, "ü")],
                                      "item_id long, text string")
    texts = {1: "x " + " ".join(words[2:15]) + " y", 2: " ".join(words[2:14]), 3: "A SHORT, item!",
             4: None, 5: LONG + " ü", 6: "short and item"}
    docs = spark.createDataFrame(list(texts.items()) + [(1, texts[1])], "doc_id long, text string")
    got = Counter((r["doc_id"], r["n_words"], r["n_hit"], r["n_items"], r["contaminated"])
                  for r in decontamination.benchmark_hits(docs, benchmark).collect())
    assert got == Counter([(1, 15, 13, 1, True)] * 2 + [
        (2, 12, 0, 0, False), (3, 3, 2, 1, True), (4, 0, 0, 0, False), (5, 5001, 1, 1, False),
        (6, 3, 0, 0, False)])
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 4, 5, 6]


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.sampled_from("abcdef"), st.integers(1, 30), min_size=1))
def test_slots_stay_within_one_block_of_the_target(blocks):
    slots = mixing.fair_slots(blocks)
    period = sum(blocks.values())
    assert sorted(s for own in slots.values() for s in own) == list(range(period))
    for source, n in blocks.items():
        for t in range(period + 1):
            assert abs(sum(s < t for s in slots[source]) - t * n / period) < 1


def test_mix_uses_every_row_once(odd_docs, spark):
    mixed = mixing.mix_sources(odd_docs, {"a": 2, "b": 1}, block_rows=2)
    assert mixed.columns == [*odd_docs.columns, "mix_slot", "mix_position"]
    assert sorted(r["mix_position"] for r in mixed.collect()) == list(range(9))


def plain_mix(blocks, weights):
    """The sources in the order of their slots, merged and scheduled one slot after the other."""
    paths, unit_blocks, unit_weights = mixing.merge_sources(blocks, weights)
    parts = {f"source {s}": (weights[s], [s] * n) for s, n in blocks.items()}
    merged = 0
    while len(parts) > mixing.MAX_UNITS:
        (a, first), (b, second) = sorted((w, name) for name, (w, _) in parts.items())[:2]
        one, two, both = parts.pop(first)[1][::-1], parts.pop(second)[1][::-1], []
        while one or two:
            t = len(both)
            leads = (t + 1) * a // (a + b) > t * a // (a + b)
            both.append((one if one and (leads or not two) else two).pop())
        parts[f"merge {merged}"] = a + b, both
        merged += 1
    order = {}
    for row in mixing.plan_mix(unit_blocks, unit_weights):
        for repeat in range(row["repeats"]):
            for k, slot in enumerate(row["slots"]):
                order[row["start"] + repeat * row["period"] + slot] = parts[row["source"]][1][
                    row["first"] + repeat * row["per"] + k]
    return [order[slot] for slot in range(len(order))]


@pytest.mark.parametrize("sources", [3, 200])
def test_mix_equals_a_plain_schedule(spark, sources):
    docs = spark.range(40 * sources).selectExpr(
        "id AS doc_id", f"string(int(sqrt(id * {sources} / 40 + id % 7) * sqrt({sources})) % {sources}) AS source", "'x' AS text")
    sizes = {r[0]: r[1] for r in docs.groupBy("source").count().collect()}
    weights = mixing.tempered_weights(sizes)
    expected = plain_mix({s: -(-n // 3) for s, n in sizes.items()}, weights)
    rows = mixing.mix_sources(docs, block_rows=3).orderBy("mix_position").collect()
    assert [r["mix_position"] for r in rows] == list(range(40 * sources))
    assert {(r["mix_slot"], r["source"]) for r in rows} == set(enumerate(expected))


def test_mix_of_thousands_of_sources(spark):
    count = 5000
    docs = spark.range(6 * count).selectExpr(
        "id AS doc_id", f"string(if(id % 2 = 0, 0, id % {count})) AS source", "'x' AS text")
    positions = mixing.mix_sources(docs, block_rows=2).select("mix_position").collect()
    assert sorted(r[0] for r in positions) == list(range(6 * count))


def test_merged_sources_stay_near_their_share_and_the_plan_small():
    sizes = {str(i): 400 + 37 * i % 3000 for i in range(1000)}
    weights = mixing.tempered_weights(sizes)
    paths, blocks, unit_weights = mixing.merge_sources(sizes, weights)
    assert len(blocks) == mixing.MAX_UNITS and sum(blocks.values()) == sum(sizes.values())
    assert sum(len(steps) for _, steps in paths.values()) < 12 * len(sizes)
    # Before any source runs out, each has its share of its unit's slots, give or take three blocks.
    for unit in list(blocks)[:3]:
        members = [s for s in sizes if paths[s][0] == unit]
        total = sum(weights[s] for s in members)
        for s in members:
            for block in range(100):
                assert abs(mixing.merged_slot(block, paths[s][1]) * weights[s] / total - block) < 3


@pytest.mark.parametrize("apply", [
    near_texts.near_text_groups, near_texts.first_of_each_group, boilerplate.remove_shared_lines,
    mixing.mix_sources])
def test_empty_tables(odd_docs, apply):
    assert apply(odd_docs.limit(0)).count() == 0
