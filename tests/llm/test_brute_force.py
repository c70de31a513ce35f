"""Operators compared with plain versions, on rows made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
import xxhash

import corpus_pipeline
from tests.conftest import data_set
from wayfare.llm import boilerplate, decontamination, hosts, languages, near_texts

LOWER = {c: c + 32 for c in range(65, 91)}


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_plain_version():
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["Tea", "a", "ÉTÉ", "x\x00y", "b\x85c"], k=n)) for n in range(30)]
    for text in [None, "", " \t\n", "One", "one TWO", *texts]:
        assert near_texts.text_fingerprint(text) & (2 ** 64 - 1) == plain_fingerprint(text)


def test_few_strangers_are_compared(spark):
    rng = random.Random(9)
    prints = spark.createDataFrame([(rng.getrandbits(64) - 2 ** 63,) for _ in range(20_000)], "bits long")
    # 200 million pairs, of which 1 in 60 million agrees in a half but for one bit.
    assert near_texts.close_candidates(prints).count() < 30


def plain_hits(text, items, window):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    hit, found = set(), set()
    for item_id, item in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (item or "").translate(LOWER))
        size = min(window, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at:at + size]) in windows:
                hit.update(range(at, at + size))
                found.add(str(item_id))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words)


def test_benchmark_hits_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["a", "b", "C", "d-", "é"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 9)))) for i in range(12)] + [(12, None), (3, "a b")]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 40)))) for i in range(60)] + [(60, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: tuple(r[c] for c in ("n_words", "n_hit", "n_items", "items_sha256", "contaminated"))
           for r in decontamination.benchmark_hits(table, benchmark, window=4).collect()}
    assert got == {doc_id: plain_hits(text, items, 4) for doc_id, text in docs}
    assert decontamination.benchmark_hits(table.limit(0), benchmark).count() == 0
    assert {r["n_hit"] for r in decontamination.benchmark_hits(table, benchmark.limit(0)).collect()} == {0}


def test_shared_lines_equal_brute_force(spark):
    rng = random.Random(6)
    lines = [" ".join(["line"] * rng.randint(1, 4) + [str(i)]) for i in range(30)]
    docs = [(i, "\n".join(rng.choices(lines, weights=range(1, 31), k=6)), f"s{rng.randint(0, 14)}") for i in range(80)]
    sites, first = defaultdict(set), {}
    for doc_id, text, site in docs:
        for line in text.split("\n"):
            sites[line].add(site)
            first.setdefault(line, doc_id)
    shared = {line for line, on in sites.items() if len(on) >= (5 if len(line.split()) > 2 else 10)}
    expected = {doc_id: "\n".join(x for x in text.split("\n") if x not in shared or first[x] == doc_id)
                for doc_id, text, _ in docs}
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    got = {r["doc_id"]: r["text"] for r in boilerplate.remove_shared_lines(table).collect()}
    assert got == expected and 5 < len(shared) < 30


def test_ranks_equal_a_plain_pagerank(spark):
    rng = random.Random(7)
    edges = sorted({(f"h{rng.randint(0, 9)}", f"h{rng.randint(0, 9)}") for _ in range(25)})
    edges = [(a, b) for a, b in edges if a != b]
    seeds = {"allow": {"h1": 1.0, "h2": 0.25}, "block": {"h3": 0.5}}
    expected = {}
    for kind, start in seeds.items():
        moves = [(b, a) for a, b in edges] if kind == "block" else edges
        rank = dict(start)
        for _ in range(15):
            following = {h: (1 - hosts.DAMPING) * r for h, r in start.items()}
            for a, b in moves:
                share = hosts.DAMPING * rank.get(a, 0) / sum(x == a for x, _ in moves)
                following[b] = following.get(b, 0) + share
            rank = following
        expected[kind] = rank
    got = hosts.spread_trust(spark.createDataFrame(edges, "source string, target string"), spark.createDataFrame(
        [(h, kind, w) for kind, own in seeds.items() for h, w in own.items()],
        "host string, kind string, weight double")).collect()
    for r in got:
        assert r["trust"] == pytest.approx(expected["allow"].get(r["host"], 0))
        assert r["distrust"] == pytest.approx(expected["block"].get(r["host"], 0))


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_set('sf0.01')}/documents.parquet").select("doc_id", "text", "lang")
    found = languages.document_languages(docs, languages.default_vocabulary())
    held = found.where("held_out").join(docs, "doc_id").where("lang is not null and length(text) > 20").collect()
    assert len(held) > 100 and sum(r["lang_pred"] == r["lang"] for r in held) >= 0.98 * len(held)


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    rng = random.Random(8)
    pools = {"en": "the house of many old trees stood near water while people walked home slowly".split(),
             "fr": "une maison près des vieux arbres était belle quand les gens rentraient chez eux".split()}
    rows = [(i, " ".join(rng.choices(pools[lang], k=40)), lang, f"s{i % 6}", 0)
            for i, lang in enumerate(["en", "fr"] * 30)]
    passage = " ".join(f"quiz{i}" for i in range(20))
    footer = "\nall rights are reserved by us"
    rows = [(i, text + footer * (i < 12), lang, site, n) for i, text, lang, site, n in rows]
    rows += [(100, rows[20][1], "en", "s0", 0), (101, "12 ?! 34", None, "s1", 0), (102, None, None, None, None),
             (103, f"the people walked {passage}", "en", "s2", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(left) == set(range(60))
    assert sorted(r["mix_position"] for r in left.values()) == list(range(60))
    assert [i for i, r in left.items() if r["text"].endswith(footer)] == [0]
