"""Importance resampling, hard negatives and main-text extraction, on rows made up for the test."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfare.llm import hard_negatives, main_text, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_features(text, max_words):
    words = WORD.findall((text or "").translate(LOWER))
    return [" ".join(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)], len(words)


def plain_buckets(text, max_words, buckets):
    return [zlib.crc32(f.encode()) % buckets for f in plain_features(text, max_words)[0]]


TEXTS = ["The Cat sat", None, "", "  ", "Ünï-cödé İ x1\x00y2", "a" * 300 + " extraordinarily b", "one two one two", "'--'",
         " ".join(f"word{i % 700}" for i in range(20_000)), "Z"]


@pytest.mark.parametrize("max_words,buckets", [(1, 10_000), (3, 10_000), (2, 100_000)])
def test_bucket_matrices_equal_single_checksums(max_words, buckets):
    got = resampling.feature_buckets(TEXTS, max_words, buckets)
    for text, (n_words, found) in zip(TEXTS, got):
        assert n_words == plain_features(text, max_words)[1]
        assert sorted(found.tolist()) == sorted(plain_buckets(text, max_words, buckets))
    assert resampling.feature_buckets([None]) [0][0] == 0


def plain_ranks(docs, target, percent, min_words, max_words):
    buckets = resampling.BUCKETS
    counts = [[0] * buckets, [0] * buckets]
    for total, texts in zip(counts, ([t for _, t in docs], target)):
        for text in texts:
            for b in plain_buckets(text, max_words, buckets):
                total[b] += 1
    held, wanted = sum(counts[0]), sum(counts[1])
    gains = [math.floor(1000 * math.log((t + 1) * (held + buckets) / ((s + 1) * (wanted + buckets)))) for s, t in zip(*counts)]
    rows = []
    for doc_id, text in docs:
        found = plain_buckets(text, max_words, buckets)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append((doc_id, len(found), weight, weight + noise, plain_features(text, 1)[1]))
    able = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0] is not None, r[0]))
    drawn = able[:len(able) * percent // 100]
    return sorted(((*r[:4], rank) for rank, r in enumerate(drawn, 1)), key=str), len(rows)


@pytest.mark.parametrize("max_words", [1, 2])
def test_resampling_equals_a_plain_version(spark, max_words):
    rng = random.Random(1)
    docs = [(i, " ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(0, 40)))) for i in range(200)]
    docs += [(200 + i, t) for i, t in enumerate(TEXTS)] + [docs[5], docs[5]]
    target = ["a aa aaa b", None, "hhh hh h"]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, rank string, weight int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resampling_ranks(table, wanted, percent=30, min_words=5, max_words=max_words).select(
        "doc_id", "n_features", "weight", "score", "rank").collect()
    drawn, rows = plain_ranks(docs, target, 30, 5, max_words)
    assert len(got) == rows and sorted((tuple(r) for r in got if r["rank"]), key=str) == drawn and drawn
    assert resampling.resampling_ranks(table.limit(0), wanted).count() == 0
    whole = resampling.draw_like_target(table, wanted.limit(0), min_words=5)
    assert whole.columns == table.columns and whole.count() > 0


VECTORS = "vec_id long, embedding array<double>, label int, score int"


def plain_negatives(rows, anchors, positives=5, negatives=3):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, a, label in usable:
        if anchor not in anchors:
            continue
        scores = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, v, other in usable if len(v) == len(a))
        near = [(-s, i) for s, i, other in scores if other == label and i != anchor][:positives]
        for p, positive in near:
            hard = [(-s, i) for s, i, other in scores if other != label and 50 * p <= -100 * s <= 95 * p][:negatives]
            out += [(anchor, positive, rank, i, p, s) for rank, (s, i) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [16, 4096])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 4)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 7)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(3, 6))
    rows = [(i, [round(float(x), 2) for x in centres[i % 3] + rng.normal(size=6) / 2], int(rng.integers(3))) for i in range(240)]
    rows += [(300 + i, rows[0][1], i % 3) for i in range(40)]  # copies with every label
    rows += [(400, None, 1), (401, [1.0, None, 0.0], 1), (402, [math.nan] * 6, 1), (403, [math.inf] * 6, 1),
             (404, [1.0] * 6, None), (None, [1.0] * 6, 1), (405, [1.0, 2.0], 1), (406, [2.0, 2.0], 1), (407, [1.0, 1.5], 2),
             (408, [0.0] * 6, 0), (409, [], 1), (410, [], 1), (411, [], 2)]
    anchors = {*range(0, 240, 10), 300, 301, 405, 408, 409}
    table = spark.createDataFrame([(*r, 0) for r in rows], VECTORS)
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id").isin(list(anchors)))
    expected = plain_negatives(rows, anchors)
    assert sorted(tuple(r) for r in got.collect()) == expected and len(expected) > 200
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(1, [3e6, 1.0], 0), (2, [3e6, 2.0], 0), (3, [2.7e6, 3.0], 1), (4, [2.7e6, 4.0], 1), (5, [3e12, 1.0], 0)]
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame([(*r, 0) for r in rows], VECTORS), F.col("vec_id") == 1)
    # The last row's score with the anchor exceeds 64 bits.
    expected = plain_negatives(rows[:4], {1})
    assert sorted(tuple(r) for r in got.collect()) == expected and expected[0][4] > 2 ** 53


def test_main_text_of_pages(spark):
    page = """<!DOCTYPE html><head><title>No</title><style>p{}</style><body class="page no-sidebar">
      <header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a><li><a href=/b>Blog</a></ul></nav>
      <div id="cookie-notice"><p>We use cookies.</div><script>var t = "</p><p>no</p>";</script>
      <article class="post"><header><h1>Tea &amp; caf&#233;</h1></header><!-- <p>off</p> --><p>First  <b>bold<br>line</b>
      &lt;ok&gt;<p>B.<ul><li>One<li>Two</ul><div class="share-buttons">Share this</div>
      <form><p>Join us</p><input></form><blockquote>Said.</blockquote>
      <select><option>Pick</select><svg><title>Icon</title></svg>
      <section id="comments"><article><p>Nice post, thank you for it.</p></article></section></article>
      <aside><p>Other things to read on a long and rainy afternoon at home.</p></aside><footer>&copy; Site</footer>"""
    rows = [(1, page), (1, page), (2, None), (3, ""), (4, "<p"), (5, "<article>" + "<p><b>word " * 30_000), (None, "<main>x")]
    pages = spark.createDataFrame([(i, "u", h, 7) for i, h in rows], "page_id long, url string, html string, text int")
    got = main_text.page_texts(pages)
    assert got.columns == ["page_id", "url", "html", "text", "n_chars"]
    texts = [(r["page_id"], r["text"], r["n_chars"]) for r in got.collect()]
    article = "Tea & café\n\nFirst bold line <ok>\n\nB.\n\nOne\n\nTwo\n\nSaid."
    assert texts[0] == texts[1] == (1, article, len(article))
    assert texts[2:5] == [(2, "", 0), (3, "", 0), (4, "", 0)]
    assert texts[5][2] == 30_000 * 6 - 2 and texts[6][1] == "x"
    assert main_text.page_texts(pages.limit(0)).count() == 0


def test_the_tree_learns_its_labels(spark):
    tree = main_text.train_tree(spark)
    assert all(main_text.belongs(tree, features) == (label == 1) for label, features in main_text.labelled_blocks())


def test_anchors_are_not_broadcast(spark):
    rows = [(i, i % 3, [float(i), 1.0], i % 2 == 0) for i in range(60)]
    table = spark.createDataFrame(rows, "id long, label long, vector array<double>, is_anchor boolean")
    windows = F.array(F.lit(-10 ** 9), F.lit(10 ** 9)).cast("array<long>").alias("windows")
    blocks = hard_negatives._packed(table.select("id", "label", "vector", windows), 16, by_label=True)
    found = hard_negatives._search(blocks, table.where("is_anchor").select("id", "label", "vector", windows), 2, True)
    assert len(found.collect()) == 60
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
