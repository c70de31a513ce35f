"""Embeddings, url rules and the fitted models, on rows made up for the test."""

import math
import zlib
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors

from wayfare.llm import hosts, languages, ngram_scores, quality, toxicity
from wayfare.llm.near_vectors import near_vector_groups
from wayfare.llm.ngram_trie import PairTrie, decoded


def test_vector_links_equal_brute_force(spark):
    random = np.random.default_rng(1)
    centres = random.standard_normal((40, 16))
    vectors = np.concatenate([centres, centres + 0.04 * random.standard_normal((40, 16)), centres[:5]])
    labels = [i % 3 for i in range(40)] * 2 + [0, 1, 2, 0, 1]
    rows = [(i, label, v.tolist()) for i, (label, v) in enumerate(zip(labels, vectors))]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [None] * 16]
    rows += [(100 + i, 0, v) for i, v in enumerate(odd)] + [(200, None, vectors[0].tolist())]
    got = {r["vec_id"]: r["n_links"] for r in near_vector_groups(spark.createDataFrame(
        rows, "vec_id long, label int, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels)
    expected = dict(enumerate((close.sum(axis=1) - 1).tolist()))
    assert got == expected | {100 + i: 0 for i in range(5)} | {200: 0}


def test_url_rules(spark):
    urls = ["http://a.Example.com/en/1?x", "http://www.example.com/en/1", "https://b.net/es/x#y",
            "http://b.net/de/", "x.com/en", None, "http://xexample.com/en/"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)],
                                  "page_id long, url string, html string")
    got = [(r["host"], r["path"], r["rule"], r["verdict"])
           for r in hosts.judge_urls(pages).orderBy("page_id").collect()]
    assert got == [("a.example.com", "/en/1", "example.com/en/", "block"),
                   ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
                   ("b.net", "/es/x", "net/es/", "block"), ("b.net", "/de/", None, "allow"),
                   ("", "", None, "allow"), ("", "", None, "allow"),
                   ("xexample.com", "/en/", "com/", "allow")]


def test_distrust_runs_against_the_links(spark):
    edges = spark.createDataFrame([("links", "bad"), ("bad", "linked"), ("good", "fine")],
                                  "source string, target string")
    seeds = spark.createDataFrame([("bad", "block", 1.0), ("good", "allow", 1.0)],
                                  "host string, kind string, weight double")
    got = {r["host"]: (r["trust"] > 0, r["distrust"] > 0) for r in hosts.spread_trust(edges, seeds).collect()}
    assert got == {"bad": (False, True), "links": (False, True), "good": (True, False), "fine": (True, False)}


def test_urls_without_a_rule_follow_their_neighbourhood(spark):
    def links(*targets):
        return "".join(f'<a href="https://{t}/">x</a>' for t in targets)

    pages = spark.createDataFrame([
        (1, "http://bad1.net/fr/", ""), (2, "http://bad2.net/es/", ""),
        (3, "http://fan.org/", links("bad1.net", "bad2.net")), (4, "http://once.org/", links("bad3.net", "good.com")), (5, "http://good.com/", ""),
        (6, "http://bad3.net/fr/", ""), (7, "http://alone.org/", ""), (8, "http://bad1.net/de/", ""),
        (9, "http://bad1.net/fr/2", "")], "page_id long, url string, html string")
    got = {r["host"]: r["verdict"] for r in hosts.judge_urls(pages).where("rule is null").collect()}
    assert got == {"fan.org": "block", "bad1.net": "block", "once.org": "allow", "alone.org": "allow"}


def test_segmentations_are_summed():
    pieces = ["▁", "▁a", "a", "b", "ab"]
    shares = np.array([[0.1], [0.2], [0.3], [0.15], [0.25]])
    model = languages.SegmentationModel(["x"], pieces, shares)
    # ▁|a|b, ▁a|b and ▁|ab
    total = 0.1 * 0.3 * 0.15 + 0.2 * 0.15 + 0.1 * 0.25
    assert math.isclose(model.word_log_probabilities(["b", "ab"])[1][0], math.log(total))
    assert model.identify([None, "", "12 !?", "ab " * 20000]) == [("und", 0.0)] * 3 + [("x", 1.0)]


def test_texts_that_fit_several_languages_stay(spark):
    docs = spark.createDataFrame([(i, "no" if i else "12 !?", "abc"[i % 3]) for i in range(60)],
                                 "doc_id long, text string, lang string")
    kept = languages.with_known_language(docs, languages.default_vocabulary())
    assert {r["doc_id"] for r in kept.collect()} == set(range(1, 60))


def test_lexicon_folds_disguises_and_spares_phrases():
    automaton = toxicity.build_automaton({"idio": 2.0, "trash": 1.0}, ["trash can"])
    found = [toxicity.lexicon_weight(t, automaton) > 0
             for t in ("An 1D10T!", "іdіоt", "the trash can", "trash cancelled", "nonidiot", None, "")]
    assert found == [True, True, False, True, False, False, False]


@pytest.fixture(scope="module")
def labelled(spark):
    good = "A quiet line number {} about the sea and the hills."
    bad = "BUY $$$ {} NOW !!! idiotic ### BUY BUY BUY"
    docs = [(i, (bad if i % 3 == 0 else good).format(i)) for i in range(300)] + [(900, None), (901, "")]
    labels = [(i, int(i % 3 != 0), int(i % 3 == 0)) for i in range(300)]
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("score,wanted", [(toxicity.toxicity_scores, 0), (quality.quality_scores, 1)])
def test_held_out_labels(labelled, score, wanted):
    rows = score(*labelled).collect()
    assert len(rows) == 302 and all(0 <= r["score"] <= 1 for r in rows)
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 300]
    assert held and all(r["predicted"] == (wanted if r["doc_id"] % 3 else 1 - wanted) for r in held)


def test_toxicity_keeps_the_true_shares_when_sampling(spark):
    # As many clean documents as toxic ones have the insult, but few of all clean ones.
    rows = [(i, f"An idiotic line {i}" if i % 40 < 2 else f"A quiet line {i}", int(i % 40 == 0)) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = toxicity.toxicity_scores(docs.drop("toxic"), docs.drop("text"), docs_per_label=1000)
    assert abs(scores.where("doc_id % 40 < 2").first()["score"] - 0.5) < 0.1


def test_quality_keeps_the_true_shares_when_sampling(spark):
    # Half of the texts in capitals are bad, but few of all texts are.
    rows = [(i, f"A LOUD LINE {i}." if i % 40 < 2 else f"A quiet line {i}.", int(i % 40 != 0)) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = quality.quality_scores(docs.drop("quality"), docs.drop("text"), sample_docs=1000)
    loud = [r["score"] for r in scores.where("doc_id % 40 < 2").collect()]
    assert abs(sum(loud) / len(loud) - 0.5) < 0.1


def test_parsed_rules_are_the_forest_s(spark):
    # The rules of a forest of one tree have to lead every row to the leaf that the tree takes.
    rows = [(float(i % 7 > 3 and i % 5 < 2), Vectors.dense(i % 7, i % 5)) for i in range(200)]
    df = spark.createDataFrame(rows, ["label", "features"])
    forest = RandomForestClassifier(numTrees=1, maxDepth=3, seed=1, featureSubsetStrategy="all").fit(df)
    rules = quality.tree_rules(forest.toDebugString)
    leaves = [r for r in rules if not any(o != r and o[:len(r)] == r for o in rules)]
    groups = {}
    for r in forest.transform(df).collect():
        held = [leaf for leaf in leaves if all((r["features"][i] <= limit) == (sign == "<=") for i, sign, limit in leaf)]
        assert len(held) == 1
        groups.setdefault(held[0], set()).add(tuple(r["probability"]))
    assert len(groups) > 2 and all(len(found) == 1 for found in groups.values())


def test_trie_round_trip():
    random = np.random.default_rng(3)
    pairs = np.unique(np.concatenate([random.integers(0, 2**63, 3000, np.uint64) << np.uint64(1),
                                      (np.uint64(7) << np.uint64(32)) + np.arange(500, dtype=np.uint64)]))
    counts = random.integers(1, 10**6, len(pairs))
    trie = PairTrie(pairs[::2], counts[::2])
    got = decoded(trie.codes(pairs))
    assert np.allclose(got[::2], counts[::2], rtol=1e-3) and not got[1::2].any()
    assert not PairTrie(pairs[:0], counts[:0]).codes(pairs).any()


def test_corpus_scores_equal_a_plain_count(spark):
    texts = {i: f"The cat {i % 7} sat on the mat" for i in range(40)} | {40: None, 41: "The " * 3000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in ngram_scores.corpus_scores(docs).collect()}
    tokens = {i: [*(t or "").lower().split(), "\n"] for i, t in texts.items()}
    train = [t for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1]
    flat = [w for t in train for w in t]
    follow = [p for t in train for p in pairwise(["\t", *t])]
    for i, words in tokens.items():
        base = [(flat.count(w) + 0.5) / (len(flat) + 0.5 * (len(set(flat)) + 1)) for w in set(words)]
        share = dict(zip(set(words), base))
        assert math.isclose(rows[i]["base_score"], sum(math.log10(share[w]) for w in words), rel_tol=1e-9)
        assert (rows[i]["n_tokens"], rows[i]["train_tokens"]) == (len(words), len(flat))
        if i < 3:
            before = {h: flat.count(h) if h != "\t" else len(train) for h in ["\t", *words]}
            score = sum(math.log10(0.1 * follow.count((h, w)) / before[h] + 0.9 * share[w]
                                   if before[h] else share[w]) for h, w in pairwise(["\t", *words]))
            assert math.isclose(rows[i]["score"], score, rel_tol=1e-3)


@pytest.mark.parametrize("apply", [near_vector_groups, ngram_scores.corpus_scores, hosts.judge_urls])
def test_empty_tables(spark, apply):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>, doc_id long, "
                                      "text string, page_id long, url string, html string")
    assert apply(empty).count() == 0


def test_models_without_anything_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "Some text", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.toxicity_scores(docs, labels).first()["score"] == 0
    assert quality.quality_scores(docs, labels).first()["score"] == 1
    assert languages.document_languages(docs, languages.default_vocabulary()).first()["lang_pred"] == "und"
