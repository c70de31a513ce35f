"""Toxicity scores from a weighted lexicon.

Insults are matched after folding disguises: look-alike letters of other
alphabets and digits or signs that stand in for letters. One Aho-Corasick
automaton finds all lexicon stems in a text in a single pass. A stem matches
at the start of a word, so it covers inflected and compounded forms. Harmless
phrases cancel the matches inside them. The summed weights are divided by
the logarithm of the text's length, and a logistic curve turns the result
into a probability.

Stems and weights are learned from a bounded sample of labelled documents:
a stem is a word beginning that toxic documents have far more often than
others. The sample has more toxic documents than the corpus, so each of its
documents counts for as many as it stands for.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator, Sequence

import ahocorasick
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.samples import balanced_sample, remainder, rows_stood_for
from wayfare.session import materialize
from wayfare.sources.tables import table_path

# Letters of other alphabets that look like Latin ones, then signs used for letters.
_LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m",
    "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
_FOLD = str.maketrans({c: " " for c in string.punctuation} | _LOOK_ALIKES)

HARMLESS_PHRASES = ("clown fish", "pathetic fallacy", "trash bag", "trash bin", "trash can")

_STEM_LETTERS = range(4, 11)
_MIN_DOCS = 5
_MIN_LOG_ODDS = 3.0


def folded(text: str | None) -> str:
    """The text's words in lower case with disguises undone, each after one blank."""
    words = (text or "").lower().translate(_FOLD).split()
    return " " + " ".join(words) + " "


def build_automaton(weights: dict[str, float], harmless: Sequence[str]) -> ahocorasick.Automaton:
    """An automaton that finds the stems of ``weights`` and the harmless phrases."""
    automaton = ahocorasick.Automaton()
    for stem, weight in weights.items():
        automaton.add_word(" " + stem, (len(stem), weight))
    for phrase in harmless:
        automaton.add_word(folded(phrase), (len(folded(phrase)) - 2, None))
    if len(automaton):
        automaton.make_automaton()
    return automaton


def lexicon_weight(text: str | None, automaton: ahocorasick.Automaton) -> float:
    """Summed weights of the stems in a text, divided by the logarithm of its length.

    Of the stems found at the start of one word the heaviest counts.
    """
    if not len(automaton):
        return 0.0
    line = folded(text)
    found: dict[int, float] = {}
    spared = []
    for end, (length, weight) in automaton.iter(line):
        if weight is None:
            spared.append((end - length, end))
        else:
            at = end - length + 1
            found[at] = max(found.get(at, 0.0), weight)
    for first, last in spared:
        for at in [a for a in found if first <= a < last]:
            del found[at]
    return sum(found.values()) / math.log(math.e + line.count(" "))


def learn_lexicon(sample: DataFrame, stands_for: dict[int, float]) -> dict[str, float]:
    """Stems with their weights from rows of ``text`` and ``toxic``.

    ``stands_for`` has the number of documents that a row of each label stands for.
    """
    def count_stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for toxic, texts in batch.groupby("toxic")["text"]:
                stems: Counter = Counter()
                for text in texts:
                    words = {w for w in set(folded(text).split()) if len(w) >= _STEM_LETTERS[0]}
                    stems.update({w[:n] for w in words for n in _STEM_LETTERS if n <= len(w)})
                yield pd.DataFrame({"stem": list(stems), "toxic": toxic, "docs": list(stems.values())})

    docs = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(docs) < 2:
        return {}
    counts = (sample.select("text", F.col("toxic").cast("int").alias("toxic"))
              .mapInPandas(count_stems, "stem string, toxic int, docs long")
              .groupBy("stem").agg(F.sum(F.when(F.col("toxic") == 1, F.col("docs")).otherwise(0)).alias("bad"),
                                   F.sum(F.when(F.col("toxic") == 0, F.col("docs")).otherwise(0)).alias("good")))
    odds = F.log((F.col("bad") + 0.5) / (docs[1] + 1)) - F.log((F.col("good") + 0.5) / (docs[0] + 1))
    rows = (counts.withColumn("weight", odds)
            .where((F.col("bad") >= _MIN_DOCS) & (F.col("weight") >= _MIN_LOG_ODDS)).collect())
    chosen: dict[str, tuple[float, float]] = {}
    for row in sorted(rows, key=lambda r: (len(r["stem"]), r["stem"])):
        bad, good = row["bad"] * stands_for[1], row["good"] * stands_for[0]
        purity = bad / (bad + good)
        shorter = (row["stem"][:n] for n in range(_STEM_LETTERS[0], len(row["stem"])))
        # A longer stem is of use only where it is clearly purer than its beginning.
        if all(purity > chosen[s][1] + 0.02 for s in shorter if s in chosen):
            chosen[row["stem"]] = (row["weight"], purity)
    return {stem: weight for stem, (weight, _) in chosen.items()}


def lexicon_weights(text: Column, weights: dict[str, float],
                    harmless: Sequence[str] = HARMLESS_PHRASES) -> Column:
    """:func:`lexicon_weight` of each text."""
    @F.pandas_udf("double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = build_automaton(weights, harmless)
        for texts in batches:
            yield pd.Series([lexicon_weight(t, automaton) for t in texts], dtype="float64")

    return weigh(text)


def toxicity_scores(docs: DataFrame, labels: DataFrame, docs_per_label: int = 5000,
                    harmless: Sequence[str] = HARMLESS_PHRASES) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``.

    ``score`` is the probability of the label ``toxic``. A fifth of the
    documents is held out; the lexicon and the curve come from about
    ``docs_per_label`` toxic and as many other labelled documents among the
    rest, weighted to the true shares of both labels. Null and empty texts score as texts without insults. If the
    labelled documents are all of one kind, every score is 0.
    """
    held_out = F.coalesce(remainder("doc_id", 5) == 0, F.lit(False))
    labelled = labels.where("toxic in (0, 1)").select("doc_id", "toxic").where(~held_out)
    chosen = balanced_sample(labelled, "toxic", docs_per_label)
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    stands_for = rows_stood_for(labelled, chosen, "toxic")
    weights = learn_lexicon(sample, stands_for)
    if not weights:
        score = F.lit(0.0)
    else:
        points = materialize(sample.select(
            F.col("toxic").cast("double").alias("label"),
            F.when(F.col("toxic") == 1, stands_for[1]).otherwise(stands_for[0]).alias("stands_for"),
            array_to_vector(F.array(lexicon_weights(F.col("text"), weights, harmless))).alias("features")))
        curve = LogisticRegression(regParam=1e-5, weightCol="stands_for").fit(points)
        line = F.lit(curve.intercept) + F.lit(float(curve.coefficients[0])) * F.col("weight")
        score = 1 / (1 + F.exp(-line))
    weighed = docs.select("doc_id", held_out.alias("held_out"),
                          (lexicon_weights(F.col("text"), weights, harmless) if weights else F.lit(0.0))
                          .alias("weight"))
    return (weighed.withColumn("score", score)
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def toxicity_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every stored document."""
    return toxicity_scores(spark.read.parquet(table_path(root, "documents")),
                           spark.read.parquet(table_path(root, "labels")))
