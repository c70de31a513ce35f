"""Quality scores from a sparse ensemble of rules.

Small decision trees over plain text statistics propose rules: every path
from a root to a node is a conjunction of conditions such as "few distinct
words and many symbols". A logistic regression with a lasso penalty then
weighs the rules and drops most of them. What remains is compiled into one
Spark column expression, so scoring runs without Python and each rule can be
read.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.samples import balanced_sample, remainder, rows_stood_for
from wayfare.session import materialize
from wayfare.sources.tables import table_path

_NODE = re.compile(r"^( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)")

Rule = tuple[tuple[int, str, float], ...]


def text_statistics(text: Column) -> dict[str, Column]:
    """Named statistics of a text. A null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(F.trim(text), r"\s+")
    lines = F.split(text, "\n")
    chars = F.greatest(F.length(text), F.lit(1)).cast("double")
    count = F.size(words).cast("double")
    return {
        "words": count,
        "word_length": chars / count,
        "distinct_words": F.size(F.array_distinct(words)) / count,
        "upper_case": F.regexp_count(text, F.lit(r"\p{Lu}")) / chars,
        "digits": F.regexp_count(text, F.lit(r"\d")) / chars,
        "symbols": F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,;:'\"()-]")) / count,
        "sentence_ends": F.regexp_count(text, F.lit(r"[.!?](\s|$)")) / count,
        "line_words": count / F.size(lines),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines).cast("double"),
    }


def tree_rules(description: str) -> list[Rule]:
    """The conditions on the way to every node of trees in Spark's text form."""
    rules: dict[Rule, None] = {}
    path: list[tuple[int, str, float]] = []
    base = None
    for line in description.splitlines():
        if line.strip().startswith("Tree "):
            path, base = [], None
        elif match := _NODE.match(line):
            indent = len(match[1])
            base = indent if base is None else base
            path[indent - base:] = [(int(match[3]), match[4], float(match[5]))]
            rules[tuple(path)] = None
    return list(rules)


def rule_holds(rule: Rule, statistics: list[Column]) -> Column:
    """Whether all conditions of a rule hold, as a column."""
    conditions = (statistics[i] <= limit if sign == "<=" else statistics[i] > limit
                  for i, sign, limit in rule)
    return reduce(lambda a, b: a & b, conditions)


def fit_rules(points: DataFrame, names: list[str], trees: int = 20, depth: int = 3,
              penalty: float = 0.002) -> tuple[float, list[tuple[Rule, float]]]:
    """The intercept and the weighted rules that tell ``label`` 1 from 0.

    Each point counts ``stands_for`` times.
    """
    columns = [F.col(n) for n in names]
    vectors = points.select("label", "stands_for", array_to_vector(F.array(*columns)).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, weightCol="stands_for",
                                    featureSubsetStrategy="onethird").fit(vectors)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return 0.0, []
    held = F.array(*[rule_holds(r, columns).cast("double") for r in rules])
    matched = materialize(points.select("label", "stands_for", array_to_vector(held).alias("features")))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False,
                               weightCol="stands_for", maxIter=60).fit(matched)
    weights = [(r, float(w)) for r, w in zip(rules, lasso.coefficients) if w]
    return float(lasso.intercept), weights


def quality_scores(docs: DataFrame, labels: DataFrame, sample_docs: int = 10_000) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``.

    ``score`` is the probability of the label ``quality``, and ``predicted``
    is 1 from 0.3 on, so that a document is turned down only on clear
    evidence. A fifth of the documents is held out; the rules are learned from
    about ``sample_docs`` labelled documents of either kind among the rest,
    weighted so that both kinds keep their true shares.
    Null texts score as empty ones. If the labelled documents are all of one
    kind, every score is 1.
    """
    held_out = F.coalesce(remainder("doc_id", 5) == 0, F.lit(False))
    labelled = labels.where("quality in (0, 1)").select("doc_id", "quality").where(~held_out)
    chosen = balanced_sample(labelled, "quality", sample_docs)
    stands_for = F.lit(1.0)
    for value, count in rows_stood_for(labelled, chosen, "quality").items():
        stands_for = F.when(F.col("quality") == value, count).otherwise(stands_for)
    statistics = text_statistics(F.col("text"))
    names = list(statistics)
    points = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                         .select(F.col("quality").cast("double").alias("label"), stands_for.alias("stands_for"),
                                 *[c.alias(n) for n, c in statistics.items()]))
    if points.select("label").distinct().count() < 2:
        score = F.lit(1.0)
    else:
        intercept, rules = fit_rules(points, names)
        total = reduce(lambda a, b: a + b, (F.when(rule_holds(r, [F.col(n) for n in names]), w)
                                            .otherwise(0.0) for r, w in rules), F.lit(intercept))
        score = 1 / (1 + F.exp(-total))
    measured = docs.select("doc_id", held_out.alias("held_out"),
                           *[c.alias(n) for n, c in statistics.items()])
    return (measured.select("doc_id", "held_out", score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def quality_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every stored document."""
    return quality_scores(spark.read.parquet(table_path(root, "documents")),
                          spark.read.parquet(table_path(root, "labels")))
