"""From raw documents to a clean, mixed training corpus, in five stages.

``run(spark, root)`` reads ``documents`` under ``root`` and applies the stages
in order. Each stage works on the rows that the one before it kept, and its
result is written to the shared folder before the next begins, so a failure
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm import boilerplate, decontamination, languages, mixing, near_texts
from wayfare.session import run_dir
from wayfare.sources.tables import table_path, write_and_read


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return languages.with_known_language(docs, languages.default_vocabulary())


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out lines that many sources share, and documents that held nothing else."""
    cleaned = boilerplate.remove_shared_lines(docs)
    left = cleaned.where((F.col("n_removed_lines") == 0) | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        chars = F.when(F.col("n_removed_lines") == 0, F.col("n_chars")).otherwise(F.length("text"))
        left = left.withColumn("n_chars", chars.cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_texts.first_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    benchmark = spark.read.parquet(table_path(root, "benchmark"))
    return decontamination.remove_contaminated(docs, benchmark)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every document its place in the mix of sources."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language", keep_known_languages),
    ("shared lines", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("mix", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored documents."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(root, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_read(spark, stage(spark, docs, root), f"{folder}/{number}")
    return docs
