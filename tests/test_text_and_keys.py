import random

from pyspark.sql import functions as F

from tests.conftest import rows_of
from wayfare.functions.text import clean_white_space, normalize_name
from wayfare.operators.keys import dense_ids

ALPHABET = list("abcXYZéÉüÜñ ßİı") + [" ", "  ", "\t", "\r", "\n", "-", "'"]


def _random_names(n, seed=3):
    rng = random.Random(seed)
    return [("".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))),) for _ in range(n)]


def test_normalising_and_cleaning_are_idempotent(spark):
    # Random strings made up for the test.
    df = spark.createDataFrame(_random_names(500) + [(None,)], "s string")
    once = df.select(normalize_name("s").alias("n"), clean_white_space("s").alias("c"))
    twice = once.select(normalize_name("n").alias("n"), clean_white_space("c").alias("c"))
    assert rows_of(once) == rows_of(twice)
    lower = df.select(normalize_name(F.lower("s")).alias("n"))
    upper = df.select(normalize_name(F.upper("s")).alias("n"))
    assert rows_of(lower) == rows_of(upper)
    for (c,) in df.select(clean_white_space("s")).collect():
        assert c is None or (c == c.strip(" \t\r\n") and "  " not in c and "\t" not in c)


def test_dense_ids_on_empty_and_single_row_input(spark):
    empty = spark.createDataFrame([], "k long")
    assert dense_ids(empty, ["k"], 10).count() == 0
    one = spark.createDataFrame([(5,)], "k long")
    assert rows_of(dense_ids(one, ["k"], 10)) == [(5, 11)]
    many = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    got = sorted((r["k"], r["id"]) for r in dense_ids(many, ["k"], 0, partitions=7).collect())
    assert [i for _, i in got] == list(range(1, 1001))
