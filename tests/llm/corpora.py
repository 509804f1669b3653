"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n \n",
    "a",
    "It's 'tis I'll've ''s 'S don't' 're",
    "two  spaces   three\n\nlines \n x y　 z ",
    "<|endoftext|> x <|endoftext|><|endoftext|>  <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "Ünïcödé é ΟΔΟΣ İstanbul 漢字かな 🙂👩‍👩‍👧 ½ ٣ \x00\x1c\x85�",
    "1234567890 3.14 !!!???... aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
    "x" * 50_001,
    "long text. " * 30_000,
]


def make_documents_df(spark: SparkSession, rows, *extra_columns: str) -> DataFrame:
    """Build a (``doc_id``, ``text``) DataFrame, with extra columns to test for name collisions in operators."""
    df = spark.createDataFrame(list(rows), "doc_id bigint, text string")
    return df.select("*", *(lit("mine").alias(name) for name in extra_columns))


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = random_words(
            rng, rng.randrange(2)
        )
    return words
