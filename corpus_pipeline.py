"""Convert raw documents to token ids for training. Part of the ``paged_events.llm`` subpackage.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage reads the full output of the previous stage, and its result is materialized in the shared directory before
the next begins. Losing an executor therefore recomputes at most part of one stage.

Every stage accepts texts of any length and empty input, and passes extra columns through regardless of name. Null text
is treated as empty: it is scored as such, is never a duplicate or contaminated, stays null, and has no token ids. Rows
without ``doc_id`` are in no duplicate group. Rows sharing a ``doc_id`` are one document, kept or dropped together.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from paged_events.llm import bpe, quality, queries
from paged_events.llm.decontamination import OverlapCriteria, drop_contaminated
from paged_events.llm.jaccard_join import drop_near_duplicates
from paged_events.llm.pigeonhole import JaccardSimilarity
from paged_events.llm.pii import replace_personal_data
from paged_events.llm.tasks import ScratchSpace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a model trained on the labelled documents in ``sf_dir``."""
    return quality.filter_by_quality(
        docs, queries.train_quality_model(spark, sf_dir), queries.MIN_QUALITY_SCORE
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, JaccardSimilarity())


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents, which contain at least half of a benchmark item from ``sf_dir``."""
    return drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark"), OverlapCriteria()
    )


def use_surrogates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with surrogate values, and update ``n_chars`` to match."""
    packed_df = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("given")
    )
    masked_df = replace_personal_data(packed_df, queries.surrogate_key(spark))
    n_chars = when(size("surrogates") > 0, length("text")).otherwise(
        col("given.n_chars")
    )
    updated_cols = {"text": col("text"), "n_chars": n_chars}
    return masked_df.select(
        *(
            updated_cols.get(name, col("given")[name]).alias(name)
            for name in docs.columns
        )
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids`` and ``n_tokens``, overwriting any columns with those names."""
    encoded_df = bpe.encode(docs, queries.tokenizer_file(queries.BYTE_TOKENIZER))
    return encoded_df.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", use_surrogates),
    ("bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only the final stage's table remains in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *filters, (_, last_stage) = STAGES
    with ScratchSpace() as scratch:
        for _, stage in filters:
            with scratch.pop_all():
                docs = scratch.table(stage(spark, docs, sf_dir))
        return scratch.result(last_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus_pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(session, arguments.tables).write.parquet(arguments.output)
