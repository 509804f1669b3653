"""Queries that run each corpus operator on a folder of tables with production parameters.

Tokenizer files are read from the folder set in the ``TOKENIZER_DIR`` environment variable.
"""

import logging
import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from paged_events.llm import bpe, quality
from paged_events.llm.chat import conversation_digests, format_conversations
from paged_events.llm.chat_grammar import ChatTemplate
from paged_events.llm.decontamination import OverlapCriteria, flag_contaminated
from paged_events.llm.jaccard_join import similarity_groups
from paged_events.llm.library_tokens import make_library_tokenizer
from paged_events.llm.neighbours import nearest_neighbours
from paged_events.llm.pigeonhole import JaccardSimilarity
from paged_events.llm.pii import replace_personal_data
from paged_events.llm.repeats import remove_repeats
from paged_events.llm.token_counts import apply_edits, count_tokens
from paged_events.llm.token_files import read_token_files, write_token_files
from paged_events.storage.scratch import new_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
MIN_QUALITY_SCORE = 0.7
SURROGATE_KEY_SETTING = "spark.paged_events.surrogateSecret"

_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization secret, or a non-secret default that makes trial runs reproducible."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        _log.warning(
            "%s is not set, so anyone can test guesses against the surrogates",
            SURROGATE_KEY_SETTING,
        )
    return (key or "public key for trial runs").encode()


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, and return its token count and digests of its ids and decoded text."""
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER)
    encoded = bpe.encode(_read_texts(spark, folder), tokenizer_path).withColumns(
        {
            "n_tokens": size("ids").cast("bigint"),
            "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), ","), 256),
        }
    )
    decoded = bpe.decode(encoded, tokenizer_path)
    return decoded.select(
        "doc_id", "n_tokens", "ids_sha256", sha2("text", 256).alias("decoded_sha256")
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to compressed token files, then read back each one's offset, token count and checksum."""
    output_folder = new_scratch_folder(spark, "token-files")
    tokenize = make_library_tokenizer(
        spark, tokenizer_file(WORD_TOKENIZER), word_by_word=True
    )
    write_token_files(
        _read_texts(spark, folder), output_folder, tokenize, END_OF_DOCUMENT_ID
    )
    n_tokens = size("ids").cast("bigint").alias("n_tokens")
    return read_token_files(spark, output_folder).select(
        "doc_id", "start", n_tokens, "ids_crc32"
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format all conversations, then parse the formatted text and return each one's counts and digests."""
    return conversation_digests(
        format_conversations(turns, ChatTemplate()), ChatTemplate()
    )


def train_quality_model(spark: SparkSession, folder: str) -> quality.RuleEnsemble:
    """Train the quality model on the labels outside the holdout set."""
    labels = read_table(spark, folder, "labels")
    return quality.train(
        _read_texts(spark, folder), labels.where(~quality.is_held_out(col("doc_id")))
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    return quality.score(
        _read_texts(spark, folder), train_quality_model(spark, folder)
    ).select(
        "doc_id",
        quality.is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def token_counts_after_edits(docs: DataFrame) -> DataFrame:
    """Return each document's token count before and after its ``edits``, and the number of re-encoded characters."""
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER)
    with_counts = count_tokens(docs.select("doc_id", "text", "edits"), tokenizer_path)
    edited = apply_edits(
        with_counts.withColumns({"before": col("n_tokens"), "applied": col("edits")}),
        tokenizer_path,
    )
    return edited.select(
        "doc_id",
        col("before").alias("n_tokens"),
        col("applied").alias("edits"),
        col("n_tokens").alias("n_tokens_edited"),
        length("text").cast("bigint").alias("n_chars_edited"),
        "reencoded_chars",
    )


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII and credentials replaced by surrogates, along with their spans."""
    pseudonymized = replace_personal_data(
        _read_texts(spark, folder), surrogate_key(spark)
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        size("surrogates").cast("bigint").alias("n_replaced"),
        "surrogates",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.9 on three-word shingles."""
    return similarity_groups(
        _read_texts(spark, folder),
        JaccardSimilarity(shingle_words=3, threshold=Fraction(9, 10)),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and return per-document deduplication statistics."""
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return remove_repeats(_read_texts(spark, folder), match_bytes=50).select(
        "doc_id",
        (octet_length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten nearest neighbours in the full table for each vector whose id is a multiple of 100."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        vectors, vectors.where(col("vec_id") % 100 == 0), neighbours=10
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains at least half of a benchmark item, in any order."""
    return flag_contaminated(
        _read_texts(spark, folder),
        read_table(spark, folder, "benchmark"),
        OverlapCriteria(),
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
