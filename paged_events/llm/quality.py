"""Score document quality with a sparse rule ensemble over text statistics."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64

from paged_events.llm.rule_ensemble import RuleEnsemble
from paged_events.llm.tasks import Columns, ScratchSpace, join_results, replace_columns
from paged_events.llm.text_statistics import STATISTICS, compute_text_statistics

_STATISTICS_SCHEMA = f"struct<{', '.join(f'{name}: double' for name in STATISTICS)}>"


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set used for evaluation. Null ids are never held out."""
    return (crc32(doc_id.cast("string")) % 4).eqNullSafe(2)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 30_000) -> RuleEnsemble:
    """Train a model to predict ``labels.quality`` from text alone.

    Only the ``max_rows`` labels with the smallest id hashes are used, and only their documents' statistics are
    collected to the driver. Labels with a null id, a null value or no matching document are ignored. Rows are
    deduplicated.
    """
    valid_labels = (
        labels.select("doc_id", col("quality").cast("int")).dropna().distinct()
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    with ScratchSpace() as scratch:
        sample = scratch.table(
            matched_labels.orderBy(xxhash64("doc_id"), "doc_id", "quality").limit(
                max_rows
            )
        )
        labelled_docs = join_results(docs.select("doc_id", "text"), sample, "inner")
        with_statistics = replace_columns(
            labelled_docs,
            ["text"],
            lambda text: [compute_text_statistics(text)],
            f"statistics {_STATISTICS_SCHEMA}",
        )
        deduplicated = with_statistics.groupBy("doc_id", "quality").agg(
            F.min("statistics").alias("statistics")
        )
        table = deduplicated.select("doc_id", "quality", "statistics.*").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    return RuleEnsemble.fit(
        {name: table[name].to_numpy() for name in STATISTICS},
        table["quality"].to_numpy(),
    )


def score(docs: DataFrame, model: RuleEnsemble, output_col: str = "score") -> DataFrame:
    """Add each document's probability of being high quality as ``output_col``, without a shuffle.

    Null text is scored as an empty string. Other columns are preserved, but an existing ``output_col`` is overwritten.
    Texts are processed in full regardless of length, and empty input produces an empty result.
    """

    def add_statistics(text: pa.Array) -> Columns:
        return [text, compute_text_statistics(text)]

    with_statistics = replace_columns(
        docs,
        ["text"],
        add_statistics,
        f"text string, `{output_col}` {_STATISTICS_SCHEMA}",
    )
    return with_statistics.withColumn(
        output_col, model.probability(col(f"`{output_col}`"))
    )


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float
) -> DataFrame:
    """Return the documents that score at least ``min_score``, preserving all input columns."""
    score_col = "score" + "_" * max(map(len, docs.columns))
    return (
        score(docs, model, score_col)
        .where(col(score_col) >= min_score)
        .select(*(f"`{column}`" for column in docs.columns))
    )
