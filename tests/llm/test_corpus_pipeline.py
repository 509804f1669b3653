import pytest
from pyspark.sql.functions import length, min_by

import corpus_pipeline
from paged_events.llm import queries
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df


def test_pipeline_applies_every_stage(spark, sample_folder, tmp_path, byte_tokenizer):
    table_names = ("documents", "labels", "benchmark")
    docs_df, labels_df, benchmark_df = (
        queries.read_table(spark, sample_folder, name) for name in table_names
    )
    prose_df = docs_df.where("n_chars BETWEEN 1500 AND 3000 AND text NOT RLIKE '[0-9]'")
    high_quality_df = prose_df.join(labels_df.where("quality = 1"), "doc_id")
    # Generate synthetic prose by reversing the word order of sample documents in different languages.
    first_per_lang = (
        high_quality_df.dropna()
        .groupBy("lang")
        .agg(min_by("text", "doc_id"))
        .orderBy("lang")
        .collect()
    )
    clean, contaminated, with_pii = (
        " ".join(text.split(" ")[::-1]) for _, text in first_per_lang[:3]
    )
    injected_texts = {
        -7: clean,
        -6: clean,
        -5: f"{clean} Extra.",
        -4: "$$$ ".join(contaminated.split(" ")),
        -3: f"{contaminated} {benchmark_df.dropna().first().text}",
        -2: f"{with_pii} made.up@mail.example.com",
    }
    injected_df = make_documents_df(spark, injected_texts.items()).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    tables = {
        "documents": docs_df.unionByName(injected_df, allowMissingColumns=True),
        "labels": labels_df,
        "benchmark": benchmark_df,
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    rows = {
        row.doc_id: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert rows.keys() & injected_texts.keys() == {-7, -2}
    assert len(rows) > docs_df.count() / 2
    assert byte_tokenizer.decode(rows[-7].ids) == clean
    anonymized = byte_tokenizer.decode(rows[-2].ids)
    assert (
        anonymized.startswith(with_pii)
        and "made.up" not in anonymized
        and len(anonymized) == rows[-2].n_chars
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_folder, name, stage
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (5, EDGE_CASE_TEXTS[5])]
    docs_df = make_documents_df(
        spark, rows, "score", "surrogates", "given", "component_id", "a.b"
    )
    result_df = stage(spark, docs_df, sample_folder)
    assert result_df.columns == docs_df.columns or name == "bpe"
    output_rows = result_df.collect()
    assert len(output_rows) == len(rows) or name == "quality"
    assert all(
        row.score == row.surrogates == row.given == "mine" for row in output_rows
    )
    assert stage(spark, docs_df.limit(0), sample_folder).collect() == []
