import random

from pyspark.sql.functions import expr

from paged_events.llm.token_counts import SumTree, apply_edits, count_tokens
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

EDITED_DOCS_SCHEMA = "doc_id bigint, text string, edits array<struct<start: int, stop: int, replacement: string>>"
TEXT_FRAGMENTS = [
    *"  \n'strevmld1!é漢🙂",
    "the",
    " word",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


def test_sum_tree_finds_positions_and_updates_sums():
    tree = SumTree.over([3, 4, 5])
    assert tree.nodes == [0, 12, 7, 5, 3, 4, 5, 0]
    assert [tree.find(position) for position in (2, 3, 11)] == [
        (0, 0, 3),
        (1, 3, 7),
        (2, 7, 12),
    ]
    assert tree.replaced(range(2), [9]).nodes == [0, 14, 9, 5, 9, 0, 5, 0]
    assert tree.replaced(range(1), [1, 2]).nodes == [0, 8, 3, 5, 1, 2, 5, 0]


def test_incremental_counts_match_full_recount_after_random_edits(
    spark, byte_file, byte_tokenizer
):
    rng, rows, expected = random.Random(0), [], []
    for doc_id in range(400):
        text = original_text = "".join(
            rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 3, 40, 400]))
        )
        edits = []
        for _ in range(rng.randrange(30)):
            start = rng.randint(0, len(text))
            stop = start + rng.choice([0, 1, 2, 7, 90])
            replacement = "".join(
                rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 2, 70]))
            )
            edits.append((start, stop, replacement))
            text = text[:start] + replacement + text[stop:]
        rows.append((doc_id, original_text, edits))
        expected.append((doc_id, text, len(byte_tokenizer.encode(text).ids)))
    edited_df = apply_edits(
        count_tokens(spark.createDataFrame(rows, EDITED_DOCS_SCHEMA), byte_file),
        byte_file,
    )
    assert edited_df.select("doc_id", "text", "n_tokens").collect() == expected


def test_persisted_trees_support_repeated_edits_without_full_reencoding(
    spark, tmp_path, byte_file
):
    count_tokens(
        make_documents_df(spark, [(1, " word" * 100_000)]), byte_file
    ).write.parquet(str(tmp_path / "counted"))
    edits_col = expr(
        "array(struct(250000 AS start, 250000 AS stop, ' more' AS replacement))"
    )
    edited_df = apply_edits(
        spark.read.parquet(str(tmp_path / "counted")).withColumn("edits", edits_col),
        byte_file,
    )
    result_row = apply_edits(
        edited_df.withColumn("edits", edits_col), byte_file
    ).first()
    assert result_row.n_tokens == 100_002
    assert result_row.reencoded_chars < 300


def test_counts_tokens_in_edge_case_texts(spark, byte_file, byte_tokenizer):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "again"), (None, "again")]
    counts_df = count_tokens(
        make_documents_df(spark, rows, "n_tokens", "char_tree"), byte_file
    ).select("doc_id", "n_tokens")
    assert counts_df.collect() == [
        (doc_id, len(byte_tokenizer.encode(text or "").ids)) for doc_id, text in rows
    ]


def test_null_and_out_of_range_edits(spark, byte_file):
    edge_case_edits = [
        None,
        (None, 1, "x"),
        (-5, None, "go "),
        (99, 3, " on"),
        (3, 7, None),
    ]
    rows = [
        (1, "one two", None),
        (2, None, [(4, 9, "new")]),
        (3, "one two", edge_case_edits),
    ]
    edited_df = apply_edits(
        count_tokens(spark.createDataFrame(rows, EDITED_DOCS_SCHEMA), byte_file),
        byte_file,
    )
    assert edited_df.select("text", "n_tokens").collect() == [
        ("one two", 2),
        ("new", 1),
        ("go two on", 3),
    ]


def test_empty_input_returns_no_rows(spark, byte_file):
    assert (
        apply_edits(
            count_tokens(spark.createDataFrame([], EDITED_DOCS_SCHEMA), byte_file),
            byte_file,
        ).collect()
        == []
    )
