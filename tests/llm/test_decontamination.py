import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from paged_events.llm import queries
from paged_events.llm.decontamination import (
    OverlapCriteria,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from paged_events.llm.string_tiling import greedy_tiles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def naive_greedy_string_tiling(
    pattern: list, text: list, min_length: int
) -> list[tuple[int, int, int]]:
    """Repeatedly tile the longest match (leftmost on ties) until no match of at least ``min_length`` remains."""
    pattern, text, tiles = [*pattern, None], [*text, None], []

    def match_length(pattern_pos, text_pos):
        return next(
            offset
            for offset, token in enumerate(pattern[pattern_pos:])
            if token is None or token != text[text_pos + offset]
        )

    while True:
        candidates = (
            (pattern_pos, text_pos)
            for pattern_pos in range(len(pattern))
            for text_pos in range(len(text))
        )
        pattern_pos, text_pos = max(
            candidates, key=lambda candidate: match_length(*candidate)
        )
        length = match_length(pattern_pos, text_pos)
        if length < min_length:
            return tiles
        pattern[pattern_pos : pattern_pos + length] = text[
            text_pos : text_pos + length
        ] = [None] * length
        tiles.append((pattern_pos, text_pos, length))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 1), max_size=30),
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 3),
)
def test_greedy_tiles_matches_naive_implementation(pattern, text, min_length):
    assert greedy_tiles(pattern, text, min_length) == naive_greedy_string_tiling(
        pattern, text, min_length
    )


def test_find_leaks_matches_brute_force_across_multiple_blocks(spark):
    rng = random.Random(0)
    items = [random_words(rng, rng.randrange(2, 30), 6) for _ in range(8)]
    texts = []
    for _ in range(60):
        words = apply_random_edits(rng, rng.choice(items), rng.randrange(6))
        split_index = rng.randrange(15)
        texts.append(
            words[split_index:] + random_words(rng, 10, 6) + words[:split_index]
        )
    expected = [
        (doc_id, item_id, covered / len(item), tiles)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (
            covered := sum(
                length for *_, length in naive_greedy_string_tiling(item, text, 4)
            )
        )
        >= len(item) / 2
        for tiles in [naive_greedy_string_tiling(item, text, 4)]
    ]
    benchmark_df = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEMS_SCHEMA
    )
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(map(" ".join, texts))),
        benchmark_df,
        OverlapCriteria(),
        block_bytes=150,
    )
    assert 20 < len(expected) and sorted(leaks_df.collect()) == expected


def test_detects_leaks_despite_reordering_case_and_punctuation_without_flagging_edge_cases(
    spark,
):
    # Synthetic benchmark item.
    item = "Élan runs four laps. Then she rests awhile."
    benchmark_df = spark.createDataFrame(
        [(7, item), (5, item), (5, item), (8, None), (9, "a"), (None, "")], ITEMS_SCHEMA
    )
    contaminated = [
        (20, "THEN she “rests” awhile — so: élan, runs four\nlaps"),
        (21, "élan runs four laps"),
        (None, item),
    ]
    clean = [*enumerate(EDGE_CASE_TEXTS), (22, "élan runs four, but she rests awhile")]
    docs_df = make_documents_df(
        spark, [*clean, *contaminated, contaminated[1]], "coverage", "item_id"
    )
    flagged = (
        flag_contaminated(docs_df, benchmark_df, OverlapCriteria())
        .orderBy("contaminated", "doc_id")
        .collect()
    )
    assert flagged[: len(clean)] == [
        (doc_id, False, 0, None, None) for doc_id, _ in clean
    ]
    assert flagged[len(clean) :] == [
        (None, True, 2, 5, 1.0),
        (20, True, 2, 5, 1.0),
        *[(21, True, 2, 5, 0.5)] * 2,
    ]
    assert sorted(
        drop_contaminated(docs_df, benchmark_df, OverlapCriteria()).collect()
    ) == [(*row, "mine", "mine") for row in clean]


def test_empty_tables(spark):
    empty_benchmark_df = spark.createDataFrame([], ITEMS_SCHEMA)
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "a b c d e")]),
            empty_benchmark_df,
            OverlapCriteria(),
        ).count()
        == 1
    )
    assert (
        flag_contaminated(
            make_documents_df(spark, []), empty_benchmark_df, OverlapCriteria()
        ).collect()
        == []
    )


def test_query_flags_sample_documents_that_overlap_benchmark(
    spark, sample_folder, sample_texts
):
    def extract_8grams(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[start : start + 8]) for start in range(len(words) - 7)}

    benchmark_ngrams = [
        extract_8grams(row.text)
        for row in queries.read_table(spark, sample_folder, "benchmark").collect()
    ]
    rows = queries.benchmark_contamination(spark, sample_folder).collect()
    assert len(rows) == len(sample_texts) and any(row.contaminated for row in rows)
    for row in rows:
        doc_ngrams = extract_8grams(sample_texts[row.doc_id])
        max_overlap = max(
            len(item_ngrams & doc_ngrams) / len(item_ngrams)
            for item_ngrams in benchmark_ngrams
            if item_ngrams
        )
        assert (
            row.contaminated
            if max_overlap >= 0.5
            else max_overlap or not row.contaminated
        )
