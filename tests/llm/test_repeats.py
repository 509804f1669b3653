import hashlib
import random
import re
from itertools import compress

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paged_events.llm import queries
from paged_events.llm.arrays import RaggedArray
from paged_events.llm.repeats import remove_repeats
from paged_events.llm.run_length_index import RunLengthIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_words,
)


def brute_force_repeats(
    texts: dict[int, str], window_size: int
) -> list[tuple[int, bytes, list[tuple[int, int]]]]:
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        keep_mask = bytearray(b"\1" * len(data))
        for start, window in enumerate(windows):
            if window in seen:
                keep_mask[start : start + window_size] = bytes(window_size)
        seen.update(windows)
        results.append(
            (
                doc_id,
                bytes(compress(data, keep_mask)),
                [match.span() for match in re.finditer(b"\0+", keep_mask)],
            )
        )
    return results


STRINGS_STRATEGY = st.lists(
    st.tuples(st.text("ab\0", max_size=40).map(str.encode), st.integers(0, 2)),
    min_size=1,
    max_size=6,
)


def as_arrays(strings: list[tuple[bytes, int]]) -> tuple[RaggedArray, np.ndarray]:
    return RaggedArray.of_bytes(pa.array([string for string, _ in strings])), np.array(
        [collection_id for _, collection_id in strings]
    )


@settings(max_examples=300, deadline=None)
@given(STRINGS_STRATEGY, STRINGS_STRATEGY, st.integers(1, 2))
def test_matching_statistics_match_brute_force(strings, patterns, num_copies):
    def longest_match_length(suffix, target_collection_id):
        candidates = [
            string
            for string, collection_id in strings
            if collection_id == target_collection_id
        ]
        return max(
            size
            for size in range(len(suffix) + 1)
            if not size or any(suffix[:size] in candidate for candidate in candidates)
        )

    patterns += [
        (string[2:] + b"c" + string, collection_id) for string, collection_id in strings
    ]
    actual = RunLengthIndex.build(*as_arrays(strings * num_copies)).matching_statistics(
        *as_arrays(patterns)
    )
    expected = [
        [
            longest_match_length(pattern[start:], collection_id)
            for start in range(len(pattern))
        ]
        for pattern, collection_id in patterns
    ]
    assert actual.to_lists().to_pylist() == expected


def test_repetitive_text_has_few_runs():
    text = " ".join(random_words(random.Random(0), 100)).encode()
    assert (
        len(RunLengthIndex.build(*as_arrays([(text, 0)] * 100)).keys) <= len(text) + 1
    )


@pytest.mark.parametrize(("size", "crowd"), [(50, 16384), (50, 4), (9, 40), (1, 4)])
def test_near_duplicates_and_shared_passages_match_brute_force(
    spark, as_if_huge, size, crowd
):
    rng = random.Random(size)
    passage = random_words(rng, 30)
    texts = [random_words(rng, 80, 40) for _ in range(10)]
    for _ in range(300):
        words = apply_random_edits(rng, rng.choice(texts), rng.randrange(6))[:120]
        texts.append(words + passage[rng.randrange(20) :] + ["é漢"] * rng.randrange(40))
    texts_by_id = dict(
        zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts), strict=True)
    )
    result_df = remove_repeats(
        make_documents_df(spark, texts_by_id.items()), size, crowd
    )
    assert sorted(result_df.collect()) == brute_force_repeats(texts_by_id, size)


def test_skewed_minimizer_exceeding_index_capacity_matches_brute_force(spark):
    rng = random.Random(1)
    texts = {
        doc_id: f"{rng.randrange(9999):020}{'-' * 40}{rng.randrange(9999):<20}"
        for doc_id in range(12_000)
    }
    result_df = remove_repeats(make_documents_df(spark, texts.items()), crowd=10**9)
    assert sorted(result_df.collect()) == brute_force_repeats(texts, 50)


def test_handles_edge_case_rows_and_minimum_length_matches(spark):
    min_length_text = "".join(map(chr, range(60, 110)))
    boundary_texts = [
        "y" + "x" * 900,
        min_length_text * 2,
        f"({min_length_text})",
        f"({min_length_text[1:]}!",
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *boundary_texts]))
    expected = brute_force_repeats(texts, 50)
    assert [spans for _, _, spans in expected[-3:]] == [[], [(1, 51)], []]
    docs_df = make_documents_df(
        spark,
        [*texts.items(), (26, texts[26]), (None, min_length_text)],
        "spans",
        "kept",
        "start",
    )
    result_df = remove_repeats(docs_df).orderBy("doc_id")
    assert result_df.columns == ["doc_id", "start", "kept", "spans"]
    assert result_df.drop("start").collect() == [
        (None, min_length_text.encode(), []),
        *sorted([*expected, expected[26]]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_repeated_passages_query_matches_brute_force_on_sample(
    spark, sample_folder, sample_texts
):
    expected = []
    for doc_id, deduplicated, spans in brute_force_repeats(sample_texts, 50):
        num_bytes = len((sample_texts[doc_id] or "").encode())
        expected.append(
            (
                doc_id,
                num_bytes,
                num_bytes - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert sorted(queries.repeated_passages(spark, sample_folder).collect()) == expected
