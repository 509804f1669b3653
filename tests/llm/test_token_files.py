import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paged_events.llm import queries, range_coder
from paged_events.llm.library_tokens import make_library_tokenizer
from paged_events.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

# Includes characters that Unicode normalization composes, decomposes or reorders.
TEXT_FRAGMENTS = [
    *" \n\0'se.,1\u0130\u0301\u0323\u0344\u0958\u1100\u1161\u2000",
    "<|endoftext|>",
    "x" * 11,
]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**32 - 1)), st.integers(1, 300))
def test_range_coder_round_trips_arbitrary_ids(ids, num_copies):
    assert (
        range_coder.decompress(
            range_coder.compress(np.array(ids * num_copies, np.int64))
        ).tolist()
        == ids * num_copies
    )


def test_ids_predictable_from_second_order_context_compress_well():
    rng = np.random.default_rng(0)
    # Every third ID is determined by the previous two; the others are uniform 4-bit values.
    pairs = rng.integers(0, 16, (100_000, 2))
    ids = np.column_stack([pairs + [0, 16], 32 + pairs.sum(axis=1) % 16]).ravel()
    random_ids = np.column_stack(
        [pairs + [0, 16], rng.integers(32, 48, len(pairs))]
    ).ravel()
    block = range_coder.compress(ids)
    assert (range_coder.decompress(block) == ids).all()
    assert (
        8 * (len(range_coder.compress(random_ids)) - len(block)) / len(pairs)
        > np.log2(48) - 2
    )


@pytest.mark.parametrize("place", [0, 5, 9, 30, -1])
def test_decompress_rejects_corrupt_block(place):
    block = bytearray(range_coder.compress(np.arange(500)))
    block[place] ^= 1  # Flip one bit to simulate corruption.
    with pytest.raises(range_coder.CorruptBlockError):
        range_coder.decompress(bytes(block))


@pytest.mark.parametrize("word_by_word", [False, True])
def test_edge_case_rows_round_trip_in_sorted_order(
    spark, tmp_path, word_file, word_tokenizer, word_by_word
):
    rows = [
        (None, "no id"),
        (-5, "a tie"),
        (-5, "a tie"),
        (-5, "b tie"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    tokenize = make_library_tokenizer(spark, word_file, word_by_word)
    write_token_files(
        make_documents_df(spark, rows[::-1], "ids", "part"),
        str(tmp_path / "out"),
        tokenize,
        2,
        block_ids=20,
    )

    ids_per_doc = [[*word_tokenizer.encode(text or "").ids, 2] for _, text in rows]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc_id, offset, token_ids)
        for (doc_id, _), offset, token_ids in zip(
            rows, offsets, ids_per_doc, strict=False
        )
    ]
    assert (
        read_token_files(spark, str(tmp_path / "out"))
        .orderBy("start")
        .drop("ids_crc32")
        .collect()
        == expected
    )

    files = sorted((tmp_path / "out").glob("*.parquet"))
    blocks = [
        block for file in files for block in pq.read_table(file)["block"].to_pylist()
    ]
    assert np.concatenate(
        [range_coder.decompress(block) for block in blocks]
    ).tolist() == sum(ids_per_doc, [])


def test_empty_input_returns_no_rows(spark, tmp_path, word_file):
    tokenize = make_library_tokenizer(spark, word_file)
    write_token_files(make_documents_df(spark, []), str(tmp_path / "out"), tokenize, 2)
    assert read_token_files(spark, str(tmp_path / "out")).collect() == []


@pytest.fixture(scope="module")
def by_word(spark, word_file):
    return make_library_tokenizer(spark, word_file, word_by_word=True)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(
    by_word, word_tokenizer, texts
):
    assert by_word(pa.array(texts)).to_lists().to_pylist() == [
        word_tokenizer.encode(text).ids for text in texts
    ]


def test_per_word_tokenization_rejects_whitespace_preserving_tokenizer(
    spark, byte_file
):
    with pytest.raises(ValueError, match="each word"):
        make_library_tokenizer(spark, byte_file, word_by_word=True)


def test_round_trip_query_returns_every_sample_document(
    spark, sample_folder, sample_texts, word_tokenizer
):
    expected, offset = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        token_ids = np.array([*word_tokenizer.encode(text or "").ids, 2], "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert (
        sorted(queries.token_file_round_trip(spark, sample_folder).collect())
        == expected
    )
