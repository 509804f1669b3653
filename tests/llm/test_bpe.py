import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paged_events.llm import bpe, queries
from paged_events.llm.arrays import RaggedArray
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

TEXT_FRAGMENTS = [*" \n\t'strevmld1!é漢", "  ", " ", " ", "<|endoftext|>", "the", "aa"]


@pytest.fixture(scope="module")
def vocabulary(byte_file):
    return bpe.Vocabulary.load(byte_file)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_encode_matches_reference_tokenizer(vocabulary, byte_tokenizer, texts):
    ids = vocabulary.encode(RaggedArray.of_bytes(pa.array(texts, pa.string())))
    assert ids.to_lists().to_pylist() == [
        byte_tokenizer.encode(text).ids for text in texts
    ]


def test_only_byte_pairs_absent_from_all_tokens_force_a_split(vocabulary):
    assert vocabulary.forces_cut[int.from_bytes(b"qz")]
    assert not vocabulary.forces_cut[int.from_bytes(b"th")]


def test_edge_case_rows_round_trip_and_preserve_other_columns(
    spark, byte_file, byte_tokenizer
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "a")]
    encoded_df = bpe.encode(make_documents_df(spark, rows, "ids", "other"), byte_file)
    assert encoded_df.collect() == [
        (doc_id, "mine", byte_tokenizer.encode(text or "").ids) for doc_id, text in rows
    ]
    assert bpe.decode(encoded_df, byte_file).collect() == [
        (doc_id, "mine", text or "") for doc_id, text in rows
    ]


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(
    spark, byte_file, byte_tokenizer
):
    partial_char_ids = byte_tokenizer.encode("漢").ids[:1]
    rows = [(None,), ([64, None, -3, 999_999, 65],), ([*partial_char_ids, 64],)]
    decoded_df = bpe.decode(spark.createDataFrame(rows, "ids array<int>"), byte_file)
    assert [row.text for row in decoded_df.collect()] == ["", "ab", "�a"]


def test_empty_input_returns_no_rows(spark, byte_file):
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), byte_file), byte_file
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer(word_file):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(word_file)


def test_query_returns_digests_for_every_sample_document(
    spark, sample_folder, sample_texts, byte_tokenizer
):
    def compute_digests(text):
        ids = byte_tokenizer.encode(text).ids
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )

    result = queries.bpe_round_trip(spark, sample_folder).collect()
    assert sorted(result) == sorted(
        (doc_id, *compute_digests(text or "")) for doc_id, text in sample_texts.items()
    )
