"""Byte-level BPE encoding and decoding by forced-boundary splitting.

If a pair of adjacent bytes appears in no vocabulary token, no merge can ever join them. Texts are split at
all such pairs and at pre-token boundaries. The fragments are short and highly repetitive, so they are
deduplicated per batch and encoded independently, and the results are concatenated.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from paged_events.llm.arrays import RaggedArray, factorize, concat_ranges
from paged_events.llm.pretokens import pretoken_cuts
from paged_events.llm.tasks import Columns, replace_columns

_NO_MERGE = np.iinfo(np.int32).max


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace ``text`` with its token ``ids``, matching the tokenizers library. Does not shuffle.

    No special tokens, truncation or padding are applied. Null or empty text produces an empty list. Each input row
    produces one output row and keeps its other columns, except an existing ``ids`` column. Texts are loaded in full
    regardless of length, and empty input returns no rows.
    """
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
        Vocabulary.load(tokenizer_file)
    )

    def encode_batch(texts: pa.Array) -> Columns:
        return [vocab_broadcast.value.encode(RaggedArray.of_bytes(texts)).to_lists()]

    return replace_columns(docs, ["text"], encode_batch, "ids array<int>")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    Each input row produces one output row and keeps its other columns, except an existing ``text`` column. Lists are
    loaded in full regardless of length, and empty input returns no rows.
    """
    vocab_broadcast = encoded.sparkSession.sparkContext.broadcast(
        Vocabulary.load(tokenizer_file)
    )

    def decode_batch(ids: pa.Array) -> Columns:
        decoded_bytes = vocab_broadcast.value.decode(
            RaggedArray.of_lists(ids)
        ).to_binary()
        return [[text.decode(errors="replace") for text in decoded_bytes.to_pylist()]]

    return replace_columns(encoded, ["ids"], decode_batch, "text string")


class Vocabulary:
    """Lookup tables for a byte-level BPE tokenizer, using about 40 bytes per token."""

    def __init__(
        self,
        token_ids: dict[bytes, int],
        merges: list[tuple[bytes, bytes]],
        special_ids: dict[bytes, int],
    ):
        self.special_ids = special_ids
        id_to_token = {
            token_id: token
            for token, token_id in [*token_ids.items(), *special_ids.items()]
        }
        self._spellings = RaggedArray.of_bytes(
            pa.array(
                [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
            )
        )
        self._byte_ids = np.array(
            [token_ids[bytes([byte])] for byte in range(256)], np.int32
        )

        inside_token = np.diff(self._spellings.rows()) == 0
        self.forces_cut = np.ones(1 << 16, bool)
        self.forces_cut[_byte_pairs(self._spellings.values)[inside_token]] = False

        merge_rules = [
            (token_ids[left], token_ids[right], token_ids[left + right])
            for left, right in merges
        ]
        left_ids, right_ids, self._merged_ids = np.array(merge_rules, np.int32).T
        creation_rank = np.full(len(self._spellings), -1)
        np.maximum.at(creation_rank, self._merged_ids, np.arange(len(merges)))
        if (
            np.maximum(creation_rank[left_ids], creation_rank[right_ids])
            >= np.arange(len(merges))
        ).any():
            raise ValueError("each merge must come after those that make its parts")
        self._pairs, self._pair_ranks = np.unique(
            _id_pairs(left_ids, right_ids), return_index=True
        )
        self._byte_pair_ranks = self._ranks(
            self._byte_ids.repeat(256), np.tile(self._byte_ids, 256)
        )

    @classmethod
    def load(cls, tokenizer_file: str) -> Vocabulary:
        """Load a tokenizers library JSON file. Raises ValueError unless it is plain byte-level BPE."""
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{tokenizer_file} is no plain byte-level BPE tokenizer")
        # The file stores printable bytes as themselves and maps the rest to characters starting at U+0100.
        unprintable = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        codepoint_to_byte = dict(enumerate(unprintable, 0x100))
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        vocab_entries = config["model"]["vocab"].items()
        regular_ids = {
            token: token_id
            for token, token_id in vocab_entries
            if token.encode() not in special_ids
        }
        token_bytes = {
            token: token.translate(codepoint_to_byte).encode("latin-1")
            for token in regular_ids
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        return cls(
            {token_bytes[token]: token_id for token, token_id in regular_ids.items()},
            [(token_bytes[left], token_bytes[right]) for left, right in merges],
            special_ids,
        )

    def pretoken_cuts(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of all boundaries and of the stable ones, treating each special token as one pre-token."""
        starts, stops = self._special_spans(texts).T
        boundaries, stable_boundaries = pretoken_cuts(
            texts.values, np.concatenate([texts.offsets, starts, stops])
        )
        boundaries[concat_ranges(starts + 1, stops - starts - 1)] = False
        return boundaries, stable_boundaries & boundaries

    def encode(
        self, texts: RaggedArray, boundaries: np.ndarray | None = None
    ) -> RaggedArray:
        """Encode each text as token ids. Pass the pre-token ``boundaries`` if they are already computed."""
        boundaries = (
            self.pretoken_cuts(texts)[0] if boundaries is None else boundaries.copy()
        )
        boundaries[1:-1] |= self.forces_cut.take(_byte_pairs(texts.values))
        fragments = RaggedArray(texts.values, np.flatnonzero(boundaries))
        codes, unique_fragments = factorize(fragments.to_binary())
        ids = self._encode_fragments(unique_fragments).take(codes)
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(fragments.offsets, texts.offsets)]
        )

    def decode(self, ids: RaggedArray) -> RaggedArray:
        """Decode each row of token ids to bytes."""
        valid_ids = ids.where((ids.values >= 0) & (ids.values < len(self._spellings)))
        token_bytes = RaggedArray.of_bytes(
            self._spellings.to_binary().take(valid_ids.values)
        )
        return RaggedArray(token_bytes.values, token_bytes.offsets[valid_ids.offsets])

    def _special_spans(self, texts: RaggedArray) -> np.ndarray:
        data = texts.values.tobytes()
        present_tokens = sorted(
            (token for token in self.special_ids if token in data),
            key=len,
            reverse=True,
        )
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        row_bounds = (
            zip(texts.offsets[:-1], texts.offsets[1:], strict=True)
            if present_tokens
            else ()
        )
        spans = [
            match.span()
            for start, stop in row_bounds
            for match in pattern.finditer(data, start, stop)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _encode_fragments(self, unique_fragments: pa.Array) -> RaggedArray:
        fragments = RaggedArray.of_bytes(unique_fragments)
        ids = self._merge(fragments)
        is_special = pc.is_in(
            unique_fragments, pa.array(list(self.special_ids), pa.binary())
        )
        for row in np.flatnonzero(is_special.to_numpy(zero_copy_only=False)):
            ids[row][:] = -1
            ids[row][0] = self.special_ids[fragments[row].tobytes()]
        return ids.where(ids.values >= 0)

    def _merge(self, fragments: RaggedArray) -> RaggedArray:
        """Apply BPE merges and return, for each byte, the id of the token starting there, or -1.

        Each pass applies the lowest-ranked merge in every unfinished fragment. ``ranks`` holds the merge rank
        of each symbol with its right neighbour.
        """
        output_ids = np.full(len(fragments.values), -1, np.int32)
        ids, positions = self._byte_ids.take(fragments.values), np.arange(
            len(output_ids), dtype=np.int32
        )
        is_last = np.zeros(len(output_ids), bool)
        is_last[fragments.offsets[1:] - 1] = True
        ranks = self._byte_pair_ranks.take(
            _byte_pairs(np.append(fragments.values, np.uint8(0)))
        )
        ranks[is_last] = _NO_MERGE
        while len(ids):
            stops = np.flatnonzero(is_last) + 1
            lengths = np.diff(stops, prepend=0)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, stops - lengths), lengths)
            is_active = min_ranks != _NO_MERGE
            finished_idx = np.flatnonzero(~is_active)
            output_ids[positions[finished_idx]] = ids[finished_idx]

            left_idx = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            ids[left_idx], is_last[left_idx] = (
                self._merged_ids[ranks[left_idx]],
                is_last[left_idx + 1],
            )
            ranks[left_idx] = ranks[left_idx - 1] = -1
            is_active[left_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            ids, positions, is_last, ranks = (
                column.take(active_idx) for column in (ids, positions, is_last, ranks)
            )
            ranks[is_last] = _NO_MERGE
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._ranks(ids[stale_idx], ids[stale_idx + 1])
        return RaggedArray(output_ids, fragments.offsets)

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pairs = _id_pairs(left_ids, right_ids)
        pair_idx = np.searchsorted(self._pairs[:-1], pairs)
        return np.where(
            self._pairs[pair_idx] == pairs, self._pair_ranks[pair_idx], _NO_MERGE
        ).astype(np.int32)


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _id_pairs(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return left_ids.astype(np.int64) << 32 | right_ids


def _drop_overlapping_pairs(left_idx: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of identical symbols, starting from the left."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(left_idx, prepend=-2) > 1, left_idx, 0)
    )
    return left_idx[(left_idx - run_start) & 1 == 0]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )
