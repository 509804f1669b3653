"""Batch tokenization with any tokenizer from the Hugging Face tokenizers library."""

import string
from collections.abc import Callable
from functools import lru_cache
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from paged_events.llm.arrays import (
    LOW_BYTE_MASKS,
    RaggedArray,
    factorize,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
)

_WORDS_PER_CALL = 256
_LETTER, _STOP = 1, 2
_BYTE_CLASSES = bytes(
    _LETTER * (chr(code) in string.ascii_letters) + _STOP * (chr(code) in ".,;:!?")
    for code in range(256)
)
_TO_SPACES = bytes.maketrans(b"\t\n\r", b"   ")
_PROBE_TEXT = " It's one.  Two,\nthree?!\t42nd x:y Été;\r\n"


def make_library_tokenizer(
    spark: SparkSession, tokenizer_file: str, word_by_word: bool = False
) -> Callable[[pa.Array], RaggedArray]:
    """Return a function that tokenizes texts on executors, without special tokens, truncation or padding.

    ``word_by_word`` is many times faster because each worker caches token ids per word. It requires a tokenizer
    that drops whitespace and splits letters from punctuation; ValueError is raised if a check on a probe text fails.
    Null and empty texts produce no token ids.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    if word_by_word:
        probe_encoder = _Encoder(definition)
        probe_texts = pa.array([_PROBE_TEXT])
        if probe_encoder.by_word(probe_texts) != probe_encoder.whole(probe_texts):
            raise ValueError(f"{tokenizer_file} doesn't encode each word by itself")
    broadcast_definition = spark.sparkContext.broadcast(definition)

    def tokenize(texts: pa.Array) -> RaggedArray:
        encoder = _get_worker_encoder(broadcast_definition.value)
        return RaggedArray.of_lists(
            encoder.by_word(texts) if word_by_word else encoder.whole(texts)
        )

    return tokenize


class _Encoder:
    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = _WordCache()

    def whole(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def by_word(self, column: pa.Array) -> pa.Array:
        texts = RaggedArray.of_bytes(column)
        normalized = texts.values.tobytes().translate(_TO_SPACES)
        data = np.frombuffer(normalized, np.uint8)
        classes = np.frombuffer(normalized.translate(_BYTE_CLASSES), np.uint8)
        is_boundary = np.append(data == ord(" "), True)
        is_boundary[1:-1] |= (classes[:-1] == _LETTER) & (classes[1:] == _STOP)
        is_boundary[texts.offsets] = True
        words = RaggedArray(data, np.flatnonzero(is_boundary))
        codes, unique_words = factorize(words.to_binary())
        id_bytes = RaggedArray.of_bytes(self._ids_of(unique_words).take(codes))
        byte_offsets = id_bytes.offsets[np.searchsorted(words.offsets, texts.offsets)]
        return RaggedArray(id_bytes.values.view(np.int32), byte_offsets // 4).to_lists()

    def _ids_of(self, unique_words: pa.Array) -> pa.Array:
        """Return each word's int32 token ids as binary, which Arrow copies faster than lists."""
        keys = _WordCache.keys(RaggedArray.of_bytes(unique_words))
        is_hit, cached_ids = self._cache.get(keys)
        misses = pc.ascii_ltrim(
            unique_words.filter(~is_hit).view(pa.string()), " "
        ).view(pa.binary())
        new_ids = self._encode_words(
            [
                word.decode(errors="replace")
                for word in misses.to_numpy(zero_copy_only=False)
            ]
        )
        self._cache.put(keys[~is_hit], new_ids)
        values = np.append(cached_ids.values, new_ids.values)
        lengths = np.append(cached_ids.lengths, new_ids.lengths)
        all_ids = RaggedArray.of_lengths(values.view(np.uint8), 4 * lengths).to_binary()
        return all_ids.take(
            np.where(is_hit, is_hit.cumsum(), len(cached_ids) + (~is_hit).cumsum()) - 1
        )

    def _encode_words(self, words: list[str]) -> RaggedArray:
        word_starts = lengths_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
        ids, token_starts = [], [word_starts[:0]]
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            text = " ".join(words[batch_start : batch_start + _WORDS_PER_CALL])
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids += encoding.ids
            token_starts.append(
                np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
                + word_starts[batch_start]
            )
        return RaggedArray(
            np.array(ids, np.int32),
            np.searchsorted(np.concatenate(token_starts), word_starts),
        )


class _WordCache:
    """A 128 MB direct-mapped cache from words to token ids.

    Eviction is second-chance: an entry is replaced unless it has had a hit since the last attempt to evict it.
    Slots store the full word, so hash collisions cannot cause false hits. Entries too large for a slot aren't cached.
    """

    _SLOTS, _WORD_BYTES, _IDS = 1 << 21, 23, 9
    _SLOT = np.dtype(
        [("key", np.uint64, 3), ("count", np.int32), ("ids", np.int32, _IDS)]
    )

    def __init__(self):
        self._slots, self._is_in_use = np.zeros(self._SLOTS, self._SLOT), np.zeros(
            self._SLOTS, bool
        )

    @classmethod
    def keys(cls, words: RaggedArray) -> np.ndarray:
        """Build a fixed-width cache key per word: its zero-padded bytes, with its length in the last byte."""
        chunk_offsets = np.arange(0, cls._WORD_BYTES, 8)
        lengths = np.minimum(words.lengths, cls._WORD_BYTES + 1)
        keys = sliding_uint64(words.values)[
            np.minimum(words.offsets[:-1, None] + chunk_offsets, len(words.values))
        ]
        keys &= LOW_BYTE_MASKS[np.clip(lengths[:, None] - chunk_offsets, 0, 8)]
        keys.view(np.uint8)[:, -1] = lengths
        return keys

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, RaggedArray]:
        """Return a mask of cache hits and the token ids for those hits."""
        slot_indices = self._places(keys)
        slots = self._slots.take(slot_indices)
        is_hit = np.logical_and.reduce(
            [
                stored == requested
                for stored, requested in zip(slots["key"].T, keys.T, strict=True)
            ]
        )
        self._is_in_use[slot_indices[is_hit]] = True
        ids = slots["ids"][np.arange(self._IDS) < (slots["count"] * is_hit)[:, None]]
        return is_hit, RaggedArray.of_lengths(ids, slots["count"][is_hit])

    def put(self, keys: np.ndarray, ids: RaggedArray) -> None:
        cacheable = np.flatnonzero(
            (keys.view(np.uint8)[:, -1] <= self._WORD_BYTES)
            & (ids.lengths <= self._IDS)
        )
        slots = np.zeros(len(cacheable), self._SLOT)
        slots["key"], slots["count"] = keys[cacheable], ids.lengths[cacheable]
        slots["ids"][np.arange(self._IDS) < slots["count"][:, None]] = ids.take(
            cacheable
        ).values
        slot_indices = self._places(slots["key"])
        is_evictable = ~self._is_in_use[slot_indices]
        self._slots.put(slot_indices[is_evictable], slots.compress(is_evictable))
        self._is_in_use[slot_indices] = False

    def _places(self, keys: np.ndarray) -> np.ndarray:
        return (
            mix64(mix64(keys[:, 0] + keys[:, 2]) + keys[:, 1]).view(np.int64)
            & self._SLOTS - 1
        )


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)
