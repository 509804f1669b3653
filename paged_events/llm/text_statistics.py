"""Language-independent document statistics for distinguishing prose from low-quality text."""

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from paged_events.llm.arrays import RaggedArray, concat_ranges, runs
from paged_events.llm.words import Words, classify_bytes

STATISTICS = (
    "words",
    "bytes_per_word",
    "words_per_line",
    "letter_share",
    "capital_share",
    "digit_share",
    "symbols_per_word",
    "stops_per_word",
    "exclamations_per_word",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "distinct_line_share",
)

_WORDS_PER_WINDOW = 100
_OTHER, _SMALL, _CAPITAL, _DIGIT, _SYMBOL, _STOP, _EXCLAMATION = range(7)


def compute_text_statistics(column: pa.Array) -> pa.StructArray:
    """Compute the `STATISTICS` for each text as doubles. All values are 0 for null or empty text."""
    texts = RaggedArray.of_bytes(column)
    classes = classify_bytes(texts.values, _classify_character)
    counts = (
        np.bincount(7 * texts.rows() + classes, minlength=7 * len(texts))
        .reshape(-1, 7)
        .T
    )
    letter_bytes = counts[_SMALL] + counts[_CAPITAL]
    words = Words.between_spaces(texts).hashes()
    lines = Words.where(texts, texts.values != ord("\n")).hashes()
    repeats_previous = words.values == np.roll(words.values, 1)
    repeats_previous[words.offsets[:-1][words.lengths > 0]] = False
    distinct_words = _count_distinct_per_window(words)
    top_word_count = _frequencies(words)[1]
    values = [
        words.lengths.astype(float),
        _ratio(texts.lengths, words.lengths),
        _ratio(words.lengths, lines.lengths),
        _ratio(letter_bytes, texts.lengths),
        _ratio(counts[_CAPITAL], letter_bytes),
        _ratio(counts[_DIGIT], texts.lengths),
        *(
            _ratio(counts[char_class], words.lengths)
            for char_class in (_SYMBOL, _STOP, _EXCLAMATION)
        ),
        *(
            _ratio(count, words.lengths)
            for count in (
                distinct_words,
                top_word_count,
                words.totals(repeats_previous),
            )
        ),
        _ratio(_frequencies(lines)[0], lines.lengths),
    ]
    return pa.StructArray.from_arrays(values, STATISTICS)


@cache
def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _SMALL
    if category[0] == "N":
        return _DIGIT
    if character in ".。।":
        return _STOP
    if character in "!?！？":
        return _EXCLAMATION
    return (
        _OTHER
        if character.isspace() or character in ",;:'\"-，、" or category in ("Pi", "Pf")
        else _SYMBOL
    )


def _frequencies(hashes: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct count and the count of its most frequent value."""
    keys = np.sort(
        hashes.rows() << 40 | (hashes.values >> np.uint64(24)).view(np.int64)
    )
    starts, lengths = runs(keys)
    rows = keys[starts] >> 40
    max_counts = np.zeros(len(hashes), np.int64)
    np.maximum.at(max_counts, rows, lengths)
    return np.bincount(rows, minlength=len(hashes)), max_counts


def _count_distinct_per_window(words: RaggedArray) -> np.ndarray:
    """Sum distinct word counts over fixed-size windows, since a whole-text distinct ratio decreases with length."""
    window_counts = -(-words.lengths // _WORDS_PER_WINDOW)
    starts = words.offsets[:-1].repeat(
        window_counts
    ) + _WORDS_PER_WINDOW * concat_ranges(0, window_counts)
    distinct_counts, _ = _frequencies(
        RaggedArray(words.values, np.append(starts, len(words.values)))
    )
    return RaggedArray.of_lengths(distinct_counts, window_counts).totals(
        distinct_counts
    )


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
