"""Find the byte-level pre-tokenizer's boundaries in a batch of texts.

A pre-token is a contraction, a run of letters, numbers or other symbols with an optional leading space,
or a run of whitespace. Tokens never cross pre-token boundaries.
"""

from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from paged_events.llm.words import classify_bytes

LETTER, NUMBER, SIGN, SPACE = range(4)

# Suffixes that form a single pre-token with a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@cache
def character_class(character: str) -> int:
    """Classify a character using the tokenizers library, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {LETTER: "a", NUMBER: "1", SIGN: "!"}
    return next(
        (
            kind
            for kind, example in examples.items()
            if len(pre_tokenize(example + character)) == 1
        ),
        SPACE,
    )


def pretoken_cuts(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of pre-token boundaries in ``data``. Texts delimited by ``text_offsets`` are split independently.

    A second mask marks the safe split points: boundaries not preceded by whitespace. Splitting a text at one of
    these doesn't change how either side is pre-tokenized.
    """
    classes = classify_bytes(data, character_class)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    after_space = np.append(False, classes == SPACE) & ~is_text_boundary
    is_boundary = is_text_boundary.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run. If it is a plain space, attach it to the next pre-token.
    space_ends = np.flatnonzero(is_boundary & after_space)
    last_byte = data[space_ends - 1]
    is_boundary[
        space_ends
        - np.where(last_byte < 0x80, 1, np.where(data[space_ends - 2] >= 0xC0, 2, 3))
    ] = True
    is_boundary[space_ends[last_byte == ord(" ")]] = False

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < len(data)]
        for offset, byte in enumerate(suffix, 1):
            matches = matches[
                (data[matches + offset] == byte) & ~is_text_boundary[matches + offset]
            ]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return is_boundary, is_boundary & ~after_space
