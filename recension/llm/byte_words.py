r"""Vectorized pre-tokenization for byte-level BPE.

Words are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

between special tokens. Whether a word starts at a character depends only on the neighbouring character classes,
so all word boundaries can be found with a few array operations.
"""

import re
from collections.abc import Collection
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from recension.llm.texts import unflatten_bytes, flatten_bytes

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# One sample per character class: letter, number, other. A character that groups with none of them is whitespace.
_CHAR_CLASS_SAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CHAR_CLASS_SAMPLES)


def split_words(
    texts: pa.Array, special_tokens: Collection[bytes] = ()
) -> tuple[pa.Array, np.ndarray]:
    """Split n texts into a flat binary array of words, and return it with the n + 1 offsets delimiting the texts."""
    data, offsets = flatten_bytes(texts)
    raw = data.tobytes()
    code_points = np.frombuffer(raw.decode().encode("utf-32-le"), "<u4")
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    special_spans = np.searchsorted(
        byte_offsets, _find_special_token_spans(raw, offsets, special_tokens)
    )

    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[np.searchsorted(byte_offsets, offsets)] = is_boundary[
        special_spans.ravel()
    ] = True
    is_start = _find_word_starts(code_points, is_boundary)
    for start, end in special_spans:
        is_start[start + 1 : end] = False
    word_offsets = byte_offsets[is_start]
    return unflatten_bytes(data, word_offsets), np.searchsorted(word_offsets, offsets)


def _find_word_starts(code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that start a word. Words never cross a position set in `is_boundary`."""
    class_lookup = np.zeros(int(code_points.max(initial=0)) + 1, np.uint8)
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    class_lookup[distinct_code_points] = [
        _classify_char(chr(code_point)) for code_point in distinct_code_points
    ]
    char_classes = class_lookup[code_points]
    is_whitespace = char_classes == _WHITESPACE_CLASS

    is_start = is_boundary.copy()
    is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # Split the last whitespace character before a word from its run. If it is a space, it prefixes that word.
    is_start[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start


@cache
def _classify_char(character: str) -> int:
    """Classify a character using the `tokenizers` library, whose Unicode version may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        (
            char_class
            for char_class, sample in enumerate(_CHAR_CLASS_SAMPLES)
            if len(split(sample + character)) == 1
        ),
        _WHITESPACE_CLASS,
    )


def _find_special_token_spans(
    raw: bytes, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the start and end byte offsets of each special token, using leftmost-longest matching."""
    found_tokens = sorted(
        (token for token in special_tokens if token in raw), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, found_tokens)))
    text_spans = (
        zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
        if found_tokens
        else ()
    )
    spans = [
        match.span()
        for start, end in text_spans
        for match in pattern.finditer(raw, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)
