"""Candidate segment generation and span-level features for PII tagging.

PII is assumed to contain a digit or an `@`, or to be a name following a prefix such as a title. A *candidate region*
is a run of such words plus the capitalised words that follow. The whole text is searched for regions, and any run of
up to `MAX_SEGMENT_TOKENS` tokens within one is a candidate segment. Tokens outside a region are never part of an
entity, so each region is decoded independently.
"""

import re
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from recension.llm.pii_patterns import extract_digits, match_pattern_kind

NUM_FEATURES = 1 << 17
MAX_SEGMENT_TOKENS = 10

# Titles and phrases that can precede a name.
NAME_PREFIXES = (
    "Mr",
    "Mrs",
    "Ms",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Mme",
    "Sr",
    "Sra",
    "Dear",
    "name is",
    "Name:",
)

_NAME_PREFIX_PATTERN = rf"(?:{'|'.join(NAME_PREFIXES)})\.?"
_UPPERCASE_PATTERN = "[A-ZÀ-ÖØ-Þ]"
_TRIGGER_WORD_PATTERN = r"[^\s0-9@]*+[0-9@]\S*+"
_CAPITALISED_WORD_PATTERN = rf"(?: {_UPPERCASE_PATTERN}[^\s0-9@]*+(?!\S))"
_CANDIDATE_REGION_RE = re.compile(
    rf"(?<!\S){_TRIGGER_WORD_PATTERN}(?: {_TRIGGER_WORD_PATTERN})*{_CAPITALISED_WORD_PATTERN}{{0,3}}|\b{_NAME_PREFIX_PATTERN}{_CAPITALISED_WORD_PATTERN}{{1,4}}"
)
_TOKEN_RE = re.compile(r"(?:\+(?=[0-9])|\((?=[0-9]{2,5}\)))?\w+")

# Java regex prefilter: a text with no match has no candidate regions and no PII pattern matches. It uses a lookbehind
# from each uppercase letter to find name prefixes, because trying every prefix at every position is several times slower.
CUE_PATTERN = (
    rf"[0-9@{_UPPERCASE_PATTERN}](?:(?<=[0-9@])|(?<= .)(?<={_NAME_PREFIX_PATTERN} .))"
)

_CONTEXT_CHARS = 40
_SHAPE_CHARS = 24
_SHAPE_TRANSLATION = str.maketrans(string.digits, "9" * 10) | {
    code_point: "A" for code_point in range(256) if chr(code_point).isupper()
}
_OTHER_LETTER_RE = re.compile(r"[^\W9A]")
_ALPHANUMERIC_RUN_RE = re.compile(r"\b(?:9++[aA]|[aA]++9)\w*")
_REPEATED_CHAR_RE = re.compile(r"(.)\1+")
_LETTERS_RE = re.compile(r"[^\W\d_]+")


def find_candidate_regions(text: str) -> Iterator[list[tuple[int, int]]]:
    """Yield the (start, end) token offsets of each candidate region."""
    for region in _CANDIDATE_REGION_RE.finditer(text):
        if tokens := [
            token.span() for token in _TOKEN_RE.finditer(text, *region.span())
        ]:
            yield tokens


def build_feature_lattice(
    text: str, tokens: list[tuple[int, int]]
) -> Iterator[np.ndarray]:
    """Yield the features of a region's candidate segments in the lattice format expected by `semi_crf`."""
    left_contexts = []
    for start, end in tokens:
        left_contexts = [
            (
                start,
                _left_context_features(text[max(start - _CONTEXT_CHARS, 0) : start]),
            ),
            *left_contexts[: MAX_SEGMENT_TOKENS - 1],
        ]
        right_features = _right_context_features(text[end : end + _CONTEXT_CHARS])
        yield np.array(
            [
                left_features
                + _get_span_features(text[span_start:end])
                + right_features
                for span_start, left_features in left_contexts
            ]
        )


def _get_span_features(span: str) -> tuple[int, ...]:
    return (
        _compute_span_features(span)
        if len(span) > 2 * _SHAPE_CHARS
        else _cached_span_features(span)
    )


def _compute_span_features(span: str) -> tuple[int, ...]:
    shape = _word_shape(span)
    num_digits = len(extract_digits(span))
    short_shape = _REPEATED_CHAR_RE.sub(r"\1", _ALPHANUMERIC_RUN_RE.sub("x", shape))
    char_classes = "".join(sorted(set(short_shape)))
    last_word = span.rpartition(" ")[2].rpartition(".")[2]
    return _hash_features(
        "any",
        f"shape {shape[:_SHAPE_CHARS]}",
        f"outline {short_shape[:_SHAPE_CHARS]}",
        f"classes {char_classes}",
        f"digits {min(num_digits, 24)} {char_classes}",
        f"digits {min(num_digits, 24)} from {span[0] if span[0] in '+(0' else short_shape[0]}",
        f"length {min(len(span) // 4, 12)} {char_classes}",
        f"ends {short_shape[:2]} {short_shape[-2:]}",
        f"spaces {span.count(' ')} at {span.count('@')}",
        f"prefix {span[:3].translate(_SHAPE_TRANSLATION) if span[0].isdigit() else span[:3]}",
        f"last {last_word.lower()[:_SHAPE_CHARS] if last_word.isalpha() else ''}",
        f"verified {match_pattern_kind(span) or _is_valid_iban(span)}",
    )


_cached_span_features = lru_cache(maxsize=1 << 14)(_compute_span_features)


def _left_context_features(context: str) -> tuple[int, ...]:
    second_last_word, last_word = ["", "", *_LETTERS_RE.findall(context.lower())][-2:]
    attached_prefix = _LETTERS_RE.search(
        _word_shape(context.rpartition(" ")[2].rpartition("\n")[2]).replace("9", "a")
    )
    return _hash_features(
        f"after {_word_shape(context[-2:])}",
        f"joined {bool(attached_prefix)}",
        f"cue {last_word}",
        f"far cue {second_last_word}",
    )


def _right_context_features(context: str) -> tuple[int, ...]:
    next_word = _LETTERS_RE.search(context.lower())
    return _hash_features(
        f"before {_word_shape(context[:2])}", f"next {next_word and next_word[0]}"
    )


def _word_shape(text: str) -> str:
    """Map digits to `9`, Latin-1 uppercase letters to `A`, and all other letters to `a`."""
    return _OTHER_LETTER_RE.sub("a", text.translate(_SHAPE_TRANSLATION))


def _is_valid_iban(span: str) -> bool:
    """Return whether the span passes the IBAN format and mod-97 checksum checks."""
    iban = span.replace(" ", "")
    if not (
        15 <= len(iban) <= 34
        and iban.isascii()
        and iban.isalnum()
        and iban[:2].isalpha()
    ):
        return False
    return iban_mod97(iban) == 1


def iban_mod97(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _hash_features(*features: str) -> tuple[int, ...]:
    return tuple(zlib.crc32(feature.encode()) % NUM_FEATURES for feature in features)
