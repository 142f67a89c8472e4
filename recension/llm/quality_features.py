"""Feature extraction for the quality ranker. All features are language-agnostic and need no word list."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recension.llm.texts import (
    factorize,
    flatten_bytes,
    offsets_to_row_indices,
    combine_codes,
    extract_words,
)

_MAX_WORD_LENGTH = 16
FEATURE_COUNT = 256 + _MAX_WORD_LENGTH + 4


def extract_quality_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: byte and word-length histograms, three repetition ratios, and the log word count.

    Proportions are square-root transformed, which stabilises their variance without fitting a scaler to training data.
    """
    num_texts = len(texts)
    byte_values, offsets = flatten_bytes(texts)
    words, row_indices = extract_words(texts)
    n_words = np.bincount(row_indices, minlength=num_texts)
    word_lengths = np.minimum(pc.utf8_length(words).to_numpy(), _MAX_WORD_LENGTH) - 1

    word_codes = factorize(combine_codes(row_indices, factorize(words)))
    bigram_ends = np.flatnonzero(row_indices[1:] == row_indices[:-1]) + 1
    bigram_codes = factorize(
        combine_codes(word_codes[bigram_ends - 1], word_codes[bigram_ends])
    )
    repeat_indices = (
        _find_duplicate_indices(word_codes),
        bigram_ends[_find_duplicate_indices(bigram_codes)],
        bigram_ends[word_codes[bigram_ends - 1] == word_codes[bigram_ends]],
    )
    proportions = [
        _normalized_histograms(
            offsets_to_row_indices(offsets), byte_values, num_texts, 256
        ),
        _normalized_histograms(row_indices, word_lengths, num_texts, _MAX_WORD_LENGTH),
        *(
            np.bincount(row_indices[indices], minlength=num_texts)
            / np.maximum(n_words, 1)
            for indices in repeat_indices
        ),
    ]
    return np.column_stack([*map(np.sqrt, proportions), np.log1p(n_words) / 10])


def _normalized_histograms(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int, num_bins: int
) -> np.ndarray:
    counts = np.bincount(
        row_indices * num_bins + values, minlength=num_rows * num_bins
    ).reshape(num_rows, num_bins)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _find_duplicate_indices(codes: np.ndarray) -> np.ndarray:
    """Return the indices of all but each code's first occurrence. Assumes dense codes assigned in order of appearance."""
    return np.flatnonzero(codes[1:] <= np.maximum.accumulate(codes)[:-1]) + 1
