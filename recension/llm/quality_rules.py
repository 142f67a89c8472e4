"""Unsupervised quality filtering by length, repetition and per-language perplexity outliers.

High perplexity indicates gibberish or a mislabelled language. Low perplexity indicates boilerplate or generated filler.

Perplexity is checked both per byte and per word. The model learns common markup along with the language, so markup
has a per-byte perplexity similar to prose. It adds no words, however, so it still raises the per-word perplexity.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recension.llm.kneser_ney import KneserNeyModel, fit_kneser_ney
from recension.llm.tasks import apply_sliced_udf
from recension.llm.texts import (
    WORD_PATTERN,
    factorize,
    flatten_bytes,
    combine_codes,
    sanitize_text,
    extract_words,
)
from recension.plans.groups import SkewAwareGroups
from recension.plans.scratch import stored

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_UDF_METRICS = (*_METRICS, "n_bytes", "n_lexical_words")
_PERPLEXITY_METRICS = ("perplexity", "word_perplexity")
# Floor on the IQR of log entropy (a relative difference), so the bounds do not collapse for a language with few texts.
_MIN_IQR = 0.05
# Entropy is clamped to this range, in nats, so that both its logarithm and the perplexity stay finite.
_LEAST_ENTROPY, _MOST_ENTROPY = 0.001, 700.0


def apply_quality_rules(
    docs: DataFrame,
    model: KneserNeyModel | None = None,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    iqr_multiplier: float = 3.0,
) -> DataFrame:
    """Return quality metrics and a `kept` flag for each input document (`doc_id`, `lang`, `text`).

    n_words, word_chars: number of words, and total code points in those words.
    n_symbols: number of characters that are in `SYMBOLS`.
    n_dup_lines: number of lines that contain a word and duplicate an earlier line.
    n_repeat_words: number of words inside any `REPEAT_WINDOW`-word window that occurs at least twice in the document.
    base_failed: whether there are fewer than `min_words` words, or more than `max_repeat_percent` of them are repeats.
    kept: whether the document passes the base rules and both perplexities are within bounds.
    perplexity, min_perplexity, max_perplexity: per-byte value and its language's bounds (see `compute_perplexity_bounds`).
    word_perplexity, min_word_perplexity, max_word_perplexity: the same per word that contains a letter or a digit.
        The end of the text counts as one extra byte and word, so perplexity is also defined for null and empty texts.

    If `model` is omitted, one is fitted on `docs`. A model memorises its training texts, especially gibberish, so
    the documents are split into two folds by text hash, and each fold is scored with the other fold's counts.
    A null language is treated as a separate language. Duplicate rows are preserved and get identical results.
    """
    texts = docs.select("doc_id", "lang", "text", F.struct("lang").alias("language"))
    if model is None:
        fold = F.xxhash64(sanitize_text()) < 0
        model = fit_kneser_ney(texts.withColumn("lang", F.struct("lang", fold)))
        texts = texts.withColumn("lang", F.struct("lang", ~fold))
    metrics = apply_sliced_udf(
        _compute_metrics,
        ", ".join(f"{name} bigint" for name in _UDF_METRICS),
        sanitize_text(),
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    word_entropy = (
        F.log("perplexity") * (F.col("n_bytes") + 1) / (F.col("n_lexical_words") + 1)
    )
    metrics_df = stored(
        model.with_perplexity(texts.withColumn("measures", metrics))
        .select("doc_id", "language", "measures.*", "perplexity")
        .withColumn(
            "word_perplexity", F.exp(F.least(word_entropy, F.lit(_MOST_ENTROPY)))
        )
        .withColumn(
            "base_failed",
            (n_words < min_words)
            | (100 * n_repeat_words > max_repeat_percent * n_words),
        )
    )
    within_bounds = F.expr(
        " AND ".join(
            f"{name} BETWEEN min_{name} AND max_{name}" for name in _PERPLEXITY_METRICS
        )
    )
    return (
        SkewAwareGroups(metrics_df, ["language"])
        .join(metrics_df, stored(compute_perplexity_bounds(metrics_df, iqr_multiplier)))
        .select(
            "doc_id",
            *_METRICS,
            "base_failed",
            (~F.col("base_failed") & within_bounds).alias("kept"),
            "language.lang",
            *(
                prefix + name
                for name in _PERPLEXITY_METRICS
                for prefix in ("", "min_", "max_")
            ),
        )
    )


def compute_perplexity_bounds(
    metrics_df: DataFrame, iqr_multiplier: float
) -> DataFrame:
    """Return the minimum and maximum allowed `perplexity` and `word_perplexity` for each `language`.

    The bounds are Tukey's fences, `iqr_multiplier` interquartile ranges beyond the quartiles. Unlike fixed percentiles,
    they reject nothing from a clean corpus. The quartiles cover all texts, with duplicates counted once.
    """
    distinct_df = metrics_df.select("language", *_PERPLEXITY_METRICS).distinct()
    return distinct_df.groupBy("language").agg(
        *(
            bound
            for name in _PERPLEXITY_METRICS
            for bound in _tukey_fences(name, iqr_multiplier)
        )
    )


def _tukey_fences(perplexity_col: str, iqr_multiplier: float) -> tuple[Column, Column]:
    """Compute the fences on log entropy, where the per-byte and per-word values have comparable spread.

    The quartiles are exact over values rounded to three decimals, so a language has at most a few thousand distinct values.
    """
    log_entropy = F.round(
        F.log(F.greatest(F.log(perplexity_col), F.lit(_LEAST_ENTROPY))), 3
    )
    q1, q3 = (F.percentile(log_entropy, quantile) for quantile in (0.25, 0.75))
    margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(_MIN_IQR))
    return F.exp(F.exp(q1 - margin)).alias(f"min_{perplexity_col}"), F.exp(
        F.exp(q3 + margin)
    ).alias(f"max_{perplexity_col}")


def _compute_metrics(texts: pa.Array) -> pa.StructArray:
    words, row_indices = extract_words(texts)
    encoded_words = words.dictionary_encode()
    is_lexical = pc.match_substring_regex(encoded_words.dictionary, r"[\pL\pN]")
    byte_values, offsets = flatten_bytes(texts)
    symbol_positions = np.flatnonzero(
        np.isin(np.arange(256), list(SYMBOLS))[byte_values]
    )

    def count_per_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)).astype(np.int64)

    columns = [
        count_per_text(row_indices),
        count_per_text(row_indices, pc.utf8_length(words).to_numpy()),
        np.diff(np.searchsorted(symbol_positions, offsets)),
        count_per_text(_duplicate_line_row_indices(texts)),
        count_per_text(
            row_indices[
                _repeated_window_mask(encoded_words.indices.to_numpy(), row_indices)
            ]
        ),
        np.diff(offsets),
        count_per_text(
            row_indices[
                is_lexical.take(encoded_words.indices).to_numpy(zero_copy_only=False)
            ]
        ),
    ]
    return pa.StructArray.from_arrays(columns, _UDF_METRICS)


def _duplicate_line_row_indices(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    row_indices = pc.list_parent_indices(line_lists).to_numpy()
    has_word = pc.match_substring_regex(lines, WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    keys = np.sort(combine_codes(row_indices, factorize(lines))[has_word])
    return keys[1:][keys[1:] == keys[:-1]] >> 32


def _repeated_window_mask(
    word_codes: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Flag words in repeated windows, using prefix doubling for exact window codes. Matches never cross texts."""
    codes = factorize(combine_codes(row_indices, word_codes))
    width = 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        codes = factorize(combine_codes(codes[:-step], codes[step:]))
        width = width + step
    window_starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    mask = np.zeros(len(word_codes), bool)
    for offset in range(REPEAT_WINDOW):
        mask[window_starts + offset] = True
    return mask
