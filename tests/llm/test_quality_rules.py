import math
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from recension.llm import kneser_ney, queries
from recension.llm.kneser_ney import fit_kneser_ney
from recension.llm.quality_rules import apply_quality_rules
from tests.helpers import collect_dicts, sort_rows, get_query_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            count_freqs = Counter(counts.values())
            for k in (1, 2, 3):
                can_estimate = count_freqs[k] and count_freqs[1] + count_freqs[2]
                estimate = (
                    k
                    - (k + 1)
                    * count_freqs[1]
                    / (count_freqs[1] + 2 * count_freqs[2])
                    * count_freqs[k + 1]
                    / count_freqs[k]
                    if can_estimate
                    else 0
                )
                self.discounts[n, k] = estimate if 0 < estimate < k else k / 2
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        padded = b"\xfe" * (self.order - 1) + (text or "").encode() + b"\xff"
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def probability(self, ngram):
        if not ngram:
            return 1 / 256
        lower_order_prob = self.probability(ngram[1:])
        counts = self.followers[ngram[:-1]]
        if not counts:
            return lower_order_prob
        discounts = {
            byte: self.discounts[len(ngram), min(count, 3)]
            for byte, count in counts.items()
        }
        return (
            counts[ngram[-1]]
            - discounts.get(ngram[-1], 0)
            + sum(discounts.values()) * lower_order_prob
        ) / counts.total()

    def perplexity(self, text):
        return math.exp(
            -np.mean([math.log(self.probability(ngram)) for ngram in self.grams(text)])
        )


def base_measures(row):
    text = row["text"] or ""
    doc_words = words(text)
    ngrams = [tuple(doc_words[i : i + 8]) for i in range(len(doc_words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    lines = [line for line in text.split("\n") if words(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    failed = len(doc_words) < 20 or 100 * n_repeat_words > 30 * len(doc_words)
    return (
        row["doc_id"],
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel([generate_text(seed, 80) for seed in range(5)], 4)
    for context in (b"tar", b"qqa", b"\xfe\xfe\xfe", b"zzz"):
        assert sum(
            model.probability(context + bytes([byte])) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, broadcast_bytes", [(5, 10**9), (6, 0), (2, 10**9)])
def test_perplexity_matches_reference_with_broadcast_and_cogroup(
    spark, monkeypatch, order, broadcast_bytes
):
    monkeypatch.setattr(kneser_ney, "_BLOCK_BYTES", 2000)
    training_texts = {
        "en": [generate_text(seed, 300) for seed in range(8)],
        None: [*EDGE_CASE_TEXTS, generate_text(1, 200, "é ö ßa ñ")],
    }
    model = fit_kneser_ney(
        documents(
            spark,
            [
                {"lang": lang, "text": text}
                for lang, texts in training_texts.items()
                for text in texts
            ],
        ),
        order,
    )
    texts = [*EDGE_CASE_TEXTS[:11], generate_text(0, 300), generate_text(77, 100)]
    docs = documents(
        spark,
        [
            {"lang": lang, "text": text}
            for lang in ("en", None, "unknown")
            for text in texts
        ],
    )
    scored_df = model.with_perplexity(docs, broadcast_bytes)
    assert scored_df.columns == [*docs.columns, "perplexity"] and (
        "CoGroup" in get_query_plan(scored_df)
    ) == (not broadcast_bytes)

    reference_models = {
        lang: ReferenceKneserNeyModel(training_texts.get(lang, []), order)
        for lang in ("en", None, "unknown")
    }
    rows = collect_sorted_rows(scored_df, "lang", "text", "perplexity")
    assert len(rows) == 3 * len(texts)
    for lang, text, perplexity in rows:
        assert perplexity == pytest.approx(
            reference_models[lang].perplexity(text), rel=1e-5
        )
    hashes = [
        value
        for _, shard in collect_sorted_rows(model.shards, "shard", "hashes")
        for value in shard
    ]
    assert hashes == sorted(set(hashes))


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(0)
    rows = make_edge_case_rows() + numbered(
        " ".join(rng.choices("ab", k=length)) for length in range(60)
    )
    actual = collect_sorted_rows(
        apply_quality_rules(documents(spark, rows)), *BASE_COLUMNS
    )
    assert actual == sort_rows(map(base_measures, rows))


def test_applies_min_and_max_perplexity_per_language(spark, as_if_large):
    # Synthetic outliers: random letters, text with the wrong language label, and filler that passes the base rules.
    rng = random.Random(0)
    german_syllables = "schü berg ung keit zwei pf"
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_letters, k=6)) for _ in range(100)
    )
    filler = [
        " ".join(f"{'=' * 60}{word}" for word in generate_text(seed, 100).split())
        for seed in range(6)
    ]
    rows = numbered(
        [
            gibberish,
            generate_text(1, 25, german_syllables),
            *filler,
            *(generate_text(seed, 150) for seed in range(80)),
        ]
    )
    rows += [
        {
            "doc_id": 100 + seed,
            "lang": "de",
            "text": generate_text(seed, 150, german_syllables),
        }
        for seed in range(30)
    ]
    results_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(apply_quality_rules(documents(spark, rows)))
    }
    assert {doc_id for doc_id, row in results_by_id.items() if not row["kept"]} == set(
        range(8)
    )
    assert not any(row["base_failed"] for row in results_by_id.values())
    assert (
        results_by_id[1]["perplexity"]
        > results_by_id[1]["max_perplexity"]
        != results_by_id[100]["max_perplexity"]
    )
    assert results_by_id[2]["perplexity"] < results_by_id[2]["min_perplexity"]


def test_word_perplexity_rejects_markup_learned_by_model(spark):
    # Synthetic symbol noise, frequent enough that its byte-level perplexity is in the normal range.
    rng = random.Random(0)
    noisy_texts = [
        " ".join(
            word + 3 * rng.choice("#*$%&") for word in generate_text(seed, 150).split()
        )
        for seed in range(10)
    ]
    rows = numbered(
        [*noisy_texts, *(generate_text(seed, 150) for seed in range(10, 130))]
    )
    results_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(apply_quality_rules(documents(spark, rows)))
    }
    assert all(results_by_id[doc_id]["kept"] for doc_id in range(10, 130))
    for row in (results_by_id[doc_id] for doc_id in range(10)):
        assert row["min_perplexity"] < row["perplexity"] < row["max_perplexity"]
        assert (
            row["word_perplexity"] > row["max_word_perplexity"]
            and not row["base_failed"]
            and not row["kept"]
        )


def test_word_perplexity_normalizes_by_lexical_word_count(spark):
    # The last text is a single synthetic word whose perplexity would overflow a double.
    texts = [
        *EDGE_CASE_TEXTS,
        "a | b -- 7 é ...",
        "".join(random.Random(0).choices(string.ascii_letters, k=2000)),
    ]
    for row in collect_dicts(apply_quality_rules(documents(spark, numbered(texts)))):
        text = texts[row["doc_id"]] or ""
        n_lexical_words = sum(any(map(str.isalnum, word)) for word in words(text))
        entropy = (
            math.log(row["perplexity"])
            * (len(text.encode()) + 1)
            / (n_lexical_words + 1)
        )
        assert (
            math.log(row["word_perplexity"]) == pytest.approx(min(entropy, 700))
            and row["kept"] is not None
        )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).count() == 0


def test_query_keeps_high_quality_and_rejects_most_low_quality_documents(
    spark, data_root
):
    result_df = queries.quality_rule_verdicts(spark, str(data_root / "sf0.01"))
    assert collect_sorted_rows(result_df, *BASE_COLUMNS) == sort_rows(
        map(base_measures, read_sample_rows(data_root, "documents", "sf0.01"))
    )
    kept_by_id = dict(collect_sorted_rows(result_df, "doc_id", "kept"))
    labels = read_sample_rows(data_root, "labels", "sf0.01")
    true_positive_rate, false_positive_rate = (
        np.mean(
            [kept_by_id[row["doc_id"]] for row in labels if row["quality"] == label]
        )
        for label in (1, 0)
    )
    assert true_positive_rate > 0.94 and false_positive_rate < 0.05
