"""All names, addresses, numbers and credentials in these tests are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recension.llm import queries
from recension.llm.pii import EXAMPLE_SCHEMA, bootstrap_tagger, find_spans, train_tagger
from recension.llm.pii_examples import generate_synthetic_examples
from recension.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from recension.llm.semi_crf import OUTSIDE, Segment, SemiCrf
from tests.helpers import collect_dicts, create_df, sort_rows, collect_sorted_rows
from tests.llm.corpus import documents, numbered, make_edge_case_rows, read_sample_rows


@pytest.fixture(scope="module")
def tagger(spark):
    return bootstrap_tagger(documents(spark, make_edge_case_rows()))


def reference_pii_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def enumerate_segmentations(stop, max_length, num_labels):
    if not stop:
        yield []
    for start in range(max(stop - max_length, 0), stop):
        for label in range(stop - start > 1, num_labels):
            yield from (
                [*prefix, Segment(start, stop, label)]
                for prefix in enumerate_segmentations(start, max_length, num_labels)
            )


@pytest.mark.parametrize("seed", range(6))
def test_semi_crf_decode_and_expectations_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    length = 1 + seed
    model = SemiCrf(rng.normal(size=(30, 3)), rng.normal(size=(3, 3)))
    lattice = [rng.integers(0, 30, (min(stop, 3), 2)) for stop in range(1, length + 1)]
    paths = list(enumerate_segmentations(length, 3, 3))
    transition_indices = [
        ([OUTSIDE, *(s.label for s in path)], [*(s.label for s in path), OUTSIDE])
        for path in paths
    ]
    scores = np.array(
        [
            sum(
                model.weights[lattice[stop - 1][stop - 1 - start], label].sum()
                for start, stop, label in path
            )
            + model.transitions[indices].sum()
            for path, indices in zip(paths, transition_indices, strict=True)
        ]
    )
    assert model.decode(lattice) == [
        segment for segment in paths[scores.argmax()] if segment.label
    ]

    segments = [np.zeros((len(candidates), 3)) for candidates in lattice]
    transitions = np.zeros((3, 3))
    for path, indices, probability in zip(
        paths, transition_indices, np.exp(scores) / np.exp(scores).sum(), strict=True
    ):
        np.add.at(transitions, indices, probability)
        for start, stop, label in path:
            segments[stop - 1][stop - 1 - start, label] += probability
    actual_segments, actual_transitions = model.expectations(lattice)
    assert np.allclose(np.vstack(actual_segments), np.vstack(segments)) and np.allclose(
        actual_transitions, transitions
    )


@settings(deadline=None, max_examples=600)
@given(
    st.lists(
        st.sampled_from(
            [*"a1.@-+ (é", "a@b.c", "1.2", "256", "0255", "4111", "1111 ", "+49 "]
        ),
        max_size=25,
    )
)
def test_linear_time_patterns_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == reference_pii_spans(
        "".join(fragments)
    )


def test_exact_span_precision_and_recall_on_held_out_sentences(tagger):
    expected, predicted = set(), set()
    for example_id, (text, spans) in enumerate(
        generate_synthetic_examples(1500, seed=99)
    ):
        expected |= {(example_id, *span) for span in spans}
        # Exclude regex false positives, since they are not model errors.
        tagged = find_spans(tagger.model.value, text)
        predicted |= {
            (example_id, *span)
            for *span, by_pattern in tagged
            if not by_pattern or tuple(span) in spans
        }
    assert len(expected & predicted) > 0.95 * max(len(expected), len(predicted))


def test_redacts_pii_missed_by_patterns_and_preserves_other_text(spark, tagger):
    expected_redactions = {
        "Write to é ann.lee@mail.example.com, or call (212) 555-0142.": "Write to é [EMAIL], or call [PHONE].",
        "😀 from 10.20.30.40 4111111111111112 today": "😀 from [IP] [CARD] today",
        'token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" was leaked': 'token = "[SECRET]" was leaked',
        "Ask Dr. Imre Valk, who lives at 42 Quillon Street, today": "Ask Dr. [NAME], who lives at [ADDRESS], today",
        "SSN 987-65-4320 and IBAN DE89 3704 0044 0532 0130 00": "SSN [NATIONAL_ID] and IBAN [BANK_ACCOUNT]",
        "they met Mrs Édith Valk there": "they met Mrs [NAME] there",
        "root@10.0.0.1": "[EMAIL]",
    }
    non_pii_texts = [
        "Licensed under the Apache License, Version 2.0.",
        "In 1998 the town had 12,400 people, and on 2021-03-14 at 10:30 it sold 3 parks for $4.50.",
        "See commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b and ISBN 978-3-16-148410-0 on page 12.",
    ]
    rows = numbered([*expected_redactions, *non_pii_texts]) + make_edge_case_rows()
    docs = documents(spark, rows)
    redacted_df = tagger.redact(docs)
    assert redacted_df.columns == docs.columns
    expected = sort_rows(
        (row["doc_id"], expected_redactions.get(row["text"], row["text"]))
        for row in rows
    )
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == expected


def test_handles_long_character_runs_and_many_spans(spark, tagger):
    texts = [
        "a" * 500_000 + " b@example.org",
        "x@example.org and " * 5000,
        "1 " * 10_000,
        "9" * 300_000,
    ]
    actual = collect_sorted_rows(tagger.find(documents(spark, numbered(texts))))
    assert [sum(span["by_pattern"] for span in spans) for _, spans in actual] == [
        1,
        5000,
        0,
        0,
    ]
    assert collect_sorted_rows(
        tagger.redact(documents(spark, numbered(texts[1:2]))), "text"
    ) == [("[EMAIL] and " * 5000,)]


def test_tagger_learns_new_format_from_custom_annotations(spark):
    rng, examples = random.Random(0), [{"text": None}]
    for _ in range(60):
        number = rng.randrange(10_000, 99_999)
        examples.append(
            {
                "text": f"badge Q{number}/7 seen",
                "spans": [{"kind": "national_id", "start": 6, "end": 14}],
            }
        )
        examples.append({"text": f"sold {number} units", "spans": []})
    custom_tagger = train_tagger(create_df(spark, examples, EXAMPLE_SCHEMA))
    docs = documents(spark, numbered(["the badge Q31337/7 sold 31337 units"]))
    assert collect_sorted_rows(custom_tagger.redact(docs), "text") == [
        ("the badge [NATIONAL_ID] sold 31337 units",)
    ]
    assert custom_tagger.find(documents(spark, [])).count() == 0


def test_query_reports_all_pattern_matches_and_ignores_plain_prose(spark, data_root):
    results_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(
            queries.personal_data(spark, str(data_root / "sf0.01"))
        )
    }
    rows = read_sample_rows(data_root, "documents", "sf0.01")
    assert len(results_by_id) == len(rows)
    for row in rows:
        actual, matches = results_by_id[row["doc_id"]], sorted(
            reference_pii_spans(row["text"]), key=lambda span: span[1]
        )
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in matches]
        assert (
            actual["base_sha256"]
            == sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert all(
            actual[f"n_{kind}"] == sum(span[0] == kind for span in matches)
            for kind in PATTERN_KINDS
        )
        assert set(expected_spans) <= set(actual["spans"].split(","))
        assert bool(actual["spans"]) == bool(
            matches or re.search("[0-9a-fA-F]{16}", row["text"])
        )
