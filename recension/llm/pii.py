"""PII detection and redaction with a semi-Markov conditional random field.

Patterns detect values that can be validated by a checksum or a fixed syntax. The model covers what they miss: national
phone formats, mistyped card numbers, adjacent values, secrets, bank accounts, national IDs, street addresses and names
following an honorific. It is trained on annotated sentences or, if there are none, bootstrapped from the corpus's own
pattern matches in context and from synthetic sentences.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recension.llm.pii_examples import generate_synthetic_examples
from recension.llm.pii_features import (
    CUE_PATTERN,
    NUM_FEATURES,
    MAX_SEGMENT_TOKENS,
    build_feature_lattice,
    find_candidate_regions,
)
from recension.llm.pii_patterns import (
    PATTERN_KINDS,
    Span,
    match_pattern_kind,
    find_pattern_spans,
)
from recension.llm.semi_crf import OUTSIDE, Segment, SemiCrf, fit_semi_crf
from recension.llm.tasks import apply_sliced_udf, distribute_library
from recension.llm.texts import sanitize_text

PII_KINDS = (*PATTERN_KINDS, "secret", "bank_account", "national_id", "name", "address")
EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
MAX_EXAMPLES = 10_000

_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
_EXAMPLE_TYPE = pa.struct(
    [("text", pa.string()), ("spans", pa.list_(pa.struct(_SPAN_FIELDS)))]
)
_DETECTED_SPANS_TYPE = pa.list_(pa.struct([*_SPAN_FIELDS, ("by_pattern", pa.bool_())]))
_CONTEXT_CHARS = 60


@dataclass(frozen=True)
class PiiTagger:
    """Detects and redacts PII using a broadcast model with a fixed size of `NUM_FEATURES` weights per kind."""

    model: Broadcast

    def spans(self, text: Column | str = "text") -> Column:
        """Return an array column of (`kind`, `start`, `end`, `by_pattern`), sorted by start, then `PII_KINDS` order.

        Offsets are in code points. The array includes every pattern match, plus the predicted spans that are not
        fully covered by pattern matches. Null text has no spans.
        """
        return_type = (
            "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
        )
        return apply_sliced_udf(self._find, return_type, _prefilter_by_cue(text))

    def find(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with its `doc_id` and detected `spans`."""
        return docs.select("doc_id", self.spans().alias("spans"))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

        Overlapping spans are merged and take the kind of the first. Null text and text without spans are unchanged.
        """
        return docs.withColumn(
            "text",
            F.coalesce(
                apply_sliced_udf(self._redact, "string", _prefilter_by_cue("text")),
                "text",
            ),
        )

    def _find(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                find_spans(self.model.value, text) if text else []
                for text in texts.to_pylist()
            ],
            _DETECTED_SPANS_TYPE,
        )

    def _redact(self, texts: pa.Array) -> pa.Array:
        """Return the redacted texts, with null where there is nothing to redact."""
        detections = (
            (text, text and find_spans(self.model.value, text))
            for text in texts.to_pylist()
        )
        return pa.array(
            [
                _redact_spans(text, spans) if spans else None
                for text, spans in detections
            ],
            pa.string(),
        )


def bootstrap_tagger(
    docs: DataFrame,
    max_corpus_examples: int = 500,
    num_synthetic: int = 3000,
    seed: int = 0,
) -> PiiTagger:
    """Train without annotations, on up to `max_corpus_examples` pattern matches in `docs` plus synthetic sentences."""
    spark = docs.sparkSession
    distribute_library(spark)
    matches = (
        docs.select(sanitize_text().alias("text"))
        .filter(F.col("text").rlike("[0-9@]"))
        .mapInArrow(_extract_pattern_examples, EXAMPLE_SCHEMA)
    )
    return _fit_tagger(
        docs,
        _sample_examples(matches, max_corpus_examples, seed)
        + generate_synthetic_examples(num_synthetic, seed),
        seed,
    )


def train_tagger(
    examples: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
) -> PiiTagger:
    """Train on up to `max_examples` annotated sentences matching `EXAMPLE_SCHEMA`, with kinds from `PII_KINDS`.

    Candidate regions whose annotations do not align with token boundaries are skipped.
    """
    return _fit_tagger(examples, _sample_examples(examples, max_examples, seed), seed)


def find_spans(model: SemiCrf, text: str) -> list[tuple[str, int, int, bool]]:
    """Return the PII spans in a single text, as described in `PiiTagger.spans`."""
    spans = [(*span, True) for span in find_pattern_spans(text)]
    pattern_mask = bytearray(len(text))
    for _, start, end, _ in spans:
        pattern_mask[start:end] = b"\1" * (end - start)
    for tokens in find_candidate_regions(text):
        for token_start, token_stop, label in model.decode(
            build_feature_lattice(text, tokens)
        ):
            start = tokens[token_start][0]
            end = tokens[token_stop - 1][1]
            if not all(pattern_mask[start:end]):
                spans.append((PII_KINDS[label - 1], start, end, False))
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2]))


def _sample_examples(
    examples: DataFrame, count: int, seed: int
) -> list[tuple[str, list[Span]]]:
    distinct_examples = examples.select(
        sanitize_text().alias("text"), "spans"
    ).distinct()
    rows = distinct_examples.orderBy(F.xxhash64(F.lit(seed), "text", "spans")).take(
        count
    )
    return [
        (text, [Span(span.kind, span.start, span.end) for span in spans or ()])
        for text, spans in rows
    ]


def _fit_tagger(
    df: DataFrame, examples: list[tuple[str, list[Span]]], seed: int
) -> PiiTagger:
    sequences = [
        (list(build_feature_lattice(text, tokens)), gold_segments)
        for text, spans in examples
        for tokens in find_candidate_regions(text)
        if (gold_segments := _spans_to_segments(tokens, spans))
    ]
    model = fit_semi_crf(sequences, NUM_FEATURES, 1 + len(PII_KINDS), seed=seed)
    return PiiTagger(df.sparkSession.sparkContext.broadcast(model))


def _spans_to_segments(
    tokens: list[tuple[int, int]], spans: list[Span]
) -> list[Segment] | None:
    """Convert a region's annotations to token segments. Return None if any is misaligned, too long or overlapping."""
    starts, ends = zip(*tokens, strict=True)
    segments = {i: Segment(i, i + 1, OUTSIDE) for i in range(len(tokens))}
    for kind, start, end in spans:
        if end <= starts[0] or start >= ends[-1]:
            continue
        if start not in starts or end not in ends:
            return None
        token_start, token_stop = starts.index(start), ends.index(end) + 1
        replaced = [segments.pop(i, None) for i in range(token_start, token_stop)]
        if not 0 < len(replaced) <= MAX_SEGMENT_TOKENS or any(
            old is None or old.label != OUTSIDE for old in replaced
        ):
            return None
        segments[token_start] = Segment(
            token_start, token_stop, 1 + PII_KINDS.index(kind)
        )
    return sorted(segments.values())


def _extract_pattern_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        examples = [
            example
            for text in batch["text"]
            for example in _iter_confident_examples(text.as_py())
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(examples, _EXAMPLE_TYPE))


def _iter_confident_examples(text: str) -> Iterator[tuple[str, list[Span]]]:
    """Yield the candidate regions that are exactly one pattern match, with context clipped at the adjacent regions.

    Other regions may contain PII that no pattern detects, so they must not be used as negative examples.
    """
    regions = [
        (0, 0),
        *((tokens[0][0], tokens[-1][1]) for tokens in find_candidate_regions(text)),
        (len(text), len(text)),
    ]
    for (_, prev_end), (start, end), (next_start, _) in zip(
        regions, regions[1:], regions[2:], strict=False
    ):
        if end - start <= _CONTEXT_CHARS and (
            kind := match_pattern_kind(text[start:end])
        ):
            offset = max(prev_end, start - _CONTEXT_CHARS)
            yield text[offset : min(next_start, end + _CONTEXT_CHARS)], [
                Span(kind, start - offset, end - offset)
            ]


def _prefilter_by_cue(text: Column | str) -> Column:
    """Replace texts that have no cue with an empty string. They cannot contain a span, so need not leave the JVM."""
    return F.when(
        sanitize_text(text).rlike(CUE_PATTERN), sanitize_text(text)
    ).otherwise("")


def _redact_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    pieces, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            pieces += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(pieces) + text[cursor:]
