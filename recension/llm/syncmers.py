"""Document fingerprinting with closed syncmers (Edgar, 2021), using only native Spark expressions.

A text is a sequence of symbols (words by default). A k-mer is a run of k symbols, and it is an *anchor* if the s-mer
with the smallest hash inside it is its first or last. Selection depends only on the k-mer itself, so a passage has
the same anchors wherever it appears, and an edit only affects the anchors that overlap it. About 2 / (k - s + 1) of
all k-mers are anchors, and any k - s consecutive k-mers include at least one.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recension.llm.texts import sanitize_text
from recension.plans.groups import SkewAwareGroups
from recension.plans.scratch import stored

# Thai, kana and Han are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0E7F}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
WORD_SYMBOL_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|\S"
CHAR_SYMBOL_PATTERN = r"(?s)."


@dataclass(frozen=True)
class Syncmers:
    """Closed syncmer extractor. `symbol` is the regular expression that tokenizes a text into symbols."""

    k: int = 5
    s: int = 2
    symbol: str = WORD_SYMBOL_PATTERN

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("s must be positive and less than k")

    def anchors(self, text: Column | str = "text") -> Column:
        """Return the anchors in order, as an array of (`position` of the first symbol, 64-bit `hash`) structs.

        The text is padded with k - 1 empty symbols at each end, so every symbol of even the shortest text is covered by
        an anchor. Positions are relative to the first real symbol. A null text, or one without symbols, has no anchors.
        """
        return self._per_anchor(
            text,
            lambda position, kmer_hash: F.struct(
                position.alias("position"), kmer_hash.alias("hash")
            ),
        )

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Return the distinct upper 32 bits of the anchor hashes in order of appearance, enough to compare two texts."""
        return F.array_distinct(
            self._per_anchor(
                text, lambda _, kmer_hash: F.shiftright(kmer_hash, 32).cast("int")
            )
        )

    def _per_anchor(
        self, text: Column | str, map_fn: Callable[[Column, Column], Column]
    ) -> Column:
        k, s = self.k, self.s

        def extract_anchors(symbols: Column) -> Column:
            def hash_window(start: Column, length: int) -> Column:
                return F.xxhash64(
                    *(symbols[start + offset] for offset in range(length))
                )

            def window_starts(length: int) -> Column:
                return F.sequence(F.lit(0), F.size(symbols) - length)

            def select_anchor_starts(smer_hashes: Column) -> Column:
                def is_closed_syncmer(start: Column) -> Column:
                    hashes = [
                        smer_hashes[start + offset] for offset in range(k - s + 1)
                    ]
                    return F.least(hashes[0], hashes[-1]) == F.least(*hashes)

                return F.when(
                    F.size(symbols) > 2 * (k - 1),
                    F.filter(window_starts(k), is_closed_syncmer),
                ).otherwise(F.array())

            anchor_starts = _evaluate_once(
                F.transform(window_starts(s), lambda start: hash_window(start, s)),
                select_anchor_starts,
            )
            return F.transform(
                anchor_starts,
                lambda start: map_fn(start - (k - 1), hash_window(start, k)),
            )

        padding = F.array_repeat(F.lit(""), k - 1)
        return _evaluate_once(
            F.concat(
                padding,
                F.regexp_extract_all(sanitize_text(text), F.lit(self.symbol), 0),
                padding,
            ),
            extract_anchors,
        )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, from 0 to 1. Two empty fingerprints have similarity 1."""

    def divide_by_union_size(intersection_size: Column) -> Column:
        return F.coalesce(
            F.try_divide(
                intersection_size, F.size(left) + F.size(right) - intersection_size
            ),
            F.lit(1.0),
        )

    return _evaluate_once(F.size(F.array_intersect(left, right)), divide_by_union_size)


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a string with eight hexadecimal digits per anchor."""
    hex_anchors = F.transform(
        fingerprint, lambda anchor: F.lpad(F.hex(anchor.bitwiseAND(0xFFFFFFFF)), 8, "0")
    )
    return F.lower(F.array_join(hex_anchors, ""))


def find_shared_passages(
    docs: DataFrame, syncmers: Syncmers = Syncmers(), min_anchors: int = 3
) -> DataFrame:
    """Find shared passages by aligning anchor positions, and attribute each to the lowest-id document containing it.

    Each anchor is joined only to its first occurrence in the corpus, so a passage found in a million documents yields
    a million rows rather than all pairs. Adjacent matches with the same offset between two documents are merged into
    one row: `doc_id`, `source_id`, the `position` and `source_position` of the first anchor, the `length` to the end
    of the last (all in symbols), and the number of `anchors`. Leading padding is excluded, but up to k - 1 trailing
    padding symbols are counted. Rows with a null id are ignored, and duplicate rows count once.
    """
    anchors = stored(
        docs.filter("doc_id IS NOT NULL").select("doc_id", F.inline(syncmers.anchors()))
    )
    first_occurrences = stored(
        anchors.groupBy("hash")
        .agg(
            F.min(F.struct("doc_id", "position")).alias("origin"),
            F.max("doc_id").alias("last_id"),
        )
        .filter("last_id > origin.doc_id")
    )
    alignment_window = Window.partitionBy("doc_id", "source_id", "shift").orderBy(
        "position"
    )
    is_new_passage = (
        F.col("position") - F.lag("position").over(alignment_window) > syncmers.k
    )
    passages = (
        SkewAwareGroups(anchors, ["hash"])
        .join(anchors, first_occurrences)
        .filter("doc_id > origin.doc_id")
        .selectExpr(
            "doc_id",
            "origin.doc_id AS source_id",
            "position",
            "origin.position - position AS shift",
        )
        .withColumn("passage", F.count_if(is_new_passage).over(alignment_window))
        .groupBy("doc_id", "source_id", "shift", "passage")
        .agg(
            F.expr("greatest(min(position), 0) AS position"),
            F.expr(f"max(position) + {syncmers.k} AS stop"),
            F.count_distinct("position").alias("anchors"),
        )
    )
    span_exprs = (
        "position",
        "position + shift AS source_position",
        "stop - position AS length",
    )
    return passages.filter(F.col("anchors") >= min_anchors).selectExpr(
        "doc_id", "source_id", *span_exprs, "anchors"
    )


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `fn`. Used directly in a lambda, it would be re-evaluated for every element."""
    return F.transform(F.array(value), fn)[0]
