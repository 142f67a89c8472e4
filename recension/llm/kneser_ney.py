"""Per-language interpolated modified Kneser-Ney models over UTF-8 bytes (Chen and Goodman, 1998).

Byte-level models need no tokenizer or word boundaries. They also limit each context to 256 successors, so no
estimation step has a hot key. Spark counts every n-gram in every text, with no pruning.

The model is a sorted array of 64-bit hashes with one value each, sharded by the leading hash bits. An n-gram's value
is its discounted probability given its context, and a context's value is its backoff weight for the next lower order:

    p(byte | context) = discounted(context + byte) + backoff(context) * p(byte | context without its first byte)
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recension.llm.tasks import (
    SLICE_BYTES,
    apply_sliced_udf,
    iter_slices,
    distribute_library,
)
from recension.llm.texts import flatten_bytes, sanitize_text
from recension.plans.groups import SkewAwareGroups
from recension.plans.scratch import stored

# An n-gram is packed into up to six bytes of a 64-bit integer, leaving two for a tag or a row index.
MAX_ORDER = 6
MAX_BROADCAST_BYTES = 96 * 1024 * 1024

# Neither byte occurs in UTF-8. Each text is padded with order - 1 leading _BEGIN bytes and one trailing _END byte.
_BEGIN, _END = b"\xfe", b"\xff"
_ALPHABET = 256
_ORDER_SHIFT = 56
_CONTEXT_TAG = 1 << 60
_ENTRY_BYTES = 12
_SHARD_ENTRIES = 4096
_BLOCK_BYTES = 8 * SLICE_BYTES

Lookup = Callable[[np.ndarray, float], np.ndarray]


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model. `shards` has one row per shard, with its ID and the parallel arrays `hashes` and `values`."""

    shards: DataFrame
    order: int

    def with_perplexity(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Add the per-byte `perplexity` of `text`, including the end marker, using the model for the row's `lang`.

        Languages without a model get the uniform perplexity, 256. The model is broadcast if it fits within
        `max_broadcast_bytes` and joined otherwise. Both strategies give the same results.
        """
        num_entries = self.shards.agg(F.sum(F.size("values"))).first()[0] or 0
        return (
            self._by_broadcast(docs)
            if num_entries * _ENTRY_BYTES <= max_broadcast_bytes
            else self._by_join(docs)
        )

    def _by_broadcast(self, docs: DataFrame) -> DataFrame:
        order = self.order
        table = self.shards.toArrow().sort_by("shard")
        broadcast_arrays = docs.sparkSession.sparkContext.broadcast(
            [
                table[name].combine_chunks().flatten().to_numpy()
                for name in ("hashes", "values")
            ]
        )

        def score_texts(texts: pa.Array, languages: pa.Array) -> pa.Array:
            return pa.array(
                _compute_perplexities(
                    texts,
                    languages,
                    order,
                    partial(_lookup_values, *broadcast_arrays.value),
                )
            )

        return docs.withColumn(
            "perplexity",
            apply_sliced_udf(score_texts, "double", sanitize_text(), _language_key()),
        )

    def _by_join(self, docs: DataFrame) -> DataFrame:
        """Score documents in blocks, joining each block to only the distinct model entries it needs."""
        distribute_library(docs.sparkSession)
        order = self.order
        num_blocks = (
            1
            + (docs.agg(F.sum(F.octet_length(sanitize_text()) + 1)).first()[0] or 0)
            // _BLOCK_BYTES
        )
        # Hashing the row ID also spreads duplicate rows. Materialize it so both consumers see the same assignment.
        blocked_docs = stored(
            docs.select(
                F.pmod(
                    F.xxhash64(F.monotonically_increasing_id()), F.lit(num_blocks)
                ).alias("block"),
                _language_key().alias("language"),
                F.struct("*").alias("row"),
            )
        ).withColumn("text", sanitize_text("row.text"))

        def collect_block_hashes(block: pa.Table) -> pa.Table:
            hashes = np.unique(
                np.concatenate(
                    [_get_required_hashes(*part, order) for part in _parts(block)]
                )
            )
            return pa.table(
                {"block": pa.repeat(block["block"][0], len(hashes)), "hashes": hashes}
            )

        def score_block(block: pa.Table, entries: pa.Table) -> pa.Table:
            entries = entries.sort_by("hashes")
            lookup = partial(
                _lookup_values,
                entries["hashes"].to_numpy(),
                entries["values"].to_numpy(),
            )
            scores = np.concatenate(
                [_compute_perplexities(*part, order, lookup) for part in _parts(block)]
            )
            return pa.table({"row": block["row"], "perplexity": scores})

        required_hashes = (
            blocked_docs.drop("row")
            .groupBy("block")
            .applyInArrow(collect_block_hashes, "block bigint, hashes bigint")
        )
        block_entries = required_hashes.join(
            self.shards.select(F.inline(F.arrays_zip("hashes", "values"))), "hashes"
        )
        schema = blocked_docs.select("row").schema.add("perplexity", "double")
        scored = (
            blocked_docs.groupBy("block")
            .cogroup(block_entries.groupBy("block"))
            .applyInArrow(score_block, schema)
        )
        return scored.select(
            F.col("row").withField("perplexity", F.col("perplexity")).alias("row")
        ).select("row.*")


def fit_kneser_ney(docs: DataFrame, order: int = 5) -> KneserNeyModel:
    """Fit one model per `lang` on all of its texts. Null is treated as a separate language."""
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 2 to {MAX_ORDER}")
    distribute_library(docs.sparkSession)
    top_order_counts = stored(
        docs.select(sanitize_text().alias("text"), _language_key().alias("language"))
        .mapInArrow(
            partial(_count_ngrams, order=order),
            "language bigint, gram bigint, count bigint",
        )
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
    )
    counts = top_order_counts.withColumn("n", F.lit(order)).unionByName(
        stored(_compute_continuation_counts(top_order_counts, order))
    )
    shard_bits = max(math.ceil(math.log2(1 + counts.count() / _SHARD_ENTRIES)), 1)
    shards = (
        _build_model_entries(counts)
        .groupBy(F.shiftright("hash", 64 - shard_bits).alias("shard"))
        .agg(F.sort_array(F.collect_list(F.struct("hash", "value"))).alias("entries"))
        .selectExpr("shard", "entries.hash AS hashes", "entries.value AS `values`")
    )
    return KneserNeyModel(stored(shards), order)


def _language_key() -> Column:
    return F.xxhash64("lang")


def _compute_continuation_counts(top_order_counts: DataFrame, order: int) -> DataFrame:
    """Count the distinct bytes that precede each lower-order n-gram."""
    return (
        top_order_counts.selectExpr(
            "language", "gram", f"explode(sequence(1, {order - 1})) AS n"
        )
        .selectExpr(
            "language", "n", "gram & (shiftleft(1L, 8 * n + 8) - 1) AS extended"
        )
        .distinct()
        .groupBy(
            "language",
            "n",
            F.expr("extended & (shiftleft(1L, 8 * n) - 1)").alias("gram"),
        )
        .count()
    )


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the discounts for counts of 1, 2, and 3 or more, per language and order.

    If the data is too sparse to give an estimate between 0 and the count, fall back to half the count.
    """
    count_of_counts = {k: F.count_if(F.col("count") == k) for k in (1, 2, 3, 4)}
    ratio = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    estimates = {
        k: k
        - (k + 1) * ratio * F.try_divide(count_of_counts[k + 1], count_of_counts[k])
        for k in (1, 2, 3)
    }
    discounts = [
        F.when((value > 0) & (value < k), value).otherwise(k / 2)
        for k, value in estimates.items()
    ]
    return counts.groupBy("language", "n").agg(F.array(*discounts).alias("discounts"))


def _build_model_entries(counts: DataFrame) -> DataFrame:
    """Return the `hash` and `value` of every n-gram and every context."""
    discounted = (
        SkewAwareGroups(counts, ["language", "n"])
        .join(counts, stored(_estimate_discounts(counts)))
        .withColumn("discount", F.expr("discounts[int(least(count, 3)) - 1]"))
    )
    contexts = discounted.groupBy(
        "language", "n", F.shiftright("gram", 8).alias("context")
    ).agg(
        F.sum("count").alias("total"),
        F.sum("discount").alias("freed"),
        F.expr("collect_list(struct(gram AS key, count - discount AS mass))").alias(
            "followers"
        ),
    )
    masses = f"array_append(followers, struct(context | {_CONTEXT_TAG} AS key, freed AS mass))"
    return contexts.selectExpr(
        "language", "n", "total", f"inline({masses})"
    ).selectExpr(
        f"xxhash64(language ^ (key | shiftleft(bigint(n), {_ORDER_SHIFT}))) AS hash",
        "float(mass / total) AS value",
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts, languages in _parts(pa.table(batch)):
            for language, row_indices in _group_by_language(languages):
                ngrams, counts = np.unique(
                    _extract_ngrams(texts.take(row_indices), order)[0],
                    return_counts=True,
                )
                yield pa.record_batch(
                    {
                        "language": np.full(len(ngrams), language),
                        "gram": ngrams,
                        "count": counts,
                    }
                )


def _get_required_hashes(
    texts: pa.Array, languages: pa.Array, order: int
) -> np.ndarray:
    """Return the distinct hashes needed to score these texts."""
    requested_hashes = []

    def record_lookup(hashes: np.ndarray, default: float) -> np.ndarray:
        requested_hashes.append(hashes)
        return np.full(len(hashes), default)

    _compute_perplexities(texts, languages, order, record_lookup)
    return np.unique(np.concatenate(requested_hashes))


def _compute_perplexities(
    texts: pa.Array, languages: pa.Array, order: int, lookup: Lookup
) -> np.ndarray:
    result = np.empty(len(texts))
    for language, row_indices in _group_by_language(languages):
        ngrams, lengths = _extract_ngrams(texts.take(row_indices), order)
        # Pack each n-gram with its row index and sort, so each distinct n-gram is looked up only once.
        packed = np.sort(ngrams << 15 | np.repeat(np.arange(len(row_indices)), lengths))
        run_starts = np.flatnonzero(np.diff(packed >> 15, prepend=-1))
        neg_log_probs = -np.log(
            _compute_probabilities(packed[run_starts] >> 15, order, language, lookup)
        )
        totals = np.bincount(
            packed & 0x7FFF,
            np.repeat(neg_log_probs, np.diff(run_starts, append=len(packed))),
        )
        result[row_indices] = np.exp(totals / lengths)
    return result


def _compute_probabilities(
    ngrams: np.ndarray, n: int, language: np.int64, lookup: Lookup
) -> np.ndarray:
    """Return the probability of each n-gram's last byte given the preceding bytes."""
    if n == 0:
        return np.full(len(ngrams), 1 / _ALPHABET)
    suffixes, inverse = np.unique(ngrams & (1 << 8 * (n - 1)) - 1, return_inverse=True)
    discounted_probs = lookup(_xxhash64(language ^ (ngrams | n << _ORDER_SHIFT)), 0.0)
    backoff_weights = lookup(
        _xxhash64(language ^ (ngrams >> 8 | _CONTEXT_TAG | n << _ORDER_SHIFT)), 1.0
    )
    return (
        discounted_probs
        + backoff_weights
        * _compute_probabilities(suffixes, n - 1, language, lookup)[inverse]
    )


def _lookup_values(
    hashes: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float
) -> np.ndarray:
    """Look up the `wanted` hashes by binary search, in ascending order for CPU cache locality."""
    result = np.full(len(wanted), default)
    if len(hashes):
        sort_order = np.argsort(wanted)
        positions = np.minimum(
            np.searchsorted(hashes, wanted[sort_order]), len(hashes) - 1
        )
        result[sort_order] = np.where(
            hashes[positions] == wanted[sort_order], values[positions], default
        )
    return result


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end marker, and the number of n-grams per text."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(
            _BEGIN * (order - 1), texts.cast(pa.binary()), _END, b""
        )
    )
    byte_windows = np.ndarray(len(data), ">i8", bytes(7) + data.tobytes(), strides=(1,))
    return byte_windows.astype(np.int64)[data != _BEGIN[0]] & (
        1 << 8 * order
    ) - 1, np.diff(offsets) - (order - 1)


def _parts(rows: pa.Table) -> Iterator[tuple[pa.Array, pa.Array]]:
    texts = rows["text"].combine_chunks()
    languages = rows["language"].combine_chunks()
    return (
        (texts[row_slice], languages[row_slice]) for row_slice in iter_slices(texts)
    )


def _group_by_language(languages: pa.Array) -> Iterator[tuple[np.int64, np.ndarray]]:
    keys = languages.to_numpy()
    return (
        (language, np.flatnonzero(keys == language)) for language in np.unique(keys)
    )


# The five primes of XXH64.
_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def _xxhash64(keys: np.ndarray) -> np.ndarray:
    """Hash each 64-bit key, matching the output of Spark's `xxhash64`."""
    prime1, prime2, prime3, prime4, prime5 = _PRIMES
    lane = keys.view(np.uint64) * prime2
    state = (lane << 31 | lane >> 33) * prime1 ^ (42 + prime5 + 8)
    state = (state << 27 | state >> 37) * prime1 + prime4
    state = (state ^ state >> 33) * prime2
    state = (state ^ state >> 29) * prime3
    return (state ^ state >> 32).view(np.int64)
