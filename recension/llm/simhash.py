"""Near-duplicate detection with SimHash (Charikar, 2002).

Documents are linked if their fingerprints are within a small Hamming distance, and groups are the connected components.
Fingerprints are deduplicated before comparison, so any number of exact duplicates costs no more to compare than one.
"""

from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from recension.llm.hamming_join import TILE_SIZE, find_hamming_edges
from recension.llm.tasks import apply_sliced_udf
from recension.llm.texts import sanitize_text
from recension.plans.components import connected_components
from recension.plans.groups import SkewAwareGroups, first_per_group
from recension.plans.scratch import stored
from recension.plans.sizes import broadcast_if_small

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the text's 64-bit fingerprint. Each bit is set if it is set in the XXH64 of more than half of the shingles.

    Shingles are all runs of `shingle_words` words, including duplicates, ASCII-lowercased and joined by spaces.
    A shorter text forms a single shingle. A text with no words has fingerprint 0, which is matched like any other.
    """
    return apply_sliced_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "bigint",
        sanitize_text(text),
    )


@dataclass(frozen=True)
class NearDuplicates:
    """`prints` holds each row's `identity` and `fingerprint`; `leaders` maps fingerprints to their group's lowest identity."""

    prints: DataFrame
    leaders: DataFrame

    def components(self) -> DataFrame:
        """Return one row per document with `doc_id`, `fingerprint` and `component_id`, the lowest id in its group.

        `component_id` is null only if every document in the group has a null id.
        """
        joined_df = SkewAwareGroups(self.prints, ["fingerprint"]).join(
            self.prints, self.leaders
        )
        return joined_df.select(
            "identity.doc_id",
            "fingerprint",
            F.col("leader.doc_id").alias("component_id"),
        )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate the documents that were searched, keeping exactly one row per group: the one with the lowest id.

        The texts are shuffled once if there are duplicate rows (same id and text), or if the keys to drop are too
        large to broadcast. Duplicate rows are dropped before that shuffle, so no single task receives all of them.
        """
        leader_keys = self.leaders.filter("leads").select(
            F.col("leader").alias("identity"), "leads"
        )
        key_counts = (
            self.prints.groupBy("identity")
            .count()
            .join(leader_keys, "identity", "left")
        )
        duplicate_keys = stored(key_counts.filter("leads IS NULL OR count > 1"))
        # Match the materialised key type so the join needs no cast and can reuse the previous step's shuffle.
        doc_key = (
            _document_key()
            .cast(duplicate_keys.schema["identity"].dataType)
            .alias("identity")
        )
        keyed_docs = docs.select(F.struct("*").alias("row"), doc_key)
        if not duplicate_keys.filter("count > 1").isEmpty():
            keyed_docs = first_per_group(keyed_docs, ["identity"], "identity")
        return keyed_docs.join(
            broadcast_if_small(duplicate_keys.filter("leads IS NULL")),
            "identity",
            "anti",
        ).select("row.*")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> NearDuplicates:
    """Group near-duplicate documents. The search is exact: no pair within `max_distance` bits is missed."""
    fingerprints = stored(
        docs.select(
            _document_key(), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    distinct_fingerprints = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    roots = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance, tile_size)
    )
    members = stored(
        distinct_fingerprints.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("root", F.coalesce("root", "fingerprint"))
    )
    component_leaders = stored(
        members.groupBy("root").agg(F.min("first").alias("leader"))
    )
    leaders = SkewAwareGroups(members, ["root"]).join(members, component_leaders)
    return NearDuplicates(
        fingerprints,
        stored(
            leaders.selectExpr("fingerprint", "leader", "`first` = leader AS leads")
        ),
    )


def _document_key() -> Column:
    """Return a key that sorts documents by id, nulls last, and distinguishes different texts that share an id."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("text")
    ).alias("identity")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        # On bytes, `lower` and `split` only handle ASCII letters and whitespace.
        if words := text.lower().split():
            shingles = zip(
                *(words[offset:] for offset in range(min(shingle_words, len(words)))),
                strict=False,
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
            )
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            majority_bits[row] = 2 * bits.sum(axis=0, dtype=np.int32) > len(hashes)
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))
