import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from recension.llm import queries
from recension.llm.hamming_join import find_hamming_edges, assign_anchors
from recension.llm.simhash import find_near_duplicates, simhash
from tests.helpers import create_df, sort_rows, get_query_plan, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    numbered,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    words,
)

UINT64_MASK = 2**64 - 1


def reference_simhash(text):
    doc_words = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(doc_words[i : i + 3]) for i in range(max(len(doc_words) - 2, 1))]
        if doc_words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_components(fingerprints, max_distance):
    distinct = set(fingerprints)
    return find_connected_components(
        distinct,
        (
            (a, b)
            for a in distinct
            for b in distinct
            if (a ^ b).bit_count() <= max_distance
        ),
    )


def expected_components(rows):
    doc_fingerprints = [(row["doc_id"], reference_simhash(row["text"])) for row in rows]
    components = brute_force_components(
        (fingerprint for _, fingerprint in doc_fingerprints), 3
    )
    ids_by_component = defaultdict(list)
    for doc_id, fingerprint in doc_fingerprints:
        ids_by_component[components[fingerprint]] += [] if doc_id is None else [doc_id]
    return sort_rows(
        (
            doc_id,
            fingerprint,
            min(ids_by_component[components[fingerprint]], default=None),
        )
        for doc_id, fingerprint in doc_fingerprints
    )


def create_fingerprints_df(spark, fingerprints):
    signed_values = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    return create_df(
        spark, [{"fingerprint": value} for value in signed_values], "fingerprint bigint"
    )


def flip_random_bits(rng, value, count, among=64):
    return value ^ sum(1 << bit for bit in rng.sample(range(among), count))


@pytest.mark.parametrize(
    "distance, tile_side",
    [(3, 4096), (3, 128), (3, 16), (1, 4096), (6, 64), (12, 4096)],
)
def test_hamming_edge_components_match_brute_force(spark, distance, tile_side):
    rng = random.Random(distance)
    fingerprints = {0, 1, UINT64_MASK, 2**63, 2**63 + 2**32 + 1}
    for _ in range(300):
        fingerprint = rng.getrandbits(64)
        fingerprints |= {
            fingerprint,
            flip_random_bits(
                rng, fingerprint, rng.choice([distance, distance, distance + 1])
            ),
        }
    cluster_center = rng.getrandbits(64)
    fingerprints |= {
        flip_random_bits(rng, cluster_center, rng.randint(1, 6), among=24)
        for _ in range(300)
    }
    edges = collect_sorted_rows(
        find_hamming_edges(
            create_fingerprints_df(spark, fingerprints), distance, tile_side
        )
    )
    assert find_connected_components(
        fingerprints, ((a & UINT64_MASK, b & UINT64_MASK) for a, b in edges)
    ) == brute_force_components(fingerprints, distance)


def test_dense_cluster_does_not_emit_all_pairs(spark, as_if_large):
    edges = collect_sorted_rows(
        find_hamming_edges(create_fingerprints_df(spark, range(2048)), 3, tile_side=256)
    )
    assert (
        len(set(find_connected_components(range(2048), edges).values())) == 1
        and len(edges) <= 8 * 2048
    )


def test_anchors_are_exactly_the_codewords_within_hamming_radius(spark):
    def is_codeword(word):
        return not np.bitwise_xor.reduce(
            [0, *(bit + 1 for bit in range(31) if word >> bit & 1)]
        )

    rng = random.Random(0)
    fingerprints = {0, *(rng.getrandbits(63) for _ in range(5))}
    flip_masks = {(1 << i ^ 1 << j) >> 1 for i in range(32) for j in range(32)}
    expected = [
        (fingerprint, 2 * (half ^ mask) + half_index, mask.bit_count() <= 1)
        for fingerprint in fingerprints
        for half_index, half in enumerate(
            [fingerprint >> 1 & 2**31 - 1, fingerprint >> 33]
        )
        for mask in flip_masks
        if is_codeword(half ^ mask)
    ]
    assert collect_sorted_rows(
        assign_anchors(create_fingerprints_df(spark, fingerprints), 3)
    ) == sort_rows(expected)


def test_simhash_of_single_shingle_equals_shingle_hash(spark):
    docs = documents(spark, numbered([" Two\tWÖRDS "]))
    assert docs.select(simhash() == F.xxhash64(F.lit("two wÖrds"))).first()[0]


def test_deduplicates_edge_case_rows_and_exact_and_near_duplicates(spark, as_if_large):
    original = generate_text(7, 3000)
    duplicates = [original] * 60 + [
        f"{original} {generate_text(seed, 4)}" for seed in range(20)
    ]
    rows = make_edge_case_rows() + [
        {"doc_id": 1000 + i, "text": text} for i, text in enumerate(duplicates)
    ]
    docs = documents(spark, rows)
    expected = expected_components(rows)
    groups = find_near_duplicates(docs)
    actual = [
        (doc_id, fingerprint & UINT64_MASK, component)
        for doc_id, fingerprint, component in collect_sorted_rows(groups.components())
    ]
    assert (
        sort_rows(actual) == expected
        and len(
            {fingerprint for _, fingerprint, component in expected if component == 1000}
        )
        > 1
    )

    deduped_df = groups.keep_one(docs)
    assert get_query_plan(deduped_df).count("Exchange hashpartitioning") == 2
    components = brute_force_components(
        (fingerprint for _, fingerprint, _ in expected), 3
    )
    representatives = [
        (components[reference_simhash(text)], doc_id)
        for doc_id, text in collect_sorted_rows(deduped_df, "doc_id", "text")
    ]
    assert deduped_df.columns == docs.columns and len(representatives) == len(
        set(components.values())
    )
    assert set(representatives) == {
        (components[fingerprint], component) for _, fingerprint, component in expected
    }


def test_heavily_duplicated_rows_are_partially_deduplicated_before_shuffle(
    spark, as_if_large
):
    original, duplicate, unrelated = numbered(
        [generate_text(1, 40), generate_text(1, 40), generate_text(2, 40)]
    )
    docs = documents(spark, [original] * 200 + [duplicate] * 200 + [unrelated])
    deduped_df = find_near_duplicates(docs).keep_one(docs)
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        get_query_plan(deduped_df),
    )
    assert collect_sorted_rows(deduped_df, "doc_id") == [(0,), (2,)]


def test_avoids_shuffle_when_few_rows_are_dropped(spark):
    docs = create_df(
        spark,
        numbered(
            [generate_text(1, 40), generate_text(1, 40), None, generate_text(2, 40), ""]
        ),
        DOCUMENT_SCHEMA,
    )
    deduped_df = find_near_duplicates(docs).keep_one(docs)
    assert "Exchange hashpartitioning" not in get_query_plan(deduped_df)
    assert collect_sorted_rows(deduped_df, "doc_id") == [(0,), (2,), (3,)]


def test_empty_input_returns_no_rows(spark):
    groups = find_near_duplicates(documents(spark, []))
    assert (
        groups.components().count()
        == groups.keep_one(documents(spark, [])).count()
        == 0
    )


def test_query_matches_brute_force(spark, data_root):
    expected = expected_components(read_sample_rows(data_root, "documents"))
    actual = collect_sorted_rows(
        queries.near_duplicate_groups(spark, str(data_root / "sf0.001"))
    )
    assert actual == [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    ]
