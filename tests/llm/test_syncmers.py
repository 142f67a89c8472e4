import re
from functools import reduce

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from recension.llm.syncmers import (
    CHAR_SYMBOL_PATTERN,
    Syncmers,
    fingerprint_to_hex,
    jaccard_similarity,
    find_shared_passages,
)
from tests.helpers import collect_dicts, create_df, get_query_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, numbered, generate_text


def word_symbols(text):
    return re.findall(
        r"[^\s\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff]+|\S", text, re.ASCII
    )


def signed_hash(symbols):
    unsigned = reduce(
        lambda seed, symbol: xxh64_intdigest(symbol.encode(), seed), symbols, 42
    )
    return unsigned - (unsigned >> 63 << 64)


def brute_force_anchors(symbols, k, s):
    padded = [""] * (k - 1) + symbols + [""] * (k - 1)
    anchors = []
    for start in range(len(padded) - k + 1 if symbols else 0):
        kmer = padded[start : start + k]
        smer_hashes = [
            signed_hash(kmer[offset : offset + s]) for offset in range(k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            anchors.append({"position": start - (k - 1), "hash": signed_hash(kmer)})
    return anchors


@pytest.mark.parametrize(
    "syncmers, symbols_of",
    [(Syncmers(), word_symbols), (Syncmers(9, 3, CHAR_SYMBOL_PATTERN), list)],
)
def test_anchors_match_brute_force_closed_syncmers(spark, syncmers, symbols_of):
    docs = documents(spark, numbered([*EDGE_CASE_TEXTS, generate_text(0, 2000)]))
    result_df = docs.select(
        "text", syncmers.anchors(), fingerprint_to_hex(syncmers.fingerprint())
    )
    assert not re.search("Python|Arrow", get_query_plan(result_df))
    for text, anchors, hex_fingerprint in collect_sorted_rows(result_df):
        assert anchors == brute_force_anchors(
            symbols_of(text or ""), syncmers.k, syncmers.s
        )
        assert hex_fingerprint == "".join(
            dict.fromkeys(
                f"{anchor['hash'] >> 32 & 0xFFFFFFFF:08x}" for anchor in anchors
            )
        )


def test_long_text_has_expected_anchor_density_and_bounded_gaps(spark):
    ((anchors,),) = collect_sorted_rows(
        documents(spark, numbered([generate_text(1, 200_000)])).select(
            Syncmers().anchors()
        )
    )
    assert len(anchors) / 200_000 == pytest.approx(0.5, abs=0.01)
    assert np.diff([anchor["position"] for anchor in anchors]).max() <= 3


def test_jaccard_similarity_reflects_text_overlap(spark):
    shared, unique_a, unique_b = (generate_text(seed, 1000) for seed in range(3))
    pairs = [
        (shared, shared),
        (f"{shared} {unique_a}", f"{unique_b} {shared}"),
        (shared, unique_b),
        (None, " "),
        (None, "x"),
    ]
    pairs_df = create_df(
        spark,
        [{"n": n, "a": a, "b": b} for n, (a, b) in enumerate(pairs)],
        "n int, a string, b string",
    )
    result_df = pairs_df.select(
        "n",
        jaccard_similarity(Syncmers().fingerprint("a"), Syncmers().fingerprint("b")),
    )
    assert [
        similarity for _, similarity in collect_sorted_rows(result_df)
    ] == pytest.approx([1, 1 / 3, 0, 1, 0], abs=0.02)


def test_shared_passage_maps_to_first_document_without_emitting_all_pairs(
    spark, as_if_large
):
    passage = generate_text(0, 60)
    rows = numbered(
        f"{generate_text(100 + doc_id, 10 + doc_id)} {passage} {generate_text(200 + doc_id, 9)}"
        for doc_id in range(40)
    )
    rows += [rows[5], {"doc_id": None, "text": passage}]
    rows += [{"doc_id": 77, "text": None}, {"doc_id": 78, "text": generate_text(9, 99)}]
    matches = collect_dicts(find_shared_passages(documents(spark, rows)))
    assert sorted((row["doc_id"], row["source_id"]) for row in matches) == [
        (doc_id, 0) for doc_id in range(1, 40)
    ]
    for row in matches:
        assert row["position"] - row["source_position"] == row["doc_id"]
        assert 10 <= row["source_position"] <= 12 and 56 <= row["length"] <= 60


def test_empty_input_returns_no_passages(spark):
    assert find_shared_passages(documents(spark, [])).count() == 0
