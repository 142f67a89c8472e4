import tracemalloc
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from recension.llm import dac, queries
from recension.llm.tasks import SLICE_ROWS
from recension.llm.token_file import TokenFile, pack_token_file
from recension.llm.token_store import TOKENS_PER_FILE, TokenStore, _unpack_documents
from recension.llm.tokenizing import LibraryTokenizer, get_tokenizer_path
from tests import helpers
from tests.helpers import create_df, sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    numbered,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)

WORD_BPE = "word_bpe_49k.json"


def reference_tokenize(rows, tokenizer_name, end_id=2):
    """Return the expected (doc_id, start, n_tokens, packed token IDs) tuples in token store order."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    sorted_docs = sort_rows((row["doc_id"], row["text"] or "") for row in rows)
    encoded_docs = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        for _, text in sorted_docs
    ]
    starts = accumulate(map(len, encoded_docs), initial=0)
    return [
        (doc_id, start, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (doc_id, _), start, token_ids in zip(
            sorted_docs, starts, encoded_docs, strict=False
        )
    ]


def measure_peak_memory(func):
    """Call `func` and return its result and the peak bytes allocated by Python and NumPy."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def pack_tokens(tokens, doc_offsets):
    return pack_token_file(
        (0, 0), range(len(doc_offsets) - 1), doc_offsets, np.array_split(tokens, 32)
    )


@pytest.fixture(scope="module")
def full_file():
    """Return TOKENS_PER_FILE tokens with a Zipf-like distribution, as in real text, and their document offsets."""
    tokens = (
        49_000 ** np.random.default_rng(0).random(TOKENS_PER_FILE, np.float32)
    ).astype("<u4")
    return tokens, np.array([*range(0, TOKENS_PER_FILE, 1001), TOKENS_PER_FILE])


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 2**32),
    st.integers(0, 3000),
    st.sampled_from([dac.WIDTHS, (1, 2, 4, 1, 8, 8, 8), (2,) * 16]),
)
def test_dac_round_trip_and_random_access(seed, count, widths):
    rng = np.random.default_rng(seed)
    values = (rng.integers(0, 2**32, count) >> rng.integers(0, 33, count)).astype(
        np.uint32
    )
    levels = dac.encode(values, widths)
    indices = rng.permutation(count)
    assert np.array_equal(dac.decode(levels, count), values)
    assert np.array_equal(dac.decode_at(levels, indices), values[indices])


@pytest.mark.parametrize("widths", [dac.WIDTHS, (1, 2, 4, 1, 8, 8, 8), (2,) * 16])
@pytest.mark.parametrize("count", [1, 512, 600_001])
def test_dac_decodes_arbitrary_ranges(count, widths):
    rng = np.random.default_rng(count)
    values = (rng.integers(0, 2**32, count) >> rng.integers(0, 33, count)).astype(
        np.uint32
    )
    levels = dac.encode(values, widths)
    for start, stop in [
        (0, count),
        (count - 1, count),
        (count, count),
        *np.sort(rng.integers(0, count, (20, 2))),
    ]:
        assert np.array_equal(
            dac.decode(levels, stop - start, start), values[start:stop]
        )


def test_out_of_bounds_range_raises_index_error():
    token_file = TokenFile(pack_tokens(np.arange(100), np.array([0, 100])))
    assert token_file.tokens().tolist() == list(range(100))
    assert token_file.tokens(97).tolist() == [97, 98, 99]
    for start, stop in [(-1, 5), (6, 5), (0, 101)]:
        with pytest.raises(IndexError):
            token_file.tokens(start, stop)


def test_packing_full_file_has_bounded_peak_memory(full_file):
    _, peak_bytes = measure_peak_memory(lambda: pack_tokens(*full_file))
    assert peak_bytes < 6 * TOKENS_PER_FILE


def test_reading_full_file_does_not_materialize_all_tokens(full_file):
    tokens, doc_offsets = full_file
    batches = _unpack_documents(
        [
            pa.record_batch(
                {"path": ["files/one"], "content": [pack_tokens(tokens, doc_offsets)]}
            )
        ]
    )
    rows = (row for batch in batches for row in batch.to_pylist())
    actual, peak_bytes = measure_peak_memory(
        lambda: [(row["doc_id"], row["offset"], zlib.crc32(row["ids"])) for row in rows]
    )
    assert actual == [
        (doc_id, doc_offsets[doc_id], zlib.crc32(ids))
        for doc_id, ids in enumerate(np.split(tokens, doc_offsets[1:-1]))
    ]
    assert peak_bytes < tokens.nbytes / 3


def test_dac_rejects_values_exceeding_total_bit_width():
    with pytest.raises(ValueError, match="12 bits"):
        dac.encode(np.array([4096], np.uint32), (8, 4))


@pytest.mark.parametrize(
    "name, by_word", [(WORD_BPE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_across_multiple_files(
    spark, tmp_path, name, by_word
):
    tokenizer = LibraryTokenizer.load(spark, get_tokenizer_path(name), by_word)
    with helpers.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        docs = documents(spark, make_edge_case_rows())
        store = TokenStore.write(
            docs, str(tmp_path / "store"), tokenizer, 70_000, file_tokens=400
        )
    expected = reference_tokenize(make_edge_case_rows(), name, 70_000)
    assert collect_sorted_rows(store.documents()) == expected

    corpus = np.frombuffer(b"".join(ids for *_, ids in expected), "<u4")
    valid_positions = [*range(0, len(corpus), 97), len(corpus) - 1]
    positions_df = create_df(
        spark,
        [{"position": pos} for pos in [*valid_positions, 0, -1, len(corpus), None]],
        "position bigint",
    )
    assert collect_sorted_rows(store.tokens_at(positions_df)) == [
        (pos, corpus[pos]) for pos in sorted(set(valid_positions))
    ]

    index = collect_sorted_rows(store.index(), "start", "n_tokens", "file")
    assert len(index) > 8
    start, _, file_name = index[3]
    lookup_df = store.tokens_at(
        create_df(spark, [{"position": start}], "position bigint")
    )
    assert collect_sorted_rows(lookup_df) == [(start, corpus[start])]
    assert [
        path.rpartition("/")[2]
        for path in lookup_df.inputFiles()
        if "/store/files/" in path
    ] == [file_name]
    assert store.tokens_at(
        create_df(spark, [{"position": -1}], "position bigint")
    ).isEmpty()
    for start, count, file_name in index:
        token_file = TokenFile.open(str(tmp_path / "store" / "files" / file_name))
        assert np.array_equal(
            token_file.take(np.arange(count)[::-1]), corpus[start : start + count][::-1]
        )
        with pytest.raises(IndexError):
            token_file.take([count])


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    tokenizer = LibraryTokenizer.load(spark, get_tokenizer_path(WORD_BPE))
    assert (
        TokenStore.write(documents(spark, []), str(tmp_path), tokenizer, 2)
        .documents()
        .count()
        == 0
    )
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(documents(spark, []), str(tmp_path), tokenizer, 2)


def test_blank_texts_store_only_eos_tokens(spark, tmp_path):
    rows = [{"doc_id": 1, "text": None}, {"doc_id": 2, "text": " "}]
    tokenizer = LibraryTokenizer.load(spark, get_tokenizer_path(WORD_BPE), by_word=True)
    store = TokenStore.write(documents(spark, rows), str(tmp_path), tokenizer, 2)
    assert collect_sorted_rows(store.documents()) == reference_tokenize(rows, WORD_BPE)


def test_token_ids_are_consistent_across_slices_and_batches(spark, tmp_path):
    rows = numbered(
        [
            *[" "] * SLICE_ROWS,
            *(generate_text(seed, seed % 9) for seed in range(3 * SLICE_ROWS)),
        ]
    )
    tokenizer = LibraryTokenizer.load(spark, get_tokenizer_path(WORD_BPE), by_word=True)
    with helpers.settings(spark, {"spark.sql.shuffle.partitions": 1}):
        store = TokenStore.write(documents(spark, rows), str(tmp_path), tokenizer, 2)
    assert collect_sorted_rows(store.documents()) == reference_tokenize(rows, WORD_BPE)


def test_query_matches_reference_tokenizer(spark, data_root):
    rows = read_sample_rows(data_root, "documents")
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_tokenize(rows, WORD_BPE)
    ]
    assert (
        collect_sorted_rows(
            queries.token_store_contents(spark, str(data_root / "sf0.001"))
        )
        == expected
    )
