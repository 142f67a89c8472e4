from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from recension.llm import queries
from recension.llm.bpe import compile_codec
from recension.llm.byte_vocabulary import ByteVocabulary
from recension.llm.byte_words import split_words
from recension.llm.lexicon import Lexicon, compile_lexicon
from recension.llm.texts import concat_lists
from recension.llm.tokenizing import get_tokenizer_path
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_rows, read_sample_rows

BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *"' stmdrevl1a.\n\té漢😀\u00a0\u2003\x1c\x85²",
    "'ll",
    "'re",
    "  ",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)
SHORT_WORDS = st.text("ab\0é", max_size=5).map(str.encode)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_BPE))


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary(Path(get_tokenizer_path(BYTE_BPE)).read_bytes())


def encode_packed_ids(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@settings(deadline=None, max_examples=400)
@given(st.lists(TEXTS | st.text("aeht", min_size=50, max_size=200), max_size=5))
def test_split_and_merge_matches_reference_tokenizer(library, vocabulary, texts):
    words, offsets = split_words(
        pa.array(texts, pa.string()), vocabulary.special_tokens
    )
    special_token_ids = {
        token: [token_id] for token, token_id in vocabulary.special_tokens.items()
    }
    ids = list(
        map(
            special_token_ids.get,
            words.to_pylist(),
            vocabulary.merge(words).to_pylist(),
        )
    )
    actual = concat_lists(pa.array(ids, pa.list_(pa.int32())), offsets).to_pylist()
    assert actual == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(50_200, 50_300), max_size=12),
        max_size=4,
    )
)
def test_decode_matches_reference_tokenizer(library, vocabulary, id_lists):
    actual = vocabulary.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert actual == [
        library.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(SHORT_WORDS, st.lists(st.integers(0, 3), max_size=4)),
    st.lists(SHORT_WORDS),
)
def test_lexicon_lookup_matches_source_mapping(entries, extra_words):
    words = [*extra_words, *entries]
    matched_indices, ids = Lexicon(compile_lexicon(entries)).look_up(
        pa.array(words, pa.binary())
    )
    assert matched_indices.tolist() == [
        i for i, word in enumerate(words) if word in entries
    ]
    assert ids.to_pylist() == [entries[word] for word in words if word in entries]


def test_lexicon_shares_suffix_states():
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"": [], b"ed": [8], b"ing": [9]}
    entries = {
        stem + suffix: [stem_id, *ids]
        for stem, stem_id in stems.items()
        for suffix, ids in suffixes.items()
    }
    # States: initial, four shared by the stems, one each after "e", "i" and "in", one after either suffix, and final.
    assert Lexicon(compile_lexicon(entries)).state_count == 10


@pytest.mark.parametrize("lexicon_words", [0, 50, 100_000])
def test_token_ids_are_independent_of_lexicon_size(spark, library, lexicon_words):
    docs_df = documents(spark, make_edge_case_rows())
    codec = compile_codec(docs_df, get_tokenizer_path(BYTE_BPE), lexicon_words)
    actual = collect_sorted_rows(
        codec.encode_documents(docs_df).withColumn("decoded", codec.decode())
    )
    expected = [
        (row["doc_id"], encode_packed_ids(library, row["text"]), row["text"] or "")
        for row in make_edge_case_rows()
    ]
    assert actual == sort_rows(
        (doc_id, len(ids) // 4, ids, text) for doc_id, ids, text in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        queries.compile_production_codec(documents(spark, []))
        .encode_documents(documents(spark, []))
        .count()
        == 0
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteVocabulary(Path(get_tokenizer_path("word_bpe_49k.json")).read_bytes())


def test_query_matches_reference_tokenizer(spark, data_root, library):
    expected = [
        (
            row["doc_id"],
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(row["text"].encode()).hexdigest(),
        )
        for row in read_sample_rows(data_root, "documents")
        for ids in [encode_packed_ids(library, row["text"])]
    ]
    assert collect_sorted_rows(
        queries.bpe_round_trip(spark, str(data_root / "sf0.001"))
    ) == sort_rows(expected)
