"""Text tokenization in Spark tasks using a Hugging Face `tokenizers` file."""

import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from recension.llm.tasks import (
    SLICE_BYTES,
    mmap_distributed_file,
    release_memory,
    iter_slices,
    distribute_file,
)
from recension.llm.texts import (
    lengths_to_offsets,
    concat_lists,
    unflatten_lists,
    flatten_lists,
    extract_words,
)

# Each Python worker caches the token ids of the first words it sees, up to this size. Entries are never evicted.
_CACHE_BYTES = 64 * 1024 * 1024
# `tokenizers` uses hundreds of bytes of memory per byte of text, so keep its batches small.
_MAX_BATCH_BYTES = 64 * 1024
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in a local directory, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class LibraryTokenizer:
    """A tokenizer for use in Spark tasks. It does not add special tokens, truncate or pad."""

    supplied_name: str
    by_word: bool

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, by_word: bool = False
    ) -> "LibraryTokenizer":
        """Read a local tokenizer file and distribute it to the executors.

        With `by_word`, each distinct word is encoded only once, which is several times faster. This is only
        correct for tokenizers that split on whitespace and discard it.
        """
        return cls(distribute_file(spark, Path(path).read_bytes()), by_word)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return _create_encoder(self).encode(texts)


class _TextEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            [
                self._call(texts[rows].to_pylist())
                for rows in iter_slices(texts, _MAX_BATCH_BYTES)
            ]
        )

    def _call(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)


class _WordEncoder(_TextEncoder):
    """Caches token ids per word and encodes uncached words in batches, separated by a dedicated space token."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        tokenizer.add_tokens([AddedToken(" ", normalized=False)])
        self._space = tokenizer.token_to_id(" ")
        self._words = pa.chunked_array([], pa.string())
        self._ids = pa.chunked_array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, word_indices = _dictionary_encode_words(texts)
        release_memory()
        ids = self._of_distinct(words)
        release_memory()
        chunks = (flatten_lists(word_indices[rows]) for rows in iter_slices(texts))
        return pa.concat_arrays(
            [
                ids[:0],
                *(
                    concat_lists(ids.take(indices), offsets)
                    for indices, offsets in chunks
                ),
            ]
        )

    def _of_distinct(self, words: pa.Array) -> pa.ListArray:
        indices = pc.index_in(self._words, words)
        cache_hits = indices.drop_null().to_numpy()
        cached_ids = self._ids.filter(indices.is_valid()).combine_chunks()
        cache_misses = np.delete(np.arange(len(words)), cache_hits)
        new_words = words.take(cache_misses)
        new_ids = [
            self._of_new(new_words[rows])
            for rows in iter_slices(new_words, _MAX_BATCH_BYTES)
        ]
        if new_ids and self._words.nbytes + self._ids.nbytes < _CACHE_BYTES:
            self._words = _append_to_cache(self._words, [new_words])
            self._ids = _append_to_cache(self._ids, new_ids)
        return pa.concat_arrays([cached_ids, *new_ids]).take(
            np.argsort(np.concatenate([cache_hits, cache_misses]))
        )

    def _of_new(self, words: pa.Array) -> pa.ListArray:
        ids = self._call([" ".join(["", *words.to_pylist(), ""])]).flatten().to_numpy()
        space_positions = np.flatnonzero(ids == self._space)
        return unflatten_lists(
            np.delete(ids, space_positions),
            space_positions - np.arange(len(space_positions)),
        )


def _append_to_cache(
    cache: pa.ChunkedArray, new_arrays: list[pa.Array]
) -> pa.ChunkedArray:
    """Return the cache with `new_arrays` appended. Of the existing data, at most one small trailing chunk is copied."""
    chunks = cache.chunks
    if chunks and chunks[-1].nbytes < SLICE_BYTES:
        new_arrays = [chunks.pop(), *new_arrays]
    return pa.chunked_array([*chunks, pa.concat_arrays(new_arrays)])


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct words, and each text as a list of indices into them."""
    word_chunks, word_counts = [], []
    for rows in iter_slices(texts):
        words, row_indices = extract_words(texts[rows].cast(pa.string()))
        word_chunks.append(words)
        word_counts.extend(np.bincount(row_indices, minlength=rows.stop - rows.start))
    encoded = (
        pa.chunked_array(word_chunks, pa.string()).dictionary_encode().combine_chunks()
    )
    return encoded.dictionary, unflatten_lists(
        encoded.indices.to_numpy(), lengths_to_offsets(word_counts)
    )


@lru_cache(maxsize=1)
def _create_encoder(source: LibraryTokenizer) -> _TextEncoder:
    # Each task has a single core, so `tokenizers` must not start its own threads.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(
        mmap_distributed_file(source.supplied_name).tobytes()
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _WordEncoder(tokenizer) if source.by_word else _TextEncoder(tokenizer)
