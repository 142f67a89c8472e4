"""Byte-level BPE encoding and decoding, with frequent corpus words precompiled into a finite-state transducer.

Spark counts the words in the corpus. The most frequent are encoded once and compiled into a `lexicon` file that each
executor memory-maps. Other words fall back to exact BPE merging at encode time. The lexicon is only a cache: token
ids always match those of the `tokenizers` library with `add_special_tokens=False`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recension.llm.byte_vocabulary import SHORT_WORD_BYTES, ByteVocabulary
from recension.llm.byte_words import split_words
from recension.llm.lexicon import Lexicon, compile_lexicon
from recension.llm.tasks import (
    mmap_distributed_file,
    iter_slices,
    apply_streaming_udf,
    distribute_file,
    distribute_library,
)
from recension.llm.texts import (
    concat_lists,
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    flatten_lists,
    sanitize_text,
)
from recension.plans.scratch import stored

LEXICON_WORDS = 100_000


@dataclass(frozen=True)
class BpeCodec:
    """BPE codec that references the vocabulary and lexicon files on the executors by name.

    Token ids are packed into one binary value per text as little-endian uint32. Training data loaders can
    memory-map this format, and Spark copies it in bulk rather than element by element.
    """

    vocabulary_name: str
    lexicon_name: str

    def encode(self, text: Column | str = "text") -> Column:
        """Encode text as token ids (empty for null). Special token strings in the text map to their ids."""
        return apply_streaming_udf(self._encode, "binary", sanitize_text(text))

    def decode(self, ids: Column | str = "ids") -> Column:
        """Decode ids to text (empty for null), keeping special tokens. See `ByteVocabulary.decode` for invalid ids."""
        return apply_streaming_udf(self._decode, "string", F.coalesce(ids, F.lit(b"")))

    def round_trip(self, text: Column | str = "text") -> Column:
        """Encode and decode in one Python worker instead of two, returning a struct of `ids` and `decoded`."""
        return apply_streaming_udf(
            self._round_trip, "ids binary, decoded string", sanitize_text(text)
        )

    def encode_documents(self, docs_df: DataFrame) -> DataFrame:
        """Return one row per document with `doc_id`, `n_tokens` and `ids`."""
        encoded_df = docs_df.select("doc_id", self.encode().alias("ids"))
        return encoded_df.selectExpr(
            "doc_id", "octet_length(ids) DIV 4 AS n_tokens", "ids"
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        vocabulary = _load_vocabulary(self.vocabulary_name)
        words, offsets = split_words(texts, vocabulary.special_tokens)
        dict_array = words.dictionary_encode()
        hits, hit_ids = Lexicon(mmap_distributed_file(self.lexicon_name)).look_up(
            dict_array.dictionary
        )
        misses = np.delete(np.arange(len(dict_array.dictionary)), hits)
        distinct_ids = pa.concat_arrays(
            [hit_ids, vocabulary.merge(dict_array.dictionary.take(misses))]
        )
        order = np.argsort(np.concatenate([hits, misses]))
        ids, id_offsets = flatten_lists(
            concat_lists(
                distinct_ids.take(order[dict_array.indices.to_numpy()]), offsets
            )
        )
        return unflatten_bytes(ids.astype("<u4").view(np.uint8), 4 * id_offsets)

    def _round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self._encode(texts)
        return pa.StructArray.from_arrays([ids, self._decode(ids)], ["ids", "decoded"])

    def _decode(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed_ids)
        if (offsets % 4).any():
            raise ValueError("ids must have four bytes each")
        return _load_vocabulary(self.vocabulary_name).decode(
            unflatten_lists(data.view("<i4"), offsets // 4)
        )


def compile_codec(
    docs_df: DataFrame, tokenizer_path: str, max_lexicon_words: int = LEXICON_WORDS
) -> BpeCodec:
    """Build a codec from a local tokenizer file, with a lexicon of the most frequent words in `docs_df`.

    A word qualifies if it occurs at least twice and has at most `SHORT_WORD_BYTES` bytes. Words tied on frequency
    are all included or all excluded. Together with `max_lexicon_words`, this bounds the data collected to the
    driver and distributed to the executors.
    """
    spark = docs_df.sparkSession
    tokenizer_json = Path(tokenizer_path).read_bytes()
    vocabulary = ByteVocabulary(tokenizer_json)
    distribute_library(spark)
    counts_df = stored(
        docs_df.select(sanitize_text().alias("text"))
        .mapInArrow(
            partial(_count_words, special_tokens=list(vocabulary.special_tokens)),
            "word binary, count bigint",
        )
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .filter("count > 1")
    )
    top_words = (
        counts_df.filter(
            F.col("count") > _find_count_threshold(counts_df, max_lexicon_words)
        )
        .toArrow()["word"]
        .combine_chunks()
    )
    entries = dict(
        zip(top_words.to_pylist(), vocabulary.merge(top_words).to_pylist(), strict=True)
    )
    entries |= {
        token: [token_id] for token, token_id in vocabulary.special_tokens.items()
    }
    return BpeCodec(
        distribute_file(spark, tokenizer_json),
        distribute_file(spark, compile_lexicon(entries)),
    )


def _find_count_threshold(counts_df: DataFrame, max_words: int) -> int:
    """Return the lowest count exceeded by at most `max_words` words.

    A top-k would send `max_words` rows from every task to a single task. A histogram is cheaper, because a corpus
    of n words has fewer than sqrt(2n) distinct counts.
    """
    cumulative_words = (
        F.sum(F.count("*")).over(Window.orderBy(F.desc("count"))).alias("words")
    )
    histogram_df = counts_df.groupBy("count").agg(cumulative_words)
    return (
        histogram_df.filter(F.col("words") > max_words).agg(F.max("count")).first()[0]
        or 0
    )


def _count_words(
    batches: Iterator[pa.RecordBatch], special_tokens: list[bytes]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            words, counts = pc.value_counts(
                split_words(batch["text"][row_slice], special_tokens)[0]
            ).flatten()
            is_short = pc.less_equal(pc.binary_length(words), SHORT_WORD_BYTES)
            yield pa.record_batch({"word": words, "count": counts}).filter(is_short)


@lru_cache(maxsize=1)
def _load_vocabulary(name: str) -> ByteVocabulary:
    return ByteVocabulary(mmap_distributed_file(name).tobytes())
