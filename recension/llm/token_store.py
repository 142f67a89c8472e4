"""Binary storage for a tokenized corpus, with random access to every token.

A store is a directory with token files (see `token_file`) under `files` and a Parquet table `index` that records
each file's start offset in the corpus. Both are committed by Spark's built-in writers, so a store works on any file
system Spark supports and task retries leave no orphaned files. The index is written last, so a store without one
is incomplete.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recension.llm import dac
from recension.llm.tasks import (
    SLICE_BYTES,
    release_memory,
    iter_slices,
    iter_slices_by_length,
    distribute_library,
)
from recension.llm.texts import (
    lengths_to_offsets,
    unflatten_bytes,
    flatten_lists,
    sanitize_text,
)
from recension.llm.token_file import TokenFile, pack_token_file
from recension.llm.tokenizing import LibraryTokenizer
from recension.plans import along
from recension.plans.ordered import with_global_window_columns
from recension.plans.scratch import stored
from recension.plans.sizes import broadcast_if_small, create_empty_df

TOKENS_PER_FILE = 16 * 1024 * 1024

_SUMMARY_SCHEMA = "file string, place array<bigint>, first_doc_id bigint, last_doc_id bigint, n_tokens bigint"
_TOKEN_LOOKUP_SCHEMA = "position bigint, token bigint"
_POSITION_BUCKET_SIZE = 1024 * 1024
_SLICE_TOKENS = SLICE_BYTES // 4

_TokenChunk = tuple[int, pa.Array, np.ndarray, np.ndarray]


class TokenStore:
    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        distribute_library(spark)

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer: LibraryTokenizer,
        end_id: int,
        file_tokens: int = TOKENS_PER_FILE,
        widths: Sequence[int] = dac.WIDTHS,
    ) -> "TokenStore":
        """Write each document's token ids, followed by `end_id`, to a new store in ascending `doc_id` order.

        Null ids sort first, and ties are broken by text. Each file holds whole documents totalling about
        `file_tokens` tokens, which bounds task memory.
        """
        store = cls(docs.sparkSession, path)
        pack = partial(
            _pack_files,
            tokenizer=tokenizer,
            end_id=end_id,
            file_tokens=file_tokens,
            widths=widths,
        )
        contents = (
            docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
            .mapInArrow(pack, "content binary")
        )
        # Spark has no raw binary writer, but its text writer outputs each value unchanged and appends a line feed.
        writer = contents.select(F.col("content").cast("string")).write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(f"{path}/files", compression="none")

        summaries = stored(store._files().mapInArrow(_summarize_files, _SUMMARY_SCHEMA))
        index = with_global_window_columns(
            summaries, ["place"], end=along.running_sum("n_tokens")
        )
        columns = (
            "file",
            "first_doc_id",
            "last_doc_id",
            "`end` - n_tokens AS start",
            "n_tokens",
        )
        index.selectExpr(*columns).write.parquet(f"{path}/index")
        return store

    def index(self) -> DataFrame:
        """Return one row per `file` with its first and last document ids, corpus offset (`start`) and token count."""
        return self._spark.read.parquet(f"{self._path}/index")

    def documents(self) -> DataFrame:
        """Read each document's `doc_id`, `start`, `n_tokens` and `ids` (packed as little-endian uint32)."""
        schema = (
            "file string, doc_id bigint, offset bigint, n_tokens bigint, ids binary"
        )
        return (
            self._files()
            .mapInArrow(_unpack_documents, schema)
            .join(broadcast_if_small(self.index().select("file", "start")), "file")
            .select(
                "doc_id",
                (F.col("start") + F.col("offset")).alias("start"),
                "n_tokens",
                "ids",
            )
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the `token` at each distinct corpus `position`. Null and out-of-range positions are dropped.

        Only files that contain a requested position are read.
        """
        buckets = F.expr(
            f"sequence(start DIV {_POSITION_BUCKET_SIZE}, (start + n_tokens - 1) DIV {_POSITION_BUCKET_SIZE})"
        )
        positions_by_file = stored(
            positions.selectExpr("bigint(position) AS position")
            .distinct()
            .withColumn("bucket", F.expr(f"position DIV {_POSITION_BUCKET_SIZE}"))
            .join(self.index().withColumn("bucket", F.explode(buckets)), "bucket")
            .filter("position >= start AND position < start + n_tokens")
            .groupBy("file", "start")
            .agg(F.collect_list("position").alias("positions"))
        )
        # Safe to collect: Spark would list at least this many file names for a full scan of the store.
        file_names = [row.file for row in positions_by_file.select("file").collect()]
        if not file_names:
            return create_empty_df(self._spark, _TOKEN_LOOKUP_SCHEMA)
        files = self._files(file_names).withColumn(
            "file", F.substring_index("path", "/", -1)
        )
        return files.join(broadcast_if_small(positions_by_file), "file").mapInArrow(
            _lookup_tokens, _TOKEN_LOOKUP_SCHEMA
        )

    def _files(self, file_names: Sequence[str] = ()) -> DataFrame:
        """Read the `path` and `content` of the given files, or of all files by default.

        Rows are returned as scanned, because a filter or derived column would make the JVM copy every file again.
        """
        files_dir = f"{self._path}/files"
        files = self._spark.read.format("binaryFile").load(
            [f"{files_dir}/{name}" for name in file_names] or files_dir
        )
        return files.select("path", "content")


def _pack_files(
    batches: Iterator[pa.RecordBatch],
    tokenizer: LibraryTokenizer,
    end_id: int,
    file_tokens: int,
    widths: Sequence[int],
) -> Iterator[pa.RecordBatch]:
    for file_index, chunks in groupby(
        _iter_token_chunks(batches, tokenizer, end_id, file_tokens),
        key=lambda chunk: chunk[0],
    ):
        yield _pack_file((TaskContext.get().partitionId(), file_index), chunks, widths)
        release_memory()


def _pack_file(
    sort_key: tuple[int, int], chunks: Iterator[_TokenChunk], widths: Sequence[int]
) -> pa.RecordBatch:
    _, doc_ids, lengths, tokens = zip(*chunks, strict=True)
    release_memory()
    offsets = lengths_to_offsets(np.concatenate(lengths))
    content = pack_token_file(
        sort_key, pa.concat_arrays(doc_ids).to_pylist(), offsets, tokens, widths
    )
    return pa.record_batch(
        {
            "content": unflatten_bytes(
                np.frombuffer(content, np.uint8), np.array([0, len(content)])
            )
        }
    )


def _iter_token_chunks(
    batches: Iterator[pa.RecordBatch],
    tokenizer: LibraryTokenizer,
    end_id: int,
    file_tokens: int,
) -> Iterator[_TokenChunk]:
    """Yield `(file_index, doc_ids, lengths, tokens)` for each chunk of documents that start in the same file."""
    tokens_seen = 0
    for doc_ids, tokens, offsets in _tokenize_batches(batches, tokenizer, end_id):
        file_indices, starts = np.unique(
            (tokens_seen + offsets[:-1]) // file_tokens, return_index=True
        )
        for file_index, start, stop in zip(
            file_indices, starts, [*starts[1:], len(offsets) - 1], strict=True
        ):
            lengths = np.diff(offsets[start : stop + 1])
            yield int(file_index), doc_ids[start:stop], lengths, tokens[
                offsets[start] : offsets[stop]
            ]
        tokens_seen += len(tokens)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: LibraryTokenizer, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Tokenize documents in slices, yielding the document ids, flattened tokens and offsets of each slice."""
    for batch in batches:
        for rows in iter_slices(batch["text"], 4 * SLICE_BYTES):
            doc_ids, token_ids = batch["doc_id"][rows], tokenizer.encode(
                batch["text"][rows]
            )
            chunks = [
                (doc_ids[span], *_flatten_with_end_token(token_ids[span], end_id))
                for span in iter_slices(token_ids, _SLICE_TOKENS)
            ]
            del token_ids
            release_memory()
            yield from chunks


def _flatten_with_end_token(
    token_ids: pa.ListArray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like `flatten_lists`, but append `end_id` to each list.

    Tokens are downcast to the smallest dtype because they are buffered until a file is full.
    """
    tokens, offsets = flatten_lists(token_ids)
    tokens = np.insert(tokens, offsets[1:], end_id)
    min_dtype = np.promote_types(
        np.min_scalar_type(tokens.max()), np.min_scalar_type(end_id)
    )
    return tokens.astype(min_dtype), offsets + np.arange(len(offsets))


def _opened(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, TokenFile]]:
    """Pair each row with its `TokenFile`, skipping the empty file Spark writes when its first task has no rows."""
    contents = (
        (row, row["content"].as_buffer())
        for batch in batches
        for row in batch.to_struct_array()
    )
    return ((row, TokenFile(content)) for row, content in contents if content.size)


def _get_file_name(row: pa.StructScalar) -> str:
    return row["path"].as_py().rpartition("/")[2]


def _summarize_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, file in _opened(batches):
        first_id = pa.array(file.doc_ids[:1])
        last_id = pa.array(file.doc_ids[-1:])
        name = pa.repeat(_get_file_name(row), 1)
        yield pa.record_batch(
            {
                "file": name,
                "place": [file.place],
                "first_doc_id": first_id,
                "last_doc_id": last_id,
                "n_tokens": [len(file)],
            }
        )


def _unpack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, file in _opened(batches):
        for rows in iter_slices_by_length(np.diff(file.bounds), _SLICE_TOKENS):
            offsets = file.bounds[rows.start : rows.stop + 1]
            yield pa.record_batch(
                {
                    "file": pa.repeat(_get_file_name(row), len(offsets) - 1),
                    "doc_id": pa.array(file.doc_ids[rows]),
                    "offset": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": unflatten_bytes(
                        file.tokens(offsets[0], offsets[-1]).view(np.uint8),
                        4 * (offsets - offsets[0]),
                    ),
                }
            )


def _lookup_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, file in _opened(batches):
        positions = row["positions"].values.to_numpy()
        tokens = file.take(positions - row["start"].as_py())
        yield pa.record_batch({"position": positions, "token": tokens.astype(np.int64)})
