"""Helpers for running this package's vectorized code in Spark tasks with bounded memory."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import recension
from recension.plans.scratch import new_scratch_location

# Vectorized code uses tens of bytes of memory per byte of text, so Spark batches are processed in slices of this size.
SLICE_BYTES = 2 * 1024 * 1024
SLICE_ROWS = 4096

_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def iter_slices(values: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or list array into consecutive slices of at most `max_size` bytes or elements.

    A value larger than `max_size` gets its own slice.
    """
    lengths = (
        values.value_lengths()
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return iter_slices_by_length(lengths.fill_null(0).to_numpy(), max_size)


def iter_slices_by_length(
    lengths: np.ndarray, max_size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Like `iter_slices`, but take the lengths of the values instead of the values themselves."""
    end_offsets = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < len(lengths):
        max_stop = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + max_size,
                "right",
            )
        )
        stop = min(max(max_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def release_memory() -> None:
    """Return unused memory to the OS. Arrow and NumPy use separate allocators and cannot reuse each other's memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_sliced_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply `func` to the columns as an Arrow UDF, slicing each batch by the size of the first column."""

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(array[rows] for array in arrays))
                for rows in iter_slices(arrays[0])
            ]
        )

    distribute_library(SparkSession.active())
    return F.arrow_udf(apply, return_type)(*columns)


def apply_streaming_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: Column
) -> Column:
    """Like `apply_sliced_udf`, but stream each slice's result immediately. Use for outputs as large as their input.

    Spark runs each iterator UDF in its own Python worker, whereas other UDFs can share one.
    """

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            yield from (func(array[rows]) for rows in iter_slices(array))

    distribute_library(SparkSession.active())
    return F.arrow_udf(apply, return_type)(column)


def distribute_library(spark: SparkSession) -> None:
    """Ship the library source to the executors once per SparkContext, so it need not be installed on them."""
    if spark.sparkContext in _contexts_with_library:
        return
    root = Path(recension.__file__).parent
    # If the library was imported from an archive, it was submitted with the job and is already on the executors.
    if root.is_dir():
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w", strict_timestamps=False) as archive:
            for source in sorted(root.rglob("*.py")):
                archive.write(source, source.relative_to(root.parent))
        spark.sparkContext.addPyFile(
            _add_spark_file(spark, f"{root.name}-{uuid4().hex}.zip", content.getvalue())
        )
    _contexts_with_library.add(spark.sparkContext)


def distribute_file(spark: SparkSession, content: bytes) -> str:
    """Copy `content` to all current and future executors and return the file name for `mmap_distributed_file`."""
    name = f"{uuid4().hex}.bin"
    spark.sparkContext.addFile(_add_spark_file(spark, name, content))
    return name


def mmap_distributed_file(name: str) -> np.memmap:
    """Memory-map a distributed file read-only, so all tasks on an executor share its pages."""
    return np.memmap(SparkFiles.get(name), np.uint8, "r")


def _add_spark_file(spark: SparkSession, name: str, content: bytes) -> str:
    scratch_dir = new_scratch_location(spark)
    scratch_dir.create(name, content)
    return (scratch_dir / name).absolute()
