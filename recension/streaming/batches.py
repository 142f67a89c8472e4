"""Apply micro-batches to a warehouse with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from recension.sources.filesystem import Location
from recension.sources.warehouse import Transaction, Warehouse

MAX_FOLDERS = 24


def start(
    source: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a stream that runs every `trigger_interval` or, if None, processes all available input and stops.

    The checkpoint is stored in the warehouse under `name`, so a restarted stream resumes where it left off.
    """
    writer = source.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", str(warehouse.root / "_streams" / name)
    ).start()


def start_merge_stream(
    source: DataFrame,
    warehouse: Warehouse,
    name: str,
    merge_batch: Callable[[Transaction, DataFrame], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a stream that commits each micro-batch as one warehouse version.

    After a restart, Spark replays any batch it had not yet marked as complete. The batch ID is committed
    atomically with the table changes, so an already applied batch is detected and skipped.
    """
    last_batch_key = f"last batch of {name}"

    def merge_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        txn = warehouse.draft()
        if batch_id > txn.notes.get(last_batch_key, -1):
            merge_batch(txn, batch_df)
            txn.notes[last_batch_key] = batch_id
            txn.publish()

    return start(source, warehouse, name, merge_idempotently, trigger_interval)


def append_and_compact(
    txn: Transaction,
    table: str,
    rows: DataFrame,
    reduce_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Append a batch's rows. If the table then has over `MAX_FOLDERS` directories, compact the newest into one.

    Compaction is size-tiered: an older directory is included only once the newer ones add up to its size,
    so large directories are rarely rewritten.
    """
    schema = txn.append(table, rows).schema
    paths = txn.folders(table)
    if len(paths) > MAX_FOLDERS:
        sizes = [Location(txn.spark, path).size() for path in paths]
        start_index = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        recent_df = txn.spark.read.schema(schema).parquet(*paths[start_index:])
        txn.replace_newest(table, len(paths) - start_index, reduce_fn(recent_df))
