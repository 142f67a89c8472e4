"""Monitor the landing directory and load each new file once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recension.jobs.loading import Loader
from recension.operators.ledger import LoadStatus
from recension.streaming.batches import start

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FAILED_FILES = "files that failed since the last load"


def start_landing_stream(
    loader: Loader, interval: str | None = None, files_per_batch: int | None = None
) -> StreamingQuery:
    """Load new files in date order within each micro-batch. Files must arrive atomically, e.g. via a rename.

    Deletes can only be detected from a complete snapshot, so the stream only discovers files and never
    reads their contents. The loader processes each one as it would in a batch run, including code files.
    Failed report files are not retried: after fixing one, load it with `Loader.catch_up`.
    """
    reader = loader.warehouse.spark.readStream.format("binaryFile").schema(
        _LISTING_SCHEMA
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Moved files keep their original modification times, so set maxFileAge high enough that none are skipped.
    files_df = reader.options(recursiveFileLookup=True, maxFileAge="36500d").load(
        loader.folder
    )
    filenames_df = files_df.select(
        F.regexp_extract(
            "path", f"/({loader.spec.filename_pattern})(/[^/]+)?$", 1
        ).alias("name")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # The source orders files by modification time, so also load any landed files dated before this batch's.
        latest_filename = batch_df.agg(F.max("name")).first()[0] or ""
        # A file can reappear when a batch is replayed or its part files span several batches. The ledger
        # filters out files up to the last load, and the transaction notes track later files that failed.
        failed_files = loader.warehouse.latest().notes.get(_FAILED_FILES, [])
        for prepared in loader.prepare(
            [
                name
                for name in loader.landed()
                if name <= latest_filename and name not in failed_files
            ]
        ):
            any_succeeded = any(
                attempt.status is LoadStatus.SUCCESS for attempt in prepared.attempts
            )
            failed_files = (
                []
                if any_succeeded
                else failed_files + [attempt.filename for attempt in prepared.attempts]
            )
            prepared.draft.notes[_FAILED_FILES] = failed_files
            prepared.publish()

    return start(filenames_df, loader.warehouse, "landing", process_batch, interval)
