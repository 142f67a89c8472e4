"""Jobs for staging raw files as typed rows: validate files, archive valid ones and quarantine malformed lines."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recension import tables
from recension.operators import ledger
from recension.operators.ledger import LoadAttempt, LoadStatus
from recension.operators.validation import get_malformed_lines, validate_files
from recension.operators.versioning import LoadDay
from recension.plans.scratch import ScratchSpace
from recension.plans.sizes import create_empty_df
from recension.sources.csv_lines import parse_lines
from recension.sources.landing import file_date_sql, list_dated_files, read_parsed_lines
from recension.sources.warehouse import Transaction, WarehouseVersion, Warehouse
from recension.spec import TableSpec

# Every load reads the ledger and appends a folder to it. Above this limit, the folders are compacted into one.
MAX_LEDGER_FOLDERS = 30


@dataclass(frozen=True)
class StagedFiles:
    """Staging result: one load attempt per file, oldest first, and the records from the valid files."""

    attempts: list[LoadAttempt]
    snapshots: DataFrame

    @property
    def sound_days(self) -> list[LoadDay]:
        return [
            attempt_to_day(attempt)
            for attempt in self.attempts
            if attempt.status is LoadStatus.SUCCESS
        ]

    @property
    def failures(self) -> list[LoadAttempt]:
        return [
            attempt
            for attempt in self.attempts
            if attempt.status is not LoadStatus.SUCCESS
        ]

    def between(self, after: date, until: date) -> "StagedFiles":
        """Return the files dated between `after` (exclusive) and `until` (inclusive)."""
        attempts = [
            attempt for attempt in self.attempts if after < attempt.file_date <= until
        ]
        file_dates = [attempt.file_date for attempt in attempts]
        return StagedFiles(
            attempts, self.snapshots.filter(F.col("file_date").isin(file_dates))
        )


def attempt_to_day(attempt: LoadAttempt) -> LoadDay:
    return LoadDay(
        attempt.file_date,
        first_line=1,
        last_line=attempt.records,
        records=attempt.records,
    )


def stage_files(
    spark: SparkSession,
    folder: str,
    names: Sequence[str],
    spec: TableSpec,
    scratch: ScratchSpace,
) -> StagedFiles:
    """Read and validate the given dated files. The result is only usable while `scratch` is open."""
    if not names:
        return StagedFiles([], create_empty_df(spark, spec.snapshot_schema))
    landed = set(list_dated_files(spark, folder, spec))
    parsed_df = read_parsed_lines(
        spark, folder, [name for name in names if name in landed], spec, scratch
    )
    attempts_by_name = {
        attempt.filename: attempt for attempt in _validate_files(parsed_df, spec)
    }
    # Treat a file with no lines, not even a header, as a failed download rather than an empty snapshot.
    attempts = [
        attempts_by_name.get(name)
        or LoadAttempt(
            name,
            spec.file_date(name),
            LoadStatus.FORMAT_ERROR if name in landed else LoadStatus.MISSING_FILE,
            0,
        )
        for name in sorted(set(names))
    ]
    valid_files = [
        attempt.filename for attempt in attempts if attempt.status is LoadStatus.SUCCESS
    ]
    snapshots_df = parsed_df.filter(
        F.col("filename").isin(valid_files) & F.expr("pos > 0")
    ).selectExpr("file_date", "pos AS line_num", *spec.columns)
    return StagedFiles(attempts, snapshots_df)


def log(
    txn: Transaction, attempts: Sequence[LoadAttempt], table: str = tables.LEDGER
) -> None:
    """Append load attempts to a ledger table. They are committed with the rest of the transaction."""
    txn.create(table, tables.LEDGER_SCHEMA)
    if attempts:
        txn.append(table, ledger.build_ledger_rows(txn.spark, attempts))
    if len(txn.folders(table)) > MAX_LEDGER_FOLDERS:
        txn.replace(table, txn.read(table).coalesce(1))


def last_loaded(version: WarehouseVersion) -> date | None:
    """Return the latest loaded date in this warehouse version's ledger."""
    return ledger.last_loaded(version.read(tables.LEDGER, tables.LEDGER_SCHEMA))


def archive_snapshots(
    warehouse: Warehouse, folder: str, spec: TableSpec, file_date: date | None = None
) -> list[LoadAttempt]:
    """Archive the valid files in `folder`, or only the one for `file_date`, as typed snapshots.

    A rerun overwrites the same days. Each file's load attempt is recorded in the staging ledger and returned.
    """
    spark = warehouse.spark
    names = (
        [spec.filename(file_date)]
        if file_date
        else list_dated_files(spark, folder, spec)
    )
    with ScratchSpace(spark) as scratch, warehouse.publishing() as txn:
        staged = stage_files(spark, folder, names, spec, scratch)
        txn.replace_days(
            tables.SNAPSHOTS, staged.snapshots, [day.date for day in staged.sound_days]
        )
        log(txn, staged.attempts, tables.STAGING_LEDGER)
    return staged.attempts


def quarantine(warehouse: Warehouse, lines_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Quarantine malformed lines with their raw bytes so the source files can be repaired."""
    with warehouse.publishing() as txn:
        return txn.replace(
            tables.QUARANTINE, get_malformed_lines(parse_lines(lines_df, spec))
        )


def record_validation_results(
    warehouse: Warehouse, lines_df: DataFrame, spec: TableSpec
) -> list[LoadAttempt]:
    """Validate the files in `lines_df` dated after the last load and record each result.

    Only the ledger is updated. Use this when the history is maintained by another process.
    """
    with warehouse.publishing() as txn:
        high_watermark = last_loaded(txn)
        date_filter = f"> DATE '{high_watermark}'" if high_watermark else "IS NOT NULL"
        attempts = _validate_files(
            parse_lines(lines_df.filter(f"{file_date_sql(spec)} {date_filter}"), spec),
            spec,
        )
        log(txn, attempts)
    return attempts


def _validate_files(parsed_df: DataFrame, spec: TableSpec) -> list[LoadAttempt]:
    return [
        LoadAttempt(
            row.filename,
            spec.file_date(row.filename),
            LoadStatus(row.etl_status),
            row.records,
        )
        for row in sorted(validate_files(parsed_df, spec).collect())
    ]
