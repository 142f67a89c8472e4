"""Load landed CSV files into the history: a single day, all pending days, or a full rebuild.

A day's codes, history, changed records and ledger row are committed atomically. An interrupted load therefore
leaves the warehouse unchanged, and reruns are idempotent: no file is applied or logged twice.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date

from recension import tables
from recension.crime import CODES, REPORTS
from recension.jobs.code_list import (
    upsert_code_files,
    list_pending_code_files,
    refresh_codes,
)
from recension.jobs.indexing import ALL_COLUMNS_SPEC, merge_and_index_day
from recension.jobs.merging import build_history, merge_days, refresh_index
from recension.jobs.staging import (
    StagedFiles,
    attempt_to_day,
    last_loaded,
    log,
    stage_files,
)
from recension.operators.ledger import LoadAttempt, LoadStatus
from recension.plans.scratch import ScratchSpace
from recension.sources.landing import list_dated_files
from recension.sources.warehouse import Transaction, WarehouseVersion, Warehouse
from recension.spec import DAY_GRAINED_RULES, STANDARD_RULES, Rules, TableSpec

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparedLoad:
    """A load whose tables are written but not yet committed, so readers cannot see them."""

    draft: Transaction
    attempts: list[LoadAttempt]

    def publish(self) -> list[LoadAttempt]:
        log(self.draft, self.attempts)
        self.draft.publish()
        for attempt in self.attempts:
            _LOG.info("%s: %s", attempt.filename, attempt.status)
        return self.attempts


@dataclass(frozen=True)
class Loader:
    """Loads dated files from the landing `folder` into a warehouse.

    For crime reports, each day's code file is applied first. An invalid code file blocks that day's reports,
    but a missing one does not. Set `with_codes=False` to skip code files.
    """

    warehouse: Warehouse
    folder: str
    spec: TableSpec = REPORTS
    rules: Rules = STANDARD_RULES
    with_codes: bool = True
    _indexed: bool = False

    @classmethod
    def indexed(
        cls, warehouse: Warehouse, folder: str, multiline: bool = False
    ) -> "Loader":
        """Create a daily-grain crime report loader that tracks all columns and keeps the shared index in sync."""
        return cls(
            warehouse,
            folder,
            replace(ALL_COLUMNS_SPEC, multiline=multiline),
            DAY_GRAINED_RULES,
            _indexed=True,
        )

    def catch_up(self) -> list[LoadAttempt]:
        """Attempt to load every file dated after the last load, oldest first."""
        return self.load(self.landed())

    def load(self, filenames: Sequence[str]) -> list[LoadAttempt]:
        """Attempt to load the given files that are dated after the last load. Invalid files change no data."""
        return [
            attempt
            for prepared in self.prepare(filenames)
            for attempt in prepared.publish()
        ]

    def landed(self) -> list[str]:
        return list_dated_files(self.warehouse.spark, self.folder, self.spec)

    def outstanding(
        self, filenames: Sequence[str], warehouse_version: WarehouseVersion
    ) -> list[str]:
        """Return the filenames dated after the last load. Loading an older file would overwrite newer data."""
        last_loaded_date = last_loaded(warehouse_version)
        return [
            name
            for name in filenames
            if (day := self.spec.file_date(name))
            and (not last_loaded_date or day > last_loaded_date)
        ]

    def prepare(self, filenames: Sequence[str]) -> Iterator[PreparedLoad]:
        """Yield the uncommitted steps of `load`. Each must be published before the next is requested.

        An invalid file is logged with the next valid one, or at the end. Until then it remains pending,
        so a restart would retry and log it.
        """
        txn = self._draft()
        with ScratchSpace(txn.spark) as scratch:
            staged, staged_codes = self._stage(
                txn, self.outstanding(filenames, txn), scratch
            )
            unlogged_attempts, codes_applied_through = [], date.min
            for staged_attempt in staged.attempts:
                attempt = (
                    self._merge(txn, staged, staged_attempt)
                    if staged_attempt.status is LoadStatus.SUCCESS
                    else staged_attempt
                )
                unlogged_attempts.append(attempt)
                if attempt.status is LoadStatus.SUCCESS:
                    self._apply_codes(
                        txn,
                        staged_codes.between(codes_applied_through, attempt.file_date),
                    )
                    yield PreparedLoad(txn, unlogged_attempts)
                    txn, unlogged_attempts, codes_applied_through = (
                        txn.following(),
                        [],
                        attempt.file_date,
                    )
            remaining_codes = staged_codes.between(codes_applied_through, date.max)
            if unlogged_attempts or remaining_codes.attempts:
                self._apply_codes(txn, remaining_codes)
                yield PreparedLoad(txn, unlogged_attempts)

    def rebuild(self) -> list[LoadAttempt]:
        """Rebuild the history, changed records and ledger from the files in the landing folder.

        Raises instead of overwriting a non-empty history if no file is valid.
        """
        txn = self._draft()
        with ScratchSpace(txn.spark) as scratch:
            staged, staged_codes = self._stage(txn, self.landed(), scratch)
            self._apply_codes(txn, staged_codes)
            merge_attempts = build_history(
                txn, staged.snapshots, staged.sound_days, self.spec, self.rules
            )
        if self._indexed:
            refresh_index(txn, self.spec)
        txn.clear(tables.LEDGER, tables.LEDGER_SCHEMA)
        attempts = sorted(
            merge_attempts + staged.failures, key=lambda attempt: attempt.file_date
        )
        return PreparedLoad(txn, attempts).publish()

    @property
    def _takes_codes(self) -> bool:
        return self.with_codes and self.spec.prefix == REPORTS.prefix

    def _stage(
        self, txn: Transaction, filenames: Sequence[str], scratch: ScratchSpace
    ) -> tuple[StagedFiles, StagedFiles]:
        """Stage the given files and any pending code files. A valid file is rejected if its day's code file fails."""
        pending_code_files = (
            list_pending_code_files(
                txn, self.folder, set(map(self.spec.file_date, filenames))
            )
            if self._takes_codes
            else []
        )
        staged_codes = stage_files(
            txn.spark, self.folder, pending_code_files, CODES, scratch
        )
        staged = stage_files(txn.spark, self.folder, filenames, self.spec, scratch)
        blocked_dates = {attempt.file_date for attempt in staged_codes.failures} - {
            failure.file_date for failure in staged.failures
        }
        attempts = [
            (
                replace(attempt, status=LoadStatus.FAULTY_CODES)
                if attempt.file_date in blocked_dates
                else attempt
            )
            for attempt in staged.attempts
        ]
        return replace(staged, attempts=attempts), staged_codes

    def _apply_codes(self, txn: Transaction, staged_codes: StagedFiles) -> None:
        if self._takes_codes:
            upsert_code_files(txn, staged_codes)

    def _draft(self) -> Transaction:
        txn = self.warehouse.draft()
        for table in (tables.HISTORY, tables.CHANGED_RECORDS):
            txn.create(table, self.spec.history_schema)
        return txn

    def _merge(
        self, txn: Transaction, staged: StagedFiles, staged_attempt: LoadAttempt
    ) -> LoadAttempt:
        try:
            if self._indexed:
                result = merge_and_index_day(
                    txn, staged.snapshots, attempt_to_day(staged_attempt)
                )
            else:
                [result] = merge_days(
                    txn,
                    staged.snapshots,
                    [attempt_to_day(staged_attempt)],
                    self.spec,
                    self.rules,
                )
        except Exception:
            with self.warehouse.publishing() as error_log_txn:
                log(
                    error_log_txn,
                    [replace(staged_attempt, status=LoadStatus.DATABASE_ERROR)],
                )
            raise
        return result.as_attempt(self.spec)


def daily_load(
    warehouse: Warehouse,
    folder: str,
    file_date: date | None = None,
    rules: Rules = STANDARD_RULES,
    spec: TableSpec = REPORTS,
) -> LoadAttempt | None:
    """Refresh the code list from the day's code file, then load the day's crime reports.

    Reports are only loaded if the code file is valid. `file_date` defaults to today. Returns the logged attempt,
    or None without making changes if this day or a later one is already loaded.
    """
    file_date = file_date or date.today()
    loader = Loader(warehouse, folder, spec, rules, with_codes=False)
    pending_files = loader.outstanding([spec.filename(file_date)], warehouse.latest())
    if not pending_files:
        _LOG.info("%s or a later day is loaded already", file_date)
        return None
    [code_attempt] = refresh_codes(warehouse, folder, [CODES.filename(file_date)])
    if code_attempt.status is not LoadStatus.SUCCESS:
        with warehouse.publishing() as txn:
            txn.create(tables.HISTORY, REPORTS.history_schema)
            log(txn, [code_attempt])
        return code_attempt
    return next(iter(loader.load(pending_files)), None)
