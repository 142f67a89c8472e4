"""Jobs that keep the stored offence code list up to date."""

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame

from recension import tables
from recension.crime import CODES
from recension.jobs.staging import StagedFiles, log, stage_files
from recension.operators import codes
from recension.operators.ledger import LoadAttempt
from recension.plans.scratch import ScratchSpace
from recension.sources.landing import list_dated_files
from recension.sources.warehouse import Transaction, WarehouseVersion, Warehouse

_LOG = logging.getLogger(__name__)


def upsert_codes(draft: Transaction, listings: DataFrame) -> None:
    draft.replace(
        tables.CODES,
        codes.upsert(draft.read(tables.CODES, tables.CODES_SCHEMA), listings),
    )


def upsert_code_files(draft: Transaction, staged: StagedFiles) -> None:
    """Upsert the valid staged code files in date order and log every attempt.

    Attempts go to a separate ledger, because a success in the load ledger would mark that day's reports as loaded.
    """
    draft.create(tables.CODES, tables.CODES_SCHEMA)
    if staged.sound_days:
        upsert_codes(draft, staged.snapshots)
    log(draft, staged.attempts, tables.CODE_LEDGER)
    for attempt in staged.failures:
        _LOG.warning("%s: %s", attempt.filename, attempt.status)


def list_pending_code_files(
    warehouse_version: WarehouseVersion, folder: str, report_days: Collection[date]
) -> list[str]:
    """List the landed code files that were never attempted or are dated on a day whose reports are about to load."""
    landed_files = list_dated_files(warehouse_version.spark, folder, CODES)
    logged_files_df = (
        warehouse_version.read(tables.CODE_LEDGER, tables.LEDGER_SCHEMA)
        .select("filename")
        .distinct()
    )
    attempted_files = (
        {row.filename for row in logged_files_df.collect()} if landed_files else set()
    )
    return [
        name
        for name in landed_files
        if name not in attempted_files or CODES.file_date(name) in report_days
    ]


def refresh_codes(
    warehouse: Warehouse, folder: str, filenames: Sequence[str] | None = None
) -> list[LoadAttempt]:
    """Upsert the given code files, or all in the folder, in date order. An invalid file is rejected entirely."""
    spark = warehouse.spark
    filenames = (
        list_dated_files(spark, folder, CODES) if filenames is None else filenames
    )
    with ScratchSpace(spark) as scratch, warehouse.publishing() as txn:
        staged = stage_files(spark, folder, filenames, CODES, scratch)
        upsert_code_files(txn, staged)
    return staged.attempts


def publish_code_history(warehouse: Warehouse, listings: DataFrame) -> DataFrame:
    """Publish the history of each code's definition, which upserts alone would overwrite."""
    with warehouse.publishing() as txn:
        return txn.replace(tables.CODE_HISTORY, codes.code_history(listings))
