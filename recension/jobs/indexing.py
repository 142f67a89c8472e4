"""Daily-grain load that tracks changes in all columns and keeps the shared location and time index in sync."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recension import tables
from recension.crime import REPORTS
from recension.jobs.merging import (
    DayMergeResult,
    get_history_stats,
    merge_days,
    read_history,
)
from recension.jobs.staging import last_loaded, log
from recension.operators import master_index
from recension.operators.diff import find_changed_rows, new_records
from recension.operators.versioning import LoadDay, build_first_versions, with_row_ids
from recension.plans.scratch import ScratchSpace
from recension.sources.warehouse import Transaction, Warehouse
from recension.spec import DAY_GRAINED_RULES

ALL_COLUMNS_SPEC = REPORTS.tracking_everything()


def indexed_load(warehouse: Warehouse, snapshots_df: DataFrame, day: LoadDay) -> None:
    """Atomically load one staged day into the history and the index, unless it or a later day is already loaded."""
    txn = warehouse.draft()
    if (last_loaded_date := last_loaded(txn)) and last_loaded_date >= day.date:
        return
    log(txn, [merge_and_index_day(txn, snapshots_df, day).as_attempt(ALL_COLUMNS_SPEC)])
    txn.publish()


def merge_and_index_day(
    txn: Transaction, snapshots_df: DataFrame, day: LoadDay
) -> DayMergeResult:
    """Merge one day into the transaction's history, then expire and add index entries based on the result."""
    old_history = read_history(txn, ALL_COLUMNS_SPEC)
    _, last_row_id = get_history_stats(txn, old_history)
    [result] = merge_days(txn, snapshots_df, [day], ALL_COLUMNS_SPEC, DAY_GRAINED_RULES)
    merged_df = txn.read(tables.HISTORY)

    closed_condition = f"NOT current_flag AND end_date = TIMESTAMP_NTZ '{day.date - timedelta(days=1)}'"
    superseded_df = (
        merged_df.filter(closed_condition)
        .select("row_id")
        .join(old_history.rows.filter(closed_condition), "row_id", "anti")
    )
    new_entries_df = master_index.build_entries(
        merged_df.filter(f"row_id > {last_row_id}L AND dup_ver = 1")
    ).drop("id")
    index_df = txn.read(tables.MASTER_INDEX, tables.MASTER_INDEX_SCHEMA)
    with ScratchSpace(txn.spark) as scratch:
        updated_index_df = master_index.expire(
            index_df, scratch.measured(superseded_df), day.date
        )
        txn.replace(tables.MASTER_INDEX, updated_index_df.unionByName(new_entries_df))
    return result


def add_new_reports(
    txn: Transaction, snapshots_df: DataFrame, day: LoadDay
) -> DataFrame:
    """Append the day's new reports to the history and the index, and return their index entries."""
    history = read_history(txn, ALL_COLUMNS_SPEC)
    _, last_row_id = get_history_stats(txn, history)
    new_reports_df = new_records(
        with_row_ids(snapshots_df, [day], last_row_id), history
    )
    entries_df = master_index.build_entries(
        txn.append(
            tables.HISTORY, build_first_versions(new_reports_df, ALL_COLUMNS_SPEC)
        )
    )
    txn.append(tables.MASTER_INDEX, entries_df.drop("id"))
    return entries_df


def expire_index_entries(
    txn: Transaction, snapshots_df: DataFrame, day: LoadDay
) -> DataFrame:
    """Expire the index entries of versions superseded by the day's snapshot, and return the full index."""
    history = read_history(txn, ALL_COLUMNS_SPEC)
    changed_keys_df = find_changed_rows(
        snapshots_df.filter(F.col("file_date") == F.lit(day.date)), history
    ).select(*history.key)
    index_df = txn.read(tables.MASTER_INDEX, tables.MASTER_INDEX_SCHEMA)
    return txn.replace(
        tables.MASTER_INDEX,
        master_index.expire(
            index_df, history.of_keys(changed_keys_df).current(), day.date
        ),
    )
