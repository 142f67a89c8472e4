"""Maintenance jobs for a stored history: rollback, repair and index rebuild."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame

from recension import tables
from recension.functions.text import timestamp_literal
from recension.jobs.merging import (
    INCLUSIVE_END_KEY,
    read_history,
    refresh_derived_tables,
    refresh_index,
    save_row_id_high_water_mark,
)
from recension.operators import ledger, repair
from recension.plans.scratch import ScratchSpace
from recension.sources.warehouse import Warehouse
from recension.spec import TableSpec


def roll_back(warehouse: Warehouse, spec: TableSpec, cutoff: datetime) -> DataFrame:
    """Roll back all loads at or after `cutoff`, including in the shared index, and return the history.

    Any day that starts at or after the cutoff, or that has a version removed, can be reloaded.
    """
    with warehouse.publishing() as txn:
        old_history = read_history(txn, spec)
        save_row_id_high_water_mark(txn, old_history)
        history_df = txn.replace(
            tables.HISTORY,
            repair.roll_back(
                old_history, cutoff, txn.notes.get(INCLUSIVE_END_KEY, False)
            ),
        )
        refresh_derived_tables(txn, spec)

        next_day = cutoff.date() + timedelta(days=1)
        removed_same_day_df = old_history.rows.filter(
            f"start_date >= {timestamp_literal(cutoff)} AND start_date < DATE '{next_day}'"
        )
        first_reload_day = (
            next_day
            if cutoff.time() > time.min and removed_same_day_df.isEmpty()
            else cutoff.date()
        )
        txn.replace(
            tables.LEDGER,
            ledger.mark_rolled_back(
                txn.read(tables.LEDGER, tables.LEDGER_SCHEMA), first_reload_day
            ),
        )
    return history_df


def repair_history(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Repair and return the history after interrupted or concurrent loads, archiving the dropped duplicates."""
    with warehouse.publishing() as txn, ScratchSpace(warehouse.spark) as scratch:
        old_history = read_history(txn, spec)
        save_row_id_high_water_mark(txn, old_history)
        flagged_df = scratch.keep(repair.flag_duplicate_versions(old_history))
        duplicates_df, deduplicated_df = (
            flagged_df.filter(condition).drop("_doubled")
            for condition in ("_doubled", "NOT _doubled")
        )
        txn.append(tables.DROPPED_VERSIONS, duplicates_df)
        repaired_df = repair.realign_validity_intervals(
            old_history.derive(deduplicated_df), txn.notes.get(INCLUSIVE_END_KEY, False)
        )
        history_df = txn.replace(tables.HISTORY, repaired_df)
        refresh_derived_tables(txn, spec)
    return history_df


def rebuild_index(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Rebuild the report entries in the shared index from the history, then publish and return the index."""
    with warehouse.publishing() as txn:
        return refresh_index(txn, spec)
