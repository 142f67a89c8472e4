"""Jobs for replaying, backfilling and restoring snapshots that are already staged as typed rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recension import tables
from recension.jobs.merging import (
    DayMergeResult,
    build_history,
    merge_days,
    read_history,
)
from recension.jobs.staging import last_loaded, log
from recension.operators.diff import change_feed, restore_snapshots
from recension.operators.ledger import IS_SUCCESS, LoadStatus
from recension.operators.repair import diff_histories
from recension.operators.versioning import LoadDay, get_staged_days
from recension.plans import along
from recension.plans.groups import SkewAwareGroups
from recension.plans.scratch import ScratchSpace
from recension.sources.warehouse import Warehouse
from recension.spec import STANDARD_RULES, Rules, TableSpec


def replay(
    warehouse: Warehouse,
    snapshots_df: DataFrame,
    spec: TableSpec,
    rules: Rules = STANDARD_RULES,
    max_days: int | None = None,
) -> list[DayMergeResult]:
    """Merge the staged days that are newer than all stored versions and loads, limited to the first `max_days`.

    The history, the changed records and one ledger row per day are committed in a single transaction.
    """
    txn = warehouse.draft()
    max_start_date = (
        read_history(txn, spec).rows.agg(F.expr("date(max(start_date))")).first()[0]
    )
    high_watermark = max(max_start_date or date.min, last_loaded(txn) or date.min)
    days = [day for day in get_staged_days(snapshots_df) if day.date > high_watermark][
        :max_days
    ]
    results = merge_days(txn, snapshots_df, days, spec, rules)
    if results:
        log(txn, [result.as_attempt(spec) for result in results])
        txn.publish()
    return results


def build_from_snapshots(
    warehouse: Warehouse,
    snapshots_df: DataFrame,
    spec: TableSpec,
    rules: Rules = STANDARD_RULES,
    days: Sequence[LoadDay] | None = None,
) -> DataFrame:
    """Build the history from scratch using `days` (default: all staged days), then publish and return it."""
    with warehouse.publishing() as txn:
        log(
            txn,
            build_history(
                txn,
                snapshots_df,
                get_staged_days(snapshots_df) if days is None else days,
                spec,
                rules,
            ),
        )
        return txn.read(tables.HISTORY)


def backfill_history(
    warehouse: Warehouse,
    snapshots_df: DataFrame,
    spec: TableSpec,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Backfill late-arriving days into the history and return the resulting version corrections.

    `snapshots_df` must contain every loaded day as well as the late ones. The stored versions are not enough:
    a late version changes the comparison baseline for later rows, including rows that were never stored. If a
    loaded day is missing, raise ValueError without changing anything. Only the late days are logged, and
    retained versions keep their row ids.
    """
    with warehouse.publishing() as txn:
        old_history = read_history(txn, spec)
        successes_df = (
            txn.read(tables.LEDGER, tables.LEDGER_SCHEMA)
            .filter(IS_SUCCESS)
            .select("file_date", "records")
        )
        start_dates_df = old_history.rows.selectExpr(
            "date(start_date) AS file_date", "1L AS records"
        )
        loaded_counts = dict(
            successes_df.union(start_dates_df)
            .groupBy("file_date")
            .agg(F.max("records"))
            .collect()
        )
        # Empty days have no snapshot rows, but must be replayed because they marked all records as deleted.
        days = {
            file_date: LoadDay(file_date, 1, 0, 0)
            for file_date, count in loaded_counts.items()
            if count == 0
        }
        days |= {day.date: day for day in get_staged_days(snapshots_df)}
        if missing := sorted(loaded_counts.keys() - days.keys()):
            raise ValueError(
                f"the snapshots lack {len(missing)} of the loaded days, the first being {missing[0]}"
            )
        attempts = build_history(txn, snapshots_df, sorted(days.values()), spec, rules)
        log(
            txn,
            [
                a
                for a in attempts
                if a.file_date not in loaded_counts
                or a.status is not LoadStatus.SUCCESS
            ],
        )
        return diff_histories(old_history, read_history(txn, spec))


def publish_change_feed(
    warehouse: Warehouse, snapshots_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Write the snapshots as a lossless daily change feed and return it."""
    feed_df = change_feed(snapshots_df, spec)
    with warehouse.publishing() as txn:
        txn.clear(tables.CHANGE_FEED, feed_df.schema.toDDL())
        txn.replace_days(tables.CHANGE_FEED, feed_df)
        return txn.read(tables.CHANGE_FEED)


def restore_archive(
    warehouse: Warehouse, feed_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Restore days missing from the snapshot archive using a change feed, and return the full archive.

    The feed does not preserve duplicate keys or row order, so archived days are never overwritten and
    restored lines are numbered in key order.
    """
    with ScratchSpace(warehouse.spark) as scratch, warehouse.publishing() as txn:
        archived_dates = (
            txn.read(tables.SNAPSHOTS, spec.snapshot_schema)
            .agg(F.collect_set("file_date"))
            .first()[0]
        )
        restored_df = scratch.keep(
            restore_snapshots(feed_df, spec).filter(
                ~F.col("file_date").isin(archived_dates)
            )
        )
        lines_df = SkewAwareGroups(restored_df, ["file_date"]).scan(
            restored_df, spec.key, line_num=along.position()
        )
        txn.replace_days(
            tables.SNAPSHOTS, lines_df.select("file_date", "line_num", *spec.columns)
        )
        return txn.read(tables.SNAPSHOTS)
