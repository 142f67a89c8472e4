"""Queries that build and maintain the SCD Type 2 history from staged snapshots."""

from collections.abc import Sequence
from datetime import date, datetime
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recension import tables
from recension.crime import REPORTS
from recension.jobs import exports, maintenance, merging, replaying
from recension.operators import repair
from recension.operators.versioning import get_staged_days
from recension.plans.sizes import create_local_df
from recension.queries.dataset import Dataset
from recension.spec import DAY_GRAINED_RULES, Rules

_VALIDITY_COLUMNS = ("start_date", "end_date", "current_flag")
_SOFT_DELETE_COLUMNS = ("deleted_flag", "deleted_on")


def history_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new history from the first staged snapshot."""
    dataset = Dataset(spark, data_dir)
    snapshots = dataset.snapshots()
    return replaying.build_from_snapshots(
        dataset.new_warehouse(), snapshots, REPORTS, days=get_staged_days(snapshots)[:1]
    )


def apply_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next staged snapshot into the stored history and return the result."""
    return replay_snapshots(spark, data_dir, max_days=1)


def replay_snapshots(
    spark: SparkSession, data_dir: str, max_days: int | None = None
) -> DataFrame:
    """Merge all later staged snapshots, up to `max_days`, into the stored history and return the result."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse("report_history")
    replaying.replay(warehouse, dataset.snapshots(), REPORTS, max_days=max_days)
    return warehouse.read(tables.HISTORY)


def changed_records_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the table holding all versions of reports that have more than one version."""
    with Dataset(spark, data_dir).new_warehouse("report_history").publishing() as txn:
        return merging.refresh_changed_records(txn, REPORTS)


def all_column_dated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a day-grained history that tracks every column, with inclusive end dates and no soft deletes."""
    dataset = Dataset(spark, data_dir)
    spec = REPORTS.tracking_everything()
    history = replaying.build_from_snapshots(
        dataset.new_warehouse(), dataset.snapshots(), spec, DAY_GRAINED_RULES
    )
    return history.select("row_id", *_VALIDITY_COLUMNS, *spec.columns)


def replay_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history with null-safe comparison, so changes to or from null also create versions."""
    return _replay_with_rules(Dataset(spark, data_dir), Rules(null_safe=True))


def replay_with_revival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history whose soft deletes record the first day of absence and are cleared if the report reappears."""
    return _replay_with_rules(
        Dataset(spark, data_dir), Rules(keep_first_absence=True, revive=True)
    )


def replay_with_deletion_guard(
    spark: SparkSession, data_dir: str, max_fraction: float = 0.1
) -> DataFrame:
    """Replay snapshots, rejecting those missing over `max_fraction` of live reports, and return each day's outcome."""
    dataset = Dataset(spark, data_dir)
    rules = Rules(max_deleted_fraction=max_fraction)
    get_metrics = attrgetter("live_ids", "newly_absent", "deleted_fraction", "accepted")
    rows = [
        (result.day.date, *get_metrics(result.verdict), result.history_rows)
        for result in replaying.replay(
            dataset.new_warehouse(), dataset.snapshots(), REPORTS, rules
        )
    ]
    schema = (
        "file_date date, live_ids bigint, newly_absent bigint, deleted_fraction double, accepted boolean, "
        "history_rows bigint"
    )
    return create_local_df(spark, rows, schema)


def replay_by_composite_key(
    spark: SparkSession,
    data_dir: str,
    key: Sequence[str] = ("district", "case_number"),
    tracked: Sequence[str] = ("id", "block", "iucr", "arrest"),
) -> DataFrame:
    """Build a history on a different business key. The default key tracks cases across reissued report ids."""
    dataset = Dataset(spark, data_dir)
    history = replaying.build_from_snapshots(
        dataset.new_warehouse(), dataset.snapshots(), REPORTS.keyed_by(key, tracked)
    )
    return history.select(*key, *_VALIDITY_COLUMNS, *_SOFT_DELETE_COLUMNS, *tracked)


def backfill_missed_snapshot(
    spark: SparkSession, data_dir: str, late_date: date = date(2025, 1, 3)
) -> DataFrame:
    """Backfill a late-arriving snapshot into a history built without it and return the corrections."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    snapshots = dataset.snapshots()
    replaying.build_from_snapshots(
        warehouse, snapshots.filter(F.col("file_date") != F.lit(late_date)), REPORTS
    )
    return replaying.backfill_history(warehouse, snapshots, REPORTS)


def history_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Return a point-in-time view of the reports and export it in the source file format."""
    dataset = Dataset(spark, data_dir)
    return exports.export_as_of(dataset.new_warehouse(), dataset.history(), as_of)


def history_rollback(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 10, 1)
) -> DataFrame:
    """Roll back all loads at or after `cutoff` and return the resulting history."""
    warehouse = Dataset(spark, data_dir).new_warehouse("report_history", "load_ledger")
    return maintenance.roll_back(warehouse, REPORTS, cutoff)


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integrity violations left in the history by interrupted or concurrent loads."""
    return repair.audit(Dataset(spark, data_dir).history())


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate versions, gaps and overlaps from the history, leaving one current version per report."""
    return maintenance.repair_history(
        Dataset(spark, data_dir).new_warehouse("report_history"), REPORTS
    )


def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of every report."""
    return Dataset(spark, data_dir).history().current()


def deleted_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version that was soft-deleted after disappearing from the source data."""
    return Dataset(spark, data_dir).history().deleted()


def _replay_with_rules(dataset: Dataset, rules: Rules) -> DataFrame:
    history = replaying.build_from_snapshots(
        dataset.new_warehouse(), dataset.snapshots(), REPORTS, rules
    )
    return history.select(*_VALIDITY_COLUMNS, *_SOFT_DELETE_COLUMNS, *REPORTS.columns)
