"""Queries on staged snapshots: duplicate keys, diffs against the history, and day-over-day changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recension.analysis import snapshots as analysis
from recension.crime import REPORTS
from recension.jobs import replaying
from recension.operators import copies, diff
from recension.operators.history import History
from recension.queries.dataset import Dataset


def duplicate_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rows for each report within each snapshot by descending line number."""
    return copies.rank_duplicates(Dataset(spark, data_dir).snapshots(), REPORTS)


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each snapshot, keeping the last row for each report."""
    return copies.deduplicate_snapshots(Dataset(spark, data_dir).snapshots(), REPORTS)


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each snapshot for null and duplicate ids, showing whether the duplicates conflict."""
    return copies.audit_keys(Dataset(spark, data_dir).snapshots(), REPORTS)


def new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports in each snapshot that are not in the history."""
    dataset = Dataset(spark, data_dir)
    return diff.new_records(dataset.snapshots(), dataset.history())


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows in each snapshot that would create a new version, with their changed columns."""
    dataset = Dataset(spark, data_dir)
    return diff.find_changed_rows(dataset.snapshots(), dataset.history())


def all_column_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows in each snapshot that would create a new version if every column were tracked."""
    dataset = Dataset(spark, data_dir)
    return diff.find_changed_rows(
        dataset.snapshots(),
        History(dataset.read("report_history"), REPORTS.tracking_everything()),
    )


def missing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports in the history that are missing from each snapshot."""
    dataset = Dataset(spark, data_dir)
    return diff.find_missing_records(dataset.snapshots(), dataset.history())


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshots as a change feed of inserts, updates and deletes, and return it."""
    dataset = Dataset(spark, data_dir)
    return replaying.publish_change_feed(
        dataset.new_warehouse(), dataset.snapshots(), REPORTS
    )


def snapshot_from_feed(
    spark: SparkSession, data_dir: str, day: date = date.max
) -> DataFrame:
    """Restore the snapshot as of `day` (the latest by default) using only the stored change feed."""
    return diff.restore_snapshot_as_of(
        Dataset(spark, data_dir).read("report_feed"), REPORTS, day
    )


def archive_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a replayable snapshot archive covering every date in the stored change feed."""
    dataset = Dataset(spark, data_dir)
    return replaying.restore_archive(
        dataset.new_warehouse(), dataset.read("report_feed"), REPORTS
    )


def location_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports whose location changed after publication, with the distance moved."""
    return analysis.location_corrections(Dataset(spark, data_dir).snapshots())


def unversioned_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the differences between the snapshots and the history that a load would silently ignore."""
    dataset = Dataset(spark, data_dir)
    return analysis.find_unversioned_edits(dataset.snapshots(), dataset.history())


def update_stamp_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how reliably the publisher's `updated_on` timestamp changes when a report is edited."""
    return analysis.compute_update_timestamp_reliability(
        Dataset(spark, data_dir).snapshots()
    )


def presence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period during which a report was missing from the published snapshots."""
    return analysis.find_presence_gaps(Dataset(spark, data_dir).snapshots(), REPORTS)


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of each snapshot and compare its values with the previous snapshot."""
    return analysis.profile_snapshots(Dataset(spark, data_dir).snapshots(), REPORTS)
