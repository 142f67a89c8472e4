"""Queries that analyze edits, deletions and linked reports in the history table."""

from pyspark.sql import DataFrame, SparkSession

from recension.analysis import links, records, revisions
from recension.queries.dataset import Dataset


def field_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per field edit, with the old and new values."""
    return revisions.field_change_log(Dataset(spark, data_dir).history())


def field_change_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each field is edited, populated or set to null per month."""
    return revisions.compute_field_change_frequency(Dataset(spark, data_dir).history())


def load_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize new reports and revisions per load date, alongside the ledger's attempt and success counts."""
    dataset = Dataset(spark, data_dir)
    return revisions.summarize_load_activity(
        dataset.history(), dataset.read("load_ledger")
    )


def arrest_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrests added or withdrawn after publication, by primary offence type."""
    return revisions.summarize_arrest_status_updates(Dataset(spark, data_dir).history())


def date_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions that changed the incident timestamp."""
    return revisions.find_date_corrections(Dataset(spark, data_dir).history())


def reverted_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edits to tracked fields that were later reverted."""
    return revisions.reverted_edits(Dataset(spark, data_dir).history())


def bulk_edit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits per load date and tracked field, flagging spikes over the rolling median."""
    return revisions.detect_bulk_edit_days(Dataset(spark, data_dir).history())


def reissued_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deleted reports whose case number was republished under a new id."""
    return records.reissued_records(Dataset(spark, data_dir).history())


def deletion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute report deletion rates by primary offence type and district."""
    return records.compute_deletion_rates(Dataset(spark, data_dir).history())


def publication_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative report counts and completeness by incident month and publication lag."""
    return records.build_publication_lag_triangle(Dataset(spark, data_dir).history())


def most_revised_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten blocks in each district by revision count."""
    return records.find_most_revised_blocks(Dataset(spark, data_dir).history())


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of changed reports, stratified by primary offence type."""
    return records.draw_audit_sample(Dataset(spark, data_dir).history(), size, seed)


def time_to_first_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of time to first revision for each offence class."""
    dataset = Dataset(spark, data_dir)
    return records.estimate_time_to_first_revision(dataset.history(), dataset.codes())


def linked_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the report ids that belong to the same incident."""
    return links.linked_report_groups(Dataset(spark, data_dir).history())


def revision_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of adjacent grid cells with above-average revision rates."""
    return links.find_revision_hotspots(Dataset(spark, data_dir).history())
