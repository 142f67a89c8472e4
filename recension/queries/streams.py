"""Queries that run each streaming job until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession

from recension import tables
from recension.crime import REPORTS
from recension.jobs.loading import Loader
from recension.queries.dataset import Dataset
from recension.streaming import live_tables
from recension.streaming.files import start_landing_stream


def stream_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all files from the landing directory into the history table and return the result."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse("report_history", "load_ledger")
    start_landing_stream(
        Loader(warehouse, dataset.new_landing(dataset.read("report_lines")))
    ).awaitTermination()
    return warehouse.read(tables.HISTORY).drop("row_id", "dup_ver", "source_filename")


def stream_code_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of daily code snapshots into the offence code table and return the result."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse("offence_codes")
    live_tables.start_code_upsert_stream(
        dataset.read_stream("code_snapshots"), warehouse
    ).awaitTermination()
    return warehouse.read(tables.CODES, tables.CODES_SCHEMA)


def stream_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published row for each report, with its first-seen and last-seen dates."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    snapshot_stream = dataset.read_stream("report_snapshots")
    live_tables.start_latest_records_stream(
        snapshot_stream, warehouse, REPORTS
    ).awaitTermination()
    return live_tables.latest_records(warehouse, REPORTS)


def stream_reclassification_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per existing report and incoming code that reclassifies it between index and non-index."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    snapshot_stream = dataset.read_stream("report_snapshots")
    live_tables.start_reclassification_stream(
        snapshot_stream, warehouse, dataset.history(), dataset.codes()
    ).awaitTermination()
    return warehouse.read(live_tables.ALERTS, live_tables.ALERTS_SCHEMA)


def stream_weekly_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports by week and offence class for each snapshot."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    snapshot_stream = dataset.read_stream("report_snapshots")
    live_tables.start_weekly_counts_stream(
        snapshot_stream, warehouse, dataset.codes()
    ).awaitTermination()
    return warehouse.read(live_tables.WEEKLY_COUNTS, live_tables.WEEKLY_COUNTS_SCHEMA)


def stream_arrest_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each report's arrest status changes across snapshots."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    snapshot_stream = dataset.read_stream("report_snapshots")
    live_tables.start_arrest_flips_stream(snapshot_stream, warehouse).awaitTermination()
    return live_tables.arrest_flips(warehouse)
