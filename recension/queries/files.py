"""Ingestion queries, from raw CSV files to the published history table."""

from contextlib import closing
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recension import tables
from recension.browsing import Reports
from recension.crime import CODES, REPORTS
from recension.jobs import code_list, loading, staging
from recension.jobs.loading import Loader
from recension.operators import ledger, validation
from recension.queries.dataset import Dataset
from recension.sources.csv_lines import parse_lines
from recension.sources.landing import file_date_sql


def daily_load(
    spark: SparkSession, data_dir: str, file_date: date = date(2025, 1, 10)
) -> DataFrame:
    """Run the daily load on one day's code and report files and return the updated history."""
    dataset = Dataset(spark, data_dir)
    report_lines_df = dataset.read("report_lines").filter(
        F.col("filename") == REPORTS.filename(file_date)
    )
    code_lines_df = dataset.read("code_lines").filter(
        F.col("filename") == CODES.filename(file_date)
    )
    warehouse = dataset.new_warehouse("report_history", "offence_codes", "load_ledger")
    loading.daily_load(
        warehouse,
        dataset.new_landing(report_lines_df.unionByName(code_lines_df)),
        file_date,
    )
    return warehouse.read(tables.HISTORY)


def archive_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history from scratch using all valid report files."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    Loader(warehouse, dataset.new_landing(dataset.read("report_lines"))).rebuild()
    return warehouse.read(tables.HISTORY)


def archive_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from archived files only and return the revised reports with their offence classes."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    report_lines_df = dataset.read("report_lines").filter(
        f"{file_date_sql(REPORTS)} IS NOT NULL"
    )
    code_lines_df = dataset.read("code_lines").filter(
        f"{file_date_sql(CODES)} IS NOT NULL"
    )
    Loader(
        warehouse, dataset.new_landing(report_lines_df.unionByName(code_lines_df))
    ).rebuild()
    return Reports(warehouse.latest()).classified_versions()


def catch_up_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a run that is interrupted in its first load and restarted; return each pending file's load result."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse("report_history", "load_ledger")
    loader = Loader(warehouse, dataset.new_landing(dataset.read("report_lines")))
    with closing(loader.prepare(loader.landed())) as interrupted_run:
        # The first load writes its history, but the run stops before writing the ledger row that would commit it.
        next(interrupted_run, None)
    loader.catch_up()
    ledger_df = warehouse.read(tables.LEDGER, tables.LEDGER_SCHEMA).filter(
        "records IS NOT NULL"
    )
    return ledger_df.select(
        "filename",
        "file_date",
        "etl_status",
        "new_ids",
        "changed_ids",
        "absent_ids",
        "history_rows",
    )


def code_list_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all valid code files in date order and return the updated code list."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse("offence_codes")
    code_list.refresh_codes(warehouse, dataset.new_landing(dataset.read("code_lines")))
    return warehouse.read(tables.CODES, CODES.schema)


def snapshot_file_staging(
    spark: SparkSession, data_dir: str, file_date: date | None = None
) -> DataFrame:
    """Stage valid report files as typed records with line numbers, optionally for a single `file_date`."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    staging.archive_snapshots(
        warehouse, dataset.new_landing(dataset.read("report_lines")), REPORTS, file_date
    )
    return warehouse.read(tables.SNAPSHOTS)


def multiline_file_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid multiline CSV files (quoted fields may contain line breaks) as typed, numbered records."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    landing_dir = dataset.new_landing(dataset.read("wrapped_lines"), verbatim=True)
    staging.archive_snapshots(warehouse, landing_dir, replace(REPORTS, multiline=True))
    return warehouse.read(tables.SNAPSHOTS)


def snapshot_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed file, reporting whether a load would reject it and why."""
    return validation.validate_files(
        parse_lines(Dataset(spark, data_dir).read("report_lines"), REPORTS), REPORTS
    )


def load_ledger_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a validation result for every pending file and return the updated ledger."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse("load_ledger")
    staging.record_validation_results(warehouse, dataset.read("report_lines"), REPORTS)
    return warehouse.read(tables.LEDGER, tables.ATTEMPT_SCHEMA)


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the malformed lines that cause files to fail validation."""
    dataset = Dataset(spark, data_dir)
    return staging.quarantine(
        dataset.new_warehouse(), dataset.read("report_lines"), REPORTS
    ).drop("line_bytes")


def pending_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of each landed file: loaded, pending, too old or ignored."""
    dataset = Dataset(spark, data_dir)
    return ledger.get_file_states(
        dataset.read("report_lines"),
        REPORTS,
        dataset.read("code_lines"),
        CODES,
        dataset.read("load_ledger"),
    )


def ledger_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges without a successful load."""
    return ledger.find_load_gaps(Dataset(spark, data_dir).read("load_ledger"))
