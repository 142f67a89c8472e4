"""Queries for user-facing reports and machine-readable feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recension.jobs import exports
from recension.operators import ledger, reports
from recension.operators.feed import (
    FeedRequest,
    collect_column_histories,
    to_json_arrays,
)
from recension.operators.paging import Page
from recension.queries.dataset import Dataset

_DEFAULT_PAGE = Page()
_DEFAULT_FEED_REQUEST = FeedRequest(order_by="updated_on", sort_order="desc")


def report_load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range covered by the load ledger."""
    return ledger.coverage(Dataset(spark, data_dir).read("load_ledger"))


def report_change_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each changed report and the fields that changed."""
    return reports.change_list(Dataset(spark, data_dir).history())


def report_record_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's values across the versions of every changed report."""
    dataset = Dataset(spark, data_dir)
    return reports.build_record_detail(dataset.history().changed(), dataset.codes())


def report_deleted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions of changed reports that were later deleted, and export them as JSON."""
    dataset = Dataset(spark, data_dir)
    report_df = reports.deleted_records(
        dataset.history().changed_and_marked(), dataset.codes()
    )
    return exports.export_report(dataset.new_warehouse(), "deleted_records", report_df)


def report_reclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions of reports reclassified between index and non-index, and export them as JSON."""
    dataset = Dataset(spark, data_dir)
    report_df = reports.reclassified(dataset.history().changed(), dataset.codes())
    return exports.export_report(dataset.new_warehouse(), "reclassified", report_df)


def report_grouped_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per changed report, with each column's values collected in version order."""
    return collect_column_histories(Dataset(spark, data_dir).history())


def history_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all changed reports as JSON Lines and read the export back."""
    dataset = Dataset(spark, data_dir)
    return exports.export_histories(dataset.new_warehouse(), dataset.history())


def history_feed_page(
    spark: SparkSession, data_dir: str, request: FeedRequest = _DEFAULT_FEED_REQUEST
) -> DataFrame:
    """Return one sorted page of the changed-report feed, and write it as a JSON document."""
    dataset = Dataset(spark, data_dir)
    page_df = exports.export_feed_page(
        dataset.new_warehouse(), dataset.history(), request
    )
    return page_df.selectExpr(
        "int(position) AS position",
        "id",
        "sort_value",
        "row_id AS row_ids",
        "total_count",
    )


def changed_versions_page(
    spark: SparkSession,
    data_dir: str,
    limit: object = None,
    offset: object = None,
    page: object = None,
) -> DataFrame:
    """Return one page of changed-report versions with display column names, defaulting to page 2."""
    requested_page = Page.parse_for_versions(
        limit, offset, 2 if offset is None and page is None else page
    )
    return reports.get_versions_page(Dataset(spark, data_dir).history(), requested_page)


def change_list_page(
    spark: SparkSession, data_dir: str, page: Page = _DEFAULT_PAGE
) -> DataFrame:
    """Return one page of the change list, paginated by report so that none is split across pages."""
    return page.of_records(report_change_list(spark, data_dir), "id")


def deleted_records_page(
    spark: SparkSession, data_dir: str, page: Page = _DEFAULT_PAGE
) -> DataFrame:
    """Return one page of changed reports that were later deleted, each with its versions as a JSON array."""
    dataset = Dataset(spark, data_dir)
    report_df = reports.deleted_records(
        dataset.history().changed_and_marked(), dataset.codes()
    )
    return page.of_records(to_json_arrays(report_df, "id"), "id")


def reclassified_page(
    spark: SparkSession, data_dir: str, page: Page = _DEFAULT_PAGE
) -> DataFrame:
    """Return one page of reports reclassified between index and non-index, each with its versions as a JSON array."""
    dataset = Dataset(spark, data_dir)
    return page.of_records(
        to_json_arrays(
            reports.reclassified(dataset.history().changed(), dataset.codes()), "id"
        ),
        "id",
    )


def record_lookup(
    spark: SparkSession, data_dir: str, report_id: int | None = None
) -> DataFrame:
    """Return all versions of a report in the publisher's update order, defaulting to the most revised report."""
    history = Dataset(spark, data_dir).history()
    if report_id is None:
        most_revised = history.per_record().orderBy(F.desc("versions"), "id").first()
        report_id = most_revised.id if most_revised else None
    versions_df = history.record(report_id).numbered(reports.UPDATE_ORDER)
    return versions_df.select("position", *history.rows.columns)
