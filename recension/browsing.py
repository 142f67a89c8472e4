"""Paginated report queries over the tables stored in a warehouse."""

from pyspark.sql import DataFrame

from recension import tables
from recension.crime import CODES, REPORTS
from recension.operators import feed, ledger, reports
from recension.operators.feed import FeedRequest
from recension.operators.history import History
from recension.operators.paging import Page
from recension.sources.warehouse import WarehouseVersion


class Reports:
    """Report queries pinned to one warehouse version, so results stay consistent during concurrent loads.

    Queries read the changed-records table instead of the much larger history. Results are empty before the first load.
    """

    def __init__(self, warehouse_version: WarehouseVersion):
        self._changed = History(
            warehouse_version.read(tables.CHANGED_RECORDS, REPORTS.history_schema),
            REPORTS,
        )
        self._codes = warehouse_version.read(tables.CODES, CODES.schema)
        self._ledger = warehouse_version.read(tables.LEDGER, tables.LEDGER_SCHEMA)

    def coverage(self) -> DataFrame:
        return ledger.coverage(self._ledger)

    def change_list(self, page: Page) -> DataFrame:
        return page.of_records(reports.change_list(self._changed), "id")

    def versions(self, page: Page) -> DataFrame:
        return reports.get_versions_page(self._changed, page)

    def detail(self, report_id: int) -> DataFrame:
        return reports.build_record_detail(self._changed.record(report_id), self._codes)

    def deleted(self, page: Page) -> DataFrame:
        return page.of_records(
            feed.to_json_arrays(
                reports.deleted_records(self._changed, self._codes), "id"
            ),
            "id",
        )

    def reclassified(self, page: Page) -> DataFrame:
        return page.of_records(
            feed.to_json_arrays(reports.reclassified(self._changed, self._codes), "id"),
            "id",
        )

    def classified_versions(self) -> DataFrame:
        return reports.classified_versions(self._changed, self._codes)

    def feed(self, request: FeedRequest) -> str:
        """Return one page of column histories as a JSON document."""
        total_count = reports.compute_page_totals(self._changed).first().row_count
        page = feed.feed_page(self._changed, request)
        return (
            feed.build_feed_document(page, "id", request, total_count).first().document
        )
