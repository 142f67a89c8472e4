"""File exports for downstream consumers. Each overwrites the last; `WarehouseVersion.folders` gives its location."""

from datetime import datetime

from pyspark.sql import DataFrame

from recension.operators import feed
from recension.operators.feed import FeedRequest
from recension.operators.history import History
from recension.operators.reports import compute_page_totals
from recension.plans.scratch import stored
from recension.sources.landing import write_landing_file
from recension.sources.warehouse import Warehouse

HISTORY_EXPORT = "history_export"
FEED_PAGE = "feed_page"
AS_OF_VERSIONS = "as_of_versions"
AS_OF_EXPORT = "as_of_export"


def export_histories(warehouse: Warehouse, history: History) -> DataFrame:
    """Write one JSON line per changed record and return the lines as read back, with the key and `versions` count."""
    [key] = history.key
    with warehouse.publishing() as txn:
        lines_df = txn.replace(
            HISTORY_EXPORT,
            feed.to_json_lines(feed.collect_column_histories(history), key),
            "text",
        )
    entry_expr = "map_entries(from_json(json_line, 'MAP<STRING, ARRAY<STRUCT<row_id: ARRAY<BIGINT>>>>'))[0]"
    return lines_df.selectExpr(f"{entry_expr} AS member", "json_line").selectExpr(
        f"CAST(member.key AS {history.spec.types[key]}) AS {key}",
        "bigint(size(member.value[0].row_id)) AS versions",
        "json_line",
    )


def export_feed_page(
    warehouse: Warehouse, history: History, request: FeedRequest
) -> DataFrame:
    """Write one page of the feed as a JSON document and return its records with a `total_count` column."""
    [key] = history.key
    page_df = stored(feed.feed_page(history, request))
    total_count = compute_page_totals(history).first().row_count
    with warehouse.publishing() as txn:
        txn.replace(
            FEED_PAGE,
            feed.build_feed_document(page_df, key, request, total_count),
            "text",
        )
    return page_df.selectExpr("*", f"{total_count}L AS total_count")


def export_report(
    warehouse: Warehouse, name: str, report_df: DataFrame, key: str = "id"
) -> DataFrame:
    """Write a report's rows to `name` and one JSON array per record to `<name>_json`. Return the rows."""
    with warehouse.publishing() as txn:
        written_df = txn.replace(name, report_df)
        txn.replace(
            f"{name}_json",
            feed.to_json_arrays(written_df, key).select("versions_json"),
            "text",
        )
    return written_df


def export_as_of(
    warehouse: Warehouse, history: History, timestamp: datetime
) -> DataFrame:
    """Write a point-in-time snapshot of the table as a single-file landing folder and return its versions."""
    spec = history.spec
    with warehouse.publishing() as txn:
        versions_df = txn.replace(
            AS_OF_VERSIONS,
            history.as_of(timestamp).select("row_id", "start_date", *spec.columns),
        )
        write_landing_file(
            versions_df,
            f"{txn.reserve(AS_OF_EXPORT)}/{spec.filename(timestamp.date())}",
            spec,
        )
    return versions_df
