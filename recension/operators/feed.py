"""Export histories as nested columns and JSON for downstream consumers.

Each result has one row per record containing all its versions, so a record's versions are collected in a single
task. A load adds at most one version per record, so the row size is bounded by the number of loads.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, TimestampNTZType

from recension.functions.columns import alias_columns, struct_sql
from recension.functions.text import to_iso_timestamp, string_literal
from recension.operators.history import VERSION_ORDER, History
from recension.operators.paging import Page
from recension.plans.scratch import stored
from recension.plans.sizes import broadcast_if_small

# A page is a single JSON document that is built in one task and must fit in the consumer's memory.
MAX_PAGE_RECORDS = 10_000


@dataclass(frozen=True)
class FeedRequest:
    """Pagination and sort options for the feed. Records are sorted by `order_by` in their latest version."""

    order_by: str = "id"
    sort_order: str = "asc"
    limit: int = 500
    offset: int = 0

    def __post_init__(self):
        if self.sort_order not in ("asc", "desc"):
            raise ValueError("sort_order must be 'asc' or 'desc'")
        if self.limit > MAX_PAGE_RECORDS:
            raise ValueError(
                f"one document holds {MAX_PAGE_RECORDS} records at most; page through them or export all"
            )


def collect_column_histories(history: History) -> DataFrame:
    """Return one row per changed record, with each column as an array of its values in all versions, oldest first."""
    columns = ["row_id", "deleted_flag", "deleted_on", *history.spec.values]
    # Collect versions as structs and then extract the fields; a collect_list per column would drop nulls.
    version_fields = ", ".join(dict.fromkeys([*VERSION_ORDER, *columns]))
    records_df = history.per_record(
        _versions=f"sort_array(collect_list(struct({version_fields})))"
    )
    return records_df.filter("versions > 1").selectExpr(
        *history.key, *(f"_versions.{name}" for name in columns)
    )


def to_json_lines(
    histories: DataFrame, key: str, *passthrough_columns: str
) -> DataFrame:
    """Serialize `collect_column_histories` rows to `json_line` as {"<key>": [row]}, keeping `passthrough_columns` separate."""
    row_sql = _json_struct_sql(
        histories,
        [name for name in histories.columns if name not in passthrough_columns],
    )
    return histories.selectExpr(
        *passthrough_columns,
        f"{_to_json(f'map(string({key}), array({row_sql}))')} AS json_line",
    )


def to_json_arrays(report: DataFrame, key: str) -> DataFrame:
    """Return one row per record of a report, with its rows serialized as a JSON array ordered by `position`."""
    row_sql = _json_struct_sql(
        report, [name for name in report.columns if name != "position"]
    )
    sorted_rows_sql = f"sort_array(collect_list({struct_sql(position='position', entry=row_sql)})).entry"
    return report.groupBy(key).agg(
        *alias_columns(versions_json=_to_json(sorted_rows_sql))
    )


def feed_page(history: History, request: FeedRequest) -> DataFrame:
    """Return the requested page of `collect_column_histories`, with each record's `position` and `sort_value`."""
    if request.order_by not in history.rows.columns:
        raise ValueError(f"cannot sort by unknown column {request.order_by!r}")
    sort_fn = F.asc_nulls_last if request.sort_order == "asc" else F.desc_nulls_last
    # Paginate on a narrow projection, then fetch all columns for the selected records only.
    records_df = history.per_record(last=[request.order_by]).filter("versions > 1")
    page_keys_df = Page(request.limit, request.offset).of(
        records_df.selectExpr(*history.key, f"last.{request.order_by} AS sort_value"),
        [sort_fn("sort_value"), *history.key],
    )
    page_keys_df = stored(page_keys_df)
    return collect_column_histories(history.of_keys(page_keys_df)).join(
        broadcast_if_small(page_keys_df), history.key
    )


def build_feed_document(
    page_df: DataFrame, key: str, request: FeedRequest, total_count: int
) -> DataFrame:
    """Return a single row with the JSON document for a `feed_page`: status, request metadata and records."""
    meta_json = json.dumps({"total_count": total_count} | asdict(request))
    prefix_sql = string_literal(f'{{"status": "ok", "meta": {meta_json}, "records": [')
    records_sql = "array_join(sort_array(collect_list(struct(position, json_line))).json_line, ', ')"
    return to_json_lines(page_df, key, "position", "sort_value").agg(
        *alias_columns(document=f"{prefix_sql} || {records_sql} || ']}}'")
    )


def _to_json(value_sql: str) -> str:
    return f"to_json({value_sql}, map('ignoreNullFields', 'false'))"


def _json_struct_sql(df: DataFrame, columns: Sequence[str]) -> str:
    """Return SQL for a struct of the columns, with timestamps formatted as ISO 8601 strings."""
    return struct_sql(
        **{
            name: _format_iso_timestamps(name, df.schema[name].dataType)
            for name in columns
        }
    )


def _format_iso_timestamps(value_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, TimestampNTZType):
        return to_iso_timestamp(value_sql)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, TimestampNTZType
    ):
        return f"transform({value_sql}, moment -> {to_iso_timestamp('moment')})"
    return value_sql
