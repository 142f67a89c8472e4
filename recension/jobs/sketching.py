"""Jobs for storing daily sketches incrementally, so each day is summarised once and never rescanned."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from recension.analysis import sketches
from recension.sources.warehouse import Warehouse
from recension.spec import TableSpec

DISTINCT_SKETCHES = "distinct_sketches"
CONTENT_SKETCHES = "content_sketches"


def store_distinct_sketches(
    warehouse: Warehouse, snapshots_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Upsert daily distinct-count sketches of `columns` and return the full sketch table."""
    return _upsert_sketches(
        warehouse, DISTINCT_SKETCHES, sketches.distinct_sketches(snapshots_df, columns)
    )


def store_content_sketches(
    warehouse: Warehouse, snapshots_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Upsert daily sketches of the tracked content and return the full sketch table."""
    return _upsert_sketches(
        warehouse, CONTENT_SKETCHES, sketches.content_sketches(snapshots_df, spec)
    )


def _upsert_sketches(
    warehouse: Warehouse, table: str, sketches_df: DataFrame
) -> DataFrame:
    with warehouse.publishing() as txn:
        txn.replace_days(table, sketches_df)
        return txn.read(table)
