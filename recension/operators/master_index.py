"""The spatiotemporal index shared by several datasets.

A crime report's entry references the `row_id` of its first version. Other datasets use the same ids for their
own rows, so an id only identifies a row together with its `dataset_name`.
"""

from datetime import date

from pyspark.sql import DataFrame

from recension.crime import INDEX_DATASET
from recension.functions import geo
from recension.functions.columns import alias_columns, replace_columns
from recension.functions.compare import matching_names_array
from recension.functions.text import string_literal
from recension.operators.history import History
from recension.plans import along
from recension.plans.groups import SkewAwareGroups

IS_REPORT = f"dataset_name = {string_literal(INDEX_DATASET)}"


def build_entries(first_versions: DataFrame) -> DataFrame:
    """Build the index entries for new reports, with the report `id` as the first column for traceability."""
    return first_versions.selectExpr(
        "id",
        "row_id AS dataset_row_id",
        f"{string_literal(INDEX_DATASET)} AS dataset_name",
        "start_date",
        "end_date",
        "current_flag",
        f"{geo.parse_point('location')} AS location",
        "latitude",
        "longitude",
        "orig_date AS obs_date",
        "CAST(NULL AS TIMESTAMP_NTZ) AS obs_ts",
    )


def expire(
    index: DataFrame, superseded_versions: DataFrame, file_date: date
) -> DataFrame:
    """Return the full index with the entries of superseded versions expired on the day before `file_date`."""
    superseded_ids_df = superseded_versions.selectExpr(
        "row_id AS dataset_row_id", "true AS _replaced"
    )
    should_expire = f"{IS_REPORT} AND _replaced"
    previous_day_sql = f"CAST(date_sub(DATE '{file_date}', 1) AS TIMESTAMP_NTZ)"
    return (
        SkewAwareGroups(index, ["dataset_row_id"])
        .join(index, superseded_ids_df, "left")
        .select(
            *replace_columns(
                index.columns,
                end_date=f"IF({should_expire}, {previous_day_sql}, end_date)",
                current_flag=f"IF({should_expire}, false, current_flag)",
            )
        )
    )


def rebuild(index: DataFrame, history: History) -> DataFrame:
    """Rebuild the index with exactly one entry per report, from its earliest version. Other datasets are unchanged."""
    return index.filter(f"NOT {IS_REPORT}").unionByName(
        build_entries(history.earliest()).drop("id")
    )


def audit(index: DataFrame, history: History) -> DataFrame:
    """Reconcile the index against the history, returning one row per inconsistent `row_id` and `problem`."""
    entry_counts_df = (
        index.filter(IS_REPORT)
        .groupBy(*alias_columns(row_id="dataset_row_id"))
        .agg(*alias_columns(entries="count(*)", open_entries="count_if(current_flag)"))
    )
    versions_df = history.scan(position=along.position()).select(
        "row_id", "id", "current_flag", "position"
    )
    problems_sql = matching_names_array(
        {
            "orphan": "position IS NULL",
            "repeated": "entries > 1",
            "unindexed": "position = 1 AND entries IS NULL",
            "stale open": "NOT current_flag AND open_entries > 0",
            "wrongly closed": "current_flag AND open_entries < entries",
        }
    )
    return versions_df.join(entry_counts_df, "row_id", "full").selectExpr(
        "row_id",
        f"explode({problems_sql}) AS problem",
        "id",
        "coalesce(entries, 0) AS entries",
    )


def count_by_grid_cell(index: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Count current observations per grid cell, month and dataset, with each dataset's share of the cell's monthly total."""
    group_columns = alias_columns(
        cell_lat=geo.grid_cell("latitude", cells_per_degree),
        cell_lon=geo.grid_cell("longitude", cells_per_degree),
        month="trunc(date(obs_date), 'month')",
    )
    share_sql = (
        "observations / sum(observations) OVER (PARTITION BY cell_lat, cell_lon, month)"
    )
    return (
        index.filter(
            f"current_flag AND obs_date IS NOT NULL AND {geo.HAS_VALID_COORDINATES}"
        )
        .groupBy(*group_columns, "dataset_name")
        .agg(*alias_columns(observations="count(DISTINCT dataset_row_id)"))
        .selectExpr("*", f"{share_sql} AS share")
    )
