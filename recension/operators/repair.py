"""Audit and repair a history table after interrupted, overlapping or incorrect loads."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from recension.functions.columns import alias_columns, replace_columns
from recension.functions.compare import any_column_differs, matching_names_array
from recension.functions.text import timestamp_literal
from recension.operators.history import History
from recension.plans import along

# Legacy loads closed a version and opened the next one in separate steps, a few seconds apart.
_GAP_TOLERANCE = "INTERVAL 60 SECONDS"


def audit(history: History) -> DataFrame:
    """Return one row per version and detected `problem`. The result is empty for a valid history."""
    problems = matching_names_array(
        {
            "last not current": "next IS NULL AND NOT current_flag",
            "current not last": "next IS NOT NULL AND current_flag",
            "flag mismatch": "current_flag = (end_date IS NOT NULL)",
            "reversed": "end_date < start_date",
            "overlap": "next IS NOT NULL AND (end_date IS NULL OR end_date > next.start_date)",
            "gap": f"next.start_date - end_date > {_GAP_TOLERANCE}",
            "no change": _doubled(history),
        }
    )
    with_adjacent = history.scan(
        old=along.previous_row(*history.spec.tracked),
        next=along.following("start_date"),
    )
    return with_adjacent.selectExpr(
        "row_id", f"explode({problems}) AS problem", *history.key
    )


def flag_duplicate_versions(history: History) -> DataFrame:
    """Add `_doubled`, which is true when a version's tracked columns equal those of the previous version."""
    with_previous = history.scan(old=along.previous_row(*history.spec.tracked))
    return with_previous.select(
        *history.rows.columns, *alias_columns(_doubled=f"({_doubled(history)})")
    )


def realign_validity_intervals(
    history: History, inclusive_end: bool = False
) -> DataFrame:
    """End each version where the next one starts, and mark only each record's latest version as current."""
    end_date = f"next.start_date - INTERVAL {int(inclusive_end)} DAY"
    return history.scan(next=along.following("start_date")).select(
        *replace_columns(
            history.rows.columns, end_date=end_date, current_flag="next IS NULL"
        )
    )


def roll_back(
    history: History, cutoff: datetime, inclusive_end: bool = False
) -> DataFrame:
    """Revert all changes loaded at or after `cutoff`, in a single scan with no shuffle."""
    cutoff_sql = timestamp_literal(cutoff)
    end_cutoff_sql = timestamp_literal(cutoff - timedelta(days=inclusive_end))
    return history.rows.filter(f"start_date < {cutoff_sql}").select(
        *replace_columns(
            history.rows.columns,
            end_date=f"IF(end_date >= {end_cutoff_sql}, NULL, end_date)",
            current_flag=f"IF(end_date >= {end_cutoff_sql}, true, current_flag)",
            deleted_flag=f"IF(deleted_on >= {cutoff_sql}, false, deleted_flag)",
            deleted_on=f"IF(deleted_on >= {cutoff_sql}, NULL, deleted_on)",
        )
    )


def diff_histories(old: History, new: History) -> DataFrame:
    """Return the versions that were 'added', 'removed' or 'redated' between two histories of the same records."""
    join_keys = [*old.key, "start_date"]
    old_versions = old.rows.select(
        *join_keys, *alias_columns(_in_old="true", old_end_date="end_date")
    )
    new_versions = new.rows.select(
        *join_keys, *alias_columns(_in_new="true", new_end_date="end_date")
    )
    action = """
        CASE WHEN _in_old IS NULL THEN 'added'
             WHEN _in_new IS NULL THEN 'removed'
             WHEN old_end_date IS DISTINCT FROM new_end_date THEN 'redated' END"""
    return (
        old_versions.join(new_versions, join_keys, "full")
        .selectExpr(*join_keys, f"{action} AS action", "old_end_date", "new_end_date")
        .filter("action IS NOT NULL")
    )


def _doubled(history: History) -> str:
    return f"old IS NOT NULL AND NOT {any_column_differs(history.spec.tracked, null_safe=True)}"
