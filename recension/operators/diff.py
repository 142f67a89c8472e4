"""Detect changes between snapshots and a stored history, or between snapshots, without applying them."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recension.functions.columns import alias_columns, struct_sql
from recension.functions.compare import (
    all_not_null,
    any_column_differs,
    column_differs,
    build_diff_conditions,
    concat_matching_names,
)
from recension.functions.text import string_literal
from recension.operators.copies import (
    deduplicate_snapshots,
    deduplicate_partitioned_by_key,
)
from recension.operators.history import History
from recension.plans.groups import SkewAwareGroups, first_per_group
from recension.spec import TableSpec


def aggregate_stored_state(history: History, null_safe: bool = False) -> DataFrame:
    """Aggregate the history into one fixed-size row of `state_columns` per record."""
    return history.rows.groupBy(*history.key).agg(
        *state_columns(history.spec, null_safe)
    )


def state_columns(
    spec: TableSpec, null_safe: bool, over_clause: str = ""
) -> list[Column]:
    """Return the per-record state a load needs, as aggregates or, with `over_clause`, as window expressions.

    A corrupt record may have many current versions. A value differs from at least one of them if and only if it
    differs from the minimum or maximum, which the structs `_least` and `_greatest` hold for each tracked column.
    `_has_current` is true if there is a current version, and `_live` if a current version is not soft-deleted.
    `_versions` is the total version count and `_first_row` is the lowest row id.
    """
    min_exprs, max_exprs = {}, {}
    for name in spec.tracked:
        min_exprs[name] = f"min(IF(current_flag, {name}, NULL)) {over_clause}"
        max_exprs[name] = f"max(IF(current_flag, {name}, NULL)) {over_clause}"
        if null_safe:
            min_exprs[name] = (
                f"IF(bool_or(current_flag AND {name} IS NULL) {over_clause}, NULL, {min_exprs[name]})"
            )
    return alias_columns(
        _least=struct_sql(**min_exprs),
        _greatest=struct_sql(**max_exprs),
        _has_current=f"bool_or(current_flag) {over_clause}",
        _live=f"bool_or(current_flag AND NOT deleted_flag) {over_clause}",
        _versions=f"count(*) {over_clause}",
        _first_row=f"min(row_id) {over_clause}",
    )


def differs_from_stored(
    columns: Sequence[str], new_prefix: str = "", null_safe: bool = False
) -> str:
    """Return SQL testing if a row joined to `aggregate_stored_state` differs from a current version in any of `columns`."""
    differs_from_min, differs_from_max = (
        any_column_differs(columns, old_prefix, new_prefix, null_safe=null_safe)
        for old_prefix in ("_least.", "_greatest.")
    )
    # Without a current version both bounds are null, which only a null-safe comparison would treat as a difference.
    return (
        f"(_has_current AND ({differs_from_min} OR {differs_from_max}))"
        if null_safe
        else f"({differs_from_min} OR {differs_from_max})"
    )


def new_records(snapshots: DataFrame, history: History) -> DataFrame:
    """Return each day's deduplicated rows whose keys have no version in the history."""
    valid_df = snapshots.filter(all_not_null(history.key))
    unmatched_df = SkewAwareGroups(valid_df, history.key).join(
        valid_df, history.rows.select(*history.key).distinct(), "anti"
    )
    return deduplicate_snapshots(unmatched_df, history.spec).select(*snapshots.columns)


def find_changed_rows(
    snapshots: DataFrame, history: History, null_safe: bool = False
) -> DataFrame:
    """Return each day's rows that would create a new version, with the differing tracked columns in `changed_columns`."""
    changed_columns_sql = concat_matching_names(
        {
            name: differs_from_stored([name], "", null_safe)
            for name in history.spec.tracked
        }
    )
    return (
        deduplicate_partitioned_by_key(snapshots, history.spec).join(
            aggregate_stored_state(history.derive(history.current()), null_safe),
            history.key,
        )
        # Use explode to drop unchanged rows. A filter would be pushed down and compare all columns twice.
        .selectExpr(
            *snapshots.columns,
            f"explode(array_remove(array({changed_columns_sql}), '')) AS changed_columns",
        )
    )


def find_missing_records(snapshots: DataFrame, history: History) -> DataFrame:
    """Return one row per day and stored record missing from that day's snapshot, with its existing soft-delete state."""
    collected_dates = F.collect_set("file_date")
    existing_df = history.per_record(
        flagged_versions="count_if(deleted_flag)", last_deleted_on="max(deleted_on)"
    )
    seen_dates_df = (
        snapshots.filter(all_not_null(history.key))
        .groupBy(*history.key)
        .agg(collected_dates.alias("_seen"))
    )
    missing_dates = F.array_except(
        snapshots.agg(collected_dates).scalar(), F.expr("coalesce(_seen, array())")
    )
    return (
        existing_df.join(seen_dates_df, history.key, "left")
        .withColumn("_absent", missing_dates)
        .selectExpr("explode(_absent) AS file_date", *existing_df.columns)
    )


def with_day_sequence(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the position of each row's `file_date` among the staged days, which need not be consecutive dates.

    Adds `_day` (the 1-based position), `_days` (the number of days) and `_next_date` (null on the last day).
    The calendar has one row per date, which bounds the size of its unpartitioned window and its broadcast.
    """
    calendar_df = (
        snapshots.select("file_date")
        .distinct()
        .select(
            "file_date",
            *alias_columns(
                _day="row_number() OVER (ORDER BY file_date)",
                _days="count(*) OVER ()",
                _next_date="lead(file_date) OVER (ORDER BY file_date)",
            ),
        )
    )
    return df.join(F.broadcast(calendar_df), "file_date")


def pair_with_previous_rows(
    snapshots: DataFrame, spec: TableSpec, columns: Sequence[str]
) -> DataFrame:
    """Return each record's rows after its first, with `columns` from its previous appearance in the struct `old`."""
    key_window = Window.partitionBy(*spec.key).orderBy("file_date")
    paired_df = deduplicate_partitioned_by_key(snapshots, spec).withColumn(
        "old", F.lag(F.struct(*columns)).over(key_window)
    )
    return paired_df.filter("old IS NOT NULL")


def change_feed(snapshots: DataFrame, spec: TableSpec) -> DataFrame:
    """Build a change data capture (CDC) feed of the inserts, updates and deletes between successive staged days.

    Each row emits its own insert or update, if any, plus a delete if its key is missing on the next day. This
    takes one window pass per record instead of a join per pair of days.
    """
    key_window = Window.partitionBy(*spec.key).orderBy("file_date")
    sequenced_df = with_day_sequence(
        deduplicate_partitioned_by_key(snapshots, spec), snapshots
    ).withColumns(
        {
            "old": F.lag(F.struct("_day", *spec.values)).over(key_window),
            "_seen_next": F.lead("_day").over(key_window),
        }
    )
    upsert_op_sql = f"""
        CASE WHEN old._day IS DISTINCT FROM _day - 1 THEN 'insert'
             WHEN {any_column_differs(spec.values, null_safe=True)} THEN 'update' END"""
    delete_op_sql = (
        "IF(_day < _days AND _seen_next IS DISTINCT FROM _day + 1, 'delete', NULL)"
    )
    changed_columns_sql = f"IF(op = 'update', {concat_matching_names(build_diff_conditions(spec.values, null_safe=True))}, NULL)"
    return (
        sequenced_df.selectExpr(
            f"stack(2, file_date, {upsert_op_sql}, _next_date, {delete_op_sql}) AS (file_date, op)",
            "old",
            *spec.columns,
        )
        .filter("op IS NOT NULL")
        .selectExpr(
            "file_date",
            "op",
            f"{changed_columns_sql} AS changed_columns",
            *spec.columns,
        )
    )


def restore_snapshot_as_of(
    feed: DataFrame, spec: TableSpec, as_of_date: date
) -> DataFrame:
    """Rebuild the deduplicated snapshot as of a date from each record's latest change event on or before it."""
    latest_events_df = first_per_group(
        feed.filter(F.col("file_date") <= F.lit(as_of_date)),
        spec.key,
        F.desc("file_date"),
    )
    return latest_events_df.filter("op <> 'delete'").select(*spec.columns)


def restore_snapshots(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Invert `change_feed`: rebuild the deduplicated snapshot of every day that has a change event.

    An event is valid until its record's next event, so one shuffle of the feed restores all days. The window
    processes at most one row per record and day.
    """
    key_window = Window.partitionBy(*spec.key).orderBy("file_date")
    events_df = feed.withColumns(
        {
            "_until": F.lead("file_date").over(key_window),
            "_days": feed.agg(F.collect_set("file_date")).scalar(),
        }
    )
    valid_dates_sql = (
        "filter(_days, day -> day >= file_date AND (_until IS NULL OR day < _until))"
    )
    return events_df.filter("op <> 'delete'").selectExpr(
        f"explode({valid_dates_sql}) AS file_date", *spec.columns
    )


def edits(
    paired_df: DataFrame,
    columns: Sequence[str],
    *,
    null_safe: bool,
    **detail_builders: Callable[[str], str],
) -> DataFrame:
    """Return one row per column in which a row differs from its `old` struct, identified by `column_name`.

    Each of `detail_builders` maps a column name to the SQL for an extra output column, which is evaluated only
    where the values differ.
    """
    edit_exprs = (
        f"IF({column_differs(name, null_safe=null_safe)}, "
        f"{struct_sql(column_name=string_literal(name), **{alias: build_sql(name) for alias, build_sql in detail_builders.items()})}, NULL)"
        for name in columns
    )
    return (
        paired_df.selectExpr("*", f"explode(array({', '.join(edit_exprs)})) AS _edit")
        .filter("_edit IS NOT NULL")
        .select(*paired_df.columns, "_edit.*")
    )
