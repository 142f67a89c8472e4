"""Merge snapshots into an SCD Type 2 history with soft deletes.

`merge` compares a batch of daily snapshots with the stored history and returns the updated history, shuffling
each side once. The result is the same as loading the days sequentially.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from recension.functions.columns import alias_columns, struct_sql
from recension.functions.compare import all_not_null, any_column_differs
from recension.functions.text import date_array_literal, string_literal
from recension.operators.copies import deduplicate_partitioned_by_key
from recension.operators.diff import (
    differs_from_stored,
    state_columns,
    aggregate_stored_state,
)
from recension.operators.history import History
from recension.plans.groups import first_per_group
from recension.plans.scratch import stored
from recension.spec import VERSION_COLUMNS, Rules, TableSpec

# A merge collects at most one row per day for each record, so this bounds its array sizes. Jobs split longer
# date ranges into multiple passes.
MAX_DAYS_PER_PASS = 32

# Extra column on merged versions, true if the record has multiple versions. It identifies changed records
# without another pass over the history.
REVISED = "_revised"

_MAX_ROW_ID = 2**63 - 1


@dataclass(frozen=True, order=True)
class LoadDay:
    """A day to load, with its `line_num` range and row count. The row count may be zero."""

    date: date
    first_line: int
    last_line: int
    records: int


def get_staged_days(snapshots: DataFrame) -> list[LoadDay]:
    """Return the days present in the snapshots, sorted by date."""
    days = snapshots.groupBy("file_date").agg(
        F.min("line_num"), F.max("line_num"), F.count("*")
    )
    return sorted(LoadDay(*row) for row in days.collect())


def with_row_ids(
    snapshots: DataFrame, days: Sequence[LoadDay], last_row_id: int
) -> DataFrame:
    """Filter to the given days and add the `row_id` that each row will use if it creates a version.

    Ids are line numbers offset past all earlier ids, so they are unique, increase over time, are deterministic
    across retries and need no shuffle. Lines that do not create a version leave gaps in the sequence.
    """
    when_clauses = []
    for day in days:
        when_clauses.append(
            f"WHEN DATE '{day.date}' THEN line_num - ({day.first_line}L) + {last_row_id + 1}L"
        )
        last_row_id += day.last_line - day.first_line + 1
    if last_row_id > _MAX_ROW_ID:
        raise OverflowError("the line numbers are too far apart to give 64-bit row ids")
    filtered = snapshots.filter(F.col("file_date").isin([day.date for day in days]))
    return filtered.withColumn(
        "row_id", F.expr(f"CASE file_date {' '.join(when_clauses)} END")
    )


def build_first_versions(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert deduplicated snapshot rows with a `row_id` into the initial, open-ended version of each record."""
    return records.select(
        *alias_columns(
            **_new_version_exprs(
                spec, "", first="true", end_date="NULL", deleted_on="NULL"
            )
        )
    )


@dataclass(frozen=True)
class MergeResult:
    """The merged history, including the extra `REVISED` column."""

    versions: DataFrame
    _counters: Observation

    def counts(self, day: LoadDay) -> dict[str, int]:
        """Return the day's `new_ids`, `changed_ids` and `absent_ids`, collected while the versions are written."""
        metrics = self._counters.get
        return {
            name: metrics[f"{name} {day.date}"]
            for name in ("new_ids", "changed_ids", "absent_ids")
        }


def merge(
    history: History,
    snapshots: DataFrame,
    days: Sequence[LoadDay],
    last_row_id: int,
    rules: Rules,
) -> MergeResult:
    """Merge the given days' snapshots into the history. New versions get row ids above `last_row_id`."""
    spec = history.spec
    changes = _with_change_columns(
        _join_history_with_snapshots(history, snapshots, days, last_row_id, rules),
        spec,
        days,
        rules,
    )
    # Flag one representative row per record. Only that row is counted and emits the new versions.
    changes = changes.withColumn("_speaks", F.expr("row_id <=> _first_row"))
    observation, metric_exprs = Observation(), {}
    for day in days:
        start_position = f"array_position(_starts, DATE '{day.date}')"
        metric_exprs[f"new_ids {day.date}"] = (
            f"count_if(NOT _known AND {start_position} = 1)"
        )
        metric_exprs[f"changed_ids {day.date}"] = (
            f"count_if(_speaks AND {start_position} > IF(_known, 0, 1))"
        )
        metric_exprs[f"absent_ids {day.date}"] = (
            f"count_if(_speaks AND array_contains(_absent, DATE '{day.date}'))"
        )

    update_exprs = _updated_version_exprs(spec, rules)
    insert_exprs = _new_version_exprs(
        spec,
        "_row.",
        first="_index = 0 AND NOT _known",
        end_date=_end_date_sql("get(_starts, _index + 1)", rules),
        deleted_on="get(_marks, _index)",
    )
    # Index -1 is the stored version itself; the other indexes refer to the rows in `_opened`.
    versions = (
        changes.drop("_rows", "_least", "_greatest")
        .observe(observation, *alias_columns(**metric_exprs))
        .withColumn(
            "_index",
            F.expr(
                "explode(sequence(IF(_known, -1, 0), IF(_speaks, size(_opened), 0) - 1))"
            ),
        )
        .withColumn("_row", F.expr("get(_opened, _index)"))
        .select(
            *alias_columns(
                **{
                    name: f"IF(_index < 0, {update_exprs[name]}, {insert_exprs[name]})"
                    for name in insert_exprs
                }
            ),
            F.expr("zeroifnull(_versions) + size(_opened) > 1").alias(REVISED),
        )
    )
    return MergeResult(versions, observation)


def count_live_record_changes(
    history: History, snapshots: DataFrame, days: Sequence[LoadDay], rules: Rules
) -> DataFrame:
    """Count, per `file_date`, the live records a load would soft-delete and the other records it would make live.

    The counts are in `newly_absent` and `newly_live`. Only keys, flags and tracked columns are read.
    """
    spec = history.spec.keyed_by(history.key, history.spec.tracked)
    records = _incoming(snapshots, spec, days, 0).join(
        aggregate_stored_state(history, rules.null_safe), history.key, "full"
    )
    activation_dates = (
        "IF(_known AND NOT _has_current, array(), _seen)" if rules.revive else "_starts"
    )
    event_arrays = (
        f"transform({dates}, day -> {struct_sql(day='day', live=is_live)})"
        for dates, is_live in ((activation_dates, "true"), ("_absent", "false"))
    )
    was_live = "coalesce(get(events, i - 1).live, _live, false)"
    return (
        _with_change_columns(records, spec, days, rules)
        .selectExpr("_live", f"sort_array(concat({', '.join(event_arrays)})) AS events")
        .selectExpr("*", "posexplode(events) AS (i, event)")
        .groupBy(F.expr("event.day AS file_date"))
        .agg(
            *alias_columns(
                newly_absent=f"count_if({was_live} AND NOT event.live)",
                newly_live=f"count_if(event.live AND NOT {was_live})",
            )
        )
    )


def _join_history_with_snapshots(
    history: History,
    snapshots: DataFrame,
    days: Sequence[LoadDay],
    last_row_id: int,
    rules: Rules,
) -> DataFrame:
    """Join each stored version to its record's state and incoming rows, adding one row for each new record.

    The state is computed with a window that shares the join's shuffle. For hot keys, which have too many
    versions for one task, it is aggregated instead and joined back without repartitioning their versions.
    """
    spec, key = history.spec, history.key
    (cold_versions, hot_versions), (cold_snapshots, hot_snapshots) = map(
        history.groups.split, (history.rows, snapshots)
    )
    with_state = cold_versions.select(
        "*",
        *state_columns(spec, rules.null_safe, f"OVER (PARTITION BY {', '.join(key)})"),
    )
    cold_joined = with_state.join(
        _incoming(cold_snapshots, spec, days, last_row_id), key, "full"
    )
    if hot_versions is None:
        return cold_joined
    hot_state = aggregate_stored_state(history.derive(hot_versions), rules.null_safe)
    hot_records = stored(
        hot_state.join(_incoming(hot_snapshots, spec, days, last_row_id), key, "left")
    )
    return cold_joined.unionByName(history.groups.join(hot_versions, hot_records))


def _with_change_columns(
    records: DataFrame, spec: TableSpec, days: Sequence[LoadDay], rules: Rules
) -> DataFrame:
    """Add columns describing each record's changes, derived from its stored state and incoming rows.

    _known: whether the record exists in the stored history.
    _seen, _absent: the days the record is present, and the days it is missing after it first appears.
    _opened, _starts: the rows that create a new version, oldest first, and their dates.
    _marks, _stored_mark: the soft-delete date for each new version, and for the stored versions.
    """
    # Each row is compared with the current version, not the previous day's row. The two differ when nulls are not
    # treated as changes: A, null, B creates a version for B, while null, A, B does not. This requires a fold, not a lag.
    is_new_version = f"""
        IF(size(opened) = 0,
           NOT _known OR {differs_from_stored(spec.tracked, "next.", rules.null_safe)},
           {any_column_differs(spec.tracked, "element_at(opened, -1).", "next.", null_safe=rules.null_safe)})"""
    fold = f"aggregate(_rows, slice(_rows, 1, 0), (opened, next) -> IF({is_new_version}, concat(opened, array(next)), opened))"
    # Fast path: most records have one row and no missing days, so they skip the slower higher-order functions.
    new_version_rows = f"""
        CASE WHEN _rows IS NULL THEN array()
             WHEN size(_rows) > 1 THEN {fold}
             WHEN NOT _known OR {differs_from_stored(spec.tracked, "_rows[0].", rules.null_safe)} THEN _rows
             ELSE array() END"""
    absent_days = no_days = date_array_literal([])
    if rules.flag_absent:
        missing_days = (
            f"array_except({date_array_literal(day.date for day in days)}, _seen)"
        )
        absent_days = f"IF(size(_seen) < {len(days)}, filter({missing_days}, day -> _known OR day > get(_seen, 0)), {no_days})"
    effective_absences = (
        "filter(_absent, day -> (day < array_max(_seen)) IS NOT TRUE)"
        if rules.revive
        else "_absent"
    )
    agg_func = "array_min" if rules.keep_first_absence else "array_max"
    deletion_dates = f"transform(_opened.file_date, start -> {agg_func}(filter({effective_absences}, absence -> absence > start)))"
    return (
        records.withColumns(
            {
                "_known": F.expr("_versions IS NOT NULL"),
                "_seen": F.expr("coalesce(_seen, array())"),
            }
        )
        .select("*", *alias_columns(_opened=new_version_rows, _absent=absent_days))
        .select(
            "*",
            *alias_columns(
                _starts="_opened.file_date",
                _marks=deletion_dates,
                _stored_mark=f"{agg_func}({effective_absences})",
            ),
        )
    )


def _incoming(
    snapshots: DataFrame, spec: TableSpec, days: Sequence[LoadDay], last_row_id: int
) -> DataFrame:
    """Aggregate each record's snapshot dates (`_seen`) and candidate version rows (`_rows`), in date order."""
    if not 0 < len(days) <= MAX_DAYS_PER_PASS:
        raise ValueError(f"one pass takes 1 to {MAX_DAYS_PER_PASS} days")
    snapshots = with_row_ids(snapshots, days, last_row_id)
    row_struct = f"struct(file_date, row_id, {', '.join(spec.values)})"
    if len(days) == 1:
        # Deduplicating by the key alone lets the join with the history reuse this shuffle.
        deduplicated = first_per_group(
            snapshots.filter(all_not_null(spec.key)), spec.key, F.desc("line_num")
        )
        return deduplicated.select(
            *spec.key,
            *alias_columns(_seen="array(file_date)", _rows=f"array({row_struct})"),
        )

    # Regardless of the rules, a row whose tracked columns equal the previous row's never creates a version.
    date_window = Window.partitionBy(*spec.key).orderBy("file_date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked_struct = F.struct(*spec.tracked)
    is_unchanged = (F.lag(tracked_struct).over(date_window) == tracked_struct).alias(
        "_repeats"
    )
    return (
        deduplicate_partitioned_by_key(snapshots, spec)
        .select(
            "*",
            is_unchanged,
            F.collect_list("file_date").over(unbounded_window).alias("_seen"),
        )
        .filter("_repeats IS NOT TRUE")
        .groupBy(*spec.key)
        .agg(
            *alias_columns(
                _seen="any_value(_seen)",
                _rows=f"sort_array(collect_list({row_struct}))",
            )
        )
    )


def _end_date_sql(next_start_date: str, rules: Rules) -> str:
    return f"CAST(date_sub({next_start_date}, {1 if rules.inclusive_end else 0}) AS TIMESTAMP_NTZ)"


def _updated_version_exprs(spec: TableSpec, rules: Rules) -> dict[str, str]:
    """Return SQL per column for a stored version, closing it if superseded and soft-deleting it if absent."""
    is_restored = "size(_seen) > 0" if rules.revive else "false"
    is_still_deleted = f"deleted_flag AND NOT {is_restored}"
    deleted_on = f"coalesce(CAST(_stored_mark AS TIMESTAMP_NTZ), IF({is_restored}, NULL, deleted_on))"
    return {name: name for name in [*VERSION_COLUMNS, *spec.columns]} | {
        "end_date": f"IF(current_flag AND size(_starts) > 0, {_end_date_sql('get(_starts, 0)', rules)}, end_date)",
        "current_flag": "current_flag AND size(_starts) = 0",
        "deleted_flag": f"{is_still_deleted} OR _stored_mark IS NOT NULL",
        "deleted_on": (
            f"IF({is_still_deleted}, deleted_on, {deleted_on})"
            if rules.keep_first_absence
            else deleted_on
        ),
    }


def _new_version_exprs(
    spec: TableSpec, row: str, first: str, end_date: str, deleted_on: str
) -> dict[str, str]:
    """Return SQL per column for a new version, built from the snapshot columns prefixed with `row`.

    `source_filename` is only set on a record's first version.
    """
    metadata_exprs = {
        "row_id": f"{row}row_id",
        "start_date": f"{row}file_date",
        "end_date": end_date,
        "current_flag": f"{end_date} IS NULL",
        "deleted_flag": f"{deleted_on} IS NOT NULL",
        "deleted_on": deleted_on,
        "dup_ver": f"IF({first}, 1, NULL)",
        "source_filename": f"IF({first}, concat({string_literal(spec.prefix)}, '-', string({row}file_date), '.csv'), NULL)",
    }
    cast_exprs = {
        name: f"CAST({metadata_exprs[name]} AS {data_type})"
        for name, data_type in VERSION_COLUMNS.items()
    }
    return cast_exprs | {
        name: name if name in spec.key else row + name for name in spec.columns
    }
