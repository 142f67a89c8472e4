"""Steps shared by all loads: merge days into a transaction's history, validate it and refresh derived tables."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from recension import tables
from recension.functions.columns import alias_columns, replace_columns
from recension.operators import guard, master_index, versioning
from recension.operators.guard import GuardResult
from recension.operators.history import History
from recension.operators.ledger import LoadAttempt, LoadStatus
from recension.operators.versioning import MAX_DAYS_PER_PASS, REVISED, LoadDay
from recension.plans.scratch import ScratchSpace
from recension.sources.warehouse import Transaction, WarehouseVersion
from recension.spec import Rules, TableSpec

# Keys for the metadata (`notes`) committed with the history.
LAST_ROW_ID_KEY = "highest row id of any earlier history"
INCLUSIVE_END_KEY = "versions end the day before their successors"


class IntegrityError(RuntimeError):
    """Raised when a load would store two versions with the same row id, or the same key and start date."""


@dataclass(frozen=True)
class DayMergeResult:
    """The result of merging one day into the history.

    `history_rows` is the total version count after the merge. `verdict` is set only if the deletion guard is enabled.
    """

    day: LoadDay
    verdict: GuardResult | None
    history_rows: int
    new_ids: int = 0
    changed_ids: int = 0
    absent_ids: int = 0

    @property
    def accepted(self) -> bool:
        return self.verdict is None or self.verdict.accepted

    def as_attempt(self, spec: TableSpec) -> LoadAttempt:
        attempt = LoadAttempt(
            spec.filename(self.day.date),
            self.day.date,
            LoadStatus.SUCCESS,
            self.day.records,
        )
        if not self.accepted:
            return replace(attempt, status=LoadStatus.TOO_MANY_DELETIONS)
        return replace(
            attempt,
            new_ids=self.new_ids,
            changed_ids=self.changed_ids,
            absent_ids=self.absent_ids,
            history_rows=self.history_rows,
        )


def read_history(
    warehouse_version: WarehouseVersion, spec: TableSpec, table: str = tables.HISTORY
) -> History:
    return History(warehouse_version.read(table, spec.history_schema), spec)


def merge_days(
    txn: Transaction,
    snapshots_df: DataFrame,
    days: Sequence[LoadDay],
    spec: TableSpec,
    rules: Rules,
) -> list[DayMergeResult]:
    """Merge the days, in order, into the transaction's history and changed records. Rejected days are skipped."""
    results, lookahead = [], MAX_DAYS_PER_PASS
    while pending_days := days[len(results) : len(results) + MAX_DAYS_PER_PASS]:
        history = read_history(txn, spec)
        guard_results: dict[LoadDay, GuardResult | None] = dict.fromkeys(pending_days)
        if rules.max_deleted_fraction is not None:
            guard_results = {
                check.day: check
                for check in guard.check_next_days(
                    history, snapshots_df, pending_days, rules, lookahead
                )
            }
        pass_results = _merge_accepted_days(
            txn, history, snapshots_df, guard_results, rules
        )
        results += pass_results
        # Cap the guard's lookahead at twice the days accepted in this pass, so its work stays linear in the days.
        lookahead = 2 * sum(result.accepted for result in pass_results) or 1
    return results


def _merge_accepted_days(
    txn: Transaction,
    history: History,
    snapshots_df: DataFrame,
    guard_results: dict[LoadDay, GuardResult | None],
    rules: Rules,
) -> list[DayMergeResult]:
    row_count, last_row_id = get_history_stats(txn, history)
    counts_by_day = {}
    if accepted_days := [
        day
        for day, guard_result in guard_results.items()
        if guard_result is None or guard_result.accepted
    ]:
        merge_result = versioning.merge(
            history, snapshots_df, accepted_days, last_row_id, rules
        )
        txn.replace_with_subset(
            tables.HISTORY, tables.CHANGED_RECORDS, merge_result.versions, flag=REVISED
        )
        txn.notes[INCLUSIVE_END_KEY] = rules.inclusive_end
        _validate_new_versions(
            txn.read(tables.HISTORY), history.spec, last_row_id, accepted_days[0].date
        )
        counts_by_day = {day: merge_result.counts(day) for day in accepted_days}
    results = []
    for day, guard_result in guard_results.items():
        day_counts = counts_by_day.get(day, {})
        row_count += day_counts.get("new_ids", 0) + day_counts.get("changed_ids", 0)
        results.append(DayMergeResult(day, guard_result, row_count, **day_counts))
    return results


def get_history_stats(
    warehouse_version: WarehouseVersion, history: History
) -> tuple[int, int]:
    """Return the number of stored versions and the highest row id ever assigned."""
    row_count, max_row_id = history.rows.selectExpr(
        "count(*)", "greatest(max(row_id), 0)"
    ).first()
    return row_count, max(max_row_id, warehouse_version.notes.get(LAST_ROW_ID_KEY, 0))


def save_row_id_high_water_mark(txn: Transaction, history: History) -> None:
    """Save the highest row id so that none is reused.

    Call this before dropping versions, as other tables may still reference their row ids.
    """
    _, txn.notes[LAST_ROW_ID_KEY] = get_history_stats(txn, history)


def build_history(
    txn: Transaction,
    snapshots_df: DataFrame,
    days: Sequence[LoadDay],
    spec: TableSpec,
    rules: Rules,
) -> list[LoadAttempt]:
    """Rebuild the transaction's history by running `merge_days` on an empty table.

    A version matching an existing one on key and start date keeps its row id, and the shared index is kept in sync.
    """
    old_history = read_history(txn, spec)
    has_existing_rows = not old_history.rows.isEmpty()
    if has_existing_rows and not days:
        raise ValueError(
            "there is no sound day to build from, so the stored history is left as it is"
        )
    if has_existing_rows:
        save_row_id_high_water_mark(txn, old_history)
    for table in (tables.HISTORY, tables.CHANGED_RECORDS):
        txn.clear(table, spec.history_schema)
    results = merge_days(txn, snapshots_df, days, spec, rules)
    if has_existing_rows:
        version_key = [*spec.key, "start_date"]
        rebuilt_df = txn.read(tables.HISTORY)
        joined_df = rebuilt_df.join(
            old_history.rows.groupBy(*version_key).agg(
                *alias_columns(_kept="min(row_id)")
            ),
            version_key,
            "left",
        )
        txn.replace(
            tables.HISTORY,
            joined_df.select(
                *replace_columns(rebuilt_df.columns, row_id="coalesce(_kept, row_id)")
            ),
        )
        refresh_derived_tables(txn, spec)
    return [result.as_attempt(spec) for result in results]


def refresh_derived_tables(txn: Transaction, spec: TableSpec) -> None:
    """Refresh the changed records and the shared index, if it exists, after the history is rewritten."""
    refresh_changed_records(txn, spec)
    if tables.MASTER_INDEX in txn:
        refresh_index(txn, spec)


def refresh_index(txn: Transaction, spec: TableSpec) -> DataFrame:
    """Rebuild the report entries in the shared index from the history, and return the full index."""
    index_df = txn.read(tables.MASTER_INDEX, tables.MASTER_INDEX_SCHEMA)
    return txn.replace(
        tables.MASTER_INDEX, master_index.rebuild(index_df, read_history(txn, spec))
    )


def refresh_changed_records(txn: Transaction, spec: TableSpec) -> DataFrame:
    """Write all versions of records with multiple versions to the changed records table, which the reports read.

    Merges maintain this table automatically, so this is only needed when the history is modified another way.
    """
    history = read_history(txn, spec)
    with ScratchSpace(txn.spark) as scratch:
        changed_keys_df = scratch.measured(history.changed_keys().select(*history.key))
        return txn.replace(
            tables.CHANGED_RECORDS, history.of_keys(changed_keys_df).rows
        )


def _validate_new_versions(
    versions_df: DataFrame, spec: TableSpec, last_row_id: int, first_day: date
) -> None:
    """Raise if a version above `last_row_id` has a duplicate row id, or a duplicate key and start date.

    Only versions starting on or after the first loaded day can conflict, so the rest are filtered before the shuffle.
    """
    version_key = [*spec.key, "start_date"]
    duplicates_df = (
        versions_df.filter(f"start_date >= TIMESTAMP_NTZ '{first_day}'")
        .selectExpr("row_id", *version_key, f"row_id > {last_row_id}L AS is_new")
        .groupingSets([["row_id"], version_key], "row_id", *version_key)
        .agg(*alias_columns(clash="count(*) > 1 AND bool_or(is_new)"))
        .filter("clash")
        .drop("clash")
    )
    if duplicate := duplicates_df.first():
        duplicate_key = {
            name: value
            for name, value in duplicate.asDict().items()
            if value is not None
        }
        raise IntegrityError(f"several versions would have {duplicate_key}")
