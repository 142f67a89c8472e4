"""Operator tests using small synthetic inputs with hand-computed results."""

from datetime import datetime, timedelta

from recension import History, tables
from recension.crime import REPORTS
from recension.operators import copies, diff, ledger, proximity
from tests.helpers import create_df, collect_sorted_rows
from tests.landed_files import day

NOON = datetime(2025, 3, 1, 12)
REPORT = {"iucr": "0110", "arrest": False, "fbi_code": "01A"}


def _create_snapshots_df(spark, *rows: dict):
    numbered_rows = [
        {"file_date": day(1), "line_num": number} | row
        for number, row in enumerate(rows, start=1)
    ]
    return create_df(spark, numbered_rows, REPORTS.snapshot_schema)


def _create_history(spark, *rows: dict) -> History:
    defaults = {"start_date": NOON, "current_flag": True, "deleted_flag": False}
    versions = [defaults | {"row_id": number} | row for number, row in enumerate(rows)]
    return History(create_df(spark, versions, REPORTS.history_schema), REPORTS)


def _make_index_entry(
    dataset: str, row_id: int, metres_north: float, offset_hours: float
) -> dict:
    coordinates = {"latitude": 40 + metres_north / 111_194.93, "longitude": 10.0}
    return {
        "dataset_name": dataset,
        "dataset_row_id": row_id,
        "obs_date": NOON + timedelta(hours=offset_hours),
    } | coordinates


def test_last_duplicate_ranks_first(spark):
    snapshots_df = _create_snapshots_df(
        spark, {"id": 1}, {"id": 1}, {"id": 2}, {"id": 1}, {"id": None}
    )
    ranked = collect_sorted_rows(
        copies.rank_duplicates(snapshots_df, REPORTS), "line_num", "dup_ver"
    )
    assert ranked == [(1, 3), (2, 2), (3, 1), (4, 1)]


def test_detects_tracked_changes_ignoring_equal_null_and_untracked_values(spark):
    edits = [
        {"arrest": True},
        {"fbi_code": "26"},
        {},
        {"iucr": None},
        {"block": "B"},
        {"iucr": "9", "arrest": True},
    ]
    history = _create_history(spark, *(REPORT | {"id": key} for key in range(6)))
    snapshots_df = _create_snapshots_df(
        spark, *(REPORT | edit | {"id": key} for key, edit in enumerate(edits))
    )
    changed = collect_sorted_rows(
        diff.find_changed_rows(snapshots_df, history), "id", "changed_columns"
    )
    assert changed == [(0, "arrest"), (1, "fbi_code"), (5, "iucr,arrest")]


def test_finds_new_and_missing_records(spark):
    history = _create_history(
        spark,
        {"id": 1},
        {"id": 2, "current_flag": False},
        {"id": 3, "deleted_flag": True},
    )
    snapshots_df = _create_snapshots_df(
        spark,
        {"id": 2},
        {"id": 4},
        {"id": 4},
        {"id": None},
        {"id": 1, "file_date": day(2)},
    )
    assert collect_sorted_rows(
        diff.new_records(snapshots_df, history), "id", "line_num"
    ) == [(4, 3)]
    missing = collect_sorted_rows(
        diff.find_missing_records(snapshots_df, history),
        "file_date",
        "id",
        "flagged_versions",
    )
    assert missing == [(day(1), 1, 0), (day(1), 3, 1), (day(2), 2, 0), (day(2), 3, 1)]


def test_load_gap_spans_failed_and_unattempted_days(spark):
    attempts = [
        (1, "success"),
        (2, "failed - a"),
        (4, "failed - b"),
        (5, "failed - c"),
        (5, "success"),
        (6, "success"),
    ]
    rows = [
        {"file_date": day(n), "etl_status": status, "date_added": NOON + timedelta(n)}
        for n, status in attempts
    ]
    assert collect_sorted_rows(
        ledger.find_load_gaps(create_df(spark, rows, tables.LEDGER_SCHEMA))
    ) == [(day(2), day(4), 3, 2, 1, "failed - b")]


def test_counts_nearby_observations_per_report(spark):
    entries = [
        _make_index_entry("crime_reports", 1, 0, 0),
        _make_index_entry("crime_reports", 2, 0, 0),
        _make_index_entry("crime_reports", 2, 0, 10),
    ]
    entries += [
        _make_index_entry("calls", 1, 100, 24),
        _make_index_entry("calls", 1, 90, 0),
        _make_index_entry("calls", 2, 251, 0),
    ]
    entries += [
        _make_index_entry("calls", 3, 10, 25),
        *(_make_index_entry("sensor", hour, 200, hour) for hour in range(-60, 60)),
    ]
    nearby_rows = collect_sorted_rows(
        proximity.count_nearby_observations(
            create_df(spark, entries, tables.MASTER_INDEX_SCHEMA)
        )
    )
    rounded_rows = [(*row[:3], round(row[3])) for row in nearby_rows]
    assert rounded_rows == [
        (1, "calls", 1, 90),
        (1, "sensor", 49, 200),
        (2, "calls", 2, 10),
        (2, "sensor", 59, 200),
    ]


def test_proximity_join_does_not_materialize_all_pairs_for_dense_points(
    spark, monkeypatch
):
    row_counts, original_stored = [], proximity.stored

    def stored_spy(df):
        df = original_stored(df)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(proximity, "stored", stored_spy)
    entries = [
        _make_index_entry(dataset, n, n / 4, n / 100)
        for dataset in ("crime_reports", "calls")
        for n in range(400)
    ]
    nearby_df = proximity.count_nearby_observations(
        create_df(spark, entries, tables.MASTER_INDEX_SCHEMA)
    )
    assert (
        collect_sorted_rows(nearby_df, "report_row_id", "nearby")
        == [(n, 400) for n in range(400)]
        and max(row_counts) == 400
    )
