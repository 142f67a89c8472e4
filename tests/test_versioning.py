"""Tests for merging snapshots into a versioned (SCD Type 2) history with soft deletes."""

import random
from collections import Counter
from copy import deepcopy
from datetime import date, datetime, timedelta
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from recension import tables
from recension.crime import REPORTS
from recension.jobs import indexing, replaying
from recension.jobs.merging import IntegrityError, merge_days, read_history
from recension.operators import master_index, versioning
from recension.operators.guard import GuardResult
from recension.operators.versioning import MAX_DAYS_PER_PASS, get_staged_days
from recension.queries.versions import replay_with_deletion_guard
from recension.spec import DAY_GRAINED_RULES, VERSION_COLUMNS, Field, Rules, TableSpec
from tests import day_by_day
from tests.helpers import collect_dicts, create_df, sort_rows, collect_sorted_rows
from tests.landed_files import day

ABSENT = "absent"

# Maps a report's offence code on three days to the expected versions: (code, start day, end day, deletion day).
VERSIONING_CASES = {
    ("A", "A", "A"): [("A", 1, None, None)],
    ("A", "B", "A"): [("A", 1, 2, None), ("B", 2, 3, None), ("A", 3, None, None)],
    ("A", "a", "a "): [("A", 1, 2, None), ("a", 2, 3, None), ("a ", 3, None, None)],
    ("A", None, "B"): [("A", 1, 3, None), ("B", 3, None, None)],
    (None, "A", "B"): [(None, 1, None, None)],
    (ABSENT, "A", "A"): [("A", 2, None, None)],
    ("A", ABSENT, ABSENT): [("A", 1, None, 3)],
    ("A", ABSENT, "A"): [("A", 1, None, 2)],
    ("A", ABSENT, "B"): [("A", 1, 3, 2), ("B", 3, None, None)],
    ("A", "B", ABSENT): [("A", 1, 2, 3), ("B", 2, None, 3)],
}

PARCELS = TableSpec(
    "parcels",
    (
        Field("zone", "string"),
        Field("lot", "int"),
        Field("use", "string"),
        Field("built", "boolean"),
        Field("n", "int"),
    ),
    key=("zone", "lot"),
    tracked=("use", "built"),
)


def _build_history(warehouse, rows: list[dict]) -> list[dict]:
    numbered_rows = [row | {"line_num": number} for number, row in enumerate(rows)]
    history = replaying.build_from_snapshots(
        warehouse,
        create_df(warehouse.spark, numbered_rows, REPORTS.snapshot_schema),
        REPORTS,
    )
    return sorted(collect_dicts(history), key=lambda version: version["start_date"])


def test_snapshot_sequences_produce_expected_versions(warehouse):
    cases_by_id = dict(enumerate(VERSIONING_CASES, start=3_000_000_000))
    rows = [
        {"id": report_id, "file_date": day(number), "iucr": code}
        for report_id, case in cases_by_id.items()
        for number, code in enumerate(case, start=1)
        if code != ABSENT
    ]
    actual = {case: [] for case in VERSIONING_CASES}
    for version in _build_history(warehouse, rows):
        days = (
            version[name] and version[name].day
            for name in ("start_date", "end_date", "deleted_on")
        )
        actual[cases_by_id[version["id"]]].append((version["iucr"], *days))
    assert actual == VERSIONING_CASES


def test_only_tracked_columns_create_versions_and_last_duplicate_is_kept(warehouse):
    samples_by_type = {
        "string": ("a", "b"),
        "int": (1, 2),
        "double": (1.0, 2.0),
        "boolean": (False, True),
        "timestamp_ntz": (datetime(2024, 1, 1), datetime(2024, 1, 2)),
    }
    original = {
        name: samples_by_type[REPORTS.types[name]][0] for name in REPORTS.values
    }
    rows = []
    for report_id, name in enumerate(REPORTS.values):
        edited = original | {name: samples_by_type[REPORTS.types[name]][1]}
        rows += [
            row | {"id": report_id, "file_date": day(n)}
            for n, row in [(1, original), (2, original), (2, edited)]
        ]
    revised_ids = [
        version["id"]
        for version in _build_history(warehouse, rows)
        if version["start_date"].day == 2
    ]
    assert {REPORTS.values[report_id] for report_id in revised_ids} == set(
        REPORTS.tracked
    )


def _random_parcels(rng: random.Random, num_days: int) -> tuple[list[dict], list[dict]]:
    def make_parcel(lot: int | None) -> dict:
        values = {
            "use": rng.choice(["home"] * 6 + ["shop", None]),
            "built": rng.choice([True] * 6 + [False, None]),
        }
        return {"zone": "north", "lot": lot, "n": rng.randrange(99)} | values

    history_rows = [
        make_parcel(rng.randrange(30))
        | {
            "row_id": 5 * number,
            "start_date": datetime(2024, 1, 1) + timedelta(hours=number),
            "current_flag": rng.random() < 0.7,
            "deleted_flag": (is_deleted := rng.random() < 0.2),
            "deleted_on": datetime(2024, 6, 1) if is_deleted else None,
        }
        for number in range(50)
    ]
    snapshot_rows = []
    for number in range(num_days):
        presence_probability = 0.4 if number % 19 == 2 else 0.93
        lots = [
            lot
            for lot in [*range(40), 0, 0, 0, 1, None]
            if rng.random() < presence_probability
        ]
        file_date = date(2025, 1, 1) + timedelta(days=2 * number)
        snapshot_rows += [
            make_parcel(lot) | {"file_date": file_date, "line_num": 3 * i}
            for i, lot in enumerate(lots)
        ]
    return history_rows, snapshot_rows


@pytest.mark.parametrize(
    ("rules", "days"),
    [
        (Rules(), 1),
        (Rules(), MAX_DAYS_PER_PASS + 3),
        (Rules(null_safe=True), 1),
        (Rules(null_safe=True, keep_first_absence=True), 5),
        (Rules(revive=True), 4),
        (Rules(revive=True, keep_first_absence=True), 4),
        (DAY_GRAINED_RULES, 5),
        (Rules(max_deleted_fraction=0.3), 6),
        (Rules(max_deleted_fraction=0.3, revive=True), MAX_DAYS_PER_PASS + 1),
    ],
)
def test_batch_replay_matches_daily_loads_on_inconsistent_history(
    spark, warehouse, rules, days
):
    history_rows, snapshot_rows = _random_parcels(random.Random(days), days)
    with warehouse.publishing() as draft:
        draft.replace(
            tables.HISTORY, create_df(spark, history_rows, PARCELS.history_schema)
        )
    results = replaying.replay(
        warehouse,
        create_df(spark, snapshot_rows, PARCELS.snapshot_schema),
        PARCELS,
        rules,
    )

    expected = deepcopy(history_rows)
    daily_stats = day_by_day.load_days(expected, snapshot_rows, PARCELS, rules)
    history = warehouse.read(tables.HISTORY).toArrow()
    compared_columns = [
        name for name in [*VERSION_COLUMNS, *PARCELS.columns] if name != "row_id"
    ]
    assert collect_sorted_rows(history, *compared_columns) == sort_rows(
        tuple(map(version.get, compared_columns)) for version in expected
    )

    version_counts = Counter(version["lot"] for version in expected)
    multi_version_rows = [
        row
        for row in collect_sorted_rows(history, "lot", "row_id")
        if version_counts[row[0]] > 1
    ]
    assert (
        collect_sorted_rows(warehouse.read(tables.CHANGED_RECORDS), "lot", "row_id")
        == multi_version_rows
    )

    guard_enabled = rules.max_deleted_fraction is not None
    assert guard_enabled == any(not result.accepted for result in results)
    for result, stats in zip(results, daily_stats, strict=True):
        assert (result.accepted, result.history_rows) == (
            stats["accepted"],
            stats["history_rows"],
        )
        expected_guard_result = GuardResult(
            result.day, stats["accepted"], stats["live_ids"], stats["newly_absent"]
        )
        assert result.verdict == (expected_guard_result if guard_enabled else None)
        assert result.absent_ids == stats["absent_ids"]

    row_ids = [
        row_id for _, row_id in collect_sorted_rows(history, "start_date", "row_id")
    ]
    assert row_ids == sorted(set(row_ids))


def test_deletion_guard_rejects_truncated_snapshot_in_sample_data(spark, data_root):
    data_dir = data_root / "sf0.001"
    snapshot_rows = pq.read_table(data_dir / "report_snapshots.parquet").to_pylist()
    expected = day_by_day.load_days(
        [], snapshot_rows, REPORTS, Rules(max_deleted_fraction=0.1)
    )
    actual = collect_dicts(
        replay_with_deletion_guard(spark, str(data_dir)).orderBy("file_date")
    )
    get_metrics = itemgetter("live_ids", "newly_absent", "accepted", "history_rows")
    assert list(map(get_metrics, actual)) == list(map(get_metrics, expected))
    assert [row["deleted_fraction"] > 0.1 for row in actual] == [
        not row["accepted"] for row in actual
    ]
    assert not all(row["accepted"] for row in actual)


def test_deletion_guard_threshold_is_inclusive(spark, warehouse):
    rows = [
        {"file_date": day(n), "line_num": i, "id": i}
        for n, size in [(1, 10), (2, 6), (3, 7)]
        for i in range(size)
    ]
    snapshots_df = create_df(spark, rows, REPORTS.snapshot_schema)
    results = replaying.replay(
        warehouse, snapshots_df, REPORTS, Rules(max_deleted_fraction=0.3)
    )
    assert [result.accepted for result in results] == [True, False, True]
    ledger_rows = collect_sorted_rows(
        warehouse.read(tables.LEDGER), "file_date", "etl_status"
    )
    assert [status for _, status in ledger_rows] == [
        "success",
        "refused - too many deletions",
        "success",
    ]


def test_accepted_days_are_merged_once_despite_many_rejections(
    spark, warehouse, monkeypatch
):
    merged_batches = []
    original_merge = versioning.merge

    def merge_spy(history, snapshots, days, *args):
        merged_batches.append([staged_day.date.day for staged_day in days])
        return original_merge(history, snapshots, days, *args)

    monkeypatch.setattr(versioning, "merge", merge_spy)
    snapshot_sizes = dict(enumerate([10, 10, *[2] * 20, 10, 10], start=1))
    rows = [
        {"file_date": day(n), "line_num": i, "id": i}
        for n, size in snapshot_sizes.items()
        for i in range(size)
    ]
    replaying.replay(
        warehouse,
        create_df(spark, rows, REPORTS.snapshot_schema),
        REPORTS,
        Rules(max_deleted_fraction=0.1),
    )
    assert merged_batches == [[1, 2], [23, 24]]


def test_replay_skips_loaded_day_that_created_no_versions(spark, warehouse):
    snapshots_df = create_df(
        spark,
        [{"id": 1, "file_date": day(n), "line_num": 1} for n in (1, 2)],
        REPORTS.snapshot_schema,
    )
    assert len(replaying.replay(warehouse, snapshots_df, REPORTS)) == 2
    assert replaying.replay(warehouse, snapshots_df, REPORTS) == []


def test_indexed_loads_keep_index_in_sync_with_history(spark, warehouse):
    rows = [
        {"id": report_id, "file_date": day(n), "line_num": report_id, "block": block}
        for report_id, n, block in [(1, 1, "here"), (1, 4, "there"), (2, 4, "here")]
    ]
    snapshots_df = create_df(spark, rows, REPORTS.snapshot_schema)
    first_day, second_day = get_staged_days(snapshots_df)
    for staged_day in (first_day, second_day, first_day):
        indexing.indexed_load(warehouse, snapshots_df, staged_day)
    index_df = warehouse.read(tables.MASTER_INDEX)
    assert collect_sorted_rows(index_df, "start_date", "end_date") == [
        (datetime(2025, 3, 1), datetime(2025, 3, 3)),
        (datetime(2025, 3, 4), None),
    ]
    history = read_history(warehouse.latest(), REPORTS)
    assert history.rows.count() == 3
    assert collect_sorted_rows(master_index.audit(index_df, history)) == []


def test_rejects_version_with_duplicate_start_date(spark, warehouse):
    _build_history(warehouse, [{"id": 1, "file_date": day(1), "iucr": "A"}])
    conflicting_df = create_df(
        spark,
        [{"id": 1, "file_date": day(1), "line_num": 1, "iucr": "B"}],
        REPORTS.snapshot_schema,
    )
    with pytest.raises(IntegrityError), warehouse.publishing() as draft:
        merge_days(
            draft, conflicting_df, get_staged_days(conflicting_df), REPORTS, Rules()
        )
    assert collect_sorted_rows(warehouse.read(tables.HISTORY), "iucr") == [("A",)]


@pytest.mark.parametrize(
    "describe",
    [
        lambda: Field("row_id", "int"),
        lambda: Field("two words", "int"),
        lambda: Field("a", "decimal"),
        lambda: PARCELS.keyed_by(["zone"], ["zone"]),
        lambda: PARCELS.keyed_by(["street"], ["use"]),
        lambda: Rules(max_deleted_fraction=2),
        lambda: Rules(flag_absent=False, revive=True),
    ],
)
def test_rejects_invalid_specs_and_rules(describe):
    with pytest.raises(ValueError):
        describe()
