"""Tests for the jobs that load files from the landing directory. The malformed lines are synthetic."""

from collections import Counter
from contextlib import closing
from datetime import date, datetime

import pytest

from recension import Field, Loader, TableSpec, daily_load, tables
from recension.crime import REPORTS
from recension.jobs import maintenance, staging
from recension.operators.ledger import LoadAttempt, LoadStatus
from recension.queries.files import load_ledger_append
from recension.queries.files_sql import CATCH_UP_AFTER_STOP
from recension.sources.warehouse import Transaction
from tests.helpers import create_df, collect_sorted_rows, run_sql
from tests.landed_files import day

THEFT = {"id": 1, "iucr": "0110", "arrest": False}
THEFT_WITH_ARREST = THEFT | {"arrest": True}
OTHER_REPORT = {"id": 2, "iucr": "0420"}
CODE = {"iucr": "110", "index_code": "I"}


def _versions(warehouse, table: str = tables.HISTORY) -> list[tuple]:
    versions = collect_sorted_rows(
        warehouse.read(table), "id", "start_date", "arrest", "deleted_flag"
    )
    return [(report_id, start.day, *rest) for report_id, start, *rest in versions]


def _ledger(warehouse, *count_columns: str) -> list[tuple]:
    ledger_rows = collect_sorted_rows(
        warehouse.read(tables.LEDGER), "file_date", "etl_status", *count_columns
    )
    return [(file_date.day, *rest) for file_date, *rest in ledger_rows]


def test_daily_load_creates_and_updates_all_tables(warehouse, landing):
    for day_num, reports, code in [
        (1, [THEFT, OTHER_REPORT], CODE),
        (2, [THEFT, THEFT_WITH_ARREST], CODE | {"index_code": None}),
    ]:
        landing.add(day_num, *reports)
        landing.add_codes(day_num, code)
        assert (
            daily_load(warehouse, landing.folder, day(day_num)).status
            is LoadStatus.SUCCESS
        )

    assert _versions(warehouse) == [
        (1, 1, False, False),
        (1, 2, True, False),
        (2, 1, None, True),
    ]
    assert _versions(warehouse, tables.CHANGED_RECORDS) == _versions(warehouse)[:2]
    assert collect_sorted_rows(warehouse.read(tables.CODES), "iucr", "index_code") == [
        ("110", None)
    ]
    assert _ledger(warehouse, *tables.LOAD_COUNT_COLUMNS) == [
        (1, "success", 2, 2, 0, 0, 2),
        (2, "success", 2, 0, 1, 1, 3),
    ]

    version_number = warehouse.latest().number
    assert daily_load(warehouse, landing.folder, day(2)) is None
    assert daily_load(warehouse, landing.folder, day(1)) is None
    assert warehouse.latest().number == version_number


def test_daily_load_requires_valid_report_and_code_files(warehouse, landing):
    landing.add(1, THEFT)
    landing.add(2, THEFT)
    landing.add_codes(2, CODE, CODE)
    landing.add_codes(3, CODE)
    attempts = [
        daily_load(warehouse, landing.folder, day(day_num)) for day_num in (1, 2, 3)
    ]
    assert [(attempt.filename, attempt.status) for attempt in attempts] == [
        ("codes-2025-03-01.csv", LoadStatus.MISSING_FILE),
        ("codes-2025-03-02.csv", LoadStatus.FORMAT_ERROR),
        ("reports-2025-03-03.csv", LoadStatus.MISSING_FILE),
    ]
    assert _ledger(warehouse) == [
        (day_num, attempt.status) for day_num, attempt in enumerate(attempts, start=1)
    ]
    assert _versions(warehouse) == []
    assert daily_load(warehouse, landing.folder).file_date == date.today()


def test_invalid_files_are_rejected_and_header_only_file_soft_deletes_all_records(
    warehouse, landing
):
    landing.add(1, THEFT)
    landing.add(2, THEFT_WITH_ARREST, {"id": None})
    landing.add(3, THEFT_WITH_ARREST, b"caf\xe9")
    landing.add(4).write_bytes(b"")
    landing.add(5)
    Loader(warehouse, landing.folder).catch_up()
    statuses = [
        LoadStatus.SUCCESS,
        LoadStatus.FORMAT_ERROR,
        LoadStatus.ENCODING_ERROR,
        LoadStatus.FORMAT_ERROR,
        LoadStatus.SUCCESS,
    ]
    assert _ledger(warehouse) == list(enumerate(statuses, start=1))
    assert collect_sorted_rows(
        warehouse.read(tables.HISTORY), "arrest", "deleted_on"
    ) == [(False, datetime(2025, 3, 5))]


def test_restart_after_interruption_applies_and_logs_each_file_once(warehouse, landing):
    landing.add(1, THEFT)
    landing.add(2, b"cut o")
    landing.add(3, THEFT_WITH_ARREST)
    loader = Loader(warehouse, landing.folder)
    with closing(loader.prepare(loader.landed())) as prepared_loads:
        next(prepared_loads).publish()
        uncommitted_load = next(prepared_loads)
    assert uncommitted_load.draft.read(tables.HISTORY).count() == 2
    assert _versions(warehouse) == [(1, 1, False, False)]

    loader.catch_up()
    assert _versions(warehouse) == [(1, 1, False, False), (1, 3, True, False)]
    assert _ledger(warehouse) == [
        (1, LoadStatus.SUCCESS),
        (2, LoadStatus.FORMAT_ERROR),
        (3, LoadStatus.SUCCESS),
    ]


def test_storage_failure_is_logged_and_load_can_be_retried(
    warehouse, landing, monkeypatch
):
    def raise_disk_full(*args, **kwargs):
        raise OSError("disk full")

    landing.add(1, THEFT)
    loader = Loader(warehouse, landing.folder)
    monkeypatch.setattr(Transaction, "replace_with_subset", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        loader.catch_up()
    assert _ledger(warehouse) == [(1, LoadStatus.DATABASE_ERROR)]
    assert tables.HISTORY not in warehouse.latest()
    assert loader.outstanding(loader.landed(), warehouse.latest()) == loader.landed()


def test_corrected_file_loads_after_rollback(warehouse, landing):
    landing.add(1, THEFT, OTHER_REPORT)
    landing.add(2, THEFT_WITH_ARREST)
    landing.add(3, b"")
    loader = Loader(warehouse, landing.folder)
    loader.rebuild()
    assert len(_versions(warehouse, tables.CHANGED_RECORDS)) == 2

    maintenance.roll_back(warehouse, REPORTS, datetime(2025, 3, 2))
    assert _versions(warehouse, tables.CHANGED_RECORDS) == []
    assert _ledger(warehouse) == [
        (1, LoadStatus.SUCCESS),
        (2, LoadStatus.ROLLED_BACK),
        (3, LoadStatus.FORMAT_ERROR),
    ]

    landing.add(2, THEFT_WITH_ARREST, OTHER_REPORT)
    loader.catch_up()
    assert _versions(warehouse) == [
        (1, 1, False, False),
        (1, 2, True, False),
        (2, 1, None, False),
    ]


def test_repair_quarantines_duplicate_versions_and_is_idempotent(spark, warehouse):
    flags = {"current_flag": True, "deleted_flag": False}
    versions = [
        report | flags | {"row_id": number, "start_date": datetime(2025, 3, number)}
        for number, report in enumerate([THEFT, THEFT, THEFT_WITH_ARREST], start=1)
    ]
    with warehouse.publishing() as txn:
        txn.replace(tables.HISTORY, create_df(spark, versions, REPORTS.history_schema))
    for _ in range(2):
        repaired_df = maintenance.repair_history(warehouse, REPORTS)
        assert collect_sorted_rows(repaired_df, "row_id", "end_date") == [
            (1, datetime(2025, 3, 3)),
            (3, None),
        ]
        assert collect_sorted_rows(
            warehouse.read(tables.DROPPED_VERSIONS), "row_id"
        ) == [(2,)]


def test_rearchiving_a_day_overwrites_its_snapshot(warehouse, landing):
    landing.add(1, THEFT, THEFT)
    landing.add(2, THEFT)
    staging.archive_snapshots(warehouse, landing.folder, REPORTS)
    landing.add(1, OTHER_REPORT)
    landing.add(2, OTHER_REPORT)
    staging.archive_snapshots(warehouse, landing.folder, REPORTS, day(2))
    archived_rows = collect_sorted_rows(
        warehouse.read(tables.SNAPSHOTS), "file_date", "line_num", "id"
    )
    assert archived_rows == [(day(1), 1, 1), (day(1), 2, 1), (day(2), 1, 2)]


def test_ledger_appends_one_row_per_pending_file_and_preserves_existing_rows(
    spark, odd_data
):
    rows_before = Counter(collect_sorted_rows(run_sql("FROM load_ledger", odd_data)))
    rows_after = Counter(collect_sorted_rows(load_ledger_append(spark, str(odd_data))))
    assert rows_after >= rows_before
    new_rows = sorted((rows_after - rows_before).elements())
    expected = collect_sorted_rows(
        run_sql(CATCH_UP_AFTER_STOP, odd_data), "filename", "etl_status", "file_date"
    )
    assert [
        (filename, *rest) for filename, date_added, *rest in new_rows if date_added
    ] == expected


def test_ledger_compaction_preserves_all_rows(warehouse, monkeypatch):
    monkeypatch.setattr(staging, "MAX_LEDGER_FOLDERS", 2)
    with warehouse.publishing() as txn:
        for _ in range(3):
            staging.log(txn, [LoadAttempt("same.csv", day(1), LoadStatus.FORMAT_ERROR)])
    assert _ledger(warehouse) == [(1, LoadStatus.FORMAT_ERROR)] * 3
    assert len(warehouse.latest().folders(tables.LEDGER)) == 1


def test_custom_table_spec_supports_sql_keywords_as_column_names(warehouse, landing):
    fields = (
        Field("case", "string", 5),
        Field("day", "int"),
        Field("end", "timestamp_ntz"),
        Field("order", "double"),
    )
    spec = TableSpec(
        "court.list",
        (*fields, Field("from", "boolean")),
        key=("case", "day"),
        tracked=("end", "from"),
    )
    hearing = {
        "case": "\ufeffA",
        "day": 1,
        "end": datetime(2025, 1, 1),
        "order": 0.5,
        "from": False,
    }
    landing.add(1, hearing, spec=spec)
    landing.add(2, hearing | {"from": True}, spec=spec)
    Loader(warehouse, landing.folder, spec).catch_up()
    versions = collect_sorted_rows(
        warehouse.read(tables.CHANGED_RECORDS), *spec.columns
    )
    assert versions == [
        tuple(hearing.values()),
        tuple((hearing | {"from": True}).values()),
    ]


def test_rebuild_from_missing_directory_commits_nothing(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        Loader(warehouse, str(tmp_path / "no such folder")).rebuild()
    assert warehouse.latest().number == 0
