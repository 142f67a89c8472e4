"""Tests that backfill, rollback and rebuild never lose stored data or reuse a row ID for another version."""

from datetime import datetime

import pytest

from recension import Loader, tables
from recension.crime import REPORTS
from recension.jobs import maintenance, replaying, staging
from recension.jobs.merging import read_history
from recension.operators import master_index
from recension.operators.ledger import LoadAttempt, LoadStatus
from tests.helpers import create_df, collect_sorted_rows
from tests.landed_files import day


def _audit_master_index(warehouse) -> list[tuple]:
    return collect_sorted_rows(
        master_index.audit(
            warehouse.read(tables.MASTER_INDEX),
            read_history(warehouse.latest(), REPORTS),
        )
    )


def test_backfill_requires_all_loaded_days_logs_only_late_day_and_preserves_row_ids(
    spark, warehouse
):
    codes_by_id = {1: "ABB", 2: "AAC"}
    rows = [
        {
            "id": key,
            "line_num": key,
            "file_date": day(n + 1),
            "iucr": codes_by_id[key][n],
        }
        for key in codes_by_id
        for n in range(3)
    ]
    snapshots_df = create_df(spark, rows, REPORTS.snapshot_schema)
    is_late = snapshots_df.file_date == day(2)
    before = collect_sorted_rows(
        replaying.build_from_snapshots(
            warehouse, snapshots_df.filter(~is_late), REPORTS
        ),
        "id",
        "iucr",
        "row_id",
    )

    with pytest.raises(ValueError, match="lack 2 of the loaded days"):
        replaying.backfill_history(warehouse, snapshots_df.filter(is_late), REPORTS)
    assert warehouse.latest().number == 1

    march_2 = datetime(2025, 3, 2)
    march_3 = datetime(2025, 3, 3)
    assert collect_sorted_rows(
        replaying.backfill_history(warehouse, snapshots_df, REPORTS)
    ) == [
        (1, datetime(2025, 3, 1), "redated", march_3, march_2),
        (1, march_2, "added", None, None),
        (1, march_3, "removed", None, None),
    ]
    after = collect_sorted_rows(
        warehouse.read(tables.CHANGED_RECORDS), "id", "iucr", "row_id"
    )
    assert [after[0], *after[2:]] == [before[0], *before[2:]] and after[1][2] > max(
        row[2] for row in before
    )
    assert collect_sorted_rows(warehouse.read(tables.LEDGER), "file_date") == [
        (day(1),),
        (day(2),),
        (day(3),),
    ]


def test_master_index_stays_consistent_after_rollback_and_rebuild(warehouse, landing):
    landing.add(1, {"id": 1, "block": "here"})
    landing.add(2, {"id": 1, "block": "there"}, {"id": 2})
    loader = Loader.indexed(warehouse, landing.folder)
    loader.catch_up()
    original_ids = collect_sorted_rows(warehouse.read(tables.HISTORY), "row_id")

    retained_df = maintenance.roll_back(warehouse, REPORTS, datetime(2025, 3, 2))
    assert collect_sorted_rows(retained_df, "block", "end_date", "current_flag") == [
        ("here", None, True)
    ]
    landing.add(2, {"id": 1, "block": "here"}, {"id": 99})
    loader.catch_up()
    reloaded_ids = collect_sorted_rows(warehouse.read(tables.HISTORY), "row_id")
    assert (
        reloaded_ids[0] == original_ids[0]
        and reloaded_ids[1] > original_ids[-1]
        and _audit_master_index(warehouse) == []
    )

    landing.add(2, {"id": 7}, {"id": 1, "block": "here"})
    Loader(warehouse, landing.folder).rebuild()
    rebuilt_ids = collect_sorted_rows(warehouse.read(tables.HISTORY), "row_id")
    assert (
        rebuilt_ids[0] == original_ids[0]
        and rebuilt_ids[1] > reloaded_ids[-1]
        and _audit_master_index(warehouse) == []
    )


@pytest.mark.parametrize(
    ("hour", "status"), [(11, LoadStatus.ROLLED_BACK), (12, LoadStatus.SUCCESS)]
)
def test_intraday_rollback_marks_day_rolled_back_only_if_a_version_is_removed(
    spark, warehouse, hour, status
):
    version = {"id": 1, "row_id": 1, "start_date": datetime(2025, 3, 2, 11, 30)}
    with warehouse.publishing() as txn:
        txn.replace(tables.HISTORY, create_df(spark, [version], REPORTS.history_schema))
        staging.log(
            txn,
            [
                LoadAttempt(REPORTS.filename(day(n)), day(n), LoadStatus.SUCCESS)
                for n in (1, 2, 3)
            ],
        )
    maintenance.roll_back(warehouse, REPORTS, datetime(2025, 3, 2, hour))
    ledger_rows = collect_sorted_rows(
        warehouse.read(tables.LEDGER), "file_date", "etl_status"
    )
    assert ledger_rows == [
        (day(1), LoadStatus.SUCCESS),
        (day(2), status),
        (day(3), LoadStatus.ROLLED_BACK),
    ]


def test_rebuild_without_valid_files_preserves_history(warehouse, landing):
    loader = Loader(warehouse, landing.folder)
    assert loader.rebuild() == [] and warehouse.read(tables.HISTORY).count() == 0
    landing.add(1, {"id": 1})
    loader.rebuild()
    landing.add(1, b"made-up faulty line")
    with pytest.raises(ValueError, match="no sound day"):
        loader.rebuild()
    assert warehouse.read(tables.HISTORY).count() == 1
