"""Tests for report browsing, pagination and exports."""

import json
from collections import defaultdict
from datetime import datetime
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from recension import History, tables
from recension.browsing import Reports
from recension.crime import REPORTS
from recension.jobs import exports, replaying, staging
from recension.operators import diff, paging, reports
from recension.operators.copies import deduplicate_snapshots
from recension.operators.feed import FeedRequest
from recension.operators.paging import Page
from recension.plans.scratch import checkpoint
from recension.queries.dataset import Dataset
from recension.queries.reports import changed_versions_page, history_json_export
from tests.helpers import collect_dicts, create_df, collect_sorted_rows

_ARRAY_COLUMNS = ["row_id", "deleted_flag", "deleted_on", *REPORTS.values]


def _to_json_value(value):
    return value.isoformat() if isinstance(value, datetime) else value


def _expected_records(history: History) -> dict[int, dict]:
    versions_by_id = defaultdict(list)
    for version in sorted(collect_dicts(history.rows), key=itemgetter("start_date")):
        versions_by_id[version["id"]].append(version)
    return {
        key: {
            str(key): [
                {"id": key}
                | {
                    name: [_to_json_value(row[name]) for row in versions]
                    for name in _ARRAY_COLUMNS
                }
            ]
        }
        for key, versions in versions_by_id.items()
        if len(versions) > 1
    }


def _export_and_read(warehouse, name: str) -> list:
    [export_dir] = warehouse.latest().folders(name)
    return [
        json.loads(line)
        for part_file in Path(export_dir).glob("part-*")
        for line in part_file.read_bytes().splitlines()
    ]


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ({}, Page(100, 0)),
        ({"limit": "20", "offset": "7"}, Page(20, 7)),
        ({"limit": "99999"}, Page(1000, 0)),
        ({"limit": "invalid", "offset": "7"}, Page(100, 0)),
        ({"limit": "20", "offset": "-1"}, Page(100, 0)),
        ({"limit": "20", "offset": "7", "page": "3"}, Page(20, 200)),
        ({"offset": "7", "page": "invalid"}, Page(100, 7)),
        ({"page": "-4"}, Page(100, 0)),
    ],
)
def test_parses_version_list_pagination_arguments(arguments, expected):
    assert Page.parse_for_versions(**arguments) == expected


def test_large_page_returns_all_requested_records(spark, warehouse):
    versions = [
        {"id": n // 2, "row_id": n, "iucr": "0110", "deleted_flag": True}
        for n in range(3200)
    ]
    with warehouse.publishing() as txn:
        txn.replace(
            tables.CHANGED_RECORDS, create_df(spark, versions, REPORTS.history_schema)
        )
        txn.replace(
            tables.CODES, create_df(spark, [{"iucr": "110"}], tables.CODES_SCHEMA)
        )
    page_df = Reports(warehouse.latest()).deleted(Page.parse(limit="1500"))
    assert collect_sorted_rows(page_df, "id", "page_count") == [
        (n, 2) for n in range(1500)
    ]


def test_deep_pagination_returns_each_record_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(paging, "TOP_ROWS", 20)
    pages = [
        collect_sorted_rows(
            Page.parse(limit="20", page=page_num).of_records(spark.range(50), "id")
        )
        for page_num in (1, 2, 3)
    ]
    assert [row for page in pages for row in page] == [
        (n + 1, n, 50, 3) for n in range(50)
    ]
    assert collect_sorted_rows(
        Page(2, 30).of(spark.range(50), [F.desc_nulls_last("id")])
    ) == [(31, 19), (32, 18)]


def test_version_list_applies_offset_and_is_empty_past_last_page(spark, odd_data):
    assert collect_sorted_rows(
        changed_versions_page(spark, str(odd_data), limit=2, offset=7), "position"
    ) == [(8,), (9,)]
    assert (
        collect_sorted_rows(
            changed_versions_page(spark, str(odd_data), page="3" + "0" * 30)
        )
        == []
    )


def test_feed_request_rejects_limit_too_large_for_one_document():
    with pytest.raises(ValueError, match="one document"):
        FeedRequest(limit=10_001)


def test_reports_are_empty_before_first_load(warehouse):
    empty_reports = Reports(warehouse.latest())
    assert collect_sorted_rows(empty_reports.coverage(), "start_date", "end_date") == [
        ("No data", "No data")
    ]
    assert collect_sorted_rows(empty_reports.change_list(Page())) == []
    assert json.loads(empty_reports.feed(FeedRequest())) == {
        "status": "ok",
        "meta": {
            "total_count": 0,
            "order_by": "id",
            "sort_order": "asc",
            "limit": 500,
            "offset": 0,
        },
        "records": [],
    }


def test_change_list_shows_changed_fields_and_paginates_by_report(spark, warehouse):
    versions = [
        {
            "id": report_id,
            "arrest": arrest,
            "start_date": datetime(2024, 1, n),
            "updated_on": datetime(2024, 1, n),
        }
        for report_id, n, arrest in [
            (1, 1, False),
            (1, 2, True),
            (3, 1, False),
            (3, 2, False),
        ]
    ]
    with warehouse.publishing() as txn:
        txn.replace(
            tables.CHANGED_RECORDS, create_df(spark, versions, REPORTS.history_schema)
        )
    columns = (
        "position",
        "id",
        "change_count",
        "changed_fields",
        "row_count",
        "page_count",
    )
    pages = [
        collect_sorted_rows(
            Reports(warehouse.latest()).change_list(Page(1, offset)), *columns
        )
        for offset in range(3)
    ]
    assert pages == [
        [(1, 1, 2, "Arrest, Last Update", 2, 2)],
        [(2, 3, 2, "Last Update", 2, 2)],
        [],
    ]


def test_json_lines_contain_all_versions_in_order(spark, odd_data):
    expected = _expected_records(Dataset(spark, str(odd_data)).history())
    lines = collect_sorted_rows(history_json_export(spark, str(odd_data)))
    assert [key for key, _, _ in lines] == sorted(expected)
    for key, version_count, line in lines:
        assert json.dumps(json.loads(line)) == json.dumps(expected[key])
        assert version_count == len(expected[key][str(key)][0]["row_id"])


def test_export_overwrites_previous_export_and_preserves_fractional_seconds(
    spark, warehouse
):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 2, 30, 0, 500_000),
    ]
    for report_id in (1, 2):
        versions = [
            {"id": report_id, "start_date": ts, "updated_on": ts, "block": "a\nb"}
            for ts in timestamps
        ]
        exports.export_histories(
            warehouse,
            History(create_df(spark, versions, REPORTS.history_schema), REPORTS),
        )
    [line] = _export_and_read(warehouse, exports.HISTORY_EXPORT)
    assert line["2"][0]["updated_on"] == [
        "2024-03-10T02:30:00",
        "2024-03-10T02:30:00.500000",
    ]
    assert line["2"][0]["block"] == ["a\nb", "a\nb"]


def test_feed_document_contains_requested_page(spark, warehouse, odd_data):
    history = Dataset(spark, str(odd_data)).history()
    records = _expected_records(history)
    arrays_by_id = {key: record[str(key)][0] for key, record in records.items()}
    sorted_ids = sorted(
        records,
        key=lambda key: (
            (ward := arrays_by_id[key]["ward"][-1]) is None,
            -(ward or 0),
            key,
        ),
    )
    total_count = sum(len(arrays["row_id"]) for arrays in arrays_by_id.values())

    exports.export_feed_page(
        warehouse, history, FeedRequest("ward", "desc", limit=100, offset=3)
    )
    [document] = _export_and_read(warehouse, exports.FEED_PAGE)
    assert document == {
        "status": "ok",
        "meta": {
            "total_count": total_count,
            "order_by": "ward",
            "sort_order": "desc",
            "limit": 100,
            "offset": 3,
        },
        "records": [records[key] for key in sorted_ids[3:]],
    }


def test_report_export_writes_one_array_per_record(spark, warehouse, odd_data):
    dataset = Dataset(spark, str(odd_data))
    report_df = exports.export_report(
        warehouse,
        "gone",
        reports.deleted_records(dataset.history().changed(), dataset.codes()),
    )
    expected = defaultdict(list)
    for row in sorted(collect_dicts(report_df), key=itemgetter("position")):
        expected[row["id"]].append(
            {
                name: _to_json_value(value)
                for name, value in row.items()
                if name != "position"
            }
        )
    assert (
        expected
        and {
            array[0]["id"]: array for array in _export_and_read(warehouse, "gone_json")
        }
        == expected
    )


def test_point_in_time_export_round_trips(spark, warehouse, odd_data):
    versions_df = exports.export_as_of(
        warehouse, Dataset(spark, str(odd_data)).history(), datetime(2024, 12, 1)
    )
    [export_dir] = warehouse.latest().folders(exports.AS_OF_EXPORT)
    staging.archive_snapshots(warehouse, export_dir, REPORTS)
    assert (
        collect_sorted_rows(warehouse.read(tables.SNAPSHOTS), *REPORTS.columns)
        == collect_sorted_rows(versions_df, *REPORTS.columns)
        != []
    )


def test_change_feed_restores_every_daily_snapshot(spark, odd_data):
    snapshots_df = Dataset(spark, str(odd_data)).snapshots()
    feed_df = checkpoint(diff.change_feed(snapshots_df, REPORTS))
    expected = defaultdict(list)
    for file_date, *row in collect_sorted_rows(
        deduplicate_snapshots(snapshots_df, REPORTS), "file_date", *REPORTS.columns
    ):
        expected[file_date].append(tuple(row))
    assert {
        file_date: collect_sorted_rows(
            diff.restore_snapshot_as_of(feed_df, REPORTS, file_date)
        )
        for file_date in expected
    } == expected


def test_restore_archive_preserves_existing_days_and_reproduces_change_feed(
    spark, warehouse, odd_data
):
    snapshots_df = Dataset(spark, str(odd_data)).snapshots()
    feed_df = checkpoint(diff.change_feed(snapshots_df, REPORTS))
    is_archived_day = "file_date = DATE '2025-01-03'"
    with warehouse.publishing() as txn:
        txn.replace_days(tables.SNAPSHOTS, snapshots_df.filter(is_archived_day))
    archive_df = replaying.restore_archive(warehouse, feed_df, REPORTS)
    assert (
        collect_sorted_rows(archive_df.filter(is_archived_day))
        == collect_sorted_rows(snapshots_df.filter(is_archived_day))
        != []
    )
    assert collect_sorted_rows(
        diff.change_feed(archive_df, REPORTS)
    ) == collect_sorted_rows(feed_df)
    assert collect_sorted_rows(
        replaying.restore_archive(warehouse, feed_df, REPORTS)
    ) == collect_sorted_rows(archive_df)
