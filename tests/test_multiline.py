"""Tests for CSV files with line breaks in quoted fields. The malformed files are synthetic."""

import csv
import io
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from recension import History, tables
from recension.crime import REPORTS
from recension.jobs import exports, staging
from recension.operators.ledger import LoadStatus
from recension.queries.files import multiline_file_staging
from recension.sources import csv_lines
from tests.helpers import create_df, sort_rows, collect_sorted_rows, settings
from tests.odd_tables import to_csv_line

MULTILINE_SPEC = replace(REPORTS, multiline=True)
TEXTS = ["a\nb", "\n", '\r\n"\n\n"x"\r', "1,2\n0\n1\n2\0", "plain", "", None]


def test_parsing_is_independent_of_input_split_boundaries(
    spark, warehouse, landing, as_if_large, monkeypatch
):
    monkeypatch.setattr(csv_lines, "MAX_RECORD_LINES", 6)
    records = [
        {"id": record_id, "block": text}
        for record_id, text in enumerate(TEXTS * 4, start=1)
    ]
    landing.add(
        1,
        *(
            to_csv_line(record, REPORTS) + b"\r" * (record["id"] % 2)
            for record in records
        ),
    )
    landing.add(2, records[0], b'2,"cut off')
    landing.add(3, b'1,stray"quote', *[records[4]] * 20)
    landing.add(4, {"id": 1, "case_number": "12345678\n\n\n"})
    landing.add(5, b'1,"caf\xe9\n"')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        attempts = staging.archive_snapshots(warehouse, landing.folder, MULTILINE_SPEC)
    statuses = [attempt.status for attempt in attempts]
    assert statuses == [
        LoadStatus.SUCCESS,
        *[LoadStatus.FORMAT_ERROR] * 3,
        LoadStatus.ENCODING_ERROR,
    ]
    staged_rows = collect_sorted_rows(
        warehouse.read(tables.SNAPSHOTS), "line_num", "id", "block"
    )
    assert staged_rows == [
        (record["id"], record["id"], record["block"]) for record in records
    ]


def test_export_with_line_breaks_requires_multiline_spec_and_round_trips(
    spark, warehouse
):
    versions_df = create_df(
        spark,
        [{"id": 1, "start_date": datetime(2024, 1, 1), "block": "a\nb"}],
        REPORTS.history_schema,
    )
    with pytest.raises(ValueError, match="line feed"):
        exports.export_as_of(
            warehouse, History(versions_df, REPORTS), datetime(2025, 1, 1)
        )
    assert warehouse.latest().number == 0

    exports.export_as_of(
        warehouse, History(versions_df, MULTILINE_SPEC), datetime(2025, 1, 1)
    )
    [export_dir] = warehouse.latest().folders(exports.AS_OF_EXPORT)
    staging.archive_snapshots(warehouse, export_dir, MULTILINE_SPEC)
    assert collect_sorted_rows(warehouse.read(tables.SNAPSHOTS), "block") == [("a\nb",)]


def test_parsed_sample_files_match_sequential_csv_parser(spark, data_root):
    data_dir = data_root / "sf0.001"
    string_columns = [
        name for name, data_type in REPORTS.types.items() if data_type == "string"
    ]
    staged_rows = collect_sorted_rows(
        multiline_file_staging(spark, str(data_dir)).fillna(""),
        "file_date",
        "line_num",
        *string_columns,
    )
    lines = collect_sorted_rows(
        pq.read_table(data_dir / "wrapped_lines.parquet"),
        "filename",
        "pos",
        "line_bytes",
    )
    expected = []
    for file_date in (file_dates := {row[0] for row in staged_rows}):
        content = b"\n".join(
            line for name, _, line in lines if name == REPORTS.filename(file_date)
        )
        _, *records = csv.DictReader(
            io.StringIO(content.decode("utf-8-sig"), newline="\n"), REPORTS.columns
        )
        expected += [
            (file_date, line_num, *map(record.get, string_columns))
            for line_num, record in enumerate(records, start=1)
        ]
    assert len(file_dates) == 2 and staged_rows == sort_rows(expected)
