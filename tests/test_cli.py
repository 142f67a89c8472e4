"""End-to-end CLI tests, from loading landing files to printing reports."""

import json
from datetime import datetime

import pytest

from recension import tables
from recension.browsing import Reports
from recension.cli import main
from recension.operators.paging import Page
from tests.helpers import collect_sorted_rows


def test_load_then_browse(spark, warehouse, landing, capsys):
    def run_cli(*args: str, exit_code: int = 0) -> list[str]:
        assert main([*args, "--warehouse", str(warehouse.root)]) == exit_code
        return capsys.readouterr().out.splitlines()

    landing.add_codes(
        1, {"iucr": "110", "index_code": "I"}, {"iucr": "420", "index_code": "N"}
    )
    landing.add(1, {"id": 7, "iucr": "0110"})
    landing.add(2, {"id": 7, "iucr": "0420"})
    invalid_file = landing.add(3, b"made-up faulty line")

    assert run_cli("load", "--landing", landing.folder, "--date", "2025-03-01") == [
        "reports-2025-03-01.csv: success"
    ]
    assert run_cli("catch-up", "--landing", landing.folder, exit_code=1) == [
        "reports-2025-03-02.csv: success",
        "reports-2025-03-03.csv: failed - data format error",
    ]
    assert json.loads(*run_cli("coverage"))["end_date"] == "March 3, 2025"

    reclassified = json.loads(*run_cli("report", "reclassified", "--limit", "invalid"))
    assert [
        version["index_code"] for version in json.loads(reclassified["versions_json"])
    ] == ["I", "N"]

    fields = map(json.loads, run_cli("detail", "7"))
    changed_fields = {
        field["field"]: field["field_values"] for field in fields if field["varies"]
    }
    assert changed_fields == {
        "IUCR Code": ["0110", "0420"],
        "Index crime?": ["Yes", "No"],
    }

    run_cli("quarantine", "--landing", landing.folder, invalid_file.name)
    quarantined = collect_sorted_rows(
        warehouse.read(tables.QUARANTINE), "line_num", "fault", "line_bytes"
    )
    assert quarantined == [(1, "shape", b"made-up faulty line")]


def test_quarantine_stores_complete_multiline_records(warehouse, landing):
    invalid_file = landing.add(
        1, {"id": 1, "block": "sound\nrecord"}, b'2,"made-up\nfaulty record"', {"id": 3}
    )
    path_args = ["--landing", landing.folder, "--warehouse", str(warehouse.root)]
    assert main(["quarantine", "--multiline", *path_args, invalid_file.name]) == 0
    quarantined = collect_sorted_rows(
        warehouse.read(tables.QUARANTINE), "line_num", "fault", "line_bytes"
    )
    assert quarantined == [(2, "shape", b'2,"made-up\nfaulty record"')]


@pytest.mark.parametrize("command", ["catch-up", "rebuild", "watch"])
def test_load_commands_apply_code_files(warehouse, landing, command):
    landing.add_codes(1, {"iucr": "110", "index_code": "I"})
    landing.add(1, {"id": 7, "iucr": "0110"})
    landing.add(2, {"id": 7, "iucr": "0420"})
    landing.add_codes(3, b"made-up faulty line")
    landing.add(3, {"id": 7, "iucr": "0110"})
    landing.add(4)
    landing.add_codes(5, {"iucr": "420", "index_code": "N"})
    main([command, "--landing", landing.folder, "--warehouse", str(warehouse.root)])

    statuses = [
        status
        for _, status in collect_sorted_rows(
            warehouse.read(tables.LEDGER), "file_date", "etl_status"
        )
    ]
    assert statuses == ["success", "success", "failed - faulty code file", "success"]
    assert warehouse.read(tables.CODE_LEDGER).count() == 3
    reports = Reports(warehouse.latest())
    assert dict(collect_sorted_rows(reports.detail(7), "field", "field_values"))[
        "Index crime?"
    ] == ["Yes", "No"]
    assert (
        collect_sorted_rows(reports.deleted(Page()), "id")
        == collect_sorted_rows(reports.reclassified(Page()), "id")
        == [(7,)]
    )


def test_indexed_load_populates_history_and_master_index(warehouse, landing):
    landing.add(1, {"id": 1, "block": "here", "location": "(1.5, -2)"})
    landing.add(4, {"id": 1, "block": "there"}, {"id": 2})
    command = [
        "indexed-load",
        "--landing",
        landing.folder,
        "--warehouse",
        str(warehouse.root),
    ]
    assert (
        main([*command, "--date", "2025-03-01"]) == 0
        and warehouse.read(tables.HISTORY).count() == 1
    )
    assert main(command) == 0 and warehouse.read(tables.HISTORY).count() == 3
    assert collect_sorted_rows(
        warehouse.read(tables.MASTER_INDEX), "start_date", "end_date", "location"
    ) == [
        (datetime(2025, 3, 1), datetime(2025, 3, 3), {"x": 1.5, "y": -2}),
        (datetime(2025, 3, 4), None, None),
    ]
