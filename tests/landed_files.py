"""Helpers for writing small synthetic files to a landing directory."""

from datetime import date
from pathlib import Path

from recension.crime import CODES, REPORTS
from recension.spec import TableSpec
from tests.odd_tables import to_csv_line


def day(day_of_month: int) -> date:
    return date(2025, 3, day_of_month)


class LandingFolder:
    def __init__(self, path: Path):
        path.mkdir()
        self.path = path
        self.folder = str(path)

    def add(
        self, day_of_month: int, *records: dict | bytes, spec: TableSpec = REPORTS
    ) -> Path:
        """Write the CSV file for `day(day_of_month)`. Records given as bytes are written verbatim."""
        lines = [
            record if isinstance(record, bytes) else to_csv_line(record, spec)
            for record in records
        ]
        file_path = self.path / spec.filename(day(day_of_month))
        file_path.write_bytes(
            b"".join(line + b"\n" for line in [",".join(spec.columns).encode(), *lines])
        )
        return file_path

    def add_codes(self, day_of_month: int, *records: dict | bytes) -> Path:
        return self.add(day_of_month, *records, spec=CODES)
