"""A small synthetic dataset covering the edge cases that the schemas allow.

Values come from small pools, so nulls, ties, duplicates and reverts are common. One hot key accounts for a third
of the versions and of each snapshot, and timestamps and coordinates include boundary values.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recension.crime import CODES, REPORTS
from recension.queries.dataset import SCHEMAS
from recension.spec import TableSpec

HOT_ID = 3_000_000_007
_IDS = [-(2**63), -5, 0, 2**63 - 1, *range(1, 60)]
_DAYS = [date(2025, 1, day) for day in (1, 2, 3, 5, 6, 9)]

_TEXTS = [
    "A",
    "a",
    "A ",
    " A",
    "",
    "NULL",
    'say "hi"',
    '"',
    '""',
    "a,b",
    "back\\",
    '\\"',
    "é",
    "e\u0301",
    "😀",
    "#",
]
# In the test session's time zone, the second timestamp falls in a DST gap and the third in a DST overlap.
_TIMES = [
    datetime(2023, 12, 31, 23, 59, 59),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 1, 1, 0, 0),
    datetime(2024, 1, 1, 12, 0),
    datetime(2024, 2, 29, 0, 15),
    datetime(1969, 12, 31, 12, 5),
    datetime(2026, 6, 7, 8, 9, 10),
]
_POSITIONS = [
    *(
        (37.2 + 0.0017 * lat_step, -41.8 + 0.0019 * lon_step)
        for lat_step in range(4)
        for lon_step in range(3)
    ),
    (0.0, 0.0),
    (0.0, 0.001),
    (-0.001, -0.001),
    (10.0, 179.9995),
    (10.0, -179.9995),
    (89.9995, 10.0),
    (89.9995, -170.0),
    (90.0, 180.0),
    (91.0, 5.0),
    (None, 5.0),
]
_VALUE_POOLS = {
    "case_number": ["", *(f"C{i}" for i in range(30)), *["SHARED"] * 15],
    "iucr": [
        "0110",
        "110",
        "0735",
        "735",
        "0735 ",
        "1234",
        "9999",
        "031a",
        "0420",
        "0500",
        "",
    ],
    "district": ["001", "002", "1", ""],
    "beat": ["0111", "0112", "111", "0113", "0114", "0115", "0116"],
    "location": [
        "(1.5, -2.5)",
        "( +1 ,.5 )",
        "(0, 0)",
        "not located",
        "(1, 2) ",
        "(1e3, 2)",
        "(1, 2, 3)",
    ],
    "string": _TEXTS,
    "timestamp_ntz": _TIMES,
    "boolean": [True, False],
    "int": [0, -1, 2023, 2024, 2**31 - 1, -(2**31)],
}
_LISTED_CODES = ["110", "0110", "735", "12345", "1234", "31A", "420", "0500", "", "777"]

# Deliberately malformed input: each entry replaces either one field (by index) or the whole line.
_BAD_FIELDS = [
    (0, b""),
    (0, b'""'),
    (0, b"9223372036854775808"),
    (0, b" 1"),
    (1, b"ELEVEN-CHAR"),
    (1, b'a"b'),
    (1, b'"a"b'),
    (2, b"02/30/2024 01:00:00 AM"),
    (2, b"01/01/2024 13:00:00 PM"),
    (2, b"2024-01-01"),
    (3, b"caf\xe9"),
    (3, b'"open'),
    (8, b"maybe"),
    (12, b"1.0"),
    (12, b"2147483648"),
    (19, b"NaN"),
    (19, b"1d"),
    (21, b"one,two"),
]
_BAD_LINES = [b"", b"1,2,3", b"," * 30_000, b'"' * 30_001]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write a dataset as Parquet files. Omitted tables are empty and omitted columns are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return output_dir


def to_csv_line(row: dict, spec: TableSpec, rng: random.Random | None = None) -> bytes:
    """Serialize a row in the landing CSV format. If `rng` is given, pick a random valid format for each value."""
    return b",".join(_to_csv_fields(row, spec, rng))


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    reports = {
        report_id: _generate_report(rng, report_id) for report_id in [HOT_ID, *_IDS]
    }
    history = _generate_history(rng, reports)
    snapshots = [
        row | {"file_date": day, "line_num": 3 * i - 20}
        for day in _DAYS
        for i, row in enumerate(_generate_snapshot(rng, reports))
    ]
    statuses = [
        "success",
        "success",
        "failed - database error",
        "failed - encoding error",
    ]
    ledger = [
        {
            "filename": REPORTS.filename(day),
            "date_added": rng.choice(_TIMES[:3]),
            "etl_status": rng.choice(statuses if day.year == 2024 else statuses[2:]),
            "file_date": day,
        }
        for day in (
            date(2024, 12, 1) + timedelta(days=rng.randrange(45)) for _ in range(40)
        )
    ]
    return {
        "report_history": history,
        "report_snapshots": snapshots,
        "report_lines": _generate_report_lines(rng, reports),
        "master_index": _generate_master_index(rng, history),
        "offence_codes": [
            row | {"index_code": index_code}
            for row, index_code in zip(
                _generate_code_list(rng),
                ["I", "N", "I", "N", "I", "N", "i", None],
                strict=True,
            )
        ],
        "code_snapshots": [
            row | {"file_date": day}
            for day in _DAYS[1:-1]
            for row in _generate_code_list(rng)
        ],
        "code_lines": _generate_code_lines(rng),
        "load_ledger": ledger + ledger[:5],
        "report_feed": [
            _generate_report(rng, report_id)
            | {"file_date": day, "op": rng.choice(["insert", "update", "delete"])}
            for day in _DAYS
            for report_id in rng.sample(list(reports), 20)
        ],
    }


def _random_value(rng: random.Random, column: str):
    return (
        None
        if rng.random() < 0.12
        else rng.choice(_VALUE_POOLS.get(column) or _VALUE_POOLS[REPORTS.types[column]])
    )


def _mutate_row(rng: random.Random, row: dict, share: float) -> dict:
    non_double_cols = [
        name for name in REPORTS.values if REPORTS.types[name] != "double"
    ]
    high_churn_cols = ("iucr", "arrest")
    row = row | {
        name: _random_value(rng, name)
        for name in non_double_cols
        if rng.random() < share * (4 if name in high_churn_cols else 1)
    }
    if rng.random() < share:
        row["latitude"], row["longitude"] = rng.choice(_POSITIONS)
    return row


def _generate_report(rng: random.Random, report_id: int | None) -> dict:
    return _mutate_row(rng, {"id": report_id}, share=1)


def _generate_history(rng: random.Random, reports: dict[int, dict]) -> list[dict]:
    versions = []
    for report_id in [HOT_ID, *rng.sample(_IDS, 50)]:
        num_versions = 60 if report_id == HOT_ID else rng.choice([1, 1, 2, 3, 5])
        starts = sorted(
            datetime(2024, 1, 1) + timedelta(hours=60 * step)
            for step in rng.sample(range(140), num_versions)
        )
        for start, next_start in zip(starts, [*starts[1:], None], strict=True):
            reports[report_id] = _mutate_row(rng, reports[report_id], share=0.1)
            end = next_start and next_start - timedelta(
                seconds=rng.choice([0, 5, 60, 60.000001, -1])
            )
            if rng.random() < 0.1:
                end = rng.choice(
                    [None, start - timedelta(microseconds=250), datetime(2024, 10, 1)]
                )
            is_deleted = rng.random() < 0.3
            versions.append(
                reports[report_id]
                | {
                    "start_date": start,
                    "end_date": end,
                    "current_flag": (next_start is None) != (rng.random() < 0.12),
                    "deleted_flag": is_deleted,
                    "deleted_on": rng.choice([None, *_TIMES]) if is_deleted else None,
                }
            )
    row_ids = rng.sample(range(1, 1000), len(versions))
    return [
        version | {"row_id": row_id}
        for version, row_id in zip(versions, row_ids, strict=True)
    ]


def _generate_snapshot(rng: random.Random, reports: dict[int, dict]) -> list[dict]:
    for report_id, row in reports.items():
        reports[report_id] = _mutate_row(rng, row, share=0.04)
    rows = [row for row in reports.values() if rng.random() < 0.85]
    rows += [
        _mutate_row(rng, row, share=0.03)
        for row in [*rng.choices(rows, k=6), *[reports[HOT_ID]] * 30]
    ]
    rows += [_generate_report(rng, None) for _ in range(rng.randrange(3))]
    return rng.sample(rows, len(rows))


def _generate_code_list(rng: random.Random) -> list[dict]:
    return [
        {
            "iucr": code,
            "primary_description": rng.choice(["THEFT", "THEFT", "THEFT", "", None]),
            "secondary_description": 'UNDER $5, "PETTY"',
            "index_code": rng.choice(["I", "I", "I", "N", "N", "i", "D", None]),
            "active": rng.choice([True, True, True, False, None]),
        }
        for code in rng.sample(_LISTED_CODES, 8)
    ]


def _generate_master_index(rng: random.Random, history: list[dict]) -> list[dict]:
    entries = []
    for _ in range(400):
        latitude, longitude = (
            _POSITIONS[0] if rng.random() < 0.33 else rng.choice(_POSITIONS)
        )
        offset = timedelta(
            hours=12 * rng.randrange(12), microseconds=rng.choice([0, 0, 1])
        )
        entries.append(
            {
                "dataset_row_id": rng.choice(history)["row_id"]
                + rng.choice([0, 0, 0, 1000]),
                "dataset_name": rng.choice(
                    ["crime_reports", "crime_reports", "Crime_Reports", "calls"]
                ),
                "start_date": _TIMES[0],
                "end_date": rng.choice([None, *_TIMES]),
                "current_flag": rng.random() < 0.7,
                "location": rng.choice([None, {"x": latitude, "y": longitude}]),
                "latitude": latitude,
                "longitude": longitude,
                "obs_date": rng.choice(
                    [
                        None,
                        datetime(1969, 12, 29) + offset,
                        *[datetime(2024, 3, 8) + offset] * 8,
                    ]
                ),
            }
        )
    return entries + entries[:30]


def _to_csv_fields(
    row: dict, spec: TableSpec, rng: random.Random | None
) -> list[bytes]:
    def choose_variant(*variants: str) -> str:
        return rng.choice(variants) if rng else variants[0]

    def format_value(value) -> str:
        if value is None:
            return ""
        if isinstance(value, bool):
            text = (
                choose_variant("true", "T", "Yes", "y", "1")
                if value
                else choose_variant("false", "f", "NO", "N", "0")
            )
        elif isinstance(value, datetime):
            text = choose_variant(
                str(value), value.isoformat(), value.strftime("%m/%d/%Y %I:%M:%S %p")
            )
        elif isinstance(value, str):
            text = value
        else:
            text = choose_variant(
                str(value),
                f"{value:+}",
                f"{value:+.17e}" if isinstance(value, float) else f"{value:03}",
            )
        quoted = '"' + text.replace('"', '""') + '"'
        return (
            quoted
            if not text or set(text) & set('",\n')
            else choose_variant(text, text, quoted)
        )

    return [format_value(row.get(name)).encode() for name in spec.columns]


def _to_line_rows(files: dict[str, list[bytes]]) -> list[dict]:
    return [
        {"filename": name, "pos": 7 * i - 10, "line_bytes": line}
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ]


def _generate_report_lines(rng: random.Random, reports: dict[int, dict]) -> list[dict]:
    def generate_valid_file(header: bytes) -> list[bytes]:
        return [
            header,
            *(
                to_csv_line(row, REPORTS, rng)
                for row in _generate_snapshot(rng, reports)
                if row["id"] is not None
            ),
        ]

    invalid_lines = []
    for index, bad_value in _BAD_FIELDS:
        fields = _to_csv_fields(reports[1], REPORTS, rng)
        invalid_lines.append(
            b",".join([*fields[:index], bad_value, *fields[index + 1 :]])
        )
    return _to_line_rows(
        {
            "reports-2024-11-01.csv": generate_valid_file(b"header"),
            "reports-2024-11-02.csv": [b"header only"],
            "reports-2025-01-10.csv": generate_valid_file(
                b'\xef\xbb\xbf"broken \xff header'
            ),
            "reports-2025-01-11.csv": generate_valid_file(b"header")
            + invalid_lines
            + _BAD_LINES
            + invalid_lines[:2],
            "reports-2025-01-12.csv": generate_valid_file(
                to_csv_line(_generate_report(rng, 12345), REPORTS)
            ),
            "reports-2025-01-13.csv": generate_valid_file(b"") + invalid_lines[:1],
            "reports-2025-01-14.csv": generate_valid_file(b""),
            "reports-2025-02-30.csv": generate_valid_file(b"header"),
            "Reports-2025-01-15.csv": [b"header", invalid_lines[4]],
            "reports-2025-01-16.csv.tmp": [b"header"],
        }
    )


def _generate_code_lines(rng: random.Random) -> list[dict]:
    def generate_valid_file() -> list[bytes]:
        return [
            b"110,header,,,",
            *(to_csv_line(row, CODES, rng) for row in _generate_code_list(rng)),
        ]

    return _to_line_rows(
        {
            "codes-2025-01-10.csv": generate_valid_file(),
            "codes-2025-01-11.csv": generate_valid_file(),
            "codes-2025-01-12.csv": [*generate_valid_file(), b"X,a,,,", b"X,b,,,"],
            "codes-2025-01-13.csv": [*generate_valid_file(), b",no code,,,"],
            "codes-2025-01-14.csv": [b"header only"],
            "codes.csv": [b"header", b"Y,undated,,,"],
        }
    )
