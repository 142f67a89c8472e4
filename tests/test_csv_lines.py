"""Tests for the strict landing CSV format. All lines are synthetic, and many are deliberately malformed."""

from datetime import datetime

from hypothesis import HealthCheck, Phase, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from recension.crime import REPORTS
from recension.plans.scratch import ScratchSpace
from recension.sources.csv_lines import LINES_SCHEMA, format_line, parse_lines
from recension.sources.landing import (
    list_dated_files,
    read_lines,
    restore_landing_files,
)
from recension.spec import Field, TableSpec
from tests.helpers import (
    collect_dicts,
    create_df,
    sort_rows,
    collect_sorted_rows,
    settings,
)

SPEC = TableSpec(
    "things",
    (
        Field("k", "int"),
        Field("short", "string", 3),
        Field("at", "timestamp_ntz"),
        Field("flag", "boolean"),
        Field("amount", "double"),
        Field("note", "string"),
    ),
    key=("k",),
    tracked=("short",),
)

VALID_LINES = {
    "1,,,,,": (1, None, None, None, None, None),
    '"+01","",,"Y",".5",""': (1, "", None, True, 0.5, ""),
    '-2147483648,"""",,fAlSe,1.e-2,"a,""b"","': (
        -(2**31),
        '"',
        None,
        False,
        0.01,
        'a,"b",',
    ),
    "1, a ,12/31/2024 12:00:01 AM,0,-3,NULL": (
        1,
        " a ",
        datetime(2024, 12, 31, 0, 0, 1),
        False,
        -3.0,
        "NULL",
    ),
    "1,😀😀😀,02/29/2024 12:59:59 PM,,,\\N": (
        1,
        "😀😀😀",
        datetime(2024, 2, 29, 12, 59, 59),
        None,
        None,
        "\\N",
    ),
    '1,"a\\",03/10/2024 02:30:00 AM,,,#': (
        1,
        "a\\",
        datetime(2024, 3, 10, 2, 30),
        None,
        None,
        "#",
    ),
    "1,\0,2024-03-10T02:30:00,,,a\rb": (
        1,
        "\0",
        datetime(2024, 3, 10, 2, 30),
        None,
        None,
        "a\rb",
    ),
    '1,"\0",,,,\0': (1, "\0", None, None, None, "\0"),
    "1,\uffff1,,,,a\uffff\0b": (1, "\uffff1", None, None, None, "a\uffff\0b"),
    "1, ,0001-01-01 00:00:00,,, ": (1, " ", datetime(1, 1, 1), None, None, " "),
    '1,,,,,"' + '""' * 50_000 + '"': (1, None, None, None, None, '"' * 50_000),
}

INVALID_LINES = {
    b"x,\xff,,,": ("encoding", None),
    b"1,\xed\xa0\x80,,,,": ("encoding", None),
    b"": ("shape", None),
    b"1,,,,": ("shape", None),
    b"1,,,,,,": ("shape", None),
    b'x,,,,,"open': ("shape", None),
    b'1,a"b,,,,': ("shape", None),
    b'1,"a" ,,,,': ("shape", None),
    b'"",,,,,': ("value", "k"),
    b"2147483648,,,maybe,,": ("value", "k"),
    b"1 ,,,,,": ("value", "k"),
    "\ufeff1,,,,,".encode(): ("value", "k"),
    "\u0661,,,,,".encode(): ("value", "k"),
    b"1,long,2023-02-29 00:00:00,,,": ("value", "at"),
    b"1,,2024-01-01 24:00:00,,,": ("value", "at"),
    b"1,,2024-01-01 23:59:60,,,": ("value", "at"),
    b"1,,2024-01-01 00:00:00.5,,,": ("value", "at"),
    b"1,,01/01/2024 00:30:00 AM,,,": ("value", "at"),
    b"1,,1/1/2024 01:30:00 AM,,,": ("value", "at"),
    b'1,"a,b",,on,,': ("value", "flag"),
    b"1,,,,1e999,": ("value", "amount"),
    b"1,,,,Infinity,": ("value", "amount"),
    b",long,,,,": ("length", "short"),
    b",,,,,": ("null id", "k"),
}


def _parse_and_collect(spark, lines) -> list[dict]:
    rows = [
        {"filename": "f", "pos": pos, "line_bytes": line}
        for pos, line in enumerate(lines)
    ]
    return sorted(
        collect_dicts(
            parse_lines(create_df(spark, rows, LINES_SCHEMA).repartition(1), SPEC)
        ),
        key=lambda r: r["pos"],
    )


def test_valid_lines_parse_to_expected_values(spark):
    parsed = _parse_and_collect(spark, [line.encode() for line in VALID_LINES])
    assert [row["fault"] for row in parsed] == [None] * len(VALID_LINES)
    assert [tuple(row[name] for name in SPEC.columns) for row in parsed] == list(
        VALID_LINES.values()
    )


def test_invalid_lines_report_first_error(spark):
    errors = [
        row["fault"] and tuple(row["fault"].values())
        for row in _parse_and_collect(spark, INVALID_LINES)
    ]
    assert dict(zip(INVALID_LINES, errors, strict=True)) == INVALID_LINES


_CHARACTERS = st.sampled_from('",\\ \t\r#\0\uffff\ufeff01') | st.characters(
    codec="utf-8", exclude_characters="\n"
)
_ROWS = st.fixed_dictionaries(
    {
        "k": st.integers(-(2**31), 2**31 - 1),
        "short": st.none() | st.text(_CHARACTERS, max_size=3),
        "at": st.none()
        | st.datetimes().map(lambda dt: dt.replace(microsecond=0, fold=0)),
        "flag": st.none() | st.booleans(),
        "amount": st.none() | st.floats(allow_nan=False, allow_infinity=False),
        "note": st.none() | st.text(_CHARACTERS),
    }
)


# Shrinking is disabled because each example runs a Spark job.
@hypothesis_settings(
    max_examples=12,
    phases=[Phase.generate],
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(rows=st.lists(_ROWS, min_size=40, max_size=40))
def test_format_and_parse_round_trip(spark, rows):
    lines_df = create_df(spark, rows, SPEC.schema).select(
        format_line(SPEC).cast("binary").alias("line_bytes")
    )
    expected = sort_rows((*(row[name] for name in SPEC.columns), None) for row in rows)
    assert (
        collect_sorted_rows(parse_lines(lines_df, SPEC), *SPEC.columns, "fault")
        == expected
    )


def test_list_dated_files_ignores_invalid_filenames(spark, landing):
    for name in [
        "reports-2025-02-30.csv",
        "Reports-2025-03-01.csv",
        "reports-2025-03-01.csv.tmp",
        "reports.csv",
    ]:
        (landing.path / name).touch()
    expected = [landing.add(day).name for day in (2, 11)]
    assert list_dated_files(spark, landing.folder, REPORTS) == expected


def test_lines_are_numbered_in_file_order_across_splits_and_part_files(spark, landing):
    lines = [b"" if i % 50 == 7 else b"line %d \xff" % i for i in range(1200)]
    (landing.path / "whole.csv").write_bytes(b"\r\n".join(lines))
    (landing.path / "pieces.csv").mkdir()
    for part in range(12):
        content = b"\n".join(lines[100 * part : 100 * (part + 1)]) + b"\n"
        (landing.path / "pieces.csv" / f"part-{part}").write_bytes(content)

    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 2500,
        "spark.sql.files.openCostInBytes": 1,
    }
    with settings(spark, small_split_conf), ScratchSpace(spark) as scratch:
        actual = collect_sorted_rows(
            read_lines(spark, landing.folder, ["pieces.csv", "whole.csv"], scratch)
        )
    assert actual == [
        (name, pos, line)
        for name in ("pieces.csv", "whole.csv")
        for pos, line in enumerate(lines)
    ]


def test_restore_preserves_lines_and_prevents_path_traversal(spark, landing):
    lines = [
        b"header",
        b"",
        b"ends in a carriage return\r",
        b"\xe9",
        *(b"%d" % i for i in range(50)),
    ]
    archive = [
        {"filename": "a.csv", "pos": 10**12 * pos, "line_bytes": line}
        for pos, line in enumerate(lines)
    ]
    archive.append({"filename": "../outside.csv", "pos": 0, "line_bytes": b"header"})
    restore_landing_files(create_df(spark, archive[::-1], LINES_SCHEMA), landing.folder)

    assert [path.name for path in landing.path.parent.rglob("*.csv")] == ["a.csv"]
    with ScratchSpace(spark) as scratch:
        actual = collect_sorted_rows(
            read_lines(spark, landing.folder, ["a.csv"], scratch), "pos", "line_bytes"
        )
    assert actual == list(enumerate(lines))
