"""Specifications for snapshot source tables and the rules for maintaining their SCD Type 2 history."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

FIELD_TYPES = ("string", "int", "bigint", "double", "boolean", "timestamp_ntz")

# Versioning metadata columns that precede the source columns in a history table.
VERSION_COLUMNS = {
    "row_id": "bigint",
    "start_date": "timestamp_ntz",
    "end_date": "timestamp_ntz",
    "current_flag": "boolean",
    "deleted_flag": "boolean",
    "deleted_on": "timestamp_ntz",
    "dup_ver": "int",
    "source_filename": "string",
}

# Columns that the library adds alongside the source columns.
_RESERVED_NAMES = {
    *VERSION_COLUMNS,
    *("filename", "pos", "line_bytes", "fault", "file_date", "line_num", "table_part"),
    *("old", "next", "position", "versions", "op", "changed_columns", "column_name"),
}


@dataclass(frozen=True)
class Field:
    """A source column. `limit` is its maximum length in characters and `label` is its display name in reports."""

    name: str
    type: str
    limit: int | None = None
    label: str | None = None

    def __post_init__(self):
        if (
            not re.fullmatch(r"[a-z][a-z0-9_]*", self.name)
            or self.name in _RESERVED_NAMES
        ):
            raise ValueError(
                f"{self.name!r} is reserved or not a plain lower-case column name"
            )
        if self.type not in FIELD_TYPES:
            raise ValueError(
                f"column {self.name} has type {self.type!r}; expected one of {FIELD_TYPES}"
            )


@dataclass(frozen=True)
class TableSpec:
    """A source table delivered as recurring full snapshots in files named `<prefix>-YYYY-MM-DD.csv`.

    `key` identifies a record across files, and a change in a `tracked` column creates a new version of it.
    A file with duplicate keys is rejected if `unique_key` is set; otherwise the last line for each key is used.
    With `multiline`, quoted fields may contain line breaks, at the cost of shuffling the raw lines on every load.
    """

    prefix: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    tracked: tuple[str, ...]
    unique_key: bool = False
    multiline: bool = False

    def __post_init__(self):
        if len(set(self.columns)) != len(self.fields):
            raise ValueError("column names must be distinct")
        if unknown_columns := {*self.key, *self.tracked} - set(self.columns):
            raise ValueError(f"unknown columns: {sorted(unknown_columns)}")
        if not self.key or not self.tracked or set(self.key) & set(self.tracked):
            raise ValueError(
                "key and tracked columns must both be given and must not overlap"
            )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def values(self) -> list[str]:
        """Names of the non-key columns."""
        return [name for name in self.columns if name not in self.key]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def labels(self) -> dict[str, str]:
        """Display names of the columns shown in reports."""
        return {field.name: field.label for field in self.fields if field.label}

    @property
    def schema(self) -> str:
        return _to_ddl(self.types)

    @property
    def snapshot_schema(self) -> str:
        return _to_ddl({"file_date": "date", "line_num": "bigint"} | self.types)

    @property
    def history_schema(self) -> str:
        return _to_ddl(VERSION_COLUMNS | self.types)

    @property
    def filename_pattern(self) -> str:
        """Filename regex, valid in both Python and Spark, that captures the file date."""
        return re.escape(self.prefix) + r"-((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\.csv"

    def filename(self, file_date: date) -> str:
        return f"{self.prefix}-{file_date.isoformat()}.csv"

    def file_date(self, filename: str) -> date | None:
        """Parse the date from `filename`, or return None if it is not a valid filename for this table."""
        match = re.fullmatch(self.filename_pattern, filename)
        try:
            return date.fromisoformat(match[1]) if match else None
        except ValueError:
            return None

    def tracking_everything(self) -> TableSpec:
        return replace(self, tracked=tuple(self.values))

    def keyed_by(self, key: Sequence[str], tracked: Sequence[str]) -> TableSpec:
        """Return a copy of this spec with the given key and tracked columns, dropping all other fields."""
        selected_fields = tuple(
            field for field in self.fields if field.name in {*key, *tracked}
        )
        return replace(
            self, fields=selected_fields, key=tuple(key), tracked=tuple(tracked)
        )


@dataclass(frozen=True)
class Rules:
    """Change detection and soft-delete options for a load.

    null_safe: treat a transition to or from null as a change. By default only non-null values are compared.
    flag_absent: soft-delete all versions of a record that is missing from a snapshot.
    keep_first_absence: keep `deleted_on` at the first day of absence instead of updating it to the latest.
    revive: clear the soft delete when a record reappears. By default it remains set.
    inclusive_end: end a superseded version the day before its successor starts, not at the successor's start.
    max_deleted_fraction: reject a snapshot that is missing more than this fraction of the live records.
    """

    null_safe: bool = False
    flag_absent: bool = True
    keep_first_absence: bool = False
    revive: bool = False
    inclusive_end: bool = False
    max_deleted_fraction: float | None = None

    def __post_init__(self):
        if (
            self.max_deleted_fraction is not None
            and not 0 <= self.max_deleted_fraction <= 1
        ):
            raise ValueError("max_deleted_fraction must lie between 0 and 1")
        requires_soft_deletes = (
            self.keep_first_absence
            or self.revive
            or self.max_deleted_fraction is not None
        )
        if requires_soft_deletes and not self.flag_absent:
            raise ValueError("the options on deletion marks need flag_absent")


STANDARD_RULES = Rules()
DAY_GRAINED_RULES = Rules(flag_absent=False, inclusive_end=True)


def _to_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
