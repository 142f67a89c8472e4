"""A file-based warehouse with atomic multi-table commits.

Spark writes each result to a new directory, and a small numbered commit file then lists the directories that
make up each table. Readers use the latest commit, so they never see output from a running or failed job.
Nothing is overwritten or deleted; `unused_folders` lists the directories a retention policy can remove.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recension.plans.sizes import create_empty_df
from recension.sources.filesystem import Location

_COMMIT_LOG_DIR = "_editions"
_PARTITION_COLUMN = "table_part"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed since this transaction started."""


class WarehouseVersion:
    """The warehouse's tables at one version, plus the job metadata (`notes`) committed with them."""

    def __init__(self, root: Location, version: int):
        self.spark = root.spark
        self.number = version
        self._root = root
        manifest = (
            json.loads(
                (root / _COMMIT_LOG_DIR / _commit_file_name(version)).read_text()
            )
            if version
            else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict = manifest.get("notes", {})

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def read(
        self, table: str, schema: str | None = None, days: Iterable[date] | None = None
    ) -> DataFrame:
        """Read a table, or only the given date partitions. If `schema` is given, a missing table reads as empty."""
        if table not in self and schema is None:
            raise KeyError(f"{self._root} has no table {table!r}")
        schema = schema or self._tables[table]["schema"]
        paths = self.folders(table, days)
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.load(
            paths, format=self._tables[table]["format"], schema=schema
        )

    def folders(self, table: str, days: Iterable[date] | None = None) -> list[str]:
        """Return a table's data directories, for programs that read the files directly."""
        parts = self._parts(table)
        names = (
            parts
            if days is None
            else [name for name in map(str, days) if name in parts]
        )
        # Managed paths are relative to the root so the warehouse can be moved; external paths are stored as URIs.
        return [
            parts[name] if ":" in parts[name] else str(self._root / parts[name])
            for name in names
        ]

    def _parts(self, table: str) -> dict[str, str]:
        return dict(self._tables[table]["parts"]) if table in self else {}


class Transaction(WarehouseVersion):
    """An uncommitted warehouse version. It reads its own writes; other readers see them after `publish`."""

    def replace(
        self, table: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Replace the table's contents with `df` and return the rows read back from storage."""
        return self._write(table, df, file_format, {})

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append `df` without rewriting existing data and return the new rows read back from storage."""
        return self._write(table, df, "parquet", self._parts(table))

    def replace_newest(self, table: str, num_dirs: int, df: DataFrame) -> None:
        """Replace the `num_dirs` most recently appended directories with `df`."""
        self._write(
            table, df, "parquet", dict(list(self._parts(table).items())[:-num_dirs])
        )

    def replace_days(
        self, table: str, df: DataFrame, days: Iterable[date] = ()
    ) -> None:
        """Overwrite the `file_date` partitions present in `df` and drop any other partitions listed in `days`."""
        cleared_days = set(map(str, days))
        retained_parts = {
            day: part
            for day, part in self._parts(table).items()
            if day not in cleared_days
        }
        new_parts = self._write_parts(
            table, df.withColumn(_PARTITION_COLUMN, F.col("file_date"))
        )
        self._define(
            table, _nullable_schema_ddl(df), "parquet", retained_parts | new_parts
        )

    def replace_with_subset(
        self, table: str, subset_table: str, df: DataFrame, flag: str
    ) -> None:
        """Replace two tables in one write: `subset_table` shares the partition of `table` where `flag` is true."""
        new_parts = self._write_parts(
            table, df.withColumnRenamed(flag, _PARTITION_COLUMN)
        )
        schema = _nullable_schema_ddl(df.drop(flag))
        self._define(table, schema, "parquet", new_parts)
        self._define(
            subset_table,
            schema,
            "parquet",
            {value: part for value, part in new_parts.items() if value == "true"},
        )

    def create(self, table: str, schema: str) -> None:
        """Create an empty table if it does not exist."""
        if table not in self:
            self.clear(table, schema)

    def clear(self, table: str, schema: str) -> None:
        """Truncate the table. Its files are retained because earlier versions reference them."""
        self._define(table, schema, "parquet", {})

    def adopt(self, table: str, path: str, schema: str) -> None:
        """Register existing Parquet data as a table. The data is never copied or modified."""
        self._define(
            table, schema, "parquet", {"adopted": Location(self.spark, path).absolute()}
        )

    def reserve(self, name: str) -> str:
        """Allocate a directory for a non-table artifact such as a model. Look it up later with `folders(name)`."""
        data_dir = self._new_folder(name)
        self._define(name, None, None, {data_dir: data_dir})
        return str(self._root / data_dir)

    def publish(self) -> None:
        manifest_json = json.dumps(
            {"tables": self._tables, "notes": self.notes}, indent=1
        )
        try:
            (self._root / _COMMIT_LOG_DIR).create(
                _commit_file_name(self.number + 1), manifest_json
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self._root} has moved past edition {self.number}"
            ) from error

    def following(self) -> Transaction:
        """Start the next transaction once this one is committed. Its commit fails if another job commits first."""
        return Transaction(self._root, self.number + 1)

    def _write(
        self,
        table: str,
        df: DataFrame,
        file_format: str,
        retained_parts: dict[str, str],
    ) -> DataFrame:
        data_dir = self._new_folder(table)
        df.write.save(str(self._root / data_dir), format=file_format)
        self._define(
            table,
            _nullable_schema_ddl(df),
            file_format,
            retained_parts | {data_dir: data_dir},
        )
        return self.spark.read.load(
            str(self._root / data_dir), format=file_format, schema=df.schema
        )

    def _write_parts(self, table: str, df: DataFrame) -> dict[str, str]:
        """Write `df` partitioned by `_PARTITION_COLUMN` and return a mapping of partition value to directory."""
        data_dir = self._new_folder(table)
        df.write.parquet(str(self._root / data_dir), partitionBy=_PARTITION_COLUMN)
        partition_dirs = [
            name
            for name in (self._root / data_dir).names()
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{data_dir}/{name}"
            for name in partition_dirs
        }

    def _define(
        self,
        table: str,
        schema: str | None,
        file_format: str | None,
        parts: dict[str, str],
    ) -> None:
        self._tables[table] = {"schema": schema, "format": file_format, "parts": parts}

    def _new_folder(self, table: str) -> str:
        return f"{table}/{self.number + 1:08d}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    """The committed tables of one tracked dataset. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)

    def latest(self) -> WarehouseVersion:
        return WarehouseVersion(self.root, self._latest_number())

    def read(
        self, table: str, schema: str | None = None, days: Iterable[date] | None = None
    ) -> DataFrame:
        return self.latest().read(table, schema, days)

    def draft(self) -> Transaction:
        return Transaction(self.root, self._latest_number())

    @contextmanager
    def publishing(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it if the block exits without an exception."""
        txn = self.draft()
        yield txn
        txn.publish()

    def unused_folders(self) -> list[str]:
        """List unreferenced directories from superseded versions and failed jobs, excluding a running job's output."""
        latest = self.latest()
        referenced_dirs = {
            path.partition(f"/{_PARTITION_COLUMN}=")[0]
            for table in latest
            for path in latest.folders(table)
        }
        candidate_dirs = [
            str(self.root / table / name)
            for table in latest
            for name in (self.root / table).names()
            if (match := re.fullmatch(r"([0-9]+)-[0-9a-f]+", name))
            and int(match[1]) <= latest.number
        ]
        return [path for path in candidate_dirs if path not in referenced_dirs]

    def _latest_number(self) -> int:
        filename = (self.root / _COMMIT_LOG_DIR).last_name("[0-9]*.json")
        return int(filename.removesuffix(".json")) if filename else 0


def _commit_file_name(version: int) -> str:
    return f"{version:08d}.json"


def _nullable_schema_ddl(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()
