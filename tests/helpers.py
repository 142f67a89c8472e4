"""Helpers for comparing results and discovering the built-in queries and their reference SQL."""

import importlib
import inspect
import io
import math
import pkgutil
from collections.abc import Callable, Iterable
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recension import queries
from recension.plans.groups import MAX_GROUP_ROWS_SETTING
from recension.plans.sizes import SMALL_BYTES_SETTING
from recension.queries.dataset import SCHEMAS

# Force the large-data code paths on small inputs: nothing is treated as small, and the skew threshold is four rows.
LARGE_DATA_CONF = {
    SMALL_BYTES_SETTING: -1,
    MAX_GROUP_ROWS_SETTING: 4,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def _discover_queries() -> dict[str, tuple[Callable, str | None]]:
    discovered = {}
    module_names = {module.name for module in pkgutil.iter_modules(queries.__path__)}
    for name in sorted(name for name in module_names if not name.endswith("_sql")):
        module = importlib.import_module(f"{queries.__name__}.{name}")
        sql_module = (
            importlib.import_module(f"{module.__name__}_sql")
            if f"{name}_sql" in module_names
            else None
        )
        for query_name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and "data_dir" in inspect.signature(function).parameters
            ):
                discovered[query_name] = (
                    function,
                    getattr(sql_module, query_name.upper(), None),
                )
    return discovered


QUERIES = {name: function for name, (function, _) in _discover_queries().items()}
SQL = {name: sql for name, (_, sql) in _discover_queries().items() if sql}


@contextmanager
def settings(spark: SparkSession, values: dict):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = data_dir / f"{name}.parquet"
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(list(columns)) if columns else table
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-12."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(spark: SparkSession, name: str, data_dir: Path) -> int:
    """Assert that a query's schema and rows match its reference SQL, and return the row count."""
    actual = QUERIES[name](spark, str(data_dir)).toArrow()
    expected = run_sql(SQL[name], data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))
    return actual.num_rows


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (0,) if value is None else (1, value)
