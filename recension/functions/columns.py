"""Helpers for aliasing several SQL expressions at once."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in `select` and `agg`."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def struct_sql(**expressions: str) -> str:
    """Return the SQL for a struct with one field per keyword argument."""
    return f"named_struct({', '.join(f'{name!r}, {value}' for name, value in expressions.items())})"


def replace_columns(columns: Iterable[str], **expressions: str) -> list[Column | str]:
    """Return the columns in order with the given replacements. All expressions read the original values."""
    replacements = dict(zip(expressions, alias_columns(**expressions), strict=True))
    return [replacements.get(name, name) for name in columns]
