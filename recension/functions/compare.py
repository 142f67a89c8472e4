"""Column-by-column comparison of two rows. Each function takes and returns Spark SQL strings.

`old_prefix` and `new_prefix` qualify each row's columns: "old." for a struct or an aliased join side, ""
for unqualified columns. Using one SQL string per comparison keeps plan construction fast for wide rows.
"""

from collections.abc import Iterable, Mapping

from recension.functions.text import string_literal


def column_differs(
    column: str, old_prefix: str = "old.", new_prefix: str = "", *, null_safe: bool
) -> str:
    """Test whether the column differs, never yielding null. Unless `null_safe`, a null on either side gives false."""
    if null_safe:
        return f"({old_prefix}{column} IS DISTINCT FROM {new_prefix}{column})"
    return f"(({old_prefix}{column} <> {new_prefix}{column}) IS TRUE)"


def any_column_differs(
    columns: Iterable[str],
    old_prefix: str = "old.",
    new_prefix: str = "",
    *,
    null_safe: bool,
) -> str:
    return (
        "("
        + " OR ".join(
            column_differs(column, old_prefix, new_prefix, null_safe=null_safe)
            for column in columns
        )
        + ")"
    )


def build_diff_conditions(
    columns: Iterable[str],
    old_prefix: str = "old.",
    new_prefix: str = "",
    *,
    null_safe: bool,
) -> dict[str, str]:
    """Map each column to its `column_differs` condition, for `matching_names_array` and `concat_matching_names`."""
    return {
        column: column_differs(column, old_prefix, new_prefix, null_safe=null_safe)
        for column in columns
    }


def matching_names_array(conditions: Mapping[str, str]) -> str:
    """Build an array of the names whose condition is true, in the given order."""
    name_exprs = ", ".join(
        f"IF({condition}, {string_literal(name)}, '')"
        for name, condition in conditions.items()
    )
    return f"array_remove(array({name_exprs}), '')"


def concat_matching_names(conditions: Mapping[str, str], separator: str = ",") -> str:
    """Concatenate the names whose condition is true, in the given order. The result is empty if none match."""
    name_exprs = ", ".join(
        f"IF({condition}, {string_literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"concat_ws({string_literal(separator)}, {name_exprs})"


def varies(column: str) -> str:
    """Test whether a group has multiple distinct values, including null, using fixed-size aggregation state."""
    return f"(min({column}) IS DISTINCT FROM max({column}) OR count({column}) NOT IN (0, count(*)))"


def all_not_null(columns: Iterable[str]) -> str:
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"
