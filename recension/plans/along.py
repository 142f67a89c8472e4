"""Window functions that can be computed slice by slice, for use with `SkewAwareGroups.scan`.

A skewed group is split into consecutive slices. Each column defines a local value within a slice, a per-slice
summary shared with the other slices, and how to combine the two into the result of a single window over the
whole group. Arguments are Spark SQL expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowColumn:
    """A window function decomposed into per-slice and cross-slice steps.

    within: computes the local value over the ordered rows of one slice.
    summary: aggregates one slice, given each row's sort key.
    carry: computes the value carried into a slice from its group's ordered summaries.
    combine: merges `within` and `carry` into the result; `carry` is null for a group that was not split.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(expr: str) -> WindowColumn:
    """Return the cumulative sum of `expr`, including the current row. `expr` must never be null."""
    return WindowColumn(
        within=lambda row_window: F.sum(F.expr(expr)).over(
            row_window.rowsBetween(*_RUNNING_FRAME)
        ),
        summary=lambda sort_key: F.sum(F.expr(expr)),
        carry=lambda summary, slice_window: F.sum(summary).over(
            slice_window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=lambda within, carry: within + F.zeroifnull(carry),
    )


def position() -> WindowColumn:
    """Return the 1-based row number within the group. Unlike `row_number`, the result is 64-bit."""
    return running_sum("1L")


def previous_row(*columns: str) -> WindowColumn:
    """Return the previous row's columns as a struct, or null for the first row in a group."""
    return _adjacent_row(F.struct(*columns), F.lag, F.max_by)


def following(*columns: str) -> WindowColumn:
    """Return the next row's columns as a struct, or null for the last row in a group."""
    return _adjacent_row(F.struct(*columns), F.lead, F.min_by)


def last_non_null(expr: str) -> WindowColumn:
    """Return the last non-null value of `expr` among the preceding rows."""
    return WindowColumn(
        within=lambda row_window: F.last(F.expr(expr), ignorenulls=True).over(
            row_window.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=lambda sort_key: F.max_by(
            F.expr(expr), F.when(F.expr(expr).isNotNull(), sort_key)
        ),
        carry=lambda summary, slice_window: F.last(summary, ignorenulls=True).over(
            slice_window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=F.coalesce,
    )


def group_aggregate(agg_func: Callable[[Column], Column], expr: str) -> WindowColumn:
    """Aggregate `expr` over the row's entire group with `F.sum`, `F.min` or `F.max`."""
    return WindowColumn(
        within=lambda row_window: agg_func(F.expr(expr)).over(
            row_window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        summary=lambda sort_key: agg_func(F.expr(expr)),
        carry=lambda summary, slice_window: agg_func(summary).over(
            slice_window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda within, carry: F.coalesce(carry, within),
    )


def group_size() -> WindowColumn:
    return group_aggregate(F.sum, "1L")


def _adjacent_row(
    row_struct: Column, offset_func: Callable, boundary_func: Callable
) -> WindowColumn:
    return WindowColumn(
        within=lambda row_window: offset_func(row_struct).over(row_window),
        summary=lambda sort_key: boundary_func(row_struct, sort_key),
        carry=lambda summary, slice_window: offset_func(summary).over(slice_window),
        combine=F.coalesce,
    )
