"""Pagination utilities for large reports."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recension.functions.columns import alias_columns
from recension.plans.ordered import numbered
from recension.plans.scratch import stored

PAGE_ROWS = 100
MAX_VERSION_ROWS = 1000

# Pages that end within this many rows use a top-k query. Later pages filter on distributed row numbers.
TOP_ROWS = 10_000

_MAX_POSITION = 2**63 - 1


@dataclass(frozen=True)
class Page:
    limit: int = PAGE_ROWS
    offset: int = 0

    def __post_init__(self):
        if self.limit < 0 or self.offset < 0:
            raise ValueError("limit and offset must not be negative")

    @classmethod
    def parse(
        cls, limit: object = None, offset: object = None, page: object = None
    ) -> Page:
        """Parse pagination parameters from raw user input, falling back to defaults instead of raising.

        If either `limit` or `offset` is invalid, both use their defaults. A valid `page` number overrides the
        offset, using `limit` as the page size.
        """
        try:
            parsed = cls(
                PAGE_ROWS if limit is None else int(limit),
                0 if offset is None else int(offset),
            )
        except (TypeError, ValueError):
            parsed = cls()
        return parsed._turned_to(page, parsed.limit)

    @classmethod
    def parse_for_versions(
        cls, limit: object = None, offset: object = None, page: object = None
    ) -> Page:
        """Parse pagination parameters for the version list.

        The limit is capped at `MAX_VERSION_ROWS`. Page numbers use a page size of `PAGE_ROWS` regardless of the limit.
        """
        parsed = cls.parse(limit, offset)
        return cls(min(parsed.limit, MAX_VERSION_ROWS), parsed.offset)._turned_to(
            page, PAGE_ROWS
        )

    def _turned_to(self, page: object, page_size: int) -> Page:
        with suppress(TypeError, ValueError):
            return Page(self.limit, max(int(page) - 1, 0) * page_size)
        return self

    @property
    def end(self) -> int:
        return self.offset + self.limit

    @property
    def is_near_top(self) -> bool:
        return self.end <= TOP_ROWS

    def of(self, rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
        """Return this page of `rows`, with each row's global row number in a `position` column.

        `order` must define a total ordering. The result is empty if the page starts after the last row.
        """
        if self.is_near_top:
            page = rows.orderBy(*order).offset(self.offset).limit(self.limit)
            page = page.withColumn(
                "position",
                F.row_number().over(Window.orderBy(*order)).cast("bigint")
                + self.offset,
            )
        else:
            lower_bound = min(self.offset, _MAX_POSITION)
            upper_bound = min(self.end, _MAX_POSITION)
            page = numbered(rows, order).filter(
                f"position > {lower_bound}L AND position <= {upper_bound}L"
            )
        return page.select("position", *rows.columns)

    def of_records(self, records: DataFrame, key: str) -> DataFrame:
        """Return this page of a one-row-per-record report, adding the total row and page counts to each row."""
        records = stored(records)
        return with_totals(
            self.of(records, [key]),
            records.agg(*page_totals("count(*)", max(self.limit, 1))),
        )


def page_totals(rows: str, page_size: int = PAGE_ROWS) -> list[Column]:
    """Build the `row_count` and `page_count` columns from `rows`, a SQL expression for the number of rows."""
    return alias_columns(row_count=rows, page_count=f"ceil({rows} / {page_size}D)")


def with_totals(page: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Append the columns of the single-row `totals_df` to every row of `page`."""
    return page.withColumn("_totals", totals_df.select(F.struct("*")).scalar()).select(
        *page.columns, "_totals.*"
    )
