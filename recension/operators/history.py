"""An SCD Type 2 version history and its derived views."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recension.functions.columns import alias_columns
from recension.functions.text import timestamp_literal
from recension.plans import along
from recension.plans.groups import SkewAwareGroups, first_per_group
from recension.plans.scratch import stored
from recension.spec import TableSpec

# Oldest version first. `row_id` is only a tiebreaker; a valid history has no ties.
VERSION_ORDER = ("start_date", "row_id")


class History:
    """Version history of keyed records. `rows` has the columns of `spec.history_schema`.

    `groups` tracks the hot keys, which have too many versions for one task. They are computed once, on first use,
    and shared with histories derived from this one.
    """

    def __init__(
        self, rows: DataFrame, spec: TableSpec, groups: SkewAwareGroups | None = None
    ):
        self.rows = rows
        self.spec = spec
        self.key = list(spec.key)
        self.groups = groups or SkewAwareGroups(rows, spec.key)

    def derive(self, rows: DataFrame) -> History:
        """Return a history over `rows` that reuses this one's hot keys, so it should cover largely the same records."""
        return History(rows, self.spec, self.groups)

    def scan(
        self, order: Sequence[str] = VERSION_ORDER, **columns: along.WindowColumn
    ) -> DataFrame:
        """Return the versions with the given window columns, partitioned by record key."""
        return self.groups.scan(self.rows, order, **columns)

    def numbered(self, order: Sequence[str] = VERSION_ORDER) -> DataFrame:
        """Return the versions with their row number within each record as `position`."""
        return self.scan(order, position=along.position()).withColumn(
            "position", F.expr("int(position)")
        )

    def record(self, *key_values: object) -> History:
        """Return the history of one record. The filter is pushed down to the Parquet scan."""
        filtered_df = self.rows
        for name, value in zip(self.key, key_values, strict=True):
            filtered_df = filtered_df.filter(F.col(name) == F.lit(value))
        return History(filtered_df, self.spec)

    def current(self) -> DataFrame:
        """Return the versions that have not been superseded, including soft-deleted ones."""
        return self.rows.filter("current_flag")

    def earliest(self) -> DataFrame:
        return first_per_group(self.rows, self.key, *VERSION_ORDER)

    def latest(self) -> DataFrame:
        """Return each record's version with the latest `start_date`, regardless of its flags."""
        return first_per_group(self.rows, self.key, *map(F.desc, VERSION_ORDER))

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the version of each record that was valid at `timestamp`.

        Soft-delete flags are ignored because they do not show when a record first went missing.
        """
        timestamp_sql = timestamp_literal(timestamp)
        return self.derive(
            self.rows.filter(
                f"start_date <= {timestamp_sql} AND (end_date > {timestamp_sql}) IS NOT FALSE"
            )
        ).latest()

    def changed_keys(self) -> DataFrame:
        """Return the keys that have more than one version, with the count in `versions`."""
        return (
            self.rows.groupBy(*self.key)
            .agg(F.expr("count(*) AS versions"))
            .filter("versions > 1")
        )

    def changed(self) -> History:
        """Return all versions of the records that have more than one version."""
        cold_df, hot_df = self.groups.split(self.rows)
        counted_df = cold_df.withColumn(
            "_versions", F.count("*").over(Window.partitionBy(*self.key))
        )
        changed_df = counted_df.filter("_versions > 1").drop("_versions")
        if hot_df is not None:
            changed_df = changed_df.unionByName(
                self.derive(hot_df)
                .of_keys(stored(self.derive(hot_df).changed_keys()))
                .rows
            )
        return self.derive(changed_df)

    def changed_and_marked(self) -> History:
        """Return the soft-deleted versions of `changed`. Only those rows are read with all their columns."""
        keys_df = self.per_record(_marked="bool_or(deleted_flag)").filter(
            "_marked AND versions > 1"
        )
        return self.derive(self.rows.filter("deleted_flag")).of_keys(keys_df)

    def of_keys(self, keys_df: DataFrame) -> History:
        """Return all versions of the records in `keys_df`."""
        return self.derive(
            self.groups.join(self.rows, keys_df, "semi").select(*self.rows.columns)
        )

    def deleted(self) -> DataFrame:
        """Return the soft-deleted versions, flagging those whose record later reappeared with changes."""
        records_df = self.per_record(
            _last_unmarked="max(IF(deleted_flag, NULL, start_date))",
            _marked="bool_or(deleted_flag)",
        )
        return self.groups.join(
            self.rows.filter("deleted_flag"), records_df.filter("_marked")
        ).selectExpr(
            *self.rows.columns,
            "versions",
            "(_last_unmarked > start_date) IS TRUE AS returned_changed",
        )

    def revisions(self, columns: Sequence[str]) -> DataFrame:
        """Return each record's versions after its first, with the previous version's `columns` in the struct `old`."""
        return self.scan(old=along.previous_row(*columns)).filter("old IS NOT NULL")

    def per_record(
        self, first: Sequence[str] = (), last: Sequence[str] = (), **aggregates: str
    ) -> DataFrame:
        """Aggregate to one row per record, with its `versions` count and any additional SQL aggregates.

        The structs `first` and `last` hold the named columns of its earliest and latest version.
        """
        order_sql = f"struct({', '.join(VERSION_ORDER)})"
        for name, agg_function, columns in (
            ("first", "min_by", first),
            ("last", "max_by", last),
        ):
            if columns:
                aggregates[name] = (
                    f"{agg_function}(struct({', '.join(columns)}), {order_sql})"
                )
        return self.rows.groupBy(*self.key).agg(
            *alias_columns(versions="count(*)", **aggregates)
        )
