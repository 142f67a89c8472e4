"""Deduplicate and audit duplicate keys within a snapshot. The last line for each key takes precedence.

A `snapshots` DataFrame has `file_date`, `line_num` (the row order within the day) and the table's columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recension.functions.columns import alias_columns
from recension.functions.compare import all_not_null
from recension.plans import along
from recension.plans.groups import SkewAwareGroups, first_per_group
from recension.spec import TableSpec


def deduplicate_snapshots(snapshots: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep the last row per key and day, with all its columns. Rows with a null key column are dropped."""
    valid_df = snapshots.filter(all_not_null(spec.key))
    return first_per_group(valid_df, [*spec.key, "file_date"], F.desc("line_num"))


def deduplicate_partitioned_by_key(snapshots: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply `deduplicate_snapshots`, partitioned so that a window or join on the key needs no further shuffle.

    The result has at most one row per key and day, regardless of the number of duplicates.
    """
    valid_df = snapshots.filter(all_not_null(spec.key))
    return deduplicate_snapshots(
        SkewAwareGroups(valid_df, spec.key).cluster(valid_df), spec
    )


def rank_duplicates(snapshots: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop null keys and add the rank `dup_ver`: 1 for a key's last line of the day, 2 for the previous one, etc."""
    valid_df = snapshots.filter(all_not_null(spec.key))
    ranked_df = SkewAwareGroups(valid_df, [*spec.key, "file_date"]).scan(
        valid_df, ["~line_num"], dup_ver=along.position()
    )
    return ranked_df.withColumn("dup_ver", F.expr("CAST(dup_ver AS INT)"))


def audit_keys(snapshots: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per day and null or duplicate key, with its total and distinct row counts."""
    group_columns = ["file_date", *spec.key]
    has_key = all_not_null(spec.key)
    key_groups = SkewAwareGroups(snapshots, [*spec.key, "file_date"])
    counted_df = key_groups.scan(snapshots, ["line_num"], _copies=along.group_size())
    aggregates = alias_columns(
        copies="sum(copies)", first_line="min(first_line)", last_line="max(last_line)"
    )
    return (
        counted_df.filter(f"_copies > 1 OR NOT {has_key}")
        .selectExpr(
            "*", "1L AS copies", "line_num AS first_line", "line_num AS last_line"
        )
        .groupBy("file_date", *spec.columns)
        .agg(*aggregates)
        .groupBy(*group_columns, *spec.tracked)
        .agg(*aggregates, F.expr("count(*) AS variants"))
        .groupBy(
            *group_columns,
            F.expr(f"IF({has_key}, 'repeated id', 'null id') AS problem"),
        )
        .agg(
            *aggregates,
            F.expr("sum(variants) AS variants"),
            F.expr("count(*) AS tracked_variants"),
        )
    )
