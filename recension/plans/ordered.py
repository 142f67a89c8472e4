"""Global window functions that avoid moving the whole table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recension.plans.along import WindowColumn, position
from recension.plans.scratch import stored


def with_global_window_columns(
    rows: DataFrame, order: Sequence[str], **columns: WindowColumn
) -> DataFrame:
    """Add window columns over all rows, ordered by the SQL expressions in `order` (ascending, nulls first).

    The rows are range-partitioned and each partition is evaluated independently, then combined with values
    carried over from one summary row per partition. The number of ranges never exceeds the number of shuffle
    partitions, which bounds the broadcast size. Rows that tie on `order` stay in the same partition.
    """
    sort_cols = [F.expr(expr) for expr in order]
    sort_key = F.struct(*(col.alias(f"term_{i}") for i, col in enumerate(sort_cols)))
    return _scan_range_partitions(rows, sort_cols, sort_key, columns)


def numbered(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a global 1-based row number as `position`. `order` may include descending columns."""
    return _scan_range_partitions(rows, order, F.lit(None), {"position": position()})


def _scan_range_partitions(
    rows: DataFrame,
    sort_cols: Sequence[Column | str],
    sort_key: Column,
    columns: dict[str, WindowColumn],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to keep a stage retry from choosing different ones.
    partitioned_df = stored(
        rows.repartitionByRange(*sort_cols).withColumn("_range", F.spark_partition_id())
    )

    summaries_df = partitioned_df.groupBy("_range").agg(
        *(column.summary(sort_key).alias(name) for name, column in columns.items())
    )
    carry_window = Window.orderBy("_range")
    carry = F.struct(
        *(
            column.carry(F.col(name), carry_window).alias(name)
            for name, column in columns.items()
        )
    )
    carries_df = summaries_df.select("_range", carry.alias("_carry"))

    range_window = Window.partitionBy("_range").orderBy(*sort_cols)
    partial_values = F.struct(
        *(column.within(range_window).alias(name) for name, column in columns.items())
    )
    combined_cols = {
        name: column.combine(F.col(f"_within.{name}"), F.col(f"_carry.{name}"))
        for name, column in columns.items()
    }
    return (
        partitioned_df.withColumn("_within", partial_values)
        .join(F.broadcast(carries_df), "_range", "left")
        .withColumns(combined_cols)
        .drop("_range", "_within", "_carry")
    )
